"""Cutting heavy groups into consecutive slices of an order."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, pmod, struct, when, xxhash64

from cardrisk.functions.values import constant
from cardrisk.operators.groups import Groups
from cardrisk.session import get_shuffle_partition_count

# What `Slices` adds to the rows. With a group's keys, they name the rows that one task works on together.
SLICE_COLUMNS = ("_task", "_slice", "_piece")

_SAMPLE_ROWS_PER_SLICE = 16


def add_bucket_index(
    rows: DataFrame,
    bounds: list,
    kind: str,
    value: str,
    name: str,
    or_equal: bool = True,
) -> DataFrame:
    """Add how many of the ascending `bounds`, of SQL type `kind`, lie below or at the column `value`.

    It is a binary search unrolled into one projection per level, which keeps it inside generated code.
    A null value counts none.
    """
    rows = rows.withColumn(name, lit(0))
    for level in reversed(range(len(bounds).bit_length())):
        midpoint = get(
            constant(bounds[2**level - 1 :: 2 ** (level + 1)], f"array<{kind}>"), name
        )
        passed = midpoint <= col(value) if or_equal else midpoint < col(value)
        rows = rows.withColumn(
            name, when(passed, expr(f"2 * {name} + 1")).otherwise(expr(f"2 * {name}"))
        )
    return rows


class RangeSlices:
    """Cut points that divide each heavy group into slices of similar size along an ascending order.

    The points are sampled once and then are constants of the plan, so every task and every retry puts a
    row into the same slice. Slice numbers rise with the order. A light group is the single slice 0.

    With `ties`, any number of rows may be equal in the order. Rows that equal a cut point then get a slice of
    their own. They have no order among themselves, so that slice is spread further, over as many pieces as
    the cut point was drawn.
    """

    def __init__(self, groups: Groups, order: Sequence[Column], ties: bool = False):
        self._groups = groups
        self._ties = ties
        fields = [xxhash64(*groups.keys), *order]
        self._position = struct(
            *[value.alias(f"by_{at}") for at, value in enumerate(fields)]
        )

        # The sample holds a fixed number of rows per piece, and the number of pieces is bounded.
        fraction = min(1.0, _SAMPLE_ROWS_PER_SLICE / groups.piece_rows)
        stride = min(_SAMPLE_ROWS_PER_SLICE, groups.piece_rows)
        sample = (
            groups.heavy_part()
            .rows.select(self._position.alias("position"))
            .sample(fraction, seed=0)
        )
        cuts = expr(
            f"to_json(filter(sort_array(collect_list(position)), (cut, place) -> (place + 1) % {stride} = 0))"
        )
        self._cuts = json.loads(sample.agg(cuts).first()[0])
        self._kind = sample.dtypes[0][1]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the `_slice` and `_piece` of each row within its group."""
        placed = rows.withColumn(
            "_position", when(self._groups.is_heavy, self._position)
        )
        placed = add_bucket_index(placed, self._cuts, self._kind, "_position", "_slice")
        if not self._ties:
            return placed.withColumn("_piece", lit(0)).drop("_position")
        placed = add_bucket_index(
            placed, self._cuts, self._kind, "_position", "_below", or_equal=False
        )
        piece = pmod(
            F.hash(*self._groups.spread_by), expr("greatest(_slice - _below, 1)")
        )
        return placed.withColumns(
            {"_slice": expr("_slice + _below"), "_piece": piece}
        ).drop("_position", "_below")

    def deal(self, assigned: DataFrame) -> DataFrame:
        """Shuffle assigned rows so that each light group and each piece lies in one `_task`.

        Pieces are dealt out in turn. Hashing would pile some up, and adaptive planning, which goes by bytes,
        would merge pieces again when their rows are alike and compress well.
        """
        turn = expr("_slice div 2 + _piece") if self._ties else col("_slice")
        tasks = get_shuffle_partition_count(assigned.sparkSession)
        task = pmod(F.hash(*self._groups.keys).cast("bigint") + turn, lit(tasks)).cast(
            "int"
        )
        return assigned.withColumn("_task", task).repartitionById(tasks, "_task")
