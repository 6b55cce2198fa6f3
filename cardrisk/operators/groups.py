"""Row grouping with skew detection, which identifies the groups that are too large for one task.

A company card, a marketplace or a missing key can account for a third of a table. One sampled pass over the
key columns detects these *heavy* groups. The operators in this package split them into buckets and use plain
windows and joins for the remaining *light* groups. The sample only affects partitioning: results are exact
regardless of which groups it marks as heavy.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from cardrisk.functions.values import all_not_null, quoted
from cardrisk.session import get_shuffle_partition_count
from cardrisk.sources.scratch import materialize

# Session config key: groups with fewer rows than this are never split.
MIN_HEAVY_ROWS_SETTING = "spark.cardrisk.minHeavyGroupRows"
_MIN_HEAVY_ROWS = 100_000

# A group is heavy above half the average shuffle partition size, or sooner if it would not comfortably fit in memory.
# Regardless of table size, there are at most _MAX_HEAVY_GROUPS heavy groups, averaging a few buckets each, which
# bounds the data collected or broadcast for them.
_MAX_LIGHT_GROUP_ROWS = 2_000_000
_MAX_HEAVY_GROUPS = 65_536
_SALT_BUCKETS_AT_THRESHOLD = 4
_SAMPLE_ROWS_AT_THRESHOLD = 50

# Each window in a chain holds its own sorted copy of a task's rows, which AQE does not account for.
# This many wide rows fit in the first memory page, which a sort allocates anyway.
_COALESCED_TASK_ROWS = 64_000


@dataclass(frozen=True)
class Groups:
    """`rows` grouped by `keys`, with skew statistics. A row with a null key belongs to no group.

    `heavy` maps the hash of each heavy key to its estimated row count, and `limit` is the size above which
    a group is heavy. The `spread_by` columns distinguish rows within a group. `row_count` is the estimated
    table size, or 0 if the table is too small to have a heavy group. `least_limit` is the lowest limit the
    sample supports, and `sizable` is the equivalent of `heavy` at that limit.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    spread_by: tuple[str, ...]
    limit: int
    heavy: Mapping[int, int] = field(default_factory=dict)
    only_heavy: bool = False
    row_count: int = 0
    least_limit: int = _MIN_HEAVY_ROWS
    sizable: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        *keys: str,
        spread_by: Sequence[str] = ("txkey",),
        min_heavy_rows: int = _MIN_HEAVY_ROWS,
    ) -> "Groups":
        """Group the rows and detect heavy groups. The session config, if set, overrides `min_heavy_rows`."""
        return cls.several(rows, [keys], spread_by, min_heavy_rows)[0]

    @classmethod
    def whole(cls, rows: DataFrame, spread_by: Sequence[str]) -> "Groups":
        """Put all rows in one group by adding the constant key `_whole`, for table-wide running totals."""
        return cls.of(
            materialize(rows.withColumn("_whole", lit(True))),
            "_whole",
            spread_by=spread_by,
        )

    @classmethod
    def several(
        cls,
        rows: DataFrame,
        key_sets: Sequence[Sequence[str]],
        spread_by: Sequence[str] = ("txkey",),
        min_heavy_rows: int = _MIN_HEAVY_ROWS,
    ) -> list["Groups"]:
        """Return one grouping per key set, detecting the heavy groups for all of them in a single pass."""
        spark = rows.sparkSession
        min_rows = int(spark.conf.get(MIN_HEAVY_ROWS_SETTING, str(min_heavy_rows)))
        fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / min_rows)

        # The trailing constant adds a group containing all rows, which estimates the table size.
        hashes = array(*[xxhash64(*keys) for keys in key_sets], lit(0))
        largest_groups = (
            rows.select(*dict.fromkeys(key for keys in key_sets for key in keys))
            .sample(fraction, seed=0)
            .select(posexplode(hashes).alias("key_set", "hash"))
            .groupBy("key_set", "hash")
            .agg((F.count("*") / fraction).cast("bigint").alias("size"))
            .filter(col("size") > min_rows)
            .orderBy(desc("size"))
            .take(_MAX_HEAVY_GROUPS * len(key_sets) + 1)
        )
        row_count = largest_groups[0].size if largest_groups else 0
        min_limit = max(min_rows, row_count // _MAX_HEAVY_GROUPS)
        limit = max(
            min_limit,
            min(
                row_count // (2 * get_shuffle_partition_count(spark)),
                _MAX_LIGHT_GROUP_ROWS,
            ),
        )
        heavy = defaultdict(dict)
        heavy_at_min_limit = defaultdict(dict)
        for group in largest_groups:
            if group.size > min_limit:
                heavy_at_min_limit[group.key_set][group.hash] = group.size
            if group.size > limit:
                heavy[group.key_set][group.hash] = group.size
        size_kwargs = {"row_count": row_count, "least_limit": min_limit}
        return [
            cls(
                rows,
                tuple(keys),
                tuple(spread_by),
                limit,
                heavy[i],
                sizable=heavy_at_min_limit[i],
                **size_kwargs,
            )
            for i, keys in enumerate(key_sets)
        ]

    def finely_cut(self) -> "Groups":
        """Return this grouping with the lowest limit, for operations where a task holds many copies of each row."""
        return (
            replace(self, limit=self.least_limit, heavy=self.sizable)
            if self.sizable
            else self
        )

    def over(self, rows: DataFrame, spread_by: Sequence[str] | None = None) -> "Groups":
        """Reuse this grouping for derived rows. No group may be larger than it is in the original rows."""
        return replace(self, rows=rows, spread_by=tuple(spread_by or self.spread_by))

    def singly(self) -> "Groups":
        """Put each row in its own group, assuming the `spread_by` columns are a unique key of the table."""
        return replace(
            self, keys=self.spread_by, heavy={}, sizable={}, only_heavy=False
        )

    def subdivided(self, *extra_keys: Sequence[str]) -> list["Groups"]:
        """Return a finer grouping per set of extra keys. Subgroups of light groups are light, so need no resampling."""
        key_sets = [(*self.keys, *extra) for extra in extra_keys]
        if self.heavy:
            return Groups.several(self.rows, key_sets, self.spread_by)
        return [replace(self, keys=keys, sizable={}) for keys in key_sets]

    @property
    def has_key(self) -> Column:
        return all_not_null(self.keys)

    @property
    def is_heavy(self) -> Column:
        return self._hash_among(self.heavy) if self.heavy else lit(False)

    @property
    def piece_rows(self) -> int:
        """The approximate number of rows per bucket of a heavy group."""
        return math.ceil(self.limit / _SALT_BUCKETS_AT_THRESHOLD)

    @property
    def piece_count(self) -> Column:
        """The number of buckets for the row's group. Rounding up to powers of two keeps the expression short."""
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, size in self.heavy.items():
            hashes_by_bucket_count[
                2 ** math.ceil(math.log2(size / self.piece_rows))
            ].append(key_hash)
        cases = [
            when(self._hash_among(hashes), count)
            for count, hashes in hashes_by_bucket_count.items()
        ]
        return coalesce(*cases, lit(1))

    @property
    def salt(self) -> Column:
        """The row's salt bucket, for order-independent operations. It is deterministic, so task retries are safe."""
        return pmod(F.hash(*self.spread_by), self.piece_count)

    def gathered(self, onto: DataFrame | None = None) -> DataFrame:
        """Repartition the rows (or `onto`) by the keys if all groups are light, so finer groupings need no shuffle.

        The partition count scales with the table size to keep per-task memory bounded.
        """
        df = self.rows if onto is None else onto
        if self.heavy:
            return df
        num_partitions = self.row_count // _COALESCED_TASK_ROWS
        if num_partitions <= 1:
            return df.repartition(*self.keys)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(
            math.ceil(num_partitions / parallelism) * parallelism, *self.keys
        )

    def light_part(self) -> "Groups":
        return replace(
            self,
            rows=self.rows.filter(~self.is_heavy),
            heavy={},
            sizable={},
            only_heavy=False,
        )

    def heavy_part(self) -> "Groups":
        return (
            self
            if self.only_heavy
            else replace(self, rows=self.rows.filter(self.is_heavy), only_heavy=True)
        )

    def apart(self, transform: Callable[["Groups"], DataFrame]) -> DataFrame:
        """Apply a multi-step transformation to the light and heavy groups separately and union the results.

        The light rows then share one shuffle across all steps, and only the heavy rows are split again at each step.
        """
        if not self.heavy or self.only_heavy:
            return transform(self)
        heavy_groups = self.heavy_part()
        return transform(self.light_part()).unionByName(
            transform(heavy_groups.over(materialize(heavy_groups.rows)))
        )

    def _hash_among(self, hashes: Iterable[int]) -> Column:
        keys_sql = ", ".join(map(quoted, self.keys))
        return expr(
            f"xxhash64({keys_sql}) IN ({', '.join(f'{value}L' for value in hashes)})"
        )
