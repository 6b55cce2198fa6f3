"""Report what each filter removes, for every possible filter order.

Texts are scanned once (`byte_transducer`). Each document is then reduced to its *pattern*, a bitmask of the filters it
fails, so each corpus part aggregates to one count per pattern. Metrics for every order are derived from those counts.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from cardrisk.functions.values import constant, alias_columns
from cardrisk.llm.arrays import iter_chunk_slices
from cardrisk.llm.byte_transducer import (
    COUNT_COLUMNS,
    compute_text_counts,
    build_transition_table,
)
from cardrisk.llm.corpus import row_key_columns, salted_join, text_or_empty
from cardrisk.sources.scratch import materialize

MAX_FILTERS = 6

_TEXT_CHUNK_BYTES = 2**18
_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, own: int, earlier: int>>"


def profile_texts(documents: DataFrame, part: Column, symbols: str) -> DataFrame:
    """Return `doc_id`, `part`, the text counts used by filters, and `is_copy` for each row.

    The counts are `n_words`, `n_distinct_words`, `n_capitals` (A-Z), `n_code_points` and `n_symbols`. `is_copy` is true
    if a row with a smaller id in any part has identical text, so repeated rows do not count as copies of each other.

    Null text is treated as empty, and null ids sort last. Very long texts are processed in full, using memory
    proportional to their length. Empty input returns no rows, and extra columns are ignored.
    """
    transition_table = build_transition_table(symbols)

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_counts = [
                compute_text_counts(batch["text"][chunk], transition_table)
                for chunk in iter_chunk_slices(batch["text"], _TEXT_CHUNK_BYTES)
            ]
            counts = pa.concat_batches(
                [pa.record_batch(columns) for columns in chunk_counts]
            )
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                passthrough.columns + counts.columns,
                names=passthrough.schema.names + counts.schema.names,
            )

    key_columns = [
        row_key_columns()[0],
        unhex(sha2(text_or_empty(), 256)).alias("digest"),
        col("doc_id").cast("bigint"),
    ]
    texts = documents.select(
        *key_columns, part.cast("string").alias("part"), text_or_empty().alias("text")
    )
    schema = "doc bigint, digest binary, doc_id bigint, part string, " + ", ".join(
        f"{name} bigint" for name in COUNT_COLUMNS
    )
    profiles = materialize(texts.mapInArrow(add_counts, schema))

    doc_bounds = profiles.groupBy("digest").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last")
    )
    duplicate_digests = materialize(
        doc_bounds.filter("first < last").select("digest", "first")
    )
    is_copy = coalesce(col("doc") > col("first"), lit(False)).alias("is_copy")
    return salted_join(profiles, duplicate_digests, ["digest"], ["doc"], "left").select(
        "doc_id", "part", *COUNT_COLUMNS, is_copy
    )


def audit_filters(
    rows: DataFrame, filters: Mapping[str, Column], losses: Mapping[str, Column]
) -> DataFrame:
    """Return one row of metrics per `part`, `filter_order` and 1-based `step`, including steps that remove nothing.

    `filters` maps each single-letter filter name to its failure condition. The result counts the rows `kept` after the
    step, `removed` by it, `redundant` (fail this filter but were already removed), and `unique_fails` (fail only this
    filter). Each entry in `losses` adds a count of the removed rows that match its condition. `shapley` is the filter's
    total removals across all orders; dividing it by the number of orders gives the filter's Shapley value.

    Null conditions are treated as false. Empty input has no parts and returns no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"there must be 1 to {MAX_FILTERS} filters, each named by one letter"
        )
    filter_bits = {name: 1 << i for i, name in enumerate(filters)}
    failure_mask = sum(
        when(condition, filter_bits[name]).otherwise(0)
        for name, condition in filters.items()
    )
    loss_counts = array(*map(count_if, losses.values())).cast("array<bigint>")
    pattern_counts = rows.groupBy("part", failure_mask.alias("pattern")).agg(
        count("*").alias("rows"), loss_counts.alias("lost")
    )
    counts_by_part = pattern_counts.groupBy("part").agg(
        collect_list(struct("pattern", "rows", "lost")).alias("tallies")
    )

    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "own": filter_bits[name],
            "earlier": sum(map(filter_bits.get, order[:i])),
        }
        for order in permutations(filters)
        for i, name in enumerate(order)
    ]

    def sum_where(condition: str, amount: str = "tally.rows") -> Column:
        return expr(
            f"aggregate(tallies, 0L, (total, tally) -> total + if({condition}, {amount}, 0L))"
        )

    fails_filter = "tally.pattern & own != 0"
    is_removed = "tally.pattern & (earlier | own) = own"
    metrics = {
        "kept": sum_where("tally.pattern & (earlier | own) = 0"),
        "removed": sum_where(is_removed),
        "redundant": sum_where(f"{fails_filter} AND tally.pattern & earlier != 0"),
        "unique_fails": sum_where("tally.pattern = own"),
        **{
            name: sum_where(is_removed, f"tally.lost[{i}]")
            for i, name in enumerate(losses)
        },
        # Among the filters a row fails, each one is applied first in the same number of orders.
        "shapley": sum_where(
            fails_filter,
            f"tally.rows * ({math.factorial(len(filters))} div bit_count(tally.pattern))",
        ),
    }
    step_rows = counts_by_part.select(
        "part", "tallies", inline(constant(steps, _STEPS_SCHEMA))
    )
    return step_rows.select("part", "filter_order", "step", *alias_columns(metrics))
