"""Skew-aware exact deduplication that handles heavy hitters separately from other texts.

Misra-Gries summaries identify candidate heavy-hitter digests. The candidates are counted exactly and their winning
rows are broadcast, so their duplicates are resolved without a shuffle. Every other digest accounts for a bounded
fraction of the rows and goes through a regular shuffle.

Texts are duplicates if they are identical after removing whitespace; null text is treated as empty. Within a duplicate
group, the row with the most characters is kept, with ties broken by smallest id (nulls last). Identical rows are
treated like any other duplicates, so exactly one is kept. Very long texts are hashed in full. Empty input returns no
rows, and extra columns are ignored.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    first,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from cardrisk.llm.corpus import (
    WHITESPACE_PATTERN,
    wrap_rows_in_struct,
    row_key_columns,
    filter_candidate_rows,
    text_or_empty,
)
from cardrisk.sources.scratch import materialize


def find_exact_duplicates(documents: DataFrame, counters: int = 10_000) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the SHA-256 `digest` of each row's whitespace-free text.

    At most `counters` digests are broadcast; no other digest accounts for more than 1 / (`counters` + 1) of the rows.
    """
    digests = materialize(documents.select(_text_digest(), _dedup_priority()))
    return _resolve_duplicates(digests, _find_heavy_hitter_winners(digests, counters))


def drop_exact_duplicates(documents: DataFrame, counters: int = 10_000) -> DataFrame:
    """Return deduplicated rows with all their columns. Unique texts and heavy-hitter duplicates are not shuffled."""
    digests = materialize(documents.select(_text_digest(), _dedup_priority()))
    winners = _find_heavy_hitter_winners(digests, counters)

    def deduplicate(rows: DataFrame) -> DataFrame:
        prioritised = rows.select("row", "row.doc_id", "row.text").select(
            "row", _text_digest(), _dedup_priority()
        )
        candidates = prioritised.join(broadcast(winners), "digest", "left").filter(
            ~_is_duplicate()
        )
        row_number = F.row_number().over(
            Window.partitionBy("digest").orderBy("claim", "row.text")
        )
        return candidates.withColumn("place", row_number).filter("place = 1")

    duplicate_keys = materialize(
        _resolve_duplicates(digests, winners)
        .filter("group_size > 1")
        .select(row_key_columns()[0])
    )
    return filter_candidate_rows(
        wrap_rows_in_struct(documents, row_key_columns()[0]),
        duplicate_keys,
        deduplicate,
    )


def _resolve_duplicates(digests: DataFrame, winners: DataFrame) -> DataFrame:
    with_winner = digests.join(broadcast(winners), "digest", "left")
    heavy_hitter_duplicates = with_winner.filter(_is_duplicate()).withColumn(
        "kept", lit(False)
    )

    priority_window = Window.partitionBy("digest").orderBy("claim")
    group_window = priority_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = with_winner.filter(~_is_duplicate()).withColumns(
        {
            "winner": first("claim").over(group_window),
            "group_size": coalesce("group_size", count("*").over(group_window)),
            "kept": F.row_number().over(priority_window) == 1,
        }
    )
    keep_id = col("winner.doc_id").alias("keep_id")
    return heavy_hitter_duplicates.unionByName(ranked).select(
        "claim.doc_id", keep_id, "group_size", "kept", "digest"
    )


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most `counters` digests, each with a `weight` that undercounts by at most rows / (counters + 1)."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "weight": pa.array([], pa.int64())}
    )
    for batch in batches:
        incoming = pa.table(
            {
                "digest": batch["digest"].cast(pa.binary()),
                "weight": np.ones(len(batch), np.int64),
            }
        )
        merged = pa.concat_tables([summary, incoming]).group_by(
            "digest", use_threads=False
        )
        merged = merged.aggregate([("weight", "sum")])
        weights = merged["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table({"digest": merged["digest"], "weight": weights}).filter(
            weights > 0
        )
    yield from summary.to_batches()


def _find_heavy_hitter_winners(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact `group_size` and `winner` of duplicate digests with over 1 / (`counters` + 1) of the rows."""
    summaries = digests.select("digest").mapInArrow(
        lambda batches: misra_gries(batches, counters), "digest binary, weight bigint"
    )
    # Merge the summaries by summing their weights and keeping the largest (Agarwal et al., PODS 2012).
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = merged.orderBy(desc("weight"), "digest").limit(counters)
    exact_counts = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(count("*").alias("group_size"), F.min("claim").alias("winner"))
    )
    return materialize(
        exact_counts.filter(
            col("group_size") > max(1, digests.count() // (counters + 1))
        )
    )


def _text_digest() -> Column:
    return unhex(
        sha2(regexp_replace(text_or_empty(), WHITESPACE_PATTERN, ""), 256)
    ).alias("digest")


def _dedup_priority() -> Column:
    """Return the sort key that ranks rows within a duplicate group; the lowest is kept."""
    doc_id = col("doc_id").cast("bigint")
    fields = [
        (-length(text_or_empty())).alias("brevity"),
        doc_id.isNull().alias("nameless"),
        doc_id.alias("doc_id"),
    ]
    return struct(*fields).alias("claim")


def _is_duplicate() -> Column:
    return col("winner").isNotNull() & (col("claim") > col("winner"))
