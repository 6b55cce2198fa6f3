"""Find exact duplicates among segments without pairwise comparison by linking each to its first occurrence."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, row_number, struct

from cardrisk.llm import arrays
from cardrisk.llm.corpus import salted_join, stores_only_result
from cardrisk.llm.passage_matching import hash_ranges
from cardrisk.llm.passage_stretches import (
    SOURCE_KEY,
    SEGMENT_KEY,
    TOKEN_BYTES,
    build_segment_batch,
    attach_matches,
)
from cardrisk.llm.repeated_keys import find_duplicate_key_records
from cardrisk.sources.scratch import materialize

# `key` is the hash of the minimum-length passage that begins at token `start`.
_PASSAGE_DTYPE = np.dtype(
    [("key", "<i8"), ("doc", "<i8"), ("stretch", "<i8"), ("start", "<i4")]
)


def add_first_occurrence(rows: DataFrame, key_col: str, position_col: str) -> DataFrame:
    """Add the `SOURCE_KEY` of each key's first occurrence and the `shift` to its position to materialized `rows`."""
    first_occurrences = materialize(
        rows.groupBy(key_col).agg(
            F.min(struct(*SEGMENT_KEY, position_col)).alias("first")
        )
    )
    joined = salted_join(
        rows, first_occurrences, [key_col], [*SEGMENT_KEY, position_col], "inner"
    )
    source_columns = {
        source_col: col("first")[segment_col]
        for source_col, segment_col in zip(SOURCE_KEY, SEGMENT_KEY)
    }
    return joined.withColumns(
        source_columns | {"shift": col("first")[position_col] - col(position_col)}
    ).drop("first")


@stores_only_result
def copied_stretches(stretches: DataFrame) -> DataFrame:
    """Return segments duplicated from an earlier document, as passages whose `source` is the first such document."""
    end_expr = f"length(tokens) div {TOKEN_BYTES} AS end"
    digests = stretches.selectExpr(
        *SEGMENT_KEY,
        "variant",
        "origin",
        end_expr,
        "unhex(sha2(tokens, 256)) AS digest",
    )
    duplicates = add_first_occurrence(
        materialize(digests.distinct()), "digest", "origin"
    ).filter("source < doc")
    return _copies_to_passages(duplicates.withColumn("start", lit(0)))


@stores_only_result
def verbatim_copies(
    stretches: DataFrame, found: DataFrame, min_tokens: int
) -> DataFrame:
    """Return passages copied verbatim from an earlier document, excluding those contained in a run of `found`.

    This includes known passages extended by one word, which would otherwise require searching all their occurrences.
    """
    with_matches = attach_matches(stretches, found)
    repeated_ngrams = find_duplicate_key_records(
        with_matches,
        lambda batch: _hash_min_length_passages(batch, min_tokens),
        _PASSAGE_DTYPE,
        "tokens",
    )
    diagonal_key = [*SEGMENT_KEY, *SOURCE_KEY, "shift"]
    run_id = col("start") - row_number().over(
        Window.partitionBy(*diagonal_key).orderBy("start")
    )
    duplicates = (
        add_first_occurrence(repeated_ngrams, "key", "start")
        .filter("source < doc")
        .withColumn("run", run_id)
    )
    run_bounds = [
        F.min("start").alias("start"),
        (F.max("start") + min_tokens).alias("end"),
    ]
    segment_origins = stretches.select(*SEGMENT_KEY, "variant", "origin")
    return _copies_to_passages(
        duplicates.groupBy(*diagonal_key, "run")
        .agg(*run_bounds)
        .join(segment_origins, SEGMENT_KEY)
    )


def _copies_to_passages(duplicates: DataFrame) -> DataFrame:
    passages = duplicates.selectExpr(
        *SEGMENT_KEY, "variant", "origin", "source", "start", "int(end) AS end"
    )
    return passages.withColumns(
        {"similarity": lit(1.0), "runs": array(struct("start", "end"))}
    )


def _hash_min_length_passages(stretches: pa.RecordBatch, min_tokens: int) -> np.ndarray:
    rows, tokens, offsets = segment_batch = build_segment_batch(stretches)
    match_starts, match_ends = segment_batch.ranges("explained")
    is_valid_start = segment_batch.covered(offsets[:-1], offsets[1:] - min_tokens + 1)
    positions = np.flatnonzero(
        is_valid_start
        & ~segment_batch.covered(match_starts, match_ends - min_tokens + 1)
    )
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    doc_ids, segment_ids = (rows[name].to_numpy()[row_indices] for name in SEGMENT_KEY)
    hashes = hash_ranges(tokens, positions, positions + min_tokens)

    # An already removed passage is only needed as a source and to link to its own source, so keep one per segment.
    retained_prefix_sums = arrays.counts_to_offsets(
        ~segment_batch.covered(*segment_batch.ranges("cuts"))
    )
    keep_mask = (
        retained_prefix_sums[positions + min_tokens] > retained_prefix_sums[positions]
    )
    removed_indices = np.flatnonzero(~keep_mask)
    keep_mask[
        removed_indices[
            np.unique(
                hashes[removed_indices] ^ segment_ids[removed_indices],
                return_index=True,
            )[1]
        ]
    ] = True
    return np.rec.fromarrays(
        [hashes, doc_ids, segment_ids, positions - offsets[row_indices]],
        dtype=_PASSAGE_DTYPE,
    )[keep_mask]
