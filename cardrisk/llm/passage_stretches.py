"""Reduce texts to the *segments* (also called stretches) that could contain a duplicate passage or its source.

Two similar passages share most of their tokens, so both lie in regions where most tokens occur at least twice in the
corpus. A frequent line in otherwise unique text does not qualify and is filtered out before the search.

A segments DataFrame has the `SEGMENT_KEY` columns, the `variant` of the text, the segment's token offset in that text
(`origin`), and its 64-bit `tokens` packed into one binary value. `is_open` marks segments that have not been removed
but are eligible for removal. `is_inner` marks open segments nested in a longer segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, flatten, length, struct, xxhash64

from cardrisk.llm import arrays
from cardrisk.llm.corpus import ROW_KEY, stores_only_result
from cardrisk.llm.passage_matching import overlaps
from cardrisk.llm.passage_settings import PassageSettings
from cardrisk.llm.token_census import (
    TokenBatch,
    TokenBatchReader,
    find_true_runs,
    find_shared_tokens,
)
from cardrisk.llm.words import flat_shingle_hashes
from cardrisk.sources.scratch import materialize

SEGMENT_KEY = ["doc", "stretch"]
SOURCE_KEY = ["source", "source_stretch"]
TOKEN_BYTES = 8

_CHUNK_BYTES = 2**20
_SCALE = 1000


@stores_only_result
def shared_stretches(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return the segments in which enough tokens occur at least twice.

    `texts` is the output of `materialize_keyed_texts`. Duplicate rows may produce duplicate segments.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenBatch]:
        for batch in batches:
            for chunk_slice in arrays.iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                yield TokenBatch(
                    batch[chunk_slice],
                    *flat_shingle_hashes(
                        batch["text"][chunk_slice], settings.shingle_words
                    )
                )

    return _narrow_segments(
        texts.selectExpr(*ROW_KEY, "bigint(variant) AS stretch", "0 AS origin", "text"),
        tokenize_batches,
        settings,
    )


@stores_only_result
def contested_stretches(
    stretches: DataFrame, found: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the subsegments in which enough tokens still occur at least twice, ignoring those explained by `found`.

    A token is explained if it is removed and also occurs in its source, so its first occurrence in each document
    cluster still counts. The result therefore contains any link between two clusters, as well as any similar passage
    that has not been removed yet.
    """
    return _narrow_segments(attach_matches(stretches, found), read_stretches, settings)


def attach_matches(stretches: DataFrame, found: DataFrame) -> DataFrame:
    """Materialize the segments with their removed ranges (`cuts`) and exactly matching runs (`explained`)."""
    removed_ranges = collect_list(struct("start", "end"))
    matched_runs = flatten(collect_list("runs"))
    matches_by_segment = found.groupBy(*SEGMENT_KEY).agg(
        removed_ranges.alias("cuts"), matched_runs.alias("explained")
    )
    return materialize(stretches.join(matches_by_segment, SEGMENT_KEY, "left"))


def read_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenBatch]:
    """Split Arrow batches of segments into token batches of bounded size."""
    return (
        build_segment_batch(batch[chunk_slice])
        for batch in batches
        for chunk_slice in arrays.iter_chunk_slices(batch["tokens"], _CHUNK_BYTES)
    )


def build_segment_batch(stretches: pa.RecordBatch) -> TokenBatch:
    data, offsets = arrays.flatten_bytes(stretches["tokens"])
    return TokenBatch(stretches, data.view("<u8"), offsets // TOKEN_BYTES)


def find_dense_ranges(
    is_shared: np.ndarray,
    bounds: np.ndarray,
    min_width: int,
    min_density: float,
    gap_penalty: int = 0,
) -> np.ndarray:
    """Return the starts and ends of the union of all ranges whose fraction of shared tokens reaches `min_density`.

    A range must start and end on a shared token, contain as many shared tokens as a dense range of `min_width`, and lie
    between two consecutive `bounds` at least `min_width` apart. Each gap adds `gap_penalty` tokens to its length.
    """
    group_ids, starts, ends = find_true_runs(is_shared, bounds)
    prefix_sums = _SCALE * arrays.counts_to_offsets(ends - starts)
    scaled_density = int(_SCALE * min_density)
    # A range is dense if its end score is at least its start score. The penalty between groups is too large for any
    # range to cross a bound.
    penalties = _SCALE * (
        len(is_shared) + 1
    ) * group_ids + scaled_density * gap_penalty * np.arange(len(group_ids))
    start_scores = prefix_sums[:-1] - scaled_density * starts - penalties
    end_scores = prefix_sums[1:] - scaled_density * ends - penalties
    last_runs = (
        np.searchsorted(
            -np.maximum.accumulate(end_scores[::-1])[::-1], -start_scores, "right"
        )
        - 1
    )
    is_valid = (
        prefix_sums[last_runs + 1] - prefix_sums[:-1] >= scaled_density * min_width
    ) & (np.diff(bounds)[group_ids] >= min_width)
    return np.array(
        overlaps(
            group_ids[is_valid],
            starts[is_valid],
            ends[last_runs[is_valid]],
            depth=1,
            bridge=1,
        )[1:]
    )


def _narrow_segments(
    rows: DataFrame, read_tokens: TokenBatchReader, settings: PassageSettings
) -> DataFrame:
    shared_tokens = materialize(
        find_shared_tokens(
            rows, read_tokens, int(settings.similarity * settings.min_tokens)
        )
    )
    segments = rows.join(shared_tokens, SEGMENT_KEY).mapInArrow(
        lambda batches: (
            _find_dense_ranges(token_batch, settings)
            for token_batch in read_tokens(batches)
        ),
        "doc bigint, variant int, origin int, is_open boolean, is_inner boolean, tokens binary",
    )
    return segments.withColumn(
        "stretch", xxhash64(*ROW_KEY, "origin", length("tokens"))
    )


def _find_dense_ranges(
    token_batch: TokenBatch, settings: PassageSettings
) -> pa.RecordBatch:
    """Return the dense ranges, plus an open segment for each one between `cuts` that is long enough to be removed."""
    rows, tokens, offsets = token_batch
    width = settings.min_tokens
    is_shared = token_batch.covered(*token_batch.ranges("shared"))
    starts, ends = open_ranges = find_dense_ranges(
        is_shared, offsets, width, settings.similarity
    )
    if "cuts" in rows.column_names:
        removed_ranges = token_batch.ranges("cuts")
        is_shared &= ~token_batch.covered(*removed_ranges)
        open_ranges = find_dense_ranges(
            is_shared,
            np.union1d(offsets, removed_ranges),
            width,
            settings.similarity,
            settings.break_tokens,
        )
    open_ranges = open_ranges[:, open_ranges[1] - open_ranges[0] >= width]

    # A source can be slightly shorter than its copy, so pad it to the minimum width required to produce windows.
    ends = np.clip(
        starts + width, ends, offsets[np.searchsorted(offsets, starts, "right")]
    )
    all_ranges = np.hstack([open_ranges, [np.minimum(starts, ends - width), ends]])
    (starts, ends), first_indices, counts = np.unique(
        all_ranges, axis=1, return_index=True, return_counts=True
    )
    is_open = first_indices < open_ranges.shape[1]
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    sizes = ends - starts
    return pa.record_batch(
        {name: rows[name].take(row_indices) for name in ROW_KEY}
        | {
            "origin": np.int32(
                rows["origin"].to_numpy()[row_indices] + starts - offsets[row_indices]
            )
        }
        | {"is_open": is_open, "is_inner": is_open & (counts == 1)}
        | {
            "tokens": arrays.to_binary_array(
                tokens[arrays.ranges(starts, sizes)], arrays.counts_to_offsets(sizes)
            )
        }
    )
