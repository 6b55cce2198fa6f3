"""Search segments for similar passages: build compact windows, run an interval join, and verify the candidates.

Each search returns one row per passage, with the segment's key, `variant` and `origin`, the passage's `start` and `end`
within the segment, and its `source` and `similarity`. `search_firsts` also returns the `runs` of tokens in and around
the passage that match the source exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cardrisk.llm import arrays
from cardrisk.llm.corpus import stores_only_result
from cardrisk.llm.passage_copies import add_first_occurrence
from cardrisk.llm.passage_matching import (
    find_common_runs,
    find_compact_windows,
    may_be_similar,
    overlaps,
    hash_ranges,
    find_similar_ranges,
)
from cardrisk.llm.passage_pairs import find_window_pairs
from cardrisk.llm.passage_settings import PassageSettings
from cardrisk.llm.passage_stretches import (
    SOURCE_KEY,
    SEGMENT_KEY,
    TOKEN_BYTES,
    read_stretches,
)
from cardrisk.llm.token_census import TokenBatch
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup
from cardrisk.sources.scratch import materialize

_PAIR_KEY = [*SEGMENT_KEY, *SOURCE_KEY]
_PASSTHROUGH_COLUMNS = [*SEGMENT_KEY, "variant", "origin", "source"]
_RANGE_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_MATCH_TYPE = pa.struct(
    [
        *_RANGE_FIELDS,
        ("similarity", pa.float64()),
        ("runs", pa.list_(pa.struct(_RANGE_FIELDS))),
    ]
)
_CANDIDATE_SCHEMA = (
    "doc bigint, stretch bigint, source bigint, source_stretch bigint,"
    " start bigint, end bigint, source_start bigint, source_end bigint, shift bigint"
)
_PASSAGE_SCHEMA = (
    "doc bigint, stretch bigint, variant int, origin int, source bigint, start int, end int, similarity double,"
    " runs array<struct<start: int, end: int>>"
)
_MATCH_BATCH_SIZE = 20_000
_VERIFY_CHUNK_BYTES = 2**18


@stores_only_result
def search_firsts(stretches: DataFrame, settings: PassageSettings) -> DataFrame:
    """Find passages by matching each window to the first window with the same min-hash."""
    windows = materialize(
        _build_windows(stretches, SEGMENT_KEY, settings).drop("digest")
    )
    window_pairs = add_first_occurrence(windows, "key", "centre").filter("source < doc")
    return _verify_candidates(
        _build_candidates(window_pairs, settings), stretches, settings, with_runs=True
    )


@stores_only_result
def search_all(stretches: DataFrame, settings: PassageSettings) -> DataFrame:
    """Find passages by matching each window to all earlier ones, provided it is open or their `class_id` differs.

    Windows with identical tokens are deduplicated first, keeping those from the earliest document.
    """
    windows = materialize(
        _build_windows(stretches, [*SEGMENT_KEY, "class_id", "is_open"], settings)
    )
    deduplicated_windows = (
        add_first_occurrence(windows, "digest", "start")
        .filter("source = doc")
        .select(windows.columns)
    )
    window_pairs = find_window_pairs(
        materialize(deduplicated_windows), stretches, settings
    )
    return _verify_candidates(
        _build_candidates(window_pairs, settings), stretches, settings, with_runs=False
    )


def _build_windows(
    stretches: DataFrame, passthrough_cols: list[str], settings: PassageSettings
) -> DataFrame:
    """Build the compact windows for every hash function.

    `key` is the min-hash and `centre` its token position. The window's minimum-length passages cover the tokens from
    `start` to `end`, and `digest` is a hash of those tokens combined with the key.
    """
    multipliers = (
        arrays.hash_byte_strings(
            f"{settings.seed}:{hash_index}".encode()
            for hash_index in range(settings.hashes)
        )
        | 1
    )
    width = settings.min_tokens

    def compute_windows(token_batch: TokenBatch) -> pa.RecordBatch:
        rows, tokens, offsets = token_batch
        trees = [
            find_compact_windows(tokens * multiplier, offsets, width)
            for multiplier in multipliers
        ]
        row_indices, starts, centres, ends = np.hstack(trees)
        keys = (
            tokens[centres] * np.repeat(multipliers, [tree.shape[1] for tree in trees])
        ).view(np.int64)
        starts = np.maximum(starts, centres - width + 1)
        ends = np.minimum(ends, centres + width)
        positions = {"start": starts, "centre": centres, "end": ends}
        return pa.record_batch(
            {name: rows[name].take(row_indices) for name in passthrough_cols}
            | {"key": keys, "digest": hash_ranges(tokens, starts, ends) ^ keys}
            | {
                name: np.int32(position - offsets[row_indices])
                for name, position in positions.items()
            }
        )

    schema = f"{stretches.select(passthrough_cols).schema.toDDL()}, key bigint, digest bigint, start int, centre int, end int"
    return stretches.select(*passthrough_cols, "tokens").mapInArrow(
        lambda batches: map(compute_windows, read_stretches(batches)), schema
    )


def _build_candidates(window_pairs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Materialize the token ranges that may duplicate a source range, with `shift` as their expected offset in it."""

    def join_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _merge_intervals(block, settings)
            for block in arrays.rebatch_by_group(batches, _PAIR_KEY, _MATCH_BATCH_SIZE)
        )

    by_pair = (
        window_pairs.select(*_PAIR_KEY, "start", "end", "shift")
        .repartition(*_PAIR_KEY)
        .sortWithinPartitions(*_PAIR_KEY)
    )
    return materialize(by_pair.mapInArrow(join_intervals, _CANDIDATE_SCHEMA))


def _merge_intervals(block: pa.Table, settings: PassageSettings) -> pa.RecordBatch:
    columns = {name: block[name].to_numpy() for name in block.column_names}
    width = settings.min_tokens
    is_new_pair = arrays.change_mask(*[columns[name] for name in _PAIR_KEY])
    order = np.argsort((np.cumsum(is_new_pair) << 32) + columns["shift"])
    interval_starts = columns["start"][order]
    interval_ends = columns["end"][order] - width + 1
    shifts = columns["shift"][order]

    # Matches also overlap in the source only if their shifts differ by less than the minimum passage length.
    is_group_start = is_new_pair | (np.diff(shifts, prepend=0) >= width)
    first_indices = np.flatnonzero(is_group_start)
    last_indices = np.append(first_indices[1:], len(shifts)) - 1
    groups, starts, ends = overlaps(
        np.cumsum(is_group_start) - 1,
        interval_starts,
        interval_ends,
        settings.votes,
        bridge=width,
    )
    min_shifts = shifts[first_indices[groups]]
    max_shifts = shifts[last_indices[groups]]

    # The min-hash votes may cover only the most similar part of a passage, so pad both sides before verification.
    starts = starts - width
    ends = ends + 2 * width - 1
    target_starts = np.maximum(starts, 0)
    source_starts = np.maximum(starts + min_shifts, 0)
    return pa.record_batch(
        {name: columns[name][first_indices[groups]] for name in _PAIR_KEY}
        | {
            "start": target_starts,
            "end": ends,
            "source_start": source_starts,
            "source_end": ends + max_shifts,
        }
        | {"shift": target_starts + (min_shifts + max_shifts) // 2 - source_starts}
    )


def _verify_candidates(
    candidates: DataFrame,
    stretches: DataFrame,
    settings: PassageSettings,
    with_runs: bool,
) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in arrays.iter_chunk_slices(
                batch["theirs"], _VERIFY_CHUNK_BYTES
            ):
                yield _extract_passages(batch[chunk_slice], settings, with_runs)

    by_source, by_segment = Groups.several(
        candidates, [SOURCE_KEY, SEGMENT_KEY], spread_by=_PAIR_KEY
    )
    sources = stretches.select(*SEGMENT_KEY, "tokens").toDF(*SOURCE_KEY, "theirs")
    with_target_tokens = lookup(by_segment, stretches).withColumn(
        "ours", _slice_tokens("tokens", "start", "end")
    )
    source_tokens = _slice_tokens("theirs", "source_start", "source_end").alias(
        "theirs"
    )
    with_tokens = lookup(by_source, sources, onto=with_target_tokens).select(
        *_PASSTHROUGH_COLUMNS, "start", "shift", "ours", source_tokens
    )
    return with_tokens.mapInArrow(verify_batches, _PASSAGE_SCHEMA)


def _slice_tokens(tokens_col: str, start_col: str, end_col: str) -> Column:
    return expr(
        f"substring({tokens_col}, int({start_col} * {TOKEN_BYTES} + 1), int(({end_col} - {start_col}) * {TOKEN_BYTES}))"
    )


def _extract_passages(
    candidates: pa.RecordBatch, settings: PassageSettings, with_runs: bool
) -> pa.RecordBatch:
    data, offsets = arrays.flatten_bytes(
        pa.concat_arrays([candidates["ours"], candidates["theirs"]])
    )
    tokens = data.view("<u8").astype(np.uint32)
    offsets = offsets // TOKEN_BYTES
    thresholds = (settings.min_tokens, settings.similarity)
    prefiltered_indices = np.flatnonzero(
        may_be_similar(tokens, np.diff(offsets), *thresholds)
    )
    all_runs = find_common_runs(
        tokens, offsets, candidates["shift"].to_numpy(), prefiltered_indices
    )
    origins = (candidates["start"].to_numpy() - offsets[: len(candidates)]).tolist()
    row_indices, matches = [], []
    for runs, passages in find_similar_ranges(tokens, all_runs, *thresholds):
        row_index = int(runs[0, 0])
        origin = origins[runs[0, 0]]
        run_ranges = (
            list(zip((runs[1] + origin).tolist(), (runs[2] + origin + 1).tolist()))
            if with_runs
            else []
        )
        for passage_index, (first, last, similarity) in enumerate(passages):
            row_indices.append(row_index)
            matches.append(
                (
                    origin + first,
                    origin + last + 1,
                    similarity,
                    [] if passage_index else run_ranges,
                )
            )
    passthrough = candidates.select(_PASSTHROUGH_COLUMNS).take(
        pa.array(row_indices, pa.int64())
    )
    return pa.record_batch(
        passthrough.columns + pa.array(matches, _MATCH_TYPE).flatten(),
        [*_PASSTHROUGH_COLUMNS, *_MATCH_TYPE.names],
    )
