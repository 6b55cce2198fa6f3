"""Pair each window with windows of earlier documents that share its min-hash and could still yield a new match.

An open window (`is_open`) is compared with all of them; any other window only with those from other document clusters.
Windows carry their tokens, so a pair is emitted only if it shares enough tokens to contain a similar passage. The
windows of a frequent min-hash are split into tiles to limit skew.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    pmod,
    sort_array,
    struct,
)

from cardrisk.llm import arrays
from cardrisk.llm.corpus import salted_join
from cardrisk.llm.passage_settings import PassageSettings
from cardrisk.llm.passage_stretches import SEGMENT_KEY, read_stretches
from cardrisk.llm.token_census import TokenBatch
from cardrisk.session import get_shuffle_partition_count
from cardrisk.sources.scratch import materialize

_PASSTHROUGH_COLUMNS = [*SEGMENT_KEY, "class_id", "is_open"]
_REQUEST_COLUMNS = ["key", "start", "end", "centre", "pieces"]
_WINDOW_TOKENS_SCHEMA = (
    "doc bigint, stretch bigint, class_id bigint, is_open boolean, key bigint, start int, end int, centre int,"
    " pieces int, is_source boolean, needed int, tokens binary"
)
_PAIR_SCHEMA = "doc bigint, stretch bigint, start int, end int, source bigint, source_stretch bigint, shift int"
_TILE_KEY = ["key", "low", "high"]

_PIECE_WINDOWS = 4000
_WINDOW_BATCH_SIZE = 4000
_PAIR_BATCH_SIZE = 2**16
_MASK_BITS = 512


def find_window_pairs(
    windows: DataFrame, segments: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Pair each window with its matches, whose centre is offset by `shift` tokens in `source_stretch` of `source`.

    `windows` must be materialized. Inner segments and duplicate windows within a segment are never used as sources.
    """

    def attach_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _attach_window_tokens(token_batch, settings)
            for token_batch in read_stretches(batches)
        )

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch_by_group(batches, _TILE_KEY, _WINDOW_BATCH_SIZE):
            yield from _find_pairs_in_tiles(block)

    n_buckets = ceil(count("*") / _PIECE_WINDOWS).cast("int").alias("pieces")
    has_pairs = expr(
        "max(IF(is_open, doc, NULL)) > min(doc) OR min(class_id) < max(class_id) AS has_pairs"
    )
    candidate_keys = materialize(
        windows.groupBy("key")
        .agg(n_buckets, has_pairs)
        .filter("has_pairs")
        .drop("has_pairs")
    )
    candidate_windows = salted_join(
        windows, candidate_keys, ["key"], [*SEGMENT_KEY, "start"], "inner"
    )
    window_list = sort_array(collect_list(struct(*_REQUEST_COLUMNS, "digest")))
    windows_by_segment = materialize(
        candidate_windows.groupBy(*SEGMENT_KEY).agg(window_list.alias("windows"))
    )

    tiles = (
        segments.join(windows_by_segment, SEGMENT_KEY)
        .mapInArrow(attach_tokens, _WINDOW_TOKENS_SCHEMA)
        .withColumn("piece", pmod(F.hash(*SEGMENT_KEY, "start"), "pieces"))
        .withColumn("other", explode(expr("sequence(0, pieces - 1)")))
        .withColumns(
            {"low": least("piece", "other"), "high": greatest("piece", "other")}
        )
        .drop("pieces", "other")
    )
    sorted_tiles = tiles.repartition(
        get_shuffle_partition_count(segments.sparkSession), *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY, "doc")
    return sorted_tiles.mapInArrow(generate_pairs, _PAIR_SCHEMA)


def _attach_window_tokens(
    portion: TokenBatch, settings: PassageSettings
) -> pa.RecordBatch:
    """Return one row per window with its 32-bit `tokens` and the number of distinct tokens `needed` in a match."""
    rows, tokens, offsets = portion
    tokens = tokens.astype("<u4")
    min_tokens = settings.min_tokens
    windows = pa.RecordBatch.from_struct_array(rows["windows"].flatten())
    row_indices = np.repeat(np.arange(len(rows)), rows["windows"].value_lengths())
    starts, ends = (
        offsets[row_indices] + windows[name].to_numpy() for name in ("start", "end")
    )
    widths = ends - starts
    passage_counts = ends - starts - min_tokens + 1
    distinct_counts = _rolling_distinct_counts(tokens, min_tokens)[
        arrays.ranges(starts, passage_counts)
    ]
    min_distinct = np.minimum.reduceat(
        distinct_counts, arrays.counts_to_offsets(passage_counts)[:-1]
    )
    _, first_indices = np.unique(
        windows["digest"].to_numpy() ^ rows["stretch"].to_numpy()[row_indices],
        return_index=True,
    )
    is_source = (
        np.isin(np.arange(len(row_indices)), first_indices)
        & ~np.asarray(rows["is_inner"])[row_indices]
    )
    return pa.record_batch(
        {name: rows[name].take(row_indices) for name in _PASSTHROUGH_COLUMNS}
        | {name: windows[name] for name in _REQUEST_COLUMNS}
        | {
            "is_source": is_source,
            "needed": np.int32(
                min_distinct * settings.least_share(np.diff(offsets))[row_indices]
            ),
        }
        | {
            "tokens": arrays.to_binary_array(
                tokens[arrays.ranges(starts, widths)], arrays.counts_to_offsets(widths)
            )
        }
    )


def _rolling_distinct_counts(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct tokens in the sliding window of `width` tokens starting at each position."""
    index = np.sort(tokens.astype(np.int64) << 31 | np.arange(len(tokens)))
    positions = index & 2**31 - 1
    duplicates = np.flatnonzero(
        (np.diff(index >> 31) == 0) & (np.diff(positions) < width)
    )
    starts = np.maximum(positions[duplicates + 1] - width + 1, 0)
    ends = positions[duplicates] + 1
    return width - np.cumsum(
        np.bincount(starts, minlength=len(tokens))
        - np.bincount(ends, minlength=len(tokens))
    )


def _find_pairs_in_tiles(block: pa.Table) -> Iterator[pa.RecordBatch]:
    columns = {
        name: block[name].to_numpy() for name in block.column_names if name != "tokens"
    }
    tile_ids = np.cumsum(arrays.change_mask(*[columns[name] for name in _TILE_KEY]))
    shared_counts, masks = _count_shared_tokens(block["tokens"], tile_ids)
    slack = shared_counts - columns["needed"]
    documents = np.cumsum(arrays.change_mask(tile_ids, columns["doc"]))
    cluster_ids = columns["class_id"]
    is_open = columns["is_open"]
    is_source = columns["is_source"]

    # Already-removed windows in a tile's majority cluster dominate large duplicate groups, so pairs among them are
    # never enumerated.
    in_majority_cluster = cluster_ids == _compute_tile_medians(cluster_ids, tile_ids)
    is_removed_majority = in_majority_cluster & ~is_open
    unrestricted_pairs = _iter_earlier_source_pairs(
        (slack >= 0) & ~is_removed_majority, is_source, tile_ids, documents
    )
    cross_cluster_pairs = _iter_earlier_source_pairs(
        (slack >= 0) & is_removed_majority,
        is_source & ~in_majority_cluster,
        tile_ids,
        documents,
    )
    for targets, sources in chain(unrestricted_pairs, cross_cluster_pairs):
        n_missing = np.bitwise_count(
            masks.take(targets, axis=0) & ~masks.take(sources, axis=0)
        ).sum(axis=1)
        belongs_to_tile = (
            columns["piece"][targets] + columns["piece"][sources]
            == columns["low"][targets] + columns["high"][targets]
        )
        is_candidate = (
            belongs_to_tile
            & (n_missing <= slack[targets])
            & (is_open[targets] | (cluster_ids[targets] != cluster_ids[sources]))
        )
        targets, sources = targets[is_candidate], sources[is_candidate]
        yield pa.record_batch(
            {name: columns[name][targets] for name in [*SEGMENT_KEY, "start", "end"]}
            | {
                "source": columns["doc"][sources],
                "source_stretch": columns["stretch"][sources],
            }
            | {"shift": columns["centre"][sources] - columns["centre"][targets]}
        )


def _compute_tile_medians(values: np.ndarray, tile_ids: np.ndarray) -> np.ndarray:
    """Return the median value of each window's tile, which equals the majority value if there is one."""
    midpoints = (
        np.searchsorted(tile_ids, tile_ids)
        + np.searchsorted(tile_ids, tile_ids, "right")
    ) // 2
    return values[np.lexsort([values, tile_ids])[midpoints]]


def _iter_earlier_source_pairs(
    is_target: np.ndarray,
    is_source: np.ndarray,
    tile_ids: np.ndarray,
    documents: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs matching each target to the sources from earlier documents in its tile."""
    sources = np.flatnonzero(is_source)
    targets = np.flatnonzero(is_target)
    starts, ends = (
        np.searchsorted(group_ids[sources], group_ids[targets])
        for group_ids in (tile_ids, documents)
    )
    counts = ends - starts
    for low, high in pairwise(
        [*arrays.find_run_starts(np.cumsum(counts) // _PAIR_BATCH_SIZE), len(targets)]
    ):
        yield np.repeat(targets[low:high], counts[low:high]), sources[
            arrays.ranges(starts[low:high], counts[low:high])
        ]


def _count_shared_tokens(
    tokens: pa.ChunkedArray, tile_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and a bitmask of each window's distinct tokens that also occur in another window of its tile.

    Tokens can collide on a bit, which can only overestimate the similarity of two windows.
    """
    data, offsets = arrays.flatten_bytes(tokens)
    index = np.sort(
        data.view("<u4").astype(np.int64) << 31
        | np.repeat(np.arange(len(tile_ids)), np.diff(offsets) // 4)
    )
    index = index[arrays.change_mask(index)]
    window_ids = index & 2**31 - 1
    is_group_start = arrays.change_mask(index >> 31, tile_ids[window_ids])
    is_shared = ~(is_group_start & np.roll(is_group_start, -1))
    bits = np.zeros((len(tile_ids), _MASK_BITS), dtype=bool)
    bits[window_ids[is_shared], (index[is_shared] >> 31) % _MASK_BITS] = True
    return np.bincount(window_ids[is_shared], minlength=len(tile_ids)), np.packbits(
        bits, axis=1
    ).view(np.uint64)
