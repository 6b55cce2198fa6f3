"""Exact substring deduplication: remove long repeated byte strings using a blockwise suffix array.

1. Each suffix is bucketed by its *anchor*, a short substring (a minimizer) selected from its first `min_length`
   bytes by content alone. Suffixes that share those bytes therefore share a bucket. Adjacent suffixes usually have
   the same anchor and are shuffled together as one text *fragment*.
2. A fragment that is the only one in its bucket has no match, so its text is never shuffled. Identical fragments are
   deduplicated and shuffled with a count, so a passage that occurs in a third of all documents is sorted once.
3. Tasks sort the suffixes of one block of buckets at a time, resolving long ties by the ranks of a difference-cover
   sample (`suffix_sorting`). Repeats are runs of adjacent suffix array entries that share `min_length` bytes.
4. The repeats are joined back to every occurrence of their fragment and removed from the text.

A bucket that is too large for one task, such as that of a very frequent line, is processed recursively with longer
anchors. These extend past the content its fragments have in common, which splits the bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    struct,
)

from cardrisk.llm import arrays
from cardrisk.llm.corpus import (
    ROW_KEY,
    freeing_shuffles,
    materialize_keyed_texts,
    salted_join,
)
from cardrisk.llm.repeated_keys import find_duplicate_key_records
from cardrisk.llm.suffix_sorting import have_common_prefix, iter_sorted_suffix_buckets
from cardrisk.sources.scratch import materialize

# `key` hashes the anchor and `digest` hashes the fragment's bytes; together they identify its content.
_FRAGMENT_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("digest", "<i8"),
        ("doc", "<i8"),
        ("variant", "<i4"),
        ("start", "<i4"),
        ("length", "<i4"),
    ]
)
_CONTENT_KEY = ["key", "digest"]
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

_GRAM_BYTES = 8
_GRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each bucket split shrinks the window of candidate anchor positions by this factor.
_ANCHOR_WINDOW_DIVISOR = 4
_SCAN_BATCH_SIZE = 2**15
_BLOCK_BYTES = 2**19
_REMOVAL_BATCH_BYTES = 2**22


def remove_repeated_strings(
    documents: DataFrame, min_length: int = 200, max_bucket_fragments: int = 8192
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    Returns each row's `doc_id`, `n_bytes`, the maximal removed byte ranges `spans` (start, exclusive end) and the
    remaining bytes `kept`, which may be cut inside a multi-byte character. All occurrences are removed, including
    overlapping ones and those within one document. Matches never cross document boundaries.

    Null, empty and short texts have nothing removed, and empty input returns no rows. Each row is a separate text
    regardless of its id, so duplicate rows count as repeats of each other. Other columns are ignored. A bucket with
    more than `max_bucket_fragments` distinct fragments is split, which bounds task memory without affecting the
    result. A very long text is loaded whole, using memory proportional to its length, and its fragments are
    distributed across tasks.
    """
    if min_length < _GRAM_BYTES:
        raise ValueError(f"min_length must be at least {_GRAM_BYTES}")
    texts_df = materialize_keyed_texts(documents)
    spans_df = _find_repeated_spans(
        texts_df, min_length, max(_GRAM_BYTES, min_length // 3), max_bucket_fragments
    )
    return _remove_spans(spans_df, texts_df)


def _remove_spans(spans_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return texts_df.join(spans_df, ROW_KEY, "left").mapInArrow(
        _remove_spans_from_batches, schema
    )


def _find_repeated_spans(
    texts_df: DataFrame, min_length: int, anchor_bytes: int, max_bucket_fragments: int
) -> DataFrame:
    """Return the possibly overlapping `spans` covered by repeated substrings, for each text that has any."""
    fragments_df = find_duplicate_key_records(
        texts_df,
        lambda batch: _split_into_fragments(batch, min_length, anchor_bytes),
        _FRAGMENT_DTYPE,
    )
    distinct_df = materialize(
        fragments_df.groupBy(*_CONTENT_KEY)
        .agg(
            count("*").alias("copies"),
            F.min(struct(*ROW_KEY, "start", "length")).alias("place"),
        )
        .select(*_CONTENT_KEY, "copies", "place.*")
    )
    # Stop splitting once the anchor is `min_length` bytes: fragments then differ only in the length of a periodic run.
    is_skewed = (col("count") > max_bucket_fragments) & lit(anchor_bytes < min_length)
    skewed_keys_df = materialize(
        distinct_df.groupBy("key").count().filter(is_skewed).select("key")
    )

    repeats_df = _find_repeats(
        _attach_fragment_bytes(
            distinct_df.join(skewed_keys_df, "key", "left_anti"), texts_df
        ),
        min_length,
    )
    if not skewed_keys_df.isEmpty():
        with freeing_shuffles(texts_df.sparkSession):
            skewed_fragments_df = materialize(
                _attach_fragment_bytes(
                    distinct_df.join(skewed_keys_df, "key", "left_semi"), texts_df
                )
            )
        next_anchor_bytes = (
            min_length - (min_length - anchor_bytes) // _ANCHOR_WINDOW_DIVISOR
        )
        repeats_df = repeats_df.unionByName(
            _find_repeats_in_skewed_buckets(
                skewed_fragments_df, min_length, next_anchor_bytes, max_bucket_fragments
            )
        )

    span = struct(
        expr("start + repeat_start AS start"), expr("start + repeat_end AS end")
    )
    occurrences_df = salted_join(
        fragments_df, repeats_df, _CONTENT_KEY, [*ROW_KEY, "start"], "inner"
    )
    return occurrences_df.groupBy(*ROW_KEY).agg(collect_set(span).alias("spans"))


def _split_into_fragments(
    batch: pa.RecordBatch, min_length: int, anchor_bytes: int
) -> np.ndarray:
    """Group consecutive suffixes of at least `min_length` bytes into fragments that share an anchor."""
    data, offsets = arrays.flatten_bytes(batch["text"])
    if len(data) < min_length:
        return np.empty(0, _FRAGMENT_DTYPE)
    run_starts, anchors = _find_anchor_runs(
        data, len(data) - min_length + 1, min_length - anchor_bytes + 1
    )

    start_limits = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
    starts = np.sort(np.concatenate([run_starts, offsets[offsets < len(data)]]))
    rows = np.searchsorted(offsets, starts, side="right") - 1
    is_valid = arrays.change_mask(starts) & (starts < start_limits[rows])
    starts, rows = starts[is_valid], rows[is_valid]
    anchors = anchors[np.searchsorted(run_starts, starts, side="right") - 1]
    content = data.tobytes()
    keys = _hash_ranges(content, anchors, anchors + anchor_bytes)

    # Periodic text repeats the same anchor. Two fragments are enough to detect the repeat, so merge the rest.
    is_same_key = ~arrays.change_mask(keys, rows)
    is_merged = (
        is_same_key
        & np.roll(is_same_key, 1)
        & ~arrays.change_mask((starts - offsets[rows]) // min_length)
    )
    starts, rows, keys = starts[~is_merged], rows[~is_merged], keys[~is_merged]
    ends = (
        np.minimum(np.append(starts, len(data))[1:], start_limits[rows])
        + min_length
        - 1
    )

    doc, variant = (batch[name].to_numpy()[rows] for name in ROW_KEY)
    columns = [
        keys,
        _hash_ranges(content, starts, ends),
        doc,
        variant,
        starts - offsets[rows],
        ends - starts,
    ]
    return np.asarray(np.rec.fromarrays(columns, dtype=_FRAGMENT_DTYPE))


def _find_anchor_runs(
    data: np.ndarray, suffix_count: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix positions where the anchor changes, and the new anchor position for each.

    A suffix's anchor starts at the n-gram with the lowest hash among its first `window_size` n-grams.
    """
    grams = np.ndarray(len(data) - _GRAM_BYTES + 1, "<u8", data, strides=1)
    positions = np.arange(_SCAN_BATCH_SIZE + window_size, dtype=np.uint64)
    suffixes, anchors = [], []
    for batch_start in range(0, suffix_count, _SCAN_BATCH_SIZE):
        min_hashes = (
            grams[
                batch_start : min(batch_start + _SCAN_BATCH_SIZE, suffix_count)
                + window_size
                - 1
            ]
            * _GRAM_HASH_MULTIPLIER
        )
        min_hashes = min_hashes >> 32 << 32 | positions[: len(min_hashes)]
        width = 1
        while step := min(width, window_size - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        changes = arrays.find_run_starts(min_hashes)
        suffixes.append(batch_start + changes)
        anchors.append(
            batch_start + (min_hashes[changes] & 0xFFFFFFFF).astype(np.int64)
        )
    suffixes = np.concatenate(suffixes)
    anchors = np.concatenate(anchors)
    changes = arrays.change_mask(anchors)
    return suffixes[changes], anchors[changes]


def _hash_ranges(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return arrays.hash_byte_strings(
        content[start:end] for start, end in zip(starts.data, ends.data)
    ).view(np.int64)


def _attach_fragment_bytes(fragments_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Fetch each fragment's bytes from its document."""

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = arrays.deduplicate_batch(batch, ROW_KEY)
            for chunk_slice in arrays.iter_chunk_slices(
                batch["text"], _REMOVAL_BATCH_BYTES
            ):
                data, offsets = arrays.flatten_bytes(batch["text"][chunk_slice])
                request_lists = batch["wanted"][chunk_slice]
                requests = pa.RecordBatch.from_struct_array(request_lists.flatten())
                starts = (
                    np.repeat(offsets[:-1], request_lists.value_lengths().to_numpy())
                    + requests["start"].to_numpy()
                )
                content = data.tobytes()
                fragment_bytes = [
                    content[start : start + length]
                    for start, length in zip(
                        starts.tolist(), requests["length"].to_pylist()
                    )
                ]
                yield requests.select([*_CONTENT_KEY, "copies"]).append_column(
                    "bytes", pa.array(fragment_bytes, pa.binary())
                )

    request = struct(*_CONTENT_KEY, "copies", "start", "length")
    requests_df = fragments_df.groupBy(*ROW_KEY).agg(
        collect_list(request).alias("wanted")
    )
    return texts_df.join(requests_df, ROW_KEY).mapInArrow(
        extract_bytes, "key bigint, digest bigint, copies bigint, bytes binary"
    )


def _find_repeats(fragments_df: DataFrame, min_length: int) -> DataFrame:
    """Sort the suffixes in each bucket and return each fragment's byte ranges that occur more than once."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch_by_group(
            batches, ["key"], max(1, _BLOCK_BYTES // min_length)
        ):
            yield from _find_repeats_in_block(block, min_length).to_batches()

    partitioned_df = fragments_df.repartition("key").sortWithinPartitions("key")
    return partitioned_df.mapInArrow(
        process_blocks,
        "key bigint, digest bigint, repeat_start bigint, repeat_end bigint",
    )


def _find_repeats_in_block(block: pa.Table, min_length: int) -> pa.Table:
    text, offsets = arrays.flatten_bytes(block["bytes"])
    lengths = np.diff(offsets)
    copies = np.repeat(
        np.minimum(block["copies"].to_numpy(), 2).astype(np.uint8), lengths
    )
    is_repeated = np.zeros(len(text), dtype=bool)
    for suffixes in iter_sorted_suffix_buckets(
        text, arrays.ranges(offsets[:-1], lengths - min_length + 1)
    ):
        run_ids = arrays.counts_to_offsets(
            ~have_common_prefix(text, suffixes[:-1], suffixes[1:], min_length)
        )
        is_repeated[suffixes] = np.bincount(run_ids, copies[suffixes])[run_ids] > 1

    starts, ends = arrays.find_true_runs(is_repeated)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    repeats = (
        block.select(_CONTENT_KEY)
        .take(rows)
        .append_column("repeat_start", pa.array(starts - offsets[rows]))
    )
    return repeats.append_column(
        "repeat_end", pa.array(ends - 1 + min_length - offsets[rows])
    )


def _find_repeats_in_skewed_buckets(
    fragments_df: DataFrame,
    min_length: int,
    anchor_bytes: int,
    max_bucket_fragments: int,
) -> DataFrame:
    """Like `_find_repeats`, but recurse on materialized fragments, treating each as a separate text.

    A fragment with multiple copies is included twice, which is enough to mark it as repeated.
    """
    texts_df = fragments_df.selectExpr(
        "digest AS doc", "0 AS variant", "digest AS doc_id", "bytes AS text", "copies"
    )
    spans_df = _find_repeated_spans(
        texts_df.union(texts_df.filter("copies > 1")),
        min_length,
        anchor_bytes,
        max_bucket_fragments,
    )
    repeats_df = _remove_spans(spans_df, texts_df).selectExpr(
        "doc_id AS digest", "inline(spans) AS (repeat_start, repeat_end)"
    )
    return fragments_df.select(_CONTENT_KEY).join(repeats_df, "digest")


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in arrays.iter_chunk_slices(
            batch["text"], _REMOVAL_BATCH_BYTES
        ):
            chunk = batch[chunk_slice]
            all_spans = list(
                zip(
                    *[
                        bounds.to_numpy().tolist()
                        for bounds in chunk["spans"].flatten().flatten()
                    ]
                )
            )
            span_offsets = arrays.counts_to_offsets(
                chunk["spans"].value_lengths().fill_null(0).to_numpy()
            )
            texts = list(arrays.iter_text_bytes(chunk["text"]))
            results = [
                arrays.remove_spans(text, all_spans[start:end])
                for text, start, end in zip(texts, span_offsets, span_offsets[1:])
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "spans": pa.array([spans for _, spans in results], _SPANS_TYPE),
                    "kept": pa.array(
                        [remaining for remaining, _ in results], pa.binary()
                    ),
                }
            )
