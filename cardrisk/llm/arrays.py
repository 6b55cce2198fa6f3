"""NumPy and Arrow helpers used inside Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash

_HASH_SEED = 42


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each slice of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text. Texts must be non-null."""
    return (text.as_py() for text in texts.cast(pa.large_binary()))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, about `chunk_bytes` bytes each, to bound memory usage."""
    _, offsets = flatten_bytes(texts)
    bounds = np.append(find_run_starts(offsets[:-1] // chunk_bytes), len(texts))
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive their tasks and would otherwise retain peak memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always True."""
    changed = np.ones(len(columns[0]), dtype=bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(change_mask(*columns))


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the integer values for each key."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return keys[order[starts]], sum_segments(
        values[order], np.append(starts, len(keys))
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(counts_to_offsets(values)[offsets])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def cumulative_count(values: np.ndarray) -> np.ndarray:
    """Number the occurrences of each value, starting from 0."""
    order = np.argsort(values)
    positions = np.arange(len(values))
    counts = np.empty(len(values), dtype=np.int64)
    counts[order] = positions - np.maximum.accumulate(
        positions * change_mask(values[order])
    )
    return counts


def deduplicate_batch(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Deduplicate a batch on `keys`, which must be non-null numeric columns."""
    _, first_indices = np.unique(
        np.stack([batch[key].to_numpy() for key in keys]), axis=1, return_index=True
    )
    return batch if len(first_indices) == len(batch) else batch.take(first_indices)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by `keys` into tables of about `rows` rows without splitting a group."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        table = pa.Table.from_batches(buffered)
        group_starts = find_run_starts(*[table[key].to_numpy() for key in keys])
        split_points = group_starts[find_run_starts(group_starts // rows)].tolist() or [
            0
        ]
        yield from (table[start:end] for start, end in pairwise(split_points))
        buffered = table[split_points[-1] :].to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def hash_byte_strings(byte_strings: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte string with seed 42, bit-identical to Spark's `xxhash64`."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, byte_strings, repeat(_HASH_SEED)), np.uint64
    )


def hash_shingles(words: list[bytes], shingle_size: int) -> np.ndarray:
    """Hash every shingle of `shingle_size` consecutive words, joined by single spaces."""
    return hash_byte_strings(
        map(
            b" ".join,
            zip(*[islice(words, offset, None) for offset in range(shingle_size)]),
        )
    )


def remove_spans(
    text: bytes, spans: Iterable[tuple[int, int]]
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove byte spans from a text and return the remaining bytes and the merged spans that were removed."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    bounds = [0, *(bound for span in merged for bound in span), len(text)]
    return (
        b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        merged,
    )
