"""Find the tokens that occur at least twice in a table, without exploding it to one Spark row per token.

Each batch of rows sends its distinct tokens, as eight-byte requests, to hash buckets. Each bucket responds with the
positions of the duplicated tokens, and the responses are regrouped by batch with a compact index of the batch's rows.
Frequent tokens do not cause skew, because a batch requests each token only once.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardrisk.llm import arrays
from cardrisk.session import get_shuffle_partition_count

# `tally` packs the token's position in its batch (upper 30 bits) with its count there, capped at two (lower 2 bits).
_REQUEST_DTYPE = np.dtype([("key", "<u4"), ("tally", "<u4")])
_ROW_INDEX_DTYPE = np.dtype([("doc", "<i8"), ("stretch", "<i8"), ("size", "<i8")])
# Each batch (`portion`) has one header packet, with the row index in `listing`. Its `data` holds the positions of the
# duplicates within the batch and of their representative occurrences.
_PACKET_SCHEMA = "portion bigint, listing binary, data binary"
_RESULT_SCHEMA = (
    "doc bigint, stretch bigint, shared array<struct<start: int, end: int>>"
)
_BUCKETS_PER_TASK = 8


class TokenBatch(NamedTuple):
    """A batch of rows with their concatenated unsigned 64-bit tokens and per-row offsets."""

    rows: pa.RecordBatch
    tokens: np.ndarray
    offsets: np.ndarray

    def ranges(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Convert the row-relative ranges in a column to start and end indices into `tokens`."""
        row_starts = np.repeat(
            self.offsets[:-1], self.rows[column].value_lengths().fill_null(0)
        )
        starts, ends = self.rows[column].flatten().flatten()
        return row_starts + starts.to_numpy(), row_starts + ends.to_numpy()

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that fall within any of the ranges."""
        start_counts, end_counts = (
            np.bincount(bounds[starts < ends], minlength=len(self.tokens) + 1)
            for bounds in (starts, ends)
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0


TokenBatchReader = Callable[[Iterator[pa.RecordBatch]], Iterator[TokenBatch]]


def find_shared_tokens(
    rows: DataFrame, reader: TokenBatchReader, min_shared_tokens: float
) -> DataFrame:
    """Return the runs of `shared` tokens for each row that has at least `min_shared_tokens` shared tokens.

    `rows` is a materialized table keyed by `doc` and `stretch`. A token is shared if it occurs at least twice, not
    counting positions covered by both of the optional range columns `cuts` and `explained`. Tokens are compared on a
    subset of their bits, so a few false positives are possible.
    """
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partition_count(rows.sparkSession)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_requests(token_batch, num_buckets) for token_batch in reader(batches)
        )

    responses = (
        rows.mapInArrow(emit_requests, f"bucket bigint, {_PACKET_SCHEMA}")
        .groupBy("bucket")
        .applyInArrow(_build_responses, _PACKET_SCHEMA)
    )
    return responses.groupBy("portion").applyInArrow(
        lambda packets: _collect_runs_by_row(packets, min_shared_tokens), _RESULT_SCHEMA
    )


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and exclusive end of each run of True in the segments delimited by `bounds`."""
    is_edge = np.diff(mask, prepend=False, append=False)
    is_edge[bounds] = True
    starts = np.flatnonzero(is_edge[:-1] & mask)
    ends = np.flatnonzero(is_edge[1:] & mask) + 1
    return np.searchsorted(bounds, starts, "right") - 1, starts, ends


def _build_requests(batch: TokenBatch, num_buckets: int) -> pa.RecordBatch:
    rows, tokens, offsets = batch
    order = np.argsort(tokens)
    is_first = arrays.change_mask(tokens[order])
    bounds = np.append(np.flatnonzero(is_first), len(tokens))
    first_positions = order[is_first]
    counts = np.diff(bounds)
    duplicates = np.array(
        [order[~is_first], np.repeat(first_positions, counts - 1)], "<u4"
    )
    if "explained" in rows.column_names:
        is_excluded = batch.covered(*batch.ranges("explained")) & batch.covered(
            *batch.ranges("cuts")
        )
        counts = arrays.sum_segments(~is_excluded[order], bounds)

    distinct_tokens = tokens[first_positions]
    requests = np.empty(len(first_positions), _REQUEST_DTYPE)
    requests["key"], requests["tally"] = (
        distinct_tokens,
        first_positions << 2 | np.minimum(counts, 2),
    )
    bucket_ids = ((distinct_tokens >> 32) * num_buckets >> 32).view(np.int64)
    starts = arrays.find_run_starts(bucket_ids)
    packed = arrays.to_binary_array(requests, np.append(starts, len(requests)))

    row_index = np.rec.fromarrays(
        [rows["doc"], rows["stretch"], np.diff(offsets)], dtype=_ROW_INDEX_DTYPE
    ).tobytes()
    batch_id = arrays.hash_byte_strings([row_index]).view(np.int64)
    return pa.record_batch(
        {
            "bucket": np.append(bucket_ids[starts], batch_id % num_buckets),
            "portion": np.repeat(batch_id, len(starts) + 1),
            "listing": pa.array([None] * len(starts) + [row_index], pa.binary()),
            "data": pa.concat_arrays(
                [packed, pa.array([duplicates.tobytes()], pa.binary())]
            ),
        }
    )


def _build_responses(packets: pa.Table) -> pa.Table:
    packets = packets.drop_columns("bucket")
    request_packets = packets.filter(packets["listing"].is_null())
    headers = packets.drop_null()
    data, offsets = arrays.flatten_bytes(request_packets["data"])
    requests = data.view(_REQUEST_DTYPE)
    index = np.sort(requests["key"].astype(np.int64) << 31 | np.arange(len(requests)))
    order = index & 2**31 - 1
    bounds = np.append(arrays.find_run_starts(index >> 31), len(index))
    is_shared = np.empty(len(requests), dtype=bool)
    is_shared[order] = np.repeat(
        arrays.sum_segments(requests["tally"][order] & 3, bounds) > 1, np.diff(bounds)
    )
    response_offsets = arrays.counts_to_offsets(is_shared)[
        offsets // _REQUEST_DTYPE.itemsize
    ]
    positions = arrays.to_binary_array(
        requests["tally"][is_shared] >> 2, response_offsets
    )
    responses = pa.table(
        [request_packets["portion"], request_packets["listing"], positions],
        schema=packets.schema,
    )
    return pa.concat_tables([responses.filter(np.diff(response_offsets) > 0), headers])


def _collect_runs_by_row(packets: pa.Table, min_shared_tokens: float) -> pa.Table:
    header = packets.drop_null()
    rows = np.frombuffer(header["listing"][0].as_py(), _ROW_INDEX_DTYPE)
    duplicate_positions, first_positions = np.frombuffer(
        header["data"][0].as_py(), "<u4"
    ).reshape(2, -1)
    offsets = arrays.counts_to_offsets(rows["size"])
    is_shared = np.zeros(offsets[-1], dtype=bool)
    is_shared[
        arrays.flatten_bytes(packets["data"].filter(packets["listing"].is_null()))[
            0
        ].view("<u4")
    ] = True
    is_shared[duplicate_positions] = is_shared[first_positions]

    row_indices, *bounds = find_true_runs(is_shared, offsets)
    runs = pa.StructArray.from_arrays(
        [np.int32(positions - offsets[row_indices]) for positions in bounds],
        ["start", "end"],
    )
    runs_by_row = pa.ListArray.from_arrays(
        np.int32(np.searchsorted(row_indices, np.arange(len(offsets)))), runs
    )
    result = pa.table(
        {"doc": rows["doc"], "stretch": rows["stretch"], "shared": runs_by_row}
    )
    return result.filter(arrays.sum_segments(is_shared, offsets) >= min_shared_tokens)
