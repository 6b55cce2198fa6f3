"""Find records with duplicate keys among a large number of small records extracted from texts.

Most keys are unique, and the overhead of a Spark row would exceed the size of the record itself. Each task therefore
packs its records into binary values by key bucket, and only records with duplicate keys are expanded into rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardrisk.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    cumulative_count,
    iter_chunk_slices,
    find_run_starts,
)
from cardrisk.llm.corpus import freeing_shuffles
from cardrisk.session import get_shuffle_partition_count
from cardrisk.sources.scratch import materialize

_BUCKETS_PER_TASK = 8
_TEXT_BYTES_PER_BATCH = 2**21


def find_duplicate_key_records(
    texts: DataFrame,
    extract_records: Callable[[pa.RecordBatch], np.ndarray],
    dtype: np.dtype,
    text_col: str = "text",
) -> DataFrame:
    """Extract records from `text_col` with `extract_records` and return those whose `key` occurs more than once.

    A task holds one bucket in memory at a time, which is a fraction of a shuffle partition. Hot keys do not cause
    skew: the first two records per key in each text chunk go to the key's bucket, which is enough to detect the
    duplicate. The rest are already known to be duplicates and are salted across all buckets.
    """
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partition_count(texts.sparkSession)
    schema = pa.schema(
        [(name, pa.from_numpy_dtype(dtype[name])) for name in dtype.names]
    )

    def extract_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(
                batch[text_col], _TEXT_BYTES_PER_BATCH
            ):
                yield _pack_by_bucket(extract_records(batch[chunk_slice]), num_buckets)

    def select_duplicates(bucket_table: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(bucket_table["records"])
        records = data.view(dtype)
        is_known_duplicate = np.repeat(
            bucket_table["proven"].to_numpy(), np.diff(offsets) // dtype.itemsize
        )
        _, key_indices, counts = np.unique(
            records["key"], return_inverse=True, return_counts=True
        )
        is_duplicate = is_known_duplicate | (counts[key_indices] > 1)
        return pa.table(
            [records[name][is_duplicate] for name in dtype.names], schema=schema
        )

    packed = texts.mapInArrow(
        extract_and_pack, "bucket bigint, proven boolean, records binary"
    )
    with freeing_shuffles(texts.sparkSession):
        return materialize(
            packed.groupBy("bucket").applyInArrow(
                select_duplicates, from_arrow_schema(schema)
            )
        )


def _pack_by_bucket(records: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    keys = np.ascontiguousarray(records["key"])
    occurrence = cumulative_count(keys)
    is_known_duplicate = occurrence > 1
    group_ids = (
        2 * ((keys % num_buckets + occurrence * is_known_duplicate) % num_buckets)
        + is_known_duplicate
    )
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(2 * num_buckets)), kind="stable"
    )
    starts = find_run_starts(group_ids[order])
    packed = to_binary_array(records.take(order), np.append(starts, len(records)))
    group_ids = group_ids[order[starts]]
    return pa.record_batch(
        {"bucket": group_ids // 2, "proven": group_ids % 2 == 1, "records": packed}
    )
