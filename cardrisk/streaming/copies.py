"""Deduplication of rows that a stream delivers more than once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardrisk.session import register_pickle_by_value
from cardrisk.sources.tables import clean_amounts

register_pickle_by_value(__name__)


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Spark's stateful operator does no map-side deduplication, so a row sent millions of times would be shuffled
    to a single task. To avoid that skew, each Arrow batch is deduplicated first.
    """
    return stream.mapInArrow(
        lambda batches: _deduplicate_batches(batches, list(keys)), stream.schema
    ).dropDuplicates(list(keys))


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Clean the feed's amounts and deduplicate it by transaction key."""
    return deduplicate_stream(clean_amounts(feed), "txkey")


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_indices["row_min"].combine_chunks())
