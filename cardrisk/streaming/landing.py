"""Ingest the live feed into a landing table and quarantine invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_subtract, when

from cardrisk.functions.clock import HOUR_SECONDS, event_second
from cardrisk.streaming.copies import deduplicate_feed
from cardrisk.streaming.runtime import TableSink, StreamJob, get_stream_table


def land_feed(
    feed: DataFrame, output_dir: str, late_after_seconds: int = HOUR_SECONDS
) -> StreamJob:
    """Deduplicate the feed, then append valid rows to `landed` and invalid rows to `quarantine`.

    The `status` column holds the rejection reason. Late rows are flagged, not dropped.
    """
    delay = try_subtract("sent_second", event_second())
    status = (
        when(col("cano").isNull(), "no_card")
        .when(event_second().isNull(), "bad_time")
        .when(col("conam").isNull(), "no_amount")
        .otherwise("ok")
    )
    is_late = (col("sent_second") > event_second() + late_after_seconds).eqNullSafe(
        True
    )
    validated = deduplicate_feed(feed).withColumns(
        {"status": status, "delay_seconds": delay, "is_late": is_late}
    )
    sinks = {
        "landed": TableSink(
            get_stream_table(feed, output_dir, "landed"),
            lambda batch: batch.filter(col("status") == "ok"),
        ),
        "quarantine": TableSink(
            get_stream_table(feed, output_dir, "quarantine"),
            lambda batch: batch.filter(col("status") != "ok"),
        ),
    }
    return StreamJob(validated, output_dir, sinks)
