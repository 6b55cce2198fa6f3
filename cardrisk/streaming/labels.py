"""Join the live feed with the stream of label reports, regardless of which side arrives first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from cardrisk.operators.joins import build_bloom_filter, union_all
from cardrisk.sources.store import VersionedTable
from cardrisk.sources.verdicts import decided, latest_report
from cardrisk.streaming.copies import deduplicate_stream
from cardrisk.streaming.runtime import TableSink, StreamJob, get_stream_table

# Reporting window: a report counts only if made on the transaction day or at most this many days later.
REPORTING_DAYS = 30


def label_feed(
    feed: DataFrame,
    reports: DataFrame,
    output_dir: str,
    reporting_days: int = REPORTING_DAYS,
) -> StreamJob:
    """Maintain the `labelled` table: each transaction's latest label and report count within the reporting window.

    The `reports` table buffers reports for transactions that have not arrived yet. It holds one aggregate per
    transaction and day, whereas a stream-stream join would keep all reports for a key in a single task's state.
    """
    labelled_table = get_stream_table(feed, output_dir, "labelled", ["txkey"])
    reports_table = get_stream_table(feed, output_dir, "reports")
    transactions = deduplicate_stream(feed.select("txkey", "cano", "locdt"), "txkey")
    events = union_all(
        [transactions, deduplicate_stream(decided(reports), "report_id")]
    )
    # Write `reports` last so that a replayed micro-batch does not read its own reports back.
    sinks = {
        "labelled": TableSink(
            labelled_table,
            lambda batch: _compute_label_updates(
                batch, labelled_table, reports_table, reporting_days
            ),
        ),
        "reports": TableSink(reports_table, _aggregate_daily_reports),
    }
    return StreamJob(events, output_dir, sinks)


def _aggregate_daily_reports(events: DataFrame) -> DataFrame:
    reports = events.filter(col("report_id").isNotNull())
    return reports.groupBy("txkey", "report_day").agg(
        latest_report().alias("latest"), count("*").alias("reports")
    )


def _compute_label_updates(
    events: DataFrame,
    labelled_table: VersionedTable,
    reports_table: VersionedTable,
    reporting_days: int,
) -> DataFrame:
    """Join new transactions with all reports, and merge new reports into the stored transactions.

    Reads of the stored tables are pruned to the days that can match a new row.
    """
    min_txn_day, min_report_day = map(
        lit, events.agg(F.min("locdt"), F.min("report_day")).first()
    )
    bloom_filter = build_bloom_filter(events, "txkey")
    all_reports = new_reports = _aggregate_daily_reports(events)
    if reports_table.exists():
        stored_reports = reports_table.read(
            col("report_day") >= min_txn_day, bloom_filter
        )
        all_reports = new_reports.unionByName(stored_reports)
    new_transactions = events.filter(col("report_id").isNull()).select(
        "txkey", "cano", "locdt"
    )
    txn_reports = new_transactions.join(all_reports, "txkey", "left")
    if labelled_table.exists():
        candidates = labelled_table.read(
            col("locdt") >= min_report_day.cast("bigint") - reporting_days, bloom_filter
        )
        matched = candidates.join(new_reports.select("txkey"), "txkey", "left_semi")
        report_day = (col("locdt") + col("delay_days")).alias("report_day")
        prior_report_columns = [
            report_day,
            struct(report_day, "report_id", "label").alias("latest"),
            col("report_count").alias("reports"),
        ]
        transactions = matched.select("txkey", "cano", "locdt")
        txn_reports = union_all(
            [
                txn_reports,
                matched.select(*transactions.columns, *prior_report_columns),
                transactions.join(new_reports, "txkey"),
            ]
        )

    is_in_window = (col("report_day").cast("bigint") - col("locdt")).between(
        0, reporting_days
    )
    return (
        txn_reports.groupBy("txkey", "cano", "locdt")
        .agg(
            F.max(when(is_in_window, col("latest"))).alias("verdict"),
            F.sum(when(is_in_window, col("reports"))).alias("reports"),
        )
        .select(
            "txkey",
            "cano",
            "locdt",
            "verdict.label",
            "verdict.report_id",
            (col("verdict.report_day") - col("locdt")).alias("delay_days"),
            zeroifnull("reports").alias("report_count"),
        )
    )
