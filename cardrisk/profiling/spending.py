"""Card spending profiles and fraud rate breakdowns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    stddev_samp,
    when,
)

from cardrisk.features.shares import compute_card_shares
from cardrisk.functions.clock import hour_of_day
from cardrisk.functions.values import category_sql, is_fraud, is_labelled
from cardrisk.modeling.inputs import is_training_row
from cardrisk.operators.groups import Groups
from cardrisk.operators.reshape import stack
from cardrisk.operators.windows import add_group_aggregates
from cardrisk.schema import LAST_LABELLED_BATCH

# Sentinel hour for rows without a valid time of day.
UNKNOWN_HOUR = -1

# Range of `ratio_change` values shown in the scatter plot.
SHARE_CHANGE_PLOT_RANGE = (-10, 80)


def build_spend_profile(history: DataFrame, dimension: str) -> DataFrame:
    """Compute transaction count, within-card share, and amount total and stddev per card and `dimension` value."""
    card_groups = Groups.of(history.filter(col("cano").isNotNull()), "cano")
    stats_df = (
        card_groups.gathered()
        .groupBy("cano", dimension)
        .agg(
            count("*").alias("txn_count"),
            F.sum("conam").alias("total_amount"),
            stddev_samp("conam").alias("std_amount"),
        )
    )
    share = col("txn_count") / col("card_rows")
    return (
        add_group_aggregates(
            card_groups.over(stats_df, spread_by=[dimension]),
            {"card_rows": F.sum("txn_count")},
        )
        .filter(col(dimension).isNotNull())
        .select(
            "cano",
            dimension,
            "txn_count",
            share.alias("share"),
            "total_amount",
            "std_amount",
        )
    )


def compute_hourly_fraud_rate(history: DataFrame) -> DataFrame:
    """Compute the fraud rate of labelled transactions by hour of day."""
    return (
        history.filter(is_labelled())
        .groupBy(coalesce(hour_of_day(), lit(UNKNOWN_HOUR)).alias("hour"))
        .agg(count("*").alias("txn_count"), count_if(is_fraud()).alias("fraud_count"))
        .withColumn("fraud_rate", col("fraud_count") / col("txn_count"))
    )


def compute_category_fraud_rate(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the training fraud rate for each value of `columns` and flag scoring values unseen in training."""
    flag_cols = [
        is_training_row().alias("training"),
        is_fraud().alias("fraud"),
        (col("batch") > LAST_LABELLED_BATCH).alias("scoring"),
    ]
    return (
        stack(
            rows,
            {name: category_sql(name) for name in columns},
            "column_name",
            "category",
            *flag_cols
        )
        .groupBy("column_name", "category")
        .agg(
            count_if("training").alias("train_count"),
            count_if(col("training") & col("fraud")).alias("fraud_count"),
            avg(when(col("training"), col("fraud").cast("int"))).alias("fraud_rate"),
            count_if("scoring").alias("scoring_count"),
        )
        .withColumn("unseen", (col("scoring_count") > 0) & (col("train_count") == 0))
    )


def compute_share_change_points(history: DataFrame) -> DataFrame:
    """Return scatter plot points of card share change against the label, one per cardholder, card and label."""
    label_counts = array(*[count_if(col("label") == label) for label in (0, 1)]).alias(
        "label_counts"
    )
    return (
        compute_card_shares(Groups.of(history, "chid"), label_counts)
        .filter(col("ratio_change").isNotNull())
        .select("*", posexplode("label_counts").alias("label", "row_count"))
        .filter(col("row_count") > 0)
        .select("chid", "cano", "label", "ratio_change", "row_count")
        .withColumn("in_view", col("ratio_change").between(*SHARE_CHANGE_PLOT_RANGE))
    )
