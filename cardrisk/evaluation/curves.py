"""Exact precision-recall and ROC metrics computed from the label counts at each distinct score.

Scores are neither rounded nor binned. Multiple sets of scores, keyed by `scope`, are evaluated in one job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, try_divide

from cardrisk.functions.metrics import f1_score, classification_metrics
from cardrisk.functions.values import is_fraud, alias_columns
from cardrisk.operators.groups import Groups
from cardrisk.operators.windows import GroupSum, SumBefore, add_running_aggregates
from cardrisk.sources.scratch import materialize

OVERALL_SCOPE = "all"


def count_labels_by_score(
    scores_df: DataFrame, scope: Column | None = None
) -> DataFrame:
    """Count fraud (`frauds`) and non-fraud (`others`) labels per `scope` and distinct score (`threshold`)."""
    scoped_df = scores_df.withColumn(
        "scope", lit(OVERALL_SCOPE) if scope is None else scope
    )
    return scoped_df.groupBy("scope", col("score").alias("threshold")).agg(
        count_if(is_fraud()).alias("frauds"), count_if(~is_fraud()).alias("others")
    )


def compute_operating_points(counts_df: DataFrame) -> DataFrame:
    """Add tp, fp, fn and tn to the output of `count_labels_by_score`, flagging scores at or above each threshold.

    `point` is the 1-based rank of the threshold within its scope, in descending order.
    """
    scope_groups = Groups.of(materialize(counts_df), "scope", spread_by=["threshold"])
    fraud_count = col("frauds")
    non_fraud_count = col("others")
    running_sums = {
        "point": SumBefore(lit(1)),
        "tp": SumBefore(fraud_count),
        "fp": SumBefore(non_fraud_count),
    }
    totals = {
        "all_frauds": GroupSum(fraud_count),
        "all_others": GroupSum(non_fraud_count),
    }
    running_df = add_running_aggregates(
        scope_groups, [-col("threshold")], running_sums | totals
    )
    tp = col("tp") + fraud_count
    fp = col("fp") + non_fraud_count
    output_cols = {
        "point": col("point") + 1,
        "tp": tp,
        "fp": fp,
        "fn": col("all_frauds") - tp,
        "tn": col("all_others") - fp,
    }
    return running_df.select(
        "scope", "threshold", fraud_count, non_fraud_count, *alias_columns(output_cols)
    )


def compute_precision_recall(points_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 at one scope's operating points, plus endpoint 0, where nothing is flagged."""
    curve_df = points_df.select(
        "point", "threshold", "tp", "fp", *alias_columns(classification_metrics())
    )
    endpoint = (0, None, 0, 0, 1.0, 0.0, 0.0)
    return curve_df.union(
        points_df.sparkSession.range(1, numPartitions=1).select(*map(lit, endpoint))
    )


def find_best_thresholds(points_df: DataFrame) -> DataFrame:
    """Return the operating point with the highest F1 in each scope, breaking ties by lowest threshold.

    The threshold is tuned with `>=` but predictions use `>`. The `applied_` columns report the results under `>`.
    """
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    best_point = F.max(
        struct(
            f1_score(tp, fp, fn).alias("f1"),
            "point",
            "threshold",
            tp,
            fp,
            fn,
            "frauds",
            "others",
        )
    )
    applied_counts = {
        "applied_tp": tp - col("frauds"),
        "applied_fp": fp - col("others"),
        "applied_fn": fn + col("frauds"),
    }
    return (
        points_df.groupBy("scope")
        .agg(
            best_point.alias("best"),
            F.sum(col("frauds") + col("others")).alias("row_count"),
        )
        .select("scope", "row_count", "best.*")
        .select(
            "scope",
            "row_count",
            "threshold",
            tp,
            fp,
            fn,
            *alias_columns(applied_counts)
        )
        .withColumns(classification_metrics() | classification_metrics("applied_"))
    )


def roc_auc() -> Column:
    """Return an aggregate expression for ROC AUC over the output of `compute_operating_points`.

    AUC is the fraction of (fraud, non-fraud) pairs in which the fraud scores higher, with ties counted as half.
    The result is null if either class is absent.
    """
    concordant_pairs = F.sum(col("frauds") * (col("tn") + col("others") / 2))
    return try_divide(
        concordant_pairs, F.sum("frauds").cast("double") * F.sum("others")
    )


def compute_ranking_metrics(points_df: DataFrame) -> DataFrame:
    """Compute ROC AUC and average precision for each scope."""
    precision = col("tp") / (col("tp") + col("fp"))
    return points_df.groupBy("scope").agg(
        F.sum(col("frauds") + col("others")).alias("row_count"),
        F.sum("frauds").alias("fraud_count"),
        roc_auc().alias("roc_auc"),
        try_divide(F.sum(col("frauds") * precision), F.sum("frauds")).alias(
            "average_precision"
        ),
    )
