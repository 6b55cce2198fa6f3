"""Population-level features computed across all cards: median amounts and location familiarity scores."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup_with_bounded_memory, union_all
from cardrisk.operators.medians import group_medians

# Maps each location type to its source column.
LOCATION_COLUMNS = {"city": "scity", "country": "stocn"}

Bounds = tuple[int | None, int | None]


def compute_median_amounts(groups: Groups) -> DataFrame:
    """Compute the exact median amount per group, such as category or merchant."""
    (key,) = groups.keys
    return group_medians(groups, "conam").select(
        key, col("median").alias(f"median_conam_per_{key}")
    )


def add_median_distance(
    rows: DataFrame, groups: Groups, medians: DataFrame
) -> DataFrame:
    """Join the output of `compute_median_amounts` and add each amount's signed difference from its group median."""
    (key,) = groups.keys
    distance = col("conam") - col(f"median_conam_per_{key}")
    return lookup_with_bounded_memory(groups, medians, onto=rows).withColumn(
        f"conam_diff_{key}", distance
    )


def count_by_location(transactions: DataFrame) -> DataFrame:
    """Count transactions (`txn_count`) per card, location type (`kind`: city or country) and location (`place`)."""
    return union_all(
        transactions.dropna(subset=["cano", location_col])
        .groupBy(lit(kind).alias("kind"), "cano", col(location_col).alias("place"))
        .agg(count("*").alias("txn_count"))
        for kind, location_col in LOCATION_COLUMNS.items()
    )


def place_bounds(counts: DataFrame) -> dict[str, Bounds]:
    """Return the min and max of the `count_by_location` counts per location type, across all cards."""
    bound_rows = (
        counts.groupBy("kind").agg(F.min("txn_count"), F.max("txn_count")).collect()
    )
    return dict.fromkeys(LOCATION_COLUMNS, (None, None)) | {
        kind: (low, high) for kind, low, high in bound_rows
    }


def scale_to_percent(value: Column, bounds: Bounds) -> Column:
    """Min-max scale the value to the range 0 to 100. Returns null if the bounds are equal."""
    low, high = (lit(bound).cast("double") for bound in bounds)
    return try_divide(value - low, high - low) * 100


def add_place_scores(rows: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Add familiarity scores by min-max scaling `city_count` and `country_count`."""
    return rows.withColumns(
        {
            f"{kind}_score": scale_to_percent(col(f"{kind}_count"), bounds[kind])
            for kind in LOCATION_COLUMNS
        }
    )


def scale_location_counts(counts: DataFrame) -> DataFrame:
    """Add the familiarity `score` to the materialized output of `count_by_location`."""
    score_exprs = [
        when(col("kind") == kind, scale_to_percent(col("txn_count"), bounds))
        for kind, bounds in place_bounds(counts).items()
    ]
    return counts.withColumn("score", coalesce(*score_exprs))
