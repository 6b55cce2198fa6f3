"""Minimum covariance determinant (MCD) estimates for many groups of points at once, with built-in functions only.

The MCD is the mean and covariance of the fixed-size subset of a group's points whose covariance has the lowest
determinant, which makes it robust to outliers. A *concentration step* (C-step) refits on the points nearest to the
current estimate and never increases the determinant (Rousseeuw and Van Driessen, 1999).

1. Each group has two initial estimates: its mean and covariance, and its medians and quartiles (Olive, 2004).
2. C-steps run for all groups and initial estimates together until the determinants converge. Instead of sorting
   points, a step aggregates them into narrow distance bins and selects the nearest bins, weighting the last one
   fractionally. Only aggregates are shuffled, so a group of any size is distributed across all tasks.
3. The estimate with the lower determinant is selected and refitted on all of its inliers.

The covariance is regularized by adding a squared *floor* to each variance (Boudt et al., 2020). Without it, a
coordinate in which most points are equal would make the determinant 0 and every other point an outlier.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    greatest,
    least,
    lit,
    log2,
    min_by,
    struct,
)

from cardrisk.llm.corpus import freeing_shuffles
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup
from cardrisk.sources.scratch import materialize

# Broadcast up to this many estimates (under 1 KB each). Above that, use a join that salts large groups.
MOST_BROADCAST_ESTIMATES = 20_000

_DISTANCE_BINS_PER_DOUBLING = 16
_MIN_GAIN = 0.01
_INLIER_QUANTILE = 0.975
_NORMAL_IQR = 1.349
# Sums of multiples of a power of two are exact, so the estimates do not depend on the order of the points.
_QUANTIZATION_SCALE = 1024


def fit_mcd(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    most_steps: int = 30,
) -> DataFrame:
    """Fit the MCD for each `group` and return its `size` and `estimate`.

    Each input `point` must be an array of finite numbers. An estimate contains the `centre`, the `precision` (the
    inverse covariance in row-major order) and the covariance's `log_det`. `support` is the fraction of each group
    assumed to be inliers.
    """
    if not 0.5 <= support < 1 or min(floors) <= 0 or most_steps < 1:
        raise ValueError(
            "support must be from 0.5 to below 1, and the floors and most_steps positive"
        )
    quantized_sql = ", ".join(
        f"rint(point[{i}] * {_QUANTIZATION_SCALE}) / {_QUANTIZATION_SCALE}"
        for i in range(len(floors))
    )
    with freeing_shuffles(points.sparkSession):
        points = materialize(
            points.selectExpr("group", f"array({quantized_sql}) AS point")
        )
        groups = Groups.of(points, "group", spread_by=["point"])
        active_df, step_results = (
            materialize(_compute_initial_estimates(points, floors)),
            [],
        )
        for _ in range(most_steps):
            step_results.append(
                materialize(
                    _run_concentration_step(
                        join_estimates(groups, active_df), floors, support
                    )
                )
            )
            active_df = step_results[-1].filter(col("gain") > _MIN_GAIN)
            if active_df.isEmpty():
                break
        best_estimate = min_by(
            "estimate", struct("estimate.log_det", "estimate.centre")
        ).alias("estimate")
        best_df = materialize(
            reduce(DataFrame.union, step_results)
            .groupBy("group", "size")
            .agg(best_estimate)
        )

        inlier_threshold = chi_square_quantile(_INLIER_QUANTILE, len(floors))
        inliers_df = join_estimates(groups, best_df).filter(
            squared_mahalanobis_distance(len(floors)) <= inlier_threshold
        )
        sums_df = inliers_df.groupBy("group", "size").agg(
            *_sum_terms(_moment_terms(len(floors)))
        )
        return materialize(
            _add_estimate(sums_df, floors, _INLIER_QUANTILE).select(
                "group", "size", "estimate"
            )
        )


def join_estimates(
    groups: Groups, estimates: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join grouped rows to a materialized table with a few estimates per group, broadcasting it if small enough."""
    if estimates.count() <= MOST_BROADCAST_ESTIMATES:
        return groups.rows.join(broadcast(estimates), list(groups.keys), how)
    return lookup(groups, estimates, how=how)


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of a row's `point` from its `estimate`."""
    deviations = [f"(point[{i}] - estimate.centre[{i}])" for i in range(dimensions)]
    terms = [
        f"{1 if i == j else 2} * estimate.precision[{i * dimensions + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    ]
    return expr(" + ".join(terms))


def chi_square_cdf(limit: float, degrees: int) -> float:
    """Evaluate the chi-square CDF at a positive `limit`, using the series for the incomplete gamma function."""
    shape, total = degrees / 2, 0.0
    for k in count():
        term = math.exp(
            (shape + k) * math.log(limit / 2) - limit / 2 - math.lgamma(shape + k + 1)
        )
        total += term
        if k > limit and term < 1e-17:
            return total


def chi_square_quantile(share: float, degrees: int) -> float:
    """Return the chi-square quantile: the squared distance containing `share` of normally distributed points."""
    if not 0 < share < 1:
        raise ValueError("a share must lie strictly between 0 and 1")
    low, high = 0.0, 10.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def _compute_initial_estimates(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Return two initial estimates per group.

    Neither is fitted to a subset yet, so `log_det` is infinite and the first step always counts as an improvement.
    """
    dimensions = range(len(floors))
    quartiles = [
        expr(f"percentile(point[{i}], array(0.25, 0.5, 0.75)) AS quartiles_{i}")
        for i in dimensions
    ]
    summary_df = _add_estimate(
        points.groupBy("group").agg(
            *_sum_terms(_moment_terms(len(floors))), *quartiles
        ),
        floors,
        share=1,
    )

    variances = [
        f"pow((quartiles_{i}[2] - quartiles_{i}[0]) / {_NORMAL_IQR}D, 2) + {floor**2}D"
        for i, floor in enumerate(floors)
    ]
    medians = ", ".join(f"quartiles_{i}[1]" for i in dimensions)
    diagonal_precision = ", ".join(
        f"1 / ({variances[i]})" if i == j else "0D"
        for i in dimensions
        for j in dimensions
    )
    initial_estimates = [
        ("estimate.centre", "estimate.precision"),
        (f"array({medians})", f"array({diagonal_precision})"),
    ]
    estimates_sql = ", ".join(
        f"struct({centre} AS centre, {precision} AS precision, double('inf') AS log_det)"
        for centre, precision in initial_estimates
    )
    return summary_df.selectExpr(
        "group",
        "bigint(n) AS size",
        f"posexplode(array({estimates_sql})) AS (start, estimate)",
    )


def _run_concentration_step(
    points: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Run one C-step per `group` and `start`, returning the new `estimate` and its `gain` (decrease in `log_det`)."""
    moments = _moment_terms(len(floors))
    group_cols = ["group", "start", "size", "log_det"]
    distance_bin = F.floor(
        log2(greatest(squared_mahalanobis_distance(len(floors)), lit(2.0**-10)))
        * _DISTANCE_BINS_PER_DOUBLING
    )
    binned_df = points.withColumns(
        {"ring": distance_bin, "log_det": col("estimate.log_det")}
    )
    bin_sums_df = binned_df.groupBy(*group_cols, "ring").agg(*_sum_terms(moments))

    preceding_count = F.sum("n").over(
        Window.partitionBy("group", "start").orderBy("ring")
    ) - col("n")
    bin_weight = least(
        (ceil(support * col("size")) - preceding_count) / col("n"), lit(1.0)
    )
    selected_bins_df = bin_sums_df.withColumn("taken", bin_weight).filter("taken > 0")
    sums_df = selected_bins_df.groupBy(*group_cols).agg(
        *_sum_terms({name: f"taken * {name}" for name in moments})
    )
    gain_sql = "log_det - estimate.log_det AS gain"
    return _add_estimate(sums_df, floors, support).selectExpr(
        "group", "start", "size", "estimate", gain_sql
    )


def _moment_terms(dimensions: int) -> dict[str, str]:
    """Return the per-point SQL terms to sum for a mean and covariance, keyed by output column name."""
    pairs = combinations_with_replacement(range(dimensions), 2)
    first_moments = {f"sum_{i}": f"point[{i}]" for i in range(dimensions)}
    return (
        {"n": "1D"}
        | first_moments
        | {f"sum_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs}
    )


def _sum_terms(terms: dict[str, str]) -> list[Column]:
    return [expr(f"sum({term}) AS {name}") for name, term in terms.items()]


def _add_estimate(
    sums_df: DataFrame, floors: Sequence[float], share: float
) -> DataFrame:
    """Add an `estimate` column computed from the summed `_moment_terms` of the nearest `share` of the points.

    The covariance is scaled by a consistency factor that corrects for truncating a normal distribution. It is
    inverted with the sweep operator, and its determinant is the product of the pivots.
    """
    n_dims = len(floors)
    consistency_factor = (
        share / chi_square_cdf(chi_square_quantile(share, n_dims), n_dims + 2)
        if share < 1
        else 1.0
    )
    covariance = [
        f"{consistency_factor}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n + {floors[i] ** 2 * (i == j)}D"
        for i in range(n_dims)
        for j in range(n_dims)
    ]
    row = f"int(at div {n_dims})"
    column = f"at % {n_dims}"
    pivot, row_entry, column_entry = (
        f"state.cells[{i} * {n_dims} + {j}]"
        for i, j in (("k", "k"), (row, "k"), ("k", column))
    )
    sweep_sql = f"""transform(state.cells, (cell, at) -> CASE
        WHEN {row} = k AND {column} = k THEN -1 / {pivot}
        WHEN {row} = k OR {column} = k THEN cell / {pivot}
        ELSE cell - {row_entry} * {column_entry} / {pivot} END)"""
    centre = ", ".join(f"sum_{i} / n" for i in range(n_dims))
    estimate_sql = f"""aggregate(
        sequence(0, {n_dims - 1}),
        struct(array({", ".join(covariance)}) AS cells, 0D AS log_det),
        (state, k) -> struct({sweep_sql} AS cells, state.log_det + ln({pivot}) AS log_det),
        state -> struct(
            array({centre}) AS centre, transform(state.cells, cell -> -cell) AS precision, state.log_det AS log_det))"""
    return sums_df.withColumn("estimate", expr(estimate_sql))
