"""Sessionization: merge each group's time intervals into sessions separated by inactivity gaps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from cardrisk.operators.groups import Groups
from cardrisk.operators.windows import MaxBefore, add_running_aggregates


def add_session_start(
    intervals: Groups, start_col: str, end_col: str, session_gap: int, output_col: str
) -> DataFrame:
    """Add the session start time to each interval. A gap of `session_gap` or more starts a new session.

    For point events, pass the same column as `start_col` and `end_col`.
    """
    order = [col(column) for column in (start_col, *intervals.spread_by)]
    with_prior_end = add_running_aggregates(
        intervals, order, {"_reach": MaxBefore(col(end_col))}
    )
    continues_session = col(start_col) - col("_reach") < session_gap
    new_session_start = when(~continues_session.eqNullSafe(True), col(start_col))
    sessionized_df = add_running_aggregates(
        intervals.over(with_prior_end),
        order,
        {output_col: MaxBefore(new_session_start)},
    )
    return sessionized_df.withColumn(
        output_col, coalesce(new_session_start, output_col)
    ).drop("_reach")
