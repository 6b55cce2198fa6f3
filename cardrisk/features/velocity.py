"""Card velocity features over the trailing hour and day at each transaction.

A sliding window recomputes its frame for every row, which is quadratic for high-volume cards. Instead, time is
split into buckets of the window length. Each trailing window is a prefix of the current bucket plus a suffix of
the previous one, so it can be computed from two running sums without subtracting amounts from each other.
Events are pre-aggregated per card and second, so no window partition exceeds 86,400 rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    stack,
    when,
    zeroifnull,
)

from cardrisk.functions.clock import DAY_SECONDS, HOUR_SECONDS, event_second
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup, union_all

_VELOCITY_METRICS = {
    "count_1h": ("uses", HOUR_SECONDS),
    "count_24h": ("uses", DAY_SECONDS),
    "amount_1h": ("spent", HOUR_SECONDS),
    "amount_24h": ("spent", DAY_SECONDS),
    "merchants_24h": ("merchants", DAY_SECONDS),
}


def compute_velocity_features(history: DataFrame) -> DataFrame:
    """Compute the card's trailing transaction count and spend (1h, 24h) and distinct merchants (24h) per transaction.

    A window covers (t - length, t], including all transactions in the same second. Rows without a card or an
    event time get nulls and do not contribute to other rows.
    """
    transactions = history.select(
        "txkey", "cano", "mchno", "conam", event_second().alias("second")
    )
    timed_df = transactions.dropna(subset=["cano", "second"])
    events = union_all(
        [_build_transaction_events(timed_df), _build_merchant_events(timed_df)]
    )

    measure_delays = dict.fromkeys(
        (measure, delay)
        for measure, window_seconds in _VELOCITY_METRICS.values()
        for delay in (0, window_seconds)
    )
    per_second_df = events.groupBy("cano", "second").agg(
        *[
            F.sum(when(col("delay") == delay, col(measure))).alias(f"{measure}_{delay}")
            for measure, delay in measure_delays
        ]
    )
    hour = _bucket_start(HOUR_SECONDS)
    bucket_cols = {
        "day": _bucket_start(DAY_SECONDS),
        "hour": hour,
        "hour_reversed": -hour,
        "second_reversed": -col("second"),
    }
    velocity_df = (
        per_second_df.withColumns(bucket_cols)
        .repartition("cano", "day")
        .withColumns(_bucket_running_sums(reverse=True))
        .filter(col("uses_0").isNotNull())
        .withColumns(
            {
                name: col(name) + running_sum
                for name, running_sum in _bucket_running_sums(reverse=False).items()
            }
        )
        .select("cano", "second", *_VELOCITY_METRICS)
    )
    return lookup(Groups.of(transactions, "cano", "second"), velocity_df).select(
        "txkey", *_VELOCITY_METRICS
    )


def _bucket_start(bucket_seconds: int) -> Column:
    return col("second") - pmod("second", lit(bucket_seconds))


def _explode_delays(rows: DataFrame, *delays: int) -> DataFrame:
    """Emit a time-shifted copy of each row per delay, marking when the row expires from a window of that length."""
    exploded_df = rows.withColumn("delay", explode(lit(list(delays))))
    return exploded_df.withColumn("second", col("second") + col("delay"))


def _build_transaction_events(timed_df: DataFrame) -> DataFrame:
    events = timed_df.select(
        "cano", "second", lit(1).alias("uses"), col("conam").alias("spent")
    )
    return _explode_delays(events, 0, HOUR_SECONDS, DAY_SECONDS)


def _build_merchant_events(timed_df: DataFrame) -> DataFrame:
    """Build the entry and expiry events for the distinct merchant count.

    A merchant counts from the card's first visit of the day onward. Before that, it counts until the previous
    day's last visit expires.
    """
    visits = _explode_delays(timed_df.filter(col("mchno").isNotNull()), 0, DAY_SECONDS)
    is_same_day = col("delay") == 0
    daily_df = visits.groupBy("cano", "mchno", _bucket_start(DAY_SECONDS)).agg(
        F.min(when(is_same_day, col("second"))).alias("enters"),
        F.max(when(~is_same_day, col("second"))).alias("leaves"),
    )
    expiry_second = when(col("leaves").isNotNull(), least("leaves", "enters"))
    stacked_events = stack(
        lit(2), lit(0), "enters", lit(DAY_SECONDS), expiry_second
    ).alias("delay", "second")
    return daily_df.select("cano", lit(1).alias("merchants"), stacked_events).filter(
        col("second").isNotNull()
    )


def _bucket_running_sums(reverse: bool) -> dict[str, Column]:
    """Return each metric's running sum within its bucket or, if `reverse`, the sum of the bucket's later expiry events.

    The hourly and daily windows use the same ordering, so they share a single sort.
    """
    hour, second = (
        ("hour_reversed", "second_reversed") if reverse else ("hour", "second")
    )
    window_specs = {
        HOUR_SECONDS: Window.partitionBy("cano", "day", hour).orderBy(second),
        DAY_SECONDS: Window.partitionBy("cano", "day").orderBy(hour, second),
    }
    sums = {}
    for name, (measure, window_seconds) in _VELOCITY_METRICS.items():
        value_col, frame_end = (
            (f"{measure}_{window_seconds}", -1) if reverse else (f"{measure}_0", 0)
        )
        sums[name] = zeroifnull(
            F.sum(value_col).over(
                window_specs[window_seconds].rowsBetween(
                    Window.unboundedPreceding, frame_end
                )
            )
        )
    return sums
