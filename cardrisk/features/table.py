"""The full feature table: every transaction with all 29 behavioural features.

Features are computed over the full history, including later and unlabelled rows, but never use labels. They are
not point-in-time, so existing rows change when a batch is added. See `point_in_time` for features that do not.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardrisk.features.cards import compute_card_features
from cardrisk.features.population import (
    Bounds,
    add_median_distance,
    add_place_scores,
    compute_median_amounts,
    place_bounds,
    count_by_location,
)
from cardrisk.features.shares import (
    CUTOFF_DAY,
    compute_card_shares,
    select_share_features,
)
from cardrisk.functions.clock import (
    require_valid_clock,
    is_valid_clock,
    format_clock,
    hour_of_day,
    seconds_of_day,
)
from cardrisk.functions.values import alias_sql_exprs, quoted
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup_with_bounded_memory
from cardrisk.schema import FEATURES
from cardrisk.session import run_concurrently
from cardrisk.sources.scratch import with_size_estimate


@dataclass(frozen=True)
class FeatureSettings:
    """`cutoff_day` is the last day of the earlier card share period. `merchant_count_from_mcc` replaces the two
    merchant frequency features with the category ones, for compatibility with models trained on such tables.
    """

    cutoff_day: int = CUTOFF_DAY
    merchant_count_from_mcc: bool = False


@dataclass(frozen=True)
class HistoryGroups:
    """The groupings of the transaction history required by the features, computed in a single pass."""

    cards: Groups
    holders: Groups
    holder_cards: Groups
    categories: Groups
    merchants: Groups

    @classmethod
    def of(cls, history: DataFrame) -> "HistoryGroups":
        return cls(
            *Groups.several(
                history, [["cano"], ["chid"], ["chid", "cano"], ["mcc"], ["mchno"]]
            )
        )


def add_clock_features(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Format `loctm` as a zero-padded HHMMSS string and add `clock_ok`, `hour` and `loctm_seconds`.

    A missing or invalid time yields nulls, or fails the job if `strict` is set.
    """
    if strict:
        rows = rows.withColumn("loctm", require_valid_clock())
    return rows.withColumns(
        {
            "clock_ok": is_valid_clock(),
            "hour": hour_of_day(),
            "loctm_seconds": seconds_of_day(),
            "loctm": format_clock(),
        }
    )


@dataclass(frozen=True)
class Population:
    """Cross-card statistics required by the features, held as narrow aggregates of the base history."""

    shares: DataFrame
    category_medians: DataFrame
    merchant_medians: DataFrame
    place_bounds: Mapping[str, Bounds]

    @classmethod
    def of(cls, groups: HistoryGroups, settings: FeatureSettings) -> "Population":
        tasks = [
            lambda: with_size_estimate(
                select_share_features(
                    compute_card_shares(groups.holders, cutoff_day=settings.cutoff_day)
                )
            ),
            lambda: with_size_estimate(compute_median_amounts(groups.categories)),
            lambda: with_size_estimate(compute_median_amounts(groups.merchants)),
            lambda: place_bounds(count_by_location(groups.cards.rows)),
        ]
        return cls(*run_concurrently(groups.cards.rows.sparkSession, tasks))

    def complete(
        self, rows: DataFrame, groups: HistoryGroups, settings: FeatureSettings
    ) -> DataFrame:
        """Add the remaining features to the output of `compute_card_features`, with card shares already joined."""
        if settings.merchant_count_from_mcc:
            rows = rows.withColumns(
                {
                    f"mchno_{suffix}": col(f"mcc_{suffix}")
                    for suffix in ("count_per_cano", "freq_ratio")
                }
            )
        return (
            rows.transform(
                add_median_distance, groups.categories, self.category_medians
            )
            .transform(add_median_distance, groups.merchants, self.merchant_medians)
            .transform(add_place_scores, self.place_bounds)
            .transform(add_clock_features)
        )


def derive_features(
    history: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    flags: Mapping[str, DataFrame] | None = None,
    detail_tables: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return the history columns, with `loctm` as a string, followed by the 29 features.

    `history` must have cleaned amounts and a unique `txkey`. Each entry in `flags` adds a boolean column indicating
    whether the txkey appears in that table. `detail_tables` must have at most one row per txkey; their other columns
    are appended. Regardless of the size of these and the other lookup tables, the wide rows are shuffled once by card
    and at most once more by merchant.
    """
    groups, flags = HistoryGroups.of(history), flags or {}

    def build_flag_lookup(name: str) -> DataFrame:
        keys_df = history.select("cano", "chid", "txkey", lit(True).alias(name))
        return with_size_estimate(
            lookup_with_bounded_memory(
                groups.cards.singly(),
                flags[name].select("txkey").distinct(),
                keys_df,
                "left_semi",
            )
        )

    def build_detail_lookup(table: DataFrame) -> DataFrame:
        keys_df = history.select("cano", "chid", "txkey")
        return with_size_estimate(
            lookup_with_bounded_memory(
                groups.cards.singly(), table, keys_df, "inner"
            ).distinct()
        )

    tasks = [
        partial(Population.of, groups, settings),
        *[partial(build_flag_lookup, name) for name in flags],
    ]
    tasks += [partial(build_detail_lookup, table) for table in detail_tables]
    population, *txn_lookups = run_concurrently(history.sparkSession, tasks)
    lookups = [
        *[(lookup_df, ["chid", "txkey"]) for lookup_df in txn_lookups],
        (population.shares, ["chid"]),
    ]
    features_df = population.complete(
        compute_card_features(groups.cards, lookups), groups, settings
    )
    flag_exprs = {name: f"{quoted(name)} IS NOT NULL" for name in flags}
    detail_cols = [
        quoted(name)
        for table in detail_tables
        for name in table.columns
        if name != "txkey"
    ]
    return features_df.selectExpr(
        *map(quoted, history.columns),
        *FEATURES,
        *alias_sql_exprs(flag_exprs),
        *detail_cols,
    )
