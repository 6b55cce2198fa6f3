"""Card, merchant, category and location aggregates of a fixed history, persisted to enrich live transactions."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from cardrisk.features.population import compute_median_amounts
from cardrisk.functions.values import all_not_null
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup_with_bounded_memory
from cardrisk.session import run_concurrently
from cardrisk.sources.lookups import LookupTable
from cardrisk.sources.store import Versions

_PROFILE_KEYS = {
    "cards": ("cano",),
    "card_merchants": ("cano", "mchno"),
    "card_countries": ("cano", "stocn"),
    "categories": ("mcc",),
    "merchants": ("mchno",),
}

# Maps each transaction count feature to its source profile table.
PROFILE_COUNTS = {
    "total_transactions": "cards",
    "card_merchant_count": "card_merchants",
    "card_country_count": "card_countries",
}

_MEDIAN_FEATURE_KEYS = {
    "conam_diff_card": "cano",
    "conam_diff_mcc": "mcc",
    "conam_diff_mchno": "mchno",
}

PROFILE_FEATURES = (*PROFILE_COUNTS, "days_since_history", *_MEDIAN_FEATURE_KEYS)


@dataclass(frozen=True)
class HistoryProfiles:
    """Historical aggregates, with one table per grouping key. Labels are not used."""

    tables: Mapping[str, DataFrame]

    @classmethod
    def of(cls, history: DataFrame) -> "HistoryProfiles":
        by_card, by_category, by_merchant = Groups.several(
            history, [["cano"], ["mcc"], ["mchno"]]
        )
        counts = {
            table: history.dropna(subset=_PROFILE_KEYS[table])
            .groupBy(*_PROFILE_KEYS[table])
            .agg(count("*").alias(name), F.max("locdt").alias("last_day"))
            for name, table in PROFILE_COUNTS.items()
        }
        return cls(
            {
                "cards": counts["cards"].join(
                    compute_median_amounts(by_card), "cano", "left"
                ),
                "card_merchants": counts["card_merchants"].drop("last_day"),
                "card_countries": counts["card_countries"].drop("last_day"),
                "categories": compute_median_amounts(by_category),
                "merchants": compute_median_amounts(by_merchant),
            }
        )

    def save(self, folder: str) -> None:
        """Replace the profiles in `folder` in a single commit."""
        spark = self.tables["cards"].sparkSession
        commit_log = Versions(spark, folder)
        version = commit_log.new_name()
        writers = [
            partial(
                LookupTable.write,
                df,
                commit_log.path(f"{version}/{table}"),
                _PROFILE_KEYS[table],
            )
            for table, df in self.tables.items()
        ]
        written = zip(self.tables, run_concurrently(spark, writers))
        commit_log.commit(
            {
                "name": version,
                "tables": {
                    table: [lookup.buckets, lookup.schema] for table, lookup in written
                },
            }
        )

    def describe(self, transactions: DataFrame) -> DataFrame:
        """Add the `PROFILE_FEATURES`. Counts are 0 for keys missing from the history and null for null keys."""
        enriched_df = transactions
        for table, groups in zip(
            _PROFILE_KEYS, Groups.several(transactions, list(_PROFILE_KEYS.values()))
        ):
            enriched_df = lookup_with_bounded_memory(
                groups, self.tables[table], onto=enriched_df
            )
        return enriched_df.withColumns(
            {
                **{
                    name: when(all_not_null(_PROFILE_KEYS[table]), zeroifnull(name))
                    for name, table in PROFILE_COUNTS.items()
                },
                "days_since_history": col("locdt").cast("bigint") - col("last_day"),
                **{
                    name: col("conam") - col(f"median_conam_per_{key}")
                    for name, key in _MEDIAN_FEATURE_KEYS.items()
                },
            }
        )


class SavedProfiles:
    """Reader for the profiles written by `HistoryProfiles.save`."""

    def __init__(self, spark: SparkSession, folder: str):
        commit_log = Versions(spark, folder)
        commit = commit_log.current()
        self._tables = {
            table: LookupTable(
                spark,
                commit_log.path(f"{commit['name']}/{table}"),
                _PROFILE_KEYS[table],
                buckets,
                schema,
            )
            for table, (buckets, schema) in commit["tables"].items()
        }

    def whole(self) -> HistoryProfiles:
        return HistoryProfiles(
            {name: table.read() for name, table in self._tables.items()}
        )

    def around(self, transactions: DataFrame) -> HistoryProfiles:
        """Return the profiles pruned to the data needed for a small batch of transactions, avoiding a full scan."""
        return HistoryProfiles(
            {name: table.around(transactions) for name, table in self._tables.items()}
        )
