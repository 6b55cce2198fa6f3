"""Selection and type conversion of the feature table columns used as model inputs."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cardrisk.functions.values import (
    category_sql,
    finite_or_null_sql,
    is_labelled,
    alias_sql_exprs,
    quoted,
)
from cardrisk.modeling.extras import add_extra_columns, header_to_input_name
from cardrisk.schema import FEATURES, LAST_LABELLED_BATCH

# Columns treated as categorical rather than numeric.
CATEGORICAL_INPUTS = (
    "contp",
    "etymd",
    "mcc",
    "ecfg",
    "stocn",
    "scity",
    "insfg",
    "mchno",
    "acqic",
    "stscd",
    "hcefg",
    "csmcu",
    "flg_3dsmk",
    "hour",
)

# Excluded because a card's active span reflects the history's cutoff date more than the card's behaviour.
_SPAN_FEATURES = ("first_use_date", "last_use_date", "days_active")

NUMERIC_INPUTS = (
    "locdt",
    "loctm",
    "conam",
    *(name for name in FEATURES if name not in _SPAN_FEATURES + CATEGORICAL_INPUTS),
)

# Class weight of a fraudulent transaction relative to a legitimate one.
FRAUD_WEIGHT = 9.35

# Maximum number of columns in a feature cross.
MAX_CROSS_COLUMNS = 10


@dataclass(frozen=True)
class ModelInputs:
    """Names of the model's inputs. A categorical name such as `mcc+stocn` denotes a feature cross."""

    categorical: tuple[str, ...] = CATEGORICAL_INPUTS
    numeric: tuple[str, ...] = NUMERIC_INPUTS

    @property
    def names(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    def without(self, excluded: Iterable[str]) -> "ModelInputs":
        excluded = set(excluded)
        return ModelInputs(
            *(
                tuple(name for name in names if name not in excluded)
                for names in (self.categorical, self.numeric)
            )
        )

    def with_crosses(self, crosses: Iterable[Sequence[str]]) -> "ModelInputs":
        """Add feature crosses of categorical columns so that the model can use their interactions."""
        crosses = list(crosses)
        if not all(1 <= len(cross) <= MAX_CROSS_COLUMNS for cross in crosses):
            raise ValueError(f"a combination has 1 to {MAX_CROSS_COLUMNS} columns")
        return replace(
            self,
            categorical=tuple(
                dict.fromkeys([*self.categorical, *map("+".join, crosses)])
            ),
        )

    def with_extras(self, is_numeric: Mapping[str, bool]) -> "ModelInputs":
        """Add the extra columns of ingested files, given a mapping from header to whether the column is numeric."""
        return ModelInputs(
            self.categorical
            + tuple(
                header_to_input_name(header)
                for header in is_numeric
                if not is_numeric[header]
            ),
            self.numeric
            + tuple(
                header_to_input_name(header)
                for header in is_numeric
                if is_numeric[header]
            ),
        )

    def select(self, features_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select `passthrough_cols`, then the categorical inputs as strings and the numeric ones as finite doubles."""
        categorical_cols = {
            part for name in self.categorical for part in name.split("+")
        }
        features_df = add_extra_columns(
            add_extra_columns(features_df, categorical_cols, as_numbers=False),
            self.numeric,
            as_numbers=True,
        )
        if missing_cols := sorted(
            categorical_cols.union(self.numeric) - set(features_df.columns)
        ):
            raise ValueError(
                f"the feature table lacks these model inputs: {', '.join(missing_cols)}"
            )
        exprs = {name: _category_expr(name) for name in self.categorical}
        exprs |= {
            name: finite_or_null_sql(f"try_cast({quoted(name)} AS double)")
            for name in self.numeric
        }
        return features_df.selectExpr(*passthrough_cols, *alias_sql_exprs(exprs))


def _category_expr(name: str) -> str:
    """Return SQL for a categorical input. Crosses are serialized as JSON arrays to avoid delimiter collisions."""
    parts = [category_sql(part) for part in name.split("+")]
    return f"to_json(array({', '.join(parts)}))" if len(parts) > 1 else parts[0]


def class_weight(fraud_weight: float = FRAUD_WEIGHT) -> Column:
    """Return each row's training weight, or null if it has no valid label."""
    return when(col("label") == 1, float(fraud_weight)).when(col("label") == 0, 1.0)


def is_training_row() -> Column:
    """Return a predicate that matches labelled rows in labelled batches."""
    return (col("batch") <= LAST_LABELLED_BATCH) & is_labelled()
