"""Column and SQL helpers shared by all jobs: null handling, categories, ratios and labels."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    from_json,
    lit,
    signum,
    try_divide,
    when,
)

# Fill value for an undefined gap, such as the one before a card's first transaction.
NO_GAP_SENTINEL = -1

# Category assigned to null values.
MISSING_CATEGORY = "nan"

# Required number format in input files: an optional minus sign, digits, and an optional fractional part.
PLAIN_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks.

    Wide projections are built as SQL strings because each `Column` operation makes several JVM calls, and
    hundreds of them take longer than a small job.
    """
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, treating dots and backticks literally."""
    return col(quoted(name))


def constant(value: list | dict, data_type: str) -> Column:
    """Convert a list or dict of any size to a single literal of the given SQL type."""
    return from_json(lit(json.dumps(value)), data_type)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key."""
    return [expr.alias(name) for name, expr in columns.items()]


def alias_sql_exprs(columns: Mapping[str, str]) -> list[str]:
    """Alias each SQL expression with its key, for use in `selectExpr`."""
    return [f"{expr} AS {quoted(name)}" for name, expr in columns.items()]


def all_not_null(names: Iterable[str]) -> Column:
    """Return whether all of the named columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def finite_or_null_sql(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)"


def parse_number_sql(expr: str, data_type: str = "double") -> str:
    """Return SQL that casts a string matching `PLAIN_NUMBER_PATTERN` to `data_type`, else null. Ints are truncated."""
    digits = f"substring_index({expr}, '.', 1)" if data_type == "int" else expr
    return f"if({expr} RLIKE r'{PLAIN_NUMBER_PATTERN}', try_cast({digits} AS {data_type}), NULL)"


def finite_or_null(name: str) -> Column:
    """Return the column with NaN and infinite values replaced with null."""
    return F.expr(finite_or_null_sql(quoted(name)))


def sum_or_zero(value: Column | str) -> Column:
    """Return an aggregate that sums the non-null values, defaulting to 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def fill_missing_gap(gap: Column) -> Column:
    """Replace a null gap with `NO_GAP_SENTINEL` (-1)."""
    return coalesce(gap, lit(NO_GAP_SENTINEL))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def category_sql(name: str) -> str:
    """Return SQL that casts the column to string and replaces null with `MISSING_CATEGORY`."""
    return f"coalesce(string({quoted(name)}), '{MISSING_CATEGORY}')"


def round_to_six_decimals(value: Column) -> Column:
    """Round to six decimal places, with ties rounded away from zero.

    Plain arithmetic is several times faster than the built-in `round`, which converts through a decimal string.
    Doubles too large to represent six decimal places are returned unchanged.
    """
    scaled = F.abs(value) * 1e6
    return when(
        scaled < 2.0**52, signum(value) * floor(scaled + 0.5) / 1e6
    ).otherwise(value)


def is_labelled() -> Column:
    """Return whether the row is labelled as either fraud or legitimate. Never null."""
    return F.expr("label IS NOT NULL AND label IN (0, 1)")


def is_fraud() -> Column:
    """Return whether the row is labelled as fraud. Never null."""
    return F.expr("label <=> 1")
