"""Unpivot columns into rows so that a single aggregation can cover all of them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, posexplode

from cardrisk.functions.values import constant


def stack(
    rows: DataFrame,
    exprs: Mapping[str, str],
    name_col: str,
    value_col: str,
    *id_cols: Column | str,
) -> DataFrame:
    """Unpivot each row into one row per `exprs` entry: its key in `name_col` and its SQL result in `value_col`."""
    stacked_df = rows.select(
        *id_cols,
        posexplode(expr(f"array({', '.join(exprs.values())})")).alias(
            name_col, value_col
        ),
    )
    return stacked_df.withColumn(
        name_col, get(constant(list(exprs), "array<string>"), name_col)
    )
