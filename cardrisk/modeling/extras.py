"""Model inputs from additional source file columns, which ingestion stores in the `extra` map column.

Headers are arbitrary, case-sensitive strings. The input name is `extra_` followed by the header, with each
character outside a-z and 0-9 escaped as its hexadecimal code point between underscores.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every, explode, expr, lit, try_element_at

from cardrisk.functions.values import PLAIN_NUMBER_PATTERN, parse_number_sql
from cardrisk.schema import FEATURES

MAX_EXTRA_COLUMNS = 2_000

_PREFIX = "extra_"


def header_to_input_name(header: str) -> str:
    return _PREFIX + re.sub("[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", header)


def infer_extra_columns(rows: DataFrame) -> dict[str, bool]:
    """Map each extra header, in code point order, to whether all its non-null values are numeric."""
    entries_df = rows.select(explode("extra").alias("header", "value")).filter(
        ~col("header").isin("", *FEATURES)
    )
    is_number = col("value").isNull() | col("value").rlike(PLAIN_NUMBER_PATTERN)
    numeric_flags = (
        entries_df.groupBy("header").agg(every(is_number)).take(MAX_EXTRA_COLUMNS + 1)
    )
    if len(numeric_flags) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"the files have more than {MAX_EXTRA_COLUMNS} different extra columns"
        )
    return dict(sorted(numeric_flags))


def add_extra_columns(
    rows: DataFrame, names: Iterable[str], as_numbers: bool
) -> DataFrame:
    """Add a column for each name that refers to a key of `extra`. Missing and unparseable values become null."""
    extra_cols = [
        name for name in names if name.startswith(_PREFIX) and name not in rows.columns
    ]
    if not extra_cols or "extra" not in rows.columns:
        return rows
    rows = rows.withColumns(
        {
            name: try_element_at("extra", lit(_input_name_to_header(name)))
            for name in extra_cols
        }
    )
    return (
        rows.withColumns({name: expr(parse_number_sql(name)) for name in extra_cols})
        if as_numbers
        else rows
    )


def _input_name_to_header(name: str) -> str:
    return re.sub(
        "_([0-9a-f]+)_",
        lambda match: chr(int(match[1], 16)),
        name.removeprefix(_PREFIX),
    )
