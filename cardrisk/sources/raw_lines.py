"""Parse untrusted CSV files, validating each line against the header of its own file.

Spark's CSV reader is lenient with malformed quotes and applies one header to multiple files. These lines must
be validated strictly and preserved verbatim, so they are read as text and split with built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    split,
    struct,
    transform,
    when,
)

from cardrisk.functions.clock import is_valid_clock
from cardrisk.functions.values import constant, alias_sql_exprs, parse_number_sql
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup, apply_bloom_filter
from cardrisk.operators.windows import add_group_aggregates
from cardrisk.schema import LABELLED_TYPES
from cardrisk.sources.csv_files import LINE_ORIGIN, number_lines
from cardrisk.sources.files import escape_glob, file_url_to_path
from cardrisk.sources.scratch import materialize, with_size_estimate
from cardrisk.sources.tables import clean_amounts

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive quantifiers
# prevent backtracking and stack overflows on long lines.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


def read_lines(files_df: DataFrame) -> DataFrame:
    """Read the files in `files_df` (`path`, `file_id`) into rows of `file_id`, `line_no` and `line_text`.

    The paths are collected to the driver, so the number of files must be bounded.
    """
    paths = [escape_glob(file.path) for file in files_df.select("path").collect()]
    lines_df = materialize(
        files_df.sparkSession.read.text(paths).selectExpr("value", *LINE_ORIGIN)
    )
    path_groups = Groups.of(
        lines_df.withColumn("path", file_url_to_path("_file")),
        "path",
        spread_by=["_row"],
    )
    numbered_df = number_lines(
        lookup(path_groups, with_size_estimate(files_df)), "file_id", "line_no"
    )
    return numbered_df.select("file_id", "line_no", col("value").alias("line_text"))


def validate_lines(
    lines_df: DataFrame, known_keys: DataFrame | None = None
) -> DataFrame:
    """Validate each non-empty data line and assign it a `status`.

    The status is the first match among `bad_shape`, `no_key`, `bad_number`, `bad_time` and `repeat`, otherwise
    `ok`. A `repeat` duplicates the txkey of an earlier valid line or one in `known_keys`. Valid lines have their
    typed columns, any other fields in the `extra` map, and `file_has_labels`. Rejected lines have their raw
    `line_text` instead.
    """
    parsed_df = materialize(_parse_lines(lines_df))
    txkey_groups = Groups.of(
        parsed_df.filter(col("status") == "ok"),
        "txkey",
        spread_by=["file_id", "line_no"],
    )
    line_position = struct("file_id", "line_no")
    candidates_df = add_group_aggregates(
        txkey_groups, {"first_place": F.min(line_position)}
    )
    is_duplicate = line_position != col("first_place")
    if known_keys is not None:
        known_keys_df = apply_bloom_filter(
            known_keys, txkey_groups.rows, "txkey"
        ).select("txkey", lit(True).alias("known"))
        candidates_df = lookup(txkey_groups, known_keys_df, onto=candidates_df)
        is_duplicate |= col("known").isNotNull()

    flagged_df = candidates_df.withColumn(
        "status", when(is_duplicate, "repeat").otherwise("ok")
    )
    validated_df = flagged_df.selectExpr(
        *_valid_field_exprs(), "if(status = 'ok', NULL, line_text) AS line_text"
    )
    return validated_df.union(parsed_df.filter(col("status") != "ok"))


def _valid_field_exprs() -> list[str]:
    field_exprs = {
        name: f"if(status = 'ok', {name}, NULL)"
        for name in (*LABELLED_TYPES, "extra", "file_has_labels")
    }
    return ["file_id", "line_no", "status", *alias_sql_exprs(field_exprs)]


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's `header` and find the indices of the schema columns (-1 if absent) and any extra columns."""
    header_lines_df = lines_df.filter((col("line_no") == 1) & (col("line_text") != ""))
    headers_df = header_lines_df.select("file_id", _split_csv_fields().alias("header"))
    schema_cols = constant(list(LABELLED_TYPES), "array<string>")
    schema_indices = transform(
        schema_cols, lambda name: array_position("header", name).cast("int") - 1
    )
    extra_indices = F.filter(
        sequence(lit(0), array_size("header") - 1),
        lambda i: ~array_contains("places", i)
        & (array_position("header", get("header", i)) == i + 1),
    )
    return headers_df.withColumn("places", schema_indices).withColumns(
        {
            "other_places": extra_indices,
            "file_has_labels": array_contains("header", "label"),
        }
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    data_lines_df = lines_df.filter((col("line_no") > 1) & (col("line_text") != ""))
    file_groups = Groups.of(lines_df, "file_id", spread_by=["line_no"]).over(
        data_lines_df
    )

    text_exprs = {
        f"{name}_text": f"nullif(get(fields, places[{i}]), '')"
        for i, name in enumerate(LABELLED_TYPES)
    }
    typed_exprs = {
        name: (
            f"{name}_text"
            if data_type == "string"
            else parse_number_sql(f"{name}_text", data_type)
        )
        for name, data_type in LABELLED_TYPES.items()
    }
    extra_expr = "map_from_entries(transform(other_places, place -> (header[place], nullif(get(fields, place), ''))))"
    invalid_number_exprs = [
        f"{name}_text IS NOT NULL AND {name} IS NULL"
        for name, data_type in LABELLED_TYPES.items()
        if data_type != "string"
    ]
    status = (
        when(
            ~(array_size("fields") == array_size("header")).eqNullSafe(True),
            "bad_shape",
        )
        .when(col("txkey").isNull(), "no_key")
        .when(expr(" OR ".join(invalid_number_exprs)), "bad_number")
        .when(~is_valid_clock(), "bad_time")
        .otherwise("ok")
    )
    return (
        lookup(file_groups, with_size_estimate(_parse_headers(lines_df)))
        .withColumn("fields", _split_csv_fields())
        .selectExpr("*", *alias_sql_exprs(text_exprs), f"{extra_expr} AS extra")
        .selectExpr("*", *alias_sql_exprs(typed_exprs))
        .withColumn("status", status)
        .transform(clean_amounts)
        .selectExpr(*_valid_field_exprs(), "line_text")
    )


def _split_csv_fields() -> Column:
    """Split `line_text` into unquoted fields, or return null if it has a misplaced or unclosed quote."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    text = col("line_text")
    raw_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return when(~text.contains('"'), split(text, ",")).when(
        text.rlike(_CSV_LINE_PATTERN), transform(raw_fields, unquote)
    )
