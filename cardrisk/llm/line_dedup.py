"""Incremental line-level deduplication across documents, using only built-in Spark functions.

Texts are split on line feeds. A line's deduplication key is the line with whitespace trimmed and A-Z lower-cased.
Keys shorter than `min_length` characters are never deduplicated. Any other key is kept only in the first document that
contains it (the smallest id in the earliest batch), and all its occurrences in that document are kept.

Null or empty text is one empty line. Rows sharing an id form one document, so repeated rows get the same result, and
rows with a null id form one document that sorts last. Empty input returns no rows, and extra columns are ignored.
Very long texts are split and rejoined in full, using memory proportional to their length.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    percentile_approx,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    substring,
    translate,
    unhex,
    when,
    zip_with,
)

from cardrisk.llm.corpus import (
    ROW_KEY,
    WHITESPACE,
    materialize_keyed_texts,
    salted_join,
)
from cardrisk.llm.line_index import LineIndex
from cardrisk.sources.scratch import materialize, scratch_path


def drop_seen_lines(
    documents: DataFrame, index: LineIndex, batch_name: str, min_length: int = 10
) -> DataFrame:
    """Deduplicate a new batch against itself and the index, and add its lines to the index.

    Returns `doc_id`, the remaining `text`, the original line count `n_lines` and `n_dropped` for each row.
    """
    texts = materialize_keyed_texts(documents)
    lines = _hash_lines(texts, min_length)
    return _rebuild_texts(texts, lines, index.add(batch_name, lines))


def drop_repeated_lines(
    documents: DataFrame, min_length: int = 10, batches: int = 4
) -> DataFrame:
    """Deduplicate a whole corpus like `drop_seen_lines`, loading a new index in `batches` ascending id ranges."""
    spark = documents.sparkSession
    texts = materialize_keyed_texts(documents)
    lines = _hash_lines(texts, min_length)
    quantiles = [i / batches for i in range(1, batches + 1)]
    bounds = sorted(
        set(lines.agg(percentile_approx("doc", quantiles, 100)).first()[0] or [])
    )[:-1]

    index = LineIndex(spark, scratch_path(spark, "line-index"))
    doc, first_occurrences = col("doc"), []
    for low, high in zip([None, *bounds], [*bounds, None]):
        batch = lines if low is None else lines.filter(doc > low)
        first_occurrences.append(
            index.add(
                f"after {low}", batch if high is None else batch.filter(doc <= high)
            )
        )
    return _rebuild_texts(texts, lines, reduce(DataFrame.union, first_occurrences))


def _split_lines() -> Column:
    return split("text", "\n", -1)


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the position and 128-bit hash of each line whose key has at least `min_length` characters."""
    lines = texts.select(
        *ROW_KEY, posexplode(_split_lines()).alias("line_number", "line")
    )
    trimmed = btrim("line", lit(WHITESPACE))
    key = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    line_hash = unhex(substring(sha2(key, 256), 1, 32)).alias("line_hash")
    return materialize(
        lines.filter(length(trimmed) >= min_length).select(
            *ROW_KEY, "line_number", line_hash
        )
    )


def _rebuild_texts(
    texts: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Rebuild each text, dropping its hashed lines unless `first_occurrences` assigns them to that document."""
    owners = first_occurrences.withColumnRenamed("doc", "owner")
    with_owner = salted_join(
        lines, owners, ["line_hash"], ["doc", "line_number"], "left"
    )
    duplicate_lines = with_owner.filter(~col("owner").eqNullSafe(col("doc")))
    dropped = duplicate_lines.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("line_number")).alias("dropped")
    )

    split_texts = texts.join(dropped, ROW_KEY, "left").select(
        "doc_id",
        _split_lines().alias("lines"),
        coalesce("dropped", array().cast("array<int>")).alias("dropped"),
    )
    # A keep mask is linear in the line count. Inside a lambda, `slice` would copy all lines for each dropped line.
    keep_masks = zip_with(
        array_prepend("dropped", -1),
        array_append("dropped", size("lines")),
        lambda prev_index, next_index: array_append(
            array_repeat(lit(True), next_index - prev_index - 1), False
        ),
    )
    kept_lines = zip_with(
        "lines", flatten(keep_masks), lambda line, keep: when(keep, line)
    )
    return split_texts.select(
        "doc_id",
        array_join(kept_lines, "\n").alias("text"),
        size("lines").cast("bigint").alias("n_lines"),
        size("dropped").cast("bigint").alias("n_dropped"),
    )
