"""Helpers for building small document tables. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardrisk.sources.tables import create_small_df

# Column names that the operators use internally, added to inputs to catch name collisions.
CLASHING_COLUMNS = (
    "doc variant row key digest claim winner place fingerprint member leader copy copies size sources first group"
    " score label toxic spans kept lines dropped edits kind start length offset _salt"
).split()


def make_random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(f"w{word_id}" for word_id in word_ids).translate(
        str.maketrans("0123456789", "abcdefghij")
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, repetitive, non-ASCII and very long texts, with null, extreme and duplicate IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "a" * 700),
        (9005, "tick tock " * 150),
        (9006, "Straße ÄÖ 漢字 😀\x00 é " * 30),
        (9007, make_random_text(9007, 60_000)),
        (9008, make_random_text(9008, 70)),
        (9008, make_random_text(9008, 70)),
        (9009, make_random_text(9009, 70)),
        (9009, make_random_text(9010, 70)),
        (None, make_random_text(9011, 70)),
        (None, make_random_text(9009, 70)),
        (None, None),
        (-(2**63), make_random_text(9012, 70)),
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a three-partition DataFrame, adding `CLASHING_COLUMNS` and a column with a dot in its name."""
    extra_columns = {name: lit(name) for name in (*CLASHING_COLUMNS, "a.b")}
    return (
        create_small_df(spark, rows, schema).repartition(3).withColumns(extra_columns)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
