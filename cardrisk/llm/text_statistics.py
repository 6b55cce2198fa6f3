"""Text statistics for quality filtering, computed as a single expression of built-in functions over a whole text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardrisk.llm.corpus import WHITESPACE_PATTERN, WORD_PATTERN, bind_once

REPEAT_WINDOW_WORDS = 8

# Character class patterns, keyed by output field name.
_CHAR_CLASS_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\x20\x09-\x0D]",
}


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, tokenized on ASCII whitespace.

    `word_chars` counts the code points in words. `n_dup_lines` counts the non-blank lines that duplicate an earlier
    line. `n_repeat_words` counts the words covered by repeated 8-grams, including their first occurrence.
    """

    def build_counts(words: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _CHAR_CLASS_PATTERNS.items()
            },
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in fields.items()]
        )

    return bind_once(array_remove(split(text, WHITESPACE_PATTERN), ""), build_counts)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no duplicate n-gram hashes, so the exact comparison runs only for those that do.
    """
    ngram_count = size(words) - REPEAT_WINDOW_WORDS + 1
    starts = sequence(lit(0), ngram_count - 1)

    def get_ngram(start: Column) -> list[Column]:
        # Inside a lambda, `slice` would copy the entire word array for every n-gram.
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW_WORDS)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_words, next_words = (
                get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return ngram["words"].eqNullSafe(prev_words) | ngram["words"].eqNullSafe(
                next_words
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_non_overlapping_words(start: Column, index: Column) -> Column:
            return least(
                get(sorted_starts, index + 1) - start, lit(REPEAT_WINDOW_WORDS)
            )

        return aggregate(
            transform(sorted_starts, count_non_overlapping_words),
            lit(0),
            lambda total, count: total + count,
        )

    distinct_hash_count = size(
        array_distinct(transform(starts, lambda start: xxhash64(*get_ngram(start))))
    )
    exact_count = bind_once(
        bind_once(
            sort_array(transform(starts, build_ngram_struct)), find_repeated_starts
        ),
        count_covered_words,
    )
    return (
        when(ngram_count < 2, 0)
        .when(distinct_hash_count == ngram_count, 0)
        .otherwise(exact_count)
    )
