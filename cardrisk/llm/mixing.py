"""Mix potentially overlapping sources according to target weights.

Documents are aggregated by *pattern*, the set of sources they belong to. A min-cost flow determines how many words each
pattern contributes to each source's quota (`token_flow`). To sample documents, a pattern's documents are concatenated
in seeded random order into a word stream that repeats every epoch, and each of its sources is allocated the next range
of that stream. A document copy is assigned to the source whose range contains its midpoint. Every allocation is
therefore met to within one document, and no document repeats until all others in its pattern have been used.

A document's size is its word count. Null, empty and blank texts have size zero and are never sampled, nor are documents
without a source. Null is a valid source name. Repeated rows are separate documents, ids may be null, and empty input
returns no rows. Documents are never split, so a very long text can make its source miss the target by half the text's
size.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    flatten,
    lit,
    regexp_count,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cardrisk.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    wrap_rows_in_struct,
    row_key_columns,
    text_or_empty,
)
from cardrisk.llm.token_flow import compute_capped_targets, allocate_words
from cardrisk.session import get_shuffle_partition_count
from cardrisk.sources.scratch import materialize
from cardrisk.sources.tables import create_small_df

SourceWeights = Mapping[str | None, float]

_SECTIONS_PER_TASK = 4
_ENTRY_COLUMNS = [*ROW_KEY, "sources"]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for `documents`, where `membership` gives their sources and `lot` is their random sort key.

    `sources` lists each `source` with its `source_size` and `target`, in words. `picks` has one row per distinct
    `doc_id`, text and `sources`, with the row count (`rows`), the document `size`, the first row's `offset` in the word
    stream, the words per epoch (`tape_size`) and the ranges allocated to each source (`stretches`).
    """

    documents: DataFrame
    membership: Column
    lot: Column
    sources: DataFrame
    picks: DataFrame

    def selection(self) -> DataFrame:
        """Return `doc_id`, `sources`, `size` and `taken_for` (the source of each sampled copy) for each document."""
        exploded = self.picks.withColumn(
            "copy", explode(sequence(lit(0), col("rows") - 1))
        )
        midpoint = expr("offset + copy * size + size div 2")

        def count_copies_before(position: Column) -> Column:
            return call_function(
                "div", position - midpoint + col("tape_size") - 1, col("tape_size")
            )

        def repeat_source_per_copy(source_range: Column) -> Column:
            num_copies = count_copies_before(source_range["end"]) - count_copies_before(
                source_range["start"]
            )
            return array_repeat(
                source_range["source"],
                when(col("size") > 0, num_copies).otherwise(0).cast("int"),
            )

        assigned_sources = flatten(transform("stretches", repeat_source_per_copy))
        return exploded.select(
            "doc_id", *_ENTRY_COLUMNS, "size", assigned_sources.alias("taken_for")
        )

    def mixed(self) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy of a document and all its original columns.

        Within a pattern, documents up to a cutoff (`turn`) are sampled equally often, and later ones once less. Only
        one row per pattern is broadcast, and no text is shuffled unless repeated rows straddle a cutoff.
        """
        sort_key = struct(self.lot.alias("lot"), *ROW_KEY)
        cutoffs = self._turns(sort_key)
        non_blank = wrap_rows_in_struct(
            self.documents.filter(text_or_empty().rlike(WORD_PATTERN)),
            *row_key_columns(),
            self.membership,
        )
        with_cutoff = non_blank.join(broadcast(cutoffs), "sources")
        straddles_cutoff = col("is_divided") & (sort_key == col("turn"))
        sampled = with_cutoff.filter(~straddles_cutoff).withColumn(
            "copies", col("most") - (sort_key > col("turn")).cast("int")
        )
        if not cutoffs.filter("is_divided").isEmpty():
            row_number = F.row_number().over(
                Window.partitionBy("sources").orderBy("doc")
            )
            sampled = sampled.union(
                with_cutoff.filter(straddles_cutoff)
                .withColumn("first", row_number)
                .filter("first = 1")
                .drop("first")
            )
        return sampled.withColumn(
            "copy", explode(expr("array_repeat(0, int(copies))"))
        ).select("row.*")

    def _turns(self, sort_key: Column) -> DataFrame:
        """Return each pattern's cutoff: the last sort key (`turn`) sampled the `most` times, and its total `copies`."""
        copy_counts = (
            self.selection()
            .filter("size > 0")
            .select("sources", sort_key.alias("turn"), size("taken_for").alias("n"))
        )
        by_sort_key = copy_counts.groupBy("sources", "turn").agg(
            F.max("n").alias("most"),
            F.sum("n").alias("copies"),
            (F.min("n") < F.max("n")).alias("is_divided"),
        )
        cutoff = F.max(struct("most", "turn", "copies", "is_divided")).alias("last")
        return materialize(
            by_sort_key.groupBy("sources").agg(cutoff).select("sources", "last.*")
        )


def plan_mix(
    documents: DataFrame,
    sources: Column,
    weights: SourceWeights | Callable[[list[str | None]], SourceWeights],
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    most_patterns: int = 200_000,
) -> MixPlan:
    """Plan a mix of `budget` times the corpus word count, sampling each document at most `max_epochs` times.

    `sources` is an array column of each document's source names. `weights` maps source names to weights, or is a
    function that builds this mapping from the names in code point order, nulls last. Sources without a weight are
    allocated nothing. Each copy counts towards only one source, so targets of overlapping sources may be infeasible.

    Only one total per pattern is collected or broadcast. Raises `ValueError` if there are more than `most_patterns`.
    """
    spark = documents.sparkSession
    source_names = coalesce(
        sources.cast("array<string>"), array().cast("array<string>")
    )
    membership = array_sort(array_distinct(source_names)).alias("sources")
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    entries = materialize(
        documents.groupBy(
            *row_key_columns(),
            col("doc_id").cast("bigint").alias("doc_id"),
            membership,
            word_count,
        ).agg(count("*").alias("rows"))
    )

    pattern_totals = (
        entries.groupBy("sources")
        .agg(expr("sum(rows * size)"))
        .orderBy("sources")
        .limit(most_patterns + 1)
    )
    patterns = [tuple(row) for row in pattern_totals.collect()]
    if len(patterns) > most_patterns:
        raise ValueError(
            f"the documents have more than {most_patterns} patterns of sources"
        )
    source_sizes = Counter()
    for pattern, num_words in patterns:
        source_sizes.update(dict.fromkeys(pattern, num_words))
    if callable(weights):
        weights = weights(sorted(source_sizes, key=lambda name: (name is None, name)))
    targets = compute_capped_targets(
        source_sizes,
        weights,
        budget * sum(num_words for _, num_words in patterns),
        max_epochs,
    )
    flows = allocate_words(
        patterns, {name: round(target) for name, target in targets.items()}, max_epochs
    )

    allocations = create_small_df(
        spark,
        [
            (pattern, num_words, _flow_to_ranges(flow))
            for (pattern, num_words), flow in zip(patterns, flows)
        ],
        "sources array<string>, tape_size bigint, stretches array<struct<source: string, start: bigint, end: bigint>>",
    )
    source_targets = create_small_df(
        spark,
        [(name, source_sizes[name], target) for name, target in targets.items()],
        "source string, source_size bigint, target double",
    )
    random_key = xxhash64(lit(seed), *ROW_KEY)
    return MixPlan(
        documents,
        membership,
        random_key,
        source_targets,
        _add_word_offsets(entries, random_key).join(broadcast(allocations), "sources"),
    )


def _flow_to_ranges(
    flow: Mapping[str | None, int],
) -> list[tuple[str | None, int, int]]:
    return [
        (source, end - num_words, end)
        for (source, num_words), end in zip(flow.items(), accumulate(flow.values()))
    ]


def _add_word_offsets(entries: DataFrame, random_key: Column) -> DataFrame:
    """Add each entry's word offset within its pattern's stream.

    The prefix sum is computed in sections so that no source is processed by a single task.
    """
    num_sections = _SECTIONS_PER_TASK * get_shuffle_partition_count(
        entries.sparkSession
    )
    with_section = entries.withColumns(
        {
            "lot": random_key,
            "section": shiftright(random_key, 64 - num_sections.bit_length()),
            "words": expr("rows * size"),
        }
    )

    def sum_preceding_words(*partition_by: str, order_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("words").over(window) - col("words")

    section_totals = with_section.groupBy("sources", "section").agg(
        F.sum("words").alias("words")
    )
    section_offsets = section_totals.select(
        "sources",
        "section",
        sum_preceding_words("sources", order_by=["section"]).alias("offset"),
    )
    local_offset = sum_preceding_words("sources", "section", order_by=["lot", *ROW_KEY])
    return with_section.join(section_offsets, ["sources", "section"]).withColumn(
        "offset", col("offset") + local_offset
    )
