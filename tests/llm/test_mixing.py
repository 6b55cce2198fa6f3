"""Tests for source mixing: per-source targets, min-cost flow allocation and document sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cardrisk.llm.mixing import plan_mix
from cardrisk.llm.recipe import build_source_mix
from cardrisk.llm.token_flow import compute_capped_targets, allocate_words
from cardrisk.sources.scratch import materialize
from tests.llm.documents import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)

SCHEMA = "doc_id bigint, text string, tags array<string>"
TAG_PATTERNS = [
    ["web"],
    ["web"],
    ["web", "news"],
    ["news", "web", "web"],
    ["books"],
    [None],
]
ROWS = [
    (i, make_random_text(i, random.Random(i).randrange(30)), TAG_PATTERNS[i % 6])
    for i in range(600)
]
WEIGHTS = {"web": 3, "news": 2, "books": 9, None: 1}


def test_targets_are_capped_and_excess_is_redistributed():
    sizes = {"a": 10, "b": 100, "c": 1000, "d": 1000, "empty": 0, "unwanted": 50}
    targets = compute_capped_targets(
        sizes, {"a": 5, "b": 2, "c": 2, "d": 1, "empty": 1}, budget=820, max_epochs=2
    )
    assert targets == {"a": 20, "b": 200, "c": 400, "d": 200, "empty": 0, "unwanted": 0}


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("abc"), unique=True), min_size=1, max_size=3),
    st.fixed_dictionaries({source: st.integers(0, 5) for source in "abc"}),
)
def test_allocation_is_min_cost_max_flow(memberships, quotas):
    def objective(flows: list[dict]) -> tuple[int, int]:
        totals = [sum(flow.values()) for flow in flows]
        return -sum(totals), sum(words**2 for words in totals)

    def is_feasible(flows: list[dict]) -> bool:
        return all(
            sum(flow.get(source, 0) for flow in flows) <= quota
            for source, quota in quotas.items()
        )

    candidates = [
        [
            dict(zip(sources, words))
            for words in product(range(5), repeat=len(sources))
            if sum(words) <= 4
        ]
        for sources in memberships
    ]
    allocation = allocate_words(
        [(sources, 2) for sources in memberships], quotas, max_epochs=2, steps=2
    )
    assert is_feasible(allocation) and all(
        set(flow) <= set(sources) for flow, sources in zip(allocation, memberships)
    )
    assert not any(
        objective(flows) < objective(allocation) and is_feasible(flows)
        for flows in product(*candidates)
    )


def test_overlapping_sources_meet_their_targets(spark):
    mix = plan_mix(
        make_documents_df(spark, ROWS, SCHEMA), col("tags"), WEIGHTS, budget=1.4
    )
    rows = mix.selection().collect()
    words_by_source = Counter()
    for row in rows:
        assert len(row.taken_for) <= 2 and set(row.taken_for) <= set(row.sources)
        for source in row.taken_for:
            words_by_source[source] += row.size
    targets = {row.source: row.target for row in mix.sources.collect()}
    assert dict(words_by_source) == pytest.approx(targets, abs=45)
    assert sum(targets.values()) == pytest.approx(
        1.4 * sum(len(text.split()) for _, text, _ in ROWS)
    )
    for pattern in (["web"], ["news", "web"], [None]):
        copy_counts = {
            len(row.taken_for) for row in rows if row.sources == pattern and row.size
        }
        assert max(copy_counts) - min(copy_counts) <= 1


def test_selection_depends_on_seed_but_not_partitioning_or_row_order(spark):
    def collect_selection(session, rows: list[tuple], seed: int) -> list[tuple]:
        mix = plan_mix(
            make_documents_df(session, rows, SCHEMA), col("tags"), WEIGHTS, seed=seed
        )
        return sort_rows(mix.selection().collect())

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    assert (
        collect_selection(other_session, ROWS[::-1], 1)
        == collect_selection(spark, ROWS, 1)
        != collect_selection(spark, ROWS, 2)
    )


def test_mixed_corpus_repeats_edge_case_rows_as_often_as_sampled(spark):
    rows = [(*row, ["odd"]) for row in make_edge_case_rows()] + [
        (1, "one row again", ["again"])
    ] * 10
    rows += [(2, "no source", None), (3, "no source", []), (4, "no weight", ["other"])]
    documents_df = make_documents_df(spark, rows, SCHEMA)
    word_counts = [len((text or "").encode().split()) for _, text, _ in rows]
    budget = (2 * sum(word_counts[: len(make_edge_case_rows())]) + 45) / sum(
        word_counts
    )
    mix = plan_mix(documents_df, col("tags"), {"odd": 10**6, "again": 1}, budget=budget)

    assert sorted(row.size for row in mix.selection().collect()) == sorted(word_counts)
    expected = 2 * [
        row for row, size in zip(rows, word_counts) if size and row[2] == ["odd"]
    ] + 15 * [rows[-4]]
    assert mix.mixed().columns == documents_df.columns
    assert sort_rows(mix.mixed().collect()) == sort_rows(
        make_documents_df(spark, expected, SCHEMA).collect()
    )


@pytest.mark.parametrize("budget", [0.3, 1.4])
def test_mixed_corpus_matches_selection_without_shuffle(
    splitting_spark, capsys, budget
):
    mix = plan_mix(
        materialize(make_documents_df(splitting_spark, ROWS, SCHEMA)),
        col("tags"),
        WEIGHTS,
        budget=budget,
    )
    mixed_df = mix.mixed()
    expected = Counter(
        row.doc_id for row in mix.selection().collect() for _ in row.taken_for
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected
    mixed_df.explain()
    assert " Exchange " not in capsys.readouterr().out


def test_production_mix_assigns_weights_5_2_1_round_robin(spark):
    # Of the 1,500-word budget, "a" is capped at 200. The remaining 1,300 are split 5 : 1 : 5 : 2.
    sizes = {"B": 300, "a": 100, "b": 100, "é": 300, None: 200}
    rows = [
        (i, make_random_text(i, size), source)
        for i, (source, size) in enumerate(sizes.items())
    ]
    mix = build_source_mix(
        make_documents_df(spark, rows, "doc_id bigint, text string, source string")
    )
    targets = {row.source: row.target for row in mix.sources.collect()}
    assert targets == pytest.approx({"B": 500, "a": 200, "b": 100, "é": 500, None: 200})


def test_empty_input_returns_no_rows(spark):
    mix = plan_mix(make_documents_df(spark, [], SCHEMA), col("tags"), WEIGHTS)
    assert (
        mix.selection().collect()
        == mix.mixed().collect()
        == mix.sources.collect()
        == []
    )


def test_raises_on_too_many_source_patterns(spark):
    with pytest.raises(ValueError, match="more than 3 patterns"):
        plan_mix(
            make_documents_df(spark, ROWS, SCHEMA),
            col("tags"),
            WEIGHTS,
            most_patterns=3,
        )
