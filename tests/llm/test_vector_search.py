"""Tests for tiled top-k search against a brute-force reference."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from cardrisk.llm.vector_search import quantize, top_inner_products
from cardrisk.sources.tables import create_small_df
from tests.llm.documents import make_documents_df

INT64_MAX = 2**63 - 1
SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(rows: list[tuple], k: int) -> list[tuple]:
    valid_rows = [
        (key, vector)
        for key, vector in rows
        if key is not None and vector is not None and None not in vector
    ]
    vectors = dict(sorted(valid_rows, reverse=True))
    results = []
    for query_id in sorted(key for key in vectors if key % 3 == 0):
        scores = {
            key: sum(a * b for a, b in zip(vectors[query_id], candidate))
            for key, candidate in vectors.items()
        }
        ranked = sorted(
            (-max(-INT64_MAX, min(INT64_MAX, score)), key)
            for key, score in scores.items()
            if key != query_id
        )
        results += [
            (query_id, rank + 1, key, -neg_score)
            for rank, (neg_score, key) in enumerate(ranked[:k])
        ]
    return results


def run_search(spark, rows: list[tuple], k: int, **options) -> list[tuple]:
    vectors = make_documents_df(spark, rows, SCHEMA).withColumns(
        {"block": lit(1), "shard": lit(1), "rank": lit(1)}
    )
    return sorted(
        map(
            tuple,
            top_inner_products(
                vectors.filter("vec_id % 3 = 0"), vectors, k, **options
            ).collect(),
        )
    )


@pytest.mark.parametrize("options", [{}, {"tile_rows": 16, "fan_in": 3}])
def test_returns_exact_top_k_and_breaks_ties_by_lowest_id(spark, options):
    rng = random.Random(1)
    rows = [(key, rng.choices(range(-2, 3), k=3)) for key in range(-30, 120)]
    assert run_search(spark, rows, 5, **options) == brute_force(rows, 5)


def test_edge_case_vectors_match_brute_force(spark):
    rows = [
        (0, [1, 2]),
        (1, None),
        (3, [1, None]),
        (None, [9, 9]),
        (4, []),
        (5, [3]),
        (6, [5, 5]),
        (6, [4, 9]),
    ]
    rows += [(7, [1, 1, 7]), (9, [2**62, 1]), (10, [-(2**62), 0]), (11, [1, 2**54 + 1])]
    assert run_search(spark, rows, 20, tile_rows=2) == brute_force(rows, 20)


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(1, [1]), (2, [1])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert run_search(spark, rows, 5) == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.001, 1e308, None, math.nan, -math.inf]
    (row,) = (
        create_small_df(spark, [(values,)], "vector array<double>")
        .select(quantize(col("vector"), 256))
        .collect()
    )
    assert row[0] == [128, -1, INT64_MAX, None, None, None]
