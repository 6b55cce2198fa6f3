"""Test quality filtering, and check text statistics and robust estimates against brute force, on synthetic data."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from cardrisk.llm import robust_scatter
from cardrisk.llm.quality_rules import drop_low_quality, evaluate_quality
from cardrisk.llm.robust_scatter import chi_square_quantile, chi_square_cdf, fit_mcd
from cardrisk.llm.text_statistics import text_statistics
from cardrisk.sources.tables import create_small_df
from tests.llm.documents import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)

SCHEMA = "doc_id bigint, text string, lang string, source string"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def expected_counts(text: str | None) -> tuple[int, ...]:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def as_table(text: str) -> str:
    return text.replace(" ", " | ")


def corpus() -> tuple[list[tuple], set[int]]:
    """Return test rows and the ids of the low-quality ones.

    Tabular text is an outlier in the news source, and prose is an outlier in the tabular source.
    """
    rows, corruptions = [], [
        str.upper,
        as_table,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:300] * 4,
    ]
    for doc_id in range(200):
        text = make_random_text(doc_id, 30 + 3 * doc_id)
        rows.append(
            (
                doc_id,
                corruptions[doc_id // 5 % 4](text) if doc_id % 5 == 0 else text,
                "en",
                "news",
            )
        )
    for doc_id in range(200, 240):
        text = make_random_text(doc_id, 90)
        rows.append((doc_id, text if doc_id % 5 == 0 else as_table(text), "de", None))
    rows += [
        (doc_id, make_random_text(doc_id, 70), "fr", "books")
        for doc_id in range(400, 600)
        if doc_id % 5
    ]
    rows += [
        (300, make_random_text(300, 80).upper(), "en", "rare"),
        (301, make_random_text(301, 80), "en", "rare"),
    ]
    rows += [
        (1000 + 5 * i, as_table(make_random_text(5, 70)), "en", "news")
        for i in range(400)
    ]
    return rows, {doc_id for doc_id, *_ in rows if doc_id % 5 == 0}


ROWS, JUNK = corpus()
EDGE_CASE_ROWS = [(*row, None, "odd") for row in make_edge_case_rows()]


def expected_estimate(
    points: np.ndarray, std_floors: list[float], support_fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, len(std_floors)), len(std_floors) + 2
    )
    return points.mean(axis=0), consistency_factor * np.cov(
        points.T, bias=True
    ) + np.diag(np.square(std_floors))


def fit_group_estimates(
    spark, groups: dict[str, np.ndarray], std_floors: list[float]
) -> dict:
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    points_df = create_small_df(
        spark, rows, "group string, point array<double>"
    ).repartition(3)
    return {row.group: row.estimate for row in fit_mcd(points_df, std_floors).collect()}


@pytest.fixture(scope="module")
def verdicts(spark):
    return evaluate_quality(make_documents_df(spark, ROWS + EDGE_CASE_ROWS, SCHEMA))


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "a\r\n",
        " ",
        "<é>\t",
        "\xa0",
        "a a a a ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        "a " * 8,
        "a " * 9,
        "ab c d e f g h i a bc d e f g h i",
        *[text or "" for _, text in make_edge_case_rows()],
    ]
    texts_df = create_small_df(spark, [(text,) for text in texts], "text string")
    actual = texts_df.select(
        "text", text_statistics(col("text")).alias("counts")
    ).collect()
    assert [tuple(counts[name] for name in COUNT_COLUMNS) for _, counts in actual] == [
        expected_counts(text) for text, _ in actual
    ]


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(*args)
        for args in ((0.95, 1), (0.5, 2), (0.975, 5), (0.999, 6))
    ]
    assert actual == pytest.approx([3.841, 1.386, 12.833, 22.458], abs=1e-3)


def test_mcd_estimate_matches_exhaustive_subset_search(spark):
    rng = np.random.default_rng(3)
    std_floors = [0.01, 0.02]
    groups = {
        str(i): np.round(
            1024 * np.vstack([rng.normal(size=(9, 2)) @ [[1, 2], [0, 1]], outliers])
        )
        / 1024
        for i, outliers in enumerate(rng.normal([9, -9], 2, size=(6, 3, 2)))
    }
    for name, estimate in fit_group_estimates(spark, groups, std_floors).items():
        points = groups[name]
        candidates = (
            expected_estimate(points[list(subset)], std_floors, 0.75)
            for subset in combinations(range(12), 9)
        )
        centre, covariance = min(
            candidates, key=lambda candidate: np.linalg.det(candidate[1])
        )
        distances = (
            (points - centre) @ np.linalg.inv(covariance) * (points - centre)
        ).sum(axis=1)
        centre, covariance = expected_estimate(
            points[distances <= chi_square_quantile(0.975, 2)], std_floors, 0.975
        )
        assert estimate.centre == pytest.approx(centre)
        assert estimate.precision == pytest.approx(np.linalg.inv(covariance).ravel())
        assert estimate.log_det == pytest.approx(np.linalg.slogdet(covariance)[1])


def test_mcd_estimate_is_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(4)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 0]])
    inliers = rng.multivariate_normal([5, 5, 1], covariance, 4000)
    # Add multivariate outliers that are not extreme in any single coordinate.
    points = np.vstack(
        [inliers, rng.normal([7.5, 2.5, 1], [0.4, 0.4, 0], size=(800, 3))]
    )
    estimates = fit_group_estimates(
        spark,
        {"mixed": points, "constant": np.ones((40, 3)), "single": np.zeros((1, 3))},
        [0.01] * 3,
    )
    assert estimates["mixed"].centre == pytest.approx([5, 5, 1], abs=0.06)
    assert np.linalg.inv(
        np.reshape(estimates["mixed"].precision, (3, 3))
    ) == pytest.approx(covariance, abs=0.12)
    assert (estimates["constant"].centre, estimates["single"].centre) == (
        [1, 1, 1],
        [0, 0, 0],
    )


def test_rejects_per_source_outliers_regardless_of_duplicate_count(verdicts):
    actual = {row.doc_id: row for row in verdicts.collect()}
    assert {doc_id for doc_id, *_ in ROWS if not actual[doc_id].kept} == JUNK
    assert [actual[key].peers for key in (1, 15, 201, 301, 9007)] == [
        "source",
        None,
        "source",
        "language",
        "corpus",
    ]


def test_edge_case_rows_have_expected_counts_and_fail_only_on_base_rules(verdicts):
    edge_cases_df = verdicts.filter("doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 9000")
    expected = []
    for doc_id, text in make_edge_case_rows():
        counts = expected_counts(text)
        failed = counts[0] < 20 or 100 * counts[-1] > 30 * counts[0]
        expected.append((doc_id, *counts, failed, not failed))
    assert sort_rows(
        edge_cases_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept").collect()
    ) == sort_rows(expected)


def test_drops_same_rows_with_and_without_broadcast(
    splitting_spark, verdicts, monkeypatch
):
    monkeypatch.setattr(robust_scatter, "MOST_BROADCAST_ESTIMATES", 0)
    documents_df = make_documents_df(splitting_spark, ROWS + EDGE_CASE_ROWS, SCHEMA)
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
        verdicts.filter("kept").select("doc_id").collect()
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, None, None), (2, make_random_text(2, 40).upper(), "en", "news")]],
)
def test_small_corpus_uses_only_base_rules(spark, rows):
    result_df = evaluate_quality(make_documents_df(spark, rows, SCHEMA)).select(
        "doc_id", "kept", "distance", "peers"
    )
    assert sorted(result_df.collect()) == [
        (doc_id, bool(text), None, None) for doc_id, text, *_ in rows
    ]
