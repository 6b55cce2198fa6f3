"""Tests comparing risky pattern mining with a brute-force search."""

import random
from collections import Counter
from itertools import combinations

from cardrisk.investigation.patterns import mine_risky_patterns
from cardrisk.investigation.queries import mine_fraud_patterns
from cardrisk.sources.tables import create_small_df

INPUT_NAMES = ("e", "d", "c", "b", "a")


def make_synthetic_rows() -> list[tuple]:
    rng, rows = random.Random(6), []
    for _ in range(6000):
        e, d, c, b = rng.choices(["0", "1", "nan"], k=4)
        a = rng.choice(["x|y", "x\\", "", f"rare {rng.randrange(300)}"])
        fraud_prob = (
            0.8
            if (e, d, c) == ("1", "1", "0") or (a, b) == ("x|y", "nan")
            else 0.3 if a == "x\\" else 0.02
        )
        rows.append((e, d, c, b, a, int(rng.random() < fraud_prob)))
    return rows


def brute_force(rows: list[tuple], max_length: int) -> list[tuple]:
    row_counts, fraud_counts = Counter(), Counter()
    for *values, label in rows:
        for length in range(1, max_length + 1):
            for pattern in combinations(sorted(zip(INPUT_NAMES, values)), length):
                row_counts[pattern] += 1
                fraud_counts[pattern] += label
    total_frauds = sum(row[-1] for row in rows)
    risky_patterns = [
        p
        for p, n in fraud_counts.items()
        if n >= max(5, total_frauds / 100) and 2 * n > row_counts[p]
    ]
    return sorted(
        (
            "+".join(name for name, _ in pattern),
            "|".join(
                value.replace("\\", "\\\\").replace("|", "\\|") for _, value in pattern
            ),
            len(pattern),
            row_counts[pattern],
            fraud_counts[pattern],
            fraud_counts[pattern] / row_counts[pattern],
            fraud_counts[pattern] / total_frauds,
        )
        for pattern in risky_patterns
        if not any(set(other) < set(pattern) for other in risky_patterns)
    )


def test_finds_exactly_the_minimal_risky_patterns(spark):
    rows = make_synthetic_rows()
    df = create_small_df(
        spark, rows, "e string, d string, c string, b string, a string, label int"
    )
    for max_length in (2, 5):
        assert (
            sorted(mine_risky_patterns(df, INPUT_NAMES, max_length).collect())
            == brute_force(rows, max_length)
            != []
        )


def test_mine_fraud_patterns_handles_typical_edge_case_and_empty_tables(
    spark, small_dir, awkward_dir, empty_dir
):
    assert mine_fraud_patterns(spark, empty_dir).collect() == []
    for data_dir in (small_dir, awkward_dir):
        rows = mine_fraud_patterns(spark, data_dir).collect()
        assert len({row[:2] for row in rows}) == len(rows) > 0
        assert all(
            row.fraud_count >= 5 and row.fraud_rate > 0.5 and row.recall >= 0.01
            for row in rows
        )
