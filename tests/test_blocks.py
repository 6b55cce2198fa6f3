"""Tests for block histograms against a row-by-row reference and for the cost of each pass, using synthetic data."""

from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest

from cardrisk.modeling import blocks
from cardrisk.modeling.binning import BinnedRows
from cardrisk.modeling.blocks import BIN_COUNT, RESIDUAL_SCALE, error_cells
from cardrisk.modeling.trees import input_array

ROOTS = [(0, 1, 2 * root_idx * 123_456_789 + 1) for root_idx in range(10)]


def make_block(size: int) -> tuple:
    rng = np.random.default_rng(3)
    bins = rng.integers(0, BIN_COUNT, (2, size), np.uint8)
    labels = rng.integers(0, 2, size, np.uint8)
    return (bins, labels, rng.integers(0, 2**32, size, np.uint32)), rng.normal(
        size=size
    )


@pytest.mark.parametrize("row_share", [0.3, 0.85, 1])
def test_each_root_histogram_counts_only_its_sampled_rows(row_share):
    (bins, labels, keys), margins = block = make_block(400)
    expected = np.zeros((2, 2, len(ROOTS), 2, BIN_COUNT), np.int64)
    for root_idx, (_, _, hash_multiplier) in enumerate(ROOTS):
        for row_idx, label in enumerate(labels.tolist()):
            if int(keys[row_idx]) * hash_multiplier % 2**32 <= row_share * (2**32 - 1):
                residual = round(
                    abs(label - 1 / (1 + np.exp(-2 * margins[row_idx])))
                    * RESIDUAL_SCALE
                )
                for feature_idx in range(2):
                    expected[
                        :, feature_idx, root_idx, label, bins[feature_idx, row_idx]
                    ] += (1, residual)
    nonempty_mask, counts, residual_sums = error_cells([block], ROOTS, 2, row_share)
    assert nonempty_mask.tolist() == np.packbits(expected[0] > 0).tolist()
    assert [counts.tolist(), residual_sums.tolist()] == expected[
        :, expected[0] > 0
    ].tolist()


def test_ten_roots_average_fewer_than_three_updates_per_row(monkeypatch):
    entry_counts = []
    monkeypatch.setattr(
        blocks, "_add_entries", lambda *args: entry_counts.append(len(args[-1]))
    )
    error_cells([make_block(5000)], ROOTS, 2, 0.85)
    assert 5000 < sum(entry_counts) < 3 * 5000


def test_large_block_aggregates_features_in_pairs_with_same_result(monkeypatch):
    (bins, labels, keys), margins = make_block(6000)
    bins = np.vstack([bins, bins[:, ::-1], bins[:1] // 2])
    small_blocks = [
        ((bins[:, i::6], labels[i::6], keys[i::6]), margins[i::6]) for i in range(6)
    ]
    expected = error_cells(small_blocks, ROOTS[:1], 5, 0.85)

    add_spy = Mock(wraps=np.add)
    monkeypatch.setattr(blocks, "np", SimpleNamespace(**vars(np) | {"add": add_spy}))
    result = error_cells([((bins, labels, keys), margins)], ROOTS[:1], 5, 0.85)
    assert [array.tolist() for array in result] == [
        array.tolist() for array in expected
    ]
    assert add_spy.at.call_count == 3


def test_millions_of_max_residuals_in_one_bin_sum_exactly():
    size, block_count = 2**16, 70
    block = (
        np.zeros((1, size), np.uint8),
        np.zeros(size, np.uint8),
        np.zeros(size, np.uint32),
    )
    _, counts, residual_sums = error_cells(
        [(block, 50.0)] * block_count, ROOTS[:1], 1, 1
    )
    assert (counts.tolist(), residual_sums.tolist()) == (
        [size * block_count],
        [size * block_count * RESIDUAL_SCALE],
    )


def test_histogram_pass_reads_deserialized_blocks(spark):
    df = spark.range(100).selectExpr(
        "string(id) AS txkey", "int(id % 2) AS label", "double(id) AS a"
    )
    with BinnedRows(df, 100, input_array(["a"]), [np.array([49.5])], 2) as binned:
        assert binned.histograms(ROOTS[:1], 1)[0, 0, :, 0, :2].tolist() == [
            [25, 25],
            [25, 25],
        ]
        assert binned._blocks.getStorageLevel().deserialized
