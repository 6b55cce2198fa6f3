"""Labelled rows binned for tree training: one byte per feature, cached on the executors with their margins.

Rows are binned and shuffled once per fit. Each tree level then takes one narrow pass, which returns histograms whose
size is independent of the row count.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from cardrisk.modeling.blocks import (
    BIN_COUNT,
    CHUNK_SCHEMA,
    HistogramRequest,
    MarginUpdate,
    bin_into_chunks,
    blocks_of,
    confusion_cells,
    error_cells,
    margins_after,
    margins_by_fit,
    summaries_by_fit,
    task_summary,
)
from cardrisk.modeling.inputs import class_weight

_CUT_SAMPLE_ROWS = 10_000
_CUT_CANDIDATE_ROWS = 12_000

# Every pass returns one set of histograms per task, so the task count scales with the square root of the row count.
_SINGLE_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 2_000_000
_MAX_SHARED_TASK_ROWS = 1_000_000
_REQUESTS_PER_PASS = 16


def compute_bin_cuts(
    train_df: DataFrame,
    inputs: Column,
    fraud_weight: float,
    seed: int,
    row_count: int = 0,
) -> list[np.ndarray]:
    """Return the ascending candidate split thresholds for each feature of an `input_array`.

    The thresholds divide a sample, selected by key hash, into bins of about equal weight. An estimated `row_count`
    does not change the sample, but enables a prefilter so that each task need not send a full sample of its own.
    """
    sample_hash = xxhash64(lit("cuts"), lit(seed), "txkey").alias("draw")
    df = train_df.select(
        sample_hash,
        "txkey",
        inputs.alias("inputs"),
        class_weight(fraud_weight).alias("weight"),
    )
    candidate_dfs = [df]
    if row_count > _CUT_CANDIDATE_ROWS:
        candidate_dfs.insert(
            0, df.filter(col("draw") < 2**64 * _CUT_CANDIDATE_ROWS // row_count - 2**63)
        )
    for candidate_df in candidate_dfs:
        sample = candidate_df.orderBy("draw", "txkey").limit(_CUT_SAMPLE_ROWS).toArrow()
        if len(sample) == _CUT_SAMPLE_ROWS:
            break
    if not len(sample):
        raise ValueError("there are no labelled rows to learn from")
    values = (
        sample["inputs"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    return [
        _weighted_quantile_cuts(column, sample["weight"].to_numpy())
        for column in values.T
    ]


def _weighted_quantile_cuts(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > BIN_COUNT:
        cdf = np.cumsum(np.bincount(inverse, weights))[:-1] / weights.sum()
        midpoints = midpoints[
            np.abs(cdf - np.arange(1, BIN_COUNT)[:, None] / BIN_COUNT).argmin(axis=1)
        ]
    return np.unique(midpoints)


class BinnedRows:
    """About `row_count` binned rows with a `txkey` and a `label`, cached until the `with` block exits.

    Margins start at 0, and each update derives from the previous margins. Every `chain_length` updates, they derive
    from the margins at the start of that chain instead, and so on recursively for chains of chains. This keeps the RDD
    lineage short without checkpointing.
    """

    _most_task_rows = _MAX_TASK_ROWS

    def __init__(
        self,
        rows: DataFrame,
        row_count: int,
        inputs: Column,
        cuts: Sequence[np.ndarray],
        chain_length: int,
    ):
        self.spark, self.cuts = rows.sparkSession, cuts
        cores = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            min(cores, math.isqrt(row_count // _SINGLE_TASK_ROWS)),
            row_count // self._most_task_rows + 1,
        )
        features_df = rows.select(
            inputs.alias("inputs"), "label", xxhash64(lit("rows"), "txkey").alias("key")
        )
        chunks_df = features_df.mapInArrow(
            lambda batches: bin_into_chunks(batches, cuts), CHUNK_SCHEMA
        )
        self._blocks = _cache_rdd(
            chunks_df.repartition(num_tasks).rdd.mapPartitions(blocks_of)
        )
        self._margins = {0: _cache_rdd(self._blocks.map(lambda block: 0.0))}
        self._with_margins = self._blocks.zip(self._margins[0])
        self._additions = []
        self._chain_length = max(2, chain_length)
        self._move, self.steps = margins_after, []

    def __enter__(self) -> "BinnedRows":
        return self

    def __exit__(self, *_) -> None:
        for rdd in (self._blocks, *self._margins.values()):
            rdd.unpersist()
        for broadcast in self._additions:
            broadcast.destroy()

    def add(self, steps: Sequence[MarginUpdate]) -> None:
        """Add trees to the margins, evaluated lazily on the next pass. `self.steps` records all updates so far."""
        self.steps += steps
        self._additions.append(self.spark.sparkContext.broadcast(steps))
        version = len(self._additions)
        base_version = max(self._chain_starts() - {version})
        broadcasts = self._additions[base_version:]
        update_fn = self._move
        base_rdd = self._blocks.zip(self._margins[base_version])
        updated_rdd = base_rdd.map(
            lambda row: update_fn(
                *row, [step for bc in broadcasts for step in bc.value]
            )
        )
        self._margins[version] = _cache_rdd(updated_rdd)
        self._with_margins = self._blocks.zip(self._margins[version])

    def histograms(
        self, requests: Sequence[HistogramRequest], row_share: float
    ) -> np.ndarray:
        """Return sampled row counts and residual sums, indexed by node, statistic, label, feature and bin."""
        input_count, results = len(self.cuts), []
        for start in range(0, len(requests), _REQUESTS_PER_PASS):
            batch = requests[start : start + _REQUESTS_PER_PASS]
            histogram_fn = partial(
                error_cells,
                requests=batch,
                input_count=input_count,
                row_share=row_share,
            )
            results.append(
                _merge_histograms(self._by_task(histogram_fn), batch, input_count)
            )
        return np.concatenate(results)

    def confusion_by_tree(self, steps: Sequence[MarginUpdate]) -> list[list[int]]:
        """Compute in a single pass the confusion counts (tn, fp, fn, tp) that adding each tree in turn would give."""
        return sum(self._by_task(partial(confusion_cells, steps=steps))).tolist()

    def _by_task(self, summary_fn: Callable) -> list:
        summaries = self._with_margins.mapPartitions(
            partial(task_summary, summary_fn)
        ).collect()
        for version in self._margins.keys() - self._chain_starts():
            self._margins.pop(version).unpersist()
        return summaries or [summary_fn([])]

    def _chain_starts(self) -> set[int]:
        """Return the margin versions (numbers of `add` calls) from which later versions will derive."""
        version = len(self._additions)
        return {
            version - version % self._chain_length**level
            for level in range(version.bit_length() + 1)
        }


class SharedBinnedRows(BinnedRows):
    """Binned rows whose passes are shared by several fits. Each fit has its own margins and feature `columns`.

    A fit is identified by its index in `columns`, and `add` takes (fit, margin update) pairs.
    """

    _most_task_rows = _MAX_SHARED_TASK_ROWS

    def __init__(self, *args, columns: Sequence[list[int]]):
        super().__init__(*args)
        self._columns = columns
        self._move = partial(margins_by_fit, columns=columns)

    def histograms_by_request(
        self, requests: Sequence[tuple[int, HistogramRequest, float]]
    ) -> Iterator[np.ndarray]:
        """Yield the `histograms` for each (fit, request, row subsample rate) tuple."""
        for start in range(0, len(requests), _REQUESTS_PER_PASS):
            batch = requests[start : start + _REQUESTS_PER_PASS]
            histogram_fns = [
                (
                    fit,
                    partial(
                        error_cells,
                        requests=[request],
                        input_count=len(self._columns[fit]),
                        row_share=rate,
                    ),
                )
                for fit, request, rate in batch
            ]
            for (fit, request, _), partials in zip(batch, self._by_fit(histogram_fns)):
                yield _merge_histograms(partials, [request], len(self._columns[fit]))

    def confusion_by_fit(
        self, steps: Sequence[Sequence[MarginUpdate]]
    ) -> list[list[list[int]]]:
        """Compute `confusion_by_tree` for every fit's margin updates in a single pass."""
        confusion_fns = [
            (fit, partial(confusion_cells, steps=fit_steps))
            for fit, fit_steps in enumerate(steps)
        ]
        return [sum(partials).tolist() for partials in self._by_fit(confusion_fns)]

    def _by_fit(self, summaries: Sequence[tuple[int, Callable]]) -> Iterator[tuple]:
        return zip(
            *self._by_task(
                partial(summaries_by_fit, summaries=summaries, columns=self._columns)
            )
        )


def _merge_histograms(
    partials: Sequence[tuple], requests: Sequence[HistogramRequest], input_count: int
) -> np.ndarray:
    """Merge the sparse per-task results of `error_cells` into one dense histogram per node."""
    cells = np.zeros(
        (
            2,
            input_count
            * sum(node_count for _, node_count, _ in requests)
            * 2
            * BIN_COUNT,
        ),
        np.int64,
    )
    for nonempty_bitmap, *stats in partials:
        nonempty_indices = np.flatnonzero(np.unpackbits(nonempty_bitmap).view(bool))
        for total, values in zip(cells, stats):
            total[nonempty_indices] += values
    return cells.reshape(2, input_count, -1, 2, BIN_COUNT).transpose(2, 0, 3, 1, 4)


def _cache_rdd(rows: RDD) -> RDD:
    """Persist an RDD with a batch size of 1, so that `zip` need not reserialize both sides in Python to align them.

    Items stay in memory as plain byte arrays, since a serialized cache would be decompressed again on every pass.
    """
    return rows._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
