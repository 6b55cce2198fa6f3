"""Exact maximum inner product search using tiled matrix multiplication.

Queries are partitioned into blocks and candidates into shards. Each task multiplies one block by one shard and keeps
the top k per query using partial selection. The partial results are merged by tree aggregation, so the number of
vectors or lists held by any task or group is bounded, and nothing is broadcast.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from cardrisk.llm.arrays import counts_to_offsets
from cardrisk.sources.scratch import materialize

_INT64_MAX = 2**63 - 1
_EXCLUDED_SCORE = -(2**63)
_MAX_EXACT_DOUBLE_INT = 2**53
_SCORES_PER_BATCH = 2**20


def quantize(vector: Column, scale: int) -> Column:
    """Compute floor(scale * x) for each component, clamped to the long range. Non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        scaled = greatest(
            least(value * scale, lit(float(_INT64_MAX))), lit(-float(_INT64_MAX))
        )
        return when(F.abs(value) < math.inf, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    tile_rows: int = 8192,
    fan_in: int = 32,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both DataFrames need a `vec_id` and an integer `vector`; other columns are ignored. Ties are broken by the smaller
    id, and the candidate with the query's own id is excluded. A query gets fewer rows if there are fewer candidates.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the smallest vector.
    Shorter vectors, including empty ones, are zero-padded. Scores are clamped to the long range.
    Each tile has about `tile_rows` rows from each DataFrame, and each merge combines up to `fan_in` top-k lists.
    """
    if k < 1 or tile_rows < 1 or fan_in < 2:
        raise ValueError("k and tile_rows must be positive, and fan_in at least 2")
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    num_blocks, num_shards = (
        max(1, math.ceil(df.count() / tile_rows)) for df in (queries, candidates)
    )

    def search(tile_key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k).append_column(
            "shard", pa.repeat(tile_key[1], len(block))
        )

    top_k_df = (
        _group_by_tile(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(_group_by_tile(candidates, "shard", num_shards, "block", num_blocks))
        .applyInArrow(
            search,
            "query_id bigint, best array<struct<loss: bigint, vec_id: bigint>>, shard bigint",
        )
    )
    while num_shards > 1:
        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
        top_k_df = top_k_df.groupBy(
            "query_id", expr(f"shard div {fan_in}").alias("shard")
        ).agg(merged.alias("best"))
        num_shards = math.ceil(num_shards / fan_in)
    ranked_df = top_k_df.select("query_id", posexplode("best").alias("place", "hit"))
    return ranked_df.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.loss AS score"
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda value: value.isNotNull())
    )
    by_id = valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return materialize(
        by_id.agg(F.min(col("vector").cast("array<bigint>")).alias("vector"))
    )


def _group_by_tile(
    vectors: DataFrame,
    hash_axis: str,
    num_buckets: int,
    copy_axis: str,
    num_copies: int,
) -> GroupedData:
    """Group vectors by tile, hash-partitioning them along `hash_axis` and replicating them along `copy_axis`."""
    bucket = pmod(xxhash64("vec_id"), lit(num_buckets)).alias(hash_axis)
    replica = explode(sequence(lit(0).cast("bigint"), lit(num_copies - 1))).alias(
        copy_axis
    )
    return vectors.select("vec_id", "vector", bucket, replica).groupBy("block", "shard")


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's sorted top `k` within the shard. `loss` is the negated score, so lists sort ascending."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    left, right = _to_matrix(block["vector"]), _to_matrix(shard["vector"])
    dim = min(left.shape[1], right.shape[1])
    score_bound = dim * math.prod(
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (left, right)
    )
    dtype = float if score_bound < _MAX_EXACT_DOUBLE_INT else object
    left, right = left[:, :dim].astype(dtype), right[:, :dim].astype(dtype).T

    hits = [np.empty((3, 0), dtype=np.int64)]
    batch_size = math.ceil(_SCORES_PER_BATCH / max(1, len(shard)))
    for start in range(0, len(block) if len(shard) else 0, batch_size):
        scores = np.clip(
            left[start : start + batch_size] @ right, -_INT64_MAX, _INT64_MAX
        ).astype(np.int64)
        scores[query_ids[start : start + batch_size, None] == candidate_ids] = (
            _EXCLUDED_SCORE
        )
        rows, columns = np.nonzero(_top_k_mask(scores, min(k, len(shard))))
        hits.append(
            np.stack([candidate_ids[columns], -scores[rows, columns], start + rows])
        )
    hits = np.concatenate(hits, axis=1)
    ids, losses, rows = hits[:, np.lexsort(hits)]
    offsets = pa.array(
        counts_to_offsets(np.bincount(rows, minlength=len(block))), pa.int32()
    )
    top_k = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([losses, ids], ["loss", "vec_id"])
    )
    return pa.table({"query_id": query_ids, "best": top_k})


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's `k` highest scores without a full sort. Ties go to the leftmost column."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    remaining = k - above.sum(axis=1, keepdims=True)
    return (above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining)) & (
        scores != _EXCLUDED_SCORE
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
