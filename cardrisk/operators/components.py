"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass, every node merges into its neighbour with the lowest pseudo-random priority. The graph shrinks by
a constant factor per pass, regardless of its diameter. Each task first contracts its local edges into star
graphs, which eliminates most passes. High-degree nodes cause no skew because their edges are only used in
aggregations and salted joins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup
from cardrisk.session import register_pickle_by_value
from cardrisk.sources.scratch import materialize

register_pickle_by_value(__name__)

_MAX_EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_batch: int = _MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Return each `node` and its `component`, given undirected edges between the string columns `a` and `b`.

    A component is identified by one of its nodes. Each task buffers about `edges_per_batch` edges in memory.
    """
    merge_mappings = []
    while not merge_mappings or not edges_df.isEmpty():
        seed = lit(len(merge_mappings))
        ranked_df = edges_df.select(
            "a",
            "b",
            *[
                xxhash64(seed, endpoint).alias(f"{endpoint}_priority")
                for endpoint in "ab"
            ],
        )
        stars_df = materialize(
            ranked_df.mapInArrow(
                lambda batches: _build_star_edges(batches, edges_per_batch),
                "a string, b string",
            )
        )
        min_neighbour = F.min(struct(xxhash64(seed, "b"), "b"))["b"]
        merge_mappings.append(
            materialize(
                stars_df.groupBy(col("a").alias("node")).agg(
                    min_neighbour.alias("component")
                )
            )
        )
        edges_df = materialize(_contract_edges(stars_df, merge_mappings[-1]))

    components_df = merge_mappings.pop()
    for mapping_df in reversed(merge_mappings):
        roots_df = components_df.select(
            col("node").alias("component"), col("component").alias("merged_into")
        )
        joined_df = lookup(
            Groups.of(mapping_df, "component", spread_by=["node"]), roots_df
        )
        components_df = materialize(
            joined_df.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return components_df


def _contract_edges(stars_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Relabel edges after a merge, dropping self-loops and duplicates. Only the star centres (`b`) can be skewed."""
    centre_groups = Groups.of(stars_df, "b", spread_by=["a"])
    return (
        lookup(centre_groups, mapping_df.toDF("b", "new_b"))
        .join(mapping_df.toDF("a", "new_a"), "a")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def _build_star_edges(
    batches: Iterator[pa.RecordBatch], edges_per_batch: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= edges_per_batch:
            yield _link_to_centres(pa.Table.from_batches(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _link_to_centres(pa.Table.from_batches(buffer))


def _link_to_centres(edges: pa.Table) -> pa.RecordBatch:
    """Return one edge from each node to the lowest-priority node in its local connected component."""
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .cast(pa.large_string())
        .combine_chunks()
    )
    endpoints = endpoints.dictionary_encode()
    priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priority[endpoints.indices.to_numpy()] = np.concatenate(
        [edges["a_priority"].to_numpy(), edges["b_priority"].to_numpy()]
    )
    priority_order = np.argsort(priority)
    nodes = endpoints.dictionary.take(priority_order).cast(pa.string())
    a, b = np.argsort(priority_order)[endpoints.indices.to_numpy()].reshape(2, -1)

    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pa.record_batch([nodes, nodes.take(parent)], names=["a", "b"])
