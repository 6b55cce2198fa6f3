"""Near-duplicate clustering of SimHash fingerprints, using covering codes for an exact Hamming-distance self-join.

Fingerprints are deduplicated first. Each distinct fingerprint is then replicated to the bucket of every nearby
codeword, or *anchor* (see `covering_codes`). Within a bucket, the rows flagged `home` (the build side) are compared
with all rows (the probe side). Skewed buckets are split into tiles. Tasks emit a spanning forest of their matches
rather than all matching pairs.

Text is tokenized on ASCII whitespace, with A-Z lower-cased. A text with fewer words than a shingle is treated as one
shingle. A null, empty or blank text has fingerprint 0 and is matched like any other. Duplicate rows share a cluster,
a null id is never the id of a cluster that has a non-null one, and empty input returns no rows.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from cardrisk.llm import arrays
from cardrisk.llm.corpus import (
    ROW_KEY,
    wrap_rows_in_struct,
    materialize_keyed_texts,
    row_key_columns,
    salted_join,
    filter_candidate_rows,
)
from cardrisk.llm.covering_codes import (
    CodeBlock,
    CoveringCode,
    build_blocks,
    select_cheapest_blocks,
)
from cardrisk.operators.components import connected_components
from cardrisk.sources.scratch import materialize
from cardrisk.sources.tables import create_small_df

_TILE_KEY = ["anchor", "home_piece", "visitor_piece"]
_TILE_ROWS = 2048
_MAX_HAMMING_DISTANCE = 8
_HASHES_PER_BATCH = 2**14
_ROWS_PER_BATCH = 20_000
_PAIRS_PER_BATCH = 2**18


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    codes: Sequence[CoveringCode] | None = None,
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints match if they differ in at most `max_distance` bits. By default, `codes` are chosen based on the
    number of fingerprints. Neither `codes` nor `tile_rows` affects the result. Long texts are not truncated, so
    memory use is proportional to text length.
    """
    fingerprints_df = _compute_fingerprints(documents, shingle_words)
    representatives_df = _find_cluster_representatives(
        fingerprints_df, max_distance, codes, tile_rows
    )
    clustered_df = salted_join(
        fingerprints_df,
        representatives_df.drop("member"),
        ["fingerprint"],
        ["member"],
        "inner",
    )
    return clustered_df.select(
        "member.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    codes: Sequence[CoveringCode] | None = None,
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` cluster, preserving all columns."""
    fingerprints_df = _compute_fingerprints(documents, shingle_words)
    representatives_df = _find_cluster_representatives(
        fingerprints_df, max_distance, codes, tile_rows
    )
    retained_keys_df = materialize(
        representatives_df.filter("member = leader").select(
            "leader.doc", "leader.variant"
        )
    )

    def deduplicate(candidates_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("doc"))
        return (
            candidates_df.withColumn("copy", row_number)
            .filter("copy = 1")
            .join(retained_keys_df, ROW_KEY, "left_semi")
        )

    duplicate_keys_df = materialize(
        fingerprints_df.select("member.doc", "member.variant").exceptAll(
            retained_keys_df
        )
    )
    return filter_candidate_rows(
        wrap_rows_in_struct(documents, *row_key_columns()),
        duplicate_keys_df,
        deduplicate,
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash, in which a bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    hashes = arrays.hash_shingles(words, min(shingle_words, len(words))).astype(
        "<u8", copy=False
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                simhash(text, shingle_words)
                for text in arrays.iter_text_bytes(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    schema = "doc bigint, variant int, doc_id bigint, fingerprint bigint"
    fingerprints_df = materialize_keyed_texts(documents).mapInArrow(
        fingerprint_batches, schema
    )
    return materialize(
        fingerprints_df.select(
            "fingerprint", struct(*ROW_KEY, "doc_id").alias("member")
        )
    )


def _find_cluster_representatives(
    fingerprints_df: DataFrame,
    max_distance: int,
    codes: Sequence[CoveringCode] | None,
    tile_rows: int,
) -> DataFrame:
    """Return each distinct fingerprint with its smallest `member` and its cluster's smallest member as `leader`."""
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {_MAX_HAMMING_DISTANCE}")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    blocks = (
        build_blocks(codes, max_distance)
        if codes
        else select_cheapest_blocks(distinct_df.count(), max_distance)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(tiles, max_distance)
            for tiles in arrays.rebatch_by_group(batches, _TILE_KEY, _ROWS_PER_BATCH)
        )

    tiles_df = _assign_tiles(
        _explode_anchors(distinct_df, blocks), tile_rows
    ).repartition(*_TILE_KEY)
    edges_df = materialize(
        tiles_df.sortWithinPartitions(*_TILE_KEY, "fingerprint").mapInArrow(
            find_edges, "a string, b string"
        )
    )
    components_df = connected_components(edges_df).select(
        col("node").cast("bigint").alias("fingerprint"), "component"
    )
    matched_df = materialize(distinct_df.join(components_df, "fingerprint"))
    representatives_df = materialize(
        matched_df.groupBy("component").agg(F.min("member").alias("leader"))
    )
    assignments_df = salted_join(
        matched_df, representatives_df, ["component"], ["fingerprint"], "inner"
    ).select("fingerprint", "leader")
    return materialize(
        distinct_df.join(assignments_df, "fingerprint", "left").withColumn(
            "leader", coalesce("leader", "member")
        )
    )


def _explode_anchors(fingerprints_df: DataFrame, blocks: list[CodeBlock]) -> DataFrame:
    """Return one row per fingerprint and `anchor` within the covering radius plus the block's distance."""
    # The bit-flip lookup table depends only on the codes and the distance, not on the data.
    bit_flips_df = create_small_df(
        fingerprints_df.sparkSession,
        [
            (block_index, *move)
            for block_index, block in enumerate(blocks)
            for move in block.moves()
        ],
        "block int, syndrome int, flips bigint, home boolean",
    )
    blocks_df = fingerprints_df.select(
        "fingerprint",
        inline(
            array(
                *[
                    _build_block_struct(*indexed_block)
                    for indexed_block in enumerate(blocks)
                ]
            )
        ),
    )
    anchor = xxhash64("block", col("bits").bitwiseXOR(col("flips")))
    return blocks_df.join(broadcast(bit_flips_df), ["block", "syndrome"]).select(
        anchor.alias("anchor"), "fingerprint", "home"
    )


def _build_block_struct(block_index: int, block: CodeBlock) -> Column:
    bits = shiftrightunsigned("fingerprint", block.shift).bitwiseAND(
        2**block.code.length - 1
    )
    parities = [
        bit_count(bits.bitwiseAND(mask)) % 2 for mask in block.code.parity_masks()
    ]
    syndrome = sum(
        (parity * 2**bit_index for bit_index, parity in enumerate(parities)), lit(0)
    )
    return struct(
        lit(block_index).alias("block"), bits.alias("bits"), syndrome.alias("syndrome")
    )


def _assign_tiles(anchors_df: DataFrame, tile_rows: int) -> DataFrame:
    """Salt the build and probe sides of each skewed anchor, and assign one tile to each pair of salts.

    The build salt is `home_piece` and the probe salt is `visitor_piece`. Build rows are also on the probe side.
    """
    row_counts = {"home_pieces": count_if("home"), "visitor_pieces": count("*")}
    salt_counts_df = anchors_df.groupBy("anchor").agg(
        *[
            ceil(row_count / tile_rows).alias(name)
            for name, row_count in row_counts.items()
        ]
    )
    skewed_df = materialize(salt_counts_df.filter("visitor_pieces > 1"))
    build_salt, probe_salt = (
        pmod(xxhash64("fingerprint"), col(name)) for name in row_counts
    )
    all_build_salts, all_probe_salts = (
        sequence(lit(0), col(name) - 1) for name in row_counts
    )
    return (
        anchors_df.join(skewed_df, "anchor", "left")
        .fillna(1, list(row_counts))
        .filter("home_pieces > 0")
        .withColumn("home_piece", explode(all_build_salts))
        .withColumn("home", col("home") & (col("home_piece") == build_salt))
        .withColumn(
            "visitor_piece",
            explode(when(col("home"), all_probe_salts).otherwise(array(probe_salt))),
        )
        .select(*_TILE_KEY, "fingerprint", "home")
    )


def _find_spanning_edges(tiles: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Compare each `home` fingerprint with the larger ones in its tile, and return edges from matches to their roots."""
    fingerprints = tiles["fingerprint"].to_numpy()
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    tile_bounds = np.append(
        arrays.find_run_starts(*[tiles[name].to_numpy() for name in _TILE_KEY]),
        len(tiles),
    )
    build_rows = np.flatnonzero(tiles["home"].to_numpy())
    pair_counts = (
        tile_bounds[np.searchsorted(tile_bounds, build_rows, side="right")]
        - build_rows
        - 1
    )

    roots = np.arange(len(nodes))
    for start, end in pairwise(
        [
            *arrays.find_run_starts(np.cumsum(pair_counts) // _PAIRS_PER_BATCH),
            len(build_rows),
        ]
    ):
        a = np.repeat(build_rows[start:end], pair_counts[start:end])
        b = arrays.ranges(build_rows[start:end] + 1, pair_counts[start:end])
        is_match = np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
        roots = _union_sets(roots, node_indices[a[is_match]], node_indices[b[is_match]])
    has_parent = roots != np.arange(len(nodes))
    edges = {"a": nodes[has_parent], "b": nodes[roots[has_parent]]}
    return pa.record_batch(
        {
            name: pa.array(endpoints).cast(pa.string())
            for name, endpoints in edges.items()
        }
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair in `a` and `b` with vectorized union-find, and return each node's root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a, b = a[is_disjoint], b[is_disjoint]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
