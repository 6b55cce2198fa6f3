"""Align the tokens of two tokenizers, for transferring labels or logits from one model to another.

Both tokenizers encode the same text with a leading space. Their token end offsets, in bytes, are intersected by
galloping search (`galloping`), which splits both sequences into *groups* that cover the same bytes (`token_groups`).
A *link* is a pair of tokens in the same group, one from each tokenizer. Counting links over a corpus gives a lexicon
that maps one vocabulary to the other.

A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it, as with invalid UTF-8.
Long texts are not truncated and use memory proportional to their length, even if they form a single group. Each row is
a separate document, so duplicate rows are all counted, and ids may be null. Empty input produces no rows, and extra
columns are ignored. The vocabularies are broadcast, so executors do not need access to the vocabulary files.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, try_validate_utf8, xxhash64

from cardrisk.llm import arrays
from cardrisk.llm.token_groups import TokenAligner, Alignment
from cardrisk.llm.vocabularies import vocabulary_of
from cardrisk.session import get_shuffle_partition_count
from cardrisk.sources.scratch import materialize

_LIST_COLUMNS = (
    "a_ids",
    "b_ids",
    "a_group_sizes",
    "b_group_sizes",
    "overlap_starts",
    "overlap_ends",
)
_SUMMARY_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
_SCORED_SCHEMA = f"{_SUMMARY_SCHEMA}, n_best bigint, count_sum bigint"
_LEXICON_COLUMNS = ["pair", "documents", "is_best"]
_BLOCK_TOKENS = 2**22
_SCORING_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class LinkCounts:
    """Link statistics for a corpus, per token pair and per document.

    `lexicon` has one row per linked `a_id` and `b_id`, with the number of `documents` that link them and `is_best`,
    which is true for the highest count of each `a_id`, including ties.

    `documents` has each `doc_id` with its token counts `n_a` and `n_b`, `n_groups`, `n_links`, `n_best` (the number of
    best links), `count_sum` (the sum of its links' lexicon counts) and `groups_sha256` (a digest of all its groups).
    """

    lexicon: DataFrame
    documents: DataFrame


def align_tokens(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Return each row's `doc_id`, its `a_ids` and `b_ids`, and the number of each in every consecutive group.

    The b tokens that share a byte with a token `n` are those in the zero-based, half-open range from
    `overlap_starts[n]` to `overlap_ends[n]`.
    """

    def build_list_columns(alignment: Alignment) -> dict:
        columns = [
            alignment.a,
            alignment.b,
            *alignment.group_sizes(),
            *alignment.overlaps(),
        ]
        return {
            name: column.cast(pa.list_(pa.int32()))
            for name, column in zip(_LIST_COLUMNS, columns, strict=True)
        }

    schema = ", ".join(
        ["doc_id bigint", *[f"{name} array<int>" for name in _LIST_COLUMNS]]
    )
    return _map_alignments(
        documents, _read_vocabulary_files(a_file, b_file), build_list_columns, schema
    )


def count_links(
    documents: DataFrame, a_file: str, b_file: str, max_broadcast_pairs: int = 4_000_000
) -> LinkCounts:
    """Count links across all documents and score each document's links by those counts. Texts are encoded once.

    A lexicon of up to `max_broadcast_pairs` entries (17 bytes each) is broadcast. For a larger one, each block of
    documents receives only the entries it needs. Both strategies give the same result.
    """
    definitions = _read_vocabulary_files(a_file, b_file)
    aligner = TokenAligner(*map(vocabulary_of, definitions))
    summaries = _map_alignments(
        documents,
        definitions,
        _summarize_alignment,
        f"{_SUMMARY_SCHEMA}, pairs binary, times binary",
    )
    linked = materialize(summaries, compression="zstd")
    lexicon = materialize(_build_lexicon(linked, aligner.pair_type, aligner.b_size))
    score_fn = (
        _score_by_broadcast
        if lexicon.count() <= max_broadcast_pairs
        else _score_by_blocks
    )
    scored = score_fn(linked, lexicon.select(_LEXICON_COLUMNS), aligner.pair_type)
    columns = "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    return LinkCounts(lexicon.drop("pair"), scored.select(columns))


def _read_vocabulary_files(*files: str) -> list[bytes]:
    return [Path(file).read_bytes() for file in files]


def _map_alignments(
    documents: DataFrame,
    definitions: list[bytes],
    build_columns: Callable[[Alignment], dict],
    schema: str,
) -> DataFrame:
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definitions": definitions}
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Cache the aligner in the broadcast value, which lives as long as its Python worker, so later tasks reuse it.
            if "aligner" not in broadcast_state.value:
                broadcast_state.value["aligner"] = TokenAligner(
                    *map(vocabulary_of, broadcast_state.value["definitions"])
                )
            for rows, alignment in broadcast_state.value["aligner"].align(
                batch["text"]
            ):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], **build_columns(alignment)}
                )

    text = coalesce(try_validate_utf8("text"), lit("")).alias("text")
    return documents.select(col("doc_id").cast("bigint"), text).mapInArrow(
        align_batches, schema
    )


def _summarize_alignment(alignment: Alignment) -> dict:
    pairs, link_counts, offsets = alignment.links()
    return {
        "n_a": alignment.a.value_lengths(),
        "n_b": alignment.b.value_lengths(),
        "n_groups": np.diff(alignment.first_groups),
        "n_links": arrays.sum_segments(link_counts, offsets),
        "groups_sha256": alignment.digests(),
        "pairs": arrays.to_binary_array(pairs, offsets),
        "times": arrays.to_binary_array(link_counts, offsets),
    }


def _build_lexicon(linked: DataFrame, pair_type: np.dtype, b_size: int) -> DataFrame:
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, counts = np.unique(
                arrays.flatten_bytes(batch["pairs"])[0].view(pair_type),
                return_counts=True,
            )
            yield pa.record_batch({"pair": pairs.astype(np.int64), "documents": counts})

    partial_counts = linked.select("pairs").mapInArrow(
        count_pairs, "pair bigint, documents bigint"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("documents").alias("documents"))
    entries = counts.selectExpr(
        "pair",
        f"int(pair div {b_size}) AS a_id",
        f"int(pair % {b_size}) AS b_id",
        "documents",
    )
    # Window partitions are bounded: even a frequent id has at most one entry per id of the other vocabulary.
    return entries.withColumn(
        "is_best",
        col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def _score_by_broadcast(
    linked: DataFrame, lexicon: DataFrame, pair_type: np.dtype
) -> DataFrame:
    entries = linked.sparkSession.sparkContext.broadcast(
        _to_sorted_arrays(lexicon.toArrow())
    )
    return linked.mapInArrow(
        lambda batches: (
            _score_links(batch, entries.value, pair_type) for batch in batches
        ),
        _SCORED_SCHEMA,
    )


def _score_by_blocks(
    linked: DataFrame, lexicon: DataFrame, pair_type: np.dtype
) -> DataFrame:
    """Score documents in blocks. Each block looks up a pair once, which avoids skew and limits shuffle volume."""

    def build_requests(key: tuple, block: pa.Table) -> pa.Table:
        pairs = np.unique(arrays.flatten_bytes(block["pairs"])[0].view(pair_type))
        return pa.table(
            {
                "block": np.full(len(pairs), key[0].as_py()),
                "pair": pairs.astype(np.int64),
            }
        )

    def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        return _score_links(
            block.drop_columns("block"), _to_sorted_arrays(entries), pair_type
        )

    num_blocks = max(
        get_shuffle_partition_count(linked.sparkSession),
        (linked.agg(F.sum("n_a")).first()[0] or 0) // _BLOCK_TOKENS,
    )
    with_block = linked.withColumn(
        "block", pmod(xxhash64("doc_id", "groups_sha256"), lit(num_blocks))
    )
    requests = (
        with_block.select("block", "pairs")
        .groupBy("block")
        .applyInArrow(build_requests, "block bigint, pair bigint")
    )
    return (
        with_block.groupBy("block")
        .cogroup(requests.join(lexicon, "pair").groupBy("block"))
        .applyInArrow(score_block, _SCORED_SCHEMA)
    )


def _to_sorted_arrays(entries: pa.Table) -> list[np.ndarray]:
    return [
        column.to_numpy()
        for column in entries.select(_LEXICON_COLUMNS).sort_by("pair").columns
    ]


def _score_links(
    linked: pa.RecordBatch | pa.Table, entries: list[np.ndarray], pair_type: np.dtype
) -> pa.RecordBatch | pa.Table:
    lexicon_pairs, doc_counts, is_best = entries
    n_best, count_sum = np.zeros((2, len(linked)), dtype=np.int64)
    for rows in arrays.iter_chunk_slices(linked["pairs"], _SCORING_BATCH_SIZE):
        pairs, byte_offsets = arrays.flatten_bytes(linked["pairs"][rows])
        link_counts, offsets = (
            arrays.flatten_bytes(linked["times"][rows])[0].view(np.int64),
            byte_offsets // pair_type.itemsize,
        )
        indices = np.searchsorted(lexicon_pairs, pairs.view(pair_type).astype(np.int64))
        n_best[rows], count_sum[rows] = (
            arrays.sum_segments(link_counts * values[indices], offsets)
            for values in (is_best, doc_counts)
        )
    summaries = linked.drop_columns(["pairs", "times"])
    return summaries.append_column("n_best", pa.array(n_best)).append_column(
        "count_sum", pa.array(count_sum)
    )
