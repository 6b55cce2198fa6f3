"""Pack documents into fixed-length training sequences using first-fit decreasing bin packing.

A document is split into chunks only if it is longer than a sequence. Documents are randomly partitioned into groups of
a few thousand, and each group is packed independently. A random group has the same length distribution as the corpus,
so it packs almost as efficiently as the whole corpus. Chunks that fill a sequence need no packing and go into separate
layers of their group, so a task holds one chunk per document at a time, regardless of document length.

Null or empty text produces only the end token. Every row is a separate document, even with a null or duplicate id.
Empty input returns no rows, and extra columns are ignored.
"""

import math
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardrisk.llm import arrays
from cardrisk.llm.corpus import ROW_KEY, materialize_keyed_texts
from cardrisk.llm.tokenizing import Encoder

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)
_CHUNK_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "token_ids"]
_TOKEN_ID_BYTES = 4
_TEXT_CHUNK_BYTES = 2**22
_LAYERS = 2**20


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    sequence_length: int = 4096,
    group_documents: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Tokenise each document, append `end_id`, and pack its chunks into sequences of at most `sequence_length` tokens.

    Returns one row per chunk: `doc_id`, its `start` and `length` within the document's `doc_tokens`, its `token_ids` as
    little-endian uint32 values, and its `sequence_id` and `offset`. Sequence ids are not consecutive.
    The vocabulary is broadcast, so executors do not need access to `tokenizer_file`.
    """
    if sequence_length < 1 or group_documents < 1:
        raise ValueError("sequence_length and group_documents must be positive")
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        {"text": Path(tokenizer_file).read_text("utf-8")}
    )
    num_groups = max(1, math.ceil(documents.count() / group_documents))

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A broadcast value lives as long as its Python worker, so later tasks reuse the encoder's word cache.
        encoder = vocabulary.value.setdefault(
            "encoder", Encoder(vocabulary.value["text"])
        )
        for batch in batches:
            for row_slice in arrays.iter_chunk_slices(batch["text"], _TEXT_CHUNK_BYTES):
                yield _tokenise_and_chunk(
                    batch[row_slice], encoder, end_id, sequence_length
                )
                arrays.release_memory()

    def pack_group(key: tuple, chunks: pa.Table) -> pa.Table:
        order = np.lexsort(
            [
                *[chunks[name].to_numpy() for name in ("start", *ROW_KEY)],
                -chunks["length"].to_numpy(),
            ]
        )
        placements = np.empty((len(chunks), 2), dtype=np.int64)
        placements[order] = first_fit(
            chunks["length"].to_numpy()[order].tolist(), sequence_length
        )
        group, layer = (scalar.as_py() for scalar in key)
        sequence_ids = pa.array(
            (placements[:, 0] * num_groups + group) * _LAYERS + layer
        )
        packed = chunks.select(_CHUNK_COLUMNS).append_column(
            "sequence_id", sequence_ids
        )
        return packed.append_column("offset", pa.array(placements[:, 1]))

    chunks = materialize_keyed_texts(documents).mapInArrow(
        tokenise_partition, f"doc bigint, variant int, copy bigint, {_CHUNK_SCHEMA}"
    )
    group = pmod(xxhash64(lit(seed), *ROW_KEY, "copy"), lit(num_groups))
    layer = expr(
        f"if(start + length = doc_tokens, 0, (start div length + 1) % {_LAYERS})"
    )
    grouped = chunks.withColumns({"group": group, "layer": layer}).groupBy(
        "group", "layer"
    )
    return grouped.applyInArrow(
        pack_group, f"{_CHUNK_SCHEMA}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(
    chunks: DataFrame, *, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return each `sequence_id` with its `token_ids` and the `doc_ids` and `lengths` of its chunks, in order.

    A sequence is padded to `sequence_length` unless its length is a power of two. Empty input returns no rows,
    and extra columns are ignored.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("length")
    )
    token_bytes = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_size = (
        when(bit_count("length") == 1, col("length")).otherwise(sequence_length)
        * _TOKEN_ID_BYTES
    )
    padded = rpad(
        token_bytes,
        padded_size.cast("int"),
        lit(pad_id.to_bytes(_TOKEN_ID_BYTES, "little")),
    )
    boundary_columns = [
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    ]
    return sequences.select("sequence_id", padded.alias("token_ids"), *boundary_columns)


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each item in order to the first bin with enough free space, and return its bin index and offset.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree.
    Finding a bin and updating the tree each take O(log n) time.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    placements = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placements.append((node - num_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node > 1:
            node //= 2
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return placements


def _tokenise_and_chunk(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int, sequence_length: int
) -> pa.RecordBatch:
    token_ids, offsets = encoder.encode(batch["text"])
    token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_tokens = np.diff(offsets) + 1
    chunk_counts = -(-doc_tokens // sequence_length)
    row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
    starts = arrays.ranges(np.zeros_like(chunk_counts), chunk_counts) * sequence_length
    lengths = np.minimum(doc_tokens[row_indices] - starts, sequence_length)
    # Number the rows that share an id so that even identical rows can hash to different groups.
    copy_numbers = arrays.cumulative_count(batch["doc"].to_numpy())
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in ROW_KEY}
        | {
            "copy": copy_numbers[row_indices],
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
        }
        | {
            "doc_tokens": doc_tokens[row_indices],
            "token_ids": arrays.to_binary_array(
                token_ids, arrays.counts_to_offsets(lengths)
            ),
        }
    )
