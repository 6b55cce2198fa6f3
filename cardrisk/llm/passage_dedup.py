"""Remove passages that are near-duplicates of a passage in an earlier document, using compact windows.

Each text is tokenized into word shingles. For a given hash function, a node of the text's Cartesian tree represents
all passages that contain the node and lie within its subtree. These passages share a min-hash, so a single record, a
*compact window*, describes them all (Peng, Wang and Deng, SIGMOD 2023). An interval join finds the passages that fall
in matched windows for enough hash functions, and these candidates are verified by shingle Jaccard similarity.

1. Reduce texts to the segments whose tokens mostly occur at least twice, and deduplicate identical segments, keeping
   the first occurrence.
2. Match each window to the first window with the same min-hash. This resolves most of a group of duplicates with one
   comparison each. Any remaining exact duplicates are found by their digests.
3. Cluster the documents by the matches so far. Where tokens are still unmatched, match windows against all earlier
   ones, unless the passage is already marked for removal and both documents are in the same cluster.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    sort_array,
    struct,
)

from cardrisk.llm import arrays
from cardrisk.llm.corpus import (
    ROW_KEY,
    wrap_rows_in_struct,
    materialize_keyed_texts,
    row_key_columns,
    salted_join,
    stores_only_result,
)
from cardrisk.llm.passage_copies import copied_stretches, verbatim_copies
from cardrisk.llm.passage_search import search_all, search_firsts
from cardrisk.llm.passage_settings import PassageSettings
from cardrisk.llm.passage_stretches import (
    SEGMENT_KEY,
    contested_stretches,
    shared_stretches,
)
from cardrisk.llm.words import TokenizedText, tokenize_words
from cardrisk.operators.components import connected_components
from cardrisk.sources.scratch import materialize

_PASSAGES_TYPE = pa.list_(
    pa.struct(
        [
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("source_id", pa.int64()),
            ("similarity", pa.float64()),
        ]
    )
)
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_removed bigint,"
    " passages array<struct<start: bigint, end: bigint, source_id: bigint, similarity: double>>"
)
_TEXT_CHUNK_BYTES = 2**19


def remove_repeated_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove passages that are near-duplicates of a passage of similar length in a document with a smaller id.

    Returns one row per input row with `doc_id`, the remaining `text`, `n_removed` (in bytes) and the verified
    `passages`, each with its byte range in the original text, `source_id` and similarity. Not every similar document
    is listed as a source, but the listed sources transitively connect the same documents. Matching ignores ASCII case
    and whitespace differences.

    All exact duplicates are removed. A near-duplicate can be missed if too few of its min-hashes match the source's.
    If it overlaps another removed passage, its remainder may be kept unless that is a duplicate passage on its own.
    With `screen_pairs`, a borderline match may also be kept if it differs by doubled words and is already linked to
    its source.

    Nothing is removed from null, empty or short texts; a null text is returned as an empty string. Very long texts are
    not split, so memory use is proportional to text length. Rows with the same id are never compared, so duplicate rows
    get the same result. Rows with a null id are treated as one document that sorts last. Empty input returns no rows,
    and other columns are ignored.
    """
    texts = materialize_keyed_texts(documents)
    with_passages = texts.join(
        _collect_passages_by_text(texts, settings), ROW_KEY, "left"
    )
    return with_passages.mapInArrow(
        lambda batches: _remove_passages(batches, settings.shingle_words),
        _RESULT_SCHEMA,
    )


def add_duplicate_clusters(deduplicated: DataFrame) -> DataFrame:
    """Add cluster columns to a materialized DataFrame with `doc_id` and `passages`.

    A cluster is a connected component of documents linked by duplicate passages. `class_id` is its smallest id and
    `class_size` its number of distinct ids. Existing columns with these names are replaced; all others are preserved.
    A document without links is a singleton cluster. Rows with the same id, or with a null id, count as one document.
    Null `passages` are treated as empty, and empty input returns no rows.
    """
    rows = wrap_rows_in_struct(
        deduplicated.drop("class_id", "class_size"), row_key_columns()[0]
    )
    links = rows.select(
        "doc", explode(array_distinct("row.passages.source_id")).alias("source")
    )
    return rows.join(_compute_clusters(links), "doc", "left").selectExpr(
        "row.*",
        "coalesce(class_id, row.doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
    )


@stores_only_result
def _collect_passages_by_text(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    segments = shared_stretches(texts, settings)
    duplicate_segments = copied_stretches(segments)
    unique_segments = materialize(
        segments.join(duplicate_segments, SEGMENT_KEY, "left_anti").dropDuplicates(
            SEGMENT_KEY
        )
    )
    matches = search_firsts(unique_segments, settings)
    matches = matches.unionByName(
        verbatim_copies(unique_segments, matches, settings.min_tokens)
    )
    first_pass_matches = matches.unionByName(duplicate_segments)

    clusters = _compute_clusters(first_pass_matches).select("doc", "class_id")
    unresolved_segments = materialize(
        _join_clusters(
            contested_stretches(unique_segments, matches, settings), "doc", clusters
        )
    )
    second_pass_matches = _join_clusters(
        search_all(unresolved_segments, settings), "source", clusters
    )

    passages = _drop_nested_passages(first_pass_matches, "source").union(
        _drop_nested_passages(second_pass_matches, "class_id")
    )
    return passages.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("passage")).alias("passages")
    )


@stores_only_result
def _compute_clusters(links: DataFrame) -> DataFrame:
    """Return `class_id` and `class_size` for each document that appears in `links` as a `doc` or `source`."""
    components = connected_components(
        links.selectExpr("string(doc) AS a", "string(source) AS b")
    )
    members = components.selectExpr("bigint(node) AS doc", "component")
    clusters = members.groupBy("component").agg(
        F.min("doc").alias("class_id"), count("*").alias("class_size")
    )
    return salted_join(
        members, materialize(clusters), ["component"], ["doc"], "inner"
    ).drop("component")


def _join_clusters(rows: DataFrame, doc_col: str, clusters: DataFrame) -> DataFrame:
    joined = salted_join(
        rows, clusters.withColumnRenamed("doc", doc_col), [doc_col], SEGMENT_KEY, "left"
    )
    return joined.withColumn("class_id", coalesce("class_id", doc_col))


def _drop_nested_passages(matches: DataFrame, link_col: str) -> DataFrame:
    """Return each `passage` in text-level token offsets, dropping those nested in another with the same `link_col`."""
    with_text_offsets = matches.withColumns(
        {name: col("origin") + col(name) for name in ("start", "end")}
    )
    sort_cols = ["start", desc("end"), "source", "similarity"]
    preceding_rows = (
        Window.partitionBy(*ROW_KEY, link_col)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost = with_text_offsets.withColumn(
        "reached", F.max("end").over(preceding_rows)
    ).filter("reached IS NULL OR end > reached")
    return outermost.select(
        *ROW_KEY, struct("start", "end", "source", "similarity").alias("passage")
    )


def _remove_passages(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in arrays.iter_chunk_slices(batch["text"], _TEXT_CHUNK_BYTES):
            rows = batch[chunk_slice]
            texts, row_matches = (
                list(arrays.iter_text_bytes(rows["text"])),
                rows["passages"].to_pylist(),
            )
            tokenized = iter(
                tokenize_words(
                    rows["text"].filter(rows["passages"].is_valid()), shingle_words
                )
            )
            passages = [
                (
                    _to_byte_ranges(matches, next(tokenized), shingle_words)
                    if matches
                    else []
                )
                for matches in row_matches
            ]
            cleaned_texts = [
                arrays.remove_spans(text, [span[:2] for span in spans])[0]
                for text, spans in zip(texts, passages)
            ]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
                    "n_removed": pa.array(
                        [
                            len(text) - len(cleaned)
                            for text, cleaned in zip(texts, cleaned_texts)
                        ],
                        pa.int64(),
                    ),
                    "passages": pa.array(passages, _PASSAGES_TYPE),
                }
            )


def _to_byte_ranges(
    passages: list[dict], words: TokenizedText, shingle_words: int
) -> list[tuple]:
    return [
        (
            int(words.starts[start]),
            int(words.ends[end + shingle_words - 2]),
            source,
            similarity,
        )
        for start, end, source, similarity in map(dict.values, passages)
    ]
