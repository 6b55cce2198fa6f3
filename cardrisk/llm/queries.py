"""Named queries that run each operator on a full table in a data directory, using its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from cardrisk.llm import recipe
from cardrisk.llm.exact_dedup import find_exact_duplicates
from cardrisk.llm.filter_audit import audit_filters, profile_texts
from cardrisk.llm.line_dedup import drop_repeated_lines
from cardrisk.llm.passage_dedup import remove_repeated_passages, add_duplicate_clusters
from cardrisk.llm.pii import pseudonymize_pii
from cardrisk.llm.quality_rules import evaluate_quality
from cardrisk.llm.recipe import read_corpus_table
from cardrisk.llm.simhash_dedup import find_near_duplicates
from cardrisk.llm.suffix_dedup import remove_repeated_strings
from cardrisk.llm.token_alignment import count_links
from cardrisk.llm.vector_search import quantize, top_inner_products
from cardrisk.sources.scratch import materialize

# Spark config entry for the surrogate key. Spark redacts entries with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.cardrisk.surrogateSecret"
_DEMO_SURROGATE_KEY = "public key for trials only"


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics for repeated substrings of at least 200 bytes."""
    return remove_repeated_strings(
        read_corpus_table(spark, data_dir), min_length=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, quantized in steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    documents = read_corpus_table(spark, data_dir)
    score = recipe.build_toxicity_model(documents, data_dir).score(col("text"))
    scored = documents.select(
        "doc_id", recipe.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its connected component.

    Two documents are linked if their fingerprints are within a Hamming distance of 4.
    """
    documents = read_corpus_table(spark, data_dir)
    groups = find_near_duplicates(
        documents, recipe.SIMHASH_SHINGLE_WORDS, recipe.SIMHASH_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymized. Set `SURROGATE_KEY_SETTING` for any use beyond a demo."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_SURROGATE_KEY)
    return pseudonymize_pii(read_corpus_table(spark, data_dir), key.encode())


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix samples from each document, with its source's size and target."""
    mix = recipe.build_source_mix(read_corpus_table(spark, data_dir))
    selection = mix.selection().selectExpr(
        "doc_id", "size", "sources[0] AS own", "size * size(taken_for) AS taken"
    )
    with_source = selection.join(
        broadcast(mix.sources), col("own").eqNullSafe(col("source"))
    )
    return with_source.select("doc_id", "size", "source_size", "target", "taken")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace differences."""
    duplicates = find_exact_duplicates(read_corpus_table(spark, data_dir))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 4,096-token sequences, with a checksum of its token IDs."""
    chunks = recipe.build_packed_sequences(read_corpus_table(spark, data_dir))
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics for line deduplication.

    Lines of at least 10 characters are kept only in the first document that contains them.
    """
    deduped = drop_repeated_lines(read_corpus_table(spark, data_dir), min_length=10)
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics for passages of 50 or more words that are 80% similar to an earlier one.

    Documents that duplicate each other, directly or transitively, form a cluster with a `class_id` and `class_size`.
    `source_doc_ids` lists the verified sources, which represent the other similar documents in the cluster.
    """
    removals = materialize(
        remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
            "doc_id",
            "n_removed",
            sha2("text", 256).alias("kept_sha256"),
            "passages",
            array_sort(array_distinct("passages.source_id")).alias("source_doc_ids"),
        )
    )
    return add_duplicate_clusters(removals)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the results of the base rules and the language/source outlier check."""
    count_cols = "n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    results = evaluate_quality(read_corpus_table(spark, data_dir))
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "distance", "peers"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five filters removes per source in all 120 orderings, including good and toxic counts."""
    documents = read_corpus_table(spark, data_dir)
    profiles = profile_texts(
        documents, coalesce("source", lit("")), recipe.AUDITED_SYMBOLS
    )
    flags = [
        expr("bool_or(quality = 1) AS is_good"),
        expr("bool_or(toxic = 1) AS is_toxic"),
    ]
    labels = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(*flags)
    filters = {
        name: expr(condition) for name, condition in recipe.AUDITED_FILTERS.items()
    }
    loss_metrics = {"good_lost": col("is_good"), "toxic_lost": col("is_toxic")}
    return audit_filters(profiles.join(labels, "doc_id", "left"), filters, loss_metrics)


def token_links(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report how frequent its links are in the corpus."""
    tokenizer_paths = [
        recipe.get_tokenizer_path(name, tokenizer_dir)
        for name in recipe.ALIGNED_TOKENIZERS
    ]
    return count_links(read_corpus_table(spark, data_dir), *tokenizer_paths).documents
