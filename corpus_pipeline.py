"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir). All but the last return the `documents` columns and pass through
any extra columns, regardless of name. Every stage allows null ids, treats null text as empty, never truncates long
text, and returns no rows for empty input.

Stages that send text to Python workers set a session-wide Arrow batch byte limit if none is set, and leave it set.
"""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.llm import recipe
from cardrisk.llm.corpus import freeing_shuffles, limit_arrow_batch_bytes
from cardrisk.llm.exact_dedup import drop_exact_duplicates
from cardrisk.llm.simhash_dedup import drop_near_duplicates
from cardrisk.sources.scratch import (
    materialize,
    rolling_table,
    scratch_path,
    scratch_scope,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model fitted on these documents and the labels in `sf_dir`.

    Scores at or above the threshold are dropped. Duplicate rows are kept or dropped together; null labels are ignored.
    """
    limit_arrow_batch_bytes(spark)
    return recipe.build_toxicity_model(docs, sf_dir).drop_toxic(
        docs, recipe.TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace.

    Keeps the longest, breaking ties by smallest id. Duplicate rows collapse to one, as do all blank texts.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one document per cluster of similar SimHash fingerprints.

    Keeps the smallest id, and duplicate rows collapse to one. All texts with no words form a single cluster.
    """
    limit_arrow_batch_bytes(spark)
    return drop_near_duplicates(
        docs, recipe.SIMHASH_SHINGLE_WORDS, recipe.SIMHASH_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, so that each appears zero, one or two times.

    Ties are broken by a seeded ordering. A null source is treated like any other, duplicate rows count as separate
    documents, and texts with no words are never sampled.
    """
    return recipe.build_source_mix(docs).mixed()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk, with its position in a packed sequence.

    Duplicate rows are each packed, and equal-length chunks are ordered by id. Empty text yields only the end token.
    """
    limit_arrow_batch_bytes(spark)
    return recipe.build_packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage.

    A stage's input and intermediate tables are deleted as soon as its result is written.
    """
    docs = recipe.read_corpus_table(spark, sf_dir)
    result_path = scratch_path(spark, "sequences")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with rolling_table(spark) as rewrite, freeing_shuffles(spark):
        for stage in filter_stages:
            with scratch_scope(spark):
                docs = rewrite(stage(spark, docs, sf_dir))
        with scratch_scope(spark):
            return materialize(final_stage(spark, docs, sf_dir), result_path)
