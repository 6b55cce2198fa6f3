"""Production operator settings shared by the named queries and the corpus pipeline."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, crc32, lit

from cardrisk.llm.mixing import MixPlan, plan_mix
from cardrisk.llm.packing import pack_documents
from cardrisk.llm.toxicity import ToxicityModel, fit_toxicity_model
from cardrisk.sources.tables import table_path

TOXICITY_THRESHOLD = 0.3
SIMHASH_SHINGLE_WORDS = 4
SIMHASH_DISTANCE = 4

# Rejection conditions for the filters in the interaction audit, and the symbols that filter D checks for.
AUDITED_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct_words < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}
AUDITED_SYMBOLS = "#$%&*|"

ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

_SOURCE_WEIGHTS = (5, 2, 1)
_TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set used to evaluate the toxicity model."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2, lit(False)
    )


def build_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the documents, excluding held-out labels."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity_model(documents, labels.filter(~is_held_out()))


def build_source_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return plan_mix(
        documents,
        array("source"),
        lambda sources: dict(zip(sources, cycle(_SOURCE_WEIGHTS))),
        budget=1.5,
        max_epochs=2,
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def build_packed_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences of 4,096 tokens."""
    return pack_documents(
        documents,
        get_tokenizer_path(_TOKENIZER_FILE, tokenizer_dir),
        end_id=2,
        sequence_length=4096,
    )
