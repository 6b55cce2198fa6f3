"""Score texts for toxicity using weak supervision.

1. Lexicons at several strength thresholds are induced from the labelled documents and used as labeling functions,
   alongside the built-in lexicons and patterns (`toxicity_voters`).
2. Every labeling function votes on every document. A generative model learns their accuracies and correlations from
   the counts of each vote pattern (`label_model`).
3. A logistic classifier is trained on that model's posterior labels. Its features come only from the text, and use
   match counts rather than thresholded votes. It also learns its own lexicons from the posterior labels, so it can
   detect abusive terms that appear in no labeling function or labelled document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sqrt,
    try_divide,
    xxhash64,
)

from cardrisk.llm import arrays
from cardrisk.llm.corpus import materialize_keyed_texts, text_or_empty
from cardrisk.llm.label_model import (
    UNLABELLED,
    LabelModel,
    fit_label_model,
    fit_logistic,
    sigmoid,
)
from cardrisk.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    STEM_LENGTHS,
    TEXT_BYTES_PER_BATCH,
    LabelingFunctions,
    split_words,
)
from cardrisk.sources.scratch import materialize, scratch_scope
from cardrisk.sources.tables import create_small_df

# A term enters an induced lexicon if the lower bound of its toxic rate exceeds base_rate + (1 - base_rate) * strength.
_STRENGTH_THRESHOLDS = {"weak": 0.25, "fair": 0.55, "strong": 0.8}
_CONFIDENCE_Z = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, their fitted label model, and the classifier's input lexicons, patterns and weights."""

    voters: LabelingFunctions
    label_model: LabelModel
    inputs: LabelingFunctions
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score like a text with no matches."""
        inputs, weights = self.inputs, self.weights

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid((inputs.features(inputs.count(texts)) * weights).sum(axis=1))
            )

        return toxicity(coalesce(text, lit("")))

    def drop_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score below the threshold, preserving all columns."""
        return documents.filter(self.score(text_or_empty()) < threshold)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    most_labels: int = 200_000,
    most_terms: int = 1_000_000,
    classifier_rows: int = 100_000,
) -> ToxicityModel:
    """Fit a model from the votes on all documents and from `labels` (`doc_id`, and `toxic` as 1 or 0) for a subset.

    At most `most_labels` labels are used, and the classifier is fitted on at most `classifier_rows` posterior labels;
    both are sampled by hash. The label model always uses every document. All terms supported by the given or posterior
    labels are added to the lexicons, which are sent to every task; more than `most_terms` from either raises an error.

    Null, conflicting and unmatched labels are ignored. With no labels, only the built-in lexicons and patterns vote.
    Null texts are treated as empty, ids may be null, and extra columns are ignored. Duplicate texts all count as votes
    but are deduplicated for classifier training. Long texts are not truncated and use memory proportional to their
    length. A corpus with no labeling function matches is assumed to be clean. A model fitted on an empty table scores
    every text 0.5.
    """
    known_labels = _sample_known_labels(labels, most_labels)
    texts = materialize_keyed_texts(documents).join(
        broadcast(known_labels), "doc_id", "left"
    )
    induced_lexicons = _induce_lexicons(
        texts.filter(col("label").isNotNull()).select("text", "label"), most_terms
    )
    abuse_terms = [term for terms in LEXICONS.values() for term in terms]
    labeling_fns = LabelingFunctions(
        {"any_abuse": abuse_terms, **LEXICONS, **induced_lexicons}, PATTERNS
    )

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = labeling_fns.count(batch["text"])
            with_counts = batch.drop_columns("text").append_column(
                "counts", _pack_rows(counts)
            )
            yield with_counts.append_column(
                "votes", _pack_rows(labeling_fns.votes(counts).astype(np.int8))
            )

    sample_key = xxhash64("doc", "variant").alias("lot")
    label = coalesce("label", lit(UNLABELLED)).alias("label")
    schema = "lot bigint, variant int, label int, counts binary, votes binary"
    votes_df = materialize(
        texts.select(sample_key, "variant", label, "text").mapInArrow(
            compute_votes, schema
        )
    )

    # Safe to collect: the number of labeling functions bounds the number of vote patterns, regardless of corpus size.
    pattern_counts = votes_df.groupBy("votes", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    votes = _unpack_rows(pattern_counts["votes"], np.int8, len(labeling_fns.names))
    label_model = fit_label_model(
        votes, pattern_counts["count"].to_numpy(), pattern_counts["label"].to_numpy()
    )

    sample = (
        votes_df.orderBy("lot")
        .limit(classifier_rows)
        .select("lot", "variant", "counts")
        .toArrow()
    )
    sample = sample.take(
        np.unique(sample["variant"].to_numpy(), return_index=True)[1]
    ).sort_by("lot")
    counts = _unpack_rows(sample["counts"], np.int32, 1 + len(labeling_fns.names))
    posterior = label_model.posterior(labeling_fns.votes(counts))
    pseudo_labels = zip(
        sample["lot"].to_pylist(), (posterior > 0.5).astype(int).tolist()
    )
    pseudo_labels_df = create_small_df(
        documents.sparkSession, pseudo_labels, "lot bigint, label int"
    )
    learned_lexicons, learned_counts = _learn_lexicons_from_posteriors(
        texts.select(sample_key, "text").join(broadcast(pseudo_labels_df), "lot"),
        most_terms,
    )

    inputs = LabelingFunctions(
        {**learned_lexicons, **labeling_fns.lexicons}, labeling_fns.patterns
    )
    return ToxicityModel(
        labeling_fns,
        label_model,
        inputs,
        _fit_classifier_weights(inputs, learned_counts, counts[:, 1:], posterior),
    )


def _learn_lexicons_from_posteriors(
    pseudo_labelled: DataFrame, most_terms: int
) -> tuple[dict[str, list[str]], np.ndarray]:
    """Return lexicons induced from posterior labels, and each text's word count and match counts, ordered by `lot`."""
    with scratch_scope(pseudo_labelled.sparkSession):
        texts = materialize(pseudo_labelled)
        lexicons = {
            f"learnt_{name}": terms
            for name, terms in _induce_lexicons(texts, most_terms).items()
        }
        labeling_fns = LabelingFunctions(lexicons, {})

        @arrow_udf("binary")
        def count_matches(batch: pa.Array) -> pa.Array:
            return _pack_rows(labeling_fns.count(batch))

        match_counts = (
            texts.select("lot", count_matches("text").alias("counts"))
            .distinct()
            .toArrow()
            .sort_by("lot")
        )
    return lexicons, _unpack_rows(match_counts["counts"], np.int32, 1 + len(lexicons))


def _fit_classifier_weights(
    inputs: LabelingFunctions,
    learned_counts: np.ndarray,
    lf_counts: np.ndarray,
    posterior: np.ndarray,
) -> np.ndarray:
    """Fit the classifier on each text's `learned_counts` followed by its labeling function matches, `lf_counts`.

    The labeling function matches alone explain the posterior labels, which would leave the learned terms with no weight.
    Each text that contains a learned term is therefore added a second time with those matches zeroed out.
    """
    has_learned_terms = learned_counts[:, 1:].any(axis=1)
    counts = np.block(
        [
            [learned_counts, lf_counts],
            [
                learned_counts[has_learned_terms],
                np.zeros_like(lf_counts[has_learned_terms]),
            ],
        ]
    )
    return fit_logistic(
        inputs.features(counts), np.append(posterior, posterior[has_learned_terms])
    )


def _sample_known_labels(labels: DataFrame, most_labels: int) -> DataFrame:
    toxic = col("toxic").cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & toxic.isin(0, 1))
    by_id = valid_labels.groupBy(col("doc_id").cast("bigint").alias("doc_id"))
    consistent_labels = by_id.agg(
        F.min(toxic).alias("label"), F.max(toxic).alias("highest")
    ).filter("label = highest")
    return materialize(
        consistent_labels.select("doc_id", "label")
        .orderBy(xxhash64("doc_id"))
        .limit(most_labels)
    )


def _induce_lexicons(labelled: DataFrame, most_terms: int) -> dict[str, list[str]]:
    """Build word-only and word-and-stem lexicons by thresholding the Wilson lower bound of each term's toxic rate."""
    aggregations = [F.sum("toxic").alias("toxic"), F.sum("total").alias("total")]
    words = (
        labelled.mapInArrow(_count_words, "word string, toxic bigint, total bigint")
        .groupBy("word")
        .agg(*aggregations)
    )
    words = materialize(words)
    base_rate = words.agg(try_divide(F.sum("toxic"), F.sum("total"))).first()[0] or 0.0

    stems = [
        expr(f"IF(length(word) >= {size}, left(word, {size}) || '*', NULL)")
        for size in STEM_LENGTHS
    ]
    terms = (
        words.withColumn("term", explode(array("word", *stems)))
        .dropna()
        .groupBy("term")
        .agg(*aggregations)
    )
    toxic = col("toxic")
    total = col("total")
    z = _CONFIDENCE_Z
    lower_bound = (
        toxic + z**2 / 2 - z * sqrt(toxic * (1 - toxic / total) + z**2 / 4)
    ) / (total + z**2)
    thresholds = {
        name: base_rate + (1 - base_rate) * strength
        for name, strength in _STRENGTH_THRESHOLDS.items()
    }
    top_terms = terms.select("term", lower_bound.alias("share")).filter(
        col("share") > min(thresholds.values())
    )
    top_terms = top_terms.orderBy(desc("share"), "term").take(most_terms + 1)
    if len(top_terms) > most_terms:
        raise ValueError(
            f"the labels support more than {most_terms} terms; raise most_terms or lower most_labels"
        )

    lexicons = {}
    for name, threshold in thresholds.items():
        lexicons[f"{name}_terms"] = [
            term for term, share in top_terms if share > threshold
        ]
        lexicons[f"{name}_words"] = [
            term for term in lexicons[f"{name}_terms"] if not term.endswith("*")
        ]
    return lexicons


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and total document frequencies, per chunk of texts."""
    for batch in batches:
        for chunk in arrays.iter_chunk_slices(batch["text"], TEXT_BYTES_PER_BATCH):
            rows, word_indices, words = split_words(batch["text"][chunk])
            pairs = np.sort(rows << 32 | word_indices)
            rows, word_indices = np.divmod(pairs[arrays.change_mask(pairs)], 2**32)
            is_toxic = batch["label"][chunk].to_numpy()[rows] == 1
            toxic, total = (
                np.bincount(indices, minlength=len(words))
                for indices in (word_indices[is_toxic], word_indices)
            )
            yield pa.record_batch(
                {"word": words, "toxic": toxic, "total": total}
            ).filter(total > 0)
        arrays.release_memory()


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _unpack_rows(rows: pa.ChunkedArray, dtype: type, width: int) -> np.ndarray:
    return arrays.flatten_bytes(rows)[0].view(dtype).reshape(-1, width)
