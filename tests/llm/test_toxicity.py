"""Test the label model on labeling functions of known accuracy and the classifier on held-out synthetic text."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from cardrisk.llm.label_model import (
    CLEAN,
    TOXIC,
    UNLABELLED,
    fit_label_model,
    fit_logistic,
    sigmoid,
)
from cardrisk.llm.toxicity import fit_toxicity_model
from cardrisk.llm.toxicity_voters import PATTERNS, LabelingFunctions
from cardrisk.sources.tables import create_small_df
from tests.llm.documents import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)

LISTED_TOXIC_WORDS = ["idiot", "Moron!", "scum,", "loser", "pathetic"]
UNLISTED_TOXIC_WORDS = [
    f"zorg{suffix}" for suffix in ("a", "el", "ix", "on", "ul", "ette")
]


def make_text(doc_id: int) -> str:
    """Generate a text. Every fifth is toxic, half of those with unlisted words. Some long clean texts have one insult."""
    rng = random.Random(doc_id)
    words = make_random_text(doc_id, rng.randrange(20, 400), vocabulary=800).split()
    insults = rng.choices(
        LISTED_TOXIC_WORDS if doc_id % 2 else UNLISTED_TOXIC_WORDS,
        k=2 + len(words) // 60,
    )
    words += (
        insults if doc_id % 5 == 0 else insults[: doc_id % 7 == 0 and len(words) > 200]
    )
    rng.shuffle(words)
    return " ".join(words)


def make_labels_df(spark, rows: list[tuple]):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def documents(spark):
    return make_documents_df(
        spark,
        [(doc_id, make_text(doc_id)) for doc_id in range(900)] + make_edge_case_rows(),
    )


@pytest.fixture(scope="module")
def model(spark, documents):
    edge_case_labels = [(None, 1), (9001, None), (9004, 0), (9004, 1), (-7, 1), (1, 0)]
    labels = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)
    ] + edge_case_labels
    return fit_toxicity_model(
        documents, make_labels_df(spark, labels), classifier_rows=700
    )


def test_labeling_functions_count_whole_words_stems_and_patterns():
    labeling_fns = LabelingFunctions(
        {"words": ["fool", "öd"], "stems": ["idiot*"]}, {"threat": PATTERNS["threat"]}
    )
    texts = ["A FOOL,fool; foolish Idiots… ÖD", "", "?!", "I will hurt you"]
    assert labeling_fns.count(pa.array(texts)).tolist() == [
        [6, 3, 1, 0],
        [0, 0, 0, 0],
        [0, 0, 0, 0],
        [4, 0, 0, 1],
    ]


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(20_000) < 0.3
    accuracies = [0.9, 0.8, 0.85, 0.75, 0.65]
    is_toxic_vote = np.column_stack(
        [y_true == (rng.random(len(y_true)) < accuracy) for accuracy in accuracies]
    )
    votes = np.where(is_toxic_vote[:, [0, 1, 2, 3, 4, 4, 4]], TOXIC, CLEAN)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(patterns), UNLABELLED))

    assert model.accuracies == pytest.approx([*accuracies, 0.65, 0.65], abs=0.03)
    assert model.correlations[4:, 4:].min() > 0.98 and model.correlations[
        :5, :5
    ] == pytest.approx(np.eye(5), abs=0.02)
    majority_vote_correct = ((votes == TOXIC).mean(axis=1) > 0.5) == y_true
    assert (
        ((model.posterior(votes) > 0.5) == y_true).mean()
        > 0.93
        > majority_vote_correct.mean()
    )


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(2).normal(size=(5000, 3))
    assert fit_logistic(features, sigmoid(features @ [2, -1, 0])) == pytest.approx(
        [2, -1, 0], abs=0.01
    )


def test_detects_held_out_toxic_texts_including_unlisted_words(documents, model):
    scores = documents.select("doc_id", model.score(col("text"))).collect()
    assert (
        all(0 <= score <= 1 for _, score in scores) and len(scores) == documents.count()
    )
    assert {doc_id for doc_id, score in scores if score >= 0.3} == set(range(0, 900, 5))


def test_drop_toxic_preserves_clean_and_edge_case_rows_and_all_columns(
    documents, model
):
    clean_df = documents.filter(
        "NOT coalesce(doc_id BETWEEN 0 AND 899 AND doc_id % 5 = 0, false)"
    )
    filtered_df = model.drop_toxic(documents, 0.3)
    assert filtered_df.columns == clean_df.columns and sort_rows(
        filtered_df.collect()
    ) == sort_rows(clean_df.collect())


def test_uses_only_general_lexicons_without_labels(spark, documents):
    scores = documents.select(
        "doc_id",
        fit_toxicity_model(documents, make_labels_df(spark, [])).score(col("text")),
    )
    assert {doc_id for doc_id, score in scores.collect() if score >= 0.3} == set(
        range(5, 900, 10)
    )


def test_learns_toxic_word_seen_only_in_unlabelled_texts(spark):
    def build_text(seed: int, *insults: str) -> str:
        return " ".join([make_random_text(seed, 80, vocabulary=800), *insults])

    labelled = [
        (doc_id, build_text(doc_id, *LISTED_TOXIC_WORDS[: 3 * (doc_id % 5 == 0)]))
        for doc_id in range(100)
    ]
    insults = [*LISTED_TOXIC_WORDS[:3], "blarg", "blarg", "Blarg!"]
    unlabelled = [
        (doc_id, build_text(doc_id, *insults * (doc_id % 5 == 0)))
        for doc_id in range(100, 400)
    ]
    duplicates = [
        (doc_id, build_text(0, *LISTED_TOXIC_WORDS, "teapot", "teapot", "teapot"))
        for doc_id in range(400, 450)
    ]
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in labelled]
    )
    model = fit_toxicity_model(
        make_documents_df(spark, labelled + unlabelled + duplicates), labels
    )

    assert not any("blarg" in terms for terms in model.voters.lexicons.values())
    unseen = make_documents_df(
        spark,
        [
            (1, build_text(901, *["blarg"] * 3)),
            (2, build_text(902)),
            (3, build_text(903, *["teapot"] * 3)),
        ],
    )
    assert sorted(row.doc_id for row in model.drop_toxic(unseen, 0.3).collect()) == [
        2,
        3,
    ]


@pytest.mark.parametrize("size", [1, 200])
def test_drops_no_rows_from_clean_unlabelled_corpus(spark, size):
    clean_df = make_documents_df(
        spark, [(doc_id, make_random_text(doc_id, 60)) for doc_id in range(size)]
    )
    assert (
        fit_toxicity_model(clean_df, make_labels_df(spark, []))
        .drop_toxic(clean_df, 0.3)
        .count()
        == size
    )


def test_raises_when_induced_terms_exceed_limit(spark, documents):
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    )
    with pytest.raises(ValueError, match="more than 3 terms"):
        fit_toxicity_model(documents, labels, most_terms=3)


def test_model_fitted_on_empty_input_returns_neutral_score(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_toxicity_model(empty_df, make_labels_df(spark, [(1, 1)]))
    assert model.drop_toxic(empty_df, 0.3).collect() == []
    assert spark.range(1).select(model.score(lit("any text"))).first()[
        0
    ] == pytest.approx(0.5)
