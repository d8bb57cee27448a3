"""Test the quality and toxicity classifiers on held-out rows. All abuse and spam is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import queries
from forecourt.llm.label_model import fit_label_model
from forecourt.llm.ordinal import SparseRows, fit_ordinal
from forecourt.llm.quality_grades import fit_grader, extract_text_features
from forecourt.llm.samples import sample_texts
from forecourt.llm.tasks import create_local_dataframe
from forecourt.llm.terms import Terms, mine_lexicon
from forecourt.llm.toxicity import fit_toxicity
from forecourt.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    apply_labeling_functions,
    unpack_votes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)


def labels(spark, label_col, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, {"doc_id": pa.int64(), label_col: pa.int32()}
        )
    )


def insert_random_words(rng, num_words: int, extra_words: list[str]) -> str:
    words = random_words(rng, num_words) + extra_words
    rng.shuffle(words)
    return " ".join(words)


def get_holdout_rows(spark, data_dir, scored_df):
    return scored_df.filter("held_out").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 3))
    weights = [2, -1, 0]
    thresholds = [-2, 0.5, 1.5]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    row_indices, col_indices = np.indices(features.shape).reshape(2, -1)
    model = fit_ordinal(
        SparseRows(8000, row_indices, col_indices, features.ravel()),
        3,
        np.eye(4)[grades],
        0.1,
    )
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_text_features_are_independent_of_batching():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS] * 2)
    weights = np.random.default_rng(0).normal(size=1 << 15)
    unbatched_scores = [
        extract_text_features(texts[i : i + 1]).times(weights)[0]
        for i in range(len(texts))
    ]
    assert extract_text_features(texts).times(weights) == pytest.approx(
        unbatched_scores
    )


def test_expected_grades_match_four_level_ratings(spark):
    rng = random.Random(1)
    texts = [
        insert_random_words(rng, 60, ["BUY!!!"] * (3 - n % 4) ** 2 * 4)
        for n in range(400)
    ]
    ratings = [(n, n % 4) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 2),
        (2, 9),
        (999, 1),
    ]
    corpus_df = documents(spark, enumerate(texts))
    grader = fit_grader(corpus_df, labels(spark, "grade", ratings), grades=4)
    assert (np.diff(grader.model.thresholds) > 0).all()
    holdout_rows = grader.grade(corpus_df.filter("doc_id >= 300")).collect()
    assert (
        np.mean(
            [abs(row["expected_grade"] - row["doc_id"] % 4) for row in holdout_rows]
        )
        < 0.2
    )
    assert all(row["selected"] == (row["doc_id"] % 4 > 0) for row in holdout_rows)

    edge_case_df = documents(spark, edge_case_rows())
    graded = grader.grade(edge_case_df).collect()
    assert len(graded) == len(edge_case_rows()) and graded[0][1:] == graded[1][1:]
    assert all(0 <= row["tail_probability"] <= 1 for row in graded)
    selected_df = grader.keep_selected(edge_case_df)
    assert selected_df.columns == edge_case_df.columns and selected_df.count() == sum(
        row["selected"] for row in graded
    )


def test_quality_on_held_out_sample_documents(spark, corpus_folder):
    holdout_df = get_holdout_rows(
        spark, corpus_folder, queries.quality_grades(spark, corpus_folder)
    )
    assert (
        np.mean([row["selected"] == row["quality"] for row in holdout_df.collect()])
        > 0.97
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(3)
    is_toxic = rng.random(50_000) < 0.25
    vote_probs = np.where(
        is_toxic[:, None], [0.7, 0.6, 0.5, 0.5, 0.05], [0.02, 0.03, 0.02, 0.2, 0.4]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    correlated_votes = [
        votes[:, 3] ^ (rng.random(len(is_toxic)) < 0.01) for _ in range(2)
    ]
    votes = np.column_stack([votes, *correlated_votes]).astype(int)
    votes_toxic = np.arange(7) != 4
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan), votes_toxic)

    true_accuracies = [
        (is_toxic[votes[:, i] == 1] == votes_toxic[i]).mean() for i in range(7)
    ]
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.03)
    assert model.toxic_share == pytest.approx(0.25, abs=0.02)
    assert (
        min(model.correlations[:, 3, 5]) > 0.9
        and max(abs(model.correlations[:, 0, 1])) < 0.05
    )
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 1, 0, 1, 1], [1, 1, 0, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.2 and independent_posterior > 0.95


def test_labeling_functions_match_whole_words_and_phrases():
    cases = {
        "You IDIOT,really.": {"stupidity"},
        "idiotype in Scunthorpe": set(),
        "Shut up. Thank you": {"silencing", "courtesy"},
        "¡Estúpido!": {"spanish"},
        "": set(),
    }
    texts = pa.array(list(cases))
    votes = unpack_votes(
        apply_labeling_functions(DEFAULT_LABELING_FUNCTIONS, texts, Terms.of(texts)),
        len(DEFAULT_LABELING_FUNCTIONS),
    )
    matched_names = [
        {DEFAULT_LABELING_FUNCTIONS[i].name for i in np.flatnonzero(row)}
        for row in votes
    ]
    assert matched_names == list(cases.values())


def test_lexicon_excludes_rare_words_from_duplicated_toxic_text(spark):
    rng = random.Random(4)
    rows = [
        (insert_random_words(rng, 40, ["gronk"] * (n < 30)), float(n < 30))
        for n in range(300)
    ]
    rows += [("a rare gronk wombat here", 1.0)] * 30
    rows += [(insert_random_words(rng, 5, ["twerp"]), float(n < 14)) for n in range(20)]
    examples_df = create_local_dataframe(
        spark, rows, {"text": pa.string(), "toxic": pa.float64()}
    )
    strong_terms, weak_terms = mine_lexicon(examples_df, max_terms=9)
    assert strong_terms == ("gronk",) and {"twerp", "wombat", "rare"} & set(
        weak_terms
    ) == {"twerp"}


def test_classifier_learns_from_labels_and_generalizes_beyond_labeling_functions(spark):
    rng = random.Random(5)
    known_terms = ["idiot", "loser", "scum", "clown"]
    toxic_word_lists = [["gronk"]] * 40 + [
        [*rng.sample(known_terms, 2), "snarg"][: 2 + n % 2] for n in range(80)
    ]
    texts = [
        insert_random_words(rng, 50, extra_words)
        for extra_words in toxic_word_lists + [[]] * 600
    ]
    label_rows = [(n, 1) for n in range(20)] + [(n, 0) for n in range(200, 300)]
    label_rows += [(0, 1), (1, 0), (2, None), (None, 1), (400, 7), (9999, 1)]
    classifier = fit_toxicity(
        documents(spark, enumerate(texts)), labels(spark, "toxic", label_rows)
    )
    assert not any(
        "snarg" in labeling_function.terms
        for labeling_function in classifier.evidence.voters
    )

    test_word_lists = [["Gronk!"], ["snarg"], ["moron"], []]
    rows = [
        (100 + n, " ".join(random_words(rng, 20_000) + extra_words))
        for n, extra_words in enumerate(test_word_lists)
    ]
    corpus_df = documents(spark, rows + edge_case_rows())
    scored = classifier.score(corpus_df).collect()
    assert [row["predicted"] for row in scored] == [1, 1, 1] + [0] * (
        len(edge_case_rows()) + 1
    )
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert classifier.keep_clean(corpus_df).collect() == corpus_df.collect()[3:]


def test_toxicity_on_held_out_sample_documents(spark, corpus_folder):
    scored_df = queries.toxicity_scores(spark, corpus_folder)
    rows = get_holdout_rows(spark, corpus_folder, scored_df).collect()
    assert np.mean([row["predicted"] for row in rows if row["toxic"]]) >= 0.7
    assert np.mean([row["predicted"] for row in rows if not row["toxic"]]) <= 0.03


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_keeps_all_documents_without_toxic_or_low_quality_examples(spark, rows):
    corpus_df = documents(spark, rows)
    doc_ids = [doc_id for doc_id, _ in rows]
    toxicity_classifier = fit_toxicity(
        corpus_df, labels(spark, "toxic", [(doc_id, 0) for doc_id in doc_ids])
    )
    grader = fit_grader(
        corpus_df, labels(spark, "grade", [(doc_id, 2) for doc_id in doc_ids]), 3
    )
    assert (
        grader.keep_selected(
            toxicity_classifier.keep_clean(documents(spark, edge_case_rows()))
        ).count()
        == 14
    )


def test_sampling_is_bounded_and_deterministic(spark):
    corpus_df = documents(spark, [(n, "text") for n in range(500)])
    first_sample, second_sample = (
        sorted(
            sample_texts(
                corpus_df, corpus_df.select("doc_id").repartition(num_partitions), 50
            ).collect()
        )
        for num_partitions in (1, 4)
    )
    assert first_sample == second_sample and 35 <= len(first_sample) <= 50
