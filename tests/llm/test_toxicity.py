"""Test the toxicity classifier chain on held-out rows. The offensive words here are made up for the tests."""

import math
import random
import re
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pytest

from crawlgauge.llm.chains import (
    Features,
    best_threshold,
    fit_chain,
    predict_out_of_fold,
    predict_chain,
)
from crawlgauge.llm.queries import fit_toxicity_model, read_table, toxicity_scores
from crawlgauge.llm.toxicity import drop_toxic, train_toxicity
from crawlgauge.operators.frames import create_small_df
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    prose,
    with_clashing_columns,
)


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    docs, labels = (
        read_table(spark, str(sample_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_toxicity_model(docs, labels.where("doc_id % 4 > 0"))
    is_rejected = (
        (model.probabilities().toxic > model.threshold("toxic"))
        .cast("int")
        .alias("rejected")
    )
    held_out_df = docs.join(labels.where("doc_id % 4 = 0"), "doc_id").select(
        "toxic", is_rejected
    )
    rejection_rate = dict(held_out_df.groupBy("toxic").avg("rejected").collect())
    assert rejection_rate[1] > 0.9 and rejection_rate[0] < 0.01


def test_every_document_is_scored_without_a_shuffle(spark, corpus, texts):
    scores_df = toxicity_scores(spark, corpus)
    _, flags, ids = zip(
        *collect_sorted_values(scores_df, "toxic_probability", "toxic", "doc_id")
    )
    assert (
        sorted(ids) == sorted(texts)
        and list(flags) == sorted(flags)
        and set(flags) == {False, True}
    )
    assert (
        "Exchange" not in get_executed_plan(scores_df)
        and get_executed_plan(scores_df).count("EvalPython") == 1
    )


def test_probabilities_match_reference_classifier_chain(spark, corpus, texts):
    docs = read_table(spark, corpus, "documents")
    model = fit_toxicity_model(docs, read_table(spark, corpus, "labels"))
    vocab = {term: index for index, term in enumerate(model.terms.to_pylist())}

    def reference_probabilities(text):
        words = re.findall(r"[^\W_]+", text.lower())
        terms = {
            form for word in words for form in (word, f"{word[:4]}-", f"{word[:6]}-")
        } & vocab.keys()
        counts = (
            sum(map(text.count, char_class))
            for char_class in (ascii_uppercase, digits, punctuation)
        )
        dense_features = [
            *(math.sqrt(count / (len(text.encode()) + 1)) for count in counts),
            (1 + len(words)) ** -0.5,
        ]
        for classifier in model.chain:
            logit = (
                sum(classifier.term_weights[vocab[term]] for term in terms)
                + classifier.number_weights @ dense_features
                + classifier.bias
            )
            dense_features.append(0.5 + 0.5 * math.tanh(logit / 2))
        return dense_features[-len(model.chain) :]

    for doc_id, actual in docs.select("doc_id", model.probabilities()).collect():
        assert list(actual) == pytest.approx(
            reference_probabilities(texts[doc_id]), abs=1e-6
        )


def test_best_threshold_has_minimum_cost_and_defaults_to_half():
    probabilities = np.array([0.01, 0.12, 0.22, 0.33, 0.9])
    assert best_threshold(probabilities, np.array([0, 0, 1, 0, 1])) == 0.2
    assert best_threshold(probabilities, np.array([0, np.nan, 0, 0, 1])) == 0.5
    assert best_threshold(probabilities, np.zeros(5)) == 0.5


def make_single_term_features(terms):
    return Features(
        np.arange(len(terms)), terms, terms.max() + 1, np.empty((len(terms), 0))
    )


def test_out_of_fold_predictions_have_no_label_leakage():
    terms = np.arange(200).repeat(8)
    features = make_single_term_features(terms)
    labels = (terms % 5 == 0) * 1.0
    (in_sample_probs,) = predict_chain(
        fit_chain(features, labels[:, None], terms % 4, 0.3), features
    )
    assert np.array_equal(in_sample_probs > 0.5, labels == 1)
    assert predict_out_of_fold(features, labels, terms % 4, 0.3).max() < 0.3


def test_sparsely_labelled_category_learns_from_earlier_classifier():
    terms = np.arange(8000) % 400
    insult_labels = (terms % 2) * 1.0
    severe_labels = np.where(np.arange(8000) < 200, insult_labels, np.nan)
    features = make_single_term_features(terms)
    chain = fit_chain(
        features,
        np.column_stack([insult_labels, severe_labels]),
        np.arange(8000) // 400 % 4,
        0.3,
    )
    assert np.array_equal(predict_chain(chain, features)[1] > 0.5, insult_labels == 1)


def labelled(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id long, insult int, threat boolean")
    )


def test_filters_by_category_with_edge_case_rows_and_trailing_toxicity_in_long_text(
    spark, scratch
):
    rng = random.Random(1)
    labels = [
        (doc_id, int(rng.random() < 0.2), rng.random() < 0.2)
        for doc_id in range(100, 700)
    ]
    rows = [
        (n, prose(n, 30) + " grobnik" * insult + " zarkle" * threat)
        for n, insult, threat in labels
    ]
    edge_case_labels = [
        (None, 1, True),
        (1, None, None),
        (2, 0, None),
        (7, 0, False),
        (7, 0, False),
        (999, 1, True),
    ]
    model = train_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS),
        labelled(spark, labels + edge_case_labels),
        ["insult", "threat"],
        scratch,
        500,
    )
    insult = (20, f"{prose(6, 30_000)} GROBNIKS! Grobnik.")
    threat = (None, "I zarkle you")
    docs = documents(spark, [*EDGE_CASE_ROWS, insult, threat])
    assert_same_rows(
        collect_rows(drop_toxic(docs, model, ["insult", "threat"])),
        collect_rows(documents(spark, EDGE_CASE_ROWS)),
    )
    assert_same_rows(
        collect_rows(drop_toxic(docs, model, ["threat"])),
        collect_rows(documents(spark, [*EDGE_CASE_ROWS, insult])),
    )


def test_keeps_all_documents_without_positive_training_examples(spark, scratch):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_df = documents(spark, [])
    for train_df, labels in (
        (docs, []),
        (empty_df, [(1, 1, True)]),
        (docs, [(4, 0, None)]),
    ):
        model = train_toxicity(
            train_df, labelled(spark, labels), ["insult", "threat"], scratch
        )
        assert drop_toxic(docs, model, model.categories).count() == len(EDGE_CASE_ROWS)
    assert drop_toxic(empty_df, model, model.categories).isEmpty()
