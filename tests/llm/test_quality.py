"""Test word vectors against a naive reference, gradients against finite differences, and held-out scores."""

import numpy as np
import pyarrow as pa
import pytest

from crawlgauge.llm.network import (
    Network,
    fit_network,
    fit_temperature,
    compute_gradients,
    log_loss,
)
from crawlgauge.llm.quality import QualityModel, train_quality
from crawlgauge.llm.queries import quality_scores, read_table
from crawlgauge.llm.random_indexing import (
    VectorSpaceConfig,
    iter_nonzero_entries,
    learn_word_vectors,
)
from crawlgauge.operators.frames import create_small_df
from tests.comparison import collect_sorted_values
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    prose,
    with_clashing_columns,
)

SMALL_SPACE = VectorSpaceConfig(dimensions=16, word_slots=300, shape_slots=50)


def slots_and_index_vector(word):
    _, hashes, slots = SMALL_SPACE.read(pa.array([word]))
    vector = np.zeros(SMALL_SPACE.dimensions)
    for indices, signs in iter_nonzero_entries(hashes.ravel(), SMALL_SPACE):
        np.add.at(vector, indices, signs)
    return slots.ravel(), vector


def test_word_vectors_and_pooled_features_match_reference_regardless_of_partitioning(
    spark,
):
    texts = [
        None,
        "",
        "One",
        "a b a b a",
        " Été,  ÉTÉ!!\n中文 42 ",
        prose(1, 700),
        prose(2, 30),
        prose(2, 30),
    ]
    tokenized = [(text or "").split() for text in texts]
    vocab = {
        word: slots_and_index_vector(word) for words in tokenized for word in words
    }
    context_sums = np.zeros((SMALL_SPACE.slots, SMALL_SPACE.dimensions))
    for words in tokenized:
        for position, word in enumerate(words):
            for offset in (-2, -1, 1, 2):
                if 0 <= position + offset < len(words):
                    context_sums[vocab[word][0]] += np.roll(
                        vocab[words[position + offset]][1], offset
                    )
    table = context_sums / np.maximum(
        1, np.linalg.norm(context_sums, axis=1, keepdims=True)
    )

    docs = documents(spark, list(enumerate(texts)))
    vectors, repartitioned_vectors = (
        learn_word_vectors(docs.repartition(num_partitions), SMALL_SPACE)
        for num_partitions in (1, 5)
    )
    assert np.array_equal(vectors.table, repartitioned_vectors.table) and np.allclose(
        vectors.table, table, atol=1e-6
    )

    def pool(words, length):
        total = sum(
            (table[vocab[word][0]].sum(axis=0) for word in words),
            np.zeros(SMALL_SPACE.dimensions),
        )
        return [*total / max(1, length), np.log1p(len(words))]

    expected = [
        pool(words, len(words)) + pool(set(words), len(words)) for words in tokenized
    ]
    assert np.allclose(
        vectors.pooled(pa.array([text or "" for text in texts])), expected, atol=1e-5
    )


def test_words_in_same_context_have_similar_vectors(spark):
    templates = {
        "cat": "my old {} sleeps all day",
        "dog": "my old {} sleeps all day",
        "tax": "pay some {} before noon",
    }
    vectors = learn_word_vectors(
        documents(
            spark, [(1, template.format(word)) for word, template in templates.items()]
        )
    )
    cat, dog, tax = vectors.table[vectors.space.read(pa.array(list(templates)))[2][0]]
    assert cat @ dog > 0.99 and cat @ tax < 0.6


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = tuple(rng.normal(size=shape) for shape in ((3, 4), 4, 4, 1))
    inputs = rng.normal(size=(20, 3))
    labels = rng.integers(2, size=20)
    network = Network(np.zeros(3), np.ones(3), weights)
    for param, gradient in zip(weights, compute_gradients(weights, inputs, labels)):
        for index in np.ndindex(param.shape):
            base_loss = log_loss(network.logits(inputs), labels)
            param[index] += 1e-7
            assert (
                log_loss(network.logits(inputs), labels) - base_loss
            ) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))) * 1.0
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_network_learns_calibrated_probabilities_on_noisy_xor():
    rng = np.random.default_rng(1)
    features = rng.choice([-1.0, 1.0], (8000, 2)) + rng.normal(0, 0.1, (8000, 2))
    true_probs = np.where(features.prod(axis=1) > 0, 0.85, 0.15)
    network = fit_network(
        features, (rng.random(8000) < true_probs) * 1.0, np.arange(8000) % 5 == 0
    )
    assert np.abs(network.probabilities(features) - true_probs).mean() < 0.04


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    sf_dir = str(sample_data / "sf0.1")
    scores_df = quality_scores(spark, sf_dir)
    assert (
        "Exchange" not in get_executed_plan(scores_df)
        and get_executed_plan(scores_df).count("EvalPython") == 1
    )
    scored = scores_df.join(
        read_table(spark, sf_dir, "labels"), "doc_id", "left"
    ).toPandas()
    assert len(scored) == 10_000 and scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= 0.7)).all()
    held_out = scored[scored.held_out & scored.quality.notna()]
    acceptance_rate = held_out.groupby("quality").predicted.mean()
    assert acceptance_rate[1] > 0.97 and acceptance_rate[0] < 0.05
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02


def labelled(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id long, quality int")
    )


def test_scores_edge_case_rows_and_detects_trailing_junk_in_long_text(spark):
    def make_junk_text(seed, num_words):
        return prose(seed, num_words).upper().replace(" ", "!! ")

    rows = [
        (n, (prose if n % 2 else make_junk_text)(n, 5 + n % 7 * 60))
        for n in range(100, 400)
    ]
    labels = [(n, n % 2) for n, _ in rows] + [
        (None, 1),
        (1, 0),
        (2, None),
        (7, 1),
        (7, 1),
        (7, 0),
        (999, 1),
    ]
    model = train_quality(
        documents(spark, rows + EDGE_CASE_ROWS),
        labelled(spark, labels),
        max_examples=250,
    )
    trailing_junk_row = (20, f"{prose(6, 3000)} {make_junk_text(6, 27_000)}")
    scored = (
        documents(spark, [*EDGE_CASE_ROWS, trailing_junk_row])
        .select("text", model.score().alias("score"))
        .collect()
    )
    scores = dict(scored)
    assert len(scored) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == pytest.approx(scores[""])
    assert scores[trailing_junk_row[1]] < 0.3 and scores[prose(6, 30_000)] > 0.7


def test_save_and_load_preserves_scores(spark, tmp_path):
    rows = [(n, prose(n, 40) if n % 2 else prose(n, 40).upper()) for n in range(100)]
    model = train_quality(
        documents(spark, rows),
        labelled(spark, [(n, n % 2) for n, _ in rows]),
        SMALL_SPACE,
    )
    model.save(spark, model_dir := str(tmp_path / "model"))
    loaded = QualityModel.load(spark, model_dir)
    scores = (
        documents(spark, rows + EDGE_CASE_ROWS)
        .select(model.score(), loaded.score())
        .collect()
    )
    assert (
        all(original_score == loaded_score for original_score, loaded_score in scores)
        and len(set(scores)) > 50
    )


def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_df = documents(spark, [])
    for train_df, labels, prior in (
        (empty_df, [(1, 1)], 0.5),
        (docs, [], 0.5),
        (docs, [(4, 1), (6, 1)], 0.75),
    ):
        model = train_quality(train_df, labelled(spark, labels), SMALL_SPACE)
        assert collect_sorted_values(
            docs.select(model.score().alias("p")), "p"
        ) == pytest.approx([prior] * len(EDGE_CASE_ROWS))
    assert empty_df.select(model.score()).isEmpty()
