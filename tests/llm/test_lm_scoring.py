"""Test the recurrent network against a step-by-step reference, and corpus scores against unigram counts."""

import random
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest

from crawlgauge.llm.lm_scoring import ModelSettings, score_documents
from crawlgauge.llm.queries import language_model_scores
from crawlgauge.llm.recurrent import END, Network, Trainer
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.samples import EDGE_CASE_ROWS, split_ascii_words, documents

VOCAB_SIZE = 40


@pytest.fixture
def network():
    template = Network.initial(np.arange(VOCAB_SIZE, 0, -1) ** 3, hidden=5)
    return Network(
        template.architecture,
        np.random.default_rng(1).normal(0, 0.5, len(template.weights)),
    )


def reference_log_probs(network, stream):
    """Compute the log probability of each symbol sequentially, in double precision."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    bounds = network.architecture.class_bounds
    log_probs = []
    for previous, symbol in zip([END, *stream], stream):
        if previous == END:
            state = np.zeros(network.architecture.hidden)
        input_proj = network.embedding[:, previous]
        hidden_proj = state @ network.recurrent
        reset, update = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(bounds, symbol, "right") - 1
        class_slice = slice(bounds[class_id], bounds[class_id + 1])
        class_log_prob = log_softmax(network.to_class @ state + network.class_bias)[
            class_id
        ]
        symbol_log_prob = log_softmax(
            (network.to_symbol @ state + network.symbol_bias)[class_slice]
        )[symbol - bounds[class_id]]
        log_probs.append(class_log_prob + symbol_log_prob)
    return np.array(log_probs)


def test_state_is_carried_across_windows_and_reset_between_documents(network):
    rng = np.random.default_rng(2)
    texts = [
        [*rng.integers(1, VOCAB_SIZE, length), END]
        for length in (0, 700, *rng.integers(0, 9, 900))
    ]
    stream = np.concatenate(texts).astype(np.uint16)
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [reference_log_probs(network, text).sum() for text in texts]
    for window in (3, 64):
        assert network.log_likelihoods(stream, offsets, window) == pytest.approx(
            expected, rel=1e-5
        )


def test_long_document_is_scored_in_parallel_segments(network, monkeypatch):
    text = np.append(
        np.random.default_rng(5).integers(1, VOCAB_SIZE, 20_000), END
    ).astype(np.uint16)
    steps, unroll = [], network._unroll
    monkeypatch.setattr(
        network,
        "_unroll",
        lambda inputs, state: steps.append(len(inputs)) or unroll(inputs, state),
    )
    (actual,) = network.log_likelihoods(text, np.array([0, len(text)]))
    assert actual == pytest.approx(reference_log_probs(network, text).sum(), rel=1e-6)
    assert sum(steps) < 1000


def test_persistent_hidden_state_propagates_to_last_segment(network):
    network.embedding[1] = (
        30  # Saturate the update gate so the state only changes after symbol 1.
    )
    network.embedding[1, 1] = -30
    suffix = [*np.random.default_rng(6).integers(2, VOCAB_SIZE, 3000), END]
    texts = [[1, *suffix], [2, *suffix]]
    actual = network.log_likelihoods(
        np.concatenate(texts).astype(np.uint16), np.array([0, 3002, 6004])
    )
    assert actual == pytest.approx(
        [reference_log_probs(network, text).sum() for text in texts], rel=1e-6
    )
    assert abs(actual[0] - actual[1]) > 50


def test_gradient_matches_finite_differences(network):
    batch = np.array(
        [[END, 3, 39, 3, END, 17, 1, 25], [END, END, 8, 8, 30, 2, 12, END]], np.uint16
    )
    gradient, _ = network.gradient(
        batch.T[:-1], batch.T[1:], np.zeros((2, 5), np.float32)
    )

    def loss(weights):
        return -sum(
            reference_log_probs(Network(network.architecture, weights), seq[1:]).sum()
            for seq in batch
        )

    deltas = 1e-3 * np.eye(len(network.weights))
    estimated = [
        (loss(network.weights + delta) - loss(network.weights - delta)) / 2e-3
        for delta in deltas
    ]
    assert gradient.weights == pytest.approx(estimated, abs=2e-3)


def test_training_learns_long_range_dependency():
    first_tokens = np.random.default_rng(3).integers(1, 3, 20_000)
    stream = np.concatenate(
        [[token, 3, 3, 3, 3, token + 3, END] for token in first_tokens]
    ).astype(np.uint16)
    trainer = Trainer(
        Network.initial(np.bincount(stream), hidden=8), rate=0.03, window=16
    )
    for _ in range(4):
        trainer.learn(stream)
    eval_stream = np.array([1, 3, 3, 3, 3, 4, END, 1, 3, 3, 3, 3, 5, END], np.uint16)
    valid_log_prob, invalid_log_prob = trainer.network.log_likelihoods(
        eval_stream, np.array([0, 7, 14])
    )
    assert np.exp(valid_log_prob) > 0.4 and np.exp(invalid_log_prob) < 0.02


def counted(rows, is_held_out):
    tokenized = [(doc_id, [*split_ascii_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token for doc_id, text in tokenized if not is_held_out(doc_id) for token in text
    )
    total = counts.total()
    return [
        {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(text),
            "n_known": sum(token in counts for token in text),
            "train_tokens": total,
            "base_score": sum(
                log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in text
            ),
        }
        for doc_id, text in tokenized
    ]


def test_sample_corpus_counts_match_reference_and_model_beats_unigram_baseline(
    spark, corpus, texts
):
    scores_df = language_model_scores(spark, corpus).cache()
    expected = counted(
        texts.items(), lambda doc_id: crc32(str(doc_id).encode()) % 5 == 1
    )
    assert_same_rows(collect_rows(scores_df.drop("score", "perplexity")), expected)
    ((gain_per_token, win_rate),) = collect_sorted_values(
        scores_df.where("held_out"),
        "sum(score - base_score) / sum(n_tokens)",
        "avg(int(score > base_score))",
    )
    assert gain_per_token > 0.25 and win_rate > 0.9


def test_scores_edge_case_rows_across_multiple_blocks(spark, scratch):
    scores_df = score_documents(
        documents(spark, EDGE_CASE_ROWS),
        scratch,
        "doc_id IN (2, 4)",
        ModelSettings(block_bytes=100),
    )
    rows = collect_rows(scores_df.drop("perplexity"))
    assert all(-np.inf < row.pop("score") < 0 for row in rows)
    assert_same_rows(rows, counted(EDGE_CASE_ROWS, lambda doc_id: doc_id in (2, 4)))


def test_model_averaging_learns_word_order_from_training_rows_only(spark, scratch):
    words = "one two three four five six seven eight".split()
    shuffled = " ".join(random.Random(4).sample(words, len(words)))
    rows = [
        (doc_id, " ".join(words) if doc_id < 2000 else shuffled)
        for doc_id in range(4000)
    ]
    settings = ModelSettings(frequent_words=4, spelling_groups=64)
    scores_df = score_documents(
        documents(spark, rows).repartition(3), scratch, "doc_id >= 2000", settings
    )
    score_by_held_out = dict(
        collect_sorted_values(
            scores_df.where("doc_id IN (0, 2000)"), "held_out", "score"
        )
    )
    assert -0.5 < score_by_held_out[False] < 0 and score_by_held_out[True] < -8


def test_large_partition_is_rebalanced_by_token_count(spark, scratch):
    rows = [(doc_id, f"word{doc_id:04} " * 9) for doc_id in range(600)]
    settings = ModelSettings(block_bytes=2100, task_tokens=1000, phases=((1.0, 0.01),))
    scores_df = score_documents(
        documents(spark, rows).coalesce(1), scratch, settings=settings
    )
    actual = collect_rows(
        scores_df.selectExpr(
            "* EXCEPT (score, perplexity)", "spark_partition_id() AS task"
        )
    )
    rows_per_task = Counter(row.pop("task") for row in actual)
    assert len(rows_per_task) == 6 and max(rows_per_task.values()) <= 125
    assert_same_rows(actual, counted(rows, lambda _: False))


def test_handles_empty_training_set_and_empty_input(spark, scratch):
    untrained_df = score_documents(
        documents(spark, [(1, "a b")]), scratch, held_out="true"
    )
    assert collect_sorted_values(
        untrained_df, "n_tokens", "n_known", "train_tokens", "base_score", "score < 0"
    ) == [(3, 0, 0, 0, True)]
    assert score_documents(documents(spark, []), scratch).isEmpty()
