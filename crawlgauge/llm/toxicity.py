"""Classify documents into toxicity categories with a classifier chain.

Features are a binary bag of words and stems, plus a few numeric style features. Term presence is not
normalised by length, so an insult has the same weight in long and short texts. Spark counts terms in
the labelled sample and selects the most predictive ones. The chain is fitted on that vocabulary and
then scores every row without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    expr,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from crawlgauge.llm.batches import (
    TokenizedTexts,
    lists_to_matrix,
    tokenize_words,
    slice_batches,
    slice_ranges,
)
from crawlgauge.llm.chains import Features, LogisticModel, fit_chain, predict_chain
from crawlgauge.llm.columns import DOC_ID, TEXT
from crawlgauge.operators.frames import aggregate
from crawlgauge.sources.scratch import Scratch

# Keep slices small: terms and stems use far more memory than the source text.
_SLICE_BYTES = 2 << 20

# Prefix lengths used for stemming, so that inflections of a word share features.
_STEM_LENGTHS = (4, 6)
_STYLE_CHARACTERS = (ascii_uppercase.encode(), digits.encode(), punctuation.encode())
_NUM_STYLE_FEATURES = len(_STYLE_CHARACTERS) + 1


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain, serialized with each task. Its size is bounded by ``terms_per_category``."""

    categories: tuple[str, ...]
    terms: pa.Array
    chain: list[LogisticModel]

    def threshold(self, category: str) -> float:
        """Return the category's decision threshold, tuned on out-of-fold predictions."""
        return self.chain[self.categories.index(category)].threshold

    def probabilities(self) -> Column:
        """Return a struct column of per-category probabilities, predicted from the untruncated ``text``.

        Null text is treated as empty. No other column is read, so duplicate rows and null ids
        are allowed.
        """

        @arrow_udf(
            StructType([StructField(name, DoubleType()) for name in self.categories])
        )
        def classify(texts: pa.Array) -> pa.Array:
            feature_batches = (
                _extract_features(texts[span], self.terms)
                for span in slice_ranges(texts, _SLICE_BYTES)
            )
            predictions = [
                predict_chain(self.chain, features) for features in feature_batches
            ]
            columns = np.hstack([np.empty((len(self.chain), 0)), *predictions])
            return pa.StructArray.from_arrays(list(columns), self.categories)

        return classify(expr(TEXT))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    scratch: Scratch,
    max_examples: int = 40_000,
    terms_per_category: int = 2_000,
    num_folds: int = 4,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Fit a classifier chain over ``categories`` (0/1 columns of ``labels``) in the given order.

    Training uses the ``max_examples`` labelled ids with the smallest hashes. A null label excludes a
    row from that category only. Duplicate ids are merged by taking the max of each label and of the text,
    and labels with a null id or no matching document are dropped. Identical examples are deduplicated,
    and identical texts share a fold. A category with no positive examples, or no labels at all, is never
    predicted. Other columns are ignored.
    """
    sample = scratch.keep(
        _sample_training_data(docs, labels, categories, max_examples, num_folds),
        "examples",
    )
    terms = _select_top_terms(sample, len(categories), terms_per_category)
    featurize = partial(_featurize_batches, terms=terms)
    examples = sample.mapInArrow(
        featurize,
        "fold int, labels array<double>, terms array<int>, numbers array<double>",
    )
    fold_ids, targets, term_indices, style_features = (
        column.combine_chunks() for column in examples.toArrow().columns
    )
    features = Features(
        term_indices.value_parent_indices().to_numpy(),
        term_indices.flatten().to_numpy(),
        len(terms),
        lists_to_matrix(style_features, _NUM_STYLE_FEATURES),
    )
    chain = fit_chain(
        features,
        lists_to_matrix(targets, len(categories)),
        fold_ids.to_numpy(),
        penalty,
    )
    return ToxicityModel(tuple(categories), terms, chain)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, categories: Sequence[str]
) -> DataFrame:
    """Drop rows that exceed the model's threshold in any of the ``categories``.

    Each row is scored on its full text only, with null treated as empty, so duplicates get the same result
    and ids may be null. All input columns are preserved, whatever their names. Empty input returns no rows.
    """
    scored = docs.select(
        struct("*").alias("row"), model.probabilities().alias("probabilities")
    )
    max_margin = array_max(
        array(
            *(scored.probabilities[name] - model.threshold(name) for name in categories)
        )
    )
    return scored.where(max_margin <= 0).select("row.*")


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limit: int,
    num_folds: int,
) -> DataFrame:
    merged_labels = array(
        *(
            (F.max(labels[name].cast("double")) > 0.5).cast("double")
            for name in categories
        )
    )
    sampled_labels = (
        labels.groupBy(expr(DOC_ID))
        .agg(merged_labels.alias("labels"))
        .where("doc_id IS NOT NULL AND array_max(labels) IS NOT NULL")
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    examples = docs.selectExpr(DOC_ID, "text").join(
        broadcast(sampled_labels), "doc_id"
    )  # Broadcasts at most `limit` rows.
    deduplicated = (
        aggregate(examples, ["doc_id", "labels"], text=f"max({TEXT})")
        .drop("doc_id")
        .distinct()
    )
    return deduplicated.selectExpr(
        "*", f"int(pmod(xxhash64(text), {num_folds})) AS fold"
    )


def _select_top_terms(sample: DataFrame, categories: int, limit: int) -> pa.Array:
    """Select the top ``limit`` terms per category, ranked by a lower confidence bound on their positive rate."""
    counts = sample.mapInArrow(
        partial(_count_terms, categories=categories),
        "term string, texts array<double>, positives array<double>",
    )
    category_totals_sql = ", ".join(
        f"struct({index} AS category, sum(texts[{index}]) AS texts, sum(positives[{index}]) AS positives)"
        for index in range(categories)
    )
    rank_sql = "row_number() OVER (PARTITION BY category ORDER BY (positives - sqrt(positives)) / texts DESC, term)"
    top_terms = (
        aggregate(counts, ["term"], totals=f"array({category_totals_sql})")
        .selectExpr("term", "inline(totals)")
        .where("positives > 1")
        .selectExpr("term", f"{rank_sql} AS rank")
        .where(f"rank <= {limit}")
    )
    return pa.array(sorted({row.term for row in top_terms.collect()}), pa.string())


def _count_terms(
    batches: Iterable[pa.RecordBatch], categories: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = tokenize_words(batch["text"])
        terms = pa.concat_arrays(_extract_terms(words)).unique()
        row_indices, term_indices = _find_term_occurrences(words, terms)
        labels = lists_to_matrix(batch["labels"], categories)[row_indices]
        text_counts, positive_counts = (
            _to_list_array(
                np.column_stack(
                    [np.bincount(term_indices, column, len(terms)) for column in mask.T]
                )
            )
            for mask in (labels >= 0, labels == 1)
        )
        yield pa.record_batch(
            {"term": terms, "texts": text_counts, "positives": positive_counts}
        )


def _featurize_batches(
    batches: Iterable[pa.RecordBatch], terms: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        features = _extract_features(batch["text"], terms)
        offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "fold": batch["fold"],
                "labels": batch["labels"],
                "terms": pa.ListArray.from_arrays(
                    offsets, features.terms.astype(np.int32)
                ),
                "numbers": _to_list_array(features.numbers),
            }
        )


def _extract_features(texts: pa.Array, terms: pa.Array) -> Features:
    words = tokenize_words(texts)
    char_ratios = [
        [
            1 - (len(text.translate(None, characters)) + 1) / (len(text) + 1)
            for characters in _STYLE_CHARACTERS
        ]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    inverse_length = 1 / (1 + np.diff(words.offsets))
    return Features(
        *_find_term_occurrences(words, terms),
        len(terms),
        np.sqrt(np.column_stack([char_ratios, inverse_length])),
    )


def _extract_terms(words: TokenizedTexts) -> list[pa.Array]:
    """Return the vocabulary, followed by one aligned array of stems per stem length."""
    vocabulary = words.vocabulary.cast(pa.string())
    stems = (pc.utf8_slice_codeunits(vocabulary, 0, length) for length in _STEM_LENGTHS)
    return [vocabulary, *(pc.binary_join_element_wise(stem, "-", "") for stem in stems)]


def _find_term_occurrences(
    words: TokenizedTexts, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, index into ``terms``) pairs as two arrays, sorted by text, then term."""
    packed_pairs = []
    for word_forms in _extract_terms(words):
        term_indices = pc.index_in(word_forms, terms).fill_null(-1).to_numpy()
        positions = np.flatnonzero((term_indices >= 0)[words.codes])
        packed_pairs.append(
            words.text_at(positions) << 32 | term_indices[words.codes[positions]]
        )
    sorted_pairs = np.sort(np.concatenate(packed_pairs))
    distinct_pairs = sorted_pairs[np.diff(sorted_pairs, prepend=-1) > 0]
    return distinct_pairs >> 32, distinct_pairs & 0xFFFFFFFF


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel().astype(np.float64)
    )
