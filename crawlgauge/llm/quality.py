"""Document quality scoring using corpus-wide word vectors and a labelled sample.

Spark aggregates word contexts across all documents, then pools the resulting word vectors into features
for the labelled sample. Only these small feature vectors are collected to train the network on the driver.
The model, whose size is fixed by its configuration, then scores rows map-side. Text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from crawlgauge.llm.batches import broadcast, lists_to_matrix
from crawlgauge.llm.columns import DOC_ID, TEXT
from crawlgauge.llm.network import Network, fit_network
from crawlgauge.llm.random_indexing import (
    VectorSpaceConfig,
    WordVectors,
    learn_word_vectors,
)
from crawlgauge.operators.frames import aggregate, create_small_df

# One in every N texts is held out from training and used for calibration.
_CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class QualityModel:
    """Broadcast ``WordVectors`` and the classifier trained on their pooled features."""

    vectors: Broadcast
    network: Network

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a single row in a new folder, so later crawls can be scored on the same scale."""
        word_vectors = self.vectors.value
        network = self.network
        buffer = BytesIO()
        params = dict(
            centre=network.centre, scale=network.scale, temperature=network.temperature
        )
        np.savez(
            buffer,
            *network.weights,
            space=astuple(word_vectors.space),
            table=word_vectors.table,
            **params,
        )
        create_small_df(spark, [[buffer.getvalue()]], "arrays binary").write.parquet(
            folder
        )

    @staticmethod
    def load(spark: SparkSession, folder: str) -> QualityModel:
        arrays = np.load(BytesIO(spark.read.parquet(folder).first().arrays))
        weights = tuple(arrays[f"arr_{layer}"] for layer in range(4))
        network = Network(
            arrays["centre"], arrays["scale"], weights, float(arrays["temperature"])
        )
        return QualityModel(
            broadcast(
                spark,
                WordVectors(
                    VectorSpaceConfig(*arrays["space"].tolist()), arrays["table"]
                ),
            ),
            network,
        )

    def score(self) -> Column:
        """Return the probability that a document is high quality, based on its full ``text``.

        Null text is scored as empty text. No other column is read, so duplicate rows and null ids are allowed.
        """

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.network.probabilities(self.vectors.value.pooled(texts))
            )

        return predict_quality(expr(TEXT))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: VectorSpaceConfig = VectorSpaceConfig(),
    max_examples: int = 30_000,
    hidden_size: int = 32,
) -> QualityModel:
    """Train word vectors on all ``docs`` and a classifier on ``labels`` (``doc_id`` and a 0/1 ``quality``).

    The classifier uses the ``max_examples`` labelled ids with the smallest hashes. Labels that are null,
    have a null id or match no document are skipped. A duplicate id uses its maximum label and one of its
    texts, and duplicate texts count once. If the labels contain only one class, every text scores the
    smoothed class prior, which is 0.5 for an empty table. Other columns are ignored.
    """
    word_vectors = learn_word_vectors(docs, config)
    broadcast_vectors = broadcast(docs.sparkSession, word_vectors)

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = broadcast_vectors.value.pooled(batch["text"])
            offsets = np.arange(len(features) + 1) * features.shape[1]
            yield batch.drop_columns("text").append_column(
                "pool", pa.ListArray.from_arrays(offsets, features.ravel())
            )

    valid_labels = labels.selectExpr(
        DOC_ID, "double(double(quality) > 0.5) AS label"
    ).dropna()
    sampled_labels = (
        aggregate(valid_labels, ["doc_id"], label="max(label)")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    sampled_docs = docs.selectExpr(DOC_ID, "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )  # Broadcasts at most `max_examples` rows.
    features_df = sampled_docs.selectExpr(
        "doc_id", "label", f"xxhash64({TEXT}) AS hash", f"{TEXT} AS text"
    ).mapInArrow(
        extract_features, "doc_id long, label double, hash long, pool array<float>"
    )
    examples = aggregate(
        features_df, ["doc_id", "label"], hash="max(hash)", pool="max_by(pool, hash)"
    ).toArrow()

    hashes = examples["hash"].to_numpy()
    targets = examples["label"].to_numpy()
    _, unique_indices = np.unique(
        np.column_stack([hashes, targets.astype(np.int64)]), axis=0, return_index=True
    )
    features = lists_to_matrix(examples["pool"].combine_chunks(), word_vectors.width)[
        unique_indices
    ]
    calibration_mask = hashes[unique_indices] % _CALIBRATION_SHARE == 0
    return QualityModel(
        broadcast_vectors,
        fit_network(features, targets[unique_indices], calibration_mask, hidden_size),
    )
