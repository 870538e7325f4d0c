"""Score whole documents with a gated recurrent language model trained on the corpus.

The network predicts symbols. Each frequent word has its own symbol; all other words are bucketed
into shared symbols by prefix, and are weighted within a bucket by their exact counts:

    P(word | history) = P(class | state) * P(symbol | class, state) * P(word | symbol)

This keeps the network size fixed, while the unbounded vocabulary stays in a Spark table. Texts are read
once and dictionary-encoded into blocks, each with a small local vocabulary. Only those vocabularies are
aggregated and joined, so even the most frequent word has just one row per block. Training runs for one
epoch, split into a few phases; in each phase the tasks train independently and their weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, monotonically_increasing_id

from crawlgauge.llm.batches import TokenizedTexts, slice_batches
from crawlgauge.llm.columns import DOC_ID, TEXT, long_array_literal
from crawlgauge.llm.recurrent import END, Architecture, Network, Trainer
from crawlgauge.operators.frames import aggregate, create_small_df
from crawlgauge.sources.scratch import Scratch

_DOCUMENT_FIELDS = "doc_id array<long>, held_out array<boolean>, offsets array<int>"
_ENCODED_BLOCK_SCHEMA = (
    f"{_DOCUMENT_FIELDS}, codes binary, word array<string>, count array<long>"
)
_COUNT_BASED_FIELDS = "n_known array<long>, base array<double>, spelling array<double>"
_SYMBOL_BLOCK_SCHEMA = (
    f"block long, {_DOCUMENT_FIELDS}, symbols binary, {_COUNT_BASED_FIELDS}"
)
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
_WEIGHTS_SCHEMA = "part int, tokens long, weighted binary"

# Task weights are summed in this many shards, so that no single task receives all of them.
_WEIGHT_PARTS = 16
_GOLDEN_RATIO = (5**0.5 - 1) / 2
# monotonically_increasing_id reserves this many ids for each partition.
_BLOCK_IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training configuration.

    Attributes:
        hidden: Size of the recurrent hidden state.
        frequent_words: Number of words that get their own symbol.
        spelling_groups: Number of buckets for the remaining words, hashed on their first two characters.
        window: Number of steps for truncated backpropagation through time.
        phases: The cumulative fraction of training documents at which each phase ends, and its learning rate.
            Early phases are short, so that task weights are averaged before they diverge too far.
        block_bytes: Bytes of text that a task encodes at a time.
        task_tokens: Target tokens per shuffle task. There is at least one task per input partition.
    """

    hidden: int = 16
    frequent_words: int = 1023
    spelling_groups: int = 256
    window: int = 16
    phases: tuple[tuple[float, float], ...] = (
        (0.05, 0.03),
        (0.2, 0.02),
        (0.5, 0.012),
        (1.0, 0.006),
    )
    block_bytes: int = 24 << 20
    task_tokens: int = 16 << 20

    def __post_init__(self) -> None:
        if (
            self.spelling_groups < 1
            or self.frequent_words + self.spelling_groups >= 1 << 16
        ):
            raise ValueError(
                "There must be a spelling group, and fewer than 65,536 symbols"
            )


@dataclass(frozen=True)
class _SymbolTable:
    """Symbol ids for frequent words and spelling groups, with training token and word counts per symbol."""

    of_word: dict[str, int]
    of_group: list[int]
    tokens: np.ndarray
    words: np.ndarray

    def log_totals(self) -> np.ndarray:
        """Return each symbol's log10 normalizer for smoothed counts. Groups reserve mass for one unseen word."""
        num_outcomes = np.ones(len(self.tokens))
        num_outcomes[self.of_group] += self.words[self.of_group]
        return np.log10(self.tokens + 0.5 * num_outcomes)


@dataclass(frozen=True)
class _Parallelism:
    """Number of shuffle tasks, in total and per input partition, independent of the session config."""

    count: int
    per_partition: int

    @staticmethod
    def of(encoded_df: DataFrame, tokens_per_task: int) -> _Parallelism:
        size_exprs = (
            f"nvl(max(block div {_BLOCK_IDS_PER_PARTITION}), 0) + 1",
            "nvl(sum(element_at(offsets, -1)), 1)",
        )
        num_partitions, num_tokens = encoded_df.selectExpr(*size_exprs).first()
        per_partition = -(-num_tokens // (tokens_per_task * num_partitions))
        return _Parallelism(num_partitions * per_partition, per_partition)

    def deal(self, df: DataFrame, block_col: str = "block") -> DataFrame:
        """Assign blocks to a ``task`` round-robin and repartition by it. Hashing so few keys would cause skew."""
        index_expr = f"{block_col} div {_BLOCK_IDS_PER_PARTITION} * {self.per_partition} + {block_col} % {_BLOCK_IDS_PER_PARTITION}"
        return df.selectExpr(
            "*", f"int(({index_expr}) % {self.count}) AS task"
        ).repartitionById(self.count, "task")


def score_documents(
    docs_df: DataFrame,
    scratch: Scratch,
    held_out: str = "false",
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train on the rows for which the SQL predicate ``held_out`` is not true, then score all rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under a unigram model with add-0.5 smoothing),
    ``score`` (log10 probability under the model) and ``perplexity``.

    A null or empty text yields only the end token, and long texts are not truncated. Rows with null or
    duplicate ids are trained on and returned like any other. With no training rows, the untrained network
    is used; empty input gives empty output. Other columns are ignored. Counts are exact, but the
    weights, and therefore ``score``, also depend on how the input is partitioned.
    """
    texts_df = docs_df.selectExpr(
        DOC_ID, f"{TEXT} AS text", f"({held_out}) IS TRUE AS held_out"
    )
    encoded_df = texts_df.mapInArrow(
        partial(_encode_blocks, limit=settings.block_bytes), _ENCODED_BLOCK_SCHEMA
    )
    encoded_df = scratch.keep(
        encoded_df.withColumn("block", monotonically_increasing_id()), "coded"
    )
    parallelism = _Parallelism.of(encoded_df, settings.task_tokens)
    block_counts_df = (
        encoded_df.selectExpr("inline(arrays_zip(word, count))")
        .where("count > 0")
        .repartition(parallelism.count, "word")
    )
    vocab_df = scratch.keep(
        aggregate(block_counts_df, ["word"], count="sum(count)"), "vocabulary"
    )

    symbol_table = _build_symbol_table(vocab_df, settings)
    blocks_df = scratch.keep(
        _build_symbol_blocks(encoded_df, vocab_df, symbol_table, parallelism, settings),
        "symbols",
    )
    network = _train(
        blocks_df, Network.initial(symbol_table.tokens, settings.hidden), settings
    )
    score_fn = partial(
        _score_blocks, architecture=network.architecture, weights=network.weights
    )
    return (
        parallelism.deal(blocks_df)
        .mapInArrow(score_fn, _SCORES_SCHEMA)
        .selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            f"{symbol_table.tokens.sum()}L AS train_tokens",
            "base_score",
            "score",
            "pow(10, -score / n_tokens) AS perplexity",
        )
    )


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, limit):
        tokenized = _tokenize(batch["text"].cast(pa.string()))
        train_mask = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False),
            np.diff(tokenized.offsets),
        )
        yield _to_block_batch(
            doc_id=batch["doc_id"],
            held_out=batch["held_out"],
            offsets=tokenized.offsets,
            codes=_compress(tokenized.codes),
            word=tokenized.vocabulary,
            count=np.bincount(
                tokenized.codes[train_mask], minlength=len(tokenized.vocabulary)
            ),
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    # Appending a space makes the split yield one trailing empty string, which serves as the end token.
    tokens = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
        )
    )
    return TokenizedTexts.of(tokens.values, tokens.offsets.to_numpy())


def _spelling_group(settings: ModelSettings) -> str:
    return f"int(pmod(xxhash64(left(word, 2)), {settings.spelling_groups}))"


def _build_symbol_table(vocab_df: DataFrame, settings: ModelSettings) -> _SymbolTable:
    """Assign symbol ids: the end token first, then frequent words and spelling groups by descending count."""
    bucketed_df = vocab_df.selectExpr(
        "word", "count", f"{_spelling_group(settings)} AS group"
    )
    frequent_df = bucketed_df.orderBy(col("word") != "", desc("count"), "word").limit(
        settings.frequent_words + 1
    )
    totals: dict[str | int, np.ndarray] = {
        key: np.zeros(2, np.int64) for key in ["", *range(settings.spelling_groups)]
    }
    for group, num_tokens, num_words in aggregate(
        bucketed_df, ["group"], tokens="sum(count)", words="count(*)"
    ).collect():
        totals[group] += num_tokens, num_words
    for word, count, group in frequent_df.collect():
        totals[word] = np.array([count, 1])
        totals[group] -= totals[word]
    sorted_keys = sorted(totals, key=lambda key: (key != "", -totals[key][0]))
    symbol_ids = {key: symbol_id for symbol_id, key in enumerate(sorted_keys, END)}
    group_symbol_ids = [
        symbol_ids.pop(group) for group in range(settings.spelling_groups)
    ]
    return _SymbolTable(
        symbol_ids, group_symbol_ids, *np.array([totals[key] for key in sorted_keys]).T
    )


def _build_symbol_blocks(
    encoded_df: DataFrame,
    vocab_df: DataFrame,
    symbol_table: _SymbolTable,
    parallelism: _Parallelism,
    settings: ModelSettings,
) -> DataFrame:
    """Convert encoded blocks to symbol sequences and compute the count-based terms of each document's score."""
    frequent_df = create_small_df(
        encoded_df.sparkSession,
        symbol_table.of_word.items(),
        "word string, symbol long",
    )
    lookup_df = (
        encoded_df.selectExpr("block AS owner", "posexplode(word) AS (code, word)")
        .repartition(parallelism.count, "word")
        .join(vocab_df.repartition(parallelism.count, "word"), "word", "left")
        .join(
            broadcast(frequent_df), "word", "left"
        )  # At most frequent_words + 1 rows.
        .selectExpr(
            "owner",
            "code",
            "nvl(count, 0) AS count",
            f"nvl(symbol, {long_array_literal(symbol_table.of_group)}[{_spelling_group(settings)}]) AS symbol",
        )
    )

    def map_codes_to_symbols(blocks: pa.Table, block_vocab: pa.Table) -> pa.Table:
        (block,) = _iter_blocks(blocks.to_batches())
        return pa.Table.from_batches(
            [_to_symbol_block(block, block_vocab.sort_by("code"), symbol_table)]
        )

    blocks_df = parallelism.deal(encoded_df.drop("word", "count"))
    block_vocab_df = parallelism.deal(lookup_df, "owner")
    cogrouped = blocks_df.groupBy("task", "block").cogroup(
        block_vocab_df.groupBy("task", "owner")
    )
    return cogrouped.applyInArrow(map_codes_to_symbols, _SYMBOL_BLOCK_SCHEMA)


def _to_symbol_block(
    block: dict, block_vocab: pa.Table, symbol_table: _SymbolTable
) -> pa.RecordBatch:
    codes = _decompress(block["codes"], np.int32)
    doc_starts = block["offsets"].to_numpy()[:-1]
    counts = block_vocab["count"].to_numpy()
    symbol_ids = block_vocab["symbol"].to_numpy().astype(np.uint16)
    log_counts = np.log10(counts + 0.5)
    log_total = np.log10(
        symbol_table.tokens.sum() + 0.5 * (symbol_table.words.sum() + 1)
    )
    return _to_block_batch(
        block=block["block"],
        doc_id=block["doc_id"],
        held_out=block["held_out"],
        offsets=block["offsets"],
        symbols=_compress(symbol_ids[codes]),
        n_known=np.add.reduceat((counts > 0)[codes], doc_starts, dtype=np.int64),
        base=np.add.reduceat((log_counts - log_total)[codes], doc_starts),
        spelling=np.add.reduceat(
            (log_counts - symbol_table.log_totals()[symbol_ids])[codes], doc_starts
        ),
    )


def _train(blocks_df: DataFrame, network: Network, settings: ModelSettings) -> Network:
    sequences_df = blocks_df.select("held_out", "offsets", "symbols")
    for (start, _), (end, learning_rate) in pairwise([(0.0, None), *settings.phases]):
        train_fn = partial(
            _train_partition,
            architecture=network.architecture,
            weights=network.weights,
            share=(start, end),
            rate=learning_rate,
            window=settings.window,
        )
        shards = (
            sequences_df.mapInArrow(train_fn, _WEIGHTS_SCHEMA)
            .groupBy("part")
            .applyInArrow(_sum_weights, _WEIGHTS_SCHEMA)
            .collect()
        )
        if shards:
            mean_weights = [
                np.frombuffer(shard.weighted) / shard.tokens for shard in sorted(shards)
            ]
            network = Network(network.architecture, np.concatenate(mean_weights))
    return network


def _train_partition(
    batches: Iterable[pa.RecordBatch],
    architecture: Architecture,
    weights: np.ndarray,
    share: tuple[float, float],
    rate: float,
    window: int,
) -> Iterator[pa.RecordBatch]:
    """Train on a fraction of the partition's documents and yield the weights scaled by the token count."""
    trainer = Trainer(Network(architecture, weights), rate, window)
    num_tokens = 0
    for block in _iter_blocks(batches):
        train_mask = ~block["held_out"].to_numpy(zero_copy_only=False)
        sample_keys = np.arange(len(train_mask)) * _GOLDEN_RATIO % 1
        token_mask = np.repeat(
            train_mask & (share[0] <= sample_keys) & (sample_keys < share[1]),
            np.diff(block["offsets"]),
        )
        if token_mask.any():
            trainer.learn(_decompress(block["symbols"], np.uint16)[token_mask])
            num_tokens += int(token_mask.sum())
    if num_tokens:
        shards = np.array_split(
            trainer.network.weights.astype(np.float64) * num_tokens, _WEIGHT_PARTS
        )
        shard_ids = np.arange(_WEIGHT_PARTS, dtype=np.int32)
        serialized_shards = [shard.tobytes() for shard in shards]
        yield pa.record_batch(
            {
                "part": shard_ids,
                "tokens": [num_tokens] * _WEIGHT_PARTS,
                "weighted": serialized_shards,
            }
        )


def _sum_weights(
    key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum one weight shard across tasks. Spark needs these exact ``typing`` hints to stream a group in batches."""
    num_tokens, weighted_sum = 0, 0
    for batch in batches:
        num_tokens += pc.sum(batch["tokens"]).as_py()
        weighted_sum += sum(
            np.frombuffer(value.as_buffer()) for value in batch["weighted"]
        )
    yield pa.record_batch(
        {
            "part": pa.array(key, pa.int32()),
            "tokens": [num_tokens],
            "weighted": [weighted_sum.tobytes()],
        }
    )


def _score_blocks(
    batches: Iterable[pa.RecordBatch], architecture: Architecture, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    network = Network(architecture, weights)
    for block in _iter_blocks(batches):
        offsets = block["offsets"].to_numpy().astype(np.int64)
        symbol_log_probs = network.log_likelihoods(
            _decompress(block["symbols"], np.uint16), offsets
        ) / np.log(10)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": np.diff(offsets),
                "n_known": block["n_known"],
                "base_score": block["base"],
                "score": symbol_log_probs + block["spelling"].to_numpy(),
            }
        )


def _to_block_batch(**columns: int | bytes | np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a single-row record batch, storing each array as a list value."""
    return pa.record_batch(
        {
            name: (
                [value]
                if isinstance(value, int | bytes)
                else pa.ListArray.from_arrays([0, len(value)], value)
            )
            for name, value in columns.items()
        }
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in zip(*batch.columns):
            values = (
                value.values if isinstance(value, pa.ListScalar) else value.as_py()
                for value in row
            )
            yield dict(zip(batch.column_names, values))


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress with zstd. Grouped by significance, the high-order bytes compress very well."""
    return zstandard.compress(
        values.view(np.uint8).reshape(len(values), -1).T.copy().data, 1
    )


def _decompress(data: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(list(byte_planes), axis=1).view(dtype).ravel()
