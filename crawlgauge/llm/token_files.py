"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

Documents are concatenated in ascending id order across numbered files. Each file has this schema:

    input_ids        fixed-size list of token ids: 16-bit if the vocabulary fits, otherwise 32-bit
    attention_mask   fixed-size list of booleans, false for the padding in a file's last row
    doc_ids          ids of the documents that start in this row
    doc_starts       their offsets in the row; needed because the end id can also occur within a text

The Parquet table ``manifest`` in the same folder lists the files and their global offsets. It is
written last, so its presence marks the output as complete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession

from crawlgauge.llm.batches import broadcast, lengths_to_offsets, slice_batches
from crawlgauge.llm.columns import DOC_ID, TEXT
from crawlgauge.llm.tokenizer import Encoder, serialize_ids
from crawlgauge.operators.spread import shuffle_partitions
from crawlgauge.sources.files import FileSystem


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    sequence_length: int = 2048,
    end_id: int = 0,
    files: int | None = None,
) -> DataFrame:
    """Tokenize the documents, write them to a new ``folder`` and return the manifest.

    The folder can be on any file system that both Spark and Arrow support. At most ``files`` files
    are written, by default one per shuffle partition. Each task streams to a unique temporary file
    and renames it on completion, so task retries are idempotent.

    A null or empty text is encoded as just the end id, and a long text can span multiple rows.
    Every input row is written: null ids sort first, and duplicate ids are ordered by text hash.
    Empty input produces an empty manifest. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    spark = docs.sparkSession
    write_file = partial(
        _write_file,
        folder=FileSystem(spark, folder).uri(folder),
        encoder=broadcast(spark, Encoder(tokenizer_path, end_id)),
        length=sequence_length,
    )
    file_stats = (
        docs.selectExpr(DOC_ID, f"{TEXT} AS text")
        .selectExpr("*", "xxhash64(text) AS tie")
        .repartitionByRange(files or shuffle_partitions(spark), "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .mapInArrow(
            write_file,
            "number int, name string, documents long, sequences long, tokens long",
        )
    )
    # Unpartitioned windows are safe here: there is only one row per file.
    file_stats.selectExpr(
        "*",
        "sum(sequences) OVER (ORDER BY number) - sequences AS first_sequence",
        "sum(tokens) OVER (ORDER BY number) - tokens AS first_token",
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset) and ``ids`` (little-endian uint32)."""
    read_files = partial(_read_files, folder=FileSystem(spark, folder).uri(folder))
    manifest = read_manifest(spark, folder).repartitionByRange(
        shuffle_partitions(spark), "number"
    )
    return manifest.mapInArrow(read_files, "doc_id long, start long, ids binary")


class TokenFile:
    """Memory-mapped random access to the sequences in a local file. Data is loaded lazily."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._first_rows = lengths_to_offsets([len(batch) for batch in self._batches])

    def __len__(self) -> int:
        return int(self._first_rows[-1])

    def __getitem__(self, row: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the mapped file."""
        row = range(len(self))[row]
        batch_index = np.searchsorted(self._first_rows, row, "right") - 1
        batch = self._batches[batch_index]
        row = int(row - self._first_rows[batch_index])
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


class _TokenBuffer:
    """A FIFO buffer of token ids that tracks document ids and their start offsets."""

    def __init__(self, id_type: type):
        self.ids = np.empty(0, id_type)
        self.doc_ids = pa.array([], pa.int64())
        self.starts = np.empty(0, np.int64)

    def add(self, ids: np.ndarray, doc_ids: pa.Array, starts: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.doc_ids = pa.concat_arrays([self.doc_ids, doc_ids])
        self.ids = np.concatenate([self.ids, ids])

    def take(self, num_tokens: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        num_docs = np.searchsorted(self.starts, num_tokens)
        head = self.ids[:num_tokens], self.doc_ids[:num_docs], self.starts[:num_docs]
        self.ids, self.doc_ids = self.ids[num_tokens:], self.doc_ids[num_docs:]
        self.starts = self.starts[num_docs:] - num_tokens
        return head


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, encoder: Broadcast, length: int
) -> Iterator[pa.RecordBatch]:
    sequence_batches = _iter_sequence_batches(batches, encoder.value, length)
    if (first_batch := next(sequence_batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}.arrows"
    totals = np.zeros(3, np.int64)
    fs, root = ArrowFileSystem.from_uri(folder)
    fs.create_dir(root)
    temp_path = f"{root}/.{file_name}.{uuid4().hex}"
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], sequence_batches):
            writer.write_batch(batch)
            totals += (
                len(batch["doc_ids"].values),
                len(batch),
                batch["attention_mask"].values.true_count,
            )
    fs.move(temp_path, f"{root}/{file_name}")
    columns = [pa.array([partition_id], pa.int32()), [file_name], *totals[:, None]]
    yield pa.record_batch(
        columns, ["number", "name", "documents", "sequences", "tokens"]
    )


def _iter_sequence_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, length: int
) -> Iterator[pa.RecordBatch]:
    buffer = _TokenBuffer(encoder.id_type)
    for docs in slice_batches(batches):
        ids, offsets = encoder.encode(docs["text"])
        buffer.add(ids, docs["doc_id"], offsets[:-1])
        if num_full_rows := len(buffer.ids) // length:
            yield _build_sequence_batch(*buffer.take(num_full_rows * length), length)
    if len(buffer.ids):
        yield _build_sequence_batch(*buffer.take(len(buffer.ids)), length)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, starts: np.ndarray, length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % length)
    list_offsets = np.searchsorted(starts, np.arange(0, len(ids) + length, length))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                np.pad(ids, padding), length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(ids), bool), padding), length
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_starts": pa.ListArray.from_arrays(
                list_offsets, (starts % length).astype(np.int32)
            ),
        }
    )


def _read_files(
    manifest: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = ArrowFileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        token_offset = entry["first_token"]
        with fs.open_input_stream(f"{root}/{entry['name']}") as source:
            for ids, doc_ids, starts in _reassemble_documents(
                pa.ipc.open_stream(source)
            ):
                serialized_ids = serialize_ids(ids, np.append(starts, len(ids)))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": token_offset + starts,
                        "ids": serialized_ids,
                    }
                )
                token_offset += len(ids)
        if token_offset != entry["first_token"] + entry["tokens"]:
            raise ValueError(
                f"{entry['name']} does not hold the {entry['tokens']} ids that the manifest lists"
            )


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    buffer = _TokenBuffer(np.uint16)
    for batch in batches:
        ids = batch["input_ids"]
        starts = batch["doc_starts"]
        row_starts = starts.value_parent_indices().to_numpy() * ids.type.list_size
        unpadded_ids = ids.flatten().to_numpy()[
            : batch["attention_mask"].flatten().true_count
        ]
        buffer.add(
            unpadded_ids,
            batch["doc_ids"].flatten(),
            row_starts + starts.flatten().to_numpy(),
        )
        yield buffer.take(buffer.starts[-1])
    yield buffer.take(len(buffer.ids))
