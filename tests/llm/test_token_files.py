"""Test writing token files and reading them back, both through Spark and directly."""

import struct
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from crawlgauge.llm.queries import FILE_TOKENIZER, token_file_index
from crawlgauge.llm.token_files import TokenFile, read_token_files, write_token_files
from crawlgauge.llm.tokenizer import get_tokenizer_path
from tests.comparison import collect_rows, collect_sorted_values
from tests.llm.samples import EDGE_CASE_ROWS, documents, reference_token_ids, prose


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture
def write(spark, tmp_path):
    """Return a writer that uses two-row Arrow batches, so that documents and sequences span batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)

    def write_rows(rows, **options):
        manifest_df = write_token_files(
            documents(session, rows),
            str(tmp_path),
            get_tokenizer_path(FILE_TOKENIZER),
            **options,
        )
        return collect_rows(manifest_df.orderBy("number"))

    return write_rows


def test_sample_corpus_round_trips_in_doc_id_order(spark, corpus, texts):
    encoded = reference_token_ids(
        FILE_TOKENIZER, [texts[doc_id] for doc_id in sorted(texts)]
    )
    starts = accumulate(map(len, encoded), initial=0)
    assert collect_sorted_values(
        token_file_index(spark, corpus), "doc_id", "start", "n_tokens", "ids_crc32"
    ) == [
        (doc_id, start, len(ids), crc32(packed(ids)))
        for doc_id, start, ids in zip(sorted(texts), starts, encoded)
    ]


@pytest.mark.parametrize("sequence_length", [1, 7, 2048])
def test_edge_case_rows_round_trip(spark, tmp_path, write, sequence_length):
    write(EDGE_CASE_ROWS, sequence_length=sequence_length, files=2)
    actual = collect_sorted_values(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    starts, doc_ids, ids = zip(*actual)
    expected = zip(
        (row[0] for row in EDGE_CASE_ROWS),
        map(
            packed,
            reference_token_ids(FILE_TOKENIZER, [row[1] for row in EDGE_CASE_ROWS]),
        ),
    )
    assert sorted(zip(doc_ids, ids), key=repr) == sorted(expected, key=repr)
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(starts) == list(
        accumulate((len(id_bytes) // 4 for id_bytes in ids[:-1]), initial=0)
    )


def test_sequences_are_zero_copy_views_of_memory_mapped_file(tmp_path, write):
    rows = [(doc_id, prose(doc_id, doc_id)) for doc_id in range(30)]
    (entry,) = write(rows, sequence_length=16, files=1)
    stream = list(
        chain.from_iterable(
            reference_token_ids(FILE_TOKENIZER, [text for _, text in rows])
        )
    )
    assert (entry["documents"], entry["tokens"]) == (30, len(stream))

    allocated_before = pa.total_allocated_bytes()
    token_file = TokenFile(str(tmp_path / entry["name"]))
    sequences = list(token_file)
    assert pa.total_allocated_bytes() <= allocated_before
    assert len(sequences) == entry["sequences"] and not any(
        ids.flags.writeable for ids, _ in sequences
    )
    padding = -len(stream) % 16
    assert (
        np.concatenate([ids for ids, _ in sequences]).tolist() == stream + [0] * padding
    )
    assert [bit for _, mask in sequences for bit in mask.to_pylist()] == [True] * len(
        stream
    ) + [False] * padding
    assert token_file[-1][0].tolist() == sequences[-1][0].tolist()
    schema = pa.ipc.open_stream(tmp_path / entry["name"]).schema
    assert schema.types[:2] == [pa.list_(pa.uint16(), 16), pa.list_(pa.bool_(), 16)]


def test_token_ids_exceeding_uint16_use_wider_type(spark, tmp_path, write):
    write([(1, "")], end_id=70_000)
    assert collect_sorted_values(read_token_files(spark, str(tmp_path)), "ids") == [
        packed([70_000])
    ]


def test_overwrites_file_from_failed_task_and_detects_truncation(
    spark, tmp_path, write
):
    path = tmp_path / "tokens-000000.arrows"
    path.write_bytes(b"made-up remains of an earlier attempt")
    write(
        [(doc_id, prose(doc_id, 50)) for doc_id in range(6)], sequence_length=8, files=1
    )
    assert read_token_files(spark, str(tmp_path)).count() == 6

    first_batch = pa.ipc.open_stream(path.read_bytes()).read_next_batch()
    with pa.ipc.new_stream(path, first_batch.schema) as writer:
        writer.write_batch(first_batch)
    with pytest.raises(PythonException, match="that the manifest lists"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_token_files(spark, tmp_path, write):
    assert write([]) == []
    assert read_token_files(spark, str(tmp_path)).isEmpty()
