"""Test the corpus pipeline on synthetic cases for each stage. The offensive word is made up for the test."""

from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, main, run
from crawlgauge.llm.stages import StagedRun
from crawlgauge.sources.scratch import get_checkpoint_dir
from tests.comparison import collect_rows, collect_sorted_values
from tests.llm.samples import CLASHING_NAMES, EDGE_CASE_ROWS, documents, prose
from tests.llm.test_packing import reference_chunks

PASSAGE = prose(1001, 60)
QUESTION = prose(1002, 25)

CLEAN = {doc_id: prose(doc_id, 80) for doc_id in range(100, 200)}
TOXIC = {doc_id: f"{prose(doc_id, 80)} grobnik" for doc_id in range(200, 230)}
WITH_PASSAGE = {doc_id: f"{prose(doc_id, 80)}\n{PASSAGE}" for doc_id in range(300, 306)}
DUPLICATES = {400: CLEAN[100], 401: CLEAN[100].upper(), 299: f"{PASSAGE}\n{CLEAN[101]}"}
CONTAMINATED = {
    500: f"{prose(500, 3000)} {QUESTION} {prose(501, 50)}",
    502: f"{prose(502, 80)} Who wrote Moby Dick",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    texts = CLEAN | TOXIC | WITH_PASSAGE | DUPLICATES | CONTAMINATED
    tables = {
        "documents": [
            {
                "doc_id": n,
                "text": text,
                "lang": "en",
                "source": None,
                "n_chars": len(text),
            }
            for n, text in texts.items()
        ],
        "labels": [
            {"doc_id": n, "quality": 1, "toxic": int(n in TOXIC)}
            for n in texts
            if n % 3
        ],
        "benchmark": [
            {"item_id": 1, "text": QUESTION},
            {"item_id": 2, "text": "Who wrote Moby Dick?"},
        ],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), path / f"{name}.parquet")
    return str(path)


def test_each_stage_removes_expected_content_and_remainder_is_packed(spark, folder):
    cleaned = (
        CLEAN
        | {doc_id: prose(doc_id, 80) for doc_id in WITH_PASSAGE}
        | {305: WITH_PASSAGE[305]}
    )
    expected_per_stage = [
        CLEAN | WITH_PASSAGE | DUPLICATES | CONTAMINATED,
        cleaned | DUPLICATES | {299: CLEAN[101]} | CONTAMINATED,
        cleaned | CONTAMINATED,
        cleaned,
    ]
    docs = original_docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, stage), expected in zip(STAGES, expected_per_stage):
        docs = spark.createDataFrame(stage(spark, docs, folder).toArrow())
        assert docs.dtypes == original_docs.dtypes
        assert collect_sorted_values(docs, "doc_id", "text", "n_chars") == [
            (n, text, len(text)) for n, text in sorted(expected.items())
        ]
    assert collect_sorted_values(
        run(spark, folder), "doc_id", "piece", "start", "length", "ids", "ids_crc32"
    ) == [
        (*chunk, crc32(chunk[-1]))
        for chunk in reference_chunks(sorted(cleaned.items()), 2048)
    ]


def test_cli_resumes_after_last_completed_stage(spark, folder, tmp_path, capsys):
    def keep_clean_docs(spark, docs, sf_dir, scratch):
        return docs.where("doc_id < 150")

    def fail_during_write(spark, docs, sf_dir, scratch):
        return docs.selectExpr(
            "if(doc_id < 140, doc_id, raise_error('stopped')) AS doc_id"
        )

    *upstream_names, last_name = dict(STAGES)
    stages = [
        *((name, keep_clean_docs) for name in upstream_names),
        (last_name, fail_during_write),
        ("sequences", None),
    ]
    staged_run = StagedRun(spark, str(tmp_path))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    with pytest.raises(Exception, match="stopped"):
        staged_run.complete(stages, docs, folder)
    completed_before_resume = staged_run.finished()
    assert [(result.stage, result.rows) for result in completed_before_resume] == [
        (name, 50) for name in upstream_names
    ]

    checkpoint_paths_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    main([folder, str(tmp_path)])
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == checkpoint_paths_before
    *upstream_results, packing_result, sequences_result = staged_run.finished()
    assert sequences_result.rows == len(
        set(collect_sorted_values(staged_run.read(packing_result), "sequence_id"))
    )
    assert upstream_results == completed_before_resume
    assert collect_sorted_values(staged_run.read(packing_result), "doc_id") == list(
        range(100, 150)
    )
    assert (
        f"packing: 50 rows in {tmp_path}/{packing_result.table}"
        in capsys.readouterr().out
    )
    assert (
        staged_run.complete(stages, docs, f"{folder}/").count() == sequences_result.rows
    )

    for other_stages, other_folder in (
        (stages[1:], folder),
        (stages, f"{folder}/other"),
    ):
        with pytest.raises(ValueError, match="output of its own"):
            staged_run.complete(other_stages, docs, other_folder)


@pytest.mark.parametrize(
    ("stage", "rows"),
    list(zip(dict(STAGES).values(), (13, 13, 9, 13, None))),
    ids=dict(STAGES),
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, stage, rows):
    docs = documents(spark, EDGE_CASE_ROWS)
    result = collect_rows(stage(spark, docs, folder))
    if rows:
        assert len(result) == rows and list(result[0]) == docs.columns
        assert {row[name] for row in result for name in CLASHING_NAMES} == {"mine"}
    else:
        assert sum(row["piece"] == 0 for row in result) == len(EDGE_CASE_ROWS)
    assert stage(spark, documents(spark, []), folder).isEmpty()
