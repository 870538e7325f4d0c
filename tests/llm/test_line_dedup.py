"""Tests for line deduplication, checked against DuckDB, a Python reference and hand-written expected rows."""

import re
from collections import defaultdict
from hashlib import sha256

from crawlgauge.llm.duckdb_sql import DEDUPLICATED_LINES
from crawlgauge.llm.line_dedup import dedup_lines
from crawlgauge.llm.queries import deduplicated_lines
from tests.comparison import (
    assert_same_rows,
    query_duckdb,
    collect_rows,
    collect_sorted_values,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, get_executed_plan

FOOTER = "Tous droits réservés, all rights as well"
OUTPUT_COLUMNS = ("document.doc_id", "document.text", "n_lines", "n_dropped")


def test_deduplicated_lines_matches_duckdb_without_python_udfs(spark, corpus):
    deduped_df = deduplicated_lines(spark, corpus)
    expected = query_duckdb(DEDUPLICATED_LINES, corpus)
    assert any(row["n_dropped"] for row in expected)
    assert_same_rows(collect_rows(deduped_df), expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(deduped_df))


def test_deduplicated_lines_matches_python_reference(spark, corpus, texts):
    lines_by_doc = {
        doc_id: text.encode().split(b"\n") for doc_id, text in texts.items()
    }
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[line.strip().lower()].add(doc_id)

    def should_keep(doc_id, key):
        return (
            len(key.decode()) < 40
            or len(doc_ids_by_line[key]) < 5
            or doc_id == max(doc_ids_by_line[key])
        )

    retained_by_doc = {
        doc_id: [
            line
            for line in lines_by_doc[doc_id]
            if should_keep(doc_id, line.strip().lower())
        ]
        for doc_id in sorted(lines_by_doc)
    }
    assert collect_sorted_values(
        deduplicated_lines(spark, corpus), "doc_id", "n_dropped", "kept_sha256"
    ) == [
        (
            doc_id,
            len(lines_by_doc[doc_id]) - len(retained),
            sha256(b"\n".join(retained)).hexdigest(),
        )
        for doc_id, retained in retained_by_doc.items()
    ]


def test_keeps_duplicate_line_only_in_document_with_highest_id(spark, scratch):
    rows = [
        (1, FOOTER),
        (2, f"a\n \t{FOOTER}\v\f\r\n\nb\n"),
        (3, f"{FOOTER.replace('all', 'ALL')}\nc\n{FOOTER}"),
        (4, f"d\n{FOOTER}"),
        (4, f"d\n{FOOTER}"),
        (4, f"{FOOTER}\ne"),
        (5, f"{FOOTER}\n{FOOTER}"),
        (6, FOOTER.replace("é", "É")),
        (7, f"{FOOTER}\N{NO-BREAK SPACE}"),
        (None, f"f\n{FOOTER}"),
    ]
    assert collect_sorted_values(
        dedup_lines(documents(spark, rows), scratch), *OUTPUT_COLUMNS
    ) == [
        (None, "f", 2, 1),
        (1, "", 1, 1),
        (2, "a\n\nb\n", 5, 1),
        (3, "c", 3, 2),
        (4, "d", 2, 1),
        (4, "d", 2, 1),
        (4, "e", 2, 1),
        (*rows[6], 2, 0),
        (*rows[7], 1, 0),
        (*rows[8], 1, 0),
    ]


def test_keeps_lines_just_below_length_or_document_frequency_threshold(spark, scratch):
    assert len(FOOTER) == 40
    short_line_rows = [(doc_id, f"  {FOOTER[1:]}  ") for doc_id in range(10, 20)]
    rare_line_rows = [
        (doc_id, f"{FOOTER}\n{FOOTER}") for doc_id in (1, 2, 3, 4, 4, None)
    ]
    assert set(
        collect_sorted_values(
            dedup_lines(documents(spark, short_line_rows + rare_line_rows), scratch),
            "n_dropped",
        )
    ) == {0}


def test_handles_line_shared_by_all_documents_and_very_long_document(spark, scratch):
    long_text = "\n".join(FOOTER if i % 2 else str(i) for i in range(60_000))
    rows = [(0, long_text), *((doc_id, FOOTER) for doc_id in range(1, 5000))]
    actual = collect_sorted_values(
        dedup_lines(documents(spark, rows), scratch), *OUTPUT_COLUMNS
    )
    assert actual[0] == (0, "\n".join(map(str, range(0, 60_000, 2))), 60_000, 30_000)
    assert [text for _, text, _, _ in actual[1:]] == [""] * 4998 + [FOOTER]


def test_preserves_edge_case_rows_and_handles_empty_input(spark, scratch):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = dedup_lines(docs_df, scratch)
    assert_same_rows(
        collect_rows(deduped_df.select("document.*")), collect_rows(docs_df)
    )
    assert collect_sorted_values(
        deduped_df.where("document.doc_id IN (1, 2, 3)"), "n_lines"
    ) == [1, 1, 2]
    assert dedup_lines(documents(spark, []), scratch).isEmpty()
