"""Tests for containment search, checked against a brute-force comparison of all benchmark items and documents."""

import random
import re
from functools import cache

import pytest

from crawlgauge.llm.decontamination import drop_contaminated, find_leaks
from crawlgauge.llm.queries import benchmark_leaks, read_table
from crawlgauge.operators.frames import create_small_df
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    prose,
    with_clashing_columns,
)


def benchmark(spark, items):
    return with_clashing_columns(
        create_small_df(spark, items, "item_id long, text string")
    )


def brute_force_contamination(docs, items):
    def split_words(text):
        return re.findall(r"[\u4e00-\u9fff]|[^\W_\u4e00-\u9fff]+", text.lower())

    @cache
    def get_shingles(text, width):
        words = split_words(text)
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    scored_pairs = [
        (
            doc_id,
            item_id,
            len(get_shingles(item, width) & get_shingles(doc, width))
            / len(get_shingles(item, width)),
        )
        for item_id, item in items
        if (width := min(5, len(split_words(item))))
        for doc_id, doc in docs
    ]
    return sorted(pair for pair in scored_pairs if pair[2] >= 0.8)


def pairs(leaks_df, doc_id_expr):
    return collect_sorted_values(
        leaks_df.selectExpr(doc_id_expr, "inline(leaks)"),
        "doc_id",
        "item_id",
        "containment",
    )


def test_benchmark_leaks_matches_brute_force_without_shuffle(spark, corpus, texts):
    leaks_df = benchmark_leaks(spark, corpus)
    expected = brute_force_contamination(
        texts.items(), read_table(spark, corpus, "benchmark").collect()
    )
    assert expected and pairs(leaks_df, "doc_id") == expected
    contaminated_ids = {doc_id for doc_id, _, _ in expected}
    assert dict(collect_sorted_values(leaks_df, "doc_id", "contaminated")) == {
        doc_id: doc_id in contaminated_ids for doc_id in texts
    }
    assert (
        "Exchange" not in get_executed_plan(leaks_df)
        and get_executed_plan(leaks_df).count("EvalPython") == 1
    )


@pytest.fixture(params=[1 << 20, 0], ids=["broadcast", "joined"])
def index_bytes(request):
    return request.param


def test_detects_all_leaks_near_threshold_across_item_lengths(
    spark, scratch, index_bytes
):
    rng = random.Random(1)
    items = [
        (n_words, prose(n_words, n_words))
        for n_words in (5, 6, 9, 14, 19, 20, 36, 54, 130, 260, 700)
    ]
    rows = []
    for doc_id in range(600):
        words = rng.choice(items)[1].split()
        leaked_words = words[: 4 + round((len(words) - 4) * rng.uniform(0.75, 0.85))]
        rows.append(
            (
                doc_id,
                f"{prose(1000 + doc_id, rng.choice([0, 300]))} {' '.join(leaked_words)}",
            )
        )
    leaks_df = find_leaks(
        documents(spark, rows),
        benchmark(spark, items),
        scratch,
        index_bytes=index_bytes,
    )
    expected = brute_force_contamination(rows, items)
    assert 200 < len(expected) < 550 and pairs(leaks_df, "document.doc_id") == expected


def test_detects_items_shorter_than_a_shingle_or_without_spaces(
    spark, scratch, index_bytes
):
    chinese = "下列哪一种气体在空气中的含量最高请选择正确答案"
    items = list(
        enumerate(
            [
                "Photosynthesis",
                "Moby Dick",
                "wrote Moby Dick",
                "Who wrote Moby Dick?",
                chinese,
                "气体",
            ]
        )
    )
    texts = [
        f"{prose(1, 500)} WHO wrote Moby-Dick",
        "who wrote moby",
        "dick photosynthesis2",
        "photosynthesis!",
    ]
    rows = list(
        enumerate([*texts, chinese, f"第1题：{chinese[:-2]}。其他内容", chinese[::-1]])
    )
    leaks_df = find_leaks(
        documents(spark, rows).coalesce(1),
        benchmark(spark, items),
        scratch,
        index_bytes=index_bytes,
    )
    expected = brute_force_contamination(rows, items)
    assert len(expected) == 8 and pairs(leaks_df, "document.doc_id") == expected


def test_matching_ignores_formatting_and_respects_document_boundaries(spark, scratch):
    item = "Où est la gare, s'il vous plaît? Tout droit, puis à gauche."
    rows = [
        (
            1,
            f"{prose(1, 20_000)}—«OÙ EST LA GARE\ns’il vous plaît» tout droit… puis À gauche! {prose(2, 20_000)}",
        ),
        (2, item[:32]),
        (3, item[32:]),
    ]
    leaks_df = find_leaks(
        documents(spark, rows).coalesce(1),
        benchmark(spark, [(8, item), (8, item), (None, item)]),
        scratch,
    )
    assert pairs(leaks_df, "document.doc_id") == [(1, None, 1.0), (1, 8, 1.0)]


def test_handles_edge_case_documents_and_items(spark, scratch, index_bytes):
    benchmark_df = benchmark(
        spark,
        [(1, None), (2, ""), (3, "two words"), (4, prose(8, 20)), (5, prose(9, 20))],
    )
    clean_rows = [
        row
        for row in EDGE_CASE_ROWS
        if row[1] not in (prose(8, 40), prose(9, 40), "two words")
    ]
    clean_df = drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark_df, scratch, index_bytes=index_bytes
    )
    assert_same_rows(collect_rows(clean_df), collect_rows(documents(spark, clean_rows)))


def test_handles_empty_inputs(spark, scratch, index_bytes):
    for rows, items in (
        (EDGE_CASE_ROWS, []),
        ([(1, None)], [(1, None)]),
        ([], [(1, prose(1, 9))]),
    ):
        clean_df = drop_contaminated(
            documents(spark, rows),
            benchmark(spark, items),
            scratch,
            index_bytes=index_bytes,
        )
        assert clean_df.count() == len(rows)
