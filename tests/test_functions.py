"""Tests for row-level SQL expressions."""

import json
import random
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException

from crawlgauge.crawl.elements import element_popularity
from crawlgauge.functions import audits, dates, vitals
from crawlgauge.functions.jsontext import MAX_PARSE_DEPTH, is_valid_json, minify_json
from crawlgauge.functions.jsonvalues import document, has_content
from crawlgauge.functions.lenses import matching_lenses
from crawlgauge.functions.literals import literal
from crawlgauge.functions.numbers import percent
from crawlgauge.functions.urls import host
from crawlgauge.operators.frames import create_small_df, with_parsed_json
from crawlgauge.quality.staging import profile_json_values
from crawlgauge.sources.schemas import FIELD_DEVICES, STAGED_PAGES
from crawlgauge.sources.scratch import Scratch
from tests.builders import MAY, make_df, page, tech, visit
from tests.comparison import collect_rows, collect_sorted_values

VALUE = document("text")["a.b"]


@pytest.fixture
def evaluate(spark):
    """Return a helper that parses input strings as JSON and maps each one to the result of an expression."""
    session = spark.newSession()
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"

    def evaluate_expression(expression, texts, column="text"):
        df = with_parsed_json(
            create_small_df(session, ([text] for text in texts), f"{column} string"),
            column,
        )
        return {
            row[column]: row["value"]
            for row in collect_rows(df.selectExpr(column, f"{expression} AS value"))
        }

    return evaluate_expression


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (
            VALUE.number(),
            {
                "7": 7.0,
                "-1.5e2": -150.0,
                '"7"': None,
                "true": None,
                "null": None,
                "[7]": None,
            },
        ),
        (
            VALUE.lax_number(),
            {"7": 7.0, '"6.8e-05"': 6.8e-5, '" 7"': None, '"7d"': None, '"NaN"': None},
        ),
        (VALUE.strict_number(), {"7": 7.0, "null": None}),
        (
            VALUE.whole(),
            {"3": 3, "3.0": 3, "1e3": 1000, "3.5": None, '"3"': None, "1e300": None},
        ),
        (VALUE.text(), {'"7"': "7", '""': "", "7": None, "{}": None}),
        (VALUE.is_true(), {"true": True, '"true"': False, "1": False, "null": False}),
        (
            VALUE.is_scalar(),
            {"false": True, '"null"': True, "0": True, "null": False, "[]": False},
        ),
        (
            VALUE.utc_time(),
            {
                '"2024-02-29T23:59:59Z"': datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
                '"2025-02-29T00:00:00Z"': None,
                '"2025-01-01T24:00:00Z"': None,
                '"2025-01-01T00:00:00"': None,
            },
        ),
    ],
    ids=[
        "number",
        "lax_number",
        "strict_number",
        "whole",
        "text",
        "is_true",
        "is_scalar",
        "utc_time",
    ],
)
def test_extracts_json_values_by_type(evaluate, expression, expected):
    documents = {
        f'{{"a.b": {value}, "a": {{"b": 99}}}}': result
        for value, result in expected.items()
    }
    assert evaluate(expression, documents) == documents


def test_strict_number_raises_on_quoted_number(spark):
    df = with_parsed_json(
        create_small_df(spark, [['{"a.b": "7"}']], "text string"), "text"
    )
    with pytest.raises(SparkRuntimeException, match="Not a JSON number"):
        df.selectExpr(VALUE.strict_number()).collect()


def test_invalid_json_returns_null(evaluate):
    # Synthetic documents, each malformed in a different way.
    malformed = [
        None,
        "",
        '{"a.b": 1',
        '{"a.b": 1}}',
        '{"a.b": 1} x',
        "{'a.b': 1}",
        '{"a.b": 1, "c": NaN}',
    ]
    assert evaluate(VALUE.number(), malformed) == dict.fromkeys(malformed)


def test_json_fragments_are_rejected(evaluate):
    fragments = [
        '{"a.b":1},"b":2',
        '{"a.b":1},2',
        '{"a.b":1}]',
        '{"a.b":1},"x"] [',
        '{"a.b":1}}]] [[{"v":1',
        "[" * 2000,
    ]
    assert evaluate(minify_json("text"), fragments) == dict.fromkeys(fragments)


def test_oversized_string_or_key_does_not_affect_other_fields(evaluate):
    oversized = json.dumps({"x": 'é\\"' + "y" * 21_000_000, "a.b": 7, "z": "kept"})
    texts = [
        oversized,
        json.dumps({"k" * 60_000: 1, "a.b": 7, "z": "kept"}),
        oversized[:-1],
        oversized.replace("yy", "\t", 1),
    ]
    expression = f"struct({VALUE.number()}, {document('text')['z'].text()}, length({minify_json('text')}))"
    assert [
        tuple(result.values()) for result in evaluate(expression, texts).values()
    ] == [
        *((7, "kept", len(text) - 5) for text in texts[:2]),
        *[(None, None, None)] * 2,
    ]


def test_deeply_nested_json_round_trips(evaluate):
    long_key = "k" * 60_000
    values = [
        '[{"y": ' * 510 + "1" + "}]" * 510,
        "[" * 200_000 + "]" * 200_000,
        '["]}\\"[", ' * 1200 + "{}" + ', {"a": [2]}]' * 1200,
        f'{{"{long_key}": ' + "[" * 1500 + f'{{"{long_key}": "é"}}' + "]" * 1500 + "}",
        # 100,000 sibling arrays right at the parse depth cutoff, plus one nested far beyond it.
        "[" * (MAX_PARSE_DEPTH - 1)
        + "[], " * 100_000
        + "[" * 1000
        + "]" * (MAX_PARSE_DEPTH + 999),
    ]
    texts = [f'{{"before": "kept", "x": {value}, "a.b": 7}}' for value in values]
    root = document("text")
    exprs = (
        root["before"].text(),
        VALUE.number(),
        root.keys(),
        root["x"].compact(),
        minify_json("text"),
    )
    assert [
        tuple(result.values())
        for result in evaluate(f"struct({', '.join(exprs)})", texts).values()
    ] == [
        (
            "kept",
            7,
            ["a.b", "before", "x"],
            value.replace(" ", ""),
            text.replace(" ", ""),
        )
        for value, text in zip(values, texts)
    ]


def test_records_return_deeply_nested_value_as_json_text(evaluate):
    value = "[" * 1100 + "]" * 1100
    text = f'[{{"bin": 3, "extra": {value}}}]'
    assert evaluate(f"map_values({document('text').records()}[0])", [text]) == {
        text: ["3", value]
    }


def test_parses_oversized_strings_and_numbers(evaluate):
    texts = [
        '{"a.b": "' + "y" * 21_000_000 + '"}',
        '{"x": ' + "9" * 1500 + ', "a.b": 0.25' + "0" * 1500 + "}",
    ]
    results = evaluate(f"coalesce(length({VALUE.text()}), {VALUE.number()})", texts)
    assert list(results.values()) == [21_000_000, 0.25]


def test_invalid_json_exceeding_parser_limits_returns_null(evaluate):
    # Synthetic malformed inputs, each exceeding a parser limit that also applies to valid documents.
    malformed = [
        "error id " + "7" * 1001,
        '{"a.b": 1, "x": 0' + "7" * 1001 + "}",
        "x" * 17_000_000,
        "[" * 3_000_000 + "x" + "]" * 3_000_000,
        "[" * 3_000_000 + "1",
        "[" * 2000 + "]" * 2000 + "[]",
        "[" * 2000 + '{"k": [1}]' + "]" * 2000,
        "[" * 2000 + '1, "k": 2' + "]" * 2000,
        '{"a.b": 1, "' + "k" * 60_000 + '"}',
    ]
    assert set(evaluate(f"{document('text').variant} IS NULL", malformed).values()) == {
        True
    }


def is_json(text):
    try:
        json.loads(text, parse_constant=int)  # int() rejects NaN and Infinity.
    except ValueError:
        return False
    return True


def test_is_valid_json_matches_stdlib_parser_on_fuzzed_documents(evaluate):
    rng = random.Random(1)
    fragments = [
        *'[]{},:"\\ \n\t\f-+.e01',
        '"k"',
        '"k":',
        "true",
        "nul",
        "NaN",
        "\\u00e9",
        "\\u12",
        "é",
        "[]",
        "{}",
        "",
    ]

    def generate_value(depth):
        children = (
            [generate_value(depth - 1) for _ in range(rng.randrange(3))]
            if depth
            else []
        )
        return rng.choice(
            [
                -1.5e-7,
                0,
                'é"\n',
                None,
                False,
                children,
                children,
                dict(zip("ab", children)),
            ]
        )

    def mutate(text):
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + rng.choice(fragments) + text[pos + rng.randrange(2) :]
        return text

    texts = {mutate(json.dumps(generate_value(4))) for _ in range(20_000)}
    grammar_tokens = ["[", "]", '{"k":', "}", ",", ',"k":', "1"]
    texts |= {
        "".join(tokens)
        for size in range(7)
        for tokens in product(grammar_tokens, repeat=size)
    }
    expected = {text: is_json(text) for text in texts}
    assert sum(expected.values()) > 1000
    assert evaluate(is_valid_json("text"), texts) == expected


def test_long_keys_round_trip(evaluate):
    inner = {"🙂" * 25_001: [1], "short": None}
    members = {
        "k" * 60_000: 1,
        "j" * 30_000: 2,
        'é"\n' * 20_000: inner,
        "k" * 25_000: "v" * 60_000,
        "a.b": inner,
    }
    root, text = document("text"), json.dumps(members)
    expression = f"struct({root.keys()}, {VALUE.keys()}, {root.members('int')}, {root.compact()}, {VALUE.lax_text()})"
    keys, inner_keys, int_members, root_json, inner_json = evaluate(expression, [text])[
        text
    ].values()
    assert sorted(keys) == sorted(members) and sorted(inner_keys) == sorted(inner)
    assert dict(int_members) == {
        key: value if value in (1, 2) else None for key, value in members.items()
    }
    assert json.loads(root_json) == members and json.loads(inner_json) == inner

    (records,) = evaluate(
        root.records(), [json.dumps([{"k" * 60_000: inner}, 3])]
    ).values()
    assert [
        record and {key: json.loads(value) for key, value in record}
        for record in records
    ] == [
        {"k" * 60_000: inner},
        None,
    ]


@pytest.mark.parametrize("length", [20_000, 60_000])
def test_deduplicates_escaped_and_unescaped_long_keys(evaluate, length):
    text = (
        '{"'
        + "k" * length
        + '": 1, "'
        + "j" * 60_000
        + '": 2, "'
        + "\\u006b" * length
        + '" : 3}'
    )
    assert dict(evaluate(document("text").members("int"), [text])[text]) == {
        "k" * length: 3,
        "j" * 60_000: 2,
    }


def test_jobs_report_long_keys_and_skip_malformed_json(spark, stage):
    counts = {"k" * 60_000: 1, "j" * 30_000: 2}
    texts = [
        json.dumps(counts),
        "error id " + "7" * 1001,
    ]  # The second input is synthetic malformed JSON.
    rows = [
        page("a", summary=text, custom_metrics={"element_count": text})
        for text in texts
    ]
    pages_df = stage(staged_pages=rows).read(STAGED_PAGES, [MAY])
    assert (
        dict(
            collect_sorted_values(profile_json_values(pages_df), "json_key", "safe_sum")
        )
        == counts
    )
    assert collect_sorted_values(
        element_popularity(pages_df, Scratch(spark), min_sites=1), "element"
    ) == sorted(counts)


def test_duplicate_keys_keep_last_value(evaluate):
    assert list(evaluate(VALUE.number(), ['{"a.b": 1, "a.b": 2}']).values()) == [2.0]


def test_has_content_accepts_valid_json_except_empty_object(evaluate):
    expected = {
        None: False,
        "{}": False,
        " {\n\t} ": False,
        "{": False,
        "[]": True,
        '{"a": {}}': True,
    }
    assert evaluate(has_content("text"), expected) == expected


def test_keys_returns_null_for_non_objects(evaluate):
    expected = {
        '{"b": null, "A": 1}': ["A", "b"],
        "{}": [],
        '["a"]': None,
        "3": None,
        "{": None,
    }
    assert evaluate(document("text").keys(), expected) == expected


def test_minify_json_strips_whitespace_only_outside_strings(evaluate):
    long_text = json.dumps('a "quoted" \\ ' * 20_000)
    expected = {
        ' { "b" : [ 1.10 , "x y" ] ,\n"a\\" \\\\" : null } ': '{"b":[1.10,"x y"],"a\\" \\\\":null}',
        f"[ {long_text} ]": f"[{long_text}]",
        '{"a": ': None,
    }
    assert evaluate(minify_json("text"), expected) == expected


def test_extracts_host_from_url(evaluate):
    expected = {
        "https://a.example": "a.example",
        "HTTP://guest@A.example:8080/x y?z=@b": "A.example",
        "https://a.example?next=//b.example": "a.example",
        "wss://[::1]:443/": "[::1]",
        "https:///path": None,
        "//a.example/": None,
        "data:text/plain,https://a.example/": None,
    }
    assert evaluate(host("text"), expected) == expected


def test_literal_preserves_special_characters(spark):
    text = "it's \\ ${spark.app.name} é\n%_"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_percent_rounds_half_up(spark):
    percent_exprs = ", ".join(
        percent(part, total, 2)
        for part, total in (("1", "32"), ("201", "20000"), ("0", "0"))
    )
    assert tuple(spark.sql(f"SELECT {percent_exprs}").first()) == (3.13, 1.01, None)


def test_month_arithmetic():
    assert dates.add_months(date(2025, 1, 1), -1) == date(2024, 12, 1)
    assert dates.month_range(date(2024, 12, 1), date(2025, 1, 1)) == [
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]
    with pytest.raises(ValueError, match="after the last"):
        dates.month_range(date(2025, 2, 1), date(2025, 1, 1))


def test_crawl_dates_are_twice_monthly_before_2019(spark):
    dates_expr = dates.crawl_dates("DATE'2018-11-15'", "DATE'2019-02-14'")
    days = [day.isoformat() for day in spark.sql(f"SELECT {dates_expr}").first()[0]]
    assert days == [
        "2018-11-15",
        "2018-12-01",
        "2018-12-15",
        "2019-01-01",
        "2019-02-01",
    ]
    assert [
        day.isoformat()
        for day in dates.crawl_range(date(2018, 11, 15), date(2019, 2, 14))
    ] == days


def test_lenses_nest_by_rank_and_match_technologies_exactly(spark):
    pages = [
        page(
            "a", rank=100_000, technologies=[tech("WordPress"), tech("WordPress"), None]
        ),
        page("b", rank=None, technologies=[tech("wordpress")]),
    ]
    lens_rows = (
        make_df(spark, STAGED_PAGES, pages).selectExpr(matching_lenses()).collect()
    )
    assert [row[0] for row in lens_rows] == [
        ["all", "top100k", "top1m", "wordpress"],
        ["all"],
    ]


def test_vitals_ratings_normalize_shares_by_their_sum(spark):
    lcp_distributions = [
        (0.375, 0.0, 0.125),
        (0.1, 0.1, 0.0),
        (0.0, 0.0, 0.0),
        (0.9, None, 0.0),
    ]
    visits_df = make_df(
        spark,
        FIELD_DEVICES,
        [visit("a", lcp=distribution) for distribution in lcp_distributions],
    )
    ratings_df = visits_df.selectExpr(
        vitals.is_measured("lcp"), vitals.is_good("lcp"), vitals.is_poor("lcp")
    )
    assert list(map(tuple, ratings_df.collect())) == [
        (True, True, True),
        (True, False, False),
        (False, None, None),
        (None, None, None),
    ]


def test_passed_audits_require_scored_group_and_numeric_score_of_one(evaluate):
    audit_refs = [
        {"id": "a"},
        {"id": "a", "group": "metrics"},
        {"id": "b"},
        {"id": "c"},
        {"id": "absent"},
    ]
    scores = {
        "a": {"score": 1},
        "b": {"score": True},
        "c": {"score": 0.99},
        "unlisted": {"score": 1},
    }
    report = json.dumps(
        {"categories": {"seo": {"auditRefs": audit_refs}, "bare": {}}, "audits": scores}
    )
    assert evaluate(audits.passed_audits(), [report], "lighthouse") == {
        report: [{"category": "seo", "id": "a"}]
    }


def test_accessibility_score_supports_both_report_formats(evaluate):
    expected = {
        '{"categories": {"accessibility": {"score": "0.5"}}}': 50.0,
        '{"reportCategories": [{"name": "SEO", "score": 1}, {"name": "Accessibility", "score": 88}]}': 88.0,
        '{"reportCategories": [{"name": "SEO", "score": 1}]}': None,
    }
    assert evaluate(audits.accessibility_score(), expected, "lighthouse") == expected
