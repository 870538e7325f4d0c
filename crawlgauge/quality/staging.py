"""Completeness and validity checks for a staged crawl before it is published."""

from itertools import product

from pyspark.sql import DataFrame

from crawlgauge.functions.dates import EVERY_MONTH, Months
from crawlgauge.functions.jsonvalues import document
from crawlgauge.functions.literals import literal, struct_of
from crawlgauge.functions.vitals import CLIENTS
from crawlgauge.operators.frames import (
    aggregate,
    create_small_df,
    union_all,
    with_parsed_json,
)
from crawlgauge.operators.samples import count_and_sample
from crawlgauge.operators.stacks import get_catalog_technologies
from crawlgauge.quality.gate import Gate
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.schemas import STAGED_PAGES, TECH_CATALOG, TECH_CATEGORIES

SAMPLE_PAGES = 3

_QUOTED_DECIMAL = r'\A"(-?[0-9]+(?:\.[0-9]+)?)"\z'


def check_staging(inputs: Inputs, months: Months, gate: Gate) -> None:
    """Run the page count and corrupted technology checks that gate the pages load."""
    pages = inputs.of_all_ranks().read(STAGED_PAGES, months)
    catalog = inputs.read(TECH_CATALOG)
    categories = inputs.read(TECH_CATEGORIES)
    gate.require(
        {
            "pages_per_client": pages_per_client(
                pages, gate.min_pages_per_client, months
            ),
            "corrupted_technologies": corrupted_technologies(
                pages, catalog, categories, gate.max_corrupted_pages
            ),
        }
    )


def pages_per_client(
    pages: DataFrame,
    min_pages: int = Gate.min_pages_per_client,
    expected: Months = EVERY_MONTH,
) -> DataFrame:
    """Check the distinct page count per date and client. A low count means the crawl ended early.

    Months in ``expected`` get a result for both clients even if nothing was staged.
    """
    page_keys = pages.select("date", "client", "page")
    if expected is not EVERY_MONTH:
        expected_crawls = create_small_df(
            pages.sparkSession, product(expected, CLIENTS), "date date, client string"
        )
        page_keys = union_all([page_keys, expected_crawls])
    counts = aggregate(page_keys, ["date", "client"], cnt_pages="count(DISTINCT page)")
    return counts.selectExpr("*", f"cnt_pages < {min_pages:d} AS failed")


def find_detection_problems(
    pages: DataFrame, catalog: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one row per page test, detected ``technology``, category and ``problem`` (null if valid)."""
    known_categories = categories.selectExpr(
        "name AS category", "true AS known_category"
    )
    problems_expr = """array_remove(array(
        if(technology IS NOT NULL AND known IS NULL, 'unknown_technology', ''),
        if(category IS NOT NULL AND known_category IS NULL, 'unknown_category', ''),
        if(array_size(categories) = 0, 'no_categories', '')), '')"""
    return (
        pages.selectExpr("date", "client", "page", "inline_outer(technologies)")
        .join(get_catalog_technologies(catalog), "technology", "left")
        .selectExpr("*", "explode_outer(categories) AS category")
        .join(known_categories, "category", "left")
        .selectExpr(
            "date",
            "client",
            "page",
            "technology",
            f"explode_outer({problems_expr}) AS problem",
        )
    )


def corrupted_technologies(
    pages: DataFrame,
    catalog: DataFrame,
    categories: DataFrame,
    max_pages: int = Gate.max_corrupted_pages,
) -> DataFrame:
    """Count distinct pages with corrupted detections per date. A high count means a broken detector."""
    counts = aggregate(
        find_detection_problems(pages, catalog, categories),
        ["date"],
        cnt_pages="count(DISTINCT if(problem IS NULL, NULL, page))",
    )
    return counts.selectExpr("*", f"cnt_pages > {max_pages:d} AS failed")


def summarise_corrupted_detections(
    pages: DataFrame, catalog: DataFrame, categories: DataFrame
) -> DataFrame:
    """Break down ``corrupted_technologies`` by client, technology and problem, with sample pages."""
    group_keys = ["date", "client", "technology", "problem"]
    corrupted = (
        find_detection_problems(pages, catalog, categories)
        .where("problem IS NOT NULL")
        .distinct()
    )
    return count_and_sample(corrupted, group_keys, "page", SAMPLE_PAGES).toDF(
        *group_keys, "cnt_pages", "sample_pages"
    )


def validate_page_keys(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Count duplicate pages and requests with no matching page, per date and client.

    Request metrics join requests to pages, so duplicate pages cause overcounting and unmatched
    requests cause undercounting. Aggregating the union of both tables avoids a join and key skew.
    """
    crawl_keys = ["date", "client"]
    join_keys = [*crawl_keys, "page", "rank", "is_root_page"]
    combined = pages.selectExpr(*join_keys, "true AS is_test").union(
        requests.selectExpr(*join_keys, "false")
    )
    key_counts = aggregate(
        combined, join_keys, tests="count_if(is_test)", requests="count_if(NOT is_test)"
    )
    is_joinable = "tests > 0 AND rank IS NOT NULL AND is_root_page IS NOT NULL"
    page_counts = aggregate(
        key_counts,
        [*crawl_keys, "page"],
        tests="sum(tests)",
        requests="sum(requests)",
        unjoinable=f"sum(if({is_joinable}, 0, requests))",
    )
    return aggregate(
        page_counts,
        crawl_keys,
        page_rows="sum(tests)",
        pages="count_if(tests > 0)",
        repeated_pages="count_if(tests > 1)",
        pages_without_requests="count_if(requests = 0)",
        request_rows="sum(requests)",
        orphan_requests="sum(if(tests = 0, requests, 0))",
        mismatched_requests="sum(if(tests > 0, unjoinable, 0))",
    )


def profile_json_values(
    pages: DataFrame, columns: tuple[str, ...] = ("summary", "payload")
) -> DataFrame:
    """Profile the value types of each top-level JSON key, per date.

    If ``strict_ok`` is false, a strict read would fail. The difference between ``safe_sum`` and
    ``lax_sum`` is the amount the metrics omit by ignoring quoted numbers.
    """
    document_structs = ", ".join(
        struct_of({"source": literal(column), "members": document(column).members()})
        for column in columns
    )
    values = (
        with_parsed_json(pages, *columns)
        .selectExpr("date", f"inline(array({document_structs}))")
        .selectExpr("date", "source", "explode(members) AS (json_key, value)")
        .selectExpr("date", "source", "json_key", "to_json(value) AS json")
        .selectExpr(
            "*",
            "if(left(json, 1) BETWEEN '-' AND '9', double(json), NULL) AS number",
            f"double(nullif(regexp_extract(json, {literal(_QUOTED_DECIMAL)}), '')) AS quoted",
        )
    )
    return aggregate(
        values,
        ["date", "source", "json_key"],
        numbers="count(number)",
        numeric_texts="count(quoted)",
        json_nulls="count_if(json = 'null')",
        others="count_if(number IS NULL AND quoted IS NULL AND json <> 'null')",
        safe_sum="sum(number)",
        lax_sum="sum(coalesce(number, quoted))",
    ).selectExpr("*", "numeric_texts = 0 AND others = 0 AS strict_ok")
