"""Test queries on small inputs against hand-calculated results."""

import json
from datetime import date

import pytest

from crawlgauge.queries import QUERIES
from tests.builders import (
    APRIL,
    CATALOG,
    CATEGORIES,
    JUNE,
    MAY,
    histogram,
    page,
    make_report_file,
    make_request,
    tech,
    url_of,
    visit,
    write_tables,
)
from tests.comparison import collect_sorted_values

A, B, C, D = map(url_of, "abcd")
GOOD, POOR = (0.75, 0.25, 0.0), (0.7, 0.2, 0.1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query in a session without the library's settings, filtering to the ``all`` lens where applicable."""

    def run_query(name, **rows):
        folder = write_tables(
            tmp_path, {"tech_catalog": CATALOG, "tech_categories": CATEGORIES, **rows}
        )
        result_df = QUERIES[name](spark.newSession(), folder)
        return (
            result_df.where("lens = 'all'")
            if "lens" in result_df.columns
            else result_df
        )

    return run_query


def make_page_with_technologies(site, month, *names):
    return page(site, month, technologies=[tech(name) for name in names])


def make_headers(*pairs):
    return [{"name": name, "value": value} for name, value in pairs]


def test_feature_usage_is_cumulative_over_ranks_of_both_clients(run):
    grid = {"id": "1", "feature": "Grid", "type": "css"}
    unnamed = {"id": None, "feature": None, "type": None}
    pages = [
        page("b", features=[grid, grid]),
        page("a", rank=9000, features=[grid, unnamed]),
        page("c", rank=1000),
        page("d", rank=5000, client="desktop"),
        page("d", rank=None, features=[grid]),
    ]
    assert collect_sorted_values(
        run("feature_usage", staged_pages=pages),
        "feature",
        "rank",
        "num_urls",
        "total_urls",
        "sample_urls",
    ) == [
        (None, 9000, 1, 3, [A]),
        ("Grid", 1000, 1, 2, [B, B]),
        ("Grid", 5000, 1, 2, [B, B]),
        ("Grid", 9000, 2, 3, [B, B, A]),
    ]


def test_technology_churn_distinguishes_existing_new_and_removed_sites(run):
    before = [make_page_with_technologies(site, APRIL, "Loom") for site in "abc"] + [
        make_page_with_technologies("d", APRIL, "Quill")
    ]
    after = [make_page_with_technologies(site, MAY, "Loom") for site in "ade"] + [
        make_page_with_technologies("b", MAY, "Relay"),
        make_page_with_technologies("c", MAY, "Unknown"),
    ]
    churn_types = (
        "persisted",
        "adopted_existing",
        "adopted_new",
        "deprecated_existing",
        "deprecated_gone",
    )
    result_df = run("technology_churn", staged_pages=before + after).where(
        f"date = '{MAY}'"
    )
    assert collect_sorted_values(
        result_df,
        "technology",
        *(f"total_origins_{name}" for name in churn_types),
        "sample_origins_adopted_existing",
    ) == [
        ("Bare", 0, 0, 0, 0, 0, ""),
        ("Loom", 1, 1, 1, -1, -1, D),
        ("Quill", 0, 0, 0, -1, 0, ""),
        ("Relay", 0, 0, 0, 0, 0, ""),
        ("Relay", 0, 1, 0, 0, 0, B),
    ]


def test_technology_pairs_are_computed_per_site(run):
    pages = [
        make_page_with_technologies("a", MAY, "Quill"),
        make_page_with_technologies("a", MAY, "Loom", "Unknown"),
        make_page_with_technologies("b", MAY, "Loom"),
        page("c"),
    ]
    result_df = run("technology_pairs", staged_pages=pages)
    assert collect_sorted_values(result_df, *result_df.columns) == [
        (MAY, "Loom", "Quill", 1, 2, 1, 1.5)
    ]


def test_technology_migrations_require_same_category_and_consecutive_months(run):
    pages = [
        make_page_with_technologies("a", APRIL, "Loom"),
        make_page_with_technologies("a", MAY, "Quill", "Relay"),
        make_page_with_technologies("b", APRIL, "Loom"),
        make_page_with_technologies("b", JUNE, "Quill"),
    ]
    result_df = run("technology_migrations", staged_pages=pages * 2)
    assert collect_sorted_values(result_df, *result_df.columns) == [
        (MAY, "CMS", "Loom", "Quill", 1)
    ]


def test_versions_are_compared_numerically(run):
    version_changes = {
        "a": (["2.9"], ["v2.10.1", "1"]),
        "b": (["3"], ["3.0"]),
        "c": (["10"], ["9.9"]),
        "d": (["1"], ["beta"]),
    }
    pages = [
        page(site, month, technologies=[tech("Loom", None, *info)])
        for site, versions in version_changes.items()
        for month, info in zip((APRIL, MAY), versions)
    ]
    result_df = run("technology_version_moves", staged_pages=pages)
    assert collect_sorted_values(result_df, *result_df.columns) == [
        (MAY, "Loom", 1, 1, 1)
    ]


def test_vitals_after_adoption_use_lowest_phone_lcp(run):
    pages = [
        *(make_page_with_technologies(site, APRIL, "Quill") for site in "abc"),
        make_page_with_technologies("a", MAY, "Loom"),
        make_page_with_technologies("b", MAY, "Loom", "Quill"),
    ]
    visits = [visit(site, APRIL, p75_lcp=2000) for site in "abc"]
    visits += [
        visit("a", p75_lcp=1500),
        visit("a", p75_lcp=4000),
        visit("b", p75_lcp=2100),
        visit("c", p75_lcp=1),
    ]
    result_df = run(
        "vitals_after_adoption",
        staged_pages=pages,
        field_devices=[*visits, visit("b", device="desktop", p75_lcp=1)],
    )
    assert collect_sorted_values(
        result_df, "technology", "movement", "sites", "improved", "mean_change_ms"
    ) == [
        ("Loom", "adopted", 2, 1, -200),
        ("Quill", "dropped", 1, 1, -500),
        ("Quill", "kept", 1, 0, 100),
    ]


def test_response_header_adoption_counts_pages_by_main_document(run):
    headers = make_headers(("ETag", None), ("etag", "x"), (" vary", "x"), (None, "x"))
    requests = [
        make_request("a", "x", is_main_document=True, response_headers=headers),
        make_request("b", "x", is_main_document=True),
        make_request("b", "y", is_main_document=False, response_headers=headers),
        make_request(
            "c", "x", is_main_document=True, rank=5000, response_headers=headers
        ),
    ]
    result_df = run(
        "response_header_adoption",
        staged_pages=[page(site) for site in "aabc"],
        staged_requests=requests,
    )
    assert collect_sorted_values(
        result_df, "header", "pages", "total_pages", "share"
    ) == [(" vary", 1, 2, 0.5), ("etag", 1, 2, 0.5)]


def test_css_properties_are_found_at_any_depth(run):
    def make_stylesheet(depth, *names):
        rule = json.dumps({"declarations": [{"property": name} for name in names]})
        return (
            '{"stylesheet": {"rules": ['
            + rule
            + ","
            + '{"rules": [' * depth
            + rule
            + "]}" * depth
            + "]}}"
        )

    stylesheets = [
        page("a", css=make_stylesheet(7, "COLOR", "--Main", 5)),
        page("b", css=make_stylesheet(510, "color", None)),
        page("c", css=make_stylesheet(1, "cut")[:-1]),
        page("d", css=make_stylesheet(510, "broken").replace("]}", ",]}", 1)),
    ]
    assert collect_sorted_values(
        run("css_property_usage", staged_css=stylesheets),
        "property",
        "declarations",
        "pages",
        "share",
    ) == [
        ("--Main", 2, 1, 0.25),
        ("color", 4, 2, 0.5),
    ]


def test_third_party_hosts_include_subdomains(run):
    url_sizes = [
        ("https://u@CDN.example:8/x", 10),
        ("//cdn.example/", 99),
        ("https://A.example/", 99),
        ("https://x.a.example", -1),
    ]
    requests = [
        make_request("a", url, payload={"_bytesIn": size}) for url, size in url_sizes
    ]
    requests += [
        requests[0],
        make_request("b", "http://cdn.example", payload={"_bytesIn": "7"}),
    ]
    assert collect_sorted_values(
        run("third_party_hosts", staged_requests=requests),
        "host",
        "requests",
        "sites",
        "site_share",
        "bytes",
    ) == [
        ("cdn.example", 3, 2, 1.0, 20),
        ("x.a.example", 1, 1, 0.5, 0),
    ]


def test_weight_regressions_compare_with_previous_valid_weight(run):
    weights = [
        ("a", APRIL, 100),
        ("a", MAY, 0),
        ("a", JUNE, 150),
        ("a", JUNE, 120),
        ("b", MAY, 10),
        ("b", JUNE, 60),
    ]
    weights += [("c", MAY, 1), ("c", JUNE, 900), ("d", MAY, 9), ("d", JUNE, 9)]
    pages = [
        page(site, month, summary={"bytesTotal": weight})
        for site, month, weight in weights
    ]
    assert collect_sorted_values(
        run("page_weight_regressions", staged_pages=pages),
        "position",
        "page",
        "previous_date",
        "growth",
    ) == [
        (1, C, MAY, 899),
        (2, A, APRIL, 50),
        (3, B, MAY, 50),
    ]


def test_sites_are_linked_only_by_rare_first_party_scripts_and_styles(run):
    def make_asset_request(site, body_hash, resource_type="script", host=None):
        return make_request(
            site,
            f"{url_of(host or site)}file",
            type=resource_type,
            payload={"_body_hash": body_hash},
        )

    requests = [
        make_asset_request("a", "one"),
        make_asset_request("b", "one"),
        make_asset_request("b", "two", "css"),
        make_asset_request("c", "two", "css"),
    ]
    requests += [
        make_asset_request("d", "one", "image"),
        make_asset_request("d", "two", host="a"),
    ]
    requests += [
        make_asset_request(f"{body_hash}{i}", body_hash)
        for body_hash, num_sites in (("ten", 10), ("eleven", 11))
        for i in range(num_sites)
    ]
    groups_df = run("linked_site_groups", staged_requests=requests).where(
        "group_size > 1"
    )
    assert (
        collect_sorted_values(groups_df, "group_id", "group_size")
        == [(A, 3)] * 3 + [(url_of("ten0"), 10)] * 10
    )


def test_body_searches_count_matches_bodies_and_sites(run):
    bodies = [
        ("a", "script", "12 345 67890 document.write("),
        ("b", "script", "é🙂"),
        ("b", "html", "<!doctype HTML>"),
    ]
    requests = [
        make_request(
            site, f"{site}.{resource_type}", type=resource_type, response_body=body
        )
        for site, resource_type, body in bodies
    ]
    requests += [
        requests[0],
        make_request("c", "x", type="Script", response_body="1234"),
        make_request("d", "x", type="script"),
    ]
    result_df = run("response_body_search", staged_requests=requests)
    assert collect_sorted_values(result_df, *result_df.columns[2:]) == [
        ("doctype", 1, 1, 1, 1, 1.0, "b.html"),
        ("document_write", 3, 2, 2, 1, 0.5, "a.script"),
        ("long_number", 3, 2, 4, 1, 0.5, "a.script"),
        ("non_ascii", 5, 1, 2, 1, 1 / 3, "b.script"),
    ]


def test_cache_policy_uses_shortest_lifetime(run):
    def make_cache_request(url, month, body_hash, *header_values):
        headers = make_headers(*(("Cache-Control", value) for value in header_values))
        return make_request(
            "a", url, month, payload={"_body_hash": body_hash}, response_headers=headers
        )

    requests = [
        make_cache_request("kept", APRIL, "1", "public, MAX-AGE=" + "9" * 30),
        make_cache_request("kept", MAY, "1"),
        make_cache_request(
            "changed", APRIL, "1", "max-age=86401", None, "x\n max-age=86400 "
        ),
        make_cache_request("changed", APRIL, "2"),
        make_cache_request("changed", MAY, "1"),
        make_cache_request("gone", APRIL, "1", "max-age=5,No-Cache"),
        make_cache_request("gone", JUNE, "1"),
        make_cache_request("vague", APRIL, "1", "s-maxage=5, max-age=-1, no-cache=x"),
        make_cache_request("unhashed", APRIL, 1, "no-store"),
    ]
    result_df = run("resource_cache_lifetimes", staged_requests=requests).where(
        f"date = '{APRIL}'"
    )
    assert collect_sorted_values(
        result_df, "policy", "resources", "seen_again", "unchanged"
    ) == [
        ("long", 1, 1, 1),
        ("short", 1, 1, 0),
        ("uncached", 1, 0, 0),
        ("unstated", 1, 0, 0),
    ]


def test_page_key_check_counts_duplicates_orphans_and_mismatches(run):
    pages = [page("a"), page("a", rank=5000), page("b", rank=None), page("c")]
    requests = [
        make_request("a", "x", rank=5000),
        make_request("a", "x", rank=9),
        make_request("b", "x", rank=None),
        make_request("d", "x"),
    ]
    result_df = run("check_page_keys", staged_pages=pages, staged_requests=requests)
    assert collect_sorted_values(result_df, *result_df.columns) == [
        (MAY, "mobile", 4, 3, 1, 1, 4, 1, 2)
    ]


def test_json_values_are_counted_by_type(run):
    summaries = [{"a.b": value, "n": 1} for value in (2.5, "-3", "1e3", None, True)] + [
        '{"a.b": 1',
        "[1]",
    ]
    result_df = run(
        "check_json_values",
        staged_pages=[page("a", summary=summary) for summary in summaries],
    )
    assert collect_sorted_values(result_df, *result_df.columns[2:]) == [
        ("a.b", 1, 1, 1, 2, 2.5, -0.5, False),
        ("n", 5, 0, 0, 0, 5, 5, True),
    ]


def test_report_gaps_follow_crawl_schedule(run):
    contents = {
        "2018_12_01": [{"bin": 1}],
        "2019_01_01": " [ ] ",
        "2019_01_15": "",
        "2019_02_01": "[1]",
    }
    files = [
        make_report_file(f"{day}/ol.json", content) for day, content in contents.items()
    ]
    assert collect_sorted_values(
        run("check_report_gaps", report_files=files), "date", "reason"
    ) == [
        (date(2018, 12, 15), "missing"),
        (date(2019, 1, 1), "empty"),
        (date(2019, 2, 1), "corrupt"),
    ]


def test_crawl_coverage_counts_distinct_visited_origins(run):
    visits = [
        visit("a"),
        visit("a"),
        visit("b", rank=5000),
        visit("c", device="tablet"),
    ]
    result_df = run(
        "check_crawl_coverage",
        staged_pages=[page("a"), page("b", client="desktop")],
        field_devices=visits,
    )
    assert collect_sorted_values(
        result_df.where("rank IN ('Top 1k', 'ALL')"),
        "rank",
        "origins",
        "crawled",
        "coverage",
    ) == [
        ("ALL", 2, 1, 0.5),
        ("Top 1k", 1, 1, 1.0),
    ]


def test_corrupt_detection_is_counted_under_each_problem_type(run):
    detections = [
        tech("Lo0m", ["Nowhere"]),
        tech(None, []),
        tech("Quill", [None]),
        tech("Relay"),
    ]
    pages = [
        page("a", technologies=detections * 2),
        page("b", technologies=[tech("Lo0m", ["CMS"])]),
    ]
    result_df = run("corrupted_technology_breakdown", staged_pages=pages)
    assert collect_sorted_values(
        result_df, "technology", "problem", "cnt_pages", "sample_pages"
    ) == [
        (None, "no_categories", 1, [A]),
        ("Lo0m", "unknown_category", 1, [A]),
        ("Lo0m", "unknown_technology", 2, [A, B]),
    ]


def test_audit_pass_rate_denominator_is_all_reports_or_scored_reports(run):
    def make_lighthouse_report(score, **extra_fields):
        return {
            "audits": {"canonical": {"score": score}, "hreflang": {"score": score}},
            **extra_fields,
        }

    reports = [
        make_lighthouse_report(1.0, screenshot="x" * 21_000_000),
        make_lighthouse_report("true"),
        make_lighthouse_report(0.9),
        make_lighthouse_report(None),
        make_lighthouse_report([1]),
        {},
        "{",
    ]
    result_df = run(
        "audit_pass_series",
        staged_pages=[page("a", lighthouse=content) for content in reports],
    )
    assert collect_sorted_values(
        result_df.where("percent > 0"), "metric", "percent"
    ) == [("canonical", 40), ("hreflang", 66.67)]


def test_feature_adoption_counts_every_matching_entry(run):
    entries = [
        {"id": "2726", "feature": "Other"},
        {"id": "1", "feature": "BadgeSet"},
        {"id": None, "feature": "BadgeSet"},
    ]
    pages = [page("a", features=entries), *(page(site) for site in "bcd")]
    result_df = run("feature_adoption_series", staged_pages=pages).where(
        "metric LIKE 'badge%'"
    )
    assert collect_sorted_values(result_df, "metric", "num_urls", "percent") == [
        ("badgeClear", 0, 0),
        ("badgeSet", 2, 33.33333),
    ]


def test_page_practices_count_rows_for_llms_txt_and_distinct_pages_for_img_lazy(run):
    def make_page_with_metrics(site, valid, loading):
        other_metrics = {
            "llms_txt_validation": {"valid": valid},
            "img-loading-attr": loading,
        }
        return page(site, custom_metrics={"other": json.dumps(other_metrics)})

    pages = [
        make_page_with_metrics("a", True, [1, "LAZY"]),
        make_page_with_metrics("a", "true", []),
        make_page_with_metrics("b", 1, "lazy"),
        page("c"),
    ]
    assert collect_sorted_values(
        run("page_practice_series", staged_pages=pages), "metric", "percent"
    ) == [("imgLazy", 33.33), ("llmsTxt", 25)]


def test_http3_support_is_counted_per_alt_svc_header(run):
    alt_svc_values = (
        'h3-29=":443"',
        'h2=":443"\nh3=":443"',
        'h2=":443", x = h3=":443"',
    )
    requests = [
        make_request(
            "a",
            "x",
            response_headers=make_headers(
                *(("alt-svc", value) for value in alt_svc_values)
            ),
        ),
        make_request("a", "x", response_headers=make_headers(("Alt-Svc", "h3=1"))),
        make_request("a", "x", summary='{"x": 1, "x": 2, "respHttpVersion": "HTTP/3"}'),
    ]
    assert collect_sorted_values(
        run("http3_support_series", staged_pages=[page("a")], staged_requests=requests),
        "percent",
    ) == [40]


def test_core_vitals_pass_with_missing_inp_but_fail_with_poor_inp(run):
    def make_visit_with_vitals(site, **overrides):
        return visit(
            site,
            **{"lcp": GOOD, "cls": GOOD, "p75_lcp": 1, "p75_cls": 0.0, **overrides},
        )

    visits = [
        make_visit_with_vitals("a"),
        make_visit_with_vitals("a", lcp=POOR),
        make_visit_with_vitals("b", inp=POOR, p75_inp=1),
        make_visit_with_vitals("c", cls=(0.0, 0.0, 0.0)),
    ]
    result_df = run(
        "field_vitals_series",
        staged_pages=list(map(page, "abcd")),
        field_devices=[*visits, make_visit_with_vitals("d", p75_lcp=None)],
    )
    assert collect_sorted_values(result_df, "percent") == [33.33]


def test_layout_shift_is_rebinned_into_hundredths(run):
    bins = histogram(
        (0, 0.021, 0.5),
        (0.01, 0.02, 0.25),
        (0.05, 0.06, 0.25),
        (0.1, 0.1, 0.5),
        (0.2, None, 0.5),
    )
    visits = [visit("a", layout_instability={"cumulative_layout_shift": bins})]
    result_df = run(
        "field_layout_shift_histograms",
        staged_pages=[page("a")] * 2,
        field_histograms=visits,
    )
    assert collect_sorted_values(result_df, "bin", "volume", "cdf") == [
        (0, 0.5, 0.25),
        (0.01, 1, 0.75),
        (0.05, 0.5, 1),
    ]
