"""Synthetic edge-case rows for every rule. Many are deliberately malformed."""

from datetime import date

from tests.builders import (
    APRIL,
    CATALOG,
    JUNE,
    MAY,
    histogram,
    page,
    make_report_file,
    make_request,
    tech,
    url_of,
    visit,
)

LEGACY_CRAWL_DATE = date(2019, 6, 1)
GOOD = (0.9, 0.05, 0.05)
POOR = (0.1, 0.1, 0.3)
BORDERLINE = (0.375, 0.0, 0.125)
UNSEEN = (0.0, 0.0, 0.0)

_MALFORMED_AUDIT_REPORT = {
    "categories": {
        "accessibility": {
            "score": "0.5",
            "auditRefs": [{"id": "label"}, {"id": "label"}, None, 7],
        },
        "it's ${odd}": {
            "score": 1,
            "auditRefs": [{"id": "a\\b", "group": None}, {"id": "absent"}],
        },
        "seo": {
            "score": 0.25,
            "auditRefs": [{"id": "canonical"}, {"id": "hreflang", "group": "hidden"}],
        },
        "performance": None,
    },
    "audits": {
        "label": {"score": 1.0},
        "a\\b": {"score": 1},
        "canonical": {"score": "1"},
        "hreflang": {"score": 1},
        "font-size": {"score": [1]},
        "link-text": {"score": "no"},
        "font-display": "skipped",
        "interactive": {"numericValue": "9", "rawValue": 3500},
        "consistently-interactive": {"rawValue": -1},
        "offscreen-images": {
            "details": {"overallSavingsBytes": 0.5},
            "extendedInfo": {"value": {"wastedKb": 30}},
        },
    },
}
_LEGACY_AUDIT_REPORT = {
    "reportCategories": [
        {"name": "accessibility", "score": 1},
        {"name": "Accessibility", "score": 88},
    ],
    "audits": {"label": {"score": True}, "canonical": {"score": False}},
}


def _pages() -> list[dict]:
    badge_feature = {"id": "2726", "feature": "BadgeSet", "type": "default"}
    loom_categories = ["Blogs", "CMS"]
    return [
        page(
            "odd",
            summary={
                "bytesTotal": -1,
                "bytesJS": "7",
                "reqTotal": 2.5,
                "_connections": 3.0,
            },
        ),
        page(
            "odd",
            summary='{"bytesTotal": 1e6, "onLoad": true}',
            lighthouse=_MALFORMED_AUDIT_REPORT,
            wptid="b",
        ),
        page(
            "odd",
            rank=None,
            summary='{"bytesTotal": 5} trailing',
            lighthouse=" {\n} ",
            payload="[1]",
        ),
        page(
            "odd",
            rank=50_000_000,
            summary='{"bytesTotal": 5',
            lighthouse="null",
            wptid="é",
        ),
        page(
            "odd",
            client="tablet",
            summary={"bytesTotal": 4096, "bytesJS": 8192},
            metadata="{",
        ),
        page(
            "odd",
            LEGACY_CRAWL_DATE,
            summary={"bytesTotal": 10},
            lighthouse=_LEGACY_AUDIT_REPORT,
        ),
        page(
            "clock",
            payload={"startedDateTime": "2025-02-30T10:00:00Z", "_cpu.v8.compile": 4.5},
        ),
        page(
            "clock",
            payload={"startedDateTime": "2025-05-03 10:00:00"},
            metadata={"retry_count": "2"},
        ),
        page(
            "clock",
            payload={"startedDateTime": "2025-05-03T23:59:59Z"},
            metadata={"retry_count": 0.5},
        ),
        page(
            "badges",
            features=[
                badge_feature,
                badge_feature,
                {**badge_feature, "id": None},
                {"id": "3018"},
                None,
            ],
        ),
        page(
            "badges",
            rank=5000,
            features=[badge_feature],
            custom_metrics={"element_count": '["div"]'},
        ),
        page(
            "lazy", custom_metrics={"other": '{"img-loading-attr": [1, null, "LAZY"]}'}
        ),
        page(
            "lazy", custom_metrics={"other": '{"llms_txt_validation": {"valid": true}}'}
        ),
        page(
            "eager",
            custom_metrics={
                "other": '{"img-loading-attr": "lazy", "llms_txt_validation": 1}'
            },
        ),
        page(
            "mover",
            APRIL,
            technologies=[
                tech("Loom", loom_categories, "2.9"),
                tech("Relay", None, "v07"),
            ],
        ),
        page(
            "mover",
            technologies=[
                tech("Quill", ["CMS", None]),
                tech("Relay", [], "7.0", None, "beta"),
            ],
        ),
        page(
            "riser",
            APRIL,
            summary={"bytesTotal": 100},
            technologies=[tech("Loom", loom_categories, "2.9")],
        ),
        page(
            "riser",
            summary={"bytesTotal": 300},
            technologies=[tech("Loom", loom_categories, "2.10", "2.10.1")],
        ),
        page(
            "riser",
            page=url_of("riser") + "é",
            is_root_page=False,
            summary={"bytesTotal": 1001},
            lighthouse=_MALFORMED_AUDIT_REPORT,
            technologies=[tech("Loom", loom_categories, "2.10")],
        ),
        page(
            "garbled",
            technologies=[
                None,
                tech(None),
                tech("loom", loom_categories),
                tech("Bare", ["CMS"], "1"),
            ],
        ),
        page("garbled", technologies=[tech("ALL", ["Nowhere"], "3")]),
        page(
            "garbled",
            JUNE,
            technologies=[tech("Relay", ["CMS"]), tech("Relay", ["Servers"], "8")],
        ),
        page("nameless", technologies=[None, tech(None, ["Nowhere"])]),
    ]


def _requests() -> list[dict]:
    def make_alt_svc(*values: str | None) -> list[dict]:
        return [{"name": "alt-svc", "value": value} for value in values]

    def make_shared_script(url: str, rank: int | None) -> dict:
        columns = {
            "type": "script",
            "summary": {"method": "GET"},
            "payload": {"_body_hash": "common"},
        }
        return make_request("odd", url, JUNE, rank=rank, **columns)

    def make_first_party_script(site_index: int, body_hash: str) -> dict:
        site = f"chain{site_index:02}"
        return make_request(
            site,
            url_of(site) + "a.js",
            type="script",
            payload={"_body_hash": body_hash},
        )

    return [
        *(
            make_request("odd", "http://x.example", payload={"_cpu.EvaluateScript": ms})
            for ms in (30, 50, -1, -10)
        ),
        make_request(
            "odd",
            "HTTPS://u:p@X.example:8/a b",
            response_headers=make_alt_svc('h3=":443"', "clear", None),
        ),
        make_request(
            "odd",
            "https:///x",
            response_headers=make_alt_svc("h2=1\nh3=1", "h2=1, alt = h3=1"),
        ),
        make_request(
            "odd",
            "about:blank",
            summary={"respHttpVersion": "h3"},
            response_headers=make_alt_svc("a", "b"),
        ),
        make_request(
            "odd",
            "https://odd.example/",
            is_main_document=True,
            payload={"_bytesIn": -1},
            response_headers=[
                None,
                {"name": None},
                {"name": "Alt-Svc", "value": "h3=1"},
            ],
        ),
        make_request(
            "lazy",
            "https://lazy.example/",
            is_main_document=True,
            payload={"_bytesIn": 2.5},
        ),
        make_request(
            "odd", "https://x.example?a@b", rank=None, payload={"_bytesIn": 7.0}
        ),
        make_request(
            "odd", "https://x.example#top", is_root_page=None, response_body="é"
        ),
        make_request("orphan", "https://odd.example/", client="tablet"),
        *(
            make_shared_script(f"https://mirror{i}.example/lib.js", 1000)
            for i in range(98)
        ),
        *(
            make_shared_script(url, rank)
            for url, rank in (("https://a.example/", 0), ("https://b.example/", None))
        ),
        make_shared_script("data:,", 10),
        *(
            make_first_party_script(i + offset, f"link{i}")
            for i in range(15)
            for offset in (0, 1)
        ),
        *(make_first_party_script(i, "library") for i in range(15, 26)),
    ]


def _stylesheets() -> list[dict]:
    rules = [{"declarations": [{"property": "Deep"}]}]
    for _ in range(11):
        rules = [
            {
                "type": "media",
                "rules": rules,
                "declarations": [{"property": "--Level"}],
            },
            None,
        ]
    malformed_rules = [
        {
            "declarations": [{"property": 5}, "color", {"property": " Color"}],
            "rules": {},
        },
        3,
    ]
    return [
        page("deep", css={"stylesheet": {"rules": rules}}),
        page("odd", rank=None, css={"stylesheet": {"rules": malformed_rules}}),
        page(
            "odd",
            client="tablet",
            css='{"stylesheet": {"rules": [{"declarations": [{"property": "cut"}]',
        ),
    ]


def _report_files() -> list[dict]:
    bins = [
        {"client": "mobile", "bin": "2.5", "volume": 1.5, "pdf": "5e-1", "cdf": 1},
        {"client": "mobile", "bin": None, "volume": "n/a", "pdf": "", "cdf": 0.7},
        {"client": "mobile", "bin": -0.5, "volume": " 1", "pdf": True, "cdf": 0.5},
        {"bin": 0, "volume": "0x1", "pdf": "NaN", "cdf": None},
    ]
    points = [
        {"client": "mobile", "date": "2019_02_30", "p10": 1, "P10": 2, "lens": 3},
        {
            "client": "mobile",
            "date": "2019_01_01",
            "p10": "9",
            "p50": None,
            "p90": 8,
            "extra": 1,
        },
        {"client": "mobile", "date": "2019_01_01", "p10": 4, "p25": 4},
        {"date": "2018_12_15", "p10": "1d"},
        {"client": "desktop", "date": "2019-01-01", "p10": 1},
    ]
    invalid_contents = ("", " \n", "[ ]", "[1]", "[{}, null]", '[{"bin": 1}]]', "null")
    return [
        *(
            make_report_file(f"drupal/2018_12_15/{metric}.json", bins)
            for metric in ("bytesImg", "new %:metric")
        ),
        *(
            make_report_file(f"{prefix}/fcp.json", bins)
            for prefix in ("2019_01_15", "2019_13_01", "Drupal/2019_01_01")
        ),
        *(
            make_report_file(f"2019_01_01/bytesBad{i}.json", content)
            for i, content in enumerate(invalid_contents)
        ),
        make_report_file("uneven.json", "[]"),
        make_report_file(
            "drupal/uneven.json",
            '[{"client": "mobile", "date": "2019_01_01", "cut": 1}',
        ),
        make_report_file("top10k/uneven.json", points),
        make_report_file("top1k/uneven.json", points[1:]),
        make_report_file("top1k/broken.json", "{}"),
    ]


def build_edge_case_rows() -> dict[str, list[dict]]:
    """Return the edge-case rows to append to each input table, keyed by table name."""
    visits = [
        visit(
            "odd",
            lcp=BORDERLINE,
            cls=GOOD,
            inp=(None, 0.1, 0.1),
            fcp=UNSEEN,
            p75_lcp=1,
            p75_cls=0.0,
        ),
        visit(
            "odd",
            rank=None,
            lcp=POOR,
            cls=GOOD,
            inp=POOR,
            p75_lcp=1,
            p75_cls=0.0,
            p75_inp=1,
        ),
        visit(
            "odd",
            LEGACY_CRAWL_DATE,
            lcp=GOOD,
            cls=GOOD,
            fid=POOR,
            p75_lcp=1,
            p75_cls=0.0,
        ),
        visit("odd", device=None, lcp=GOOD),
        *(
            visit(site, month, p75_lcp=100 * month.month)
            for site in ("mover", "riser")
            for month in (APRIL, MAY)
        ),
        *[visit("riser", rank=10_000_001)] * 3,
        visit("garbled"),
    ]
    boundary_histogram = histogram(
        (0, 50, 0.1),
        (50, 300, 0.2),
        (300, 300, 0.1),
        (300, 9000, 0.3),
        (9000, None, 0.1),
    )
    malformed_histogram = histogram(
        (0, 200, 0.5), (0, 200, -0.25), (None, 100, 0.1), (200, 400, None), None
    )
    layout_shifts = {
        "cumulative_layout_shift": histogram(
            (0.0, 0.004, 0.1), (0.29, 0.57, 0.2), (0.57, 25.0, 0.1)
        )
    }
    return {
        "staged_pages": _pages(),
        "staged_requests": _requests(),
        "staged_css": _stylesheets(),
        "field_devices": visits,
        "field_countries": [{**row, "country_code": "??"} for row in visits],
        "field_histograms": [
            visit(
                "odd",
                first_paint=boundary_histogram,
                onload=malformed_histogram,
                interaction_to_next_paint=malformed_histogram,
            ),
            visit(
                "odd", form_factor={"name": "tablet"}, layout_instability=layout_shifts
            ),
            visit(
                "odd",
                LEGACY_CRAWL_DATE,
                interaction_to_next_paint=histogram((0, 1, None), (1, 2, 0.0)),
            ),
        ],
        "report_files": _report_files(),
        "tech_catalog": [*CATALOG, CATALOG[0]],
        "tech_categories": [{"name": "Blogs"}],
    }
