"""SQL expressions for reading Lighthouse audit reports in the current and legacy formats.

The ``lighthouse`` column must first be parsed with ``with_parsed_json``.
"""

from crawlgauge.functions.jsonvalues import Json, Scalar, document, has_content
from crawlgauge.functions.literals import is_in, let

REPORT = document("lighthouse")
HAS_REPORT = has_content("lighthouse")

# Audits in these groups are measurements or hidden, so they have no pass/fail result.
UNGRADED_GROUPS = ("metrics", "hidden")

# Compact JSON encodings of the number 1, and every encoding of a passing score across report versions.
FULL_SCORES = ("1", "1.0")
PASSING_SCORES = (*FULL_SCORES, '"1"', "true", '"true"')


def audit(audit_id: str) -> Json:
    """Return the JSON accessor for the given audit."""
    return REPORT["audits"][audit_id]


def category_score(category: str) -> Json:
    """Return the JSON accessor for a category's score, from 0 to 1."""
    return REPORT["categories"][category]["score"]


def audit_passes(audit_id: str) -> str:
    """Check whether the audit has a passing (full) score."""
    return audit(audit_id)["score"].is_written(PASSING_SCORES)


def audit_savings(audit_id: str) -> str:
    """Return the audit's estimated savings in bytes, converting from kilobytes for legacy reports."""
    savings_bytes = audit(audit_id)["details"]["overallSavingsBytes"].whole()
    legacy_savings_kb = audit(audit_id)["extendedInfo"]["value"]["wastedKb"].whole()
    return f"coalesce({savings_bytes}, 1024D * {legacy_savings_kb})"


def accessibility_score() -> str:
    """Return the accessibility score from 0 to 100, looking up the category by name in legacy reports."""
    is_accessibility = Scalar("category")["name"].reads_as("Accessibility")
    matching_categories = f"filter({REPORT['reportCategories'].elements()}, category -> {is_accessibility})"
    legacy_score = Scalar(f"get({matching_categories}, 0)")["score"].number()
    return f"coalesce(100 * {category_score('accessibility').lax_number()}, {legacy_score})"


def passed_audits() -> str:
    """Return a (category, id) struct for each graded audit that is listed in a category and scores 1."""
    categories = REPORT["categories"].members(
        "struct<auditRefs:array<struct<id:string,group:string>>>"
    )
    results = REPORT["audits"].members("struct<score:variant>")
    is_graded = f"({is_in('ref.group', UNGRADED_GROUPS)}) IS NOT TRUE"
    has_full_score = is_in("to_json(results[ref.id].score)", FULL_SCORES)
    passed_refs = f"filter(nvl(category.value.auditRefs, array()), ref -> {is_graded} AND {has_full_score})"
    category_pairs = f"transform({passed_refs}, ref -> struct(category.key AS category, ref.id AS id))"
    all_pairs = (
        f"flatten(transform(map_entries({categories}), category -> {category_pairs}))"
    )
    return let(all_pairs, results=results)
