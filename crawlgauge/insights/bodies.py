"""Regex searches over stored response bodies, for analyses that existing metrics do not cover."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crawlgauge.functions.literals import literal, struct_of
from crawlgauge.operators.frames import aggregate


@dataclass(frozen=True)
class Search:
    """A Java regex to search for in response bodies, optionally restricted to one request ``type``."""

    name: str
    pattern: str
    type: str | None = None

    def matches(self) -> str:
        """Count non-overlapping matches in the response body; null if the request type is excluded."""
        pattern = literal(self.pattern)
        type_filter = "true" if self.type is None else f"type = {literal(self.type)}"
        # ``regexp_count`` materializes every match at about 100 bytes each. Comparing lengths needs only 2 per match.
        two_byte_len, one_byte_len = (
            f"octet_length(regexp_replace(response_body, {pattern}, '{marker}'))"
            for marker in ("xx", "x")
        )
        return f"if({type_filter}, if(response_body RLIKE {pattern}, {two_byte_len} - {one_byte_len}, 0L), NULL)"


SEARCHES = (
    Search("doctype", "(?i)<!DOCTYPE html", "html"),
    Search("document_write", r"document\.write\(", "script"),
    Search("long_number", "[0-9]{3,}", "script"),
    Search("non_ascii", r"[^\x00-\x7F]"),
)


def search_bodies(
    requests: DataFrame, searches: Sequence[Search] = SEARCHES
) -> DataFrame:
    """Count searched bodies, matches and matching sites per date, client and search.

    All searches share a single scan. Only per-site aggregates are shuffled, never response bodies.
    """
    result_structs = ", ".join(
        struct_of({"search": literal(search.name), "found": search.matches()})
        for search in searches
    )
    match_counts = requests.where("response_body IS NOT NULL").selectExpr(
        "date", "client", "root_page", "url", f"inline(array({result_structs}))"
    )
    group_cols = ["date", "client", "search"]
    site_counts = aggregate(
        match_counts.where("found IS NOT NULL"),
        [*group_cols, "root_page"],
        bodies="count(*)",
        matching_bodies="count_if(found > 0)",
        matches="sum(found)",
        sample_url="min(if(found > 0, url, NULL))",
    )
    return aggregate(
        site_counts,
        group_cols,
        **{name: f"sum({name})" for name in ("bodies", "matching_bodies", "matches")},
        sites="count(sample_url)",
        site_share="count(sample_url) / count(*)",
        sample_url="min(sample_url)",
    )
