"""Classify URLs with a per-host tree of path templates, which hand-written rules can override.

Pages that share a URL pattern tend to be similar: ``/tag/*/page/{n}`` may be boilerplate on a host
whose ``/article/{n}`` is real content. The tree is built for all hosts at once, with no depth limit.
Each iteration advances to the next branching node, collapsing any non-branching path in a single step.
Branches are named as follows:

    {n} {id}   a number; a long hexadecimal or dashed identifier
    *          a wildcard: too few URLs share the segment for it to be part of the site's structure
    ~name      a cluster of similar siblings, named after the one with the most labels
    name       a branch with too few labels, or no sibling to compare with

Siblings are similar if they have the same most common subpath layout and their bad-label rates do not
differ significantly. Siblings similar to a ``*`` branch with enough labels are merged into it.
A template is rejected when its smoothed bad-label rate is high, and this also applies to its
unlabelled URLs. Everything runs in the JVM, and no host's data has to fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    length,
    lit,
    nullifzero,
    regexp_replace,
    struct,
    when,
)

from crawlgauge.llm.columns import ascii_lower
from crawlgauge.operators.frames import aggregate, union_all
from crawlgauge.operators.spread import salted_join
from crawlgauge.sources.scratch import Scratch

_IDENTIFIER_PATTERN = r"(?i)(?<![0-9a-z-])(?=[a-f-]*[0-9])[0-9a-f-]{16,}+(?![a-z])"
_PATH_SHAPE_EXPR = f"regexp_replace(regexp_replace(path, r'{_IDENTIFIER_PATTERN}', '{{id}}'), '[0-9]+', '{{n}}')"
_SEGMENTS_EXPR = "regexp_extract_all(shape, '[^/]+', 0)"
_MARKUP_AND_SPACE_PATTERN = r"(?is)\s+|<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>"
_NODE_KEYS = ["host", "template"]
_BRANCH_KEYS = [*_NODE_KEYS, "segment"]
_SUM_AGGREGATES = {name: f"sum({name})" for name in ("urls", "labelled", "bad")}


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring the template tree.

    Attributes:
        min_support: Minimum URL count for a segment to stay literal, and label count for a branch to merge.
        max_z: Maximum absolute two-proportion z-score between the bad-label rates of branches that merge.
        smoothing: Pseudo-count that shrinks a template's bad-label rate towards the global rate.
        min_purity: Smoothed bad-label rate at or above which a labelled template is rejected.
    """

    min_support: int = 5
    max_z: float = 1.96
    smoothing: float = 2.0
    min_purity: float = 0.7


def label_junk(
    pages: DataFrame, min_letters: int = 200, min_letter_ratio: float = 0.8
) -> DataFrame:
    """Label pages as bad if the visible text of ``html`` has too few letters or too low a letter ratio.

    Returns ``page_id``, ``url`` and ``bad``, which is null for pages without HTML.
    """
    visible_text = pages.select(
        "page_id",
        "url",
        regexp_replace("html", _MARKUP_AND_SPACE_PATTERN, "").alias("visible"),
    )
    letter_count = length(regexp_replace("visible", r"[^\p{L}\p{M}]+", ""))
    required_letters = greatest(lit(min_letters), min_letter_ratio * length("visible"))
    return visible_text.select(
        "page_id", "url", (letter_count < required_letters).alias("bad")
    )


def join_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join ``pages`` to ``labels`` on ``page_id``, returning ``page_id``, ``url`` and ``bad``.

    Each page row is returned once, and is bad if any of its labels is. Null labels and labels with null ids are ignored.
    """
    page_labels = aggregate(labels, ["page_id"], bad="bool_or(boolean(bad))")
    return salted_join(
        pages.select("page_id", "url"), page_labels, ["page_id"], "url", "left"
    )


def classify_urls(
    urls: DataFrame,
    scratch: Scratch,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify rows of ``page_id``, ``url`` and ``bad`` (null if unlabelled) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``. The
    longest matching rule takes precedence, with ties going to the first listed. If no rule matches,
    the template determines the verdict.

    URLs that are null or lack ``://`` get an empty host and path, and are classified as one group.
    Every row is counted and returned, including those with null or duplicate ids, and URL length is
    unlimited. Unlabelled templates are allowed. Empty input returns no rows. Other columns are ignored.
    """
    parsed_urls = scratch.keep_compact(_parse_urls(urls), "urls")
    scored = salted_join(
        parsed_urls,
        _build_templates(parsed_urls, scratch, settings),
        ["host", "shape"],
        "page_id, path",
    )
    return scored.withColumn("fit", _match_rule(rules)).selectExpr(
        "page_id",
        "host",
        "path",
        "fit.rule AS rule",
        "nvl(fit.verdict, if(rejected, 'block', 'allow')) AS verdict",
        "template",
        "purity",
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    host, path = (
        f"regexp_extract(nvl(string(url), ''), '://([^/?#]*)([^?#]*)', {group})"
        for group in (1, 2)
    )
    url_parts = urls.selectExpr(
        "page_id", f"{host} AS host", f"{path} AS path", "boolean(bad) AS bad"
    )
    return url_parts.selectExpr(
        "page_id",
        f"{ascii_lower('host')} AS host",
        "path",
        f"{_PATH_SHAPE_EXPR} AS shape",
        "bad",
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    matches = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _build_templates(
    parsed_urls: DataFrame, scratch: Scratch, settings: TreeSettings
) -> DataFrame:
    """Map each ``host`` and path ``shape`` to a ``template``, with its ``purity`` and ``rejected`` flag."""
    counts = aggregate(
        parsed_urls,
        ["host", "shape"],
        urls="count(*)",
        labelled="count(bad)",
        bad="count_if(bad)",
    )
    frontier = scratch.keep(
        counts.selectExpr("*", f"{_SEGMENTS_EXPR} AS rest", "'' AS template"), "shapes"
    )
    (prior,) = frontier.selectExpr(
        "double(nvl(try_divide(sum(bad), sum(labelled)), 0))"
    ).first()
    completed = []
    while True:
        collapsed = scratch.keep(
            _collapse_single_branch_paths(frontier, settings), "shapes"
        )
        completed.append(collapsed.where("size(rest) = 0"))
        if (remaining := collapsed.where("size(rest) > 0")).isEmpty():
            break
        frontier = scratch.keep(
            _expand_next_level(remaining, scratch, settings), "shapes"
        )

    shapes = union_all(completed).withColumn(
        "template", expr("if(template = '', '/', template)")
    )
    purity = (col("bad") + settings.smoothing * prior) / nullifzero(
        col("labelled") + settings.smoothing
    )
    is_rejected = (col("labelled") > 0) & (purity >= settings.min_purity)
    template_scores = aggregate(shapes, ["host", "template"], **_SUM_AGGREGATES).select(
        "host", "template", purity.alias("purity"), is_rejected.alias("rejected")
    )
    return salted_join(
        shapes.select("host", "shape", "template"),
        template_scores,
        ["host", "template"],
        "shape",
    )


def _collapse_single_branch_paths(
    shapes: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Move segments from each shape's ``rest`` to its ``template``, up to the next branching node."""
    segments = shapes.selectExpr(
        *_NODE_KEYS, "urls", "posexplode(rest) AS (level, segment)"
    )
    branches = aggregate(segments, [*_BRANCH_KEYS, "level"], urls="sum(urls)")
    name_sql = _generalised_segment_sql(settings)
    levels = aggregate(
        branches,
        [*_NODE_KEYS, "level"],
        name=f"min({name_sql})",
        forks=f"min({name_sql}) <> max({name_sql})",
    )
    prefix_length = "coalesce(min(if(forks, level, NULL)), max(level) + 1)"
    ordered_names = "sort_array(collect_list(struct(level, name))).name"
    common_prefixes = aggregate(
        levels, _NODE_KEYS, stretch=f"slice({ordered_names}, 1, {prefix_length})"
    )
    extended_template = expr(
        "array_join(concat(array(template), slice(nvl(stretch, array()), 1, size(rest))), '/')"
    )
    remaining_segments = expr(
        "slice(rest, size(nvl(stretch, array())) + 1, size(rest))"
    )
    joined = salted_join(shapes, common_prefixes, _NODE_KEYS, "shape", "left")
    return joined.withColumns(
        {"template": extended_template, "rest": remaining_segments}
    ).drop("stretch")


def _expand_next_level(
    shapes: DataFrame, scratch: Scratch, settings: TreeSettings
) -> DataFrame:
    """Consume each shape's next segment and append its branch name to ``template``."""
    shapes = shapes.withColumns(
        {"segment": expr("rest[0]"), "rest": expr("slice(rest, 2, size(rest))")}
    )
    layout = expr(
        "concat_ws('', transform(rest, part -> '/' || regexp_extract(part, '[{](n|id)[}]')))"
    )
    generalised = _aggregate_branches(shapes.withColumn("layout", layout)).withColumn(
        "segment", expr(_generalised_segment_sql(settings))
    )
    branches = scratch.keep(_aggregate_branches(generalised), "branches")
    joined = salted_join(
        shapes,
        _merge_similar_branches(branches, scratch, settings),
        _BRANCH_KEYS,
        "shape",
        "left",
    )
    return joined.withColumn(
        "template", expr("concat(template, '/', nvl(name, '*'))")
    ).drop("segment", "name")


def _generalised_segment_sql(settings: TreeSettings) -> str:
    return f"if(urls < {settings.min_support}, '*', segment)"


def _aggregate_branches(df: DataFrame) -> DataFrame:
    """Return each branch's totals and most common ``layout`` (the sequence of segment types below it)."""
    by_layout = aggregate(df, [*_BRANCH_KEYS, "layout"], **_SUM_AGGREGATES)
    return aggregate(
        by_layout,
        _BRANCH_KEYS,
        layout="max(struct(urls, layout)).layout",
        **_SUM_AGGREGATES,
    )


def _merge_similar_branches(
    branches: DataFrame, scratch: Scratch, settings: TreeSettings
) -> DataFrame:
    """Cluster siblings with the same layout, using quicksort-style partitioning to avoid comparing all pairs."""
    has_min_support = col("labelled") >= max(1, settings.min_support)
    assignments = [
        branches.where(~has_min_support).selectExpr(*_BRANCH_KEYS, "segment AS name")
    ]
    unassigned = branches.where(has_min_support).withColumn("side", lit(""))
    while not unassigned.isEmpty():
        compared = scratch.keep(
            _partition_by_pivot(unassigned, settings.max_z), "compared"
        )
        assignments.append(
            compared.where("name IS NOT NULL").select(*_BRANCH_KEYS, "name")
        )
        unassigned = compared.where("name IS NULL").drop("name")
    return union_all(assignments)


def _partition_by_pivot(branches: DataFrame, max_z: float) -> DataFrame:
    """Assign each pivot's cluster ``name`` to similar siblings, and the rest to a ``side`` by bad-label rate."""
    group_keys = ["host", "template", "layout", "side"]
    pivots = aggregate(
        branches,
        group_keys,
        anchor="max(struct(segment = '*' AS variable, labelled, segment, bad))",
        siblings="count(*)",
    )
    rate_diff = "(bad / labelled - anchor.bad / anchor.labelled)"
    pooled_rate = "((bad + anchor.bad) / (labelled + anchor.labelled))"
    variance = (
        f"{pooled_rate} * (1 - {pooled_rate}) * (1 / labelled + 1 / anchor.labelled)"
    )
    name_sql = f"""
        CASE WHEN siblings < 2 THEN segment
             WHEN segment <> anchor.segment AND abs({rate_diff}) > {max_z} * sqrt({variance}) THEN NULL
             WHEN anchor.variable THEN '*'
             ELSE '~' || anchor.segment
        END AS name"""
    side_sql = f"side || if({rate_diff} > 0, '+', '-') AS side"
    joined = salted_join(branches, pivots, group_keys, "segment")
    return joined.selectExpr(
        *_BRANCH_KEYS, "layout", "labelled", "bad", side_sql, name_sql
    )
