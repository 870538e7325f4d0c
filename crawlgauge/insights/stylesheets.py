"""CSS property usage across pages."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import udf

from crawlgauge.functions.jsontext import is_valid_json
from crawlgauge.functions.jsonvalues import Scalar, document
from crawlgauge.operators.frames import aggregate, union_all, with_parsed_json
from crawlgauge.sources.scratch import Scratch

# Rules can nest to any depth. Each pass parses this many levels and defers deeper rules to the next.
LEVELS_PER_PASS = 5

_PAGE_KEY = ["date", "client", "page"]


def property_usage(stylesheets: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each property's declaration count and share of pages, per date and client.

    Property names are lowercased, except custom properties (``--name``), which are case-sensitive.
    The returned DataFrame reads from ``scratch``.
    """
    crawl_keys = ["date", "client"]
    declarations = declared_properties(stylesheets, scratch).selectExpr(
        *_PAGE_KEY, "if(startswith(name, '--'), name, lower(name)) AS property"
    )
    usage = aggregate(
        declarations,
        [*crawl_keys, "property"],
        declarations="count(*)",
        pages="count(DISTINCT page)",
    )
    return usage.join(
        aggregate(stylesheets, crawl_keys, all_pages="count(DISTINCT page)"), crawl_keys
    ).selectExpr("* EXCEPT (all_pages)", "pages / all_pages AS share")


def declared_properties(stylesheets: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per declaration at any nesting depth, with its page key and property ``name``."""
    sheet = document("css")
    parsed = with_parsed_json(stylesheets, "css", fail_beyond_limits=False).selectExpr(
        "*",
        f"if({sheet.variant} IS NULL AND {is_valid_json('css')}, css, NULL) AS refused",
    )
    top_levels = _parse_rule_levels(parsed, sheet["stylesheet"]["rules"], "refused")
    passes = [scratch.keep_compact(top_levels, "declarations")]
    while not (
        pending := passes[-1].selectExpr(*_PAGE_KEY, "explode(deeper) AS nested")
    ).isEmpty():
        passes.append(
            scratch.keep(_parse_rule_levels(pending, Scalar("nested")), "declarations")
        )
    if not (unparsed := passes[0].where("refused IS NOT NULL")).isEmpty():
        passes.append(
            unparsed.withColumn("names", _extract_property_names_in_python("refused"))
        )
    return union_all(
        df.selectExpr(*_PAGE_KEY, "explode(names) AS name") for df in passes
    )


def _extract_property_names_in_python(css_column: str) -> Column:
    """Extract property names with a UDF, as a fallback for rare stylesheets nested too deeply for Spark's parser."""

    def get_child_objects(parent: object, key: str) -> list[dict]:
        children = parent.get(key) if isinstance(parent, dict) else None
        return (
            [item for item in children if isinstance(item, dict)]
            if isinstance(children, list)
            else []
        )

    @udf("array<string>", useArrow=True)
    def extract_names(text: str) -> list[str]:
        try:
            sheet = json.loads(
                text, parse_int=float, parse_constant=int
            )  # int rejects NaN and Infinity.
        except ValueError:
            return []
        rules = (
            get_child_objects(sheet.get("stylesheet"), "rules")
            if isinstance(sheet, dict)
            else []
        )
        for rule in rules:
            rules.extend(get_child_objects(rule, "rules"))
        names = (
            declaration.get("property")
            for rule in rules
            for declaration in get_child_objects(rule, "declarations")
        )
        return [name for name in names if isinstance(name, str)]

    return extract_names(css_column)


def _parse_rule_levels(
    df: DataFrame, rules: Scalar, *passthrough_columns: str
) -> DataFrame:
    """Extract property ``names`` from the top levels of a rule list, leaving the remaining lists in ``deeper``."""
    rules_type = "variant"
    for _ in range(LEVELS_PER_PASS):
        rules_type = f"array<struct<declarations:array<struct<property:variant>>,rules:{rules_type}>>"
    levels = ["nvl(tree, array())"]
    while len(levels) < LEVELS_PER_PASS:
        levels.append(f"flatten(array_compact({levels[-1]}.rules))")
    declarations = ", ".join(
        f"flatten(array_compact({level}.declarations))" for level in levels
    )
    names = f"transform(concat({declarations}), declared -> {Scalar('declared.property').text()})"
    return df.selectExpr(
        *_PAGE_KEY, *passthrough_columns, f"{rules.cast(rules_type)} AS tree"
    ).selectExpr(
        *_PAGE_KEY,
        *passthrough_columns,
        f"array_compact({names}) AS names",
        f"array_compact({levels[-1]}.rules) AS deeper",
    )
