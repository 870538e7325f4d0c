"""Percentile rank of each home page within its peer groups.

The all-pages lens spans the entire crawl, so no group is ranked in a single task. Pages are counted per
distinct value, with one column per lens, and running totals are computed over range partitions. A skewed
value, even one shared by a third of all pages, becomes a single row, and the join back to pages is salted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from crawlgauge.functions.jsonvalues import document
from crawlgauge.functions.lenses import LENSES, Lens
from crawlgauge.functions.literals import literal
from crawlgauge.operators.frames import aggregate, with_parsed_json
from crawlgauge.operators.spread import with_running_totals, salted_join
from crawlgauge.sources.scratch import Scratch

# Maps each metric name to its key in the page summary.
METRICS = {
    "bytesTotal": "bytesTotal",
    "bytesJs": "bytesJS",
    "reqTotal": "reqTotal",
    "ol": "onLoad",
}


def compute_peer_percentiles(
    pages: DataFrame,
    scratch: Scratch,
    metrics: Mapping[str, str] = METRICS,
    lenses: Sequence[Lens] = LENSES,
) -> DataFrame:
    """Compute each home page's ``peers`` and ``smaller`` counts and ``percentile`` per metric, crawl, client and lens.

    A page tested several times uses its maximum positive value and belongs to every lens matched by
    any of its tests. Pages without a positive value are excluded. Ties share the same percentile.
    """
    max_exprs = ", ".join(
        f"max({document('summary')[key].number()})" for key in metrics.values()
    )
    lens_flags = {
        f"lens{i}": f"max(if({lens.condition}, 1L, 0L))"
        for i, lens in enumerate(lenses)
    }
    page_tests = with_parsed_json(pages.where("is_root_page"), "summary")
    home_pages = scratch.keep(
        aggregate(
            page_tests,
            ["date", "client", "page"],
            greatest=f"array({max_exprs})",
            **lens_flags,
        ),
        "pages",
    )

    metric_args = ", ".join(
        f"{literal(metric)}, greatest[{i}]" for i, metric in enumerate(metrics)
    )
    metric_values = home_pages.selectExpr(
        "* EXCEPT (greatest)",
        f"stack({len(metrics)}, {metric_args}) AS (metric, value)",
    )
    metric_values = metric_values.where("value > 0")
    group_keys = ["metric", "date", "client"]
    counts = aggregate(
        metric_values,
        [*group_keys, "value"],
        **{flag: f"sum({flag})" for flag in lens_flags},
    )
    cumulative_counts = with_running_totals(
        counts, group_keys, ["value"], list(lens_flags), scratch
    ).drop(*lens_flags)

    lens_args = ", ".join(
        f"{literal(lens.name)}, {f}, {f}_total, {f}_before"
        for lens, f in zip(lenses, lens_flags)
    )
    return (
        salted_join(metric_values, cumulative_counts, [*group_keys, "value"], "page")
        .selectExpr(
            "*", f"stack({len(lenses)}, {lens_args}) AS (lens, met, peers, smaller)"
        )
        .where("met = 1")
        .selectExpr(
            *group_keys,
            "lens",
            "page",
            "value",
            "peers",
            "smaller",
            "100 * smaller / peers AS percentile",
        )
    )
