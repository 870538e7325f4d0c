"""Page weight over time: the largest regressions, and percentiles over any range of months."""

from pyspark.sql import DataFrame

from crawlgauge.functions.dates import EVERY_MONTH, Months
from crawlgauge.functions.jsonvalues import document
from crawlgauge.functions.lenses import matching_lenses
from crawlgauge.operators.frames import (
    aggregate,
    with_parsed_json,
    with_columns_evaluated_once,
)
from crawlgauge.operators.samples import top_n_per_group
from crawlgauge.sources.store import Store, Table

TOTAL_BYTES = document("summary")["bytesTotal"]

MAX_REGRESSIONS = 100

# A KLL sketch of this size takes about 25 kB and has a rank error below 0.3%.
SKETCH_SIZE = 1024

WEIGHT_SKETCHES = Table(
    "page_weight_sketches",
    "date date, client string, lens string, weights binary COMMENT 'A KLL sketch of total bytes'",
    partition_by=("date",),
    small_partitions=True,
)


def home_pages_with_weight(
    pages: DataFrame, weight_expr: str = TOTAL_BYTES.number()
) -> DataFrame:
    """Return home page tests with a positive page weight, added as the ``bytes`` column."""
    home_pages = with_parsed_json(pages.where("is_root_page"), "summary")
    return with_columns_evaluated_once(home_pages, bytes=weight_expr).where("bytes > 0")


def weight_regressions(pages: DataFrame, limit: int = MAX_REGRESSIONS) -> DataFrame:
    """Return the home pages whose weight grew most since their previous measurement, per date and client.

    Multiple tests on the same date are deduplicated to the maximum weight, giving one row per page and crawl.
    """
    weights = aggregate(
        home_pages_with_weight(pages, TOTAL_BYTES.whole()),
        ["date", "client", "page"],
        bytes="max(bytes)",
    )
    window = "OVER (PARTITION BY client, page ORDER BY date)"
    regressions = (
        weights.selectExpr(
            "*",
            f"lag(date) {window} AS previous_date",
            f"lag(bytes) {window} AS previous_bytes",
        )
        .selectExpr("*", "bytes - previous_bytes AS growth")
        .where("growth > 0")
    )
    return top_n_per_group(
        regressions, ["date", "client"], "growth DESC, page", limit
    ).selectExpr(
        "date",
        "client",
        "bigint(position) AS position",
        "page",
        "previous_date",
        "previous_bytes",
        "bytes",
        "growth",
    )


def store_weight_sketches(pages: DataFrame, store: Store, months: Months) -> None:
    """Overwrite the KLL sketches for the given months. Unlike percentiles, sketches can be merged later."""
    by_lens = home_pages_with_weight(pages).selectExpr(
        "*", f"explode({matching_lenses()}) AS lens"
    )
    sketches = aggregate(
        by_lens,
        ["date", "client", "lens"],
        weights=f"kll_sketch_agg_double(bytes, {SKETCH_SIZE})",
    )
    store.replace(WEIGHT_SKETCHES, sketches, date=months)


def quarterly_percentiles(store: Store, months: Months = EVERY_MONTH) -> DataFrame:
    """Estimate page weight percentiles in bytes per quarter, client and lens, using only the stored sketches."""
    sketches = store.read(WEIGHT_SKETCHES, date=months)
    group_keys = ["quarter_start", "client", "lens"]
    merged = aggregate(
        sketches.selectExpr("*", "trunc(date, 'QUARTER') AS quarter_start"),
        group_keys,
        weights=f"kll_merge_agg_double(weights, {SKETCH_SIZE})",
    )
    return merged.selectExpr(
        *group_keys,
        "kll_sketch_get_n_double(weights) AS page_rows",
        *(
            f"kll_sketch_get_quantile_double(weights, {p / 100}D) AS p{p}"
            for p in (10, 50, 90)
        ),
    )
