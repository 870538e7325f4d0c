"""Browser feature usage on home pages. Browser vendors consult this before removing a feature."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crawlgauge.operators.frames import aggregate
from crawlgauge.operators.samples import top_n_per_group
from crawlgauge.sources.store import Table

SAMPLE_URLS = 100

FEATURE_USAGE = Table(
    "feature_usage",
    """date date, client string,
    rank bigint COMMENT 'Counts cover the pages of this rank or better',
    id string, feature string, type string,
    num_urls bigint COMMENT 'Distinct home pages that use the feature',
    total_urls bigint COMMENT 'All distinct home pages',
    pct_urls double COMMENT 'num_urls over total_urls, from 0 to 1',
    sample_urls array<string> COMMENT 'The first uses, by rank and then page'""",
    partition_by=("date",),
    order_by=("client", "rank", "feature"),
)

_CRAWL_KEY = ["date", "client"]
_FEATURE_KEY = ["entry", *_CRAWL_KEY]


def feature_usage(pages: DataFrame, sample_size: int = SAMPLE_URLS) -> DataFrame:
    """Count home pages per feature, using each distinct rank on the crawl date as a threshold.

    Pages are counted once, at their best rank, and sampled once. Cumulative sums over the aggregated
    counts then cover the higher thresholds, which avoids duplicating each page per threshold.
    """
    home_pages = pages.where("is_root_page AND rank IS NOT NULL")
    thresholds = (
        home_pages.select("date", "rank")
        .distinct()
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY date ORDER BY rank) AS step",
            "int(count(*) OVER (PARTITION BY date)) AS steps",
        )
    )
    # Use a struct as the join key so that entries with null fields still match.
    page_features = home_pages.selectExpr(
        *_CRAWL_KEY, "page", "rank", "inline(features)"
    ).selectExpr(*_CRAWL_KEY, "page", "rank", "struct(id, feature, type) AS entry")
    top_pages = top_n_per_group(page_features, _FEATURE_KEY, "rank, page", sample_size)
    return (
        _count_pages_per_threshold(page_features, _FEATURE_KEY, thresholds, "num_urls")
        .join(
            _count_pages_per_threshold(
                home_pages, _CRAWL_KEY, thresholds, "total_urls"
            ),
            [*_CRAWL_KEY, "step"],
        )
        .join(thresholds, ["date", "step"])
        .join(
            aggregate(
                top_pages,
                _FEATURE_KEY,
                sample="sort_array(collect_list(struct(rank, page)))",
            ),
            _FEATURE_KEY,
        )
        .selectExpr(
            "*",
            "entry.*",
            "num_urls / total_urls AS pct_urls",
            "filter(sample, use -> use.rank <= rank).page AS sample_urls",
        )
        .select(FEATURE_USAGE.schema.names)
    )


def _count_pages_per_threshold(
    df: DataFrame, group_cols: Sequence[str], thresholds: DataFrame, alias: str
) -> DataFrame:
    """Count distinct pages cumulatively per group and threshold ``step``, from the group's first non-empty step."""
    best_ranks = aggregate(df, [*group_cols, "page"], rank="min(rank)")
    window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY step)"
    return (
        aggregate(best_ranks, [*group_cols, "rank"], pages="count(*)")
        .join(thresholds, ["date", "rank"])
        .selectExpr(
            "*",
            f"sum(pages) {window} AS {alias}",
            f"nvl(lead(step) {window} - 1, steps) AS last_step",
        )
        .selectExpr(*group_cols, alias, "explode(sequence(step, last_step)) AS step")
    )
