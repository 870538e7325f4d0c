"""Distribution drift detection. The web changes slowly, so a sudden shift usually means a broken measurement."""

from pyspark.sql import DataFrame

from crawlgauge.functions.literals import literal
from crawlgauge.operators.frames import aggregate
from crawlgauge.operators.history import join_previous_month

# Maximum distance between two months' cumulative distributions that counts as normal variation.
MAX_KS_DISTANCE = 0.05

# Kolmogorov-Smirnov critical value coefficient at a significance level of 0.001.
KS_CRITICAL_COEFFICIENT = 1.95


def compute_histogram_drift(
    bins: DataFrame, max_distance: float = MAX_KS_DISTANCE
) -> DataFrame:
    """Compute each histogram's Kolmogorov-Smirnov ``distance`` from the previous month.

    A histogram is marked ``failed`` if the distance exceeds both ``max_distance`` and the critical
    value for its sample sizes. The null bin is included, so spikes in missing values are also detected.

    Args:
        bins: Rows from histogram report tables whose volumes are page or request counts.
    """
    histogram_keys = ["metric", "date", "client", "lens"]
    joined_df = join_previous_month(
        bins.select(*histogram_keys, "bin", "volume"),
        ["metric", "client", "lens", "bin"],
    )

    def build_cdf_sql(month_column: str) -> str:
        window_sum_prefix = f"sum(nvl({month_column}.volume, 0)) OVER (PARTITION BY {', '.join(histogram_keys)}"
        return f"try_divide({window_sum_prefix} ORDER BY bin), {window_sum_prefix}))"

    critical_value_sql = (
        f"{literal(KS_CRITICAL_COEFFICIENT)} * sqrt(1 / volume + 1 / previous_volume)"
    )
    cdf_diffs_df = joined_df.selectExpr(
        "*", f"abs({build_cdf_sql('now')} - {build_cdf_sql('before')}) AS gap"
    )
    return (
        aggregate(
            cdf_diffs_df,
            histogram_keys,
            volume="sum(now.volume)",
            previous_volume="sum(before.volume)",
            distance="max(gap)",
        )
        .where("distance IS NOT NULL")
        .selectExpr(
            "*",
            f"distance > greatest({literal(max_distance)}, {critical_value_sql}) AS failed",
        )
    )
