"""Response header adoption across home pages."""

from pyspark.sql import DataFrame

from crawlgauge.metrics.observations import Observations
from crawlgauge.metrics.reports import POINT_KEYS
from crawlgauge.operators.frames import aggregate


def header_adoption(requests: Observations) -> DataFrame:
    """Compute the share of home pages whose main document has each header, per date, client and lens.

    Args:
        requests: Observations from the ``REQUESTS`` metric source.
    """
    # Append a null header to every page so that the totals are computed in the same pass.
    header_names = "array_append(nvl(response_headers.name, array()), NULL)"
    page_headers = (
        requests.where("is_main_document")
        .select(f"{header_names} AS names")
        .by_lens()
        .selectExpr(*POINT_KEYS, "page", "explode(names) AS name")
        .selectExpr(*POINT_KEYS, "page", "lower(name) AS header")
    )
    total_expr = f"max(if(header IS NULL, pages, NULL)) OVER (PARTITION BY {', '.join(POINT_KEYS)})"
    return (
        aggregate(page_headers, [*POINT_KEYS, "header"], pages="count(DISTINCT page)")
        .selectExpr("*", f"{total_expr} AS total_pages")
        .where("header IS NOT NULL")
        .selectExpr("*", "pages / total_pages AS share")
    )
