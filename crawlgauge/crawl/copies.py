"""Convenience copies of a monthly crawl: a small sample for exploration and a version with minified JSON strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crawlgauge.functions.jsontext import minify_json
from crawlgauge.functions.literals import aliased, struct_of
from crawlgauge.sources.schemas import CUSTOM_METRICS

SAMPLE_RANK = 10_000


def top_sites(df: DataFrame, max_rank: int = SAMPLE_RANK) -> DataFrame:
    """Filter pages, requests or stylesheets to sites ranked ``max_rank`` or better."""
    return df.where(f"rank <= {max_rank:d}")


def flat_pages(pages: DataFrame) -> DataFrame:
    """Normalize the JSON columns of ``pages`` to minified, valid, non-null JSON strings.

    Intended for consumers without a JSON type. Missing and invalid documents become the string ``null``.
    """
    metric_cols = {name: f"custom_metrics.{name}" for name in CUSTOM_METRICS}
    df, exprs = _compact_json_columns(
        pages, ["payload", "summary", "lighthouse", "metadata", *metric_cols.values()]
    )
    exprs["custom_metrics"] = struct_of(
        {name: exprs[field] for name, field in metric_cols.items()}
    )
    return df.selectExpr(
        *aliased({column: exprs.get(column, column) for column in pages.columns})
    )


def flat_requests(requests: DataFrame) -> DataFrame:
    """Normalize the JSON columns of ``requests`` in the same way as ``flat_pages``."""
    df, exprs = _compact_json_columns(requests, ["payload", "summary"])
    return df.selectExpr(
        *aliased({column: exprs.get(column, column) for column in requests.columns})
    )


def _compact_json_columns(
    df: DataFrame, json_cols: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``df`` with an array of minified JSON, and a map from column name to array element expression.

    A single ``transform`` over the array avoids repeating the expression per column in the plan and generated code.
    """
    array_expr = f"transform(array({', '.join(json_cols)}), text -> coalesce({minify_json('text')}, 'null'))"
    return df.selectExpr("*", f"{array_expr} AS texts"), {
        name: f"texts[{i}]" for i, name in enumerate(json_cols)
    }
