"""Estimate each technology's effect on page weight, controlling for the others on the page.

A simple average would confound a small library with the large framework that it ships with. A ridge
regression of log weight on all technologies at once separates them: an ``effect`` of 0.1 means
about 10% more bytes.

Spark builds the normal equations for all clients in one pass, pre-aggregating identical stacks. The
system's size depends on the catalog, not the crawl, so one task per client solves it exactly.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crawlgauge.insights.weight import home_pages_with_weight
from crawlgauge.operators.frames import aggregate, create_small_df

# L2 regularisation strength, relative to the sum of squared errors. It shrinks the effects of rare
# technologies towards zero and splits an effect evenly among perfectly collinear ones.
PENALTY = 10.0

_OUTPUT_SCHEMA = "client string, technology string, page_rows bigint, effect double, intercept double"


def estimate_weight_effects(
    pages_df: DataFrame, catalog_df: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Return the home page test count, effect and intercept per client and catalog technology in use."""
    if penalty <= 0:
        raise ValueError(
            "penalty must be positive, or inseparable technologies have no single best fit"
        )

    def solve_ridge(equations: pa.Table) -> pa.Table:
        names = equations["technology"].drop_null().unique().sort()
        # The intercept has a null name and maps to the last index.
        row, column = (
            pc.index_in(equations[key], names).fill_null(-1).to_numpy()
            for key in ("technology", "other")
        )
        xtx = np.zeros((len(names) + 1,) * 2)
        xty = np.zeros(len(names) + 1)
        xtx[row, column] = equations["tests"].to_numpy()
        xtx[np.diag_indices(len(names))] += penalty
        xty[row[column < 0]] = equations["total"].to_numpy()[column < 0]
        coefficients = np.linalg.solve(xtx, xty)
        return pa.table(
            {
                "client": equations["client"][: len(names)],
                "technology": names,
                "page_rows": xtx[:-1, -1].astype(np.int64),
                "effect": coefficients[:-1],
                "intercept": np.full(len(names), coefficients[-1]),
            }
        )

    return (
        _build_normal_equations(pages_df, catalog_df)
        .groupBy("client")
        .applyInArrow(solve_ridge, _OUTPUT_SCHEMA)
    )


def _build_normal_equations(pages_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Count ``tests`` and sum log weight (``total``) per client and co-occurring term pair. Null is the intercept."""
    stack_sql = "array_except(nvl(technologies.technology, array()), array(NULL))"
    stacks_df = home_pages_with_weight(pages_df).selectExpr(
        "client", "bytes", f"sort_array({stack_sql}) AS stack"
    )
    totals_df = aggregate(
        stacks_df, ["client", "stack"], tests="count(*)", total="sum(ln(bytes))"
    )
    terms_df = catalog_df.select("name").union(
        create_small_df(pages_df.sparkSession, [(None,)], "name string")
    )
    for key in ("technology", "other"):
        exploded_df = totals_df.withColumn(
            key, expr("explode(array_append(stack, NULL))")
        )
        totals_df = exploded_df.join(terms_df, expr(f"{key} <=> name"), "left_semi")
    return aggregate(
        totals_df,
        ["client", "technology", "other"],
        tests="sum(tests)",
        total="sum(total)",
    )
