"""The technology cube: lab and field metrics for sites by country, client, rank and technology.

Pages are pre-aggregated to one row per site and label, and field data to one row per site, country and rank
band. The two are joined once for all measures. This avoids a distinct count of sites, and a site with millions
of pages adds no more rows to the join than any other. The joined rows are aggregated into a mergeable state
per band (sums and quantile summaries), and rank groups are computed by merging those states cumulatively.
"""

from enum import Flag, auto

from pyspark.sql import DataFrame

from crawlgauge.concurrency import run_concurrently
from crawlgauge.functions import vitals
from crawlgauge.functions.audits import category_score, passed_audits
from crawlgauge.functions.dates import Months, yyyymm
from crawlgauge.functions.jsonvalues import document
from crawlgauge.functions.literals import aliased, is_in
from crawlgauge.operators.frames import aggregate, union_all, with_parsed_json
from crawlgauge.operators.quantiles import Summariser
from crawlgauge.operators.spread import shuffle_partitions
from crawlgauge.quality.field import check_field_data
from crawlgauge.quality.gate import ENFORCED, Gate
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.schemas import STAGED_PAGES, TECH_CATALOG
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import Store, Table
from crawlgauge.technologies.audit_counts import AUDITS_TYPE, AuditBitIndex
from crawlgauge.technologies.segments import (
    CELL_KEY,
    DETECTIONS,
    LABEL_COLUMNS,
    SITE_KEY,
    explode_labels,
    explode_rank_groups,
    read_visits_by_geo,
    with_rank_band,
)


class Measure(Flag):
    """Optional measures to compute in addition to a cell's site count. Each requires reading extra columns."""

    NONE = 0
    VITALS = auto()
    LAB_SCORES = auto()
    PAGE_WEIGHT = auto()
    AUDITS = auto()
    ALL = VITALS | LAB_SCORES | PAGE_WEIGHT | AUDITS


# The first month in which this report measures responsiveness with INP instead of FID.
_INP_START_YYYYMM = 202401

# The page count above which a site is skewed, and the maximum number of skewed sites handled separately.
_CROWDED_PAGES, _MOST_CROWDED = 2_000, 1_000

# Maps each output column to the predicate for the field rows it counts.
VITAL_COUNTS = {
    "good_cwv": f"if(yyyymm >= {_INP_START_YYYYMM}, {vitals.passes_core_vitals('inp', 'fast_inp')}, "
    f"{vitals.passes_core_vitals('fid', 'fast_fid')})",
    "eligible_cwv": f"{vitals.is_measured('lcp')} AND {vitals.is_measured('cls')}",
    **{
        f"{prefix}_{metric}": predicate(metric)
        for metric in ("lcp", "cls", "fid", "fcp", "ttfb", "inp")
        for prefix, predicate in (("good", vitals.is_good), ("any", vitals.is_measured))
    },
}

# Maps each output column to a page-level expression. The column is the median of its per-site averages.
MEDIAN_SCORES = {
    f"median_score_{category.replace('-', '_')}": category_score(category).number()
    for category in ("accessibility", "best-practices", "performance", "seo")
}
MEDIAN_BYTES = {
    f"median_bytes_{suffix}": document("summary")[key].whole()
    for suffix, key in (
        ("total", "bytesTotal"),
        ("js", "bytesJS"),
        ("images", "bytesImg"),
    )
}

COLUMN_TYPES = {
    "date": "date",
    **dict.fromkeys(CELL_KEY[1:], "string"),
    **dict.fromkeys(["origins", *VITAL_COUNTS], "bigint"),
    **dict.fromkeys(["good_cwv_share", *MEDIAN_SCORES], "double"),
    **dict.fromkeys(MEDIAN_BYTES, "bigint"),
    "audits": AUDITS_TYPE,
}

CUBE = Table(
    "tech_cube",
    ", ".join(f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()),
    partition_by=("date",),
    range_by=("geo", "client", "rank", "technology"),
    order_by=("geo", "client", "rank", "technology"),
)


def publish_cube(
    inputs: Inputs, store: Store, months: Months, gate: Gate = ENFORCED
) -> DataFrame:
    """Validate the field data, overwrite the given months of the cube and return the stored rows.

    Raises:
        CheckFailed: If the quality gate is enforced and a check fails. Nothing is written in that case.
    """
    check_field_data(inputs, months, gate)
    store.admit(inputs.max_rank)
    with Scratch(store.spark) as scratch:
        # The cells are already in the table's sort order, so the store can skip another shuffle.
        cube_df = build_cube_from_inputs(
            inputs, months, Measure.ALL, scratch, ordered=True
        )
        return store.publish(CUBE.unordered(), cube_df, date=months)


def build_cube_from_inputs(
    inputs: Inputs,
    months: Months,
    measures: Measure,
    scratch: Scratch,
    ordered: bool = False,
) -> DataFrame:
    """Run ``build_cube`` for all countries and technologies in the inputs."""
    pages_df = inputs.read(STAGED_PAGES, months)
    catalog = inputs.read(TECH_CATALOG)
    return build_cube(
        pages_df,
        read_visits_by_geo(inputs, months),
        catalog,
        measures,
        scratch,
        ordered,
    )


def count_sites(
    pages_df: DataFrame, visits_df: DataFrame, catalog: DataFrame | None
) -> DataFrame:
    """Build the cube with only the site count per cell. This parses no JSON and writes nothing."""
    return build_cube(
        pages_df, visits_df, catalog, Measure.NONE, Scratch(pages_df.sparkSession)
    )


def build_cube(
    pages_df: DataFrame,
    visits_df: DataFrame,
    catalog: DataFrame | None,
    measures: Measure,
    scratch: Scratch,
    ordered: bool = False,
) -> DataFrame:
    """Compute the selected measures, returning one row per cell with a site in both the crawl and field data.

    Counts are exact. Medians are approximate: each is a per-site average whose quantile rank in the
    cell is between 0.499 and 0.501. They are exact for cells with up to 4,000 sites.

    Args:
        pages_df: Page tests, including inner pages.
        visits_df: Field data from ``read_visits_by_geo`` or ``read_worldwide_visits``.
        catalog: The known technologies, or None to compute only the totals across all technologies.
        scratch: Storage for reused intermediate results. The returned DataFrame may read from it.
        ordered: Whether to range-partition and sort the cells to match the ``CUBE`` table.
    """
    median_inputs = {
        **(MEDIAN_SCORES if Measure.LAB_SCORES in measures else {}),
        **(MEDIAN_BYTES if Measure.PAGE_WEIGHT in measures else {}),
    }
    count_predicates = VITAL_COUNTS if Measure.VITALS in measures else {}
    label_cols, label_aggs = LABEL_COLUMNS, {
        "pages": "count(*)",
        **{name: f"avg({name})" for name in median_inputs},
    }
    audit_index, flags, weight_expr = None, {}, "field_rows"
    if Measure.AUDITS in measures:
        # The audit index needs all audits up front, so parse the JSON eagerly and count sites concurrently.
        setup_jobs = (
            lambda: scratch.keep_compact(
                _extract_page_facts(pages_df, median_inputs), "pages", shuffle=False
            ),
            lambda: _find_skewed_sites(pages_df),
            lambda: _max_sites_per_cell(visits_df),
        )
        facts_df, skewed_sites, max_sites = run_concurrently(scratch.spark, setup_jobs)
        audit_index = AuditBitIndex(facts_df)
        facts_df, flags, weight_expr = (
            audit_index.by_word(facts_df),
            audit_index.flags,
            "if(word = 0, field_rows, NULL)",
        )
        label_cols, label_aggs["bits"] = [*LABEL_COLUMNS, "word"], "bit_or(bits)"
        split_dfs = _partition_by_site(facts_df, skewed_sites)
    else:
        split_dfs, max_sites = [_extract_page_facts(pages_df, median_inputs)], (
            _max_sites_per_cell(visits_df) if median_inputs else 0
        )

    bands_df = (
        _count_by_site_band(visits_df, count_predicates)
        if measures
        else _select_best_bands(visits_df)
    )
    label_dfs = (
        aggregate(
            explode_labels(df, catalog), ["date", *SITE_KEY, *label_cols], **label_aggs
        )
        for df in split_dfs
    )
    joined_df = union_all(df.join(bands_df, SITE_KEY) for df in label_dfs)
    site_flag_exprs = {name: f"origins * {flag}" for name, flag in flags.items()}

    summariser = Summariser(list(median_inputs), ["origins", *count_predicates, *flags])
    dimensions = ["date", "geo", "client", *label_cols]
    # A site's version row nearly duplicates its technology row, so shuffle both to the same partition.
    # Keep the country in the shuffle key, since omitting it would multiply the rows of the largest key.
    shuffle_keys = [dimension for dimension in dimensions if dimension != "version"]
    states_df = summariser.summarise(
        joined_df,
        [*dimensions, "band"],
        weight_expr,
        "root_page",
        max_sites,
        site_flag_exprs,
        dimensions,
        shuffle_keys,
    )
    measure_exprs = _measure_expressions(summariser, count_predicates)
    cumulative_df = summariser.accumulate(states_df, dimensions, "band")
    cells_df = cumulative_df.selectExpr(
        *dimensions, "band", "following", *flags, *aliased(measure_exprs)
    )
    if ordered:
        # Range partitioning reads its input twice, so materialise the cells to avoid recomputing them.
        cells_df = explode_rank_groups(scratch.keep(cells_df, "cells"), "following")
        cells_df = cells_df.repartitionByRange(*CUBE.partition_by, *CUBE.range_by)
    else:
        cells_df = explode_rank_groups(cells_df, "following")
    cells_df = (
        audit_index.by_cell(cells_df, list(measure_exprs))
        if audit_index
        else cells_df.select(*CELL_KEY, *measure_exprs)
    )
    if ordered:
        cells_df = cells_df.sortWithinPartitions(*CUBE.partition_by, *CUBE.order_by)
    return audit_index.named(cells_df) if audit_index else cells_df


def _find_skewed_sites(pages_df: DataFrame) -> list[str]:
    """Return the largest sites with too many pages for one task. Any beyond the limit distribute evenly enough."""
    skewed_df = aggregate(pages_df, ["root_page"], pages="count(*)").where(
        f"pages > {_CROWDED_PAGES}"
    )
    largest_df = (
        skewed_df.where("root_page IS NOT NULL")
        .orderBy("pages", ascending=False)
        .limit(_MOST_CROWDED)
    )
    return [site.root_page for site in largest_df.collect()]


def _partition_by_site(facts_df: DataFrame, skewed_sites: list[str]) -> list[DataFrame]:
    """Repartition non-skewed pages by site, so that their exploded labels never need a shuffle.

    Pages of ``skewed_sites`` are returned unshuffled in a second DataFrame, so each task partially aggregates them.
    """
    is_skewed = is_in("root_page", skewed_sites)
    repartitioned_df = facts_df.where(f"NOT ({is_skewed})").repartition(
        shuffle_partitions(facts_df.sparkSession), *SITE_KEY
    )
    return (
        [repartitioned_df, facts_df.where(is_skewed)]
        if skewed_sites
        else [repartitioned_df]
    )


def _measure_expressions(
    summariser: Summariser, count_predicates: dict[str, str]
) -> dict[str, str]:
    """Return SQL expressions that compute a cell's measures, except audits, from its merged state."""
    measure_exprs = {name: name for name in ("origins", *count_predicates)}
    if count_predicates:
        measure_exprs["good_cwv_share"] = "try_divide(good_cwv, eligible_cwv)"
    for name in summariser.values:
        median_expr = summariser.quantile(name)
        measure_exprs[name] = (
            f"bigint(round({median_expr}))" if name in MEDIAN_BYTES else median_expr
        )
    return measure_exprs


def _count_by_site_band(
    visits_df: DataFrame, count_predicates: dict[str, str]
) -> DataFrame:
    """Count field rows per site, country and band. A site counts towards ``origins`` only in its best band."""
    count_aggs = {
        name: f"count_if({predicate})" for name, predicate in count_predicates.items()
    }
    bands_df = aggregate(
        with_rank_band(visits_df),
        [*SITE_KEY, "geo", "band"],
        field_rows="count(*)",
        **count_aggs,
    )
    is_best_band = (
        f"row_number() OVER (PARTITION BY {', '.join(SITE_KEY)}, geo ORDER BY band) = 1"
    )
    return bands_df.repartition(*SITE_KEY).selectExpr(
        "*", f"bigint({is_best_band}) AS origins"
    )


def _select_best_bands(visits_df: DataFrame) -> DataFrame:
    """Return the best band per site and country. Replaces ``_count_by_site_band`` when only counting sites."""
    return aggregate(
        with_rank_band(visits_df), [*SITE_KEY, "geo"], band="min(band)", origins="1L"
    )


def _max_sites_per_cell(visits_df: DataFrame) -> int:
    """Return an upper bound on the number of sites in any cell."""
    return (
        aggregate(visits_df, ["yyyymm", "client", "geo"], rows="count(*)")
        .selectExpr("nvl(max(rows), 0)")
        .first()[0]
    )


def _extract_page_facts(
    pages_df: DataFrame, median_inputs: dict[str, str]
) -> DataFrame:
    """Select the page-level columns that the cube needs. Spark prunes ``passed`` if it is unused."""
    column_exprs = {
        "technologies": DETECTIONS,
        "yyyymm": yyyymm("date"),
        **median_inputs,
        "passed": passed_audits(),
    }
    parsed_df = with_parsed_json(pages_df, "summary", "lighthouse")
    return parsed_df.selectExpr("date", "client", "root_page", *aliased(column_exprs))
