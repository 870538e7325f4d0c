"""Technology report queries that read a folder of input tables and write to a temporary store."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.defaults import FIELD_MONTH
from crawlgauge.functions.dates import EVERY_MONTH
from crawlgauge.functions.literals import literal
from crawlgauge.operators.frames import union_all
from crawlgauge.quality.gate import WARN_ONLY
from crawlgauge.sources.inputs import Inputs, read_tables
from crawlgauge.sources.schemas import (
    FIELD_DEVICES,
    STAGED_PAGES,
    TECH_CATALOG,
    TECH_CATEGORIES,
)
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import Store
from crawlgauge.technologies import directories, periods, reach, reports, trends
from crawlgauge.technologies.cube import (
    Measure,
    count_sites,
    build_cube_from_inputs,
    publish_cube,
)
from crawlgauge.technologies.directories import Directory
from crawlgauge.technologies.reports import TechReport
from crawlgauge.technologies.segments import (
    CELL_KEY,
    read_visits_by_geo,
    read_worldwide_visits,
)


def _publish_report(spark: SparkSession, folder: str, report: TechReport) -> Store:
    """Write a report's flat and nested tables from a cube built with only that report's measure."""
    store = Store.temporary(spark)
    with Scratch(spark) as scratch:
        cube = build_cube_from_inputs(
            Inputs(spark, folder), EVERY_MONTH, report.measure, scratch
        )
        flat_df = report.publish_flat(cube, store, EVERY_MONTH)
    report.publish_nested(flat_df, store, EVERY_MONTH)
    return store


def _union_editions(documents: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(f"{literal(edition)} AS edition", "*")
        for edition, df in documents.items()
    )


def _union_table_and_documents(
    spark: SparkSession, folder: str, report: TechReport
) -> DataFrame:
    store = _publish_report(spark, folder, report)
    nested_df = store.read(report.nested_table)
    documents = report.export(nested_df, store, EVERY_MONTH)
    documents["legacy"] = documents["legacy"].withColumnRenamed(
        report.legacy_field, report.field
    )
    return _union_editions({"table": nested_df, **documents})


def _publish_directory(directory: Directory, rows: DataFrame) -> DataFrame:
    store = Store.temporary(rows.sparkSession)
    return directory.publish(rows, store, exports=store)


def _compute_worldwide_adoption(
    inputs: Inputs, month: date, catalog: DataFrame | None
) -> DataFrame:
    pages = inputs.read(STAGED_PAGES, [month])
    visits = read_worldwide_visits(inputs, [month])
    return reports.ADOPTION.nested(count_sites(pages, visits, catalog))


def tech_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the cube for all months and measures, and return the site count of each cell."""
    cube = publish_cube(
        Inputs(spark, folder), Store.temporary(spark), EVERY_MONTH, WARN_ONLY
    )
    return cube.select(*CELL_KEY, "origins")


def tech_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Return site counts per technology and version, nested by client."""
    return _publish_report(spark, folder, reports.ADOPTION).read(
        reports.ADOPTION.nested_table
    )


def tech_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sites with field data and the sites with good Web Vitals, per technology."""
    return _publish_report(spark, folder, reports.VITALS).read(
        reports.VITALS.flat_table
    )


def tech_lab_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median Lighthouse scores of the sites using each technology."""
    return _publish_report(spark, folder, reports.LAB_SCORES).read(
        reports.LAB_SCORES.flat_table
    )


def tech_page_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median total, script and image bytes of the sites using each technology."""
    return _publish_report(spark, folder, reports.PAGE_WEIGHT).read(
        reports.PAGE_WEIGHT.flat_table
    )


def tech_lab_scores_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the nested median Lighthouse scores table and both editions of its documents."""
    return _union_table_and_documents(spark, folder, reports.LAB_SCORES)


def tech_page_weight_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the nested median page weight table and both editions of its documents."""
    return _union_table_and_documents(spark, folder, reports.PAGE_WEIGHT)


def tech_audits(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and export the number of sites that pass each audit, per technology."""
    store = Store.temporary(spark)
    with Scratch(spark) as scratch:
        cube = build_cube_from_inputs(
            Inputs(spark, folder), EVERY_MONTH, Measure.AUDITS, scratch
        )
        nested_df = reports.AUDITS.publish_nested(cube, store, EVERY_MONTH)
    reports.AUDITS.export(nested_df, store, EVERY_MONTH)
    return nested_df


def export_tech_documents(
    spark: SparkSession, folder: str, month: date = FIELD_MONTH
) -> DataFrame:
    """Export all four reports for a month, and return both editions of the vitals documents."""
    with Scratch(spark) as scratch:
        cube = build_cube_from_inputs(
            Inputs(spark, folder), [month], Measure.ALL & ~Measure.AUDITS, scratch
        )
        documents = reports.export_all(
            scratch.keep(cube, "cube"), Store.temporary(spark), [month]
        )
    return _union_editions(documents[reports.VITALS])


def tech_directory(
    spark: SparkSession, folder: str, month: date = FIELD_MONTH
) -> DataFrame:
    """Publish a month's technology directory, with catalog metadata and site counts."""
    inputs = Inputs(spark, folder)
    catalog = inputs.read(TECH_CATALOG)
    rows = directories.technologies(
        _compute_worldwide_adoption(inputs, month, catalog), catalog
    )
    return _publish_directory(directories.TECHNOLOGIES, rows)


def tech_category_directory(
    spark: SparkSession, folder: str, month: date = FIELD_MONTH
) -> DataFrame:
    """Publish a month's category directory, with each category's site counts and technologies."""
    inputs = Inputs(spark, folder)
    pages = inputs.read(STAGED_PAGES, [month])
    catalog = inputs.read(TECH_CATALOG)
    rows = directories.categories(
        directories.count_category_origins(
            pages, read_worldwide_visits(inputs, [month]), catalog
        ),
        directories.technologies(
            _compute_worldwide_adoption(inputs, month, catalog), catalog
        ),
        inputs.read(TECH_CATEGORIES),
    )
    return _publish_directory(directories.CATEGORIES, rows)


def tech_versions(
    spark: SparkSession, folder: str, month: date = FIELD_MONTH
) -> DataFrame:
    """Publish a month's technology version directory, with site counts."""
    inputs = Inputs(spark, folder)
    adoption = _compute_worldwide_adoption(inputs, month, inputs.read(TECH_CATALOG))
    return _publish_directory(directories.VERSIONS, directories.versions(adoption))


def tech_ranks(
    spark: SparkSession, folder: str, month: date = FIELD_MONTH
) -> DataFrame:
    """Publish a month's rank group directory, with mobile site counts."""
    adoption = _compute_worldwide_adoption(Inputs(spark, folder), month, catalog=None)
    return _publish_directory(directories.RANKS, directories.ranks(adoption))


def tech_geos(spark: SparkSession, folder: str, month: date = FIELD_MONTH) -> DataFrame:
    """Publish a month's country directory, with mobile site counts."""
    inputs = Inputs(spark, folder)
    pages = inputs.read(STAGED_PAGES, [month])
    visits = read_visits_by_geo(inputs, [month])
    adoption = reports.ADOPTION.nested(count_sites(pages, visits, catalog=None))
    return _publish_directory(directories.GEOS, directories.geos(adoption))


def technology_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute technology co-occurrence for each crawl."""
    return trends.technology_pairs(
        *read_tables(spark, folder, STAGED_PAGES, TECH_CATALOG)
    )


def technology_migrations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sites that migrated between technologies in the same category, per month."""
    return trends.technology_migrations(
        *read_tables(spark, folder, STAGED_PAGES, TECH_CATALOG)
    )


def technology_version_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sites that upgraded or downgraded each technology, per month."""
    return trends.compute_version_changes(
        *read_tables(spark, folder, STAGED_PAGES, TECH_CATALOG)
    )


def vitals_after_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in field LCP for sites that adopted, dropped or kept a technology."""
    tables = read_tables(spark, folder, STAGED_PAGES, FIELD_DEVICES, TECH_CATALOG)
    return trends.vitals_after_adoption(*tables)


def approx_technology_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Build HyperLogLog sketches, then estimate each technology's distinct sites per crawl and overall."""
    pages, catalog = read_tables(spark, folder, STAGED_PAGES, TECH_CATALOG)
    store = Store.temporary(spark)
    reach.store_reach_sketches(pages, catalog, store, EVERY_MONTH)
    return reach.estimate_technology_reach(store)


def site_technology_history(
    spark: SparkSession, folder: str, late: date = FIELD_MONTH
) -> DataFrame:
    """Build each site's technology usage periods incrementally, applying the ``late`` crawl last and replaying it."""
    inputs = Inputs(spark, folder)
    store = Store.temporary(spark)
    for crawl_date in (
        *(
            crawl_date
            for crawl_date in inputs.dates(STAGED_PAGES)
            if crawl_date != late
        ),
        late,
        late,
    ):
        periods.apply_crawl(inputs, store, crawl_date)
    return periods.read_periods(store)
