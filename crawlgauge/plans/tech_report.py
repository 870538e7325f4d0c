"""Pipeline that builds the technology cube, reports and directories once a month's field data is available."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from crawlgauge.concurrency import run_concurrently
from crawlgauge.functions.dates import Months
from crawlgauge.quality.gate import ENFORCED, Gate
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.schemas import STAGED_PAGES, TECH_CATALOG, TECH_CATEGORIES
from crawlgauge.sources.store import Store
from crawlgauge.technologies import directories
from crawlgauge.technologies.cube import CUBE, publish_cube
from crawlgauge.technologies.directories import DIRECTORIES
from crawlgauge.technologies.reports import (
    ADOPTION,
    MONTHLY_REPORTS,
    TechReport,
    clustered_cells,
)
from crawlgauge.technologies.segments import read_worldwide_visits

TABLES = (
    CUBE,
    *(
        table
        for report in MONTHLY_REPORTS
        for table in (report.flat_table, report.nested_table)
    ),
    *(directory.table for directory in DIRECTORIES),
    *(directory.flat_table for directory in DIRECTORIES if directory.flat_table),
)


def run_tech_report(
    inputs: Inputs,
    store: Store,
    export_folder: str,
    month: date,
    gate: Gate = ENFORCED,
    reports: Sequence[TechReport] = MONTHLY_REPORTS,
) -> None:
    """Write ``TABLES`` and export their documents.

    Monthly tables are overwritten for ``month`` only; directory tables are fully refreshed.

    Raises:
        CheckFailed: If the field data fails an enforced check, in which case nothing is written.
    """
    months = [month]
    exports = Store(store.spark, export_folder)
    cube = publish_cube(inputs, store, months, gate)
    run_concurrently(
        store.spark,
        [
            partial(_publish_directories, cube, inputs, store, exports, month),
            partial(_publish_reports, cube, reports, store, exports, months),
        ],
    )


def _publish_reports(
    cube: DataFrame,
    reports: Sequence[TechReport],
    store: Store,
    exports: Store,
    months: Months,
) -> None:
    def publish_nested(report: TechReport, cells: DataFrame) -> None:
        report.export(
            report.publish_nested(cells, store, months, clustered=True), exports, months
        )

    with clustered_cells(cube, reports) as cells:
        run_concurrently(
            store.spark,
            [
                *(partial(publish_nested, report, cells) for report in reports),
                *(
                    partial(report.publish_flat, cells, store, months, clustered=True)
                    for report in reports
                ),
            ],
        )


def _publish_directories(
    cube: DataFrame, inputs: Inputs, store: Store, exports: Store, month: date
) -> None:
    adoption = ADOPTION.nested(cube)
    catalog = inputs.read(TECH_CATALOG)
    technologies = directories.technologies(adoption, catalog)
    origin_counts = directories.count_category_origins(
        inputs.read(STAGED_PAGES, [month]),
        read_worldwide_visits(inputs, [month]),
        catalog,
    )
    categories = directories.categories(
        origin_counts, technologies, inputs.read(TECH_CATEGORIES)
    )
    directory_dfs = {
        directories.CATEGORIES: categories,
        directories.TECHNOLOGIES: technologies,
        directories.VERSIONS: directories.versions(adoption),
        directories.RANKS: directories.ranks(adoption),
        directories.GEOS: directories.geos(adoption),
    }
    run_concurrently(
        store.spark,
        (
            partial(directory.publish, df, store, exports)
            for directory, df in directory_dfs.items()
        ),
    )
