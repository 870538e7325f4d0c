"""Path conventions and readers for published report files, loaded from a table or a directory tree.

    reports/[LENS/]YYYY_MM_DD/METRIC.json    a histogram of one crawl
    reports/[LENS/]METRIC.json               a timeseries over all crawls

Both are JSON arrays of objects. The lens ``all`` has no folder.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.functions.dates import (
    FOLDER_DATE,
    from_folder_date,
    is_crawl_date,
    to_folder_date,
)
from crawlgauge.functions.jsonvalues import document, parse_json_number
from crawlgauge.functions.lenses import ALL_PAGES
from crawlgauge.functions.literals import is_in, literal
from crawlgauge.operators.frames import (
    create_small_df,
    with_parsed_json,
    with_columns_evaluated_once,
)
from crawlgauge.sources.files import ENCODED_COLON, FileSystem
from crawlgauge.sources.trees import FileTree

# Every lens that has been published, in order of file precedence.
PUBLISHED_LENSES = (
    "all",
    "drupal",
    "magento",
    "top100k",
    "top10k",
    "top1k",
    "top1m",
    "wordpress",
)

# The first and the last crawl for which histogram files can exist.
FIRST_CRAWL = date(2011, 6, 1)
LAST_CRAWL = date(2026, 7, 1)

# The columns that identify one series in a chart.
CHART_KEY = ("metric", "lens", "date", "client")

HISTOGRAM_VALUE_COLUMNS = ("volume", "bin", "pdf", "cdf")

# The fields that identify a timeseries entry; all other fields are its values.
TIMESERIES_KEY_FIELDS = ("client", "date", "timestamp")

# Metrics whose histogram bins and volumes are integers. All others, including unknown metrics,
# keep their fractional values.
INTEGER_BIN_METRICS = (
    "bytesCss",
    "bytesFont",
    "bytesHtml",
    "bytesImg",
    "bytesJs",
    "bytesOther",
    "bytesTotal",
    "bytesVideo",
    "compileJs",
    "evalJs",
    "fcp",
    "gzipSavings",
    "imgSavings",
    "offscreenImages",
    "optimizedImages",
    "speedIndex",
    "tcp",
    "ttci",
)


@dataclass(frozen=True)
class Archive:
    """Selects report files by lens and, for histograms, by date range. Other files are ignored."""

    lenses: tuple[str, ...] = PUBLISHED_LENSES
    first: date = FIRST_CRAWL
    last: date = LAST_CRAWL
    whole_bin_metrics: tuple[str, ...] = INTEGER_BIN_METRICS

    @property
    def path_pattern(self) -> str:
        lens_pattern = "|".join(
            re.escape(lens) for lens in self.lenses if lens != ALL_PAGES.name
        )
        return rf"\Areports/(?:({lens_pattern})/)?(?:({FOLDER_DATE})/)?([^/]+)\.json\z"


def report_path(
    metric: str, lens: str = ALL_PAGES.name, day: date | None = None
) -> str:
    """Return the histogram path for ``day``, or the timeseries path if no day is given."""
    lens_folder = "" if lens == ALL_PAGES.name else f"{lens}/"
    date_folder = f"{day:%Y_%m_%d}/" if day else ""
    return f"reports/{lens_folder}{date_folder}{metric}.json"


def report_path_sql(day: str | None = None) -> str:
    """Return ``report_path`` as SQL over the ``metric`` and ``lens`` columns and the date expression ``day``."""
    lens_folder = f"nullif(lens, {literal(ALL_PAGES.name)})"
    return f"concat_ws('/', 'reports', {lens_folder}, {to_folder_date(day) if day else 'NULL'}, metric || '.json')"


def strip_lens_sql(path: str) -> str:
    """Return SQL that extracts the lens-independent path suffix, ``[YYYY_MM_DD/]METRIC.json``."""
    suffix_pattern = literal(rf"/((?:{FOLDER_DATE}/)?[^/]*)\z")
    return f"regexp_extract({path}, {suffix_pattern})"


def read_report_folder(
    spark: SparkSession, folder: str, tolerate_damage: bool = False
) -> DataFrame:
    """Read the files under ``folder/reports`` as ``path`` and ``content``, matching the input table's schema.

    An unreadable file (e.g. a checksum error) fails the job; with ``tolerate_damage`` it is read as empty.
    """
    fs = FileSystem(spark, folder)
    if not fs.exists(f"{folder}/reports"):
        return create_small_df(spark, [], "path string, content string")
    tree = FileTree.at(spark, f"{folder}/reports")
    if tree and tree.is_large():
        return tree.read(tolerate_damage).selectExpr(
            f"'reports/' || replace(name, '{ENCODED_COLON}', ':') AS path", "content"
        )
    reader = spark.read.option("ignoreCorruptFiles", tolerate_damage)
    text_df = reader.text(f"{folder}/reports", wholetext=True, recursiveFileLookup=True)
    # The scan skips zero-byte files, but they must still be reported, so take the paths from the file listing.
    root = fs.absolute(folder).rstrip("/") + "/"
    listed_files = [
        (
            uri,
            unquote(urlsplit(uri).path).removeprefix(root).replace(ENCODED_COLON, ":"),
        )
        for uri in text_df.inputFiles()
    ]
    contents_df = text_df.selectExpr("input_file_name() AS uri", "value")
    return (
        create_small_df(spark, listed_files, "uri string, path string")
        .join(contents_df, "uri", "left")
        .selectExpr("path", "coalesce(value, '') AS content")
    )


def with_entries(files_df: DataFrame) -> DataFrame:
    """Add an ``entries`` column with each file's JSON objects parsed as string maps.

    The column is null unless the content is a JSON array of objects, so a truncated file never
    yields misleading partial data.
    """
    objects_sql = document("content").records()
    parsed_df = with_parsed_json(files_df, "content").selectExpr(
        "*", f"{objects_sql} AS objects"
    )
    entries_sql = "if(forall(objects, entry -> entry IS NOT NULL), objects, NULL)"
    return with_columns_evaluated_once(parsed_df, entries=entries_sql).select(
        *files_df.columns, "entries"
    )


def _with_path_parts(files_df: DataFrame, archive: Archive) -> DataFrame:
    lens, day, metric = (
        f"nullif(regexp_extract(path, {literal(archive.path_pattern)}, {group}), '')"
        for group in (1, 2, 3)
    )
    parsed_df = with_columns_evaluated_once(
        files_df,
        metric=metric,
        lens=f"coalesce({lens}, {literal(ALL_PAGES.name)})",
        date_folder=day,
    )
    return parsed_df.where("metric IS NOT NULL")


def select_histogram_paths(
    files_df: DataFrame, archive: Archive = Archive()
) -> DataFrame:
    """Select histogram files with valid crawl dates, adding ``metric``, ``lens`` and ``date``."""
    dated_df = _with_path_parts(files_df, archive).selectExpr(
        "*", f"{from_folder_date('date_folder')} AS date"
    )
    in_range = f"date BETWEEN {literal(archive.first)} AND {literal(archive.last)}"
    return dated_df.where(f"{in_range} AND {is_crawl_date('date')}").drop("date_folder")


def parse_histogram_files(
    files_df: DataFrame, archive: Archive = Archive()
) -> DataFrame:
    """Return the files from ``select_histogram_paths`` with their parsed ``entries``."""
    return with_entries(select_histogram_paths(files_df, archive))


def parse_timeseries_files(
    files_df: DataFrame, archive: Archive = Archive()
) -> DataFrame:
    """Return the timeseries files with ``metric``, ``lens`` and their parsed ``entries``."""
    return with_entries(
        _with_path_parts(files_df, archive)
        .where("date_folder IS NULL")
        .drop("date_folder")
    )


def find_ignored_paths(files_df: DataFrame, archive: Archive = Archive()) -> DataFrame:
    """Return each ``path`` that ``archive`` matches as neither a histogram nor a timeseries."""
    paths_df = files_df.select("path")
    timeseries_df = _with_path_parts(paths_df, archive).where("date_folder IS NULL")
    return paths_df.join(
        select_histogram_paths(paths_df, archive), "path", "left_anti"
    ).join(timeseries_df, "path", "left_anti")


def filter_by_metrics(files_df: DataFrame, metrics: Sequence[str] | None) -> DataFrame:
    """Filter files to the given metrics, or return all files if ``metrics`` is None."""
    return files_df if metrics is None else files_df.where(is_in("metric", metrics))


def explode_histogram_entries(histograms_df: DataFrame) -> DataFrame:
    """Explode ``parse_histogram_files`` output to one row per entry. Numbers may be quoted; non-numbers become null."""
    return histograms_df.selectExpr(
        "metric", "lens", "date", "explode(entries) AS entry"
    ).selectExpr(
        "metric",
        "lens",
        "date",
        "entry.client AS client",
        *(
            f"{parse_json_number(f'entry.{column}')} AS {column}"
            for column in HISTOGRAM_VALUE_COLUMNS
        ),
    )


def explode_timeseries_entries(timeseries_df: DataFrame) -> DataFrame:
    """Explode ``parse_timeseries_files`` output to one row per entry with a valid date.

    ``position`` is the entry's index in the file, and ``numbers`` maps its non-key fields to numeric values.
    """
    values_sql = (
        f"map_filter(entry, (key, text) -> NOT {is_in('key', TIMESERIES_KEY_FIELDS)})"
    )
    return (
        timeseries_df.selectExpr(
            "metric", "lens", "posexplode(entries) AS (position, entry)"
        )
        .selectExpr(
            "metric",
            "lens",
            "position",
            f"{from_folder_date('entry.date')} AS date",
            "entry.client AS client",
            f"transform_values({values_sql}, (key, text) -> {parse_json_number('text')}) AS numbers",
        )
        .where("date IS NOT NULL")
    )
