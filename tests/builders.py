"""Builders for test input rows. All sites, technologies and measurements are synthetic."""

import json
from collections.abc import Mapping
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from crawlgauge.sources import schemas
from crawlgauge.sources.store import Table

APRIL = date(2025, 4, 1)
MAY = date(2025, 5, 1)
JUNE = date(2025, 6, 1)

INPUT_TABLES = [table for table in vars(schemas).values() if isinstance(table, Table)]

CATALOG = [
    {
        "name": "Loom",
        "description": "A blog engine",
        "icon": "loom.svg",
        "categories": ["Blogs", "CMS"],
    },
    {"name": "Quill", "categories": ["CMS"]},
    {"name": "Relay", "categories": ["Servers"]},
    {"name": "Bare", "categories": None},
]
CATEGORIES = [{"name": name} for name in ("Blogs", "CMS", "Servers")]


def url_of(site: str) -> str:
    return f"https://{site}.example/"


def _make_crawl_row(site: str, month: date, columns: Mapping[str, object]) -> dict:
    root_url = url_of(site)
    defaults = {
        "date": month,
        "client": "mobile",
        "page": root_url,
        "root_page": root_url,
    }
    json_columns = ("summary", "payload", "lighthouse", "metadata", "css")
    encoded = {
        name: json.dumps(columns[name])
        for name in json_columns
        if isinstance(columns.get(name), dict)
    }
    return {**defaults, "is_root_page": True, "rank": 1000, **columns, **encoded}


def page(site: str, month: date = MAY, **columns: object) -> dict:
    """Build a page or stylesheet row for a site's mobile home page. Dicts in JSON columns are serialised."""
    return _make_crawl_row(site, month, columns)


def make_request(site: str, url: str, month: date = MAY, **columns: object) -> dict:
    return _make_crawl_row(site, month, {"url": url, **columns})


def tech(name: str | None, categories: list | None = None, *info: str | None) -> dict:
    return {"technology": name, "categories": categories, "info": list(info)}


def visit(site: str, month: date = MAY, **columns: object) -> dict:
    """Build a field-data row for phone users. A tuple of three proportions fills a metric's three rating columns."""
    row = {
        "date": month,
        "yyyymm": month.year * 100 + month.month,
        "origin": url_of(site)[:-1],
    }
    row |= {"device": "phone", "rank": 1000}
    for name, value in columns.items():
        if isinstance(value, tuple):
            ratings = (
                ("small", "medium", "large")
                if name == "cls"
                else ("fast", "avg", "slow")
            )
            row |= {
                f"{rating}_{name}": proportion
                for rating, proportion in zip(ratings, value)
            }
        else:
            row[name] = value
    return row


def histogram(*bins: tuple | None) -> dict:
    """Build a field-data histogram from (start, end, density) bins."""
    return {
        "histogram": {
            "bin": [b and dict(zip(("start", "end", "density"), b)) for b in bins]
        }
    }


def make_report_file(path: str, content: str | list) -> dict:
    return {
        "path": f"reports/{path}",
        "content": content if isinstance(content, str) else json.dumps(content),
    }


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(folder: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `rows_by_table` are written empty."""
    assert set(rows_by_table) <= {table.name for table in INPUT_TABLES}
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)
