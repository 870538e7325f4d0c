"""Registry of built-in queries by name. Each takes a SparkSession and a folder of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.backfill import queries as backfill
from crawlgauge.crawl import queries as crawl
from crawlgauge.insights import queries as insights
from crawlgauge.metrics import queries as metrics
from crawlgauge.models import queries as models
from crawlgauge.plans import queries as plans
from crawlgauge.quality import queries as quality
from crawlgauge.streaming import queries as streaming
from crawlgauge.technologies import queries as technologies

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        plans,
        crawl,
        quality,
        metrics,
        technologies,
        backfill,
        streaming,
        insights,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
