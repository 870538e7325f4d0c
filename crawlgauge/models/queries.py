"""Queries that fit the models to a folder of input tables, using a temporary store for saved output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.defaults import FIELD_MONTH
from crawlgauge.models.largest_paint import train_and_predict
from crawlgauge.models.weight_effects import estimate_weight_effects
from crawlgauge.models.weight_profiles import publish_profiles
from crawlgauge.sources.inputs import read_tables
from crawlgauge.sources.schemas import FIELD_DEVICES, STAGED_PAGES, TECH_CATALOG
from crawlgauge.sources.store import Store


def predict_good_lcp(
    spark: SparkSession, folder: str, cutoff: date = FIELD_MONTH
) -> DataFrame:
    """Predict the probability of a good LCP for each home page from ``cutoff`` onwards."""
    pages_df, visits_df = read_tables(spark, folder, STAGED_PAGES, FIELD_DEVICES)
    return train_and_predict(pages_df, visits_df, Store.temporary(spark), cutoff)


def technology_weight_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each technology's effect on log home page weight."""
    return estimate_weight_effects(
        *read_tables(spark, folder, STAGED_PAGES, TECH_CATALOG)
    )


def page_weight_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each home page test to the nearest of five weight profiles."""
    return publish_profiles(
        *read_tables(spark, folder, STAGED_PAGES), Store.temporary(spark)
    )
