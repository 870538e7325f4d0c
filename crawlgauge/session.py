"""SparkSession setup shared by the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # A page row with its reports can be several megabytes, so the default batch of 4096 is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` and spark-submit options override ``SQL_DEFAULTS``.

    Keep adaptive query execution enabled: it sizes output files, handles skewed joins and
    selects broadcast joins.
    """
    builder = SparkSession.builder.appName("crawlgauge").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(name) and name not in (settings or {}):
            spark.conf.set(name, value)
    return spark
