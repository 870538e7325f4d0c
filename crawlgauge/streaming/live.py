"""Live table definitions. Each factory function defines a table, and ``LiveTable.start`` runs its stream.

Checkpoints are kept in the store alongside the tables. On restart Spark replays the unfinished
micro-batch, and every update here is idempotent, so no data is lost or duplicated. No watermarks
are set because results can arrive weeks late and must still be included.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit
from pyspark.sql.streaming import StreamingQuery

from crawlgauge.concurrency import run_concurrently
from crawlgauge.crawl.load import publishable_requests
from crawlgauge.functions.audits import HAS_REPORT
from crawlgauge.functions.dates import EVERY_MONTH, Months
from crawlgauge.functions.jsonvalues import document
from crawlgauge.functions.lenses import matching_lenses
from crawlgauge.insights.weight import TOTAL_BYTES
from crawlgauge.metrics.registry import Registry
from crawlgauge.metrics.reports import HISTOGRAM, POINT_KEYS
from crawlgauge.operators.distributions import with_pdf_and_cdf
from crawlgauge.operators.frames import aggregate, with_parsed_json
from crawlgauge.operators.history import collect_dates
from crawlgauge.sources.schemas import STAGED_REQUESTS
from crawlgauge.sources.store import Store, Table
from crawlgauge.streaming.arrivals import Arrivals

LIVE_REQUESTS = Table(
    "live_requests",
    f"{STAGED_REQUESTS.columns}, batch bigint COMMENT 'The batch of the stream in which the row first came'",
    partition_by=("date", "batch"),
)

_TEST_RESULT_SCHEMA = """date date, client string, page string,
    started_at timestamp, wptid string, bytes_total double"""

# Each month is stored in layers: a journal of recent batches and two alternating merged layers, so that
# the old one is retained until the new one is complete. ``read_latest_tests`` merges them on read.
LATEST_TESTS = Table(
    "latest_page_tests",
    f"{_TEST_RESULT_SCHEMA}, layer string",
    partition_by=("date", "layer"),
)
JOURNAL = "journal"
_MERGED = ("merged_a", "merged_b")

CRAWL_PROGRESS = Table(
    "crawl_progress",
    """date date, client string,
    hour_start timestamp COMMENT 'The UTC hour in which the tests started; null if unknown',
    tests bigint, root_tests bigint, retries bigint, missing_reports bigint""",
    partition_by=("date",),
    small_partitions=True,
)

LIVE_WEIGHT_HISTOGRAM = Table(
    "live_page_weight_histogram",
    "date date, client string, lens string, bin bigint, volume bigint, pdf double, cdf double",
    partition_by=("date",),
    small_partitions=True,
)

_STARTED_AT = document("payload")["startedDateTime"].utc_time()

# Running totals are a few thousand rows at any scale. By default Spark would maintain one state store
# for each of the cluster's shuffle partitions and commit all of them on every batch.
_SMALL_SHUFFLE_CONF = {"spark.sql.shuffle.partitions": 2}

# One digest per request does not fit on the heap. RocksDB keeps the state on disk and uploads only changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}


@dataclass(frozen=True)
class LiveTable:
    """A streaming DataFrame and the ``foreachBatch`` callback that writes it to a table.

    Attributes:
        output_mode: ``complete`` if the stream is an aggregation and every batch contains the full result.
    """

    store: Store
    table: Table
    stream: DataFrame
    update: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query. Without a trigger interval such as ``"10 minutes"``, process available data and stop."""
        return (
            self.stream.writeStream.foreachBatch(self.update)
            .outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                f"{self.store.root}/_checkpoints/{self.table.name}",
            )
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )


def live_requests(arrivals: Arrivals, store: Store) -> LiveTable:
    """Deduplicate and publish requests as they arrive.

    The state store holds a digest of every row, so a batch never reads the target table. Each batch
    writes its own partition within a month and overwrites it when replayed.
    """
    digest_expr = (
        f"unhex(sha2(to_json(struct({', '.join(STAGED_REQUESTS.schema.names)})), 256))"
    )
    requests_df = publishable_requests(arrivals.open(_ROCKSDB_STATE_CONF))
    deduplicated_df = requests_df.selectExpr(
        "*", f"{digest_expr} AS digest"
    ).dropDuplicates(["digest"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.replace_touched(
            LIVE_REQUESTS, batch_df.withColumn("batch", lit(batch_id))
        )

    return LiveTable(store, LIVE_REQUESTS, deduplicated_df, write_batch)


def latest_page_tests(arrivals: Arrivals, store: Store) -> LiveTable:
    """Maintain the latest test for each page. A late-arriving older test does not replace it.

    Each batch is appended to the journals of its months. A journal is compacted once it is larger
    than the month's merged layers, so each row is rewritten about twice over a whole crawl.
    """
    results_df = with_parsed_json(arrivals.open(), "payload", "summary").selectExpr(
        "date",
        "client",
        "page",
        f"{_STARTED_AT} AS started_at",
        "wptid",
        f"{TOTAL_BYTES.number()} AS bytes_total",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(
            LATEST_TESTS,
            _get_latest_per_page(batch_df).withColumn("layer", lit(JOURNAL)),
        )
        _merge_journals(store, collect_dates(batch_df))

    return LiveTable(store, LATEST_TESTS, results_df, upsert_batch)


def read_latest_tests(store: Store, months: Months = EVERY_MONTH) -> DataFrame:
    """Return the latest test per date, client and page that ``latest_page_tests`` has stored so far."""
    return _get_latest_per_page(store.read(LATEST_TESTS, date=months))


def _merge_journals(store: Store, months: list[date]) -> None:
    """Compact oversized journals. Safe to interrupt: writes precede deletes, and reads deduplicate."""
    count_rows = (
        store.read(LATEST_TESTS, date=months).groupBy("date", "layer").count().collect()
    )
    layer_sizes = Counter(
        {(month, layer): num_rows for month, layer, num_rows in count_rows}
    )
    months_to_merge = [
        month
        for month in months
        if all(
            layer_sizes[month, JOURNAL] > layer_sizes[month, layer] for layer in _MERGED
        )
    ]
    if not months_to_merge:
        return
    target_layers = {
        month: min(_MERGED, key=lambda layer: layer_sizes[month, layer])
        for month in months_to_merge
    }
    target_layer_col = create_map(*map(lit, chain(*target_layers.items())))[col("date")]
    store.append(
        LATEST_TESTS,
        read_latest_tests(store, months_to_merge).withColumn("layer", target_layer_col),
    )
    stale_partitions = [
        (month, layer)
        for month, layer in layer_sizes
        if target_layers.get(month, layer) != layer
    ]
    run_concurrently(
        store.spark,
        (
            partial(store.clear, LATEST_TESTS, date=[month], layer=[layer])
            for month, layer in stale_partitions
        ),
    )


def _get_latest_per_page(results_df: DataFrame) -> DataFrame:
    page_key = ["date", "client", "page"]
    latest_df = aggregate(
        results_df, page_key, test="max(struct(started_at, wptid, bytes_total))"
    )
    return latest_df.select(*page_key, "test.*")


def crawl_progress(arrivals: Arrivals, store: Store) -> LiveTable:
    """Count the tests, retries and missing audit reports for each hour of the crawl.

    The state is one row per hour and client, regardless of the number of tests.
    """
    is_retry = f"{document('metadata')['retry_count'].number()} > 0"
    hour_expr = f"timestamp_seconds(floor(unix_seconds({_STARTED_AT}) / 3600) * 3600)"
    tests_df = with_parsed_json(
        arrivals.open(_SMALL_SHUFFLE_CONF), "payload", "metadata", "lighthouse"
    )
    progress_df = aggregate(
        tests_df.selectExpr("*", f"{hour_expr} AS hour_start"),
        ["date", "client", "hour_start"],
        tests="count(*)",
        root_tests="count_if(is_root_page)",
        retries=f"count_if({is_retry})",
        missing_reports=f"count_if(NOT {HAS_REPORT})",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.replace_touched(CRAWL_PROGRESS, batch_df)

    return LiveTable(store, CRAWL_PROGRESS, progress_df, write_batch, "complete")


def page_weight_histogram(arrivals: Arrivals, store: Store) -> LiveTable:
    """Maintain the bytesTotal histogram for every lens. The state is one row per bin."""
    (report,) = Registry().only(["bytesTotal"], HISTOGRAM).reports
    binned_df = (
        with_parsed_json(
            arrivals.open(_SMALL_SHUFFLE_CONF).where("is_root_page"), "summary"
        )
        .selectExpr("*", f"{report.measures()['bin']} AS bin")
        .selectExpr("*", f"explode({matching_lenses()}) AS lens")
    )
    volumes_df = aggregate(binned_df, [*POINT_KEYS, "bin"], volume="count(*)")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.replace_touched(
            LIVE_WEIGHT_HISTOGRAM, with_pdf_and_cdf(batch_df, POINT_KEYS)
        )

    return LiveTable(store, LIVE_WEIGHT_HISTOGRAM, volumes_df, write_batch, "complete")
