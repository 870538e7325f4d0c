"""Tests for streaming tables across restarts, where a written but uncommitted micro-batch is replayed."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.schemas import STAGED_PAGES, STAGED_REQUESTS
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import Store
from crawlgauge.streaming import live
from crawlgauge.streaming.arrivals import Arrivals, replay_as_stream
from tests.builders import APRIL, MAY, make_arrow_table, page, make_request
from tests.comparison import collect_sorted_values


class CrashAfterWriteStore(Store):
    """Raises right after its first write, before the query can commit the micro-batch."""

    def append(self, table, rows):
        super().append(table, rows)
        raise ConnectionError("stopped")

    def replace_touched(self, table, rows, **partitions):
        super().replace_touched(table, rows, **partitions)
        raise ConnectionError("stopped")


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that processes one batch, crashes before committing a second, then restarts the query."""

    def run_with_restart(job, table, first_batch, second_batch):
        source_dir = tmp_path / "arrivals"
        source_dir.mkdir()

        def run_query(target_store):
            job(
                Arrivals(spark, table, str(source_dir)), target_store
            ).start().awaitTermination()

        pq.write_table(
            make_arrow_table(table, first_batch), source_dir / "first.parquet"
        )
        run_query(store)
        pq.write_table(
            make_arrow_table(table, second_batch), source_dir / "second.parquet"
        )
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_query(CrashAfterWriteStore(spark, store.root))
        run_query(store)

    return run_with_restart


def make_start_time_payload(start_time):
    return {"startedDateTime": f"2025-05-02T{start_time}:00Z"}


def test_live_requests_are_deduplicated(deliver, store):
    null_body_request = make_request("a", "x")
    empty_body_request = make_request("a", "x", response_body="")
    second_batch = [
        null_body_request,
        empty_body_request,
        make_request("a", "late", APRIL),
        make_request("a", "unranked", rank=None),
    ]
    deliver(
        live.live_requests,
        STAGED_REQUESTS,
        [null_body_request, null_body_request],
        second_batch,
    )
    assert collect_sorted_values(
        store.read(live.LIVE_REQUESTS), "date", "url", "response_body"
    ) == [
        (APRIL, "late", None),
        (MAY, "x", None),
        (MAY, "x", ""),
    ]


def test_out_of_order_page_test_does_not_overwrite_newer_result(deliver, store):
    def make_page_test(site, start_time, wptid):
        return page(site, payload=make_start_time_payload(start_time), wptid=wptid)

    first_batch = [
        make_page_test("a", "12:00", "newer"),
        page("b", wptid="untimed"),
        page("c", APRIL, wptid="only"),
    ]
    second_batch = [
        make_page_test("a", "11:00", "older"),
        make_page_test("b", "09:00", "tie1"),
        make_page_test("b", "09:00", "tie2"),
    ]
    deliver(live.latest_page_tests, STAGED_PAGES, first_batch, second_batch)
    assert collect_sorted_values(live.read_latest_tests(store), "wptid") == [
        "newer",
        "only",
        "tie2",
    ]


@pytest.fixture
def send(spark, store, tmp_path_factory):
    """Return a function that processes rows as a new micro-batch and returns the store's Parquet file paths."""
    source_dir = tmp_path_factory.mktemp("arrivals")

    def run_batch(job, table, rows):
        pq.write_table(
            make_arrow_table(table, rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        job(Arrivals(spark, table, str(source_dir)), store).start().awaitTermination()
        return set(Path(store.root).rglob("*.parquet"))

    return run_batch


def test_late_requests_are_deduplicated_without_reading_or_rewriting_partition(send):
    existing_files = send(
        live.live_requests,
        STAGED_REQUESTS,
        [make_request("a", str(n)) for n in range(100)],
    )
    for file in existing_files:
        file.write_text("made unreadable for the test")
    (new_file,) = (
        send(
            live.live_requests,
            STAGED_REQUESTS,
            [make_request("a", "7"), make_request("a", "late")],
        )
        - existing_files
    )
    assert pq.ParquetFile(new_file).read()["url"].to_pylist() == ["late"]
    assert all(file.exists() for file in existing_files)


def test_small_batch_is_appended_and_large_journal_is_compacted(send, store):
    def send_page_tests(count, start_time):
        return send(
            live.latest_page_tests,
            STAGED_PAGES,
            [
                page(
                    f"site{n}",
                    payload=make_start_time_payload(start_time),
                    wptid=start_time,
                )
                for n in range(count)
            ],
        )

    files_before = send_page_tests(20, "10:00")
    files_after = send_page_tests(1, "11:00")
    assert (
        files_before < files_after
        and sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == 1
    )
    send_page_tests(20, "10:30")
    assert collect_sorted_values(store.read(live.LATEST_TESTS), "wptid") == [
        "10:30"
    ] * 19 + ["11:00"]
    assert store.read(live.LATEST_TESTS, date=[MAY], layer=[live.JOURNAL]).isEmpty()


def test_stream_inherits_session_config_and_isolates_overrides(spark, store, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    original_conf = session.conf.getAll
    stream_conf = live.crawl_progress(
        Arrivals(session, STAGED_PAGES, str(tmp_path)), store
    ).stream.sparkSession.conf
    assert (
        stream_conf.get("spark.sql.shuffle.partitions"),
        stream_conf.get("spark.sql.session.timeZone"),
    ) == ("2", "Asia/Kolkata")
    assert session.conf.getAll == original_conf


def test_crawl_progress_counts_late_data_in_event_time_window(deliver, store):
    first_batch = [
        page("a", payload=make_start_time_payload("23:59"), lighthouse={"audits": {}}),
        page("b", payload=make_start_time_payload("01:00")),
    ]
    second_batch = [
        page(
            "c", payload=make_start_time_payload("01:59"), metadata={"retry_count": 1}
        ),
        page("d", payload="{"),
    ]
    deliver(live.crawl_progress, STAGED_PAGES, first_batch, second_batch)
    assert collect_sorted_values(
        store.read(live.CRAWL_PROGRESS),
        "hour_start",
        "tests",
        "retries",
        "missing_reports",
    ) == [
        (None, 1, 0, 1),
        (datetime(2025, 5, 2, 1, tzinfo=UTC), 2, 1, 2),
        (datetime(2025, 5, 2, 23, tzinfo=UTC), 1, 0, 0),
    ]


def test_live_histogram_aggregates_across_batches(deliver, store):
    small_page = page("a", summary={"bytesTotal": 1})
    large_page = page("b", summary={"bytesTotal": 102_400})
    deliver(
        live.page_weight_histogram,
        STAGED_PAGES,
        [small_page, page("c")],
        [small_page, large_page],
    )
    bins_df = store.read(live.LIVE_WEIGHT_HISTOGRAM).where("lens = 'all'")
    assert collect_sorted_values(bins_df, "bin", "volume", "cdf") == [
        (None, 1, 0.25),
        (0, 2, 0.75),
        (100, 1, 1.0),
    ]


@pytest.mark.parametrize("divided", [False, True], ids=["one_file", "divided_by_date"])
def test_replay_emits_all_rows_across_multiple_batches(
    spark, sample_data, tmp_path, divided
):
    input_dir = sample_data / "sf0.001"
    pages_df = spark.read.parquet(str(input_dir / "staged_pages.parquet"))
    if divided:
        input_dir = tmp_path
        pages_df.write.partitionBy("date").parquet(
            str(input_dir / "staged_pages.parquet")
        )
    batches = []
    writer = (
        replay_as_stream(Inputs(spark, str(input_dir)), STAGED_PAGES, Scratch(spark))
        .open()
        .writeStream
    )
    writer.foreachBatch(
        lambda batch_df, _: batches.append(
            collect_sorted_values(batch_df, "date", "page")
        )
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(Path(tmp_path, "progress"))
    ).awaitTermination()
    assert len(batches) >= 3
    assert sorted(row for batch in batches for row in batch) == collect_sorted_values(
        pages_df, "date", "page"
    )
