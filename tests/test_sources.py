"""Tests for input reads, table writes, scratch directories and exports."""

import csv
import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from crawlgauge.functions.dates import EVERY_MONTH
from crawlgauge.operators.frames import create_small_df
from crawlgauge.sources.exports import export_csv, export_json_arrays
from crawlgauge.sources.files import FileSystem
from crawlgauge.sources.inputs import Inputs, SchemaMismatchError
from crawlgauge.sources.report_files import read_report_folder
from crawlgauge.sources.schemas import FIELD_DEVICES, STAGED_CSS, STAGED_PAGES
from crawlgauge.sources.scratch import Scratch, get_checkpoint_dir
from crawlgauge.sources.store import Table
from tests.builders import APRIL, JUNE, MAY, make_df, page, visit
from tests.comparison import collect_sorted_values

COUNTS = Table(
    "counts",
    "name string, date date, n bigint COMMENT 'A number'",
    partition_by=("name", "date"),
)


def counts(spark, *rows):
    return create_small_df(spark, rows, "name string, date date, n int")


def test_reading_monthly_table_requires_month_filter(stage):
    inputs = stage(staged_pages=[page("a", APRIL), page("b", MAY)])
    with pytest.raises(ValueError, match="Name the months"):
        inputs.read(STAGED_PAGES)
    assert collect_sorted_values(inputs.read(STAGED_PAGES, [MAY]), "date") == [MAY]
    assert inputs.dates(STAGED_PAGES) == [APRIL, MAY]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["* EXCEPT (css)"], "css is missing"),
        (["* EXCEPT (rank)", "'1' AS rank"], "rank is string, not bigint"),
    ],
)
def test_read_raises_on_schema_mismatch(spark, tmp_path, columns, complaint):
    make_df(spark, STAGED_CSS, [page("a")]).selectExpr(*columns).write.parquet(
        f"{tmp_path}/staged_css.parquet"
    )
    with pytest.raises(SchemaMismatchError, match=complaint):
        Inputs(spark, str(tmp_path)).read(STAGED_CSS, [MAY])


def test_read_prunes_partitions_to_requested_months(spark, tmp_path):
    rows = [visit("a", APRIL), visit("b"), visit("c", rank=None), visit("d", rank=5000)]
    make_df(spark, FIELD_DEVICES, rows).write.partitionBy("yyyymm").parquet(
        f"{tmp_path}/field_devices.parquet"
    )
    inputs = Inputs(spark, str(tmp_path), max_rank=1000)
    may_df = inputs.read(FIELD_DEVICES, [MAY, JUNE])
    assert collect_sorted_values(may_df, "yyyymm", "origin") == [
        (202505, "https://b.example")
    ]
    assert may_df.columns == FIELD_DEVICES.schema.names
    assert all("yyyymm=202505" in file for file in may_df.inputFiles())
    assert inputs.read(FIELD_DEVICES, [JUNE]).isEmpty()


def test_replace_overwrites_only_target_partitions_and_clears_those_without_new_rows(
    spark, store
):
    special_char_name = "a/b: 50%"
    store.replace(
        COUNTS,
        counts(
            spark,
            (special_char_name, APRIL, 1),
            (special_char_name, MAY, 2),
            (special_char_name, JUNE, 3),
            ("c", MAY, 4),
        ),
    )
    replacement_df = counts(spark, (special_char_name, MAY, 20), ("c", MAY, 40))
    for _ in range(2):
        store.replace(
            COUNTS, replacement_df, name=[special_char_name], date=[MAY, JUNE]
        )
        assert collect_sorted_values(store.read(COUNTS), "name", "date", "n") == [
            (special_char_name, APRIL, 1),
            (special_char_name, MAY, 20),
            ("c", MAY, 4),
        ]
    store.replace(COUNTS, replacement_df, name=[special_char_name], date=EVERY_MONTH)
    assert collect_sorted_values(store.read(COUNTS), "n") == [4, 20]


def test_full_overwrite_drops_existing_partitions(spark, store):
    assert store.read(COUNTS).isEmpty()
    store.replace(COUNTS, counts(spark, ("a", APRIL, 1)))
    assert collect_sorted_values(
        store.publish(COUNTS, counts(spark, ("b", MAY, 2))), "n"
    ) == [2]


def test_failed_write_preserves_existing_partition(spark, store):
    store.replace(COUNTS, counts(spark, ("a", MAY, 1)))
    failing_df = spark.range(2).selectExpr(
        "'a' AS name", "DATE'2025-05-01' AS date", "1 DIV id AS n"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.replace(COUNTS, failing_df, date=[MAY])
    assert collect_sorted_values(store.read(COUNTS), "n") == [1]


def test_append_does_not_commit_orphaned_task_output(spark, store):
    # Task output remains at this path if the application dies before the job commit.
    orphaned_task_dir = f"{store.path(COUNTS)}/_temporary/0/task_1_0001_m_000000"
    counts(spark, ("a", MAY, 1)).write.partitionBy(*COUNTS.partition_by).parquet(
        orphaned_task_dir
    )
    store.append(COUNTS, counts(spark, ("a", MAY, 1)))
    assert collect_sorted_values(store.read(COUNTS), "n") == [1]


def test_written_files_have_declared_types_comments_and_sort_order(spark, store):
    sorted_table = replace(COUNTS, order_by=("n",))
    store.replace(
        sorted_table,
        spark.range(9, 0, -1, 1).selectExpr(
            "'a' AS name", "current_date() AS date", "int(id) AS n"
        ),
    )
    (file,) = Path(store.path(sorted_table)).rglob("*.parquet")
    assert pq.ParquetFile(file).read()["n"].to_pylist() == list(range(1, 10))
    assert spark.read.parquet(str(file)).schema["n"] == sorted_table.schema["n"]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_df = Scratch(spark).keep(spark.range(2), "other")
    with Scratch(spark) as scratch:
        file_uri, *_ = scratch.keep(spark.range(3), "numbers").inputFiles()
        scratch_file = Path(file_uri.removeprefix("file://"))
        assert scratch_file.is_relative_to(checkpoint_dir) and scratch_file.exists()
    assert not scratch_file.exists()
    assert other_df.count() == 2


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_json_export_writes_sorted_array_for_every_path_and_overwrites_existing_files(
    spark, tmp_path
):
    def export_and_read(rows, paths):
        entries_df = create_small_df(spark, rows, "path string, n int").selectExpr(
            "*", "to_json(struct(n)) AS entry"
        )
        export_json_arrays(entries_df.repartition(3), "n DESC", paths, str(tmp_path))
        return {
            str(f.relative_to(tmp_path)): json.loads(f.read_text())
            for f in tmp_path.rglob("[!.]*.*")
        }

    first_export = export_and_read(
        [("a/b.json", n) for n in range(3)] + [("c.json", 5)],
        ["a/b.json", "c.json", "none.json"],
    )
    assert first_export == {
        "a/b.json": [{"n": 2}, {"n": 1}, {"n": 0}],
        "c.json": [{"n": 5}],
        "none.json": [],
    }
    assert export_and_read([], ["a/b.json"]) == {**first_export, "a/b.json": []}
    assert [path.name for path in tmp_path.iterdir() if path.is_dir()] == ["a"]


def test_move_replaces_file_without_in_place_write_when_rename_fails(spark, tmp_path):
    target_path = tmp_path / "public.json"
    source_path = tmp_path / "new.json"
    target_path.write_text("old")
    source_path.write_text("new")
    fs = FileSystem(spark, str(tmp_path))
    local_fs = fs._system
    fs._system = SimpleNamespace(
        mkdirs=local_fs.mkdirs, getUri=local_fs.getUri, rename=lambda src, dst: False
    )
    with target_path.open() as reader:
        fs.move(str(source_path), str(target_path))
        assert (reader.read(), target_path.read_text(), source_path.exists()) == (
            "old",
            "new",
            False,
        )


def test_staging_dir_of_interrupted_export_is_hidden(spark, tmp_path):
    Scratch(spark, parent=str(tmp_path)).keep(spark.range(1), "arrays")
    assert [path.name[0] for path in tmp_path.iterdir()] == ["."]


def test_csv_export_round_trips_through_standard_reader(spark, tmp_path):
    text = ' a "quoted", text'
    export_csv(
        create_small_df(spark, [[text]], "text string").coalesce(1),
        str(tmp_path / "out"),
    )
    (file,) = (tmp_path / "out").glob("*.csv")
    assert list(csv.DictReader(file.read_text().splitlines())) == [{"text": text}]


def test_read_report_folder_returns_paths_and_contents_including_empty_files(
    spark, tmp_path
):
    contents = {
        "reports/a b+é%20.json": "[\n]\n",
        "reports/top1k/2019_01_01/empty.json": "",
    }
    assert read_report_folder(spark, str(tmp_path)).isEmpty()
    for path, content in contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(content)
    assert (
        dict(
            collect_sorted_values(
                read_report_folder(spark, str(tmp_path)), "path", "content"
            )
        )
        == contents
    )
