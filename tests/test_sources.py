import csv
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, right

from tallyhouse.sources import scratch
from tallyhouse.sources.delimited import parse_leniently, read_export, write_export
from tallyhouse.sources.feeds import resolve_file_line_numbers, read_lines
from tallyhouse.sources.scratch import (
    broadcast_if_small,
    frees_scratch,
    materialize,
    get_checkpoint_root,
)
from tallyhouse.sources.store import TableStore
from tests.support import physical_plan, collect_sorted_rows, settings


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        f"{'é' * (line_no % 40)}\r" if line_no % 7 else "" for line_no in range(1, 800)
    ]
    for name in "ab":
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        numbered_df = resolve_file_line_numbers(
            read_lines(spark, str(tmp_path)), "line"
        )
    actual_df = numbered_df.select(right("file_name", lit(1)), "line_no", "line")
    assert collect_sorted_rows(actual_df) == [
        (name, line_no, line)
        for name in "ab"
        for line_no, line in enumerate(lines, start=1)
    ]


def test_read_lines_with_non_utf8_encoding(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("Île\nØ".encode("latin-1"))
    assert collect_sorted_rows(
        read_lines(spark, str(tmp_path), "ISO-8859-1").select("line_no", "line")
    ) == [(1, "Île"), (2, "Ø")]
    assert collect_sorted_rows(
        read_lines(spark, str(tmp_path)).select(F.hex("line"))
    ) == [("EFBFBD",), ("EFBFBD6C65",)]


def test_lenient_parsing_keeps_malformed_lines_and_reports_warnings(spark):
    # The malformed lines are synthetic test data.
    raw_lines = [" 7 |2020-02-29| a\r", "+7|2021-02-29|b|extra", ""]
    rows = [("f", *line) for line in enumerate(raw_lines)]
    lines_df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed_df = parse_leniently(lines_df, "n int, day date, note string", separator="|")
    assert collect_sorted_rows(
        parsed_df.select(
            "n", "day", "note", "load_warning.line_no", "load_warning.defaulted"
        )
    ) == [
        (0, None, "", 2, ["n", "day"]),
        (0, None, "b", 1, ["n", "day"]),
        (7, date(2020, 2, 29), " a\r", None, None),
    ]


def test_export_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        'say "hi", twice',
        "\\",
        "\\N",
        "\\n",
        "\\b",
        "a\r\nb\rc\n",
    ]
    texts += [
        "\\_",
        "\\\\n",
        "\\\n",
        "\n\\",
        "\0",
        "\t",
        "#comment",
        "﻿mark",
        "text",
        "澪🙂",
        "x" * 100_000,
    ]
    rows = [(text, Decimal("-1.50"), text) for text in texts]
    df = spark.createDataFrame(rows, "text string, n decimal(4,2), last string")
    write_export(df, str(tmp_path / "out"))
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path / "out"), df.schema)
    ) == collect_sorted_rows(df)


def test_export_preserves_sort_order_across_part_files_and_never_overwrites(
    spark, tmp_path
):
    df = spark.range(1000).repartition(5).orderBy("id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_export(df, str(tmp_path / "out"))
    files = sorted((tmp_path / "out").glob("part-*"))
    assert len(files) > 1
    ids = [
        int(row["id"])
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert ids == list(range(1000))
    with pytest.raises(AnalysisException, match="already exists"):
        write_export(df, str(tmp_path / "out"))


def test_materialize_writes_to_session_checkpoint_dir(spark):
    root = get_checkpoint_root(spark).removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_files_are_deleted_unless_referenced_by_result_or_caller(spark):
    input_df = materialize(spark.range(4))
    intermediate_dfs = []

    @frees_scratch
    def halve_even_ids(numbers_df):
        intermediate_dfs.append(materialize(numbers_df.filter("id % 2 = 0")))
        intermediate_dfs.append(materialize(intermediate_dfs[0].selectExpr("id DIV 2")))
        return intermediate_dfs[1].distinct()

    assert collect_sorted_rows(halve_even_ids(input_df)) == [(0,), (1,)]
    assert [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (input_df, *intermediate_dfs)
    ] == [True, False, True]


@pytest.mark.parametrize(("row_count", "broadcast"), [(0, True), (5, True), (6, False)])
def test_broadcast_if_small_respects_row_threshold(
    spark, monkeypatch, row_count, broadcast
):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(row_count)), "id"
        )
        assert ("BroadcastHashJoin" in physical_plan(joined_df), joined_df.count()) == (
            broadcast,
            row_count,
        )


def test_checkpoint_dir_is_required_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/shared"}, sparkContext=stub_context
    )
    assert get_checkpoint_root(configured_session) == "hdfs:/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=stub_context))


class TestTableStore:
    def test_replacing_table_from_itself_preserves_reader_snapshot(self, spark, store):
        original_df = store.replace("t", spark.range(3))
        assert collect_sorted_rows(
            store.replace("t", original_df.filter("id > 1"))
        ) == [(2,)]
        assert original_df.count() == 3

    def test_change_is_idempotent_across_store_instances(self, spark, store):
        store.replace("t", spark.range(1))
        store.append("t", spark.range(1, 2), "day_1")
        reopened_store = TableStore(spark, store.folder.path)
        reopened_store.replace("t", reopened_store.read("t"))
        assert collect_sorted_rows(
            reopened_store.append("t", spark.range(1, 2), "day_1")
        ) == [(0,), (1,)]

    def test_read_supports_time_travel_by_change_id(self, spark, store):
        store.replace("t", spark.range(1), "monday")
        store.append("t", spark.range(2), "tuesday")
        store.replace("t", spark.range(7), "wednesday")
        assert [
            store.read("t", change_id).count()
            for change_id in ("monday", "tuesday", store.last_change("t"))
        ] == [1, 3, 7]
        with pytest.raises(LookupError, match="friday"):
            store.read("t", "friday")

    def test_failed_write_leaves_table_unchanged(self, spark, store):
        store.replace("t", spark.range(2))
        failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
            "IF(id = 99, raise_error('stop'), id) AS id"
        )
        with pytest.raises(Exception, match="stop"):
            store.append("t", failing_df, "day_1")
        assert store.read("t").count() == 2
        assert store.append("t", spark.range(100), "day_1").count() == 102

    def test_uncommitted_files_are_ignored(self, spark, store):
        store.replace("t", spark.range(2))
        uncommitted_dir = store.folder.child("t", "00000002-replace-day_1")
        spark.range(50).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(uncommitted_dir)
        assert (store.read("t").count(), store.holds_change("t", "day_1")) == (2, False)
        assert store.replace("t", spark.range(7), "day_1").count() == 7
        assert [Path(path).name for path in store.stale_folders("t")] == [
            "00000001-replace",
            "00000002-replace-day_1",
        ]

    def test_reads_and_writes_do_not_scan_full_version_history(
        self, spark, store, monkeypatch
    ):
        for version in range(1, 3000):
            version_dir = Path(
                store.folder.child("t", f"{version:08d}-replace-batch_{version}")
            )
            version_dir.mkdir(parents=True)
            (version_dir / "_SUCCESS").touch()
        exists_spy = Mock(wraps=store.folder.exists)
        monkeypatch.setattr(store.folder, "exists", exists_spy)
        assert store.replace("t", spark.range(2), "batch_3000").count() == 2
        assert store.holds_change("t", "batch_7")
        assert exists_spy.call_count < 20

    def test_drop_resets_schema_and_change_history(self, spark, store):
        store.replace("t", spark.range(2), "load")
        store.drop("t")
        assert store.tables() == []
        with pytest.raises(LookupError):
            store.read("t")
        assert store.append("t", spark.range(5).toDF("other"), "load").count() == 5

    def test_drop_deletes_only_files_written_by_current_run(self, spark, store):
        previous_run_df = TableStore(spark, store.folder.path).replace(
            "t", spark.range(2)
        )
        store.replace("t", spark.range(3))
        store.drop("t")
        assert {
            path.parent.name for path in Path(store.folder.path).rglob("*.parquet")
        } == {"00000001-replace"}
        assert previous_run_df.count() == 2

    def test_append_rejects_schema_mismatch_and_invalid_change_id(self, spark, store):
        store.replace("t", spark.range(1))
        with pytest.raises(ValueError, match="columns"):
            store.append("t", spark.range(1).selectExpr("string(id)"))
        with pytest.raises(ValueError, match="change id"):
            store.append("t", spark.range(1), "../elsewhere")

    def test_published_table_is_queryable_from_sql(self, spark, store):
        store.publish("published_numbers", spark.range(4))
        assert spark.sql("SELECT sum(id) FROM published_numbers").first()[0] == 6
