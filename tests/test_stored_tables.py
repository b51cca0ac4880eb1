"""Tests for sources, sinks and table maintenance batch jobs: reruns, partial runs and failures."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import orc
from pyspark.sql.functions import col, expr

from clicktide.functions.clock import DAY, EPOCH, HOUR
from clicktide.jobs import archive, ingest, tables
from clicktide.plans.common import replay
from clicktide.sources import scratch
from clicktide.sources.feeds import (
    CLICK_MESSAGES,
    LEDGER_LINES,
    PAGE_VIEWS,
    PAYMENTS,
    MissingColumnsError,
)
from clicktide.sources.files import SharedPath
from clicktide.sources.sinks import SinkBatch, Sink
from clicktide.sources.versioned import (
    RETAINED_VERSIONS,
    DatePartitionedTable,
    VersionedTable,
)
from tests.compare import assert_rows_equal, collect_tuples
from tests.shop import PAYLOADS, to_arrow_table, clicks, make_shop_dataset


def write_click_file(directory, *rows, first_seq=0) -> str:
    return make_shop_dataset(
        directory, page_views=clicks(*rows, first_seq=first_seq)
    ).path(PAGE_VIEWS)


def test_error_lists_missing_columns(spark, awkward):
    for read in (PAGE_VIEWS.read, PAGE_VIEWS.stream):
        with pytest.raises(MissingColumnsError, match="lacks user_name, url"):
            read(spark, awkward.path(PAYMENTS))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_error_lists_columns_missing_from_single_file(spark, tmp_path, file_format):
    write = {"parquet": pq.write_table, "orc": orc.write_table}[file_format]
    full_table = to_arrow_table(PAGE_VIEWS, clicks(("ada", None, None)))
    for name, table in (
        ("a", full_table),
        ("b", full_table.drop_columns(["url", "ts_ms"])),
        ("c", full_table),
    ):
        write(table, f"{tmp_path}/{name}.{file_format}")
    with pytest.raises(MissingColumnsError, match="lacks url, ts_ms"):
        ingest.ingest_clicks(spark, str(tmp_path), f"{tmp_path}/_out", file_format)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_feed_reads_each_file_format(spark, tmp_path, file_format):
    rows = clicks(("zoë, k", "/a?b=1", 5), (None, "/b", None))
    writer = spark.createDataFrame(rows, PAGE_VIEWS.schema).write.option("header", True)
    writer.save(f"{tmp_path}/feed", file_format)
    assert_rows_equal(PAGE_VIEWS.read(spark, f"{tmp_path}/feed", file_format), rows)
    remapped_feed = PAGE_VIEWS.only("ts_ms", "url").stored_as(
        {"ts_ms": "seq", "url": "link"}
    )
    remapped_df = remapped_feed.requiring("ts_ms").read(
        spark, f"{tmp_path}/feed", file_format
    )
    assert_rows_equal(remapped_df, [(0, None), (1, None)])


def test_sink_batch_writes_are_idempotent(spark, tmp_path, capsys):
    sink = Sink(spark, str(tmp_path), "numbers", "id bigint")
    assert_rows_equal(sink.read(), [])
    for batch_id in (0, 1, 1):
        sink.put(spark.range(batch_id, batch_id + 1), SinkBatch(batch_id, started_ms=0))
    assert_rows_equal(sink.read_labelled(), [("numbers", 0), ("numbers", 1)])
    Sink(spark, str(tmp_path), "shown", "id bigint", "console").put(
        spark.range(2500), SinkBatch(0, 0)
    )
    assert capsys.readouterr().out.splitlines() == [f"|shown|{n}|" for n in range(2500)]


def test_sink_partitions_batches_by_utc_day_and_hour(spark, tmp_path):
    sink = Sink(spark, str(tmp_path), "numbers", "id bigint")
    for batch_id, started_ms in enumerate((DAY - 1, DAY, DAY + HOUR)):
        sink.put(spark.range(batch_id, batch_id + 1), SinkBatch(batch_id, started_ms))
    written_df = spark.read.parquet(sink.path).select(
        "id", "written_day", "written_hour"
    )
    assert_rows_equal(
        written_df, [(0, EPOCH, 23), (1, date(1970, 1, 2), 0), (2, date(1970, 1, 2), 1)]
    )


def test_click_ingestion_is_incremental_and_idempotent(spark, tmp_path):
    first_path = write_click_file(
        tmp_path / "1", ("ada", "/a", DAY - 1), ("ada", "/a", None)
    )
    second_path = write_click_file(
        tmp_path / "2", ("bob", "/b", 5), ("bob", "/b", DAY), first_seq=2
    )
    for source in (first_path, second_path, first_path):
        clicks_df = ingest.ingest_clicks(spark, source, f"{tmp_path}/out")
    expected = [(0, date(1970, 1, 1)), (2, date(1970, 1, 1)), (3, date(1970, 1, 2))]
    assert_rows_equal(clicks_df.select("seq", "click_day"), expected)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), [(1, "ada", "/a", None, 0)]
    )


def test_ledger_reload_after_partial_upload_matches_single_load(
    spark, awkward, tmp_path
):
    lines = [tuple(line.values()) for line in awkward.rows(LEDGER_LINES)]
    partial_path = make_shop_dataset(tmp_path / "part", ledger_lines=lines[:12]).path(
        LEDGER_LINES
    )
    full_path = awkward.path(LEDGER_LINES)
    for source in (partial_path, full_path, full_path):
        loaded_df = ingest.ingest_ledgers(spark, source, f"{tmp_path}/out")
    assert_rows_equal(
        loaded_df,
        collect_tuples(ingest.ingest_ledgers(spark, full_path, f"{tmp_path}/once")),
    )


def test_quarantine_stores_rejected_records_verbatim(spark, awkward, tmp_path):
    verdicts_df = ingest.ingest_ledgers(
        spark, awkward.path(LEDGER_LINES), f"{tmp_path}/ledgers"
    )
    lines = {
        (row["file_name"], row["line_no"]): row["line"]
        for row in awkward.rows(LEDGER_LINES)
    }
    rejected_keys = collect_tuples(
        verdicts_df.filter("verdict != 'ok'").select("file_name", "line_no")
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/ledgers/quarantine").drop(
        "feed", "verdict"
    )
    assert_rows_equal(quarantine_df, [(*key, lines[key]) for key in rejected_keys])

    job = ingest.ingest_click_messages
    output = f"{tmp_path}/messages"
    verdicts_df = replay(job, spark, str(awkward), CLICK_MESSAGES, output=output)
    rejected_ids = collect_tuples(
        verdicts_df.filter("verdict != 'ok'").select("msg_id")
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine").select(
        "msg_id", "payload"
    )
    assert_rows_equal(
        quarantine_df, [(msg_id, PAYLOADS[msg_id]) for (msg_id,) in rejected_ids]
    )
    assert rejected_keys and rejected_ids


def test_backfill_overwrites_only_requested_date_range(spark, tmp_path):
    def backfill(name, timestamps, **date_range):
        source = write_click_file(
            tmp_path / name, *[("ada", "/a", ms) for ms in timestamps]
        )
        return tables.backfill_reports(
            spark, source, f"{tmp_path}/out", ["user_sliding"], **date_range
        )

    def read_daily_click_totals():
        table = tables.report_table(spark, f"{tmp_path}/out", "user_sliding")
        return table.read().groupBy("report_day").sum("clicks")

    second_day = date(1970, 1, 2)
    backfill("old", [50_000, DAY + 50_000])
    totals_df = backfill(
        "new", [DAY + 90_000] * 3 + [2 * DAY], first_day=second_day, last_day=second_day
    )
    assert_rows_equal(totals_df, [("user_sliding", second_day, 3, 7)])
    assert_rows_equal(read_daily_click_totals(), [(EPOCH, 2), (second_day, 7)])
    assert_rows_equal(
        backfill("emptied", [50_000], first_day=second_day, last_day=second_day), []
    )
    assert_rows_equal(read_daily_click_totals(), [(EPOCH, 2)])
    with pytest.raises(ValueError, match="choose reports"):
        tables.backfill_reports(spark, "unused", "unused", ["no such report"])


def test_failed_write_or_commit_leaves_partitions_unchanged(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return DatePartitionedTable(spark, str(tmp_path), "id bigint, day date", "day")

    def interrupt(*_):
        raise KeyboardInterrupt

    df = spark.range(4).selectExpr("id", "date_from_unix_date(int(id % 2)) AS day")
    open_table().replace_days(df, date.min, date.max)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        open_table().replace_days(
            df.withColumn("id", expr("9 div id")), date.min, date.max
        )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SharedPath, "publish_text", interrupt)
        open_table().replace_days(df.filter("id = 0"), date.min, date.max)
    assert_rows_equal(open_table().read(), collect_tuples(df))


def test_merge_rewrites_only_affected_hourly_partition(spark, tmp_path):
    first_path = write_click_file(
        tmp_path / "1", *[("ada", "/a", hour * HOUR) for hour in range(3)]
    )
    late_path = write_click_file(tmp_path / "2", ("bob", "/a", HOUR), first_seq=3)
    files_before = set(
        tables.merge_click_load(spark, first_path, f"{tmp_path}/out", 0).inputFiles()
    )
    files_after = set(
        tables.merge_click_load(spark, late_path, f"{tmp_path}/out", 1).inputFiles()
    )
    assert len(files_before & files_after) == 2 and len(files_after) == 3
    with pytest.raises(ValueError, match="stored in periods"):
        tables.merge_click_load(spark, late_path, f"{tmp_path}/out", 2, part_ms=60_000)


def test_purge_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    rows = [("bot", "/a", 1), ("Bot", "/a", 2), (None, "/a", 3), ("ada", "/a", 4)]
    rows += [("bot", "/a", DAY), ("eve", "/a", 2 * DAY)]
    output = f"{tmp_path}/out"
    original_replace_parts = VersionedTable.replace_parts
    archive.archive_clicks(spark, write_click_file(tmp_path / "in", *rows), output)

    def purge(*user_names):
        pq.write_table(pa.table({"user_name": list(user_names)}), tmp_path / "names")
        return archive.purge_visitors(spark, f"{tmp_path}/names", output)

    def interrupt_after_commit(*args, **kwargs):
        original_replace_parts(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedTable, "replace_parts", interrupt_after_commit)
        purge("bot", None, "bot")
    purge("bot", None, "bot")
    restated_df = purge("ada")
    assert_rows_equal(
        restated_df.select("start_ms", "pv", "uv"), [(0, 2, 2), (2 * DAY, 1, 1)]
    )
    assert_rows_equal(
        archive.ClickArchive(spark, output).clicks.read().select("seq"),
        [(1,), (2,), (5,)],
    )
    assert set(purge("ada", "bot").inputFiles()) == set(restated_df.inputFiles())


def test_window_traffic_recovers_from_interrupted_merge(spark, tmp_path, monkeypatch):
    first_path = write_click_file(tmp_path / "1", ("ada", "/a", 1), (None, "/a", DAY))
    late_path = write_click_file(
        tmp_path / "2", ("ada", "/a", 2), ("bob", "/a", 3), first_seq=2
    )
    output = f"{tmp_path}/out"
    original_replace_parts = VersionedTable.replace_parts
    tables.merge_click_load(spark, first_path, output, 0)
    (tmp_path / "1" / "page_views.parquet").unlink()

    def interrupt_after_commit(*args):
        original_replace_parts(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedTable, "replace_parts", interrupt_after_commit)
        tables.merge_click_load(spark, late_path, output, 1)
    for _ in range(2):
        merged_df = tables.merge_click_load(spark, late_path, output, 1)
        assert_rows_equal(merged_df.drop("end_ms"), [(0, 3, 2, 3), (DAY, 1, 1, 1)])


def test_versions_must_increase_and_superseded_files_are_deleted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint", part=col("id") % 2)
    table.replace_parts(0, spark.range(2))
    last_version = 2 * (RETAINED_VERSIONS + 2)
    for version in range(2, last_version + 1, 2):
        table.replace_parts(version, spark.range(version, version + 1))
    assert_rows_equal(table.read(), [(1,), (last_version,)])
    assert_rows_equal(table.read(before=last_version, parts={0}), [(last_version - 2,)])
    assert len(list((tmp_path / "data").iterdir())) == RETAINED_VERSIONS + 1
    assert len(list((tmp_path / "versions").glob("[0-9]*"))) == RETAINED_VERSIONS
    with pytest.raises(ValueError, match="comes after"):
        table.replace_all(3, spark.range(1))


def test_orphaned_directories_from_earlier_runs_are_listed_but_not_deleted(
    spark, tmp_path, capsys
):
    for version in range(RETAINED_VERSIONS + 3):
        table = VersionedTable(spark, str(tmp_path), "id bigint", part=col("id"))
        table.replace_parts(version, spark.range(0, 1 if version else 2, 1, 1))
    tables.list_unused_folders(spark, str(tmp_path))
    orphaned_dirs = sorted(map(str, tmp_path.glob("data/v[12]-*")))
    assert (
        capsys.readouterr().out.splitlines() == orphaned_dirs
        and len(orphaned_dirs) == 2
    )


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        (path,) = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
        assert scratch._shared_root(spark).removeprefix("file:") in path
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch._shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
