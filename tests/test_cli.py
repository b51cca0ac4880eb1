"""Tests for the command-line interface."""

from __future__ import annotations

import tempfile
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clicktide.cli import JOBS, main
from clicktide.jobs.tables import report_table
from clicktide.sources.feeds import PAGE_VIEWS
from tests.compare import assert_rows_equal
from tests.shop import clicks, make_shop_dataset


@pytest.fixture
def small_shop(tmp_path):
    return make_shop_dataset(
        tmp_path / "in", page_views=clicks(("ada", "/a", 1), ("ada", "/b", 59_000))
    )


def test_streaming_job_accepts_paths_and_parameters(spark, small_shop, tmp_path):
    path_args = f"--source {small_shop.path(PAGE_VIEWS)} --output {tmp_path}/o --restart {tmp_path}/r"
    main(
        f"count-user-clicks {path_args} --until end-of-input --windows 60000".split(),
        spark,
    )
    output_df = spark.read.parquet(f"{tmp_path}/o/count-click")
    assert_rows_equal(output_df, [("count-click", 0, 60_000, "ada", 2)])


def test_batch_job_accepts_list_and_date_arguments(spark, small_shop, tmp_path):
    path_args = f"--source {small_shop.path(PAGE_VIEWS)} --output {tmp_path}/o"
    main(
        f"backfill-reports {path_args} --reports pv_uv --first-day 1970-01-01".split(),
        spark,
    )
    assert [path.name for path in (tmp_path / "o").iterdir()] == ["pv_uv"]
    days = report_table(spark, f"{tmp_path}/o", "pv_uv").read().select("report_day")
    assert_rows_equal(days.distinct(), [(date(1970, 1, 1),)])


@pytest.mark.parametrize(
    ("command", "label", "copies_input"),
    [
        ("count-user-clicks", "count-click", False),
        ("count-recent-user-clicks", "CountAggregate", True),
        ("report-views-per-visitor", "PvAndUv", True),
        ("report-visitors", "uvCount", True),
        ("process-whole-windows", "UVCount", True),
        ("rank-urls", "Top-Three", False),
        ("follow-up-by-event-time", "EventTime", False),
        ("follow-up-by-wall-clock --delay-ms 1", "ProcessingTimeTimer", False),
    ],
)
def test_job_writes_labelled_sinks_from_three_column_feed(
    side_by_side, tmp_path, command, label, copies_input
):
    def check(spark, command, label, copies_input):
        work_dir = tempfile.mkdtemp(dir=tmp_path)
        pq.write_table(
            pa.table({"name": ["ada"], "url": ["/a"], "timeStamp": [7]}),
            f"{work_dir}/in",
        )
        path_args = (
            f"--source {work_dir}/in --output {work_dir}/o --restart {work_dir}/r"
        )
        options = "--until end-of-input --columns user_name=name ts_ms=timeStamp"
        main(f"{command} {path_args} {options}".split(), spark)
        output_df = spark.read.parquet(f"{work_dir}/o/{label}")
        assert_rows_equal(output_df.select("label").distinct(), [(label,)])
        if copies_input:
            input_copy_df = spark.read.parquet(f"{work_dir}/o/input")
            assert_rows_equal(input_copy_df, [("input", None, "ada", "/a", 7, None)])

    side_by_side(check)


def test_named_query_writes_output(spark, small_shop, tmp_path):
    main(
        f"query user_sessions --data-dir {small_shop} --output {tmp_path}/o".split(),
        spark,
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/o"), [("ada", 1, 1, 59_000, "/a", "/b", 2, 2)]
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__.replace("_", "-") in help_text for job in JOBS)
