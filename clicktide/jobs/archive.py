"""Archive clicks and their traffic metrics, with support for purging visitors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicktide.analytics.traffic import views_and_visitors
from clicktide.functions.clock import DAY, day_start_ms, utc_day
from clicktide.operators.joins import lookup_join
from clicktide.sources.feeds import PAGE_VIEWS, VISITOR_LABELS
from clicktide.sources.scratch import materialize, scratch_scope
from clicktide.sources.versioned import DatePartitionedTable

_TRAFFIC_COLUMNS = (
    "start_ms bigint, end_ms bigint, pv bigint, uv bigint, pv_per_uv double"
)


class ClickArchive:
    """Two date-partitioned tables: timestamped `clicks` and per-window `traffic` metrics."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.clicks = DatePartitionedTable(
            spark, f"{path}/clicks", f"{PAGE_VIEWS.schema}, day date", "day"
        )
        self.traffic = DatePartitionedTable(
            spark, f"{path}/traffic", f"{_TRAFFIC_COLUMNS}, day date", "day"
        )

    def store(
        self, clicks: DataFrame, first_day: date = date.min, last_day: date = date.max
    ) -> None:
        """Overwrite the partitions in the given date range in both tables."""
        in_range = col("ts_ms").between(
            day_start_ms(first_day), day_start_ms(last_day) + DAY - 1
        )
        clicks = clicks.filter(in_range).withColumn("day", utc_day("ts_ms"))
        self.clicks.replace_days(clicks, first_day, last_day)
        self.traffic.replace_days(_aggregate_traffic(clicks), first_day, last_day)

    def purge(self, names: DataFrame) -> None:
        """Delete clicks for each non-null `user_name` in `names` and recompute the affected days.

        Traffic metrics are rewritten first. Until the clicks are deleted, a retry still finds them
        and repeats both writes, so rerunning an interrupted purge leaves the tables consistent.
        """
        with scratch_scope(names.sparkSession):
            names = materialize(names.select("user_name").dropna().distinct())
            clicks_to_delete = lookup_join(
                self.clicks.read(), names, ["user_name"], "left_semi"
            )
            if days := self.clicks.parts_of(clicks_to_delete):
                retained = lookup_join(
                    self.clicks.read(parts=days), names, ["user_name"], "left_anti"
                )
                for table, df in (
                    (self.traffic, _aggregate_traffic(retained)),
                    (self.clicks, retained),
                ):
                    table.replace_parts(table.next_version(), df, emptied=days)


def archive_clicks(
    spark: SparkSession,
    source: str,
    output: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Archive the clicks in a date range along with their per-window traffic metrics."""
    archive = ClickArchive(spark, output)
    archive.store(PAGE_VIEWS.read(spark, source), first_day, last_day)
    return archive.traffic.read()


def purge_visitors(spark: SparkSession, names: str, output: str) -> DataFrame:
    """Delete the visitors in the `names` table from an archive and recompute its traffic."""
    archive = ClickArchive(spark, output)
    archive.purge(VISITOR_LABELS.only("user_name").read(spark, names))
    return archive.traffic.read()


def _aggregate_traffic(clicks: DataFrame) -> DataFrame:
    return views_and_visitors(clicks).withColumn("day", utc_day("start_ms"))
