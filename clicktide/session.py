"""Spark sessions and scoped settings."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of each column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# For sessions that checkpoint to local disk, where Spark's default file rename spawns several
# subprocesses and Hadoop already checksums every file.
LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_ITERATIVE_CONF = {
    # Let identical iterations reuse the same generated class.
    "spark.sql.codegen.useIdInClassName": "false",
    # Each iteration fans a few rows out over many edges, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def build_session(
    app_name: str = "clicktide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=_SESSION_CONF)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous session config on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def iterative(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to run with config defaults tuned for iterative joins.

    The function's first argument must be a DataFrame.
    """

    @wraps(function)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        with scoped_settings(
            df.sparkSession, filter_unset_settings(df.sparkSession, _ITERATIVE_CONF)
        ):
            return function(df, *args, **kwargs)

    return wrapper
