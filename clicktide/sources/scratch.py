"""Intermediate tables on shared storage, where they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from clicktide.session import is_local_mode
from clicktide.sources.files import ManagedPath, SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[str, ManagedPath] = {}
_scope: ContextVar[ManagedPath | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedPath:
    """Return a new folder path, deleted with the enclosing `scratch_scope` or at process exit."""
    return (_scope.get() or _application_folder(spark)).fresh_folder(prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch tables on exit, so they do not accumulate in long-running jobs."""
    folder = create_scratch_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, to truncate lineage and provide size statistics."""
    path = str(create_scratch_folder(df.sparkSession, "table"))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _application_folder(spark: SparkSession) -> ManagedPath:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = SharedPath(spark, _shared_root(spark)).fresh_folder("clicktide")
        _application_folders[app_id] = folder
        atexit.register(_remove_if_reachable, folder)
    return _application_folders[app_id]


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _remove_if_reachable(folder: ManagedPath) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()
