"""Default Spark settings for streaming jobs, used unless the session already sets them."""

from __future__ import annotations

from pyspark.sql import SparkSession

from clicktide.session import is_local_mode, filter_unset_settings

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
TRACK_STATE_ROWS_KEY = f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows"

_PREFERRED_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    TRACK_STATE_ROWS_KEY: "false",
    # Merge partial session windows before the shuffle to reduce skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Skip compression because a micro-batch is only cached for seconds.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def preferred_settings(spark: SparkSession) -> dict[str, str]:
    """Return the defaults the session has not set. State is stored on disk regardless of size."""
    settings = dict(_PREFERRED_CONF)
    if is_local_mode(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return filter_unset_settings(spark, settings)
