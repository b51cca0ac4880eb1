"""Partitioning and salting helpers that balance work across tasks, even with skewed keys."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextvars import copy_context
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, row_number, xxhash64

from clicktide.session import filter_unset_settings, scoped_settings
from clicktide.sources.scratch import materialize, scratch_scope

_SALT_COLUMN = "_salt"
_WRITE_CONF = {
    # Shuffle files are never read again once the table has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage, clean up their shuffle files, and read them back."""
    with scoped_settings(
        rows.sparkSession, filter_unset_settings(rows.sparkSession, _WRITE_CONF)
    ):
        return materialize(rows)


def storing_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and drop its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope(rows.sparkSession):
            return outer_context.run(store, operator(rows, *args, **kwargs))

    return wrapper


def choose_num_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return a partition count that keeps each partition within `partition_size`.

    Uses at least one partition per core, unless that would make the partitions too small.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(16 * total_size / partition_size),
    )
    return max(1, parallelism, math.ceil(total_size / partition_size))


def hash_partition_id(num_partitions: int | Column, *keys: Column | str) -> Column:
    """Return a partition ID that depends only on the keys, so task retries are deterministic."""
    return pmod(xxhash64(*keys), lit(num_partitions))


def with_group_totals(
    rows: DataFrame,
    key: str,
    salt_by: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add per-key aggregates, such as ``size=(F.sum, F.lit(1))``, to rows with a non-null key.

    Each function must be able to merge its own partial results, like sum, min and max. Rows are
    salted by `salt_by` and pre-aggregated, so the final aggregation sees one row per key and salt.
    """
    salted_df = _with_salt(rows, salt_by)
    partials_df = salted_df.groupBy(key, _SALT_COLUMN).agg(
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    totals_df = partials_df.withColumns(
        {
            name: agg_func(name).over(Window.partitionBy(key))
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted_df.join(totals_df, [key, _SALT_COLUMN]).drop(_SALT_COLUMN)


def with_salted_row_number(
    rows: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Add `turn`, a 1-based row number per non-null key, ordered by salt and then `order_by`."""
    salted_df = _with_salt(rows, *order_by)
    salt_window = Window.partitionBy(*keys, _SALT_COLUMN).orderBy(*order_by)
    counts_df = salted_df.groupBy(*keys, _SALT_COLUMN).agg(count("*").alias("turn"))
    salt_offset = F.sum("turn").over(
        Window.partitionBy(*keys).orderBy(_SALT_COLUMN)
    ) - col("turn")
    offset_df = salted_df.join(
        counts_df.withColumn("turn", salt_offset), [*keys, _SALT_COLUMN]
    )
    return offset_df.withColumn(
        "turn", col("turn") + row_number().over(salt_window)
    ).drop(_SALT_COLUMN)


def salted_left_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: list[str], salt_by: str
) -> DataFrame:
    """Left-join a lookup table with unique keys, replicating each row only to the salts in use."""
    salted_df = _with_salt(rows, salt_by)
    replicated_df = (
        salted_df.select(*join_keys, _SALT_COLUMN).distinct().join(lookup_df, join_keys)
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )


def _with_salt(rows: DataFrame, *salt_by: str) -> DataFrame:
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(_SALT_COLUMN, hash_partition_id(num_salts, *salt_by))
