"""Join and union helpers for DataFrames with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def tagged_union(tag_col: str = "side", /, **feeds: DataFrame) -> DataFrame:
    """Union tables or streams with different schemas, recording each row's source in `tag_col`.

    Columns missing from a feed are filled with nulls.
    """
    tagged = [
        feed.select(lit(name).alias(tag_col), "*") for name, feed in feeds.items()
    ]
    return union_by_name(*tagged)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one or a few rows per key, using null-safe equality.

    Adaptive query execution broadcasts `lookup_df` if it is small, and otherwise splits skewed
    partitions. It can only split a join whose two sides come directly from shuffles. A null-safe
    condition ensures this, whereas plain equality would reuse an aggregated side's partitioning.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
