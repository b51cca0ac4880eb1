"""Ranks and exact percentiles within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, when, zeroifnull

from clicktide.operators.joins import lookup_join
from clicktide.operators.ordered import count_before, scan, sum_after, sum_before
from clicktide.sources.scratch import materialize

_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def rank(
    rows: DataFrame,
    group_columns: Sequence[str],
    score_column: str,
    tiebreakers: Sequence[str],
    top: int | None = None,
) -> DataFrame:
    """Add a 1-based `pos` per group, by `score_column` descending, then `tiebreakers` ascending, nulls first.

    If `top` is set, keep only that many rows per group. Spark applies a small limit in each task
    before the shuffle; a large or unlimited ranking uses a scan that splits skewed groups.
    """
    if top is not None and top <= int(rows.sparkSession.conf.get(_GROUP_LIMIT_KEY)):
        rank_window = Window.partitionBy(*group_columns).orderBy(
            desc(score_column), *tiebreakers
        )
        top_df = rows.withColumn("pos", row_number().over(rank_window)).filter(
            col("pos") <= top
        )
        return top_df.withColumn("pos", col("pos").cast("bigint"))
    ranked_df = scan(
        rows.withColumn("_negated", -col(score_column)),
        group_columns,
        ["_negated", *tiebreakers],
        pos=count_before(),
    )
    ranked_df = ranked_df.drop("_negated").withColumn("pos", col("pos") + 1)
    return ranked_df if top is None else ranked_df.filter(col("pos") <= top)


def top_n_by_rank(
    counts_df: DataFrame, group_columns: Sequence[str], count_column: str, max_rank: int
) -> DataFrame:
    """Return rows whose `place` (1 plus the number of rows with a higher count) is at most `max_rank`.

    Ranks are computed per group on a histogram of the counts, which has at most sqrt(2n) rows when
    the counts sum to n. Tied rows are never shuffled to a single task, however many there are.
    """
    higher_counts_window = (
        Window.partitionBy(*group_columns)
        .orderBy(desc(count_column))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    top_ranks_df = (
        counts_df.groupBy(*group_columns, count_column)
        .agg(count("*").alias("_tied"))
        .select(
            *group_columns,
            count_column,
            (zeroifnull(F.sum("_tied").over(higher_counts_window)) + 1).alias("place"),
        )
        .filter(col("place") <= max_rank)
    )
    return lookup_join(counts_df, top_ranks_df, [*group_columns, count_column])


def exact_percentiles(
    rows: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    *aggregates: Column,
) -> DataFrame:
    """Compute exact percentiles per group: the smallest value with at least p% of rows at or below it.

    `percentiles` maps output column names to integer percentages. They are computed on a histogram
    with the columns `value_column` and `frequency`, over which any extra `aggregates` also run.
    """
    histogram_df = materialize(
        rows.groupBy(*group_columns, value_column).agg(count("*").alias("frequency"))
    )
    cumulative_df = scan(
        histogram_df,
        group_columns,
        [value_column],
        _below=sum_before("frequency"),
        _above=sum_after("frequency"),
    )
    cumulative_count = col("_below") + col("frequency")
    total_count = cumulative_count + col("_above")
    percentile_columns = [
        F.min(
            when(cumulative_count * 100 >= total_count * percent, col(value_column))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative_df.groupBy(*group_columns).agg(*percentile_columns, *aggregates)
