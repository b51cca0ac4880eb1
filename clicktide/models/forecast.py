"""Seasonal forecasting of hourly page views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from clicktide.functions.clock import DAY, HOUR, floor_to
from clicktide.operators.joins import union_by_name

_WEEK = 7 * DAY


def hourly_forecast(
    clicks_df: DataFrame,
    cutoff_ms: int,
    horizon_hours: int = 72,
    half_life_days: float = 14,
) -> DataFrame:
    """Forecast hourly page views for `horizon_hours` from `cutoff_ms`, using all earlier clicks.

    `forecast_pv` is the recency-weighted mean for that hour of the day, multiplied by a day-of-week
    factor that is shrunk towards 1 when there are few weeks of history. Days with no traffic are
    treated as missing rather than zero. After the first aggregation, there is one row per hour of
    each observed day. `actual_pv` is the observed count for each forecast hour.
    """
    if cutoff_ms % HOUR:
        raise ValueError(f"the cut must be a whole hour, got {cutoff_ms}")
    end_ms = cutoff_ms + horizon_hours * HOUR
    start = col("start_ms")
    pv = col("pv")
    hour = floor_to("ts_ms", HOUR).alias("hour")
    day = floor_to("hour", DAY)
    observed_df = clicks_df.filter(col("ts_ms") < end_ms).groupBy(hour).count()
    full_days_df = observed_df.withColumn(
        "start_ms", explode(sequence(day, day + DAY - HOUR, lit(HOUR)))
    )
    horizon_df = clicks_df.sparkSession.range(cutoff_ms, end_ms, HOUR, 1).toDF(
        "start_ms"
    )
    counts_df = (
        union_by_name(horizon_df, full_days_df.filter(start < end_ms))
        .groupBy("start_ms")
        .agg(F.sum(when(start == col("hour"), col("count")).otherwise(0)).alias("pv"))
    )

    hour_window = Window.partitionBy(pmod(start, lit(DAY)))
    weekday_window = Window.partitionBy(pmod(floor_to(start, DAY), lit(_WEEK)))
    is_history = start < cutoff_ms
    weight, baseline = col("weight"), col("usual")
    # Measure age from the latest observation so weights do not underflow to zero for old history.
    age = F.max(when(is_history, start)).over(hour_window) - start
    decay = F.pow(0.5, age / (half_life_days * DAY))

    hour_mean = try_divide(*[F.sum(v).over(hour_window) for v in (weight * pv, weight)])
    weekday_ratio = try_divide(
        *[F.sum(weight * v).over(weekday_window) for v in (pv, baseline)]
    )
    num_weeks = count(weight).over(weekday_window) / 24
    weekday_factor = 1 + zeroifnull(weekday_ratio - 1) * num_weeks / (num_weeks + 0.5)
    return (
        counts_df.withColumn("weight", when(is_history, decay))
        .withColumn("usual", zeroifnull(hour_mean))
        .select(
            "start_ms",
            pv.alias("actual_pv"),
            (baseline * weekday_factor).alias("forecast_pv"),
        )
        .filter(~is_history)
    )
