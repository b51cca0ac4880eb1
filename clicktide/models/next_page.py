"""Predict the next page a visitor will open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, sqrt, struct, when

from clicktide.analytics.journeys import with_page_transitions
from clicktide.functions.urls import page_path
from clicktide.operators.joins import lookup_join
from clicktide.operators.ranking import rank
from clicktide.sources.scratch import materialize

# Minimum lead over the runner-up, in standard deviations, to use the second-order prediction.
_MIN_COUNT_MARGIN = 2


def predict_next_pages(clicks_df: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return `actual_path` and `predicted_path` for each page transition at or after `cutoff_ms`.

    The model is a Markov chain with back-off, trained on transitions that ended before the cutoff.
    It predicts the most frequent successor of the last two paths if that clearly leads the
    runner-up. Otherwise it backs off to the most frequent successor of the last path, and then to
    the most frequent successor overall.
    """
    transitions_df = with_page_transitions(clicks_df, page_path()).filter(
        col("next_page").isNotNull()
    )
    counts_df = materialize(
        transitions_df.filter(col("ts_ms") + col("stay_ms") < cutoff_ms)
        .groupBy("previous_page", "page", "next_page")
        .count()
    )

    def count_successors(*context_columns: str) -> DataFrame:
        return counts_df.groupBy(*context_columns, "next_page").agg(
            F.sum("count").alias("count")
        )

    is_first = col("pos") == 1
    count = col("count")
    margin = F.sum(when(is_first, count).otherwise(-count)) / sqrt(F.sum(count))
    second_order_df = (
        rank(counts_df, ["previous_page", "page"], "count", ["next_page"], top=2)
        .groupBy("previous_page", "page")
        .agg(min_by("next_page", "pos").alias("after_two"), margin.alias("lead"))
        .filter(col("lead") >= _MIN_COUNT_MARGIN)
    )
    first_order_df = rank(
        count_successors("page"), ["page"], "count", ["next_page"], top=1
    )
    first_order_df = first_order_df.select("page", col("next_page").alias("after_one"))
    fallback_page = (
        count_successors()
        .agg(min_by("next_page", struct(-count, "next_page")))
        .first()[0]
    )

    predictions_df = transitions_df.filter(col("ts_ms") >= cutoff_ms)
    predictions_df = lookup_join(
        predictions_df, second_order_df, ["previous_page", "page"], "left"
    )
    return lookup_join(predictions_df, first_order_df, ["page"], "left").select(
        "seq",
        col("page").alias("from_path"),
        col("next_page").alias("actual_path"),
        coalesce("after_two", "after_one", lit(fallback_page)).alias("predicted_path"),
    )
