"""Classify users as robots or humans from their click behaviour, training on labelled accounts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    crc32,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
    zeroifnull,
)

from clicktide.analytics.journeys import CLICK_ORDER, SESSION_GAP_MS
from clicktide.functions.clock import DAY, HOUR, MINUTE, SECOND
from clicktide.functions.urls import PAGE_KINDS, is_page_kind
from clicktide.operators.ordered import max_before, scan
from clicktide.sources.scratch import materialize

# One in this many labelled users is held out for testing, based on the CRC-32 of the user name.
HOLDOUT_MODULUS = 5
_CLICK_GAP_THRESHOLDS_MS = (
    300,
    SECOND,
    3 * SECOND,
    10 * SECOND,
    MINUTE,
    SESSION_GAP_MS,
)


def score_robots(clicks: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each named user's robot `score` from 0 to 1, `is_robot` label and `data_split`.

    A user is labelled a robot if any of their labels is true. A logistic regression is fitted on
    the 'train' split only. Unless that split contains both classes, all users get the same score.
    """
    is_held_out = crc32(col("user_name").cast("binary")) % HOLDOUT_MODULUS == 0
    split = when(col("is_robot").isNull(), "unlabelled").when(is_held_out, "test")
    user_labels = labels.groupBy("user_name").agg(bool_or("is_robot").alias("is_robot"))
    users = materialize(
        extract_click_features(clicks).join(user_labels, "user_name", "left")
    ).withColumns(
        {
            "data_split": split.otherwise("train"),
            "features": array_to_vector(col("habits")),
        }
    )
    train_df = users.filter(col("data_split") == "train").select(
        "features", col("is_robot").cast("double").alias("label")
    )
    num_labelled, num_robots = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < num_robots < num_labelled:
        users = (
            LogisticRegression(regParam=0.01, tol=1e-5).fit(train_df).transform(users)
        )
        score = vector_to_array(col("probability"))[1]
    else:
        score = lit((num_robots + 1) / (num_labelled + 2))
    return users.select(
        "user_name", "is_robot", "data_split", F.round(score, 6).alias("score")
    )


def extract_click_features(clicks: DataFrame) -> DataFrame:
    """Build each user's feature array `habits`: volume, click gaps, time of day and page mix."""
    user_clicks = clicks.filter(col("user_name").isNotNull()).select(
        "user_name",
        *CLICK_ORDER,
        *[is_page_kind(kind).alias(kind) for kind in PAGE_KINDS],
    )
    gap = col("ts_ms") - col("previous_ms")
    log_gap = when(gap <= SESSION_GAP_MS, log1p(gap))
    indicators = [
        *[gap <= threshold_ms for threshold_ms in _CLICK_GAP_THRESHOLDS_MS],
        *[col(kind) for kind in PAGE_KINDS],
        col("ts_ms") % DAY < 6 * HOUR,
    ]
    features = [
        log(count("*")),
        log1p(count_if(gap > SESSION_GAP_MS)),
        avg(log_gap),
        stddev_pop(log_gap),
        *[avg(indicator.cast("int")) for indicator in indicators],
    ]
    return (
        scan(user_clicks, ["user_name"], CLICK_ORDER, previous_ms=max_before("ts_ms"))
        .groupBy("user_name")
        .agg(array(*map(zeroifnull, features)).alias("habits"))
    )
