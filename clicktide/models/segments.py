"""Cluster visitors by the kinds of pages they click."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from clicktide.analytics.journeys import filter_attributable_clicks
from clicktide.functions.urls import PAGE_KINDS, is_page_kind
from clicktide.sources.scratch import materialize


def segment_visitors(
    clicks: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return each user's `clicks` and `segment`, using k-means on click shares per page kind."""
    shares = [avg(is_page_kind(kind).cast("int")) for kind in PAGE_KINDS]
    profiles = materialize(
        filter_attributable_clicks(clicks)
        .filter(col("url").isNotNull())
        .groupBy("user_name")
        .agg(count("*").alias("clicks"), array(*shares).alias("profile"))
    )
    # Spark's k-means requires k >= 2 and at least k distinct points.
    num_segments = profiles.select("profile").distinct().limit(num_segments).count()
    if num_segments < 2:
        predictions = profiles.withColumn("prediction", lit(0))
    else:
        features_df = profiles.withColumn("features", array_to_vector(col("profile")))
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(
            features_df
        )
        predictions = model.transform(features_df)
    segment = col("prediction").cast("bigint").alias("segment")
    return predictions.select("user_name", "clicks", segment)
