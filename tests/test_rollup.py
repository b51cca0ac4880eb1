"""Tests for the traffic rollup on large inputs."""

from __future__ import annotations

from clicktide.analytics.traffic import rollup_traffic
from tests.costs import generate_clicks, max_shuffle_partitions


def test_shuffle_partitions_scale_linearly_with_input_size(spark):
    base_partitions, scaled_partitions = (
        max_shuffle_partitions(rollup_traffic(generate_clicks(spark, n)))
        for n in (5 * 10**7, 5 * 10**8)
    )
    assert scaled_partitions == 10 * base_partitions
