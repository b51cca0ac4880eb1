"""Estimate the task count for stages that fan out their input rows.

Spark sizes tasks by compressed input bytes, which overloads tasks that explode their rows before
an aggregation. Such stages are partitioned by row count instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

_ROWS_PER_TASK = 500_000


def estimate_num_tasks(rows: DataFrame, fan_out: int = 1) -> int:
    """Count `rows` and return a suitable number of tasks for `fan_out` times as many rows."""
    required_tasks = math.ceil(rows.count() * fan_out / _ROWS_PER_TASK)
    return max(required_tasks, rows.sparkSession.sparkContext.defaultParallelism)
