"""Helpers for measuring query cost from Spark physical plans."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from clicktide.sources.scratch import materialize

OperatorMetrics = tuple[str, dict[str, int]]


def generate_clicks(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate `num_rows` synthetic clicks that are cheap to count and to plan queries over."""
    return spark.range(num_rows).selectExpr(
        "string(id) user_name", "string(id) url", "id ts_ms"
    )


def max_shuffle_partitions(df: DataFrame) -> int:
    """Return the largest partition count of any hash shuffle in the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(
        map(int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plan))
    )


def record_operator_metrics(monkeypatch, module) -> list[OperatorMetrics]:
    """Patch `module.materialize` to append each operator's name and metrics to the returned list."""
    operator_metrics: list[OperatorMetrics] = []

    def materialize_and_record(df: DataFrame) -> DataFrame:
        checkpointed_df = df.localCheckpoint()
        operator_metrics.extend(_steps(df._jdf.queryExecution().executedPlan()))
        return materialize(checkpointed_df)

    monkeypatch.setattr(module, "materialize", materialize_and_record)
    return operator_metrics


def _steps(plan) -> Iterator[OperatorMetrics]:
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        yield from _steps(plan.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from _steps(plan.plan())
    else:
        metrics = plan.metrics()
        children = plan.children()
        metric_names = filter(
            metrics.contains, ["numOutputRows", "shuffleRecordsWritten"]
        )
        yield node_name, {name: metrics.apply(name).value() for name in metric_names}
        for i in range(children.size()):
            yield from _steps(children.apply(i))
