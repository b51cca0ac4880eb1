"""Tests that the README's examples and command tables are up to date."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame

from clicktide.cli import JOBS

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_is_listed():
    commands = [job.__name__.replace("_", "-") for job in JOBS]
    assert [command for command in commands if f"`{command}`" not in README] == []


def test_python_example_runs(spark, awkward):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    namespace = {"spark": spark, "data_dir": str(awkward)}
    exec(example, namespace)
    results = [value for value in namespace.values() if isinstance(value, DataFrame)]
    assert len(results) == 7 and all(result.collect() for result in results)
