"""Result type for operators that process input incrementally, such as by micro-batch or by day."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class IncrementalResult(NamedTuple):
    """The output of one batch and the state to carry over to the next."""

    results: DataFrame
    carried: DataFrame
