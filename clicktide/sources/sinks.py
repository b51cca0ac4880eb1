"""Idempotent sinks and write helpers."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from clicktide.functions.clock import DAY, HOUR, day_of
from clicktide.sources.files import SharedPath
from clicktide.sources.schemas import as_schema, conform_to_schema, empty_table

CONSOLE = "console"


@dataclass(frozen=True)
class SinkBatch:
    """Metadata for one write to a sink. A retry has the same `number` and `started_ms`."""

    number: int
    started_ms: int


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read exactly the columns of `schema`, or return an empty table if nothing is written yet."""
    schema = as_schema(schema)
    if not SharedPath(spark, path).names():
        return empty_table(spark, schema)
    return (
        spark.read.format(file_format).schema(schema).load(path).select(*schema.names)
    )


def overwrite_partitions(
    df: DataFrame, path: str, by: Sequence[str], file_format: str = "parquet"
) -> None:
    """Overwrite the partitions present in `df`, leaving all other partitions unchanged.

    Spark stages the files and moves each completed partition into place, so an interrupted run
    leaves no partially written partitions.
    """
    writer = df.write.format(file_format).partitionBy(*by).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").save(path)


def insert_if_absent(
    df: DataFrame, path: str, keys: Sequence[str], by: Sequence[str] = ()
) -> None:
    """Append only rows whose key is not already in the table, making the load idempotent.

    Only existing keys within the input's range on the first key column are read; Parquet
    statistics let Spark skip the rest of the table.
    """
    spark = df.sparkSession
    if SharedPath(spark, path).names():
        min_key, max_key = df.agg(F.min(keys[0]), F.max(keys[0])).first()
        existing_df = read_table(spark, path, df.schema).filter(
            col(keys[0]).between(min_key, max_key)
        )
        df = df.join(existing_df, list(keys), "left_anti").select(*df.columns)
    df.hint("rebalance", *by).write.mode("append").partitionBy(*by).parquet(path)


class Sink:
    """An append-only result table at `output`/`label`, with the label added to each row.

    `file_format` is parquet, orc or json; ``console`` prints every row instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        label: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ) -> None:
        self.label = label
        self.path = f"{output}/{label}"
        self._spark = spark
        self._schema = as_schema(schema)
        self._format = file_format

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        return self.read_labelled().drop("label")

    def read_labelled(self) -> DataFrame:
        """Read all rows written so far, with `label` as the first column."""
        schema = StructType(as_schema("label string").fields + self._schema.fields)
        return read_table(self._spark, self.path, schema, self._format)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream to the sink's files with exactly-once semantics."""
        return (
            self._labelled(df)
            .writeStream.format(self._format)
            .option("path", self.path)
        )

    def put(self, df: DataFrame, batch: SinkBatch) -> None:
        """Write one batch. Writing the same batch again overwrites it.

        Output is partitioned by `written_day` and `written_hour`, from the batch's UTC start time,
        so readers can prune old partitions and retention can drop whole days.
        """
        df = self._labelled(df)
        if self._format == CONSOLE:
            for row in df.toLocalIterator():
                cells = ("NULL" if value is None else str(value) for value in row)
                sys.stdout.write(f"|{'|'.join(cells)}|\n")
        else:
            partition_columns = {
                "written_day": lit(day_of(batch.started_ms).isoformat()),
                "written_hour": lit(batch.started_ms % DAY // HOUR),
                "batch": lit(batch.number),
            }
            overwrite_partitions(
                df.withColumns(partition_columns),
                self.path,
                list(partition_columns),
                self._format,
            )

    def _labelled(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self._schema).select(
            lit(self.label).alias("label"), "*"
        )
