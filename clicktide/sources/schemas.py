"""Helpers for schemas declared as a StructType or a DDL string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


def as_schema(schema: StructType | str) -> StructType:
    """Return `schema` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast the columns of `schema`, in schema order. A missing column is an error."""
    return df.select(
        *[col(field.name).cast(field.dataType) for field in as_schema(schema)]
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognises as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in as_schema(schema)
    ]
    return spark.range(1).select(*null_columns).limit(0)
