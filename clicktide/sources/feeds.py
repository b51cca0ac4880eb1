"""Input feed definitions with declared schemas and batch and streaming readers."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from clicktide.sources.files import SharedPath
from clicktide.sources.schemas import as_schema

# Formats that embed their schema, so a missing column can be detected without a scan.
_SELF_DESCRIBING_FORMATS = ("parquet", "orc")
# Text formats fail on a row or header that violates the schema instead of reading it as nulls.
_READ_OPTIONS = {
    "csv": {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}
# Per-type defaults that the reader substitutes for a missing column. They never occur in real data
# and fall outside every file's min/max statistics, so filtering on them only reads the footers.
_MISSING_COLUMN_SENTINELS = {
    "bigint": f"{-(2**63) + 1}L",
    "string": "'\U0010ffff\U0010ffffabsent'",
}


class MissingColumnsError(ValueError):
    """Raised when a feed's files are missing columns that its schema requires."""


@dataclass(frozen=True)
class Feed:
    """A named input and its schema. By default, all columns are read and required."""

    name: str
    schema: str
    selected: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    stored_names: tuple[tuple[str, str], ...] = ()

    def only(self, *columns: str) -> Feed:
        """Return a copy of this feed that selects only `columns`."""
        return replace(self, selected=columns)

    def requiring(self, *columns: str) -> Feed:
        """Return a copy that requires only `columns` and reads other missing columns as null."""
        return replace(self, required=columns)

    def stored_as(self, column_mapping: Mapping[str, str]) -> Feed:
        """Return a copy mapping declared to source column names, e.g. ``{"ts_ms": "timeStamp"}``."""
        return replace(self, stored_names=(*self.stored_names, *column_mapping.items()))

    def path_in(self, data_dir: str) -> str:
        """Return this feed's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load this feed's table from `data_dir`."""
        return self.read(spark, self.path_in(data_dir))

    def read(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a file or directory, first validating every file's columns on the executors."""
        reader = spark.read.format(file_format).options(
            **_READ_OPTIONS.get(file_format, {})
        )
        missing_predicates = self._absence_tests(file_format)
        covers_required = missing_predicates.keys() == self._required().keys()
        schema = (
            self._schema()
            if covers_required
            else self._file_schema(spark, path, file_format)
        )
        if missing_predicates:
            source_df = reader.schema(_with_defaults(schema, missing_predicates)).load(
                path
            )
            errors_df = source_df.filter(
                reduce(or_, missing_predicates.values())
            ).select(self._complaint(missing_predicates))
            if error_row := errors_df.first():
                raise MissingColumnsError(error_row.complaint)
        return self._declared(reader.schema(schema).load(path), {})

    def stream(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Read a single file, or a directory's existing and new files, as a stream.

        If a file is missing a required column, the query fails when it evaluates that column.
        """
        schema = self._file_schema(spark, path, file_format)
        missing_predicates = self._absence_tests(file_format)
        if SharedPath(spark, path).is_file():
            path = _single_file_glob(path)
        reader = spark.readStream.format(file_format).schema(
            _with_defaults(schema, missing_predicates)
        )
        source_df = reader.options(
            **_READ_OPTIONS.get(file_format, {}), **options
        ).load(path)
        return self._declared(source_df, missing_predicates)

    def _fields(self) -> dict[str, StructField]:
        """Return the selected schema fields, keyed by source column name."""
        column_mapping = dict(self.stored_names)
        declared_schema = as_schema(self.schema)
        return {
            column_mapping.get(name, name): declared_schema[name]
            for name in self.selected or declared_schema.names
        }

    def _required(self) -> dict[str, StructField]:
        return {
            name: field
            for name, field in self._fields().items()
            if not self.required or field.name in self.required
        }

    def _schema(self, names: Sequence[str] = ()) -> StructType:
        """Build a schema for `names` (default: source columns). Undeclared columns are strings."""
        types = {name: field.dataType for name, field in self._fields().items()}
        return StructType(
            [StructField(n, types.get(n, StringType())) for n in names or types]
        )

    def _file_schema(
        self, spark: SparkSession, path: str, file_format: str
    ) -> StructType:
        """Return the read schema, validated against one file. CSV needs every header column."""
        if file_format == "json" or not SharedPath(spark, path).names():
            return self._schema()
        file_columns = (
            spark.read.format(file_format).option("header", True).load(path).columns
        )
        if missing_columns := [
            name for name in self._required() if name not in file_columns
        ]:
            raise MissingColumnsError(
                f"{self.name} at {path} lacks {', '.join(missing_columns)}"
            )
        return self._schema(file_columns if file_format == "csv" else ())

    def _absence_tests(self, file_format: str) -> dict[str, Column]:
        """Build predicates that detect missing required columns by their sentinel defaults."""
        return {
            name: _quoted_col(name)
            == expr(_MISSING_COLUMN_SENTINELS[field.dataType.simpleString()])
            for name, field in self._required().items()
            if file_format in _SELF_DESCRIBING_FORMATS
            and field.dataType.simpleString() in _MISSING_COLUMN_SENTINELS
        }

    def _complaint(self, missing_predicates: dict[str, Column]) -> Column:
        missing_names = concat_ws(
            ", ",
            *(
                when(is_missing, name)
                for name, is_missing in missing_predicates.items()
            ),
        )
        file_path = col("_metadata.file_path")
        return format_string(
            f"{self.name} at %s lacks %s", file_path, missing_names
        ).alias("complaint")

    def _declared(
        self, source_df: DataFrame, missing_predicates: dict[str, Column]
    ) -> DataFrame:
        columns = []
        for name, field in self._fields().items():
            value = (
                _quoted_col(name)
                if name in source_df.columns
                else lit(None).cast(field.dataType)
            )
            if name in missing_predicates:
                error_expr = raise_error(
                    self._complaint({name: missing_predicates[name]})
                )
                value = when(missing_predicates[name], error_expr).otherwise(value)
            columns.append(value.alias(field.name))
        return source_df.select(*columns)


def _quoted_col(name: str) -> Column:
    return col(f"`{name}`")


def _with_defaults(
    schema: StructType, missing_predicates: dict[str, Column]
) -> StructType:
    def with_sentinel_default(field: StructField) -> StructField:
        metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        }
        return StructField(field.name, field.dataType, metadata=metadata)

    return StructType(
        [
            with_sentinel_default(field) if field.name in missing_predicates else field
            for field in schema
        ]
    )


def _single_file_glob(path: str) -> str:
    """Build a glob matching one file, since file streams only accept directories and globs."""
    directory, separator, name = path.rpartition("/")
    return directory + separator + "{" + re.sub(r"([\\{}\[\]*?,])", r"\\\1", name) + "}"


# `seq` is the arrival order within a feed, `ts_ms` the event time (sender's clock) and
# `received_ms` the ingestion time (collector's clock).
PAGE_VIEWS = Feed(
    "page_views",
    "seq bigint, user_name string, url string, ts_ms bigint, received_ms bigint",
)
APP_ORDERS = Feed(
    "app_orders",
    "seq bigint, order_id string, channel string, ts_ms bigint, received_ms bigint",
)
PAYMENTS = Feed(
    "payments",
    "seq bigint, order_id string, channel string, status string, ts_ms bigint, received_ms bigint",
)
CLICK_MESSAGES = Feed(
    "click_messages", "msg_id bigint, payload string, received_ms bigint"
)
LEDGER_LINES = Feed(
    "ledger_lines", "file_name string, line_no bigint, feed string, line string"
)
VISITOR_LABELS = Feed("visitor_labels", "user_name string, is_robot boolean")
EVENTS = Feed("events", "ts timestamp_ntz, user_id bigint, event_type string")
