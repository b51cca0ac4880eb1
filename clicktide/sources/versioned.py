"""A versioned Parquet table with atomic, crash-safe updates."""

from __future__ import annotations

import json
from collections.abc import Collection, Container
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json, lit, unix_date
from pyspark.sql.types import StructType

from clicktide.functions.clock import EPOCH
from clicktide.session import filter_unset_settings, scoped_settings
from clicktide.sources.files import ManagedPath, SharedPath
from clicktide.sources.schemas import as_schema, conform_to_schema, empty_table

# Retain superseded files for this many versions, for retries and in-flight readers.
RETAINED_VERSIONS = 10
# Each partition needs its own file opened, so even small writes benefit from several tasks.
_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


class VersionedTable:
    """A table updated through numbered versions, such as one per micro-batch or load.

    `part` is an integer partition expression, such as a day number. Each version writes its changed
    partitions to a new folder and then commits a small manifest with the location of every current
    partition. Readers therefore see only complete versions, and committing the same version again
    is a no-op. Concurrent writers are not supported.

    A writer deletes only the superseded files it wrote itself; `unused_folders` lists those left
    by earlier runs. With `keep_history`, manifests are retained so that even very old versions are
    recognised as committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        part: Column | None = None,
        keep_history: bool = False,
    ) -> None:
        self._spark = spark
        self._schema = as_schema(schema)
        self._part = lit(0) if part is None else part
        self._data = SharedPath(spark, f"{path}/data")
        self._lists = SharedPath(spark, f"{path}/versions")
        self._versions = sorted(int(name) for name in self._lists.names())
        self._keep_history = keep_history
        # Paths created by this writer, and the number of versions each has been unreferenced for.
        self._idle_versions: dict[ManagedPath, int] = {}

    def has(self, version: int) -> bool:
        """Return whether `version` has been committed."""
        return version in self._versions

    def next_version(self) -> int:
        """Return the next version number, or 0 for a new table."""
        return self._versions[-1] + 1 if self._versions else 0

    def parts(self) -> set[int]:
        """Return the partition values of the latest version."""
        return {int(part) for part in self._folders()}

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the existing partitions that the rows of `df` map to."""
        if not (existing_parts := self.parts()):
            return set()
        parts_array = from_json(lit(json.dumps(list(existing_parts))), "array<bigint>")
        affected_df = df.select(self._part.cast("bigint").alias("part")).distinct()
        existing_df = self._spark.range(0, 1, 1, 1).select(
            explode(parts_array).alias("part")
        )
        return {
            part
            for (part,) in affected_df.join(existing_df, "part", "left_semi").collect()
        }

    def unused_folders(self) -> list[str]:
        """List deletable folders: those unreferenced by the last `RETAINED_VERSIONS` versions."""
        recent_versions = self._versions[-RETAINED_VERSIONS:]
        in_use = {
            folder
            for version in recent_versions
            for folder in self._folders(version + 1).values()
        }
        return [
            f"{self._data}/{name}"
            for name in self._data.names()
            if name not in in_use
            and int(name[1:].partition("-")[0]) < self.next_version()
        ]

    def read(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the latest version, or the latest below `before`, optionally limited to `parts`."""
        paths = [
            f"{self._data}/{folder}/part={part}"
            for part, folder in self._folders(before).items()
            if parts is None or int(part) in parts
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace_all(self, version: int, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, unless `version` is already committed."""
        self._publish(version, df, {})

    def replace_parts(
        self, version: int, df: DataFrame, emptied: Container[int] = ()
    ) -> None:
        """Overwrite the partitions present in `df`, and drop any others listed in `emptied`."""
        retained_folders = {
            part: folder
            for part, folder in self._folders().items()
            if int(part) not in emptied
        }
        self._publish(version, df, retained_folders)

    def _folders(self, before: int | None = None) -> dict[str, str]:
        versions = [
            version for version in self._versions if before is None or version < before
        ]
        return (
            json.loads((self._lists / str(versions[-1])).read_text())
            if versions
            else {}
        )

    def _publish(
        self, version: int, df: DataFrame, retained_folders: dict[str, str]
    ) -> None:
        if self.has(version):
            return
        if version < self.next_version():
            raise ValueError(
                f"version {version} comes after version {self._versions[-1]}"
            )
        folder = self._data.fresh_folder(f"v{version}")
        df = (
            conform_to_schema(df, self._schema)
            .withColumn("part", self._part)
            .hint("rebalance", "part")
        )
        with scoped_settings(
            df.sparkSession, filter_unset_settings(df.sparkSession, _WRITE_CONF)
        ):
            df.write.partitionBy("part").parquet(str(folder))

        manifest = retained_folders | {
            entry.removeprefix("part="): folder.name for entry in folder.names()
        }
        manifest_file = (self._lists / str(version)).publish_text(json.dumps(manifest))
        self._versions.append(version)
        self._idle_versions[folder] = 0
        if not self._keep_history:
            self._idle_versions[manifest_file] = 0
        self._remove_superseded({manifest_file.name, *manifest.values()})

    def _remove_superseded(self, in_use: set[str]) -> None:
        for path, idle_count in list(self._idle_versions.items()):
            self._idle_versions[path] = 0 if path.name in in_use else idle_count + 1
            if self._idle_versions[path] == RETAINED_VERSIONS:
                path.remove()
                del self._idle_versions[path]


class DatePartitionedTable(VersionedTable):
    """A versioned table partitioned by the date column `day` and overwritten by date range."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, day: str
    ) -> None:
        super().__init__(spark, path, schema, unix_date(day))

    def replace_days(self, df: DataFrame, first_day: date, last_day: date) -> None:
        """Atomically overwrite the dates from `first_day` to `last_day`, inclusive, with `df`."""
        days = range((first_day - EPOCH).days, (last_day - EPOCH).days + 1)
        self.replace_parts(self.next_version(), df, emptied=days)
