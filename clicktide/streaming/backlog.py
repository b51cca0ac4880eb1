"""Ordered replay of a bounded input as a stream, one size-limited chunk at a time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, from_json, lit, try_element_at, when

from clicktide.operators.joins import union_by_name
from clicktide.sources.files import SharedPath

_DELIVERY_COLUMN = "delivery"


class Backlog:
    """Stored feeds, range-partitioned on shared boundaries into similar-sized chunks (deliveries).

    No row sorts before a row of an earlier chunk, so the watermark drops nothing and state never
    holds more than one chunk plus the windows that are still open.
    """

    def __init__(self, folder: SharedPath, rows_per_delivery: int) -> None:
        self._folder = folder
        self._rows_per_delivery = rows_per_delivery
        self._feeds: dict[str, tuple[DataFrame, str]] = {}

    def stream(self, name: str, rows: DataFrame, order: str) -> DataFrame:
        """Register a feed and return the stream that will replay `rows` by ascending `order`."""
        self._feeds[name] = rows, order
        input_dir = self._inbox(name).make_folder()
        return rows.sparkSession.readStream.schema(rows.schema).parquet(
            f"{input_dir}/*"
        )

    def prepare(self) -> list[int]:
        """Stage the feeds in chunks, unless already staged, and return the pending chunk IDs."""
        marker_file = self._folder / "prepared"
        if not marker_file.exists():
            staging_dir = self._folder.fresh_folder("waiting")
            boundaries = self._cuts()
            for name, (df, order) in self._feeds.items():
                if not boundaries:
                    df.write.parquet(str(staging_dir / name / f"{_DELIVERY_COLUMN}=0"))
                    continue
                chunked_df = df.withColumn(
                    _DELIVERY_COLUMN, _bucket_index(col(order), boundaries)
                )
                writer = chunked_df.hint(
                    "rebalance", _DELIVERY_COLUMN
                ).write.partitionBy(_DELIVERY_COLUMN)
                writer.parquet(str(staging_dir / name))
            marker_file.publish_text(staging_dir.name)
        return sorted(
            {
                int(entry.removeprefix(f"{_DELIVERY_COLUMN}="))
                for folder in map(self._waiting, self._feeds)
                for entry in folder.names()
                if (folder / entry).names()
            }
        )

    def deliver(self, chunk_id: int) -> None:
        """Move one chunk of each feed to its stream's input folder. No query may be running."""
        for name in self._feeds:
            chunk_dir = self._waiting(name) / f"{_DELIVERY_COLUMN}={chunk_id}"
            input_dir = (self._inbox(name) / str(chunk_id)).make_folder()
            for file_name in chunk_dir.names():
                (chunk_dir / file_name).move_into(input_dir)

    def _inbox(self, name: str) -> SharedPath:
        return self._folder / f"delivered/{name}"

    def _waiting(self, name: str) -> SharedPath:
        return self._folder / (self._folder / "prepared").read_text() / name

    def _cuts(self) -> list[int]:
        if not self._feeds:
            return []
        values_df = union_by_name(
            *(df.select(order).toDF("value") for df, order in self._feeds.values())
        )
        num_chunks = max(1, math.ceil(values_df.count() / self._rows_per_delivery))
        probabilities = [i / num_chunks for i in range(1, num_chunks)]
        return sorted(
            {
                *map(
                    int,
                    probabilities
                    and values_df.approxQuantile(
                        "value", probabilities, 0.1 / num_chunks
                    ),
                )
            }
        )


def _bucket_index(value: Column, boundaries: list[int]) -> Column:
    """Count the sorted boundaries at or below `value` by binary search. Nulls map to bucket 0."""
    boundary_array = from_json(lit(str(boundaries)), "array<bigint>")
    strides = lit([2**bit for bit in reversed(range(len(boundaries).bit_length() + 1))])

    def advance_index(index: Column, stride: Column) -> Column:
        can_advance = try_element_at(boundary_array, index + stride) <= value
        return when(can_advance, index + stride).otherwise(index)

    return aggregate(strides, lit(0), advance_index)
