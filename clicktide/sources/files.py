"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on the cluster's storage: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> SharedPath:
        self._fs.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def text_or(self, default_text: str) -> str:
        """Return this file's contents, creating it with `default_text` if it does not exist."""
        if self.exists():
            return self.read_text()
        self.publish_text(default_text)
        return default_text

    def publish_text(self, text: str) -> ManagedPath:
        """Write to a hidden temporary file and rename it, so readers never see a partial write."""
        if self.exists():
            raise FileExistsError(str(self))
        temp_file = SharedPath(
            self._spark, f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_file._path, self._path):
            raise OSError(f"could not publish {self}")
        return ManagedPath(self._spark, str(self))

    def move_into(self, folder: SharedPath) -> None:
        """Move this file to another folder on the same file system."""
        if not self._fs.rename(self._path, (folder / self.name)._path):
            raise OSError(f"could not move {self} into {folder}")

    def fresh_folder(self, prefix: str) -> ManagedPath:
        """Return a unique subfolder path without creating the folder."""
        return ManagedPath(self._spark, f"{self}/{prefix}-{uuid.uuid4().hex}")


class ManagedPath(SharedPath):
    """A file or folder created by this process. Only managed paths can be deleted."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)
