"""Stored tables that stay readable while they are rewritten.

A ``VersionedTable`` is a folder of numbered versions, ``<base>/versions/<n>/``. A writer
writes version ``n + 1`` with Spark and then drops a ``_COMMITTED`` marker holding the
version's metadata; readers always open the highest committed version. A run that stops
mid-write leaves an uncommitted folder that no reader ever opens, so the table is never
seen half written and a rerun simply commits a new version. Files are reached through the
Hadoop FileSystem of the session, so the same code works on local disks, HDFS or object
stores.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


class Files:
    """Small file operations through the session's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def list_names(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def write_text(self, path: str, text: str) -> None:
        fs, p = self._path(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a file that others see whole or not at all."""
        draft = f"{path}.{uuid.uuid4().hex}"
        self.write_text(draft, text)
        fs, p = self._path(draft)
        if not fs.rename(p, self._path(path)[1]):
            raise FileExistsError(path)

    def read_text(self, path: str) -> str:
        fs, p = self._path(path)
        stream = fs.open(p)
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def delete(self, path: str) -> None:
        fs, p = self._path(path)
        fs.delete(p, True)

    def file_signature(self, path: str) -> list[tuple[str, int, int]]:
        """``(path, length, modification time)`` of every data file below ``path``."""
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        it = fs.listFiles(p, True)
        out = []
        while it.hasNext():
            s = it.next()
            name = s.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            out.append((str(s.getPath()), int(s.getLen()), int(s.getModificationTime())))
        return sorted(out)


class VersionedTable:
    """A Parquet table published in numbered, atomically committed versions.

    With ``keep``, a commit also frees older versions that this object wrote, except the
    latest ``keep``, which others may still be reading. Versions from elsewhere stay.
    """

    def __init__(self, spark: SparkSession, base: str, keep: int | None = None):
        if keep is not None and keep < 2:
            raise ValueError("keep must be at least 2: a new version is made from the last one")
        self.spark = spark
        self.keep = keep
        self._written: list[str] = []
        self.base = base.rstrip("/")
        self.files = Files(spark)

    def _versions_dir(self) -> str:
        return f"{self.base}/versions"

    def _dir(self, version: int) -> str:
        return f"{self._versions_dir()}/{version:08d}"

    def _numbers(self) -> list[int]:
        return sorted(int(n) for n in self.files.list_names(self._versions_dir()) if n.isdigit())

    def current_version(self) -> int | None:
        for v in reversed(self._numbers()):
            if self.files.exists(f"{self._dir(v)}/{MARKER}"):
                return v
        return None

    def current_dir(self) -> str | None:
        """Folder of the highest committed version, or None."""
        v = self.current_version()
        return None if v is None else self._dir(v)

    def next_dir(self) -> str:
        """A new, empty version folder to write into (published by ``publish_dir``)."""
        numbers = self._numbers()
        return self._dir((numbers[-1] + 1) if numbers else 1)

    def publish_dir(self, path: str, metadata: dict | None = None) -> None:
        """Mark a fully written version folder as committed."""
        self.files.write_text(f"{path}/{MARKER}", json.dumps(metadata or {}, sort_keys=True))

    def metadata(self, version: int | None = None) -> dict | None:
        """What was stored with a committed version, by default the current one."""
        v = version or self.current_version()
        if v is None:
            return None
        return json.loads(self.files.read_text(f"{self._dir(v)}/{MARKER}"))

    def read(self, schema=None, version: int | None = None) -> DataFrame | None:
        """Rows of a committed version, by default the current one."""
        v = version or self.current_version()
        if v is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self._dir(v))

    def commit(
        self,
        df: DataFrame,
        metadata: dict | None = None,
        partition_by: list[str] | None = None,
        sort_within: list[str] | None = None,
        cluster_by: list[str] | None = None,
    ) -> int:
        """Write ``df`` as the next version and publish it; returns the version number.

        ``cluster_by`` range-partitions the rows on those columns first, so each task
        writes one contiguous key range into few partition folders (a large key is split
        across tasks by its range), instead of every task writing a small file into every
        folder. ``sort_within`` orders rows inside each task, which keeps row-group
        statistics tight for later filters.
        """
        path = self.next_dir()
        version = int(path.rsplit("/", 1)[-1])
        out = df
        if cluster_by:
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            out = out.repartitionByRange(n, *cluster_by)
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.publish_dir(path, metadata)
        self._written.append(path)
        while self.keep and len(self._written) > self.keep:
            self.files.delete(self._written.pop(0))
        return version
