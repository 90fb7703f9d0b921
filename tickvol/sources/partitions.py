"""Stored tables that change one partition at a time.

A commit is one small file that names the folders holding each partition. A load writes new
folders for the partitions that it touches and leaves all others where they are; readers open
the folders of the latest commit, so they never see half a load, and a load that stops midway is
simply run again. Commits are numbered without gaps, so the latest is found in a few lookups
however many came before. One writer at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from tickvol.sources.storage import Files

PART = "_part"
FAN = 8  # folders of one size that a partition gathers before they become one


class PartitionedTable:
    """A Parquet table whose rows carry the number of their partition in ``_part``.

    Folders that a commit of this object replaces are freed ``keep`` commits later, if this object
    wrote them; until then others may be reading them.
    """

    def __init__(self, spark: SparkSession, base: str, schema: StructType, cluster_by: list[str], keep: int = 5):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = StructType([*schema, StructField(PART, IntegerType())])
        self.columns = schema.names
        self.cluster_by = cluster_by
        self.keep = keep
        self.files = Files(spark)
        self._seen = 0
        self._written: set[str] = set()
        self._replaced: list[tuple[int, str]] = []

    def _commit_file(self, number: int) -> str:
        return f"{self.base}/commits/{number}.json"

    def latest(self) -> int:
        """Number of the latest commit, 0 if there is none."""
        step = 1
        while self.files.exists(self._commit_file(self._seen + step)):
            self._seen += step
            step *= 2
        while step > 1:
            step //= 2
            if self.files.exists(self._commit_file(self._seen + step)):
                self._seen += step
        return self._seen

    def _state(self) -> dict:
        number = self.latest()
        return json.loads(self.files.read_text(self._commit_file(number))) if number else {"parts": {}, "about": {}}

    def about(self) -> dict:
        """What the latest commit that said so was made from."""
        return self._state()["about"]

    def parts(self) -> list[int]:
        return sorted(map(int, self._state()["parts"]))

    def _open(self, folders: list[tuple[str, str]]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.base}/load={load}/{PART}={part}" for part, load in folders]
        return self.spark.read.schema(self.schema).option("basePath", self.base).parquet(*paths).select(self.schema.names)

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """All rows, or those of some partitions, without ``_part``."""
        held = self._state()["parts"]
        chosen = held if parts is None else [str(p) for p in parts if str(p) in held]
        return self._open([(p, load) for p in chosen for load, _ in held[p]]).select(self.columns)

    def _write(self, rows: DataFrame, key: list[str] | None = None) -> tuple[str, set[str]]:
        load = uuid.uuid4().hex
        folder = f"{self.base}/load={load}"
        ranged = rows.select(self.schema.names).repartitionByRange(PART, *self.cluster_by)
        if key:
            # Rows alike in the clustering columns already lie in one task.
            ranged = ranged.dropDuplicates(list(dict.fromkeys([PART, *self.cluster_by, *key])))
        ranged.sortWithinPartitions(PART, *self.cluster_by).write.partitionBy(PART).parquet(folder)
        names = self.files.list_names(folder)
        return load, {n.removeprefix(f"{PART}=") for n in names if n.startswith(f"{PART}=")}

    def _publish(self, state: dict, before: dict) -> None:
        number = self.latest() + 1
        self.files.publish_text(self._commit_file(number), json.dumps(state))
        old, new = (
            {f"{self.base}/load={load}/{PART}={p}" for p, loads in s["parts"].items() for load, _ in loads}
            for s in (before, state)
        )
        self._written |= new - old
        self._replaced += [(number, path) for path in old - new if path in self._written]
        while self._replaced and self._replaced[0][0] <= number - self.keep:
            path = self._replaced.pop(0)[1]
            self._written.discard(path)
            self.files.delete(path)

    def replace(self, rows: DataFrame, parts: list[int], about: dict | None = None) -> None:
        """``rows`` become all that the partitions ``parts`` hold."""
        before = self._state()
        load, written = self._write(rows)
        held = {p: loads for p, loads in before["parts"].items() if int(p) not in parts}
        held |= {p: [(load, 0)] for p in written}
        self._publish({"parts": held, "about": before["about"] if about is None else about}, before)

    def update(self, rows: DataFrame, touched: DataFrame, parts: list[int]) -> None:
        """``rows`` take the place of those whose key is in ``touched``; all of them belong to the
        partitions ``parts``. Rows carry ``_part``, and ``touched`` has the key alone."""
        if parts:
            before = self._state()["parts"]
            stored = self._open([(str(p), load) for p in parts for load, _ in before.get(str(p), [])])
            self.replace(stored.join(touched, touched.columns, "left_anti").unionByName(rows), parts)

    def append(self, rows: DataFrame, key: list[str] | None = None) -> tuple[DataFrame, list[int]]:
        """Add ``rows``; returns them as stored, and the partitions that they belong to. With a
        ``key``, rows alike in it and in the clustering columns are added once."""
        self._compact()
        before = self._state()
        load, written = self._write(rows, key)
        held = before["parts"] | {p: [*before["parts"].get(p, []), (load, 0)] for p in written}
        self._publish(before | {"parts": held}, before)
        return self._open([(p, load) for p in written]).select(self.columns), sorted(map(int, written))

    def _compact(self) -> None:
        """Put the last ``FAN`` folders of a partition together if they are of one size, without
        repeated rows. A partition thus has few folders, and a row is rarely written again."""
        while True:
            before = self._state()
            last = {p: loads[-FAN:] for p, loads in before["parts"].items()}
            full = {p: loads for p, loads in last.items() if len(loads) == FAN and len({size for _, size in loads}) == 1}
            if not full:
                return
            rows = self._open([(p, load) for p, loads in full.items() for load, _ in loads])
            whole, _ = self._write(rows.distinct())
            held = before["parts"] | {
                p: [*before["parts"][p][:-FAN], (whole, loads[0][1] + 1)] for p, loads in full.items()
            }
            self._publish(before | {"parts": held}, before)
