"""Build a feature table once and reuse it while its inputs and parameters are unchanged.

The stored table records a fingerprint of what it was built from: the input files' paths,
sizes and modification times, and the job parameters. It is reused only when a committed
version carries the same fingerprint; otherwise, or on ``refresh``, it is rebuilt as a new
version. Uncommitted versions from stopped runs are never read.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickvol.sources.storage import Files, VersionedTable


def fingerprint(spark: SparkSession, inputs: list[str], params: dict) -> str:
    files = Files(spark)
    listing = [files.file_signature(p) for p in inputs]
    blob = json.dumps({"inputs": inputs, "files": listing, "params": params}, sort_keys=True)
    return hashlib.sha256(blob.encode()).hexdigest()


def reuse_or_build(
    spark: SparkSession,
    base: str,
    inputs: list[str],
    params: dict,
    build: Callable[[], DataFrame],
    refresh: bool = False,
    partition_by: list[str] | None = None,
) -> tuple[DataFrame, bool]:
    """The stored table if it matches ``inputs`` and ``params``, else a fresh build.

    Returns ``(table, reused)``.
    """
    table = VersionedTable(spark, base)
    key = fingerprint(spark, inputs, params)
    # The rows are read from the version that was checked, even if others publish meanwhile.
    version = table.current_version()
    meta = table.metadata(version) if version else None
    reused = not refresh and meta is not None and meta.get("fingerprint") == key
    if not reused:
        df = build()
        schema = df.schema
        version = table.commit(
            df,
            {"fingerprint": key, "inputs": inputs, "params": params, "schema": schema.json()},
            partition_by,
        )
        meta = table.metadata(version)
    schema = StructType.fromJson(json.loads(meta["schema"]))
    stored = table.read(version=version)
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in schema]), reused
