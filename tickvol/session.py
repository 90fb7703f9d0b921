"""Session settings and the shared working folder.

Stored tables, reusable feature tables, saved models and streaming checkpoints live under
the shared folder named by ``spark.checkpoint.dir``, which every executor can reach. Only a
local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_local_dirs: dict[str, str] = {}


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Folder under ``spark.checkpoint.dir`` for this library's stored state."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = _local_dirs.get(sc.applicationId)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="tickvol-")
        _local_dirs[sc.applicationId] = base
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base.rstrip("/") + "/rdd-checkpoints")
    return "/".join([base.rstrip("/"), "tickvol", *parts])


def checkpointed(spark: SparkSession, df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    shared_dir(spark)
    return df.checkpoint(eager=True)
