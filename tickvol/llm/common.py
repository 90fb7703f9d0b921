"""Column expressions and helpers that several text operators share."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.session import shared_dir

#: Bytes of text and rows that one vectorised step works on, which bound a task's arrays.
STEP_BYTES = 4 << 20
STEP_ROWS = 1000


def text_of(column: str) -> Column:
    """The whole text; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def bytes_of(column: str) -> Column:
    """The whole text as UTF-8; null counts as empty."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def fold(id_column: str, folds: int) -> Column:
    """Stable fold of a row, from its id alone: crc32 of the id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds


def schema_with(df: DataFrame, kept: list[str], added: str) -> str:
    """DDL of the ``kept`` columns of ``df`` followed by ``added``."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return ", ".join([*(f"`{c}` {types[c]}" for c in kept), added])


def steps(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has ``STEP_ROWS`` rows and ``STEP_BYTES`` in ``column`` at
    most; a longer value stands alone."""
    for batch in batches:
        start = size = 0
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        for i, n in enumerate(sizes):
            if i > start and (size + n > STEP_BYTES or i - start == STEP_ROWS):
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < len(sizes):
            yield batch.slice(start)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own in the storage that all executors share."""
    return shared_dir(spark, name, uuid.uuid4().hex)


def open_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a folder given as a path or as a URI that Spark knows."""
    scheme, colon, rest = folder.partition(":")
    if not colon or scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + (rest if colon else folder).lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
