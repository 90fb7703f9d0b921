"""Reading the market tables.

A data root holds one Parquet dataset per table, ``<root>/<name>.parquet``: either a single
file or a folder, possibly partitioned by ``stock_id=<n>``. Every read binds columns by
name to the fixed schema of the table, so Catalyst can prune columns and push filters into
the scan, and a directory layout keeps ``stock_id`` as an integer partition column. Labels
and requests may come as ``<root>/<name>.csv`` instead; every job takes them in either form.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tickvol.sources.schemas import SCHEMAS
from tickvol.sources.storage import Files

CSV_TABLES = ("train_targets", "test_requests")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def source_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a table lies: its Parquet dataset, or, for labels and requests that only exist
    as CSV, ``<root>/<name>.csv``."""
    path = table_path(root, name)
    if name in CSV_TABLES:
        files, csv = Files(spark), f"{root.rstrip('/')}/{name}.csv"
        if not files.exists(path) and files.exists(csv):
            return csv
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the six market tables under ``root``, with its fixed schema."""
    path = source_path(spark, root, name)
    return read_csv(spark, path, name) if path.endswith(".csv") else read_parquet(spark, path, name)


def read_parquet(
    spark: SparkSession, path: str, name: str, base_path: str | None = None
) -> DataFrame:
    """A Parquet dataset with the fixed schema of table ``name``.

    ``base_path`` keeps the partition column when ``path`` points below the dataset root,
    e.g. at one ``stock_id=<n>`` folder or a single file inside it.
    """
    reader = spark.read.schema(SCHEMAS[name])
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def csv_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Every line of a CSV file or folder as the columns of table ``name``, with its text in
    ``line``. Fields that are missing or don't parse are null.

    Each file's own header line names its columns, in any order and among others.
    """
    schema = SCHEMAS[name]
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file")
    ).where(F.trim("line") != "")
    plain = F.lower(F.translate("line", '" \ufeff', ""))
    is_header = F.size(F.array_except(F.array(*map(F.lit, schema.names)), F.split(plain, ","))) == 0
    headers = lines.where(is_header).select("file", F.split(plain, ",").alias("layout")).distinct()
    layouts = [r[0] for r in headers.select("layout").distinct().collect()]  # few, however many files
    if not layouts:
        raise ValueError(f"{path}: no header line with the columns {schema.names}")

    def field(column: str, dtype: DataType) -> Column:
        found = []
        for layout in layouts:
            parts = ", ".join(f"c{i} string" for i in range(len(layout)))
            row = F.from_csv("line", f"{parts}, malformed string", {"columnNameOfCorruptRecord": "malformed"})
            value = F.when(row["malformed"].isNull(), row[f"c{layout.index(column)}"])
            found.append(F.when(F.col("layout") == F.array(*map(F.lit, layout)), value))
        return F.coalesce(*found).try_cast(dtype).alias(column)

    body = lines.where(~is_header).join(headers, "file", "left")
    return body.select(*[field(f.name, f.dataType) for f in schema], "line")


def is_readable(name: str) -> Column:
    """Whether a row of ``csv_lines`` has all its fields."""
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in SCHEMAS[name].names])


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The readable lines of labels or requests stored as CSV (see ``csv_lines``)."""
    return csv_lines(spark, path, name).where(is_readable(name)).select(SCHEMAS[name].names)


def with_stock_id(df: DataFrame, stock_id: int) -> DataFrame:
    """Attach a constant integer ``stock_id`` to rows read without one."""
    return df.withColumn("stock_id", F.lit(int(stock_id)).cast("int"))
