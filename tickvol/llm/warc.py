"""WARC archives of web pages, written and read as streams.

Every task writes its rows to gzipped WARC/1.1 archives in shared storage, one gzip member
per record. Pages with equal payloads are stored once: the page with the largest id is the
``response``, and the others are ``revisit`` records that refer to it. Reading gives a
chunk table: one row per record and chunk, with a SHA-1 that has been carried along, so no
task ever holds a whole payload, however large.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.llm.common import bytes_of, open_folder

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URN = "urn:record:"
_CHUNKS = (
    "record_id string, target_uri string, record_type string, refers_to string, chunk_no int, "
    "chunk binary, bytes_so_far long, digest_so_far string, payload_bytes long, is_last boolean"
)


def _urn(value: str | None) -> str:
    return f"<{_URN}{quote(value or '', safe='')}>"


def _from_urn(value: str | None) -> str | None:
    return unquote(value[len(_URN) + 1 : -1]) or None if value else None


def _head(lines: list[tuple[str, str | None]]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines if v is not None).encode() + b"\r\n"


def _write_record(out, row: dict, date: str, step: int) -> None:
    payload, revisit = row["payload"], row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\n" + _head(
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))]
    )
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    url = row["url"]
    head = b"WARC/1.1\r\n" + _head(
        [
            ("WARC-Type", "revisit" if revisit else "response"),
            ("WARC-Record-ID", _urn(row["id"])),
            ("WARC-Date", date),
            ("WARC-Target-URI", None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%")),
            ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("WARC-Refers-To", _urn(row["refers_to"]) if revisit else None),
            ("WARC-Profile", PROFILE if revisit else None),
            ("Content-Type", "application/http;msgtype=response"),
            ("Content-Length", str(len(http) + (0 if revisit else len(payload)))),
        ]
    )
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=6, mtime=0) as member:
        member.write(head + http)
        if not revisit:
            view = memoryview(payload)
            for i in range(0, len(payload), step):
                member.write(view[i : i + step])
        member.write(b"\r\n\r\n")


def write_archives(
    spark: SparkSession,
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 1000,
    max_archive_bytes: int = 1 << 30,
    step_bytes: int = 1 << 20,
) -> DataFrame:
    """Write one record per row to archives under ``folder``; return their manifest.

    The manifest (``archive``, ``records``) is a table in the same folder that names only
    archives of tasks that succeeded, so repeated task attempts do no harm. A null payload
    is an empty one, and a null id or URL is left blank. Payloads below
    ``min_revisit_bytes`` are always stored. Equal payloads whose ids are all null are all
    stored. An empty table gives an empty manifest.
    """
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).cast("string").alias("url"),
        bytes_of(payload_column).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    long_rows = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("id", "digest")
    stored = (
        long_rows.groupBy("digest")
        .agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and refers_to is not null")
        .drop("n")
    )
    # Narrow rows meet on the digest; the payloads then move once, by id, which is even.
    revisits = (
        long_rows.join(stored, "digest")
        .where(~F.col("id").eqNullSafe(F.col("refers_to")))
        .select(F.col("id").alias("r_id"), F.col("digest").alias("r_digest"), "refers_to")
        .distinct()
    )
    same = F.col("id").eqNullSafe(F.col("r_id")) & (F.col("digest") == F.col("r_digest"))
    records = rows.join(revisits, same, "left").select(
        F.col("id").cast("string").alias("id"),
        "url",
        "payload",
        "digest",
        F.col("refers_to").cast("string").alias("refers_to"),
    )
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        fs.create_dir(root, recursive=True)
        out, name, n = None, "", 0
        done: dict[str, list] = {"archive": [], "records": []}

        def close() -> None:
            out.close()
            done["archive"].append(name)
            done["records"].append(n)

        for batch in batches:
            for i in range(batch.num_rows):
                if out is not None and out.tell() >= max_archive_bytes:
                    close()
                    out = None
                if out is None:
                    name, n = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                _write_record(out, batch.slice(i, 1).to_pylist()[0], date, step_bytes)
                n += 1
        if out is not None:
            close()
        yield pa.RecordBatch.from_pydict(
            done, schema=pa.schema([("archive", pa.string()), ("records", pa.int64())])
        )

    manifest = f"{folder}/manifest"
    records.mapInArrow(write, "archive string, records long").write.parquet(manifest)
    return spark.read.schema("archive string, records long").parquet(manifest)


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _records(stream, step: int, with_data: bool) -> Iterator[dict]:
    """Rows of the chunk table for one archive, read from start to end."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _headers(stream)
        left = int(head["content-length"])
        row = {
            "record_id": _from_urn(head.get("warc-record-id")),
            "target_uri": head.get("warc-target-uri"),
            "record_type": head["warc-type"],
            "refers_to": _from_urn(head.get("warc-refers-to")),
        }
        start = stream.tell()
        stream.readline()
        http = _headers(stream)
        left -= stream.tell() - start
        if row["record_type"] == "revisit":
            known = base64.b32decode(head["warc-payload-digest"].partition(":")[2]).hex()
            size = int(http["content-length"])
            yield row | {
                "chunk_no": 0, "chunk": None, "bytes_so_far": 0, "digest_so_far": known,
                "payload_bytes": size, "is_last": True,
            }
            continue
        sha, size, number = hashlib.sha1(), left, 0
        while True:
            data = stream.read(min(step, left))
            if left and not data:
                raise EOFError("the archive ends inside a record")
            sha.update(data)
            left -= len(data)
            yield row | {
                "chunk_no": number, "chunk": data if with_data else None,
                "bytes_so_far": size - left, "digest_so_far": sha.hexdigest(),
                "payload_bytes": size, "is_last": left == 0,
            }
            number += 1
            if not left:
                break


def read_chunks(
    manifest: DataFrame, folder: str, step_bytes: int = 1 << 20, with_data: bool = True
) -> DataFrame:
    """The chunk table of the archives that ``manifest`` names.

    A record has one row per ``step_bytes`` of payload, numbered from 0; an empty payload
    and a revisit have a single row. ``digest_so_far`` is the SHA-1 of the payload up to and
    including the chunk, so the row with ``is_last`` carries that of the whole payload. A
    revisit's row carries the digest and size of the payload it refers to. ``with_data``
    false leaves the bytes out where only sizes and digests are wanted.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        schema = pa.schema(
            [
                ("record_id", pa.string()), ("target_uri", pa.string()),
                ("record_type", pa.string()), ("refers_to", pa.string()),
                ("chunk_no", pa.int32()), ("chunk", pa.binary()), ("bytes_so_far", pa.int64()),
                ("digest_so_far", pa.string()), ("payload_bytes", pa.int64()),
                ("is_last", pa.bool_()),
            ]
        )
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with fs.open_input_stream(f"{root}/{name}", compression=None) as raw:
                    rows, held = [], 0
                    for row in _records(gzip.GzipFile(fileobj=raw), step_bytes, with_data):
                        rows.append(row)
                        held += len(row["chunk"] or b"")
                        if len(rows) >= 5000 or held >= 8 * step_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, _CHUNKS)


def archive_round_trip(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` under ``folder`` and describe each record as read back: its
    payload's size and SHA-1, its type, and for revisits the page that holds the payload."""
    id_type = pages.schema["page_id"].dataType
    chunks = read_chunks(write_archives(spark, pages, folder), folder, with_data=False)
    return chunks.where("is_last").select(
        F.col("record_id").cast(id_type).alias("page_id"),
        "payload_bytes",
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
    )
