"""Web archives with a two-level capture index.

Pages are written as WARC files, one gzip member per record, so a record can
be read on its own. The index lists every capture under its address with the
host reversed, in order, in compressed blocks. Above it a sparse directory
holds the first key of each block, and the first key of each shard of blocks.
A look-up searches the directory by halving, opens one block and then reads
just the record's bytes from the archive.

Archives are written and read through the file system named by the folder's
address (a path, ``file:``, ``hdfs:``, ``s3a:``), which all executors must reach.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from datetime import datetime, timezone
from typing import Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import new_folder, prepare_session, write_once

LINES_PER_BLOCK = 2000
RECORDS_PER_TASK = 5000
CAPTURE = "key string, archive string, start long, length long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def open_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))


def capture_key(url: str | None, page_id: int | None) -> str:
    """``com,example,www)/path?query`` and the capture's number. White space,
    which separates the fields of an index line, is escaped."""
    text = url or ""
    try:
        parts = urlsplit(text if "//" in text else f"//{text}")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
        address = f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"
    except ValueError:
        address = f"){text}"
    address = re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), address)
    return f"{address} {'' if page_id is None else page_id}"


def _headers(lines: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None).encode() + b"\r\n"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                revisit: bool, date: str) -> bytes:
    """One record: an HTTP response, or a revisit, which has the response's headers without its payload."""
    web = b"HTTP/1.1 200 OK\r\n" + _headers({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    body = web if revisit else web + payload
    return b"WARC/1.1\r\n" + _headers({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body)}) + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The fields of ``RECORD``. A response's payload is measured, a revisit's is as its headers state."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    web, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(n[1]) if (n := re.search(r"urn:page:(-?\d+)", fields.get(name, ""))) else None
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", web)[1])
        return number("WARC-Record-ID"), size, fields["WARC-Payload-Digest"].partition(":")[2], "revisit", number("WARC-Refers-To"), None
    return number("WARC-Record-ID"), len(payload), hashlib.sha256(payload).hexdigest(), "response", None, payload


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   revisit_bytes: int = 100, archive_bytes: int = 512 << 20) -> DataFrame:
    """Write every page to an archive in ``folder``; returns ``CAPTURE`` rows.

    Of equal payloads of at least ``revisit_bytes`` the page with the smallest
    id holds the response (of repeated rows the first in the scan) and the
    others refer to it. An attempt that fails leaves a file no capture names.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.encode(F.col(html_col), "UTF-8"), F.lit(b"")).alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "row": F.monotonically_increasing_id()})
    equal = write_once(rows.filter(F.octet_length("payload") >= revisit_bytes).groupBy("digest").agg(
        F.min(F.struct("page_id", "row")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
        .select(F.col("digest").alias("known"), F.col("first.page_id").alias("refers_to"), F.col("first.row").alias("first_row")), "payloads")
    linked = rows.join(equal, F.col("digest") == F.col("known"), "left").select(
        "page_id", "url", "payload", "digest", "refers_to", F.expr("coalesce(row <> first_row, false)").alias("revisit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(folder)
        stream, name, at = None, "", 0
        for batch in batches:
            found = []
            for page_id, url, payload, digest, refers_to, revisit in zip(*(c.to_pylist() for c in batch.columns)):
                if stream is None or at > archive_bytes:
                    if stream:
                        stream.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    stream = files.open_output_stream(f"{base}/{name}", compression=None)
                member = gzip.compress(warc_record(page_id, url, payload, digest, refers_to, revisit, date), 5, mtime=0)
                stream.write(member)
                found.append((capture_key(url, page_id), name, at, len(member)))
                at += len(member)
            if found:
                yield pa.record_batch([pa.array(x) for x in zip(*found)], ["key", "archive", "start", "length"])
        if stream:
            stream.close()

    files, base = open_folder(folder)
    files.create_dir(base, recursive=True)
    return write_once(linked.mapInArrow(run, CAPTURE), "captures")


def build_index(captures: DataFrame, captures_per_shard: int = 1_000_000) -> DataFrame:
    """The captures in key order as compressed blocks: ``shard``, ``first`` (the block's first key), ``lines``."""
    shards = max(1, -(-captures.count() // captures_per_shard))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in [*batches, None]:
            if batch is not None:
                held.extend(zip(*(c.to_pylist() for c in batch.columns)))
            while len(held) >= LINES_PER_BLOCK or held and batch is None:
                lines, held = held[:LINES_PER_BLOCK], held[LINES_PER_BLOCK:]
                text = "\n".join(" ".join(map(str, line[1:])) for line in lines).encode()
                yield pa.record_batch([pa.array([lines[0][0]], pa.int32()), pa.array([lines[0][1]]), pa.array([zlib.compress(text)])],
                                      ["shard", "first", "lines"])

    ordered = captures.repartitionByRange(shards, "key").sortWithinPartitions("key")
    return write_once(ordered.select(F.spark_partition_id().alias("shard"), "key", "archive", "start", "length")
                      .mapInArrow(run, "shard int, first string, lines binary"), "capture-index")


def look_up(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """``CAPTURE`` rows for the keys in ``wanted(key)``; several if a key was captured several times."""
    firsts = [(r["first"], r.shard) for r in index.groupBy("shard").agg(F.min("first").alias("first")).orderBy("first").collect()]
    bounds, shards = [f for f, _ in firsts], [s for _, s in firsts]

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda key: shards[max(0, bisect_right(bounds, key) - 1)] if shards else -1).astype("int32")

    def run(asked: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("first")
        directory, packed, out = blocks["first"].tolist(), blocks["lines"].tolist(), []
        opened, keys, lines = -1, [], []
        for key in sorted(asked["key"]):
            at = max(0, bisect_left(directory, key) - 1)     # equal keys may begin in the block before
            while at < len(directory) and directory[at] <= key:
                if at != opened:
                    lines = [line.rsplit(" ", 3) for line in zlib.decompress(packed[at]).decode().split("\n")]
                    opened, keys = at, [line[0] for line in lines]
                out.extend(lines[bisect_left(keys, key):bisect_right(keys, key)])
                at += 1
        found = pd.DataFrame(out, columns=["key", "archive", "start", "length"])
        return found.astype({"start": "int64", "length": "int64"})

    asked = wanted.select("key").distinct().withColumn("shard", shard_of("key"))
    return asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(run, CAPTURE)


def read_records(captures: DataFrame, folder: str, tasks: int) -> DataFrame:
    """The ``RECORD`` at each capture's place, by range reads in the order of
    each archive. ``tasks`` is set by the number of records, as their places
    take too few bytes for Spark to tell how much there is to read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(folder)
        name, stream = None, None
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                found = []
                for archive, start, length in zip(*(c.to_pylist() for c in batch.slice(first, 500).columns)):
                    if archive != name:
                        name, stream = archive, files.open_input_file(f"{base}/{archive}")
                    found.append(parse_record(gzip.decompress(stream.read_at(length, start))))
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*found), kinds)],
                                      [f.split()[0] for f in RECORD.split(", ")])

    placed = captures.repartition(tasks, "archive").sortWithinPartitions("archive", "start")
    return placed.select("archive", "start", "length").mapInArrow(run, RECORD)


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  folder: str | None = None) -> DataFrame:
    """Archive all pages, then find each by its address in the index and read
    it back: ``RECORD`` rows.

    A null html is an empty payload. Payloads are whole. Repeated rows have a
    record each; a null url is filed under an empty host and a null id has no
    number; an empty table gives no rows; other columns are ignored.
    """
    spark = pages.sparkSession
    prepare_session(spark)
    folder = folder or new_folder(spark, "archives")
    captures = write_archives(pages, folder, id_col, url_col, html_col)
    index = build_index(captures)
    key = F.udf(capture_key, "string", useArrow=True)
    wanted = pages.select(key(F.col(url_col), F.col(id_col).cast("long")).alias("key"))
    return read_records(look_up(index, wanted), folder, max(1, -(-captures.count() // RECORDS_PER_TASK)))
