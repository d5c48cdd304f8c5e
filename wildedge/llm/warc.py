"""Web archives: writing, normalising and reading WARC files.

Some crawlers compress a whole archive as one gzip stream, which can only be read
from its start. The normaliser inflates such a stream once, writes every record as a
gzip member of its own, and puts an index of record offsets beside the archive, so
that later readers can take out any record alone.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from hashlib import sha256
from uuid import uuid4

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildedge.storage import new_folder, stored

END = "\r\n\r\n"
CHUNK = 1 << 20
SMALLEST_SHARED = 100
ARCHIVE_RECORDS = 50_000
INDEX_SUFFIX = ".index.jsonl"
INDEX = "archive string, offset long, length long, record_id string"
RECORD = ("archive string, offset long, page_id long, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long")


def _line(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, *, date: str = "1970-01-01T00:00:00Z",
                   smallest_shared: int = SMALLEST_SHARED) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files of one gzip stream each.

    Of pages with equal payloads of at least ``smallest_shared`` bytes, that with the
    smallest page_id holds the payload and the others refer to it. A null html is an
    empty payload; white space and control characters are removed from addresses.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumns(
        {"digest": F.sha2(F.col("html").cast("binary"), 256), "size": F.octet_length("html")})
    shared = stored(rows.where(F.col("size") >= smallest_shared).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared-payloads")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))), _line("WARC-Date", date),
        _line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(
            _line("WARC-Refers-To", _record_id(F.col("first"))),
            _line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        _line("Content-Type", "application/http;msgtype=response"),
        _line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    # the text writer ends every row with the separator, here the end of a WARC record
    rows.join(shared, "digest", "left").select(record.alias("value")).write.options(
        lineSep=END, compression="gzip", maxRecordsPerFile=ARCHIVE_RECORDS).text(folder)


def inflated(content: bytes) -> Iterator[bytes]:
    """Inflate a gzip file of one or more members, a piece at a time."""
    view, at = memoryview(content), 0
    stream = zlib.decompressobj(31)
    while at < len(view) or stream.unconsumed_tail:
        data = stream.unconsumed_tail or view[at:at + CHUNK]
        at += 0 if stream.unconsumed_tail else len(data)
        yield stream.decompress(data, CHUNK)
        if stream.eof:
            at -= len(stream.unused_data)
            stream = zlib.decompressobj(31)
    if not stream.eof and (rest := stream.flush()):
        yield rest


def headers(head: bytes) -> dict[str, str]:
    """Named fields below the first line of a WARC or HTTP head."""
    fields = (line.partition(b":") for line in head.split(b"\r\n")[1:] if line)
    return {name.decode().strip().lower(): value.decode().strip() for name, _, value in fields}


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an archive, each with its headers and its whole bytes."""
    held = bytearray()
    pieces = inflated(content)
    end = END.encode()
    while True:
        while (head := held.find(end)) < 0:
            piece = next(pieces, None)
            if piece is None:
                if held.strip():
                    raise ValueError("archive ends within a record")
                return
            held += piece
        fields = headers(bytes(held[:head]))
        size = head + len(end) + int(fields["content-length"]) + len(end)
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("archive ends within a record")
            held += piece
        yield fields, bytes(held[:size])
        del held[:size]


def _save(folder: str, name: str, parts: list[bytes]) -> None:
    """Write a file under another name first, so that readers never see half of it."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root)
    with system.open_output_stream(part := f"{root}/.{name}.{uuid4().hex}", compression=None) as out:
        for data in parts:
            out.write(data)
    system.move(part, f"{root}/{name}")


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the archives in ``source`` to ``target`` with one gzip member per record.

    Returns the index, which also lies beside each archive: archive, offset, length
    and record_id. ``target`` must be a folder that all executors reach.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, content in (row for batch in batches for row in zip(batch["path"], batch["content"], strict=True)):
            name = path.rpartition("/")[2].split(".")[0] + ".warc.gz"
            members, rows, offset = [], [], 0
            for fields, record in records(content):
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                members.append(packer.compress(record) + packer.flush())
                rows.append((name, offset, len(members[-1]), fields["warc-record-id"]))
                offset += len(members[-1])
            index = pd.DataFrame(rows, columns=["archive", "offset", "length", "record_id"])
            _save(target, name, members)
            _save(target, name + INDEX_SUFFIX, [index.to_json(orient="records", lines=True).encode()])
            yield index

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    return stored(files.select("path", "content").mapInPandas(rewrite, INDEX), "archive-index")


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read normalised archives record by record, by the index beside each.

    Returns archive, offset, page_id, payload_bytes, payload_digest (SHA-256),
    record_type and refers_to. Payloads are checked against their length and digest.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        for path, content in (row for batch in batches for row in zip(batch["path"], batch["content"], strict=True)):
            name = path.rpartition("/")[2]
            with system.open_input_stream(f"{root}/{name}{INDEX_SUFFIX}", compression=None) as lines:
                index = [json.loads(line) for line in lines.read().splitlines()]
            rows = []
            for entry in index:
                member = memoryview(content)[entry["offset"]:entry["offset"] + entry["length"]]
                head, http, payload = zlib.decompress(member, 31).split(END.encode(), 2)
                fields, payload = headers(head), payload[:-len(END)]
                size, digest = int(headers(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
                if fields["warc-type"] == "response" and (len(payload), sha256(payload).hexdigest()) != (size, digest):
                    raise ValueError(f"damaged record {fields['warc-record-id']} in {name}")
                rows.append((name, entry["offset"], _page(fields["warc-record-id"]), size, digest, fields["warc-type"],
                             _page(fields.get("warc-refers-to"))))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")]).astype(
                {"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("path", "content").mapInPandas(read, RECORD)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages``, normalise the archives and read them back, one row per page."""
    spark = pages.sparkSession
    whole, members = new_folder(spark, "archives"), new_folder(spark, "archive-members")
    write_archives(pages, whole)
    normalise(spark, whole, members)
    return read_archives(spark, members).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "offset")
