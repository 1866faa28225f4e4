"""Web archives: writing pages as records, and making whole-file gzip archives seekable.

An archive compressed as one gzip stream can only be read from its start.  The
normaliser inflates each such file once, as a stream, writes every record as a
gzip member of its own, and puts an index of offsets beside the new file, by which
single records are read later.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.staging import stage
from starhouse.session import new_run_path

LEVEL = 6
INDEX = "archive string, offset long, length long, record_id string"
#: A revisit record with this profile stands for a payload that an earlier record holds.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, folder: str, captured: dt.datetime | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html, payload_sha1, refers_to, refers_to_url) as gzip archives, one per task; returns their paths.

    Rows with ``refers_to`` become revisit records without a payload.  Records are
    dated ``captured``, by default now.  A task that runs again writes another file,
    and only the files returned count.
    """
    date = (captured or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        system, name = fs.FileSystem.from_uri(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        with system.open_output_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=LEVEL, mtime=0) as out:
            for frame in frames:
                for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False):
                    out.write(record(row, date))
        yield pd.DataFrame({"archive": [path]})

    return stage(pages.mapInPandas(write, "archive string"), "archives")


def record(row, date: str) -> bytes:
    """One WARC record of a page: its HTTP response, without the payload if another record holds that."""
    payload = (row.html or "").encode("utf-8")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    first = row.refers_to is None
    if first:
        block += payload
    headers = {
        "WARC-Type": "response" if first else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((row.url or "").split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row.payload_sha1)).decode(),
        "WARC-Profile": None if first else SAME_PAYLOAD,
        "WARC-Refers-To-Target-URI": None if first else " ".join((row.refers_to_url or "").split()),
        "WARC-Refers-To-Date": None if first else date,
        "X-Page-ID": row.page_id,
        "X-Payload-Length": len(payload),
        "X-Refers-To-Page": row.refers_to,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None)]
    return "\r\n".join(lines).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(headers, block, the record's bytes) of each record of an inflated archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        fields = (line.decode("utf-8").partition(":") for line in head[1:])
        headers = {name: value.strip() for name, _, value in fields}
        block = stream.read(int(headers["Content-Length"]))
        yield headers, block, b"".join(head) + b"\r\n" + block + b"\r\n\r\n"


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each file of the column ``archive`` with a gzip member per record; returns the index of all records.

    Each new file has its own index beside it, ``<file>.idx`` with offset, length
    and record id in a line.  A file is streamed, never held whole.
    """

    def rewrite(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for source in frame["archive"]:
                path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                system, name = fs.FileSystem.from_uri(path)
                system.create_dir(name.rpartition("/")[0], recursive=True)
                origin, source_name = fs.FileSystem.from_uri(source)
                index, offset = [], 0
                with origin.open_input_stream(source_name, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream, system.open_output_stream(name, compression=None) as out:
                    for headers, _, whole in records(stream):
                        member = gzip.compress(whole, LEVEL, mtime=0)
                        out.write(member)
                        index.append((path, offset, len(member), headers["WARC-Record-ID"]))
                        offset += len(member)
                with system.open_output_stream(name + ".idx") as side:
                    side.write("".join(f"{at} {size} {key}\n" for _, at, size, key in index).encode())
                yield pd.DataFrame(index, columns=["archive", "offset", "length", "record_id"])

    files = archives.repartition(max(1, archives.count()), "archive")
    return stage(files.mapInPandas(rewrite, INDEX), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """Headers of the indexed records, each read at its offset; payloads are checked against their digest."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for archive, places in frame.groupby("archive"):
                system, name = fs.FileSystem.from_uri(archive)
                with system.open_input_file(name) as file:
                    for offset, length in zip(places["offset"], places["length"]):
                        file.seek(offset)
                        with gzip.GzipFile(fileobj=io.BytesIO(file.read(length))) as member:
                            headers, block, _ = next(records(member))
                        payload = block[block.index(b"\r\n\r\n") + 4 :]
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if headers["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"{archive} at {offset}: payload does not match its digest")
                        rows.append((headers.get("X-Page-ID"), headers["WARC-Target-URI"], int(headers["X-Payload-Length"]), digest, headers["WARC-Type"], headers.get("X-Refers-To-Page")))
            yield pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return index.mapInPandas(read, "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives, normalise them, and read every record back.

    Of pages with equal html the one with the smallest id is stored, the others
    refer to it.  NULL html is empty.  Pages without an id are stored in full, as
    are all rows that share the smallest id.
    """
    kind = pages.schema["page_id"].dataType
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("payload_sha1", F.sha1(F.encode("html", "utf-8")))
    shared = rows.groupBy("payload_sha1").agg(F.min("page_id").alias("first"), F.min_by("url", "page_id").alias("first_url"), F.count("*").alias("n")).where("n > 1").drop("n")
    named = rows.join(shared, "payload_sha1", "left").withColumn("refers_to", F.when(F.col("page_id") > F.col("first"), F.col("first")))
    texts = named.select(F.col("page_id").cast("string"), "url", "html", "payload_sha1", F.col("refers_to").cast("string"), F.col("first_url").alias("refers_to_url"))
    folder = new_run_path(pages.sparkSession, "warc")
    found = read_records(normalise(write_archives(texts, f"{folder}/streams"), f"{folder}/members"))
    return found.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})
