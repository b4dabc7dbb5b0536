"""Web archives in which equal payloads are stored once.

The first page with a payload keeps it in a ``response`` record. Later ones
become ``revisit`` records that name the first and hold headers only.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travelfeat.llm.storage import create, open_file

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def _page_uri(page: object) -> str:
    return f"<{_PAGE}{quote(str(page), safe='')}>"


def _page_of(uri: str | None) -> str | None:
    return unquote(uri[len(_PAGE) + 1:-1]) if uri and uri.startswith("<" + _PAGE) else None


def record(page: object, url: str | None, payload: bytes, sha1: bytes, original: object, date: str) -> bytes:
    """One WARC record: a revisit of page ``original``, or a response if that is None."""
    headers = {"WARC-Type": "response" if original is None else "revisit",
               "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page is None else _page_uri(page),
               "WARC-Date": date,
               "WARC-Payload-Digest": "sha1:" + base64.b32encode(sha1).decode()}
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="%:/?#[]@!$&'()*+,;=-._~")
    if original is not None:
        headers |= {"WARC-Refers-To": _page_uri(original), "WARC-Profile": _PROFILE}
    block = _HTTP.format(len(payload)).encode() + (payload if original is None else b"")
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, page: str = "page_id",
                   url: str = "url", html: str = "html") -> None:
    """Write a record for every page to gzipped archives in ``folder``, and a list of them in ``folder/archives``.

    Among pages with equal payloads of at least ``min_bytes`` bytes, the one
    with the smallest id is the response and the others revisit it. A null
    page is an empty payload. Repeated rows of the smallest id, and pages
    without an id, are responses too. Only headers are grouped by payload; the pages
    themselves are shuffled by id. Other columns are not stored.
    """
    rows = pages.select(F.col(f"`{page}`").alias("page"), F.col(f"`{url}`").alias("url"),
                        F.coalesce(F.col(f"`{html}`").cast("binary"), F.lit(b"")).alias("payload"))
    headers = rows.select("page", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size"))
    originals = (headers.where(F.col("size") >= min_bytes).groupBy("sha1", "size")
                 .agg(F.min("page").alias("original"), F.count("*").alias("pages")).where("pages > 1"))
    revisits = (headers.join(originals, ["sha1", "size"]).where("page > original")
                .select("page", "sha1", "original").distinct())
    resolved = (rows.withColumn("sha1", F.sha1("payload")).join(revisits, ["page", "sha1"], "left")
                .select("page", "url", "payload", "sha1", "original"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator) -> Iterator:
        name, out = f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.warc.gz", None
        try:
            for batch in batches:
                if batch.num_rows:
                    out = out or create(f"{folder}/{name}")
                for k in range(batch.num_rows):
                    this, address, payload, sha1, original = (c[k].as_py() for c in batch.columns)
                    out.write(gzip.compress(record(this, address, payload, bytes.fromhex(sha1), original, date), 6))
        finally:
            if out:
                out.close()
        if out:
            yield type(batch).from_pydict({"file": [name]})

    resolved.mapInArrow(write, "file string").write.parquet(f"{folder}/archives")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive that is not compressed."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives that ``write_archives`` listed in ``folder``.

    Returns page, url, payload_bytes, payload_digest (base32 SHA-1), record_type, refers_to (a page, or null) and
    payload (null for a revisit). A response whose payload doesn't match its digest raises an error.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["file"]:
                rows, size = [], 0
                with open_file(f"{folder}/{name}") as source, gzip.GzipFile(fileobj=source) as stream:
                    for headers, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = next(int(line.partition(b":")[2]) for line in http.split(b"\r\n")
                                      if line.lower().startswith(b"content-length:"))
                        digest, kind = headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"]
                        if kind == "response" and (
                                len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                            raise ValueError(f"damaged record {headers['warc-record-id']} in {name}")
                        url = headers.get("warc-target-uri")
                        rows.append((_page_of(headers["warc-record-id"]), url, length, digest, kind,
                                     _page_of(headers.get("warc-refers-to")), payload if kind == "response" else None))
                        size += len(block)
                        if size > 4 << 20:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    columns = ["page", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    archives = spark.read.parquet(f"{folder}/archives")
    return archives.repartition(max(1, archives.count())).mapInPandas(
        read, "page string, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to string, payload binary")
