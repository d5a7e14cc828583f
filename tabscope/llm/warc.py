"""WARC archives: writing with revisit records, and a reader that splits files.

An archive is a row of gzip members, one record each.  It has no index, so a
task that reads a byte range cannot know where a record starts: it looks for the
gzip magic, tries to decode a record header at each place found, and takes the
place only if that succeeds.  A record belongs to the task in whose range it
starts, so every record is read once, whatever the ranges.

Archives are read and written through pyarrow's file systems (local or mounted
folders, HDFS, object stores), because a record has to be read from any byte on.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 20
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else re.sub(r"^(file:)?/+", "file:///", path))


def encode_record(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member; line breaks in header values become spaces."""
    lines = [b"WARC/1.1"] + [f"{k}: {' '.join(v.split())}".encode() for k, v in headers.items()]
    lines += [b"Content-Length: %d" % len(block), b"", block, b"", b""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"\r\n".join(lines)) + packer.flush()


def decode_headers(head: bytes) -> dict[str, str]:
    pairs = (x.partition(b":") for x in head.split(b"\r\n")[1:])
    return {k.decode().lower(): v.strip().decode() for k, _, v in pairs}


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of the page whose response has the same payload."""
    headers = {"WARC-Type": "response" if refers_to is None else "revisit",
               "WARC-Record-ID": f"<{_PAGE}{'' if page_id is None else page_id}>", "WARC-Date": date,
               "WARC-Target-URI": url or "about:blank", "WARC-Payload-Digest": f"sha256:{digest}",
               "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        headers |= {"WARC-Profile": _IDENTICAL, "WARC-Refers-To": f"<{_PAGE}{refers_to}>"}
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    return encode_record(headers, http + (payload if refers_to is None else b""))


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 100,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page below ``folder``; returns ``path`` and ``records`` per archive.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with
    the smallest id is a response and the others revisit it.  A null payload is
    empty.  Repeated rows are written as often as they come; a page without an id
    never serves as the response of others, unless no copy has one.

    Each task writes one archive under a name of its own, so the archives of
    failed attempts are never listed in the result.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = (rows.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
             .filter("copies > 1 and first is not null"))
    # spread anew, so that the join can split the pages of one much copied payload
    first = first.select(F.col("digest"), "first").repartition(first.sparkSession.sparkContext.defaultParallelism)
    rows = rows.join(first, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _open(folder)
        store.create_dir(base, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        count = 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, data, digest, other in zip(
                        *(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                    out.write(page_record(None if pd.isna(page) else int(page), url, data, digest,
                                          None if pd.isna(other) else int(other), date))
                    count += 1
        yield pd.DataFrame({"path": [f"{folder.rstrip('/')}/{name}"], "records": [count]})

    return (rows.select("page_id", "url", "payload", "digest", "refers_to")
            .mapInPandas(write, "path string, records long"))


def records_in(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every record that starts in bytes [start, end) of an archive."""
    size = file.size()
    at, held, base = start, b"", start  # held: bytes of the file from `base` on
    while at < min(end, size):
        found = held.find(MAGIC, at - base)
        if found < 0:
            keep = max(at - base, len(held) - len(MAGIC) + 1)
            base, held = base + keep, held[keep:]
            at = max(at, base)
            file.seek(base + len(held))
            more = file.read(_CHUNK)
            if not more:
                return
            held += more
            continue
        at = base + found
        if at >= end:
            return
        record, after = _member(file, at, held[found:])
        if record is None:
            at += 1
            continue
        yield at, record
        at = after
        if at - base > len(held):
            base, held = at, b""


def _member(file, at: int, held: bytes) -> tuple[bytes | None, int]:
    """The record in the gzip member at an offset and the offset behind it; None if none is there."""
    unpacker, out, read = zlib.decompressobj(31), [], at
    data = held
    try:
        while True:
            if not data:
                file.seek(read)
                data = file.read(_CHUNK)
                if not data:
                    return None, at
            out.append(unpacker.decompress(data))
            read += len(data)
            if len(out) == 1 and len(out[0]) >= 7 and not out[0].startswith(b"WARC/1."):
                return None, at
            if unpacker.eof:
                record = b"".join(out)
                return (record if record.startswith(b"WARC/1.") else None), read - len(unpacker.unused_data)
            data = b""
    except zlib.error:
        return None, at


def read_archives(spark: SparkSession, archives: DataFrame, *, split_bytes: int = 64 << 20,
                  keep_payload: bool = True) -> DataFrame:
    """The records of archives, given a DataFrame with their ``path``.

    One row per record: ``path``, ``offset``, ``record_id``, ``record_type``,
    ``url``, ``refers_to``, ``payload_bytes``, ``payload_digest`` (hexadecimal
    SHA-256) and ``payload`` (null for revisits).  For responses, size and digest
    are those of the payload read; revisits carry them in their headers.  Bytes
    that are no record are skipped.
    """
    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(p, s, s + split_bytes) for p in batch["path"]
                     for s in range(0, _size(p), split_bytes)]
            yield pd.DataFrame(found, columns=["path", "start", "end"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, end in zip(batch["path"], batch["start"], batch["end"]):
                store, name = _open(path)
                with store.open_input_file(name) as file:
                    rows, held = [], 0
                    for offset, record in records_in(file, int(start), int(end)):
                        rows.append((path, offset, *parse_record(record, keep_payload)))
                        held += len(record) if keep_payload else 200
                        if held > _CHUNK * 8:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=names)

    schema = ("path string, offset long, record_id string, record_type string, url string, "
              "refers_to string, payload_bytes long, payload_digest string, payload binary")
    names = [x.split()[0] for x in schema.split(", ")]
    parts = spark.sparkContext.defaultParallelism * 4
    return (archives.select("path").mapInPandas(sizes, "path string, start long, end long")
            .repartition(parts).mapInPandas(read, schema))


def _size(path: str) -> int:
    store, name = _open(path)
    return store.get_file_info(name).size


def parse_record(record: bytes, keep_payload: bool) -> tuple:
    """The columns of a record after its path and offset."""
    head, _, block = record.partition(b"\r\n\r\n")
    headers = decode_headers(head)
    block = block[:int(headers.get("content-length", len(block)))]
    kind, payload, size = headers.get("warc-type"), block, None
    if "application/http" in headers.get("content-type", ""):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = decode_headers(http).get("content-length")
    if kind == "revisit":
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
        payload, size = None, int(size) if size else None
    else:
        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
    bare = lambda name: headers[name].strip("<>") if name in headers else None
    return (bare("warc-record-id"), kind, headers.get("warc-target-uri"), bare("warc-refers-to"),
            size, digest, payload if keep_payload else None)


def page_number(column: str):
    """The page id in a record id that :func:`write_archives` made."""
    return F.expr(f"try_cast(substring({column}, {len(_PAGE) + 1}) as long)")
