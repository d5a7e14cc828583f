import hashlib
import io

import pytest

from tabscope.llm.warc import MAGIC, encode_record, page_number, read_archives, records_in, write_archives
from tabscope.session import scratch_dir


class File(io.BytesIO):
    def size(self):
        return len(self.getvalue())


@pytest.mark.parametrize("step", [1, 7, 100, 10_000])
def test_every_record_is_read_once_for_any_ranges(step):
    # made-up payloads; two hold the gzip magic, and junk lies between the records
    blocks = [b"", b"a" * 300, MAGIC * 9, bytes(range(256)) * 3, b"end" + MAGIC]
    data = b"junk" + b"".join(encode_record({"WARC-Type": "resource"}, b) + MAGIC[:i % 3] for i, b in enumerate(blocks))
    found = [r for s in range(0, len(data), step) for r in records_in(File(data), s, s + step)]
    assert [r.partition(b"\r\n\r\n")[2][:-4] for _, r in found] == blocks


def test_round_trip(spark):
    big = "é" * 100
    rows = [(1, "http://a.example/x\ny", "<p>one</p>"), (2, None, big), (3, "u", big), (4, "u", None), (5, "u", ""),
            (6, "u", "<p>one</p>"), (None, "u", big), (7, "u", "x" * 3_000_000)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    folder = scratch_dir(spark, "archive-test")
    archives = write_archives(pages, folder).cache()
    assert sum(r.records for r in archives.collect()) == 8
    found = read_archives(spark, archives, split_bytes=1000).select(
        "*", page_number("record_id").alias("page"), page_number("refers_to").alias("other")).collect()
    archives.unpersist()
    got = {r.page: (r.record_type, r.payload_bytes, r.payload_digest, r.other) for r in found}
    first = {r[0]: r for r in rows}
    assert len(found) == 8
    for page, (kind, size, digest, other) in got.items():
        raw = (first[page][2] or "").encode()
        assert (size, digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (kind, other) == (("revisit", 2) if page in (3, None) else ("response", None))
    assert {r.page: r.url for r in found}[1] == "http://a.example/x y"
    assert bytes({r.page: r.payload for r in found}[2]).decode() == big


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives = write_archives(pages, scratch_dir(spark, "archive-test"))
    assert read_archives(spark, archives).count() == 0
