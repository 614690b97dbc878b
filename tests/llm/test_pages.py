"""Web archives and dated URL lists.  All addresses and payloads are made up."""

from __future__ import annotations

import hashlib
import io

import pytest
import zstandard
from pyspark.sql import functions as F

from fareline.llm import url_lists, warc


def test_archives_round_trip(spark, scratch):
    long = "<p>é page</p>" * 40
    rows = [(5, "http://a/1", long), (2, "http://a/2", long), (9, "http://b", long), (3, "http://c", "short"), (4, "http://d", "short")]
    rows += [(6, None, None), (7, "http://e x\r\ny", ""), (None, "http://f", long), (8, "http://g", "\r\n\r\n" * 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = warc.read_archives(warc.write_archives(pages.repartition(2), scratch)).collect()
    assert len(read) == len(rows)
    found = {r["page_id"]: r for r in read}
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), found[page_id]
        first = 2 if html == long and page_id not in (2, None) else None
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == ("revisit" if first else "response", first)
        assert r["html"] == (None if first else html or "")
    assert warc.read_archives(warc.write_archives(pages.limit(0), scratch)).count() == 0


def test_archive_starts_with_its_dictionary():
    class Kept(io.BytesIO):
        def close(self):
            self.data = self.getvalue()

    out = Kept()
    writer = warc.ArchiveWriter(out, sample_bytes=40_000)
    records = [warc.archive_record(i, f"http://x/{i}", f"<html>page {i * i} of many</html>".encode() * 9) for i in range(300)]
    for record in records:
        writer.add(record)
    writer.close()
    assert int.from_bytes(out.data[:4], "little") == warc.DICTIONARY_FRAME
    assert list(warc.read_archive(io.BytesIO(out.data), chunk=777)) == records
    assert len(out.data) - warc.DICTIONARY_BYTES < sum(len(zstandard.compress(r)) for r in records)


@pytest.mark.parametrize(
    ("url", "host"),
    [("https://U:p@Www.Example.com.:80/x?y@z", "www.example.com"), ("http://a.b#c", "a.b"), ("nothing", ""), ("//x.y/", "")],
)
def test_hosts(spark, url, host):
    assert spark.range(1).select(url_lists.url_host(F.lit(url))).first()[0] == host


def test_captures_meet_the_entries_of_their_time(spark):
    changes = [
        ("ads", "Example.com", "2023-02-01", True),
        ("ads", "example.com", "2023-02-05", True),
        ("ads", "example.com", "2023-03-01", False),
        ("ads", "example.com", "2023-05-01", True),
        ("bad", "sub.example.com", "2023-02-10", True),
        ("bad", "other.org", "2023-01-01", False),
        ("bad", None, "2023-01-01", True),
    ]
    listed = spark.createDataFrame(changes, "list_name string, domain string, changed_at string, listed boolean")
    url = "http://sub.example.com/x"
    captures = [(1, url, "2023-01-31"), (2, url, "2023-02-01"), (3, url, "2023-02-28"), (4, url, "2023-03-01"), (5, url, "2023-06-01")]
    captures += [(6, "http://notexample.com/", "2023-02-02"), (7, None, "2023-02-02"), (8, url, None), (9, "http://other.org", "2023-02-02"), (2, url, "2023-02-01")]
    table = spark.createDataFrame([(*c, "x") for c in captures], "page_id long, url string, fetched_at string, lists string")
    found = sorted((r["page_id"], r["lists"], r["blocked"]) for r in url_lists.judge_captures(table, listed).collect())
    expected = {2: ["ads"], 3: ["ads", "bad"], 4: ["bad"], 5: ["ads", "bad"]}
    assert found == sorted((c[0], expected.get(c[0], []), c[0] in expected) for c in captures)
    assert url_lists.judge_captures(table.limit(0), listed).count() == 0
    assert not any(r["blocked"] for r in url_lists.judge_captures(table, listed.limit(0)).collect())
