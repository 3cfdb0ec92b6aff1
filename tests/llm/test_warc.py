import gzip
import random

import pytest

from regiscope.llm import warc


def archived(spark, pages, scratch, **options):
    warc.write_archives(pages, f"{scratch}/archives", **options)
    return {r.url: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}


def test_round_trip_with_revisits(spark, table, scratch):
    # Made-up pages: equal ones, an empty and a null one, one without id, and one far longer than a chunk.
    rng = random.Random(1)
    long = "".join(chr(rng.randrange(0x21, 0x3000)) for _ in range(300_000))
    rows = [(1, "a", "same"), (7, "b", "same"), (3, "c", "same"), (4, "d", ""), (5, "e", None), (6, "f", long), (None, "g", "né\r\n\r\nx")]
    found = archived(spark, table([(*r, 1) for r in rows], "page_id long, url string, html string, payload int"), scratch)
    assert len(found) == len(rows)
    revisits = {"a": "<urn:page:7>", "c": "<urn:page:7>", "d": "<urn:page:5>"}
    for _, url, page in rows:
        payload = (page or "").encode()
        assert found[url].refers_to == revisits.get(url)
        assert found[url].record_type == ("revisit" if url in revisits else "response")
        assert (found[url].payload_bytes, found[url].payload_digest) == (len(payload), warc.payload_digest(payload))
        assert url in revisits or bytes(found[url].payload) == payload


def test_small_payloads_may_stay_unshared(spark, table, scratch):
    rows = [(1, "a", "xy"), (2, "b", "xy"), (3, "c", "xyz"), (4, "d", "xyz")]
    found = archived(spark, table(rows, "page_id long, url string, html string"), scratch, least_shared_bytes=3)
    assert [found[u].record_type for u in "abcd"] == ["response", "response", "revisit", "response"]


def test_empty_table(spark, table, scratch):
    assert archived(spark, table([], "page_id long, url string, html string"), scratch) == {}


@pytest.mark.parametrize("size", [0, 10, 65_536, 200_000])
def test_every_size_is_read_at_the_end_of_an_archive(size):
    records = [warc.write_record(i, "u", b"z" * size, "2020-01-01T00:00:00Z") for i in range(2)]
    assert [len(r["payload"]) for r in warc.read_records(b"".join(records) + b"\0")] == [size, size]


def test_damaged_archives_are_refused():
    record = warc.write_record(1, "u", b"payload " * 50, "2020-01-01T00:00:00Z")
    changed = warc.write_record(1, "u", b"payload", "2020-01-01T00:00:00Z")
    for archive in (record[:-20], b"junk" + record, changed[:40] + b"\1\2\3" + changed[43:]):
        with pytest.raises(warc.WarcError):
            list(warc.read_records(archive))


def test_archives_of_other_tools(spark, scratch):
    # A made-up archive as crawlers write them: some header fields are missing or have no blank behind the colon.
    def record(block, *lines):
        return gzip.compress("\r\n".join(["WARC/1.0", *lines, f"Content-Length:{len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http, chunked = "Content-Type: application/http; msgtype=response", b"4\r\nWiki\r\n6;x=1\r\npedia \r\n0\r\n\r\n"
    archive = [
        record(b"software: some crawler\r\n", "WARC-Type: warcinfo", "WARC-Record-ID: <urn:uuid:1>", "Content-Type: application/warc-fields"),
        record(b"GET / HTTP/1.1\r\nHost: a.org\r\n\r\n", "WARC-Type: request", "WARC-Record-ID: <urn:uuid:2>", "Content-Type: application/http; msgtype=request"),
        record(b"HTTP/1.1 200 OK\r\n\r\n<p>no length", "WARC-Type:response", "WARC-Record-ID: <urn:uuid:3>", http, "WARC-Payload-Digest: md5:abc"),
        record(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked, "WARC-Type: response", http, f"WARC-Payload-Digest: sha1:{warc.payload_digest(chunked)}"),
        record(b"HTTP/1.1 200 OK\r\n\r\n", "WARC-Type: revisit", http, "WARC-Refers-To: <urn:uuid:3>"),
    ]
    with open(f"{scratch}/crawl.warc.gz", "wb") as f:
        f.write(b"".join(archive))
    found = warc.read_archives(spark, f"{scratch}/crawl.warc.gz").collect()
    assert [(r.record_type, r.payload and bytes(r.payload), r.payload_bytes) for r in found] == [
        ("warcinfo", b"software: some crawler\r\n", 24), ("request", b"", 0), ("response", b"<p>no length", 12), ("response", b"Wikipedia ", 10), ("revisit", None, None),
    ]
    wrong = record(b"HTTP/1.1 200 OK\r\n\r\nx", "WARC-Type: response", http, f"WARC-Payload-Digest: sha1:{warc.payload_digest(b'y')}")
    with pytest.raises(warc.WarcError):
        list(warc.read_records(wrong))
