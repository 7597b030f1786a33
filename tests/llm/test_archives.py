"""Web archives: what is written is read back, and equal payloads are stored once."""

import base64
import gzip
import hashlib
import os
import zlib

from ledgerflow.llm import archives

PAGES = [(3, "http://a.example/x y", "<p>é\r\n\r\nWARC/1.1</p>"), (1, "http://b.example", "<p>é\r\n\r\nWARC/1.1</p>"), (4, None, None),
         (5, "http://c.example", ""), (6, "http://d.example", "once"), (6, "http://d.example", "once"), (None, "u", "no id")]


def _digest(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def _content(path: str) -> list[bytes]:
    return [open(os.path.join(path, name), "rb").read() for name in sorted(os.listdir(path)) if name.startswith("part-")]


def test_round_trip_with_revisits(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("payload", archives.F.lit(1))
    path = os.path.join(scratch, "first")
    archives.write_archives(archives.resolve_revisits(archives.page_records(pages)), path)
    rows = archives.read_archives(spark, path).collect()
    got = sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows), key=str)
    text = PAGES[0][2]
    want = [(1, "response", None), (3, "revisit", 1), (4, "response", None), (5, "revisit", 4), (6, "response", None), (6, "response", None), (None, "response", None)]
    html = {1: text, 3: text, 4: "", 5: "", 6: "once", None: "no id"}
    assert got == sorted(((i, kind, to, len(html[i].encode()), _digest(html[i])) for i, kind, to in want), key=str)
    assert {r.page_id: bytes(r.payload).decode() for r in rows if r.payload is not None} == {1: text, 4: "", 6: "once", None: "no id"}
    again = os.path.join(scratch, "second")
    archives.deduplicate_archives(spark, path, again)
    assert sorted(archives.read_archives(spark, again).collect(), key=str) == sorted(rows, key=str)


def test_small_payloads_stay_whole_and_empty_tables_work(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "v", "ab")], "page_id long, url string, html string")
    found = archives.resolve_revisits(archives.page_records(pages), min_bytes=3).collect()
    assert [r.record_type for r in found] == ["response", "response"]
    path = os.path.join(scratch, "none")
    archives.write_archives(archives.resolve_revisits(archives.page_records(pages.where("false"))), path)
    assert archives.read_archives(spark, path).count() == 0


def test_dates_are_in_utc(spark, scratch):
    import datetime as dt

    path = os.path.join(scratch, "tokyo")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        records = archives.page_records(spark.createDataFrame([(1, "u", "ab")], "page_id long, url string, html string"))
        archives.write_archives(archives.resolve_revisits(records), path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    content = b"".join(map(gzip.decompress, _content(path)))
    stated = dt.datetime.fromisoformat(content.split(b"WARC-Date: ")[1].split(b"\r\n")[0].decode())
    assert abs(dt.datetime.now(dt.timezone.utc) - stated) < dt.timedelta(minutes=10)


def test_each_record_is_a_gzip_member_and_files_are_closed_by_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "RUN_BYTES", 2_000)
    monkeypatch.setattr(archives, "RUNS_PER_FILE", 2)
    rows = [(i, "u", hashlib.sha512(str(i).encode()).hexdigest() * 3) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    path = os.path.join(scratch, "many")
    archives.write_archives(archives.resolve_revisits(archives.page_records(pages)), path)
    files, members = _content(path), []
    assert len(files) > 3 and max(map(len, files)) < 6_000
    for rest in files:
        while rest:
            member = zlib.decompressobj(31)
            members.append(member.decompress(rest))
            rest = member.unused_data
    records = [m for m in members if m]
    assert len(records) == 60 and all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in records)
    assert {r.page_id: bytes(r.payload).decode() for r in archives.read_archives(spark, path).collect()} == {i: t for i, _, t in rows}


def test_foreign_archives_keep_other_records_and_http_headers(spark, scratch):
    # A small archive made up for this test, compressed as a whole.
    def record(kind, name, block, *more):
        lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:x:{name}>", "WARC-Date: 2020-01-02T03:04:05Z", *more]
        return "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = "Content-Type: application/http; msgtype="
    ok, moved = b"HTTP/1.1 200 Fine\r\nServer: \xff", b"HTTP/1.1 404 Gone"
    image = b"\x89PNG\r\n\r\n\x00\xfe"
    source, target = os.path.join(scratch, "foreign"), os.path.join(scratch, "clean")
    os.mkdir(source)
    with gzip.open(os.path.join(source, "a.warc.gz"), "wb") as file:
        file.write(record("warcinfo", "0", b"software: none", "Content-Type: application/warc-fields"))
        file.write(record("request", "1", b"GET / HTTP/1.1\r\n\r\n", http + "request", "WARC-Concurrent-To: <urn:x:2>"))
        file.write(record("response", "2", ok + b"\r\n\r\n" + image, http + "response", "WARC-IP-Address: 192.0.2.1"))
        file.write(record("response", "3", moved + b"\r\n\r\n" + image, http + "response", "WARC-Block-Digest: sha1:OLD"))
        file.write(record("response", "4", b"192.0.2.1", "Content-Type: text/dns"))
        file.write(record("revisit", "5", ok, http + "response", "WARC-Payload-Digest: sha1:GONE", "WARC-Refers-To: <urn:x:far>"))
    archives.deduplicate_archives(spark, source, target)
    got = {r.record_id[7:-1]: r for r in archives.read_archives(spark, target).collect()}
    assert {k: (r.record_type, r.refers_to_record) for k, r in got.items()} == {
        "0": ("warcinfo", None), "1": ("request", None), "2": ("response", None), "3": ("revisit", "<urn:x:2>"),
        "4": ("response", None), "5": ("revisit", "<urn:x:far>")}
    assert [got[k].payload and bytes(got[k].payload) for k in "012345"] == [
        b"software: none", b"GET / HTTP/1.1\r\n\r\n", image, None, b"192.0.2.1", None]
    assert bytes(got["2"].http_headers) == ok and bytes(got["3"].http_headers) == moved
    assert got["1"].more_headers == http + "request\r\nWARC-Concurrent-To: <urn:x:2>"
    assert got["3"].more_headers == http + "response" and {r.date for r in got.values()} == {"2020-01-02T03:04:05Z"}
