"""Web archives written and read back, against the pages they were made from."""

import base64
import gzip
import hashlib
import os
import zlib

import pytest

from campusflow.llm.web_archives import archive_index, archive_records, page_id, read_records, split_archives, write_archives


def members(path):
    """How many gzip members a file has."""
    with open(path, "rb") as file:
        data, n = file.read(), 0
    while data:
        inflate = zlib.decompressobj(31)
        inflate.decompress(data)
        data, n = inflate.unused_data, n + 1
    return n


def test_pages_come_back_from_archives(spark, tmp_path):
    html = [None, "", "<p>é 漢\r\n\r\nWARC/1.1\r\n</p>", "same", "same", "x" * 3_000_000, "same\n", "", "\r\n\r\n"] + ["common"] * 60
    rows = [(i, None if i == 3 else f"http://a.example/{i}\r\nX: 1", t, "mine", i) for i, t in enumerate(html)]
    rows += [rows[2], (None, "http://b.example", "no id", "mine", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string, refers_to int").repartition(3)
    write_archives(archive_records(pages), f"{tmp_path}/streams")
    split = split_archives(spark, f"{tmp_path}/streams", f"{tmp_path}/archives")
    assert all(members(f"{tmp_path}/streams/{f}") == 1 for f in os.listdir(f"{tmp_path}/streams") if f.endswith(".gz"))
    archives = [f"{tmp_path}/archives/{f}" for f in os.listdir(f"{tmp_path}/archives") if f.endswith(".gz")]
    assert sum(members(a) for a in archives) == len(rows) == split.count()
    for place in split.collect():
        with open(place.archive.removeprefix("file:"), "rb") as file:
            file.seek(place.offset)
            assert place.record_id.encode() in gzip.decompress(file.read(place.length))

    latest = {}
    for page, _, text, *_ in rows:
        if page is not None:
            latest[text or ""] = max(latest.get(text or "", page), page)
    found = read_records(split).withColumn("page", page_id("record_id")).withColumn("source", page_id("refers_to")).collect()
    assert sorted(str(r.page) for r in found) == sorted(str(r[0]) for r in rows)
    for r in found:
        text = "no id" if r.page is None else html[r.page] or ""
        source = latest.get(text, r.page)
        assert (r.record_type, r.source) == (("response", None) if source == r.page else ("revisit", source))
        assert r.payload == (None if r.record_type == "revisit" else text.encode())
        assert r.payload_bytes == len(text.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        assert r.page is None or r.target_uri == ("urn:page:3" if r.page == 3 else f"http://a.example/{r.page}X:1")
    one = archive_index(spark, f"{tmp_path}/archives").where("record_id = '<urn:page:5>'")
    assert [len(r.payload) for r in read_records(one).collect()] == [3_000_000]

    # small pages may be kept whole, and an empty table makes empty archives
    assert archive_records(pages, least_bytes=7).where("record LIKE '%WARC-Type: revisit%'").count() == 0
    write_archives(archive_records(pages.limit(0)), f"{tmp_path}/none")
    assert read_records(split_archives(spark, f"{tmp_path}/none", f"{tmp_path}/none-split")).count() == 0


def test_a_broken_archive_is_an_error(spark, tmp_path):
    whole = b"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 40\r\n\r\nshort"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(gzip.compress(whole))
    with pytest.raises(Exception, match="the archive ends within record"):
        split_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not [f for f in os.listdir(tmp_path / "out") if f.endswith(".warc.gz")]
