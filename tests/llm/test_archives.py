"""WARC archives: a round trip, splits inside records, and foreign bytes."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pytest

from caregrid.llm import warc

PAGES = "page_id long, url string, html string"


def test_round_trip_over_many_splits(spark, scratch_dir):
    noise = random.Random(4)
    rows = [(i, f"http://x.org/{i}", "".join(chr(noise.randrange(32, 900)) for _ in range(3000))) for i in range(40)]
    rows += [(50, None, "same"), (51, "a b\r\nc", "same"), (7000, "u", "same"), (60, "v", None), (61, "w", "")]
    path = f"{scratch_dir}/archives"
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(2), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(rows)
    response = {50: 7000, 51: 7000, 60: 61}
    for page_id, _, html in rows:
        data, row = (html or "").encode(), got[f"<urn:page:{page_id}>"]
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        if page_id in response:
            assert (row.record_type, row.refers_to) == ("revisit", f"<urn:page:{response[page_id]}>")
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, data)


def test_magic_bytes_inside_a_record():
    html = "x" * 50
    sha1 = hashlib.sha1(html.encode()).hexdigest()
    whole = warc.member(1, "u", html, sha1, 1, 50)
    # A stored, uncompressed member can hold the header bytes of another one.
    stored = gzip.compress(gzip.decompress(whole).replace(b"xxx", warc.MAGIC, 1), 0)
    pieces = [warc.MAGIC + p for p in stored.split(warc.MAGIC)[1:]]
    assert len(pieces) == 2
    members = warc.Members()
    assert members.add(b"\x1f\x8b\x08garbage") == (None, b"\x1f\x8b\x08garbage")
    assert members.add(pieces[0]) == (None, None)
    data, rest = members.add(pieces[1])
    assert rest is None and next(warc.parse(data))[4] == 50


def test_empty_table(spark, scratch_dir):
    warc.write_archives(spark.createDataFrame([], PAGES), f"{scratch_dir}/no-archives")
    assert warc.read_archives(spark, f"{scratch_dir}/no-archives").count() == 0


def test_unpacked_archives_are_an_error(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"WARC/1.0\r\n\r\n"))
    with pytest.raises(Exception, match="without .gz"):
        warc.read_archives(spark, str(tmp_path)).count()
