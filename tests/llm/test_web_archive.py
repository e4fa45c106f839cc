import hashlib
import io

import pytest
import zstandard

from feedlake.llm.web_archive import archived_pages, read_bundles, read_record, write_bundles
from tests.conftest import tables_dir


def test_pages_come_back(spark, scratch):
    long = "<p>é</p>" * 500
    rows = [(1, "http://a.example/\r\nX: y", long), (7, None, long), (3, "http://b.example/", long), (4, "u", "short"),
            (5, "u", "short"), (6, "u", None), (8, "u", ""), (None, "u", "no id"), (9, "u", "x" * 3_000_000), (4, "u", "short"),
            (7, None, long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    places = write_bundles(pages, f"{scratch}/bundles", frame_bytes=5000)
    found = read_bundles(places, f"{scratch}/bundles").collect()
    assert len(found) == len(rows)
    texts = {(i, u): (h or "").encode() for i, u, h in rows}
    for r in found:
        text = texts[r["page_id"], rows[0][1] if r["page_id"] == 1 else r["url"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(text), hashlib.sha1(text).hexdigest())
        revisit = r["page_id"] in (1, 3)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 7) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else text)
    for place in places.collect():
        one = read_record(f"{scratch}/bundles", place["file"], place["frame"], place["start"], place["length"])
        assert one["page_id"] == place["page_id"]


def test_bundles_are_plain_zstandard(spark, scratch):
    pages = spark.createDataFrame([(i, "u", f"page {i} " * 50) for i in range(40)], "page_id long, url string, html string").coalesce(1)
    places = write_bundles(pages, f"{scratch}/bundles", frame_bytes=2000)
    assert places.select("frame").distinct().count() > 5
    whole = b""
    for name in {r["file"] for r in places.collect()}:
        with open(f"{scratch}/bundles/{name}", "rb") as f:
            whole += zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read()), read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == 40


def test_empty_and_whole_tables(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_bundles(write_bundles(pages, f"{scratch}/bundles"), f"{scratch}/bundles").count() == 0
    assert archived_pages(spark, tables_dir("sf0.01")).count() == 250


def test_damage_is_noticed(spark, scratch):
    from feedlake.llm.web_archive import parse_record, warc_record
    record = warc_record(1, "u", b"payload", hashlib.sha1(b"payload").hexdigest(), None, "2020-01-01T00:00:00Z")
    assert parse_record(record)["payload"] == b"payload"
    with pytest.raises(ValueError):
        parse_record(record.replace(b"payload", b"pay1oad"))
