import hashlib
import random

from lotbook.llm import warc

SCHEMA = "page_id long, url string, html string, type string, block string"


def test_round_trip_with_revisits_and_segments(spark, tmp_path):
    rng = random.Random(4)
    html = ["é<p>\r\n\r\nWARC/1.1\r\n" * 60, "x" * 999, "y" * 1000, "".join(rng.choices("aé😀\n", k=90_000)), "", None, "0\r\n\r\n" * 300]
    pages = [(i, f"http://a.example/{i}\r\nWARC-Type: odd", html[i % len(html)], "clash", "clash") for i in range(40)]
    pages += [(39, None, html[39 % len(html)], "", ""), (None, "u", "y" * 1000, "", ""), (None, "u", "only once" * 200, "", "")]
    spark.createDataFrame(pages, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    found = warc.archived_pages(spark, str(tmp_path)).collect()
    expected = []
    for page_id, _, text, *_ in pages:
        payload = (text or "").encode()
        equal = [p for p, _, other, *_ in pages if p is not None and (other or "") == (text or "")]
        response = max(equal) if equal and len(payload) >= 1000 else page_id
        revisit = response != page_id
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response",
                         response if revisit else None))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_lost_segments_are_noticed(spark):
    records = [("a", "response", None, None, None, None, 1, 0, b"12"), ("b", "continuation", None, None, None, "a", 3, 6, b"56"),
               ("c", "response", None, None, None, None, 1, 0, b"HTTP/1.1 200 OK\r\n\r\nab"), ("d", "continuation", None, None, None, "c", 2, 22, b"c")]
    found = {r.record_id: r for r in warc.decode_pages(warc.reassemble(spark.createDataFrame(records, warc.RECORD_SCHEMA))).collect()}
    assert found["a"].payload is None and bytes(found["c"].payload) == b"abc"


def test_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0


def test_chunked_coding():
    for size in (0, 1, 8192, 20_000):
        assert warc.dechunked(warc.chunked(b"\r\n" * size)) == b"\r\n" * size


def test_long_pages_give_archives_of_limited_size(spark, tmp_path, monkeypatch):
    """Made-up pages of 20,000 bytes with room for five in an archive."""
    monkeypatch.setattr(warc, "FILE_BYTES", 100_000)
    pages = spark.range(40).coalesce(1).selectExpr("id as page_id", "'http://a' as url", "repeat(concat('p', id % 10), 10000) || id as html")
    warc.write_archives(pages, f"{tmp_path}/archives")
    assert 8 <= len(list((tmp_path / "archives").glob("*.gz"))) <= 10
    assert warc.decode_pages(warc.reassemble(warc.read_records(spark, f"{tmp_path}/archives"))).where("payload_bytes > 20000").count() == 40
