import hashlib

from kaiten.llm.web_archive import CaptureIndex, archived_pages, read_records, url_key, write_archives
from kaiten.session import run_folder


def expected(pages):
    out = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        same = [p for p, _, h in pages if (h or "").encode() == payload and p is not None]
        refers = max(same) if len(payload) >= 1000 and same and max(same) != page_id else None
        out.append((page_id, url, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers is not None else "response",
                    refers, None if refers is not None else payload))
    return sorted(out, key=str)


def test_round_trip_through_index(spark, odd_texts):
    big = "<p>WARC/1.1\r\n\r\nContent-Length: 5</p>é" * 40
    pages = [(i, f"http://H{i % 7}.example.com/{i % 50}?q=ü", f"<p>{i % 60}</p>") for i in range(500)]
    pages += [(1000 + i, f"http://odd.org/{i}\r\nX: 1 %0A", t) for i, t in enumerate(odd_texts)]
    pages += [(2000, "http://a.b/", big), (2001, "http://a.b/", big), (2002, None, big), (-3, "no scheme", "x" * 999), (4, "", "x" * 999)]
    pages += [(None, None, None), (None, "http://a.b/", big), (7, "http://twice/", "q"), (7, "http://twice/", "q")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = run_folder(spark, "test-archives")
    index = CaptureIndex(write_archives(frame, folder, archive_bytes=3000), lines_per_block=20)
    assert len(index.directory) > 10
    rows = read_records(index.find(frame.select(url_key("url").alias("url_key"))), folder).collect()
    got = sorted(((*r[:6], None if r.payload is None else bytes(r.payload)) for r in rows), key=str)
    assert got == expected(pages)
    some = index.find(frame.where("page_id in (2000, 3)").select(url_key("url").alias("url_key")))
    assert sorted(r.page_id or 0 for r in read_records(some, folder).collect()) == sorted(
        p or 0 for p, u, _ in pages if u in ("http://a.b/", pages[3][1]))


def test_empty_table(spark):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    folder = run_folder(spark, "test-archives")
    index = CaptureIndex(write_archives(frame, folder))
    assert read_records(index.find(frame.select(url_key("url").alias("url_key"))), folder).count() == 0


def test_query_covers_every_page(spark, sf0001):
    assert archived_pages(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/pages.parquet").count()
