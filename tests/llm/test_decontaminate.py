import re

from kaiten.llm import decontaminate
from kaiten.llm.decontaminate import find_benchmark_windows, without_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    w, hit, found = words(text), set(), set()
    for item_id, item in items:
        v = words(item)
        n = min(window, len(v))
        for j in range(len(v) - n + 1) if n else ():
            for i in range(len(w) - n + 1):
                if w[i:i + n] == v[j:j + n]:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
    return len(w), len(hit), sorted(found)


def rows(frame):
    return sorted(((r.doc_id, r.n_words, sum(s.end - s.start for s in r.hit_spans), list(r.item_ids))
                   for r in frame.collect()), key=str)


def cases(prose, odd_texts):
    items = [(1, prose(1, 30)), (2, prose(2, 12)), (3, "short Item"), (4, None), (5, " ... "), (6, prose(1, 30))]
    a, b = items[0][1], items[1][1]
    texts = odd_texts + [a, a.upper(), f"{prose(9, 50)} {a[20:]} {prose(8, 5)}", f"{b}. {b}; {prose(7, 3)}", "a short, ITEM!",
                         " ".join(a.split()[:9]), " ".join(a.split()[:10]), "short", "item", prose(5, 300)]
    return items, list(enumerate(texts)) + [(3, a)]


def test_windows_match_brute_force(spark, prose, odd_texts):
    items, docs = cases(prose, odd_texts)
    docs = [d for d in docs if len(d[1] or "") < 50000]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(((i, *brute_force(t, items)) for i, t in docs), key=str)
    assert rows(find_benchmark_windows(frame, bench)) == want
    assert rows(find_benchmark_windows(frame, bench, block_bytes=100)) == want


def test_longest_match_counts_words_in_a_row(spark, prose):
    item = prose(1, 40)
    text = f"{prose(2, 20)} {' '.join(item.split()[5:30])} {prose(3, 20)}"
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = find_benchmark_windows(frame, spark.createDataFrame([(1, item)], "item_id long, text string")).first()
    assert found.longest_match == 25


def test_removal_keeps_columns_and_clean_rows(spark, prose, odd_texts):
    items, docs = cases(prose, odd_texts)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, n_words string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    kept = without_benchmark(frame, bench)
    assert kept.columns == frame.columns
    clean = [i for i, t in docs if len(t or "") > 50000 or not brute_force(t, items)[1]]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(clean)
    assert without_benchmark(frame, bench.limit(0)).count() == len(docs)
    assert without_benchmark(frame.limit(0), bench).count() == 0


def test_query_columns(spark, sf0001):
    out = decontaminate.contaminated_documents(spark, sf0001)
    assert out.columns[:6] == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert out.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()


def test_blocks_of_the_benchmark_find_what_one_block_finds(spark, prose, odd_texts):
    items, docs = cases(prose, odd_texts)
    frame = spark.createDataFrame([(i, t, "kept") for i, t in docs * 3], "doc_id long, text string, digest string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    one, many = (find_benchmark_windows(frame, bench, block_bytes=n) for n in (1 << 20, 60))
    assert one.schema == many.schema and {r.digest for r in many.collect()} == {"kept"}
    shown = lambda out: sorted(str((r.doc_id, r.text, r.n_words, r.hit_spans, r.item_ids)) for r in out.collect())
    assert shown(one) == shown(many)
