import random
import re

import numpy as np
import pyarrow as pa

from kaiten.llm.components import components
from kaiten.llm.near_duplicates import duplicate_groups, near_duplicates, one_of_each, shingle_sets, signatures


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(docs, width):
    sets = [shingles(t, width) for _, t in docs]
    group = list(range(len(docs)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return sorted((d, len(s), least[top(i)], d == least[top(i)]) for i, ((d, _), s) in enumerate(zip(docs, sets)))


def corpus(prose, odd_texts):
    rng, texts = random.Random(3), list(odd_texts) + ["one", "ONE", "one two", "one  Two\n"]
    for seed in range(12):
        base = prose(seed, 120).split()
        for edits in (0, 0, 1, 3, 5, 6, 7, 8, 9, 10, 12, 14, 20, 40):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    order = list(range(len(texts)))
    rng.shuffle(order)
    return list(zip(order, texts))


def test_groups_match_brute_force(spark, prose, odd_texts):
    docs = corpus(prose, odd_texts)
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n_shingles int")
    for width in (2, 5):
        out = near_duplicates(frame, shingle_words=width)
        assert sorted(map(tuple, out.collect())) == brute_force(docs, width)


def test_one_document_of_each_group_stays(spark, prose, odd_texts):
    docs = corpus(prose, odd_texts)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(r.doc_id for r in one_of_each(frame).collect()) == [r[0] for r in brute_force(docs, 5) if r[3]]


def test_shared_and_missing_ids(spark, prose):
    a, b, c = (prose(i, 60) for i in range(3))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, c), (None, "x y"), (None, "x y")]
    out = one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, a), (2, b), (3, c), (None, "x y")], key=str)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (7, "a b c d"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    out = [(r.doc_id, r.component_id, r.kept) for r in near_duplicates(frame).collect()]
    assert sorted(out, key=str) == sorted([(None, 4, True), (4, 4, True), (4, 4, True), (7, 4, False), (None, None, True)], key=str)
    assert near_duplicates(frame.limit(0)).count() == 0


def test_coordinates_estimate_similarity(prose):
    base = prose(1, 3000).split()
    texts = pa.array([" ".join(base), " ".join(base[:2400])])
    a, b = shingle_sets(texts, 2)
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    same = signatures([a, b], 1000)
    assert abs((same[0] == same[1]).mean() - true) < 0.06


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(500, 501), (501, 502), (900, 900)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    groups = {r.node: r.component for r in found.collect()}
    assert len({groups[i] for i in range(61)}) == 1 and groups[500] == groups[502] != groups[0] and 900 not in groups


def test_query_covers_every_document(spark, sf0001):
    assert duplicate_groups(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
