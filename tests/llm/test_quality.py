import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from kaiten.llm.quality import LIMIT, VECTOR, document_quality, outlier_distances, quality_verdicts, without_poor_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            inside |= {i, i + 1, i + 2}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside), failed)


def test_statistics_match_brute_force(spark, prose, odd_texts):
    rng = random.Random(5)
    texts = odd_texts + ["a b c a b c", "a a a a", "a\n\na\n a\na", "# | <b> 😀 &amp; 100%", " lead trail "]
    texts += [" ".join(rng.choice("abcdef") for _ in range(n)) for n in (3, 4, 60, 500)] + [prose(i, 200) + "\nx\nx" for i in range(5)]
    docs = [(i, t, None, "s") for i, t in enumerate(texts)] + [(None, None, None, None)] * 2
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    got = [(r.doc_id, *r[2:7], r.base_failed) for r in quality_verdicts(frame).collect()]
    assert sorted(got, key=str) == sorted([(i, *statistics(t)) for i, t, *_ in docs], key=str)
    assert quality_verdicts(frame.limit(0)).count() == 0


def test_distances_find_outliers_that_widen_the_plain_norm(spark):
    rng = np.random.default_rng(1)
    scatter = rng.normal(size=(4, 4))
    good, bad = rng.normal(size=(900, 4)) @ scatter, rng.normal(size=(100, 4)) * 0.1 + 30
    rows = [(int(i >= 900), *map(float, x)) for i, x in enumerate(np.concatenate([good, bad]))]
    frame = spark.createDataFrame(rows, "bad int, " + ", ".join(f"{v} double" for v in VECTOR)).withColumns({"own": F.lit(1), "lang": F.lit(2)})
    out = outlier_distances(frame).groupBy("bad").agg(F.min("distance"), F.max("distance")).orderBy("bad").collect()
    assert out[0][2] < LIMIT < out[1][1]


def test_rejects_junk_and_keeps_columns(spark, prose):
    docs = [(i, prose(i, 100 + i), "en", "web") for i in range(400)]
    junk = [(1000 + i, " ".join(f"|{j * i}|$$%%##{j}<>" for j in range(300)), "en", "web") for i in range(1, 9)]
    frame = spark.createDataFrame(docs + junk + [(2000, None, None, None)], "doc_id long, text string, lang string, source string")
    kept = without_poor_texts(frame)
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == list(range(400))


def test_query_covers_every_document(spark, sf0001):
    assert document_quality(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
