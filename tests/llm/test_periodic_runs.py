import hashlib
import random

from kaiten.llm.periodic_runs import periodic_runs, run_summary

SPACE = " \t\n\v\f\r"


def brute_runs(words):
    """Every run of a short text: each period in turn, smaller periods first."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = max(i + 1, j)
    return sorted((s, e - s, q) for (s, e), q in found.items())


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(n):
    """Words of small vocabularies with planted repetitions, some inside others."""
    rng = random.Random(5)
    for _ in range(n):
        letters = "abcdefgh"[:rng.randint(1, 8)]
        words = []
        while len(words) < rng.choice((5, 30, 150)):
            part = [rng.choice(letters) for _ in range(rng.randint(1, 9))]
            if rng.random() < 0.3:
                part = part * rng.randint(2, 5) + [rng.choice(letters)]
            words += part * rng.randint(1, 6) + words[:rng.randint(0, 4)]
        yield rng.choice((" ", "\n", " \t ")).join(words)


def split(text):
    for c in SPACE:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def test_equals_brute_force(spark, odd_texts, prose):
    texts = [*made_up_texts(400), *(t for t in odd_texts if len(t or "") < 1000), prose(1, 300), " ".join(["one"] * 5), " ".join(["one"] * 6)]
    docs = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "a a a a a a a", 0), (1, texts[1], 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, runs int").repartition(3)
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(frame).collect()), key=str)
    want = []
    for i, text, _ in docs:
        words = split(text)
        runs = brute_runs(words)
        want.append((i, len(words), runs, collapsed(words, runs)))
    assert got == sorted(want, key=str)
    assert sum(len(r) > 1 for _, _, r, _ in got) > 50


def test_long_texts(spark, odd_texts, prose):
    page = prose(3, 5000)
    docs = [(0, "x " * 30000), (1, f"{prose(4, 700)} {' '.join([page] * 4)} end"), (2, f"{page} {page} {page}"), (3, "y" * 70000)]
    got = {r.doc_id: ([tuple(x) for x in r.runs], len(r.collapsed.split())) for r in
           periodic_runs(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {0: ([(0, 30000, 1)], 1), 1: ([(700, 20000, 5000)], 5701), 2: ([], 15000), 3: ([], 1)}


def test_summary(spark):
    docs = [(1, "b a a a a a a c a a a a a a"), (2, None)]
    one, two = run_summary(spark.createDataFrame(docs, "doc_id long, text string")).orderBy("doc_id").collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(one) == (1, 2, 1, 6, 1, 6000, digest("1,6,1\n8,6,1\n"), digest("b a c a"))
    assert tuple(two) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert run_summary(spark.createDataFrame(docs, "doc_id long, text string").limit(0)).count() == 0
