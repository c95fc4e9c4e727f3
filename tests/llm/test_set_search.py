import random

import numpy as np
import pytest

from kaiten.llm import set_search
from kaiten.llm.set_search import InvertedLists, part_keys, similar_documents


def shingles(text, width):
    for c in "\t\n\v\f\r":
        text = (text or "").replace(c, " ")
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_groups(docs, width, percent):
    """Links between all pairs of documents, and the smallest id within reach."""
    sets = [shingles(t, width) for _, t in docs]
    first = [i for i, _ in docs]
    changed = True
    links = [(a, b) for a in range(len(docs)) for b in range(a) if sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(first[a], first[b])
            if first[a] != low or first[b] != low:
                first[a] = first[b] = low
                changed = True
    return sorted((i, len(s), f) for (i, _), s, f in zip(docs, sets, first))


@pytest.fixture(scope="module")
def docs(odd_texts, prose):
    """Made-up documents: chains of small edits, copies, quotations of one passage and odd texts."""
    rng, texts = random.Random(2), [*odd_texts, odd_texts[3]]
    for family in range(12):
        words = prose(family, rng.choice((4, 11, 12, 40, 150, 400))).split()
        for _ in range(14):
            texts.append(" ".join(words))
            if rng.random() < 0.8:
                words = list(words)
                for _ in range(rng.randint(1, 1 + len(words) // 60)):
                    words[rng.randrange(len(words))] = rng.choice(("new", "other", "WORDS"))
    texts += [f"{prose(100 + i, 30)} {prose(99, 60)} {prose(200 + i, 30)}" for i in range(25)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("width, percent, block", [(3, 90, 200_000), (2, 80, 200_000), (3, 90, 600), (3, 80, 1500)])
def test_groups_equal_all_pairs(spark, docs, monkeypatch, width, percent, block):
    monkeypatch.setattr(set_search, "BLOCK", block)
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, part string").repartition(4)
    got = similar_documents(frame, shingle_words=width, similarity_percent=percent)
    want = brute_groups(docs, width, percent)
    assert sorted(map(tuple, got.collect())) == want
    assert len({g for *_, g in want}) < len(docs) - 40


def test_linked_sets_share_a_part_and_are_found():
    rng = np.random.default_rng(4)
    pool = np.sort(rng.integers(0, 2**63, 4000, dtype=np.uint64))
    for percent in (70, 80, 90, 95):
        for size in (3, 9, 10, 11, 19, 25, 60, 333, 1000):
            one = np.sort(rng.choice(pool, size, False))
            # As many changes as the similarity allows, in one set or in both.
            for removed in {0, (100 - percent) * size // 100, (100 - percent) * size // 200}:
                two = rng.choice(one, size - removed, False)
                while 100 * len(np.intersect1d(one, two)) >= percent * len(np.union1d(one, two)):
                    last, two = np.sort(two), np.append(two, rng.choice(np.setdiff1d(pool, two)))
                    keys, owner = part_keys([one, last], percent)
                    assert len(last) == len(one) == len(np.intersect1d(one, last)) or set(keys[owner == 0]) & set(keys[owner == 1])
                    lists = InvertedLists([last, pool], percent)
                    assert lists.partners(one, np.ones(2, bool)).tolist() == [0]
                lists = InvertedLists([np.sort(two), pool], percent)
                assert lists.partners(one, np.ones(2, bool)).tolist() == []


def test_missing_ids_repeated_rows_and_an_empty_table(spark, prose):
    rows = [(None, prose(1, 50)), (7, prose(1, 50)), (7, prose(1, 50)), (None, None), (None, prose(2, 50)), (3, "a b")]
    frame = spark.createDataFrame(rows, "doc_id int, text string")
    got = sorted(map(tuple, similar_documents(frame).collect()), key=str)
    assert got == sorted([(None, 46, 7), (7, 46, 7), (7, 46, 7), (None, 0, None), (None, 46, None), (3, 1, 3)], key=str)
    assert similar_documents(frame.limit(0)).count() == 0
