import hashlib
import re

import pytest

from kaiten.llm.fill_in_middle import document_samples, fill_in_middle, restore

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, seed=42, share=50, suffix_first=80, markers=("<P>", "<S>", "<M>")):
    text = text or ""
    units, n = UNITS.findall(text), len(UNITS.findall(text))
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in markers) or h[2] % 100 >= share:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    p, s, m = markers
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), s + suffix + p + prefix + m + middle
    return n, "psm", len(prefix), len(middle), p + prefix + s + suffix + m + middle


@pytest.fixture(scope="module")
def docs(odd_texts, prose):
    # Made-up texts, some with markers or parts of them.
    texts = [*odd_texts, "a <P> b", "ends in <S", "M> begins", "<", " lead and trail \n", *(prose(i, i * 7 % 90) for i in range(60))]
    return [(i, t, "x") for i, t in enumerate(texts * 3)] + [(None, "no id at all", "x"), (3, "same id", "x"), (3, "same id", "x")]


def test_equals_a_plain_version_and_restores(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id int, text string, form string")
    for options in ({}, {"seed": 7, "share": 100, "suffix_first": 40}, {"share": 100, "markers": ("<|pre|>", "<|suffix|>", "<|m|>")}):
        named = {{"share": "rearranged"}.get(k, k): v for k, v in options.items()}
        samples = fill_in_middle(frame, **named)
        got = [tuple(r) for r in samples.collect()]
        assert sorted(got, key=str) == sorted(((i, *expected(i, t, **options)) for i, t, _ in docs), key=str)
        back = restore(samples, ["doc_id", "form"], options.get("markers", ("<P>", "<S>", "<M>"))).collect()
        assert sorted((str(r.doc_id), r.text) for r in back) == sorted((str(i), t or "") for i, t, _ in docs)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_empty_table_and_unclear_markers(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id int, text string, form string")
    assert fill_in_middle(frame.limit(0)).count() == 0
    for markers in (("<P>", "<P>", "<M>"), ("<P", "<P>", "<M>"), ("a<", "<b", "c"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            fill_in_middle(frame, markers=markers)


def test_all_documents_are_restored(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    rows = document_samples(spark, sf001).collect()
    assert {r.doc_id: r.restored_sha256 for r in rows} == {i: digest(t) for i, t in texts.items()} and len(rows) == len(texts)
    assert all(r.output_sha256 == digest(expected(r.doc_id, texts[r.doc_id])[4]) for r in rows)
