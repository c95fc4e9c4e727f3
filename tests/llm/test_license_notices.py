import random
import re

from kaiten.llm.license_notices import LETTERS_PER_EDIT, NOTICES, PHRASES, Notice, document_licenses, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def base(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    starts = [i for i, _ in places] or [None]
    return len(words), len(places), min(starts), max(starts), sorted({x for _, x in places})


def test_phrases_match_brute_force(spark, odd_texts, prose):
    texts = odd_texts + ["CC-BY", "cc", "by", "ccby", "All rights\nreserved, all rights reserved. (CC) BY 4.0", "é cc by é",
                         f"{prose(1, 90)} GNU General  Public-License {prose(2, 9)} cc cc by by", "rights reserved all"]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, "cc by")] * 2
    out = find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), ["doc_id"]).collect()
    got = [(r.doc_id, (r.n_words, r.n_base, r.first_word, r.last_word, list(r.base_labels))) for r in out]
    assert sorted(got, key=str) == sorted([(i, base(t)) for i, t in docs], key=str)
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0


def test_notices_with_edits(spark, prose):
    # Made-up notices, misspelled on purpose.
    texts = {
        "apache-2.0": "Licenced under the Apache License, Version 2.0.",
        "mit": "Permission is herby granted, free of charg",
        "reserved": "No part of this publicaton may be reproducd",
        "public-domain": "dedicated to the\npublic  domian",
        "": "The license under which the public may use version 2 is not named.",
    }
    docs = [(label, f"ü {prose(i, 40)} {t} {prose(i + 9, 40)}", t) for i, (label, t) in enumerate(texts.items())]
    for r in find_licenses(spark.createDataFrame(docs, "label string, text string, notice string"), ["label", "text", "notice"]).collect():
        assert ",".join(r.labels) == r.label
        assert bool(r.label) == (0 < r.score < 1)
        for n in r.notices:
            assert 0 < n.edits and r.text[n.start:n.end].strip() in r.notice


def distance(words, text):
    """The fewest edits between the words and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(words, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(text, 1):
            last, row[j] = row[j], min(last + (c != d), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_edits_match_brute_force(spark, prose):
    """Made-up notices with random wrong, missing and added letters."""
    rng, docs = random.Random(8), []
    loose = {w: label for w, label in NOTICES.items() if not w.endswith((" 0", " by", " nc", " nd", " sa"))}
    for words in loose:
        for edits in range(len(words) // LETTERS_PER_EDIT + 3):
            for _ in range(4):
                text = list(words)
                for _ in range(edits):
                    text[rng.randrange(len(text))] = rng.choice(("", "x", "e", "qz"))
                docs.append(f"{prose(edits, 8)} {''.join(text)} {prose(7, 8)}")
    got = {r.text: set(r.labels) for r in find_licenses(spark.createDataFrame([(d,) for d in docs], "text string"), ["text"]).collect()}
    for text in docs:
        one = re.sub(" +", " ", text)
        phrases = set(base(text)[4])
        assert got[text] == phrases | {label for w, label in loose.items() if distance(w, one) <= len(w) // LETTERS_PER_EDIT}, text


def test_words_that_tell_licences_apart_are_exact(spark):
    texts = {"Licensed under CC BY-ND 4.0": "cc-by,cc-by-nd", "Licenced under CC-BY-NC-SA": "cc-by,cc-by-nc-sa", "licensed under cc by": "cc-by",
             "licensed under cc by ncx": "cc-by", "Licensed under CC BY NC": "cc-by,cc-by-nc", "Licensed under the Apache License, Version 1.1": "",
             "Licensed under the Apache Licence, Version 2.0.": "apache-2.0", "licensed under the apache license version 2 05": ""}
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: ",".join(r.labels) for r in find_licenses(frame, ["text"]).collect()} == texts


def test_every_place_of_a_notice_is_found():
    # Made-up text, misspelled on purpose.
    text = b"released under tha mit license released under the mit license  relesed under the  mit licence"
    notice = Notice("released under the mit license", "mit")
    places = sorted(m.start() for seed in notice.seeds for m in re.finditer(seed.encode(), text))
    assert list(notice.search(text, places)) == [(0, 30, 1), (31, 61, 0), (63, 93, 2)]


def test_every_notice_has_more_seeds_than_edits():
    for words, label in NOTICES.items():
        notice = Notice(words, label)
        loose = re.sub("( by| nc| nd| sa| [0-9])+$", "", words)
        assert len(notice.seeds) == notice.edits + 1 == len(loose) // LETTERS_PER_EDIT + 1
        assert list(notice.search(words.encode(), [0]))[0] == (0, len(words), 0)


def test_query_covers_every_document(spark, sf0001):
    assert document_licenses(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
