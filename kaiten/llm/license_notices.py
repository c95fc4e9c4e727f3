"""License notices in texts, also where a few letters differ.

A notice that stands in a text with at most k edits has at least one of any
k + 1 separate pieces of it unharmed. So exact search for k + 1 words, or parts
of long words, of each notice finds all candidates, and only the text around them goes to the regex
library's matching with bounded errors, which confirms the notice and gives its
place and its edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from kaiten.llm.stored import table
from kaiten.llm.words import LETTERS_DIGITS, find_words, slices

#: Phrases searched for word by word, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Notices searched for with edits: words, label.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution license": "cc-by",
    "licensed under cc by": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by nd": "cc-by-nd",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nc nd": "cc-by-nc-nd",
    "licensed under cc by nc sa": "cc-by-nc-sa",
    "dedicated to the public domain": "public-domain",
    "no part of this publication may be reproduced": "reserved",
}
#: Words that tell licences apart, as numbers do: at the end of a notice they must stand as written, and no other may follow.
TELLING = {"by", "nc", "nd", "sa"}
#: One edit is allowed for this many letters of a notice before such words.
LETTERS_PER_EDIT = 12
#: Shorter words and parts of words are too common to serve as seeds; a notice allows fewer edits than it has seeds.
SEED_LETTERS = 5

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if LETTERS_DIGITS[c] else 32 for c in range(256))
FOUND = ("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, "
         "score double, notices array<struct<label:string,start:int,end:int,edits:int>>")


class Notice:
    """One notice: its fuzzy pattern and k + 1 long words as exact seeds, halved where they are too few."""

    def __init__(self, words: str, label: str):
        self.label, self.letters = label, len(words)
        loose = words.split()
        while loose[-1] in TELLING or loose[-1].isdigit():
            loose.pop()
        exact = words.split()[len(loose):]
        seeds = sorted((w for w in loose if len(w) >= SEED_LETTERS), key=len, reverse=True)
        wanted = len(" ".join(loose)) // LETTERS_PER_EDIT
        while len(seeds) <= wanted and seeds and len(seeds[0]) >= 2 * SEED_LETTERS:
            word, half = seeds[0], len(seeds[0]) // 2
            seeds = sorted([*seeds[1:], word[:half], word[half:]], key=len, reverse=True)
        self.edits = min(wanted, len(seeds) - 1)
        self.seeds = seeds[:self.edits + 1]
        pattern = f"(?:{' +'.join(loose)}){{e<={self.edits}}}"
        if exact:
            pattern += f" +{' +'.join(exact)}(?![0-9a-z\\x80-\\xff])(?! +(?:{'|'.join(sorted(TELLING))})(?![0-9a-z\\x80-\\xff]))"
        self.pattern, self.best = regex.compile(pattern.encode()), regex.compile(f"(?b){pattern}".encode())

    def search(self, text: bytes, places: list[int]) -> Iterator[tuple[int, int, int]]:
        """(start, end, edits) around the places where a seed stands; twice the notice's length leaves room for blanks."""
        reach, done = 2 * self.letters, 0
        for k, at in enumerate(places):
            if k + 1 < len(places) and places[k + 1] - at <= reach:
                continue
            begin = k
            while begin and places[begin] - places[begin - 1] <= reach:
                begin -= 1
            start = max(done, places[begin] - reach)
            end = min(len(text), at + reach)
            while m := self.pattern.search(text, start, end):
                # The first place comes with needless edits; half a notice more leaves no room for the next place.
                m = self.best.search(text, m.start(), min(end, m.end() + self.letters // 2))
                yield m.start(), m.end(), sum(m.fuzzy_counts)
                start = m.end()
            done = at


def _seed_places(plain: bytes, seeds: set[str]) -> dict[str, np.ndarray]:
    out = {}
    for seed in seeds:
        word, at, found = seed.encode(), -1, []
        while (at := plain.find(word, at + 1)) >= 0:
            found.append(at)
        out[seed] = np.array(found, np.int64)
    return out


def _scan(keep: list[str], phrases: dict[str, str], notices: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fuzzy = [Notice(*n) for n in notices.items()]
        seeds = {s for n in fuzzy for s in n.seeds}
        exact = [(find_words(pa.array([p]), LETTERS_DIGITS).hashes(), label) for p, label in phrases.items()]
        for batch in slices(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            words = find_words(batch.column("text"), LETTERS_DIGITS)
            hashes, text_of, n = words.hashes(), words.text_of(), batch.num_rows
            base: list[list[tuple[int, str]]] = [[] for _ in range(n)]
            for phrase, label in exact:
                if len(hashes) >= len(phrase):
                    starts = len(hashes) - len(phrase) + 1
                    same = text_of[:starts] == text_of[len(phrase) - 1:]
                    for i, h in enumerate(phrase):
                        same &= hashes[i:i + starts] == h
                    for at in np.flatnonzero(same):
                        base[text_of[at]].append((int(at - words.first[text_of[at]]), label))
            sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            places = _seed_places(words.data.tobytes().translate(_PLAIN), seeds)
            notes: list[list[dict]] = [[] for _ in range(n)]
            for notice in fuzzy:
                at = np.unique(np.concatenate([places[s] for s in notice.seeds]))
                own = np.searchsorted(ends, at, "right")
                for i in np.unique(own):
                    raw = texts[int(i)].as_py()
                    near = (at[own == i] - (ends[i] - sizes[i])).tolist()
                    for start, end, edits in notice.search(raw.translate(_PLAIN), near):
                        begin = len(raw[:start].decode(errors="ignore"))
                        notes[i].append({"label": notice.label, "start": begin, "edits": edits,
                                         "end": begin + len(raw[start:end].decode(errors="ignore")), "share": edits / notice.letters})
            score = [1.0 if b else max((1 - x["share"] for x in f), default=0.0) for b, f in zip(base, notes)]
            kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))
            values = [
                pa.array(np.diff(words.first), pa.int64()), pa.array([len(b) for b in base], pa.int64()),
                pa.array([min(b)[0] if b else None for b in base], pa.int64()),
                pa.array([max(b)[0] if b else None for b in base], pa.int64()),
                pa.array([sorted({x for _, x in b}) for b in base], pa.list_(pa.string())),
                pa.array([sorted({x for _, x in b} | {x["label"] for x in f}) for b, f in zip(base, notes)], pa.list_(pa.string())),
                pa.array(score, pa.float64()),
                pa.array([[{k: v for k, v in x.items() if k != "share"} for x in sorted(f, key=lambda x: (x["start"], x["label"]))]
                          for f in notes], kind)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *values],
                                             names=[*keep, *(f.split()[0] for f in FOUND.split(", "))])

    return run


def find_licenses(docs: DataFrame, keep: list[str], phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """License phrases and notices in every text.

    Returns the columns ``keep`` of docs and

    - ``n_words``, the words of the text;
    - ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for the places
      where a phrase's words stand one after the other (null places if none);
    - ``notices``, the notices found with their edits and place in characters;
    - ``labels``, those of phrases and notices; and ``score``, 1 for a phrase and
      otherwise the share of letters of the best notice that are right (0: none).

    A null text counts as empty and has no words; repeated rows are judged alike.
    Words of other scripts are words too, and only A-Z are lower-cased.
    """
    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(_scan(keep, phrases, notices), schema + FOUND)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of all documents."""
    found = find_licenses(table(spark, folder, "documents").select("doc_id", "text"), ["doc_id"])
    return found.selectExpr("doc_id", "n_words", "n_base", "first_word", "last_word", "array_join(base_labels, ',') base_labels",
                            "array_join(labels, ',') labels", "score", "notices")
