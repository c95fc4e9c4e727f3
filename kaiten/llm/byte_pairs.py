"""Byte-level BPE: texts to token ids and back, by the ranks of a given vocabulary.

A text is split into words by the vocabulary's pattern, and each distinct word is
encoded once for all its places: of all neighbouring pieces whose bytes together
are a token, those of lowest rank are joined first. Decoding concatenates the
bytes of the ids. Ids are kept packed, four bytes each in little-endian order.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiten.llm.stored import table
from kaiten.llm.words import slices

RANK_FILE = "byte_bpe_50k.tiktoken"
#: A task remembers the ids of this many words and of as many that it met before them.
REMEMBERED = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also the ids."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


@cache
def word_pattern() -> re.Pattern:
    """The split pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.

    The standard library knows no \\p{...}, so the character classes are written
    out from its Unicode tables; white space is that of the Unicode standard.
    """
    kinds = np.array([ord(unicodedata.category(chr(c))[0]) for c in range(sys.maxunicode + 1)], np.uint8)

    def ranges(kind: str) -> str:
        edges = np.flatnonzero(np.diff(kinds == ord(kind), prepend=False, append=False))
        return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.reshape(-1, 2))

    letter, number = ranges("L"), ranges("N")
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word. Pairs wait in a heap by rank, then place, so long words take no quadratic time."""
    if word in ranks:
        return [ranks[word]]
    # Piece i reaches from i to end[i]; begin[e] is where the piece that ends at e starts.
    n = len(word)
    end, begin = list(range(1, n + 1)), list(range(-1, n))
    waiting = [(ranks[word[i:i + 2]], i, i + 1, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
    heapq.heapify(waiting)
    while waiting:
        _, i, middle, j = heapq.heappop(waiting)
        if end[i] != middle or end[middle] != j:
            continue
        end[i], end[middle], begin[j] = j, -1, i
        if i and (pair := ranks.get(word[begin[i]:j])) is not None:
            heapq.heappush(waiting, (pair, begin[i], i, j))
        if j < n and (pair := ranks.get(word[i:end[j]])) is not None:
            heapq.heappush(waiting, (pair, i, j, end[j]))
    out, i = [], 0
    while i < n:
        out.append(ranks[word[i:end[i]]])
        i = end[i]
    return out


class _Memory(dict):
    """Packed ids by word, filled on demand; words in use outlast the others when it fills up."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.older = ranks, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = np.array(encode_word(word.encode(), self.ranks), "<u4").tobytes()
        self[word] = ids
        return ids


def _mapped(docs: DataFrame, keep: list[str], read: str, added: str, start):
    """docs[keep] and the binary column ``added``, made by start()'s function from column ``read``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = start()
        for batch in slices(batches, read):
            values = pa.array([change(x) for x in batch.column(read).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), values], names=[*keep, added])

    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*dict.fromkeys([*keep, read])).mapInArrow(run, f"{schema}`{added}` binary")


def encode(docs: DataFrame, ranks: dict[bytes, int], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of docs and ``token_ids``, the packed ids of the whole ``text``.

    A null text counts as empty and has no ids. Special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        words, ids = word_pattern().findall, _Memory(shared.value)
        return lambda text: b"".join([ids[w] for w in words(text or "")])

    return _mapped(docs, [c for c in keep if c != "token_ids"], "text", "token_ids", start)


def decode(encoded: DataFrame, ranks: dict[bytes, int], keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``decoded``, the bytes that ``token_ids`` stand for (null: none)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def start():
        token = {i: t for t, i in shared.value.items()}
        return lambda ids: b"".join([token[i] for i in np.frombuffer(ids or b"", "<u4").tolist()])

    return _mapped(encoded, [c for c in keep if c != "decoded"], "token_ids", "decoded", start)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """For each ``doc_id``: number of tokens, and SHA-256 of the packed ids and of the decoded bytes."""
    both = decode(encode(docs, ranks, ["doc_id"]), ranks, ["doc_id", "token_ids"])
    return both.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of all documents; ``tokenizers`` is the folder with RANK_FILE (default: $TOKENIZER_DIR)."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return token_digests(table(spark, folder, "documents"), ranks)
