"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over the bytes of a window, the largest answer
of each filter is kept, and a softmax layer turns these into probabilities. On
one-hot bytes a filter is a sum of table lookups, which is how it is computed.
Training runs in numpy on a bounded sample of labelled windows; prediction
averages over all windows of a text, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kaiten.llm.stored import table
from kaiten.llm.words import slices

WIDTHS, FILTERS = (2, 3, 4), 16
WINDOW = 256
#: Labelled windows that the network learns from, for each language.
SAMPLE_PER_LANGUAGE = 1500
UNDETERMINED = "und"

_REACH = max(WIDTHS) - 1
_LETTER = regex.compile(r"\p{L}")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, zero-padded and lower-cased, with the text and the bytes of each."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), count)
    within = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    if not len(text):
        return np.zeros((0, WINDOW + _REACH), np.uint8), text, within
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    place = within[:, None] + np.arange(WINDOW + _REACH)
    inside = place < sizes[text][:, None]
    out = np.where(inside, _LOWER[data[np.where(inside, place + offsets[text][:, None], offsets[0])]], 0).astype(np.uint8)
    return out, text, np.minimum(sizes[text] - within, WINDOW)


@dataclass
class ByteNetwork:
    """tables[i][j]: what a byte at place j adds to each filter of width WIDTHS[i]."""

    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def trained(cls, windows: np.ndarray, labels: np.ndarray, languages: list[str], rounds: int = 10, seed: int = 0) -> ByteNetwork:
        """Fit by Adam on the cross-entropy; labels are places in ``languages``."""
        rng = np.random.default_rng(seed)
        tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        net = cls(languages, tables, rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
                  np.zeros(len(languages), np.float32))
        values = [*net.tables, net.weights, net.bias]
        mean, spread = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        step = 0
        for _ in range(rounds):
            order = rng.permutation(len(windows))
            for chosen in np.split(order, range(64, len(order), 64)) if len(order) else ():
                step += 1
                for v, g, m, s in zip(values, net._gradients(windows[chosen], labels[chosen]), mean, spread):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    v -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
        return net

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        rows = np.arange(len(x))
        answers, where = [], []
        for t in self.tables:
            a = sum(t[j][x[:, j:j + WINDOW]] for j in range(len(t)))
            where.append(a.argmax(1))
            answers.append(np.take_along_axis(a, where[-1][:, None], 1)[:, 0])
        pooled = np.concatenate(answers, 1)
        active = np.maximum(pooled, 0)
        error = _softmax(active @ self.weights + self.bias)
        error[rows, y] -= 1
        error /= len(x)
        back = (error @ self.weights.T) * (pooled > 0)
        out = []
        for i, t in enumerate(self.tables):
            g = np.zeros_like(t)
            part = back[:, i * FILTERS:(i + 1) * FILTERS]
            for j in range(len(t)):
                np.add.at(g[j], (x[rows[:, None], where[i] + j], np.arange(FILTERS)), part)
            out.append(g)
        return [*out, active.T @ error, error.sum(0)]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The filters as lookups by byte pair: for the first two bytes, and for the two after them."""
        two, three, four = self.tables
        both = lambda a, b: (a[:, None] + b[None, :]).reshape(65536, FILTERS)
        near = np.concatenate([both(two[0], two[1]), both(three[0], three[1]), both(four[0], four[1])], 1)
        return near, np.concatenate([both(three[2], 0 * three[2]), both(four[2], four[3])], 1)

    def probabilities(self, windows: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        pooled = np.empty((len(windows), len(WIDTHS) * FILTERS), np.float32)
        for i in range(0, len(windows), 16):
            part = windows[i:i + 16].astype(np.uint16)
            index = part[:, :-1] * np.uint16(256) + part[:, 1:]
            answers = pairs[0].take(index[:, :WINDOW], 0)
            answers[:, :, FILTERS:] += pairs[1].take(index[:, 2:WINDOW + 2], 0)
            pooled[i:i + 16] = answers.max(1)
        return _softmax(np.maximum(pooled, 0) @ self.weights + self.bias)


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork:
    """Learn from ``text`` and ``lang``: one window each of up to ``per_language`` distinct texts of a language.

    The texts with the smallest hashes are chosen. The number of distinct texts tells
    how small these hashes are, so that few other rows are gathered, and copies of a
    text count once. Rows without text or lang are left out.
    """
    drawn = F.xxhash64("text")
    begin = F.pmod(drawn, F.greatest(F.lit(1), F.length("text") - WINDOW)).cast("int") + 1
    rows = (labelled.where("lang is not null and text <> ''")
            .select("lang", drawn.alias("drawn"), F.col("text").substr(begin, F.lit(WINDOW)).alias("text")))
    # The estimate is off by a few percent, the count below a limit by a few square roots.
    wanted = 1.3 * per_language + 100
    share = F.lit(wanted) / F.greatest(F.approx_count_distinct("drawn", 0.02), F.lit(1))
    limits = rows.groupBy("lang").agg((F.least(share, F.lit(1.0)) * 2.0**64 - 2.0**63).alias("limit"))
    sample = (rows.join(limits, "lang").where(F.col("drawn") <= F.col("limit"))
              .groupBy("lang", "drawn").agg(F.min("text").alias("text"))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("drawn")))
              .where(F.col("place") <= per_language).select("lang", "text").toArrow())
    langs = sample.column("lang").to_pylist()
    languages = sorted(set(langs))
    windows, text, _ = windows_of(sample.column("text").combine_chunks())
    labels = np.array([languages.index(x) for x in langs], np.int64)
    return ByteNetwork.trained(windows, labels[text], languages)


def predict_languages(docs: DataFrame, network: ByteNetwork, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of docs, ``lang_pred`` and its probability ``score``.

    A text that is null or has no letter gets ``und`` with score 0, as does every
    text if the network knows no language. Other texts are judged by all their
    windows, each weighted by its bytes. Only ``text`` is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        pairs = net.pairs()
        for batch in slices(batches, "text", 1 << 20):
            texts = batch.column("text")
            known = [bool(net.languages) and t is not None and _LETTER.search(t) is not None for t in texts.to_pylist()]
            total = np.zeros((len(texts), max(1, len(net.languages))))
            if net.languages:
                windows, text, size = windows_of(texts)
                np.add.at(total, text, net.probabilities(windows, pairs) * size[:, None])
            total /= np.maximum(total.sum(1, keepdims=True), 1e-9)
            best = total.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep),
                 pa.array([net.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, total.max(1), 0.0).clip(0, 1), pa.float64())], names=[*keep, "lang_pred", "score"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, f"{schema}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    network = fit(docs.where(~held_out & F.col("doc_id").isNotNull()).select("text", "lang"))
    return predict_languages(docs.select("doc_id", "text"), network, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
