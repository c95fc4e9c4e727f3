"""Periodic runs of words: stretches that repeat one sequence of words at least four times.

The words of a batch of texts are compressed by Re-Pair: pairs of neighbouring
symbols that occur often get a symbol of their own, over and over, until each
stretch is one symbol. Two words that lie in one run are neighbours across the
boundary between the two halves of some symbol, and equal symbols have equal runs
across it. So the runs across each symbol's boundary are found once, at one place,
and then translated to all places where the symbol stands. A run that goes on
beyond a symbol is found again, longer, in a symbol around it; of such intervals
the maximal ones are kept.

Words that can't lie in a run are left out before: every five words in a row inside
a run occur twice or more in their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kaiten.llm.words import NOT_SPACE, Words, find_words, mix, slices

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Every so many words in a row within a run occur at least twice in it.
REPEATED_WORDS = 5
#: Candidate periods that are looked at together, to bound memory.
CANDIDATES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _ranges(begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """begin[i], begin[i] + 1, ... (count[i] numbers) for all i, and the i of each."""
    of = np.repeat(np.arange(len(count)), count)
    return np.arange(len(of)) - (np.cumsum(count) - count)[of] + begin[of], of


def _repeating_stretches(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretches in which every REPEATED_WORDS words in a row occur twice or more in their text."""
    none = np.zeros(0, np.int64)
    n = len(hashes) - REPEATED_WORDS + 1
    if n < 2:
        return none, none
    joined = mix(text_of[:n].astype(np.uint64))
    for i in range(REPEATED_WORDS):
        joined = mix(joined + hashes[i:i + n])
    slot = (joined >> np.uint64(44)).astype(np.int64)
    maybe = np.flatnonzero((np.bincount(slot)[slot] > 1) & (text_of[:n] == text_of[REPEATED_WORDS - 1:]))
    _, which, count = np.unique(joined[maybe], return_inverse=True, return_counts=True)
    twice = np.zeros(n + 2, np.int8)
    twice[maybe[count[which] > 1] + 1] = 1
    edge = np.diff(twice)
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + REPEATED_WORDS - 1
    long = end - begin >= LEAST_WORDS
    return begin[long], end[long]


def derivation(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Re-Pair over stretches of words that end before ``ends``: name, begin, middle and end of every pair that was replaced.

    In each round the pairs that are more frequent than the ones overlapping them
    are replaced, all over the batch at once. Counts are compared by their powers
    of two, then by name, so that the number of rounds stays near the logarithm of
    the longest stretch. A symbol's name is a hash of its two halves.
    """
    symbols, begin = words, np.arange(len(words))
    out = []
    while True:
        last = np.isin(np.append(begin[1:], len(words)), ends) if len(begin) else np.zeros(0, bool)
        if last.all():
            break
        name = mix(mix(symbols[:-1]) + symbols[1:])
        _, which, count = np.unique(name, return_inverse=True, return_counts=True)
        rank = (np.log2(count).astype(np.uint64)[which] << np.uint64(58)) | (name >> np.uint64(6)) | np.uint64(1)
        rank = np.concatenate([[0], np.where(last[:-1], np.uint64(0), rank), [0]]).astype(np.uint64)
        # Pairs of equal rank in a row are one symbol repeated: every other one is replaced.
        first = np.flatnonzero(np.diff(rank, prepend=rank[:1] + np.uint64(1)))
        size = np.diff(first, append=len(rank))
        high = rank[first]
        best = (high > 0) & (high > np.append(0, high[:-1])) & (high > np.append(high[1:], 0))
        chosen, _ = _ranges(np.zeros(int(best.sum()), np.int64), (size[best] + 1) // 2)
        chosen = 2 * chosen + np.repeat(first[best], (size[best] + 1) // 2) - 1
        after = np.append(begin, len(words))
        out.append((name[chosen], begin[chosen], begin[chosen + 1], after[chosen + 2]))
        symbols = symbols.copy()
        symbols[chosen] = name[chosen]
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols, begin = symbols[keep], begin[keep]
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)


class _Equality:
    """How far two places of one sequence agree, by hashes of its prefixes."""

    def __init__(self, words: np.ndarray):
        self.powers = np.full(len(words) + 1, _BASE)
        self.powers[0] = 1
        self.powers = np.multiply.accumulate(self.powers)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.powers[:-1], dtype=np.uint64)])

    def reach(self, x: np.ndarray, apart: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """The largest n up to ``most`` so that n words from x on (step 1) or before x (step -1) equal those ``apart`` further on."""
        low, high = np.zeros_like(most), most.copy()
        while (open_ := low < high).any():
            n = np.where(open_, (low + high + 1) // 2, low)
            a, b = (x, x + n) if step > 0 else (x - n, x)
            same = (self.sums[b] - self.sums[a]) * self.powers[apart] == self.sums[b + apart] - self.sums[a + apart]
            low, high = np.where(same, n, low), np.where(same, high, n - 1)
        return low


def _crossing(words: np.ndarray, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs across the middle of each symbol, within it: symbol, begin, end, period.

    At least half of a run, two periods, lies on one side of the middle. There the
    words next to the middle come again one period further on.
    """
    equal, found = _Equality(words), []
    two = mix(words[:-1]) + words[1:]
    for right in (True, False):
        side = end - middle if right else middle - begin
        most = np.where((end - begin >= LEAST_WORDS) & (side >= LEAST_WORDS // 2),
                        np.minimum((end - begin) // LEAST_PERIODS, side // 2), 0)
        total = np.cumsum(most)
        at = 0
        while at < len(most):
            upto = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + CANDIDATES, "right")))
            period, of = _ranges(np.ones(upto - at, np.int64), most[at:upto])
            of += at
            near = middle[of] if right else middle[of] - 2
            same = two[near] == two[near + period if right else near - period]
            period, of = period[same], of[same]
            x = middle[of] if right else middle[of] - period
            start = x - equal.reach(x, period, x - begin[of], -1)
            stop = x + period + equal.reach(x, period, end[of] - x - period, 1)
            run = (start < middle[of]) & (stop > middle[of]) & (stop - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
            found.append((of[run], start[run], stop[run], period[run]))
            at = upto
    return _smallest_period(*(np.concatenate(x) for x in zip(*found)))


def _smallest_period(of: np.ndarray, start: np.ndarray, stop: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """One of several periods of the same interval."""
    order = np.lexsort((period, stop, start, of))
    of, start, stop, period = of[order], start[order], stop[order], period[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    return of[new], start[new], stop[new], period[new]


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and period of every run, in order of begin and period, with words numbered over all texts."""
    hashes = words.hashes(lower=False)
    first, upto = _repeating_stretches(hashes, words.text_of())
    if not len(first):
        return tuple(np.zeros((3, 0), np.int64))
    place, _ = _ranges(first, upto - first)
    sequence = hashes[place]
    names, begin, middle, end = derivation(sequence, np.cumsum(upto - first))
    _, one, symbol = np.unique(names, return_index=True, return_inverse=True)
    of, start, stop, period = _crossing(sequence, begin[one], middle[one], end[one])

    # To all places of each symbol.
    order, count = np.argsort(symbol, kind="stable"), np.bincount(symbol)
    at, run = _ranges((np.cumsum(count) - count)[of], count[of])
    shift = begin[order[at]] - begin[one][of[run]]
    length, period = (stop - start)[run], period[run]
    start = place[start[run] + shift]
    stop = start + length

    # An interval within another one of its period is a part of it.
    order = np.lexsort((-stop, start, period))
    start, stop, period = start[order], stop[order], period[order]
    reached = np.maximum.accumulate(period * (len(hashes) + 1) + stop)
    maximal = np.ones(len(start), bool)
    maximal[1:] = reached[1:] > np.maximum(reached[:-1], period[1:] * (len(hashes) + 1))
    _, start, stop, period = _smallest_period(np.zeros(int(maximal.sum()), np.int64), start[maximal], stop[maximal], period[maximal])
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


def _collapsed(words: Words, start: np.ndarray, stop: np.ndarray, period: np.ndarray) -> pa.Array:
    """The texts without the words that lie in a run behind its first period, joined by single spaces."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, stop, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    text = words.text_of()[kept]
    size = words.ends[kept] - words.starts[kept]
    # Behind each word but the last of a text comes one space.
    space = np.ones(len(kept), bool)
    space[:-1] = text[1:] == text[:-1]
    space[-1:] = False
    at = np.cumsum(size + space) - size - space
    out = np.full(int((size + space).sum()), 0x20, np.uint8)
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.starts[kept]] += 1
    edge[words.ends[kept]] -= 1
    target = np.zeros(len(out) + 1, np.int8)
    target[at] += 1
    target[at + size] -= 1
    out[np.cumsum(target[:-1], dtype=np.int8) > 0] = words.data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    sizes = np.bincount(text, size + space, len(words.first) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.string())


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = find_words(batch.column("text"), NOT_SPACE)
        start, stop, period = find_runs(words)
        text = np.searchsorted(words.first, start, "right") - 1
        ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=batch.num_rows))]).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(start - words.first[text]), pa.array(stop - start), pa.array(period)],
                                          ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(words.first), pa.int64()), pa.ListArray.from_arrays(pa.array(ends), runs),
             _collapsed(words, start, stop, period)], names=["id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The periodic runs of each text, and the text without their repetitions.

    docs: the id column and ``text``; other columns are not read. Words are
    separated by white space. A run is a stretch of words in which words one
    period apart are equal, with the smallest such period, at least LEAST_WORDS
    words and LEAST_PERIODS periods long, that can't be extended to either side.

    Returns the id column, ``n_words``, ``runs`` (start in words from 0, length
    and period, in order of start and period) and ``collapsed``: the words that
    lie in no run or in the first period of each run around them, joined by single
    spaces. A null or blank text has no words and no runs. Repeated rows get equal results.
    """
    rows = docs.select(F.col(id_column).alias("id"), "text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_scan, f"id {kind}, n_words bigint, runs {RUNS}, collapsed string").withColumnRenamed("id", id_column)


def run_summary(docs: DataFrame) -> DataFrame:
    """For each document: how many runs it has, the longest (then first) one, and digests of all runs and of the collapsed text."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    found = periodic_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
