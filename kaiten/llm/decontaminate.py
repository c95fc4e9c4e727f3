"""Benchmark decontamination with suffix arrays over the training texts.

Every task turns its documents into shards of a few hundred thousand words and
builds a suffix array for each: the word positions, sorted by the words that
follow them. Each suffix of a benchmark item is then found by binary search,
which gives every place where a window of the item stands word for word.

Only suffixes that can match take part: those that begin with enough words of
the benchmark's own vocabulary. That loses no match, and leaves a few per cent
of all positions to sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kaiten.llm.stored import stored, table
from kaiten.llm.words import LETTERS_DIGITS, find_words, slices

WINDOW = 10
#: Benchmark text held by a task at one time; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20

SPANS = "array<struct<start:int,end:int>>"
FOUND = f"n_words bigint, hit_spans {SPANS}, item_ids array<string>, longest_match int"


class Windows:
    """The windows of some benchmark items, ready to be searched for.

    ``vocabulary`` holds the sorted word hashes; a word's number is its place
    there plus 1, and 0 stands for any other word. ``low`` and ``high`` are the
    search keys: the window's word numbers, padded below and above.
    """

    def __init__(self, items: pa.Table, window: int):
        words = find_words(items.column("text"), LETTERS_DIGITS)
        hashes = words.hashes()
        self.window = window
        self.vocabulary = np.unique(hashes)
        numbers = (np.searchsorted(self.vocabulary, hashes) + 1).astype(np.uint32)
        counts = np.diff(words.first)
        item = words.text_of()
        length = np.minimum(counts, window)[item] if len(item) else item
        start = np.flatnonzero(np.arange(len(item)) + length <= words.first[1:][item]) if len(item) else item
        self.length, self.item, self.at = length[start], item[start], start
        taken = np.arange(window)[None, :] < self.length[:, None]
        filled = np.where(taken, _following(numbers, start, window), 0)
        self.low = _keys(filled)
        self.high = _keys(np.where(taken, filled, 0xFFFFFFFF))
        self.shortest = int(self.length.min()) if len(start) else 0
        self.ids = items.column("item_id").to_pylist()


def _following(numbers: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    padded = np.concatenate([numbers, np.zeros(window, numbers.dtype)])
    return padded[at[:, None] + np.arange(window)[None, :]]


def _keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    wide = np.ascontiguousarray(numbers.astype(">u4"))
    return wide.view(f"S{4 * wide.shape[1]}").ravel()


def _search(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, list[tuple[int, int, int, int]]]:
    """Words per text, and (text, first word, window, length) for each window found."""
    words = find_words(texts, LETTERS_DIGITS)
    counts = np.diff(words.first)
    if not len(words.starts) or not windows.shortest:
        return counts, np.zeros((0, 4), np.int64)
    hashes = words.hashes()
    place = np.minimum(np.searchsorted(windows.vocabulary, hashes), len(windows.vocabulary) - 1)
    numbers = np.where(windows.vocabulary[place] == hashes, place + 1, 0).astype(np.uint32)
    # How many benchmark words stand in a row from each position on, within its text.
    stop = np.union1d(np.flatnonzero(numbers == 0), words.first[1:])
    position = np.arange(len(numbers))
    run = np.where(numbers == 0, 0, stop[np.searchsorted(stop, position, "right").clip(max=len(stop) - 1)] - position)
    suffixes = np.flatnonzero(run >= windows.shortest)
    near = _following(numbers, suffixes, windows.window)
    near[np.arange(windows.window)[None, :] >= run[suffixes][:, None]] = 0
    keys = _keys(near)
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], suffixes[order]
    low, high = np.searchsorted(keys, windows.low, "left"), np.searchsorted(keys, windows.high, "right")
    found = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(low)), found)
    within = np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found)
    at = suffixes[low[which] + within]
    text = np.searchsorted(words.first, at, "right") - 1
    return counts, np.stack([text, at - words.first[text], which, windows.length[which]], 1)


def _merge(spans: np.ndarray) -> list[dict]:
    """Overlapping and touching (start, end) pairs, joined."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1]]))
    return [{"start": int(a), "end": int(b)} for a, b in zip(spans[new, 0], reach[np.append(new[1:], len(spans)) - 1])]


def _longest(hits: np.ndarray, windows: Windows) -> int:
    """Most words in a row that agree: windows of one item that follow each other in both texts."""
    shift = hits[:, 1] - windows.at[hits[:, 2]]
    order = np.lexsort((hits[:, 1], shift, windows.item[hits[:, 2]]))
    hits, shift, item = hits[order], shift[order], windows.item[hits[order, 2]]
    joined = (np.diff(shift) == 0) & (np.diff(item) == 0) & (np.diff(hits[:, 1]) == 1)
    begin = np.flatnonzero(np.concatenate([[True], ~joined]))
    return int((np.diff(np.append(begin, len(hits))) - 1 + hits[begin, 3]).max())


def find_benchmark_windows(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                           keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where documents repeat benchmark items word for word.

    docs: a ``text`` column and any others; benchmark: ``item_id`` and ``text``.
    A window is ``window`` consecutive words of an item, or the whole item if it
    is shorter. Returns the columns ``keep`` of docs (default: all) plus
    ``n_words``, ``hit_spans`` (word ranges inside found windows, joined),
    ``item_ids`` (as text, sorted, null ids left out) and ``longest_match`` (words).

    A null or empty text has no words and no hits; repeated rows are judged
    alike; an empty benchmark finds nothing. Columns of docs that are named like
    a result are replaced by it.

    The benchmark is sent to the tasks in blocks of about ``block_bytes`` (one longer
    item stands alone), one at a time. All passes but the last read the texts alone and
    write only what they find, by the digest of the text; the last one adds it.
    """
    share = docs.sparkSession.sparkContext.broadcast
    added = T._parse_datatype_string(FOUND)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    none = [F.lit(None).cast(f.dataType).alias(f.name) for f in added]
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    block = lambda part: share(Windows(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow(), window))
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("digest")

    earlier = []
    for part in range(parts - 1):
        windows = block(part)
        found = docs.select("text", *none).mapInArrow(_pass(windows, ["text"]), T.StructType([docs.schema["text"], *added]))
        found = found.where(F.size("hit_spans") > 0).select(digest, "hit_spans", "item_ids", "longest_match")
        earlier.append(stored(found.dropDuplicates(["digest"]), "benchmark-windows"))
        windows.destroy()
    columns = [*dict.fromkeys([*kept, "text"])]
    if earlier:
        joined = lambda c: F.flatten(F.collect_list(c)).alias(c)
        hits = reduce(DataFrame.unionByName, earlier).groupBy("digest").agg(
            joined("hit_spans"), joined("item_ids"), F.max("longest_match").alias("longest_match"))
        rows = docs.select(F.struct(*columns).alias("row"), digest).join(hits, "digest", "left").select(
            *(F.col("row")[c].alias(c) for c in columns), none[0], *added.names[1:])
    else:
        rows = docs.select(*columns, *none)
    return rows.mapInArrow(_pass(block(parts - 1), kept), T.StructType([docs.schema[c] for c in kept] + added.fields))


def _pass(block, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = block.value
        for batch in slices(batches, "text"):
            counts, hits = _search(batch.column("text"), windows)
            spans = [x and _merge(np.array([(s["start"], s["end"]) for s in x], np.int64)) for x in batch.column("hit_spans").to_pylist()]
            items = [set(x or ()) for x in batch.column("item_ids").to_pylist()]
            longest = [x or 0 for x in batch.column("longest_match").to_pylist()]
            hits = hits[np.argsort(hits[:, 0], kind="stable")]
            for own in np.split(hits, np.flatnonzero(np.diff(hits[:, 0])) + 1) if len(hits) else ():
                i = int(own[0, 0])
                old = [(s["start"], s["end"]) for s in spans[i] or ()]
                spans[i] = _merge(np.array([*old, *zip(own[:, 1], own[:, 1] + own[:, 3])], np.int64))
                items[i] |= {windows.ids[j] for j in np.unique(windows.item[own[:, 2]])} - {None}
                longest[i] = max(longest[i], _longest(own, windows))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(counts, pa.int64()),
                 pa.array([s or [] for s in spans], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(longest, pa.int32())],
                names=[*columns, "n_words", "hit_spans", "item_ids", "longest_match"])

    return run


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that repeat no window of the benchmark, with their own columns."""
    columns = docs.columns
    packed = docs.select("text", F.struct(*docs.columns).alias("document"))
    found = find_benchmark_windows(packed, benchmark, window, keep=["document"])
    return found.where(F.size("hit_spans") == 0).select(*(F.col("document")[c].alias(c) for c in columns))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: its words, those inside benchmark windows, and the items they come from."""
    found = find_benchmark_windows(table(spark, folder, "documents").select("doc_id", "text"),
                                   table(spark, folder, "benchmark"), keep=["doc_id"])
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"), "longest_match")
