"""Removal of passages of lines that repeat across documents.

A passage is a run of lines with at least so many words. All runs of all
lengths need not be compared: every repeated passage is covered by the shortest
passages inside it, those that end as soon as they have enough words, counted
from each of its lines onwards and backwards. So each document yields at most
two short passages a line, whose digests are compared across all documents. A
part that is quoted anywhere is found everywhere, whatever stands around it.

Digests have 128 bits and are made of the bytes of the lines, so equal digests
mean equal lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kaiten.llm.stored import stored, table
from kaiten.llm.words import NOT_LINE_FEED, NOT_SPACE, find_words, slices

#: Passages of fewer words stay, so that short set phrases are left alone.
LEAST_WORDS = 50
DIGEST_BYTES = 16

PASSAGES = "document long, id {id}, first int, last int, until int, passage binary"
REMOVED = "removed_lines"


def shortest_passages(words: np.ndarray, text: np.ndarray, least_words: int, least_lines: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and line behind the last of the shortest passages from each line onwards and backwards.

    words: words of each line, at least one; text: the number of the text that each line belongs to, ascending.
    """
    n = len(words)
    total = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(n)
    end = np.maximum(np.searchsorted(total, total[:-1] + least_words), lines + least_lines)
    start = np.minimum(np.searchsorted(total, total[1:] - least_words, "right") - 1, lines + 1 - least_lines)
    onwards = end <= np.searchsorted(text, text, "right")
    backwards = start >= np.searchsorted(text, text)
    both = np.unique(np.concatenate([lines[onwards] * (n + 1) + end[onwards], start[backwards] * (n + 1) + lines[backwards] + 1]))
    return both // (n + 1), both % (n + 1)


def _digests(data: memoryview, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [blake2b(data[a:b], digest_size=DIGEST_BYTES).digest() for a, b in zip(starts.tolist(), ends.tolist())]


def _passages(least_words: int, least_lines: int):
    """The shortest passages of each text: line numbers and a digest of the lines that hold a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines = find_words(batch.column("text"), NOT_LINE_FEED)
            word_starts = find_words(batch.column("text"), NOT_SPACE).starts
            words = np.searchsorted(word_starts, lines.ends) - np.searchsorted(word_starts, lines.starts)
            full = words > 0
            feeds = np.concatenate([[0], np.cumsum(~NOT_LINE_FEED[lines.data])])
            text = lines.text_of()
            numbers = (feeds[lines.starts] - feeds[_text_ends(batch.column("text"))[text]])[full]
            text = text[full]
            starts, ends = shortest_passages(words[full], text, least_words, least_lines)
            of_lines = memoryview(b"".join(_digests(memoryview(lines.data), lines.starts[full], lines.ends[full])))
            # Blank lines up to the text's next line go with a passage if that line goes too.
            until = numbers.copy()
            until[:-1] = np.where(text[1:] == text[:-1], numbers[1:] - 1, numbers[:-1])
            own = pa.array(text[starts])
            yield pa.RecordBatch.from_arrays(
                [batch.column("document").take(own), batch.column("id").take(own),
                 *(pa.array(x.astype(np.int32)) for x in (numbers[starts], numbers[ends - 1], until[ends - 1])),
                 pa.array(_digests(of_lines, starts * DIGEST_BYTES, ends * DIGEST_BYTES), pa.binary())],
                names=["document", "id", "first", "last", "until", "passage"])

    return run


def _text_ends(texts: pa.Array) -> np.ndarray:
    sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", least_words: int = LEAST_WORDS, least_lines: int = 2) -> DataFrame:
    """Line ranges to remove: columns ``document`` (a key of id and text), ``first`` and ``last`` line, from 0."""
    source = docs.select(F.xxhash64(id_column, "text").alias("document"), F.col(id_column).alias("id"), "text")
    kind = source.schema["id"].dataType.simpleString()
    passages = stored(source.where("text is not null").mapInArrow(_passages(least_words, least_lines), PASSAGES.format(id=kind)),
                      "passages")
    place = F.struct("id", "document", "first", "last")
    kept = stored(passages.groupBy("passage").agg(F.min(place).alias("kept"), F.max(place).alias("latest"))
                  .where("kept != latest").select("passage", "kept.document", "kept.last"), "repeated-passages")
    kept = kept.toDF("passage", "kept_document", "kept_last")
    # A passage that overlaps its own first occurrence is part of what stays.
    gone = (passages.join(kept, "passage").where("document != kept_document or first > kept_last")
            .select("document", "first", "last", "until").distinct())
    before = Window.partitionBy("document").orderBy("first", "last")
    reach = F.max("until").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = gone.withColumn("apart", F.when(F.col("first") <= reach + 1, 0).otherwise(1))
    return (apart.withColumn("range", F.sum("apart").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("document", "range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("range"))


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", least_words: int = LEAST_WORDS,
                              least_lines: int = 2) -> DataFrame:
    """docs with every repeated passage cut from its ``text`` but for its first occurrence.

    A passage is a run of ``least_lines`` lines or more with ``least_words`` words
    or more that occurs elsewhere, in another document or the same. Its first
    occurrence is that with the smallest id (null before others), then the first
    line. A line goes if any such passage that it belongs to came before.
    Returns all columns of docs and ``removed_lines``, the removed ranges as
    (first, last) line numbers from 0; a column of that name is replaced.

    Null, empty and blank texts come back as they are. Lines without a word are
    passed over when lines are compared, and go if they stand between removed
    lines. Rows that share id and text count as one document.
    """
    gone = repeated_passages(docs, id_column, least_words, least_lines)
    plan = gone.groupBy("document").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))
    columns = [c for c in docs.columns if c != REMOVED]
    rows = docs.select(F.struct(*columns).alias("row"), F.xxhash64(id_column, "text").alias("document"))
    inside = lambda i: F.exists("ranges", lambda r: (r["first"] <= i) & (r["last"] >= i))
    left = F.array_join(F.filter(F.split(F.col("row.text"), "\n"), lambda line, i: ~inside(i)), "\n")
    text = F.when(F.col("ranges").isNull(), F.col("row.text")).otherwise(left)
    none = F.array().cast("array<struct<first:int,last:int>>")
    return rows.join(plan, "document", "left").select(
        *(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns), F.coalesce("ranges", none).alias(REMOVED))


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with repeated passages removed, also those of one long line, and which lines went."""
    return without_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"), least_lines=1)
