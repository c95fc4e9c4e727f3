"""Fill-in-the-middle samples: texts cut in three, with the middle moved to the end.

A model that is to fill gaps learns from texts whose middle comes last, behind
markers. All texts of a batch lie in one byte buffer. The cuts of a text say how
far each of its parts moves; these displacements are noted as differences at the
cuts, one cumulative sum gives every byte its own, and one scatter writes all
outputs. Restoring a text is the inverse: the markers give the displacements, and
one gather reads the parts back in their first order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiten.llm.stored import table
from kaiten.llm.words import NOT_SPACE, find_words, slices

#: Before prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Percent of texts that are rearranged, and percent of those whose suffix comes first.
REARRANGED, SUFFIX_FIRST = 50, 80
SEED = 42
PLAIN, PREFIX_FIRST_FORM, SUFFIX_FIRST_FORM = "plain", "psm", "spm"


def _texts(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The texts as bytes (null: empty), their joined bytes, and where each begins and ends in them."""
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    offset = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset] if len(texts) else 0
    total = int(ends[-1]) if len(ends) else 0
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offset:offset + total] if total else np.zeros(0, np.uint8)
    return texts, data, begins, ends


def _strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Texts of the given sizes that stand one after the other in data."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.string())


def _moves(n: int, places: list[np.ndarray], shifts: list[np.ndarray]) -> np.ndarray:
    """The displacement of each of n bytes: from places[k][i] on it is shifts[k][i], up to the next place in order of (i, k)."""
    at, to = np.stack(places, 1).ravel(), np.stack(shifts, 1).ravel()
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, at, np.diff(to, prepend=0))
    return np.cumsum(change[:n])


def _rearrange(markers: tuple[str, str, str], rearranged: int, suffix_first: int):
    marks = [np.frombuffer(m.encode(), np.uint8) for m in markers]
    p, s, m = (len(x) for x in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, data, begin, end = _texts(batch.column("text"))
            words = find_words(batch.column("text"), NOT_SPACE)
            n_words = np.diff(words.first)
            last = np.append(words.ends, 0)[words.first[1:] - 1]
            n = n_words + (np.where(n_words > 0, last, begin) < end)
            h = [batch.column(f"h{k}").to_numpy(zero_copy_only=False) for k in range(1, 5)]

            def cut(k: np.ndarray) -> np.ndarray:
                inside = np.append(words.ends, 0)[np.minimum(words.first[:-1] + k - 1, len(words.ends))]
                return np.where(k == 0, begin, np.where(k <= n_words, inside, end))

            one, two = h[0] % (n + 1), h[1] % (n + 1)
            low, high = cut(np.minimum(one, two)), cut(np.maximum(one, two))
            marked = np.zeros(len(n), bool)
            for marker in markers:
                marked |= pc.match_substring(texts, marker.encode()).to_numpy(zero_copy_only=False)
            plain = (begin == end) | marked | (h[2] % 100 >= rearranged)
            spm = ~plain & (h[3] % 100 < suffix_first)

            size = end - begin + np.where(plain, 0, p + s + m)
            start = np.cumsum(size) - size
            prefix, suffix = low - begin, end - high
            # Where each marker stands in the output; its part follows at once.
            at_p = start + np.where(spm, s + suffix, 0)
            at_s = start + np.where(spm, 0, p + prefix)
            at_m = start + p + s + prefix + suffix
            shifts = [np.where(plain, start, at_p + p) - begin, np.where(plain, start - begin, at_m + m - low),
                      np.where(plain, start - begin, at_s + s - high)]
            out = np.empty(int(size.sum()), np.uint8)
            out[np.arange(len(data)) + _moves(len(data), [begin, low, high], shifts)] = data
            for mark, at in zip(marks, (at_p, at_s, at_m)):
                out[(at[~plain, None] + np.arange(len(mark))).ravel()] = np.tile(mark, int((~plain).sum()))

            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            form = np.where(plain, PLAIN, np.where(spm, SUFFIX_FIRST_FORM, PREFIX_FIRST_FORM))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(form.tolist(), pa.string()),
                 pa.array(chars[low] - chars[begin], pa.int64(), mask=plain), pa.array(chars[high] - chars[low], pa.int64(), mask=plain),
                 _strings(out, size)], names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return run


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", seed: int = SEED, rearranged: int = REARRANGED,
                   suffix_first: int = SUFFIX_FIRST, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Each text as a training sample, part of them with the middle at the end.

    docs: the id column and ``text``; other columns are not read. A text is cut
    between words, a word with the white space before it being one unit. Cuts and
    form follow from the seed and the id alone, so a sample is the same in any run.

    Returns the id column, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null for plain texts) and ``output``: the text itself for
    ``plain``; prefix, suffix, middle for ``psm``; suffix, prefix, middle for
    ``spm``, each behind its marker. A null text counts as empty. Empty texts and
    texts that contain a marker stay plain. Repeated rows give equal samples, and
    a null id counts as an empty one.
    """
    first = {m[:1] for m in markers}
    if len(set(markers)) < 3 or any(not m or first & set(m[1:]) or any(o != m and o.startswith(m) for o in markers) for m in markers):
        raise ValueError(f"markers must differ and begin with a character that they use nowhere else: {markers}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)
    rows = docs.select(F.col(id_column).alias("id"), "text", *(
        F.conv(F.substring(digest, 8 * k - 7, 8), 16, 10).cast("long").alias(f"h{k}") for k in range(1, 5)))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_rearrange(markers, rearranged, suffix_first),
                           f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
                           ).withColumnRenamed("id", id_column)


def _restore(keep: list[str], markers: tuple[str, str, str]):
    p, s, m = (len(x.encode()) for x in markers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "output"):
            texts, data, begin, end = _texts(batch.column("output"))
            form = np.array(batch.column("form").to_pylist(), object)
            spm, plain = form == SUFFIX_FIRST_FORM, form == PLAIN
            at_p, at_s, at_m = (begin + pc.find_substring(texts, x.encode()).to_numpy(zero_copy_only=False) for x in markers)
            # Begin and size of each part in the output; a plain text is all prefix.
            prefix, suffix, middle = np.where(plain, begin, at_p + p), at_s + s, at_m + m
            n_prefix = np.where(plain, end - begin, np.where(spm, at_m, at_s) - prefix)
            n_suffix = np.where(plain, 0, np.where(spm, at_p, at_m) - suffix)
            n_middle = np.where(plain, 0, end - middle)
            size = n_prefix + n_middle + n_suffix
            start = np.cumsum(size) - size
            places = [start, start + n_prefix, start + n_prefix + n_middle]
            total = int(size.sum())
            moves = _moves(total, places, [prefix - places[0], middle - places[1], suffix - places[2]])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), _strings(data[np.arange(total) + moves], size)],
                                             names=[*keep, "text"])

    return run


def restore(samples: DataFrame, keep: list[str], markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """The columns ``keep`` of the samples and the ``text`` that each was made from.

    samples: ``form`` and ``output`` as ``fill_in_middle`` returns them; no kept column may be called ``text``.
    """
    if "text" in keep:
        raise ValueError("a kept column is called text, like the result")
    schema = "".join(f"`{c}` {samples.schema[c].dataType.simpleString()}, " for c in keep)
    return samples.select(*dict.fromkeys([*keep, "form", "output"])).mapInArrow(_restore(keep, markers), f"{schema}text string")


def document_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The sample of every document, and the text restored from it, as digests."""
    digest = lambda column: F.sha2(F.col(column).cast("binary"), 256)
    samples = fill_in_middle(table(spark, folder, "documents")).withColumn("output_sha256", digest("output"))
    own = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    return restore(samples, own).select(*own, digest("text").alias("restored_sha256"))
