"""Exact similarity join on word shingles, by searching inverted lists for enough common entries.

A document is the set of its distinct word shingles; two documents are linked when
their sets share a given part of their union. Within a block of sets, the partners
of a set are those that stand on at least T of its shingles' inverted lists. The
search (DivideSkip) merges the short lists with a heap, which leaves the few sets
that the long lists could still lift to T, and looks these up in the long lists by
binary search.

Sets meet in a block by an exact rule. The shingles' hashes are cut in one part more
than two linked sets can differ in shingles, so linked sets have a part in common.
Parts hold several shingles, so a phrase that many documents quote doesn't bring
them together. Sets chained by common parts form a neighbourhood. Most of those fit
in one block; a large one is dealt out over blocks, and sets outside its main group
are searched for in all of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiten.llm.components import components
from kaiten.llm.near_duplicates import shingle_sets
from kaiten.llm.stored import stored, table
from kaiten.llm.words import mix, slices

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Sets whose sizes lie within one band are cut in equally many parts.
BANDS = [1, 2, 3]
while BANDS[-1] < 1 << 40:
    BANDS.append(max(BANDS[-1] + 1, BANDS[-1] * 5 // 4))
#: So many parts more than needed, as equal parts may be empty in both sets.
SPARE = 1
#: A block holds about so many shingles.
BLOCK = 100_000
#: Bits of the filter by which rows are left out before a join, in words of 64: a broadcast of at most 2**18 rows, however many ids there are.
FILTER_BITS = 1 << 24
#: What a binary search in a long list costs against one step of a merge, by which the lists are divided.
PROBE = 0.0085


def part_keys(sets: list[np.ndarray], similarity_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of each set, and the set of each key; linked sets that differ have a key in common.

    The smaller of two sets decides on the number of parts, so a set is also cut as
    sets of the lower bands that it may be linked with.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    bounds = np.array(BANDS, np.int64)
    band = np.searchsorted(bounds, sizes, "right") - 1
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    while True:
        largest = np.where(band >= 0, bounds[np.maximum(band, 0) + 1] - 1, 0)
        differ = largest * (100 - similarity_percent) // similarity_percent
        chosen = np.flatnonzero((sizes > 0) & (largest * 100 >= sizes * similarity_percent))
        if not len(chosen):
            return np.concatenate(keys), np.concatenate(owners)
        chosen = chosen[differ[chosen] > 0]
        if len(chosen):
            parts = differ[chosen] + 1 + SPARE
            of = np.repeat(np.arange(len(chosen)), sizes[chosen])
            hashes = np.concatenate([sets[i] for i in chosen])
            part = ((hashes >> np.uint64(32)) * parts[of].astype(np.uint64)) >> np.uint64(32)
            new = np.ones(len(of), bool)
            new[1:] = (of[1:] != of[:-1]) | (part[1:] != part[:-1])
            first = np.flatnonzero(new)
            salt = lambda i, p: mix((band[chosen[i]].astype(np.uint64) << np.uint64(48)) + p)
            keys.append(mix(np.add.reduceat(mix(hashes), first) + salt(of[first], part[first])))
            owners.append(chosen[of[first]])
            for i in np.flatnonzero(parts - np.bincount(of[first], minlength=len(chosen)) > SPARE):
                empty = np.setdiff1d(np.arange(parts[i], dtype=np.uint64), part[of == i])
                keys.append(salt(np.full(len(empty), i), empty))
                owners.append(np.full(len(empty), chosen[i]))
        band = band - 1


def _digest(sets: list[np.ndarray]) -> list[pa.Array]:
    """128 bits for each set."""
    return [pa.array(np.array([mix(s + np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64))
            for salt in (3, 2**62 + 9)]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values.view(np.int64)))


def _features(width: int, similarity_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            sets = shingle_sets(batch.column("text"), width)
            keys, owners = part_keys(sets, similarity_percent)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), *_digest(sets),
                 _lists(keys[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(sets)))],
                names=["id", "n_shingles", "key_a", "key_b", "parts"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            sets = shingle_sets(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays([*_digest(sets), _lists(np.concatenate(sets), np.array([len(s) for s in sets]))],
                                             names=["key_a", "key_b", "shingles"])

    return run


class InvertedLists:
    """The sets of one block by their shingles: a sorted list of set numbers for each shingle."""

    def __init__(self, sets: list[np.ndarray], similarity_percent: int):
        self.percent, self.sizes = similarity_percent, np.array([len(s) for s in sets], np.int64)
        flat = np.concatenate(sets)
        self.shingles, which = np.unique(flat, return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        #: All lists one after the other; an entry is its list's number times the number of sets, plus the set.
        self.entries = np.sort(which * len(sets) + owner)
        self.first = np.searchsorted(self.entries, np.arange(len(self.shingles) + 1) * len(sets))

    def partners(self, query: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The sets among ``wanted`` (a mask) that are linked with the query."""
        n, size = len(self.sizes), len(query)
        lists = np.searchsorted(self.shingles, query)
        lists = lists[self.shingles[np.minimum(lists, len(self.shingles) - 1)] == query]
        needed = -(-self.percent * size // 100)
        if len(lists) < needed:
            return np.zeros(0, np.int64)
        lengths = self.first[lists + 1] - self.first[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        long = min(needed - 1, int(needed / (PROBE * np.log2(lengths.max() + 1) + 1)))
        short, long_lists = lists[:len(lists) - long], lists[len(lists) - long:]
        merged = np.fromiter(heapq.merge(*((self.entries[self.first[i]:self.first[i + 1]] - i * n).tolist() for i in short)), np.int64)
        found, common = np.unique(merged, return_counts=True)
        near = (common >= needed - long) & wanted[found]
        near &= (self.sizes[found] * 100 >= size * self.percent) & (size * 100 >= self.sizes[found] * self.percent)
        found, common = found[near], common[near]
        probes = long_lists[:, None] * n + found
        places = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
        common = common + (self.entries[places] == probes).sum(0)
        return found[common * 100 >= (size + self.sizes[found] - common) * self.percent]


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    out = []
    for chunk in column.chunks:
        values, ends = chunk.values.to_numpy().view(np.uint64), chunk.offsets.to_numpy()
        out += [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
    return out


def _groups_within(similarity_percent: int):
    """The linked groups among the sets of a block, each named by its smallest class."""
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("class")
        sets, group = _arrays(block["shingles"]), np.arange(block.num_rows)
        lists = InvertedLists(sets, similarity_percent)
        for i, own in enumerate(sets):
            linked = np.append(group[lists.partners(own, group != group[i])], group[i])
            if len(linked) > 1:
                group[np.isin(group, linked)] = linked.min()
        classes = block["class"].to_numpy()
        return pa.table({"class": classes, "group": classes[group]})

    return run


def _answers(similarity_percent: int):
    """Links between the groups of the sets that ask and those of the sets they find in a block."""
    def run(block: pa.Table) -> pa.Table:
        asks = block["asks"].to_numpy()
        sets, group = _arrays(block["shingles"]), block["group"].to_numpy()
        held = np.flatnonzero(~asks)
        links = set()
        if len(held):
            lists = InvertedLists([sets[i] for i in held], similarity_percent)
            for i in np.flatnonzero(asks):
                links |= {(int(group[i]), int(g)) for g in group[held[lists.partners(sets[i], group[held] != group[i])]]}
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """groups, once the linked ones are one."""
    return (groups.join(components(links), F.col("group") == F.col("node"), "left")
            .select("class", "place", "weight", F.coalesce("component", "group").alias("group")))


def _across_blocks(groups: DataFrame, sets: DataFrame, similarity_percent: int) -> DataFrame:
    """groups of neighbourhoods that lie in several blocks, linked across these.

    First the set that has most parts in common with others is searched for in all
    blocks of its neighbourhood, which joins most of a group of copies at once; then
    all sets outside the largest group are.
    """
    hubs = groups.groupBy("place").agg(F.max_by("class", F.struct("weight", "class")).alias("class"))
    for asking in ("hub", "rest"):
        if asking == "rest":
            largest = (groups.groupBy("place", "group").agg(F.count("*").alias("n"))
                       .groupBy("place").agg(F.max_by("group", F.struct("n", "group")).alias("largest")))
            hubs = groups.join(largest, "place").where(F.col("group") != F.col("largest")).select("place", "class")
        known = sets.join(groups.select("class", "group"), "class")
        queries = (known.join(hubs.select("class"), "class", "left_semi")
                   .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
        both = known.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)))
        links = (both.select("place", "block", "group", "asks", "shingles").groupBy("place", "block")
                 .applyInArrow(_answers(similarity_percent), "a long, b long"))
        groups = stored(_joined(groups, links), "groups")
    return groups


def _rows_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is one of ``ids.id``, so that few others are shuffled with their texts.

    The ids set bits of a filter of fixed size. Rows without their bit go at once;
    the join on the ids themselves decides about the rest.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bits = F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {FILTER_BITS}) % 64 as int))").alias("bit")
    ids = ids.select("id").distinct()
    held = ids.select(*bits).groupBy("word").agg(F.bit_or("bit").alias("held"))
    likely = rows.select("*", *bits).join(F.broadcast(held), "word").where(F.col("held").bitwiseAND(F.col("bit")) != 0)
    wanted = ids.withColumnRenamed("id", "wanted")
    # An inner join, as Spark would make a semi-join before the filter.
    return likely.join(wanted, F.col("id").eqNullSafe(F.col("wanted"))).select(*rows.columns)


def _classes(features: DataFrame) -> DataFrame:
    """Equal sets form one class; from here on a class counts once, however many copies it has."""
    return stored(features.where("n_shingles > 0").groupBy("key_a", "key_b", "parts")
                  .agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("size"))
                  .withColumn("class", F.monotonically_increasing_id()), "classes")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                      similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The group of similar documents that each document belongs to.

    docs: an id column and ``text``; other columns are not read. Two documents
    are linked when their shingle sets share at least ``similarity_percent`` of
    their union, and groups are the connected components. Every link counts; none
    is left to chance. Returns the id column, ``n_shingles`` and ``component_id``,
    the smallest id of the group.

    A null, empty or blank text has no shingles and is linked with nothing. A row
    without an id lends its group no id. Repeated rows get equal results.
    """
    source = docs.select(F.col(id_column).alias("id"), "text")
    kind = source.schema["id"].dataType.simpleString()
    features = stored(source.mapInArrow(_features(shingle_words, similarity_percent),
                                        f"id {kind}, n_shingles long, key_a long, key_b long, parts array<long>"), "shingles")
    classes = _classes(features)

    rows = classes.select(F.explode("parts").alias("part"), "class")
    shared = rows.groupBy("part").agg(F.min("class").alias("hub"), F.count("*").alias("n")).where("n > 1")
    stars = stored(rows.join(shared, "part").groupBy("class", "hub").agg(F.sum("n").alias("n")), "stars")
    weights = stars.groupBy("class").agg(F.sum("n").alias("weight"))
    near = components(stars.select(F.col("class").alias("a"), F.col("hub").alias("b")))
    near = near.select(F.col("node").alias("class"), F.col("component").alias("place"))
    near = stored(near.join(weights, "class").join(classes.drop("parts"), "class"), "neighbours")
    # Neighbourhoods that fill less than a block share one; a larger one has blocks of its own.
    total = near.agg(F.sum("size")).first()[0] or 0
    filled = near.groupBy("place").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    place = F.when(F.col("blocks") > 1, F.col("place")).otherwise(-1 - F.pmod(F.xxhash64("place"), F.lit(total // BLOCK + 1)))
    near = near.join(filled, "place").withColumn("place", place).withColumn(
        "block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))

    texts = _rows_with_ids(source, near.select(F.col("first_id").alias("id")))
    sets = texts.select("text").mapInArrow(_sets(shingle_words), "key_a long, key_b long, shingles array<long>")
    sets = stored(sets.dropDuplicates(["key_a", "key_b"]).join(near, ["key_a", "key_b"])
                  .select("class", "place", "block", "blocks", "weight", "shingles"), "sets")
    within = sets.select("class", "place", "block", "shingles").groupBy("place", "block").applyInArrow(
        _groups_within(similarity_percent), "class long, group long")
    groups = stored(within.join(sets.select("class", "place", "weight", "blocks"), "class"), "groups")
    large = groups.where("blocks > 1").drop("blocks")
    if not large.isEmpty():
        groups = groups.where("blocks = 1").select("class", "group").union(
            _across_blocks(large, sets.where("blocks > 1").drop("weight"), similarity_percent).select("class", "group"))

    named = classes.join(groups.select("class", "group"), "class", "left").select(
        "key_a", "key_b", "first_id", F.coalesce("group", "class").alias("group"))
    first = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return (features.join(named.join(first, "group").select("key_a", "key_b", "component_id"), ["key_a", "key_b"], "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents whose three-word shingles agree to nine tenths."""
    return similar_documents(table(spark, folder, "documents"), shingle_words=3, similarity_percent=90)
