"""Near-duplicate documents by circulant MinHash, with every link confirmed on the full sets.

A document is the set of its distinct word shingles. One permutation places the
shingles on a circle; a second one, shifted by 0, 1, 2, ... places, ranks them.
The smallest rank under each shift is one coordinate of the signature, so two
permutations yield all of them. Documents that agree on a band of coordinates
become candidates, and exact Jaccard similarity decides.

A bucket of candidates is not expanded into all its pairs. Its members are compared
with one pivot, the member that meets most others, which joins nearly all of a large
group by one comparison each. Only members that stand apart from their bucket's main
group even then are compared further, and exact bounds rule out most of that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiten.llm.components import components
from kaiten.llm.stored import stored, table
from kaiten.llm.words import NOT_SPACE, find_words, mix, slices

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: A pair at 80 % similarity misses all 30 bands of 5 with a chance of 7 in a million.
BANDS, ROWS = 30, 5
#: Far below the difference between any two distances of sets, far above the error of a division.
ROUNDING = 1e-12


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than ``width`` make one shingle."""
    words = find_words(texts, NOT_SPACE)
    hashes = words.hashes()
    joined = np.zeros(len(hashes), np.uint64)
    for i in range(min(width, len(hashes))):
        joined[:len(hashes) - i] = mix(joined[:len(hashes) - i] + hashes[i:])
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= width:
            sets.append(np.unique(joined[a:b - width + 1]))
        else:
            whole = np.zeros(1, np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole + h)
            sets.append(whole if b > a else hashes[:0])
    return sets


def signatures(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` MinHash coordinates for each non-empty set, from two permutations."""
    sizes = np.array([len(s) for s in sets])
    begin = np.cumsum(sizes) - sizes
    circle = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), count), np.uint32)
    for shift in range(count):
        rank = circle + np.uint32(shift)
        rank ^= rank >> np.uint32(16)
        rank *= np.uint32(0x85EBCA6B)
        rank ^= rank >> np.uint32(15)
        rank *= np.uint32(0xC2B2AE35)
        out[:, shift] = np.minimum.reduceat(rank, begin)
    return out


def _digest(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """128 bits for each set."""
    return tuple(np.array([mix(s + np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                 for salt in (1, 2**63 + 5))


def _features(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            sets = shingle_sets(batch.column("text"), width)
            sizes = np.array([len(s) for s in sets])
            full = [s for s in sets if len(s)]
            bands = np.zeros((0, BANDS), np.uint64)
            if full:
                rows = signatures(full, BANDS * ROWS).reshape(len(full), BANDS, ROWS).astype(np.uint64)
                bands = np.tile(np.arange(BANDS, dtype=np.uint64) << np.uint64(40), (len(full), 1))
                for i in range(ROWS):
                    bands = mix(bands + rows[:, :, i])
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), batch.column("id"), pa.array(sizes, pa.int64()), *map(pa.array, _digest(sets)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.view(np.int64).ravel()))],
                names=["document", "id", "n_shingles", "key_a", "key_b", "bands"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            sets = shingle_sets(batch.column("text"), width)
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, _digest(sets)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                names=["key_a", "key_b", "shingles"])

    return run


def _distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """pairs of classes ``a`` and ``b``, with the Jaccard distance of their sets as ``apart``.

    Many classes share few partners ``b``, so only the sets of those are sent to them.
    """
    pairs = stored(pairs, "pairs")
    one = sets.select(F.col("class").alias("a"), F.col("shingles").alias("set_a"))
    two = (sets.select(F.col("class").alias("b"), F.col("shingles").alias("set_b"))
           .join(pairs.select("b").distinct(), "b", "left_semi"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(one, "a").join(two, "b")
            .select(*pairs.columns, shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("both"))
            .select(*pairs.columns, (1 - F.col("shared") / (F.col("both") - F.col("shared"))).alias("apart")))


def _common_shingles(sets: DataFrame) -> DataFrame:
    """How many of its shingles each class has in common with any other class."""
    alone = (sets.select("class", F.explode("shingles").alias("shingle"))
             .groupBy("shingle").agg(F.min("class").alias("class"), F.count("*").alias("n")).where("n = 1")
             .groupBy("class").agg(F.count("*").alias("alone")))
    return (sets.select("class", F.size("shingles").alias("n")).join(alone, "class", "left")
            .select("class", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("common")))


def _asked(placed: DataFrame, similarity_percent: int) -> DataFrame:
    """Classes outside their bucket's largest group, and the other groups they meet there.

    Of two groups that are both outside the largest one, one asks about the other.
    Groups that can't be near enough are left out: an intersection holds only
    shingles that both sides have in common with others.

    placed: the members of buckets with their ``group``, ``size`` and ``common``.
    """
    groups = placed.groupBy("bucket", "group").agg(
        F.count("*").alias("n"), F.min("size").alias("least_size"), F.max("common").alias("most_common"))
    main = groups.groupBy("bucket").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count("*").alias("groups"))
    others = groups.join(main.where("groups > 1"), "bucket").select(
        "bucket", F.col("group").alias("other"), "main", "least_size", "most_common")
    possible = (F.least("common", "most_common") * (100 + similarity_percent)
                >= (F.col("size") + F.col("least_size")) * similarity_percent)
    return (placed.join(others, "bucket")
            .where((F.col("group") != F.col("main")) & ((F.col("other") == F.col("main")) | (F.col("group") < F.col("other"))) & possible)
            .select("class", "group", "other").distinct())


def _links_to_groups(asked: DataFrame, groups: DataFrame, sets: DataFrame, similarity_percent: int) -> DataFrame:
    """Links between groups, from the classes that ask about another group.

    Each is compared with the centre of the other group. Where that is too far,
    so are all members that are much nearer to their centre: Jaccard distance
    obeys the triangle inequality. The rest are compared inside a join, which
    yields the links alone, not the pairs.
    """
    most = 1 - similarity_percent / 100 + ROUNDING
    centres = groups.groupBy("group").agg(F.max_by("class", F.struct("weight", "class")).alias("b"))
    first = stored(_distances(asked.withColumnRenamed("class", "a").join(centres.withColumnRenamed("group", "other"), "other"), sets),
                   "asked")
    near = first.where(F.col("apart") <= most).select(F.col("group").alias("a"), F.col("other").alias("b")).distinct()
    far = first.join(near, (F.col("group") == near["a"]) & (F.col("other") == near["b"]), "left_anti")
    far = far.select(F.col("a").alias("class"), "group", "other", "apart")
    members = groups.join(far.select(F.col("other").alias("group")).distinct(), "group", "left_semi").join(centres, "group")
    members = _distances(members.select(F.col("class").alias("a"), "b", "group"), sets).select(F.col("a").alias("class"), "group", "apart")
    x, y = far.join(sets, "class").alias("x"), members.join(sets, "class").alias("y")
    shared = F.size(F.array_intersect("x.shingles", "y.shingles"))
    smaller, both = F.least(F.size("x.shingles"), F.size("y.shingles")), F.size("x.shingles") + F.size("y.shingles")
    # shared / (both - shared) >= similarity, without a division; the sizes alone rule out some pairs.
    enough = lambda n: n * (100 + similarity_percent) >= both * similarity_percent
    late = x.join(y, (F.col("x.other") == F.col("y.group")) & (F.abs(F.col("x.apart") - F.col("y.apart")) <= most)
                  & enough(smaller) & enough(shared))
    return near.union(late.select("x.group", "y.group"))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """groups, once the linked ones are one."""
    return (groups.join(components(links), F.col("group") == F.col("node"), "left")
            .select("class", "weight", F.coalesce("component", "group").alias("group")))


def _grouped(docs: DataFrame, id_column: str, shingle_words: int, similarity_percent: int) -> DataFrame:
    """``document`` (a key of id and text), ``id``, ``n_shingles``, ``component`` (null without shingles) and its smallest id."""
    source = docs.select(F.xxhash64(id_column, "text").alias("document"), F.col(id_column).alias("id"), "text")
    kind = source.schema["id"].dataType.simpleString()
    features = stored(source.mapInArrow(
        _features(shingle_words), f"document long, id {kind}, n_shingles long, key_a long, key_b long, bands array<long>"), "minhash")
    keys = ["key_a", "key_b"]
    # Equal sets form one class; from here on a class counts once, however many copies it has.
    classes = stored(features.where("n_shingles > 0").groupBy(*keys, "bands")
                     .agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("size"))
                     .withColumn("class", F.monotonically_increasing_id()), "classes")

    rows = classes.select(F.explode("bands").alias("bucket"), "class")
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(rows.join(shared, "bucket"), "buckets")

    # A class that meets many others in its buckets lies near the centre of its group.
    wanted = members.groupBy("class").agg(F.sum("n").alias("weight"))
    wanted = stored(wanted.join(classes.select("class", "size", *keys, F.col("first_id").alias("id")), "class"), "candidates")
    members = members.select("bucket", "class").join(wanted.select("class", "weight", "size"), "class")
    texts = source.join(wanted.select(F.col("id").alias("wanted_id")).distinct(), F.col("id").eqNullSafe(F.col("wanted_id")),
                        "left_semi").select("text")
    sets = stored(texts.mapInArrow(_sets(shingle_words), "key_a long, key_b long, shingles array<long>")
                  .join(wanted.select("class", *keys), keys).dropDuplicates(["class"]).select("class", "shingles"), "sets")

    alike = F.least("size", "pivot_size") * 100 >= F.greatest("size", "pivot_size") * similarity_percent
    pivots = members.groupBy("bucket").agg(F.max(F.struct("weight", "class", "size")).alias("pivot"))
    pivots = pivots.select("bucket", F.col("pivot.class").alias("b"), F.col("pivot.size").alias("pivot_size"))
    pairs = (members.join(pivots, "bucket")
             .where((F.col("class") != F.col("b")) & alike).select(F.col("class").alias("a"), "b").distinct())
    found = _distances(pairs, sets).where(F.col("apart") <= 1 - similarity_percent / 100 + ROUNDING)
    groups = stored(_joined(wanted.select("class", "weight", F.col("class").alias("group")), found), "groups")
    common = stored(_common_shingles(sets), "common-shingles")
    placed = members.join(groups.select("class", "group"), "class").join(common, "class")
    asked = _asked(placed, similarity_percent)
    groups = _joined(groups, _links_to_groups(asked, groups, sets, similarity_percent))
    named = classes.join(groups, "class", "left").select(
        *keys, "first_id", F.coalesce("group", "class").alias("component"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select(*keys, "component", "component_id")
    return features.drop("bands").join(named, keys, "left").drop(*keys)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                    similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    docs: an id column and ``text``; other columns are not read. Two documents
    are linked when their shingle sets share at least ``similarity_percent`` of
    their union, and groups are the connected components. Returns the id column,
    ``n_shingles``, ``component_id`` (the smallest id of the group) and ``kept``
    (whether the document is the one that stands for its group).

    A null, empty or blank text has no shingles, is linked with nothing and is
    kept. A row without an id is kept and lends its group no id. Rows that share
    an id and a text are kept or dropped together.
    """
    return (_grouped(docs, id_column, shingle_words, similarity_percent)
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).isNull() | F.col(id_column).eqNullSafe(F.col("component_id"))))


def one_of_each(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """docs without the documents that repeat or nearly repeat another one, with all columns.

    Of each group the document with the smallest id stays, one without an id only
    if no other has one. Of rows that share id and text, one stays. Other rows
    that share an id are judged each by its own text.
    """
    grouped = stored(_grouped(docs, id_column, shingle_words, similarity_percent).where("component is not null")
                     .select("component", "document", "id"), "grouped")
    first = grouped.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "document")).alias("first"))
    gone = grouped.select("document").join(first.select("first.document"), "document", "left_anti").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(id_column, "text").alias("document"))
    return rows.join(gone, "document", "left_anti").dropDuplicates(["document"]).select("row.*")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=2)
