"""A uniform shuffle of all rows into shards of exact sizes, planned by a communication matrix.

In a uniform shuffle, how many rows of a block go to each shard follows a
multivariate hypergeometric distribution. Drawing these counts first fixes all
shard sizes before any row moves. Each block then permutes its rows at random
and deals them out by its line of the matrix, and each shard permutes what it
receives. Both permutations sort by hashes of the row, so a task that runs again
after a lost executor deals every row as before.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kaiten.llm.stored import stored, table

SHARDS = 16
ROWS_PER_BLOCK = 20_000
#: numpy's hypergeometric draws take populations below this.
_LARGEST = 10**9


def communication_matrix(blocks: list[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many rows each block (by size) gives to each shard; shard sizes differ by one at most."""
    total = sum(blocks)
    room = np.array([total // shards + (i < total % shards) for i in range(shards)], np.int64)
    matrix = np.zeros((len(blocks), shards), np.int64)
    for i, size in enumerate(blocks):
        if room.sum() < _LARGEST:
            matrix[i] = rng.multivariate_hypergeometric(room, size, method="marginals")
        else:
            # The same distribution: so many different places among all that are free.
            places = np.zeros(0, np.int64)
            while len(places) < size:
                places = np.unique(np.append(places, rng.integers(0, room.sum(), size - len(places))))
            matrix[i] = np.diff(np.searchsorted(places, np.cumsum(room)), prepend=0)
        room -= matrix[i]
    return matrix


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """docs with a ``shard`` (0 to shards - 1) and a ``slot`` (its place there, from 0 without gaps).

    Every assignment of rows to places is equally likely, and shard sizes differ
    by one at most. The result depends on the rows and the seed alone, not on
    how docs is partitioned. Only counts reach the driver: one for each block and
    one for each part of a shard, a few bytes for every ``rows_per_block`` rows.

    Nulls, empty texts and repeated rows are placed like any other row; equal
    rows are dealt from one block. An empty table gives an empty result. Columns
    of docs named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    draw = lambda k: F.xxhash64(*(F.col("row")[c] for c in columns), F.lit(seed), F.lit(k))
    parts = max(1, -(-docs.count() // rows_per_block))
    rows = docs.select(F.struct(*columns).alias("row")).withColumn("block", F.pmod(draw(0), F.lit(parts)).cast("int"))
    sizes = {r["block"]: r["count"] for r in rows.groupBy("block").count().toLocalIterator()}
    blocks = sorted(sizes)
    matrix = np.cumsum(communication_matrix([sizes[b] for b in blocks], shards, np.random.default_rng(seed)), axis=1)
    plan = spark.createDataFrame([(b, [int(x) for x in m]) for b, m in zip(blocks, matrix)], "block int, upto array<long>")

    order = F.row_number().over(Window.partitionBy("block").orderBy(draw(1)))
    dealt = rows.withColumn("order", order).join(plan, "block")
    shard = F.size(F.filter("upto", lambda last: last < F.col("order")))
    # A shard's order is cut into parts of about one block, so that no task sorts a whole shard.
    per_shard = max(1, -(-parts // shards))
    part = F.pmod(draw(2), F.lit(per_shard)).cast("int")
    dealt = stored(dealt.select("row", shard.alias("shard"), part.alias("part")), "shards")
    start, before = [], {}
    for r in sorted(dealt.groupBy("shard", "part").count().toLocalIterator()):
        start.append((r["shard"], r["part"], before.get(r["shard"], 0)))
        before[r["shard"]] = before.get(r["shard"], 0) + r["count"]
    starts = spark.createDataFrame(start, "shard int, part int, start long")
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy(draw(3)))
    return (dealt.withColumn("place", place).join(starts, ["shard", "part"])
            .select("row.*", "shard", (F.col("start") + F.col("place") - 1).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sixteen shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
