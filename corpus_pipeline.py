"""From raw documents to token ids: the stages of a training-text pipeline.

Each stage takes the session, the documents that the one before it kept, and the
folder of tables, and returns a DataFrame. Its result is written as Parquet and
read again before the next stage, so a stage that fails can be run again alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiten.llm.byte_pairs import RANK_FILE, decode, encode, read_ranks
from kaiten.llm.decontaminate import without_benchmark
from kaiten.llm.line_chunks import REMOVED, without_repeated_passages
from kaiten.llm.near_duplicates import one_of_each
from kaiten.llm.quality import without_poor_texts
from kaiten.llm.stored import stored, table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the fixed limits and not far from others of their language and source."""
    return without_poor_texts(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that repeat stay only where they come first, also single long lines; documents left without text go."""
    cut = without_repeated_passages(docs, least_lines=1)
    return (cut.where((F.size(REMOVED) == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(F.size(REMOVED) == 0, F.col("n_chars")).otherwise(F.length("text")))
            .select(*docs.columns))


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no window of the benchmark."""
    return without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The packed token ids of each document, and whether they decode to its text."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    own = ["doc_id", "lang", "source", "text_sha256"]
    hashed = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    both = decode(encode(hashed, ranks, own), ranks, [*own, "token_ids"])
    return both.select("doc_id", "lang", "source", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       (F.sha2("decoded", 256) == F.col("text_sha256")).alias("decodes"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near-duplicates", near_duplicate_documents),
    ("benchmark decontamination", benchmark_passages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
