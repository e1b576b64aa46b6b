"""From raw documents to training tokens, in stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns all rows that go on, with the
columns of ``documents``; the last returns the encoded corpus.  Stages are written as
Parquet and read again in between, so that a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, lines, mixing, simhash, toxicity
from shoplens.llm.corpus import corpus_table, stored
from shoplens.llm.labels import in_fold


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, does not reject."""
    model = toxicity.fit_toxicity(docs, corpus_table(spark, tables_dir, "labels"), in_fold(1, 3))
    return toxicity.drop_toxic(docs, model)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents less the passages that stood in an earlier one."""
    # A column of the name that line removal gives its count steps aside meanwhile.
    cut = lines.drop_repeated_lines(docs.withColumnRenamed("removed_lines", "__removed_lines")).drop("removed_lines")
    return cut.withColumnRenamed("__removed_lines", "removed_lines").withColumn("n_chars", F.length("text").cast("bigint"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weight of their source asks for."""
    return mixing.mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in place of texts, their number, and whether they decode to the text."""
    vocabulary = bpe.read_vocabulary()
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    # Stored in between, as a task would otherwise hold a Python worker for each of the two at once.
    ids = stored(bpe.encode_documents(docs.withColumn("__text", digest), vocabulary), "corpus_ids")
    tokens = bpe.decode_documents(ids, vocabulary)
    return tokens.select(
        *[c for c in tokens.columns if c not in ("__text", "decoded")],
        (F.length("tokens") / 4).cast("bigint").alias("n_tokens"), (F.sha2("decoded", 256) == F.col("__text")).alias("decodes"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded corpus of ``documents``."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
