"""Labelled documents for the classifiers: which may be learned from, and a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import stored


def in_fold(fold: int, folds: int) -> Column:
    """Whether ``doc_id`` falls into ``fold``; false for documents without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, rows: int) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled ids that are not held out, in hash order.

    Ids labelled more than once count as positive if any of their labels is.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out)
    chosen = (
        known.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    # At most ``rows`` ids and labels: small enough to send to every executor.
    chosen = F.broadcast(stored(chosen, "labelled_sample"))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")
