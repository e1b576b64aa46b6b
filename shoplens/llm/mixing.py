"""Mixing sources to target weights.

Every document draws a hash-random key.  Within a source, documents in key order form a
random order that any rerun repeats.  A source whose target is ``t`` words is repeated in
whole epochs while ``t`` allows it, and the rest of the budget is cut from its random
order: prefix sums over ranges of the key find the range that holds the cut, and prefix
sums inside that one range find the exact key.  One cut key per source then decides every
document, so that texts never move and a source with most of the corpus is no heavier to
cut than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.corpus import corpus_table, stored, word_count

#: Weights given to the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words in the mix, as a share of the words in the corpus.
MIX_SHARE = 1.5
#: A source is repeated at most this often.
MAX_EPOCHS = 2

# The leading 12 bits of a 64-bit key name its range: a source has 4,096 ranges of equal width.
_RANGE_SHIFT = 52


def _source_key():
    """Source as a non-null string that sorts by code point, null last."""
    return F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source")))


def _draw(seed: int):
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def document_draws(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, source_key, draw, size`` of every document: its random key and its words."""
    return docs.select(
        "doc_id", _source_key().alias("source_key"), _draw(seed).alias("draw"), word_count(F.col("text")).alias("size")
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], mix_share: float, max_epochs: int) -> DataFrame:
    """Target words per source, from ``source_key, source_size``.

    Sources share ``mix_share`` of all words by weight.  A source stops at ``max_epochs``
    times its size, and the others share what it leaves by weight until none is above its
    limit.  That ends at one common level ``l`` with ``target = min(limit, l * weight)``:
    with sources ordered by ``limit / weight``, the level is the largest share that any
    source would get if all before it had stopped.

    The windows run over one row per source, a table as long as the list of weights.
    """
    by_name = Window.orderBy("source_key")
    before = Window.orderBy("ratio", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    )
    left_words = F.sum("source_size").over(everything) * mix_share - F.coalesce(F.sum("limit").over(before), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * max_epochs)
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("share", left_words / left_weight)
        .withColumn("level", F.max("share").over(everything))
        .select(
            "source_key", "source_size",
            F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def source_cuts(
    draws: DataFrame, weights: Sequence[float] = WEIGHTS, mix_share: float = MIX_SHARE, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """One row per source: ``source_size``, ``target``, whole ``epochs``, and the key at
    which the rest of the budget ends, with the words left for the ``tied`` rows that have
    exactly this key (null where nothing is left)."""
    in_range = F.shiftright("draw", _RANGE_SHIFT)
    ranges = draws.groupBy("source_key", in_range.alias("part")).agg(F.sum("size").alias("words"))
    ranges = stored(ranges, "mix_ranges")
    targets = source_targets(
        ranges.groupBy("source_key").agg(F.sum("words").alias("source_size")), weights, mix_share, max_epochs
    )
    budget = F.round("target").cast("bigint")
    has_words = F.col("source_size") > 0
    targets = targets.withColumn(
        "epochs", F.when(has_words, F.floor(budget / F.col("source_size"))).otherwise(0).cast("bigint")
    ).withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    targets = stored(targets, "mix_targets")

    so_far = Window.partitionBy("source_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    holds_cut = (F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words"))
    cut_range = (
        ranges.withColumn("before", F.sum("words").over(so_far.orderBy("part")) - F.col("words"))
        .join(targets.select("source_key", "rest"), "source_key")
        .where(holds_cut)
        .select("source_key", "part", F.col("before").alias("range_before"), "rest")
    )
    cut_range = stored(cut_range, "mix_cut_ranges")
    cut = (
        draws.withColumn("part", in_range)
        .join(cut_range, ["source_key", "part"])
        .groupBy("source_key", "draw", "range_before", "rest")
        .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("tied"))
        .withColumn("before", F.col("range_before") + F.sum("words").over(so_far.orderBy("draw")) - F.col("words"))
        .where(holds_cut)
        .select("source_key", F.col("draw").alias("cut"), (F.col("rest") - F.col("before")).alias("cut_words"), "tied")
    )
    return stored(targets.drop("rest").join(cut, "source_key", "left"), "mix_cuts")


def mix_sizes(draws: DataFrame, cuts: DataFrame) -> DataFrame:
    """``taken``: the words that the mix takes of every document, repeats counted.

    A source's taken words add up to its rounded target: the document at the cut gives
    only its first words.  Rows repeated with the same id and text at the cut share what
    is left equally.  Documents without words are never taken.
    """
    rest = (
        F.when(F.col("draw") < F.col("cut"), F.col("size"))
        .when(F.col("draw") == F.col("cut"), F.floor(F.col("cut_words") / F.col("tied")))
        .otherwise(0)
    )
    return draws.join(cuts, "source_key").select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + rest).cast("bigint").alias("taken")
    )


def mix_documents(
    docs: DataFrame, seed: int = 0, weights: Sequence[float] = WEIGHTS, mix_share: float = MIX_SHARE,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """The mixed corpus: a row for each time that a document is taken, with all its columns.

    Texts stay whole, so a source ends less than one document above its target.
    Documents that are not taken, among them those without words, are absent.  ``docs``
    needs ``doc_id``, ``text`` and ``source``; any of them may be null.
    """
    cuts = source_cuts(stored(document_draws(docs, seed), "mix_draws"), weights, mix_share, max_epochs)
    copies = F.col("epochs") + F.when(F.col("draw") <= F.col("cut"), 1).otherwise(0)
    return (
        docs.select(
            F.struct("*").alias("row"), _source_key().alias("source_key"), _draw(seed).alias("draw"),
            F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("has_words"),
        )
        .where("has_words")
        .join(cuts, "source_key")
        .select("row", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
        .select("row.*")
    )


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources."""
    draws = stored(document_draws(corpus_table(spark, tables_dir, "documents")), "mix_draws")
    return mix_sizes(draws, source_cuts(draws))
