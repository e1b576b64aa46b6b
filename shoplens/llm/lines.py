"""Removing passages that repeat across the corpus, by lines and by pieces of lines.

Every run of three consecutive lines is hashed.  Lines are cut further into pieces, at
punctuation and, where a text runs on without any, after words with certain last letters;
every run of three consecutive pieces that is long enough to be a passage is hashed too.
A run that occurs more than once in the corpus keeps its first occurrence, by document id
and position; later occurrences go.  Overlapping runs merge, so a longer repeated passage
goes as a whole.  Everything removed still stands somewhere earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.corpus import corpus_table, stored

WINDOW = 3
#: Characters from which a run of pieces is a passage: about eleven words.
PASSAGE_CHARS = 70

# The space after a piece.  What is cut depends on the text just before only, so that copies
# are cut alike anywhere: after a sentence, a longer part of one, or, where punctuation is
# missing, some of the words.  Each condition has a fixed length, which makes it quick.
_PIECE_END = (
    r" (?:(?<=[.!?] )(?<=[^.!?\n]{12}..)|(?<=[,;:] )(?<=[^.!?,;:\n]{20}..)"
    r"|(?<=[dlry\p{P}\p{N}] )(?<=[^.!?,;:\n]{40}..))"
)
#: Runs that make up more than this share of a sample count as common.
COMMON_SHARE = 1e-4
# One document in so many is in the sample.
_SAMPLE = 64
# Common runs are first compared in so many parts.
_PARTS = 64
# A piece's place is its line times this, plus its number in the line.
_LINE = 1 << 32


def _keyed(docs: DataFrame) -> DataFrame:
    """``row``: all columns; ``id`` and ``body``: the document's key."""
    return docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id")).alias("id"),
        F.xxhash64("text").alias("body"),
    )


def _split(keyed: DataFrame, wanted: Column | None = None) -> DataFrame:
    """With ``lines``, each an array of pieces, and the places of what is not blank:
    ``filled`` of lines, ``spots`` of pieces.  Null where a row is not ``wanted``."""
    text = F.col("row.text") if wanted is None else F.when(wanted, F.col("row.text"))
    lines = F.transform(F.split(text, "\n"), lambda line: F.split(line, _PIECE_END))
    filled = F.filter(
        F.transform("lines", lambda line, i: F.when(F.exists(line, lambda s: F.trim(s) != ""), i)),
        lambda i: i.isNotNull(),
    )
    spots = F.flatten(
        F.transform(
            "lines",
            lambda line, i: F.filter(
                F.transform(line, lambda s, k: F.when(s != "", i * F.lit(_LINE) + k)), lambda at: at.isNotNull()
            ),
        )
    )
    return keyed.withColumn("lines", lines).withColumn("filled", filled).withColumn("spots", spots)


def _line(at: Column) -> Column:
    return F.shiftright(at, 32).cast("int")


def _piece(at: Column) -> Column:
    return F.get(F.get("lines", _line(at)), (at % _LINE).cast("int"))


def _runs(parts: Column, window: int) -> Column:
    """``window`` parts from each part on, as ``s0, s1, ...``; null beyond the end."""
    ahead = [F.slice(parts, k + 1, F.size(parts)).alias(f"s{k}") for k in range(window)]
    return F.arrays_zip(*ahead)


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """``id, body, at, whole`` and a 96-bit hash of each run.  ``at`` counts what is not
    blank: lines if the run is of ``whole`` lines, else pieces.  A document with fewer than
    ``window`` lines is also one run of lines."""
    texts = _keyed(docs.select("doc_id", "text").where("text != ''"))
    parts = [f"s{k}" for k in range(window)]
    last = F.col(parts[-1]).isNotNull()

    def runs(whole: bool, pieces: Column, counts: Column) -> DataFrame:
        filled = F.array_remove(pieces, "")
        return (
            texts.select("id", "body", filled.alias("parts"))
            .select("id", "body", F.posexplode(_runs(F.col("parts"), window)).alias("at", "run"))
            .select("id", "body", "at", "run.*")
            .where(counts)
            .select(
                "id", "body", "at", F.lit(whole).alias("whole"),
                F.xxhash64(F.lit(whole), *parts).alias("h1"), F.hash(F.lit(whole), *parts).alias("h2"),
            )
        )

    size = sum((F.length(p) for p in parts), F.lit(0))
    of_lines = runs(True, F.transform(F.split("row.text", "\n"), lambda s: F.trim(s)), last | (F.col("at") == 0))
    return of_lines.union(runs(False, F.split("row.text", "\n|" + _PIECE_END), last & (size >= PASSAGE_CHARS)))


def _later(docs: DataFrame, window: int) -> DataFrame:
    """The runs that stood earlier: ``id, body, at, whole``.

    Equal runs are numbered in one task, except for common ones: of these, every part is
    numbered apart, and then the first of the parts.
    """
    sample = _windows(docs.where(F.xxhash64("doc_id", "text") % _SAMPLE == 0), window).groupBy("h1", "h2").count()
    sample = stored(sample.where("count > 1"), "sampled_windows")
    least = sample.agg(F.sum("count")).first()[0] or 0
    # Fewer than 1 / COMMON_SHARE rows.
    common = F.broadcast(sample.where(F.col("count") > F.lit(least * COMMON_SHARE + _SAMPLE)).select("h1", "h2", F.lit(_PARTS).alias("parts")))
    order = ["id", "body", "at"]
    numbered = (
        _windows(docs, window).join(common, ["h1", "h2"], "left")
        .withColumn("part", F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("id", "body"), "parts")))
        .withColumn("n", F.rank().over(Window.partitionBy("h1", "h2", "part").orderBy(*order)))
        .where("n > 1 or part is not null")
    )
    numbered = stored(numbered, "repeated_windows")
    first = numbered.where("n = 1").withColumn("n", F.rank().over(Window.partitionBy("h1", "h2").orderBy(*order)))
    return numbered.union(first).where("n > 1").select(*order, "whole")


def _rest() -> Column:
    """Places of the pieces that no run in ``starts`` covers, in order."""
    every = F.flatten(F.transform("lines", lambda line, i: F.transform(line, lambda _, k: i * F.lit(_LINE) + k)))
    gone = F.transform(
        "starts",
        lambda run: F.when(
            ~run["whole"], F.slice("spots", run["at"] + 1, run["window"])
        ).otherwise(
            F.flatten(
                F.transform(
                    F.slice("filled", run["at"] + 1, run["window"]),
                    lambda i: F.transform(F.get("lines", i), lambda _, k: i * F.lit(_LINE) + k),
                )
            )
        ),
    )
    return F.array_except(every, F.flatten(gone))


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from ``text``, and the number
    of lines cut as a whole as ``removed_lines`` (in place of any column of that name).

    Lines compare without the spaces around them.  Blank lines are no part of
    a passage and stay.  A null text stays null.  A document all of which stood earlier
    keeps an empty text.  Rows repeated with the same id and the same text are one document
    and get the same text.  Documents without an id come last in the order.
    """
    run = F.struct("at", "whole", F.lit(window).alias("window"))
    covered = _later(docs, window).groupBy("id", "body").agg(F.collect_set(run).alias("starts"))
    # This table grows with the corpus, so texts and positions meet in a shuffle at any size.
    covered = stored(covered, "covered_lines").hint("merge")

    # Pieces of one line are joined by the space, lines by the newline at which they were cut.
    pieces = F.transform(
        "kept",
        lambda at, k: F.concat(
            F.when(k == 0, "").when(_line(F.get("kept", k - 1)) == _line(at), " ").otherwise("\n"), _piece(at)
        ),
    )
    cut = F.col("starts").isNotNull()
    left = F.size(F.array_distinct(F.transform("kept", _line)))
    text = F.when(cut, F.array_join(pieces, "")).otherwise(F.col("row.text"))
    names = [c for c in docs.columns if c != "removed_lines"]
    return (
        # Texts that lose nothing are not cut up again.
        _split(_keyed(docs).join(covered, ["id", "body"], "left"), cut)
        # Named twice, so that the planner does not work them out anew for each run.
        .withColumn("kept", F.when(F.col("filled").isNotNull() & F.col("spots").isNotNull(), _rest()))
        .select(
            *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names],
            F.when(cut, F.size("lines") - left).otherwise(0).cast("int").alias("removed_lines"),
        )
    )


def corpus_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text as it stands after the removal of repeated passages."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
