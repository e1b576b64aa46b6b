"""Scoring documents for abuse: a lexicon matched with misspellings, weighed by context.

The lexicon is learned from labelled documents: words that stand in more different
surroundings of toxic texts than chance allows.  Every distinct word of the corpus gets a
Levenshtein automaton, which walks the trie of the lexicon and so finds the terms within
one edit.  The words around each hit decide its weight: a term that is quoted or reported
counts for less than one that is used.  Two weights learned from the same labels turn
the sums into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import corpus_table, stored
from shoplens.llm.labels import in_fold, labelled_sample

#: Labelled documents that the model learns from.
SAMPLE_ROWS = 20_000
#: Documents from this score on are toxic.
THRESHOLD = 0.7
#: One edit turns shorter terms into too many other words.
MISSPELT_FROM = 5
#: From this length on, shorter terms match with one letter written as a digit or symbol.
MASKED_FROM = 4

#: Words to each side of a hit that tell use from quotation.
CONTEXT_WORDS = 6
MISSPELT_WEIGHT = 0.5
QUOTED_WEIGHT = 0.2
QUOTE_MARKS = frozenset("\"“”„«»")
REPORTING = frozenset("said says wrote writes called quote quoted quotes dijo escribió sagte schrieb dit écrit".split())

# Digits and symbols that stand for letters belong to the word.
_WORD = re.compile(r"[\d@$*!#]{0,3}[^\W\d_][\w@$*!#]*")
_LETTERS = re.compile(r"[^\W\d_]+")
_OTHERS = re.compile(r"[\W\d_]")
# Distinct suspect words whose weights a task remembers before it starts anew.
_REMEMBERED = 100_000


class EditAutomaton:
    """Accepts every string within one edit of ``word``; a swap of neighbouring letters is one.

    A state is the set of (letters of ``word`` read, edits made) that are still possible.
    ``_SWAP`` in place of the edits: the second letter of a swap has come, the first is due.
    """

    _SWAP = 2

    def __init__(self, word: str):
        self.word = word

    def start(self) -> frozenset[tuple[int, int]]:
        return self._closed({(0, 0)})

    def _closed(self, state: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """With the states after leaving out the next letter of the word."""
        return frozenset(state | {(i + 1, 1) for i, edits in state if not edits and i < len(self.word)})

    def step(self, state: Iterable[tuple[int, int]], letter: str) -> frozenset[tuple[int, int]]:
        after = set()
        for i, edits in state:
            if edits == self._SWAP:
                if self.word[i] == letter:
                    after.add((i + 2, 1))
            elif i < len(self.word) and self.word[i] == letter:
                after.add((i + 1, edits))
            elif not edits:
                after.add((i, 1))
                if i < len(self.word):
                    after.add((i + 1, 1))
                if self.word[i + 1 : i + 2] == letter:
                    after.add((i, self._SWAP))
        return self._closed(after) if after else frozenset()

    def accepts(self, state: Iterable[tuple[int, int]]) -> bool:
        left = len(self.word)
        return any(edits != self._SWAP and left - i + edits <= 1 for i, edits in state)


@dataclass
class Lexicon:
    """Terms as a trie, with what a word must share with one of them to be near it."""

    terms: Sequence[str]
    trie: dict = field(default_factory=dict)
    halves: set[tuple[bool, str]] = field(default_factory=set)
    masked: set[str] = field(default_factory=set)
    starts: set[str] = field(default_factory=set)
    ends: set[str] = field(default_factory=set)

    def __post_init__(self):
        self.exact = frozenset(self.terms)
        for term in self.terms:
            self.starts.add(term[: (len(term) - 1) // 2])
            if len(term) < MISSPELT_FROM:
                if len(term) >= MASKED_FROM:
                    self.masked |= {f"{term[:i]}*{term[i + 1 :]}" for i in range(len(term))}
                continue
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
            # One edit leaves the first or the last half of a term as it is, or swaps letters between them.
            half = len(term) // 2
            self.halves |= {(True, term[:half]), (False, term[half:]), (True, term[: half - 1] + term[half])}
            # What is left of that at the start or the end of a word, for each length that one edit gives.
            for length in range(len(term) - 1, len(term) + 2):
                start = (length - 1) // 2
                self.starts |= {term[:start], (term[: half - 1] + term[half])[:start]}
                self.ends.add(term[-(length // 2) :])
        self.lengths = sorted({(first, len(part)) for first, part in self.halves})

    def suspects(self, words: Iterable[str]) -> list[str]:
        """``words`` less most of those that weigh nothing.

        Two look-ups for each word: what stands before its middle must begin a term, or what
        stands after it must end one.
        """
        starts, ends = self.starts, self.ends
        return [
            w for w in words
            if w[: (len(w) - 1) // 2] in starts or w[(len(w) + 1) // 2 :] in ends or not w.isalpha()
        ]

    def weight(self, word: str) -> float:
        """1 for a term, less for a misspelt one, 0 for any other word.

        A word with digits or symbols counts as a whole or by its runs of letters, whichever
        weighs more.
        """
        parts = _LETTERS.findall(word)
        if parts == [word]:
            return self._weight(word)
        whole = MISSPELT_WEIGHT if _OTHERS.sub("*", word) in self.masked else self._weight(word)
        return max(whole, *map(self._weight, parts), 0.0)

    def _weight(self, word: str) -> float:
        if word in self.exact:
            return 1.0
        if any((first, word[:n] if first else word[-n:]) in self.halves for first, n in self.lengths):
            automaton = EditAutomaton(word)
            if self._reaches_term(automaton, self.trie, automaton.start()):
                return MISSPELT_WEIGHT
        return 0.0

    def _reaches_term(self, automaton: EditAutomaton, node: dict, state: frozenset) -> bool:
        for letter, below in node.items():
            if letter == "":
                if automaton.accepts(state):
                    return True
            elif (after := automaton.step(state, letter)) and self._reaches_term(automaton, below, after):
                return True
        return False


def learn_lexicon(sample: DataFrame) -> list[str]:
    """Words typical of toxic texts in ``text, label``.

    A word counts once for each word that it follows, so that copies of one text are no
    evidence.  It enters if its share of toxic surroundings is above one half, and so many
    of them are less likely to come by chance than one in as many words as there are.
    Every such word is a term; their number is bounded by the sample.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.get("words", i - 1).alias("after")))
    seen = (
        sample.select(words.alias("words"), "label").select("label", F.explode(pairs).alias("p"))
        .groupBy("p.word", "p.after").agg(F.max("label").alias("label"))
        .groupBy("word").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all"))
    )
    seen = stored(seen, "word_surroundings")
    total = seen.agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"), F.count(F.lit(1)).alias("words")).first()
    if not total["toxic"] or total["toxic"] == total["all"]:
        return []
    usual = total["toxic"] / total["all"]
    share = F.col("toxic") / F.col("all")
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    evidence = F.col("all") * (share * F.log(share / usual) + rest)
    found = (
        seen.where("toxic * 2 > all").withColumn("evidence", evidence)
        .where(F.col("evidence") > math.log(total["words"]))
        .orderBy(F.desc("evidence"), "word")
    )
    return [r["word"] for r in found.select("word").collect()]


def _quoted(text: str, spans: Sequence[re.Match], i: int) -> bool:
    """Whether the words around hit ``i`` quote or report it."""
    first, last = max(0, i - CONTEXT_WORDS), min(len(spans) - 1, i + CONTEXT_WORDS)
    before, after = text[spans[first].start() : spans[i].start()], text[spans[i].end() : spans[last].end() + 1]
    if not QUOTE_MARKS.isdisjoint(before) and not QUOTE_MARKS.isdisjoint(after):
        return True
    return any(spans[k].group() in REPORTING for k in range(first, i))


def abuse_in(text: str | None, lexicon: Lexicon, known: dict[str, float]) -> tuple[float, float]:
    """The weight of all hits in ``text``, as a sum and for every thousand words, in logs."""
    text = (text or "").lower()
    words = _WORD.findall(text)
    suspects = lexicon.suspects(set(words))
    if len(known) > _REMEMBERED:
        known.clear()
    for word in suspects:
        if word not in known:
            known[word] = lexicon.weight(word)
    if not any(map(known.__getitem__, suspects)):
        return 0.0, 0.0
    spans = list(_WORD.finditer(text))
    total = sum(
        known[w] * (QUOTED_WEIGHT if _quoted(text, spans, i) else 1.0) for i, w in enumerate(words) if known.get(w)
    )
    return math.log1p(total), math.log1p(1000 * total / (len(words) + 50))


def with_abuse(docs: DataFrame, lexicon: Sequence[str], keep: str) -> DataFrame:
    """Column ``keep`` of ``docs`` with ``abuse`` and ``density`` of ``text``, which is a column
    of its own or, so that texts are sent to Python once, a field of ``keep``."""
    inside = "text" not in docs.columns

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, known = Lexicon(lexicon), {}
        for b in batches:
            texts = pc.struct_field(b.column(keep), "text") if inside else b.column("text")
            found = np.array([abuse_in(t.as_py(), matcher, known) for t in texts], np.float64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [b.column(keep), pa.array(found[:, 0]), pa.array(found[:, 1])], [keep, "abuse", "density"]
            )

    kind = docs.schema[keep].dataType.simpleString()
    return docs.select(keep, *[] if inside else ["text"]).mapInArrow(of_batches, f"{keep} {kind}, abuse double, density double")


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.01, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the constant first, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        move = np.linalg.solve(curve, slope)
        w -= move
        if np.abs(move).max() < 1e-8:
            break
    return w


@dataclass
class ToxicityModel:
    lexicon: list[str]
    weights: tuple[float, float, float]


def fit_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from ``labels`` (``doc_id, toxic``), at most ``rows`` of them, none held out.

    Without any toxic example every document scores low.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", held_out, rows), "toxicity_sample")
    lexicon = learn_lexicon(sample)
    seen = with_abuse(sample, lexicon, "label").toPandas()
    if not len(seen):
        return ToxicityModel(lexicon, (-5.0, 0.0, 0.0))
    weights = fit_logistic(seen[["abuse", "density"]].to_numpy(), seen["label"].to_numpy(np.float64))
    return ToxicityModel(lexicon, tuple(map(float, weights)))


def toxicity_score(model: ToxicityModel) -> Column:
    constant, abuse, density = model.weights
    return 1 / (1 + F.exp(-(F.lit(constant) + F.col("abuse") * abuse + F.col("density") * density)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` of every row.  Null and empty texts score like any text
    without a hit."""
    return (
        with_abuse(docs, model.lexicon, "doc_id")
        .select("doc_id", toxicity_score(model).alias("score"))
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows that the model calls toxic.

    The score is taken beside the whole row, so that texts are neither joined nor moved.
    """
    rows = docs.select(F.struct("*").alias("row"))
    return with_abuse(rows, model.lexicon, "row").where(toxicity_score(model) < THRESHOLD).select("row.*")


def corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    docs = corpus_table(spark, tables_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_toxicity(docs, corpus_table(spark, tables_dir, "labels"), held_out)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
