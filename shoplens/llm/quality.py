"""Scoring documents for quality with a factorisation machine.

The inputs are hashed words, statistics of the text's structure and its size.  Besides a
weight, every input has a short vector, and a pair of inputs adds the product of their
vectors: punctuation may be fine in a table and bad in prose.  All pairs together cost no
more than the inputs themselves, as the sum over pairs is half of the square of the sum
less the sum of the squares.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import corpus_table, stored
from shoplens.llm.labels import in_fold, labelled_sample

#: Labelled documents that the model learns from.
SAMPLE_ROWS = 12_000
#: Documents from this score on are good.
THRESHOLD = 0.3

#: Hashed words share so many inputs.
WORD_INPUTS = 1024
FACTORS = 8
_STRUCTURE = (
    "size", "words", "word_length", "distinct", "commonest", "lines", "distinct_lines", "upper", "letters", "digits",
    "marks", "odd_marks", "doubled_marks", "separators",
)
INPUTS = WORD_INPUTS + len(_STRUCTURE)

_NOT_LETTER = re.compile(rb"[^a-zA-Z\x80-\xff]+")
_ENDS = b".,;:!?"
_ODD_MARKS = b"#$%&*+/<=>@[\\]^_`{|}~"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
# Dense inputs of so many texts are in memory at once.
_BLOCK = 512


def text_inputs(text: str | None) -> np.ndarray:
    """The inputs of one text.  Null counts as empty; an empty text has only zeros."""
    raw = (text or "").encode()
    x = np.zeros(INPUTS, np.float32)
    words = raw.split()
    if not words:
        return x
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    at = np.fromiter((zlib.crc32(w) % WORD_INPUTS for w in counts), np.int64, len(counts))
    hashed = np.minimum(np.bincount(at, minlength=WORD_INPUTS), 3)
    x[:WORD_INPUTS] = hashed / np.sqrt((hashed * hashed).sum())
    n, size = len(words), len(raw)
    lines = raw.split(b"\n")

    def share(marks: bytes) -> float:
        return (size - len(raw.translate(None, marks))) / size

    x[WORD_INPUTS:] = (
        np.log1p(size) / 10, np.log1p(n) / 10, min(size / n / 10, 3), len(counts) / n, max(counts.values()) / n,
        np.log1p(len(lines)) / 5, len(set(lines)) / len(lines), share(_UPPER) * 2, len(_NOT_LETTER.sub(b"", raw)) / size,
        share(_DIGITS) * 5, share(_ENDS) * 5, share(_ODD_MARKS) * 5, min(raw.count(b"!!") / n, 1), min(raw.count(b" | ") / n, 1),
    )
    return x


@dataclass
class FactorisationMachine:
    constant: np.float32
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1 for every row of ``x``, in time linear in the inputs."""
        pairs = ((x @ self.vectors) ** 2 - (x * x) @ (self.vectors**2)).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.constant + x @ self.weights + pairs, -30, 30)))


def fit_machine(x: np.ndarray, y: np.ndarray, epochs: int = 25, rate: float = 0.02, decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
    """Gradient steps with adapted rates (Adam) on the log loss, over shuffled blocks of rows."""
    rng = np.random.default_rng(seed)
    prior = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    params = [
        np.array([np.log(prior / (1 - prior))], np.float32),
        np.zeros(x.shape[1], np.float32),
        rng.normal(0, 0.05, (x.shape[1], FACTORS)).astype(np.float32),
    ]
    mean, square, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            if not len(rows):
                continue
            b, sums = x[rows], x[rows] @ params[2]
            miss = ((FactorisationMachine(params[0][0], params[1], params[2]).score(b) - y[rows]) / len(rows)).astype(np.float32)
            slopes = [
                miss.sum(keepdims=True),
                b.T @ miss + decay * params[1],
                b.T @ (miss[:, None] * sums) - ((b * b).T @ miss)[:, None] * params[2] + decay * params[2],
            ]
            step += 1
            for p, m, s, g in zip(params, mean, square, slopes):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(params[0][0], params[1], params[2])


def fit_quality(docs: DataFrame, labels: DataFrame, held_out, rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """A model from ``labels`` (``doc_id, quality``), at most ``rows`` of them, none held out.

    Executors turn texts into inputs; the driver gets those of the sample only.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [text_inputs(t.as_py()).astype(np.float16).tobytes() for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), b.column("label")], ["inputs", "label"])

    sample = stored(labelled_sample(docs, labels, "quality", held_out, rows), "quality_sample")
    seen = sample.mapInArrow(of_batches, "inputs binary, label int").toPandas()
    x = np.frombuffer(b"".join(seen["inputs"]), np.float16).reshape(-1, INPUTS).astype(np.float32)
    return fit_machine(x, seen["label"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id, score, predicted`` of every row."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                b = batch.slice(start, _BLOCK)
                score = model.score(np.stack([text_inputs(t.as_py()) for t in b.column("text")])).astype(np.float64)
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = docs.select("doc_id", "text").mapInArrow(of_batches, f"doc_id {kind}, score double")
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs = corpus_table(spark, tables_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_quality(docs, corpus_table(spark, tables_dir, "labels"), held_out)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
