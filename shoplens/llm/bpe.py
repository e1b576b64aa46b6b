"""Byte-level BPE: texts to token ids and back, by a ranked vocabulary.

A text is split into words by the vocabulary's pattern.  The bytes of each distinct word
are merged pair by pair, always the pair whose joined bytes have the lowest rank, the
first of several; new words take each step together, as rows of one array.  Decoding joins the bytes of the ids.  Ids are kept as
little-endian unsigned 32-bit integers in one binary value, the form in which training
jobs read them.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import corpus_table

#: Splits a text into words; belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"

# A space before anything but white space always begins a new word.
_CHUNKS = re.compile(r" (?=\S)").split
# Distinct chunks whose ids a worker remembers before it starts anew.
_REMEMBERED = 250_000
# Chunks whose new words are merged together.
_AT_ONCE = 100_000
# Longer words are merged one by one, in an order of their pairs.
_SHORT = 64
# Rows whose results a worker holds before it hands them on.
_ROWS = 1_000


class BytePairEncoder:
    """``vocabulary``: lines of a base64 token and its rank, which is its id.  Ranks run from
    0 without gaps, and every single byte has one."""

    def __init__(self, vocabulary: bytes, pattern: str = PATTERN):
        import regex

        pairs = (line.split() for line in vocabulary.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [token for token, _ in sorted(self.ranks.items(), key=lambda pair: pair[1])]
        self.longest = max(map(len, self.ranks), default=0)
        self.words = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self._index_pairs()

    def _index_pairs(self) -> None:
        """Every pair of ids whose bytes join to a token, in order, and that token's id."""
        rank, size = self.ranks.get, len(self.tokens)
        found = sorted(
            (left * size + right, joined)
            for token, joined in self.ranks.items()
            for i in range(1, len(token))
            if (left := rank(token[:i])) is not None and (right := rank(token[i:])) is not None
        )
        # The last entry is larger than any pair.
        self.pairs = np.array([pair for pair, _ in found] + [size * size], np.int64)
        self.joined = np.array([joined for _, joined in found] + [size], np.int32)
        self.of_byte = np.array([rank(bytes([b]), size) for b in range(256)], np.int32)

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the tokens that pairs of ids join to; the size of the vocabulary for none."""
        pairs = left.astype(np.int64) * len(self.tokens) + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.joined[at], len(self.tokens))

    def merged(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of each of ``words``."""
        done: dict[str, bytes] = {}
        by_size: dict[int, list[tuple[str, bytes]]] = defaultdict(list)
        for word in words:
            raw = word.encode()
            if (whole := self.ranks.get(raw)) is not None:
                done[word] = whole.to_bytes(4, "little")
            elif len(raw) > _SHORT:
                done[word] = np.array(self._long(raw), "<u4").tobytes()
            else:
                by_size[(len(raw) + 3) // 4 * 4].append((word, raw))
        for size, alike in by_size.items():
            ids, lengths = self._short([raw for _, raw in alike], size)
            packed, row = ids.astype("<u4").tobytes(), 4 * size
            for i, ((word, _), n) in enumerate(zip(alike, lengths.tolist())):
                done[word] = packed[i * row : i * row + 4 * n]
        return done

    def _short(self, words: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Merges all ``words``, of at most ``size`` bytes, step by step at the same time.

        Gives a row of ids for each word, and how many of them count.
        """
        none = len(self.tokens)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(w.ljust(size, b"\0") for w in words), np.uint8).reshape(-1, size)
        ids = self.of_byte[raw]
        pairs = self._joined(ids[:, :-1], ids[:, 1:])
        pairs[np.arange(1, size) >= lengths[:, None]] = none
        result, rows = ids.copy(), np.arange(len(words))
        while len(rows):
            at = pairs.argmin(1)
            lowest = pairs[np.arange(len(rows)), at]
            more = lowest < none
            result[rows[~more]] = ids[~more]
            rows, ids, pairs, at, lowest = rows[more], ids[more], pairs[more], at[more], lowest[more]
            lengths[rows] -= 1
            each, left = np.arange(len(rows)), lengths[rows]
            # The pair's second id and the pair itself go; what stands behind them moves up.
            ids[:, :-1] = np.where(np.arange(size - 1) > at[:, None], ids[:, 1:], ids[:, :-1])
            pairs[:, :-1] = np.where(np.arange(size - 2) >= at[:, None], pairs[:, 1:], pairs[:, :-1])
            pairs[:, -1] = none
            ids[each, at] = lowest
            after, before = at + 1 < left, at > 0
            i, k = each[after], at[after]
            pairs[i, k] = self._joined(ids[i, k], ids[i, k + 1])
            i, k = each[before], at[before]
            pairs[i, k - 1] = self._joined(ids[i, k - 1], ids[i, k])
        return result, lengths

    def _long(self, word: bytes) -> list[int]:
        """Keeps pairs in order of rank, so that ``n`` bytes take about ``n log n`` steps."""
        rank, size, longest = self.ranks.get, len(word), self.longest
        # For each first byte of a piece: the end of the piece, and the start of the one before.
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))
        pairs = [(r, i, i + 1, i + 2) for i in range(size - 1) if (r := rank(word[i : i + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, a, b, c = heappop(pairs)
            if end[a] != b or end[b] != c:
                continue  # one of the two is part of a longer piece by now
            end[a], end[b] = c, 0
            if c < size:
                before[c] = a
                if end[c] - a <= longest and (r := rank(word[a : end[c]])) is not None:
                    heappush(pairs, (r, a, c, end[c]))
            p = before[a]
            if p >= 0 and c - p <= longest and (r := rank(word[p:c])) is not None:
                heappush(pairs, (r, p, a, c))
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[word[at : end[at]]])
            at = end[at]
        return ids

    def _learn(self, chunks: set[str]) -> None:
        """Remembers the ids of ``chunks``, each with the space before it."""
        words = {chunk: self.words(" " + chunk) for chunk in chunks}
        ids = self.merged(set(chain.from_iterable(words.values())))
        self.known.update((chunk, b"".join(map(ids.__getitem__, found))) for chunk, found in words.items())

    def _encoded(self, texts: list[list[str]]) -> Iterator[bytes]:
        """Packed ids of texts cut into chunks."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        self._learn(set(chain.from_iterable(t[1:] for t in texts)).difference(self.known))
        firsts = [self.words(t[0]) for t in texts]
        ids = self.merged(set(chain.from_iterable(firsts)))
        for first, text in zip(firsts, texts):
            yield b"".join(chain(map(ids.__getitem__, first), map(self.known.__getitem__, islice(text, 1, None))))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text; none for null."""
        waiting, chunks = [], 0
        for text in texts:
            waiting.append(_CHUNKS(text or ""))
            chunks += len(waiting[-1])
            if chunks > _AT_ONCE:
                yield from self._encoded(waiting)
                waiting, chunks = [], 0
        yield from self._encoded(waiting)

    def decode(self, encoded: Iterable[bytes]) -> Iterator[bytes]:
        """The bytes that each value of packed ids stands for."""
        for ids in encoded:
            yield b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> BytePairEncoder:
    """One encoder for each vocabulary in a worker, which keeps what it knows between tasks."""
    return BytePairEncoder(vocabulary)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """The rank file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _mapped(df: DataFrame, column: str, result: str, vocabulary: bytes, method) -> DataFrame:
    """``df`` with ``column`` replaced by the binary column ``result``, which the encoder's
    ``method`` makes from its values."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_values = method(encoder(vocabulary))
        for b in chain.from_iterable((b.slice(i, _ROWS) for i in range(0, b.num_rows, _ROWS)) for b in batches):
            made = pa.array(of_values(x.as_py() for x in b.column("__value")), pa.binary(), size=b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column("__row"), made], ["__row", result])

    rest = [c for c in df.columns if c not in (column, result)]
    rows = df.select(F.struct(F.lit(0).alias("__none"), *rest).alias("__row"), F.col(column).alias("__value"))
    row = rows.schema["__row"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"__row {row}, {result} binary").select(*[f"__row.{c}" for c in rest], result)


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``docs`` with ``tokens``, the packed ids, in place of ``text``.

    Strings that look like special tokens are ordinary text.  A column named ``tokens``
    is replaced.
    """
    return _mapped(docs, "text", "tokens", vocabulary, lambda e: e.encode)


def decode_documents(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the UTF-8 bytes of the text, beside ``tokens``."""
    twice = encoded.withColumn("__ids", F.col("tokens"))
    return _mapped(twice, "__ids", "decoded", vocabulary, lambda e: e.decode)


def corpus_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and digest of every document's ids, and a digest of the text decoded from them."""
    vocabulary = read_vocabulary(tokenizer_dir)
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode_documents(encode_documents(docs, vocabulary), vocabulary).select(
        "doc_id",
        (F.length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
