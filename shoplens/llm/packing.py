"""Packing documents into training sequences of one length, as few as possible.

Documents are encoded and end in a separator.  Longer ones are cut into whole sequences and
a rest; nothing else is ever cut.  A sequence is filled greedily, always with the longest
piece that fits.  Then its shortest piece goes back if two others fill the gap better.

How sequences are filled depends only on how many pieces there are of each length.  So the
driver plans with one count for each length, and equal sequences are planned once, with the
times they occur.  Tasks then give every piece its place by its number among those of its
length.
"""

from __future__ import annotations

import base64
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.bpe import PATTERN, read_vocabulary
from shoplens.llm.corpus import corpus_table, stored

CAPACITY = 2048
#: The id after each document.
SEPARATOR = 0
#: Pieces of one length that are numbered in one task.
TOGETHER = 1_000_000

#: A way to fill a sequence: lengths and how many of each; and how many sequences it fills.
Filling = tuple[list[tuple[int, int]], int]


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes):
    import tiktoken

    pairs = (line.split() for line in vocabulary.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for the encoded ``text`` of each document.

    ``ids`` are little-endian unsigned 32-bit integers.  A document with more than
    ``capacity`` ids, its separator included, is cut so that all pieces but the first are
    full.  A null text is empty.  Strings that look like special tokens are ordinary text.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(vocabulary).encode_ordinary
        for b in batches:
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(b.column("text")):
                found = np.array([*encode(text.as_py() or ""), SEPARATOR], "<u4")
                first = (len(found) - 1) % capacity + 1
                ends = [*range(first, len(found), capacity), len(found)]
                for piece, (start, end) in enumerate(zip([0, *ends], ends)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    ids.append(found[start:end].tobytes())
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of_batches, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def _two(lengths: list[int], left: np.ndarray, room: int) -> tuple[int, int]:
    """The two unpacked lengths with the largest sum that fits into ``room``; zeros if none do."""
    best = (0, 0)
    for at in range(bisect_right(lengths, room) - 1, -1, -1):
        a = lengths[at]
        if 2 * a <= sum(best):
            break
        other = min(bisect_right(lengths, room - a) - 1, at - (left[a] < 2))
        if other >= 0 and a + lengths[other] > sum(best):
            best = (a, lengths[other])
            if sum(best) == room:
                break
    return best


def fillings(counts: dict[int, int], capacity: int = CAPACITY) -> list[Filling]:
    """How to fill sequences with ``counts`` pieces of each length, best-two-fit."""
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    while (lengths := np.flatnonzero(left).tolist()):
        used: dict[int, int] = defaultdict(int)
        gap, at = capacity, len(lengths)
        while (at := bisect_right(lengths, gap, hi=at) - 1) >= 0:
            used[lengths[at]] = int(min(gap // lengths[at], left[lengths[at]]))
            gap -= used[lengths[at]] * lengths[at]
        least = min(used)
        if gap:
            free = left.copy()
            for length, count in used.items():
                free[length] -= count
            two = _two(np.flatnonzero(free).tolist(), free, gap + least)
            if sum(two) > least:
                used[least] -= 1
                for length in two:
                    used[length] += 1
        used = {length: count for length, count in used.items() if count}
        times = min(int(left[length]) // count for length, count in used.items())
        for length, count in used.items():
            left[length] -= count * times
        plan.append((sorted(used.items(), reverse=True), times))
    return plan


def _places(plan: list[Filling]) -> dict[int, np.ndarray]:
    """For each length, where its pieces go: rows of the first piece's number, the first
    sequence, the pieces in a sequence, and the first one's offset there."""
    places, done, sequence = defaultdict(list), defaultdict(int), 0
    for filling, times in plan:
        offset = 0
        for length, count in filling:
            places[length].append((done[length], sequence, count, offset))
            done[length] += count * times
            offset += length * count
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` that each goes into and its ``offset`` there.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``, from 1 to ``capacity``; it is read
    twice, so it should be stored.  Sequences have no gap but at their end.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    places = _places(fillings(counts, capacity))
    # A length that very many pieces share is numbered in parts.
    parts = max(counts.values(), default=0) // TOGETHER + 1
    dealt = pieces.withColumn("__part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "__part").count().select(
        "length", "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before")
    )
    within = F.row_number().over(Window.partitionBy("length", "__part").orderBy("doc_id", "piece"))
    numbered = dealt.withColumn("__n", within).join(offsets, ["length", "__part"])
    rest = pieces.columns

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths, number = (b.column(c).to_numpy() for c in ("__length", "__number"))
            sequence, offset = np.empty_like(number), np.empty_like(number)
            for length in np.unique(lengths):
                mine = lengths == length
                first, start, each, at = places[int(length)][
                    np.searchsorted(places[int(length)][:, 0], number[mine], side="right") - 1
                ].T
                sequence[mine] = start + (number[mine] - first) // each
                offset[mine] = at + (number[mine] - first) % each * length
            yield pa.RecordBatch.from_arrays([b.column("__row"), pa.array(sequence), pa.array(offset)], ["__row", "sequence_id", "offset"])

    rows = numbered.select(
        F.struct(*rest).alias("__row"), F.col("length").cast("bigint").alias("__length"),
        (F.col("__before") + F.col("__n") - 1).cast("bigint").alias("__number"),
    )
    kind = rows.schema["__row"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"__row {kind}, sequence_id bigint, offset bigint").select(
        *[f"__row.{c}" for c in rest], "sequence_id", "offset"
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed ``pieces`` put together, ready for training."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"))


def corpus_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document stands in the training sequences, with a checksum
    of its ids."""
    pieces = token_pieces(corpus_table(spark, tables_dir, "documents"), read_vocabulary(tokenizer_dir))
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packed(stored(slim, "token_pieces"))
