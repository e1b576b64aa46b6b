"""Near-duplicate documents by the distance of their 64-bit fingerprints.

A fingerprint sums up the hashes of all word shingles of a text; texts that share most of
their shingles differ in few bits.  Fingerprints within ``MAX_BITS`` bits are linked, and
documents connected by links are one group.

Links are found by chains on a ring.  A fingerprint's 8 segments of 8 bits form a ring.
If two fingerprints differ in at most 3 bits, then from some segment on, every run of
``j`` segments differs in at most ``3j/8`` bits, rounded down: none in the first 2, at
most 1 in the first 5, at most 2 in the first 7.  So two segments agree, and so do two of
the next three.  Those 32 bits are the key under which candidates meet; pairs that break
the chain's budgets go before their full distance is taken.  No link is missed.

Of the four segments outside the key, one more must agree, as three bits cannot touch them
all.  Keys that many unlike fingerprints share are split by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.corpus import corpus_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

_SEGMENT = 8
_SEGMENTS = 8
#: Of the three segments after the first two, the pairs that may be the equal ones.
_EQUAL_PAIRS = ((2, 3), (2, 4), (3, 4))
_KEY_BITS = 40
# Above the bits that agree stands the number of start and pair, and above that the split.
_SPLIT_BITS = 45
#: Fingerprints with one key from which it is split.
CROWDED = 5_000
# Hashes whose bits are counted at once.
_BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit ``i`` is 1 if it is set in more than half of the shingle hashes.

    A-Z are lower-cased.  A text with fewer words than a shingle is one shingle; without
    words, or null, the fingerprint is 0.
    """
    from xxhash import xxh64_intdigest

    # On bytes, lower() and split() know ASCII letters and ASCII white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    n = len(words) - k + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _BLOCK):
        size = min(_BLOCK, n - start)
        hashes = np.fromiter((xxh64_intdigest(next(shingles), HASH_SEED) for _ in range(size)), np.uint64, size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, body, fingerprint`` of every row: its id, a hash that tells texts with the
    same id apart, and the fingerprint as a signed integer."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([fingerprint(t.as_py(), shingle_words) for t in b.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("body"), found], ["doc_id", "body", "fingerprint"])

    ids = docs.select("doc_id", F.xxhash64("text").alias("body"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return ids.mapInArrow(of_batches, f"doc_id {kind}, body bigint, fingerprint bigint")


def _chain_keys() -> Column:
    """The 24 keys of a fingerprint: for each start on the ring and each pair that may be
    equal, the 32 bits that must agree, below the number of start and pair."""
    keys = []
    for start in range(_SEGMENTS):
        turned = F.col("fingerprint")
        if start:
            by = start * _SEGMENT
            turned = F.shiftrightunsigned("fingerprint", by).bitwiseOR(F.shiftleft("fingerprint", 64 - by))
        for p, pair in enumerate(_EQUAL_PAIRS):
            mask = 0xFFFF | sum(0xFF << (_SEGMENT * s) for s in pair)
            keys.append(turned.bitwiseAND(F.lit(mask)).bitwiseOR(F.lit((start * len(_EQUAL_PAIRS) + p) << _KEY_BITS)))
    return F.array(*keys)


def _links_in(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows with equal keys; both arrays are sorted by key.

    Rows ``j`` apart are compared all at once, for growing ``j``.  A label spreads along
    the links found so far; rows that already share one need no further link, so a bucket
    of near copies gives links by the number of its rows, not of its pairs.
    """
    chain = keys >> _KEY_BITS & (1 << _SPLIT_BITS - _KEY_BITS) - 1
    turn = (chain // len(_EQUAL_PAIRS) * _SEGMENT).astype(np.uint64)
    bits = prints.view(np.uint64)
    ring = (bits >> turn) | (bits << ((np.uint64(64) - turn) & np.uint64(63)))
    label = np.arange(len(keys))
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    at, apart = np.arange(len(keys)), 1
    while True:
        at = at[at + apart < len(keys)]
        at = at[keys[at] == keys[at + apart]]
        if not len(at):
            return np.concatenate(left), np.concatenate(right)
        a = at[label[at] != label[at + apart]]
        differ = ring[a] ^ ring[a + apart]
        for segments in (5, 7, 8):
            inside = np.uint64((1 << (segments * _SEGMENT)) - 1)
            fits = np.bitwise_count(differ & inside) <= MAX_BITS * segments // _SEGMENTS
            a, differ = a[fits], differ[fits]
        if len(a):
            b = a + apart
            left.append(prints[a])
            right.append(prints[b])
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
        apart += 1


def _links_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links in batches sorted by key; the last key of a batch waits for the next batch."""
    keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)

    def found(upto: int) -> pa.RecordBatch:
        a, b = _links_in(keys[:upto], prints[:upto])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in batches:
        keys = np.concatenate([keys, batch.column("key").to_numpy()])
        prints = np.concatenate([prints, batch.column("fingerprint").to_numpy()])
        if len(keys) and (upto := int(np.searchsorted(keys, keys[-1]))):
            yield found(upto)
            keys, prints = keys[upto:], prints[upto:]
    if len(keys):
        yield found(len(keys))


def _split_keys() -> Column:
    """``key`` four times, each with one of the segments outside it added."""
    chain = F.shiftright("key", _KEY_BITS)
    outside = F.array(*[F.array(*[F.lit(s) for s in range(2, _SEGMENTS) if s not in pair]) for pair in _EQUAL_PAIRS])
    start, others = F.floor(chain / len(_EQUAL_PAIRS)), F.get(outside, (chain % len(_EQUAL_PAIRS)).cast("int"))

    def with_segment(segment: Column, i: Column) -> Column:
        bits = ((segment + start) % _SEGMENTS * _SEGMENT).cast("int")
        value = F.call_function("shiftrightunsigned", F.col("fingerprint"), bits).bitwiseAND(F.lit((1 << _SEGMENT) - 1))
        return F.col("key").bitwiseOR(F.shiftleft(((i + 1) * (1 << _SEGMENT) + value).cast("bigint"), _SPLIT_BITS))

    return F.transform(others, with_segment)


def fingerprint_links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``MAX_BITS`` bits."""
    keyed = prints.select(F.explode(_chain_keys()).alias("key"), "fingerprint")
    # Counted before they are shuffled.  Stored, so that the planner knows how few there are.
    large = stored(keyed.groupBy("key").count().where(F.col("count") > crowded).select("key", F.lit(True).alias("split")), "crowded_keys")
    keys = F.when(F.col("split"), _split_keys()).otherwise(F.array("key"))
    return (
        keyed.join(large, "key", "left").select(F.explode(keys).alias("key"), "fingerprint")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_links_of_batches, "a bigint, b bigint")
        .distinct()
    )


def group_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, body, fingerprint, first`` of every row of ``docs``.

    ``first`` names the document that stands for the row's group: its ``id``, the smallest
    in the group (null if no document there has one), and its ``body``.  Documents with
    the same fingerprint are linked, those without words among them.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    named = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), "body")
    rows = prints.count()
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(named).alias("own")), "distinct_fingerprints", rows)
    groups = connected_components(fingerprint_links(distinct)).withColumnRenamed("node", "fingerprint")
    groups = stored(groups, "fingerprint_groups", rows)
    firsts = groups.join(distinct, "fingerprint").groupBy("component").agg(F.min("own").alias("group_first"))
    linked = groups.join(firsts, "component").select("fingerprint", "group_first")
    first = distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("group_first", "own").alias("first"))
    # Stored, so that the join below can split a fingerprint that very many documents share.
    return prints.join(stored(first, "group_firsts", rows), "fingerprint")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest ``doc_id``.

    Of rows repeated with the same id and text, one stays.
    """
    kept = group_near_copies(docs, shingle_words).select("first").distinct()
    kept = stored(kept.select("first.none", "first.id", "first.body"), "kept_documents")
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("body"),
    )
    same = (rows["none"] == kept["none"]) & rows["id"].eqNullSafe(kept["id"]) & (rows["body"] == kept["body"])
    repeat = F.row_number().over(Window.partitionBy(rows["none"], rows["id"], rows["body"]).orderBy(rows["body"]))
    return rows.join(kept, same).withColumn("repeat", repeat).where("repeat = 1").select("row.*")


def corpus_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document id of its group."""
    found = group_near_copies(corpus_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id")
    )
