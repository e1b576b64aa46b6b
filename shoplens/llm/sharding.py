"""Placing documents on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size,
given by two hashes of its name.  Shards take turns: each claims the first slot in its
order that is still free, until the table is full.  Slots are shared out evenly, and when
a shard comes or goes, nearly all other slots keep their shard.  The table is as long as
its fixed size, whatever the corpus holds, so it is broadcast, and a document is placed
by one hash and one look-up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import corpus_table

#: Slots in the table: a prime well above 100 times the number of shards.
TABLE_SIZE = 65_537
#: Shards of the training corpus.
SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def lookup_table(shards: Sequence[str], table_size: int = TABLE_SIZE) -> list[int]:
    """For each slot the index of its shard in ``shards``.

    The order in which shards are listed has no effect on which shard gets a slot.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need distinct names, and one at least")
    if table_size < len(shards) or table_size < 2 or any(table_size % d == 0 for d in range(2, int(table_size**0.5) + 1)):
        raise ValueError("table_size must be a prime not below the number of shards")
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    at, skip = {}, {}
    for i in turns:
        digest = hashlib.blake2b(shards[i].encode(), digest_size=16).digest()
        at[i] = int.from_bytes(digest[:8], "little") % table_size
        skip[i] = int.from_bytes(digest[8:], "little") % (table_size - 1) + 1
    table, free = [-1] * table_size, table_size
    while True:
        for i in turns:
            while table[at[i]] >= 0:
                at[i] = (at[i] + skip[i]) % table_size
            table[at[i]] = i
            free -= 1
            if not free:
                return table


def place(docs: DataFrame, shards: Sequence[str] = SHARDS, table_size: int = TABLE_SIZE) -> DataFrame:
    """``doc_id, slot, shard`` of every document.

    Placement follows ``doc_id``; documents without one are placed by their text, so they
    spread as well, and those without either share the slot of the empty text.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(lookup_table(shards, table_size))], "slot int, shard string"
    )
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64(F.coalesce("text", F.lit(""))))
    slots = docs.select("doc_id", F.pmod(key, F.lit(table_size)).cast("int").alias("slot"))
    return slots.join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document of the corpus."""
    return place(corpus_table(spark, tables_dir, "documents"))
