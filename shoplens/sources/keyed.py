"""A keyed table that accepts upserts, stored as Parquet on shared storage.

Layout: ``<root>/v=<n>/<part>=<value>/``, the value in hex so that nulls and any character
survive as folder names -- every merge writes a new version folder
holding only the partitions its batch touches, and a partition's current data is the one
in the highest complete version (a version is complete once its ``_SUCCESS`` marker
exists).  The partition column is a function of the record's immutable attributes
(e.g. the month of an order date), so late versions of a record land in the partition
that already holds it and a merge rewrites only the partitions it touches.

A merge is ``newest_per_key(current rows of touched partitions UNION batch)``, which is
idempotent (merging a batch again changes nothing) and order-insensitive (an older
version never replaces a newer one).  A crashed merge leaves an incomplete version
folder that readers ignore.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.operators.versions import newest_per_key


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object (metadata calls only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _complete_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def next_version(spark: SparkSession, root: str) -> int:
    """The number that the next merge into the table gets."""
    return max(_complete_versions(spark, root), default=0) + 1


def _folder(value: Column) -> Column:
    return F.when(value.isNull(), F.lit("none")).otherwise(F.concat(F.lit("x"), F.hex(value)))


def _value(folder: str) -> str | None:
    return None if folder == "none" else bytes.fromhex(folder[1:]).decode()


def _current_paths(spark: SparkSession, root: str, part: str) -> dict[str | None, str]:
    """Partition value -> folder of its newest complete version."""
    fs, _ = hadoop_fs(spark, root)
    latest: dict[str | None, str] = {}
    for v in _complete_versions(spark, root):
        _, vp = hadoop_fs(spark, f"{root}/v={v:06d}")
        for st in fs.listStatus(vp):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(f"{part}="):
                latest[_value(name[len(part) + 1 :])] = st.getPath().toString()
    return latest


def read_keyed(spark: SparkSession, root: str, part: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The current rows of the table, or None when nothing was merged yet."""
    paths = _current_paths(spark, root, part)
    if not paths:
        return None
    r = spark.read
    if schema:
        r = r.schema(schema)
    frames = [r.parquet(p).withColumn(part, F.lit(v).cast("string")) for v, p in sorted(paths.items(), key=str)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merge_keyed(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[Column],
    part: str,
    part_value: Column,
) -> int:
    """Upsert ``batch`` and return the new version number."""
    batch = batch.withColumn(part, part_value.cast("string"))
    cols = batch.columns
    touched = [r[0] for r in batch.select(part).distinct().collect()]
    paths = _current_paths(spark, root, part)
    old = [spark.read.schema(batch.drop(part).schema).parquet(paths[t]).withColumn(part, F.lit(t).cast("string")) for t in touched if t in paths]
    both = batch
    for o in old:
        both = both.unionByName(o.select(*cols))
    merged = newest_per_key(both, list(keys), list(newest_first))
    v = next_version(spark, root)
    # By partition value and key, so that a task writes few partitions.
    placed = merged.withColumn(part, _folder(F.col(part))).repartitionByRange(part, *keys)
    placed.write.mode("overwrite").partitionBy(part).parquet(f"{root}/v={v:06d}")
    return v
