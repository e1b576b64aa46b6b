"""Where jobs write: a shared folder named by the cluster.

Jobs that must persist tables (snapshots, exports, quarantines, materialised
intermediates) write under the folder in the session's ``spark.checkpoint.dir``.  That
folder is shared storage on a cluster, so a written table survives the loss of any
executor, and reading it back cuts the lineage of a long plan.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoWorkDir(RuntimeError):
    """The session names no shared folder to write to."""


def work_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (conf or SparkContext).

    When the session names none, jobs write under the session's SQL warehouse folder
    (``spark.sql.warehouse.dir``), which a cluster also keeps on shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        root = f"{warehouse.rstrip('/')}/shoplens_work" if warehouse else None
    if not root:
        raise NoWorkDir("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The SparkContext's checkpoint folder, set to ``<work root>/checkpoints`` only when
    the session names none."""
    cp = spark.sparkContext.getCheckpointDir()
    if not cp:
        cp = f"{work_root(spark)}/checkpoints"
        spark.sparkContext.setCheckpointDir(cp)
    return cp


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``: ``<root>/shoplens/<job>/<utc time>-<id>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/shoplens/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, so later plans start from stored data
    instead of recomputing (and re-shuffling) its lineage."""
    write_parquet(df, path)
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """A headed UTF-8 CSV with quoted fields, replacing any earlier export at ``path``.

    ``single_file`` gathers the rows into one part file; use it only for report-sized
    outputs (rows bounded by entities x periods), never for fact tables.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return path


def export_csv(df: DataFrame, path: str) -> str:
    """Headed UTF-8 CSV files that keep every value: outer white space, microseconds, and
    null (an empty field) apart from empty text (a quoted one)."""
    df.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(
        path, header=True, encoding="UTF-8", escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    return path
