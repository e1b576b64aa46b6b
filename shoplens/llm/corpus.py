"""What the corpus operators share: the word pattern, table reading and the work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.storage import materialize, run_dir
from shoplens.sources.tables import table_path

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


#: Slim rows that one task writes to one file.
ROWS_PER_FILE = 1_000_000


def stored(df: DataFrame, job: str, rows: int | None = None) -> DataFrame:
    """``df`` written once to a fresh folder on the session's shared storage and read back.

    Later plans start from the stored rows, lost executors do not force a recomputation,
    and the planner knows the table's size before it chooses a join.  ``rows``, a bound
    on the number of slim rows, keeps a small table from being spread over many files.
    """
    spark = df.sparkSession
    if rows is not None:
        df = df.coalesce(rows // ROWS_PER_FILE + 1)
    return materialize(spark, df, run_dir(spark, job))


def word_count(text: Column) -> Column:
    """Words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
