"""Table profiling: column types and null counts, descriptions, correlations and
histograms, all as aggregates over the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from shoplens.operators import stats
from shoplens.sources.storage import run_dir, write_parquet
from shoplens.sources.tables import read_table


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark's simple type name, table rows, nulls and non-nulls (NaN counts
    as a value).  One aggregate over the table, then unpivoted."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(cols)])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col("__rows").alias("rows"),
            (F.col("__rows") - F.col(f"__nn{i}")).alias("nulls"),
            F.col(f"__nn{i}").alias("non_nulls"),
        )
        for i, c in enumerate(cols)
    ]
    return one.select(F.inline(F.array(*rows)))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def table_profile_report(spark: SparkSession, root: str, out: str | None = None, bins: int = 30) -> DataFrame:
    """Profile ``shop_orders`` as stored (every row): null profile as the result, and
    numeric and text descriptions, the correlation matrix of numeric columns and
    ``bins``-bin histograms of every numeric column as side tables."""
    out = out or run_dir(spark, "table_profile_report")
    df = read_table(spark, root, "shop_orders")
    num, txt = numeric_columns(df), text_columns(df)
    write_parquet(stats.describe_table(df, num, txt), f"{out}/describe")
    write_parquet(stats.correlation_matrix(df, num), f"{out}/correlation")
    write_parquet(stats.histograms(df, num, bins), f"{out}/histograms")
    profile = null_profile(df)
    write_parquet(profile, f"{out}/null_profile")
    return spark.read.parquet(f"{out}/null_profile")


TABLE_PROFILE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count({c}) AS non_nulls FROM shop_orders"
    for c, t in [
        ("order_id", "string"), ("customer_id", "string"), ("order_date", "timestamp_ntz"), ("status", "string"),
        ("payment_method", "string"), ("subtotal", "double"), ("tax", "double"), ("shipping", "double"),
        ("discount", "double"), ("total", "double"), ("created_at", "timestamp_ntz"), ("last_updated", "timestamp_ntz"),
    ]
)
