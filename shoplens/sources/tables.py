"""Declared schemas of the landed shop tables and a validating Parquet reader.

Tables are read with an explicit schema so that no job depends on inference, and a
missing declared column fails the read instead of silently turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

# Declared schemas of the landed tables, as Spark DDL.
TABLE_SCHEMAS: dict[str, str] = {
    "shoppers": (
        "customer_id string, first_name string, last_name string, email string, phone string, "
        "street_address string, city string, state string, zip_code string, "
        "join_date timestamp_ntz, first_order_date timestamp_ntz, last_purchase_date timestamp_ntz, "
        "loyalty_score double, email_optin boolean, channel string"
    ),
    "products": (
        "product_id bigint, sku string, name string, description string, category string, "
        "subcategory string, price double, cost double, stock_quantity int, is_active boolean, "
        "created_at timestamp_ntz, last_updated timestamp_ntz, original_price double"
    ),
    "shop_orders": (
        "order_id string, customer_id string, order_date timestamp_ntz, status string, "
        "payment_method string, subtotal double, tax double, shipping double, discount double, "
        "total double, created_at timestamp_ntz, last_updated timestamp_ntz"
    ),
    "order_lines": (
        "order_item_id bigint, order_id string, product_id bigint, quantity int, unit_price double, "
        "discount double, created_at timestamp_ntz, last_updated timestamp_ntz"
    ),
    "packed_orders": (
        "order_id string, customer_id string, order_date timestamp_ntz, total_amount double, "
        "status string, payment_method string, item_count int, total_quantity int, "
        "avg_discount double, product_categories string, products_list string"
    ),
    "period_reports": (
        "entity string, quarter string, total_sales_usd_mln string, gmv_usd_bln string, "
        "gross_profit_usd_mln string, operating_profit_usd_mln string, avg_order_value_usd string, "
        "active_stores_mln string, promotions string, repeat_rate string, growth_yoy string, "
        "top_categories string, reported_at timestamp_ntz"
    ),
    "indicator_obs": "geo string, series_id string, obs_date date, value double, vintage date",
    "series_catalog": (
        "series_id string, name string, description string, frequency string, start_year int, "
        "notes string, source string"
    ),
    "listing_responses": (
        "response_id bigint, fetched_at timestamp_ntz, query string, marketplace string, total int, "
        "item_summaries array<struct<item_id: string, title: string, price: double, "
        "currency: string, sold: boolean, ended_at: timestamp_ntz, condition: string, "
        "seller: string>>"
    ),
}


class SchemaMismatch(ValueError):
    """A landed table lacks a declared column."""


def schema_of(name: str) -> StructType:
    return _parse_datatype_string(TABLE_SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_columns(found: StructType, declared: StructType, what: str) -> None:
    """Raise when a declared column is absent from ``found``."""
    have = {f.name for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"{what}: missing declared column(s) {missing}")


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read ``root/name.parquet`` with its declared schema.

    With ``validate`` the file footer is checked first (a metadata read, no data scan) so
    that a missing column raises :class:`SchemaMismatch`.
    """
    path = table_path(root, name)
    declared = schema_of(name)
    if validate:
        check_columns(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def cast_to(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast the columns of ``ddl`` by name (never by position)."""
    target = _parse_datatype_string(ddl)
    check_columns(df.schema, target, "input")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed UTF-8 CSV export of table ``name`` with its declared schema.

    Columns are found by the header's names, whatever their order; others are ignored, and
    a missing one raises :class:`SchemaMismatch`.  Quoted fields may hold commas, doubled
    quotes and line breaks.  An empty field is null, a quoted empty field is empty text.
    A value that does not fit its declared type fails the job.
    """
    # Spark gives empty fields the null value; one that no text has keeps them apart from "".
    text = spark.read.csv(path, header=True, encoding="UTF-8", escape='"', multiLine=True, nullValue="\0")
    return cast_to(text, TABLE_SCHEMAS[name])
