"""Loading what other systems export: the shop's CSV tables, the marketplace's search
responses and one file for each economic series.  What cannot be read is kept apart and
does not stop the rest."""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.keyed import hadoop_fs
from shoplens.sources.storage import materialize, run_dir, write_parquet
from shoplens.sources.tables import read_csv_table

SHOP_EXPORTS = ("shoppers", "products", "shop_orders", "order_lines")


def shop_csv_import(spark: SparkSession, exports: str, out: str | None = None) -> DataFrame:
    """Load ``<exports>/<table>.csv`` of customers, products, orders and order lines into
    Parquet tables under ``out``, and return the customers."""
    out = out or run_dir(spark, "shop_csv_import")
    loaded = {name: read_csv_table(spark, f"{exports}/{name}.csv", name) for name in SHOP_EXPORTS}
    return {name: materialize(spark, df, f"{out}/{name}.parquet") for name, df in loaded.items()}["shoppers"]


# A search response as the marketplace's service returns it.  Times are read as text, so
# that no time zone touches them.
_RESPONSE = (
    "itemSummaries array<struct<item_id: string, title: string, price: double, currency: string, "
    "sold: boolean, ended_at: string, condition: string, seller: string>>, broken string"
)


def read_responses(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The items of raw search responses, and the broken responses.

    ``landed`` has ``response_id`` and the JSON text ``body``.  Items keep their place in the
    response as ``position``, from 1.  A response without items, or without text, has none.
    One that breaks off or does not fit the declared types is broken and gives no items at
    all; it comes back as it landed.
    """
    parsed = landed.select(
        "response_id", "body", F.from_json("body", _RESPONSE, {"columnNameOfCorruptRecord": "broken"}).alias("r")
    )
    items = parsed.where("r.broken is null").select("response_id", F.posexplode("r.itemSummaries").alias("at", "item"))
    return (
        items.select("response_id", (F.col("at") + 1).alias("position"), "item.*").withColumn(
            "ended_at", F.col("ended_at").try_cast("timestamp_ntz")
        ),
        parsed.where("r.broken is not null").select("response_id", "body"),
    )


def listing_json_import(spark: SparkSession, landing: str, broken: str | None = None) -> DataFrame:
    """The items of the responses landed as Parquet in ``landing``.  Broken responses are
    written to the table ``broken``."""
    items, rest = read_responses(spark.read.schema("response_id bigint, body string").parquet(landing))
    write_parquet(rest, broken or f"{run_dir(spark, 'listing_json_import')}/broken")
    return items


def _series_of_file() -> Column:
    """The series that a file's folder is named for.  The path is encoded twice: once as an
    address, and once by whoever wrote the folder's name."""
    name = F.regexp_extract("_metadata.file_path", "/series=([^/]*)/[^/]*$", 1)
    for _ in range(2):
        name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return name


def _empty_series(spark: SparkSession, folder: str) -> list[str]:
    """Series with a file of no length, which Spark's readers pass over."""
    fs, pattern = hadoop_fs(spark, f"{folder}/series=*/*")
    empty = [f.getPath().getParent().getName() for f in fs.globStatus(pattern) if f.getLen() == 0 and f.getPath().getName()[0] not in "._"]
    return sorted({unquote(name.removeprefix("series=")) for name in empty})


def read_series_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``series_id, geo, obs_date, value`` of all sound files, and ``series_id, reason`` of
    each file: ``sound``, ``empty`` or ``broken``.

    A series' file lies in ``<folder>/series=<id>/`` and is a CSV file with the header
    ``geo,date,value``; ``.`` stands for an unknown value.  A file without that header, or
    with any line that is no observation, is broken and gives no rows.  Quoted text may
    hold line breaks, so each file is read in one task.
    """
    found = spark.read.csv(
        folder, schema="geo string, date string, value string, broken string", columnNameOfCorruptRecord="broken",
        recursiveFileLookup=True, multiLine=True, escape='"', nullValue="\0", encoding="UTF-8",
    )
    header = (F.col("geo") == "geo") & (F.col("date") == "date") & (F.col("value") == "value")
    lines = found.select(
        _series_of_file().alias("series_id"), "geo", F.col("date").try_cast("date").alias("obs_date"),
        F.col("value").try_cast("double").alias("amount"), F.coalesce(header, F.lit(False)).alias("header"),
        ((F.col("value") == ".") | F.col("value").try_cast("double").isNotNull()).alias("known"), F.col("broken").isNull().alias("whole"),
    )
    lines = materialize(spark, lines, run_dir(spark, "series_lines"))
    sound = F.coalesce(F.col("whole") & F.col("obs_date").isNotNull() & F.col("known"), F.lit(False))
    read = lines.groupBy("series_id").agg(F.bool_or("header").alias("headed"), F.bool_and(F.col("header") | sound).alias("sound"))
    reason = F.when(F.coalesce(F.col("headed") & F.col("sound"), F.lit(False)), "sound").otherwise("broken")
    empty = spark.createDataFrame([(name, "empty") for name in _empty_series(spark, folder)], "series_id string, reason string")
    files = read.select("series_id", reason.alias("reason")).union(empty.join(read, "series_id", "left_anti"))
    files = materialize(spark, files, run_dir(spark, "series_files"))
    good = lines.where("not header").join(files.where("reason = 'sound'"), "series_id")
    return good.select("series_id", "geo", "obs_date", F.col("amount").alias("value")), files


def series_file_import(
    spark: SparkSession, folder: str, catalog: DataFrame, start: dt.date = dt.date(2018, 1, 1),
    end: dt.date = dt.date(2024, 12, 31), problems: str | None = None,
) -> DataFrame:
    """Observations from ``start`` to ``end`` of the series in ``catalog``, with its names.

    Series of the catalog whose file is absent, empty or broken are written to the table
    ``problems`` with the reason.
    """
    rows, files = read_series_files(spark, folder)
    named = catalog.select("series_id", "name")
    report = named.join(files, "series_id", "left").select("series_id", "name", F.coalesce("reason", F.lit("absent")).alias("reason"))
    write_parquet(report.where("reason != 'sound'"), problems or f"{run_dir(spark, 'series_file_import')}/problems")
    return rows.where(F.col("obs_date").between(start, end)).join(named, "series_id").select(
        "series_id", "name", "geo", "obs_date", "value"
    )
