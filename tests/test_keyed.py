"""The upsert table and event times, on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.plans.sampling import expand_events
from shoplens.sources.keyed import merge_keyed, read_keyed


def test_merges_keep_rows_of_any_partition_value(spark, tmp_path):
    table = str(tmp_path / "table")

    def merge(*rows):
        batch = spark.createDataFrame(rows, "id int, place string, at int")
        return merge_keyed(spark, table, batch, ["id"], [F.col("at").desc()], "part", F.col("place"))

    assert merge((1, None, 1), (2, "a:b/c=%", 1), (3, "none", 1), (4, "", 1)) == 1
    assert merge((5, None, 1), (6, "a:b/c=%", 1), (3, "none", 0), (7, "", 1)) == 2
    assert merge((1, None, 2)) == 3
    got = {(r.id, r.place, r.at, r.part) for r in read_keyed(spark, table, "part").collect()}
    places = {1: None, 2: "a:b/c=%", 3: "none", 4: "", 5: None, 6: "a:b/c=%", 7: ""}
    assert got == {(i, p, 2 if i == 1 else 1, p) for i, p in places.items()}


def test_a_merge_writes_few_files(spark, tmp_path):
    table = str(tmp_path / "table")
    batch = spark.range(4000).select("id", (F.col("id") % 40).cast("string").alias("place"))
    merge_keyed(spark, table, batch, ["id"], [F.col("id")], "part", F.col("place"))
    assert len(list((tmp_path / "table").rglob("*.parquet"))) <= 40 + 8


def test_events_keep_opening_hours_on_clock_change_days(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    days = [dt.date(2018, 3, 11), dt.date(2018, 11, 4)]
    plan = spark.createDataFrame([(d, 400) for d in days], "day date, orders int")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        events = expand_events(plan).withColumn("text", F.col("ts").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(events) == 800
    assert all(e.text[:10] == str(e.day) and "09:00" <= e.text[11:16] < "21:00" for e in events)
