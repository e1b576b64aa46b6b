"""Streams that stop and start again.  All rows are made up for the tests: the second landing
repeats the first file under another name and adds late rows."""

from __future__ import annotations

import datetime as dt

from shoplens.sources.tables import schema_of
from shoplens.streaming import jobs

T = dt.datetime


def landed(spark, table: str, folder, rows: list[dict]) -> str:
    schema = schema_of(table)
    filled = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(filled, schema).coalesce(1).write.mode("append").parquet(str(folder))
    return str(folder)


def test_cohorts_move_with_late_orders(spark, tmp_path):
    first = [
        {"order_id": "1", "customer_id": "A", "order_date": T(2024, 3, 5)},
        {"order_id": "2", "customer_id": "B", "order_date": T(2024, 3, 6)},
        {"order_id": "3", "customer_id": None, "order_date": T(2024, 1, 1)},
    ]
    late = [{"order_id": "4", "customer_id": "A", "order_date": T(2024, 2, 29)}]
    table, progress = str(tmp_path / "table"), str(tmp_path / "progress")

    def cohorts(rows):
        source = landed(spark, "shop_orders", tmp_path / "landing", rows)
        jobs.first_purchase_stream(spark, source, table, progress, buckets=3)
        return {r.cohort_month.month: r.new_customers for r in jobs.read_cohort_counts(spark, table).collect()}

    assert cohorts(first) == {3: 2}
    assert cohorts(first + late) == {2: 1, 3: 1}


def test_late_lines_count_in_their_own_day_once(spark, tmp_path):
    line = {"order_id": "1", "product_id": 7, "quantity": 2, "unit_price": 5.0, "last_updated": T(2024, 1, 9)}
    first = [line | {"order_item_id": 1, "created_at": T(2024, 1, 1, 9), "discount": 1.0}]
    late = [
        line | {"order_item_id": 2, "created_at": T(2024, 1, 1, 23), "discount": None},
        line | {"order_item_id": 3, "created_at": T(2024, 2, 1), "discount": None},
    ]
    lines, daily, progress = (str(tmp_path / name) for name in ("lines", "daily", "progress"))

    def days(rows):
        source = landed(spark, "order_lines", tmp_path / "landing", rows)
        jobs.daily_revenue_stream(spark, source, lines, daily, progress)
        return sorted((r.day.isoformat(), *r[1:]) for r in jobs.read_daily_revenue(spark, daily).collect())

    assert days(first) == [("2024-01-01", 1, 2, 10.0, 1.0)]
    assert days(first + late) == [("2024-01-01", 2, 4, 20.0, 1.0), ("2024-02-01", 1, 2, 10.0, 0.0)]


def test_days_are_summed_once_for_each_batch(spark, tmp_path, monkeypatch):
    merge, kept = jobs.merge_keyed, []

    def noted(session, table, batch, *args):
        kept.append((table, batch.storageLevel.useMemory))
        return merge(session, table, batch, *args)

    monkeypatch.setattr(jobs, "merge_keyed", noted)
    source, lines, daily, progress = (str(tmp_path / name) for name in ("in", "lines", "daily", "progress"))
    day = dt.datetime(2024, 1, 1)
    values = {"order_item_id": 1, "quantity": 2, "unit_price": 3.0, "created_at": day, "last_updated": day}
    schema = schema_of("order_lines")
    spark.createDataFrame([tuple(values.get(c) for c in schema.names)], schema).write.parquet(source)
    jobs.daily_revenue_stream(spark, source, lines, daily, progress)
    assert (daily, True) in kept
    assert [tuple(r)[1:] for r in jobs.read_daily_revenue(spark, daily).collect()] == [(1, 2, 6.0, 0.0)]


def test_responses_landed_twice_are_stored_once(spark, tmp_path):
    def response(key, *items):
        found = [(i, f"title {i}", 1.0, "EUR", True, None, None, None) for i in items]
        return {"response_id": key, "fetched_at": T(2024, 1, key), "query": "q", "item_summaries": found}

    table, progress = str(tmp_path / "table"), str(tmp_path / "progress")

    def items(rows):
        source = landed(spark, "listing_responses", tmp_path / "landing", rows)
        jobs.listing_ingest_stream(spark, source, table, progress)
        return sorted((r.response_id, r.position, r.item_id) for r in jobs.read_listings(spark, table).collect())

    assert items([response(1, "a", "b")]) == [(1, 1, "a"), (1, 2, "b")]
    assert items([response(1, "a", "b"), response(2, "a"), response(3)]) == [(1, 1, "a"), (1, 2, "b"), (2, 1, "a")]
