"""Calendar spines: every month or day between inclusive bounds.

A spine's size depends only on its bounds (84 months or 2,557 days for 2018-2024), never
on the data, so joining it to an aggregate is a join against a bounded table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def month_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "month") -> DataFrame:
    """First days of every month from the month of ``start`` to that of ``end``."""
    lo = dt.date(start.year, start.month, 1)
    hi = dt.date(end.year, end.month, 1)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH"))).alias(name)
    )


def day_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def months_between_bounds(lo: F.Column, hi: F.Column) -> F.Column:
    """An array of month starts from month ``lo`` to month ``hi`` (both dates), for a
    per-key spine built with ``explode``; empty when ``hi < lo``."""
    return F.when(hi >= lo, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
