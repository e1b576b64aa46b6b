"""Sales forecasts: steady growth with a season is met exactly, and real ones beat last year."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from helpers import DATA_DIR
from shoplens.plans import reports
from shoplens.sources.storage import run_dir

SALES = "entity string, period_start date, sales double"


def _quarter(n):
    return dt.date(2018 + n // 4, n % 4 * 3 + 1, 1)


def test_growth_with_a_season_is_met(spark):
    # The season is orthogonal to time over whole years turned back and forth.
    season = [0.1, -0.3, 0.3, -0.1]
    steady = [("a", _quarter(n), 100 * math.exp(0.05 * n)) for n in range(24)]
    seasonal = [("b", _quarter(n), 10 * math.exp(0.02 * n + season[n % 4])) for n in range(24)]
    few = [("few", _quarter(n), 5.0 if n % 3 else None) for n in range(10)]
    losses = [("zero", _quarter(n), 0.0) for n in range(9)]
    rows = steady + seasonal + few + losses + [("none", None, None)]
    out = {(r.entity, r.quarter_start): r.forecast_usd_mln for r in reports.forecast_sales(spark.createDataFrame(rows, SALES), 2024).collect()}
    assert len(out) == 5 * 4
    for n in range(24, 28):
        assert out["a", _quarter(n)] == pytest.approx(100 * math.exp(0.05 * n))
        assert out["b", _quarter(n)] == pytest.approx(10 * math.exp(0.02 * n + season[n % 4]), rel=0.05)
        assert out["few", _quarter(n)] is None and out["none", _quarter(n)] is None and out["zero", _quarter(n)] == 0


def test_forecast_beats_last_year_and_knows_nothing_later(spark):
    root, folder = os.path.join(DATA_DIR, "sf0.1"), run_dir(spark, "test_forecast")
    out = {(r.entity, r.quarter_start): r for r in reports.sales_forecast(spark, root, out=folder).collect()}
    last_year = {(r.entity, r.quarter_start.replace(year=2024)): r.actual_usd_mln for r in reports.sales_forecast(spark, root, 2023).collect()}
    known = [k for k, r in out.items() if None not in (r.forecast_usd_mln, r.actual_usd_mln, last_year[k])]
    error = sum(abs(out[k].forecast_usd_mln - out[k].actual_usd_mln) for k in known)
    assert error < 0.5 * sum(abs(last_year[k] - out[k].actual_usd_mln) for k in known)
    ahead = spark.read.parquet(folder)
    assert ahead.count() == len(out) and {r.quarter_start.year for r in ahead.collect()} == {2025}
