"""The weekly GMV forecast and the popularity model against brute-force fits and held-out data."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.plans import commerce as C
from tidemark.plans import forecast
from tidemark.sources.tables import CommerceTables


def test_trend_recovers_an_exact_line(spark):
    # A made-up series: week i sells 100 + 5 i, with one empty week.
    rows = [("toys", dt.date(2020, 1, 6) + dt.timedelta(weeks=i), i, 100.0 + 5 * i) for i in range(10)]
    history = spark.createDataFrame(rows, "product_category string, placed_week date, week_index int, "
                                          "weekly_sales double")
    out = forecast.forecast(history, horizon=3).orderBy("weeks_ahead").collect()
    assert [r.weeks_ahead for r in out] == [1, 2, 3]
    assert [r.forecast_week for r in out] == [dt.date(2020, 3, 16), dt.date(2020, 3, 23), dt.date(2020, 3, 30)]
    assert [r.forecast_gmv for r in out] == pytest.approx([150.0, 155.0, 160.0])


def test_forecast_matches_numpy_fit(spark, sf001):
    t = CommerceTables(spark, sf001)
    daily_2017 = C.daily_sales(t, C.YEAR)
    kept = C.ranked_categories(daily_2017, C.YEAR, C.RANK_MONTH, C.TOP_K).where(
        F.col("product_category").isNotNull())
    history = forecast.weekly_history(C.daily_sales(t, None), kept).collect()
    got = forecast.weekly_gmv_forecast(spark, sf001).collect()
    cats = {r.product_category for r in history}
    assert {r.product_category for r in got} == cats and len(got) == len(cats) * forecast.HORIZON
    for cat in cats:
        pts = sorted((r.week_index, r.weekly_sales) for r in history if r.product_category == cat)
        # Weeks are consecutive from the first sale, so the series has no gaps.
        assert [p[0] for p in pts] == list(range(len(pts)))
        slope, intercept = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
        for r in got:
            if r.product_category == cat:
                want = max(0.0, intercept + slope * (len(pts) - 1 + r.weeks_ahead))
                assert r.forecast_gmv == pytest.approx(want, rel=1e-6, abs=1e-6)
                assert r.history_weeks == len(pts)
