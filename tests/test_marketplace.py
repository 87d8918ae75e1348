"""Forecasts, worklists, galleries and the sales ledger, by stated answers."""

import datetime

from pyspark.sql import functions as F

from podium.operators import platform
from podium.plans import reports
from podium.sources.tables import load_tables


def test_forecast_is_close_and_never_looks_ahead(spark, large):
    t, as_of = load_tables(spark, large), reports.FORECAST_DATE
    found = platform.expected_sales(t, as_of)
    final = t.purchase.where("purchase_date is not null").groupBy("event_id").agg(F.count(F.lit(1)).alias("final"))
    rows = found.where("sold > 0").join(final, "event_id").collect()
    assert len(rows) >= 20
    assert sum(abs(r.expected_sales - r.final) for r in rows) <= 0.15 * sum(r.final for r in rows)
    known = t.purchase.where(F.col("purchase_date") < F.lit(as_of))
    blind = platform.expected_sales(t.replace(purchase=known), as_of)
    assert {tuple(r) for r in blind.collect()} == {tuple(r) for r in found.collect()}
    assert found.where("expected_sales < sold or expected_sales is null or isnan(expected_sales)").isEmpty()


def test_forecast_without_any_past_sales(spark, sf001):
    t = load_tables(spark, sf001)
    rows = platform.expected_sales(t.replace(purchase=t.purchase.limit(0)), datetime.date(2026, 1, 1)).collect()
    assert rows and all(r.expected_sales == r.sold == 0 for r in rows)
