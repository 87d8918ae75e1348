"""Asking for some keys gives exactly those keys' rows of the full answer."""

import pytest
from pyspark.sql import functions as F

from podium.operators import catalog, metrics, views
from podium.plans.reports import REPORT_DATE
from podium.sources.tables import load_tables
from tests.oracle import rows_of

# (operator, key column, extra positional arguments before ids)
CASES = [
    (catalog.list_packages, "photographer_id", ()),
    (catalog.portfolio_photos, "photographer_id", ()),
    (views.photographer_events, "photographer_id", ()),
    (views.event_photographers, "event_id", ()),
    (views.open_events_for_photographers, "photographer_id", (REPORT_DATE,)),
    (views.open_events_for_clients, "client_id", (REPORT_DATE,)),
    (views.purchase_history, "client_id", ()),
    (views.event_clients, "event_id", ()),
    (views.event_photos, "event_id", ()),
    (views.purchase_photos, "purchase_id", ()),
    (metrics.revenue_by_month, "photographer_id", ()),
    (metrics.revenue_by_event, "photographer_id", ()),
    (metrics.total_revenue, "photographer_id", ()),
    (metrics.clients_served, "photographer_id", ()),
    (metrics.events_covered, "photographer_id", (REPORT_DATE,)),
    (metrics.photos_stored, "photographer_id", ()),
    (metrics.events_enrolled, "photographer_id", ()),
    (metrics.monthly_revenue_series, "photographer_id", ()),
    (metrics.photographer_dashboard, "photographer_id", (REPORT_DATE,)),
]


@pytest.mark.parametrize("op, key, args", CASES, ids=[c[0].__name__ for c in CASES])
def test_one_key_gives_its_rows_of_the_full_answer(spark, sf001, op, key, args):
    t = load_tables(spark, sf001)
    full = op(t, *args)
    wanted = full.where(F.col(key).isNotNull()).select(key).distinct().orderBy(key).limit(2)
    some = op(t, *args, wanted)
    expected = full.join(wanted, key, "left_semi").select(*full.columns)
    assert some.columns == full.columns and some.count() > 0
    assert rows_of(tuple(r) for r in some.select(*full.columns).collect()) == rows_of(
        tuple(r) for r in expected.collect()
    )


def test_worklist_for_some_photographer_event_pairs(spark, sf001):
    t = load_tables(spark, sf001)
    full = views.delivery_worklist(t)
    pairs = full.select("photographer_id", "event_id").distinct().orderBy("photographer_id", "event_id").limit(3)
    some = views.delivery_worklist(t, pairs)
    expected = full.join(pairs, ["photographer_id", "event_id"], "left_semi").select(*full.columns)
    assert rows_of(tuple(r) for r in some.select(*full.columns).collect()) == rows_of(tuple(r) for r in expected.collect())


def test_monthly_series_for_one_year(spark, sf001):
    t = load_tables(spark, sf001)
    series = metrics.monthly_revenue_series(t, year=2025)
    monthly = metrics.revenue_by_month(t).where(F.col("year") == 2025)
    want = {(r.photographer_id, r.month): r.total for r in monthly.collect() if r.total is not None}
    for r in series.collect():
        assert r.value == want.get((r.photographer_id, r.month), 0)
