"""Invariants of the change jobs on the stores: one outcome per change, no new broken keys."""

import pytest
from pyspark.sql import functions as F

from podium.operators import changes, quality
from podium.sources.tables import load_tables


def fk_violations(t):
    report = quality.constraint_report(t).where(F.col("rule") == "foreign_key")
    return {(r.table_name, r.column_name): r.violations for r in report.collect()}


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_deletes_never_leave_new_dangling_references(spark, request, store):
    t = load_tables(spark, request.getfixturevalue(store))
    before = fk_violations(t)
    runs = [
        changes.delete_packages(t, t.photo_package.where(F.col("price").isNull()).select("package_id")),
        changes.delete_purchases(t, t.purchase.where(F.col("client_id").isNull()).select("purchase_id")),
        changes.cascade_delete(t, "sport_event", t.sport_event.where(F.col("end_date").isNull()).select("event_id")),
        changes.cascade_delete(t, "client", t.client.where(F.col("phone").isNull()).select("client_id")),
        changes.cascade_delete_photographers(t, t.photographer.where(F.col("photographer_id") <= 5).select("photographer_id")),
    ]
    for tables, _ in runs:
        after = fk_violations(tables)
        for check, count in after.items():
            assert count <= before[check], (check, count, before[check])


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_every_change_gets_exactly_one_outcome(spark, request, store):
    t = load_tables(spark, request.getfixturevalue(store))
    checks = [
        (changes.register_accounts(t, t.registration)[1], t.registration.select("seq").distinct().count()),
        (changes.ingest_purchase_requests(t, t.purchase_request, "2025-06-15")[1],
         t.purchase_request.select("seq").distinct().count()),
        (changes.ingest_photo_uploads(t, t.photo_upload)[1], t.photo_upload.select("upload_id").distinct().count()),
    ]
    for outcomes, expected in checks:
        key = outcomes.columns[0]
        assert outcomes.count() == expected == outcomes.select(key).distinct().count()
        assert outcomes.where(F.col("status").isNull()).count() == 0


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_accepted_rows_match_ok_outcomes(spark, request, store):
    t = load_tables(spark, request.getfixturevalue(store))
    tables, outcomes = changes.ingest_purchase_requests(t, t.purchase_request, "2025-06-15")
    ok_ids = {r.purchase_id for r in outcomes.where(F.col("status") == "ok").collect()}
    appended = {r.purchase_id for r in tables.appended("purchase").collect()}
    assert ok_ids == appended and None not in ok_ids
    existing = t.purchase.agg(F.max("purchase_id")).first()[0]
    assert sorted(ok_ids) == list(range(existing + 1, existing + 1 + len(ok_ids)))
