"""Physical plans stay on the JVM and avoid product joins outside the open-event reports."""

import contextlib
import io
import re

import pytest

from podium.plans import reports

REPORTS = [
    name for name in dir(reports)
    if not name.startswith("_") and callable(getattr(reports, name)) and getattr(reports, name).__module__ == reports.__name__
]
# Their answer is every (person, open event) pair without a booking.
PRODUCT_REPORTS = {"open_events_for_photographers", "open_events_for_clients"}


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan(spark, sf001, name):
    plan = plan_of(getattr(reports, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan, "Python evaluation in the plan"
    if name not in PRODUCT_REPORTS:
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    for schema in re.findall(r"ReadSchema: struct<(.*)>", plan):
        assert schema, "a scan reads no declared columns"


def test_dashboard_scans_only_the_columns_it_uses(spark, sf001):
    plan = plan_of(reports.photographer_dashboard(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    purchase_scans = [s for s in schemas if "client_id" in s and "package_id" in s]
    assert purchase_scans and all("athlete" not in s and "races" not in s for s in purchase_scans)
    assert "PushedFilters: [IsNotNull(package_id)]" in plan


def test_change_plans_stay_on_the_jvm(spark, sf001):
    from podium.operators import changes, quality
    from podium.sources.tables import load_tables

    t = load_tables(spark, sf001)
    frames = [
        changes.register_accounts(t, t.registration)[1],
        changes.ingest_purchase_requests(t, t.purchase_request, "2025-06-15")[1],
        changes.ingest_photo_uploads(t, t.photo_upload)[1],
        changes.cascade_delete_photographers(t, t.photographer.select("photographer_id"))[1],
        quality.constraint_report(t),
        quality.duplicate_purchases(t),
    ]
    for df in frames:
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
