"""Every report job against its reference SQL, on the regular and the odd store."""

import pytest

from podium.plans import reports
from podium.plans.reference import reference_sql
from tests.oracle import diff

PARAMS = {
    "as_of": reports.REPORT_DATE.isoformat(),
    "term": None,
    "base": reports.PHOTO_HOST,
}


@pytest.mark.parametrize("store", ["sf001", "odd"])
@pytest.mark.parametrize(
    "name, key, value",
    [("approx_clients_served", "photographer_id", "clients_estimate"), ("approx_event_buyers", "event_id", "buyers_estimate")],
)
def test_estimates_stay_within_five_percent_of_exact(spark, request, store, name, key, value):
    from tests.oracle import connect

    folder = request.getfixturevalue(store)
    got = {r[key]: r[value] for r in getattr(reports, name)(spark, folder).collect()}
    exact = dict(connect(folder).execute(reference_sql(name)).fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n == 0:
            assert got[k] == 0
        else:
            assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)
