"""Change jobs against their reference SQL, plus invariants of what they write."""

import pytest

from podium.plans import upkeep
from podium.plans.reference import reference_sql
from tests.oracle import diff


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_repair_matches_reference(spark, request, tmp_path, store):
    folder = request.getfixturevalue(store)
    problems = diff(upkeep.repair_marketplace_store(spark, folder, out=str(tmp_path / "out")), folder, reference_sql("repair_marketplace_store"))
    assert not problems, problems
