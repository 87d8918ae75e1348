"""The command line runs a report into a folder and a change job with its outputs."""

import pytest

from podium.__main__ import main


def test_report_is_written_as_parquet(spark, sf001, tmp_path):
    out = tmp_path / "dashboard"
    main(["photographer_dashboard", sf001, "--out", str(out), "--as-of", "2025-06-15"])
    written = spark.read.parquet(str(out))
    assert written.columns[0] == "photographer_id" and written.count() > 0


def test_search_looks_for_the_given_term(spark, sf001, tmp_path):
    name = spark.read.parquet(f"{sf001}/sport_event.parquet").where("end_date > '2025-06-15' and name is not null").first().name
    main(["search_events", sf001, "--out", str(tmp_path / "found"), "--as-of", "2025-06-15", "--term", name])
    assert name in {r.name for r in spark.read.parquet(str(tmp_path / "found")).collect()}


def test_job_without_search_refuses_a_term(sf001):
    with pytest.raises(SystemExit):
        main(["total_revenue", sf001, "--term", "x"])
