"""Streams resumed across restarts end where the batch jobs end.

Each log is split into several files: some early records are moved to the
last file (late arrivals) and some are sent a second time in a later file
(re-delivery).  Half of the files are streamed, the rest are added, and the
stream is restarted on the same output folder.
"""

import datetime
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from podium.operators import changes
from podium.sources import schemas
from podium.sources.tables import Tables, load_tables
from podium.streaming import ingest
from tests.oracle import TABLES, rows_of

PARTS = 4


def _split_store(source: str, target: Path, log: str) -> Path:
    """A copy of the store whose `log` is a folder of PARTS files."""
    target.mkdir()
    for name in TABLES:
        if name != log and (Path(source) / f"{name}.parquet").exists():
            os.symlink(Path(source) / f"{name}.parquet", target / f"{name}.parquet")
    table = pq.read_table(Path(source) / f"{log}.parquet").sort_by("seq")
    n = table.num_rows
    late = table.slice(0, n // 30)
    body = table.slice(n // 30)
    step = body.num_rows // PARTS + 1
    parts = [body.slice(i * step, step) for i in range(PARTS)]
    parts[-1] = pa.concat_tables([parts[-1], late])
    parts[2] = pa.concat_tables([parts[2], parts[0].slice(0, 20)])
    staged = target / "_staged"
    staged.mkdir()
    for i, part in enumerate(parts):
        pq.write_table(part, staged / f"part-{i}.parquet")
    (target / f"{log}.parquet").mkdir()
    return staged


def _release(staged: Path, target: Path, log: str, which: range) -> None:
    for i in which:
        os.replace(staged / f"part-{i}.parquet", target / f"{log}.parquet" / f"part-{i}.parquet")


def _run_twice(spark, store, tmp_path, log, job):
    target = tmp_path / "store"
    staged = _split_store(store, target, log)
    out = str(tmp_path / "out")
    _release(staged, target, log, range(0, PARTS // 2))
    job(spark, str(target), out=out, max_files_per_trigger=1)
    _release(staged, target, log, range(PARTS // 2, PARTS))
    return job(spark, str(target), out=out, max_files_per_trigger=1), out


def _written(spark, out, table, key=None):
    """A table as the stream left it, without the ids it gave out."""
    rows = load_tables(spark, f"{out}/store")[table]
    return rows_of(tuple(r) for r in (rows.drop(key) if key else rows).collect())


def _appended(spark, store, table, batch_out, key):
    """The stored table with the rows that the batch job wrote."""
    rows = load_tables(spark, store)[table].unionByName(spark.read.parquet(f"{batch_out}/{table}.parquet"))
    return rows_of(tuple(r) for r in rows.drop(key).collect())


def test_equal_emails_share_a_bucket(spark):
    # Made-up addresses for the test: equal when case, accents and trailing spaces are ignored.
    from podium.functions.text import account_key

    emails = ["Ána@x.test", "ana@x.test ", "ANA@X.TEST", "ñandú@y", "NANDU@Y", " ana@x.test"]
    df = spark.createDataFrame([(e,) for e in emails * 4], "email string")
    parts = df.repartition(ingest.KEY_BUCKETS, account_key("email")).withColumn("p", F.spark_partition_id())
    per_key = parts.groupBy(account_key("email")).agg(F.countDistinct("p").alias("n")).collect()
    assert len(per_key) == 3 and all(r.n == 1 for r in per_key)


def test_emails_are_never_sorted_to_be_joined(spark, capsys):
    """Sorting derives a collation key at each comparison, which took most of a large run."""
    # Made-up people: the first form's email is a client's, the next two share one.
    rows = {
        "client": [(1, "Ana", "Paz", "ana@x.test", None)],
        "photographer": [(7, "Leo", "Sol", "leo@x.test", None, None, None, None, None)],
        "registration": [(k, datetime.datetime(2026, 7, 5), "Eva", "Mar", e, None, "cliente") for k, e in enumerate(["Ána@X.test ", "eva@x.test", "EVA@x.test"])],
    }
    t = Tables(lambda name: spark.createDataFrame(rows[name], schemas.SCHEMAS[name]))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = changes.validate_registrations(t, t.registration)
        checked.explain()
        assert {r.seq: r.status for r in checked.collect()} == {0: "duplicate", 1: "ok", 2: "duplicate"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
