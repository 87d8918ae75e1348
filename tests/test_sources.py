"""Typed loading, schema checks, format round trips and the file inventory."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from podium.sources import schemas
from podium.sources.tables import SchemaMismatch, evolve_purchases, load_tables, read_table, write_table
from podium.sources.uploads import relative_path
from tests.oracle import rows_of


def test_missing_table_loads_empty_with_full_schema(spark, tmp_path):
    t = load_tables(spark, str(tmp_path))
    assert t.profile_photo.count() == 0
    assert t.event_request.schema.fieldNames() == schemas.EVENT_REQUEST.fieldNames()


def test_old_purchase_files_get_detail_columns_once(spark, tmp_path):
    old = pa.table({
        "purchase_id": pa.array([1, 2], pa.int64()),
        "package_id": pa.array([1, None], pa.int64()),
        "client_id": pa.array([5, 6], pa.int64()),
        "event_id": pa.array([3, 3], pa.int64()),
        "purchase_date": pa.array([None, None], pa.date32()),
        "delivered": pa.array([True, None], pa.bool_()),
    })
    pq.write_table(old, tmp_path / "purchase.parquet")
    df = read_table(spark, str(tmp_path), "purchase", strict=True)
    assert df.columns == schemas.PURCHASE.fieldNames()
    assert df.where(F.col("athlete").isNotNull() | F.col("age").isNotNull()).count() == 0
    assert evolve_purchases(df).columns == df.columns


def test_mistyped_column_fails_instead_of_casting(spark, tmp_path):
    wrong = pa.table({"sport_id": pa.array([0, 1], pa.int32()), "name": ["Natación", "Atletismo"]})
    pq.write_table(wrong, tmp_path / "sport.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "sport", strict=True)


@pytest.mark.parametrize("fmt", ["json", "orc"])
def test_store_round_trips_through_other_formats(spark, sf001, tmp_path, fmt):
    t = load_tables(spark, sf001)
    for name in ("purchase", "photo_package", "registration"):
        write_table(t[name], str(tmp_path / f"{name}.{fmt}"), fmt)
    again = load_tables(spark, str(tmp_path), fmt=fmt)
    for name in ("purchase", "photo_package", "registration"):
        assert again[name].schema == t[name].schema
        assert rows_of(tuple(r) for r in again[name].collect()) == rows_of(tuple(r) for r in t[name].collect())


@pytest.mark.parametrize(
    ("listed", "root"),
    [
        ("hdfs://name:8020/data/up/a/b.jpg", "/data/up"),
        ("hdfs://name:8020/data/up/a/b.jpg", "hdfs://name:8020/data/up/"),
        ("s3a://photos/up/a/b.jpg", "s3a://photos/up"),
        ("s3a://photos/a/b.jpg", "s3a://photos"),
        ("file:/data/up/a/b.jpg", "file:///data/up"),
    ],
)
def test_listed_files_are_named_below_their_root(spark, listed, root):
    row = spark.createDataFrame([(listed,)], "path string").select(relative_path("path", root).alias("path")).first()
    assert row.path == "a/b.jpg"
