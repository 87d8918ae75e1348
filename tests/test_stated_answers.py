"""Jobs on small made-up tables whose answers are written down here."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from podium.functions.parse import parse_age
from podium.functions.text import is_image_path
from podium.operators import changes, metrics, positions
from podium.plans import reports
from podium.sources import schemas
from podium.sources.tables import Tables, empty_table


def tables(spark, **rows) -> Tables:
    """Tables with the given rows (dicts; absent columns are NULL) and all others empty."""

    def open_(name):
        schema = StructType([StructField(f.name, f.dataType) for f in schemas.SCHEMAS[name].fields])
        if name not in rows:
            return empty_table(spark, schema)
        if not isinstance(rows[name], list):
            return rows[name]
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows[name]], schema)

    return Tables(open_)


def test_estimates_are_exact_for_small_groups(spark):
    buyers = spark.range(200_000).select((F.col("id") % 20_000).alias("event_id"), F.floor(F.col("id") / 7).alias("client_id"))
    none = spark.range(3).select(F.lit(-1).cast("bigint").alias("event_id"), F.lit(None).cast("bigint").alias("client_id"))
    found = metrics.approx_event_buyers(tables(spark, purchase=buyers.unionByName(none)))
    wrong = found.where(F.abs(F.col("buyers_estimate") - F.when(F.col("event_id") < 0, 0).otherwise(10)) > 0.5)
    assert found.count() == 20_001 and wrong.count() == 0


def test_a_missing_stored_table_is_an_error(spark, tmp_path):
    empty_table(spark, schemas.SCHEMAS["photographer"]).write.parquet(str(tmp_path / "photographer.parquet"))
    with pytest.raises(AnalysisException):
        reports.total_revenue(spark, str(tmp_path)).count()


def test_ids_go_on_past_32_bits(spark):
    rows = spark.createDataFrame([(3,), (1,)], "seq long")
    found = positions.assign_ids(rows, [F.col("seq")], F.lit(2**31 + 5), "id").collect()
    assert {r.seq: r.id for r in found} == {1: 2**31 + 6, 3: 2**31 + 7}


def test_revenue_counts_every_sale_of_a_package(spark):
    from datetime import date
    from decimal import Decimal

    packages = [{"package_id": 1, "photographer_id": 7, "price": Decimal("10.50")}, {"package_id": 2, "photographer_id": 7, "price": None}]
    sales = [{"purchase_id": k, "package_id": p, "purchase_date": d} for k, (p, d) in enumerate(
        [(1, date(2025, 1, 3)), (1, date(2025, 1, 9)), (1, None), (2, date(2025, 1, 1)), (9, date(2025, 1, 1)), (None, None)])]
    t = tables(spark, photographer=[{"photographer_id": 7}, {"photographer_id": 8}], photo_package=packages, purchase=sales)
    assert {(r.year, r.month): r.total for r in metrics.revenue_by_month(t).collect()} == {(2025, 1): Decimal("21.00"), (None, None): Decimal("10.50")}
    assert {r.photographer_id: r.total_revenue for r in metrics.total_revenue(t).collect()} == {7: Decimal("31.50"), 8: Decimal("0.00")}


def test_two_edits_cannot_take_the_same_email(spark):
    people = [{"photographer_id": k, "first_name": "A", "last_name": "B", "email": f"p{k}@x"} for k in (1, 2, 3)]
    columns = ["first_name", "last_name", "phone", "specialty", "experience", "about", "photo_path"]
    edits = spark.createDataFrame([(1, 1, "new@x"), (2, 2, "NEW@x "), (3, 1, "new@x"), (4, 3, "p1@x")], "seq long, photographer_id long, email string")
    edits = edits.select("*", *[F.lit("C").alias(c) for c in columns])
    after, outcomes = changes.update_photographers(tables(spark, photographer=people), edits)
    assert {r.seq: r.status for r in outcomes.collect()} == {1: "ok", 2: "duplicate", 3: "ok", 4: "duplicate"}
    assert {r.photographer_id: r.email for r in after.photographer.collect()} == {1: "new@x", 2: "p2@x", 3: "p3@x"}


def test_odd_numbers_and_file_endings(spark):
    rows = spark.createDataFrame([("0e99", "a.jpg\n"), ("0.0E5", "a.JPG"), (" 27 ", "jpg"), ("1e99", None)], "age string, path string")
    found = rows.select(parse_age("age").alias("age"), is_image_path("path").alias("image")).collect()
    assert [(r.age, r.image) for r in found] == [(0, False), (0, True), (27, False), (None, None)]
