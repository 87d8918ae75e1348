"""SQL functions: scalar figures per photographer and per-id table functions."""

from pyspark.sql import functions as F

from podium.operators import views
from podium.plans import reports, sql_functions
from podium.sources.tables import load_tables
from tests.oracle import diff, rows_of


def test_table_functions_return_the_report_rows_for_one_id(spark, sf001):
    t = load_tables(spark, sf001)
    sql_functions.register_sql_functions(spark, t, reports.REPORT_DATE, prefix="t_")
    event = t.purchase.where(F.col("event_id").isNotNull()).select(F.min("event_id")).first()[0]
    got = spark.sql(f"SELECT * FROM t_event_photos({event})")
    want = views.event_photos(t).where(F.col("event_id") == event)
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(tuple(r) for r in want.collect())
    client = t.purchase.where(F.col("client_id").isNotNull()).select(F.min("client_id")).first()[0]
    got = spark.sql(f"SELECT * FROM t_purchase_history({client})")
    want = views.purchase_history(t).where(F.col("client_id") == client)
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(tuple(r) for r in want.collect())
