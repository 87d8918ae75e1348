"""The photographer figures and per-id reports as Spark SQL functions.

`register_sql_functions` publishes each report as a temporary view built from
the DataFrame operators, and wraps it in a SQL function taking one id:
scalar functions for the five photographer figures and table functions for
the per-photographer, per-client, per-event and per-purchase reports.  A
query that calls a scalar function for every row is decorrelated by Spark
into one aggregate and a join, not one lookup per row.

The scalar figures follow the stored-function conventions: revenue is a whole
number (rounded half away from zero) and covered events include those
starting on the reporting date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators import catalog, metrics, views
from podium.plans.reports import REPORT_DATE
from podium.session import stable
from podium.sources.tables import Tables, load_tables

# Scalar functions per photographer: (function, column of the figures view, SQL type).
SCALAR_FUNCTIONS = [
    ("total_revenue_int", "total_revenue_int", "BIGINT"),
    ("clients_served", "clients_served", "BIGINT"),
    ("events_covered", "events_covered", "BIGINT"),
    ("photos_stored", "photos_stored", "BIGINT"),
    ("events_enrolled", "events_enrolled", "BIGINT"),
]


def _figures(t: Tables, as_of) -> DataFrame:
    dashboard = metrics.photographer_dashboard(t, as_of, include_today=True)
    return dashboard.select(
        "photographer_id",
        F.round("total_revenue", 0).cast("bigint").alias("total_revenue_int"),
        "clients_served",
        "events_covered",
        "photos_stored",
        "events_enrolled",
    )


def _table_reports(t: Tables, as_of) -> dict[str, tuple[DataFrame, str]]:
    """Report name -> (all rows, key column the function filters on)."""
    return {
        "photographer_events": (views.photographer_events(t), "photographer_id"),
        "open_events_for_photographers": (views.open_events_for_photographers(t, as_of), "photographer_id"),
        "revenue_by_month": (metrics.revenue_by_month(t), "photographer_id"),
        "revenue_by_event": (metrics.revenue_by_event(t), "photographer_id"),
        "portfolio_photos": (catalog.portfolio_photos(t), "photographer_id"),
        "purchase_history": (views.purchase_history(t), "client_id"),
        "open_events_for_clients": (views.open_events_for_clients(t, as_of), "client_id"),
        "event_clients": (views.event_clients(t), "event_id"),
        "event_photos": (views.photos_of_events(t), "event_id"),
        "purchase_photos": (views.purchase_photos(t), "purchase_id"),
    }


# Columns that a function works out after it has filtered by its id.
_NUMBERED = {"event_photos": ("position", "INT", "row_number() OVER (ORDER BY photo_date DESC NULLS LAST, photo_id DESC)")}


def register_sql_functions(spark: SparkSession, t: Tables, as_of=REPORT_DATE, prefix: str = "") -> list[str]:
    """Register the scalar and table functions; returns their names.

    Backing views are named `<prefix><report>_rows`; functions
    `<prefix><report>`.
    """
    names = []
    figures_view = f"{prefix}photographer_figures_rows"
    stable(_figures(t, as_of)).createOrReplaceTempView(figures_view)
    for fn, column, sql_type in SCALAR_FUNCTIONS:
        name = f"{prefix}{fn}"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(id BIGINT) RETURNS {sql_type} "
            f"RETURN (SELECT max({column}) FROM {figures_view} WHERE photographer_id = id)"
        )
        names.append(name)
    for report, (rows, key) in _table_reports(t, as_of).items():
        view = f"{prefix}{report}_rows"
        rows.createOrReplaceTempView(view)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in rows.schema.fields)
        select = ", ".join(f"`{f.name}`" for f in rows.schema.fields)
        if report in _NUMBERED:
            column, kind, value = _NUMBERED[report]
            columns, select = f"{columns}, `{column}` {kind}", f"{select}, {value}"
        name = f"{prefix}{report}"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(id BIGINT) RETURNS TABLE ({columns}) "
            f"RETURN SELECT {select} FROM {view} WHERE {key} = id"
        )
        names.append(name)
    return names


def sql_report_functions(spark: SparkSession, location: str, as_of=REPORT_DATE) -> DataFrame:
    """Register the functions and answer the scalar ones for every photographer."""
    t = load_tables(spark, location)
    register_sql_functions(spark, t, as_of)
    t.photographer.select("photographer_id").createOrReplaceTempView("photographer_ids")
    calls = ", ".join(f"{fn}(photographer_id) AS {fn}" for fn, _, _ in SCALAR_FUNCTIONS)
    return spark.sql(f"SELECT photographer_id, {calls} FROM photographer_ids")
