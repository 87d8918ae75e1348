"""Hand-built rows with known answers, including the odd cases.

Three photographers, four clients, four events and seven purchases; the
reporting date is 2026-06-15.  Names and emails are made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from podium.functions.parse import encode_sport, parse_age
from podium.operators import accounts, changes, metrics, positions, views
from podium.plans.sql_functions import register_sql_functions
from podium.sources import schemas
from podium.sources.tables import Tables, empty_table

AS_OF = dt.date(2026, 6, 15)
d = dt.date


@pytest.fixture(scope="module")
def t(spark):
    rows = {
        "client": [
            (1, "Ána", "Uno", "ána@x.test", None),
            (2, "Beto", "Dos", "beto@x.test", "555"),
            (3, "Caro", "Tres", "caro@x.test", ""),
            (4, "Dani", "Cuatro", "dani@x.test", None),
        ],
        "photographer": [
            (1, "Eva", "Foto", "eva@x.test", None, None, None, None, None),
            (2, "Fer", "Lente", "fer@x.test", None, None, None, None, None),
            (3, "Gus", "Flash", "gus@x.test", None, None, None, None, None),
        ],
        "photo_package": [
            (1, 1, "Básico", D("100.50"), None, None),
            (2, 1, "Pro", D("200.00"), None, None),
            (3, 2, "Único", None, None, None),
        ],
        "sport_event": [
            (1, "Maratón", 1, d(2026, 1, 10), d(2026, 1, 11), "Pista", "Liga"),
            (2, "Travesía", 0, d(2026, 6, 15), d(2026, 6, 15), "Lago", "Club"),
            (3, "Triatlón", 2, d(2026, 7, 1), d(2026, 7, 2), "Bahía", "Comité"),
            (4, "Duatlón", 3, d(2026, 8, 1), None, "Cerro", "Promotora"),
        ],
        "enrollment": [(1, 1), (2, 1), (1, 2)],
        "purchase": [
            (1, 1, 1, 1, d(2025, 1, 5), True),
            (2, 2, 1, 1, d(2026, 1, 5), False),
            (3, 1, 2, 2, None, False),
            (4, 2, 3, None, d(2026, 3, 1), False),
            (5, 3, 2, 1, d(2026, 1, 7), False),
            (6, None, 2, 1, d(2026, 1, 8), False),
            (7, 1, 1, 3, d(2026, 3, 9), False),
        ],
        "delivered_photo": [
            (1, d(2026, 1, 12), "a.jpg", 1, 1),
            (2, d(2026, 1, 12), "b.jpg", 1, 1),
            (3, d(2026, 2, 1), "c.jpg", None, 1),
        ],
        "sport": [(0, "Natación"), (1, "Atletismo"), (2, "Triatlón")],
    }
    frames = {}
    for name, data in rows.items():
        schema = schemas.SCHEMAS[name]
        width = len(data[0])
        padded = [tuple(r) + (None,) * (len(schema.fields) - width) for r in data]
        frames[name] = spark.createDataFrame(padded, schema)
    return Tables(lambda name: empty_table(spark, schemas.SCHEMAS[name]), frames)


def by_key(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_revenue_by_month_keeps_undated_sales_as_their_own_group(t):
    got = {(r.year, r.month): r.total for r in metrics.revenue_by_month(t).where("photographer_id = 1").collect()}
    assert got == {(None, None): D("100.50"), (2025, 1): D("100.50"), (2026, 1): D("200.00"), (2026, 3): D("300.50")}


def test_delivery_month_fallback_counts_a_sale_once_per_photo(t):
    got = [tuple(r) for r in metrics.revenue_by_delivery_month(t).collect()]
    assert got == [(1, 2026, 1, D("201.00"))]


def test_revenue_by_event_gives_null_total_for_unpriced_sales(t):
    got = {(r.photographer_id, r.event_id): (r.clients, r.total) for r in metrics.revenue_by_event(t).collect()}
    assert got == {(1, 1): (1, D("300.50")), (1, 2): (1, D("100.50")), (1, 3): (1, D("100.50")), (2, 1): (1, None)}


def test_per_photographer_figures_are_zero_when_idle(t):
    assert by_key(metrics.total_revenue(t), "photographer_id", "total_revenue") == {1: D("701.50"), 2: D("0.00"), 3: D("0.00")}
    assert by_key(metrics.clients_served(t), "photographer_id", "clients_served") == {1: 3, 2: 1, 3: 0}
    assert by_key(metrics.events_covered(t, AS_OF), "photographer_id", "events_covered") == {1: 1, 2: 1, 3: 0}
    today = metrics.events_covered(t, AS_OF, include_today=True)
    assert by_key(today, "photographer_id", "events_covered") == {1: 2, 2: 1, 3: 0}
    assert by_key(metrics.photos_stored(t), "photographer_id", "photos_stored") == {1: 3, 2: 0, 3: 0}
    assert by_key(metrics.events_enrolled(t), "photographer_id", "events_enrolled") == {1: 2, 2: 1, 3: 0}
    dash = {r.photographer_id: tuple(r)[1:] for r in metrics.photographer_dashboard(t, AS_OF).collect()}
    assert dash[1] == (D("701.50"), 3, 1, 3, 2) and dash[3] == (D("0.00"), 0, 0, 0, 0)


def test_sum_of_monthly_revenue_equals_total(t):
    # A month whose sales are all unpriced has a NULL total; it adds nothing.
    monthly = metrics.revenue_by_month(t).groupBy("photographer_id").agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("s")
    )
    totals = by_key(metrics.total_revenue(t), "photographer_id", "total_revenue")
    for r in monthly.collect():
        assert r.s == totals[r.photographer_id]


def test_monthly_series_latest_year_wins(t):
    got = by_key(metrics.monthly_revenue_series(t).where("photographer_id = 1"), "month", "value")
    assert got[1] == D("200.00") and got[3] == D("300.50")
    assert all(v == 0 for m, v in got.items() if m not in (1, 3)) and len(got) == 12


def test_open_events_for_photographers(t):
    got = views.open_events_for_photographers(t, AS_OF).groupBy("photographer_id").agg(F.sort_array(F.collect_list("event_id")).alias("e"))
    assert by_key(got, "photographer_id", "e") == {1: [3], 2: [2, 3], 3: [2, 3]}
    enrolled_open = views.photographer_events(t).where(F.col("end_date") >= F.lit(AS_OF)).select("photographer_id", "event_id")
    assert enrolled_open.intersect(views.open_events_for_photographers(t, AS_OF).select("photographer_id", "event_id")).count() == 0


def test_open_events_for_clients_is_null_aware(t):
    def sets(df):
        g = df.groupBy("client_id").agg(F.sort_array(F.collect_list("event_id")).alias("e"))
        return by_key(g, "client_id", "e")

    assert sets(views.open_events_for_clients(t, AS_OF)) == {1: [2], 2: [3], 4: [2, 3]}
    assert sets(views.open_events_for_clients(t, AS_OF, null_aware=False))[3] == [2, 3]


@pytest.mark.parametrize("report, people, bookings, key", [
    (views.open_events_for_photographers, "photographer", "enrollment", "photographer_id"),
    (views.open_events_for_clients, "client", "purchase", "client_id"),
])
def test_open_events_come_event_by_event_and_miss_no_pair(spark, t, report, people, bookings, key):
    everyone = spark.range(3000).select(F.col("id").alias(key))
    events = spark.range(20).select(
        F.col("id").alias("event_id"), F.lit("Carrera").alias("name"), F.lit(1).cast("tinyint").alias("sport_id"),
        F.lit(AS_OF).alias("start_date"), F.lit(AS_OF).alias("end_date"), F.lit("Sede").alias("venue"), F.lit("Club").alias("organizer"),
    )
    booked = spark.range(6000).select((F.col("id") % 2000).alias(key), (F.col("id") % 7).alias("event_id"))
    got = report(t.replace(**{people: everyone, "sport_event": events, bookings: booked}), AS_OF)
    rows = [(r[key], r.event_id) for r in got.collect()]
    taken = {(i % 2000, i % 7) for i in range(6000)}
    assert sorted(rows) == [(p, e) for p in range(3000) for e in range(20) if (p, e) not in taken]
    # Neighbouring rows share their event, so its columns take next to no room.
    assert sum(a[1] != b[1] for a, b in zip(rows, rows[1:])) < 100


def test_purchase_history_drops_purchases_without_event_or_package(t):
    assert sorted(r.purchase_id for r in views.purchase_history(t).collect()) == [1, 2, 3, 5, 7]


def test_delivery_worklist_puts_pending_first(t):
    rows = views.delivery_worklist(t).orderBy("photographer_id", "event_id", "position").collect()
    assert [(r.photographer_id, r.event_id, r.purchase_id, r.position) for r in rows] == [
        (1, 1, 2, 1), (1, 1, 1, 2), (1, 2, 3, 1), (2, 1, 5, 1)
    ]
    assert rows[0].category == "No registrada" and rows[0].races == "No registradas"


def test_event_clients_keeps_one_row_per_purchase(t):
    got = sorted(r.client_id for r in views.event_clients(t).where("event_id = 1").collect())
    assert got == [1, 1, 2, 2]


def test_event_photos_newest_first(t):
    got = [r.photo_id for r in views.event_photos(t).where("event_id = 1").orderBy("position").collect()]
    assert got == [2, 1]


def test_registration_email_compares_without_case_or_accents(spark, t):
    # Made-up sign-up forms for the test.
    forms = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), "Ana", "Otra", "ANA@x.test", None, "cliente"),
         (2, dt.datetime(2026, 1, 1), "Nuevo", "Uno", "nuevo@x.test ", "", "fotografo"),
         (3, dt.datetime(2026, 1, 1), "Nuevo", "Dos", "NUEVO@x.test", None, "cliente"),
         (4, dt.datetime(2026, 1, 1), "Sin", "Rol", "sinrol@x.test", None, "admin")],
        schemas.REGISTRATION,
    )
    tables, outcomes = changes.register_accounts(t, forms)
    got = {r.seq: (r.status, r.role, r.account_id) for r in outcomes.collect()}
    assert got == {1: ("duplicate", None, None), 2: ("ok", "photographer", 4), 3: ("duplicate", None, None),
                   4: ("invalid_role", None, None)}
    assert tables.photographer.where("photographer_id = 4").first().phone is None
    taken = by_key(accounts.taken_emails(t, forms), "email", "taken")
    assert taken["ANA@x.test"] is True and taken["nuevo@x.test "] is False


def test_purchase_needs_the_owner_enrolled(spark, t):
    # A made-up checkout cart for the test.
    cart = spark.createDataFrame(
        [(1, dt.datetime(2026, 6, 15), 3, 4, 2, "Atleta", " 27 ", "", None, None, None, None, None, None, None, None),
         (2, dt.datetime(2026, 6, 15), 1, 4, 1, "Atleta", "12.5", "", None, None, None, "", None, None, None, None)],
        schemas.PURCHASE_REQUEST,
    )
    tables, outcomes = changes.ingest_purchase_requests(t, cart, AS_OF)
    assert by_key(outcomes, "seq", "status") == {1: "not_enrolled", 2: "ok"}
    new = tables.appended("purchase").first()
    assert (new.purchase_id, new.age, new.category, new.payment_method, new.purchase_date) == (8, 13, None, "tarjeta", AS_OF)


def test_deleting_a_package_clears_purchases_and_revenue(spark, t):
    tables, affected = changes.delete_packages(t, spark.createDataFrame([(1,)], "package_id long"))
    assert sorted(r.purchase_id for r in affected.collect()) == [1, 3, 7]
    assert by_key(metrics.total_revenue(tables), "photographer_id", "total_revenue")[1] == D("400.00")


def test_cascade_from_a_photographer(spark, t):
    tables, report = changes.cascade_delete_photographers(t, spark.createDataFrame([(1,)], "photographer_id long"))
    got = {r.table_name: (r.removed, r.cleared) for r in report.collect()}
    assert got == {"photographer": (1, 0), "photo_package": (2, 0), "enrollment": (2, 0), "purchase": (0, 5),
                   "delivered_photo": (0, 3), "portfolio_photo": (0, 0)}
    assert tables.purchase.where(F.col("package_id").isin(1, 2)).count() == 0


def test_client_purchase_delete_finds_owner_through_package(spark, t):
    requests = spark.createDataFrame([(1, 1, 1), (2, 1, 1)], "photographer_id long, event_id long, client_id long")
    tables, outcomes = changes.delete_client_purchases(t, requests)
    assert {(r.photographer_id, r.deleted, r.status) for r in outcomes.collect()} == {(1, 2, "ok"), (2, 0, "not_found")}
    assert tables.delivered_photo.where(F.col("purchase_id").isNull()).count() == 3


def test_sql_functions_round_revenue_and_count_today(spark, t):
    register_sql_functions(spark, t, AS_OF, prefix="edge_")
    row = spark.sql("SELECT edge_total_revenue_int(1) AS r, edge_events_covered(1) AS c").first()
    assert (row.r, row.c) == (702, 2)


def test_age_and_sport_parsing(spark):
    values = ["", " 27 ", "12.6", "abc", "Infinity", "NaN", "0x1A", "1e2", "٣٤", "0", "-2.5", "99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "a string")
    got = [r.age for r in df.select(parse_age("a").alias("age")).collect()]
    assert got == [None, 27, 13, None, None, None, None, 100, None, 0, -3, None]
    sports = spark.createDataFrame([(" Natación\t",), ("TRIATLON",), ("1",), (None,), ("atletismo ",)], "s string")
    assert [r.c for r in sports.select(encode_sport("s").alias("c")).collect()] == [0, 2, None, None, 1]


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_positions_do_not_depend_on_partitioning(spark, parts):
    hot = [(1, i % 7, i) for i in range(300)] + [(2, 0, 1000), (None, 1, 1001), (None, 0, 1002)]
    df = spark.createDataFrame(hot, "g int, v int, id int").repartition(parts)
    got = positions.with_position(df, ["g"], [F.col("v").desc(), F.col("id").asc()], partitions=parts)
    expected = {}
    for g in {r[0] for r in hot}:
        members = sorted((r for r in hot if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert by_key(got, "id", "position") == expected


def test_cascade_from_an_event_and_a_client(spark, t):
    tables, report = changes.cascade_delete(t, "sport_event", spark.createDataFrame([(1,)], "event_id long"))
    got = {r.table_name: (r.removed, r.cleared) for r in report.collect()}
    assert got == {"sport_event": (1, 0), "enrollment": (2, 0), "purchase": (0, 4)}
    assert tables.enrollment.count() == 1 and tables.purchase.where(F.col("event_id") == 1).count() == 0
    tables, report = changes.cascade_delete(t, "client", spark.createDataFrame([(2,)], "client_id long"))
    assert {r.table_name: (r.removed, r.cleared) for r in report.collect()} == {"client": (1, 0), "purchase": (0, 3)}
    assert sorted(r.purchase_id for r in tables.purchase.where(F.col("client_id").isNull()).collect()) == [3, 5, 6]


def test_a_hot_group_is_numbered_by_several_tasks(spark):
    # One group holds a third of all rows.
    rows = [(0 if i % 3 == 0 else i, i) for i in range(6000)]
    df = spark.createDataFrame(rows, "g long, id long")
    # Adaptive execution would merge these tiny partitions into one; keep
    # them apart so the split of the hot group can be seen.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        numbered = positions.with_position(df, ["g"], [F.col("id").asc()], partitions=8)
        spread = numbered.where("g = 0").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set(key, before)
    assert spread > 1
    hot = sorted((r.id, r.position) for r in numbered.where("g = 0").collect())
    assert [p for _, p in hot] == list(range(1, 2001))


def test_append_rows_continues_ids(spark, t):
    rows = spark.createDataFrame([(20, "x"), (10, "y")], "seq long, name string")
    got = {r.name: r.client_id for r in positions.append_rows(t.client, rows, "client_id").collect()}
    assert got == {"y": 5, "x": 6}
    got = {r.name: r.client_id for r in positions.append_rows(t.client, rows, "client_id", last_id=100).collect()}
    assert got == {"y": 101, "x": 102}
