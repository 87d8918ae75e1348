"""Reports and change jobs on small made-up tables whose answers are written down here."""

from datetime import date, datetime
from decimal import Decimal

from podium.operators import accounts, changes, cleaning, views
from podium.sources import schemas
from tests.test_stated_answers import tables


def batch(spark, name, *rows):
    """Rows of a request log; absent columns are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schemas.SCHEMAS[name].fields) for r in rows], schemas.SCHEMAS[name])


def test_carts_take_current_values_where_there_are_any(spark):
    packages = [{"package_id": 1, "photographer_id": 7, "name": "Gold", "price": Decimal("0.00")}, {"package_id": 2, "photographer_id": 7, "name": "", "price": None}]
    people = [{"photographer_id": 7, "first_name": "Ana", "last_name": ""}, {"photographer_id": 8, "first_name": "", "last_name": None}]
    t = tables(spark, photo_package=packages, photographer=people)
    cart = {"submitted_at": datetime(2025, 1, 1), "package_name": "old", "package_price": Decimal("9.50"), "photographer_name": "was"}
    ids = [(1, 7), (2, 8), (0, 0), (None, None), (99, 99)]
    carts = batch(spark, "purchase_request", *[cart | {"seq": k, "package_id": p, "photographer_id": o} for k, (p, o) in enumerate(ids)])
    found = {r.seq: (r.package_name, str(r.package_price), r.photographer_name, str(r.total)) for r in views.price_carts(t, carts).collect()}
    kept = ("old", "9.50", "was", "9.50")
    assert found == {0: ("Gold", "0.00", "Ana", "0.00"), 1: kept, 2: kept, 3: kept, 4: kept}


def test_labels_of_purchases(spark):
    sales = [
        {"purchase_id": 1, "package_id": 1, "client_id": 1, "purchase_date": date(2026, 1, 5), "delivered": True},
        {"purchase_id": 2, "package_id": 2, "client_id": 2, "delivered": False},
        {"purchase_id": 3},
    ]
    packages = [{"package_id": 1, "price": Decimal("12345.5")}, {"package_id": 2}]
    people = [{"client_id": 1, "first_name": "Ana", "last_name": "Ruiz"}, {"client_id": 2, "first_name": "", "last_name": None}]
    found = cleaning.label_purchases(tables(spark, purchase=sales, photo_package=packages, client=people)).collect()
    assert {tuple(r) for r in found} == {
        (1, "Entregado", "5/1/2026", "$12345.50 MXN", "Ana Ruiz"),
        (2, "Pendiente", "Sin fecha", "$0.00 MXN", "Usuario"),
        (3, "Pendiente", "Sin fecha", "$0.00 MXN", "Usuario"),
    }


def test_uploads_go_where_their_kind_says(spark):
    t = tables(
        spark,
        photographer=[{"photographer_id": 7}],
        purchase=[{"purchase_id": 1, "delivered": False}, {"purchase_id": 2}],
        delivered_photo=[{"photo_id": 40, "path": "a.jpg"}],
        profile_photo=[{"photographer_id": 7, "path": "old.jpg"}, {"photographer_id": 9, "path": "other.jpg"}],
    )
    uploads = {  # upload: (kind, photographer, purchase, paths)
        1: ("entrega", 7, 1, ["/up\\1.JPG", "up/2.png"]),
        2: ("entrega", 7, 2, ["up/3.jpg", "up/4.txt"]),
        3: ("entrega", 7, None, ["up/5.jpg"]),
        4: ("entrega", 7, 99, ["up/6.jpg"]),
        5: ("Perfil", 7, None, ["up/7.txt"]),
        6: ("perfil", 7, None, ["up/8.jpg", "up/9.jpg"]),
        7: ("perfil", 7, None, ["up/10.jpg"]),
        8: (None, 99, None, ["up/11.jpg"]),
        9: (None, None, None, ["up/12.jpg"]),
        10: (None, 7, None, [f"many/{k}.jpg" for k in range(51)]),
    }
    files = [(u, kind, who, sale, path) for u, (kind, who, sale, paths) in uploads.items() for path in paths]
    rows = [
        {"seq": k, "upload_id": u, "uploaded_at": datetime(2025, 3, 1, 12), "path": path, "kind": kind, "photographer_id": who, "purchase_id": sale, "size_bytes": 1}
        for k, (u, kind, who, sale, path) in enumerate(files)
    ]
    after, outcomes = changes.ingest_photo_uploads(t, batch(spark, "photo_upload", *rows, rows[0]))
    assert {tuple(r) for r in outcomes.select("upload_id", "target", "files", "status").collect()} == {
        (1, "delivery", 2, "ok"), (2, "delivery", 2, "invalid_file"), (3, "delivery", 1, "missing_field"), (4, "delivery", 1, "constraint"),
        (5, "portfolio", 1, "ok"), (6, "profile", 2, "ok"), (7, "profile", 1, "ok"), (8, "portfolio", 1, "constraint"),
        (9, "portfolio", 1, "missing_field"), (10, "portfolio", 51, "too_many_files"),
    }
    assert {(r.photo_id, r.path, r.purchase_id) for r in after.delivered_photo.collect()} == {(40, "a.jpg", None), (41, "up/1.JPG", 1), (42, "up/2.png", 1)}
    assert {(r.purchase_id, r.delivered) for r in after.purchase.collect()} == {(1, True), (2, None)}
    assert [(r.photo_id, r.path) for r in after.portfolio_photo.collect()] == [(1, "up/7.txt")]
    assert {(r.photographer_id, r.path) for r in after.profile_photo.collect()} == {(7, "up/10.jpg"), (9, "other.jpg")}


def test_package_edits(spark):
    stored = [{"package_id": k, "photographer_id": 7, "name": "Gold", "price": Decimal("5.00"), "coverage": None, "description": "x"} for k in (1, 2)]
    edits = spark.createDataFrame(
        [(1, 1, None, " Gold ", Decimal(5), "", "x"), (2, 1, 7, "Silver", Decimal(6), None, "x"), (3, 2, 8, "Stolen", Decimal(1), None, None), (4, 9, None, "None", Decimal(1), None, None)],
        "seq long, package_id long, photographer_id long, name string, price decimal(10,2), coverage string, description string",
    )
    t = tables(spark, photo_package=stored)
    assert {(r.package_id, r.name) for r in cleaning.changed_packages(t, edits).collect()} == {(1, "Silver"), (2, "Stolen"), (9, "None")}
    after, outcomes = changes.update_packages(t, edits)
    assert {r.seq: r.status for r in outcomes.collect()} == {1: "ok", 2: "ok", 3: "not_found", 4: "not_found"}
    assert {(r.package_id, r.photographer_id, r.name, str(r.price)) for r in after.photo_package.collect()} == {(1, 7, "Silver", "6.00"), (2, 7, "Gold", "5.00")}


def test_enrolments_are_checked(spark):
    t = tables(spark, photographer=[{"photographer_id": 7}], sport_event=[{"event_id": 1}, {"event_id": 2}], enrollment=[{"event_id": 1, "photographer_id": 7}])
    pairs = [(1, 7), (2, 7), (3, 7), (2, 8), (None, 7), (1, None)]
    after, outcomes = changes.enroll_photographers(t, spark.createDataFrame(pairs, "event_id long, photographer_id long"))
    found = {(r.event_id, r.photographer_id): r.status for r in outcomes.collect()}
    assert found == dict(zip(pairs, ["duplicate", "ok", "constraint", "constraint", "missing_field", "missing_field"]))
    assert {(r.event_id, r.photographer_id) for r in after.enrollment.collect()} == {(1, 7), (2, 7)}


def test_photos_outlive_their_purchases(spark):
    photos = [{"photo_id": 1, "purchase_id": 1}, {"photo_id": 2, "purchase_id": 2}, {"photo_id": 3}]
    t = tables(spark, purchase=[{"purchase_id": 1}, {"purchase_id": 2}], delivered_photo=photos)
    after, outcomes = changes.delete_purchases(t, spark.createDataFrame([(1,), (1,), (5,)], "purchase_id long"))
    assert [tuple(r) for r in outcomes.collect()] == [(1, 1)]
    assert [r.purchase_id for r in after.purchase.collect()] == [2]
    assert {r.photo_id: r.purchase_id for r in after.delivered_photo.collect()} == {1: None, 2: 2, 3: None}


def test_clients_win_an_email_that_both_roles_hold(spark):
    # Made-up addresses.
    t = tables(spark, client=[{"client_id": 5, "email": "a@x"}, {"client_id": 3, "email": "A@X"}], photographer=[{"photographer_id": 1, "email": "a@x"}, {"photographer_id": 2, "email": "b@x"}])
    wanted = spark.createDataFrame([("a@x",), ("B@x",), ("c@x",), (None,)], "email string")
    assert {tuple(r) for r in accounts.resolve_accounts(t, wanted).collect()} == {("a@x", "client", 3), ("B@x", "photographer", 2), ("c@x", None, None)}
