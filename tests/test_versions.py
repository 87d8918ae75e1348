"""Stores in versions: what a job leaves behind is what the next job reads."""

import datetime

import pytest
from pyspark.sql import functions as F

from podium.operators import changes
from podium.plans import reports, upkeep
from podium.sources.tables import load_tables, publish_tables, typed

DAY = datetime.date(2026, 7, 5)
AT = datetime.datetime(2026, 7, 5, 12)


@pytest.fixture
def store(spark, tmp_path):
    """A made-up shop: two clients, one photographer with a package, one purchase."""
    rows = {
        "client": [(1, "Ana", "Paz", "ana@example.org", None), (2, "Ana", "Paz", "ANA@example.org ", None)],
        "photographer": [(7, "Leo", "Sol", "leo@example.org", None, None, None, None, "/old.jpg")],
        "sport": [(0, "swimming")],
        "sport_event": [(3, "Copa", 0, DAY, DAY, "Lago", "Club")],
        "photo_package": [(5, 7, "Todo", 10, None, None), (6, 99, "Sin autor", 10, None, None)],
        "enrollment": [(3, 7), (4, 7)],
        "purchase": [(10, 5, 2, 3, datetime.date(2026, 1, 1), False, *[None] * 7), (11, 6, 50, 3, DAY, None, *[None] * 7)],
        "delivered_photo": [(1, DAY, "a.jpg", 12, 7), (2, DAY, "b.jpg", 11, 99)],
        "portfolio_photo": [(1, 99, "c.jpg")],
        "registration": [(1, AT, "Eva", "Mar", "eva@example.org", "", "cliente"), (2, AT, "Eva", "Mar", "EVA@example.org", "", "cliente")],
        "purchase_request": [(k, AT, 5, 3, 3, *[None] * 11) for k in (1, 1)],
        "photo_upload": [
            (1, 1, AT, "/x\\1.jpg", "entrega", 7, 12, 5), (2, 2, AT, "me.png", "perfil", 7, None, 5), (3, 3, AT, "p.png", "otra", 7, None, 5),
        ],
    }
    t = load_tables(spark, str(tmp_path))
    from podium.sources import schemas

    for name, values in rows.items():
        kinds = ", ".join(f"{f.name} {'int' if f.dataType.typeName() in ('decimal', 'byte') else f.dataType.simpleString()}" for f in schemas.SCHEMAS[name])
        typed(spark.createDataFrame(values, kinds), name).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def contents(t, *names):
    return {name: sorted(map(str, t[name].collect())) for name in names}


ALL = ("client", "photographer", "purchase", "delivered_photo", "portfolio_photo", "profile_photo")


def test_refresh_applies_all_three_logs_and_the_next_job_reads_it(spark, store, tmp_path):
    out = str(tmp_path / "new")
    found = {r.purchase_id: (r.client_id, r.delivered, r.photos) for r in upkeep.refresh_marketplace_store(spark, store, out=out).collect()}
    # The client registers, buys, and gets the photo, in one run; a stored photo finds its purchase.
    assert found == {10: (2, False, 0), 11: (50, None, 1), 12: (3, True, 2)}
    assert [r.client_id for r in reports.list_clients(spark, out).orderBy("client_id").collect()] == [1, 2, 3]
    new = load_tables(spark, out)
    assert new.photographer.first().photo_path == "/me.png"
    assert contents(new, "sport", "sport_event") == contents(load_tables(spark, store), "sport", "sport_event")
    upkeep.refresh_marketplace_store(spark, store, out=out)
    assert contents(load_tables(spark, out), *ALL) == contents(new, *ALL)


def test_refresh_in_place_adds_nothing_twice(spark, store):
    upkeep.refresh_marketplace_store(spark, store, out=store)
    first = contents(load_tables(spark, store), *ALL)
    upkeep.refresh_marketplace_store(spark, store, out=store)
    again = load_tables(spark, store)
    assert contents(again, *ALL) == first and again.version.number == 2
    assert len(spark.read.parquet(*again.version.folders["registration_outcomes"]).collect()) == 2


def test_a_version_that_broke_off_is_never_read(spark, store, monkeypatch):
    upkeep.refresh_marketplace_store(spark, store, out=store)
    before = contents(load_tables(spark, store), *ALL)

    def fail(*_):
        raise OSError("made up")

    monkeypatch.setattr("podium.sources.tables.publish", fail)
    with pytest.raises(OSError):
        upkeep.repair_marketplace_store(spark, store, out=store)
    assert contents(load_tables(spark, store), *ALL) == before


def test_ids_of_deleted_rows_are_never_given_out_again(spark, store):
    t = load_tables(spark, store)
    t, _ = changes.delete_purchases(t, t.purchase.where("purchase_id = 11").select("purchase_id"))
    t = publish_tables(spark, t, store, store)
    carts = t.purchase_request.withColumn("client_id", F.lit(1).cast("bigint"))
    _, outcomes = changes.ingest_purchase_requests(t, carts, DAY)
    assert [r.purchase_id for r in outcomes.collect()] == [12]


def test_rebooking_twice_skips_the_ids_of_the_first_time(spark, sf001, tmp_path):
    since = upkeep.FAULTY_SINCE
    t = load_tables(spark, sf001)
    carts = t.purchase_request.where(F.to_date("submitted_at") >= F.lit(since))
    _, outcomes = changes.ingest_purchase_requests(t, carts, DAY)
    accepted = [r.seq for r in outcomes.where("status = 'ok'").orderBy("seq").collect()]
    last = t.purchase.agg(F.max("purchase_id")).first()[0]
    kept = {r.purchase_id for r in t.purchase.where(F.coalesce(F.col("purchase_date") < F.lit(since), F.lit(True))).collect()}
    found = upkeep.rebook_recent_purchases(spark, sf001, out=str(tmp_path / "out"))
    ids = sorted(r.purchase_id for r in found.collect())
    assert accepted and ids == sorted(kept | {last + len(accepted) + k + 1 for k in range(len(accepted))})
    photos = load_tables(spark, str(tmp_path / "out")).delivered_photo.where("purchase_id is not null").select("purchase_id").distinct()
    gone = t.purchase.select("purchase_id").join(found, "purchase_id", "left_anti")
    assert photos.join(gone, "purchase_id").isEmpty()


def test_rebooking_in_place_writes_photos_only_if_one_lost_its_purchase(spark, store):
    def photos():
        t = load_tables(spark, store)
        return t.version.folders["delivered_photo"], {r.photo_id: r.purchase_id for r in t.delivered_photo.collect()}

    upkeep.rebook_purchases(spark, store, DAY, store)
    first = photos()
    assert first[1] == {1: 12, 2: None}
    upkeep.rebook_purchases(spark, store, DAY, store)
    assert photos() == first
    upkeep.rebook_purchases(spark, store, datetime.date(2026, 1, 1), store)
    assert load_tables(spark, store).purchase.isEmpty() and photos() == first


def test_repair_merges_accounts_and_settles_references(spark, store, tmp_path):
    out = str(tmp_path / "repaired")
    upkeep.repair_marketplace_store(spark, store, out=out)
    t = load_tables(spark, out)
    assert [r.client_id for r in t.client.collect()] == [1]
    assert {r.purchase_id: (r.package_id, r.client_id) for r in t.purchase.collect()} == {10: (5, 1), 11: (None, None)}
    assert [tuple(r) for r in t.enrollment.collect()] == [(3, 7)] and [r.package_id for r in t.photo_package.collect()] == [5]
    assert {r.photo_id: (r.purchase_id, r.photographer_id) for r in t.delivered_photo.collect()} == {1: (None, 7), 2: (11, None)}
    assert [tuple(r) for r in spark.read.parquet(*t.version.folders["merged_account"]).collect()] == [("client", 2, 1)]
