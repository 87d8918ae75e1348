"""Jobs that leave a new version of the store, which every other job then reads.

Each writes its tables first and publishes them last (see `sources.versions`), so
readers see all of a job's changes or none, and a job that broke off can simply run
again.  `out` is the store to publish in: by default a new one, or the store that
is read, to update it in place.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators import changes, repair
from podium.session import stable, work_dir
from podium.sources.tables import Tables, load_tables, publish_tables

BOOKING_DATE = datetime.date(2026, 12, 31)
FAULTY_SINCE = datetime.date(2026, 7, 1)


def _not_handled(spark: SparkSession, t: Tables, log: DataFrame, outcomes: str, key: str) -> DataFrame:
    """The requests of a log that no earlier version of the store has handled."""
    folders = t.version.folders.get(outcomes)
    return log.join(spark.read.parquet(*folders).select(key), key, "left_anti").select(*log.columns) if folders else log


def refresh_marketplace_store(spark: SparkSession, location: str, as_of=BOOKING_DATE, out: str | None = None) -> DataFrame:
    """Apply sign-ups, then checkout carts, then photo uploads, and publish the new store.

    Each stage works on the tables as the one before left them.  The store keeps
    every stage's outcomes; where it is updated in place, requests with an
    outcome are not applied again.  Returns the new purchases with their photos.
    """
    store = out or work_dir(spark, "marketplace")
    t = load_tables(spark, location)
    forms = _not_handled(spark, t, t.registration, "registration_outcomes", "seq")
    carts = _not_handled(spark, t, t.purchase_request, "purchase_request_outcomes", "seq")
    uploads = _not_handled(spark, t, t.photo_upload, "photo_upload_outcomes", "upload_id")

    t, accounts = changes.register_accounts(t, forms)
    t = t.with_appended(stable)
    t, bookings = changes.ingest_purchase_requests(t, carts, as_of)
    t = t.with_appended(stable)
    manifest = stable(changes.photo_manifest(uploads))
    outcomes = stable(changes.validate_uploads(t, manifest))
    t = changes.apply_uploads(t, manifest, outcomes)
    profiles = outcomes.where((F.col("status") == changes.OK) & (F.col("target") == "profile"))
    t = changes.show_profile_photos(t, manifest.join(profiles.select("upload_id"), "upload_id", "left_semi"))

    new = publish_tables(spark, t, location, store, {
        "registration_outcomes": accounts, "purchase_request_outcomes": bookings, "photo_upload_outcomes": outcomes,
    })
    photos = new.delivered_photo.groupBy("purchase_id").agg(F.count(F.lit(1)).alias("photos"))
    purchases = new.purchase.select("purchase_id", "package_id", "client_id", "event_id", "purchase_date", "delivered")
    return purchases.join(photos, "purchase_id", "left").fillna(0, ["photos"])


def repair_marketplace_store(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Merge accounts that share an email, settle broken references, and publish the repaired store.

    The store keeps which account each merged one went to, as `merged_account`.
    Returns one row per table with its rows before, after and changed.
    """
    t, report, merged = repair.repair_references(load_tables(spark, location))
    report = stable(report)
    publish_tables(spark, t, location, out or work_dir(spark, "repaired"), {"merged_account": merged})
    return report


def rebook_purchases(spark: SparkSession, location: str, since=FAULTY_SINCE, out: str | None = None) -> str:
    """Withdraw all purchases from `since` on, and book the carts sent since then; returns the new store.

    Photos of withdrawn purchases stay without a purchase.  New purchases carry
    their cart's UTC date, and their ids go on from the last one ever given out.
    """
    store = out or work_dir(spark, "rebooked")
    t = load_tables(spark, location)
    last = max(t.version.last_ids.get("purchase", 0), t.purchase.agg(F.max("purchase_id")).first()[0] or 0)
    left, cleared = changes.delete_purchases(t, F.col("purchase_date") >= F.lit(since))
    # In the same store, photos are written again only if one of them lost its purchase.
    unchanged = store.rstrip("/") == location.rstrip("/") and cleared.isEmpty()
    t = t.replace(purchase=left.purchase) if unchanged else left
    carts = t.purchase_request.where(changes.utc_date("submitted_at") >= F.lit(since))
    t, outcomes = changes.ingest_purchase_requests(t.with_last_id("purchase", last), carts, changes.utc_date("submitted_at"))
    publish_tables(spark, t, location, store, {"rebooking_outcomes": outcomes})
    return store


def rebook_recent_purchases(spark: SparkSession, location: str, since=FAULTY_SINCE, out: str | None = None) -> DataFrame:
    """Rebook a faulty period, then once more from the result, as after a second correction of the log.

    Returns all purchases; no id of the first rebooking is used again.
    """
    store = rebook_purchases(spark, location, since, out)
    rebook_purchases(spark, store, since, store)
    return load_tables(spark, store).purchase.select("purchase_id", "package_id", "client_id", "event_id", "purchase_date", "delivered")
