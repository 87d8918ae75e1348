"""Read-only report jobs over a store of marketplace tables.

Each job takes the session and the folder holding one Parquet file per table,
and returns a lazy DataFrame; the caller decides whether to collect, show or
write it.  Jobs that need a reporting date take `as_of` (the date that stands
in for "today"), defaulting to `REPORT_DATE`.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators import accounts, catalog, cleaning, metrics, platform, quality, views
from podium.operators.changes import photo_manifest as manifest_rows
from podium.sources.tables import load_tables

# Reporting date used when a job is run without one.
REPORT_DATE = datetime.date(2025, 6, 15)
FORECAST_DATE = datetime.date(2026, 1, 1)
# Default free-text searches and photo host for the sample reports.
EVENT_SEARCH_TERM = "Maratón"
PURCHASE_SEARCH_TERM = "triatlón"
PHOTO_HOST = "https://fotos.example"


def list_events(spark: SparkSession, location: str) -> DataFrame:
    """Every event with its columns as stored."""
    return catalog.list_events(load_tables(spark, location))


def lookup_events(spark: SparkSession, location: str) -> DataFrame:
    """Every event id referenced by a purchase, resolved with a found flag."""
    t = load_tables(spark, location)
    return catalog.lookup_events(t, t.purchase.select("event_id"))


def list_clients(spark: SparkSession, location: str) -> DataFrame:
    """Clients' id, names and email (no phone)."""
    return catalog.list_clients(load_tables(spark, location))


def lookup_clients(spark: SparkSession, location: str) -> DataFrame:
    """Every client id referenced by a purchase, resolved with a found flag."""
    t = load_tables(spark, location)
    return catalog.lookup_clients(t, t.purchase.select("client_id"))


def list_photographers(spark: SparkSession, location: str) -> DataFrame:
    """Photographers' contact columns and profile photo path."""
    return catalog.list_photographers(load_tables(spark, location))


def lookup_photographers(spark: SparkSession, location: str) -> DataFrame:
    """Every photographer named on a delivered photo, with the full profile."""
    t = load_tables(spark, location)
    return catalog.lookup_photographers(t, t.delivered_photo.select("photographer_id"))


def list_packages(spark: SparkSession, location: str) -> DataFrame:
    """Every package with all its columns."""
    return catalog.list_packages(load_tables(spark, location))


def lookup_packages(spark: SparkSession, location: str) -> DataFrame:
    """Every package id referenced by a purchase, resolved with a found flag."""
    t = load_tables(spark, location)
    return catalog.lookup_packages(t, t.purchase.select("package_id"))


def portfolio_photos(spark: SparkSession, location: str) -> DataFrame:
    """Portfolio photos with a site-relative url, ownerless ones included."""
    return catalog.portfolio_photos(load_tables(spark, location))


def search_events(spark: SparkSession, location: str, as_of=REPORT_DATE, term: str | None = EVENT_SEARCH_TERM) -> DataFrame:
    """Open events whose name, venue or organizer contains `term`."""
    return catalog.search_events(catalog.open_events(load_tables(spark, location), as_of), term)


def search_purchases(spark: SparkSession, location: str, term: str | None = PURCHASE_SEARCH_TERM) -> DataFrame:
    """Purchase-history rows matching `term` in an event, sport, venue, photographer or package name."""
    return catalog.search_purchases(views.purchase_history(load_tables(spark, location)), term)


def photographer_events(spark: SparkSession, location: str) -> DataFrame:
    return views.photographer_events(load_tables(spark, location))


def event_photographers(spark: SparkSession, location: str) -> DataFrame:
    return views.event_photographers(load_tables(spark, location))


def open_events_for_photographers(spark: SparkSession, location: str, as_of=REPORT_DATE) -> DataFrame:
    return views.open_events_for_photographers(load_tables(spark, location), as_of)


def open_events_for_clients(spark: SparkSession, location: str, as_of=REPORT_DATE) -> DataFrame:
    return views.open_events_for_clients(load_tables(spark, location), as_of)


def clients_without_open_events(spark: SparkSession, location: str, as_of=REPORT_DATE) -> DataFrame:
    """Clients hidden from every open event by a purchase without an event."""
    t = load_tables(spark, location)
    open_count = catalog.open_events(t, as_of).select(F.count(F.lit(1))).scalar()
    blocked = views.clients_with_null_event(t)
    return t.client.select("client_id").join(blocked, "client_id", "inner").where(open_count > 0)


def purchase_history(spark: SparkSession, location: str) -> DataFrame:
    return views.purchase_history(load_tables(spark, location))


def delivery_worklist(spark: SparkSession, location: str) -> DataFrame:
    return views.delivery_worklist(load_tables(spark, location))


def event_clients(spark: SparkSession, location: str) -> DataFrame:
    return views.event_clients(load_tables(spark, location))


def event_photos(spark: SparkSession, location: str) -> DataFrame:
    return views.event_photos(load_tables(spark, location))


def purchase_photos(spark: SparkSession, location: str) -> DataFrame:
    return views.purchase_photos(load_tables(spark, location))


def unenrolled_purchases(spark: SparkSession, location: str) -> DataFrame:
    return views.unenrolled_purchases(load_tables(spark, location))


def price_carts(spark: SparkSession, location: str) -> DataFrame:
    """Pending checkout carts refreshed with current names and prices."""
    t = load_tables(spark, location)
    return views.price_carts(t, cleaning.distinct_requests(t.purchase_request))


def revenue_by_month(spark: SparkSession, location: str) -> DataFrame:
    return metrics.revenue_by_month(load_tables(spark, location))


def revenue_by_delivery_month(spark: SparkSession, location: str) -> DataFrame:
    return metrics.revenue_by_delivery_month(load_tables(spark, location))


def revenue_by_event(spark: SparkSession, location: str) -> DataFrame:
    return metrics.revenue_by_event(load_tables(spark, location))


def total_revenue(spark: SparkSession, location: str) -> DataFrame:
    return metrics.total_revenue(load_tables(spark, location))


def clients_served(spark: SparkSession, location: str) -> DataFrame:
    return metrics.clients_served(load_tables(spark, location))


def approx_clients_served(spark: SparkSession, location: str) -> DataFrame:
    return metrics.approx_clients_served(load_tables(spark, location))


def events_covered(spark: SparkSession, location: str, as_of=REPORT_DATE, include_today: bool = False) -> DataFrame:
    return metrics.events_covered(load_tables(spark, location), as_of, include_today=include_today)


def photos_stored(spark: SparkSession, location: str) -> DataFrame:
    return metrics.photos_stored(load_tables(spark, location))


def events_enrolled(spark: SparkSession, location: str) -> DataFrame:
    return metrics.events_enrolled(load_tables(spark, location))


def monthly_revenue_series(spark: SparkSession, location: str) -> DataFrame:
    return metrics.monthly_revenue_series(load_tables(spark, location))


def photographer_dashboard(spark: SparkSession, location: str, as_of=REPORT_DATE) -> DataFrame:
    return metrics.photographer_dashboard(load_tables(spark, location), as_of)


def pending_deliveries(spark: SparkSession, location: str, as_of=REPORT_DATE) -> DataFrame:
    return metrics.pending_deliveries(load_tables(spark, location), as_of)


def event_summary(spark: SparkSession, location: str) -> DataFrame:
    return metrics.event_summary(load_tables(spark, location))


def client_spend(spark: SparkSession, location: str) -> DataFrame:
    return metrics.client_spend(load_tables(spark, location))


def approx_event_buyers(spark: SparkSession, location: str) -> DataFrame:
    return metrics.approx_event_buyers(load_tables(spark, location))


def taken_emails(spark: SparkSession, location: str) -> DataFrame:
    """For every sign-up email, whether an account already holds it."""
    t = load_tables(spark, location)
    return accounts.taken_emails(t, t.registration)


def resolve_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Every sign-up email mapped to an existing account's role and id."""
    t = load_tables(spark, location)
    return accounts.resolve_accounts(t, t.registration)


def encode_sports(spark: SparkSession, location: str) -> DataFrame:
    return cleaning.encode_sports(load_tables(spark, location))


def clean_packages(spark: SparkSession, location: str) -> DataFrame:
    return cleaning.clean_packages(load_tables(spark, location).photo_package)


def resolve_photo_urls(spark: SparkSession, location: str, base: str = PHOTO_HOST) -> DataFrame:
    return cleaning.resolve_photo_urls(load_tables(spark, location), base)


def label_purchases(spark: SparkSession, location: str) -> DataFrame:
    return cleaning.label_purchases(load_tables(spark, location))


def clean_purchase_requests(spark: SparkSession, location: str) -> DataFrame:
    return cleaning.clean_purchase_requests(load_tables(spark, location).purchase_request)


def duplicate_purchases(spark: SparkSession, location: str) -> DataFrame:
    return quality.duplicate_purchases(load_tables(spark, location))


def photo_manifest(spark: SparkSession, location: str) -> DataFrame:
    """One metadata row per uploaded file of the upload log."""
    return manifest_rows(load_tables(spark, location).photo_upload)


def delivery_turnaround(spark: SparkSession, location: str) -> DataFrame:
    """Days from an event's end to each sale's first delivered photo, per photographer."""
    return metrics.delivery_turnaround(load_tables(spark, location))


def top_packages(spark: SparkSession, location: str, k: int = 3) -> DataFrame:
    """Each photographer's best-selling packages."""
    return metrics.top_packages(load_tables(spark, location), k)


def repeat_clients(spark: SparkSession, location: str) -> DataFrame:
    """Per photographer, clients who bought at two or more events."""
    return metrics.repeat_clients(load_tables(spark, location))


# ---------------------------------------------------------------- the whole marketplace


def platform_activity_report(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, active people, events and photos of the whole platform, by month and in total."""
    return platform.activity_by_period(load_tables(spark, location))


def forecast_event_sales(spark: SparkSession, location: str, as_of=FORECAST_DATE) -> DataFrame:
    """How many purchases each upcoming event will reach, from the pace of bookings so far."""
    return platform.expected_sales(load_tables(spark, location), as_of)


def schedule_clashes(spark: SparkSession, location: str) -> DataFrame:
    """Photographers enrolled in events on the same days, with the purchases at stake."""
    return platform.schedule_clashes(load_tables(spark, location))


def race_coverage_plan(spark: SparkSession, location: str) -> DataFrame:
    """For every photographer and event, the races to cover, most wanted first."""
    return views.race_coverage(load_tables(spark, location))
