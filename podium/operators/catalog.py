"""Listings, bulk key lookups and free-text search.

A lookup answers for a whole DataFrame of keys at once: one row per distinct
key with a `found` flag, instead of one request per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.labels import site_url
from podium.functions.text import contains_term
from podium.sources.tables import Tables

EVENT_COLUMNS = ["event_id", "name", "sport_id", "start_date", "end_date", "venue", "organizer"]
CLIENT_COLUMNS = ["client_id", "first_name", "last_name", "email"]
PHOTOGRAPHER_CONTACT = ["photographer_id", "first_name", "last_name", "email", "phone", "photo_path"]
PHOTOGRAPHER_PROFILE = [
    "photographer_id", "first_name", "last_name", "email", "phone",
    "specialty", "experience", "about", "photo_path",
]
PACKAGE_COLUMNS = ["package_id", "photographer_id", "name", "price", "coverage", "description"]


def restrict(df: DataFrame, ids: DataFrame | None, key: str) -> DataFrame:
    """Keep rows whose `key` is among `ids` (a semi join); all rows when None.

    The columns keep their order.
    """
    return df if ids is None else df.join(ids.select(key), key, "left_semi").select(*df.columns)


def lookup(keys: DataFrame, table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per distinct non-NULL key: the table's columns and `found`.

    The table side is tagged before the outer join so a stored row whose other
    columns are all NULL still counts as found.
    """
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    # Narrow the table to the wanted keys first; few keys are broadcast, so
    # a large table is filtered in place rather than shuffled.
    stored = table.select(*columns).join(wanted, key, "left_semi").withColumn("__found", F.lit(True))
    return wanted.join(stored, key, "left").select(
        *columns, F.coalesce(F.col("__found"), F.lit(False)).alias("found")
    )


def list_events(t: Tables) -> DataFrame:
    return t.sport_event.select(*EVENT_COLUMNS)


def lookup_events(t: Tables, keys: DataFrame) -> DataFrame:
    return lookup(keys, t.sport_event, "event_id", EVENT_COLUMNS)


def list_clients(t: Tables) -> DataFrame:
    return t.client.select(*CLIENT_COLUMNS)


def lookup_clients(t: Tables, keys: DataFrame) -> DataFrame:
    return lookup(keys, t.client, "client_id", CLIENT_COLUMNS)


def list_photographers(t: Tables) -> DataFrame:
    return t.photographer.select(*PHOTOGRAPHER_CONTACT)


def lookup_photographers(t: Tables, keys: DataFrame) -> DataFrame:
    return lookup(keys, t.photographer, "photographer_id", PHOTOGRAPHER_PROFILE)


def list_packages(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """All packages, or those of the photographers in `ids`."""
    return restrict(t.photo_package.select(*PACKAGE_COLUMNS), ids, "photographer_id")


def lookup_packages(t: Tables, keys: DataFrame) -> DataFrame:
    return lookup(keys, t.photo_package, "package_id", PACKAGE_COLUMNS)


def portfolio_photos(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Portfolio rows with url = '/' + path; unfiltered, ownerless photos stay."""
    rows = t.portfolio_photo.select("photo_id", "photographer_id", "path", site_url("path").alias("url"))
    return restrict(rows, ids, "photographer_id")


def open_events(t: Tables, as_of) -> DataFrame:
    """Events ending on or after `as_of`; a NULL end date is never open."""
    return t.sport_event.where(F.col("end_date") >= F.lit(as_of).cast("date")).select(*EVENT_COLUMNS)


def search_events(events: DataFrame, term: str | None) -> DataFrame:
    """Rows whose name, venue or organizer contains the term (see `contains_term`)."""
    return events.where(contains_term(["name", "venue", "organizer"], term))


def search_purchases(history: DataFrame, term: str | None) -> DataFrame:
    """Purchase-history rows matching the term in any of five name columns."""
    fields = ["event_name", "sport_name", "venue", "photographer_name", "package_name"]
    return history.where(contains_term(fields, term))
