"""Joined views: who works which event, who can book what, purchase and photo lists.

Every view answers for all keys at once; `ids` optionally narrows it to some
keys with a semi join applied before the expensive joins.  Ordered views emit
a `position` per key instead of sorting the whole output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.text import ACCOUNT_COLLATION, blank_to_null, full_name, joined_name, plain_words
from podium.operators.catalog import EVENT_COLUMNS, open_events, restrict
from podium.operators.positions import with_position
from podium.sources.tables import Tables

# Defaults shown when a purchase has no sport, category or race list.
NO_SPORT = "Sin deporte"
NO_CATEGORY = "No registrada"
NO_RACES = "No registradas"


def sales(t: Tables) -> DataFrame:
    """Purchases joined to their package: owner and price come from the package.

    A purchase whose package is NULL or unknown is not a sale.
    """
    package = t.photo_package.select(
        "package_id", "photographer_id", "price", F.col("name").alias("package_name")
    )
    return t.purchase.join(package, "package_id", "inner")


def packages_with_owner(t: Tables) -> DataFrame:
    """Packages whose owner exists, with the owner's full name.

    Both sides are dimensions, so joining them first lets a purchase report
    shuffle the purchase table once, on package_id, instead of once per
    dimension.
    """
    package = t.photo_package.select("package_id", "photographer_id", F.col("name").alias("package_name"))
    owner = t.photographer.select(
        "photographer_id", full_name("first_name", "last_name").alias("photographer_name")
    )
    return package.join(owner, "photographer_id", "inner")


def photographer_events(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Each enrolment with its event's full row; enrolments in unknown events drop."""
    enrol = restrict(t.enrollment, ids, "photographer_id")
    return enrol.join(t.sport_event.select(*EVENT_COLUMNS), "event_id", "inner").select(
        "photographer_id", *EVENT_COLUMNS
    )


def event_photographers(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Enrolled photographers per event, numbered in name order.

    Names compare ignoring case, accents and trailing spaces; ties go to the
    smaller id.
    """
    enrol = restrict(t.enrollment, ids, "event_id")
    people = t.photographer.select(
        "photographer_id", "first_name", "last_name", "email", "phone", "photo_path"
    )
    rows = enrol.join(people, "photographer_id", "inner")
    order = [
        F.collate("first_name", ACCOUNT_COLLATION).asc_nulls_first(),
        F.collate("last_name", ACCOUNT_COLLATION).asc_nulls_first(),
        F.col("photographer_id").asc(),
    ]
    return with_position(rows, ["event_id"], order).select(
        "event_id", "photographer_id", "first_name", "last_name", "email", "phone", "photo_path", "position"
    )


# People whose ids differ in so many low bits only are matched with events together.
BLOCK_BITS = 10


def _without_booking(people: DataFrame, key: str, bookings: DataFrame, events: DataFrame) -> DataFrame:
    """Every (person, event) pair that is not among `bookings`, with the event's columns.

    There are far more pairs than people or events, so no pair is shuffled:
    people with neighbouring ids meet the events as one block that holds their
    bookings.  A block's rows come event by event, so equal values stand
    together and the written columns stay small.  Spark picks a broadcast nested loop only
    when its size estimate of one side is small.
    """
    block = F.shiftright(key, BLOCK_BITS).alias("__block")
    # As many tasks as a shuffle has: the blocks are small, but their pairs are not.
    tasks = int(people.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Structs keep a person without an id.
    members = people.select(block, F.struct(key).alias("__person")).repartition(tasks, "__block")
    members = members.groupBy("__block").agg(F.collect_list("__person")[key].alias("__people"))
    # Only bookings of these events can remove a pair.
    booked = bookings.select(key, "event_id").join(events.select("event_id"), "event_id", "left_semi").distinct()
    booked = (
        booked.select(block, "event_id", key)
        .repartition(tasks, "__block")
        .groupBy("__block", "event_id")
        .agg(F.collect_list(key).alias("__booked"))
        .groupBy("__block")
        .agg(F.map_from_entries(F.collect_list(F.struct("event_id", "__booked"))).alias("__bookings"))
    )
    met = members.join(booked, "__block", "left").crossJoin(events.where(F.col("event_id").isNotNull()))
    none = F.array().cast(booked.schema["__bookings"].dataType.valueType)
    met = met.select("__people", F.coalesce(F.col("__bookings")[F.col("event_id")], none).alias("__booked"), *EVENT_COLUMNS)
    free = F.filter("__people", lambda person: ~F.coalesce(F.array_contains("__booked", person), F.lit(False)))
    left = F.when(F.size("__booked") == 0, F.col("__people")).otherwise(free)
    return met.select(F.explode(left).alias(key), *EVENT_COLUMNS)


def open_events_for_photographers(t: Tables, as_of, ids: DataFrame | None = None) -> DataFrame:
    """Open events each photographer has not enrolled in."""
    people = restrict(t.photographer.select("photographer_id"), ids, "photographer_id")
    return _without_booking(people, "photographer_id", t.enrollment, open_events(t, as_of))


def clients_with_null_event(t: Tables) -> DataFrame:
    """Clients holding at least one purchase without an event, with how many."""
    return (
        t.purchase.where(F.col("client_id").isNotNull() & F.col("event_id").isNull())
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("null_event_purchases"))
    )


def open_events_for_clients(t: Tables, as_of, ids: DataFrame | None = None, null_aware: bool = True) -> DataFrame:
    """Open events each client has not bought for.

    With `null_aware`, the exclusion behaves like SQL `NOT IN` over a nullable
    column: a client with any purchase lacking an event sees no event at all.
    """
    clients = restrict(t.client.select("client_id"), ids, "client_id")
    if null_aware:
        clients = clients.join(clients_with_null_event(t).select("client_id"), "client_id", "left_anti")
    bought = t.purchase.where(F.col("client_id").isNotNull() & F.col("event_id").isNotNull())
    return _without_booking(clients, "client_id", bought, open_events(t, as_of))


def purchase_history(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Per client, each purchase with event, venue, sport, photographer and package names.

    Purchases without a known event, package or package owner drop out; the
    sport falls back to a default label.
    """
    bought = restrict(t.purchase.where(F.col("client_id").isNotNull()), ids, "client_id")
    event = t.sport_event.select(
        "event_id", F.col("name").alias("event_name"), "venue", F.col("sport_id").alias("event_sport_id")
    )
    sport = t.sport.select(F.col("sport_id").alias("event_sport_id"), F.col("name").alias("sport_name"))
    rows = (
        bought.join(event, "event_id", "inner")
        .join(packages_with_owner(t), "package_id", "inner")
        .join(sport, "event_sport_id", "left")
    )
    return rows.select(
        "client_id",
        "purchase_id",
        "event_id",
        "event_name",
        "venue",
        F.coalesce("sport_name", F.lit(NO_SPORT)).alias("sport_name"),
        "photographer_name",
        "package_name",
        "delivered",
    )


def to_deliver(t: Tables) -> DataFrame:
    """Purchases with their package's owner, whom the client can expect photos from.

    Needs an existing client, package and owner, and the owner's enrolment in
    the purchase's event.
    """
    client = t.client.select("client_id", "first_name", "last_name", "email")
    enrolled = t.enrollment.select("event_id", "photographer_id")
    return (
        t.purchase.join(packages_with_owner(t), "package_id", "inner")
        .join(enrolled, ["event_id", "photographer_id"], "left_semi")
        .join(client, "client_id", "inner")
    )


def delivery_worklist(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Purchases each photographer must deliver per event, pending first.

    The purchases are those of `to_deliver`.  `ids` holds (photographer_id,
    event_id) pairs.  Positions: delivered NULL, then false, then true; oldest date first
    (NULL first); then purchase id.
    """
    rows = to_deliver(t)
    if ids is not None:
        rows = rows.join(ids.select("photographer_id", "event_id"), ["photographer_id", "event_id"], "left_semi")
    rows = rows.select(
        "photographer_id",
        "event_id",
        "purchase_id",
        "client_id",
        "purchase_date",
        "delivered",
        "first_name",
        "last_name",
        "email",
        "package_name",
        "photographer_name",
        "athlete",
        "age",
        "division",
        "team",
        F.coalesce("category", F.lit(NO_CATEGORY)).alias("category"),
        F.coalesce("races", F.lit(NO_RACES)).alias("races"),
    )
    order = [
        F.col("delivered").asc_nulls_first(),
        F.col("purchase_date").asc_nulls_first(),
        F.col("purchase_id").asc(),
    ]
    return with_position(rows, ["photographer_id", "event_id"], order)


def event_clients(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Buyers' contact details per event, one row per purchase (no dedup)."""
    bought = restrict(t.purchase.where(F.col("event_id").isNotNull()), ids, "event_id")
    client = t.client.select("client_id", "first_name", "last_name", "email", "phone")
    return bought.select("event_id", "client_id").join(client, "client_id", "inner").select(
        "event_id", "client_id", "first_name", "last_name", "email", "phone"
    )


def photos_of_events(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """All delivered photos of each event's purchases, in no order."""
    bought = restrict(t.purchase.where(F.col("event_id").isNotNull()), ids, "event_id")
    return t.delivered_photo.join(bought.select("purchase_id", "event_id"), "purchase_id", "inner").select(
        "event_id", "photo_id", "photo_date", "purchase_id", "photographer_id", "path"
    )


def event_photos(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """All delivered photos of each event's purchases, numbered newest first."""
    rows = photos_of_events(t, ids)
    order = [F.col("photo_date").desc_nulls_last(), F.col("photo_id").desc()]
    return with_position(rows, ["event_id"], order)


def purchase_photos(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Photos of existing purchases with url '/' + path minus one leading '/'.

    A NULL path gives '/'.
    """
    existing = restrict(t.purchase.select("purchase_id"), ids, "purchase_id")
    photos = t.delivered_photo.join(existing, "purchase_id", "left_semi")
    url = F.concat(F.lit("/"), F.coalesce(F.regexp_replace("path", r"^/", ""), F.lit("")))
    return photos.select("purchase_id", "photo_id", url.alias("url"))


def client_galleries(t: Tables) -> DataFrame:
    """One document per client: its purchases, each with the urls of its photos.

    Purchases are those of `purchase_history`, by id; clients without any have
    an empty list.  Clients who share an email stay apart.
    """
    in_order = F.array_sort(F.collect_list(F.struct("photo_id", "url")))
    photos = purchase_photos(t).groupBy("purchase_id").agg(in_order["url"].alias("photos"))
    entry = ["purchase_id", "event_name", "venue", "sport_name", "photographer_name", "package_name", "delivered", "photos"]
    bought = purchase_history(t).join(photos, "purchase_id", "left").withColumn("photos", F.coalesce("photos", F.array().cast("array<string>")))
    by_client = bought.groupBy("client_id").agg(F.array_sort(F.collect_list(F.struct(*entry))).alias("purchases"))
    people = t.client.select("client_id", "first_name", "last_name", "email")
    kind = by_client.schema["purchases"].dataType
    return people.join(by_client, "client_id", "left").withColumn("purchases", F.coalesce("purchases", F.array().cast(kind)))


def race_coverage(t: Tables) -> DataFrame:
    """The races that a photographer's clients enter at each event, most wanted first.

    Races are compared without case, accents and spacing.  A purchase counts
    once for each race it names; purchases without races name none.
    """
    named = F.array_distinct(F.transform(F.split("races", ","), plain_words))
    rows = to_deliver(t).select("photographer_id", "event_id", F.explode(named).alias("race")).where("race <> ''")
    counted = rows.groupBy("photographer_id", "event_id", "race").agg(F.count(F.lit(1)).alias("purchases"))
    # A window over the few races of one event, after the purchases are counted.
    wanted = Window.partitionBy("photographer_id", "event_id").orderBy(F.desc("purchases"), "race")
    return counted.withColumn("position", F.row_number().over(wanted))


def unenrolled_purchases(t: Tables) -> DataFrame:
    """Sales whose package owner is not enrolled in the purchase's event."""
    return (
        sales(t)
        .where(F.col("event_id").isNotNull())
        .join(t.enrollment, ["event_id", "photographer_id"], "left_anti")
        .select("purchase_id", "photographer_id", "event_id")
    )


def _known(c: str):
    """A cart id that refers to something: neither NULL nor 0."""
    return F.col(c).isNotNull() & (F.col(c) != 0)


def price_carts(t: Tables, carts: DataFrame) -> DataFrame:
    """Refresh pending carts with the current package name, price and photographer name.

    Current values win when present: a package name only when non-empty, a
    price even when 0.00, a photographer name when its non-empty parts give
    any text.  Otherwise the cart's own value stays.  The total is the price.
    """
    package = t.photo_package.select(
        F.col("package_id").alias("__pkg"),
        F.col("name").alias("__pkg_name"),
        F.col("price").alias("__pkg_price"),
    )
    owner = t.photographer.select(
        F.col("photographer_id").alias("__ph"),
        joined_name("first_name", "last_name").alias("__ph_name"),
    )
    rows = carts.join(package, _known("package_id") & (F.col("package_id") == F.col("__pkg")), "left").join(
        owner, _known("photographer_id") & (F.col("photographer_id") == F.col("__ph")), "left"
    )
    price = F.when(F.col("__pkg_price").isNotNull(), F.col("__pkg_price")).otherwise(F.col("package_price"))
    return rows.select(
        "seq",
        "package_id",
        "photographer_id",
        F.coalesce(blank_to_null("__pkg_name"), F.col("package_name")).alias("package_name"),
        price.alias("package_price"),
        F.coalesce(blank_to_null("__ph_name"), F.col("photographer_name")).alias("photographer_name"),
        price.alias("total"),
    )
