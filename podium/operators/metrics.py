"""Revenue and activity figures for every photographer, event and client at once.

Each figure aggregates its own table first (partial aggregation before the
shuffle, so a photographer or event holding a third of all rows costs one
pre-aggregated row per task), then the small results are left-joined to the
row set the figure is reported for and missing values become 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.catalog import restrict
from podium.operators.positions import with_position
from podium.operators.views import sales
from podium.sources.schemas import MONEY_SUM
from podium.sources.tables import Tables

# Base-2 logarithm of the buckets of the distinct-count sketches: errors stay under
# 1%, small groups are counted exactly, and a sketch takes at most a few KB.
SKETCH_LOG_SIZE = 14

# Sorts below every real year, for purchases without a date.
_NO_YEAR = -(2**31)


def _zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def _money_sum(c: str) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def _per_photographer(t: Tables, ids: DataFrame | None) -> DataFrame:
    return restrict(t.photographer.select("photographer_id"), ids, "photographer_id")


def _fill(base: DataFrame, figures: DataFrame, key: str, defaults: dict[str, Column]) -> DataFrame:
    """Left-join `figures` to `base` on `key` and replace missing figures."""
    joined = base.join(figures, key, "left")
    return joined.select(key, *[F.coalesce(F.col(c), d).alias(c) for c, d in defaults.items()])


def _sale_counts(t: Tables, *by: Column) -> DataFrame:
    """Sales per package and `by`, with the package's owner and price.

    Purchases are counted before the join, so a few rows per package are
    shuffled and a best-selling package is no hot key.
    """
    counts = t.purchase.groupBy("package_id", *by).agg(F.count(F.lit(1)).alias("sold"))
    return counts.join(t.photo_package.select("package_id", "photographer_id", "price"), "package_id", "inner")


def _counted_money() -> Column:
    return F.sum(F.col("price") * F.col("sold")).cast(MONEY_SUM)


def revenue_by_month(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Revenue per photographer per (year, month) of purchase date.

    Undated sales form one (NULL, NULL) group; months without sales are absent.
    """
    d = F.col("purchase_date")
    s = restrict(_sale_counts(t, F.year(d).alias("year"), F.month(d).alias("month")), ids, "photographer_id")
    return s.groupBy("photographer_id", "year", "month").agg(_counted_money().alias("total"))


def revenue_by_delivery_month(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Revenue per package owner per month of delivered photo date, once per photo.

    This is the fallback for stores whose purchases carry no date: a sale is
    counted once for every photo delivered for it, and sales without photos
    vanish.  The photo's own photographer column is not used.  Photos are
    counted per (purchase, month) before the join, so the join carries one
    row per purchase and month instead of one per photo.
    """
    d = F.col("photo_date")
    photos = t.delivered_photo.groupBy(
        "purchase_id", F.year(d).alias("year"), F.month(d).alias("month")
    ).agg(F.count(F.lit(1)).alias("photos"))
    s = restrict(sales(t), ids, "photographer_id").select("purchase_id", "photographer_id", "price")
    return (
        s.join(photos, "purchase_id", "inner")
        .groupBy("photographer_id", "year", "month")
        .agg(F.sum(F.col("price") * F.col("photos")).cast(MONEY_SUM).alias("total"))
    )


def revenue_by_event(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Revenue and distinct buyers per photographer and existing event."""
    s = restrict(sales(t), ids, "photographer_id")
    figures = s.groupBy("photographer_id", "event_id").agg(
        F.count_distinct("client_id").alias("clients"), _money_sum("price").alias("total")
    )
    names = t.sport_event.select("event_id", F.col("name").alias("event_name"))
    return figures.join(names, "event_id", "inner").select(
        "photographer_id", "event_id", "event_name", "clients", "total"
    )


def _sales_figures(t: Tables) -> DataFrame:
    return sales(t).groupBy("photographer_id").agg(
        _money_sum("price").alias("total_revenue"),
        F.count_distinct("client_id").alias("clients_served"),
    )


def total_revenue(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Sum of sale prices per photographer, 0.00 when nothing was sold."""
    figures = _sale_counts(t).groupBy("photographer_id").agg(_counted_money().alias("total_revenue"))
    return _fill(_per_photographer(t, ids), figures, "photographer_id", {"total_revenue": _zero_money()})


def clients_served(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Exact number of distinct non-NULL buyers per photographer."""
    figures = sales(t).groupBy("photographer_id").agg(F.count_distinct("client_id").alias("clients_served"))
    return _fill(_per_photographer(t, ids), figures, "photographer_id", {"clients_served": F.lit(0).cast("bigint")})


def _estimated(column: str) -> Column:
    """Estimated distinct non-NULL values; 0 for a group with none."""
    sketch = F.hll_sketch_agg(column, SKETCH_LOG_SIZE)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def approx_clients_served(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Estimated distinct buyers per photographer from mergeable sketches, exact for small groups."""
    figures = sales(t).groupBy("photographer_id").agg(
        _estimated("client_id").alias("clients_estimate")
    )
    return _fill(_per_photographer(t, ids), figures, "photographer_id", {"clients_estimate": F.lit(0.0)})


def approx_event_buyers(t: Tables) -> DataFrame:
    """Estimated distinct buyers per purchased event id.

    Sketches are built per task and merged, so an event holding a large share
    of all purchases is never gathered into one place.
    """
    return (
        t.purchase.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(_estimated("client_id").alias("buyers_estimate"))
    )


def _started(as_of, include_today: bool) -> Column:
    start, day = F.col("start_date"), F.lit(as_of).cast("date")
    return start <= day if include_today else start < day


def events_covered(t: Tables, as_of, ids: DataFrame | None = None, include_today: bool = False) -> DataFrame:
    """Enrolments whose event exists and started before `as_of` (or on it)."""
    started = t.sport_event.where(_started(as_of, include_today)).select("event_id")
    figures = (
        t.enrollment.join(started, "event_id", "left_semi")
        .groupBy("photographer_id")
        .agg(F.count(F.lit(1)).alias("events_covered"))
    )
    return _fill(_per_photographer(t, ids), figures, "photographer_id", {"events_covered": F.lit(0).cast("bigint")})


def photos_stored(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Delivered photos per photographer, by the photo's own photographer column."""
    figures = t.delivered_photo.groupBy("photographer_id").agg(F.count(F.lit(1)).alias("photos_stored"))
    return _fill(_per_photographer(t, ids), figures, "photographer_id", {"photos_stored": F.lit(0).cast("bigint")})


def events_enrolled(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Enrolments per photographer, known event or not."""
    figures = t.enrollment.groupBy("photographer_id").agg(F.count(F.lit(1)).alias("events_enrolled"))
    return _fill(_per_photographer(t, ids), figures, "photographer_id", {"events_enrolled": F.lit(0).cast("bigint")})


def monthly_revenue_series(t: Tables, ids: DataFrame | None = None, year: int | None = None) -> DataFrame:
    """Twelve monthly values per photographer for the statistics chart.

    Each month shows the total of the latest year that has a row for it: years
    overwrite each other instead of adding up.  Undated revenue counts as
    January of a year older than any real one.  With `year`, only that
    calendar year is used.
    """
    monthly = revenue_by_month(t, ids)
    if year is not None:
        monthly = monthly.where(F.col("year") == year)
    latest = monthly.groupBy("photographer_id", F.coalesce("month", F.lit(1)).alias("month")).agg(
        F.max_by("total", F.coalesce("year", F.lit(_NO_YEAR))).alias("value")
    )
    grid = _per_photographer(t, ids).select("photographer_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return grid.join(latest, ["photographer_id", "month"], "left").select(
        "photographer_id", "month", F.coalesce("value", _zero_money()).alias("value")
    )


def photographer_dashboard(t: Tables, as_of, ids: DataFrame | None = None, include_today: bool = False) -> DataFrame:
    """One row per photographer: revenue, clients served, events covered, photos, enrolments.

    Sales are aggregated once for both revenue and clients; enrolments once
    for both event counts.
    """
    started = t.sport_event.select("event_id", _started(as_of, include_today).alias("__started"))
    enrol = (
        t.enrollment.join(started, "event_id", "left")
        .groupBy("photographer_id")
        .agg(
            F.count(F.lit(1)).alias("events_enrolled"),
            F.count(F.when(F.col("__started"), F.lit(1))).alias("events_covered"),
        )
    )
    photos = t.delivered_photo.groupBy("photographer_id").agg(F.count(F.lit(1)).alias("photos_stored"))
    zero = F.lit(0).cast("bigint")
    rows = (
        _per_photographer(t, ids)
        .join(_sales_figures(t), "photographer_id", "left")
        .join(enrol, "photographer_id", "left")
        .join(photos, "photographer_id", "left")
    )
    return rows.select(
        "photographer_id",
        F.coalesce("total_revenue", _zero_money()).alias("total_revenue"),
        F.coalesce("clients_served", zero).alias("clients_served"),
        F.coalesce("events_covered", zero).alias("events_covered"),
        F.coalesce("photos_stored", zero).alias("photos_stored"),
        F.coalesce("events_enrolled", zero).alias("events_enrolled"),
    )


def pending_deliveries(t: Tables, as_of) -> DataFrame:
    """Per photographer, undelivered sales of events that have already ended."""
    ended = t.sport_event.where(F.col("end_date") < F.lit(as_of).cast("date")).select("event_id", "end_date")
    pending = sales(t).where(~F.coalesce(F.col("delivered"), F.lit(False))).join(ended, "event_id", "inner")
    return pending.groupBy("photographer_id").agg(
        F.count(F.lit(1)).alias("pending"),
        F.count_distinct("client_id").alias("clients"),
        F.min("end_date").alias("oldest_end"),
    )


def event_summary(t: Tables) -> DataFrame:
    """Per event: enrolled photographers, purchases, buyers, revenue and photos."""
    enrolled = t.enrollment.groupBy("event_id").agg(F.count(F.lit(1)).alias("photographers"))
    prices = t.photo_package.select("package_id", "price")
    bought = (
        t.purchase.where(F.col("event_id").isNotNull())
        .join(prices, "package_id", "left")
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_distinct("client_id").alias("buyers"),
            _money_sum("price").alias("revenue"),
        )
    )
    photos_per_purchase = t.delivered_photo.where(F.col("purchase_id").isNotNull()).groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    photos = (
        t.purchase.where(F.col("event_id").isNotNull())
        .select("purchase_id", "event_id")
        .join(photos_per_purchase, "purchase_id", "inner")
        .groupBy("event_id")
        .agg(F.sum("n").alias("photos"))
    )
    zero = F.lit(0).cast("bigint")
    rows = (
        t.sport_event.select("event_id")
        .join(enrolled, "event_id", "left")
        .join(bought, "event_id", "left")
        .join(photos, "event_id", "left")
    )
    return rows.select(
        "event_id",
        F.coalesce("photographers", zero).alias("photographers"),
        F.coalesce("purchases", zero).alias("purchases"),
        F.coalesce("buyers", zero).alias("buyers"),
        F.coalesce("revenue", _zero_money()).alias("revenue"),
        F.coalesce("photos", zero).cast("bigint").alias("photos"),
    )


def client_spend(t: Tables) -> DataFrame:
    """Per client: purchases, spend on existing packages, first and last purchase dates."""
    prices = t.photo_package.select("package_id", "price")
    figures = (
        t.purchase.where(F.col("client_id").isNotNull())
        .join(prices, "package_id", "left")
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            _money_sum("price").alias("spend"),
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
        )
    )
    rows = t.client.select("client_id").join(figures, "client_id", "left")
    return rows.select(
        "client_id",
        F.coalesce("purchases", F.lit(0).cast("bigint")).alias("purchases"),
        F.coalesce("spend", _zero_money()).alias("spend"),
        "first_purchase",
        "last_purchase",
    )


def delivery_turnaround(t: Tables) -> DataFrame:
    """How fast each photographer delivers after an event ends.

    For every sale with a dated delivered photo and an event with an end
    date, the turnaround is the days from the event's end to the sale's first
    photo.  Per package owner: delivered_sales, avg_days, max_days.  Photos
    are reduced to their first date per purchase before the join.
    """
    first = (
        t.delivered_photo.where(F.col("purchase_id").isNotNull() & F.col("photo_date").isNotNull())
        .groupBy("purchase_id")
        .agg(F.min("photo_date").alias("first_photo"))
    )
    ends = t.sport_event.where(F.col("end_date").isNotNull()).select("event_id", "end_date")
    days = (
        sales(t)
        .select("purchase_id", "photographer_id", "event_id")
        .join(first, "purchase_id", "inner")
        .join(ends, "event_id", "inner")
        .select("photographer_id", F.datediff("first_photo", "end_date").alias("days"))
    )
    return days.groupBy("photographer_id").agg(
        F.count(F.lit(1)).alias("delivered_sales"),
        F.avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
    )


def top_packages(t: Tables, k: int = 3) -> DataFrame:
    """Each photographer's k best-selling packages (the limit is the report).

    Sales are counted per package first; packages are then ranked within
    their owner by sales, revenue (NULL last) and package id, with the
    skew-safe positions so an owner of many packages is not one task.
    """
    per_package = sales(t).groupBy("package_id", "photographer_id", "package_name").agg(
        F.count(F.lit(1)).alias("sales"), _money_sum("price").alias("revenue")
    )
    order = [F.col("sales").desc(), F.col("revenue").desc_nulls_last(), F.col("package_id").asc()]
    ranked = with_position(per_package, ["photographer_id"], order, name="rank")
    return ranked.where(F.col("rank") <= k).select(
        "photographer_id", "package_id", F.col("package_name").alias("name"), "sales", "revenue", "rank"
    )


def repeat_clients(t: Tables) -> DataFrame:
    """Clients who came back: per photographer, distinct clients and those
    who bought at two or more distinct events."""
    per_client = (
        sales(t)
        .where(F.col("client_id").isNotNull())
        .groupBy("photographer_id", "client_id")
        .agg(F.count_distinct("event_id").alias("events"))
    )
    figures = per_client.groupBy("photographer_id").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count(F.when(F.col("events") >= 2, F.lit(1))).alias("repeat_clients"),
    )
    zero = F.lit(0).cast("bigint")
    return _fill(t.photographer.select("photographer_id"), figures, "photographer_id", {"clients": zero, "repeat_clients": zero})
