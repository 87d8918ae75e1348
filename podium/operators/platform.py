"""Figures over the whole marketplace: activity by month, clashing events, expected sales."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.views import sales
from podium.sources.schemas import MONEY_SUM
from podium.sources.tables import Tables

TOTAL, UNDATED = "total", "undated"
# Events that began so many days ago sell nothing more.
SETTLED_DAYS = 30

_SUMS = ("purchases", "revenue", "events", "photos")
_PEOPLE = {"active_clients": "client_id", "active_photographers": "photographer_id"}


def _month(day: str) -> Column:
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(UNDATED)).alias("period")


def activity_by_period(t: Tables) -> DataFrame:
    """One row per month with any activity, one for undated rows if there are any, and the total.

    Purchases count by purchase_date, events by end_date, delivered photos by
    photo_date.  Revenue is the price of the purchases' packages, 0 where it is
    unknown.  Clients and photographers count once per period, so their months
    don't add up to the total.
    """
    sold = t.purchase.groupBy(_month("purchase_date"), "package_id").agg(F.count(F.lit(1)).alias("purchases"))
    packages = t.photo_package.select("package_id", "photographer_id", "price")
    sold = sold.join(packages, "package_id", "left").withColumn("revenue", F.col("purchases") * F.coalesce("price", F.lit(0)))
    facts = [
        sold.select("period", "photographer_id", "purchases", "revenue"),
        t.purchase.where("client_id is not null").select(_month("purchase_date"), "client_id").distinct(),
        t.sport_event.groupBy(_month("end_date")).agg(F.count(F.lit(1)).alias("events")),
        t.delivered_photo.groupBy(_month("photo_date")).agg(F.count(F.lit(1)).alias("photos")),
        # The total is there even if nothing else is.
        t.purchase.sparkSession.createDataFrame([(TOTAL,)], "period string"),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    rows = rows.withColumn("period", F.explode(F.array_distinct(F.array("period", F.lit(TOTAL)))))
    summed = {name: F.coalesce(F.sum(name), F.lit(0)).cast(MONEY_SUM if name == "revenue" else "bigint").alias(name) for name in _SUMS}
    people = [F.count_distinct(column).alias(name) for name, column in _PEOPLE.items()]
    return rows.groupBy("period").agg(summed["purchases"], summed["revenue"], *people, summed["events"], summed["photos"])


def schedule_clashes(t: Tables) -> DataFrame:
    """Enrolments in events that share a day with another event of the same photographer.

    No pair of events is formed: those that clash with an event are those that
    have begun by its last day, less those that were over before its first.
    Events without both dates, or that end before they start, clash with none.
    """
    events = t.sport_event.where("start_date <= end_date").select("event_id", "start_date", "end_date")
    enrolled = t.enrollment.select("photographer_id", "event_id").distinct().join(events, "event_id")
    days = enrolled.select("photographer_id", F.inline(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("begin"), F.lit(0).alias("end")),
        F.struct(F.col("end_date").alias("day"), F.lit(0).alias("begin"), F.lit(1).alias("end")),
    )))
    counted = days.groupBy("photographer_id", "day").agg(F.sum("begin").alias("begin"), F.sum("end").alias("end"))
    # One row per photographer and calendar day, however many events there are.
    by_day = Window.partitionBy("photographer_id").orderBy("day")
    running = counted.select(
        "photographer_id", "day", F.sum("begin").over(by_day).alias("begun"), (F.sum("end").over(by_day) - F.col("end")).alias("over")
    )
    begun = running.select("photographer_id", F.col("day").alias("end_date"), "begun")
    over = running.select("photographer_id", F.col("day").alias("start_date"), "over")
    clashing = (
        enrolled.join(begun, ["photographer_id", "end_date"]).join(over, ["photographer_id", "start_date"])
        .withColumn("clashes", (F.col("begun") - F.col("over") - 1).cast("bigint")).where("clashes > 0")
    )
    at_stake = sales(t).groupBy("photographer_id", "event_id").agg(F.count(F.lit(1)).alias("purchases"))
    return clashing.join(at_stake, ["photographer_id", "event_id"], "left").select(
        "photographer_id", "event_id", "start_date", "end_date", "clashes", F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases")
    )


def booking_curve(t: Tables, as_of: Column) -> tuple[Column, Column]:
    """How past events sold, as two scalars: for each number of days before the start the share of all
    sales made earlier than that, and the mean and variance of an event's sales."""
    past = t.sport_event.where(F.date_add("start_date", SETTLED_DAYS) < as_of).select("event_id", "start_date")
    daily = (
        t.purchase.where(F.col("purchase_date") < as_of).groupBy("event_id", "purchase_date").agg(F.count(F.lit(1)).alias("n"))
        .join(past, "event_id").withColumn("days", F.date_diff("start_date", "purchase_date"))
    )
    by_days = daily.groupBy("days").agg(F.sum("n").alias("n"))
    # One row per number of days, so a single window over all of them stays small.
    earlier = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = by_days.select("days", (earlier / F.sum("n").over(Window.partitionBy())).alias("share"))
    curve = share.agg(F.array_sort(F.collect_list(F.struct("days", "share"))))
    sizes = past.join(daily.groupBy("event_id").agg(F.sum("n").alias("n")), "event_id", "left").agg(
        F.struct(F.avg(F.coalesce("n", F.lit(0))).alias("mean"), F.var_pop(F.coalesce("n", F.lit(0))).alias("variance"))
    )
    return curve.scalar(), sizes.scalar()


def expected_sales(t: Tables, as_of) -> DataFrame:
    """Events from `as_of` on, with purchases sold so far and the number expected in the end.

    An event's rate of sales is a gamma variable whose mean and spread are those
    of past events.  What it sold so far, against the share of sales that past
    events had made by then, moves the estimate from their mean to its own pace.
    Only purchases dated before `as_of` are used.
    """
    now = F.lit(as_of).cast("date")
    coming = t.sport_event.where(F.col("start_date") >= now).select("event_id", "start_date")
    sold = t.purchase.where(F.col("purchase_date") < now).groupBy("event_id").agg(F.count(F.lit(1)).alias("sold"))
    curve, sizes = booking_curve(t, now)
    rows = coming.join(sold, "event_id", "left").fillna(0, ["sold"]).withColumns({"sold_before": curve, "sizes": sizes})
    # Sales made by now are those made more days ahead than are left.
    left = F.date_diff("start_date", now)
    reached = F.filter("sold_before", lambda point: point["days"] <= left)
    done = F.when(F.size(reached) > 0, F.element_at(reached, -1)["share"]).otherwise(F.when(F.size("sold_before") > 0, 1.0).otherwise(0.0))
    mean = F.coalesce("sizes.mean", F.lit(0.0))
    weight = mean / F.greatest(F.coalesce("sizes.variance", F.lit(0.0)) - mean, F.lit(1.0))
    rate = F.when(weight + done > 0, (F.col("sold") + mean * weight) / (weight + done)).otherwise(F.col("sold").cast("double"))
    return rows.select("event_id", "start_date", "sold", (F.col("sold") + (1 - done) * rate).alias("expected_sales"))
