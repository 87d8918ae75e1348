"""Table-cleaning jobs built from the shop's field rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.labels import (
    DEFAULT_PLACEHOLDER,
    date_label,
    delivery_label,
    money_label,
    person_label,
    photo_url,
)
from podium.functions.parse import encode_sport, parse_age
from podium.functions.text import blank_to_null, is_missing, trim_ws
from podium.sources.schemas import MONEY
from podium.sources.tables import Tables

# Payment method recorded when a cart names none.
DEFAULT_PAYMENT = "tarjeta"

# Athlete-detail text columns of a purchase, cleaned alike.
DETAIL_TEXT = ["athlete", "category", "division", "team", "races"]


def encode_sports(t: Tables) -> DataFrame:
    """Each photographer's free-text specialty mapped to a sport code."""
    return t.photographer.select("photographer_id", "specialty", encode_sport("specialty").alias("sport_id"))


def clean_details(df: DataFrame) -> DataFrame:
    """Typed athlete details: age parsed, empty text NULL, payment defaulted."""
    return df.withColumns(
        {
            "age": parse_age("age"),
            **{c: blank_to_null(c) for c in DETAIL_TEXT},
            "payment_method": F.when(is_missing("payment_method"), F.lit(DEFAULT_PAYMENT)).otherwise(
                F.col("payment_method")
            ),
        }
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One record per seq: records sharing a seq are copies of one request."""
    return requests.dropDuplicates(["seq"])


def clean_purchase_requests(requests: DataFrame) -> DataFrame:
    """Checkout carts' athlete details as typed purchase detail columns."""
    return clean_details(distinct_requests(requests)).select(
        "seq", "athlete", "age", "category", "division", "team", "races", "payment_method"
    )


def clean_packages(packages: DataFrame) -> DataFrame:
    """Package text trimmed (NULL as empty) and price defaulted to 0.00.

    The package editor compares edits in this form.  Idempotent.
    """
    text = {c: F.coalesce(trim_ws(c), F.lit("")) for c in ("name", "coverage", "description")}
    return packages.withColumns(
        {**text, "price": F.coalesce(F.col("price"), F.lit(0).cast(MONEY))}
    ).select("package_id", "photographer_id", "name", "price", "coverage", "description")


def _edited_fields(name: str, price: str, coverage: str, description: str):
    """The four editable package fields as the editor compares them."""
    return F.struct(
        F.coalesce(trim_ws(name), F.lit("")),
        F.coalesce(F.col(price), F.lit(0).cast(MONEY)),
        F.coalesce(trim_ws(coverage), F.lit("")),
        F.coalesce(trim_ws(description), F.lit("")),
    )


def changed_packages(t: Tables, edits: DataFrame) -> DataFrame:
    """Edits that really change their stored package once both sides are cleaned.

    Text is compared exactly after trimming (case and accents count); an edit
    of an unknown package always counts as a change.  Returns the raw edits.
    """
    stored = t.photo_package.select(
        "package_id",
        _edited_fields("name", "price", "coverage", "description").alias("__old"),
    )
    new = _edited_fields("name", "price", "coverage", "description")
    return (
        edits.join(stored, "package_id", "left")
        .where(~F.col("__old").eqNullSafe(new))
        .select("package_id", "name", "price", "coverage", "description")
    )


def resolve_photo_urls(t: Tables, base: str, placeholder: str = DEFAULT_PLACEHOLDER) -> DataFrame:
    """Displayable profile photo url per photographer."""
    return t.photographer.select("photographer_id", photo_url("photo_path", base, placeholder).alias("photo_url"))


def label_purchases(t: Tables) -> DataFrame:
    """Report labels per purchase: delivery state, date, price and client name."""
    prices = t.photo_package.select("package_id", "price")
    names = t.client.select("client_id", "first_name", "last_name")
    rows = t.purchase.join(prices, "package_id", "left").join(names, "client_id", "left")
    return rows.select(
        "purchase_id",
        delivery_label("delivered").alias("status_label"),
        date_label("purchase_date").alias("date_label"),
        money_label("price").alias("price_label"),
        person_label("first_name", "last_name").alias("client_name"),
    )
