"""Display values: photo urls and report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.functions.text import col_of, joined_name

# Image shown when a photographer has no profile photo.
DEFAULT_PLACEHOLDER = "../../Assets/IMG/fondo.jpg"

# Report wording: delivery states, the missing-date text, the currency suffix
# and the name shown when a client has none.
DELIVERED_LABEL = "Entregado"
PENDING_LABEL = "Pendiente"
NO_DATE_LABEL = "Sin fecha"
CURRENCY_SUFFIX = " MXN"
ANONYMOUS_CLIENT = "Usuario"


def photo_url(path: str | Column, base: str, placeholder: str = DEFAULT_PLACEHOLDER) -> Column:
    """Displayable url for a stored photo path.

    Empty or NULL gives the placeholder; a value starting with 'http' is kept;
    otherwise `base` is prefixed, adding '/' when the path lacks one.
    """
    p = col_of(path)
    return (
        F.when(p.isNull() | (p == ""), F.lit(placeholder))
        .when(p.startswith("http"), p)
        .when(p.startswith("/"), F.concat(F.lit(base), p))
        .otherwise(F.concat(F.lit(base), F.lit("/"), p))
    )


def site_url(path: str | Column) -> Column:
    """Site-relative url: '/' followed by the path as stored."""
    return F.concat(F.lit("/"), col_of(path))


def delivery_label(delivered: str | Column) -> Column:
    d = col_of(delivered)
    return F.when(d, F.lit(DELIVERED_LABEL)).otherwise(F.lit(PENDING_LABEL))


def date_label(d: str | Column) -> Column:
    """Day/month/year without leading zeros, as the es-MX locale writes it."""
    return F.coalesce(F.date_format(col_of(d), "d/M/yyyy"), F.lit(NO_DATE_LABEL))


def money_label(amount: str | Column) -> Column:
    """'$' + amount with two decimals, no thousands separator, + ' MXN'."""
    fixed = F.coalesce(col_of(amount).cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)")).cast("string")
    return F.concat(F.lit("$"), fixed, F.lit(CURRENCY_SUFFIX))


def person_label(first: str | Column, last: str | Column) -> Column:
    name = joined_name(first, last)
    return F.when(name == "", F.lit(ANONYMOUS_CLIENT)).otherwise(name)
