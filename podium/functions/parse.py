"""Typed reads of free-text form fields.

ANSI mode makes a bad cast fail the whole job, so every incoming text is read
with `try_cast` behind a pattern check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.functions.text import col_of, trim_ws

# A plain decimal number in ASCII digits: optional sign, digits with an
# optional point, optional exponent.  Hex, NaN, Infinity and other scripts'
# digits do not match.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Sport names accepted on forms and their codes, after trimming and
# lower-casing: swimming 0, athletics 1, triathlon 2 (with and without accent).
SPORT_CODES = {
    "natación": 0,
    "natacion": 0,
    "atletismo": 1,
    "triatlón": 2,
    "triatlon": 2,
}


_ZERO = r"^[+-]?(0+\.?0*|\.0+)([eE][+-]?[0-9]+)?$"


def parse_age(c: str | Column) -> Column:
    """Age text to int, rounded half away from zero.

    NULL when empty, not a plain decimal number (hex, NaN, Infinity, other
    digit scripts) or outside the int range.  Casting the whole text to
    decimal(38,0) rounds exactly, without a detour through doubles.
    """
    t = trim_ws(col_of(c))
    # Zero with a large exponent would overflow the cast.
    whole = F.when(t.rlike(_ZERO), F.lit(0).cast("decimal(38,0)")).when(
        t.rlike(_DECIMAL_NUMBER), t.try_cast("decimal(38,0)")
    )
    return whole.try_cast("int")


def encode_sport(c: str | Column) -> Column:
    """Free-text sport name to its code; any other text (even '1') is NULL."""
    pairs = []
    for name, code in SPORT_CODES.items():
        pairs += [F.lit(name), F.lit(code).cast("tinyint")]
    return F.try_element_at(F.create_map(*pairs), F.lower(trim_ws(col_of(c))))
