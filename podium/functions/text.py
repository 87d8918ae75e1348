"""Column expressions for the shop's text rules.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation under which the shop compares emails and sorts names: case,
# accents and trailing spaces are ignored, leading spaces still count.
ACCOUNT_COLLATION = "UNICODE_CI_AI_RTRIM"

# Unicode white space at either end (tabs, newlines, no-break and other
# Unicode spaces); Spark's own `trim` removes only ASCII spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Trim Unicode white space at both ends; NULL stays NULL."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def blank_to_null(c: str | Column) -> Column:
    """Empty text becomes NULL; a string of spaces is kept."""
    c = col_of(c)
    return F.when(c != "", c)


def is_missing(c: str | Column) -> Column:
    """NULL or empty text (a string of spaces is present)."""
    c = col_of(c)
    return c.isNull() | (c == "")


def account_key(c: str | Column) -> Column:
    """Email as compared by the shop: ignoring case, accents and trailing spaces."""
    return F.collate(col_of(c), ACCOUNT_COLLATION)


def contains_term(fields: list[str | Column], term: str | None) -> Column:
    """Case-insensitive literal substring search over several fields.

    The term is trimmed of white space and lower-cased; accents and
    punctuation count.  NULL fields never match; a blank term keeps all rows.
    """
    if term is None:
        return F.lit(True)
    needle = F.lower(trim_ws(F.lit(term)))
    hits = [F.coalesce(F.lower(col_of(f)).contains(needle), F.lit(False)) for f in fields]
    found = hits[0]
    for h in hits[1:]:
        found = found | h
    return (needle == "") | found


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def joined_name(first: str | Column, last: str | Column) -> Column:
    """Non-empty name parts joined by one space; empty text when none remain."""
    return F.concat_ws(" ", blank_to_null(first), blank_to_null(last))


def strip_one_leading_slash(c: str | Column) -> Column:
    return F.regexp_replace(col_of(c), r"^/", "")


def upload_path(c: str | Column) -> Column:
    """Relative storage path: backslashes become '/', one leading '/' removed."""
    return strip_one_leading_slash(F.regexp_replace(col_of(c), r"\\", "/"))


def _accented_letters() -> dict[str, str]:
    """Latin letters with accents and the letters without, by Unicode's own decomposition."""
    letters = {}
    for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)):
        plain = "".join(c for c in unicodedata.normalize("NFD", chr(code)) if not unicodedata.combining(c))
        if len(plain) == 1 and plain != chr(code):
            letters[chr(code)] = plain
    return letters


_ACCENTED = _accented_letters()


def plain_words(c: str | Column) -> Column:
    """Lower case without accents, one space for each run of white space inside, none at the ends."""
    bare = F.regexp_replace(F.translate(F.lower(col_of(c)), "".join(_ACCENTED), "".join(_ACCENTED.values())), r"\p{Mn}", "")
    return F.regexp_replace(trim_ws(bare), r"(?U)\s+", " ")


# File endings the browser accepts as images, compared ignoring case.
IMAGE_SUFFIXES = (".jpg", ".jpeg", ".png", ".gif", ".webp")


def is_image_path(c: str | Column) -> Column:
    """The path ends, ignoring case, in one of `IMAGE_SUFFIXES`."""
    path = F.lower(col_of(c))
    return reduce(lambda a, b: a | b, [path.endswith(suffix) for suffix in IMAGE_SUFFIXES])
