"""Generated inputs checked against plain-Python versions of the same rules."""

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from podium.functions.parse import parse_age
from podium.functions.text import contains_term
from podium.operators.positions import with_position

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# White space that both Java's Unicode \s and Python's str.strip() remove.
SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
number = st.from_regex(r"[+-]?([0-9]{1,12}(\.[0-9]{0,6})?|\.[0-9]{1,6})([eE][+-]?[0-9]{1,2})?", fullmatch=True)
padding = st.text(alphabet=SPACES, max_size=2)
junk = st.sampled_from(["", "abc", "NaN", "Infinity", "-Infinity", "0x1A", "١٢", "1,5", "--1", "1e", ".", "+"])
age_text = st.one_of(st.builds(lambda a, n, b: a + n + b, padding, number, padding), junk, st.none())


def python_age(text):
    if text is None:
        return None
    t = text.strip(SPACES)
    import re

    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        value = Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return int(value) if -(2**31) <= value < 2**31 else None


@SETTINGS
@given(st.lists(age_text, min_size=1, max_size=150))
def test_age_parsing_matches_decimal_rounding(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, a string")
    got = {r.i: r.age for r in df.select("i", parse_age("a").alias("age")).collect()}
    assert got == {i: python_age(v) for i, v in enumerate(values)}


rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(-5, 5)), min_size=1, max_size=300
)


@SETTINGS
@given(rows, st.integers(1, 12))
def test_positions_match_sorting_each_group(spark, data, partitions):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(data)], "g int, v int, id int")
    got = with_position(df, ["g"], [F.col("v").desc(), F.col("id").asc()], partitions=partitions)
    want = {}
    for g in {g for g, _ in data}:
        members = sorted(((v, i) for i, (gg, v) in enumerate(data) if gg == g), key=lambda p: (-p[0], p[1]))
        want.update({i: k + 1 for k, (_, i) in enumerate(members)})
    assert {r.id: r.position for r in got.collect()} == want


words = st.text(alphabet="abcnoóáeéNÓÁ .-", max_size=12)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), words), st.one_of(st.none(), words)), min_size=1, max_size=80), words)
def test_term_search_matches_lowercase_substring(spark, fields, term):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(fields)], "i int, a string, b string")
    got = {r.i for r in df.where(contains_term(["a", "b"], term)).collect()}
    needle = term.strip().lower()
    want = {
        i for i, (a, b) in enumerate(fields)
        if needle == "" or any(f is not None and needle in f.lower() for f in (a, b))
    }
    assert got == want
