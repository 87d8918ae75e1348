"""Batch sign-ups behave like forms handled one at a time in seq order."""

import datetime as dt
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from podium.operators import changes
from podium.sources import schemas
from podium.sources.tables import Tables, empty_table

# Made-up addresses for the test, several equal once case, accents and
# trailing spaces are ignored; a leading space makes a different address.
EMAILS = ["ana@x.mx", "ANA@x.mx", "ána@x.mx", "ana@x.mx ", " ana@x.mx", "beto@x.mx", "Beto@X.mx", "caro@x.mx", "", None]
ROLES = ["cliente", "fotografo", "Cliente", " fotografo ", "admin", "fotógrafo", "", None]
NAMES = ["Ana", "", " ", None]
STORED_CLIENT = "caro@x.mx"
STORED_PHOTOGRAPHER = "BETO@x.mx"


def key(email):
    stripped = "".join(c for c in unicodedata.normalize("NFD", email) if not unicodedata.combining(c))
    return stripped.lower().rstrip(" ")


def model(forms):
    """Handle each form in seq order against the accounts accepted so far."""
    taken = {key(STORED_CLIENT), key(STORED_PHOTOGRAPHER)}
    next_id = {"client": 1, "photographer": 1}
    out = {}
    for seq, first, last, email, role in sorted(forms):
        if any(v is None or v == "" for v in (first, last, email, role)):
            out[seq] = ("missing_field", None, None)
        elif key(email) in taken:
            out[seq] = ("duplicate", None, None)
        elif role not in ("cliente", "fotografo"):
            out[seq] = ("invalid_role", None, None)
        else:
            target = "client" if role == "cliente" else "photographer"
            next_id[target] += 1
            taken.add(key(email))
            out[seq] = ("ok", target, next_id[target])
    return out


form = st.tuples(st.sampled_from(NAMES), st.sampled_from(NAMES), st.sampled_from(EMAILS), st.sampled_from(ROLES))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(form, min_size=1, max_size=60), st.randoms(use_true_random=False))
def test_batch_matches_one_at_a_time(spark, forms, rnd):
    seqs = rnd.sample(range(1, 10_000), len(forms))
    rows = [(s, *f) for s, f in zip(seqs, forms)]
    frames = {
        "client": spark.createDataFrame([(1, "Caro", "Tres", STORED_CLIENT, None)], schemas.CLIENT),
        "photographer": spark.createDataFrame(
            [(1, "Beto", "Dos", STORED_PHOTOGRAPHER, None, None, None, None, None)], schemas.PHOTOGRAPHER
        ),
    }
    t = Tables(lambda name: empty_table(spark, schemas.SCHEMAS[name]), frames)
    submitted = dt.datetime(2026, 1, 1)
    batch = spark.createDataFrame(
        [(s, submitted, a, b, e, None, r) for s, a, b, e, r in rows], schemas.REGISTRATION
    )
    _, outcomes = changes.register_accounts(t, batch)
    got = {r.seq: (r.status, r.role, r.account_id) for r in outcomes.collect()}
    assert got == model(rows)
