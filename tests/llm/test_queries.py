"""The corpus queries on a small made-up table, against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from podium.llm import queries

# Made up: none of these addresses, numbers or people is real.
TEXTS = [
    "Write to made.up@example.org or +1 (555) 010-9999 now", "card 4111 1111 1111 1111 at 10.0.0.1, not 10.0.0.999",
    None, "", "  \n\t ", "É😀 É😀 a@b.c", "Word word WORD   end", "x " * 3000, "Word word WORD   end",
]


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [(k, text, None if k == 3 else "en", "s") for k, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(path / "documents.parquet"))
    return str(path)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    found = [(kind, *m.span()) for kind, (pattern, holds) in kinds.items() for m in re.finditer(pattern, text) if holds(m)]
    return sorted(found, key=lambda s: (s[1], list(kinds).index(s[0])))


def test_personal_data_columns(spark, folder):
    rows = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    assert len(rows) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        spans = plain_spans(text or "")
        listed = [":".join(map(str, s)) for s in spans]
        counts = Counter(s[0] for s in spans)
        assert (rows[k].n_email, rows[k].n_ip, rows[k].n_card, rows[k].n_phone) == tuple(counts[x] for x in ("email", "ip", "card", "phone"))
        assert rows[k].base_sha256 == digest(",".join(listed))
        assert set(listed) <= set(rows[k].spans.split(","))


def test_token_columns(spark, folder):
    for r in queries.document_tokens(spark, folder).collect():
        assert r.decoded_sha256 == digest(TEXTS[r.doc_id] or "")
        assert (r.n_tokens == 0) == (not TEXTS[r.doc_id])


def test_score_columns(spark, folder):
    words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
    held = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in range(len(TEXTS))}
    counts = Counter(w for k, text in enumerate(TEXTS) if not held[k] for w in words(text))
    n, v = counts.total(), len(counts)
    rows = queries.language_model_scores(spark, folder).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        own = words(TEXTS[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
        assert r.score < 0
