"""Find and mask emails, IP addresses, card numbers and phone numbers.

Exact rules find the well-formed cases.  A semi-Markov conditional random field
then reads what the rules left over: it scores whole candidate spans (their
digits, groups and separators, and what touches them), and one dynamic program
over spans of bounded length picks the best boundaries and kinds together
(Sarawagi and Cohen).  It adds, for example, card numbers with a wrong check
digit and phone numbers without a country code; it never removes a rule's span.

A span holds a digit or an `@` in each of its words, by definition.  Text between
such words can only be labelled as nothing, so the dynamic program runs on those
stretches alone and still finds the best labelling of the whole text.
"""

from __future__ import annotations

import math
import random
import re
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.llm.frames import in_slices

KINDS = ("email", "ip", "card", "phone")
MOST_TOKENS = 20
SPANS = "array<struct<kind:string,start:int,end:int,rule:boolean>>"

_TRIGGER = re.compile(r"[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_DIGITS = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRETCH = re.compile(r"\S++(?: (?=[^\s0-9@]*+[0-9@])\S++)*+")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|.", re.S)


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its right check digit."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield "email", start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _addresses(text: str):
    # In a longer run of dotted numbers every four in a row are one match.
    for run in _DOTTED.finditer(text):
        parts = run[0].split(".")
        start = run.start()
        for k in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[k:k + 4])) + 3
            if all(int(p[-18:]) <= 255 and not p[:-18].strip("0") for p in parts[k:k + 4]):
                yield "ip", start, end
            start = end + 1


def _numbers(text: str, pattern: re.Pattern, kind: str, least: int, most: int):
    for found in pattern.finditer(text):
        digits = [c for c in found[0] if "0" <= c <= "9"]
        if least <= len(digits) <= most and (kind != "card" or luhn("".join(digits))):
            yield kind, found.start(), found.end()


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all well-formed cases, by start, then kind; end exclusive."""
    if not _TRIGGER.search(text):
        return []
    found = [*_emails(text), *_addresses(text), *_numbers(text, _DIGITS, "card", 14, 19), *_numbers(text, _PHONE, "phone", 10, 15)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _touches(token: str, beyond: str) -> str:
    """How a span's neighbour goes on: directly, over a sign, or not at all."""
    if token.isalnum():
        return "direct"
    return "sign" if token and token in "./:-_=@" and beyond.isalnum() else "free"


@lru_cache(100_000)
def _span_features(piece: str, left: str, right: str) -> tuple[str, ...]:
    groups = re.findall(r"[0-9]+", piece)
    digits = sum(map(len, groups))
    signs = "".join(sorted(set(re.sub(r"\w", "", piece))))
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 9)), piece)) if len(piece) <= 40 else "long"
    return (
        "always", f"digits {min(digits, 20)}", f"digits {min(digits, 20)} plus {piece[0] == '+'}", f"groups {min(len(groups), 8)}",
        f"signs {signs}", f"signs {signs} digits {min(digits, 20)}", f"shape {shape}", f"left {left}", f"right {right}",
    )


def _candidates(tokens: list[str]) -> list[list[tuple[int, tuple[str, ...]]]]:
    """For every end, the spans that may be an entity: (start, features)."""
    n = len(tokens)
    padded = ["", "", *tokens, "", ""]
    out: list[list[tuple[int, tuple[str, ...]]]] = [[] for _ in range(n + 1)]
    for i in range(n):
        if not (tokens[i].isalnum() or tokens[i] in "+("):
            continue
        found = lettered = False
        for j in range(i + 1, min(n, i + MOST_TOKENS) + 1):
            last = tokens[j - 1]
            found = found or last == "@" or (last[0] <= "9" and last.isdigit())
            lettered = lettered or last.isalpha()
            if not found or not last.isalnum() or (lettered and "@" not in tokens[i:j]):
                continue
            piece = "".join(tokens[i:j])
            left, right = _touches(padded[i + 1], padded[i]), _touches(padded[j + 2], padded[j + 3])
            out[j].append((i, _span_features(piece[:60], left, right)))
    return out


class Weights(dict):
    """(kind, feature) -> weight."""

    def __init__(self, *args):
        super().__init__(*args)
        self._known: dict[tuple[str, ...], list[tuple[str, float]]] = {}

    def likely(self, features: tuple[str, ...]) -> list[tuple[str, float]]:
        """The kinds with a positive score for these features, remembered."""
        found = self._known.get(features)
        if found is None:
            if len(self._known) >= 100_000:
                self._known.clear()
            scores = ((kind, sum(self.get((kind, f), 0.0) for f in features)) for kind in KINDS)
            found = self._known[features] = [(kind, score) for kind, score in scores if score > 0]
        return found


def best_spans(tokens: list[str], weights: Weights) -> list[tuple[str, int, int]]:
    """The labelling with the highest score: (kind, first token, end token).

    A token outside every span scores 0, so a span is chosen only if its own
    score is positive and no better set of spans competes for its tokens.
    """
    best: list[tuple[float, tuple | None]] = [(0.0, None)]
    for j, spans in enumerate(_candidates(tokens)[1:], 1):
        top = (best[j - 1][0], None)
        for i, features in spans:
            for kind, score in weights.likely(features):
                if best[i][0] + score > top[0]:
                    top = (best[i][0] + score, (kind, i, j))
        best.append(top)
    out, j = [], len(tokens)
    while j:
        chosen = best[j][1]
        if chosen:
            out.append(chosen)
        j = chosen[1] if chosen else j - 1
    return out[::-1]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def fit(examples: list[tuple[list[str], list[tuple[str, int, int]]]], rounds: int = 6, rate: float = 0.3, decay: float = 1e-3) -> Weights:
    """Maximise the conditional likelihood of labelled token lists by gradient steps."""
    weights = Weights()
    order = random.Random(0)
    prepared = [(len(t), _candidates(t), set(gold)) for t, gold in examples]
    for _ in range(rounds):
        order.shuffle(prepared)
        for n, spans, gold in prepared:
            scored = [(i, j, kind, f, sum(weights.get((kind, x), 0.0) for x in f)) for j in range(1, n + 1) for i, f in spans[j] for kind in KINDS]
            by_end: list[list] = [[] for _ in range(n + 1)]
            by_start: list[list] = [[] for _ in range(n + 1)]
            for s in scored:
                by_end[s[1]].append(s)
                by_start[s[0]].append(s)
            ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
            for j in range(1, n + 1):
                ahead[j] = _log_sum([ahead[j - 1], *(ahead[s[0]] + s[4] for s in by_end[j])])
            for i in range(n - 1, -1, -1):
                behind[i] = _log_sum([behind[i + 1], *(behind[s[1]] + s[4] for s in by_start[i])])
            for i, j, kind, features, score in scored:
                gap = ((kind, i, j) in gold) - math.exp(ahead[i] + score + behind[j] - ahead[n])
                if abs(gap) > 1e-4:
                    for f in features:
                        old = weights.get((kind, f), 0.0)
                        weights[kind, f] = old + rate * (gap - decay * old)
    return weights


def training_examples(count: int = 700) -> list[tuple[list[str], list[tuple[str, int, int]]]]:
    """Made-up stretches of text with and without personal data, each with its labels."""
    r = random.Random(7)
    digits = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    word = lambda: "".join(r.choice("abcdeilmnorst") for _ in range(r.randint(2, 8)))

    def card() -> str:
        n = r.choice((14, 15, 16, 16, 16, 16, 16, 17, 18, 19))
        by = r.choice(("", "", " ", "-"))
        return by.join(d for k in range(0, n, 4) if (d := digits(min(4, n - k))))

    def phone() -> str:
        local = r.choice((f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"{digits(3)} {digits(3)} {digits(4)}"))
        return r.choice(("+1 ", "+44 ", "+52 ", "", "", "1-")) + local

    make = {
        "email": lambda: f"{word()}{r.choice('._+-')}{r.choice((word(), digits(2)))}@{word()}{r.choice(('', digits(1)))}.{r.choice(('com', 'org', 'example.net'))}",
        "ip": lambda: ".".join(str(r.randint(0, 255)) for _ in range(4)),
        "card": card,
        "phone": phone,
    }
    # Numbers that are no personal data: years, dates, prices, versions, times, keys, ranges, counts, results.
    other = (
        lambda: str(r.randint(1500, 2100)), lambda: f"{r.randint(1990, 2030)}-{digits(2)}-{digits(2)}", lambda: f"{digits(2)}/{digits(2)}/{digits(4)}",
        lambda: f"{r.randint(1, 999)},{digits(3)}.{digits(2)}", lambda: f"{r.randint(0, 9)}.{r.randint(0, 20)}", lambda: f"{r.randint(0, 9)}.{r.randint(0, 20)}.{r.randint(0, 9)}",
        lambda: f"{digits(2)}:{digits(2)}:{digits(2)}", lambda: "".join(r.choice("0123456789abcdef") for _ in range(40)), lambda: f"{digits(1)}-{digits(2)}",
        lambda: digits(r.randint(1, 9)), lambda: digits(r.randint(20, 40)), lambda: f"{digits(3)}-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}",
        lambda: f"v{r.randint(1, 9)}.{r.randint(0, 9)}", lambda: " ".join(digits(r.randint(1, 4)) for _ in range(r.randint(2, 9))), lambda: f"@{word()}",
    )
    out = []
    for k in range(count):
        kind = KINDS[k // 2 % 4] if k % 2 else None
        piece = make[kind]() if kind else other[k // 2 % len(other)]()
        before, after = r.choice(("", "", "", '"', "(", word() + ":")), r.choice(("", "", ".", ",", "!!", "***", ")", '"'))
        tokens, own = _TOKEN.findall(before), _TOKEN.findall(piece)
        out.append((tokens + own + _TOKEN.findall(after), [(kind, len(tokens), len(tokens) + len(own))] if kind else []))
    return out


@cache
def trained_weights() -> Weights:
    return fit(training_examples())


def find_spans(text: str | None, weights: Weights) -> list[tuple[str, int, int, bool]]:
    """All spans of a text: (kind, start, end, whether a rule found it), by start, then kind."""
    text = text or ""
    ruled = rule_spans(text)
    taken = sorted((s, e) for _, s, e in ruled)
    added, at, k = [], 0, 0
    while found := _TRIGGER.search(text, at):
        start = found.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        stretch = _STRETCH.match(text, start)
        at = max(stretch.end(), found.end())
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        tokens = _TOKEN.findall(text[start:at])
        places = [start]
        for t in tokens:
            places.append(places[-1] + len(t))
        for kind, i, j in best_spans(tokens, weights):
            h = k
            while h < len(taken) and taken[h][1] <= places[i]:
                h += 1
            if h == len(taken) or taken[h][0] >= places[j]:
                added.append((kind, places[i], places[j], False))
    return sorted([*((*s, True) for s in ruled), *added], key=lambda s: (s[1], KINDS.index(s[0])))


def masked(text: str | None, weights: Weights) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans by the first's."""
    if text is None:
        return None
    out, at = [], 0
    for kind, start, end, _ in find_spans(text, weights):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def spans_column(text: str) -> Column:
    """Column: the spans of personal data in a whole text, in code points, end exclusive.

    A null or empty text has none.
    """
    weights = trained_weights()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("rule", pa.bool_())]))

    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end", "rule"), s)) for s in find_spans(t.as_py(), weights)] for t in texts], kind)

    return F.arrow_udf(spans, SPANS)(F.col(text))


def masked_column(text: str) -> Column:
    """Column: the text with personal data masked; null stays null."""
    weights = trained_weights()

    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t.as_py(), weights) for t in texts], pa.string())

    return F.arrow_udf(lambda texts: in_slices(texts, mask), "string")(F.col(text))
