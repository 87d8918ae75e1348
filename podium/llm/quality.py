"""Keep good documents by their text and by where they come from.

A logistic model on a bounded sample of labelled documents weighs what a text
itself shows: its mix of characters, how much it repeats, and words that mark
poor or toxic texts.  All labels are also counted per site and section, shrunk
towards the global rate (`shrinkage`).  Both are added up as log odds, so a site's
record shifts the decision only where the text leaves room for doubt.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.frames import in_slices, unused
from podium.llm.shrinkage import shrunk_rates
from podium.llm.words import shingles, word_hashes

SAMPLE = 10_000
MARKER_WORDS = 400
KEEP = 0.5

_FIT_ROWS = 512
_RANGES = 16


def _shape(text: str, words: np.ndarray, distinct: int) -> np.ndarray:
    """Shares of ASCII signs, capitals and digits, repetition, and length."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(data, minlength=256)[:128] / max(1, len(data))
    signs = [counts[c] for c in range(32, 127) if not chr(c).isalnum()]
    own = shingles(words, 3)
    return np.array([
        *signs, counts[10], counts[65:91].sum(), counts[48:58].sum(), distinct / max(1, len(words)),
        len(np.unique(own)) / max(1, len(own)), math.log1p(len(words)), math.log1p(len(data) / max(1, len(words))),
    ])


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(shape of the whole text, its distinct words as sorted hashes)."""
    words = word_hashes(text, punctuation=False)
    distinct = np.unique(words)
    return _shape(text or "", words, len(distinct)), distinct


def fit_logistic(x: Sequence[np.ndarray], y: np.ndarray, ridge: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last is the intercept.

    `x` are tables of any number type that stand side by side.  They are joined
    a few rows at a time, so memory follows the tables as they are.
    """
    width = sum(part.shape[1] for part in x) + 1
    w, penalty = np.zeros(width), np.full(width, ridge)
    penalty[-1] = 1e-3
    for _ in range(rounds):
        slope, bend = -penalty * w, np.diag(penalty)
        for at in range(0, len(y), _FIT_ROWS):
            mine = slice(at, at + _FIT_ROWS)
            rows = np.hstack([*(part[mine] for part in x), np.ones((len(y[mine]), 1))])
            p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
            slope += rows.T @ (y[mine] - p)
            rows *= np.sqrt(np.maximum(p * (1 - p), 1e-6))[:, None]
            bend += rows.T @ rows
        step = np.linalg.solve(bend, slope)
        w = w + step
        if np.abs(step).max() < 1e-4:
            break
    return w


def marker_words(words: list[np.ndarray], labels: Sequence[np.ndarray]) -> np.ndarray:
    """For each label the words whose share of positive texts lies farthest from chance, all sorted.

    `words` has each text's distinct words as sorted hashes.  One range of
    hashes is counted at a time, so no copy of all words is made.
    """
    found: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in labels]
    edges = np.arange(1, _RANGES, dtype=np.uint64) * np.uint64(2**64 // _RANGES)
    cuts = np.array([[0, *np.searchsorted(own, edges), len(own)] for own in words])
    for k in range(_RANGES):
        flat = np.concatenate([own[a:b] for own, a, b in zip(words, cuts[:, k], cuts[:, k + 1])])
        row = np.repeat(np.arange(len(words)), cuts[:, k + 1] - cuts[:, k])
        known, where = np.unique(flat, return_inverse=True)
        held = np.bincount(where, minlength=len(known))
        for y, marked in zip(labels, found):
            seen, share = np.bincount(where, y[row], len(known)), y.mean()
            surprise = np.abs(seen - held * share) / np.sqrt(held * share * (1 - share) + 1e-9)
            telling = (held >= 5) & (surprise >= 5)
            marked.append((known[telling], surprise[telling]))
    best = []
    for marked in found:
        known, surprise = (np.concatenate(part) for part in zip(*marked))
        best.append(known[np.argsort(-surprise, kind="stable")[:MARKER_WORDS]])
    return np.unique(np.concatenate(best))


@dataclass
class TextModel:
    """Two logistic models, for quality and toxicity, over shape and marker words."""

    centre: np.ndarray
    scale: np.ndarray
    markers: np.ndarray
    weights: np.ndarray
    base: float

    @classmethod
    def fit(cls, shapes: np.ndarray, words: list[np.ndarray], good: np.ndarray, toxic: np.ndarray) -> "TextModel":
        centre, scale = shapes.mean(0), shapes.std(0) + 1e-6
        markers = marker_words(words, (good, toxic))
        model = cls(centre, scale, markers, np.zeros((2, shapes.shape[1] + len(markers) + 1)), 0.0)
        x = model.scaled(shapes), np.stack([np.isin(markers, own) for own in words])
        model.weights = np.stack([fit_logistic(x, good), fit_logistic(x, toxic)])
        clean = (good * (1 - toxic)).sum()
        model.base = math.log((clean + 1) / (len(good) - clean + 1))
        return model

    def scaled(self, shape: np.ndarray) -> np.ndarray:
        return np.clip((shape - self.centre) / self.scale, -8, 8)

    def row(self, shape: np.ndarray, words: np.ndarray) -> np.ndarray:
        return np.concatenate([self.scaled(shape), np.isin(self.markers, words)])

    def evidence(self, text: str | None) -> float:
        """Log odds that a text is good and not toxic, beyond those of any labelled text."""
        good, toxic = self.weights[:, :-1] @ self.row(*text_features(text)) + self.weights[:, -1]
        clean = 1 / ((1 + math.exp(-max(-30.0, good))) * (1 + math.exp(min(30.0, toxic))))
        return math.log(max(clean, 1e-9) / max(1 - clean, 1e-9)) - self.base


def fit_text_model(docs: DataFrame, labels: DataFrame, text: str, doc_id: str, sample: int = SAMPLE) -> TextModel | None:
    """Fit on the `sample` labelled documents with the smallest hashed ids; None with under 20 or one class."""
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "good", "toxic").limit(sample)

    def features(texts: pa.Array) -> pa.Array:
        found = [text_features(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([s.tobytes() for s, _ in found], pa.binary()), pa.array([w.tobytes() for _, w in found], pa.binary())], ["shape", "words"]
        )

    joined = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(picked, "doc_id")
    rows = joined.select(F.arrow_udf(features, "struct<shape:binary,words:binary>")("text").alias("f"), "good", "toxic").select("f.*", "good", "toxic").collect()
    good, toxic = (np.array([r[c] for r in rows], float) for c in ("good", "toxic"))
    if len(rows) < 20 or (good * (1 - toxic)).mean() in (0, 1):
        return None
    return TextModel.fit(np.stack([np.frombuffer(r["shape"]) for r in rows]), [np.frombuffer(r["words"], np.uint64) for r in rows], good, toxic)


def _evidence_column(model: TextModel | None, text: str) -> Column:
    if model is None:
        return F.lit(0.0)

    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array([model.evidence(t.as_py()) for t in texts], pa.float64())

    return F.arrow_udf(lambda texts: in_slices(texts, evidence), "double")(F.col(text))


def with_quality(
    docs: DataFrame,
    labels: DataFrame,
    name: str = "p_good",
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    section: str = "lang",
    sample: int = SAMPLE,
) -> DataFrame:
    """`docs` with the column `name`: the probability that a document is good and not toxic.

    `labels` has doc_id, quality and toxic (0 or 1); rows with a null are left
    out, and repeated rows count again.  A null text is judged as an empty one,
    a null site or section is a site of its own.  Without usable labels every
    document gets one half.
    """
    labels = labels.select(
        F.col("doc_id"), (F.col("quality") > 0).cast("int").alias("good"), (F.col("toxic") > 0).cast("int").alias("toxic")
    ).where("doc_id is not null and good is not null and toxic is not null")
    model = fit_text_model(docs, labels, text, doc_id, sample)
    sites = docs.select(F.col(doc_id).alias("doc_id"), F.col(site).alias("site"), F.col(section).alias("section")).join(labels, "doc_id", "left")
    counts = sites.groupBy("site", "section").agg(
        F.coalesce(F.sum(F.col("good") * (1 - F.col("toxic"))), F.lit(0)).alias("good"), F.count("good").alias("total")
    )
    key, part, odds, evidence = (unused(docs, c) for c in ("site_key", "section_key", "site_odds", "text_evidence"))
    rates = shrunk_rates(counts, ["site", "section"]).select(
        F.col("site").alias(key), F.col("section").alias(part), F.log(F.col("alpha") / F.col("beta")).alias(odds)
    )
    judged = docs.withColumn(evidence, _evidence_column(model, text))
    text_of = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    joined = judged.join(rates, (text_of(site) == F.col(key)) & (text_of(section) == F.col(part)), "left")
    total = F.col(evidence) + F.coalesce(F.col(odds), F.lit(0.0))
    return joined.withColumn(name, 1 / (1 + F.exp(-total))).drop(key, part, odds, evidence)


def keep_good(docs: DataFrame, labels: DataFrame, keep: float = KEEP, **options) -> DataFrame:
    """The documents that are good with a probability of at least `keep`, with their own columns."""
    name = unused(docs, "p_good")
    return with_quality(docs, labels, name, **options).where(F.col(name) >= keep).drop(name)
