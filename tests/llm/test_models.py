"""The quality classifier and the language model on held-out rows."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from podium.llm import gated_lm, quality


def made_up(kind: str, r: random.Random) -> str:
    words = [r.choice(("river", "stone", "house", "walk", "green", "quiet", "letter", "bread")) + r.choice(("", "s", "ly")) for _ in range(60)]
    if kind == "noise":
        return " ".join(w + r.choice(("***", "%%%", "$$$")) for w in words)
    if kind == "rude":
        words[r.randrange(60)] = r.choice(("nitwit", "dunce"))
    return " ".join(words) + "."


def test_quality_on_held_out_documents(spark):
    r = random.Random(9)
    kinds = [r.choice(("good", "good", "noise", "rude")) for _ in range(600)]
    docs = spark.createDataFrame([(k, made_up(kind, r), "en", f"site{k % 7}", 1) for k, kind in enumerate(kinds)] + [(900, None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, good int")
    labels = spark.createDataFrame([(k, int(kind != "noise"), int(kind == "rude")) for k, kind in enumerate(kinds[:400])] + [(None, 1, 0), (3, None, 0)],
                                   "doc_id long, quality int, toxic int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    ids = {x.doc_id for x in kept.collect()}
    held = range(400, 600)
    assert sum((k in ids) == (kinds[k] == "good") for k in held) / len(held) > 0.97
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_fitting_holds_no_copy_of_all_words():
    import tracemalloc

    import numpy as np

    rng = np.random.default_rng(4)
    common = rng.integers(0, 2**64, 500, np.uint64)
    good, toxic = (np.arange(3000) % k == 0 for k in (2, 3))
    words = [np.unique(np.concatenate([rng.integers(0, 2**64, 1000, np.uint64), common[k % 2::2]])) for k in range(3000)]
    shapes = rng.standard_normal((3000, 40))
    tracemalloc.start()
    try:
        model = quality.TextModel.fit(shapes, words, good.astype(float), toxic.astype(float))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.markers) == quality.MARKER_WORDS and np.isin(model.markers, common).all()
    assert peak < sum(w.nbytes for w in words)


@pytest.fixture(scope="module")
def phrases():
    """Made-up texts in two vocabularies, so that context helps to predict the next word."""
    r = random.Random(10)
    own = [[f"{side}{k}" for k in range(40)] for side in ("A", "b")]
    return [" ".join(r.choice(own[k % 2]) for _ in range(r.randint(5, 60))) for k in range(400)] + [None, "", "unseen-word", "a1 " * 3000]


def test_language_model_base_is_exact_and_network_is_better(spark, phrases):
    docs = spark.createDataFrame(list(enumerate(phrases)), "doc_id long, text string")
    found = {r.doc_id: r for r in gated_lm.score_documents(docs, F.col("doc_id") % 5 != 0, listed_words=30).collect()}
    counts = Counter(w for k, t in enumerate(phrases) if k % 5 for w in [*(t or "").lower().split(), ""])
    total = counts.total() + len(counts) + 1
    for k, text in enumerate(phrases):
        tokens = [*(text or "").lower().split(), ""]
        assert (found[k].n_tokens, found[k].n_known) == (len(tokens), sum(w in counts for w in tokens))
        assert math.isclose(found[k].base_score, sum(math.log10((counts[w] + 1) / total) for w in tokens), rel_tol=1e-9)
    held = [k for k in range(0, 400, 5)]
    assert sum(found[k].score for k in held) > sum(found[k].base_score for k in held) * 0.95


def test_network_learns_from_every_training_word(spark, monkeypatch):
    # Made-up texts: many distinct ones, many copies of one, and many nulls.
    texts = [f"a{k} b c" for k in range(6000)] + ["same words"] * 3000 + [None] * 3000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned, train = [], gated_lm.train
    monkeypatch.setattr(gated_lm, "train", lambda *a: learned.append(train(*a)))
    monkeypatch.setattr(gated_lm, "TASK_WORDS", 10_000)  # several tasks
    assert gated_lm.score_documents(docs, F.col("doc_id") % 2 == 0).count() == len(texts)
    assert learned == [sum(len((t or "").split()) + 1 for t in texts[::2])]


def test_copies_of_a_text_are_spread_over_all_rounds(spark):
    docs = spark.createDataFrame([(k, ("same words", None)[k % 2]) for k in range(8000)], "doc_id long, text string")
    dealt = docs.groupBy("text", gated_lm.training_round().alias("round")).count().collect()
    assert len(dealt) == 2 * gated_lm.ROUNDS
    assert all(0.8 < r["count"] * gated_lm.ROUNDS / 4000 < 1.2 for r in dealt)


def test_probabilities_of_the_next_word_add_up_to_one():
    import numpy as np

    model = gated_lm.GatedModel(np.arange(5000, 4000, -1.0), np.ones(24))
    rng = np.random.default_rng(1)
    model.p["class_w"] += rng.standard_normal(model.p["class_w"].shape).astype(np.float32)
    model.p["word_w"] += rng.standard_normal(model.p["word_w"].shape).astype(np.float32)
    ids = np.concatenate([np.arange(1000), gated_lm.CLASSES * gated_lm.CLASS_WORDS + np.arange(24)])
    h = np.repeat(rng.standard_normal((1, gated_lm.HIDDEN)).astype(np.float32), len(ids), 0)
    assert math.isclose(np.exp(model.output(h, ids)[0].astype(float)).sum(), 1, abs_tol=1e-3)


def test_scores_do_not_depend_on_windows_or_neighbours():
    import numpy as np

    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 500, n).astype(np.int32) for n in (1, 2, 31, 32, 33, 200)]
    model = gated_lm.GatedModel(np.arange(5000, 4000, -1.0), np.ones(24))
    model.fit(texts, updates=20)
    together = model.score(texts)
    assert np.allclose(together, [model.score([t])[0] for t in texts], rtol=1e-4)


def test_a_task_finds_enough_new_words_in_every_round():
    # A task with fewer words than this goes over them again.
    for tasks in (1, 3, 27):
        n_words = tasks * gated_lm.ROUNDS * gated_lm.TASK_WORDS
        assert gated_lm.learning_tasks(n_words) == tasks
    assert gated_lm.learning_tasks(0) == 1


def test_words_are_split_at_ascii_white_space_alone():
    import numpy as np
    import pyarrow as pa

    # Made-up texts with white space at their ends, a no-break space and a control character that is no white space.
    texts = [" \tOne  TWO\x0b\x0cthree\r\n", None, "", "  ", "\u00c9t\u00e9\u00a0x\x1cy one."]
    words, sizes = gated_lm.split_words(pa.array(texts))
    assert words.to_pylist() == ["one", "two", "three", "\u00c9t\u00e9\u00a0x\x1cy", "one."]
    assert sizes.tolist() == [3, 0, 0, 0, 2]
    table = gated_lm.WordTable(pa.array(["", "two"]), np.array([0, 1], np.int32), np.ones(2), np.zeros(24))
    ids, number, tokens, unlisted = table.look_up(pa.array(texts))
    rare = gated_lm.CLASSES * gated_lm.CLASS_WORDS
    assert ids.tolist() == [rare, 1, rare + 4, 0, 0, 0, 0, rare + 10, rare + 5, 0]
    assert number.tolist() == [-1, 1, -1, 0, 0, 0, 0, -1, -1, 0]
    assert tokens.tolist() == [4, 1, 1, 1, 3]
    assert unlisted.to_pylist() == ["one", "three", "\u00c9t\u00e9\u00a0x\x1cy", "one."]


def test_gradients_agree_with_small_steps():
    import numpy as np

    rng = np.random.default_rng(6)
    text = rng.integers(0, 300, 20).astype(np.int32)
    model = gated_lm.GatedModel(np.arange(5000, 4000, -1.0), np.ones(24))
    model.fit([rng.integers(0, 300, 500).astype(np.int32)], updates=40)
    source, fresh = np.roll(text, 1)[:, None], np.arange(20)[:, None] == 0
    grads, _ = model.gradients(source, text[:, None], fresh, np.zeros((gated_lm.HIDDEN, 1), np.float32))
    for name, g in grads.items():
        size, weights, losses = np.linalg.norm(g), model.p[name], []
        for step in (0.01, -0.01):
            model.p[name] = weights + (step / size * g).astype(np.float32)
            losses.append(-model.score([text])[0])
        model.p[name] = weights
        assert math.isclose((losses[0] - losses[1]) / 0.02, size, rel_tol=0.02), name


def test_an_empty_table_has_no_scores(spark):
    assert gated_lm.score_documents(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
