"""Token counts and source divergence against their libraries and plain counting."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from podium.llm import source_divergence, token_counts

TEXTS = [
    "One two  three\n\n\tfour.", "One two three four.", None, "", "   ", "<|endoftext|> inside <|ENDOFTEXT|>", "été   no break",
    "日本語 🙂 don't", "x" * 5000, "word " * 30_000, "One two  three\n\n\tfour.", "a\x0bb\x1cc\x85d", " ́ lone accent",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_librarys_and_are_remembered(spark, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = token_counts.read_tokenizer(spark, path)
    if name.endswith(".model"):
        import sentencepiece

        count = lambda text: len(sentencepiece.SentencePieceProcessor(model_file=path).encode(text))
    else:
        import tokenizers

        count = lambda text: len(tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, digest string")
    want = {k: (len((t or "").encode()), n := count(t or ""), n > 2048) for k, t in enumerate(TEXTS)}
    cache = str(tmp_path / "counts")
    for part in (docs.limit(4), docs, docs):
        found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(part, tokenizer, cache).collect()}
        assert found == {k: want[k] for k in found} and len(found) == part.count()
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in TEXTS}) - tokenizer.merges_blanks
    assert tokenizer.merges_blanks == (name == "word_bpe_49k.json")


def test_no_documents_have_no_counts(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs, token_counts.read_tokenizer(spark), str(tmp_path / "counts")).count() == 0


def plain_divergence(rows, least, top):
    """The same figures by counting all documents in one place, with whole numbers of any size."""
    counts, documents, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in found]
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        own, common = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            words = [(common[t] - own[s][t], t.encode()) for t in kept if groups[s][t] and own[s][t] > common[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
                out |= {(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("held,top", [(300_000, 50), (20, 3)])
def test_divergences_match_plain_counting(spark, held, top):
    """Also when stripes are spilled after every few documents and more terms qualify than are wanted."""
    r = random.Random(6)
    words = ["the", "The", "é", "Übung", "日本", "x1y", "it's", "[", "A_b", "zz"] + [f"w{c}" for c in "abcdefghijklmnop"]
    rows = [(r.choice(["en", "en", "en", None, "de"]), r.choice(["s1", "s2", "s3", None]), " ".join(r.choices(words, k=r.randrange(30)))) for _ in range(300)]
    rows += [("en", "silent", None), ("fr", "a", "seul"), ("fr", "b", ""), ("en", "s1", "the " * 50_000), *rows[:3]]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "lang string, source string, text string, term int").repartition(5)
    found = source_divergence.source_divergence(docs, least_documents=5, top=top, held_cells=held)
    assert {tuple(x) for x in found.collect()} == plain_divergence(rows, 5, top)
    assert found.count() == len(plain_divergence(rows, 5, top))


def test_shares_are_exact_for_large_counts():
    count, total = 10**13 + 7, 3 * 10**14 + 1
    assert int(source_divergence.shares(np.array([count]), total, 11)[0]) == 1 + 10**9 * (count + 5) // (total + 55)


def test_no_documents_have_no_divergence(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_words_are_counted_apart_only_where_that_is_exact(spark):
    read = lambda name: token_counts.read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], name)).counts_words
    assert [read(name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")] == [True, False, False]
