"""Operations on single texts: leaks, tokens, pages, personal data, chat windows, urls."""

import os
import random
import re

import pytest
import tiktoken

from podium.llm import byte_bpe, chat_windows, decontamination, host_reputation, html_text, personal_data


def test_leaks_are_found_in_any_order_and_clean_texts_left_alone(spark):
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    items = [[word() for _ in range(40)] for _ in range(4)]
    filler = lambda n: " ".join(word() for _ in range(n))
    texts = {
        0: filler(50) + " " + " ".join(items[0]).upper() + "! " + filler(9),
        1: " ".join([*items[1][20:], filler(7), *items[1][:20]]),
        2: filler(300),
        3: " ".join(items[2][:12]) + filler(30),  # under half of the item
        4: None, 5: "", 6: " ".join(items[3]) * 50,
        7: " ".join(items[0][:5]) + " " + " ".join(items[0][:5]),
    }
    docs = spark.createDataFrame([(k, t, 0.5) for k, t in texts.items()], "doc_id long, text string, coverage double")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(8, None), (9, "a b")], "item_id long, text string")
    for block_chars in (10**7, 1):
        found = decontamination.find_leaks(docs, benchmark, block_chars=block_chars).collect()
        assert sorted((f.doc_id, f.item_id) for f in found) == [(0, 0), (1, 1), (6, 3)]
    assert {r.doc_id for r in decontamination.drop_leaked(docs, benchmark).collect()} == {2, 3, 4, 5, 7}
    assert decontamination.drop_leaked(docs, benchmark.limit(0)).count() == len(texts)


def test_a_benchmark_of_many_blocks_is_never_held_whole(spark):
    items = [" ".join(f"{side}{k}" for k in range(9)) for side in "abc"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*items, items[0], None, "free of them"])], "doc_id long, text string, digest string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark, block_chars=1)
    kept = decontamination.drop_leaked(docs, benchmark, block_chars=1)
    assert sorted((f.doc_id, f.item_id) for f in found.collect()) == [(0, 0), (1, 1), (2, 2), (3, 0)]
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {4, 5}
    for result in (found, kept):
        assert "leaks(" not in result._jdf.queryExecution().executedPlan().toString()


def tiled_by_hand(text, item):
    """Greedy string tiling by its definition: mark the longest common run of unmarked words, again and again."""
    taken, covered = set(), set()
    while True:
        best = (0, 0, 0)
        for j in range(len(item)):
            for i in range(len(text)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] and i + n not in taken and j + n not in covered:
                    n += 1
                best = min(best, (-n, j, i))
        n, j, i = best
        if n > -5:
            return len(covered)
        taken.update(range(i, i - n))
        covered.update(range(j, j - n))


@pytest.mark.parametrize("pairs", [1, 1 << 20])
def test_tiles_match_their_definition(monkeypatch, pairs):
    monkeypatch.setattr(decontamination, "_PAIRS", pairs)
    r = random.Random(4)
    for _ in range(150):
        letters = "abcdefgh"[:r.choice((1, 2, 3, 8))]
        item, text = ([r.choice(letters) for _ in range(r.choice((4, 6, 25)))] for _ in range(2))
        text += r.choice(([], item, item[12:] + item[:12]))
        found = decontamination.BenchmarkBlock.of([(0, "b c"), (1, " ".join(item))]).leaks(" ".join(text), 0.01)
        assert sum(f["words"] for f in found) == tiled_by_hand(text, item)


def test_a_long_text_of_one_word_takes_little_memory():
    import tracemalloc

    block = decontamination.BenchmarkBlock.of([(1, "again " * 200)])
    tracemalloc.start()
    assert block.leaks("again " * 100_000, 0.5) == [{"item_id": 1, "coverage": 1.0, "words": 200}]
    assert tracemalloc.get_traced_memory()[1] < 250e6  # all 20 million equal places would take over 300 MB
    tracemalloc.stop()


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark)


def odd_texts():
    r = random.Random(4)
    pieces = ["a", "the", " ", "  ", "\n", "\t ", "-", "=", "é", "日本", "🙂", "0", "'s", "'", "<|endoftext|>", "\x00", "\xa0"]
    return ["".join(r.choice(pieces) for _ in range(r.randint(0, 40))) * r.choice((1, 1, 9)) for _ in range(400)] + ["ab" * 4000, "-" * 3001, " " * 2000 + "x", ""]


def test_texts_are_encoded_once_for_ids_and_decoding(spark, ranks):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    ids = docs.withColumn("ids", byte_bpe.encode_column("text", ranks))
    both = ids.withColumn("back", byte_bpe.decode_column("ids", ranks))
    assert both._jdf.queryExecution().executedPlan().toString().count("[encode(") == 1
    assert "decode(encode(" not in both._jdf.queryExecution().executedPlan().toString()


def test_lists_without_ids_decode_to_nothing(spark, ranks):
    lists = spark.createDataFrame([(1, [1, 2]), (2, None), (3, []), (4, [5])], "n int, ids array<int>").coalesce(1)
    rows = lists.select("n", byte_bpe.decode_column("ids", ranks).alias("text")).orderBy("n").collect()
    token = {rank: word for word, rank in ranks.items()}
    assert [r.text and bytes(r.text) for r in rows] == [token[1] + token[2], None, b"", token[5]]


def test_tokens_equal_the_reference_encoder_and_decode_to_the_text(spark, ranks, monkeypatch):
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.TextEncoder(ranks)
    texts = odd_texts()
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    ids = docs.withColumn("ids", byte_bpe.encode_column("text", ranks)).withColumn("back", byte_bpe.decode_column("ids", ranks))
    for row in ids.collect():
        assert row.ids == expected.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")
    monkeypatch.setattr(byte_bpe, "_LONG", 7)  # texts cut into many slices
    for text in texts:
        assert memoryview(encoder.ids(text)).cast("i").tolist() == expected.encode_ordinary(text)


def test_white_space_before_a_space_stays_in_one_match(ranks):
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.TextEncoder(ranks)
    for text in ("one \u00a0 \u00a0 two", "one\n two", "one \t \u2003 two", "\u3000 one"):
        assert memoryview(encoder.ids(text)).cast("i").tolist() == expected.encode_ordinary(text)


def test_every_token_encodes_to_itself(ranks):
    encoder = byte_bpe.Encoder(ranks)
    assert all(encoder.merged(token) == (rank,) for token, rank in ranks.items())


def test_main_text(spark):
    # Made-up page with furniture of several kinds around a short article.
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Menu</a></nav><div class="cookie-banner">We use cookies</div>
    <article><h1>Title &amp; more</h1><script>var x="</p>"</script><p>First&nbsp;line<br>next   <b>bo</b>ld</p><p>Ok.</p><!-- <p>no</p> -->
    <div id="comments"><p>A reader's long comment about this fine article, with many words in it.</p></div></article>
    <aside>More</aside><form><input><label>Mail</label></form><footer>&copy; me</footer></body></html>"""
    pages = spark.createDataFrame([(page,), (None,), ("",), ("<article><p>open <b>end",)], "html string")
    assert [r[0] for r in pages.select(html_text.main_text_column("html")).collect()] == ["Title & more First line next bold Ok.", "", "", "open end"]


def test_rule_spans_match_plain_patterns():
    def plain(text):
        out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        for kind, pattern, least, most in (("card", r"[0-9]([ -]?[0-9])+", 14, 19), ("phone", r"\+[0-9][ ().0-9-]+[0-9]", 10, 15)):
            for m in re.finditer(pattern, text):
                digits = re.sub(r"\D", "", m[0])
                if least <= len(digits) <= most and (kind == "phone" or personal_data.luhn(digits)):
                    out.append((kind, *m.span()))
        return sorted(out, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))

    r = random.Random(6)
    pieces = ["1", "55", "0", "300", ".", ".", "-", " ", "+", "@", "a", "b_", "(", ")", "é", "4111 1111 1111 1111", "x@y.zz"]
    for _ in range(4000):
        text = "".join(r.choice(pieces) for _ in range(r.randint(1, 24)))
        assert personal_data.rule_spans(text) == plain(text)


def test_personal_data_is_masked_and_other_numbers_stay(spark):
    # Made-up numbers; the card number has a wrong check digit.
    texts = ["pay 4111 1111 1111 1112 now", "call 555-123-4567.", "in 1999, version 4.0, 12:30", "a.b@c.org +1 (017) 555-7713", None, ""]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(personal_data.masked_column("text")).collect()]
    assert got == ["pay [card] now", "call [phone].", "in 1999, version 4.0, 12:30", "[email] [phone]", None, ""]


def test_held_out_accuracy_of_span_labels():
    examples = personal_data.training_examples(2000)[700:]
    right = sum(personal_data.best_spans(tokens, personal_data.trained_weights()) == gold for tokens, gold in examples)
    assert right / len(examples) > 0.95


@pytest.mark.parametrize("budget", [40, 2048])
def test_chat_windows_keep_every_turn_once(spark, budget):
    r = random.Random(8)
    # Made-up turns, some with the template's own marks.
    piece = lambda: " ".join(r.choice(("yes", "no", "### user", "</turn>", "\\", "\\n", "\n")) for _ in range(r.randint(0, 12)))
    turns = [(c, t, "system" if t == 0 and c % 2 else r.choice(("user", "assistant")), piece()) for c in range(6) for t in range(r.randint(1, 30))]
    turns += [(50, 1, None, None), (None, 1, "assistant", "lost"), (50, None, "assistant", "first")]
    windows = chat_windows.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget, 10).collect()
    for conv in {t[0] for t in turns}:
        mine = sorted((w for w in windows if w.conv_id == conv), key=lambda w: w.start)
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1]))
        read = [chat_windows.read_turns(w.text) for w in mine]
        assert [(a, b) for w, part in zip(mine, read) for a, b, *_ in part[w.repeated:]] == [(t[2] or "", t[3] or "") for t in own]
        said = [chat_windows.unescaped(w.text[s.start:s.end]) for w in mine for s in w.loss]
        assert said == [t[3] or "" for t in own if t[2] == "assistant"]
        for w, part in zip(mine, read):
            assert w.tokens <= budget or len(part) - w.repeated == 1
            if own[0][2] == "system":
                assert part[0][0] == "system"


def test_url_rules_and_reputation(spark):
    # Made-up hosts: one with many bad pages, one with a single bad page, one good.
    outcomes = [("bad.example.org", True)] * 60 + [("new.example.org", True)] + [("good.example.org", False)] * 200 + [("bad.example.org", None)]
    urls = ["http://BAD.example.org/x", "http://new.example.org?q=/fr/", "https://a.fr.org/fr/1#/", "http://x.net", "http://x.net/", None, "nothing", "s://org/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("block", "net", "/"), ("allow", "org", "/fr/")]
    found = host_reputation.judge_urls(pages, spark.createDataFrame(outcomes, "host string, bad boolean"), rules)
    assert [(r.host, r.path, r.rule, r.verdict) for r in found.orderBy("page_id").collect()] == [
        ("bad.example.org", "/x", None, "block"), ("new.example.org", "", None, "allow"), ("a.fr.org", "/fr/1", "org/fr/", "allow"),
        ("x.net", "", None, "allow"), ("x.net", "/", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("org", "/fr/", "org/fr/", "allow"),
    ]


def test_sites_under_a_suffix_of_two_labels_have_their_own_domain(spark):
    # Made-up hosts: one site with good pages among many with bad ones.
    counts = {"a.good": (40, 0), "b.good": (40, 0), "new.good": (0, 1)} | {f"www.bad{k}": (0, 20) for k in range(9)}

    def rates(suffix, **options):
        rows = [(f"{host}.{suffix}", bad) for host, n in counts.items() for bad in (False, True) for _ in range(n[bad])]
        found = host_reputation.host_verdicts(spark.createDataFrame(rows, "host string, bad boolean"), **options).collect()
        return {r.host.removesuffix("." + suffix): (round(r.bad_rate, 9), r.verdict) for r in found}

    assert rates("co.uk") == rates("com") == rates("own.example", long_suffixes=["own.example"])
    assert rates("co.uk", long_suffixes=[]) != rates("com")


STORY = "The ferry to the island runs again this week after a long pause for repairs to its engine."
PAGE = "<html><body><nav><a href=/>Home</a> <a href=/n>News</a></nav>{}<footer>All rights reserved by the publisher</footer></body></html>"


@pytest.mark.parametrize(
    "page",
    [
        '<div class="site-content has-sidebar"><article><h1>Ferry</h1><p>{0}</p><p>{0}</p></article></div>',
        '<div class="single no-comments"><article><h1>Ferry</h1><p>{0}</p><p>{0}</p></article></div>',
        '<form id="page"><div><h1>Ferry</h1><p>{0}</p><p>{0}</p></div></form>',
        '<form><main><h1>Ferry</h1><p>{0}</p><p>{0}</p></main></form>',
        '<article><section id="social-policy"><h1>Ferry</h1><p>{0}</p><p>{0}</p></section></article>',
        '<article><h1>Ferry</h1><p>{0}</p><p>{0}</p></article><ol class="commentlist"><li><article class="comment-body"><p>I took this ferry with my children last summer and we liked it a lot.</p></article></li></ol>',
        '<article><h1>Ferry</h1><p>{0}</p><p>{0}</p><div id="disqus_thread"><p>I took this ferry with my children last summer and we liked it a lot.</p></div></article>',
        '<div><h1>Ferry</h1><p>{0}</p><p>{0}</p></div><form><p>Write your address here to get our letter every week</p></form>',
    ],
)
def test_wrappers_do_not_decide_for_the_article_inside(page):
    """Made-up pages whose wrappers, forms and comments have misleading or unusual names."""
    assert html_text.main_text(PAGE.format(page.format(STORY))) == f"Ferry {STORY} {STORY}"
