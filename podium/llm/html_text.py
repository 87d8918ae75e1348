"""Extract a page's main text from flat text blocks.

A page becomes a flat list of text blocks.  Each is described by its word count
and link density, those of its two neighbours, and whether it stands in an
article or in page furniture (Kohlschuetter et al., "Boilerplate Detection using
Shallow Text Features").  A decision tree, trained on the small labelled pages
below, says which blocks are main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|svg|textarea|select|iframe|title)\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[/!?a-zA-Z][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
FURNITURE_TAGS = frozenset("nav footer aside menu dialog button".split())
# Words of class, id and role attributes that name page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer discussion disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted promotion related "
    "reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_NAMES = frozenset("comment comments discussion disqus reply replies respond".split())
# Words that say what kind of box it is, and not what is in it.
_BOXES = frozenset(
    "area articles bar block body box button buttons container content form group holder inner item items link links list "
    "outer panel posts row section slot stories text thread unit wrap wrapper".split()
)
# A name that begins so tells what the page has or lacks elsewhere.
_MODIFIERS = frozenset("has hide is no show with without".split())


def furniture_name(names: str) -> str | None:
    """The word by which a class, id or role names page furniture, if it does.

    Each name counts by what it calls its element: the last word that is more than
    a box.  So `comment-list` and `commentlist` hold comments, while
    `social-policy` is a policy and `has-sidebar` an element beside a sidebar.
    """
    for name in names.lower().split():
        words = _WORD.findall(name)
        if not words or words[0] in _MODIFIERS:
            continue
        while len(words) > 1 and words[-1] in _BOXES:
            words.pop()
        if words[-1].startswith("comment"):
            return "comments"
        if words[-1] in FURNITURE_NAMES:
            return words[-1]
    return None


@dataclass
class Block:
    """One run of text between block-level tags."""

    text: str
    words: int
    linked: float
    article: bool
    furniture: bool
    heading: bool
    keep: bool
    form: int


def blocks(page: str | None) -> list[Block]:
    """The page's text blocks in order, with white space runs as one space."""
    page = page or ""
    out: list[Block] = []
    # tag, in article, in furniture, marked to keep, in comments, number of its form
    stack: list[tuple[str, bool, bool, bool, bool, int]] = []
    nowhere = ("", False, False, False, False, 0)
    forms = 0
    text: list[str] = []
    linked: list[str] = []
    state = {"link": 0, "heading": False}

    def flush() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            words = len(joined.split())
            share = min(1.0, len(" ".join(html.unescape("".join(linked)).split()).split()) / words)
            _, article, furniture, keep, _, form = stack[-1] if stack else nowhere
            out.append(Block(joined, words, share, article, furniture, state["heading"], keep, form))
        text.clear()
        linked.clear()

    def say(piece: str) -> None:
        text.append(piece)
        if state["link"]:
            linked.append(piece)

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            say(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        closing = bool(token[2])
        if tag == "a":
            state["link"] = 0 if closing else 1
            if closing:
                linked.append(" ")
        if tag in INLINE:
            continue
        flush()
        if tag in EMPTY:
            continue
        state["heading"] = not closing and len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
        if closing:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        _, article, furniture, keep, comments, form = stack[-1] if stack else nowhere
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack and stack[-1][0] == tag:
            stack.pop()  # these end where the next one begins
            _, article, furniture, keep, comments, form = stack[-1] if stack else nowhere
        names = " ".join(m[1] or m[2] or m[3] or "" for m in _NAMES.finditer(token[4])) if token[4] else ""
        called = furniture_name(names) if names and tag not in ("html", "body") else None
        comments = comments or called in COMMENT_NAMES
        if tag in ("article", "main") and not comments:
            # Whatever a wrapper is called, an article inside it is one.
            article, furniture = True, False
        else:
            furniture = furniture or called is not None or tag in FURNITURE_TAGS or (tag == "header" and not article)
            article = article or not {"article", "main"}.isdisjoint(_WORD.findall(names.lower()))
        if tag == "form" and not article:
            forms += 1
            form = forms
        elif tag in ("article", "main"):
            form = 0
        stack.append((tag, article, furniture or (tag == "form" and article), keep or "data-keep" in token[4], comments, form))
    if at < len(page):
        say(page[at:])
    flush()
    # A form around most of the page is no form to fill in.
    total, inside = sum(b.words for b in out), Counter()
    for block in out:
        inside[block.form] += block.words
    for block in out:
        block.furniture = block.furniture or (block.form > 0 and 2 * inside[block.form] <= total)
    return out


def features(found: list[Block]) -> np.ndarray:
    """Per block: word count and link density of it and its neighbours, and where it stands."""
    own = np.array([[b.words, b.linked] for b in found], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    before, after = np.vstack([edge, own[:-1]])[:len(own)], np.vstack([own[1:], edge])[:len(own)]
    place = np.array([[b.article, b.furniture, b.heading] for b in found], float).reshape(-1, 3)
    return np.hstack([own, before, after, place])


# Made-up pages for training; elements marked data-keep hold main text.
LABELLED_PAGES = (
    """<body><header><a href=/>Home</a><p>The daily page, news since 1990</p></header><nav><ul><li><a href=/a>World</a><li><a href=/b>Sport</a></ul></nav>
    <main><h1 data-keep>Bridge reopens after repairs</h1><p data-keep>The old bridge over the river opened again on Monday after two years of work by the city.</p>
    <p data-keep>Done.</p><p data-keep>Drivers had to take a <a href=/d>long detour</a> through the northern villages in that time.</p>
    <div class="share"><a href=/s>Share</a> this story with your friends and family today</div><aside><p>Also read what happened in the harbour last night</p></aside></main>
    <footer><p>All rights reserved by the publisher of this page</p></footer></body>""",
    """<body><div id=cookie-notice><p>We use cookies to make this site better for you. Please accept them to go on reading.</p></div>
    <article><h1 data-keep>Soup</h1><p data-keep>Short one.</p><p data-keep>Hot.</p><p data-keep>Red.</p><h2 data-keep>What you need</h2><ul data-keep><li>Two onions</li><li>One carrot</li></ul><p data-keep>Cut everything into small pieces and cook it slowly for an hour.</p>
    <div class=ad>Buy the best pans in the world now, only this week and only here</div><section class="comments"><h3>Comments</h3><p>I cooked this for my family last weekend and everybody liked it very much.</p><p>Nice.</p></section></article>
    <form><p>Write your address to get our letter every week</p><label>Name</label></form></body>""",
    """<body><nav><a href=/>Top</a></nav><article><h1 data-keep>The whole story of the lighthouse keeper and his two daughters</h1><p data-keep>Fog.</p><p data-keep>Rain again.</p><p data-keep><a href=/map>The map</a></p>
    <p data-keep>Then came a storm that nobody on the island had seen the like of before.</p><p data-keep>End.</p></article><div>Top of page</div><div>Imprint</div></body>""",
    """<body><table class="menu"><tr><td><a href=/1>One</a></td><td><a href=/2>Two</a></td></tr></table>
    <div><p data-keep>This page has no article element, only plain paragraphs that run over a full line or more of text.</p>
    <p data-keep>The second paragraph goes on with the same story and is about as long as the one before it.</p></div>
    <div><a href=/x>Earlier stories</a> <a href=/y>Later stories</a></div><div>Imprint</div></body>""",
    """<body><div><a href=/>Start</a> | <a href=/new>New</a> | <a href=/old>Old</a></div><div><h2 data-keep>How the clock works</h2>
    <p data-keep>A weight pulls on a cord, the cord turns a drum, and the drum drives all the wheels of the clock.</p><p data-keep>Every part was made by hand in the same small town more than a hundred years ago.</p></div>
    <div>Page one of two</div><div>Next</div><div>Print</div><div class=sidebar><p>Popular this week: ten clocks that you can build at home with simple tools</p></div><div>Contact</div></body>""",
)


@dataclass
class Node:
    """A yes/no question about one feature, or an answer where `feature` is -1."""

    feature: int
    limit: float = 0.0
    answer: bool = False
    low: "Node | None" = None
    high: "Node | None" = None


def grow(x: np.ndarray, y: np.ndarray, depth: int = 6) -> Node:
    """A decision tree that halves Gini impurity greedily; ties take the first feature."""
    share = y.mean()
    if depth == 0 or share in (0, 1):
        return Node(-1, answer=bool(share >= 0.5))
    best = (len(y) * share * (1 - share), -1, 0.0)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(side.sum() * y[side].mean() * (1 - y[side].mean()) for side in (low, ~low))
            if impurity < best[0] - 1e-12:
                best = (impurity, feature, float(limit))
    if best[1] < 0:
        return Node(-1, answer=bool(share >= 0.5))
    low = x[:, best[1]] <= best[2]
    return Node(best[1], best[2], low=grow(x[low], y[low], depth - 1), high=grow(x[~low], y[~low], depth - 1))


@cache
def trained_tree(pages: tuple[str, ...] = LABELLED_PAGES) -> Node:
    found = [blocks(page) for page in pages]
    return grow(np.vstack([features(f) for f in found]), np.array([b.keep for f in found for b in f], float))


def judge(tree: Node, rows: np.ndarray) -> np.ndarray:
    """The tree's answer for every row."""
    if tree.feature < 0:
        return np.full(len(rows), tree.answer)
    low = rows[:, tree.feature] <= tree.limit
    out = np.empty(len(rows), bool)
    out[low], out[~low] = judge(tree.low, rows[low]), judge(tree.high, rows[~low])
    return out


def main_text(page: str | None, tree: Node | None = None) -> str:
    found = blocks(page)
    keep = judge(tree or trained_tree(), features(found))
    return " ".join(b.text for b, k in zip(found, keep) if k)


def main_text_column(page: str) -> Column:
    """Column: the main text of a whole HTML page, its blocks joined by one space.

    A null or empty page, and one without main text, gives an empty string.
    """
    tree = trained_tree()

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), tree) for p in pages], pa.string())

    return F.arrow_udf(extract, "string")(F.col(page))
