"""Find benchmark items inside documents by greedy string tiling.

The shingles of five words that a document shares with an item seed common runs.
The longest run is marked first, then the longest of what is left unmarked on
both sides, and so on (Wise's greedy string tiling over rolling hashes).  An
item leaks when the tiles cover enough of its words, in whatever order its
passages stand in the document.

Words are compared in lower case without punctuation.  The benchmark reaches
the tasks in blocks of bounded size.  If there are several, each has its own scan
of the documents and is let go before the next is sent, so neither the tasks nor
the driver program ever hold the whole benchmark.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.frames import in_slices, stored, unused
from podium.llm.words import SHINGLE_WORDS, shingles, word_hashes

COVERAGE = 0.5
BLOCK_CHARS = 16_000_000
_PAIRS = 1 << 20
LEAK = "item_id bigint, coverage double, words int"


@dataclass
class BenchmarkBlock:
    """Items laid end to end: every shingle at its spot, and the spots in the order of their hashes."""

    ids: list[int]
    lengths: np.ndarray
    tiles: np.ndarray
    item: np.ndarray
    place: np.ndarray
    order: np.ndarray
    seeds: np.ndarray
    likely: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> "BenchmarkBlock":
        words = [word_hashes(text, punctuation=False) for _, text in rows]
        own = [shingles(w) if len(w) >= SHINGLE_WORDS else w[:0] for w in words]
        tiles = np.concatenate([*own, np.empty(0, np.uint64)])
        order = np.argsort(tiles, kind="stable")
        item = np.repeat(np.arange(len(rows)), np.array([len(t) for t in own], np.int64))
        place = np.concatenate([*[np.arange(len(t)) for t in own], np.empty(0, np.int64)]).astype(np.int64)
        likely = np.zeros(1 << 20, bool)
        likely[(tiles >> np.uint64(44)).astype(np.int64)] = True
        lengths = np.array([len(w) for w in words], np.int64)
        return cls([i for i, _ in rows], lengths, tiles, item, place, order, tiles[order], likely)

    def leaks(self, text: str | None, coverage: float) -> list[dict]:
        """The items whose words the tiles shared with `text` cover enough."""
        words = word_hashes(text, punctuation=False)
        if len(words) < SHINGLE_WORDS or not len(self.tiles):
            return []
        at, spot, seeds = self.runs(shingles(words))
        item, found = self.item[spot], []
        for k in np.unique(item):
            mine = item == k
            starts, place, sizes = at[mine], self.place[spot[mine]], seeds[mine] + SHINGLE_WORDS - 1
            if _reached(place, sizes, self.lengths[k]) < coverage * self.lengths[k]:
                continue
            covered = tiled_words(starts, place, sizes)
            if covered >= coverage * self.lengths[k]:
                found.append({"item_id": self.ids[k], "coverage": covered / int(self.lengths[k]), "words": covered})
        return found

    def runs(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The longest runs of equal shingles: start in the document, start among all spots, and length.

        Equal places are looked at a bounded number at a time and only the ends
        of runs are kept, so a text that repeats one word costs no more room
        than its runs.
        """
        at = np.flatnonzero(self.likely[(own >> np.uint64(44)).astype(np.int64)])
        first = np.searchsorted(self.seeds, own[at], "left")
        hits = np.searchsorted(self.seeds, own[at], "right") - first
        at, first, hits = at[hits > 0], first[hits > 0], hits[hits > 0]
        sums, starts, ends, begin = np.cumsum(hits), [], [], 0
        while begin < len(at):
            done = sums[begin] - hits[begin]
            end = max(begin + 1, int(np.searchsorted(sums, done + _PAIRS, "right")))
            n = hits[begin:end]
            i = np.repeat(at[begin:end], n)
            spot = self.order[np.repeat(first[begin:end] - (sums[begin:end] - n - done), n) + np.arange(len(i))]
            opens = (i == 0) | (self.place[spot] == 0) | (own[i - 1] != self.tiles[spot - 1])
            after = np.minimum(spot + 1, len(self.tiles) - 1)
            closes = (i == len(own) - 1) | (self.place[after] == 0) | (after == spot) | (own[(i + 1) % len(own)] != self.tiles[after])
            starts.append((i[opens], spot[opens]))
            ends.append((i[closes], spot[closes]))
            begin = end
        if not starts:
            return at, at, at
        # On a diagonal, runs follow one another, so the n-th start belongs to the n-th end.
        (i, spot), (last, last_spot) = (map(np.concatenate, zip(*side)) for side in (starts, ends))
        opened, closed = np.lexsort((i, i - spot)), np.lexsort((last, last - last_spot))
        return i[opened], spot[opened], last[closed] - i[opened] + 1


def _reached(place: np.ndarray, sizes: np.ndarray, length: int) -> int:
    """How many of an item's words lie in any run."""
    edges = np.bincount(place, minlength=length + 1) - np.bincount(place + sizes, minlength=length + 1)
    return int((np.cumsum(edges) > 0).sum())


def tiled_words(at: np.ndarray, place: np.ndarray, sizes: np.ndarray, least: int = SHINGLE_WORDS) -> int:
    """Words covered by greedy tiles, given the longest common runs.

    A run starts at word `at` of the document and `place` of the item.  The
    longest run is marked first, and a run that meets marked words is cut down
    to what is still free and queued again.  Ties go to the earlier place.
    """
    start = int(at.min())
    taken = np.zeros(int((at + sizes).max()) - start, bool)
    covered = np.zeros(int((place + sizes).max()), bool)
    order = np.lexsort((at, place, -sizes))
    whole = zip((-sizes[order]).tolist(), place[order].tolist(), (at[order] - start).tolist())
    cut: list[tuple[int, int, int]] = []
    following = next(whole, None)
    while following or cut:
        if cut and (following is None or cut[0] < following):
            n, j, i = heapq.heappop(cut)
        else:
            (n, j, i), following = following, next(whole, None)
        marked = taken[i:i - n] | covered[j:j - n]
        if not marked.any():
            taken[i:i - n] = covered[j:j - n] = True
            if covered.all():
                break
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([True], marked, [True]))))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= least:
                heapq.heappush(cut, (a - b, j + a, i + a))
    return int(covered.sum())


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_chars: int):
    rows, size = [], 0
    for row in benchmark.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).toLocalIterator():
        rows.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= block_chars:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def benchmark_leaks(
    text: str,
    benchmark: DataFrame,
    coverage: float = COVERAGE,
    item_id: str = "item_id",
    item_text: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> Iterator[tuple[Column, bool]]:
    """For each block of the benchmark: a column, and whether this is the only block.

    The column is an array of (item_id, coverage, words) of the items that leak
    into `text`.  One of several blocks can be used only until the next is asked for.

    Covers the whole text.  A null or empty text, and an item of fewer than five
    words, match nothing; repeated items are reported once per row of the
    benchmark.  An empty benchmark gives empty arrays.
    """
    context = benchmark.sparkSession.sparkContext

    def scan(shared) -> Column:
        @F.arrow_udf(f"array<struct<{LEAK.replace(' ', ':').replace(',:', ',')}>>")
        def leaks(texts: pa.Array) -> pa.Array:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("words", pa.int32())]))
            return in_slices(texts, lambda some: pa.array([shared.value.leaks(t.as_py(), coverage) for t in some], kind))

        return leaks(F.col(text))

    blocks = _blocks(benchmark, item_id, item_text, block_chars)
    rows, only = next(blocks, []), True
    while rows is not None:
        following = next(blocks, None)
        only = only and following is None
        shared = context.broadcast(BenchmarkBlock.of(rows))
        yield scan(shared), only
        if not only:
            shared.destroy()
        rows = following


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, coverage, words."""
    parts = []
    for leaks, only in benchmark_leaks(text, benchmark, **options):
        found = docs.select(F.col(doc_id).alias("doc_id"), F.explode(leaks).alias("leak")).select("doc_id", "leak.*")
        parts.append(found if only else stored(found, "leaks"))
    return reduce(DataFrame.union, parts)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    digest, parts = unused(docs, "digest"), []
    digests = docs.withColumn(digest, F.sha2(F.col(text).cast("binary"), 256))
    for leaks, only in benchmark_leaks(text, benchmark, **options):
        if only:
            return docs.where(F.size(leaks) == 0)
        parts.append(stored(digests.where(F.size(leaks) > 0).select(digest).distinct(), "leaked"))
    return digests.join(reduce(DataFrame.union, parts), digest, "left_anti").drop(digest)
