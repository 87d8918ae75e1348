"""Byte-level BPE as a reduction over a tree of text halves.

A piece of text is encoded by halves: each half on its own, then the two token
lists are joined.  A join looks only at the border.  It re-encodes a window of a
few tokens from either side and widens it until the tokens next to the window
provably stay as they are.  The proof rests on one fact: a token list is the
encoding of its text exactly if every two neighbouring tokens are the encoding
of theirs.  No merge can then cross a border, because merges left and right of it
run in the same order with or without the rest of the text.

Joining is associative, so any split of a text gives the same tokens, and so is
concatenation, which makes decoding a single join of the tokens' bytes.

The ranks are read once by the driver program and broadcast; a vocabulary file
has a fixed, small size.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from podium.llm.frames import in_slices

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LEAF = 6
_SHORT = 96
_NONE = 1 << 40
_REMEMBERED = 120_000
_LONG = 1 << 20
_SPLIT = regex.compile(PATTERN)
_BORDER = regex.compile(r"(?<=\S) (?=\S)")
_SPACED = re.compile(r" (?<=\s )")


def read_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ranks from a `.tiktoken` file (default: in TOKENIZER_DIR)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    if "://" in path:
        lines = [r.value for r in spark.read.text(path).collect()]
    else:
        with open(path) as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


class Encoder:
    """Encodes pieces of text, remembering short windows and token borders."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._borders: dict[tuple[int, int], bool] = {}
        self._windows: dict[bytes, tuple[int, ...]] = {}

    def merged(self, data: bytes) -> tuple[int, ...]:
        """The encoding of a window: merge the lowest-ranked pair, leftmost first."""
        if len(data) > _SHORT:
            return self._merged_long(data)
        if (known := self._windows.get(data)) is not None:
            return known
        out = self._merged_short(data)
        if len(data) <= 2 * _LEAF:
            if len(self._windows) >= _REMEMBERED:
                self._windows.clear()
            self._windows[data] = out
        return out

    def _merged_short(self, data: bytes) -> tuple[int, ...]:
        rank = self.ranks.get
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [rank(data[i:i + 2], _NONE) for i in range(len(data) - 1)]
        while pairs and (least := min(pairs)) < _NONE:
            i = pairs.index(least)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], _NONE)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], _NONE)
        return tuple([self.ranks[p] for p in parts])

    def _merged_long(self, data: bytes) -> tuple[int, ...]:
        ranks = self.ranks
        parts: list[bytes | None] = [data[i:i + 1] for i in range(len(data))]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue = [(ranks[pair], i, pair) for i in range(len(data) - 1) if (pair := data[i:i + 2]) in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            if parts[i] is None or (j := after[i]) >= len(parts) or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j] = pair, None
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
                if (longer := pair + parts[k]) in ranks:
                    heapq.heappush(queue, (ranks[longer], i, longer))
            if (h := before[i]) >= 0 and (longer := parts[h] + pair) in ranks:
                heapq.heappush(queue, (ranks[longer], h, longer))
        return tuple(ranks[p] for p in parts if p is not None)

    def settled(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are the encoding of their text."""
        known = self._borders.get((left, right))
        if known is None:
            if len(self._borders) >= _REMEMBERED:
                self._borders.clear()
            known = self.merged(self.tokens[left] + self.tokens[right]) == (left, right)
            self._borders[left, right] = known
        return known

    def joined(self, a: tuple[int, ...], b: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two neighbouring texts from the encodings of each."""
        if not a or not b or self.settled(a[-1], b[0]):
            return a + b
        i = j = 1
        while True:
            window = self.merged(self.decode(a[-i:] + b[:j]))
            left = i == len(a) or self.settled(a[-i - 1], window[0])
            right = j == len(b) or self.settled(window[-1], b[j])
            if left and right:
                return a[:-i] + window + b[j:]
            i = i if left else min(len(a), 2 * i)
            j = j if right else min(len(b), 2 * j)

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """The encoding of one piece of text."""
        rank = self.ranks.get(piece)
        return self._by_halves(piece) if rank is None else (rank,)

    def _by_halves(self, piece: bytes) -> tuple[int, ...]:
        """The encoding of a piece from those of its halves; the tree's leaves are merged directly."""
        if len(piece) <= _LEAF:
            return self.merged(piece)
        middle = len(piece) // 2
        return self.joined(self._by_halves(piece[:middle]), self._by_halves(piece[middle:]))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Remembering(dict):
    """Values computed once for each short text and kept for the texts seen lately.

    When it is full, the entries become the older half, and those used again
    move back.  Frequent texts so outlast the many that occur once.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self._compute, self._older = compute, {}

    def __missing__(self, text: str) -> bytes:
        if (value := self._older.get(text)) is None:
            value = self._compute(text)
            if len(text) > _SHORT:
                return value
        if len(self) >= _REMEMBERED:
            self._older = dict(self)
            self.clear()
        self[text] = value
        return value


class TextEncoder:
    """Encodes whole texts, each match of `PATTERN` on its own."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoder = Encoder(ranks)
        tokens = self.encoder.tokens
        self.by_id = pa.array([tokens.get(i) for i in range(max(tokens, default=-1) + 1)], pa.large_binary())
        self._matches = _Remembering(self._match)
        self._words = _Remembering(lambda word: self._split(" " + word))

    def _match(self, match: str) -> bytes:
        return array("i", self.encoder.encode(match.encode("utf-8", "replace"))).tobytes()

    def _split(self, text: str) -> bytes:
        return b"".join(map(self._matches.__getitem__, _SPLIT.findall(text)))

    def ids(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers, worked off in slices if it is long."""
        out, at = [], 0
        while at < len(text):
            border = _BORDER.search(text, at + _LONG) if at + _LONG < len(text) else None
            end = border.start() if border else len(text)
            out.append(self._slice(text[at:end]))
            at = end
        return b"".join(out)

    def _slice(self, text: str) -> bytes:
        if _SPACED.search(text):
            return self._split(text)
        # Only white space before a space can share a match with it.  Without any, each
        # space opens a match, and the words between can be split and remembered one by one.
        first, *words = text.split(" ")
        return b"".join([self._split(first), *map(self._words.__getitem__, words)])


def _own_encoder(ranks: dict[bytes, int]) -> Callable[[], TextEncoder]:
    """Gives each task one encoder, made at its first use and gone with the task, as workers live on."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)
    held: list[TextEncoder] = []

    def encoder() -> TextEncoder:
        if not held:
            held.append(TextEncoder(shared.value))
        return held[0]

    return encoder


def _encoded(encoder: TextEncoder, texts: pa.Array) -> pa.Array:
    """The ids of each text; none for a null."""
    out = [encoder.ids(text.as_py() or "") for text in texts]
    ends = np.cumsum([0, *(len(x) // 4 for x in out)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(out), np.int32)))


def _decoded(encoder: TextEncoder, lists: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for; null for a null."""
    # Taking tokens by id lays their bytes end to end; a list's text is one stretch of them.
    tokens = encoder.by_id.take(lists.flatten())
    token_starts = np.frombuffer(tokens.buffers()[1], np.int64, len(tokens) + 1, 8 * tokens.offset)
    list_ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    starts = token_starts[np.concatenate(([0], list_ends))].astype(np.int32)
    missing = None if not lists.null_count else pc.is_valid(lists).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(lists), [missing, pa.py_buffer(starts), tokens.buffers()[2]])


def encode_column(text: str, ranks: dict[bytes, int]) -> Column:
    """Column: the ids of a whole text, each match of `PATTERN` encoded on its own.

    A null or empty text has no ids.  Strings that look like control tokens
    are ordinary text.
    """
    encoder = _own_encoder(ranks)

    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(encoder(), texts)

    return F.arrow_udf(encode, "array<int>")(F.col(text))


def decode_column(ids: str, ranks: dict[bytes, int]) -> Column:
    """Column: the bytes that a list of ids stands for (null for a null list)."""
    encoder = _own_encoder(ranks)
    # Spark would run the encoder a second time inside a call made directly on its result.
    held = F.when(F.col(ids).isNotNull(), F.col(ids))
    return F.arrow_udf(lambda lists: _decoded(encoder(), lists), "binary")(held)


def round_trip_column(text: str, ranks: dict[bytes, int]) -> Column:
    """Column: a text's `ids`, and the bytes `decoded` from them, by one encoder in each task."""
    encoder = _own_encoder(ranks)

    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(encoder(), texts)
        return pa.StructArray.from_arrays([ids, _decoded(encoder(), ids)], ["ids", "decoded"])

    return F.arrow_udf(lambda texts: in_slices(texts, both), "struct<ids:array<int>,decoded:binary>")(F.col(text))


def checked_ids_column(text: str, ranks: dict[bytes, int]) -> Column:
    """Column: a text's `ids`, and whether they decode to the `whole` text (a null text is empty)."""
    encoder = _own_encoder(ranks)

    def checked(texts: pa.Array) -> pa.Array:
        ids = _encoded(encoder(), texts)
        whole = pc.equal(_decoded(encoder(), ids), pc.fill_null(texts, "").cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, whole], ["ids", "whole"])

    return F.arrow_udf(lambda texts: in_slices(texts, checked), "struct<ids:array<int>,whole:boolean>")(F.col(text))
