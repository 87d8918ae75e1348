"""Hashed words and shingles of whole texts, computed with numpy inside tasks.

A text is lower-cased and cut into words; each word becomes a 64-bit hash, and
n neighbouring words become one shingle hash.  Everything is vectorised over
the bytes of a text, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_SLICE = 1 << 20
_BLANKS = b" \t\n\r\x0b\x0c"
_MASK = (1 << 64) - 1


def _constants(n: int, seed: int) -> np.ndarray:
    """n fixed odd 64-bit numbers (splitmix64)."""
    out, x = [], seed
    for _ in range(n):
        x = (x + 0x9E3779B97F4A7C15) & _MASK
        z = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & _MASK
        z = ((z ^ (z >> 27)) * 0x94D049BB133111EB) & _MASK
        out.append((z ^ (z >> 31)) | 1)
    return np.array(out, np.uint64)


_BYTE = _constants(256, 1)
_PLACE = _constants(64, 2)


def _byte_values(separators: bytes) -> np.ndarray:
    values = _BYTE.copy()
    values[list(separators)] = 0
    return values


_ANY_BLANK = _byte_values(_BLANKS)
_LETTERS_ONLY = _byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))
_powers = np.array([1], np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        size = max(n, 64, 2 * len(_powers))
        steps = np.full(size, 0x5851F42D4C957F2D, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _hash_slice(data: bytes, values: np.ndarray) -> np.ndarray:
    v = values[np.frombuffer(data, np.uint8)]
    inside = v != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(inside) and inside[0]:
        starts = np.concatenate(([0], starts))
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(v))
    offset = np.arange(starts[0], len(v)) - np.repeat(starts, lengths)
    # Separators after a word weigh 0, so only the word's bytes count.
    return mix(np.add.reduceat(v[starts[0]:] * _powers_to(int(lengths.max()))[offset], starts - starts[0]))


def word_hashes(text: str | None, punctuation: bool = True) -> np.ndarray:
    """One 64-bit hash per word of `text`, in order; a null text has none.

    Words are separated by ASCII white space or, without `punctuation`, by any
    ASCII character that is neither letter nor digit.  Long texts are worked
    off in slices cut at white space, so memory follows the slice.
    """
    data = (text or "").lower().encode("utf-8", "replace")
    values = _ANY_BLANK if punctuation else _LETTERS_ONLY
    if len(data) <= _SLICE:
        return _hash_slice(data, values)
    parts, at = [], 0
    while at < len(data):
        end = at + _SLICE
        while end < len(data) and data[end] not in _BLANKS:
            end += 1
        parts.append(_hash_slice(data[at:end], values))
        at = end
    return np.concatenate(parts)


def shingles(words: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of every n neighbouring words, in order.

    A text of fewer than n words is one shingle of all its words; a text
    without words has none.
    """
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total += words[k:len(words) - n + 1 + k] * _PLACE[k]
    return mix(total)
