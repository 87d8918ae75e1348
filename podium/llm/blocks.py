"""Comparing two blocks of rows inside one task."""

from __future__ import annotations

import numpy as np

_COLUMNS = 4096


def common_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each set of `a` shares with each set of `b`.

    Values held by one side only are dropped first; the rest is multiplied as
    0/1 matrices, a few thousand columns at a time, so memory is bounded.
    """
    out = np.zeros((len(a), len(b)), np.float32)
    flat_a, flat_b = np.concatenate(a), np.concatenate(b)
    if not len(flat_a) or not len(flat_b):
        return out
    values, where = np.unique(np.concatenate([flat_a, flat_b]), return_inverse=True)
    where_a, where_b = where[:len(flat_a)], where[len(flat_a):]
    shared = (np.bincount(where_a, minlength=len(values)) > 0) & (np.bincount(where_b, minlength=len(values)) > 0)
    column = np.cumsum(shared) - 1
    keep_a, keep_b = shared[where_a], shared[where_b]
    row_a = np.repeat(np.arange(len(a)), [len(x) for x in a])[keep_a]
    row_b = np.repeat(np.arange(len(b)), [len(x) for x in b])[keep_b]
    col_a, col_b = column[where_a[keep_a]], column[where_b[keep_b]]
    for at in range(0, int(shared.sum()), _COLUMNS):
        width = min(_COLUMNS, int(shared.sum()) - at)
        sides = []
        for rows, row, col in ((len(a), row_a, col_a), (len(b), row_b, col_b)):
            inside = (col >= at) & (col < at + width)
            dense = np.zeros((rows, width), np.float32)
            dense[row[inside], col[inside] - at] = 1
            sides.append(dense)
        out += sides[0] @ sides[1].T
    return out


def local_roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest number reachable over `linked`, for each row and column.

    `left` numbers the rows and `right` the columns.  Linking every node with
    its root keeps a block's components in as many links as it has nodes.
    """
    most = np.iinfo(np.int64).max
    while True:
        right_now = np.minimum(right, np.where(linked, left[:, None], most).min(0, initial=most))
        left_now = np.minimum(left, np.where(linked, right_now[None, :], most).min(1, initial=most))
        if (left_now == left).all() and (right_now == right).all():
            return left, right
        left, right = left_now, right_now
