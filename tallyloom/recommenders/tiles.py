"""NumPy kernels scoring blocks of users against each other, and users against items.

Users arrive with their ratings as lists.  A block of query users and a block
of other users are expanded to small dense user x item matrices over the items
of the query users; all pairwise co-rated sums are then matrix products.  See
``neighbors`` for the similarity rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

METHODS = ("cosine", "jaccard", "pearson")
# Cosine over all items, unrated ones counting as zero.
WHOLE_COSINE = "whole_cosine"
EPS = 1e-12
DIGITS = 9
# Users per block; wide item catalogues make for smaller blocks.
QUERY_BLOCK = 500
OTHER_BLOCK = 2000
# Cells per dense matrix (users x items); at most 32 MB of doubles.
CELLS = 4_000_000


class Users(NamedTuple):
    """Users in ascending order, their ratings back to back."""

    ids: np.ndarray
    starts: np.ndarray      # where each user's ratings begin, and the end of the last
    items: np.ndarray
    ratings: np.ndarray
    centered: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Users:
        """From rows of user, items, ratings and centered; one column at a time is copied."""
        ids = rows.column("user").to_numpy()
        order = np.argsort(ids, kind="stable")
        lengths = rows.column("items").combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        begins, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        starts = np.concatenate(([0], np.cumsum(lengths)))
        place = np.repeat(begins - starts[:-1], lengths) + np.arange(starts[-1])
        lists = (rows.column(name).combine_chunks().flatten().to_numpy()[place] for name in ("items", "ratings", "centered"))
        return cls(ids[order], starts, *lists)

    def cells(self, first: int, last: int) -> tuple[np.ndarray, slice]:
        """Row in the block of each rating of some users, and where these ratings are."""
        return np.repeat(np.arange(last - first), np.diff(self.starts[first:last + 1])), slice(self.starts[first], self.starts[last])


class Block(NamedTuple):
    """Dense matrices of some users over some items."""

    ids: np.ndarray
    raw: np.ndarray
    centered: np.ndarray
    mask: np.ndarray
    rated: np.ndarray       # ratings of each user, over all items
    norms: np.ndarray       # length of each user's centred ratings, over all items


def _block(users: Users, first: int, last: int, items: np.ndarray) -> Block:
    row, at = users.cells(first, last)
    place = np.minimum(np.searchsorted(items, users.items[at]), len(items) - 1)
    among = items[place] == users.items[at]
    matrices = []
    for values in (users.ratings[at], users.centered[at], np.ones(len(row))):
        matrix = np.zeros((last - first, len(items)))
        matrix[row[among], place[among]] = values[among]
        matrices.append(matrix)
    norms = np.sqrt(np.bincount(row, users.centered[at] ** 2, last - first))
    return Block(users.ids[first:last], *matrices, np.diff(users.starts[first:last + 1]), norms)


def _scores(method: str, q: Block, t: Block, co: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Similarity of every pair, and which pairs have one."""
    if method == "cosine":
        sxx, syy = (q.centered * q.centered) @ t.mask.T, q.mask @ (t.centered * t.centered).T
        ok = (sxx >= EPS) & (syy >= EPS)
        sxx *= syy
        return (q.centered @ t.centered.T) / np.sqrt(sxx, out=sxx), ok
    if method == "jaccard":
        return co / (q.rated[:, None] + t.rated[None, :] - co), co >= 1
    if method == "pearson":
        sx, sy = q.raw @ t.mask.T, q.mask @ t.raw.T
        vx = (q.raw * q.raw) @ t.mask.T - sx * sx / co
        vy = q.mask @ (t.raw * t.raw).T - sy * sy / co
        ok = (co >= 2) & (vx >= EPS) & (vy >= EPS)
        return (q.raw @ t.raw.T - sx * sy / co) / np.sqrt(vx * vy), ok
    if method == WHOLE_COSINE:
        return (q.centered @ t.centered.T) / (q.norms[:, None] * t.norms[None, :]), co >= 1
    raise ValueError(f"unknown similarity {method!r}")


class Nearest:
    """The ``k`` most similar users of each row, from blocks of users in ascending order.

    Similarities compare after rounding, ties go to the smaller user.  Ties can
    be many: two users with two items in common correlate by 1 or -1.
    """

    def __init__(self, rows: int, k: int) -> None:
        self.rows, self.k = rows, k
        # What a row's next user must exceed: the k-th similarity so far.
        self.floor = np.zeros(rows)
        self.row, self.rounded, self.other, self.co = (np.zeros(0, np.int64) for _ in range(4))
        self.similarity = np.zeros(0)

    def add(self, similarity: np.ndarray, ok: np.ndarray, others: np.ndarray, co: np.ndarray, rows: np.ndarray) -> None:
        """Take in the similarities of some ``rows`` to the next users."""
        i, j = np.nonzero(ok & (similarity > (self.floor[rows] + 0.4 * 10.0 ** -DIGITS)[:, None]))
        if not len(i):
            return
        found = similarity[i, j]
        row = np.concatenate((self.row, rows[i]))
        rounded = np.concatenate((self.rounded, np.floor(found * 10 ** DIGITS + 0.5).astype(np.int64)))
        # Earlier users are smaller ones and stay in front of their equals.
        order = np.argsort((row << 31) - rounded, kind="stable")
        ranked = row[order]
        order = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < self.k]
        self.row, self.rounded = row[order], rounded[order]
        self.other = np.concatenate((self.other, others[j]))[order]
        self.co = np.concatenate((self.co, co[i, j].astype(np.int64)))[order]
        self.similarity = np.concatenate((self.similarity, found))[order]
        ends = np.cumsum(np.bincount(self.row, minlength=self.rows))
        full = np.diff(ends, prepend=0) == self.k
        self.floor[full] = self.rounded[ends[full] - 1] / 10 ** DIGITS


def _pairs(method: str, user: np.ndarray, other: np.ndarray, similarity: np.ndarray, co: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.repeat(method, len(user)), pa.array(user.astype(np.int32)), pa.array(other.astype(np.int32)),
         pa.array(similarity), pa.array(co.astype(np.int64))],
        names=["method", "user", "other", "similarity", "co_rated"])


def _part(block: Block, rows: np.ndarray) -> Block:
    """Only some users of a block."""
    return block if len(rows) == len(block.ids) else Block(*[values[rows] for values in block])


def _comparable(method: str, q: Block) -> np.ndarray:
    """Users who can have a similarity at all: without a deviation over all items there is none over some."""
    if method == "jaccard":
        return np.arange(len(q.ids))
    return np.flatnonzero(q.norms ** 2 >= EPS / 1000)


def similar_users(query: Users, others: Users, methods: Iterable[str], top_k: int | None, exclude_self: bool) -> Iterator[pa.RecordBatch]:
    """Similarities of all pairs of users, or of each query user's ``top_k`` best, a block at a time.

    A query user whose ``top_k`` best all have the highest similarity there is
    needs no further users, as these come in ascending order.
    """
    catalogue = len(np.unique(query.items))
    rows = max(1, min(QUERY_BLOCK, CELLS // max(1, catalogue)))
    for first in range(0, len(query.ids), rows):
        last = min(first + rows, len(query.ids))
        items = np.unique(query.items[query.starts[first]:query.starts[last]])
        q = _block(query, first, last, items)
        nearest = {method: Nearest(last - first, top_k) for method in methods} if top_k is not None else {}
        open_rows = {method: _comparable(method, q) for method in methods}
        width = max(1, min(OTHER_BLOCK, CELLS // len(items)))
        for at in range(0, len(others.ids), width):
            if not any(map(len, open_rows.values())):
                break
            t = _block(others, at, min(at + width, len(others.ids)), items)
            for method, asked in open_rows.items():
                if not len(asked):
                    continue
                part = _part(q, asked)
                co = part.mask @ t.mask.T
                with np.errstate(divide="ignore", invalid="ignore"):
                    similarity, ok = _scores(method, part, t, co)
                if exclude_self:
                    _, own, same = np.intersect1d(part.ids, t.ids, assume_unique=True, return_indices=True)
                    ok[own, same] = False
                if nearest:
                    nearest[method].add(similarity, ok, t.ids, co, asked)
                    open_rows[method] = asked[nearest[method].floor[asked] < 1]
                else:
                    i, j = np.nonzero(ok)
                    yield _pairs(method, part.ids[i], t.ids[j], similarity[i, j], co[i, j])
        for method, best in nearest.items():
            yield _pairs(method, q.ids[best.row], best.other, best.similarity, best.co)


def best_open_items(users: pd.DataFrame, items: pd.DataFrame, kept: int) -> pd.DataFrame:
    """Each user's ``kept`` best unrated items, and those within rounding distance of the last.

    ``users`` has user, user_mean, factors and rated (item ids); ``items`` has
    item (ascending), offset and factors.  A prediction is the user's mean plus
    the item's offset plus the product of their factors.
    """
    ids = items["item"].to_numpy()
    scores = users["user_mean"].to_numpy()[:, None] + items["offset"].to_numpy()[None, :]
    if len(users) and len(items) and len(users["factors"].iloc[0]):
        scores = scores + np.stack(users["factors"].to_numpy()) @ np.stack(items["factors"].to_numpy()).T
    is_open = np.ones(scores.shape, dtype=bool)
    for row, rated in enumerate(users["rated"]):
        place = np.searchsorted(ids, rated)
        place = place[(place < len(ids)) & (ids[np.minimum(place, len(ids) - 1)] == rated)]
        is_open[row, place] = False
    row, place = np.nonzero(_best_per_row(np.where(is_open, scores, -np.inf), is_open, kept))
    return pd.DataFrame({"user": users["user"].to_numpy()[row], "item": ids[place], "prediction": scores[row, place]})


def _best_per_row(scores: np.ndarray, ok: np.ndarray, k: int) -> np.ndarray:
    """Keep each row's ``k`` best scores plus anything within rounding distance of the k-th."""
    if scores.shape[1] <= k:
        return ok
    kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
    margin = 10.0 ** -DIGITS
    return ok & (scores >= (kth - margin)[:, None])
