"""Comparing two blocks of users through their bit-packed word sets, for use inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Two blocks are compared in stripes of about this many pairs, which bounds a task's memory.
STRIPE_PAIRS = 2**19


class UserBlock(NamedTuple):
    """Users by ascending id, each with at least one of the hashed ``words`` that lie end to end."""

    ids: np.ndarray
    offsets: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, users: pa.Table) -> "UserBlock":
        users = users.sort_by("user_id")
        lists = users["words"].combine_chunks()
        return cls(
            users["user_id"].to_numpy(),
            lists.offsets.to_numpy(),
            lists.values.to_numpy(),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def iter_affinity_stripes(
    rows: UserBlock, columns: UserBlock, kind: str
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield stripes of the matrix of edge weights: 1 ('binary'), the Jaccard 'sim', or 'dis'.

    It is 0 for users who share no word, and for a user with themselves. Each word gets a row of
    bits that marks its users among the columns. A user's neighbours are the union of their words'
    rows, and the numbers of shared words are the sum.
    """
    n_columns = len(columns.ids)
    vocabulary, places = np.unique(
        np.concatenate([rows.words, columns.words]), return_inverse=True
    )
    own, theirs = np.split(places, [len(rows.words)])
    holders = np.repeat(np.arange(n_columns, dtype=np.uint64), columns.sizes)
    bits = np.zeros((len(vocabulary), n_columns // 64 + 1), "<u8")
    np.bitwise_or.at(bits, (theirs, holders // 64), 1 << holders % 64)

    def unpack(packed: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            packed.view(np.uint8), axis=1, count=n_columns, bitorder="little"
        )

    sizes = rows.sizes
    height = STRIPE_PAIRS // n_columns + 1
    for top in range(0, len(rows.ids), height):
        stripe = slice(top, top + height)
        offsets = rows.offsets[top : top + height + 1]
        words = own[offsets[0] : offsets[-1]]
        starts = offsets[:-1] - offsets[0]
        if kind == "binary":
            weights = unpack(np.bitwise_or.reduceat(bits[words], starts)).astype(
                np.float64
            )
        else:
            lists = np.split(words, starts[1:])
            shared = np.stack(
                [unpack(bits[some]).sum(axis=0, dtype=np.int32) for some in lists]
            )
            weights = shared / (sizes[stripe, None] + columns.sizes - shared)
            if kind == "dis":
                weights = (shared > 0) - weights
        _, *selves = np.intersect1d(
            rows.ids[stripe], columns.ids, True, return_indices=True
        )
        weights[*selves] = 0
        yield stripe, weights


def find_nearest_neighbours(
    rows: UserBlock, columns: UserBlock, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(user_id, neighbour_id, sim)`` for each row's best ``k``, the smaller id on a tie."""
    for stripe, sims in iter_affinity_stripes(rows, columns, "sim"):
        last = max(len(columns.ids) - k, 0)
        cut = np.partition(sims, last, axis=1)[:, [last]]
        is_above = sims > cut
        is_tied = (sims == cut) & (cut > 0)
        n_left = k - is_above.sum(axis=1, keepdims=True)
        own, other = np.nonzero(is_above | is_tied & (is_tied.cumsum(axis=1) <= n_left))
        found = [rows.ids[stripe][own], columns.ids[other], sims[own, other]]
        yield pa.record_batch(found, names=["user_id", "neighbour_id", "sim"])
