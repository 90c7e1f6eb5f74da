"""Byte-pair encoding (Sennrich et al., 2016) using a segment tree over the ranks of adjacent pairs.

A word of ``n`` symbols uses a tree of ``2n`` nodes, where node ``i`` holds the minimum of nodes
``2i`` and ``2i + 1``. Leaf ``n + p`` holds the rank of the pair starting at position ``p``, with
``p`` packed into the low bits, so the root (node 1) is the leftmost lowest-ranked pair. Each merge
updates three leaves and their paths to the root. Merging stops when the root holds no pair.
"""

from typing import NamedTuple

import numpy as np

from wordprint.functions.arrays import lengths_to_offsets, ranges
from wordprint.llm.texts import parent_indices, sum_lists

# Words up to this length are merged in one vectorized batch. A longer word would be a straggler.
MAX_SHORT_WORD_LENGTH = 96
_LOW_BITS_MASK = 2**32 - 1
_NO_PAIR = np.iinfo(np.int64).max
_TOMBSTONE = -1


class Merges(NamedTuple):
    """A tokenizer's merge rules. A pair of token ids is encoded as ``left << 32 | right``.

    Attributes:
        rank_of: Mapping from encoded pair to rank.
        pairs: The encoded pairs in ascending order, followed by a larger sentinel value.
        ranks: The rank of each entry in ``pairs``.
        merged: The merged token id for each rank.
    """

    rank_of: dict[int, int]
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> "Merges":
        """Build the lookup tables from ``(left, right, merged)`` triples ordered by rank."""
        rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        pairs, ranks = np.array([*sorted(rank_of.items()), (_NO_PAIR, 0)]).T.copy()
        return cls(
            rank_of, pairs, ranks, np.array([merged for *_, merged in merges], np.int64)
        )


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges to concatenated non-empty words; return the tokens and per-word token counts."""
    symbols = symbols.astype(np.int64)
    starts = lengths_to_offsets(lengths)[:-1]
    is_short = lengths <= MAX_SHORT_WORD_LENGTH
    short_mask = np.repeat(is_short, lengths)
    symbols[short_mask] = _merge_words_vectorized(
        symbols[short_mask], lengths[is_short], merges
    )
    for start, length in zip(starts[~is_short], lengths[~is_short]):
        word = symbols[start : start + length]
        word[:] = _merge_single_word(word.tolist(), merges)
    return symbols[symbols != _TOMBSTONE].astype(np.int32), sum_lists(
        symbols != _TOMBSTONE, lengths
    )


def _merge_single_word(symbols: list[int], merges: Merges) -> list[int]:
    """Merge one word in place. Each token replaces its first symbol; the rest become tombstones."""
    n = len(symbols)
    prev_pos = list(range(-1, n))
    next_pos = list(range(1, n + 1))

    def compute_leaf(position: int) -> int:
        if symbols[position] == _TOMBSTONE or next_pos[position] == n:
            return _NO_PAIR
        rank = merges.rank_of.get(symbols[position] << 32 | symbols[next_pos[position]])
        return _NO_PAIR if rank is None else rank << 32 | position

    tree = [_NO_PAIR] * n + [compute_leaf(position) for position in range(n)]
    for node in range(n - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] != _NO_PAIR:
        left = tree[1] & _LOW_BITS_MASK
        right = next_pos[left]
        symbols[left], symbols[right] = int(merges.merged[tree[1] >> 32]), _TOMBSTONE
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for position in (max(prev_pos[left], 0), left, right):
            node, value = n + position, compute_leaf(position)
            while node and tree[node] != value:
                tree[node] = value
                node, value = node >> 1, min(value, tree[node ^ 1])
    return symbols


def _merge_words_vectorized(
    symbols: np.ndarray, lengths: np.ndarray, merges: Merges
) -> np.ndarray:
    """Run ``_merge_single_word``'s algorithm on many words at once, with their trees in one array."""
    word_ids = parent_indices(lengths)
    starts = lengths_to_offsets(lengths)[:-1]
    tree_offsets, ends = 2 * starts, starts + lengths
    all_positions = np.arange(len(symbols))
    next_pos = all_positions + 1
    prev_pos = np.maximum(all_positions - 1, starts[word_ids])

    def compute_leaves(positions: np.ndarray) -> np.ndarray:
        pairs = symbols[positions] << 32 | symbols.take(
            next_pos[positions], mode="clip"
        )
        indices = np.searchsorted(merges.pairs, pairs)
        mergeable = (merges.pairs[indices] == pairs) & (
            next_pos[positions] < ends[word_ids[positions]]
        )
        return np.where(mergeable, merges.ranks[indices] << 32 | positions, _NO_PAIR)

    def update_trees(
        words: np.ndarray, positions: np.ndarray, values: np.ndarray
    ) -> None:
        offsets = tree_offsets[words]
        nodes = positions - starts[words] + lengths[words]
        while len(nodes):
            tree[offsets + nodes] = values
            values = np.minimum(values, tree[offsets + (nodes ^ 1)])
            nodes = nodes >> 1
            stale = np.flatnonzero((nodes > 0) & (tree[offsets + nodes] != values))
            offsets = offsets[stale]
            nodes = nodes[stale]
            values = values[stale]

    tree = np.full(2 * len(symbols), _NO_PAIR)
    tree[ranges(tree_offsets + lengths, lengths)] = compute_leaves(all_positions)
    for node in range(lengths.max(initial=0) - 1, 0, -1):
        offsets = tree_offsets[lengths > node]
        tree[offsets + node] = np.minimum(
            tree[offsets + 2 * node], tree[offsets + 2 * node + 1]
        )

    active_words = np.arange(len(lengths))
    while len(
        active_words := active_words[tree[tree_offsets[active_words] + 1] != _NO_PAIR]
    ):
        roots = tree[tree_offsets[active_words] + 1]
        left = roots & _LOW_BITS_MASK
        right = next_pos[left]
        symbols[left], symbols[right] = merges.merged[roots >> 32], _TOMBSTONE
        next_pos[left] = next_pos[right]
        left_with_next = left[next_pos[left] < ends[active_words]]
        prev_pos[next_pos[left_with_next]] = left_with_next
        update_trees(active_words, right, np.full(len(active_words), _NO_PAIR))
        for positions in (prev_pos[left], left):
            update_trees(active_words, positions, compute_leaves(positions))
    return symbols
