"""Byte-pair encoding (BPE) merges, vectorized over all words of a corpus slice.

An inverted index maps each mergeable token pair to the positions where it occurs. The merges are
applied in rank order, each at all its positions in one step, and only the pairs next to a merged
position are reindexed. The cost scales with the merges applied, not the length of the merge list,
and a word of a million bytes costs no more than a million bytes of short words.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from typing import AnyStr

import numpy as np

from txnrisk.llm.arrays import sorted_distinct, is_run_start

# Sentinel for word boundaries and positions consumed by a merge. It never takes part in a merge.
_GAP = 2**31 - 1
# The initial pairs are indexed in batches to keep the temporary arrays small.
_PAIRS_PER_BATCH = 1 << 18


class MergeTable:
    """The merges of a vocabulary as (left, right, merged) token ids, in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.merges = np.array(merges, np.int32).reshape(-1, 3)
        left, right, merged = self.merges.T
        keys = _pair_keys(left, right)
        self._ranks = np.argsort(keys)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)

        ranks = np.arange(len(keys))
        first_use = np.full(self.merges.max(initial=0) + 1, len(keys))
        np.minimum.at(first_use, left, ranks)
        np.minimum.at(first_use, right, ranks)
        self.feeds_earlier_merge = first_use[merged] < ranks

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable pairs, and the ranks of those pairs."""
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        is_mergeable = self._keys[indices] == keys
        return is_mergeable, self._ranks[indices[is_mergeable]]


class _PairIndex:
    """The positions of each pending merge. An entry goes stale if an adjacent merge consumes one of its tokens."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(is_run_start(ranks)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self.waiting, rank)
            self._positions[rank].append(positions[start:stop])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.waiting)
        return rank, np.concatenate(self._positions.pop(rank))


def apply_merges(
    table: MergeTable, tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to the words ``tokens[offsets[i]:offsets[i + 1]]`` and return the new tokens and offsets.

    This is equivalent to repeatedly merging each word's lowest-ranked pair, taking the leftmost on ties.
    """
    word_boundaries = offsets + np.arange(len(offsets))
    token_ids = np.insert(tokens.astype(np.int32, copy=False), offsets, _GAP)
    all_positions = np.arange(len(token_ids), dtype=np.int32)
    prev_pos = all_positions - 1
    next_pos = all_positions + 1
    index = _PairIndex()

    def index_pairs_at(positions: np.ndarray) -> None:
        is_mergeable, ranks = table.find(
            token_ids[positions], token_ids[next_pos[positions]]
        )
        index.add(positions[is_mergeable], ranks)

    for batch in np.array_split(
        all_positions[:-1], len(all_positions) // _PAIRS_PER_BATCH + 1
    ):
        index_pairs_at(batch)
    while index.waiting:
        rank, left_pos = index.pop_lowest()
        left, right, merged = table.merges[rank].tolist()
        left_pos = sorted_distinct(
            left_pos[
                (token_ids[left_pos] == left) & (token_ids[next_pos[left_pos]] == right)
            ]
        )
        if not len(left_pos):
            continue
        if table.feeds_earlier_merge[rank]:
            # A lower-ranked merge may consume a token of the next occurrence, so defer all but each word's first.
            is_first = is_run_start(np.searchsorted(word_boundaries, left_pos))
            index.add(left_pos[~is_first], np.full(np.count_nonzero(~is_first), rank))
            left_pos = left_pos[is_first]
        elif left == right:
            left_pos = _drop_overlapping_pairs(left_pos, prev_pos)
        right_pos = next_pos[left_pos]
        token_ids[left_pos], token_ids[right_pos] = merged, _GAP
        next_pos[left_pos] = successors = next_pos[right_pos]
        prev_pos[successors] = left_pos
        index_pairs_at(np.concatenate([prev_pos[left_pos], left_pos]))

    remaining_positions = np.flatnonzero(token_ids != _GAP)
    return token_ids[remaining_positions], np.searchsorted(
        remaining_positions, word_boundaries
    )


def merge_single_word(
    parts: list[AnyStr],
    get_rank: Callable[[AnyStr, AnyStr], int | None],
    down_to: int = 1,
) -> list[AnyStr]:
    """Merge one short word step by step, until no pair has a rank or only ``down_to`` parts are left."""
    while len(parts) > down_to:
        ranked_pairs = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, parts, parts[1:]))
            if rank is not None
        ]
        if not ranked_pairs:
            break
        _, pos = min(ranked_pairs)
        parts = [*parts[:pos], parts[pos] + parts[pos + 1], *parts[pos + 2 :]]
    return parts


def _drop_overlapping_pairs(positions: np.ndarray, prev_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of identical tokens, starting with the leftmost."""
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(prev_pos[positions] != np.roll(positions, 1), indices, 0)
    )
    return positions[(indices - run_start) % 2 == 0]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
