"""Build a suffix array over word ids and search it for all suffixes of other texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from txnrisk.llm.arrays import concat_ranges, is_run_start


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix, in lexicographic order. The last symbol must be a unique sentinel.

    Uses prefix doubling: each pass sorts only the suffixes that are still tied, by the rank of what follows.
    """
    size = len(symbols)
    suffixes, tied = np.arange(size), np.arange(size)
    rank = np.empty(size, np.int64)
    keys, prefix_length = symbols, 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = tied_suffixes = suffixes[tied][order]
        is_group_start = is_run_start(keys[order])
        rank[tied_suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = rank[tied_suffixes] * size + rank[tied_suffixes + prefix_length]
        prefix_length *= 2
    return suffixes


def maximal_matches(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    query: np.ndarray,
    min_lengths: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield maximal exact matches as rows of (start in ``symbols``, start in ``query``, length).

    A match that starts at ``query[i]`` is reported if it is at least ``min_lengths[i]`` long. Each
    sequence must end in a sentinel that the other lacks. Every suffix of ``query`` tracks a range of the
    suffix array, which a binary search narrows by one symbol per step. Suffixes that leave the range at
    step ``n`` have matched exactly ``n`` symbols.
    """
    starts = np.arange(len(query))
    low = np.zeros_like(starts)
    high = np.full_like(starts, len(suffixes))
    length = 0
    while len(starts):
        shifted_symbols = symbols[length:]
        targets = query[starts + length]
        new_low = _lower_bound(shifted_symbols, suffixes, targets, low, high)
        new_high = _lower_bound(shifted_symbols, suffixes, targets + 1, new_low, high)
        long_enough = min_lengths[starts] <= length
        for begin, end in (
            (low[long_enough], new_low[long_enough]),
            (new_high[long_enough], high[long_enough]),
        ):
            match_starts = suffixes[concat_ranges(begin, end - begin)]
            query_starts = np.repeat(starts[long_enough], end - begin)
            is_left_maximal = symbols[match_starts - 1] != query[query_starts - 1]
            yield np.column_stack(
                [match_starts, query_starts, np.full_like(match_starts, length)]
            )[is_left_maximal]
        active = new_low < new_high
        starts = starts[active]
        low = new_low[active]
        high = new_high[active]
        length += 1


def _lower_bound(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return the first index in each suffix array range whose symbol is not less than the target."""
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        below_target = symbols[suffixes[middle]] < targets[active]
        low[active[below_target]] = middle[below_target] + 1
        high[active[~below_target]] = middle[~below_target]
    return low
