"""MinHash signatures of word shingles, and their sequential Bayesian comparison.

The comparison follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012): it only prunes candidate pairs,
and the remaining pairs are verified on the full shingle sets.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa

from txnrisk.llm.arrays import (
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    sorted_distinct,
    is_run_start,
)
from txnrisk.llm.words import (
    LOWER_CASE_TRANSLATION,
    TokenizedTexts,
    hash_words,
    split_words,
)

HASHES_PER_BAND = 6
HASHES_PER_ROUND = 32
# Shingles are permuted in batches that fit in the CPU cache.
_SHINGLES_PER_BATCH = 1 << 16


class MinHashScheme:
    """Signatures for finding texts whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    The false negative rate is at most ``miss_probability`` at the threshold, and far lower for more similar
    pairs. This error budget is split equally between banding, where it sets the number of bands, and pruning.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        min_percent: int = 80,
        miss_probability: float = 1e-6,
        seed: int = 1,
    ):
        if (
            shingle_words < 1
            or not 50 <= min_percent < 100
            or not 0 < miss_probability < 1
        ):
            raise ValueError(
                "Need shingle_words >= 1, 50 <= min_percent < 100 and 0 < miss_probability < 1"
            )
        self.shingle_words = shingle_words
        self.min_percent = min_percent
        similarity = min_percent / 100
        self.n_bands = math.ceil(
            math.log(miss_probability / 2) / math.log1p(-(similarity**HASHES_PER_BAND))
        )
        self.n_hashes = self.n_bands * HASHES_PER_BAND
        self.multipliers = (
            np.random.default_rng(seed).integers(
                2**32, size=self.n_hashes, dtype=np.uint32
            )
            | 1
        )

        round_ends = [
            *range(HASHES_PER_ROUND, self.n_hashes, HASHES_PER_ROUND),
            self.n_hashes,
        ]
        # Each round prunes a pair at the threshold with probability at most posterior_bound / (1 - similarity).
        posterior_bound = miss_probability / 2 / len(round_ends) * (1 - similarity)
        self.least_agreements = {
            end: _min_matching_hashes(end, similarity, posterior_bound)
            for end in round_ends
        }

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and its signature (16 low-order bits of each minimum hash)."""
        words = split_words(texts, LOWER_CASE_TRANSLATION)
        columns, offsets = self._shingle_columns(words)
        word_hashes = np.append(hash_words(words.vocabulary.to_pylist()), np.uint64(0))
        hashes = np.zeros(offsets[-1], np.uint64)
        for column in columns:
            hashes = mix_hashes(hashes + word_hashes[column])
        shingle_counts = [
            len(sorted_distinct(hashes[start:stop]))
            for start, stop in zip(offsets, offsets[1:])
        ]

        minima = np.full((self.n_hashes, len(texts)), 2**32 - 1, np.uint32)
        text_indices, hashes = (
            offsets_to_row_indices(offsets),
            hashes.astype(np.uint32) | 1,
        )
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            batch = slice(start, start + _SHINGLES_PER_BATCH)
            text_starts = np.flatnonzero(is_run_start(text_indices[batch]))
            batch_minima = [
                np.minimum.reduceat(hashes[batch] * multiplier, text_starts)
                for multiplier in self.multipliers
            ]
            minima[:, text_indices[batch][text_starts]] = np.minimum(
                minima[:, text_indices[batch][text_starts]], batch_minima
            )
        return np.array(shingle_counts, np.int64), (minima.T >> 1).astype("<u2")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle ids. Ids are dictionary-encoded, not hashed, so they never collide."""
        words = split_words(texts, LOWER_CASE_TRANSLATION)
        (shingle_ids, *columns), offsets = self._shingle_columns(words)
        for column in columns:
            pairs = shingle_ids.astype(np.int64) * (len(words.vocabulary) + 1) + column
            shingle_ids = pa.array(pairs).dictionary_encode().indices.to_numpy()
        return [
            sorted_distinct(shingle_ids[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Compare signatures in rounds and return the row pairs that may still reach the similarity threshold."""
        n_matches = np.zeros(len(pairs), np.int64)
        start = 0
        for end, min_matches in self.least_agreements.items():
            batch = signatures[:, start:end]
            n_matches += np.count_nonzero(
                batch[pairs[:, 0]] == batch[pairs[:, 1]], axis=1
            )
            pairs = pairs[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
            start = end
        return pairs

    def are_similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sets from ``shingle_sets`` meets the threshold."""
        intersection_size = len(np.intersect1d(first, second, assume_unique=True))
        return 100 * intersection_size >= self.min_percent * (
            len(first) + len(second) - intersection_size
        )

    def _shingle_columns(
        self, words: TokenizedTexts
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return a word id array per shingle position, and the text offsets. Short texts are padded to one shingle."""
        lengths = np.diff(words.offsets)
        padding = np.where(lengths > 0, np.maximum(self.shingle_words - lengths, 0), 0)
        padded = np.insert(
            words.ids, np.repeat(words.offsets[1:], padding), len(words.vocabulary)
        )
        counts = np.maximum(lengths + padding - self.shingle_words + 1, 0)
        starts = concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
        return [
            padded[starts + position] for position in range(self.shingle_words)
        ], lengths_to_offsets(counts)


def _min_matching_hashes(
    n_hashes: int, similarity: float, posterior_bound: float
) -> int:
    """Return the fewest matches in ``n_hashes`` hashes for which P(Jaccard >= ``similarity``) reaches the bound.

    Under a uniform prior, ``m`` matches give the posterior Beta(m + 1, n_hashes - m + 1). Its mass above
    ``similarity`` equals the binomial CDF at ``m`` for ``n_hashes + 1`` trials with that success probability.
    """
    trials = n_hashes + 1
    log_p = math.log(similarity)
    log_q = math.log1p(-similarity)
    pmf = (
        math.exp(math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q)
        for m in range(trials)
    )
    return sum(posterior < posterior_bound for posterior in accumulate(pmf))
