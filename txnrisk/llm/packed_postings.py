"""NumPy implementation of the ``similar_lines`` filter step, for when speed matters more than staying in the JVM.

It applies the same prefix, length, positional and bitmap filters. Lines are tokenized once instead of
twice, postings are shuffled as packed arrays instead of rows, and each posting list is sorted by line
length so that only nearby entries are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txnrisk.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    sorted_distinct,
    is_run_start,
)
from txnrisk.llm.batches import map_slices
from txnrisk.llm.words import hash_words, split_words
from txnrisk.session import stored

POSTINGS_PER_GROUP = 250_000
# Posting lists that may exceed LONGEST_LIST, and postings with more than MOST_NEIGHBOURS length-compatible
# neighbours, bypass the filter. Downstream joins split these lists and stop at a line's first match.
LONGEST_LIST, MOST_NEIGHBOURS = 50_000, 256

_WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\r", b"  ")
_BITMAP_COLUMNS = ["bitmap", "part_1", "part_2", "part_3"]
_POSTING_DTYPE = np.dtype(
    {
        "names": ["word", "size", "position", "key", *_BITMAP_COLUMNS],
        "formats": ["<i4"] * 3 + ["<i8"] * 5,
    }
)
_EXTRA_BITMAPS_THRESHOLD = 80


def find_candidate_postings(
    lines: DataFrame, min_percent: int, counters: int
) -> DataFrame:
    """Return the prefix postings of (``key``, ``line``) rows that may have a match, in ``similar_lines`` format."""
    hashed = stored(
        map_slices(
            lines, _hash_distinct_words, "hashes binary", ["key"], source=col("line")
        ),
        "line-words",
    )
    counts = _count_words(hashed, counters)
    freq_levels = _quantize_counts(counts)
    freq_threshold = _quantize_counts(LONGEST_LIST)
    n_groups = (
        int(counts.sum()) * (100 - min_percent) // 100 + hashed.count()
    ) // POSTINGS_PER_GROUP + 1

    def is_frequent(postings: np.ndarray) -> np.ndarray:
        return freq_levels[postings["word"] & (counters - 1)] >= freq_threshold

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            postings = _build_prefix_postings(batch, freq_levels, min_percent)
            groups = (
                np.where(is_frequent(postings), postings["key"], postings["word"])
                % n_groups
            )
            order = np.argsort(groups)
            starts = np.flatnonzero(is_run_start(groups[order]))
            packed = [
                part.tobytes() for part in np.split(postings.take(order), starts[1:])
            ]
            yield pa.record_batch({"group": groups[order][starts], "postings": packed})

    def filter_postings(group: pa.Table) -> pa.Table:
        postings = np.frombuffer(
            b"".join(group["postings"].to_pylist()), _POSTING_DTYPE
        )
        postings = postings.take(
            np.argsort(postings["word"].astype(np.int64) << 32 | postings["size"])
        )
        candidates = postings[
            is_frequent(postings) | _has_candidate_match(postings, min_percent)
        ]
        is_short = candidates["size"] <= _EXTRA_BITMAPS_THRESHOLD
        return pa.table(
            {
                n: pa.array(
                    candidates[n].copy(), mask=is_short & (n in _BITMAP_COLUMNS[1:])
                )
                for n in _POSTING_DTYPE.names
            }
        )

    schema = ", ".join(
        f"{name} {'int' if _POSTING_DTYPE[name].itemsize == 4 else 'long'}"
        for name in _POSTING_DTYPE.names
    )
    return (
        hashed.mapInArrow(pack_postings, "group long, postings binary")
        .groupBy("group")
        .applyInArrow(filter_postings, schema)
    )


def _hash_distinct_words(lines: pa.Array) -> list[pa.Array]:
    """Return each line's 32-bit word hashes. Words are deduplicated first, so collisions can only add candidates."""
    words = split_words(lines, _WHITESPACE_TRANSLATION)
    row_word_keys = sorted_distinct(
        offsets_to_row_indices(words.offsets) << 32 | words.ids
    )
    hashes = hash_words(words.vocabulary.to_pylist()).astype("<u4")[
        row_word_keys & 0xFFFFFFFF
    ]
    offsets = 4 * np.searchsorted(
        row_word_keys, np.arange(len(lines) + 1) << 32
    ).astype(np.int32)
    return [
        pa.Array.from_buffers(
            pa.binary(), len(lines), [None, pa.py_buffer(offsets), pa.py_buffer(hashes)]
        )
    ]


def _unpack_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    buffers = batch["hashes"].to_pylist()
    return (
        np.frombuffer(b"".join(buffers), "<u4").astype(np.int64),
        lengths_to_offsets(list(map(len, buffers))) // 4,
    )


def _count_words(hashed: DataFrame, counters: int) -> np.ndarray:
    """Count the lines containing each word, summed per hash bucket, by tree-aggregating one array per partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.int64)
        for batch in batches:
            np.add.at(counts, _unpack_hashes(batch)[0] & (counters - 1), 1)
        yield pa.record_batch({"counts": [counts.tobytes()]})

    partial_counts = hashed.mapInArrow(count_partition, "counts binary").rdd.map(
        lambda row: np.frombuffer(row.counts, np.int64)
    )
    return np.zeros(counters, np.int64) + partial_counts.treeAggregate(
        0, np.add, np.add, depth=3
    )


def _quantize_counts(counts) -> np.ndarray:
    return (2.5 * np.log2(counts + 1)).astype(np.uint8)


def _build_prefix_postings(
    batch: pa.RecordBatch, freq_levels: np.ndarray, min_percent: int
) -> np.ndarray:
    hashes, offsets = _unpack_hashes(batch)
    sizes, starts = np.diff(offsets), offsets[:-1]
    word_levels = freq_levels[hashes & (len(freq_levels) - 1)].astype(np.int64)
    sorted_words = np.sort(
        offsets_to_row_indices(offsets) << 39 | word_levels << 32 | hashes
    )

    lines = np.zeros(len(sizes), _POSTING_DTYPE)
    lines["key"], lines["size"] = batch["key"].to_numpy(), sizes
    bits = 1 << (hashes >> 26)
    for part, name in enumerate(_BITMAP_COLUMNS):
        bitmaps = np.bitwise_xor.reduceat(bits * (hashes & part == part), starts)
        lines[name] = bitmaps * (sizes > _EXTRA_BITMAPS_THRESHOLD) if part else bitmaps

    prefix_lengths = sizes * (100 - min_percent) // 100 + 1
    postings = np.repeat(lines, prefix_lengths)
    indices = concat_ranges(starts, prefix_lengths)
    postings["word"], postings["position"] = sorted_words[indices], indices - np.repeat(
        starts, prefix_lengths
    )
    return postings


def _has_candidate_match(postings: np.ndarray, min_percent: int) -> np.ndarray:
    """Return a mask of the postings that may have a match. The input must be sorted by word and size.

    Each posting is compared with later postings of the same word, up to the size the positional filter allows.
    """
    size = postings["size"].astype(np.int64)
    bitmap = postings["bitmap"].copy()
    max_match_size = (100 + min_percent) * (
        size - postings["position"]
    ) // min_percent - size
    word = postings["word"].astype(np.int64) << 32
    indices = np.arange(len(postings))
    n_neighbours = (
        np.searchsorted(word | size, word | max_match_size.clip(0, 2**31), "right")
        - indices
        - 1
    )

    exceeds_limit = n_neighbours > MOST_NEIGHBOURS
    is_candidate = (
        np.maximum.accumulate(np.where(exceeds_limit, indices + n_neighbours, -1))
        >= indices
    )
    left, offset = indices[~exceeds_limit], 1
    while len(left := left[n_neighbours[left] >= offset]):
        right = left + offset
        max_hamming = (
            (100 - min_percent) * (size[left] + size[right]) // (100 + min_percent)
        )
        similar = np.flatnonzero(
            _bit_counts(bitmap[left] ^ bitmap[right]) <= max_hamming
        )
        a, b = left[similar], right[similar]
        xor_all, xor_1, xor_2, xor_3 = (
            postings[name][a] ^ postings[name][b] for name in _BITMAP_COLUMNS
        )
        hamming = sum(
            _bit_counts(xor_3 ^ other)
            for other in (0, xor_1, xor_2, xor_all ^ xor_1 ^ xor_2)
        )
        passes = (size[a] <= max_match_size[b]) & (
            (size[a] <= _EXTRA_BITMAPS_THRESHOLD) | (hamming <= max_hamming[similar])
        )
        is_candidate[a[passes]] = is_candidate[b[passes]] = True
        offset += 1
    return is_candidate


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps.view(np.uint64)).astype(np.int16)
