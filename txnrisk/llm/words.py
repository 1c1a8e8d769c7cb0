"""Split batches of texts into words and dictionary-encode the words.

Word boundaries are defined by a *translation table* for ``bytes.translate``, which maps every separator to
a space and may normalize other bytes.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from txnrisk.llm.arrays import lengths_to_offsets

_ALL_BYTES = bytes(range(256))

# Split on ASCII whitespace, either preserving case or lowercasing A-Z.
CASE_SENSITIVE_TRANSLATION = re.sub(rb"[\x09-\x0D]", b" ", _ALL_BYTES)
LOWER_CASE_TRANSLATION = CASE_SENSITIVE_TRANSLATION.lower()
# Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
ALPHANUMERIC_TRANSLATION = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", _ALL_BYTES.lower()
)


class TokenizedTexts(NamedTuple):
    """Text ``i`` consists of the words ``ids[offsets[i]:offsets[i + 1]]``, as indices into ``vocabulary``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Split texts into dictionary-encoded words. ``texts`` must not contain nulls."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *raw_texts, b""]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(joined.translate(None, b" ")),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_starts = lengths_to_offsets([len(text) + 1 for text in raw_texts])
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_starts),
        encoded.dictionary,
    )


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
