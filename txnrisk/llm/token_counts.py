"""Exact token counts for a BPE vocabulary with an end-of-word suffix, skipping merges for single-token words.

Before any document is read, the merges are applied to each vocabulary word to find the *single-token
words*. Being in the vocabulary is not enough, since the merges may never produce that token. In a task,
a pre-token that is a single-token word counts as 1, and only the other distinct pre-tokens are merged.
No shuffle is needed.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from txnrisk.llm.arrays import lengths_to_offsets, row_sums
from txnrisk.llm.batches import MIB, map_slices
from txnrisk.llm.merges import MergeTable, merge_single_word, apply_merges
from txnrisk.llm.pieces import make_pre_tokenizer
from txnrisk.llm.words import CASE_SENSITIVE_TRANSLATION, split_words

# Pre-tokenizer pattern for end-of-word BPE. No pre-token contains whitespace, so texts can be split on it first.
PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class TokenCounter:
    """Counts tokens as the tokenizers library does for the given ``tokenizer.json`` content.

    Only the library's normalizer is reused, so that both use the same Unicode tables.
    """

    def __init__(self, config: Mapping):
        _require_word_end_bpe(config)
        model = config["model"]
        vocab = model["vocab"]
        eow_suffix = model["end_of_word_suffix"]
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        byte_chars = _bytes_to_unicode()
        self.table = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in merges]
        )
        self.byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)
        self.last_byte_ids = np.array(
            [vocab[char + eow_suffix] for char in byte_chars], np.int32
        )
        self.proven = pa.array(
            _find_single_token_words(vocab, merges, eow_suffix), pa.binary()
        )
        self.normalizer = Tokenizer.from_str(json.dumps(config)).normalizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.special_pattern = "|".join(map(regex.escape, special_tokens)) or "(?!)"

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        """Read a ``tokenizer.json`` file. Executors don't need the file."""
        return cls(json.loads(Path(path).read_bytes()))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. A special token counts as one and acts as a word boundary."""
        replace_special_tokens = regex.compile(self.special_pattern).subn
        plain_texts, n_special = zip(
            *(replace_special_tokens(" ", text) for text in texts.to_pylist())
        )
        words = split_words(
            pa.array(plain_texts, pa.large_string()), CASE_SENSITIVE_TRANSLATION
        )

        pre_tokenize = make_pre_tokenizer(PRE_TOKEN_PATTERN)
        normalize = self.normalizer.normalize_str
        pre_tokens_by_word = [
            pre_tokenize(normalize(word.decode()))
            for word in words.vocabulary.to_pylist()
        ]
        pre_tokens = pa.array(
            chain.from_iterable(pre_tokens_by_word), pa.binary()
        ).dictionary_encode()
        counts = self._count_pre_tokens(pre_tokens.dictionary)[
            pre_tokens.indices.to_numpy()
        ]
        tokens_per_word = row_sums(
            counts, lengths_to_offsets([len(pieces) for pieces in pre_tokens_by_word])
        )
        return row_sums(tokens_per_word[words.ids], words.offsets) + n_special

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        needs_merge = ~pc.is_in(pre_tokens, self.proven).to_numpy(zero_copy_only=False)
        to_merge = pre_tokens.filter(needs_merge).to_pylist()
        data = np.frombuffer(b"".join(to_merge), np.uint8)
        offsets = lengths_to_offsets([len(word) for word in to_merge])
        tokens = self.byte_ids[data]
        last_indices = offsets[1:] - 1
        tokens[last_indices] = self.last_byte_ids[data[last_indices]]
        counts = np.ones(len(pre_tokens), np.int64)
        counts[needs_merge] = np.diff(apply_merges(self.table, tokens, offsets)[1])
        return counts


def count_tokens(
    documents: DataFrame,
    counter: TokenCounter,
    limit: int = 2048,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each ``text``, and ``over_limit`` (``n_tokens > limit``).

    BOS and EOS tokens are not counted. ``keep`` lists the input columns to return; by default all, except
    those replaced by output columns. Null or empty text counts as 0. Texts are never truncated. Every input
    row, including duplicates and rows with nulls, gives one output row, and empty input gives empty output.
    """

    def compute_lengths(texts: pa.Array) -> list:
        return [pc.binary_length(texts).cast(pa.int64()), counter.count(texts)]

    counted = map_slices(
        documents, compute_lengths, "n_bytes long, n_tokens long", keep, 8 * MIB
    )
    return counted.withColumn("over_limit", col("n_tokens") > limit)


def _find_single_token_words(
    vocab: Mapping[str, int], merges: Sequence[tuple[str, str]], eow_suffix: str
) -> list[bytes]:
    """Return the vocabulary words, as bytes, that encode to exactly one token."""
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    char_to_byte = {char: value for value, char in enumerate(_bytes_to_unicode())}
    words = (
        token.removesuffix(eow_suffix)
        for token in vocab
        if token.endswith(eow_suffix) and token != eow_suffix
    )
    return [
        bytes(char_to_byte[char] for char in word)
        for word in words
        if len(
            merge_single_word(
                [*word[:-1], word[-1] + eow_suffix], lambda a, b: ranks.get((a, b))
            )
        )
        == 1
    ]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 to itself, the others in order from U+0100."""
    fallback_codes = iter(range(256, 512))
    return [
        chr(value if chr(value).isprintable() and value != 32 else next(fallback_codes))
        for value in range(256)
    ]


def _require_word_end_bpe(config: Mapping) -> None:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    matching_options = ("normalized", "single_word")
    if not (
        model.get("end_of_word_suffix")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and config["normalizer"]
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": PRE_TOKEN_PATTERN}
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in matching_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE with word ends, which drops white space, can be counted"
        )
