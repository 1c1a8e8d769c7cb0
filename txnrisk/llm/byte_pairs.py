"""Byte-level BPE encoding and decoding with tiktoken-compatible token ids.

Each task pre-tokenizes several megabytes of documents at a time, deduplicates the resulting pieces and
applies the merges to all of them at once (see ``merges``). There is no shuffle: deduplicating pieces across
the corpus would save some merging, but joining the results back would shuffle every word.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txnrisk.llm.arrays import lengths_to_offsets
from txnrisk.llm.batches import MIB, map_slices
from txnrisk.llm.merges import MergeTable, merge_single_word, apply_merges
from txnrisk.llm.pieces import make_pre_tokenizer

# Pre-tokenization regex used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairCodec:
    """Byte-level BPE tokenizer whose token ids are merge ranks. The vocabulary must contain all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        byte_tokens = [bytes([value]) for value in range(256)]
        if not all(byte_token in ranks for byte_token in byte_tokens):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        tokens_by_rank = dict(sorted((rank, token) for token, rank in ranks.items()))
        self.pattern = pattern
        self.vocabulary = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self.byte_ids = np.array(
            [ranks[byte_token] for byte_token in byte_tokens], np.int32
        )

        # Recover the merge rules: a token always forms from the same pair as when its bytes are merged in isolation.
        merges = []
        for rank, token in tokens_by_rank.items():
            pair = merge_single_word(
                [byte_tokens[value] for value in token],
                lambda a, b: ranks.get(a + b),
                down_to=2,
            )
            if len(pair) == 2:
                merges.append((ranks[pair[0]], ranks[pair[1]], rank))
        self.table = MergeTable(merges)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a ``.tiktoken`` file with one Base64 token and its rank per line. Executors don't need the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pre_tokenize = make_pre_tokenizer(self.pattern)
        piece_to_id = defaultdict(count().__next__)
        piece_ids = [
            np.fromiter(
                map(piece_to_id.__getitem__, pre_tokenize(text.as_py())), np.int32
            )
            for text in texts
        ]
        encoded_pieces = self._encode_pieces(
            [piece.encode() for piece in piece_to_id]
        ).take(np.concatenate(piece_ids))
        text_offsets = encoded_pieces.offsets.take(
            lengths_to_offsets([len(ids) for ids in piece_ids])
        )
        return pa.ListArray.from_arrays(text_offsets, encoded_pieces.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.vocabulary.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.vocabulary)))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        """Encode pieces with BPE. As in tiktoken, in-vocabulary pieces start as one token and others as bytes."""
        vocab_ids = (
            pc.index_in(pa.array(pieces, pa.binary()), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        initial_bytes = [
            piece if token_id < 0 else piece[:1]
            for piece, token_id in zip(pieces, vocab_ids.tolist())
        ]
        offsets = lengths_to_offsets([len(piece) for piece in initial_bytes])
        tokens = self.byte_ids[np.frombuffer(b"".join(initial_bytes), np.uint8)]
        tokens[offsets[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        tokens, offsets = apply_merges(self.table, tokens, offsets)
        return pa.ListArray.from_arrays(offsets, tokens)


def encode_documents(
    documents_df: DataFrame,
    codec: BytePairCodec,
    packed: bool = False,
    round_trip: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize ``text`` and add ``n_tokens`` and ``token_ids``. Special tokens are treated as ordinary text.

    The ids are an array or, with ``packed``, little-endian uint32 bytes that training jobs can memory-map.
    With ``round_trip``, they are also decoded in the same pass into the binary column ``decoded``.
    ``keep`` lists the input columns to return (default: all except those replaced by added columns).

    Null or empty text produces no tokens, and text is never truncated. Each input row produces one output
    row, including duplicates and rows with nulls. An empty input returns an empty DataFrame.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        columns = [
            pc.list_value_length(ids).cast(pa.int64()),
            _pack_token_ids(ids) if packed else ids,
        ]
        return [*columns, codec.decode(ids)] if round_trip else columns

    added_ddl = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return map_slices(
        documents_df,
        encode,
        f"{added_ddl}, decoded binary" if round_trip else added_ddl,
        keep,
        8 * MIB,
    )


def decode_documents(
    encoded_df: DataFrame, codec: BytePairCodec, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode array or packed ``token_ids`` into ``decoded``, which is binary because ids may end mid-character.

    The result is null if the ids are null, contain a null or unknown id, or are packed and truncated.
    """

    def decode(ids: pa.Array) -> list[pa.Array]:
        return [
            codec.decode(ids if pa.types.is_list(ids.type) else _unpack_token_ids(ids))
        ]

    return map_slices(
        encoded_df, decode, "decoded binary", keep, source=col("token_ids")
    )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(ids.offsets.to_numpy() * 4),
        pa.py_buffer(ids.values.to_numpy().astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    id_lists = [
        None if ids is None or len(ids) % 4 else np.frombuffer(ids, "<i4")
        for ids in packed.to_pylist()
    ]
    return pa.array(id_lists, pa.list_(pa.int32()))
