"""Detect benchmark text in training documents using suffix arrays, and remove contaminated documents.

Each task splits its documents into shards of a few megabytes and builds a suffix array over each shard's
words. Every suffix of every benchmark item is binary-searched in every shard, which gives the longest
exact matches and their positions. Words are compared by value, not by hash. The corpus is read once
and not shuffled, unless the benchmark is too large for one block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from txnrisk.functions.values import as_column
from txnrisk.llm.arrays import offsets_to_row_indices
from txnrisk.llm.batches import MIB, map_slices, sanitize_text
from txnrisk.llm.suffix_arrays import maximal_matches, suffix_array
from txnrisk.llm.words import ALPHANUMERIC_TRANSLATION, split_words
from txnrisk.operators.lookup import Lookup
from txnrisk.session import stored

_ABSENT = -1


class _BenchmarkBlock:
    """A block of benchmark items concatenated into one word sequence, with a sentinel after each item."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_TRANSLATION)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.vocabulary
        self.words = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
        self.item_starts = words.offsets + np.arange(len(words.offsets))
        self.items = offsets_to_row_indices(self.item_starts)
        self.min_lengths = np.clip(np.diff(words.offsets), 1, window)[self.items]

    def search(self, texts: pa.Array) -> list:
        """Return the word count and benchmark matches for each text in a shard."""
        shard = split_words(texts, ALPHANUMERIC_TRANSLATION)
        sentinels = len(shard.vocabulary) + np.arange(len(texts))
        symbols = np.insert(shard.ids, shard.offsets[1:], sentinels)
        text_starts = shard.offsets + np.arange(len(shard.offsets))
        shard_word_ids = (
            pc.index_in(self.vocabulary, shard.vocabulary).fill_null(_ABSENT).to_numpy()
        )
        query = np.append(shard_word_ids, _ABSENT)[self.words]

        raw_matches = maximal_matches(
            symbols, suffix_array(symbols), query, self.min_lengths
        )
        raw_matches = np.concatenate([np.empty((0, 3), np.int64), *raw_matches])
        starts, query_starts, lengths = raw_matches[np.argsort(raw_matches[:, 0])].T
        offsets = np.searchsorted(starts, text_starts)
        item_indices = self.items[query_starts]
        fields = {
            "start": starts - text_starts[offsets_to_row_indices(offsets)],
            "length": lengths,
            "item_id": self.item_ids.take(item_indices),
            "item_start": query_starts - self.item_starts[item_indices],
        }
        matches = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
        return [np.diff(shard.offsets), pa.ListArray.from_arrays(offsets, matches)]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = 8 * MIB,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Find exact word-level matches between each full ``text`` and the ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match is at
    least ``window`` consecutive words of an item, or the whole of a shorter item. The added columns are:

    - ``n_words``: the word count; ``n_hit``: the number of words covered by any match.
    - ``matches``: the maximal matches as (``start``, ``length``, ``item_id``, ``item_start``), measured in words.
    - ``longest_match``: the maximum match length, or 0; ``item_ids``: the distinct matched items, sorted.
    - ``contaminated``: whether ``n_hit`` is nonzero and at least ``min_hit_percent`` percent of ``n_words``.

    ``keep`` lists the input columns to return; by default, all that are not replaced by an added column. The
    benchmark's size is computed and it is sent to the tasks in blocks of about ``block_bytes``; each block
    after the first costs one more pass over the corpus.

    A null or empty text has no words, in either table. Items that share an id are searched separately and
    listed once; an item with a null id counts towards ``n_hit`` but is omitted from ``item_ids``. Every input
    row produces one output row, including duplicates and rows with nulls in any column. With an empty
    benchmark nothing is contaminated.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    added_schema = f"n_words long, matches array<struct<start long, length long, item_id {item_type}, item_start long>>"
    blocks = _iter_benchmark_blocks(benchmark, window, block_bytes)
    first_block = next(blocks)
    keyed_df = documents.withColumn("_text_key", sha2(sanitize_text(), 256))
    extra_match_dfs = [
        stored(
            map_slices(keyed_df, block.search, added_schema, ["_text_key"]).where(
                size("matches") > 0
            ),
            "matches",
        )
        for block in blocks
    ]
    if extra_match_dfs:
        passthrough_columns = [
            *(documents.columns if keep is None else keep),
            "_text_key",
        ]
        matches_df = _merge_matches(
            map_slices(keyed_df, first_block.search, added_schema, passthrough_columns),
            extra_match_dfs,
        )
    else:
        matches_df = map_slices(documents, first_block.search, added_schema, keep)

    metrics_df = matches_df.withColumn("matches", sort_array("matches")).withColumns(
        {
            "n_hit": _count_covered_words(col("matches")),
            "longest_match": coalesce(array_max("matches.length"), lit(0)),
            "item_ids": sort_array(array_distinct(array_compact("matches.item_id"))),
        }
    )
    n_hit = col("n_hit")
    return metrics_df.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving the columns unchanged."""
    packed_df = documents.select(
        "text", struct(*map(as_column, documents.columns)).alias("document")
    )
    flagged_df = find_contamination(
        packed_df, benchmark, window, min_hit_percent, keep=["document"]
    )
    return flagged_df.where(~col("contaminated")).select("document.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Collect the benchmark to the driver one block at a time, always yielding at least one block."""
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    n_blocks = (
        items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    ) // block_bytes + 1
    for block_index in range(n_blocks):
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_index
        )
        yield _BenchmarkBlock(block.toArrow(), window)


def _merge_matches(
    matches_df: DataFrame, extra_match_dfs: Sequence[DataFrame]
) -> DataFrame:
    extra_matches = reduce(
        DataFrame.unionByName,
        (df.dropDuplicates(["_text_key"]) for df in extra_match_dfs),
    )
    by_text = extra_matches.groupBy("_text_key").agg(
        flatten(collect_list("matches")).alias("_further")
    )
    joined = Lookup(by_text, ["_text_key"]).join(matches_df)
    matches = coalesce(concat("matches", "_further"), "matches")
    return joined.withColumn("matches", matches).drop("_text_key", "_further")


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start position."""

    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        n_covered = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(n_covered.alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), add_match
    )["words"]
