"""An exact set-similarity join of lines with earlier lines, in Spark SQL expressions.

This implements PPJoin (Xiao et al., 2008). A line's distinct words are sorted by ascending frequency, and
two lines can reach a Jaccard threshold only if

- their short *prefixes* in that order share a word,
- their *lengths* are close enough, and
- enough words follow that word's *position* in each of them.

A bitmap filter (Sandes et al., 2020) then prunes nearly all false positives inside the join, before
any pair is emitted. Every filter only discards pairs that cannot match, and the remaining candidates
are verified against the actual words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_remove,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    get,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from txnrisk.llm import packed_postings
from txnrisk.operators.lookup import Lookup
from txnrisk.operators.reshape import pushdown_barrier
from txnrisk.session import stored

# Number of hashed word frequency counters. Each takes one byte in every task.
RARITY_COUNTERS = 1 << 20
# A 64-bit bitmap saturates on long lines. Above these word counts, a line also gets bitmaps for subsets
# of the vocabulary: the first splits it into halves, and all three together into quarters.
_PARTS_BEYOND = {1: 80, 2: 180, 3: 180}

_COUNTERS_PER_PAGE = 1024


def split_line_words(line: Column) -> Column:
    """Split a line into words on spaces, tabs and carriage returns, without normalization."""
    # Splitting on a single literal character avoids the regex engine, which is several times slower.
    has_tab_or_cr = line.contains("\t") | line.contains("\r")
    return array_remove(
        when(has_tab_or_cr, split(line, "[ \t\r]")).otherwise(split(line, " ")), ""
    )


def find_near_duplicate_lines(
    lines: DataFrame, min_percent: int, counters: int, packed: bool
) -> DataFrame:
    """Return the ``place`` of each ``line`` with at least ``min_percent`` word Jaccard similarity to an earlier one.

    ``lines`` must be distinct, contain words, and have unique sortable ``place`` values. One match per line
    is enough, so a cluster of similar lines never yields all its pairs: each line is first compared with the
    earliest line for one of its prefix words, and only unmatched lines probe the rest, until their first match.
    """
    keyed = lines.withColumn("key", xxhash64("line"))
    find_candidates = (
        packed_postings.find_candidate_postings if packed else _find_candidate_postings
    )
    candidate_postings = stored(
        find_candidates(keyed, min_percent, counters), "line-postings"
    )

    # Keep only the few lines that have a candidate match, and number them in corpus order.
    candidates = stored(
        Lookup(candidate_postings.select("key", "size").distinct(), ["key"]).join(
            keyed, "inner"
        ),
        "suspect-lines",
    )
    candidates = stored(
        candidates.orderBy("place").withColumn("number", monotonically_increasing_id()),
        "suspect-lines",
    )
    postings = Lookup(candidates.select("key", "number"), ["key"]).join(
        candidate_postings
    )
    texts = candidates.select("number", "line")

    with_leader = Lookup(
        postings.groupBy("word").agg(F.min("number").alias("leader")), ["word"]
    ).join(postings)
    # Use the latest leader: a word shared with unrelated lines has an earlier one than the cluster's own words.
    pairs = (
        with_leader.where("leader < number")
        .groupBy("number")
        .agg(F.max("leader").alias("leader"))
    )
    pairs = pairs.join(candidates.alias("a"), "number")
    pairs = pairs.join(
        candidates.withColumnRenamed("number", "leader").alias("b"), "leader"
    )
    first_pass = stored(
        pairs.select("number", "leader", _is_similar(min_percent).alias("matched")),
        "tried-lines",
    )

    needs_check = _may_match(min_percent) & expr(
        "b.number < a.number AND b.number != a.leader"
    )
    unmatched = Lookup(
        first_pass.where("NOT matched").drop("matched"), ["number"]
    ).join(postings, "inner")
    probes = stored(
        _semi_join_postings(unmatched, postings, needs_check), "line-postings"
    )
    targets = postings.join(probes.select("word"), "word", "left_semi")
    second_pass = _semi_join_postings(
        probes.join(texts, "number"),
        targets.join(texts, "number"),
        needs_check & _is_similar(min_percent),
    )
    matched = (
        first_pass.where("matched").select("number").union(second_pass.select("number"))
    )
    return candidates.join(matched, "number", "left_semi").select("place")


def _find_candidate_postings(
    lines: DataFrame, min_percent: int, counters: int
) -> DataFrame:
    """Return the prefix postings that pass all filters against at least one posting of another line."""
    postings = _build_prefix_postings(lines, min_percent, counters)
    return _semi_join_postings(
        postings, postings, _may_match(min_percent) & (col("a.key") != col("b.key"))
    )


def _build_frequency_table(lines: DataFrame, counters: int) -> DataFrame:
    """Return one row with an array of ``counters`` bytes, each the log-scaled frequency of the words hashed to it.

    Colliding words get the same frequency. Any consistent word order keeps the join exact, and a
    fixed-size table reaches every task without a shuffle of all words or an unbounded broadcast.
    """
    occurrences = lines.select(explode(split_line_words(col("line"))).alias("word"))
    slots = occurrences.select(_slot(xxhash64("word"), counters).alias("id"))
    counts = slots.union(lines.sparkSession.range(counters)).groupBy("id").count()
    packed_entry = col("id") * 128 + floor(2.5 * log2("count"))
    levels = transform(
        sort_array(collect_list(packed_entry)), lambda entry: (entry % 128).cast("byte")
    )
    pages = counts.groupBy(floor(col("id") / _COUNTERS_PER_PAGE).alias("page")).agg(
        levels.alias("levels")
    )
    sorted_pages = sort_array(collect_list(struct("page", "levels")))
    return stored(
        pages.agg(flatten(sorted_pages["levels"]).alias("levels")), "word-rarity"
    )


def _slot(word_hash: Column, counters: int) -> Column:
    return word_hash.bitwiseAND(counters - 1)


def _build_prefix_postings(
    lines: DataFrame, min_percent: int, counters: int
) -> DataFrame:
    """Return one posting per prefix word: its hash and ``position``, and the line's ``key``, ``size`` and bitmaps.

    All columns that the join requires must be non-nullable. Spark would otherwise add different filters to
    its two sides, and then compute and shuffle the postings twice.
    """
    hashes = transform(
        split_line_words(coalesce("line", lit(""))), lambda word: xxhash64(word)
    )
    hashed = lines.select(
        "key", pushdown_barrier(array_distinct(hashes)).alias("hashes")
    )
    size = F.size("hashes")

    def build_bitmap(mask: int = 0) -> Column:
        """Build a bitmap by toggling one bit for each word whose hash has all bits of ``mask`` set."""

        def toggle_bit(acc: Column, word_hash: Column) -> Column:
            bit = call_function(
                "shiftleft", lit(1).cast("long"), shiftright(word_hash, 40).cast("int")
            )
            toggled = acc.bitwiseXOR(bit)
            return (
                when(word_hash.bitwiseAND(mask) == mask, toggled).otherwise(acc)
                if mask
                else toggled
            )

        return aggregate("hashes", lit(0).cast("long"), toggle_bit)

    def to_sort_key(word_hash: Column) -> Column:
        # Levels are never null, but Spark uses a primitive sort only for arrays of non-nullable elements.
        level = coalesce(
            get("levels", _slot(word_hash, counters).cast("int")).cast("long"), lit(0)
        )
        return shiftleft(level, 56).bitwiseOR(shiftrightunsigned(word_hash, 8))

    by_rarity = sort_array(transform("hashes", to_sort_key))
    extra_bitmaps = (
        when(size > threshold, build_bitmap(part)).alias(f"part_{part}")
        for part, threshold in _PARTS_BEYOND.items()
    )
    # A lambda cannot contain a subquery, but Spark inlines this column into it, so the table isn't copied per row.
    signatures = hashed.withColumn(
        "levels", _build_frequency_table(lines, counters).scalar()
    ).select(
        "key",
        size.alias("size"),
        coalesce(build_bitmap(), lit(0)).alias("bitmap"),
        *extra_bitmaps,
        by_rarity.alias("by_rarity"),
    )
    prefix = expr(f"slice(by_rarity, 1, int(size * {100 - min_percent}L DIV 100) + 1)")
    postings = signatures.select("*", posexplode(prefix).alias("position", "ranked"))
    return postings.withColumn("word", F.hash("ranked")).drop("by_rarity", "ranked")


def _semi_join_postings(
    postings: DataFrame, other_postings: DataFrame, condition: Column
) -> DataFrame:
    """Return the postings ``a`` that satisfy ``condition`` with at least one posting ``b`` of the same word."""
    same_word = col("a.word") == col("b.word")
    return postings.alias("a").join(
        other_postings.alias("b").hint("merge"), same_word & condition, "left_semi"
    )


def _may_match(min_percent: int) -> Column:
    """Build length, positional and bitmap filters for postings ``a`` and ``b`` of two lines' first shared word."""
    size_a = col("a.size").cast("long")
    size_b = col("b.size").cast("long")
    length_filter = (100 * size_a >= min_percent * size_b) & (
        100 * size_b >= min_percent * size_a
    )
    max_overlap = least(size_a - col("a.position"), size_b - col("b.position"))
    positional_filter = (100 + min_percent) * max_overlap >= min_percent * (
        size_a + size_b
    )

    # Each differing bit in a subset's bitmaps implies a word in that subset that only one line contains.
    def hamming_distance(*bitmap_cols: str) -> Column:
        return bit_count(
            expr(" ^ ".join(f"a.{name} ^ b.{name}" for name in bitmap_cols))
        )

    def is_within_bound(distance: Column) -> Column:
        return (100 + min_percent) * distance <= (100 - min_percent) * (size_a + size_b)

    quarters = [(), ("part_1",), ("part_2",), ("bitmap", "part_1", "part_2")]
    quarter_distance = sum(
        hamming_distance("part_3", *other_cols) for other_cols in quarters
    )
    subset_distance = coalesce(
        quarter_distance,
        hamming_distance("part_1") + hamming_distance("bitmap", "part_1"),
        lit(0),
    )
    # Evaluate the most selective filter first.
    return (
        is_within_bound(hamming_distance("bitmap"))
        & length_filter
        & positional_filter
        & is_within_bound(subset_distance)
    )


def _is_similar(min_percent: int) -> Column:
    """Check the exact Jaccard similarity of lines ``a`` and ``b``, using their words rather than hashes."""
    overlap = F.size(
        array_intersect(
            split_line_words(col("a.line")), split_line_words(col("b.line"))
        )
    ).cast("long")
    return (100 + min_percent) * overlap >= min_percent * (
        col("a.size").cast("long") + col("b.size")
    )
