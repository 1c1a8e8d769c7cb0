"""Line-level deduplication: remove exact and near duplicates of earlier lines in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    get,
    inline_outer,
    isnull,
    length,
    lit,
    ltrim,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from txnrisk.functions.values import as_column, fingerprint
from txnrisk.llm.similar_lines import RARITY_COUNTERS, find_near_duplicate_lines
from txnrisk.operators.lookup import Lookup
from txnrisk.session import stored

_DOCUMENT_KEY = ["doc_id", "text_hash"]


def remove_repeated_lines(
    documents: DataFrame,
    min_percent: int = 80,
    counters: int = RARITY_COUNTERS,
    packed: bool = False,
) -> DataFrame:
    """Remove duplicate lines from each ``text`` and add their zero-based line numbers as ``removed_lines``.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. A line is removed if its word
    set (see ``similar_lines.split_line_words``) has a Jaccard similarity of at least ``min_percent`` percent
    with that of any earlier line in any document, even one that is itself removed. The result is exact for
    any power-of-two ``counters``; more counters rank a large vocabulary better, giving fewer candidate pairs.
    No Python runs in tasks, unless ``packed`` enables the cheaper filter step in ``packed_postings``.

    Lines without words are always kept. A null text stays null and, like an empty one, has no lines. Texts
    and lines are compared without truncation. Null ids sort last, and texts that share an id are ordered
    by hash. Duplicate rows (same id and text) count as one document and all get the same result. Other
    columns pass through, except that an existing ``removed_lines`` is replaced. Empty input gives empty output.
    """
    if not 0 < min_percent <= 100 or counters < 1 or counters.bit_count() != 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and counters a power of two"
        )
    row_struct = struct(*map(as_column, documents.drop("removed_lines").columns)).alias(
        "document"
    )
    keyed_df = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), "text", row_struct
    )
    texts = keyed_df.drop("document")

    exact_duplicates = Lookup(
        _find_exact_duplicates(texts),
        _DOCUMENT_KEY,
        any_repeated=bool_or("is_repeated"),
    )
    near_duplicates = find_near_duplicate_lines(
        _find_first_occurrences(texts, exact_duplicates), min_percent, counters, packed
    )
    near_duplicates = near_duplicates.select("place.*").select(
        *_DOCUMENT_KEY, array("line_no").alias("removed")
    )

    duplicates_by_document = (
        exact_duplicates.table.drop("is_repeated")
        .unionByName(near_duplicates)
        .groupBy(*_DOCUMENT_KEY)
    )
    removals = duplicates_by_document.agg(
        sort_array(flatten(collect_list("removed"))).alias("removed")
    )
    flagged_df = (
        Lookup(removals, _DOCUMENT_KEY)
        .join(keyed_df)
        .withColumn("removed", _null_to_empty_array("removed"))
    )
    split_df = flagged_df.withColumn(
        "lines", when(size("removed") > 0, split("text", "\n"))
    )
    text = coalesce(array_join(_remaining_lines()["line"], "\n"), "text")
    cleaned_df = split_df.select(
        col("document").withField("text", text).alias("document"), "removed"
    )
    return cleaned_df.select("document.*", col("removed").alias("removed_lines"))


def filter_repeated_lines(documents: DataFrame, min_percent: int = 80) -> DataFrame:
    """Apply ``remove_repeated_lines`` as a filter, returning only the input columns.

    Documents that lose all their words are dropped; those that had none to begin with are kept. If an
    ``n_chars`` column exists, it is recomputed where the text changed.
    """
    packed_df = documents.select(
        "doc_id", "text", struct(*map(as_column, documents.columns)).alias("original")
    )
    is_changed = size("removed_lines") > 0
    deduplicated_df = remove_repeated_lines(packed_df, min_percent).where(
        ~is_changed | _has_words(col("text"))
    )
    row = col("original").withField("text", col("text"))
    if "n_chars" in documents.columns:
        n_chars = length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, n_chars).otherwise(col("original.n_chars"))
        )
    return deduplicated_df.select(row.alias("row")).select("row.*")


def _has_words(text: Column) -> Column:
    return ltrim(text, lit(" \t\r\n")) != ""


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return, per document, its exact duplicate lines (``removed``) and a duplicate-row flag (``is_repeated``).

    Deduplicating by fingerprint first keeps boilerplate, however common, out of the similarity join.
    """
    keys = ["fingerprint_1", "fingerprint_2"]
    lines = _with_line_positions(
        texts.select(
            *_DOCUMENT_KEY,
            posexplode_outer(split("text", "\n")).alias("line_no", "line"),
        )
    )
    fingerprints = stored(
        lines.select(*fingerprint("line"), "place"), "line-fingerprints"
    )
    # Counting needs no sort, so count first and find first occurrences only for the few duplicated lines.
    duplicates = Lookup(
        fingerprints.groupBy(*keys).count().where("count > 1"), keys, "count"
    ).join(fingerprints, "inner")
    first_occurrences = Lookup(
        duplicates.groupBy(*keys).agg(F.min("place").alias("first")), keys
    )
    flagged_df = first_occurrences.join(duplicates).select(
        "place.*", (col("place") != col("first")).alias("is_later")
    )
    return flagged_df.groupBy(*_DOCUMENT_KEY).agg(
        collect_set(when(col("is_later"), col("line_no"))).alias("removed"),
        (count("*") > size(collect_set("line_no"))).alias("is_repeated"),
    )


def _find_first_occurrences(texts: DataFrame, exact_duplicates: Lookup) -> DataFrame:
    """Return each distinct ``line`` with the position (``place``) of its first occurrence."""
    flagged_df = exact_duplicates.join(texts)
    if exact_duplicates.measures["any_repeated"]:
        deduplicated_df = flagged_df.where("is_repeated").dropDuplicates(_DOCUMENT_KEY)
        flagged_df = flagged_df.where("is_repeated IS NOT TRUE").unionByName(
            deduplicated_df
        )
    split_df = flagged_df.select(
        *_DOCUMENT_KEY,
        split("text", "\n").alias("lines"),
        _null_to_empty_array("removed").alias("removed"),
    )
    return _with_line_positions(
        split_df.select(*_DOCUMENT_KEY, inline_outer(_remaining_lines()))
    )


def _with_line_positions(lines: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its position in the corpus (``place``)."""
    position = struct(isnull("doc_id").alias("last"), *_DOCUMENT_KEY, "line_no")
    return lines.where(_has_words(col("line"))).select(position.alias("place"), "line")


def _remaining_lines() -> Column:
    """Return (``line_no``, ``line``) structs for the ``lines`` not listed in ``removed``, in linear time."""
    line_numbers = array_except(sequence(lit(0), array_size("lines") - 1), "removed")
    return transform(
        line_numbers,
        lambda line_no: struct(
            line_no.alias("line_no"), get("lines", line_no).alias("line")
        ),
    )


def _null_to_empty_array(column_name: str) -> Column:
    return coalesce(column_name, array().cast("array<int>"))
