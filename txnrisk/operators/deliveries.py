"""Parse and validate incoming CSV files, given as rows of (file_name, line_no, line_text).

Lines are processed independently in any partition, so one large file parallelizes as well as many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    when,
)

from txnrisk.functions.csv_text import (
    TYPE_BITS,
    castable_types_mask,
    is_blank,
    split_fields,
    try_cast_strict,
)
from txnrisk.operators.lookup import Lookup
from txnrisk.operators.reshape import pushdown_barrier
from txnrisk.schemas import BIGINT, CSV_LINE, TEXT, TYPED_TRANSACTION, build_schema
from txnrisk.session import checkpointed

LOADED_LINE = build_schema(
    build_schema(file_name=TEXT, line_no=BIGINT), TYPED_TRANSACTION
)
QUARANTINED_LINE = build_schema(CSV_LINE, reason=TEXT, detail=TEXT)

# Validation outcomes for a data line, in order of precedence.
BLANK, WRONG_WIDTH, BAD_VALUE, GOOD = OUTCOMES = (
    "blank",
    "wrong_width",
    "bad_value",
    "good",
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return every data line with its 22 typed fields, its ``outcome`` and, if invalid, an error ``detail``."""
    return _parse_and_validate(lines, _build_layout_lookup(_extract_headers(lines)))


def select_lines_to_store(validated_df: DataFrame) -> DataFrame:
    """Return the non-blank lines. ``reason`` and ``line_text`` are populated only for invalid lines."""
    error_cols = {
        "reason": when(_is_invalid(), col("outcome")),
        "line_text": when(_is_invalid(), col("line_text")),
    }
    return (
        validated_df.where(~is_blank("line_text"))
        .withColumns(error_cols)
        .select(*LOADED_LINE.names, *error_cols, "detail")
    )


def select_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine, with their raw text and rejection reason."""
    return (
        validated_df.where(_is_invalid())
        .withColumnRenamed("outcome", "reason")
        .select(QUARANTINED_LINE.names)
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Summarize each file: whether it has an index column, line counts by outcome, and the first invalid line."""
    layout_lookup = _build_layout_lookup(_extract_headers(lines))
    count_exprs = {"data_lines": count("outcome")} | {
        f"{outcome}_lines": count_if(col("outcome") == outcome) for outcome in OUTCOMES
    }
    outcomes_df = _parse_and_validate(lines, layout_lookup).select(
        "file_name", "has_index", "line_no", "outcome"
    )
    all_files_df = layout_lookup.table.select("file_name", "has_index")
    return (
        outcomes_df.unionByName(all_files_df, allowMissingColumns=True)
        .groupBy("file_name", "has_index")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min(when(_is_invalid(), col("line_no"))).alias("first_bad_line"),
        )
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each file and column, using lines whose field count matches the header.

    Each value maps to a bitmask of the types it can be cast to, so a single ``bit_and`` gives the column's type.
    """
    headers_df = checkpointed(_extract_headers(lines))
    fields = when(size("fields") == col("width"), col("fields"))
    values_df = _split_lines(lines, _build_layout_lookup(headers_df)).select(
        "file_name", posexplode(fields).alias("index", "value")
    )
    type_masks_df = (
        values_df.where("value IS NOT NULL")
        .groupBy("file_name", "index")
        .agg(
            bit_and(castable_types_mask(col("value"))).alias("fits"),
            count("*").alias("value_count"),
        )
    )
    columns_df = headers_df.select(
        "file_name", posexplode("names").alias("index", "name")
    )
    candidate_types = [
        when(col("fits").bitwiseAND(bit) != 0, dtype.simpleString())
        for dtype, bit in TYPE_BITS.items()
    ]
    return columns_df.join(type_masks_df, ["file_name", "index"], "left").select(
        "file_name",
        (col("index") + 1).alias("position"),
        coalesce("name", when(col("index") == 0, "_c0").otherwise("")).alias(
            "column_name"
        ),
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        coalesce("value_count", lit(0)).alias("value_count"),
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line. Aggregating strings requires a sort, so filter to header candidates first."""
    header_numbers_df = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no")
    )
    candidates_df = lines.where(
        col("line_no") <= header_numbers_df.agg(F.max("header_no")).scalar()
    )
    headers_df = candidates_df.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        min_by("line_text", "line_no").alias("header"),
    )
    return headers_df.withColumns(
        {"has_index": col("header").startswith(","), "names": split_fields("header")}
    )


def _build_layout_lookup(headers_df: DataFrame) -> Lookup:
    """Build a lookup of the per-file metadata needed to parse a line."""
    return Lookup(
        headers_df.select(
            "file_name", "header_no", "has_index", size("names").alias("width")
        ),
        ["file_name"],
    )


def _split_lines(lines: DataFrame, layout_lookup: Lookup) -> DataFrame:
    data_lines_df = (
        layout_lookup.join(lines, "inner")
        .where("line_no > header_no")
        .drop("header_no")
    )
    return data_lines_df.withColumn(
        "fields", pushdown_barrier(split_fields("line_text"))
    )


def _parse_and_validate(lines: DataFrame, layout_lookup: Lookup) -> DataFrame:
    offset = col("has_index").cast("int")
    names = TYPED_TRANSACTION.names
    raw_df = _split_lines(lines, layout_lookup).withColumns(
        {name: get("fields", offset + i) for i, name in enumerate(names)}
    )

    target_types = {
        field.name: field.dataType
        for field in TYPED_TRANSACTION
        if field.dataType != TEXT
    }
    not_null_flags = {f"_has_{name}": isnotnull(name) for name in target_types}
    typed_df = raw_df.withColumns(
        not_null_flags
        | {
            name: try_cast_strict(col(name), dtype)
            for name, dtype in target_types.items()
        }
    )
    first_invalid_field = coalesce(
        *(when(col(f"_has_{name}") & isnull(name), name) for name in target_types)
    )

    has_wrong_width = size("fields") != col("width")
    outcome = (
        when(is_blank("line_text"), BLANK)
        .when(has_wrong_width, WRONG_WIDTH)
        .when(isnotnull("misfit"), BAD_VALUE)
        .otherwise(GOOD)
    )
    width_error = format_string("%d fields instead of %d", size("fields"), "width")
    validation_cols = {
        "outcome": outcome,
        "detail": when(has_wrong_width, width_error).otherwise(col("misfit")),
    }
    return (
        typed_df.withColumn("misfit", first_invalid_field)
        .withColumns(validation_cols)
        .drop("fields", "width", "misfit", *not_null_flags)
    )


def _is_invalid() -> Column:
    return col("outcome").isin(WRONG_WIDTH, BAD_VALUE)
