"""CSV readers and writers for transaction files and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, count, lit, monotonically_increasing_id, nullif
from pyspark.sql.types import StructField, StructType

from txnrisk.functions.values import value_or_null
from txnrisk.operators.lookup import Lookup
from txnrisk.operators.reshape import require_columns
from txnrisk.schemas import CSV_LINE, NUMBERED_TRANSACTION, TRANSACTION
from txnrisk.session import stored

_WHITESPACE = "".join(map(chr, range(ord(" ") + 1)))
_TRANSACTION_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": True,
    "ignoreTrailingWhiteSpace": True,
}
# RFC 4180 quoting. A fixed line separator keeps carriage returns inside values from being rewritten.
_REPORT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_transactions_csv(
    spark: SparkSession, path: str, infer: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read well-formed transaction files that share one header. An unnamed index column becomes ``row_no``.

    ``path`` is a file, directory or glob, optionally compressed. Fields are trimmed and cast to their declared
    types; empty values and failed casts become null. With ``infer``, Spark infers the schema in an
    extra pass instead. With ``multi_line``, quoted fields may contain line breaks, but each file is then read
    by a single task. For files that may be malformed or have different headers, prefer
    ``read_csv_lines`` and the ingest job.
    """
    options = _TRANSACTION_CSV_OPTIONS | (
        {"multiLine": True, "lineSep": "\n"} if multi_line else {}
    )
    detected_schema = spark.read.csv(path, inferSchema=infer, **options).schema
    # Spark names the unnamed column _c0, which would fail header validation, so restore the empty name.
    file_schema = StructType(
        [
            StructField("" if f.name == "_c0" else f.name, f.dataType)
            for f in detected_schema
        ]
    )
    raw_df = spark.read.csv(
        path, file_schema, enforceSchema=False, **options
    ).withColumnRenamed("", "row_no")
    if infer:
        return raw_df
    require_columns(raw_df, TRANSACTION.names)
    fields = [field for field in NUMBERED_TRANSACTION if field.name in raw_df.columns]
    trimmed_cols = (
        nullif(btrim(field.name, lit(_WHITESPACE)), lit("")) for field in fields
    )
    return raw_df.select(
        [
            col.try_cast(field.dataType).alias(field.name)
            for col, field in zip(trimmed_cols, fields)
        ]
    )


def write_transactions_csv(transactions: DataFrame, path: str) -> None:
    """Write transactions to a new directory in the source CSV format, with ``row_no`` as the unnamed first column."""
    output_df = transactions.select(NUMBERED_TRANSACTION.names).withColumnRenamed(
        "row_no", ""
    )
    output_df.write.csv(path, emptyValue="", **_REPORT_CSV_OPTIONS)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file_name, line_no, line_text) rows, numbered from 1 within each file.

    Large files are still read in parallel splits. A line's number is its position within its split
    plus the total line count of the preceding splits.
    """
    raw_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_no"),
        F.col("value").alias("line_text"),
    )
    # File splits can change with cluster size, so materialize once to keep the aggregation and join consistent.
    lines = stored(raw_df, "csv-lines")

    splits = lines.groupBy("file_name", "split_start").agg(
        count("*").alias("lines"), F.max("read_no").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    split_offsets = splits.select(
        "file_name", "split_start", (cumulative_lines - F.col("last")).alias("shift")
    )
    lines_with_offsets = Lookup(split_offsets, ["file_name", "split_start"]).join(lines)
    return lines_with_offsets.withColumn(
        "line_no", F.col("read_no") + F.col("shift")
    ).select(CSV_LINE.names)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new directory. Nulls, NaNs and empty strings become empty fields."""
    normalized_df = df.select(
        [value_or_null(field).alias(field.name) for field in df.schema]
    )
    normalized_df.write.csv(path, emptyValue="", **_REPORT_CSV_OPTIONS)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by ``write_report_csv``, failing on any record that doesn't match the schema."""
    return spark.read.csv(
        path, schema, multiLine=True, mode="FAILFAST", **_REPORT_CSV_OPTIONS
    )
