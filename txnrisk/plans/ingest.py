"""Jobs that ingest transaction CSVs, combine source files and publish transactions to a topic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from txnrisk.operators import deliveries
from txnrisk.operators.cleaning import parse_dates
from txnrisk.operators.keyed import MergeRule
from txnrisk.operators.messages import encode_transactions
from txnrisk.operators.reshape import combine_datasets
from txnrisk.schemas import NUMBERED_TRANSACTION
from txnrisk.sources.datasets import read_raw_lines, read_transactions
from txnrisk.sources.tables import Table
from txnrisk.sources.topics import Topic


def ingest_csv(
    spark: SparkSession, source: str, table: str, quarantine: str | None = None
) -> DataFrame:
    """Load CSV files into a typed table, quarantine invalid lines, and return the table.

    Each load replaces all rows from the same files in both tables, so original or corrected files can
    be safely reloaded. The quarantine path defaults to ``<table>_quarantine``.
    """
    merge_rule = MergeRule(["file_name"], whole_groups=True)
    target_table = Table(spark, table).declare(deliveries.LOADED_LINE, merge_rule)
    quarantine_table = Table(
        spark, quarantine or f"{table.rstrip('/')}_quarantine"
    ).declare(deliveries.QUARANTINED_LINE, merge_rule)
    raw_df = read_raw_lines(spark, source)
    validated_df = deliveries.select_lines_to_store(deliveries.validate_lines(raw_df))
    # Add a placeholder row per file so its old rows are replaced even in a table that receives no new lines from it.
    staged_df = validated_df.unionByName(
        raw_df.select("file_name").distinct(), allowMissingColumns=True
    )
    remaining_df = target_table.replace_groups(
        staged_df, isnotnull("line_no") & isnull("reason")
    )
    quarantine_table.replace_groups(
        remaining_df.to(deliveries.QUARANTINED_LINE), isnotnull("reason")
    )
    return target_table.read()


def combine_files(
    spark: SparkSession, sources: Mapping[str, str], table: str
) -> DataFrame:
    """Union the named sources, parse timestamps and dates, then overwrite and return the table."""
    source_dfs = (
        read_transactions(spark, path)
        .to(NUMBERED_TRANSACTION)
        .select(lit(name).alias("source"), "*")
        for name, path in sources.items()
    )
    return (
        Table(spark, table).replace(parse_dates(combine_datasets(*source_dfs))).read()
    )


def publish_file(spark: SparkSession, source: str, topic: Topic) -> None:
    """Publish each row of a transaction file to the topic as a JSON message."""
    topic.publish(encode_transactions(read_transactions(spark, source)))
