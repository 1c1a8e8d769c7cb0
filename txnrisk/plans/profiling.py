"""Profiling and exploratory analysis reports on the transaction history."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnrisk.operators import exploration
from txnrisk.operators.amounts import amount_percentile
from txnrisk.operators.cleaning import parse_dates
from txnrisk.operators.profiling import describe_columns, preview_rows, summarize_table
from txnrisk.operators.reshape import combine_datasets
from txnrisk.schemas import EVENT_TIME, NUMBERED_TRANSACTION, TRANSACTION
from txnrisk.session import run_concurrently
from txnrisk.sources.datasets import read_transactions
from txnrisk.sources.tables import Table

FILE_ORDER = ("file_no", "row_no", EVENT_TIME, "trans_num")


def read_history(spark: SparkSession, sources: Sequence[str]) -> DataFrame:
    """Read transaction files and union them by column name. Sort by ``FILE_ORDER`` to restore source order."""
    source_dfs = (
        read_transactions(spark, path).to(NUMBERED_TRANSACTION) for path in sources
    )
    return combine_datasets(
        *(df.withColumn("file_no", lit(index)) for index, df in enumerate(source_dfs))
    )


def write_profile(
    spark: SparkSession, sources: Sequence[str], folder: str
) -> DataFrame:
    """Profile transaction files: shape, types, missing and distinct counts, duplicates, statistics and a preview.

    Overwrites the ``summary``, ``statistics`` and ``first_rows`` tables in ``folder`` and returns the summary.
    """
    history_df = read_history(spark, sources)
    transactions_df = parse_dates(history_df).select(TRANSACTION.names)
    table_builders = {
        "summary": lambda: summarize_table(transactions_df),
        "statistics": lambda: describe_columns(transactions_df),
        "first_rows": lambda: parse_dates(preview_rows(history_df, FILE_ORDER)).select(
            transactions_df.columns
        ),
    }
    return _replace_tables(spark, folder, table_builders)["summary"].read()


def write_pattern_report(
    spark: SparkSession,
    sources: Sequence[str],
    folder: str,
    dimensions: Sequence[str] = exploration.PATTERN_DIMENSIONS,
) -> DataFrame:
    """Overwrite and return the report of each class's distribution across the given dimensions.

    Each chart's data is one partition of the report table, so all charts are replaced together.
    """
    distribution_df = exploration.class_distribution(
        read_history(spark, sources), dimensions
    )
    return (
        Table(spark, folder).replace(distribution_df, partition_by=["dimension"]).read()
    )


def write_exploration(
    spark: SparkSession, sources: Sequence[str], folder: str, as_of_year: int
) -> None:
    """Overwrite the tables for all exploration charts: classes, amounts, categories, ages and patterns.

    Ages are computed as of ``as_of_year`` to keep the report reproducible.
    """
    history_df = read_history(spark, sources)
    table_builders = {
        "class_balance": lambda: exploration.class_balance(history_df),
        "amount_percentile": lambda: amount_percentile(history_df),
        "amount_histogram": lambda: exploration.amount_histogram(history_df),
        "category_ranking": lambda: exploration.rank_categories(
            exploration.category_share_diff(history_df)
        ),
        "age_density": lambda: exploration.age_density(history_df, as_of_year),
        "patterns": lambda: exploration.class_distribution(history_df),
    }
    _replace_tables(spark, folder, table_builders)


def _replace_tables(
    spark: SparkSession,
    folder: str,
    table_builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, Table]:
    """Build and overwrite the named tables concurrently."""

    def replace_table(name: str) -> Table:
        return Table(spark, f"{folder}/{name}").replace(table_builders[name]())

    return dict(
        zip(
            table_builders,
            run_concurrently(
                spark, *(partial(replace_table, name) for name in table_builders)
            ),
        )
    )
