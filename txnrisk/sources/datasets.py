"""Read job inputs by path, regardless of storage format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnrisk.operators.cleaning import format_dates
from txnrisk.operators.reshape import require_columns
from txnrisk.schemas import CSV_LINE, STANDARD_TABLES, TRANSACTION
from txnrisk.sources.csv_files import read_csv_lines, read_transactions_csv
from txnrisk.sources.tables import Table

# A file, directory or glob with one of these extensions is read as CSV; anything else as a table or Parquet.
CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")


def read_dataset(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a versioned table or plain Parquet. Passing ``schema`` selects its columns and skips schema inference."""
    table = Table(spark, path)
    if table.exists():
        return table.read().to(schema) if schema else table.read()
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read transactions from CSV, Parquet or a table, with the event time and date of birth as strings."""
    if path.endswith(CSV_EXTENSIONS):
        return read_transactions_csv(spark, path)
    transactions = read_dataset(spark, path)
    require_columns(transactions, TRANSACTION.names)
    return format_dates(transactions)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from CSV files or from a dataset that already contains them."""
    return (
        read_csv_lines(spark, path)
        if path.endswith(CSV_EXTENSIONS)
        else read_dataset(spark, path, CSV_LINE)
    )


def get_standard_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a standard table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_standard_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    """Read one or more standard tables with the same schema from ``data_dir`` into a single DataFrame."""
    return spark.read.schema(STANDARD_TABLES[table_names[0]]).parquet(
        *(get_standard_table_path(data_dir, name) for name in table_names)
    )
