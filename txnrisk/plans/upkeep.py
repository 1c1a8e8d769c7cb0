"""Table maintenance: compaction and listing unused folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from txnrisk.sources.tables import Table


def compact_table(
    spark: SparkSession, table: str, sort_by: Sequence[str] = ()
) -> list[str]:
    """Compact a table into one folder of plain Parquet that any tool can read, and return that folder.

    Schedule this alongside a streaming job, since its micro-batches are append-only. Predictions and
    alerts are partitioned by ``event_date``, so reports filtered with ``--days`` get partition pruning.
    """
    target = Table(spark, table)
    target.compact(sort_by)
    return target.folders()


def unused_folders(spark: SparkSession, table: str) -> list[str]:
    """List the folders that a table no longer uses, for a retention job to remove.

    A running job may still be reading or writing the most recent folders, so remove only old ones.
    """
    return Table(spark, table).unused_folders()
