"""Reporting jobs: the dashboard tables, the CSV report and the BI dataset."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.monitoring import dashboard_panels, filter_time_window
from txnrisk.operators.reporting import build_report_dataset
from txnrisk.plans.store import apply_writes
from txnrisk.schemas import PREDICTION
from txnrisk.sources.csv_files import read_report_csv, write_report_csv
from txnrisk.sources.stores import read_predictions
from txnrisk.sources.tables import Table

REPORT_NAME = "fraud_report_%Y%m%d_%H%M%S"


def refresh_dashboard(
    spark: SparkSession, store: str, writes: str, folder: str
) -> DataFrame:
    """Apply pending writes to the store, then overwrite the table ``<folder>/panels`` and return it.

    The table is partitioned by panel. All panels are computed in a single scan of one store snapshot
    and replaced together, so they are always consistent.
    """
    predictions = apply_writes(
        spark, writes, store, quarantine=f"{folder}/keyless_writes", append_only=True
    )
    return (
        Table(spark, f"{folder}/panels")
        .replace(dashboard_panels(predictions), partition_by=["panel"])
        .read()
    )


def export_window(
    spark: SparkSession,
    store: str,
    folder: str,
    hours: int = 24,
    anchor: str = "earliest",
) -> DataFrame:
    """Export the time window's predictions to a CSV report named with the run's UTC timestamp, and read it back."""
    report_path = f"{folder}/{datetime.now(timezone.utc):{REPORT_NAME}}"
    write_report_csv(
        filter_time_window(read_predictions(spark, store), hours, anchor), report_path
    )
    return read_report_csv(spark, report_path, PREDICTION)


def refresh_bi_dataset(spark: SparkSession, store: str, folder: str) -> DataFrame:
    """Overwrite the dataset that the BI report imports, and return it."""
    return (
        Table(spark, folder)
        .replace(build_report_dataset(read_predictions(spark, store)))
        .read()
    )
