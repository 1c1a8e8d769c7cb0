"""Incrementally maintained fraud rates over a stream of prediction upserts.

Streaming aggregations do not support retractions, but an update must retract the previous row's
contribution, possibly from another group. To handle this, an aggregation collects each key's versions
(required columns only), tagged with their micro-batch, which identifies the latest row both before and
after that batch. Each batch accesses only its own keys in the state store and adds the deltas to the
``totals`` table in the job's directory. Per-key Python calls are avoided, as they would dominate the runtime.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.times import hour_start, parse_timestamp_utc
from txnrisk.functions.values import finite_or_null
from txnrisk.functions.verdicts import fraud_rate, is_flagged
from txnrisk.operators.keyed import MergeRule
from txnrisk.operators.writes import has_key
from txnrisk.schemas import (
    BIGINT,
    EVENT_TIME,
    PREDICTION_KEY,
    PREDICTION_WRITE,
    build_schema,
)
from txnrisk.sources.stores import read_predictions
from txnrisk.sources.tables import Table
from txnrisk.sources.topics import stream_parquet
from txnrisk.streaming.runner import start_stateful_job, build_stateful_session


def track_hourly_counts(
    spark: SparkSession,
    writes: str,
    folder: str,
    checkpoint: str,
    start_from: str | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain prediction counts per model and clock hour; see ``read_hourly_counts``."""
    changelog_df = _build_changelog_stream(
        spark, writes, folder, [EVENT_TIME], start_from, state_partitions
    )
    deltas_df = changelog_df.select(
        "model",
        hour_start(parse_timestamp_utc()).alias("hour_start"),
        *_build_signed_count_columns(),
    )
    return _update_running_totals(
        deltas_df, ["model", "hour_start"], folder, checkpoint, interval
    )


def track_merchant_rates(
    spark: SparkSession,
    writes: str,
    folder: str,
    checkpoint: str,
    start_from: str | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain prediction counts and flagged amounts per merchant; see ``read_merchant_rates``.

    Amounts are summed as integer cents so that retractions introduce no floating-point error.
    """
    changelog_df = _build_changelog_stream(
        spark, writes, folder, ["merchant", "amt"], start_from, state_partitions
    )
    fraud_cents = coalesce(
        when(is_flagged(), F.round(finite_or_null("amt") * 100).try_cast("bigint")),
        lit(0),
    )
    deltas_df = changelog_df.select(
        "merchant",
        *_build_signed_count_columns(),
        (col("sign") * fraud_cents).alias("fraud_cents"),
    )
    return _update_running_totals(deltas_df, ["merchant"], folder, checkpoint, interval)


def read_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts and fraud rate for each model and hour with at least one current row."""
    return _read_nonempty_groups(spark, folder).select(
        "model", "hour_start", "total_count", "fraud_count", fraud_rate()
    )


def read_merchant_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts, fraud rate and flagged amount in cents for each merchant with at least one current row."""
    return _read_nonempty_groups(spark, folder).select(
        "merchant", "total_count", "fraud_count", fraud_rate(), "fraud_cents"
    )


def _build_changelog_stream(
    spark: SparkSession,
    writes: str,
    folder: str,
    extra_cols: Sequence[str],
    start_from: str | None,
    state_partitions: int | None,
) -> DataFrame:
    """Build a changelog stream with ``sign`` 1 for each new current row and -1 for the row it replaces.

    The predictions at ``start_from`` are snapshotted on the first run and ordered before all writes.
    """
    spark = build_stateful_session(
        spark, state_partitions or spark.sparkContext.defaultParallelism, on_disk=True
    )
    value_cols = ["prediction", *extra_cols]
    # In a stream, current_timestamp() is the batch's recorded start time. Negate it so the earlier batch wins ties.
    current_batch_tag = -unix_micros(current_timestamp())

    def to_versioned_rows(
        df: DataFrame, write_seq: Column, is_write: bool
    ) -> DataFrame:
        order_cols = [
            lit(is_write).alias("is_write"),
            write_seq.cast(BIGINT).alias("seq"),
            current_batch_tag.alias("batch"),
        ]
        return df.select(
            *PREDICTION_KEY, struct(*order_cols, *value_cols).alias("version")
        )

    writes_df = stream_parquet(spark, writes, PREDICTION_WRITE).where(has_key())
    stream_df = to_versioned_rows(
        _deduplicate_within_batches(
            writes_df.select(*PREDICTION_KEY, "write_seq", *value_cols)
        ),
        col("write_seq"),
        True,
    )
    if start_from:
        snapshot_table = Table(spark, f"{folder}/opening")
        if not snapshot_table.exists():
            snapshot_table.replace(
                read_predictions(spark, start_from).select(*PREDICTION_KEY, *value_cols)
            )
        snapshot_df = stream_parquet(
            spark, snapshot_table.folders()[0], snapshot_table.read().schema
        )
        stream_df = stream_df.union(to_versioned_rows(snapshot_df, lit(0), False))

    history_df = stream_df.groupBy(*PREDICTION_KEY).agg(
        collect_set("version").alias("versions")
    )
    prior_versions = F.filter(
        "versions", lambda version: version["batch"] != current_batch_tag
    )
    latest_df = history_df.select(
        "model",
        array_max("versions").alias("new"),
        array_max(prior_versions).alias("old"),
    )
    changed_df = latest_df.where(col("new.batch") == current_batch_tag)
    changelog_df = changed_df.selectExpr(
        "model", "stack(2, 1, new, -1, old) AS (sign, version)"
    ).where("version IS NOT NULL")
    return changelog_df.select(
        "sign", "model", *(f"version.{name}" for name in value_cols)
    )


def _deduplicate_within_batches(writes: DataFrame) -> DataFrame:
    """Keep the latest write per key in each Arrow batch to limit state growth for frequently updated keys."""
    key_cols = list(PREDICTION_KEY)

    # A closure is serialized with the tasks, so executors do not need this package installed.
    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_pdf = (
                batch.select([*key_cols, "write_seq"])
                .to_pandas()
                .sort_values("write_seq")
            )
            yield batch.take(
                sorted_pdf.drop_duplicates(key_cols, keep="last").index.to_numpy()
            )

    return writes.mapInArrow(deduplicate, writes.schema)


def _update_running_totals(
    deltas_df: DataFrame,
    group_cols: list[str],
    folder: str,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that adds deltas to the running totals, dropping rows with a null in any grouping column."""
    sum_cols = [name for name in deltas_df.columns if name not in group_cols]
    schema = build_schema(deltas_df.schema, **dict.fromkeys(sum_cols, BIGINT))
    totals_table = Table(deltas_df.sparkSession, f"{folder}/totals").declare(
        schema, MergeRule(group_cols, sums=sum_cols)
    )
    return start_stateful_job(
        deltas_df.dropna(subset=group_cols), totals_table, checkpoint, interval
    )


def _build_signed_count_columns() -> list[Column]:
    sign = col("sign")
    return [
        sign.alias("row_count"),
        when(isnotnull("prediction"), sign).otherwise(0).alias("total_count"),
        when(is_flagged(), sign).otherwise(0).alias("fraud_count"),
    ]


def _read_nonempty_groups(spark: SparkSession, folder: str) -> DataFrame:
    return Table(spark, f"{folder}/totals").read().where("row_count > 0")
