"""Helpers for starting micro-batch queries, shared by all streaming jobs in the library."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnrisk.files import Location
from txnrisk.session import SHUFFLE_PARTITIONS_SETTING, build_isolated_session
from txnrisk.sources.tables import BatchIdentity, Table

log = logging.getLogger(__name__)

# Applied to the query's cloned session. Micro-batches are cached too briefly to benefit from compression,
# and small ones should be coalesced so that they are cached and written in few partitions.
_BATCH_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# For state that grows with message volume: store it on disk and checkpoint only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_stream_writer(
    stream_df: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer with the given checkpoint location and trigger.

    With an ``interval`` such as ``"10 seconds"``, the query runs indefinitely. Without one, it processes
    all available data and stops, which suits scheduled jobs.
    """
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_job(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, BatchIdentity], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` with each micro-batch's DataFrame and ``BatchIdentity``.

    An error stops the query before the batch is committed, so a restart replays it. The identity
    includes the query ID stored in the checkpoint, because batch IDs restart from 0 with a new checkpoint
    and must not be mistaken for replays.
    """

    @cache
    def get_query_id() -> str:
        return json.loads(
            (Location(stream_df.sparkSession, checkpoint) / "metadata").read_text()
        )["id"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for key, value in _BATCH_SETTINGS.items():
            batch_df.sparkSession.conf.set(key, value)
        start_time = time.monotonic()
        on_batch(batch_df, BatchIdentity(get_query_id(), batch_id))
        log.info(
            "Finished batch %d of %s in %.1f s",
            batch_id,
            checkpoint,
            time.monotonic() - start_time,
        )

    return (
        build_stream_writer(stream_df, checkpoint, interval)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def build_stateful_session(
    spark: SparkSession, state_partitions: int, on_disk: bool = False
) -> SparkSession:
    """Build an isolated session for a stateful query. The state partition count cannot change once checkpointed."""
    settings = {SHUFFLE_PARTITIONS_SETTING: str(state_partitions)}
    return build_isolated_session(
        spark, settings | _ROCKSDB_STATE_SETTINGS if on_disk else settings
    )


def start_stateful_job(
    updates_df: DataFrame, table: Table, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a stateful query that upserts each micro-batch's updated rows into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch: BatchIdentity) -> None:
        if table.has_batch(batch):
            # A replayed batch must still be evaluated, or Spark will not update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch)

    return start_job(
        updates_df, upsert_batch, checkpoint, interval, output_mode="update"
    )
