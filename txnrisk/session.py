"""Spark session setup, the cluster's shared work directory, and DataFrame materialization helpers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this encoding has min/max statistics for predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column operation slows down the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "txnrisk",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Results don't depend on them, so any session works."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss.

    ``spark.checkpoint.dir`` must be set on a cluster. A local session may leave it unset and
    falls back to a temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = _get_temp_dir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/txnrisk/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back. Prefer this to a checkpoint for large results."""
    path = make_work_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` for reuse across several writes, and unpersist it on exit.

    Concurrent writes would otherwise each compute it. Lost blocks are recomputed.
    """
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def build_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``overrides``, so jobs never modify the caller's session."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            try:
                session.conf.set(key, value)
            except AnalysisException:
                # Skip static configs that getOrCreate() left on an existing session, where they have no effect.
                if key in overrides or session.conf.isModifiable(key):
                    raise
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="txnrisk-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
