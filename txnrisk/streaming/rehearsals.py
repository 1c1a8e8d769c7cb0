"""Crash-recovery testing of the scoring job on a recorded topic, before it runs on the live one.

A recovery test verifies that a cluster, its storage and a set of models work together. It writes all
output to its own folder, with the table layout defined by ``ScoringOutputs.under``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit

from txnrisk.files import Location
from txnrisk.models.catalog import load_models
from txnrisk.models.fitted import DEFAULT_MODELS
from txnrisk.sources.stores import Store, open_prediction_store
from txnrisk.sources.tables import BatchIdentity
from txnrisk.sources.topics import FolderTopic
from txnrisk.streaming.scoring import Scorer, ScoringOutputs


@dataclass
class FailingStore:
    """A store wrapper that simulates an outage by failing every upsert from ``from_batch`` onward."""

    store: Store
    from_batch: int
    happened: bool = False

    def upsert(self, rows: DataFrame, batch: BatchIdentity) -> None:
        if batch.number >= self.from_batch:
            self.happened = True
            raise ConnectionError(f"Rehearsed outage in batch {batch.number}")
        self.store.upsert(rows, batch)


def rehearse_restart(
    spark: SparkSession,
    recording: str,
    models: str,
    folder: str,
    start_from: str | None = None,
    batches: int = 3,
) -> int | None:
    """Score recorded messages in up to ``batches`` offset ranges, injecting a failure in the second-to-last.

    The failed micro-batch writes its predictions but not its alerts and is not committed, leaving the last
    range unread. The job is then restarted from its checkpoint twice: once to recover, and once with no
    new input. The resulting tables match those of an uninterrupted run.

    Returns the ID of the failed batch, or None if the recording is empty. Raises an error if a non-empty
    recording does not trigger the failure.
    """
    if batches < 2:
        raise ValueError("A rehearsal needs at least two batches")
    outputs = ScoringOutputs.under(folder)
    checkpoint_path = f"{folder}/checkpoint"
    loaded_models = load_models(spark, models, DEFAULT_MODELS)
    open_prediction_store(spark, outputs.predictions, start_from)
    messages_df, n_batches = _build_replay_stream(
        FolderTopic(recording).read(spark), f"{folder}/ranges", batches
    )

    scorer = Scorer.open(spark, loaded_models, outputs)
    if not n_batches:
        return None
    failing_store = FailingStore(scorer.alerts, max(n_batches - 2, 0))
    try:
        replace(scorer, alerts=failing_store).start(
            messages_df, checkpoint_path
        ).awaitTermination()
    except StreamingQueryException:
        if not failing_store.happened:
            raise
    else:
        raise RuntimeError(
            f"The job did not reach batch {failing_store.from_batch}, so nothing was rehearsed"
        )
    for _restart in range(2):
        Scorer.open(spark, loaded_models, outputs).start(
            messages_df, checkpoint_path
        ).awaitTermination()
    return failing_store.from_batch


def _build_replay_stream(
    recorded_df: DataFrame, folder: str, batches: int
) -> tuple[DataFrame, int]:
    """Return a stream of the messages with one position range per micro-batch, and the batch count.

    The streaming source is one small marker file per range. A stream-static join reads the messages in
    place, so no data is copied and batch boundaries do not depend on the recording's file layout.
    """
    n_partitions = recorded_df.agg(
        F.max("msg_partition") - F.min("msg_partition") + 1
    ).first()[0]
    position = col("msg_offset").cast("decimal(19)") * n_partitions + col(
        "msg_partition"
    )
    min_pos, max_pos = recorded_df.agg(F.min(position), F.max(position)).first()
    span = lit(max_pos) - lit(min_pos) + 1
    binned_df = recorded_df.withColumn(
        "range", floor((position - min_pos) * batches / span).cast("string")
    )
    non_empty_ranges = sorted(
        binned_df.select("range").distinct().collect(), key=lambda row: int(row.range)
    )

    marker_dir = Location(recorded_df.sparkSession, folder)
    marker_dir.make_folder()
    for row in non_empty_ranges:
        (marker_dir / row.range).create_text(row.range)
    range_stream_df = (
        recorded_df.sparkSession.readStream.option("maxFilesPerTrigger", 1)
        .text(folder)
        .toDF("range")
    )
    return broadcast(range_stream_df).join(binned_df, "range").drop("range"), len(
        non_empty_ranges
    )
