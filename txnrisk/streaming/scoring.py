"""Main streaming job: score the transaction topic and upsert predictions and alerts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from txnrisk.models.catalog import Model, load_models
from txnrisk.models.fitted import DEFAULT_MODELS
from txnrisk.models.scoring import explode_scores, to_prediction_records, with_scores
from txnrisk.operators.alerting import build_alert_notifications, build_alerts
from txnrisk.operators.keyed import get_latest_per_key
from txnrisk.operators.messages import (
    filter_valid_messages,
    validate_messages,
    rejected_messages,
)
from txnrisk.schemas import MESSAGE_ORDER
from txnrisk.session import cached, run_concurrently
from txnrisk.sources import stores
from txnrisk.sources.tables import BatchIdentity
from txnrisk.sources.topics import Topic
from txnrisk.streaming.runner import start_job


@dataclass(frozen=True)
class ScoringOutputs:
    """Output locations for the scoring job. Notifications and detailed scores are only written if configured."""

    predictions: str
    alerts: str
    rejects: str
    outbox: str | None = None
    scores: str | None = None

    @classmethod
    def under(cls, folder: str, *optional_outputs: str) -> ScoringOutputs:
        """Build table paths as ``<folder>/<field name>``. ``optional_outputs`` enables ``outbox`` or ``scores``."""
        return cls(
            **{
                name: f"{folder}/{name}"
                for name in ("predictions", "alerts", "rejects", *optional_outputs)
            }
        )


@dataclass(frozen=True)
class Scorer:
    """Scores messages with the loaded models and writes the results to the output stores.

    Every output is upserted on a key derived only from the message, and the latest message wins.
    The final tables are therefore independent of batch boundaries and read order, and a partially
    written batch can be retried safely.
    """

    models: Sequence[Model]
    full_features: bool
    predictions: stores.Store
    alerts: stores.Store
    rejects: stores.Store
    outbox: stores.Store | None
    scores: stores.Store | None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        models: Sequence[Model],
        outputs: ScoringOutputs,
        full_features: bool = False,
    ) -> Scorer:
        return cls(
            models,
            full_features,
            stores.open_prediction_store(spark, outputs.predictions),
            stores.open_alert_store(spark, outputs.alerts),
            stores.open_reject_store(spark, outputs.rejects),
            stores.open_outbox_store(spark, outputs.outbox) if outputs.outbox else None,
            stores.open_score_store(spark, outputs.scores) if outputs.scores else None,
        )

    def start(
        self, messages_df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Parse and score a stream of messages, and write each micro-batch to all outputs.

        Progress reports include the ``messages`` and ``rejected`` counts under the ``scoring`` observed metric.
        """
        metrics = count("*").alias("messages"), count("reason").alias("rejected")
        validated_df = validate_messages(messages_df).observe("scoring", *metrics)
        scored_df = with_scores(
            validated_df,
            self.models,
            "scores",
            self.full_features,
            keep_features=bool(self.scores),
        )
        return start_job(scored_df, self._write, checkpoint, interval)

    def _write(self, scored_df: DataFrame, batch: BatchIdentity) -> None:
        with cached(scored_df):
            valid_df = filter_valid_messages(scored_df)
            # Deduplicate before exploding the scores to shuffle one row per message instead of one per model.
            latest_df = explode_scores(
                get_latest_per_key(valid_df, ["trans_num"], MESSAGE_ORDER), "scores"
            )
            # Alerts use every version of a transaction: a later unflagged version does not retract an alert.
            all_versions_df = to_prediction_records(
                explode_scores(valid_df, "scores"), MESSAGE_ORDER
            )
            write_tasks = [
                partial(
                    self.predictions.upsert,
                    to_prediction_records(latest_df, MESSAGE_ORDER),
                    batch,
                    distinct_keys=True,
                ),
                partial(
                    self.alerts.upsert,
                    build_alerts(all_versions_df, MESSAGE_ORDER),
                    batch,
                ),
                partial(self.rejects.upsert, rejected_messages(scored_df), batch),
            ]
            if self.outbox:
                write_tasks.append(
                    partial(
                        self.outbox.upsert,
                        build_alert_notifications(all_versions_df, MESSAGE_ORDER),
                        batch,
                    )
                )
            if self.scores:
                score_details_df = latest_df.withColumnRenamed(
                    "trans_num", "transaction_id"
                )
                write_tasks.append(
                    partial(
                        self.scores.upsert, score_details_df, batch, distinct_keys=True
                    )
                )
            run_concurrently(scored_df.sparkSession, *write_tasks)


def score_topic(
    spark: SparkSession,
    topic: Topic,
    models: str,
    outputs: ScoringOutputs,
    checkpoint: str,
    names: Sequence[str] = DEFAULT_MODELS,
    full_features: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Score every message in a topic with the named models, raising an alert for each flagged prediction.

    The models are loaded once, before the stream starts. Messages without an ID or a parseable timestamp
    go to the rejects table. Messages contain only seven of the 14 model features; the other seven default
    to 0 unless ``full_features`` is set, in which case they are derived as in training.
    """
    scorer = Scorer.open(
        spark, load_models(spark, models, names), outputs, full_features
    )
    return scorer.start(topic.subscribe(spark), checkpoint, interval)
