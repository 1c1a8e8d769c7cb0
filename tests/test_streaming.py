"""Tests that streaming job output is unaffected by micro-batch boundaries, restarts and replays."""

from __future__ import annotations

import random
import threading
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.comparing import assert_matches_sql, collect_rows, collect_column
from tests.samples import (
    append_parquet_file,
    make_message,
    make_edge_case_tables,
    prediction,
    make_transaction,
)
from txnrisk.models.fitted import ALL_MODELS
from txnrisk.plans.store import apply_writes
from txnrisk.queries import streams
from txnrisk.schemas import (
    ALERT,
    MESSAGE,
    PREDICTION,
    PREDICTION_WRITE,
    SCORE,
    STANDARD_TABLES,
)
from txnrisk.session import SHUFFLE_PARTITIONS_SETTING, build_isolated_session
from txnrisk.sources.datasets import read_dataset, get_standard_table_path
from txnrisk.sources.tables import Table
from txnrisk.sources.topics import FolderTopic
from txnrisk.streaming import landing, monitors, rates
from txnrisk.streaming.rehearsals import rehearse_restart
from txnrisk.streaming.scoring import ScoringOutputs, score_topic


class StreamPaths(NamedTuple):
    source: str
    output: str
    checkpoint: str

    @property
    def topic(self) -> FolderTopic:
        return FolderTopic(self.source)


@pytest.fixture
def places(tmp_path):
    return StreamPaths(*(f"{tmp_path}/{name}" for name in StreamPaths._fields))


@pytest.fixture
def run_with_a_crash(places, monkeypatch):
    """Run a job on randomly ordered edge-case rows in two batches, crash at an upsert in the second, then restart."""

    def run(table_name: str, start_query: Callable, after_writing: bool = True) -> None:
        rows = make_edge_case_tables()[table_name]
        random.Random(2).shuffle(rows)
        append_parquet_file(places.source, rows[::2], STANDARD_TABLES[table_name])
        start_query().awaitTermination()
        append_parquet_file(places.source, rows[1::2], STANDARD_TABLES[table_name])
        original_upsert = Table.upsert

        def upsert_and_crash(self, *args, **kwargs):
            if after_writing:
                original_upsert(self, *args, **kwargs)
            raise ConnectionError("crash made up for the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash made up"
        ):
            patch.setattr(Table, "upsert", upsert_and_crash)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_predictions_alerts_and_notifications_recover_after_crash(
    spark, odd_dir, models_path, places, run_with_a_crash
):
    outputs = ScoringOutputs.under(places.output, "outbox")
    run_with_a_crash(
        "txn_messages",
        lambda: score_topic(
            spark, places.topic, models_path, outputs, places.checkpoint, ALL_MODELS
        ),
    )
    predictions_df = read_dataset(spark, outputs.predictions, PREDICTION)
    alerts_df = read_dataset(spark, outputs.alerts, ALERT)
    assert_matches_sql(
        predictions_df.where("model = 'GBT'"), streams.SCORE_STREAM_SQL, odd_dir
    )
    assert_matches_sql(alerts_df, streams.SCORE_STREAM_ALERTS_SQL, odd_dir)
    assert_matches_sql(
        read_dataset(spark, outputs.rejects), streams.REJECTED_MESSAGES_SQL, odd_dir
    )
    outbox_df = read_dataset(spark, outputs.outbox).select("transaction_id", "model")
    assert sorted(collect_rows(outbox_df)) == sorted(
        collect_rows(alerts_df.select(outbox_df.columns))
    )


def test_full_feature_scoring_recovers_after_crash(
    spark, odd_dir, models_path, places, run_with_a_crash
):
    outputs = ScoringOutputs.under(places.output, "scores")
    run_with_a_crash(
        "txn_messages",
        lambda: score_topic(
            spark,
            places.topic,
            models_path,
            outputs,
            places.checkpoint,
            ALL_MODELS,
            True,
        ),
    )
    assert_matches_sql(
        read_dataset(spark, outputs.scores, SCORE),
        streams.SCORE_STREAM_FULL_FEATURES_SQL,
        odd_dir,
    )


@pytest.mark.parametrize(
    ("job", "read", "statement"),
    [
        (
            landing.ingest_transactions,
            landing.read_ingested_transactions,
            streams.STREAM_DEDUP_MESSAGES_SQL,
        ),
        (landing.quarantine_topic, read_dataset, streams.REJECTED_MESSAGES_SQL),
        (monitors.monitor_topic_health, read_dataset, streams.STREAM_TOPIC_HEALTH_SQL),
        (
            monitors.monitor_sliding_totals,
            monitors.read_sliding_totals,
            streams.STREAM_SLIDING_DAY_TOTALS_SQL,
        ),
    ],
    ids=["landing", "quarantine", "health", "sliding totals"],
)
def test_topic_consumers_recover_after_crash(
    spark, odd_dir, places, run_with_a_crash, job, read, statement
):
    run_with_a_crash(
        "txn_messages",
        lambda: job(spark, places.topic, places.output, places.checkpoint),
    )
    assert_matches_sql(read(spark, places.output), statement, odd_dir)


def test_model_quality_monitor_recovers_after_crash(
    spark, odd_dir, models_path, places, run_with_a_crash
):
    def start_query():
        return monitors.monitor_model_quality(
            spark, places.topic, models_path, places.output, places.checkpoint
        )

    run_with_a_crash("txn_messages", start_query)
    quality_df = read_dataset(spark, places.output)
    assert_matches_sql(quality_df, streams.STREAM_MODEL_QUALITY_SQL, odd_dir)

    # The state store must also include the replayed batch, or the next batch would drop its counts.
    append_parquet_file(places.source, make_edge_case_tables()["txn_messages"], MESSAGE)
    start_query().awaitTermination()
    assert sum(collect_column(read_dataset(spark, places.output), "tn")) == 2 * sum(
        collect_column(quality_df, "tn")
    )


@pytest.mark.parametrize("after_writing", [False, True])
def test_hourly_counts_recover_after_crash(
    spark, odd_dir, places, run_with_a_crash, after_writing
):
    run_with_a_crash(
        "prediction_writes",
        lambda: rates.track_hourly_counts(spark, *places),
        after_writing,
    )
    assert_matches_sql(
        rates.read_hourly_counts(spark, places.output),
        streams.STREAM_HOURLY_COUNTS_SQL,
        odd_dir,
    )


def test_merchant_rates_recover_after_crash(spark, odd_dir, places, run_with_a_crash):
    store_path = get_standard_table_path(odd_dir, "stored_predictions")
    run_with_a_crash(
        "prediction_writes",
        lambda: rates.track_merchant_rates(spark, *places, start_from=store_path),
    )
    assert_matches_sql(
        rates.read_merchant_rates(spark, places.output),
        streams.STREAM_MERCHANT_RATES_SQL,
        odd_dir,
    )


def test_batch_is_recomputed_after_losing_cached_blocks(
    spark, odd_dir, models_path, places, monkeypatch
):
    """Evict all cached blocks before each upsert to simulate losing every executor."""
    original_upsert = Table.upsert
    lock = threading.Lock()
    block_manager_master = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
    )

    def evict_blocks_and_upsert(self, *args, **kwargs):
        with lock:
            cached_rdd_ids = list(spark.sparkContext._jsc.getPersistentRDDs())
            assert cached_rdd_ids
            for rdd_id in cached_rdd_ids:
                block_manager_master.removeRdd(rdd_id, True)
            original_upsert(self, *args, **kwargs)

    monkeypatch.setattr(Table, "upsert", evict_blocks_and_upsert)
    topic = FolderTopic(get_standard_table_path(odd_dir, "txn_messages"))
    outputs = ScoringOutputs.under(places.output)
    score_topic(
        spark, topic, models_path, outputs, places.checkpoint
    ).awaitTermination()
    assert_matches_sql(
        read_dataset(spark, outputs.predictions, PREDICTION),
        streams.SCORE_STREAM_SQL,
        odd_dir,
    )
    assert_matches_sql(
        read_dataset(spark, outputs.rejects), streams.REJECTED_MESSAGES_SQL, odd_dir
    )


def test_restart_reads_only_new_messages(spark, models_path, places):
    outputs = ScoringOutputs.under(places.output)

    def run_and_get_metrics() -> list[tuple[int, int]]:
        query = score_topic(
            spark, places.topic, models_path, outputs, places.checkpoint
        )
        query.awaitTermination()
        return [
            tuple(progress.observedMetrics["scoring"])
            for progress in query.recentProgress
            if progress.numInputRows
        ]

    # The malformed message is synthetic. Metrics are (read, rejected) counts per batch.
    append_parquet_file(
        places.source,
        [make_message(0, make_transaction(amt=900.0)), make_message(1, "cut sho")],
        MESSAGE,
    )
    assert run_and_get_metrics() == [(2, 1)]
    append_parquet_file(
        places.source, [make_message(2, make_transaction(amt=9.0))], MESSAGE
    )
    assert run_and_get_metrics() == [(1, 0)]
    assert run_and_get_metrics() == []

    # The corrected transaction clears the fraud flag but does not retract the alert.
    assert collect_rows(
        read_dataset(spark, outputs.predictions).select("amt", "prediction")
    ) == [(9.0, 0)]
    assert collect_column(read_dataset(spark, outputs.alerts), "amt") == [900.0]


@pytest.mark.parametrize("files", [1, 3, 10])
def test_restart_simulation_crashes_for_any_file_count_and_preserves_session_config(
    spark, models_path, places, files
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    messages = [
        make_message(
            n // 3, make_transaction(trans_num=f"t{n}", amt=900.0), partition=n % 3
        )
        for n in range(90)
    ]
    for file_index in range(files):
        append_parquet_file(places.source, messages[file_index::files], MESSAGE)
    original_conf = session.conf.getAll
    assert rehearse_restart(session, places.source, models_path, places.output) == 1
    assert (
        read_dataset(session, ScoringOutputs.under(places.output).alerts).count() == 90
    )
    assert sorted(
        path.name for path in Path(places.output, "checkpoint/commits").glob("[0-9]")
    ) == ["0", "1", "2"]
    assert session.conf.getAll == original_conf


def test_message_overwrites_row_from_sequenced_write(
    spark, models_path, places, tmp_path
):
    outputs = ScoringOutputs.under(places.output)
    writes_path = append_parquet_file(
        tmp_path / "writes", [prediction(write_seq=7, amt=5.0)], PREDICTION_WRITE
    )
    apply_writes(spark, writes_path, outputs.predictions, f"{tmp_path}/keyless")
    append_parquet_file(
        places.source, [make_message(0, make_transaction(amt=900.0))], MESSAGE
    )
    score_topic(
        spark, places.topic, models_path, outputs, places.checkpoint
    ).awaitTermination()
    assert collect_rows(
        read_dataset(spark, outputs.predictions).select("amt", "prediction")
    ) == [(900.0, 1)]
    assert collect_column(read_dataset(spark, outputs.alerts), "amt") == [900.0]


def test_merchant_rates_update_state_only_for_keys_in_batch(spark, places, tmp_path):
    store_path = append_parquet_file(
        tmp_path / "store", [prediction(f"t{n}") for n in range(500)], PREDICTION
    )
    for write_seq in (1, 2):
        append_parquet_file(
            places.source,
            [prediction(f"t{write_seq}", write_seq=write_seq, prediction=1)],
            PREDICTION_WRITE,
        )
        query = rates.track_merchant_rates(
            spark, *places, start_from=store_path, state_partitions=2
        )
        query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (
        query.lastProgress.numInputRows,
        state.numRowsUpdated,
        state.numRowsTotal,
    ) == (1, 1, 500)
    assert collect_rows(rates.read_merchant_rates(spark, places.output)) == [
        ("Test Mart", 500, 2, 0.4, 10_000)
    ]


def test_merchant_rates_retract_replaced_rows_without_python_state_operator(
    spark, places, tmp_path
):
    store_path = append_parquet_file(
        tmp_path / "store",
        [prediction("t", merchant="Stored", prediction=1)],
        PREDICTION,
    )
    for write_seqs, latest_seq in [((3, 5), 5), ((4, 5), 5), ((9, 2, 7), 9)]:
        for n in write_seqs:
            write = prediction(
                "t", write_seq=n, merchant=f"Shop {n}", amt=float(n), prediction=1
            )
            append_parquet_file(places.source, [write], PREDICTION_WRITE)
        query = rates.track_merchant_rates(
            spark, *places, start_from=store_path, state_partitions=2
        )
        query.awaitTermination()
        expected = [(f"Shop {latest_seq}", 1, 1, 100.0, 100 * latest_seq)]
        assert collect_rows(rates.read_merchant_rates(spark, places.output)) == expected
        assert [state.operatorName for state in query.lastProgress.stateOperators] == [
            "stateStoreSave"
        ]


def test_hourly_counts_track_hot_key_updates_without_python_state_operator(
    spark, places
):
    # These sequence numbers are too large to be distinguished at float precision.
    for start_seq, event_time in [
        (2**60, "2024-01-01 10:30:00"),
        (2**60 + 3000, "2024-01-01 11:30:00"),
    ]:
        updates = [
            {"write_seq": start_seq + n, "prediction": int(n == 2999)}
            for n in reversed(range(3000))
        ]
        append_parquet_file(
            places.source,
            [prediction(trans_date_trans_time=event_time, **row) for row in updates],
            PREDICTION_WRITE,
        )
        query = rates.track_hourly_counts(spark, *places, state_partitions=2)
        query.awaitTermination()
    hourly_df = rates.read_hourly_counts(spark, places.output)
    assert collect_rows(
        hourly_df.selectExpr("hour(hour_start)", "total_count", "fraud_count")
    ) == [(11, 1, 1)]
    (state,) = query.lastProgress.stateOperators
    assert (state.operatorName, state.numRowsTotal) == ("stateStoreSave", 1)


def test_monitor_state_partition_count_ignores_session_shuffle_partitions(
    spark, places
):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_SETTING, "4000")
    append_parquet_file(places.source, [make_message(0, make_transaction())], MESSAGE)
    query = monitors.monitor_topic_health(
        session, places.topic, places.output, places.checkpoint
    )
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == monitors.STATE_PARTITIONS
    )
    assert session.conf.get(SHUFFLE_PARTITIONS_SETTING) == "4000"


def test_isolated_session_inherits_all_but_startup_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.txnrisk.own", "kept")
    # Simulate a second builder applying its config to an already running session.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "7g"
    )
    assert build_isolated_session(session, {}).conf.get("spark.txnrisk.own") == "kept"
    with pytest.raises(AnalysisException, match="CANNOT_MODIFY"):
        build_isolated_session(session, {"spark.driver.memory": "8g"})


def test_unknown_model_raises_before_any_write(spark, models_path, places, tmp_path):
    with pytest.raises(ValueError, match="Unknown models"):
        score_topic(
            spark,
            places.topic,
            models_path,
            ScoringOutputs.under(places.output),
            places.checkpoint,
            ["SVM"],
        )
    assert not list(tmp_path.iterdir())


def test_console_preview_handles_all_edge_case_messages(spark, places):
    messages = make_edge_case_tables()["txn_messages"]
    append_parquet_file(places.source, messages, MESSAGE)
    query = landing.preview_topic(
        spark, places.topic, landing.CONSOLE, places.checkpoint
    )
    query.awaitTermination()
    assert query.lastProgress.sink.numOutputRows == len(messages)
