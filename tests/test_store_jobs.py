"""Tests that jobs updating the prediction and alert tables are idempotent and can run in any order."""

from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows, collect_rows, collect_column
from tests.samples import append_parquet_file, prediction, make_transaction
from txnrisk.plans import alerts, reports
from txnrisk.plans.store import (
    apply_writes,
    backfill_predictions,
    create_store,
    rescore_predictions,
    score_file,
)
from txnrisk.schemas import PREDICTION, PREDICTION_WRITE, STORED_ALERT
from txnrisk.sources.datasets import read_dataset
from txnrisk.sources.stores import open_alert_store, read_alerts, read_predictions

STORED_PREDICTIONS = [
    prediction("dear", amt=900.0),
    prediction("cheap", prediction=1),
    prediction("cheap", "retired", prediction=1),
    prediction("undecided", prediction=None),
]


@pytest.fixture
def store(spark, tmp_path):
    create_store(
        spark,
        f"{tmp_path}/store",
        start_from=append_parquet_file(
            tmp_path / "original", STORED_PREDICTIONS, PREDICTION
        ),
    )
    return f"{tmp_path}/store"


def test_stale_batch_does_not_overwrite_newer_writes(spark, store, tmp_path):
    batches = {
        "newer": [
            prediction("dear", write_seq=9, amt=None),
            prediction("", write_seq=8),
        ],
        "older": [
            prediction("dear", write_seq=2, amt=1.0),
            prediction("new", write_seq=1, amt=2.0),
        ],
    }
    paths = [
        append_parquet_file(tmp_path / name, rows, PREDICTION_WRITE)
        for name, rows in batches.items()
    ]
    for path in (paths[0], *paths):
        merged_df = apply_writes(spark, path, store, f"{tmp_path}/keyless")
    amounts_df = merged_df.where("model = 'GBT'").select("transaction_id", "amt")
    assert sorted(collect_rows(amounts_df)) == [
        ("cheap", 50.0),
        ("dear", None),
        ("new", 2.0),
        ("undecided", 50.0),
    ]
    assert collect_column(read_dataset(spark, f"{tmp_path}/keyless"), "write_seq") == [
        8
    ]


def test_prediction_backfill_is_idempotent(spark, store, models_path, tmp_path):
    rows = [("undecided", 700.0), ("lost", 1.0), ("lost", 700.0)]
    transactions = [
        make_transaction(row_no=n, trans_num=txn_id, amt=amt)
        for n, (txn_id, amt) in enumerate(rows)
    ]
    source = append_parquet_file(tmp_path / "file", transactions)
    backfilled_df = backfill_predictions(spark, source, models_path, store)
    assert collect_rows(
        backfilled_df.select("transaction_id", "amt", "prediction")
    ) == [("lost", 700.0, 1)]
    assert backfill_predictions(spark, source, models_path, store).isEmpty()
    assert read_predictions(spark, store).count() == len(STORED_PREDICTIONS) + 1


def test_rescoring_is_idempotent_and_updates_only_prediction_column(
    spark, store, models_path
):
    original_rows = collect_rows(read_predictions(spark, store).drop("prediction"))
    rescored_df = rescore_predictions(spark, models_path, store).drop("model")
    assert sorted(collect_rows(rescored_df)) == [
        ("cheap", 1, 0, True),
        ("dear", 0, 1, True),
        ("undecided", None, 0, True),
    ]
    assert (
        collect_column(rescore_predictions(spark, models_path, store), "changed")
        == [False] * 3
    )
    assert_same_rows(
        collect_rows(read_predictions(spark, store).drop("prediction")), original_rows
    )


def test_rescoring_missing_store_raises_without_creating_it(
    spark, models_path, tmp_path
):
    with pytest.raises(ValueError, match="no prediction store"):
        rescore_predictions(spark, models_path, f"{tmp_path}/mistyped")
    assert not list(tmp_path.iterdir())


def test_score_file_rejects_unknown_model(spark, models_path, tmp_path):
    with pytest.raises(ValueError, match="Unknown models"):
        score_file(
            spark,
            append_parquet_file(tmp_path / "file", []),
            models_path,
            f"{tmp_path}/scores",
            ["GBT", "SVM"],
        )


def test_alert_backfill_is_idempotent(spark, store, tmp_path):
    existing_path = append_parquet_file(
        tmp_path / "existing", [{"alert_id": "old", "status": "CLOSED"}], STORED_ALERT
    )
    alerts_path = open_alert_store(
        spark, f"{tmp_path}/alerts", start_from=existing_path
    ).path
    assert sorted(
        collect_column(alerts.backfill_alerts(spark, store, alerts_path), "model")
    ) == ["GBT", "retired"]
    assert alerts.backfill_alerts(spark, store, alerts_path).isEmpty()
    assert sorted(collect_column(read_alerts(spark, alerts_path), "status")) == [
        "CLOSED",
        "NEW",
        "NEW",
    ]


def test_notifications_are_disabled_by_default_and_queued_once(spark, store, tmp_path):
    assert alerts.queue_notifications(spark, store, f"{tmp_path}/outbox").isEmpty()
    for _run in range(2):
        assert (
            alerts.queue_notifications(
                spark, store, f"{tmp_path}/outbox", enabled=True
            ).count()
            == 2
        )


def test_notification_amounts_are_rounded_to_cents(spark, tmp_path):
    amounts = {
        -12.5: "$-12.50",
        1234567.891: "$1234567.89",
        -0.001: "$0.00",
        None: "$0.00",
    }
    rows = [
        prediction(str(amt), amt=amt, merchant=None, prediction=1) for amt in amounts
    ]
    outbox_df = alerts.queue_notifications(
        spark,
        append_parquet_file(tmp_path / "s", rows, PREDICTION),
        f"{tmp_path}/o",
        True,
    )
    assert set(collect_column(outbox_df, "body")) == {
        f"- ID: {amt}\n- Amount: {text}\n- Merchant: None\n- Category: fuel\n- Model: GBT"
        for amt, text in amounts.items()
    }


def test_alert_and_report_jobs_are_idempotent(spark, store, tmp_path):
    writes_path = append_parquet_file(
        tmp_path / "writes",
        [prediction("dear", write_seq=1, prediction=1)],
        PREDICTION_WRITE,
    )
    for job in (
        lambda: alerts.raise_alerts(spark, writes_path, f"{tmp_path}/alerts"),
        lambda: reports.refresh_dashboard(
            spark, store, writes_path, f"{tmp_path}/dashboard"
        ),
        lambda: reports.refresh_bi_dataset(spark, store, f"{tmp_path}/bi"),
    ):
        first_run_rows = collect_rows(job())
        assert first_run_rows
        assert_same_rows(collect_rows(job()), first_run_rows)
