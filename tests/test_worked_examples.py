"""Query tests on small synthetic datasets, with expected results calculated by hand rather than with SQL."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    MODELS,
    NAN,
    make_message,
    prediction,
    make_transaction,
    write_tables,
)
from txnrisk.queries import all_queries

QUERIES = all_queries()


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables: list[dict]):
        numbered_tables = {
            table: [{"row_no": n} | row for n, row in enumerate(rows)]
            for table, rows in tables.items()
        }
        return QUERIES[name](
            spark, write_tables(tmp_path, numbered_tables | {"saved_models": MODELS})
        )

    return run_query


def assert_result_rows(result, *expected: tuple) -> None:
    assert_same_rows(collect_rows(result), expected)


def at_time(timestamp: str) -> dict:
    return {"trans_date_trans_time": timestamp}


def make_alert(transaction_id: str | None, **fields) -> dict:
    return {
        "alert_id": "any",
        "transaction_id": transaction_id,
        "alert_type": "SUSPECTED_FRAUD",
    } | fields


def gbt_probability(raw_score: float) -> float:
    """Convert a raw GBT score to a probability.

    For a transaction near noon and 70 km from home, the sample GBT's raw score is 1.125 above $500, else -0.875.
    """
    return 1 / (1 + math.exp(-2 * raw_score))


def test_class_weights(run):
    # ID t1 is assigned to the training split and t4 to the holdout split.
    rows = [make_transaction(is_fraud=int(n < 2)) for n in range(10)] + [
        make_transaction(trans_num="t4", is_fraud=1)
    ]
    assert_result_rows(
        run("class_weights", txn_train=[*rows, make_transaction(is_fraud=None)]),
        (0, 8, 0, 0.625),
        (1, 2, 1, 2.5),
    )


def test_cross_filter_totals(run):
    rows = [
        prediction("a", amt=10.0, prediction=1),
        prediction("a", "RF", amt=NAN),
        prediction("b", amt=5.0),
    ]
    excluded_rows = [
        prediction("c", category=None),
        prediction("d", prediction=None),
        prediction("e", **at_time("soon")),
    ]
    totals_by_model = {
        None: (3, 1, 100 / 3, 15.0, 2),
        "GBT": (2, 1, 50.0, 15.0, 2),
        "RF": (1, 0, 0.0, 0.0, 1),
    }
    filter_combinations = list(product((None, 1), (None, "fuel"), (None, "afternoon")))
    expected = (
        (model, *filters, *totals)
        for model, totals in totals_by_model.items()
        for filters in filter_combinations
    )
    assert_result_rows(
        run("cross_filter_totals", stored_predictions=rows + excluded_rows), *expected
    )


def test_model_agreement(run):
    flags_by_model = {
        "GBT": [1, 1, 0, 0, 0, 1],
        "RF": [1, 0, 1, 1, 0, None],
        "LR": [None, None, None, None, 0],
    }
    rows = [
        prediction(f"t{n}", model, prediction=flag)
        for model, flags in flags_by_model.items()
        for n, flag in enumerate(flags)
    ]
    assert_result_rows(
        run("model_agreement", stored_predictions=rows),
        ("GBT", "RF", 5, 1, 1, 2, 1, 0.4, 0.25),
        ("GBT", "LR", 1, 0, 0, 0, 1, 1.0, None),
        ("LR", "RF", 1, 0, 0, 0, 1, 1.0, None),
    )


def test_alert_reconciliation(run):
    flagged = [prediction(txn_id, prediction=1) for txn_id in ("fine", "lost", "twice")]
    rows = [
        *flagged,
        prediction("lost", "RF", prediction=1),
        prediction("cleared"),
        prediction("quiet"),
    ]
    alerts = list(
        map(
            make_alert,
            ["fine", "lost", "twice", "twice", "cleared", "unknown", None, None],
        )
    )
    assert_result_rows(
        run("alert_reconciliation", stored_predictions=rows, stored_alerts=alerts),
        ("lost", 2, 2, 1, "missing"),
        ("twice", 1, 1, 2, "surplus"),
        ("cleared", 1, 0, 1, "not_flagged"),
        ("unknown", 0, 0, 1, "orphan"),
        (None, 0, 0, 2, "orphan"),
    )


def test_alert_precision(run):
    labels = [
        make_transaction(trans_num=txn_id, is_fraud=label)
        for txn_id, label in (("a", 0), ("a", 1), ("a", None), ("b", 0))
    ]
    alerts = [
        *map(make_alert, ["a", "a", "b", "c", ""]),
        make_alert("c", alert_type=None),
    ]
    result = run("alert_precision", txn_test=labels, stored_alerts=alerts)
    assert_result_rows(
        result, ("SUSPECTED_FRAUD", 4, 3, 1, 1, 1, 0.5), (None, 1, 1, 0, 0, 1, None)
    )


def test_card_alert_ranking(run):
    rows = [("9", "a", 10.0, 0.8), ("9", "a", 30.0, NAN), ("9", "b", NAN, 0.9)]
    rows += [("2", "c", 5.0, None), ("10", "d", 7.0, 1.0)]
    alerts = [
        make_alert(txn_id, cc_num=card, amt=amt, risk_score=risk)
        for card, txn_id, amt, risk in rows
    ]
    result = run(
        "card_alert_ranking", stored_alerts=[*alerts, make_alert("e", cc_num="")]
    )
    assert_result_rows(
        result,
        (1, "9", 2, 3, 30.0, 0.9),
        (2, "10", 1, 1, 7.0, 1.0),
        (3, "2", 1, 1, 5.0, None),
    )


def test_serving_skew_report(run):
    # At $200, the forest's second tree predicts fraud only if the amount-to-category-mean feature is populated.
    rows = [
        make_transaction(amt=200.0, is_fraud=1),
        make_transaction(amt=50.0),
        make_transaction(trans_num=""),
    ]
    assert_result_rows(
        run("serving_skew_report", txn_test=rows).where("model = 'RF'"),
        ("RF", 2, 1, 0, 1, 1, 0, 0.25),
    )


def test_boosting_round_curve(run):
    rows = [
        make_transaction(amt=900.0, is_fraud=1),
        make_transaction(is_fraud=1),
        make_transaction(is_fraud=None),
    ]
    raw_scores = {1: (1.125, -0.875), 2: (1.25, -0.75), 3: (1.125, -0.875)}
    losses = {
        n: -math.log(gbt_probability(high_amt_score) * gbt_probability(low_amt_score))
        / 2
        for n, (high_amt_score, low_amt_score) in raw_scores.items()
    }
    assert_result_rows(
        run("boosting_round_curve", txn_test=rows),
        *((n, 1, 0, 1, 0, loss) for n, loss in losses.items()),
    )


def test_explain_flags(run):
    rows = [
        make_transaction(amt=900.0),
        make_transaction(amt=30.0),
        make_transaction(amt=NAN),
        make_transaction(trans_num=None, amt=1e6),
    ]
    explanations = run("explain_flags", txn_test=rows).where("model = 'GBT'").collect()
    (decisive_row,) = (row for row in explanations if row.decisive)
    assert_same_rows(
        [decisive_row],
        [
            (
                0,
                "GBT",
                "amt",
                "t1",
                900.0,
                310.0,
                gbt_probability(1.125),
                gbt_probability(-0.875),
                True,
            )
        ],
    )
    assert [row.probability_if_usual for row in explanations if not row.decisive] == [
        decisive_row.probability
    ] * 13


def test_train_test_shift(run):
    train_rows = [
        make_transaction(category=category)
        for category in ("fuel", "fuel", "fuel", "toys", None)
    ]
    result = run(
        "train_test_shift",
        txn_train=train_rows,
        txn_test=[make_transaction(), make_transaction(category="", **at_time("soon"))],
    )
    assert_result_rows(
        result.where("dimension IN ('category', 'hour')"),
        ("category", "fuel", 3, 1, 0.75, 0.5, -0.25),
        ("category", "toys", 1, 0, 0.25, 0.0, -0.25),
        ("category", "", 0, 1, 0.0, 0.5, 0.5),
        ("hour", "12", 5, 1, 1.0, 1.0, 0.0),
    )


def test_feature_class_profile(run):
    rows = [
        make_transaction(amt=amt, is_fraud=label)
        for amt, label in ((1.0, 0), (3.0, 0), (NAN, 0), (4.0, 1), (8.0, None))
    ]
    assert_result_rows(
        run("feature_class_profile", txn_train=rows).where("feature LIKE 'a%'"),
        ("amt", 0, 2, 2.0, math.sqrt(2), 2.0),
        ("amt", 1, 1, 4.0, None, 4.0),
        ("amt_vs_category_avg", 0, 2, 0.5, math.sqrt(2) / 4, 0.5),
        ("amt_vs_category_avg", 1, 1, 1.0, None, 1.0),
        ("age", 0, 3, 44.0, 0.0, 44.0),
        ("age", 1, 1, 44.0, None, 44.0),
    )


def test_fraud_pattern_report(run):
    train_rows = [
        make_transaction(),
        make_transaction(),
        make_transaction(gender=None),
        make_transaction(is_fraud=None),
    ]
    test_rows = [
        make_transaction(gender="M", **at_time("2024-03-03 23:00:00")),
        make_transaction(is_fraud=1, **at_time("soon")),
    ]
    assert_result_rows(
        run("fraud_pattern_report", txn_train=train_rows, txn_test=test_rows).where(
            "dimension IN ('gender', 'weekday')"
        ),
        ("gender", "F", 0, None, 2, 200 / 3),
        ("gender", "M", 0, None, 1, 100 / 3),
        ("gender", "F", 1, None, 1, 100.0),
        ("weekday", "Mon", 0, 0, 3, 75.0),
        ("weekday", "Sun", 0, 6, 1, 25.0),
    )


def test_fraud_trend(run):
    rows = [
        prediction("a", prediction=1, **at_time("2024-01-31 23:59:59")),
        prediction("b", **at_time("2024-02-04 00:00:00")),
    ]
    assert_result_rows(
        run(
            "fraud_trend",
            stored_predictions=[
                *rows,
                prediction("c", **at_time("2024-02-30 00:00:00")),
            ],
        ),
        ("day", date(2024, 1, 31), 1, 1, 100.0, 50.0),
        ("day", date(2024, 2, 4), 1, 0, 0.0, 0.0),
        ("week", date(2024, 1, 29), 2, 1, 50.0, 50.0),
        ("month", date(2024, 1, 1), 1, 1, 100.0, 50.0),
        ("month", date(2024, 2, 1), 1, 0, 0.0, 0.0),
    )


def test_hourly_fraud_rate(run):
    flags = {
        "2024-01-01 10:30:00": None,
        "2024-01-02 10:00:00": 0,
        "2024-01-02 10:30:00": 1,
        "2024-01-02 10:30:01": 1,
    }
    rows = [
        prediction(timestamp, prediction=flag, **at_time(timestamp))
        for timestamp, flag in flags.items()
    ]
    result = run("hourly_fraud_rate", stored_predictions=rows)
    assert_result_rows(
        result,
        (datetime(2024, 1, 1, 10), 0, 0, 0.0),
        (datetime(2024, 1, 2, 10), 2, 1, 50.0),
    )


def test_repeated_transactions(run):
    train_rows = [
        make_transaction(amt=NAN),
        make_transaction(amt=NAN),
        make_transaction(amt=None),
        make_transaction(trans_num="b"),
    ]
    test_rows = [
        make_transaction(trans_num="b", is_fraud=1),
        make_transaction(trans_num="once"),
        *[make_transaction(trans_num="")] * 2,
    ]
    assert_result_rows(
        run("repeated_transactions", txn_train=train_rows, txn_test=test_rows),
        ("t1", 3, 2, 1, False),
        ("b", 2, 2, 0, True),
    )


def test_amount_outliers_by_merchant(run):
    rows = [
        *(make_transaction(amt=amt) for amt in (0.0, 100.0, 200.0, NAN)),
        *[make_transaction(merchant="Flat")] * 2,
    ]
    assert_result_rows(
        run("amount_outliers_by_merchant", txn_train=rows),
        (2, "t1", "Test Mart", 200.0, 0, 3, 198.0),
    )


def test_stream_dedup_messages(run):
    messages = [
        make_message(0, make_transaction(amt=None), second=9),
        make_message(1, make_transaction(amt=1.0)),
    ]
    messages.append(make_message(2, {"trans_num": "t1"}))
    result = run("stream_dedup_messages", txn_messages=messages).select(
        "dob", "amt", "delivery_count", "first_sent_at"
    )
    assert_result_rows(
        result, (date(1980, 6, 15), None, 2, datetime(2025, 2, 8, 0, 0, 1))
    )


def test_stream_topic_health(run):
    early = make_transaction(amt=NAN, **at_time("2025-02-08 00:00:20"))
    late = make_transaction(**at_time("2025-02-07 23:59:00"))
    messages = [
        make_message(0, early, second=10.9),
        make_message(1, late, second=0),
        make_message(2, None),
        make_message(3, "{", second=3600),
    ]
    assert_result_rows(
        run("stream_topic_health", txn_messages=messages),
        (0, datetime(2025, 2, 8, 0), 3, 1, 1, 60, 25.0),
        (0, datetime(2025, 2, 8, 1), 1, 1, 0, None, None),
    )


def test_stream_model_quality(run):
    cases = [
        (900.0, 1),
        (900.0, 0),
        (900.0, 0),
        (900.0, 0),
        (9.0, 1),
        (9.0, 0),
        (900.0, None),
    ]
    messages = [
        make_message(n, make_transaction(amt=amt, is_fraud=label))
        for n, (amt, label) in enumerate(cases)
    ]
    assert_result_rows(
        run("stream_model_quality", txn_messages=messages),
        (date(2024, 1, 1), 1, 3, 1, 1, 0.25, 0.5),
    )


def test_stream_sliding_day_totals(run):
    payloads = [
        make_transaction(),
        make_transaction(amt=None, is_fraud=1, **at_time("2024-01-01 13:00:00")),
        make_transaction(category=None),
    ]
    window_totals = [(1, 0, 50.0), *[(2, 1, 25.0)] * 23, (1, 1, 0.0)]
    window_starts = (datetime(2023, 12, 31, 13) + timedelta(hours=n) for n in range(25))
    expected = (
        (start, "fuel", start + timedelta(days=1), *totals)
        for start, totals in zip(window_starts, window_totals)
    )
    assert_result_rows(
        run(
            "stream_sliding_day_totals",
            txn_messages=[
                make_message(n, payload) for n, payload in enumerate(payloads)
            ],
        ),
        *expected,
    )


def test_stream_hourly_counts(run):
    updated_row = prediction(
        write_seq=5, prediction=1, **at_time("2024-01-01 15:10:00")
    )
    writes = [
        updated_row,
        updated_row,
        prediction(write_seq=2),
        prediction("b", write_seq=3, prediction=None),
    ]
    writes.append(prediction("", write_seq=4))
    assert_result_rows(
        run("stream_hourly_counts", prediction_writes=writes),
        ("GBT", datetime(2024, 1, 1, 15), 1, 1, 100.0),
        ("GBT", datetime(2024, 1, 1, 12), 0, 0, 0.0),
    )


def test_stream_merchant_rates(run):
    rows = [
        prediction("a", merchant="Old", prediction=1),
        prediction("b"),
        prediction("c", amt=NAN, prediction=1),
    ]
    writes = [
        prediction("a", write_seq=-1, amt=12.34, prediction=1),
        prediction("d", write_seq=1),
    ]
    result = run(
        "stream_merchant_rates", stored_predictions=rows, prediction_writes=writes
    )
    assert_result_rows(result, ("Test Mart", 4, 2, 50.0, 1234))
