"""The parameters of the dashboard's and the business report's views. Hostile texts are made up for the tests."""

from __future__ import annotations

import re

import pytest

from tests.comparing import collect_rows, collect_column
from tests.samples import NAN, append_parquet_file, create_df, prediction
from txnrisk.operators import monitoring, reporting, search
from txnrisk.operators.bursts import sessionize_flagged_transactions
from txnrisk.plans.reports import export_window
from txnrisk.schemas import PREDICTION

STORED_PREDICTIONS = [
    prediction(
        "start",
        trans_date_trans_time="2024-01-31 10:30:00",
        merchant="ABC",
        amt=10.0,
        prediction=1,
    ),
    prediction(
        "edge",
        trans_date_trans_time="2024-02-01 10:30:00",
        merchant="xyz",
        amt=NAN,
        prediction=1,
    ),
    prediction(
        "past",
        trans_date_trans_time="2024-02-01 10:30:01",
        merchant=None,
        amt=20.0,
        cc_num="1",
    ),
    prediction(
        "unreadable",
        trans_date_trans_time="2024-01-32 00:00:00",
        merchant="CAFÉ",
        amt=30.0,
    ),
]


@pytest.fixture(scope="module")
def stored(spark):
    return create_df(spark, STORED_PREDICTIONS, PREDICTION)


def test_time_window_bounds_are_inclusive(stored):
    assert collect_column(
        monitoring.filter_time_window(stored, 24), "transaction_id"
    ) == ["start", "edge"]
    assert collect_column(
        monitoring.filter_time_window(stored, 24, "latest"), "transaction_id"
    ) == ["edge", "past"]


@pytest.mark.parametrize(
    "view",
    [
        lambda df: monitoring.filter_time_window(df, hours=0),
        lambda df: monitoring.hourly_fraud_rate(df, hours=73),
        lambda df: monitoring.filter_time_window(df, anchor="now"),
        lambda df: monitoring.fraud_rate_by_attributes(df, ["colour"]),
        lambda df: reporting.fraud_trend(df, ["decade"]),
        lambda df: reporting.decomposition_tree(df, filters={"colour": "red"}),
    ],
)
def test_invalid_parameter_raises_value_error(stored, view):
    with pytest.raises(ValueError):
        view(stored)


@pytest.mark.parametrize(
    ("conditions", "expected"),
    [
        ({}, ["past", "edge", "start", "unreadable"]),
        ({"merchant": "a.c|é"}, ["start", "unreadable"]),
        ({"amount_min": 20}, ["past", "unreadable"]),
        ({"amount_max": 20, "fraud_only": True}, ["start"]),
        ({"cc_num": "1"}, ["past"]),
        ({"cc_num": "1' OR '1' = '1"}, []),
    ],
)
def test_search_applies_all_filters(stored, conditions, expected):
    matches_df = search.search_transactions(stored, **conditions).orderBy("position")
    assert collect_column(matches_df, "transaction_id") == expected


def test_matches_are_counted_before_limit(stored):
    assert collect_column(
        search.search_transactions(stored, limit=1), "match_count"
    ) == [4]


def test_looks_up_transaction_by_id(stored):
    detail_df = search.transaction_detail(stored, "start")
    assert collect_rows(detail_df.select("status", "reason")) == [
        ("FRAUD", "Identified by model GBT")
    ]


def test_empty_amount_bands_have_zero_counts(stored):
    assert collect_column(
        monitoring.fraud_rate_by_amount(stored).orderBy("band_no"), "total_count"
    ) == [3, 0, 0, 0]


def test_drill_down_applies_month_and_attribute_filters(stored):
    nodes_df = reporting.decomposition_tree(
        stored, months=[2], filters={"status": "VALID"}
    )
    assert sorted(
        collect_rows(nodes_df.select("depth", "txn_count", "total_amount"))
    ) == [(d, 1, 20.0) for d in range(6)]


def test_burst_ends_only_when_session_gap_is_exceeded(spark):
    event_times = ["00:59:00", "01:59:00", "02:00:00", "03:00:01"]
    rows = [
        prediction(
            event_time, trans_date_trans_time=f"2024-01-01 {event_time}", prediction=1
        )
        for event_time in event_times
    ]
    bursts_df = sessionize_flagged_transactions(
        create_df(spark, [*rows, rows[0] | {"model": "RF"}], PREDICTION), quiet_hours=1
    )
    assert sorted(collect_rows(bursts_df.select("burst_no", "transaction_count"))) == [
        (1, 3),
        (2, 1),
    ]


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    texts = [
        " padded ",
        'a "b", c',
        '"',
        "\\",
        '\\"',
        "two\nlines",
        "two\r\nlines",
        "end\r",
        "#1",
        "null",
        "\t",
        "🛒",
    ]
    store_path = append_parquet_file(
        tmp_path / "store",
        [prediction(text, merchant=text) for text in texts],
        PREDICTION,
    )
    report_df = export_window(spark, store_path, f"{tmp_path}/reports")
    assert sorted(
        collect_rows(report_df.select("transaction_id", "merchant"))
    ) == sorted(zip(texts, texts))
    (report_dir,) = (tmp_path / "reports").iterdir()
    assert re.fullmatch(r"fraud_report_\d{8}_\d{6}", report_dir.name)
