"""Tests for the physical plan properties that the queries need in order to scale."""

from __future__ import annotations

import re
from datetime import date
from types import SimpleNamespace

import pytest

from tests.comparing import get_query_plan
from txnrisk.models.catalog import load_models
from txnrisk.models.scoring import score_models
from txnrisk.operators.deliveries import select_invalid_lines, validate_lines
from txnrisk.operators.messages import filter_valid_messages, validate_messages
from txnrisk.operators.writes import get_latest_writes
from txnrisk.plans import store
from txnrisk.queries import dashboard
from txnrisk.session import CHECKPOINT_DIR_SETTING, stored, make_work_path
from txnrisk.sources.datasets import read_standard_tables, get_standard_table_path
from txnrisk.sources.stores import (
    open_prediction_store,
    read_predictions_by_date_range,
    read_predictions,
)


def test_fraud_rate_prunes_columns_and_shuffles_only_partial_counts(spark, small_dir):
    plan = get_query_plan(dashboard.fraud_rate_by_category(spark, small_dir))
    assert "ReadSchema: struct<category:string,prediction:int>" in plan
    assert plan.count("hashpartitioning") == 1 and "partial_count" in plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (dashboard.transaction_feed, "LessThanOrEqual(trans_date_trans_time"),
        (dashboard.latest_flagged_feed, "EqualTo(prediction,1)"),
        (dashboard.search_by_card, "EqualTo(cc_num"),
        (dashboard.search_by_merchant, "LessThanOrEqual(amt,1000.0)"),
    ],
)
def test_list_queries_push_down_filters_and_avoid_full_sort(
    spark, small_dir, query, pushed
):
    plan = get_query_plan(query(spark, small_dir))
    assert all(pushed in filters for filters in re.findall("PushedFilters: .*", plan))
    assert "PushedFilters" in plan and "TakeOrderedAndProject" in plan


def test_filters_push_down_to_base_files_after_large_upserts(
    spark, small_dir, tmp_path
):
    table = open_prediction_store(
        spark, str(tmp_path), get_standard_table_path(small_dir, "stored_predictions")
    )
    table.compact()
    for write_seq in range(3):
        table.upsert(
            read_standard_tables(spark, small_dir, "stored_predictions").selectExpr(
                "*", f"{write_seq}L AS write_seq"
            )
        )
    plan = get_query_plan(
        read_predictions(spark, str(tmp_path)).where(
            "cc_num = '1' AND trans_date_trans_time >= '2025'"
        )
    )

    scans = re.findall(
        r"Location: .*\n(?:PushedFilters: (.*)\n)?ReadSchema: (.*)", plan
    )
    (filters,) = (
        filters
        for filters, columns in scans
        if "merchant" in columns and "_commit" not in columns
    )
    assert (
        "EqualTo(cc_num,1)" in filters
        and "GreaterThanOrEqual(trans_date_trans_time,2025)" in filters
    )

    single_day_df = read_predictions_by_date_range(
        spark, str(tmp_path), date(2025, 1, 1), date(2025, 1, 1)
    )
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ >= 2025-01-01",
        get_query_plan(single_day_df),
    )
    expected_df = read_standard_tables(spark, small_dir, "stored_predictions").where(
        "trans_date_trans_time LIKE '2025-01-01%'"
    )
    assert single_day_df.count() == expected_df.count() > 0


def test_rescoring_evaluates_one_model_per_row(
    spark, tiny_dir, models_path, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        store,
        "stored",
        lambda df, label: plans.append(get_query_plan(df)) or stored(df, label),
    )
    store.create_store(
        spark, str(tmp_path), get_standard_table_path(tiny_dir, "stored_predictions")
    )
    store.rescore_predictions(spark, models_path, str(tmp_path))
    assert sorted(re.findall(r"PushedFilters: .*EqualTo\(model,(\w+)\)", plans[0])) == [
        "GBT",
        "LR",
        "RF",
    ]
    assert plans[0].count("EXP(") == 2


def test_scoring_parses_once_without_shuffle_join_or_python_udf(
    spark, small_dir, models_path
):
    valid_df = filter_valid_messages(
        validate_messages(read_standard_tables(spark, small_dir, "txn_messages"))
    )
    plan = get_query_plan(score_models(valid_df, load_models(spark, models_path)))
    assert plan.count("from_json") == 1
    assert not re.search("Exchange|Join|Python", plan)


def test_ingest_splits_each_line_once_without_shuffle(spark, small_dir):
    plan = get_query_plan(
        select_invalid_lines(
            validate_lines(read_standard_tables(spark, small_dir, "txn_csv_lines"))
        )
    )
    assert plan.count("regexp_extract_all") == 1 and "hashpartitioning" not in plan


def test_writes_are_partially_deduplicated_before_shuffle(spark, small_dir):
    assert "row_number(), 1, Partial" in get_query_plan(
        get_latest_writes(read_standard_tables(spark, small_dir, "prediction_writes"))
    )


def test_work_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        make_work_path(SimpleNamespace(sparkContext=context, conf={}), "job")


def test_work_path_uses_session_checkpoint_dir(spark, tmp_path):
    make_work_path(spark, "first")
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_SETTING, str(tmp_path))
    assert make_work_path(session, "job").startswith(f"{tmp_path}/")
    assert make_work_path(session, "job") != make_work_path(session, "job")
