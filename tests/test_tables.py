"""Tests for keyed and replaceable tables under batch replays, write failures and concurrent writers."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.comparing import get_query_plan, collect_rows, collect_column
from tests.samples import (
    append_parquet_file,
    create_df,
    make_message,
    prediction,
    table,
)
from txnrisk.operators.keyed import MergeRule
from txnrisk.schemas import (
    BIGINT,
    MESSAGE_ORDER,
    MESSAGE_POSITION,
    PREDICTION,
    PREDICTION_KEY,
    TEXT,
    build_schema,
)
from txnrisk.sources.connectors import ConnectorTable
from txnrisk.sources.stores import open_alert_store
from txnrisk.sources.tables import BatchIdentity, Table
from txnrisk.sources.versions import CommitLog

SCHEMA = build_schema(key=TEXT, version=BIGINT, value=BIGINT)
LATEST_VERSION_RULE = MergeRule(["key"], ["version"])


@pytest.fixture
def keyed(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table").declare(SCHEMA, LATEST_VERSION_RULE)


def test_upsert_keeps_highest_version_regardless_of_order_or_compaction(spark, keyed):
    rng = random.Random(1)
    writes = [
        (f"k{rng.randrange(9)}", version, rng.choice([version, None]))
        for version in range(60)
    ]
    shuffled = rng.sample(writes, len(writes))
    num_batches = 10
    for batch_index in range(num_batches):
        keyed.upsert(table(spark, SCHEMA, shuffled[batch_index::num_batches]))
        if batch_index == 4:
            keyed.compact()
    expected = sorted({row[0]: row for row in writes}.values())
    assert len(keyed.folders()) == 6
    assert sorted(collect_rows(keyed.read())) == expected

    keyed.compact()
    (folder,) = keyed.folders()
    assert sorted(collect_rows(spark.read.parquet(folder))) == expected
    assert (
        len(keyed.unused_folders()) > num_batches
        and folder not in keyed.unused_folders()
    )


def test_upsert_is_idempotent_per_stream_and_batch(spark, tmp_path):
    sum_table = Table(spark, str(tmp_path)).declare(
        SCHEMA, MergeRule(["key"], ["version"], sums=["value"])
    )
    for batch in (
        BatchIdentity("a", 0),
        BatchIdentity("a", 1),
        BatchIdentity("a", 1),
        BatchIdentity("b", 0),
    ):
        Table(spark, str(tmp_path)).upsert(
            table(spark, SCHEMA, [("k", batch.number, 10)]), batch
        )
    assert collect_rows(sum_table.read()) == [("k", 1, 30)]


def test_failed_upsert_leaves_table_unchanged(spark, keyed):
    keyed.upsert(table(spark, SCHEMA, [("0", 1, 1)]))
    value = when(col("id") == 99, raise_error("disk full")).otherwise(col("id"))
    failing_df = spark.range(100).select(
        col("id").cast("string").alias("key"), value.alias("value")
    )
    with pytest.raises(Exception, match="disk full"):
        keyed.upsert(failing_df, BatchIdentity("a", 0), distinct_keys=True)
    assert collect_rows(keyed.read()) == [("0", 1, 1)]
    assert not keyed.has_batch(BatchIdentity("a", 0))


def test_reader_keeps_snapshot_after_replace(spark, tmp_path):
    report = Table(spark, str(tmp_path))
    snapshot_df = report.replace(spark.range(3)).read()
    report.replace(spark.range(5))
    assert (snapshot_df.count(), report.read().count()) == (3, 5)


def test_small_upsert_does_not_shuffle_large_table(spark, keyed):
    keyed.upsert(
        spark.range(5000).selectExpr(
            "string(id) AS key", "5L AS version", "id AS value"
        )
    )
    keyed.upsert(
        table(
            spark, SCHEMA, [("1", 4, -1), ("2", 5, -2), ("3", 6, -3), ("new", None, -4)]
        )
    )
    expected = {str(n): n for n in range(5000)} | {"2": -2, "3": -3, "new": -4}
    assert sorted(collect_rows(keyed.read().drop("version"))) == sorted(
        expected.items()
    )
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(keyed.read())

    keyed.compact(sort_by=["value"])
    assert collect_column(keyed.read(), "value") == sorted(expected.values())


def test_table_creation_rejects_path_with_unrelated_files(spark, tmp_path):
    target = Table(spark, append_parquet_file(tmp_path, [], SCHEMA))
    for create in (
        lambda: target.declare(SCHEMA, LATEST_VERSION_RULE),
        lambda: target.replace(spark.range(1)),
    ):
        with pytest.raises(ValueError, match="no table"):
            create()
    assert len(list(tmp_path.iterdir())) == 1


def test_upsert_overrides_seed_rows_without_modifying_source(spark, tmp_path):
    rows = [{"key": str(n), "version": n, "value": n} for n in range(50)]
    source_path = append_parquet_file(tmp_path / "original", rows, SCHEMA)
    files_before = {path: path.read_bytes() for path in Path(source_path).iterdir()}
    seeded_table = Table(spark, f"{tmp_path}/copy").declare(
        SCHEMA, LATEST_VERSION_RULE, start_from=source_path
    )
    seeded_table.upsert(table(spark, SCHEMA, [("7", -5, None), ("new", 1, 1)]))

    expected = {str(n): n for n in range(50)} | {"7": None, "new": 1}
    assert sorted(collect_rows(seeded_table.read().drop("version"))) == sorted(
        expected.items()
    )
    assert {
        path: path.read_bytes() for path in Path(source_path).iterdir()
    } == files_before


def test_seeded_table_ignores_later_source_changes(spark, tmp_path):
    source_path = append_parquet_file(
        tmp_path / "original", [{"key": "a", "value": 1}], SCHEMA
    )
    seeded_table = Table(spark, f"{tmp_path}/copy").declare(
        SCHEMA, LATEST_VERSION_RULE, start_from=source_path
    )
    append_parquet_file(source_path, [{"key": "a", "value": 2}], SCHEMA)
    assert collect_column(seeded_table.read(), "value") == [1]


def test_failed_compaction_leaves_table_unchanged(spark, keyed, monkeypatch):
    for version in (1, 2):
        keyed.upsert(table(spark, SCHEMA, [("a", version, version)]))

    def fail_publish(*_):
        raise OSError("failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CommitLog, "publish", fail_publish)
        keyed.compact()
    assert collect_rows(Table(spark, keyed.path).read()) == [("a", 2, 2)]


def test_compaction_preserves_concurrent_upsert(spark, keyed, monkeypatch):
    keyed.upsert(table(spark, SCHEMA, [("a", 1, 1)]))
    original_write = keyed._write

    def write_with_concurrent_upsert(*args):
        Table(spark, keyed.path).upsert(table(spark, SCHEMA, [("a", 1, 2)]))
        return original_write(*args)

    monkeypatch.setattr(keyed, "_write", write_with_concurrent_upsert)
    keyed.compact()
    assert collect_rows(keyed.read()) == [("a", 1, 2)]


@pytest.mark.parametrize("compacting", [False, True])
def test_upserts_are_ordered_by_sequence_within_writer_type_and_by_commit_across_types(
    spark, tmp_path, compacting
):
    schema = build_schema(SCHEMA, offset=BIGINT)
    target = Table(spark, str(tmp_path)).declare(
        schema, MergeRule(["key"], ["version"], other_order=["offset"])
    )
    actual_values = []
    for value, (version, offset) in enumerate(
        [(9, None), (None, 5), (8, None), (10, None), (None, 4), (None, 6)]
    ):
        target.upsert(table(spark, schema, [("a", version, value, offset)]))
        if compacting:
            target.compact()
        actual_values += collect_column(target.read(), "value")
    assert actual_values == [0, 1, 1, 3, 3, 5]


def test_commit_log_returns_latest_commit(spark, tmp_path):
    writer = CommitLog(spark, str(tmp_path))
    for number in range(20):
        writer.publish({"number": number})
        assert CommitLog(spark, str(tmp_path)).current() == {"number": number}


def test_conflicting_commit_fails_without_overwriting_earlier_commit(spark, tmp_path):
    first_writer = CommitLog(spark, str(tmp_path))
    second_writer = CommitLog(spark, str(tmp_path))
    first_writer.publish({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.publish({"by": "second"})
    assert second_writer.current() == {"by": "first"}


def test_rejects_keyed_replace_key_mismatch_and_missing_table(spark, keyed, tmp_path):
    with pytest.raises(ValueError, match="only be upserted"):
        keyed.replace(spark.range(1))
    with pytest.raises(ValueError, match="not keyed by value"):
        keyed.declare(SCHEMA, MergeRule(["value"]))
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{tmp_path}/nothing").read()


def test_connector_upserts_latest_row_per_key_with_message_timestamp(spark, tmp_path):
    rule = MergeRule(PREDICTION_KEY, MESSAGE_ORDER)
    connector_table = ConnectorTable(
        spark, "parquet", {"path": str(tmp_path)}, PREDICTION, rule, "writetime"
    )
    versions = [
        prediction(amt=float(offset)) | make_message(offset, None) for offset in (2, 1)
    ]
    connector_table.upsert(
        create_df(spark, versions, build_schema(PREDICTION, MESSAGE_POSITION)),
        BatchIdentity("a", 0),
    )

    assert connector_table.read().schema == PREDICTION
    sent_at_micros = int(versions[0]["sent_at"].timestamp()) * 10**6
    assert collect_rows(
        spark.read.parquet(str(tmp_path)).select("amt", "written_at")
    ) == [(2.0, sent_at_micros)]


def test_cassandra_uri_sets_keyspace_and_table(spark):
    alerts = open_alert_store(spark, "cassandra://risk/alerts")
    assert alerts.options == {"keyspace": "risk", "table": "alerts"}
    assert len(alerts.schema) == 8
