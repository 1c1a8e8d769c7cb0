"""The wire format and the topics that carry it. The broken messages are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tests.comparing import assert_same_rows, collect_rows, collect_column
from tests.samples import (
    INF,
    START_TIME,
    append_parquet_file,
    create_df,
    make_message,
    table,
    make_transaction,
)
from txnrisk.operators.cleaning import parse_dates
from txnrisk.operators.messages import (
    validate_messages,
    encode_transactions,
    rejected_messages,
)
from txnrisk.plans.ingest import publish_file
from txnrisk.queries.ingestion import publish_transactions
from txnrisk.schemas import CSV_LINE, MESSAGE, TRANSACTION, build_schema
from txnrisk.sources.datasets import read_standard_tables
from txnrisk.sources.topics import FolderTopic, kafka_records_to_messages, open_topic


def parse_message_bodies(spark, *bodies):
    return validate_messages(
        create_df(
            spark,
            [make_message(offset, body) for offset, body in enumerate(bodies)],
            MESSAGE,
        )
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    body = make_transaction(
        cc_num=9999999999999999999,
        amt="12.50",
        zip=3.0,
        city_pop=2**31,
        lat="",
        long={"a": [1]},
    )
    expected = make_transaction(
        cc_num="9999999999999999999",
        amt=None,
        zip=None,
        city_pop=None,
        lat=None,
        long=None,
    )
    assert (
        parse_message_bodies(spark, body).select(TRANSACTION.names).first().asDict()
        == expected
    )


def test_rejects_message_with_first_matching_reason(spark):
    valid_json = json.dumps(make_transaction())
    bodies_by_reason = {
        "malformed": [
            None,
            "",
            "[]",
            "7",
            valid_json[:-1],
            f"{valid_json} {valid_json}",
            f"{valid_json},{valid_json}",
            f'{valid_json},"more":1',
        ],
        "no_id": [{}, make_transaction(trans_num="", trans_date_trans_time=None)],
        "no_time": [make_transaction(trans_date_trans_time="2024-01-01")],
    }
    bodies = [body for group in bodies_by_reason.values() for body in group]
    rejected_df = rejected_messages(
        parse_message_bodies(spark, *bodies, make_transaction(amt="unknown"))
    ).orderBy("msg_offset")
    assert [row.reason for row in rejected_df.collect()] == [
        reason for reason, group in bodies_by_reason.items() for _ in group
    ]


def test_rejects_json_injection_into_parsing_wrapper(spark):
    valid_json = json.dumps(make_transaction())
    bodies = [
        f'{valid_json}],"x":[1',
        f'{valid_json}],"complete":true}} junk',
        f'1],"values":[{{}},{valid_json}',
        f"{valid_json},{{}}]}}",
    ]
    assert (
        collect_rows(
            parse_message_bodies(spark, *bodies).select("reason", "trans_num", "amt")
        )
        == [("malformed", None, None)] * 4
    )


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    tokens = [
        "12.50",
        "12.5",
        "1e5",
        "-1.0E-7",
        "NaN",
        "-Infinity",
        "1e999",
        "-0",
        "0",
        "4000000000000000002.0",
    ]
    bodies = [
        f'{{"job": "\\"cc_num\\": 1.50", "trans_num" : {token}, "cc_num":{token}}}'
        for token in tokens
    ]
    assert collect_rows(
        parse_message_bodies(spark, *bodies).select("trans_num", "cc_num")
    ) == [(token, token) for token in tokens]
    assert (
        parse_message_bodies(
            spark, '{"trans_num": "12.5", "other": {"trans_num": 7.0}}'
        )
        .first()
        .trans_num
        == "12.5"
    )


def test_only_infinity_literal_or_overflow_parses_as_infinity(spark):
    amounts = {
        '"+INF"': None,
        '"-INF"': None,
        '"+Infinity"': None,
        '"Infinity"': INF,
        "-Infinity": -INF,
        "1e999": INF,
    }
    assert collect_column(
        parse_message_bodies(spark, *(f'{{"amt": {token}}}' for token in amounts)),
        "amt",
    ) == list(amounts.values())


def test_publishing_multiple_files_preserves_order_with_unique_offsets(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    numbered_rows = [make_transaction(row_no=n, amt=float(n)) for n in (1, 0)]
    line_specs = [("b", 1, 4.0), ("a", 9, 3.0), ("a", 2, 2.0)]
    ingested_rows = [
        make_transaction(file_name=name, line_no=n, amt=amt)
        for name, n, amt in line_specs
    ]
    publish_file(
        spark, append_parquet_file(tmp_path / "numbered", numbered_rows), topic
    )
    publish_file(
        spark,
        append_parquet_file(
            tmp_path / "ingested", ingested_rows, build_schema(CSV_LINE, TRANSACTION)
        ),
        topic,
    )
    published_df = validate_messages(topic.read(spark)).orderBy(
        "msg_partition", "msg_offset"
    )
    assert (
        collect_column(published_df, "amt") == [0, 1, 2, 3, 4]
        and len(set(collect_column(published_df, "msg_offset"))) == 5
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_publish_and_decode_round_trip_is_lossless(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    published_rows = collect_rows(publish_transactions(spark, data_dir))
    assert_same_rows(
        [row[1:] for row in published_rows],
        collect_rows(read_standard_tables(spark, data_dir, "txn_test").drop("row_no")),
    )
    assert all(
        "\n" not in text and list(json.loads(text)) == TRANSACTION.names
        for text, *_ in published_rows
    )


def test_typed_columns_are_encoded_in_wire_format(harsh_spark):
    typed_df = parse_dates(create_df(harsh_spark, [make_transaction()], TRANSACTION))
    assert (
        json.loads(encode_transactions(typed_df).first().msg_value)
        == make_transaction()
    )


def test_kafka_topic_defaults_to_latest_offsets():
    options = open_topic("kafka://one:9092,two:9092/payments").reader_options(cores=64)
    assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert (
        options["subscribe"],
        options["startingOffsets"],
        options["minPartitions"],
    ) == ("payments", "latest", "64")
    assert (
        open_topic("kafka://one:9092/p?startingOffsets=earliest").reader_options(1)[
            "startingOffsets"
        ]
        == "earliest"
    )
    assert open_topic("/data/topic") == FolderTopic("/data/topic")


def test_converts_kafka_records_to_messages(spark):
    records_df = table(
        spark,
        "value binary, partition int, offset bigint, timestamp timestamp",
        [(b"{}", 2, 7, START_TIME)],
    )
    messages_df = kafka_records_to_messages(records_df)
    assert messages_df.schema == MESSAGE
    assert collect_rows(messages_df) == [(datetime(2025, 2, 8), 2, 7, "{}")]
