"""Tests for column expressions against values computed by hand or with Python's standard library."""

from __future__ import annotations

import csv
import io
import random
import uuid
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.comparing import collect_rows, collect_column
from tests.samples import INF, NAN, table
from txnrisk.functions import bands, csv_text, times, verdicts
from txnrisk.functions.geo import haversine_km
from txnrisk.functions.values import fingerprint
from txnrisk.operators.features import add_calendar_features, timestamps_to_epoch


def test_parses_only_valid_timestamps_in_exact_format(harsh_spark):
    invalid_values = [
        None,
        "",
        "2024-02-30 10:00:00",
        "2024-01-01T10:00:00",
        "2024-1-01 10:00:00",
        "2024-01-01 24:00:00",
    ]
    # The second timestamp falls in a DST gap, so it does not exist in the session time zone.
    df = table(
        harsh_spark,
        "text string",
        ["2024-02-29 23:59:59", "2025-03-09 02:30:00", *invalid_values],
    )
    expected = [
        datetime(2024, 2, 29, 23, 59, 59),
        datetime(2025, 3, 9, 2, 30),
        *[None] * len(invalid_values),
    ]
    assert collect_column(df, times.parse_timestamp_utc("text")) == expected
    assert collect_column(df, times.parse_timestamp_ntz("text")) == expected


def test_invalid_dates_parse_to_null(spark):
    df = table(
        spark, "text string", ["2000-02-29", "1900-02-29", "2000-2-9", "2000-02-09 "]
    )
    assert collect_column(df, times.parse_date("text")) == [
        date(2000, 2, 29),
        None,
        None,
        None,
    ]


def test_weekdays_start_on_sunday_and_age_uses_year_difference(harsh_spark):
    monday_df = table(
        harsh_spark,
        "text string, dob date",
        [("2024-01-01 00:30:00", date(2000, 12, 31))],
    )
    parsed_df = monday_df.select(
        "dob",
        times.parse_timestamp_ntz("text").alias("clock"),
        times.parse_timestamp_utc("text").alias("moment"),
    )
    assert collect_rows(
        add_calendar_features(parsed_df, "clock").select("hour", "day_of_week", "month")
    ) == [(0, 2, 1)]
    assert collect_rows(timestamps_to_epoch(parsed_df).drop("dob")) == [
        (1704069000, 1704069000)
    ]
    assert collect_column(parsed_df, times.age_at_transaction("clock", "dob")) == [24]
    assert collect_column(parsed_df, times.age_as_of("dob", 2030)) == [30]


def test_great_circle_distances(spark):
    points = [
        (0, 0, 0, 0),
        (0, 0, 0, 1),
        (0, 0, 0, 180),
        (90, 0, -90, 0),
        (None, 0, 0, 0),
        (0, INF, 0, NAN),
    ]
    distances = collect_column(
        table(spark, "a double, b double, c double, d double", points),
        haversine_km(*"abcd"),
    )
    assert distances == pytest.approx(
        [0, 111.194927, 20015.086796, 20015.086796, None, None]
    )


def test_band_upper_bounds_are_inclusive(spark):
    amounts_df = table(
        spark, "x double", [-1, 0, NAN, None, 100, 100.01, 500, 1000, 1000.01, INF]
    )
    assert collect_column(amounts_df, bands.amount_band_no("x")) == [
        None,
        None,
        None,
        None,
        1,
        2,
        2,
        3,
        4,
        4,
    ]
    ages_df = table(spark, "x int", [-3, 24, 25, 64, 65, None])
    assert collect_column(ages_df, bands.age_group("x")) == [
        "under 25",
        "under 25",
        "25-34",
        "55-64",
        "65 and over",
        None,
    ]
    hours_df = table(spark, "x int", [5, 6, 17, 18])
    assert collect_column(hours_df, bands.day_part("x")) == [
        "night",
        "morning",
        "afternoon",
        "evening",
    ]


def test_alert_type_and_risk_score_depend_on_amount(spark):
    cases = [
        (1, -100),
        (1, None),
        (1, NAN),
        (1, 1000),
        (1, 1000.01),
        (1, 5000),
        (0, 5000),
    ]
    df = table(spark, "flag int, amt double", cases)
    expected_types = ["SUSPECTED_FRAUD"] * 4 + ["HIGH_VALUE_FRAUD"] * 2 + [None]
    assert collect_column(df, verdicts.alert_type("flag", "amt")) == expected_types
    assert collect_column(df, verdicts.risk_score("flag", "amt")) == pytest.approx(
        [0.79, 0.8, 0.8, 0.9, 0.900001, 1, 0]
    )


def test_flags_only_probabilities_above_one_half(spark):
    assert collect_column(
        table(spark, "p double", [0.5, 0.5000001, NAN, None]), verdicts.verdict("p")
    ) == [0, 1, 0, 0]


def test_alert_ids_are_deterministic_uuids_per_key(spark):
    keys_df = table(
        spark,
        "id string, model string",
        [("a:b", "c"), ("b", "c:a"), ("a", "b:c"), ("a:b", "c")],
    )
    ids = collect_column(keys_df, verdicts.alert_id("id", "model"))
    assert [str(uuid.UUID(alert_id)) for alert_id in ids] == ids
    assert len(set(ids)) == 3 and ids[0] == ids[3]


def test_fingerprint_distinguishes_null_and_empty_string_positions(spark):
    df = table(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), ("", "x"), ("x", ""), ("xy", ""), ("x", "y")],
    )
    assert len(set(collect_rows(df.union(df).select(fingerprint("a", "b"))))) == 6


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('ab,"é\\ #', k=rng.randrange(6))).strip()
            for _ in range(rng.randrange(1, 30))
        ]
        for _ in range(300)
    ]
    records.append(['"' * 20_000, "long, " * 20_000 + "end"])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines_df = table(spark, "line string", buffer.getvalue().splitlines())
    assert collect_column(lines_df, csv_text.split_fields("line")) == [
        [field or None for field in row] for row in records
    ]


def test_split_fields_trims_whitespace_only_outside_quotes(spark):
    lines_df = table(spark, "line string", [' a b\t, " c, d " , ,e\r'])
    assert collect_column(lines_df, csv_text.split_fields("line")) == [
        ["a b", " c, d ", None, "e"]
    ]


@pytest.mark.parametrize(
    "data_type", csv_text.TYPE_BITS, ids=lambda data_type: data_type.simpleString()
)
def test_type_inference_matches_strict_cast(spark, data_type):
    boundary_values = [
        sign * 2**bits + offset
        for sign in (1, -1)
        for bits in (31, 63)
        for offset in (-1, 0)
    ]
    edge_cases = [
        "+7",
        "0" * 60 + "1",
        "9" * 60,
        "1.",
        ".5e-3",
        "1e",
        "NaN",
        "1d",
        "2024-02-29",
        "2024-02-29 01:02:03",
    ]
    df = table(spark, "text string", [*map(str, boundary_values), *edge_cases])
    is_castable = (
        csv_text.castable_types_mask(col("text")).bitwiseAND(
            csv_text.TYPE_BITS[data_type]
        )
        != 0
    )
    assert collect_column(df, is_castable) == collect_column(
        df, csv_text.try_cast_strict(col("text"), data_type).isNotNull()
    )
