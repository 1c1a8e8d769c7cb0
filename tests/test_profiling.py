"""Tests for profiling and exploration, using small tables with known results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows, collect_column
from tests.samples import (
    INF,
    NAN,
    append_parquet_file,
    create_df,
    table,
    make_transaction,
)
from txnrisk.operators import amounts, exploration, profiling
from txnrisk.plans.profiling import write_exploration, write_profile
from txnrisk.sources.datasets import read_dataset


@pytest.fixture(scope="module")
def any_table(spark):
    schema = "`a.b` float, count boolean, `the day` date, position decimal(30, 2), raw binary, value timestamp_ntz"
    repeated_row = (
        1.5,
        True,
        date(1970, 1, 2),
        Decimal("1.10"),
        b"\xff",
        datetime(1970, 1, 1, 1),
    )
    unique_row = (
        NAN,
        False,
        None,
        Decimal("1.11"),
        b"\xfe",
        datetime(1970, 1, 1, 1, microsecond=1),
    )
    return table(spark, schema, [repeated_row, repeated_row, repeated_row, unique_row])


def test_summarizes_table_with_arbitrary_flat_schema(any_table):
    assert sorted(
        collect_rows(profiling.summarize_table(any_table)), key=lambda row: row[1]
    ) == [
        ("a.b", 1, "float", 4, 1, 1, 2),
        ("count", 2, "boolean", 4, 0, 2, 2),
        ("the day", 3, "date", 4, 1, 1, 2),
        ("position", 4, "decimal(30,2)", 4, 0, 2, 2),
        ("raw", 5, "binary", 4, 0, 2, 2),
        ("value", 6, "timestamp_ntz", 4, 0, 2, 2),
    ]
    assert collect_rows(profiling.table_shape(any_table))[0] == (
        "a.b",
        1,
        "float",
        4,
        6,
    )
    assert collect_column(
        profiling.approximate_distinct_counts(any_table), "distinct_estimate"
    ) == [1, 2, 1, 2, 2, 2]
    assert collect_rows(profiling.missing_counts(any_table)) == [
        ("a.b", 1, 4, 25.0),
        ("the day", 1, 4, 25.0),
    ]


def test_describes_numeric_and_temporal_columns(any_table):
    stats_df = profiling.describe_columns(any_table).select(
        "column_name", "value_count", "stddev", "p50"
    )
    expected = [
        ("a.b", 3, 0.0, 1.5),
        ("the day", 3, None, 86400.0),
        ("position", 4, 0.005, 1.1),
    ]
    assert_same_rows(collect_rows(stats_df), [*expected, ("value", 4, None, 3600.0)])
    with pytest.raises(ValueError, match="numeric"):
        profiling.describe_columns(any_table, ["raw"])


def test_preview_returns_first_rows_in_sort_order(spark):
    rows = [(1, 0, "e"), (0, 9, "d"), (0, None, "c"), (None, 7, "b"), (1, 1, "a")]
    df = table(spark, "file int, line bigint, text string", rows)
    assert collect_column(
        profiling.preview_rows(df, ["file", "line", "text"], 4), "text"
    ) == list("bcde")
    assert collect_column(profiling.preview_rows(df, ["file"], 1), "text") == ["b"]
    assert collect_column(profiling.preview_rows(df, ["text", "file"], 2), "text") == [
        "a",
        "b",
    ]


def test_percentile_interpolates_between_finite_amounts(spark):
    percentile_df = amounts.amount_percentile(
        table(spark, "amt double", [4, 1, NAN, INF, None, 3, 2])
    )
    assert_same_rows(collect_rows(percentile_df), [(4, 3.97)])


def test_amount_ratios_use_group_mean_for_any_grouping(spark):
    df = table(
        spark,
        "category string, amt double",
        [(None, 10), (None, 30), ("even", -5), ("even", 5)],
    )
    ratios_df = amounts.add_amount_ratios(
        df, vs_category="category", vs_equal_amounts="amt"
    ).drop("category")
    assert sorted(collect_rows(ratios_df)) == [
        (-5, None, 1),
        (5, None, 1),
        (10, 0.5, 1),
        (30, 1.5, 1),
    ]


def test_max_amount_falls_in_last_histogram_bin(spark):
    df = table(
        spark, "is_fraud int, amt double", [(0, 0), (0, 49), (1, 100), (1, 1000.01)]
    )
    histogram_df = exploration.amount_histogram(df, bins=2).orderBy("is_fraud", "bin")
    assert collect_column(histogram_df, "txn_count") == [2, 0, 0, 1]


def test_category_without_fraud_is_omitted_but_counted_in_total(spark):
    rows = [
        make_transaction(category=name, is_fraud=label)
        for name, label in [("a", 0), ("a", 1), ("b", 0)]
    ]
    assert collect_rows(exploration.category_share_diff(create_df(spark, rows))) == [
        ("a", 0.5, 1.0, 0.5)
    ]


def test_profile_writes_statistics_and_first_rows_in_source_order(spark, tmp_path):
    sources = [
        append_parquet_file(
            tmp_path / name,
            [make_transaction(row_no=n, trans_num=f"{name}{n}") for n in (2, 0, 1)],
        )
        for name in "ba"
    ]
    assert write_profile(spark, sources, f"{tmp_path}/report").count() == 22
    assert read_dataset(spark, f"{tmp_path}/report/statistics").count() == 11
    first_rows_df = read_dataset(spark, f"{tmp_path}/report/first_rows")
    assert collect_column(first_rows_df, "trans_num") == ["b0", "b1", "b2", "a0", "a1"]


def test_exploration_writes_one_table_per_chart(spark, small_dir, tmp_path):
    write_exploration(
        spark, [f"{small_dir}/txn_train.parquet"], str(tmp_path), as_of_year=2025
    )
    tables = {path.name: read_dataset(spark, str(path)) for path in tmp_path.iterdir()}
    assert len(tables) == 6 and not any(df.isEmpty() for df in tables.values())
    ages, densities = zip(
        *sorted(
            collect_rows(
                tables["age_density"].where("is_fraud = 1").select("age", "density")
            )
        )
    )
    assert np.trapezoid(densities, ages) == pytest.approx(1, abs=0.01)
