"""Tests for the skew-resistant operators that keep a hot key from overloading a single task."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.comparing import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    collect_column,
)
from tests.samples import table
from txnrisk.operators.lookup import Lookup
from txnrisk.operators.quantiles import exact_quantiles
from txnrisk.operators.ranking import numbered

QUANTILES = {"p0": 0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1}


@pytest.mark.parametrize("rows_per_key", [None, "count"])
@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_non_broadcast_lookup_splits_hot_key_with_identical_rows(
    harsh_spark, hot_key, rows_per_key
):
    df = harsh_spark.range(30_000, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 1000) AS key"
    )
    joined_df = Lookup(df.groupBy("key").count(), ["key"], rows_per_key).join(df)
    harsh_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_rows = collect_rows(joined_df.select("count", spark_partition_id()))
    finally:
        harsh_spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hot_key_partitions = [
        partition_id for count, partition_id in joined_rows if count == 10_000
    ]
    assert (len(joined_rows), len(hot_key_partitions)) == (30_000, 10_000)
    assert np.bincount(hot_key_partitions).max() < 5000


def test_small_lookup_uses_broadcast_join_without_shuffle(spark):
    df = spark.range(100).selectExpr("id % 7 AS key")
    plan = get_query_plan(Lookup(df.groupBy("key").count(), ["key"]).join(df))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
def test_exact_quantiles_match_full_sort(request, session):
    rng = np.random.default_rng(5)
    groups = {
        "heavy tail": rng.lognormal(3, 3, 4000),
        "mostly one value": np.where(
            rng.random(3000) < 0.7, 9.99, rng.normal(10, 1, 3000)
        ),
        "all equal": np.full(500, -2.5),
        "neighbouring doubles": 1 + rng.integers(0, 3, 900) * np.finfo(float).eps,
        "far outliers": np.append(rng.random(600), [-1e300, 1e300]),
        "one row": np.array([7.0]),
        None: np.array([1.0, 2.0, 3.0, 4.0]),
    }
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [("only null", None)]
    df = table(request.getfixturevalue(session), "key string, x double", rows)
    quantiles_df = exact_quantiles(
        df, ["key"], "x", QUANTILES, max_sorted_rows=100
    ).select("key", "value_count", *QUANTILES)
    expected = [
        (key, len(x), *np.quantile(x, list(QUANTILES.values())).tolist())
        for key, x in groups.items()
    ]
    assert_same_rows(collect_rows(quantiles_df), expected)


def test_quantiles_stay_exact_when_later_passes_skip_resolved_groups(spark):
    groups = {0: np.arange(5.0), 1: np.random.default_rng(6).lognormal(3, 5, 3000)}
    df = table(
        spark,
        "key int, x double",
        [(key, float(value)) for key, values in groups.items() for value in values],
    )
    quantiles_df = exact_quantiles(
        df, ["key"], "x", QUANTILES, max_sorted_rows=100, few_groups=True
    ).select("key", *QUANTILES)
    expected = [
        (key, *np.quantile(x, list(QUANTILES.values())).tolist())
        for key, x in groups.items()
    ]
    assert_same_rows(collect_rows(quantiles_df), expected)


def test_row_numbers_follow_sort_order_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ranked_df = numbered(
        session.range(1000).selectExpr("id * 7 % 1000 AS x"), [desc("x")]
    )
    assert collect_column(ranked_df.orderBy("x"), "position") == list(
        range(1000, 0, -1)
    )
