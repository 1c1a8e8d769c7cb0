"""Tests that approximate queries match exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import fetch_rows, collect_rows
from txnrisk.queries import business, evaluation, exploration, profiling
from txnrisk.queries import sql_parts as sql


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_approx_count(estimate, exact_count):
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
    assert (estimate == 0) == (exact_count == 0)


def assert_approx_quantile(value, sorted_values, quantile):
    """Assert that the value occurs in the data at the target quantile, within a rank error of 0.1%."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_approx_distinct_counts(spark, data_dir):
    approx_rows = sorted(
        collect_rows(profiling.distinct_counts_approx(spark, data_dir))
    )
    for approx, exact in zip(
        approx_rows,
        sorted(fetch_rows(profiling.DISTINCT_COUNTS_SQL, data_dir)),
        strict=True,
    ):
        assert approx[:2] == exact[:2]
        assert_approx_count(approx[2], exact[2])


def test_approx_affected_cards(spark, data_dir):
    query = f"""
        SELECT grain, date_trunc(grain, {sql.TIME})::DATE AS start, count(*),
            count(DISTINCT cc_num), count(DISTINCT cc_num) FILTER (WHERE prediction = 1)
        FROM (SELECT *, unnest(['day', 'month']) AS grain FROM stored_predictions)
        WHERE cc_num <> '' AND start IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
    approx_rows = sorted(collect_rows(business.affected_cards_approx(spark, data_dir)))
    for approx, exact in zip(approx_rows, fetch_rows(query, data_dir), strict=True):
        assert approx[:3] == exact[:3]
        assert_approx_count(approx[3], exact[3])
        assert_approx_count(approx[4], exact[4])


def test_approx_quartiles(spark, data_dir):
    rows = collect_rows(profiling.quartiles_approx(spark, data_dir))
    assert len(rows) == 8
    for col_name, count, *statistics in rows:
        query = f"SELECT {col_name}::DOUBLE AS x FROM {sql.HISTORY} WHERE isfinite(x) ORDER BY x"
        sorted_values = [value for (value,) in fetch_rows(query, data_dir)]
        assert count == len(sorted_values)
        if sorted_values:
            assert statistics == sorted(statistics) and statistics[::4] == [
                sorted_values[0],
                sorted_values[-1],
            ]
            for quartile in (1, 2, 3):
                assert_approx_quantile(
                    statistics[quartile], sorted_values, quartile / 4
                )
        else:
            assert statistics == [None] * 5


def test_approx_percentiles_per_merchant(spark, data_dir):
    query = f"""SELECT merchant, list(amt ORDER BY amt) FROM {sql.HISTORY}
        WHERE merchant IS NOT NULL AND isfinite(amt) GROUP BY 1"""
    amounts_by_merchant = dict(fetch_rows(query, data_dir))
    rows = collect_rows(exploration.amount_percentile_approx(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (name, len(amounts)) for name, amounts in amounts_by_merchant.items()
    )
    for merchant, _, p50, p99 in rows:
        assert_approx_quantile(p50, amounts_by_merchant[merchant], 0.5)
        assert_approx_quantile(p99, amounts_by_merchant[merchant], 0.99)


def test_approx_auc_roc(spark, data_dir):
    approx_rows = sorted(collect_rows(evaluation.auc_roc_approx(spark, data_dir)))
    for approx, exact in zip(
        approx_rows, sorted(fetch_rows(evaluation.AUC_ROC_SQL, data_dir)), strict=True
    ):
        assert approx == pytest.approx(exact, abs=0.0014)
