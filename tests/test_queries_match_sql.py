"""Tests that every query with a reference DuckDB statement returns the same rows as that statement.

Each query runs on the sample tables, on empty tables, and on edge-case rows in the `harsh_spark` session.
"""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from txnrisk.queries import all_queries

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
QUERIES_REQUIRING_BOTH_CLASSES = ("class_weights", "training_set")
CASES = [
    (tables, name)
    for tables in ("sample", "odd", "empty")
    for name in SQL_STATEMENTS
    if not (tables == "empty" and name in QUERIES_REQUIRING_BOTH_CLASSES)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, harsh_spark, small_dir, odd_dir, empty_dir):
    """Run the selected cases concurrently, since a single query on small tables leaves most cores idle."""
    environments = {
        "sample": (spark, small_dir),
        "odd": (harsh_spark, odd_dir),
        "empty": (spark, empty_dir),
    }

    def compare(tables: str, name: str) -> None:
        session, data_dir = environments[tables]
        assert_matches_sql(
            QUERIES[name](session, data_dir), SQL_STATEMENTS[name], data_dir
        )

    # PySpark sets up its callbacks when the first stream starts, and that step is not thread-safe.
    QUERIES["rejected_messages"](spark, empty_dir)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize("name", QUERIES_REQUIRING_BOTH_CLASSES)
def test_training_queries_reject_empty_tables(spark, empty_dir, name):
    with pytest.raises(ValueError, match="no usable training rows"):
        QUERIES[name](spark, empty_dir)
