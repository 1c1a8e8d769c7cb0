"""The quality model, judged on held-out ratings. The rated texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, xxhash64

from tests.comparing import collect_rows, collect_column
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    create_documents_df,
)
from tests.samples import table
from txnrisk.llm import queries
from txnrisk.llm.ordinal import SparseMatrix, fit_cumulative_link
from txnrisk.llm.quality import (
    GOOD,
    JUNK,
    TOXIC,
    fit_quality_model,
    grades_from_labels,
    score_quality,
    select_by_quality,
)


def create_ratings_df(spark, rows):
    return table(spark, "doc_id long, grade double", rows)


@pytest.fixture(scope="module")
def star_model(spark):
    """Fit a model on ratings of one, three or five stars, determined by each text's first word."""
    docs_df = documents(
        spark,
        [*(f"{('awful', 'fair', 'superb')[n % 3]} text {n}" for n in range(90)), None],
    )
    edge_case_ratings = [
        (None, 1.0),
        (0, None),
        (1, float("nan")),
        (1, 5.0),
        (90, 2.0),
        (999, 4.0),
    ]
    return fit_quality_model(
        with_conflicting_columns(docs_df),
        create_ratings_df(
            spark, [*((n, 1.0 + n % 3 * 2) for n in range(90)), *edge_case_ratings]
        ),
    )


def test_fit_recovers_weights_and_thresholds_from_simulated_grades():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(20_000, 3))
    weights = [1.5, -0.7, 0.0]
    thresholds = [-2.0, -0.5, 0.2, 3.0]
    grades = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    fitted_params = fit_cumulative_link(
        SparseMatrix(len(matrix), *np.nonzero(matrix), matrix.ravel()), 3, grades, 1.0
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


def test_drops_junk_and_toxic_and_keeps_good_holdout_documents(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    grades_df = grades_from_labels(queries.read_table(spark, medium_dir, "labels"))
    is_holdout = xxhash64("text") % 5 == 0
    scored_df = score_quality(
        docs_df.where(is_holdout),
        fit_quality_model(docs_df.where(~is_holdout), grades_df),
        GOOD,
    )
    by_grade = scored_df.join(grades_df, "doc_id").groupBy("grade")
    grade_stats = collect_rows(
        by_grade.agg(avg(col("kept").cast("int")), avg("expected_grade"))
    )
    retention_rates = {grade: rate for grade, rate, _ in grade_stats}
    assert (
        retention_rates[JUNK] <= 0.03
        and retention_rates[TOXIC] <= 0.25
        and retention_rates[GOOD] >= 0.99
    )
    assert all(
        abs(mean_expected_grade - grade) < 0.3
        for grade, _, mean_expected_grade in grade_stats
    )


def test_expected_grade_uses_rating_scale_and_any_min_grade_is_supported(
    spark, star_model
):
    docs_df = documents(spark, ["awful text", "fair text", "superb text"])
    assert star_model.grades.tolist() == [1, 3, 5]
    assert collect_column(
        score_quality(docs_df, star_model, 5), "expected_grade"
    ) == pytest.approx([1, 3, 5], abs=0.3)
    for min_grade, expected in ((0, [0, 1, 2]), (2.5, [1, 2]), (5, [2]), (6, [])):
        assert (
            collect_column(select_by_quality(docs_df, star_model, min_grade), "doc_id")
            == expected
        )


def test_blank_texts_are_unscored_and_min_probability_is_inclusive(spark, star_model):
    scored_df = score_quality(
        documents(spark, EDGE_CASE_TEXTS), star_model, 1, min_probability=1.0
    ).orderBy("doc_id")
    expected = [
        (1.0, True) if (text or "").strip() else (None, False)
        for text in EDGE_CASE_TEXTS
    ]
    assert collect_rows(scored_df.select("tail_probability", "kept")) == expected


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, star_model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, "superb text")] * 2),
        "kept",
        "expected_grade",
    )
    assert collect_rows(select_by_quality(docs_df, star_model, 5)) == collect_rows(
        docs_df
    )
    assert collect_column(score_quality(docs_df, star_model, 5), "kept") == [True, True]


@pytest.mark.parametrize(
    ("rated", "expected"), [([], (None, True)), ([(0, 1.0)], (1.0, False))]
)
def test_fit_handles_insufficient_ratings(spark, rated, expected):
    docs_df = documents(spark, ["some text"])
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, create_ratings_df(spark, rated)), 2
    )
    assert collect_rows(scored_df.select("expected_grade", "kept")) == [expected]


def test_empty_input_returns_empty_result(spark):
    docs_df = documents(spark, [])
    assert score_quality(
        docs_df, fit_quality_model(docs_df, create_ratings_df(spark, [(0, 1.0)])), 1
    ).isEmpty()


def test_maps_labels_to_grades(spark):
    labels = [(0, 0, None), (1, 1, 1), (2, 1, 0), (3, 1, None), (4, None, 1)]
    grades_df = grades_from_labels(
        table(spark, "doc_id long, quality int, toxic int", labels)
    )
    assert collect_column(grades_df, "grade") == [JUNK, TOXIC, GOOD, None, None]


def test_query_grades_every_sample_document(spark, tiny_dir):
    expected = collect_column(
        queries.read_table(spark, tiny_dir, "documents"), "doc_id"
    )
    assert sorted(
        collect_column(queries.quality_grades(spark, tiny_dir), "doc_id")
    ) == sorted(expected)
