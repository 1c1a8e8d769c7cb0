"""Tests for model training, covering holdout metrics and save/load round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression

from tests.comparing import assert_same_rows, fetch_rows, collect_rows, collect_column
from tests.samples import (
    MODELS,
    append_parquet_file,
    create_df,
    make_learnable_tables,
    make_message,
    make_transaction,
    write_tables,
)
from txnrisk.models import training_data
from txnrisk.models.catalog import load_models, save_model
from txnrisk.models.fitted import ALL_MODELS, feature_assembler, fit_model
from txnrisk.models.scoring import score_models
from txnrisk.models.training_data import (
    TrainingSet,
    split_train_test,
    split_valid_transactions,
)
from txnrisk.plans import renewal, training
from txnrisk.queries import sql_parts as sql
from txnrisk.queries import training as queries
from txnrisk.schemas import MESSAGE, SAVED_MODEL
from txnrisk.sources.datasets import (
    read_dataset,
    read_standard_tables,
    get_standard_table_path,
)
from txnrisk.sources.tables import Table

MIN_ROC_AUC = {"GBT": 0.85, "RF": 0.85, "LR": 0.8}


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("models"))
    training.train_and_compare(
        spark, get_standard_table_path(medium_dir, "txn_train"), model_dir
    )
    return model_dir


@pytest.fixture(scope="module")
def learnable_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("learnable"), make_learnable_tables())


def compute_roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


@pytest.mark.parametrize("name", ALL_MODELS)
def test_reported_holdout_metrics_are_correct_and_meet_thresholds(spark, trained, name):
    holdout_df = read_dataset(spark, f"{trained}/training/holdout/{name}")
    labels, scores = np.array(
        collect_rows(holdout_df.selectExpr("is_fraud", "probability[1]"))
    ).T
    metrics = (
        read_dataset(spark, f"{trained}/training/comparison")
        .where(f"model = '{name}'")
        .first()
    )
    flagged = scores > 0.5
    assert metrics.holdout_rows == len(labels)
    assert metrics.auc == pytest.approx(compute_roc_auc(labels, scores))
    assert metrics.accuracy == pytest.approx((flagged == labels).mean())
    assert metrics.fraud_precision == pytest.approx(labels[flagged].mean())
    assert metrics.fraud_recall == pytest.approx(flagged[labels == 1].mean())
    assert metrics.auc >= MIN_ROC_AUC[name] and metrics.fraud_recall > 0.5


def test_exported_model_scores_match_trained_models(
    spark, harsh_spark, trained, small_dir, odd_dir, tmp_path
):
    training.export_models(harsh_spark, trained, str(tmp_path))
    test_df = read_standard_tables(spark, small_dir, "txn_test").union(
        read_standard_tables(spark, odd_dir, "txn_test")
    )
    # Exported models treat a null category as a category unseen in training.
    inputs = {
        trained: test_df.na.fill("never seen", ["category"]),
        str(tmp_path): test_df,
    }
    scores = (
        score_models(input_df, load_models(spark, path))
        for path, input_df in inputs.items()
    )
    assert_same_rows(
        *(
            collect_rows(df.select("row_no", "trans_num", "model", "probability"))
            for df in scores
        )
    )


def test_export_is_complete_and_reproduces_fitted_mean_probability(
    spark, learnable_dir, tmp_path
):
    exported = training.train_and_export(
        spark, get_standard_table_path(learnable_dir, "txn_train"), str(tmp_path)
    ).collect()
    assert {(row.model, len(row.coefficients), len(row.trees)) for row in exported} == {
        ("GBT", 0, 20),
        ("RF", 0, 20),
        ("LR", 14, 0),
    }
    assert all(row.category_means == sorted(row.category_means) for row in exported)
    holdout_df = split_valid_transactions(
        read_standard_tables(spark, learnable_dir, "txn_train")
    ).where("split = 'holdout'")
    scored_df = score_models(
        holdout_df.where("category IS NOT NULL"), load_models(spark, str(tmp_path))
    )
    fitted_means = [(row.model, row.fitted_mean_probability) for row in exported]
    assert_same_rows(
        collect_rows(scored_df.groupBy("model").avg("probability")), fitted_means
    )


def test_tree_training_is_independent_of_input_file_count(spark, small_dir, tmp_path):
    train_df = read_standard_tables(spark, small_dir, "txn_train")
    scores = []
    for num_files in (1, 8):
        train_df.repartition(num_files).write.parquet(f"{tmp_path}/{num_files}")
        training_set = TrainingSet.of(spark.read.parquet(f"{tmp_path}/{num_files}"))
        scored_df = score_models(
            train_df, [training_set.fit("RF"), training_set.fit("GBT", maxIter=5)]
        )
        scores.append(collect_rows(scored_df.select("row_no", "model", "probability")))
    assert_same_rows(*scores)


@pytest.mark.parametrize(
    "query",
    [
        queries.retrain_and_promote,
        queries.evaluate_on_test_set,
        queries.export_models,
        queries.train_and_compare_models,
        queries.train_gbt,
        queries.train_and_serve,
        queries.cross_validate_depth,
        queries.train_random_forest,
    ],
)
def test_training_partitions_scale_with_row_count(spark, tmp_path, monkeypatch, query):
    rows = [
        make_transaction(row_no=n, trans_num=f"t{n}", amt=float(n), is_fraud=n % 2)
        for n in range(900)
    ]
    data_dir = write_tables(tmp_path, {"txn_train": rows, "saved_models": MODELS})
    partition_sizes = []

    def record_partition_sizes_and_abort(name, train, *_, **__):
        if name != "LR":
            partition_sizes.extend(
                np.bincount(
                    collect_column(
                        train.selectExpr("spark_partition_id() AS task"), "task"
                    )
                )
            )
        raise InterruptedError("stop made up for the test")

    monkeypatch.setattr(training_data, "ROWS_PER_FIT_PARTITION", 40)
    monkeypatch.setattr(training_data, "fit_model", record_partition_sizes_and_abort)
    with pytest.raises(InterruptedError):
        query(spark, data_dir)
    assert sum(partition_sizes) > 400 and max(partition_sizes) <= 80


def test_reported_logistic_coefficients_match_served_model(spark, trained, medium_dir):
    (served_model,) = load_models(spark, trained, ["LR"])
    reported = collect_column(
        queries.get_logistic_coefficients(spark, medium_dir).orderBy("position"),
        "coefficient",
    )
    assert reported == pytest.approx(
        [served_model.intercept, *served_model.coefficients]
    )


def test_cross_validation_saves_forest_with_best_mean_auc(
    spark, learnable_dir, tmp_path
):
    train_path = get_standard_table_path(learnable_dir, "txn_train")
    report = renewal.tune_forest_depth(
        spark, train_path, str(tmp_path), [0, 4]
    ).collect()
    fold_counts_sql = f"""SELECT ('0x' || md5('42:' || trans_num)[-4:])::INTEGER % 3, count(*), sum(is_fraud)
        FROM txn_train WHERE {sql.TRAINABLE} AND md5('42:' || trans_num) < 'cccd' GROUP BY 1"""
    folds = fetch_rows(fold_counts_sql, learnable_dir)
    total = sum(size for _, size, _ in folds)
    expected = [
        (depth, fold, total - size, size, frauds)
        for depth in (0, 4)
        for fold, size, frauds in folds
    ]
    assert_same_rows([row[:5] for row in report], expected)
    assert all(
        row.chosen == (row.max_depth == 4) == (row.mean_auc > 0.8) for row in report
    )
    assert (
        load_models(spark, str(tmp_path), ["RF"])[0].pipeline.stages[-1].getMaxDepth()
        == 4
    )


def test_challenger_is_promoted_only_if_auc_strictly_improves(spark, tmp_path):
    def make_labelled_rows(prefix: str, amounts: range) -> list[dict]:
        return [
            make_transaction(
                row_no=n, trans_num=f"{prefix}{n}", amt=float(n), is_fraud=int(n > 300)
            )
            for n in amounts
        ]

    old_rows = make_labelled_rows("old", range(5, 500, 5))
    new_rows = make_labelled_rows("new", range(150, 500, 100))
    payloads = [
        new_rows[0] | {"is_fraud": 1},
        *new_rows,
        old_rows[0],
        make_transaction(is_fraud=None),
    ]
    messages_path = append_parquet_file(
        tmp_path / "topic",
        [make_message(n, payload) for n, payload in enumerate(payloads)],
        MESSAGE,
    )
    model_table = Table(spark, f"{tmp_path}/served").replace(
        create_df(spark, MODELS, SAVED_MODEL)
    )
    report = renewal.retrain_and_promote(
        spark,
        [append_parquet_file(tmp_path / "history", old_rows)],
        messages_path,
        model_table.path,
    )
    # The served tree models give all four amounts the same score; the served LR model already ranks them correctly.
    expected = [
        ("GBT", 99, 4, 2, 0.5, 1.0, True),
        ("RF", 99, 4, 2, 0.5, 1.0, True),
        ("LR", 99, 4, 2, 1.0, 1.0, False),
    ]
    assert_same_rows(collect_rows(report), expected)
    updated_models_df = model_table.read().selectExpr(
        "model", "size(trees)", "intercept"
    )
    assert sorted(collect_rows(updated_models_df)) == [
        ("GBT", 20, 0.0),
        ("LR", 0, -2.0),
        ("RF", 20, 0.0),
    ]


def test_save_overwrites_model_and_reload_preserves_scores(spark, odd_dir, tmp_path):
    training_set = training.prepare_training_set(
        spark, get_standard_table_path(odd_dir, "txn_train"), str(tmp_path)
    )
    for num_trees in (1, 3):
        model = fit_model(
            "RF", training_set.train, training_set.means, numTrees=num_trees
        )
        save_model(spark, model, str(tmp_path))
    test_df = read_standard_tables(spark, odd_dir, "txn_test")
    scores = (
        score_models(test_df, models)
        for models in ([model], load_models(spark, str(tmp_path)))
    )
    assert_same_rows(
        *(collect_rows(df.select("row_no", "probability")) for df in scores)
    )

    rejected_df = read_dataset(spark, f"{tmp_path}/training/unusable_rows")
    assert set(collect_column(rejected_df, "reason")) == {
        "no_id",
        "no_time",
        "no_label",
    }
    assert (
        rejected_df.count() + training_set.rows.count()
        == read_standard_tables(spark, odd_dir, "txn_train").count()
    )


def test_externally_trained_pipeline_can_be_served(spark, tmp_path):
    df = create_df(
        spark,
        [
            make_transaction(amt=float(amt), is_fraud=int(amt > 50))
            for amt in (1, 2, 98, 99)
        ],
    )
    stages = [
        feature_assembler(["amt", "hour"]),
        LogisticRegression(labelCol="is_fraud", maxIter=5),
    ]
    Pipeline(stages=stages).fit(df.selectExpr("*", "0 AS hour")).save(
        f"{tmp_path}/own_model"
    )
    scored_df = score_models(
        df, load_models(spark, str(tmp_path), ["own_model"]), full_features=False
    )
    assert collect_column(scored_df, "prediction") == [0, 0, 1, 1]


def test_single_class_training_fails_before_writing_output(spark, tmp_path):
    source = append_parquet_file(
        tmp_path / "file",
        [make_transaction(row_no=n, trans_num=f"t{n}") for n in range(20)],
    )
    with pytest.raises(ValueError, match="no usable training rows with is_fraud = 1"):
        training.train_and_compare(spark, source, f"{tmp_path}/models")
    assert not (tmp_path / "models").exists()


@pytest.mark.parametrize("key", [None, "id"])
def test_split_is_deterministic_and_close_to_target_ratio(spark, key):
    first, second = (
        collect_column(split_train_test(spark.range(10_000), key=key), "split")
        for _ in range(2)
    )
    assert first == second
    assert abs(first.count("train") - 8000) <= 201


@pytest.mark.parametrize(
    "query", [queries.train_random_forest, queries.train_gbt, queries.train_logistic]
)
def test_scores_all_edge_case_holdout_rows_with_high_auc(spark, learnable_dir, query):
    scored_rows = collect_rows(query(spark, learnable_dir))
    holdout_sql = f"SELECT row_no, is_fraud FROM ({queries.TRAINING_SET_SQL}) WHERE split = 'holdout'"
    assert sorted(row[:2] for row in scored_rows) == sorted(
        fetch_rows(holdout_sql, learnable_dir)
    )
    assert all(
        0 <= probability <= 1 and prediction == (probability > 0.5)
        for *_, probability, prediction in scored_rows
    )
    _, labels, scores, _ = np.array(scored_rows).T
    assert compute_roc_auc(labels, scores) >= 0.9


def test_model_comparison_counts_valid_edge_case_rows_per_split(spark, learnable_dir):
    split_counts = dict(
        fetch_rows(
            f"SELECT split, count(*) FROM ({queries.TRAINING_SET_SQL}) GROUP BY 1",
            learnable_dir,
        )
    )
    comparison = queries.train_and_compare_models(spark, learnable_dir).collect()
    assert {row[:3] for row in comparison} == {
        (name, split_counts["train"], split_counts["holdout"]) for name in ALL_MODELS
    }
    assert all(row.auc >= 0.9 for row in comparison)


def test_models_trained_on_edge_case_rows_generalize_to_test_set(spark, learnable_dir):
    (counts,) = fetch_rows(
        f"SELECT count(*), sum(is_fraud) FROM txn_test WHERE {sql.TRAINABLE}",
        learnable_dir,
    )
    metrics = queries.evaluate_on_test_set(spark, learnable_dir).collect()
    assert [(row.test_rows, row.test_frauds) for row in metrics] == [counts] * len(
        ALL_MODELS
    )
    assert all(row.auc >= 0.9 and row.caught > row.false_alarms for row in metrics)


@pytest.mark.parametrize("tables", ["tiny_dir", "small_dir", "odd_dir"])
def test_logistic_coefficients_minimize_weighted_log_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train_sql = f"SELECT features, is_fraud, class_weight FROM ({queries.TRAINING_SET_SQL}) WHERE split = 'train'"
    features, labels, weights = map(np.array, zip(*fetch_rows(train_sql, data_dir)))

    def log_loss(log_odds: np.ndarray) -> float:
        return np.average(np.logaddexp(0, (1 - 2 * labels) * log_odds), weights=weights)

    basis, _ = np.linalg.qr(np.column_stack([np.ones(len(labels)), features]))
    best_log_odds = np.zeros(len(labels))
    for _step in range(100):
        probabilities = (1 + np.tanh(best_log_odds / 2)) / 2
        hessian = basis.T * (weights * probabilities * (1 - probabilities)) @ basis
        newton_step = (
            basis
            @ np.linalg.lstsq(hessian, basis.T @ (weights * (labels - probabilities)))[
                0
            ]
        )
        best_log_odds = min(
            (best_log_odds + newton_step / 2**halvings for halvings in range(40)),
            key=log_loss,
        )

    terms = (
        queries.get_logistic_coefficients(spark, data_dir).orderBy("position").collect()
    )
    intercept, *coefficients = (term.coefficient for term in terms)
    assert terms[0].train_loss == pytest.approx(
        log_loss(intercept + features @ coefficients)
    )
    assert terms[0].train_loss == pytest.approx(
        log_loss(best_log_odds), rel=0.01, abs=0.005
    )


def test_models_detect_fraud_in_out_of_time_test_set(spark, medium_dir):
    metrics = {
        row.model: row
        for row in queries.evaluate_on_test_set(spark, medium_dir).collect()
    }
    ((train_rows,),) = fetch_rows(
        f"SELECT count(*) FROM ({queries.TRAINING_SET_SQL})", medium_dir
    )
    assert set(metrics) == set(ALL_MODELS)
    assert all(
        row.train_rows == train_rows and row.caught <= row.test_frauds
        for row in metrics.values()
    )
    assert all(metrics[name].auc >= MIN_ROC_AUC[name] for name in ("RF", "LR"))


def test_streaming_scores_match_batch_scores(harsh_spark, odd_dir):
    scored_rows = queries.train_and_serve(harsh_spark, odd_dir).collect()
    expected_sql = f"""SELECT trans_num, arg_max({sql.AMOUNT}, row_no)
        FROM txn_test WHERE {sql.SERVABLE} GROUP BY 1"""
    assert_same_rows(
        [(row.transaction_id, row.amt) for row in scored_rows],
        fetch_rows(expected_sql, odd_dir),
    )
    assert [row.probability for row in scored_rows] == pytest.approx(
        [row.batch_probability for row in scored_rows], abs=1e-9
    )
