"""Score transactions with one or more models in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline_outer, lit, struct

from txnrisk.functions.verdicts import verdict
from txnrisk.models.catalog import Model
from txnrisk.models.fitted import PIPELINE_COLUMNS
from txnrisk.operators.cleaning import clean_numeric
from txnrisk.operators.features import (
    AMOUNT_RATIO,
    DERIVED_FEATURES,
    FEATURES,
    add_missing_features,
    model_inputs,
    add_row_features,
)
from txnrisk.schemas import LABEL, PREDICTION

_INTERMEDIATE_COLUMNS = (*FEATURES, *PIPELINE_COLUMNS)


def score_models(
    transactions: DataFrame,
    models: Sequence[Model],
    full_features: bool = True,
    keep_features: bool = False,
) -> DataFrame:
    """Return one row per transaction and model, adding ``model``, ``probability`` and ``prediction``.

    Models score independently, without voting. If ``full_features`` is false, the seven derived features
    are set to 0 instead of computed. If ``keep_features`` is true, each model's inputs are added as
    the ``features`` array.
    """
    return explode_scores(
        with_scores(transactions, models, "_scores", full_features, keep_features),
        "_scores",
    )


def explode_scores(scored_df: DataFrame, scores_col: str) -> DataFrame:
    """Explode the array added by ``with_scores`` into one row per model and add ``prediction``."""
    # The array is never empty, but plain ``inline`` would add an emptiness check that scores each row twice.
    return (
        scored_df.select("*", inline_outer(scores_col))
        .drop(scores_col)
        .withColumn("prediction", verdict("probability"))
    )


def with_scores(
    transactions: DataFrame,
    models: Sequence[Model],
    scores_col: str,
    full_features: bool = True,
    keep_features: bool = False,
) -> DataFrame:
    """Add ``scores_col``, an array with one (model, probability) struct per model. Other columns are unchanged."""
    backup_cols = {
        f"_own_{name}": name
        for name in _INTERMEDIATE_COLUMNS
        if name in transactions.columns
    }
    df = transactions.withColumns(
        {backup_name: col(name) for backup_name, name in backup_cols.items()}
    )
    df = df.drop(*DERIVED_FEATURES, *PIPELINE_COLUMNS)
    df = add_missing_features(
        add_row_features(df) if full_features else df
    ).withColumns(model_inputs())

    struct_cols = []
    for index, model in enumerate(models):
        if full_features:
            df = model.means.with_ratio(df).withColumns(model_inputs([AMOUNT_RATIO]))
        features = [array(*model.inputs).alias("features")] if keep_features else []
        struct_cols.append(f"_score_{index}")
        score_struct = struct(lit(model.name).alias("model"), *features, "probability")
        df = (
            model.with_probability(df)
            .withColumn(struct_cols[-1], score_struct)
            .drop("probability")
        )
    return (
        df.withColumn(scores_col, array(*struct_cols))
        .drop(*struct_cols, *FEATURES)
        .withColumnsRenamed(backup_cols)
    )


def to_prediction_records(
    scored_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert scored rows to the prediction schema: keyed by ``transaction_id``, missing numerics zero-filled, no label."""
    return clean_numeric(
        scored_df.withColumnRenamed("trans_num", "transaction_id").select(
            *PREDICTION.names, *extra_cols
        )
    )


def holdout_rows(scored_df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Convert scored, labelled rows to ``schemas.HOLDOUT_SCORE`` for the evaluation operators."""
    p_fraud = col("probability")
    return scored_df.select(
        *extra_cols,
        "model",
        LABEL,
        verdict(p_fraud).cast("double").alias("prediction"),
        array(1 - p_fraud, p_fraud).alias("probability"),
    )
