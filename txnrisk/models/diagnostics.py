"""Model diagnostics: serving skew from missing features, boosting curves and feature attribution."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    count,
    count_if,
    exp,
    expr,
    greatest,
    inline,
    lit,
    log1p,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    stack,
)

from txnrisk.functions.verdicts import confusion_counts, verdict
from txnrisk.models.catalog import Model
from txnrisk.models.formula import LOG_ODDS_SCALE, FormulaModel
from txnrisk.models.scoring import with_scores
from txnrisk.operators.cleaning import is_servable, is_trainable
from txnrisk.operators.features import build_features, finite_fields, model_inputs
from txnrisk.operators.keyed import row_id_columns
from txnrisk.operators.reshape import combine_datasets, pushdown_barrier, values_to_df
from txnrisk.schemas import LABEL
from txnrisk.session import run_concurrently


def serving_skew(transactions: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Measure how each model's predictions and probabilities change when derived features are set to 0."""
    df = transactions.where(is_servable()).withColumns(finite_fields())
    df = with_scores(
        with_scores(df, models, "full"), models, "zeroed", full_features=False
    )
    score_pairs = df.select(LABEL, inline(arrays_zip("full", "zeroed")))
    full_prob = F.col("full.probability")
    zeroed_prob = F.col("zeroed.probability")
    flagged_full = verdict(full_prob) == 1
    flagged_zeroed = verdict(zeroed_prob) == 1
    is_fraud = F.col(LABEL) == 1
    model_names = values_to_df(
        transactions.sparkSession, "model", [model.name for model in models]
    )
    return (
        score_pairs.withColumn("model", F.col("full.model"))
        .unionByName(model_names, allowMissingColumns=True)
        .groupBy("model")
        .agg(
            count(full_prob).alias("scored_rows"),
            count_if(flagged_full).alias("flagged_full"),
            count_if(flagged_zeroed).alias("flagged_zeroed"),
            count_if(flagged_full != flagged_zeroed).alias("changed_rows"),
            count_if(flagged_full & is_fraud).alias("caught_full"),
            count_if(flagged_zeroed & is_fraud).alias("caught_zeroed"),
            avg(F.abs(full_prob - zeroed_prob)).alias("mean_probability_gap"),
        )
    )


def boosting_curve(transactions: DataFrame, model: FormulaModel) -> DataFrame:
    """Compute a boosted model's confusion counts and mean log loss after each boosting round."""
    if not model.trees or LOG_ODDS_SCALE[model.name] is None:
        raise ValueError(f"{model.name} is not a boosted model")
    features = build_features(
        transactions.where(is_trainable()), model.means
    ).withColumns(model_inputs())
    round_scores = posexplode_outer("staged_scores").alias("index", "raw_score")
    staged = model.with_staged_scores(features).select(LABEL, round_scores)
    raw_score = F.col("raw_score")
    predictions = staged.withColumn(
        "prediction", verdict(model.probability_of(raw_score))
    )
    tree_indices = values_to_df(
        transactions.sparkSession, "index", range(len(model.trees))
    )
    predictions = predictions.unionByName(tree_indices, allowMissingColumns=True)
    return predictions.groupBy((F.col("index") + 1).alias("round_no")).agg(
        *confusion_counts(LABEL, "prediction"),
        avg(log_loss(raw_score * LOG_ODDS_SCALE[model.name])).alias("log_loss"),
    )


def explain_flags(transactions: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Rescore flagged rows with one feature at a time set to its mean, and report whether the prediction flips."""
    servable = transactions.where(is_servable())
    id_cols = [*row_id_columns(servable), "transaction_id"]

    def explain(model: Model) -> DataFrame:
        features = build_features(servable, model.means).withColumns(model_inputs())
        features = features.withColumnRenamed("trans_num", "transaction_id").select(
            *id_cols, *model.inputs
        )
        means = dict(zip(model.inputs, features.agg(*map(avg, model.inputs)).first()))
        scored = model.with_probability(features).withColumn(
            "given", pushdown_barrier(F.col("probability"))
        )
        stack_args = (
            col
            for name in means
            for col in (lit(name), F.col(name), lit(means[name]).cast("double"))
        )
        flagged = scored.where(verdict("given") == 1).drop("probability")
        flagged = flagged.select(
            "*",
            stack(lit(len(means)), *stack_args).alias(
                "feature", "input_value", "usual_value"
            ),
        )
        ablated = flagged.withColumns(
            {
                name: expr(f"IF(feature = '{name}', usual_value, `{name}`)")
                for name in means
            }
        )
        return model.with_probability(ablated).select(
            *row_id_columns(servable),
            lit(model.name).alias("model"),
            "feature",
            "transaction_id",
            "input_value",
            "usual_value",
            F.col("given").alias("probability"),
            F.col("probability").alias("probability_if_usual"),
            (verdict("probability") == 0).alias("decisive"),
        )

    return combine_datasets(
        *run_concurrently(
            servable.sparkSession, *(partial(explain, model) for model in models)
        )
    )


def logistic_terms(train: DataFrame, model: FormulaModel) -> DataFrame:
    """Return the intercept and coefficients on the original feature scales, with the weighted loss on ``train``."""
    input_cols = model.inputs
    intercept = model.intercept
    coefficients = model.coefficients
    log_odds = sum(
        (F.col(name) * weight for name, weight in zip(input_cols, coefficients)),
        lit(intercept),
    )
    loss = train.agg(
        (
            F.sum(log_loss(log_odds) * F.col("class_weight")) / F.sum("class_weight")
        ).alias("train_loss")
    )
    terms = map_from_arrays(
        lit(["intercept", *input_cols]), lit([intercept, *coefficients])
    )
    exploded = loss.select(
        posexplode(terms).alias("position", "term", "coefficient"), "train_loss"
    )
    return exploded.select("term", "position", "coefficient", "train_loss")


def log_loss(log_odds: Column) -> Column:
    """Compute the negative log-likelihood of the true label, in a numerically stable form that cannot overflow."""
    neg_margin = log_odds * (1 - 2 * F.col(LABEL))
    return greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))
