"""Fit a weighted logistic regression to its exact optimum with Newton's method.

MLlib's quasi-Newton solver can stall on a plateau far from the optimum, because ``unix_time`` and
``trans_date`` are nearly collinear, except in the few rows where one is missing. Newton's method is
robust to this. Each iteration is one scan, in which every task reduces its rows to a few hundred partial sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop

from txnrisk.schemas import LABEL

MAX_ITERATIONS = 100
# The solver has converged when a step's predicted decrease in mean loss is below this value.
TOLERANCE = 1e-11


class _Loss(NamedTuple):
    """The weighted mean log loss at one parameter vector, with its gradient and Hessian (``curvature``)."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray

    def newton_step(self) -> np.ndarray:
        # Least squares handles a singular Hessian by taking no step in directions the data does not constrain.
        return -np.linalg.lstsq(self.curvature, self.gradient, rcond=None)[0]


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str]
) -> tuple[float, list[float]]:
    """Return the intercept and coefficients on the original feature scale. Requires the label and ``class_weight``."""
    stats = train_df.agg(
        array(*map(avg, feature_cols)), array(*map(stddev_pop, feature_cols))
    ).first()
    means = np.array(stats[0])
    stddevs = np.array([stddev or 1.0 for stddev in stats[1]])
    scaled_cols = (
        (col(name) - float(mean)) / float(stddev)
        for name, mean, stddev in zip(feature_cols, means, stddevs)
    )
    scaled_df = train_df.select(
        "class_weight", col(LABEL).cast("double"), lit(1.0), *scaled_cols
    )
    scaled_df = scaled_df.toDF("class_weight", LABEL, "intercept", *feature_cols)

    params = np.zeros(1 + len(feature_cols))
    loss = _evaluate_loss(scaled_df, params)
    step = loss.newton_step()
    for _ in range(MAX_ITERATIONS - 1):
        if -loss.gradient @ step < TOLERANCE:
            break
        trial_loss = _evaluate_loss(scaled_df, params + step)
        if trial_loss.value <= loss.value:
            params = params + step
            loss = trial_loss
            step = trial_loss.newton_step()
        else:
            step /= 4
    coefficients = params[1:] / stddevs
    return float(params[0] - coefficients @ means), coefficients.tolist()


def _evaluate_loss(df: DataFrame, params: np.ndarray) -> _Loss:
    num_params = len(params)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(2 + num_params + num_params**2)
        for batch in batches:
            weights, labels, *features = (column.to_numpy() for column in batch.columns)
            features = np.array(features)
            log_odds = params @ features
            p_fraud, p_legit = np.exp(-np.logaddexp(0, [-log_odds, log_odds]))
            loss = weights @ np.logaddexp(0, log_odds * (1 - 2 * labels))
            gradient = features @ (weights * (p_fraud - labels))
            hessian = (features * (weights * p_fraud * p_legit)) @ features.T
            partial_sums += np.concatenate(
                [[weights.sum(), loss], gradient, hessian.ravel()]
            )
        yield pa.record_batch(
            [np.arange(len(partial_sums)), partial_sums], ["place", "part"]
        )

    totals = (
        df.mapInArrow(aggregate_partition, "place bigint, part double")
        .groupBy("place")
        .sum("part")
        .collect()
    )
    total_weight, *sums = (total for _, total in sorted(totals))
    means = np.array(sums) / total_weight
    return _Loss(
        means[0],
        means[1 : 1 + num_params],
        means[1 + num_params :].reshape(num_params, num_params),
    )
