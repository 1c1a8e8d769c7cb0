"""Train the three class-weighted classifiers and wrap fitted MLlib pipelines for scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from txnrisk.models.formula import FormulaModel
from txnrisk.models.newton import fit_logistic_regression
from txnrisk.operators.features import FEATURES, CategoryMeans
from txnrisk.schemas import LABEL

# Estimator class and default hyperparameters for each tree model.
_TREE_PARAMS = {"maxDepth": 5, "maxBins": 64, "seed": 42}
ESTIMATORS = {
    "GBT": (
        GBTClassifier,
        {**_TREE_PARAMS, "maxIter": 20, "stepSize": 0.1, "lossType": "logistic"},
    ),
    "RF": (
        RandomForestClassifier,
        {**_TREE_PARAMS, "numTrees": 20, "impurity": "gini"},
    ),
}
ALL_MODELS = (*ESTIMATORS, "LR")
DEFAULT_MODELS = ("GBT",)

# Columns added by an MLlib classification pipeline.
PIPELINE_COLUMNS = ("features", "rawPrediction", "probability", "prediction")


@dataclass(frozen=True)
class FittedModel:
    """A fitted MLlib pipeline and the category means used to build its features."""

    name: str
    pipeline: PipelineModel
    means: CategoryMeans

    @property
    def inputs(self) -> Sequence[str]:
        assemblers = (
            stage
            for stage in self.pipeline.stages
            if isinstance(stage, VectorAssembler)
        )
        return next((assembler.getInputCols() for assembler in assemblers), FEATURES)

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the fraud ``probability`` column. ``df`` must contain the model's input columns."""
        return self.pipeline.transform(df).select(
            *df.columns, vector_to_array("probability")[1].alias("probability")
        )


Model = FittedModel | FormulaModel


def check_model_names(
    names: Sequence[str], supported: Sequence[str] = ALL_MODELS
) -> None:
    """Raise ``ValueError`` if ``names`` is empty, has duplicates or includes a model not in ``supported``."""
    unknown = [name for name in names if name not in supported]
    if unknown:
        raise ValueError(f"Unknown models {unknown}; choose from {sorted(supported)}")
    if not names or len(set(names)) < len(names):
        raise ValueError(
            f"Name at least one model, and each only once, not {list(names)}"
        )


def feature_assembler(columns: Sequence[str] = FEATURES) -> VectorAssembler:
    """Return the pipeline stage that assembles ``columns`` into a ``features`` vector."""
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def fit_model(
    name: str, train: DataFrame, means: CategoryMeans, **params: Any
) -> Model:
    """Fit one of ``ALL_MODELS`` on a DataFrame with the 14 features, the label and ``class_weight``.

    Tree models use MLlib, with ``params`` overriding the defaults. Logistic regression uses the ``newton`` solver.
    """
    check_model_names([name])
    if name not in ESTIMATORS:
        return FormulaModel(
            name, FEATURES, *fit_logistic_regression(train, FEATURES), [], means
        )
    estimator_cls, defaults = ESTIMATORS[name]
    classifier = estimator_cls(
        labelCol=LABEL, weightCol="class_weight", **{**defaults, **params}
    )
    return FittedModel(
        name, Pipeline(stages=[feature_assembler(), classifier]).fit(train), means
    )
