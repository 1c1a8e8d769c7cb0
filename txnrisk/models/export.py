"""Export a trained model's parameters so that it can be served as a SQL expression."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    sort_array,
    struct,
)

from txnrisk.models.fitted import FittedModel, Model, check_model_names
from txnrisk.operators.lookup import Lookup
from txnrisk.schemas import SAVED_MODEL
from txnrisk.session import make_work_path

# The whole model is stored in one row, and its category means are embedded in every scoring query.
MAX_CATEGORIES = 100_000


def as_saved_model(spark: SparkSession, model: Model) -> DataFrame:
    """Export a trained ``model`` as one ``schemas.SAVED_MODEL`` row that gives the same probabilities.

    The format stores only non-null categories, so a transaction without one falls back to the overall mean.
    """
    check_model_names([model.name])
    if not isinstance(model.means.by_category, Lookup):
        raise ValueError(
            f"{model.name} was not trained by this library, or is exported already"
        )
    means = model.means.as_table().select("category", "mean_amt").dropna()
    if means.count() > MAX_CATEGORIES:
        raise ValueError(
            f"{model.name} has over {MAX_CATEGORIES} categories; serve it from its folder instead"
        )

    if isinstance(model, FittedModel):
        intercept = 0.0
        coefficients = []
        trees = _extract_trees(spark, model).scalar()
    else:
        intercept = model.intercept
        coefficients = list(model.coefficients)
        trees = array()
    collected_means = means.agg(
        sort_array(collect_list(struct("*"))).alias("category_means")
    )
    columns = {
        "model": lit(model.name),
        "input_cols": lit(list(model.inputs)),
        "intercept": lit(intercept),
        "coefficients": lit(coefficients),
        "trees": trees,
        "overall_mean": lit(model.means.overall or 0.0),
    }
    return collected_means.withColumns(columns).select(
        [col(field.name).cast(field.dataType) for field in SAVED_MODEL]
    )


def _extract_trees(spark: SparkSession, model: FittedModel) -> DataFrame:
    """Return an ensemble's trees as one array. MLlib exposes their nodes only in the Parquet files it saves."""
    ensemble = model.pipeline.stages[-1]
    work_dir = make_work_path(spark, "trees")
    ensemble.save(work_dir)
    weights = list(ensemble.treeWeights)
    leaf_value = col("prediction")
    if isinstance(ensemble, RandomForestClassificationModel):
        # A random forest averages the fraud rate of the leaves that a row reaches.
        weights = [1 / len(weights)] * len(weights)
        leaf_value = expr("impurityStats[1] / (impurityStats[0] + impurityStats[1])")

    node = struct(
        col("split.featureIndex").alias("input_no"),
        coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0)).alias(
            "threshold"
        ),
        col("leftChild").alias("left_no"),
        col("rightChild").alias("right_no"),
        leaf_value.alias("leaf_value"),
    )
    nodes = (
        spark.read.parquet(f"{work_dir}/data")
        .select("treeID", "nodeData.*")
        .withColumn("node", node)
    )
    trees = nodes.groupBy("treeID").agg(
        expr("sort_array(collect_list(struct(id, node))).node").alias("nodes")
    )
    weighted = trees.withColumn(
        "tree", struct(get(lit(weights), "treeID").alias("tree_weight"), "nodes")
    )
    return weighted.agg(expr("sort_array(collect_list(struct(treeID, tree))).tree"))
