"""Save and load models by name. Training writes to the same directory that scoring reads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from txnrisk.files import Location
from txnrisk.models.fitted import FittedModel, Model, check_model_names
from txnrisk.models.formula import LOG_ODDS_SCALE, FormulaModel
from txnrisk.operators.features import CategoryMeans
from txnrisk.operators.lookup import Lookup
from txnrisk.schemas import BIGINT, DOUBLE, SAVED_MODEL, TEXT, build_schema
from txnrisk.session import run_concurrently
from txnrisk.sources.datasets import read_dataset
from txnrisk.sources.versions import NOTES_FOLDER, CommitLog

_CATEGORY_MEANS_SCHEMA = build_schema(category=TEXT, mean_amt=DOUBLE, amounts=BIGINT)


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Save a trained model's parameters, input columns and category means to ``<folder>/<name>``.

    The previous version is replaced only after all artifacts are written, so a concurrent job never
    loads a new pipeline with stale means.
    """
    commit_log = CommitLog(spark, f"{folder}/{model.name}")
    commit_log.current()
    version_dir = commit_log.new_folder()
    metadata = {
        "folder": version_dir,
        "input_cols": list(model.inputs),
        "overall_mean": model.means.overall,
    }
    writes = [
        partial(
            model.means.as_table().write.parquet,
            f"{commit_log.resolve(version_dir)}/category_means",
        )
    ]
    if isinstance(model, FittedModel):
        writes.append(
            partial(model.pipeline.save, f"{commit_log.resolve(version_dir)}/pipeline")
        )
    else:
        metadata |= {
            "intercept": model.intercept,
            "coefficients": list(model.coefficients),
        }
    run_concurrently(spark, *writes)
    commit_log.publish(metadata)


def load_models(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> list[Model]:
    """Load the named models, or all models by default. An unknown name raises an error.

    ``path`` is a ``schemas.SAVED_MODEL`` table or a directory with one model per name. The directory may
    also contain a plain MLlib ``PipelineModel`` trained elsewhere; as it has no category means, the feature
    that depends on them is set to 0.
    """
    root = Location(spark, path)
    entries = [] if root.is_file() else root.names()
    trained_names = [
        name
        for name in entries
        if any((root / name / subdir).exists() for subdir in (NOTES_FOLDER, "metadata"))
    ]
    if trained_names:
        names = trained_names if names is None else names
        check_model_names(names, trained_names)
        return run_concurrently(
            spark, *(partial(_load_fitted, spark, root.path, name) for name in names)
        )

    # The table has one row per model type, so this collects at most three rows.
    rows = (
        read_dataset(spark, path, SAVED_MODEL)
        .where(col("model").isin(*LOG_ODDS_SCALE))
        .collect()
    )
    rows_by_name = {row.model: row for row in rows}
    names = sorted(rows_by_name) if names is None else names
    check_model_names(names, list(rows_by_name))
    return [FormulaModel.from_row(rows_by_name[name]) for name in names]


def _load_fitted(spark: SparkSession, folder: str, name: str) -> Model:
    commit_log = CommitLog(spark, f"{folder}/{name}")
    metadata = commit_log.current()
    if metadata is None:
        return FittedModel(
            name, PipelineModel.load(f"{folder}/{name}"), CategoryMeans({}, None)
        )
    version_dir = commit_log.resolve(metadata["folder"])

    def load_means() -> CategoryMeans:
        by_category = spark.read.schema(_CATEGORY_MEANS_SCHEMA).parquet(
            f"{version_dir}/category_means"
        )
        return CategoryMeans(
            Lookup(by_category, ["category"]), metadata["overall_mean"]
        )

    if "coefficients" in metadata:
        return FormulaModel(
            name,
            metadata["input_cols"],
            metadata["intercept"],
            metadata["coefficients"],
            [],
            load_means(),
        )
    return FittedModel(
        name,
        *run_concurrently(
            spark, partial(PipelineModel.load, f"{version_dir}/pipeline"), load_means
        ),
    )
