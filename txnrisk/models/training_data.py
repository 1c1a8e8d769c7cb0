"""Prepare labelled transactions for training: train/holdout split, class weights and features."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, md5, rand, when

from txnrisk.models.fitted import ESTIMATORS, Model, fit_model
from txnrisk.operators.cleaning import is_trainable, unservable_reason
from txnrisk.operators.features import (
    FEATURES,
    FIELD_FEATURES,
    CategoryMeans,
    amount_aggregates,
    build_features,
    drop_non_features,
    model_inputs,
)
from txnrisk.operators.keyed import row_id_columns
from txnrisk.schemas import LABEL
from txnrisk.session import checkpointed, run_concurrently, stored

TRAIN, HOLDOUT = SIDES = "train", "holdout"
CLASSES = (0, 1)
# MLlib caches a few hundred bytes per row, so this limits each tree-fitting task to about 100 MB.
ROWS_PER_FIT_PARTITION = 250_000
MIN_FIT_PARTITIONS = 4


def split_train_test(
    df: DataFrame, train: float = 0.8, seed: int = 42, key: str | None = None
) -> DataFrame:
    """Add a ``split`` column that assigns each row to training with probability ``train``, otherwise to holdout.

    With a ``key``, assignment uses a hash of the seed and that column, so it is deterministic across
    clusters and rows with equal keys share a split. Without one, it depends on the input partitioning.
    """
    if not 0 < train <= 1:
        raise ValueError(
            f"The training share has to be above 0 and at most 1, not {train}"
        )
    threshold = math.ceil(train * 0x10000)
    if threshold > 0xFFFF:
        return df.withColumn("split", lit(TRAIN))
    is_train = (
        rand(seed) < train
        if key is None
        else md5(concat_ws(":", lit(seed), key)) < f"{threshold:04x}"
    )
    return df.withColumn("split", when(is_train, TRAIN).otherwise(HOLDOUT))


def split_valid_transactions(transactions: DataFrame, train: float = 0.8) -> DataFrame:
    """Split trainable rows by transaction ID, so duplicates of a training row cannot leak into the holdout set."""
    return split_train_test(transactions.where(is_trainable()), train, key="trans_num")


def unusable_rows(transactions: DataFrame) -> DataFrame:
    """Return rows that are invalid for training, each with a ``reason``: ``no_id``, ``no_time`` or ``no_label``."""
    return transactions.where(~is_trainable()).withColumn(
        "reason", coalesce(unservable_reason(), lit("no_label"))
    )


def is_training_row() -> Column:
    return col("split") == TRAIN


@dataclass(frozen=True)
class ClassSizes:
    """Row counts per class in the training and holdout splits."""

    train: dict[int, int]
    holdout: dict[int, int]

    @classmethod
    def of(cls, counts: DataFrame) -> ClassSizes:
        """Sum ``count`` by split and label. Raises ``ValueError`` if a class has no training rows."""
        rows = _aggregate_by_class(counts).collect()
        sizes = cls(
            {row[LABEL]: row.train_rows for row in rows},
            {row[LABEL]: row.holdout_rows for row in rows},
        )
        for label in CLASSES:
            if not sizes.train.get(label):
                raise ValueError(
                    f"Cannot train: there are no usable training rows with {LABEL} = {label}"
                )
        return sizes

    def weight(self) -> Column:
        """Return the balanced class weight, which gives each class half of the total training weight."""
        class_count = when(col(LABEL) == 1, self.train[1]).otherwise(self.train[0])
        return sum(self.train.values()) / (2.0 * class_count)

    def fit_partitions(self) -> int:
        """Return a partition count that keeps partition size bounded as the training set grows."""
        return max(
            MIN_FIT_PARTITIONS,
            math.ceil(sum(self.train.values()) / ROWS_PER_FIT_PARTITION),
        )


def class_weights(split_df: DataFrame) -> DataFrame:
    """Return ``train_rows``, ``holdout_rows`` and ``class_weight`` per class. Raises like ``ClassSizes.of``."""
    counts = checkpointed(split_df.groupBy("split", LABEL).count())
    return _aggregate_by_class(counts).withColumn(
        "class_weight", ClassSizes.of(counts).weight()
    )


@dataclass(frozen=True)
class TrainingSet:
    """Feature rows and the statistics fitted on their training split.

    Each row has its ID (if any), split, label, the 14 features and, for training rows, ``class_weight``.
    """

    rows: DataFrame
    means: CategoryMeans
    sizes: ClassSizes

    @classmethod
    def of(cls, transactions: DataFrame, train: float = 0.8) -> TrainingSet:
        """Build a training set from the valid transactions, using ``train`` as the training fraction."""
        return cls.of_split(split_valid_transactions(transactions, train))

    @classmethod
    def of_split(cls, split_df: DataFrame) -> TrainingSet:
        """Build from pre-split rows. Category means and class weights use only training rows to avoid data leakage."""
        stats_df = checkpointed(
            split_df.groupBy("split", LABEL, "category").agg(
                count("*").alias("count"), *amount_aggregates()
            )
        )
        sizes, means = run_concurrently(
            split_df.sparkSession,
            lambda: ClassSizes.of(stats_df),
            lambda: CategoryMeans.of_sums(stats_df.where(is_training_row())),
        )
        weight = when(is_training_row(), sizes.weight())
        features_df = build_features(split_df, means).withColumns(
            {**model_inputs(), "class_weight": weight}
        )
        return cls(
            drop_non_features(
                features_df,
                [*row_id_columns(split_df), "split", LABEL],
                ["class_weight"],
            ),
            means,
            sizes,
        )

    def in_shared_folder(self) -> TrainingSet:
        """Return a copy with the rows materialized, since fitting scans them many times."""
        return replace(self, rows=stored(self.rows, "training-set"))

    @property
    def train(self) -> DataFrame:
        return self.rows.where(is_training_row())

    @property
    def holdout(self) -> DataFrame:
        return self.rows.where(~is_training_row())

    def fit(self, name: str, partitions: int | None = None, **params: Any) -> Model:
        """Fit a model that depends on the data, the seed and ``partitions``, but not on file layout or core count.

        MLlib samples within each partition, so its input is hash-partitioned by row ID (or by the raw
        features if there is no ID) and sorted within partitions. By default, the partition count is
        derived from the number of training rows.
        """
        df = self.train
        if name in ESTIMATORS:
            partitions = (
                self.sizes.fit_partitions() if partitions is None else partitions
            )
            sort_cols = [*row_id_columns(df), LABEL, *FEATURES]
            df = df.repartition(
                partitions, *(row_id_columns(df) or FIELD_FEATURES)
            ).sortWithinPartitions(sort_cols)
        return fit_model(name, df, self.means, **params)


def _aggregate_by_class(counts: DataFrame) -> DataFrame:
    split_totals = (
        F.sum(when(col("split") == split, col("count")).otherwise(0)).alias(
            f"{split}_rows"
        )
        for split in SIDES
    )
    return counts.where(col(LABEL).isin(*CLASSES)).groupBy(LABEL).agg(*split_totals)
