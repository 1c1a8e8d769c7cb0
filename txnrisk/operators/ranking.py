"""Ranking and top-N operators that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from txnrisk.functions.values import ColumnOrName
from txnrisk.session import checkpointed


def get_top_n(df: DataFrame, order_by: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, with a leading 1-based ``position`` column.

    Each task keeps only its local top rows, so the window processes at most ``limit`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("position"), "*")


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked by ``order_by``.

    Spark also applies the limit before the shuffle (a partial ``WindowGroupLimit``), so each input
    task emits at most ``limit`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(col("_place") <= limit).drop("_place")
    )


def numbered(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a ``position`` column with the global 1-based row number, ordered by ``order_by``.

    Each task sorts and numbers one range partition, offset by the row counts of the preceding partitions.
    """
    id_columns = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    # Range partition boundaries are sampled, so both uses below must share one checkpointed sort.
    sorted_df = checkpointed(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats_df = sorted_df.groupBy("_range").agg(
        count("*").alias("rows"), F.max("_place").alias("last")
    )
    offsets_df = partition_stats_df.select(
        "_range",
        (F.sum("rows").over(Window.orderBy("_range")) - col("last")).alias("_shift"),
    )
    # There is one offset per shuffle partition, which bounds the size of the window and the broadcast.
    joined_df = sorted_df.join(broadcast(offsets_df), "_range")
    return joined_df.withColumn("position", col("_place") + col("_shift")).drop(
        "_shift", *id_columns
    )
