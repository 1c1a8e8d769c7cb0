"""Skew-aware joins of per-group aggregates onto a large table.

Key cardinality depends on the data, and a single hot key may account for a large share of the rows.
The lookup table's size is therefore estimated before broadcasting. If it is too large, a salted join
spreads each hot key across a number of tasks proportional to its share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType

from txnrisk.functions.values import quoted
from txnrisk.session import SHUFFLE_PARTITIONS_SETTING, checkpointed

BROADCAST_LIMIT_SETTING = "spark.txnrisk.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Number of hash buckets used to detect hot keys. This bounds the size of the salt factor table.
NUM_KEY_BUCKETS = 65536
# Key frequencies are not known in advance for a stream, so every key uses this salt factor.
STREAM_SALT_FACTOR = 32


class Lookup:
    """A lookup table with one or a few rows per key, materialized once and joined to large DataFrames.

    Joins are null-safe. Aggregates passed as ``measures`` are computed along with the table's size and
    stored in ``self.measures``. If the table was aggregated from the DataFrame it will be joined to,
    set ``rows_per_key`` to its row count column to avoid an extra scan for hot keys.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        rows_per_key: str | None = None,
        **measures: Column,
    ):
        self.keys = list(keys)
        self.rows_per_key = rows_per_key
        self.table = checkpointed(table)
        measures["size_in_bytes"] = F.sum(_estimate_row_bytes(table))
        measures["null_keys"] = F.sum(sum(isnull(key).cast("int") for key in self.keys))
        self.measures = self.table.agg(
            *(measure.alias(name) for name, measure in measures.items())
        ).first()
        broadcast_limit = int(
            table.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        self.is_small = (self.measures["size_in_bytes"] or 0) <= broadcast_limit

    def where(self, condition: Column) -> Lookup:
        """Return a filtered lookup, re-estimating its size only if the original was too large to broadcast."""
        if not self.is_small:
            return Lookup(self.table.where(condition), self.keys)
        filtered = copy(self)
        filtered.table = self.table.where(condition)
        return filtered

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup's non-key columns onto ``df``. ``how`` must be ``left`` or ``inner``."""
        aliases = {key: f"_lookup_{key}" for key in self.keys}
        table = self.table.withColumnsRenamed(aliases)
        # Plain equality lets Spark use a faster hash table, and is equivalent when the lookup has no null keys.
        equality_op = "<=>" if self.measures["null_keys"] else "="
        join_conditions = [
            expr(f"{quoted(key)} {equality_op} {quoted(alias)}")
            for key, alias in aliases.items()
        ]
        if self.is_small:
            return df.join(broadcast(table), join_conditions, how).drop(
                *aliases.values()
            )

        salt_factors = broadcast(self._busy_slots(df))
        num_salts = coalesce("_ways", lit(1))
        # Salt by input partition ID rather than randomly, so that task retries are deterministic.
        salt = spark_partition_id() % num_salts
        salted = (
            _with_salt_factor(df, self.keys, salt_factors)
            .withColumn("_salt", salt)
            .drop("_ways")
        )
        salts = explode(sequence(lit(0), num_salts - 1))
        replicated = (
            _with_salt_factor(table, aliases.values(), salt_factors)
            .withColumn("_copy", salts)
            .drop("_ways")
        )
        joined = salted.join(
            replicated.hint("merge"),
            [*join_conditions, col("_salt") == col("_copy")],
            how,
        )
        return joined.drop("_salt", "_copy", *aliases.values())

    def _busy_slots(self, df: DataFrame) -> DataFrame:
        """Return salt factors for hash buckets with more than a quarter of an average shuffle partition's rows."""
        spark = df.sparkSession
        if df.isStreaming:
            return spark.range(NUM_KEY_BUCKETS).select(
                col("id").alias("_slot"), lit(STREAM_SALT_FACTOR).alias("_ways")
            )
        source_df, row_count = (
            (self.table, F.sum(self.rows_per_key))
            if self.rows_per_key
            else (df, count("*"))
        )
        bucket_sizes = source_df.groupBy(_slot(self.keys).alias("_slot")).agg(
            row_count.alias("size")
        )
        target_splits = 4 * int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
        salt_factor = ceil(
            col("size") / F.sum("size").over(Window.partitionBy()) * target_splits
        )
        return bucket_sizes.select("_slot", salt_factor.alias("_ways")).where(
            "_ways > 1"
        )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's broadcast size as 16 bytes per column plus the string size of non-numeric values."""
    non_numeric = [
        quoted(field.name)
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return octet_length(
        concat_ws("", *(col(c).cast("string") for c in non_numeric))
    ) + 16 * len(table.columns)


def _slot(keys: Iterable[str]) -> Column:
    return pmod(xxhash64(*keys), lit(NUM_KEY_BUCKETS))


def _with_salt_factor(
    df: DataFrame, keys: Iterable[str], salt_factors: DataFrame
) -> DataFrame:
    return (
        df.withColumn("_slot", _slot(keys))
        .join(salt_factors, "_slot", "left")
        .drop("_slot")
    )
