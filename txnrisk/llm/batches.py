"""Apply vectorized functions to a DataFrame's text in size-limited Arrow slices, without a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, xxhash64
from pyspark.sql.types import StructType

from txnrisk.functions.values import ColumnOrName, as_column
from txnrisk.session import build_isolated_session

MIB = 1024 * 1024


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(column), lit("")))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    added_ddl: str,
    keep: Sequence[str] | None = None,
    slice_bytes: int = 4 * MIB,
    source: Column | None = None,
) -> DataFrame:
    """Return the ``keep`` columns of ``df`` (default: all), followed by the columns defined in ``added_ddl``.

    ``func`` receives the ``source`` values (default: the text) of consecutive rows and returns one array or
    list per added column. Its input exceeds ``slice_bytes`` by at most one value; values are never split.
    Spark cannot prune columns through Python, so limit ``keep`` to avoid copying unused columns.
    """
    added_schema = StructType.fromDDL(added_ddl)
    added_names = {name.lower() for name in added_schema.names}
    passthrough_names = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in added_names
    ]
    passthrough_cols = [
        as_column(name).alias(f"carried_{i}")
        for i, name in enumerate(passthrough_names)
    ]
    input_df = df.select(
        *passthrough_cols,
        (sanitize_text() if source is None else source).alias("source"),
    )
    output_schema = StructType(input_df.schema.fields[:-1] + added_schema.fields)
    output_names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch, slice_bytes):
                *passthrough_arrays, values = batch_slice.columns
                yield pa.record_batch(
                    [*passthrough_arrays, *func(values)], names=output_names
                )
                release_memory()

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough_names, *added_schema.names
    )


def release_memory() -> None:
    """Release unused Arrow memory. Spark reuses Python workers, which would otherwise retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_arrow_batch_limit(df: DataFrame, batch_bytes: int = 8 * MIB) -> DataFrame:
    """Return ``df`` in an isolated session that limits Arrow batches to about ``batch_bytes``.

    Spark's default is 64 MiB, and each task holds several copies of a batch off-heap. Use this for executors
    with little off-heap memory when the job should not modify the caller's session config.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    session = build_isolated_session(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes)}
    )
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def sample_distinct(df: DataFrame, key: Column, size: int) -> DataFrame:
    """Sample up to ``size`` distinct values of ``key`` pseudo-randomly and return one row for each.

    The keys with the smallest hashes are selected, so they do not depend on how ``df`` is partitioned.
    """
    key_hash = xxhash64(key)
    sampled_hashes_df = (
        df.select(key_hash.alias("draw")).distinct().orderBy("draw").limit(size)
    )
    max_hash = sampled_hashes_df.agg(F.max("draw")).first()[0]
    return (
        df.where(key_hash <= lit(max_hash))
        .withColumn("_draw", key_hash)
        .dropDuplicates(["_draw"])
        .drop("_draw")
    )


def _iter_slices(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    values = batch.columns[-1]
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    for start, stop in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, stop - start)
