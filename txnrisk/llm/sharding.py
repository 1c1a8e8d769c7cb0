"""Partition a corpus into size-bounded shards using extendible hashing.

A document's 64-bit hash determines its bucket. A bucket holds the documents that share a hash prefix,
and is split on the next bit only if it exceeds the byte limit. A shard's name therefore identifies its
hash prefix, and a growing corpus changes only the shards that overflow.

The directory maps hash prefixes to buckets. It is multi-level, so that a few deep buckets don't double its
size: the first level indexes a few more bits than the corpus size requires, and each subsequent level
covers only the slots that are still oversized. Planning sums sizes per prefix and never shuffles text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    left,
    lit,
    lpad,
    octet_length,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from txnrisk.llm.batches import MIB, sanitize_text
from txnrisk.operators.lookup import Lookup
from txnrisk.session import stored

HASH_BITS = 64
# Extra bits indexed per level, beyond the minimum needed if bytes were uniformly distributed.
SPARE_BITS = 2


class _DirectoryLevel(NamedTuple):
    """Maps each occupied slot (a hash prefix of length ``bits``) to its bucket, or to null if it is oversized."""

    bits: int
    slots: Lookup


def assign_shards(documents: DataFrame, max_bytes: int = 256 * MIB) -> DataFrame:
    """Add ``n_bytes``, the UTF-8 size of ``text``, and ``shard``: ``s`` followed by the bucket's hash prefix.

    No multi-row shard exceeds ``max_bytes``; a larger text is not split and gets its own shard. The hash
    covers ``doc_id`` and ``text``, so duplicate texts, rows from one source and null ids don't cause skew.
    Null text is treated as empty. Duplicate rows share a hash and stay together if they fit. Otherwise, as
    no bit can separate them, they go to overflow shards named ``<bucket>_<input partition>_<number>``.
    Empty input gives empty output. Existing ``n_bytes`` and ``shard`` columns are replaced.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    sized = documents.drop("n_bytes", "shard").withColumn(
        "n_bytes", octet_length(sanitize_text()).cast("long")
    )
    df = sized.select(
        xxhash64("doc_id", sanitize_text()).alias("hash"),
        "n_bytes",
        struct("*").alias("document"),
    )
    directory = _build_directory(
        stored(df.select("hash", "n_bytes"), "document-sizes"), max_bytes
    )

    df = df.withColumn("shard", lit(None).cast("string"))
    for bits, slots in directory:
        joined = slots.join(
            df.withColumn("slot", _leading_bits("hash", HASH_BITS, lit(bits)))
        )
        df = joined.select(
            "hash", "n_bytes", "document", coalesce("shard", "bucket").alias("shard")
        )
    if directory[-1].slots.measures["oversized_bytes"]:
        is_assigned = col("shard").isNotNull()
        df = df.where(is_assigned).unionByName(
            _assign_overflow_shards(df.where(~is_assigned), max_bytes)
        )
    return df.select("document.*", "shard")


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = 256 * MIB
) -> DataFrame:
    """Write one Parquet file per shard from ``assign_shards`` to the new directory ``path``, and read them back.

    This is the only shuffle of the texts, and the byte limit bounds the size of each shuffle key.
    """
    assigned = assign_shards(documents, max_bytes)
    assigned.repartition("shard").write.parquet(path, partitionBy="shard")
    return documents.sparkSession.read.schema(assigned.schema).parquet(path)


def shard_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return the document count and total text bytes of each shard written by ``write_shards``."""
    shards = spark.read.schema("n_bytes long, shard string").parquet(path)
    return shards.groupBy("shard").agg(
        count("*").alias("n_documents"), F.sum("n_bytes").alias("n_bytes")
    )


def _build_directory(sizes: DataFrame, max_bytes: int) -> list[_DirectoryLevel]:
    directory, bits = [], 0
    largest_slot_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    while True:
        # At least doubling the prefix length quickly exhausts the hash, after which only duplicate rows remain.
        extra_bits = max(
            bits, (largest_slot_bytes // max_bytes).bit_length() + SPARE_BITS
        )
        min_depth = bits + bool(directory)
        bits = min(HASH_BITS, bits + extra_bits)
        slotted = sizes.withColumn("slot", _leading_bits("hash", HASH_BITS, lit(bits)))
        oversized_bytes = F.max(when(col("bucket").isNull(), col("slot_bytes")))
        slots = Lookup(
            _assign_buckets(slotted, min_depth, bits, max_bytes),
            ["slot"],
            oversized_bytes=oversized_bytes,
        )
        directory.append(_DirectoryLevel(bits, slots))
        largest_slot_bytes = slots.measures["oversized_bytes"]
        if not largest_slot_bytes or bits == HASH_BITS:
            return directory
        unassigned = slots.where(col("bucket").isNull()).join(slotted, "inner")
        sizes = stored(unassigned.select("hash", "n_bytes"), "document-sizes")


def _assign_buckets(
    slotted: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Assign each slot to the bucket of its shortest prefix that fits, equivalent to splitting bit by bit."""
    slots = slotted.groupBy("slot").agg(
        F.sum("n_bytes").alias("slot_bytes"), count("*").alias("slot_rows")
    )
    prefixes = slots.withColumn("depth", explode(sequence(lit(min_depth), lit(bits))))
    prefixes = prefixes.withColumn("prefix", _leading_bits("slot", bits, col("depth")))
    fits = (F.sum("slot_bytes") <= max_bytes) | (F.sum("slot_rows") == 1)
    checked = prefixes.join(
        prefixes.groupBy("depth", "prefix").agg(fits.alias("fits")), ["depth", "prefix"]
    )
    depths = checked.groupBy("slot", "slot_bytes").agg(
        F.min(when(col("fits"), col("depth"))).alias("depth")
    )
    return depths.select(
        "slot", "slot_bytes", _bucket_name("slot", bits, col("depth")).alias("bucket")
    )


def _assign_overflow_shards(duplicates: DataFrame, max_bytes: int) -> DataFrame:
    """Assign duplicates to overflow shards, salting by input partition so a hot key is not sent to one task."""
    salted = duplicates.withColumn("origin", spark_partition_id())
    row_index = (
        row_number().over(Window.partitionBy("hash", "origin").orderBy("n_bytes")) - 1
    )
    shard_index = floor(
        row_index / greatest(floor(try_divide(lit(max_bytes), "n_bytes")), lit(1))
    )
    shard_name = concat_ws(
        "_", _bucket_name("hash", HASH_BITS, lit(HASH_BITS)), "origin", shard_index
    )
    return salted.withColumn("shard", shard_name).drop("origin")


def _leading_bits(col_name: str, width: int, bits: Column) -> Column:
    return when(
        bits > 0, call_function("shiftrightunsigned", col(col_name), width - bits)
    ).otherwise(0)


def _bucket_name(col_name: str, width: int, bits: Column) -> Column:
    return concat(lit("s"), left(lpad(F.bin(col_name), width, "0"), bits))
