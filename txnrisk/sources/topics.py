"""Transaction topic backed by Kafka in production, or by a directory of Parquet files.

Both backends return rows with the ``schemas.MESSAGE`` schema, so jobs can use them interchangeably.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from txnrisk.files import Location
from txnrisk.schemas import MESSAGE

# Limit the micro-batch size so that a backlog is processed in manageable chunks.
MAX_BYTES_PER_BATCH = 16 * 1024**3
MAX_MESSAGES_PER_BATCH = 50_000_000


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files in a directory."""
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so build a glob that matches just this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """Topic backed by Parquet files. New subscribers start from the earliest message."""

    path: str
    files_per_batch: int | None = None

    def create(self, spark: SparkSession) -> None:
        """Create the topic directory so that jobs can subscribe before anything is published."""
        Location(spark, self.path).make_folder()

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages, shifting their zero-based offsets to continue from the topic's end offset, as in Kafka."""
        spark = messages_df.sparkSession
        self.create(spark)
        end_offset = (
            self.read(spark).agg(coalesce(F.max("msg_offset") + 1, lit(0))).first()[0]
        )
        shifted_df = messages_df.withColumn(
            "msg_offset", col("msg_offset") + end_offset
        )
        shifted_df.select(MESSAGE.names).write.mode("append").parquet(self.path)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, MESSAGE, self.files_per_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return spark.read.schema(MESSAGE).parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """Topic backed by Kafka. Requires Spark's Kafka connector. New subscribers start from the latest offsets."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages without a key. Kafka assigns their partitions, offsets and timestamps."""
        writer = (
            messages_df.select(col("msg_value").alias("value"))
            .write.format("kafka")
            .mode("append")
        )
        writer.options(
            **{
                "kafka.bootstrap.servers": self.servers,
                "topic": self.name,
                **self.options,
            }
        ).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = self.reader_options(spark.sparkContext.defaultParallelism)
        return kafka_records_to_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def reader_options(self, cores: int) -> dict[str, str]:
        """Return the Kafka source options. ``minPartitions`` spreads the parsing of a skewed partition across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": str(MAX_MESSAGES_PER_BATCH),
            "minPartitions": str(cores),
            **self.options,
        }


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/name[?option=value&...]`` URL or a directory path."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.strip("/"), dict(parse_qsl(url.query)))
    return FolderTopic(address)


def kafka_records_to_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return kafka_df.select(
        col("timestamp").alias("sent_at"),
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("value").cast("string").alias("msg_value"),
    )
