"""Serving database tables accessed through a Spark connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.types import StructType

from txnrisk.operators.keyed import MergeRule, get_latest_per_key
from txnrisk.sources.tables import BatchIdentity

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


@dataclass(frozen=True)
class ConnectorTable:
    """A database table in which every write is an upsert by primary key.

    Replaying a batch is idempotent, so batch IDs need no tracking. If the connector has an option for
    a write timestamp column (``write_time_option``), streamed rows are written with their message's
    timestamp, and the database keeps the latest row regardless of arrival order.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str]
    schema: StructType
    rule: MergeRule
    write_time_option: str | None = None

    def upsert(
        self,
        rows: DataFrame,
        batch: BatchIdentity | None = None,
        distinct_keys: bool = False,
    ) -> None:
        if not distinct_keys:
            order_columns = [
                name for name in self.rule.order_columns if name in rows.columns
            ]
            rows = get_latest_per_key(rows, self.rule.keys, order_columns)
        columns = list(self.schema.names)
        options = dict(self.options)
        if batch and self.write_time_option:
            columns.append(unix_micros("sent_at").alias("written_at"))
            options[self.write_time_option] = "written_at"
        rows.select(*columns).write.format(self.format).options(**options).mode(
            "append"
        ).save()

    def read(self) -> DataFrame:
        return (
            self.spark.read.format(self.format)
            .options(**self.options)
            .load()
            .select(self.schema.names)
        )


def open_cassandra_table(
    spark: SparkSession,
    keyspace: str,
    table: str,
    schema: StructType,
    merge_rule: MergeRule,
) -> ConnectorTable:
    """Open an existing Cassandra table. The session needs the connector and ``spark.cassandra.connection.host``."""
    return ConnectorTable(
        spark,
        CASSANDRA_FORMAT,
        {"keyspace": keyspace, "table": table},
        schema,
        merge_rule,
        "writetime",
    )
