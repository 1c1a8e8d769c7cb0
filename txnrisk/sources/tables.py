"""Versioned Parquet tables for job output, supporting overwrites and upserts without a table-format plug-in.

A table consists of a *base* directory and the *change* directories appended since. An upsert writes only
its own rows, so its cost scales with the batch size. Changes are merged into the base on read
(``operators.keyed.merge_changes``), and ``compact`` writes the merged result as the new base.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, left, lit
from pyspark.sql.types import BooleanType, StructType

from txnrisk.files import Location
from txnrisk.operators.keyed import COMMIT, LIVE, MergeRule, merge_changes, merge_rows
from txnrisk.schemas import BIGINT, DATE, build_schema
from txnrisk.sources.versions import DATA_FOLDER, NOTES_FOLDER, CommitLog

EVENT_DATE = "event_date"


def extract_date(timestamp_col: str) -> Column:
    """Parse the date prefix of a timestamp string, returning null if it is invalid."""
    return left(timestamp_col, lit(10)).try_cast(DATE)


class BatchIdentity(NamedTuple):
    """A micro-batch identifier that stays the same when the batch is replayed after a restart."""

    stream: str
    number: int


class _VersionMetadata(NamedTuple):
    """The contents of a commit log entry. ``batches`` maps each stream to its last committed batch number."""

    schema: StructType
    rule: MergeRule | None
    dated_by: str | None
    base: str | None
    changes: list[str]
    batches: dict[str, int]
    base_by_day: bool = False


class Table:
    """A versioned Parquet table at ``path``. Every change is committed atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = CommitLog(spark, path)

    def exists(self) -> bool:
        return self._versions.current() is not None

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> Table:
        """Overwrite the table with ``rows``. A table written this way has no keys and does not support upserts."""
        if not self.exists():
            self._require_free_path()
        elif self._version().rule:
            raise ValueError(f"{self.path} is a keyed table; it can only be upserted")
        self._publish(
            _VersionMetadata(
                rows.schema.toNullable(),
                None,
                None,
                self._write(rows, partition_by),
                [],
                {},
            )
        )
        return self

    def declare(
        self,
        schema: StructType,
        merge_rule: MergeRule,
        start_from: str | None = None,
        timestamp_col: str | None = None,
    ) -> Table:
        """Create a keyed table if it does not exist.

        ``start_from`` is a table or plain Parquet dataset with one row per key to seed the table from. Missing
        columns are null, and any upsert takes precedence over the seed rows. Compaction partitions the base
        by the date of the timestamp string in ``timestamp_col``.
        """
        if not self.exists():
            self._require_free_path()
            base_dir = None
            if start_from:
                source = Table(self.spark, start_from)
                seed_df = (
                    source.read()
                    if source.exists()
                    else self.spark.read.schema(schema).parquet(start_from)
                )
                base_dir = self._write(
                    seed_df.drop(
                        *(set(merge_rule.order_columns) - set(merge_rule.keys))
                    ).to(schema)
                )
            self._publish(
                _VersionMetadata(schema, merge_rule, timestamp_col, base_dir, [], {})
            )
        elif tuple(self._keyed_version().rule.keys) != tuple(merge_rule.keys):
            raise ValueError(
                f"{self.path} exists and is not keyed by {', '.join(merge_rule.keys)}"
            )
        return self

    def upsert(
        self,
        rows: DataFrame,
        batch: BatchIdentity | None = None,
        distinct_keys: bool = False,
    ) -> None:
        """Append ``rows`` as changes, to be merged by the table's merge rule. The first write becomes the base.

        Keys must not be null; other columns missing from ``rows`` are set to null. ``batch`` is committed
        atomically with its rows, so replays are idempotent. If ``rows`` has no duplicate keys, set
        ``distinct_keys`` to skip deduplication and avoid a shuffle.
        """
        if not (batch and self.has_batch(batch)):
            version = self._keyed_version()
            rows = rows.to(version.schema)
            self._append(
                rows if distinct_keys else merge_rows(rows, version.rule),
                lit(True),
                batch,
            )

    def replace_groups(self, rows: DataFrame, is_accepted: Column) -> DataFrame:
        """In a ``whole_groups`` table, replace each key group in ``rows`` with its rows matching ``is_accepted``.

        Returns the rejected rows. Both sets are written in one pass, so an expensive input is computed once.
        """
        change_dir = self._append(rows, coalesce(is_accepted, lit(False)))
        return (
            self._scan(build_schema(rows.schema, **{LIVE: BooleanType()}), [change_dir])
            .where(~col(LIVE))
            .drop(LIVE)
        )

    def has_batch(self, batch: BatchIdentity) -> bool:
        """Return whether this micro-batch has already been upserted."""
        return self._version().batches.get(batch.stream, -1) >= batch.number

    def compact(self, sort_by: Sequence[str] = ()) -> None:
        """Write the merged rows as the new base, after which reading is a plain Parquet scan.

        Sorting enables data skipping for filters on the ``sort_by`` columns. Changes that a
        stream appends during compaction stay pending.
        """
        snapshot = self._version()
        df = self._read(snapshot)
        partition_cols = [EVENT_DATE] if snapshot.dated_by else []
        if partition_cols:
            df = df.withColumn(EVENT_DATE, extract_date(snapshot.dated_by))
        if sort_by or partition_cols:
            df = (
                df.orderBy(*partition_cols, *sort_by)
                if sort_by
                else df.hint("rebalance", EVENT_DATE)
            )
        base_dir = self._write(df, partition_cols)
        latest_version = self._version()
        if latest_version.base != snapshot.base:
            raise FileExistsError(f"Another job has given {self.path} a new base")
        pending_changes = [
            name for name in latest_version.changes if name not in snapshot.changes
        ]
        self._publish(
            latest_version._replace(
                base=base_dir, changes=pending_changes, base_by_day=bool(partition_cols)
            )
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later changes to the table don't affect the returned DataFrame."""
        return self._read(self._version())

    def read_with_days(self) -> DataFrame:
        """Read a date-partitioned table with its ``EVENT_DATE`` column. Filtering on it prunes partitions."""
        return self._read(self._version(), with_days=True)

    def folders(self) -> list[str]:
        """Return the Parquet directories of the current version. A replaced or compacted table has just one."""
        version = self._version()
        return [
            self._versions.resolve(name)
            for name in (version.base, *version.changes)
            if name
        ]

    def unused_folders(self) -> list[str]:
        """Return directories outside the current version, for a retention job to delete once no longer in use."""
        all_dirs = map(
            self._versions.resolve,
            Location(self.spark, self._versions.data_folder).names(),
        )
        return sorted(set(all_dirs) - set(self.folders()))

    def _require_free_path(self) -> None:
        """Raise if the path contains unrelated files, since creating a table there would hide them from readers."""
        if set(Location(self.spark, self.path).names()) - {DATA_FOLDER, NOTES_FOLDER}:
            raise ValueError(
                f"{self.path} holds files that are no table; start a table elsewhere from them"
            )

    def _version(self) -> _VersionMetadata:
        log_entry = self._versions.current()
        if log_entry is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        merge_rule = log_entry["rule"] and MergeRule(**log_entry["rule"])
        return _VersionMetadata(**log_entry)._replace(
            schema=StructType.fromJson(log_entry["schema"]), rule=merge_rule
        )

    def _keyed_version(self) -> _VersionMetadata:
        version = self._version()
        if version.rule is None:
            raise ValueError(f"{self.path} has no keys; it can only be replaced")
        return version

    def _publish(self, version: _VersionMetadata) -> None:
        serialized_fields = {
            "schema": version.schema.jsonValue(),
            "rule": version.rule and asdict(version.rule),
        }
        self._versions.publish(version._asdict() | serialized_fields)

    def _append(
        self, rows: DataFrame, is_live: Column, batch: BatchIdentity | None = None
    ) -> str:
        self._keyed_version()
        output_dir = self._write(
            rows.withColumns(
                {COMMIT: lit(self._versions.number).cast(BIGINT), LIVE: is_live}
            )
        )
        latest_version = self._version()
        batches = latest_version.batches | (
            {batch.stream: batch.number} if batch else {}
        )
        if latest_version.base or latest_version.rule.whole_groups:
            self._publish(
                latest_version._replace(
                    changes=[*latest_version.changes, output_dir], batches=batches
                )
            )
        else:
            self._publish(latest_version._replace(base=output_dir, batches=batches))
        return output_dir

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        output_dir = self._versions.new_folder()
        rows.write.parquet(
            self._versions.resolve(output_dir), partitionBy=list(partition_by) or None
        )
        return output_dir

    def _scan(self, schema: StructType, dir_names: Sequence[str | None]) -> DataFrame:
        paths = [self._versions.resolve(name) for name in dir_names if name]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        # Spark puts partition columns last, so restore the schema's column order.
        return self.spark.read.schema(schema).parquet(*paths).to(schema)

    def _read(self, version: _VersionMetadata, with_days: bool = False) -> DataFrame:
        date_cols = {EVENT_DATE: extract_date(version.dated_by)} if with_days else {}
        if date_cols and version.base_by_day:
            base_df = self._scan(
                build_schema(version.schema, **{EVENT_DATE: DATE}), [version.base]
            )
        else:
            base_df = self._scan(version.schema, [version.base]).withColumns(date_cols)
        if not version.changes:
            return base_df
        change_schema = build_schema(
            version.schema, **{COMMIT: BIGINT, LIVE: BooleanType()}
        )
        changes_df = self._scan(change_schema, version.changes).withColumns(date_cols)
        if not version.base and len(version.changes) == 1:
            return changes_df.where(LIVE).select(base_df.columns)
        return merge_changes(base_df, changes_df, version.rule)
