"""Sessionize each card's flagged transactions into cases, since stolen cards tend to be used in bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lag,
    timestamp_seconds,
    unix_seconds,
)

from txnrisk.functions.times import SECONDS_PER_HOUR, parse_timestamp_utc
from txnrisk.functions.values import has_text, zero_if_missing
from txnrisk.operators.monitoring import fraud_only


def sessionize_flagged_transactions(
    predictions: DataFrame, quiet_hours: int = 24
) -> DataFrame:
    """Group each card's flagged transactions into sessions separated by gaps longer than ``quiet_hours``.

    Transactions flagged by several models are deduplicated, keeping the earliest time and largest amount.
    They are then pre-aggregated into time buckets as long as the session gap, so no session can end inside
    a bucket. The window therefore processes at most one row per card and bucket, even for high-volume cards.
    """
    if quiet_hours < 1:
        raise ValueError(f"A pause lasts at least one hour, not {quiet_hours}")
    gap_seconds = quiet_hours * SECONDS_PER_HOUR
    flagged_df = (
        fraud_only(predictions)
        .where(has_text("cc_num"))
        .withColumn("second", unix_seconds(parse_timestamp_utc()))
    )
    transactions_df = (
        flagged_df.where("second IS NOT NULL")
        .groupBy("cc_num", "transaction_id")
        .agg(
            F.min("second").alias("second"), F.max(zero_if_missing("amt")).alias("amt")
        )
    )
    buckets_df = transactions_df.groupBy(
        "cc_num", floor(col("second") / gap_seconds)
    ).agg(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        count("*").alias("transactions"),
        F.sum("amt").alias("amt"),
    )
    card_window = Window.partitionBy("cc_num").orderBy("first")
    gaps_df = buckets_df.withColumn(
        "after_pause", col("first") - lag("last").over(card_window) > gap_seconds
    )
    sessions_df = gaps_df.withColumn(
        "burst_no", count_if("after_pause").over(card_window) + 1
    )
    return sessions_df.groupBy("cc_num", "burst_no").agg(
        timestamp_seconds(F.min("first")).alias("first_time"),
        timestamp_seconds(F.max("last")).alias("last_time"),
        F.sum("transactions").alias("transaction_count"),
        F.sum("amt").alias("flagged_amount"),
    )
