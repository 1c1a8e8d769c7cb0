"""Duplicate transaction detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from txnrisk.functions.values import fingerprint, has_text
from txnrisk.schemas import LABEL, TRANSACTION


def repeated_transactions(transactions: DataFrame) -> DataFrame:
    """Count distinct versions and exact duplicates for each duplicated transaction ID, and flag label conflicts."""
    with_id_df = transactions.where(has_text("trans_num"))
    versions_df = with_id_df.groupBy(
        "trans_num", LABEL, *fingerprint(*TRANSACTION.names)
    ).count()
    row_count, label = F.sum("count"), col(LABEL)
    counts_df = versions_df.groupBy("trans_num").agg(
        row_count.alias("row_count"),
        count("*").alias("version_count"),
        (row_count - count("*")).alias("exact_copies"),
        ((count_if(label == 0) > 0) & (count_if(label == 1) > 0)).alias(
            "label_conflict"
        ),
    )
    return counts_df.where("row_count > 1")
