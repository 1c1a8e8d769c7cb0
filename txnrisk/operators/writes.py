"""Deduplication of sequenced prediction store writes, which may be replayed, out of order or missing a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from txnrisk.functions.values import has_text
from txnrisk.operators.keyed import get_latest_per_key
from txnrisk.schemas import PREDICTION_KEY


def has_key() -> Column:
    """Return a predicate that checks both ``transaction_id`` and ``model`` are populated."""
    return has_text("transaction_id") & has_text("model")


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the write with the highest ``write_seq`` for each key, dropping writes with a missing key."""
    return get_latest_per_key(writes.where(has_key()), PREDICTION_KEY, ["write_seq"])
