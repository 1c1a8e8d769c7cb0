"""Feature engineering for the 14 model inputs, shared by training, batch scoring and streaming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    create_map,
    dayofweek,
    expr,
    hour,
    lit,
    month,
    nvl2,
    try_divide,
    try_element_at,
)

from txnrisk.functions.geo import haversine_km
from txnrisk.functions.times import (
    TIMESTAMP_TYPES,
    age_at_transaction,
    parse_date,
    epoch_seconds,
    parse_timestamp_ntz,
)
from txnrisk.functions.values import finite_or_null, zero_if_missing
from txnrisk.operators.lookup import Lookup
from txnrisk.schemas import DOUBLE, TRANSACTION

# Model inputs, in order: seven raw transaction fields followed by seven derived features.
FIELD_FEATURES = (
    "amt",
    "lat",
    "long",
    "city_pop",
    "unix_time",
    "merch_lat",
    "merch_long",
)
DERIVED_FEATURES = (
    "trans_date",
    "hour",
    "day_of_week",
    "month",
    "age",
    "distance",
    "amt_vs_category_avg",
)
FEATURES = FIELD_FEATURES + DERIVED_FEATURES
AMOUNT_RATIO = "amt_vs_category_avg"


@dataclass(frozen=True)
class CategoryMeans:
    """Mean amount per category, with the overall mean as a fallback.

    The means are fitted once and stored with the model, so a row's score never depends on the other
    rows in its batch.
    """

    by_category: Lookup | Mapping[str | None, float]
    overall: float | None

    @classmethod
    def of(cls, transactions: DataFrame) -> CategoryMeans:
        """Fit the means on the finite amounts in ``transactions``. Null is treated as a separate category."""
        return cls.of_sums(transactions.groupBy("category").agg(*amount_aggregates()))

    @classmethod
    def of_sums(cls, sums: DataFrame) -> CategoryMeans:
        """Fit the means from ``amount_aggregates`` grouped by category and, optionally, other columns."""
        mean = try_divide(F.sum("total_amt"), F.sum("amounts")).alias("mean_amt")
        means = sums.groupBy("category").agg(mean, F.sum("amounts").alias("amounts"))
        overall_mean = expr("try_divide(sum(mean_amt * amounts), sum(amounts))")
        lookup = Lookup(means, ["category"], overall=overall_mean)
        return cls(lookup, lookup.measures["overall"])

    def as_table(self) -> DataFrame:
        """Return the fitted means as a DataFrame of (category, mean_amt, amounts, overall_mean)."""
        return self.by_category.table.withColumn(
            "overall_mean", lit(self.overall).cast("double")
        )

    def with_ratio(self, df: DataFrame) -> DataFrame:
        """Add the ratio of the amount to its category mean, or null if that mean is 0."""
        if isinstance(self.by_category, Lookup):
            df = self.by_category.join(df).drop("amounts")
        else:
            map_args = (
                lit(item)
                for entry in self.by_category.items()
                if entry[0] is not None
                for item in entry
            )
            category_mean = try_element_at(
                create_map(*map_args).cast("map<string,double>"), "category"
            )
            df = df.withColumn(
                "mean_amt",
                nvl2("category", category_mean, lit(self.by_category.get(None))),
            )
        mean = coalesce("mean_amt", lit(self.overall))
        return df.withColumn(
            AMOUNT_RATIO, try_divide(finite_or_null("amt"), mean)
        ).drop("mean_amt")


def amount_aggregates() -> list[Column]:
    """Return aggregate expressions for the sum (``total_amt``) and count (``amounts``) of finite amounts."""
    return [
        F.sum(finite_or_null("amt")).alias("total_amt"),
        count(finite_or_null("amt")).alias("amounts"),
    ]


def build_features(df: DataFrame, means: CategoryMeans) -> DataFrame:
    """Add all 14 features. A feature is null if any of its inputs is missing, infinite or unparseable."""
    return means.with_ratio(add_row_features(df))


def add_row_features(df: DataFrame) -> DataFrame:
    """Add the 13 row-level features, which need no fitted state and can be shared across models."""
    features_df = add_calendar_features(
        df.withColumn("trans_date", parse_timestamp_ntz()), "trans_date"
    ).withColumns(
        {
            "age": age_at_transaction("trans_date", parse_date("dob")),
            "distance": haversine_km("lat", "long", "merch_lat", "merch_long"),
            **finite_fields(),
        }
    )
    return timestamps_to_epoch(features_df, ["trans_date"])


def finite_fields() -> dict[str, Column]:
    """Return expressions that replace NaN and infinite values with null in the raw floating-point features."""
    return {
        name: finite_or_null(name)
        for name in FIELD_FEATURES
        if TRANSACTION[name].dataType == DOUBLE
    }


def add_calendar_features(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``hour`` (0 to 23), ``day_of_week`` (Sunday is 1) and ``month`` (1 to 12) from ``time_col``."""
    return df.withColumns(
        {
            "hour": hour(time_col),
            "day_of_week": dayofweek(time_col),
            "month": month(time_col),
        }
    )


def timestamps_to_epoch(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Convert the given timestamp columns (all of them by default) to epoch seconds."""
    fields = [df.schema[name] for name in columns] if columns else df.schema.fields
    return df.withColumns(
        {
            f.name: epoch_seconds(f.name, f.dataType)
            for f in fields
            if isinstance(f.dataType, TIMESTAMP_TYPES)
        }
    )


def add_missing_features(
    df: DataFrame, required: Sequence[str] = FEATURES, fill_value: float = 0.0
) -> DataFrame:
    """Add any required feature columns missing from ``df``, set to ``fill_value``."""
    return df.withColumns(
        {name: lit(fill_value) for name in required if name not in df.columns}
    )


def drop_non_features(
    df: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
) -> DataFrame:
    """Select ``before``, the features and ``after``, dropping other columns such as names, addresses and text."""
    return df.select(*before, *FEATURES, *after)


def model_inputs(names: Sequence[str] = FEATURES) -> dict[str, Column]:
    """Return model input expressions that cast features to double and impute missing values with 0."""
    return {name: zero_if_missing(name) for name in names}
