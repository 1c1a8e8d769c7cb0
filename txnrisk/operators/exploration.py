"""Aggregations comparing fraudulent and legitimate transactions for the exploratory analysis charts."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    explode,
    expr,
    floor,
    get,
    hour,
    least,
    lit,
    map_from_entries,
    month,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_element_at,
    weekday,
    when,
)

from txnrisk.functions.times import age_as_of, parse_date, parse_timestamp_ntz
from txnrisk.functions.values import finite_or_null, is_binary, percent, safe_divide
from txnrisk.operators.features import CategoryMeans, build_features
from txnrisk.operators.profiling import unpivot_numeric_columns
from txnrisk.operators.quantiles import exact_quantiles
from txnrisk.operators.ranking import numbered
from txnrisk.operators.reshape import require_columns, unpivot_values, with_totals
from txnrisk.schemas import LABEL
from txnrisk.session import stored

PATTERN_DIMENSIONS = ("gender", "category", "hour", "weekday", "month")
SHIFT_DIMENSIONS = ("category", "merchant", "gender", "state", "hour")
PROFILED_FEATURES = (
    "amt",
    "city_pop",
    "hour",
    "age",
    "distance",
    "amt_vs_category_avg",
)

# Dimensions derived from the event time, and their zero-indexed display labels where applicable.
_CALENDAR = {"hour": hour, "weekday": weekday, "month": month}
_CALENDAR_LABELS = {
    "weekday": ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"],
    "month": [
        "",
        "Jan",
        "Feb",
        "Mar",
        "Apr",
        "May",
        "Jun",
        "Jul",
        "Aug",
        "Sep",
        "Oct",
        "Nov",
        "Dec",
    ],
}


def class_balance(df: DataFrame) -> DataFrame:
    """Return the count and percentage of rows in each class."""
    counts = _filter_labelled(df).groupBy(LABEL).agg(F.count("*").alias("txn_count"))
    return counts.select(
        LABEL,
        when(col(LABEL) == 1, "Fraud (1)").otherwise("Not Fraud (0)").alias("label"),
        "txn_count",
        percent("txn_count", F.sum("txn_count").over(Window.partitionBy())).alias(
            "percent"
        ),
    )


def class_distribution(
    df: DataFrame, dimensions: Sequence[str] = PATTERN_DIMENSIONS
) -> DataFrame:
    """Compute each class's percentage distribution over the buckets of each dimension.

    A dimension is a column name, or the ``hour``, ``weekday`` (Monday is 0) or ``month`` of the event time.
    Calendar dimensions have an ``ordinal`` for sorting. Null values are excluded per dimension.
    """
    counts = _count_by_bucket(
        _filter_labelled(df), dimensions, [LABEL], F.count("*").alias("txn_count")
    )
    return with_totals(counts, ["dimension", LABEL], total="txn_count").select(
        "dimension",
        "bucket",
        LABEL,
        "ordinal",
        "txn_count",
        percent("txn_count", "total").alias("class_percent"),
    )


def distribution_shift(
    train: DataFrame, test: DataFrame, dimensions: Sequence[str] = SHIFT_DIMENSIONS
) -> DataFrame:
    """Compute each bucket's share of the training set and of the later test set, and the difference."""
    combined = train.withColumn("later", lit(False)).unionByName(
        test.withColumn("later", lit(True)), allowMissingColumns=True
    )
    count_exprs = count_if(~col("later")).alias("train_count"), count_if("later").alias(
        "test_count"
    )
    counts = _count_by_bucket(combined, dimensions, [], *count_exprs)
    shares = with_totals(
        counts, ["dimension"], train_total="train_count", test_total="test_count"
    ).select(
        "dimension",
        "bucket",
        "train_count",
        "test_count",
        safe_divide("train_count", "train_total").alias("train_share"),
        safe_divide("test_count", "test_total").alias("test_share"),
    )
    return shares.withColumn("diff", col("test_share") - col("train_share"))


def category_share_diff(df: DataFrame, by: str = "category") -> DataFrame:
    """Compute each category's share of fraudulent transactions minus its share of legitimate ones.

    Categories missing either class are omitted from the result but still count toward the totals.
    """
    label = col(LABEL)
    count_exprs = count_if(label == 0).alias("legit"), count_if(label == 1).alias(
        "fraud"
    )
    counts = _count_by_bucket(_filter_labelled(df), [by], [], *count_exprs)
    shares = with_totals(
        counts, ["dimension"], all_legit="legit", all_fraud="fraud"
    ).select(
        col("bucket").alias(by),
        safe_divide("legit", "all_legit").alias("legit_share"),
        safe_divide("fraud", "all_fraud").alias("fraud_share"),
    )
    return shares.where("legit_share > 0 AND fraud_share > 0").withColumn(
        "diff", expr("fraud_share - legit_share")
    )


def rank_categories(diffs: DataFrame, by: str = "category") -> DataFrame:
    """Rank the output of ``category_share_diff``, starting with the category most over-represented in fraud."""
    return numbered(diffs, [desc("diff"), by]).withColumn(
        "position", col("position").cast("int")
    )


def amount_histogram(
    df: DataFrame, bins: int = 25, max_amount: float = 1000
) -> DataFrame:
    """Build a per-class histogram of amounts up to ``max_amount``, with equal-width bins over the combined range."""
    filtered = _filter_labelled(df).where(finite_or_null("amt") <= max_amount)
    low, high = (
        bound or 0.0 for bound in filtered.agg(F.min("amt"), F.max("amt")).first()
    )
    width = (high - low) / bins
    bin_index = (
        least(floor((col("amt") - low) / width), lit(bins - 1)) if width else lit(0)
    )
    bin_counts = filtered.groupBy(LABEL, bin_index.cast("int").alias("bin")).count()
    per_class = bin_counts.groupBy(LABEL).agg(
        map_from_entries(collect_list(struct("bin", "count"))).alias("counts"),
        F.sum("count").alias("total"),
    )
    count = coalesce(try_element_at("counts", "bin"), lit(0))
    return per_class.withColumn("bin", _explode_range(bins)).select(
        LABEL,
        "bin",
        (col("bin") * width + low).alias("bin_low"),
        ((col("bin") + 1) * width + low).alias("bin_high"),
        count.alias("txn_count"),
        percent(count, "total").alias("class_percent"),
    )


def age_density(df: DataFrame, as_of_year: int, num_points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate of age per class, using Scott's rule for the bandwidth.

    The curve extends three bandwidths beyond the class's age range. Ages are integers, so the kernel is
    evaluated on a small set of pre-aggregated counts. Classes with only one distinct age are omitted.
    """
    age_years = age_as_of(parse_date("dob"), as_of_year)
    counts = (
        _filter_labelled(df)
        .groupBy(LABEL, age_years.alias("years"))
        .agg(F.count(age_years).alias("n"))
        .where("n > 0")
    )
    age_stats = counts.groupBy(LABEL).agg(
        collect_list(struct("years", "n")).alias("ages"),
        F.sum("n").alias("total"),
        expr("sum(double(years) * n) / sum(n)").alias("mean"),
        F.min("years").alias("youngest"),
        F.max("years").alias("oldest"),
    )
    total = col("total")
    bandwidth = col("bandwidth")
    variance = _sum_over_ages(lambda years: F.pow(years - col("mean"), 2)) / (total - 1)
    start = col("youngest") - 3 * bandwidth
    end = col("oldest") + 3 * bandwidth
    kernel_sum = _sum_over_ages(
        lambda years: exp(F.pow((col("age") - years) / bandwidth, 2) / -2)
    )
    return (
        age_stats.where("youngest < oldest")
        .withColumn("bandwidth", sqrt(variance) * F.pow(total, -0.2))
        .withColumn("point_no", _explode_range(num_points))
        .withColumn("age", start + (end - start) * col("point_no") / (num_points - 1))
        .select(
            LABEL,
            "point_no",
            "age",
            (kernel_sum / (total * bandwidth * math.sqrt(2 * math.pi))).alias(
                "density"
            ),
        )
    )


def feature_class_profile(
    df: DataFrame, features: Sequence[str] = PROFILED_FEATURES
) -> DataFrame:
    """Compute the count, mean, sample standard deviation and exact median of each feature per class."""
    features_df = build_features(_filter_labelled(df), CategoryMeans.of(df))
    # Materialize the features: an exact median takes several passes, and rereading is cheaper than recomputing.
    values = unpivot_numeric_columns(
        stored(features_df.select(LABEL, *features), "profiled-features"),
        features,
        keep=[LABEL],
    )
    moments = {"mean": avg("value"), "stddev": stddev_samp("value")}
    profile = exact_quantiles(
        values, ["column_no", LABEL], "value", {"median": 0.5}, also=moments
    )
    feature_name = get(lit(list(features)), "column_no").alias("feature")
    return profile.select(feature_name, LABEL, "value_count", *moments, "median")


def _filter_labelled(df: DataFrame) -> DataFrame:
    return df.where(is_binary(LABEL))


def _explode_range(end: int) -> Column:
    return explode(sequence(lit(0), lit(end - 1)))


def _sum_over_ages(term_fn: Callable[[Column], Column]) -> Column:
    return aggregate(
        "ages", lit(0.0), lambda acc, entry: acc + entry["n"] * term_fn(entry["years"])
    )


def _count_by_bucket(
    df: DataFrame, dimensions: Sequence[str], by: Sequence[str], *count_exprs: Column
) -> DataFrame:
    """Aggregate ``count_exprs`` per dimension, non-null bucket and ``by`` columns, then label calendar buckets."""
    require_columns(df, [name for name in dimensions if name not in _CALENDAR])
    dimension_cols = {
        name: _CALENDAR[name]("_clock") if name in _CALENDAR else col(name)
        for name in dimensions
    }
    string_cols = {
        name: column.cast("string") for name, column in dimension_cols.items()
    }
    unpivoted = df.withColumn("_clock", parse_timestamp_ntz()).select(
        "*", unpivot_values(string_cols, "dimension", "bucket")
    )
    counts = (
        unpivoted.dropna(subset=["dimension", "bucket"])
        .groupBy("dimension", "bucket", *by)
        .agg(*count_exprs)
    )

    dimension = col("dimension")
    ordinal = when(dimension.isin(*_CALENDAR), col("bucket").try_cast("int"))
    labels = (
        when(dimension == name, get(lit(names), ordinal))
        for name, names in _CALENDAR_LABELS.items()
    )
    return counts.withColumns(
        {"ordinal": ordinal, "bucket": coalesce(*labels, "bucket")}
    )
