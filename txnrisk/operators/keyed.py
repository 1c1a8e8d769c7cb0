"""Key-based deduplication and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, isnull, lit, max_by, struct

from txnrisk.operators.ranking import get_top_n_per_key
from txnrisk.schemas import LINE_KEY

# Change metadata columns: the commit number (starting at 1) and whether the change is a data row.
# A non-live change is only a marker that its key was written.
COMMIT, LIVE = "_commit", "_live"


@dataclass(frozen=True)
class MergeRule:
    """Rule for merging rows with the same ``keys``.

    Columns in ``sums`` are summed and columns in ``minima`` take their minimum. All other columns come
    from the row with the highest ``order`` values, with ties broken by the latest commit.

    Rows from a second writer type are ordered by ``other_order`` instead. The two orderings are not
    comparable, so the latest commit wins among the top rows of each and any rows that have neither.

    With ``whole_groups``, a key can have multiple rows, and those from its latest commit replace all earlier ones.
    """

    keys: Sequence[str]
    order: Sequence[str] = ()
    sums: Sequence[str] = ()
    minima: Sequence[str] = ()
    other_order: Sequence[str] = ()
    whole_groups: bool = False

    @property
    def picks_whole_rows(self) -> bool:
        return not self.sums and not self.minima

    @property
    def order_columns(self) -> list[str]:
        return [*self.order, *self.other_order]


def row_id_columns(transactions: DataFrame) -> list[str]:
    """Return the lineage columns linking a row to its source file, if any. Higher IDs were delivered later."""
    return next(
        (
            list(names)
            for names in (("row_no",), LINE_KEY)
            if set(names) <= set(transactions.columns)
        ),
        [],
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, or an arbitrary row per key if ``order_cols`` is empty."""
    return get_top_n_per_key(
        df, keys, [desc_nulls_last(name) for name in order_cols] or keys
    )


def merge_rows(df: DataFrame, rule: MergeRule) -> DataFrame:
    """Merge the rows of a single commit into one row per key."""
    if rule.picks_whole_rows:
        return get_latest_per_key(df, rule.keys, rule.order_columns)
    agg_exprs = [F.sum(name).alias(name) for name in rule.sums] + [
        F.min(name).alias(name) for name in rule.minima
    ]
    other_cols = [
        name
        for name in df.columns
        if name not in (*rule.keys, *rule.sums, *rule.minima)
    ]
    if not other_cols:
        return df.groupBy(*rule.keys).agg(*agg_exprs).select(df.columns)
    latest = max_by(struct(*other_cols), struct(*rule.order)).alias("_latest")
    return (
        df.groupBy(*rule.keys)
        .agg(latest, *agg_exprs)
        .select("*", "_latest.*")
        .select(df.columns)
    )


def merge_changes(base: DataFrame, changes: DataFrame, rule: MergeRule) -> DataFrame:
    """Upsert ``changes`` into ``base``. ``changes`` must have the base columns plus ``COMMIT`` and ``LIVE``.

    The plan is the same for any data size: anti-join the base on the replaced keys, then union the new rows.
    This allows predicate pushdown to the base scan and lets Spark choose the join strategy by the size of the changes.
    """
    keys = list(rule.keys)
    if rule.whole_groups:
        replaced = changes.groupBy(keys).agg(F.max(COMMIT).alias(COMMIT))
        new_rows = changes.where(LIVE).join(replaced, [*keys, COMMIT], "left_semi")
    else:
        matched_base = base.join(changes.select(keys), keys, "left_semi").withColumn(
            COMMIT, lit(0)
        )
        if rule.picks_whole_rows:
            replaced = new_rows = _resolve_conflicts(matched_base, changes, rule)
        else:
            versions = matched_base.unionByName(changes.drop(LIVE))
            replaced = changes
            new_rows = merge_rows(versions, replace(rule, order=(*rule.order, COMMIT)))
    unchanged = base.join(replaced.select(keys), keys, "left_anti")
    return unchanged.select(base.columns).union(new_rows.select(base.columns))


def _resolve_conflicts(
    matched_base: DataFrame, changes: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the winning change for each key, omitting keys where the base row takes precedence.

    Reads only the key and ordering columns of the base, and assumes at most one row per key per commit.
    The winning row inherits the maximum value of each ordering, so it still takes precedence over the
    superseded rows after it is merged into the base.
    """
    if not rule.order_columns:
        return get_latest_per_key(changes, rule.keys, [COMMIT])
    versions = changes.unionByName(
        matched_base.select(*rule.keys, *rule.order_columns, COMMIT),
        allowMissingColumns=True,
    )
    is_current, max_values = lit(True), {}
    for order_cols in filter(None, (rule.order, rule.other_order)):
        max_order = F.max(struct(*order_cols)).over(Window.partitionBy(*rule.keys))
        is_current &= isnull(order_cols[0]) | (struct(*order_cols) == max_order)
        max_values |= {name: max_order[name] for name in order_cols}
    candidates = versions.withColumns({"_current": is_current, **max_values})
    return get_latest_per_key(candidates, rule.keys, ["_current", COMMIT]).where(
        col(COMMIT) > 0
    )
