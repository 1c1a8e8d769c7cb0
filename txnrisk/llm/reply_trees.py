"""Select the best root-to-leaf paths of reply trees using iterative self-joins.

Each self-join doubles the ancestor distance (binary lifting), so a depth of a thousand takes ten joins.
The joins carry only ids and running sums. Branches are ranked at their leaves, and only the selected ones
are reconstructed, using the same ancestor tables. No step collects a whole tree in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    floor,
    inline,
    lit,
    nullif,
    row_number,
    struct,
)

from txnrisk.functions.values import finite_or_null
from txnrisk.session import stored

_TURNS_PER_CHUNK = 4096


def as_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert linear conversations (``conv_id``, ``turn``, ``role``, ``text``) to reply trees.

    Each message's parent is the previous message. Null turns sort last, ties are broken by role and text,
    and duplicate rows are kept.
    """
    # Number rows within each chunk and add the chunk's offset, so no task sorts a whole conversation.
    chunk_key = struct("conv_id", floor(col("turn") / _TURNS_PER_CHUNK).alias("number"))
    turns = conversations.select(chunk_key.alias("stretch"), "turn", "role", "text")
    running_count = F.sum("count").over(
        Window.partitionBy("stretch.conv_id").orderBy(asc_nulls_last("stretch.number"))
    )
    offsets = (
        turns.groupBy("stretch")
        .count()
        .select("stretch", (running_count - col("count")).alias("shift"))
    )
    row_num = row_number().over(
        Window.partitionBy("stretch").orderBy(
            *map(asc_nulls_last, ("turn", "role", "text"))
        )
    )
    message_id = (col("shift") + row_num).alias("message_id")
    numbered = turns.join(offsets, "stretch").select(
        "stretch.conv_id", message_id, "role", "text"
    )
    return numbered.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the turns of each conversation's top ``branches`` paths, or of all its paths if ``None``.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. A path's
    ``branch_score`` is the mean score of its messages. ``branch`` ranks the paths from 1; ties go to the
    longer path and then to the smaller ``leaf_id``. Each output row also has a 0-based ``turn``, role and text.

    A message whose parent is null or missing is a root. Null and non-finite scores count as 0. Null is a
    valid conversation id. Messages with a null id, messages in a cycle and their descendants are excluded.
    Duplicate ids resolve to the highest-scoring row, with ties broken by parent, role and text. Texts of
    any length pass through unchanged, other columns are ignored, and empty input gives empty output.
    """
    nodes = stored(_deduplicate_messages(messages), "messages")
    *ancestor_tables, paths = _build_ancestor_tables(nodes)

    parents = nodes.select(col("parent").alias("node")).distinct()
    leaves = paths.where(col("ancestor").isNull()).join(parents, "node", "left_anti")
    leaves = leaves.select(
        "node",
        "node.conv_id",
        col("node.message_id").alias("leaf_id"),
        (col("total") / col("length")).alias("branch_score"),
        (col("length") - 1).alias("turn"),
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("branch_score"), desc("turn"), "leaf_id"
    )
    path_nodes = leaves.withColumn("branch", row_number().over(rank_window))
    if branches is not None:
        path_nodes = path_nodes.where(col("branch") <= branches)

    # Every distance from the leaf is a sum of distinct powers of two, so each ancestor is reached once.
    for level, ancestor_table in reversed(list(enumerate(ancestor_tables))):
        ancestor = struct(
            col("ancestor").alias("node"), (col("turn") - 2**level).alias("turn")
        )
        pair = array(struct("node", "turn"), ancestor)
        joined = path_nodes.join(ancestor_table.select("node", "ancestor"), "node")
        path_nodes = joined.select(
            "conv_id", "branch", "leaf_id", "branch_score", inline(pair)
        ).where("turn >= 0")
    return path_nodes.join(nodes, "node").select(
        "conv_id", "branch", "leaf_id", "branch_score", "turn", "role", "text"
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    parent_id = (
        col("parent_id")
        .cast(messages.schema["message_id"].dataType)
        .alias("message_id")
    )
    keyed = messages.where(col("message_id").isNotNull()).select(
        struct("conv_id", "message_id").alias("node"),
        struct("conv_id", parent_id).alias("parent"),
        coalesce(finite_or_null(col("score").cast("double")), lit(0.0)).alias("score"),
        "role",
        "text",
    )
    row_num = row_number().over(
        Window.partitionBy("node").orderBy(desc("score"), "parent", "role", "text")
    )
    return keyed.withColumn("place", row_num).where("place = 1").drop("place")


def _build_ancestor_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables, where level ``k`` maps each ``node`` to its ``ancestor`` 2**k steps up.

    ``length`` and ``total`` are the node count and score sum of the path up to, but excluding, that ancestor.
    If the ancestor is null, they include the root. When a level resolves no new path, only cycles remain.
    """
    parent_lookup = nodes.select(
        col("node").alias("parent"), col("node").alias("ancestor")
    )
    base = nodes.join(parent_lookup, "parent", "left")
    base = base.select(
        "node",
        "ancestor",
        lit(1).cast("long").alias("length"),
        col("score").alias("total"),
    )
    has_ancestor = col("ancestor").isNotNull()
    levels = [stored(base, "ancestors")]
    prev_count = None
    while (unresolved_count := levels[-1].where(has_ancestor).count()) not in (
        0,
        prev_count,
    ):
        level, prev_count = levels[-1], unresolved_count
        doubled = level.join(
            level.toDF("ancestor", "further", "more_length", "more_total"), "ancestor"
        )
        doubled = doubled.selectExpr(
            "node", "further", "length + more_length", "total + more_total"
        )
        levels.append(stored(level.where(~has_ancestor).union(doubled), "ancestors"))
    return levels
