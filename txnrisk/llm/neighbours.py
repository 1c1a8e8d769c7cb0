"""Approximate nearest neighbour search by inner product, with an exact search for measuring recall.

Vectors and queries are hash-partitioned into blocks of bounded size. Each pair of query and vector blocks
(a tile) is processed in one task, which indexes the vectors (``collision_index``) and returns the top k per
query. Hashing by id avoids skew even if one vector dominates the table. Nothing is broadcast or sampled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from txnrisk.functions.values import finite_or_null
from txnrisk.llm.collision_index import CollisionIndex
from txnrisk.session import SHUFFLE_PARTITIONS_SETTING, stored

BLOCK_VECTORS = 8192
_QUERIES_PER_BATCH = 64

# Maps (queries, k, per-query mask of allowed rows) to the candidate row indices for each query.
Search = Callable[[np.ndarray, int, np.ndarray], list[np.ndarray]]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    projections: int = 192,
    recall: float = 0.95,
    block_vectors: int = BLOCK_VECTORS,
    seed: int = 1,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``. Each true neighbour is found with a
    probability of about ``recall`` or higher; more ``projections`` reduce the exact comparisons required.
    A query is compared only with vectors of the same dimension and a different id, and all of them are
    returned if there are fewer than ``k``. Ties are broken by the smaller id.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or contains a null or
    non-finite value. The remaining rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored. Empty input produces empty output.
    """
    if k < 1 or projections < 1 or not 0 < recall < 1:
        raise ValueError("Need k >= 1, projections >= 1 and 0 < recall < 1")

    def build_index_search(block: np.ndarray) -> Search:
        return CollisionIndex(block, projections, recall, seed).search

    return _search_in_blocks(vectors, queries, k, build_index_search, block_vectors)


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return the exact top ``k`` by brute force, with the same schema and rules as ``nearest_neighbours``."""

    def build_exhaustive_search(_block: np.ndarray) -> Search:
        return lambda _queries, _k, allowed: list(map(np.flatnonzero, allowed))

    return _search_in_blocks(
        vectors, queries, k, build_exhaustive_search, BLOCK_VECTORS
    )


def measure_recall(approx: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approx``, or 1 if ``exact`` is empty."""
    joined = exact.join(
        approx.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _search_in_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    build_search: Callable[[np.ndarray], Search],
    block_vectors: int,
) -> DataFrame:
    vectors, queries = (
        stored(_clean_vectors(df), "vectors") for df in (vectors, queries)
    )
    n_vector_blocks, n_query_blocks = (
        max(1, math.ceil(df.count() / block_vectors)) for df in (vectors, queries)
    )
    tile_keys = ["length", "vector_block", "query_block"]
    # Tiles are small but compute-heavy, so Spark must not coalesce partitions by size.
    n_partitions = int(vectors.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))

    def partition_by_tile(
        df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other: int
    ) -> DataFrame:
        blocked = df.withColumns(
            {
                "length": size("embedding"),
                block_col: pmod(F.hash("vec_id"), lit(n_blocks)),
            }
        )
        replicated = blocked.withColumn(
            other_col, explode(sequence(lit(0), lit(n_other - 1)))
        )
        return replicated.repartition(n_partitions, *tile_keys)

    def search_tile(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(vector_block) and len(query_block):
            results += _top_k_in_block(vector_block, query_block, k, build_search)
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    vector_groups = partition_by_tile(
        vectors, "vector_block", n_vector_blocks, "query_block", n_query_blocks
    ).groupBy(*tile_keys)
    query_groups = partition_by_tile(
        queries, "query_block", n_query_blocks, "vector_block", n_vector_blocks
    ).groupBy(*tile_keys)
    candidates = vector_groups.cogroup(query_groups).applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _top_k_in_block(
    vector_block: pa.Table,
    query_block: pa.Table,
    k: int,
    build_search: Callable[[np.ndarray], Search],
) -> Iterator[tuple]:
    ids = vector_block["vec_id"].to_numpy()
    matrix = _to_embedding_matrix(vector_block)
    search = build_search(matrix)
    for start in range(0, len(query_block), _QUERIES_PER_BATCH):
        batch = query_block.slice(start, _QUERIES_PER_BATCH)
        query_ids = batch["vec_id"].to_numpy()
        queries = _to_embedding_matrix(batch)
        for query_id, query, rows in zip(
            query_ids, queries, search(queries, k, ids != query_ids[:, None])
        ):
            # Sum strictly left to right so that equal vectors get identical scores regardless of position.
            scores = np.cumsum(matrix[rows] * query, axis=1)[:, -1]
            top_k = np.lexsort((ids[rows], -scores))[:k]
            yield np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: finite_or_null(value).isNotNull())
    valid = typed.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
