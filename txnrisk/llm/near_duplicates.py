"""Group near-duplicate documents using MinHash LSH, Bayesian pruning, and exact verification.

Exact duplicates are first collapsed into one node. Nodes that share a band are candidates, and are
compared in two passes:

1. Every node against the first node of each of its buckets. This is linear in the bucket size, and
   connects most of a duplicate group, however large it is.
2. Every other pair in a bucket that the first pass has not connected. Bucket size is not capped: a large
   bucket is split into cells of bounded size, and pairs within its largest component are never generated.

Within a cell, signatures are compared first. Texts are fetched only for pairs that pass pruning, once per
cell rather than per pair, and the cell emits only edges that connect separate components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from txnrisk.functions.values import as_column, fingerprint
from txnrisk.llm.batches import MIB, map_slices, sanitize_text
from txnrisk.llm.components import connected_components, with_component
from txnrisk.llm.minhash import HASHES_PER_BAND, MinHashScheme
from txnrisk.operators.lookup import Lookup
from txnrisk.session import stored

# A cell compares two blocks of a bucket. These are the approximate node and text size limits for a block.
BLOCK_NODES = 256
BLOCK_BYTES = 4 * MIB

_TEXT_KEY = ["fingerprint_1", "fingerprint_2"]
_CELL_KEY = ["bucket", "left_block", "right_block"]


def near_duplicate_groups(
    documents: DataFrame,
    scheme: MinHashScheme | None = None,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``.

    The full text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer words
    than a shingle has one shingle. The default ``scheme`` connects texts whose sets of 5-word shingles
    have a Jaccard similarity of 0.8 or more. ``kept`` is true if ``doc_id`` equals ``component_id``.

    A null, empty or blank text has no shingles and matches nothing. A row with a null id can match others,
    but ``component_id`` is null only if every id in the component is null. Duplicate input rows produce
    duplicate output rows. Other columns are ignored, and empty input gives empty output.
    """
    groups_df = _assign_duplicate_groups(
        documents, scheme or MinHashScheme(), block_nodes
    )
    component_id = coalesce("keeper.doc_id", "doc_id")
    is_canonical = component_id.eqNullSafe(col("doc_id"))
    return groups_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def remove_near_duplicates(
    documents: DataFrame, scheme: MinHashScheme | None = None
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, leaving the columns unchanged.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by text hash and then by the
    other columns, and identical rows are deduplicated. Texts without words are always kept.
    """
    row_key = ["doc_id", *_TEXT_KEY]
    groups_df = _assign_duplicate_groups(
        documents, scheme or MinHashScheme(), BLOCK_NODES
    ).where(col("keeper").isNotNull())
    is_canonical = struct(*row_key) == struct(*(f"keeper.{name}" for name in row_key))
    dedup_flags = groups_df.groupBy(*row_key, is_canonical.alias("stays")).agg(
        (count("*") > 1).alias("repeated")
    )
    is_tied = col("stays") & col("repeated")
    lookup = Lookup(dedup_flags, row_key, any_tied=bool_or(is_tied))

    row_struct = struct(*map(as_column, documents.columns)).alias("document")
    flagged_df = lookup.join(
        documents.select("doc_id", *fingerprint(sanitize_text()), row_struct)
    )
    deduplicated_df = flagged_df.where(
        col("stays").isNull() | (col("stays") & ~is_tied)
    )
    if lookup.measures["any_tied"]:
        row_number = F.row_number().over(
            Window.partitionBy(*row_key).orderBy(col("document").cast("string"))
        )
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.where(is_tied)
            .withColumn("place", row_number)
            .where("place = 1")
            .drop("place")
        )
    return deduplicated_df.select("document.*")


def _assign_duplicate_groups(
    documents: DataFrame, scheme: MinHashScheme, block_nodes: int
) -> DataFrame:
    """Return each row's id, text key and ``n_shingles``.

    In groups with multiple rows, ``keeper`` holds the id and text key of the canonical row.
    """

    def compute_signatures(texts: pa.Array) -> list:
        shingle_counts, signatures = scheme.sketch(texts)
        return [
            shingle_counts,
            pa.array([signature.tobytes() for signature in signatures], pa.binary()),
        ]

    keyed_df = documents.select("doc_id", *fingerprint(sanitize_text()), "text")
    signatures_df = stored(
        map_slices(
            keyed_df,
            compute_signatures,
            "n_shingles long, signature binary",
            ["doc_id", *_TEXT_KEY],
        ),
        "signatures",
    )
    by_text = signatures_df.where("n_shingles > 0").groupBy(*_TEXT_KEY)
    nodes = by_text.agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("n_rows"),
        first("signature").alias("signature"),
    )
    nodes = stored(
        nodes.withColumn("node", monotonically_increasing_id()), "distinct-texts"
    )

    labelled_nodes = with_component(
        nodes.drop("signature"), _find_components(nodes, keyed_df, scheme, block_nodes)
    )
    canonical_row = F.min(struct(isnull("doc_id").alias("last"), "doc_id", *_TEXT_KEY))
    groups = labelled_nodes.groupBy("component").agg(
        canonical_row.alias("keeper"), F.sum("n_rows").alias("n_rows")
    )
    duplicate_nodes = Lookup(groups.where("n_rows > 1"), ["component"]).join(
        labelled_nodes, "inner"
    )
    return Lookup(duplicate_nodes.select(*_TEXT_KEY, "keeper"), _TEXT_KEY).join(
        signatures_df.drop("signature")
    )


def _find_components(
    nodes: DataFrame, keyed_df: DataFrame, scheme: MinHashScheme, block_nodes: int
) -> DataFrame:
    members = stored(_find_shared_buckets(nodes, scheme), "buckets")
    candidates = stored(_join_candidate_texts(nodes, members, keyed_df), "candidates")

    def find_edges(bucket_members: DataFrame) -> DataFrame:
        return _find_verified_edges(bucket_members, candidates, scheme, block_nodes)

    leader_buckets = members.select("leader", "node").distinct()
    leader_buckets = leader_buckets.selectExpr(
        "node",
        "leader AS bucket",
        "node AS component",
        "node = leader AS probe",
        "0 AS band",
    )
    initial_components = connected_components(find_edges(leader_buckets))

    non_leaders = with_component(
        members.where("node != leader").drop("leader"), initial_components
    )
    component_sizes = (
        non_leaders.groupBy("bucket", "component").count().groupBy("bucket")
    )
    largest_component = F.max(struct("count", "component"))["component"]
    bucket_stats = component_sizes.agg(
        largest_component.alias("largest"), count("*").alias("n_parts")
    )
    unresolved_df = Lookup(bucket_stats.where("n_parts > 1"), ["bucket"]).join(
        non_leaders, "inner"
    )
    unresolved_df = unresolved_df.withColumn(
        "probe", col("component") != col("largest")
    ).drop("largest", "n_parts")
    return connected_components(find_edges(unresolved_df).union(initial_components))


def _find_shared_buckets(nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return the members of each LSH bucket that has multiple nodes, with its smallest node as ``leader``."""
    band_bytes = 2 * HASHES_PER_BAND
    band_keys = [
        xxhash64(lit(n), substring("signature", n * band_bytes + 1, band_bytes))
        for n in range(scheme.n_bands)
    ]
    bands_df = nodes.select(
        "node", posexplode(array(*band_keys)).alias("band", "bucket")
    )
    buckets = bands_df.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n_nodes")
    )
    return (
        Lookup(buckets.where("n_nodes > 1"), ["bucket"], "n_nodes")
        .join(bands_df, "inner")
        .drop("n_nodes")
    )


def _join_candidate_texts(
    nodes: DataFrame, members: DataFrame, keyed_df: DataFrame
) -> DataFrame:
    """Return the signature and text of each node that shares a bucket. This is the second and last corpus scan."""
    candidate_nodes = nodes.join(members.select("node").distinct(), "node")
    row_key = ["doc_id", *_TEXT_KEY]
    texts = (
        Lookup(candidate_nodes.select(*row_key, "node"), row_key)
        .join(keyed_df, "inner")
        .dropDuplicates(["node"])
    )
    texts = texts.select(
        "node", sanitize_text().alias("text"), octet_length("text").alias("n_bytes")
    )
    return texts.join(candidate_nodes.select("node", "signature"), "node")


def _find_verified_edges(
    members: DataFrame, candidates: DataFrame, scheme: MinHashScheme, block_nodes: int
) -> DataFrame:
    """Find edges between components by comparing each ``probe`` with all other members of its bucket."""
    members_with_size = stored(
        members.join(candidates.select("node", "n_bytes"), "node"), "bucket-members"
    )
    cells = _assign_cells(members_with_size, block_nodes).join(
        candidates.select("node", "signature"), "node"
    )
    pruned_cells = cells.groupBy(*_CELL_KEY).applyInArrow(
        lambda cell: _prune_cell(cell, scheme),
        "bucket long, left_block long, right_block long, node long, component long, partners array<long>",
    )
    with_texts = pruned_cells.join(candidates.select("node", "text"), "node")
    return with_texts.groupBy(*_CELL_KEY).applyInArrow(
        lambda cell: _verify_cell(cell, scheme), "node long, other long"
    )


def _assign_cells(members: DataFrame, block_nodes: int) -> DataFrame:
    """Hash-partition a bucket's probes and non-probes into blocks, and pair each probe block with every block."""

    def count_blocks(condition: Column) -> Column:
        n_nodes = count_if(condition)
        n_bytes = F.sum(when(condition, col("n_bytes")).otherwise(0))
        return least(ceil(n_nodes / block_nodes + n_bytes / BLOCK_BYTES), n_nodes)

    is_probe = col("probe")
    n_probe_blocks = col("probing")
    n_other_blocks = col("passive")
    block_counts = members.groupBy("bucket").agg(
        count_blocks(is_probe).alias("probing"),
        count_blocks(~is_probe).alias("passive"),
    )
    node_hash = xxhash64("node")
    block = when(is_probe, pmod(node_hash, n_probe_blocks)).otherwise(
        n_probe_blocks + pmod(node_hash, n_other_blocks)
    )
    paired_block = explode(
        sequence(
            lit(0), n_probe_blocks + when(is_probe, n_other_blocks).otherwise(0) - 1
        )
    )
    paired_df = (
        Lookup(block_counts, ["bucket"])
        .join(members)
        .withColumn("block", block)
        .withColumn("opposite", paired_block)
    )
    cell_columns = least("block", "opposite").alias("left_block"), greatest(
        "block", "opposite"
    ).alias("right_block")
    return paired_df.select(
        "bucket", *cell_columns, "block", "band", "node", "component"
    )


def _prune_cell(cell: pa.Table, scheme: MinHashScheme) -> pa.Table:
    """Return the members of pairs that pass pruning. The first node of a pair lists the second in ``partners``."""
    node, component, block = (
        cell[name].to_numpy() for name in ("node", "component", "block")
    )
    left_block, right_block, band = (
        cell[name][0].as_py() for name in ("left_block", "right_block", "band")
    )
    signatures = np.frombuffer(b"".join(cell["signature"].to_pylist()), "<u2").reshape(
        len(cell), -1
    )

    left = np.flatnonzero(block == left_block)
    right = np.flatnonzero(block == right_block)
    candidate_mask = component[left, None] != component[right]
    if left_block == right_block:
        candidate_mask &= left[:, None] < right
    # A pair that shares several bands is compared only in the bucket of the first shared band.
    bands = signatures.view(f"V{2 * HASHES_PER_BAND}")
    for earlier_band in (
        np.unique(bands[:, :band], return_inverse=True)[1].reshape(len(cell), band).T
    ):
        candidate_mask &= earlier_band[left, None] != earlier_band[right]
    rows, columns = np.nonzero(candidate_mask)
    pairs = scheme.prune(signatures, np.column_stack([left[rows], right[columns]]))

    partners = pa.ListArray.from_arrays(
        np.searchsorted(pairs[:, 0], np.arange(len(cell) + 1)), node[pairs[:, 1]]
    )
    return (
        cell.select([*_CELL_KEY, "node", "component"])
        .append_column("partners", partners)
        .take(np.unique(pairs))
    )


def _verify_cell(cell: pa.Table, scheme: MinHashScheme) -> pa.Table:
    """Return a spanning forest of the cell's verified edges, skipping pairs that are already connected."""
    shingle_sets = scheme.shingle_sets(cell["text"].combine_chunks())
    row_by_node = {node: row for row, node in enumerate(cell["node"].to_pylist())}
    labels = cell["component"].to_numpy().copy()
    edges = []
    for row, partners in enumerate(cell["partners"].to_pylist()):
        for other_row in map(row_by_node.get, partners):
            if labels[row] != labels[other_row] and scheme.are_similar(
                shingle_sets[row], shingle_sets[other_row]
            ):
                low, high = sorted((labels[row], labels[other_row]))
                edges.append((high, row))
                labels[labels == high] = low
    merged_labels, rows = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"node": merged_labels, "other": labels[rows]})
