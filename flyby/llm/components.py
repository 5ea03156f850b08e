"""Connected components by iterative graph contraction.

Each task contracts its partition's edges into star graphs. If a node appears in stars from several tasks, their roots
are connected, and these root-to-root edges form the smaller graph for the next iteration. Roots are chosen by a hash
that is reseeded every iteration, so even long chains shrink geometrically. A task emits each node once per batch of
edges regardless of its degree, so high-degree nodes do not create hot keys.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sort_array,
)

from flyby.llm.groups import lookup_join, with_group_totals
from flyby.sources.scratch import materialize, temporarily_materialize

LINK_SCHEMA = "node bigint, other bigint"
LINKS_PER_PORTION = 1_000_000

# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

type Links = tuple[np.ndarray, np.ndarray]


def with_components(rows: DataFrame, links: DataFrame, id_col: str) -> DataFrame:
    """Add ``component_id`` (the smallest id in the row's connected component) and ``component_size`` (its row count).

    ``rows`` must be materialized and have a bigint ``node`` column. Rows with the same node are connected, and
    ``links`` is the edge list between nodes, with schema ``LINK_SCHEMA``.
    """
    joined_df = lookup_join(rows, connected_components(links), ["node"], id_col)
    labelled_df = materialize(
        joined_df.withColumn("label", coalesce("label", "node")), "components"
    )
    aggregations = {
        "component_id": (F.min, col(id_col)),
        "component_size": (F.sum, lit(1)),
    }
    return with_group_totals(labelled_df, ["label"], id_col, **aggregations).drop(
        "label"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in ``links`` to a ``label``, its component's representative. The result is materialized."""
    with ExitStack() as stack:
        iteration_labels = []
        while not iteration_labels or not links.isEmpty():
            star_edges_df = links.mapInArrow(
                partial(_contract_partition, seed=len(iteration_labels)), LINK_SCHEMA
            )
            roots_df = star_edges_df.groupBy("node").agg(
                sort_array(collect_set("other")).alias("centres")
            )
            materialized_df = stack.enter_context(
                temporarily_materialize(roots_df, "contraction")
            )
            min_root = col("centres")[0]
            iteration_labels.append(
                materialized_df.select("node", min_root.alias("label"))
            )
            links = materialized_df.select(
                min_root.alias("node"),
                explode(array_remove("centres", min_root)).alias("other"),
            )

        labels_df = materialize(iteration_labels.pop(), "labels")
        for prev_labels_df in reversed(iteration_labels):
            label_map_df = labels_df.select(
                col("node").alias("label"), col("label").alias("merged")
            )
            joined_df = lookup_join(prev_labels_df, label_map_df, ["label"], "node")
            labels_df = materialize(
                joined_df.select("node", coalesce("merged", "label").alias("label")),
                "labels",
            )
        return labels_df


def iter_star_batches(
    links: Iterable[Links], seed: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield ``LINK_SCHEMA`` batches with the same connectivity as ``links`` and one edge per node in each batch."""
    buffer, num_edges = [], 0
    for endpoints in links:
        buffer.append(np.stack(endpoints))
        num_edges += len(endpoints[0])
        if num_edges >= LINKS_PER_PORTION:
            yield _build_star_links(np.hstack(buffer), seed)
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_links(np.hstack(buffer), seed)


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the edges into a copy of ``roots`` with union-find, mapping each index to the lowest in its component."""
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_partition(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    return iter_star_batches(
        ((batch["node"].to_numpy(), batch["other"].to_numpy()) for batch in batches),
        seed,
    )


def _build_star_links(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    """Pair each node with the lowest-hash node in its component of ``edges``, which may be the node itself."""
    _, first_idx, inverse_idx = np.unique(
        _hash_nodes(edges.ravel(), seed), return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_idx]
    roots = merge_roots(np.arange(len(nodes)), *inverse_idx.reshape(2, -1))
    return pa.record_batch({"node": nodes, "other": nodes[roots]})


def _hash_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash node ids with a bijective function, so distinct nodes never collide."""
    hashes = nodes.astype(np.uint64)
    for multiplier in _HASH_MULTIPLIERS:
        hashes = (hashes + np.uint64(seed)) * np.uint64(multiplier)
        hashes ^= hashes >> np.uint64(31)
    return hashes
