"""Isolation forests (Liu, Ting and Zhou, 2008).

Spark samples the rows for all trees in one pass and builds the trees in parallel. The forest is a small table of
nodes, at most 511 per tree by default, which is serialized with the scoring tasks.
"""

import math
import random
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode, floor, lit, sequence, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flyby.operators.sampling import oversampled_size, uniform

NODE_SCHEMA = "tree_no int, node_no int, depth int, feature string, threshold double, sample_rows int"

# Scoring uses one lookup grid per tree, falling back to tree traversal if the average grid would exceed this size.
MAX_GRID_CELLS = 2**15
TREES_PER_GROUP = 25


class Node(NamedTuple):
    """A tree node, numbered from 1 at the root. Node k routes values <= its threshold to 2k and the rest to 2k + 1."""

    tree_no: int
    node_no: int
    depth: int
    feature: str | None
    threshold: float | None
    sample_rows: int


def fit_isolation_forest(
    rows: DataFrame,
    features: Sequence[str],
    *,
    row_id: Sequence[Column | str],
    row_count: int,
    trees: int,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Fit an isolation forest and return one row per :class:`Node`.

    ``rows`` must have ``row_count`` rows, each with non-null features and a unique ``row_id``.

    Rows are randomly assigned to buckets slightly larger than the sample size, and each tree samples from its own
    bucket. Trees share a bucket only if there are fewer buckets than trees. Rows in unused buckets are never shuffled.
    """
    num_buckets = max(1, int(row_count / oversampled_size(sample_size)))
    bucket = floor(uniform(seed, *row_id) * num_buckets)
    candidates_df = (
        rows.where(bucket < trees)
        .withColumn(
            "tree_no",
            explode(
                sequence(
                    bucket.cast("int"), lit(trees - 1), lit(min(num_buckets, trees))
                )
            ),
        )
        .select("tree_no", uniform(seed, "tree_no", *row_id).alias("draw"), *features)
    )
    node_schema = to_arrow_schema(StructType.fromDDL(NODE_SCHEMA))

    def fit_tree(candidates: pa.Table) -> pa.Table:
        sample = candidates.sort_by(
            [(name, "ascending") for name in ("draw", *features)]
        ).slice(0, sample_size)
        points = list(zip(*(sample[name].to_numpy().tolist() for name in features)))
        nodes = _build_tree(candidates["tree_no"][0].as_py(), points, features, seed)
        return pa.table([list(column) for column in zip(*nodes)], schema=node_schema)

    return candidates_df.groupBy("tree_no").applyInArrow(fit_tree, NODE_SCHEMA)


def _build_tree(
    tree_no: int, points: list[tuple[float, ...]], features: Sequence[str], seed: int
) -> Iterator[Node]:
    rng = random.Random(f"{seed}/{tree_no}")
    max_depth = math.ceil(math.log2(len(points)))
    stack = [(1, points)]
    while stack:
        node_no, node_points = stack.pop()
        depth = node_no.bit_length() - 1
        bounds = [
            (axis, min(values), max(values))
            for axis, values in enumerate(zip(*node_points))
        ]
        splittable_axes = [
            (axis, low, high) for axis, low, high in bounds if low < high
        ]
        if depth == max_depth or not splittable_axes:
            yield Node(tree_no, node_no, depth, None, None, len(node_points))
            continue
        axis, low, high = rng.choice(splittable_axes)
        threshold = min(rng.uniform(low, high), math.nextafter(high, low))
        yield Node(tree_no, node_no, depth, features[axis], threshold, len(node_points))
        stack.append(
            (2 * node_no, [point for point in node_points if point[axis] <= threshold])
        )
        stack.append(
            (
                2 * node_no + 1,
                [point for point in node_points if point[axis] > threshold],
            )
        )


def expected_path_length(rows: int) -> float:
    """Return the mean depth at which a random tree built on this many rows isolates one of them."""
    if rows <= 2:
        return float(rows - 1)
    return 2 * (math.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows


def anomaly_score(nodes: pa.Table, features: dict[str, Column]) -> Column:
    """Return a score in (0, 1], where higher is more anomalous, or null if a feature is null or there are no trees."""
    if not nodes.num_rows:
        return lit(None).cast("double")
    feature_names = list(features)
    nodes = nodes.select(Node._fields).sort_by(
        [("tree_no", "ascending"), ("node_no", "ascending")]
    )

    @arrow_udf("double")
    def isolation_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forest = map(Node, *(column.to_numpy().tolist() for column in nodes.columns))
        trees = [
            list(tree) for _, tree in groupby(forest, key=lambda node: node.tree_no)
        ]
        tree_groups = [
            _TreeGroup(tree_batch, feature_names)
            for tree_batch in batched(trees, TREES_PER_GROUP)
        ]
        for batch in batches:
            columns = np.stack(
                [
                    batch.field(name).to_numpy(zero_copy_only=False)
                    for name in feature_names
                ]
            )
            mean_length = sum(
                lengths
                for group in tree_groups
                for lengths in group.path_lengths(columns)
            ) / len(trees)
            yield pa.array(np.exp2(-mean_length), mask=np.isnan(columns).any(axis=0))

    return isolation_score(
        struct(*(feature.alias(name) for name, feature in features.items()))
    )


def _cuts(nodes: Sequence[Node], features: Sequence[str]) -> list[list[float]]:
    """Return each feature's distinct split thresholds in ascending order."""
    return [
        sorted({node.threshold for node in nodes if node.feature == name})
        for name in features
    ]


def _normalised_path_length(leaf: Node, root: Node) -> float:
    """Return the leaf's path length divided by the tree's expected path length."""
    expected = expected_path_length(root.sample_rows)
    return (
        (leaf.depth + expected_path_length(leaf.sample_rows)) / expected
        if expected
        else 1.0
    )


class _TreeGroup:
    """A group of trees that share one binary search per value over their combined thresholds."""

    def __init__(self, trees: Sequence[Sequence[Node]], features: Sequence[str]):
        num_cells = sum(
            math.prod(len(cuts) + 1 for cuts in _cuts(tree, features)) for tree in trees
        )
        self._gridded = num_cells <= MAX_GRID_CELLS * len(trees)
        self._cuts = _cuts([node for tree in trees for node in tree], features)
        self._trees = [
            (
                _GridTree(tree, features, self._cuts)
                if self._gridded
                else _FlatTree(tree, features)
            )
            for tree in trees
        ]

    def path_lengths(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per tree with each row's normalized path length."""
        tree_inputs = (
            list(map(np.searchsorted, self._cuts, columns))
            if self._gridded
            else columns
        )
        return (tree.path_lengths(tree_inputs) for tree in self._trees)


class _GridTree:
    """A tree stored as a lookup grid that splits the feature space at its thresholds. Each cell maps to one leaf."""

    def __init__(
        self,
        nodes: Sequence[Node],
        features: Sequence[str],
        shared_cuts: Sequence[Sequence[float]],
    ):
        cuts = _cuts(nodes, features)
        grid = np.empty([len(axis_cuts) + 1 for axis_cuts in cuts])
        regions = {1: [slice(0, size) for size in grid.shape]}
        for node in nodes:
            region = regions.pop(node.node_no)
            if node.feature is None:
                grid[*region] = _normalised_path_length(node, nodes[0])
                continue
            axis = features.index(node.feature)
            start = region[axis].start
            stop = region[axis].stop
            split = cuts[axis].index(node.threshold) + 1
            for side, child_slice in enumerate(
                [slice(start, min(split, stop)), slice(max(split, start), stop)]
            ):
                regions[2 * node.node_no + side] = [
                    *region[:axis],
                    child_slice,
                    *region[axis + 1 :],
                ]
        self._lengths = grid.ravel()
        self._offsets = [
            np.append(np.searchsorted(axis_cuts, shared_axis_cuts), len(axis_cuts))
            * (stride // grid.itemsize)
            for axis_cuts, shared_axis_cuts, stride in zip(
                cuts, shared_cuts, grid.strides, strict=True
            )
        ]

    def path_lengths(self, ranks: Sequence[np.ndarray]) -> np.ndarray:
        """Look up each row's normalized path length.

        ``ranks`` has one array per feature, holding the number of shared thresholds below each row's value.
        """
        cell_indices = self._offsets[0].take(ranks[0])
        for offsets, feature_ranks in zip(self._offsets[1:], ranks[1:], strict=True):
            cell_indices += offsets.take(feature_ranks)
        return self._lengths.take(cell_indices)


class _FlatTree:
    """A tree stored as arrays indexed by node number, for vectorized traversal one level at a time.

    Leaves have an infinite threshold, so their rows keep branching left. A leaf's path length is stored at the
    bottom-level index those rows reach.
    """

    def __init__(self, nodes: Sequence[Node], features: Sequence[str]):
        self._depth = nodes[-1].depth
        self._axes = np.zeros(2**self._depth, np.intp)
        self._thresholds = np.full(2**self._depth, np.inf)
        self._lengths = np.ones(2 ** (self._depth + 1))
        for node in nodes:
            if node.feature is not None:
                self._axes[node.node_no], self._thresholds[node.node_no] = (
                    features.index(node.feature),
                    node.threshold,
                )
            else:
                self._lengths[node.node_no << (self._depth - node.depth)] = (
                    _normalised_path_length(node, nodes[0])
                )

    def path_lengths(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's normalized path length. ``columns`` has shape (features, rows)."""
        row_indices = np.arange(columns.shape[1])
        feature_offsets = self._axes * len(row_indices)
        node_ids = np.ones(len(row_indices), np.intp)
        for _ in range(self._depth):
            node_ids += node_ids + (
                columns.take(feature_offsets.take(node_ids) + row_indices)
                > self._thresholds.take(node_ids)
            )
        return self._lengths.take(node_ids)
