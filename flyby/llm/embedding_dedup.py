"""Near-duplicate detection for embeddings using an exact metric range join.

For unit vectors, cosine similarity >= t is equivalent to Euclidean distance <= r = sqrt(2 - 2t). Each vector's home
cell is the Voronoi cell of its nearest pivot. The segment between matching vectors in different cells crosses the
boundary between their pivots, so, by the triangle inequality, their distances to that boundary sum to at most r, and
the closer one is within r / 2. Each vector is therefore replicated only to cells whose boundary is within r / 2, and
each cell is joined independently. A cross-cell pair is counted exactly once, in the cell where the vector closer to
the boundary is the replica.

Pruning effectiveness depends on the data. Clustered vectors are replicated to few cells; uniformly distributed
high-dimensional vectors are replicated to a large fraction of them, as with any exact method.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    explode,
    forall,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from flyby.llm.components import merge_roots, with_components
from flyby.llm.groups import lookup_join, with_group_totals
from flyby.operators.frames import struct_of
from flyby.sources.scratch import materialize, temporarily_materialize

MIN_COSINE = 0.95
MAX_PIVOTS = 4096

# Cells are joined in tiles with roughly this many vector elements on each side of the join.
TILE_VALUES = 2**20
# Number of similarity scores a task holds in memory at once.
BLOCK_VALUES = 2**20

# Dot products of vectors quantized to this step are exact in any summation order, so tasks agree on cell assignments.
_QUANTIZATION_STEP = 2.0**-24


def find_near_duplicates(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = MIN_COSINE,
    pivots: int | None = None,
) -> DataFrame:
    """Link vectors with double-precision cosine similarity >= ``min_cosine`` and find their connected components.

    Returns one row per input row with its id, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether its id equals ``component_id``). The
    number of ``pivots`` controls partitioning and never affects the result; by default it grows with the square root
    of the row count, up to ``MAX_PIVOTS``.

    Null, empty and zero vectors, and vectors with a null or non-finite element, never match. Neither do vectors of
    different dimensions. Duplicate rows match each other. A null id is the ``component_id`` only if the component has
    no non-null id. Other columns are ignored, and empty input produces an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    indexed_df = df.select(
        monotonically_increasing_id().alias("row"),
        col(id_col).alias("id"),
        when(_is_finite_nonzero(col(vector_col)), col(vector_col)).alias("vector"),
    )
    with temporarily_materialize(
        indexed_df, "vectors"
    ) as vectors_df, temporarily_materialize(
        _collapse_identical_vectors(vectors_df), "copies"
    ) as nodes_df:
        distinct_df = nodes_df.filter(col("vector").isNotNull()).select(
            "node", "copies", "vector"
        )
        matches_df = _range_join(distinct_df, min_cosine, pivots)
        degrees_df = materialize(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")), "degrees"
        )
        n_links = col("copies") - 1 + coalesce("links", lit(0))
        counts_df = lookup_join(nodes_df, degrees_df, ["node"], "row").select(
            "id", "node", n_links.alias("n_links")
        )
        components_df = with_components(
            materialize(counts_df, "links"), matches_df.select("node", "other"), "id"
        )
    is_canonical = col("id").eqNullSafe(col("component_id"))
    return components_df.select(
        col("id").alias(id_col), "n_links", "component_id", is_canonical.alias("kept")
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )


def _collapse_identical_vectors(vectors_df: DataFrame) -> DataFrame:
    """Assign identical vectors to one ``node`` and count its ``copies``. Only one row per node retains the vector."""
    keyed_df = vectors_df.withColumn("alone", when(isnull("vector"), col("row")))
    nodes_df = with_group_totals(
        keyed_df,
        ["alone", "vector"],
        "row",
        node=(F.min, col("row")),
        copies=(F.sum, lit(1)),
    )
    return nodes_df.drop("alone").withColumn(
        "vector", when(col("row") == col("node"), col("vector"))
    )


@dataclass(frozen=True)
class VoronoiCells:
    """Voronoi partitioning around unit-vector pivots, used to find pairs at most ``radius`` apart."""

    pivots: np.ndarray
    radius: float

    @classmethod
    def draw(
        cls, distinct_df: DataFrame, min_cosine: float, count: int | None
    ) -> VoronoiCells:
        """Sample pivots deterministically by selecting the vectors with the lowest hashes."""
        count = count or min(math.isqrt(distinct_df.count()) // 8 + 1, MAX_PIVOTS)
        sample = (
            distinct_df.orderBy(xxhash64("vector"))
            .limit(count)
            .select("vector")
            .toArrow()["vector"]
        )
        units = [
            _normalise_rows(np.asarray(vector.values)[None]) for vector in sample
        ] or [np.ones((1, 1))]
        width = int(np.median([unit.shape[1] for unit in units]))
        tolerance = _QUANTIZATION_STEP * (math.sqrt(width) + 16)
        return cls(
            np.vstack([_quantize_vectors(unit, width) for unit in units]),
            math.sqrt(2 - 2 * min_cosine) + tolerance,
        )

    def nearness(
        self, units: np.ndarray, cell_ids: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the dot product of each vector with each cell's pivot. Higher values mean closer."""
        return _quantize_vectors(units, self.pivots.shape[1]) @ self.pivots[cell_ids].T

    def place(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's home cell and a boolean mask of all its assigned cells, including the home cell."""
        similarities = self.nearness(units)
        home_cells = similarities.argmax(axis=1)
        sq_norms = np.square(self.pivots).sum(axis=1)
        pivot_distances = np.sqrt(
            np.maximum(
                sq_norms[home_cells, None]
                + sq_norms
                - 2 * self.pivots[home_cells] @ self.pivots.T,
                0,
            )
        )
        margins = similarities.max(axis=1, keepdims=True) - similarities
        return home_cells, margins <= pivot_distances * self.radius / 2


def _range_join(
    distinct_df: DataFrame, min_cosine: float, pivots: int | None
) -> DataFrame:
    """Materialize one row per tile and matched ``node``, with its degree (``links``) and local root (``other``)."""
    cells_bc = distinct_df.sparkSession.sparkContext.broadcast(
        VoronoiCells.draw(distinct_df, min_cosine, pivots)
    )

    def join_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _join_tile(tile, key[0].as_py(), cells_bc.value, min_cosine)

    with temporarily_materialize(
        _assign_cells(distinct_df, cells_bc), "cells"
    ) as assigned_df:
        tiles = _split_into_tiles(assigned_df).groupBy(
            "cell", "width", "host_part", "probe_part"
        )
        return materialize(
            tiles.applyInArrow(join_tile, "node bigint, other bigint, links bigint"),
            "pairs",
        )


def _assign_cells(
    distinct_df: DataFrame, cells_bc: Broadcast[VoronoiCells]
) -> DataFrame:
    """Add each vector's home cell (``home``) and the list of all its assigned cells (``visits``)."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["vector"].value_lengths().to_numpy()
            for width in np.unique(widths):
                for indices in _split_row_blocks(
                    np.flatnonzero(widths == width),
                    max(*cells_bc.value.pivots.shape, width),
                ):
                    block = batch.take(indices)
                    home_cells, mask = cells_bc.value.place(
                        _to_unit_vectors(block["vector"])
                    )
                    cell_ids = pa.ListArray.from_arrays(
                        np.append(0, mask.sum(axis=1).cumsum()), mask.nonzero()[1]
                    )
                    yield block.append_column(
                        "home", pa.array(home_cells)
                    ).append_column("visits", cell_ids)

    return distinct_df.mapInArrow(
        assign_batches,
        f"{distinct_df.schema.toDDL()}, home bigint, visits array<bigint>",
    )


def _split_into_tiles(assigned_df: DataFrame) -> DataFrame:
    """Split each cell into a grid of tiles, one per pair of host partition and probe partition.

    Hosts are the vectors whose home is the cell. Probes are all vectors assigned to it, including replicas.
    """
    members_df = assigned_df.withColumns(
        {"width": size("vector"), "cell": explode("visits")}
    ).drop("visits")
    is_home_cell = col("cell") == col("home")
    partition_counts_df = members_df.groupBy("cell", "width").agg(
        ceil(count_if(is_home_cell) * col("width") / TILE_VALUES).alias("host_parts"),
        ceil(F.count("*") * col("width") / TILE_VALUES).alias("probe_parts"),
    )
    grids_df = materialize(partition_counts_df.filter(col("host_parts") > 0), "tiles")

    def hash_partition(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def all_partitions(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    probe_tiles = transform(
        all_partitions("host_parts"),
        lambda part: struct_of(
            host_part=part, probe_part=hash_partition("probe_parts"), is_host=lit(False)
        ),
    )
    host_tiles = transform(
        all_partitions("probe_parts"),
        lambda part: struct_of(
            host_part=hash_partition("host_parts"), probe_part=part, is_host=lit(True)
        ),
    )
    tile_assignments = inline(
        when(is_home_cell, concat(probe_tiles, host_tiles)).otherwise(probe_tiles)
    )
    joined_df = lookup_join(members_df, grids_df, ["cell", "width"], "node", "inner")
    return joined_df.select(
        "cell", "width", "node", "copies", "home", "vector", tile_assignments
    )


def _join_tile(
    tile: pa.Table, cell: int, cells: VoronoiCells, min_cosine: float
) -> pa.Table:
    copy_counts, home_cells, is_host = (
        tile[name].to_numpy() for name in ("copies", "home", "is_host")
    )
    nodes, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    units = _to_unit_vectors(tile["vector"].combine_chunks())
    host_rows = np.flatnonzero(is_host)
    host_units = units[host_rows]
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))

    for home_cell in np.unique(home_cells[~is_host]):
        for probe_rows in _split_row_blocks(
            np.flatnonzero(~is_host & (home_cells == home_cell)), len(host_rows)
        ):
            matches = np.flatnonzero(units[probe_rows] @ host_units.T >= min_cosine)
            if not len(matches):
                continue
            probe_idx, host_idx = np.divmod(matches, len(host_rows))
            if home_cell == cell:
                owns_pair = (
                    node_idx[probe_rows][probe_idx] < node_idx[host_rows][host_idx]
                )
            else:
                probe_margin, host_margin = (
                    np.abs(
                        np.subtract(
                            *cells.nearness(vectors, np.array([home_cell, cell])).T
                        )
                    )[idx]
                    for vectors, idx in (
                        (units[probe_rows], probe_idx),
                        (host_units, host_idx),
                    )
                )
                owns_pair = (
                    probe_margin <= host_margin
                    if home_cell < cell
                    else probe_margin < host_margin
                )
            matched_probes = probe_rows[probe_idx[owns_pair]]
            matched_hosts = host_rows[host_idx[owns_pair]]
            np.add.at(degrees, node_idx[matched_probes], copy_counts[matched_hosts])
            np.add.at(degrees, node_idx[matched_hosts], copy_counts[matched_probes])
            roots = merge_roots(
                roots, node_idx[matched_probes], node_idx[matched_hosts]
            )
    return pa.table({"node": nodes, "other": nodes[roots], "links": degrees}).filter(
        degrees > 0
    )


def _split_row_blocks(rows: np.ndarray, num_columns: int) -> list[np.ndarray]:
    """Split row indices into blocks so that each block's matrix of ``num_columns`` columns fits in ``BLOCK_VALUES``."""
    block_size = max(BLOCK_VALUES // max(num_columns, 1), 1)
    return [
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    ]


def _to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    return _normalise_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first scaling by its largest absolute value to avoid overflow or underflow."""
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _quantize_vectors(units: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``width``, which never increases pairwise distances, then quantize them."""
    resized = np.zeros((len(units), width))
    resized[:, : units.shape[1]] = units[:, :width]
    return np.rint(resized / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
