import math

import numpy as np
import pytest

from flyby.llm import embedding_dedup, queries
from flyby.operators.frames import create_local_table
from tests.compare import assert_same_rows, read_rows
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_embedding_dedup(
    ids: list[int], vectors: np.ndarray, min_cosine: float
) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
    component_ids = reference_connected_components(
        ids, ((ids[i], ids[j]) for i, j in np.argwhere(np.triu(adjacency)))
    )
    return [
        (
            vec_id,
            int(num_matches) - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id, num_matches in zip(ids, adjacency.sum(axis=1))
    ]


def test_sample_vectors_match_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings")
    expected = reference_embedding_dedup(
        [row["vec_id"] for row in rows],
        np.array([row["embedding"] for row in rows]),
        0.95,
    )
    assert_same_rows(queries.embedding_near_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("width", "min_cosine", "pivots"), [(3, 0.997, 60), (7, 0.95, 25)]
)
def test_pairs_across_cells_and_tiles_are_counted_once(
    spark, large_plan, monkeypatch, width, min_cosine, pivots
):
    monkeypatch.setattr(embedding_dedup, "TILE_VALUES", 40 * width)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VALUES", 500)
    rng = np.random.default_rng(width)
    random_vectors = rng.normal(size=(900, width))
    # Add a dense cluster, exact duplicates, scaled copies, and lattice points with tied distances to the pivots.
    vectors = np.vstack(
        [
            random_vectors,
            random_vectors[0] + rng.normal(size=(300, width)) / 20,
            np.tile(random_vectors[1], (600, 1)),
            random_vectors[:40] * 4,
            rng.choice([-1.0, 1.0, 2.0], size=(200, width)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = create_local_table(spark, zip(ids, vectors.tolist()), SCHEMA)
    result_df = embedding_dedup.find_near_duplicates(
        embeddings_df, min_cosine=min_cosine, pivots=pivots
    )
    assert_same_rows(result_df, reference_embedding_dedup(ids, vectors, min_cosine))


def test_only_vectors_near_boundary_are_replicated_to_other_cells():
    angles = np.radians([0, 30, 40, 50, 90])
    cells = embedding_dedup.VoronoiCells(np.eye(2), radius=math.sqrt(2 - 2 * 0.95))
    primary_cells, cell_mask = cells.place(
        np.column_stack([np.cos(angles), np.sin(angles)])
    )
    assert primary_cells.tolist() == [0, 0, 0, 1, 1] and cell_mask.sum(
        axis=1
    ).tolist() == [1, 1, 2, 2, 1]


def test_handles_invalid_vectors_mixed_dimensions_extreme_values_and_duplicate_rows(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    rows_2d = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1.0]),
        (None, [1e-320, -0.0]),
    ]
    rows_3d = [(30, [1.0, 0.0, 0.0]), (31, [1.0, 0.0, 0.1]), (32, [1.0, 0.0, 9.0])]
    embeddings_df = with_conflicting_columns(
        create_local_table(
            spark, [*enumerate(invalid_vectors), *rows_2d, *rows_3d], SCHEMA
        )
    )
    expected = [(i, 0, i, True) for i in range(len(invalid_vectors))] + [
        (vec_id, 3, 20, vec_id == 20) for vec_id, _ in rows_2d
    ]
    expected += [(30, 1, 30, True), (31, 1, 30, False), (32, 0, 32, True)]
    assert_same_rows(
        embedding_dedup.find_near_duplicates(embeddings_df, pivots=5), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_dedup.find_near_duplicates(
            create_local_table(spark, [], SCHEMA)
        ).collect()
        == []
    )
