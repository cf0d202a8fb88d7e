import numpy as np
import pytest

from cloud_estate.llm import queries
from cloud_estate.llm.definitions import NEAR_DUPLICATE_EMBEDDINGS
from cloud_estate.llm.range_join import CELL_VECTORS, Pivots, cosine_components
from cloud_estate.session import configured
from tests.llm.support import (
    find_connected_components,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_rows


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_dataframe(spark, "vec_id long, embedding array<float>", *rows)
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("length", "min_cosine", "cell_vectors"),
    [(3, 0.99, 25), (6, 0.95, 4096), (48, 0.95, 60)],
)
def test_degrees_and_components_match_brute_force(
    spark, length, min_cosine, cell_vectors
):
    rng = np.random.default_rng(length)
    random_vectors = normalize_vectors(rng.normal(size=(500, length)))
    noise_scales = [0, 0.05, 0.15, 0.22, 0.3]
    clusters = [
        centre + scale * normalize_vectors(rng.normal(size=(120, length)))
        for centre, scale in zip(random_vectors, noise_scales)
    ]
    vectors = rng.permutation(
        np.concatenate([random_vectors, 3 * random_vectors[:20], *clusters])
    ).astype(np.float32)

    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    with configured(spark, {CELL_VECTORS.key: str(cell_vectors)}):
        actual = collect_sorted_rows(
            cosine_components(
                embeddings(spark, enumerate(vectors.tolist())), min_cosine
            )
        )
    assert actual == [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


def test_dense_cluster_around_pivot_needs_no_probes():
    rng = np.random.default_rng(1)
    centres = normalize_vectors(rng.normal(size=(10, 64)))
    cluster = normalize_vectors(
        centres[0] + 0.07 * normalize_vectors(rng.normal(size=(1000, 64)))
    )
    pivots = Pivots.choose(np.concatenate([cluster[:20], centres]), 10, radius=0.316)
    zones, probes = pivots.place(cluster)
    assert len(pivots.vectors) == 10
    assert set(zones) == {1} and len(probes.values) == 0


def test_invalid_vectors_form_singleton_components(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [(20, [1.0, 0.0]), (20, [1.0, 0.0]), (21, [3e38, 1e37]), (22, [1e-44, 0.0])]
    rows += [(None, [1.0, 0.0]), (30, [1.0, 0.0, 0.0]), (31, [2.0, 0.0, 0.1])]
    assert collect_sorted_rows(cosine_components(embeddings(spark, rows))) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cosine_components(embeddings(spark, [])).count() == 0


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    expected = fetch_sql_rows(sample_dir, "embeddings", NEAR_DUPLICATE_EMBEDDINGS)
    assert (
        collect_sorted_rows(queries.near_duplicate_embeddings(spark, sample_dir))
        == expected
    )
