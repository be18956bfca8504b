"""Tests for nearest-neighbour search and embedding deduplication against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    INVALID_VECTORS,
    VECTOR_SCHEMA,
    create_df,
    sort_rows,
    min_component_ids,
    with_conflicting_columns,
)
from tripgrid.llm import embedding_dedup, queries
from tripgrid.llm.embedding_dedup import deduplicate_embeddings
from tripgrid.llm.kernels.cells import Cells, Division
from tripgrid.llm.kernels.hamming import Codebook, MultiIndex
from tripgrid.llm.nearest_neighbours import nearest_neighbours
from tripgrid.llm.vectors import l2_normalize

CONFLICTING_COLUMNS = (
    "id vector rank score query_id block batch digest node cell kept n_links"
)


def create_embeddings_df(spark, matrix):
    return create_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)


def compute_recall(result_df, matrix, k=20):
    """Return mean recall@k, asserting that the scores and their ranking are correct."""
    hits = []
    for query_id, rows in result_df.toPandas().sort_values("rank").groupby("query_id"):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        ground_truth = [
            row for row in np.argsort(-scores, kind="stable") if row != query_id
        ][:k]
        assert rows["rank"].tolist() == list(range(1, k + 1))
        assert rows.score.tolist() == scores[rows.vec_id].tolist()
        assert rows.vec_id.tolist() == sorted(
            set(rows.vec_id), key=lambda row: (-scores[row], row)
        )
        hits.append(len(set(ground_truth) & set(rows.vec_id)))
    assert len(hits) == len(matrix[::20])
    return np.mean(hits) / k


def test_recall_on_sample_embeddings(spark, larger_corpus_dir):
    table = pq.read_table(f"{larger_corpus_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(queries.embedding_neighbours(spark, larger_corpus_dir), matrix)
        >= 0.93
    )


@pytest.mark.parametrize("width", [6, 200])
def test_recall_across_blocks_with_clusters_duplicates_and_varying_norms(spark, width):
    rng = np.random.default_rng(width)
    matrix = rng.normal(size=(8, width))[rng.integers(8, size=1500)]
    matrix += rng.normal(size=(1500, width))
    matrix *= rng.uniform(0.3, 3, (1500, 1))
    matrix[::3] = matrix[0]
    matrix = matrix.astype(np.float32).astype(float)
    embeddings_df = create_embeddings_df(spark, matrix)
    result_df = nearest_neighbours(
        embeddings_df.where("vec_id % 20 = 0"),
        embeddings_df,
        20,
        block_numbers=600 * width,
    )
    assert compute_recall(result_df, matrix) >= 0.93


def test_search_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (2, [2, 5]),
        (1, [2]),
        (3, [-1, 0, 9]),
        (None, [7, 7]),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(spark, [*valid_rows, *enumerate(INVALID_VECTORS, 4)], VECTOR_SCHEMA),
        CONFLICTING_COLUMNS,
    )
    result_df = nearest_neighbours(
        embeddings_df.where("vec_id = 0 OR vec_id > 3"), embeddings_df, k=20
    )
    assert sort_rows(result_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


def test_multi_index_probe_finds_all_codes_within_hamming_radius():
    unit_vectors = l2_normalize(np.random.default_rng(0).normal(size=(3000, 10)))
    codebook = Codebook.fit(unit_vectors, 48, k=5, recall=0.9)
    index = MultiIndex(unit_vectors, codebook)
    codes = codebook.encode(unit_vectors)
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    candidates = set()
    for radius in range(49):
        candidates |= set(index.probe(codes[0], radius))
        assert candidates >= set(np.flatnonzero(distances <= radius))
        assert radius > 5 or len(candidates) < 600


def make_vectors_with_duplicates():
    """Build random vectors, pairs around the threshold, exact duplicates and a dense cluster."""
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(900, 32)))
    perturbed = base_vectors[:400] + l2_normalize(
        rng.normal(size=(400, 32))
    ) * rng.uniform(0.1, 0.6, (400, 1))
    dense_cluster = base_vectors[-1] + 0.02 * rng.normal(size=(700, 32))
    matrix = rng.permutation(
        np.vstack((base_vectors, 3 * perturbed, dense_cluster, base_vectors[[5] * 30]))
    )
    return matrix.astype(np.float32).astype(float)


def brute_force_groups(matrix):
    unit_vectors = l2_normalize(matrix)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    np.fill_diagonal(adjacency, False)
    edges = [(a, b) for a, row in enumerate(adjacency) for b in np.flatnonzero(row)[:3]]
    return adjacency.sum(axis=1), np.array(min_component_ids(range(len(matrix)), edges))


def test_single_cell_with_multiple_blocks_matches_brute_force(spark, as_if_huge):
    matrix = make_vectors_with_duplicates()
    result_df = deduplicate_embeddings(
        create_embeddings_df(spark, matrix), n_cells=1, block_size=500
    )
    n_links, components = brute_force_groups(matrix)
    ids = np.arange(len(matrix))
    expected = zip(
        *(column.tolist() for column in (ids, n_links, components, ids == components))
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    ("sample_size", "block_size", "n_levels"), [(100_000, 300, 1), (160, 150, 2)]
)
def test_cell_partitioning_has_high_recall_and_no_duplicate_or_false_links(
    spark, sample_size, block_size, n_levels
):
    matrix = make_vectors_with_duplicates()
    assert (
        Division.plan(len(matrix), None, sample_size, block_size).n_levels == n_levels
    )
    embeddings_df = create_embeddings_df(spark, matrix)
    result_df = deduplicate_embeddings(
        embeddings_df, sample_size=sample_size, block_size=block_size
    )
    result_df = result_df.toPandas().sort_values("vec_id")
    n_links, components = brute_force_groups(matrix)
    assert (result_df.n_links <= n_links).all()
    assert (result_df.n_links == n_links)[n_links == 1].mean() >= 0.97
    assert (result_df.n_links == n_links)[n_links > 100].all()
    assert (components[result_df.component_id] == components).all()


@pytest.mark.parametrize("n_vectors", [10**power for power in range(3, 13)])
def test_cell_count_scales_with_vector_count(n_vectors):
    plan = Division.plan(n_vectors, None, sample_size=100_000, block_size=4096)
    assert n_vectors / plan.n_cells**plan.n_levels <= 4096
    assert 16 * plan.n_cells <= plan.sample_size <= 100_000


def test_cells_fit_on_small_sample_meet_target_recall_on_held_out_pairs():
    rng = np.random.default_rng(1)
    sample, anchors, orthogonal = l2_normalize(rng.normal(size=(3 * 8000, 64))).reshape(
        3, 8000, 64
    )
    orthogonal = l2_normalize(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    cells = Cells.fit(sample, n_cells=500, threshold=0.9, recall=0.99)
    anchor_cells = cells.homes(anchors)
    neighbour_cells = cells.homes(0.9 * anchors + np.sqrt(0.19) * orthogonal)
    assert (anchor_cells[:, :, None] == neighbour_cells[:, None]).any(
        axis=(1, 2)
    ).mean() >= 0.985


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    dense_cluster = 1 + 0.01 * np.random.default_rng(0).normal(size=(6000, 16))
    monkeypatch.setattr(embedding_dedup, "close_pairs", None)
    result_df = deduplicate_embeddings(
        create_embeddings_df(spark, dense_cluster)
    ).select("n_links", "component_id")
    assert sort_rows(result_df.distinct().collect()) == [(5999, 0)]


def test_dedup_handles_edge_cases_and_similarity_at_threshold(spark):
    valid_rows = [(1, [3, 1]), (2, [3, 0, 1]), (3, [0, 5]), (3, [0, 5]), (None, [0, 1])]
    invalid_rows = list(enumerate(2 * INVALID_VECTORS, 10))
    result_df = deduplicate_embeddings(
        with_conflicting_columns(
            create_df(spark, valid_rows + invalid_rows, VECTOR_SCHEMA),
            CONFLICTING_COLUMNS,
        )
    )
    expected_linked = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *[(3, 2, 3, True)] * 2,
        (None, 2, 3, False),
    ]
    assert sort_rows(result_df.collect()) == sort_rows(
        expected_linked + [(n, 0, n, True) for n, _ in invalid_rows]
    )


def test_empty_inputs_return_no_rows(spark):
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    single_row_df = create_df(spark, [(0, [1.0])], VECTOR_SCHEMA)
    assert deduplicate_embeddings(empty_df).collect() == []
    for query_df, corpus_df in (
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(query_df, corpus_df, k=3).collect() == []
