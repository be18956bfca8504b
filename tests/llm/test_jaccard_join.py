"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_skewed_corpus,
    create_df,
    sort_rows,
    brute_force_jaccard_groups,
    random_words,
    make_dedup_corpus,
    with_conflicting_columns,
)
from tripgrid.llm import jaccard_join as module
from tripgrid.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tripgrid.llm.kernels.prefix_join import PrefixJoinTile

CONFLICTING_COLUMNS = (
    "id digest node size weight shard n_shingles component_id key row leads repeat_no"
)


def test_components_and_link_counts_match_brute_force(spark):
    rows = make_dedup_corpus(1)
    result = jaccard_join(
        with_conflicting_columns(create_df(spark, rows), CONFLICTING_COLUMNS)
    )
    assert sort_rows(result.collect()) == sort_rows(brute_force_jaccard_groups(rows))


def test_matches_brute_force_with_many_shards_and_small_blocks(spark, many_shards):
    rows = make_dedup_corpus(2)
    result = jaccard_join(
        create_df(spark, rows), shingle_words=3, threshold=0.7, block_size=8
    )
    assert sort_rows(result.collect()) == sort_rows(
        brute_force_jaccard_groups(rows, 3, Fraction(7, 10))
    )


def test_duplicate_rows_are_counted_without_shard_skew(spark, fullest_shard):
    rows = make_skewed_corpus()
    assert sort_rows(jaccard_join(create_df(spark, rows)).collect()) == sort_rows(
        brute_force_jaccard_groups(rows)
    )
    assert fullest_shard() < 150


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(0)
    short = [f"s{n}" for n in range(14)]
    long = random_words(rng, 60_000)
    texts = [
        short,
        short[:12],
        short[3:],
        long,
        long[:-100],
        long[:45_000] + random_words(rng, 15_000),
    ]
    result = jaccard_join(create_df(spark, enumerate(map(" ".join, texts)))).orderBy(
        "doc_id"
    )
    assert [row.component_id for row in result.collect()] == [0, 0, 2, 3, 3, 5]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = make_dedup_corpus(3)
    docs = with_conflicting_columns(create_df(spark, rows), CONFLICTING_COLUMNS)
    deduplicated = drop_near_duplicates(docs, block_size=8)
    reference = list(zip(rows, brute_force_jaccard_groups(rows)))
    blank_rows = [row for row, (_, size, _, _) in reference if size == 0]
    representatives = {
        row
        for row, (doc_id, size, component_id, _) in reference
        if size and doc_id == component_id
    }
    assert deduplicated.columns == docs.columns
    assert sort_rows(deduplicated.select("doc_id", "text").collect()) == sort_rows(
        [*blank_rows, *representatives]
    )


def test_near_duplicate_cluster_is_linked_without_pairwise_comparison(
    spark, monkeypatch
):
    words = random_words(random.Random(0), 200)
    visit_counts = []
    original_join_tiles = module._join_tiles

    def spy_join_tiles(sets, visits, threshold):
        visit_counts.append(visits.count())
        return original_join_tiles(sets, visits, threshold)

    monkeypatch.setattr(module, "_join_tiles", spy_join_tiles)
    rows = [(n, " ".join([*words, f"page{n}"])) for n in range(3000)]
    result = (
        jaccard_join(create_df(spark, rows))
        .select("component_id", "n_links")
        .distinct()
    )
    assert sort_rows(result.collect()) == [(0, 2999)]
    assert visit_counts == [0]


@pytest.mark.parametrize("operator", [jaccard_join, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_df(spark, [])).collect() == []


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 12), min_size=1), st.integers(0, 1)),
        min_size=1,
    ),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_join_tile_returns_each_matching_pair_exactly_once(sets, threshold):
    sizes = np.array([len(shared) + n_unique for shared, n_unique in sets])
    shingles = pa.chunked_array([[sorted(shared) for shared, _ in sets]])
    all_rows_mask = np.ones(len(sets), bool)
    expected = [
        [a, b]
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a][0] & sets[b][0]))
        >= threshold * int(sizes[[a, b]].sum() - overlap)
    ]
    assert (
        sorted(
            PrefixJoinTile(shingles, sizes, threshold)
            .links(all_rows_mask, all_rows_mask)
            .T.tolist()
        )
        == expected
    )
