"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from tests.llm.corpus import (
    make_skewed_corpus,
    create_df,
    sort_rows,
    random_words,
    duplicate_word_positions,
    make_dedup_corpus,
    with_conflicting_columns,
    split_words,
)
from tripgrid.llm.substring_dedup import find_repeats, remove_repeats


def assert_equals_brute_force(result_df, rows, width):
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(removed),
            sorted(removed),
            [
                word
                for position, word in enumerate(split_words(text))
                if position not in removed
            ],
        )
        for (doc_id, text), removed in zip(rows, duplicate_word_positions(rows, width))
    ]
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            [
                span.start + offset
                for span in row.repeats
                for offset in range(span.n_words)
            ],
            split_words(row.kept_text),
        )
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_removed_words_match_brute_force(spark):
    rows = make_dedup_corpus(1)
    docs = with_conflicting_columns(
        create_df(spark, rows), "id row shard n_words kept_text repeats"
    )
    result_df = find_repeats(docs)
    assert result_df.columns == [*docs.columns, "n_removed"]
    assert_equals_brute_force(result_df, rows, 13)


@pytest.mark.parametrize("width", [1, 8])
def test_matches_brute_force_across_shards_and_window_sizes(spark, many_shards, width):
    rows = make_dedup_corpus(width)
    assert_equals_brute_force(find_repeats(create_df(spark, rows), width), rows, width)


def test_deduplicates_hot_row_without_shard_skew(spark, fullest_shard):
    rows = make_skewed_corpus()
    assert_equals_brute_force(find_repeats(create_df(spark, rows)), rows, 13)
    assert fullest_shard() < 150


def test_min_repeat_length_is_exact_at_every_alignment(spark):
    rng = random.Random(0)
    source = random_words(rng, 50_000, n_kinds=10**9)
    starts = range(len(source) - 13, len(source) - 600, -20)
    passages = [source[start : start + 12 + i % 2] for i, start in enumerate(starts)]
    texts = [
        source,
        *(
            random_words(rng, n // 2) + passage + ["end"]
            for n, passage in enumerate(passages)
        ),
    ]
    result_df = find_repeats(create_df(spark, enumerate(map(" ".join, texts)))).orderBy(
        "doc_id"
    )
    assert [row.n_removed for row in result_df.collect()] == [0, *[0, 13] * 15]


def test_remove_repeats_preserves_whitespace_and_drops_emptied_rows(spark):
    rows = [
        (1, "a b c"),
        (2, " Tïtle\n\na  b c\tafter\n"),
        (3, "a b c then"),
        (4, "first\na b c\n"),
        (5, " a b c "),
        (6, None),
        (7, "  "),
    ]
    assert sort_rows(remove_repeats(create_df(spark, rows), min_words=3).collect()) == [
        (1, "a b c"),
        (2, " Tïtle\n\nafter\n"),
        (3, "then"),
        (4, "first\n"),
        (6, None),
        (7, "  "),
    ]


def test_all_passes_share_a_single_file_scan(spark, corpus_dir):
    result_df = find_repeats(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ).select("n_removed")
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "")]])
def test_input_without_words_is_unchanged(spark, rows):
    assert sort_rows(remove_repeats(create_df(spark, rows)).collect()) == rows
