"""Tests for source mixing: per-source targets, the schedule and the output documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import settings
from tripgrid.llm.frames import replicate_rows
from tripgrid.llm.mixing import Mix, cycling_weights

SOURCE_TEXT_SCHEMA = "doc_id bigint, text string, source string"
CONFLICTING_COLUMNS = (
    "size weight target taken document row copy epoch slot block place others"
)


def make_imbalanced_corpus():
    """Build a corpus with large, undersized (for their weight), zero-word and null sources."""
    rng = random.Random(0)
    sources = (
        ["big"] * 200 + ["Zed"] * 60 + ["a"] * 3 + ["é"] * 14 + ["z"] * 40 + [None] * 50
    )
    rows = [
        (n, " ".join(random_words(rng, rng.randrange(1, 90))), s)
        for n, s in enumerate(sources)
    ]
    rows += [(500 + n, text, "big") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        (600, " ", "mute"),
        (601, "long\n" * 3000, "z"),
        (None, "no id", "a"),
        rows[261],
    ]


def redistributed_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights, targets = {
        source: n % 3 + 1 for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(uncapped_weights.values())
        capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped_weights.items()
            if weight * scale > 3 * sizes[s]
        }
        if not capped:
            return sizes, targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        targets |= capped
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped
        }


def make_mix(docs, **options):
    return Mix(docs, cycling_weights(docs, (1, 2, 3)), **options)


@pytest.fixture(scope="module")
def mix(spark):
    return make_mix(
        with_conflicting_columns(
            create_df(spark, make_imbalanced_corpus(), SOURCE_TEXT_SCHEMA),
            CONFLICTING_COLUMNS,
        ),
        block_words=16,
    )


def test_each_source_meets_its_redistributed_target(mix):
    rows = make_imbalanced_corpus()
    (sizes, targets), source_by_doc_id = redistributed_targets(rows), {
        row[0]: row[2] for row in rows
    }
    usage = mix.usage().collect()
    sampled_words = Counter()
    assert sort_rows(row[:2] for row in usage) == sort_rows(
        (i, len(split_words(t))) for i, t, _ in rows
    )
    for row in usage:
        source = source_by_doc_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 3 * row["size"]
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_schedule_interleaves_sources_proportionally(mix):
    words_per_slot, source_by_slot = Counter(), {}
    for chunk in mix.schedule().orderBy("slot", "offset").collect():
        assert chunk.offset == words_per_slot[chunk.slot]
        assert source_by_slot.setdefault(chunk.slot, chunk.source) == chunk.source
        words_per_slot[chunk.slot] += chunk.n_words
    assert list(words_per_slot) == list(range(len(words_per_slot)))
    assert sum(n_words != 16 for n_words in words_per_slot.values()) <= 6

    totals = Counter(source_by_slot.values())
    running_counts = Counter()
    for slot, source in source_by_slot.items():
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - (slot + 1) * n / len(words_per_slot)) < 5
            for s, n in totals.items()
        )


def test_mixed_documents_match_usage_and_schedule_order(mix):
    texts = {doc_id: text for doc_id, text, _ in make_imbalanced_corpus()}
    documents = mix.documents().collect()
    output_words = Counter()
    sampled_words = Counter()
    for row in documents:
        assert texts[row.doc_id].startswith(row.text) and row["size"] == "extra"
        output_words[row.doc_id] += len(split_words(row.text))
    for row in mix.usage().collect():
        sampled_words[row.doc_id] += row.taken
    assert output_words == sampled_words
    first_chunks = (
        mix.schedule().where("first_word = 0").orderBy("slot", "offset").collect()
    )
    assert [row.doc_id for row in documents] == [row.doc_id for row in first_chunks]


def test_mixing_stage_rounds_targets_to_whole_documents(spark):
    rows = [(n, " ".join([f"w{n}"] * 10), "xy"[n % 2]) for n in range(10)]
    mixed = corpus_pipeline.mix_sources(
        spark, create_df(spark, rows, SOURCE_TEXT_SCHEMA), ""
    ).collect()
    assert set(map(tuple, mixed)) <= set(rows)
    # The targets are 33 and 67 words.
    assert Counter(row.source for row in mixed) == {"x": 3, "y": 7}


def test_schedule_is_independent_of_partitioning(spark, mix, as_if_huge):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        repartitioned_mix = make_mix(
            create_df(
                spark, make_imbalanced_corpus()[::-1], SOURCE_TEXT_SCHEMA
            ).repartition(5),
            block_words=16,
        )
    assert sort_rows(repartitioned_mix.schedule().collect()) == sort_rows(
        mix.schedule().collect()
    )


def test_replicate_rows_spreads_hot_row_across_partitions(spark):
    counts_df = create_df(
        spark, [("rare", 2), ("hot", 100_000)], "name string, n_copies bigint"
    )
    copies = (
        replicate_rows(counts_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    copy_numbers = {
        name: sorted(group["copy"]) for name, group in copies.groupby("name")
    }
    assert copy_numbers == {"rare": [1, 2], "hot": list(range(1, 100_001))}
    assert copies.task.value_counts().max() < 35_000


def test_caps_budget_at_max_epochs_and_skips_unweighted_source(spark):
    docs = create_df(spark, [(1, "a b", "x"), (2, "c d e", "y")], SOURCE_TEXT_SCHEMA)
    weights = create_df(spark, [("x", 0.5)], "source string, weight double")
    usage = Mix(docs, weights, budget=10, max_epochs=2).usage()
    assert sort_rows(usage.collect()) == [(1, 2, 2, 4.0, 4), (2, 3, 3, 0.0, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_produces_empty_mix(spark, rows):
    mix = make_mix(create_df(spark, rows, SOURCE_TEXT_SCHEMA))
    assert sort_rows(mix.usage().collect()) == [(1, 0, 0, 0.0, 0)] * len(rows)
    assert mix.documents().collect() == []
