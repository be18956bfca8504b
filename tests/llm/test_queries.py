"""Tests of the queries against their reference SQL, and end-to-end pipeline tests."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    brute_force_jaccard_groups,
    duplicate_word_positions,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_mixing import make_mix, redistributed_targets
from tests.llm.test_tokens import assert_packed
from tripgrid.llm import queries

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["near_duplicate_groups", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql)
        result_df = query(spark, corpus_dir).select(*expected.columns)
        assert sort_rows(result_df.collect()) == sort_rows(expected.fetchall())


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir, tmp_path):
    sample = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
        .filter("doc_id < 300")
        .collect()
    )
    edge_cases = [
        (2000 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicates = [
        sample[0],
        (None, *sample[1][1:]),
        (3000, f"{sample[2].text} more", None, None, 0),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*sample, *edge_cases, *duplicates], DOCUMENT_SCHEMA),
        "row score size key",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    chunks = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).collect()
    tables = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == docs.columns for table in tables)
    filtered, near_deduped, substring_deduped, mixed = (
        [(doc["doc_id"], doc["text"]) for doc in table.to_pylist()] for table in tables
    )

    assert len(filtered) > 295 and not {2000, 2001, 2002} & dict(filtered).keys()
    canonical_ids = {min_id for _, _, min_id, _ in brute_force_jaccard_groups(filtered)}
    assert sorted(doc_id for doc_id, _ in near_deduped) == sorted(canonical_ids)
    remaining_words = [
        (
            doc_id,
            [
                word
                for position, word in enumerate(split_words(text))
                if position not in removed
            ],
        )
        for (doc_id, text), removed in zip(
            near_deduped, duplicate_word_positions(near_deduped, 13)
        )
    ]
    assert sort_rows(
        (i, split_words(text)) for i, text in substring_deduped
    ) == sort_rows(r for r in remaining_words if r[1])

    sampled_words = Counter()
    for doc in tables[3].to_pylist():
        assert dict(substring_deduped)[doc["doc_id"]] == doc["text"]
        assert doc["n_chars"] == len(doc["text"])
        sampled_words[doc["source"]] += len(split_words(doc["text"]))
    # A source deviates from its target only because its last document is kept or dropped whole.
    for doc in (
        make_mix(spark.read.parquet(f"{tmp_path}/out/substring_dedup"))
        .documents()
        .collect()
    ):
        sampled_size = len(split_words(doc.text))
        full_size = len(split_words(dict(substring_deduped)[doc.doc_id]))
        sampled_words[doc.source] += sampled_size - (
            full_size if 2 * sampled_size >= full_size else 0
        )
    _, targets = redistributed_targets(
        [(0, d["text"], d["source"]) for d in tables[2].to_pylist()]
    )
    assert sampled_words == pytest.approx(targets, abs=0.5)
    assert_packed(chunks, mixed, 4096)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
