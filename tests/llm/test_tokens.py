"""Tests for token counting and sequence packing against the reference tokenizer libraries."""

import json
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    with_conflicting_columns,
)
from tripgrid.llm import packing, queries
from tripgrid.llm.frames import running_total
from tripgrid.llm.kernels.pretokens import CachingEncoder
from tripgrid.llm.packing import assemble_sequences, pack_documents
from tripgrid.llm.packing_plan import best_fit, plan_packing
from tripgrid.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from tripgrid.llm.token_counts import count_tokens, read_tokenizer

SENTENCEPIECE_TOKENIZER = "piece_bpe_32k.model"
FRAGMENTS = [
    *("▁", "Á", "\0", "\ufffd", "<s>", " " * 19),
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u200b\u0301.,;:!?'<|>-a1sßàΣİ漢😀",
    *(
        " ",
        "\n",
        "'s",
        "'ll",
        "The",
        "word",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (None, "no id. " * 9),
    (50, "long text. " * 5000),
]


@cache
def library(name):
    if name == SENTENCEPIECE_TOKENIZER:
        return SentencePieceProcessor(model_proto=read_tokenizer(name))
    return Tokenizer.from_str(read_tokenizer(name))


@cache
def forgetful_encoder(name):
    encoder = CachingEncoder(read_tokenizer(name), keeps_ids=True, cache_tokens=300)
    encoder.set_table(pa.array([" The", ".", "\n", " a"]))
    return encoder


def reference_token_ids(text, name):
    if name == SENTENCEPIECE_TOKENIZER:
        return library(name).encode(text or "")
    return library(name).encode(text or "", add_special_tokens=False).ids


def n_sequences(patterns):
    return sum(pattern.n_sequences for pattern in patterns)


def load_sample_rows(corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER, SENTENCEPIECE_TOKENIZER]
)
@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_caching_encoder_matches_reference_ids(name, texts):
    ids, offsets = forgetful_encoder(name).encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(text, name) for text in texts]


def test_rejects_unsupported_tokenizers():
    definition = json.loads(read_tokenizer(COUNTING_TOKENIZER))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="unsupported"):
        CachingEncoder(json.dumps(definition))
    with pytest.raises(ValueError, match="unsupported"):
        read_tokenizer("byte_bpe_50k.tiktoken")


def test_sentencepiece_counts_match_reference(spark, corpus_dir):
    rows = load_sample_rows(corpus_dir) + EDGE_CASE_ROWS
    counts_df = count_tokens(
        create_df(spark, rows), read_tokenizer(SENTENCEPIECE_TOKENIZER), table_size=500
    )
    expected = [
        (doc_id, len(reference_token_ids(text, SENTENCEPIECE_TOKENIZER)))
        for doc_id, text in rows
    ]
    assert sort_rows(counts_df.select("doc_id", "n_tokens").collect()) == sort_rows(
        expected
    )


def test_sample_token_counts_match_reference_without_shuffle(spark, corpus_dir):
    counts_df = queries.document_token_counts(spark, corpus_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            n := len(reference_token_ids(text, COUNTING_TOKENIZER)),
            n > 512,
        )
        for doc_id, text in load_sample_rows(corpus_dir)
    ]
    assert sort_rows(counts_df.collect()) == sort_rows(expected)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_count_tokens_handles_edge_cases(spark, rows):
    docs = with_conflicting_columns(create_df(spark, rows), "n_tokens n")
    counts_df = count_tokens(docs, read_tokenizer(COUNTING_TOKENIZER), table_size=3)
    expected = [
        (doc_id, len(reference_token_ids(text, COUNTING_TOKENIZER)))
        for doc_id, text in rows
    ]
    assert counts_df.columns == docs.columns
    assert sort_rows(counts_df.select("doc_id", "n_tokens").collect()) == sort_rows(
        expected
    )


def expected_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(text, PACKING_TOKENIZER), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)


def assert_packed(chunks, rows, capacity):
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(
        expected_chunks(rows, capacity)
    )
    sequence_lengths = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths.get(chunk.sequence_id, 0)
        sequence_lengths[chunk.sequence_id] = chunk.offset + chunk.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values(), default=0) <= capacity
    assert len(sequence_lengths) <= -(-sum(sequence_lengths.values()) // capacity) + 1


def test_sample_packing_is_within_one_sequence_of_optimal(spark, corpus_dir):
    chunks = queries.packed_sequences(spark, corpus_dir).collect()
    assert_packed(chunks, load_sample_rows(corpus_dir), 4096)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_round_trip_through_packing(spark, as_if_huge, rows):
    docs = with_conflicting_columns(
        create_df(spark, rows), "piece length offset before slice_no ids sequence_id"
    )
    packed_df = pack_documents(
        docs, read_tokenizer(PACKING_TOKENIZER), 32, end_id=1, with_ids=True
    )
    chunks = packed_df.collect()
    assert_packed(chunks, rows, 32)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for chunk in chunks:
        assert sequences[chunk.sequence_id][chunk.offset :][: chunk.length] == chunk.ids
        assert zlib.crc32(np.array(chunk.ids, "<u4")) == chunk.ids_crc32


def test_packs_duplicate_rows_without_task_skew(spark, monkeypatch):
    slice_sizes = []

    def running_total_spy(sliced_df, *args, **kwargs):
        slice_sizes.extend(
            size for _, size in sliced_df.groupBy("slice_no").count().collect()
        )
        return running_total(sliced_df, *args, **kwargs)

    monkeypatch.setattr(packing, "running_total", running_total_spy)
    rows = [*EDGE_CASE_ROWS, *[(None, "one")] * 9000]
    tokenizer = read_tokenizer(PACKING_TOKENIZER)
    packed_df = pack_documents(
        create_df(spark, rows), tokenizer, 32, end_id=1, with_ids=True
    )
    assert_packed(packed_df.collect(), rows, 32)
    assert max(slice_sizes) < 2000


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.sampled_from([0, 1, 2, 7, 10**9]), min_size=1, max_size=30),
    st.integers(1, 9),
)
def test_packing_plan_covers_length_histogram_exactly(counts, n_classes):
    histogram = np.array([0, *counts])
    packed_counts = np.zeros_like(histogram)
    for pattern in plan_packing(histogram, n_classes):
        assert (
            0
            <= pattern.room
            == len(counts) - sum(n * count for n, count in pattern.content)
        )
        for length, count in pattern.content:
            packed_counts[length] += count * pattern.n_sequences
    assert packed_counts.tolist() == histogram.tolist()


def test_packing_plan_is_optimal_on_best_fit_worst_case():
    histogram = np.zeros(4097, np.int64)
    histogram[[2052, 1032, 1028, 1016]] = 6000, 6000, 6000, 12_000
    assert n_sequences(best_fit([], histogram)) == 11_000
    assert n_sequences(plan_packing(histogram)) == 9000
