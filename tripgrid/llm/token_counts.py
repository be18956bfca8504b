"""Map-side token counting with a two-tier pre-token lookup.

Each task first summarizes its most frequent pre-tokens in one row of bounded size. The most
frequent across the corpus are encoded once, and their hashes and lengths are broadcast. Workers
encode and cache the rest on demand. Nothing is ever shuffled by pre-token.
"""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tripgrid.kernels.ragged import text_slices, to_lists
from tripgrid.llm.frames import CachedBroadcast, text_column
from tripgrid.llm.kernels.pretokens import TokenizerDefinition, CachingEncoder
from tripgrid.runtime import checkpoint_and_count, configure_arrow_batch_size

SLICE_BYTES = 3 * 2**20
_LONGEST_TABLE_ENTRY = 48
_SUMMARY_SCHEMA = "top array<struct<text: string, n: bigint>>"
_SUMMARIES_PER_TASK = 64


def read_tokenizer(file_name: str, directory: str | None = None) -> TokenizerDefinition:
    """Read a tokenizer from a ``tokenizers`` file (.json) or a SentencePiece model (.model).

    The file is only read on the driver.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"]) / file_name
    if path.suffix not in (".json", ".model"):
        raise ValueError(
            f"{file_name} is of an unsupported kind: give a .json or .model file"
        )
    return (
        path.read_bytes()
        if path.suffix == ".model"
        else path.read_text(encoding="utf-8")
    )


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerDefinition, table_size: int = 2**16
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in ``text`` with no special tokens added.

    ``tokenizer`` is a definition from ``read_tokenizer``. The broadcast table holds at most
    ``table_size`` pre-tokens, at about 28 bytes each. It is only an optimization: counts match the
    tokenizer library's regardless of the table's contents.

    Null and empty texts have zero tokens, and long texts are not truncated. All rows, including
    duplicates, are preserved with their other columns. An existing ``n_tokens`` is replaced.
    """
    configure_arrow_batch_size(docs.sparkSession)
    encoder = CachingEncoder(tokenizer)
    encoder.set_table(_frequent_pretokens(docs, encoder, table_size))
    encoder_bc = CachedBroadcast(docs.sparkSession, encoder)

    @arrow_udf("bigint")
    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        counts = map(encoder_bc.get().count, text_slices(texts, SLICE_BYTES))
        return pa.array(np.concatenate(list(counts)))

    return docs.withColumn("n_tokens", count_batch_tokens(text_column()))


def _frequent_pretokens(
    docs: DataFrame, encoder: CachingEncoder, top_k: int
) -> pa.Array:
    """Find the corpus's heavy-hitter pre-tokens by tree aggregation of per-partition summaries."""

    def count_pretokens(texts: pa.Array) -> pa.StructArray:
        pretokens = encoder.vocabulary.split(texts).texts().cast(pa.string())
        counts = pc.value_counts(pretokens)
        return counts.filter(
            pc.less_equal(pc.binary_length(counts.field(0)), _LONGEST_TABLE_ENTRY)
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            texts
            for batch in batches
            for texts in text_slices(batch["text"], SLICE_BYTES)
        )
        yield _merge_top_counts(map(count_pretokens, slices), top_k)

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_top_counts(
            (row.values for batch in batches for row in batch["top"]), top_k
        )

    summaries = docs.select(text_column()).mapInArrow(
        summarize_partition, _SUMMARY_SCHEMA
    )
    summaries, n_summaries = checkpoint_and_count(summaries)
    while n_summaries > 1:
        n_summaries = -(-n_summaries // _SUMMARIES_PER_TASK)
        summaries = summaries.repartition(n_summaries).mapInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
    return summaries.selectExpr("explode(top.text)").toArrow()[0].combine_chunks()


def _merge_top_counts(
    partial_counts: Iterable[pa.StructArray], top_k: int
) -> pa.RecordBatch:
    """Merge arrays of (text, count), keeping only the ``top_k`` highest totals after each merge."""
    top = pa.table({"text": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
    for counts in partial_counts:
        combined = pa.concat_tables([top, pa.table(counts.flatten(), top.column_names)])
        totals = combined.group_by("text", use_threads=False).aggregate([("n", "sum")])
        top = totals.rename_columns({"n_sum": "n"}).sort_by([("n", "descending")])[
            :top_k
        ]
    entries = pa.StructArray.from_arrays(
        [c.combine_chunks() for c in top], top.column_names
    )
    return pa.record_batch({"top": to_lists([len(top)], entries)})
