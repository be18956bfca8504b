"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Texts are tokenized once. Only the histogram of piece lengths is collected to the driver, with at
most one entry per possible length. The resulting packing plan gives the position of the n-th piece
of each length; pieces are ranked within each length and joined to the plan.
"""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from tripgrid.kernels import ragged
from tripgrid.llm.frames import (
    COPIES_PER_RUN,
    CachedBroadcast,
    assign_slices,
    running_total,
    text_column,
    replicate_rows,
)
from tripgrid.llm.kernels.pretokens import TokenizerDefinition, CachingEncoder
from tripgrid.llm.packing_plan import Pattern, plan_packing
from tripgrid.llm.token_counts import SLICE_BYTES
from tripgrid.runtime import checkpoint, apply_join_hint, configure_arrow_batch_size

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_PIECE_KEY = ("doc_id", "piece", "ids_crc32")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerDefinition,
    capacity: int,
    end_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Bin-pack documents (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Each document is encoded with ``tokenizer``, a definition from ``read_tokenizer``, and
    terminated with ``end_id``. Only documents longer than ``capacity`` are split, into full-length
    pieces and a remainder. Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start``
    within the document, ``length``, ``ids_crc32`` (over the token ids as little-endian 32-bit
    integers), ``ids`` if ``with_ids`` is set, ``sequence_id`` (contiguous from 0) and ``offset``
    within the sequence.

    Null or empty text encodes to just ``end_id``. Duplicate rows and rows with a null id are packed
    normally, and ties between equal lengths are broken deterministically. Other columns are
    ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    pieces = checkpoint(
        _tokenize_and_split(docs, tokenizer, capacity, end_id, with_ids)
    )
    piece_counts = pieces.groupBy("length", *_PIECE_KEY).count()
    histogram, max_copies = np.zeros((2, capacity + 1), np.int64)
    for length, *counts in (
        piece_counts.groupBy("length").agg(F.sum("count"), F.max("count")).collect()
    ):
        histogram[length], max_copies[length] = counts
    slots = _build_slot_table(plan_packing(histogram))

    sliced = assign_slices(
        _with_salt(pieces, int(max_copies.max())), int(histogram.max())
    )
    ranked = running_total(sliced, ["length"], ["lot", *_PIECE_KEY], of="1")
    joined = ranked.join(
        apply_join_hint(spark.createDataFrame(slots), len(slots)), "length"
    )
    return joined.filter("before >= first_rank AND before < end_rank").selectExpr(
        *pieces.columns,
        "first_sequence + (before - first_rank) div per_sequence AS sequence_id",
        "first_offset + (before - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return the concatenated token ``ids`` and piece start ``offsets`` for each ``sequence_id``.

    The pieces must have been packed with ``with_ids=True``.
    """
    sorted_pieces = expr("sort_array(collect_list(struct(offset, ids))) AS pieces")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id", "flatten(pieces.ids) AS ids", "pieces.offset AS offsets"
    )


def _tokenize_and_split(
    docs: DataFrame,
    tokenizer: TokenizerDefinition,
    capacity: int,
    end_id: int,
    with_ids: bool,
) -> DataFrame:
    encoder = CachedBroadcast(
        docs.sparkSession, CachingEncoder(tokenizer, keeps_ids=True)
    )

    def encode_pieces(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        token_ids, offsets = encoder.get().encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        doc_idx, piece_idx = ragged.explode_indices(-(-doc_lengths // capacity))
        piece_lengths = np.minimum(
            doc_lengths[doc_idx] - piece_idx * capacity, capacity
        )
        checksums = map(zlib.crc32, np.split(token_ids, np.cumsum(piece_lengths))[:-1])
        columns = {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": piece_lengths,
            "ids_crc32": np.fromiter(checksums, np.int64),
        }
        if with_ids:
            columns["ids"] = ragged.to_lists(piece_lengths, token_ids.astype(np.int32))
        return pa.record_batch(columns)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in ragged.text_slices(batch["text"], SLICE_BYTES):
                yield encode_pieces(doc_ids, texts)
                doc_ids = doc_ids[len(texts) :]

    input_df = docs.select(expr("BIGINT(doc_id) AS doc_id"), text_column())
    return input_df.mapInArrow(
        encode_batches, _PIECE_SCHEMA + ", ids array<int>" * with_ids
    )


def _with_salt(pieces: DataFrame, max_copies: int) -> DataFrame:
    """Add a hash salt (``lot``). With heavy duplication, salt each copy to avoid skew."""
    if max_copies <= COPIES_PER_RUN:
        return pieces.withColumn("lot", xxhash64(*_PIECE_KEY))
    piece_counts = pieces.groupBy(*pieces.columns).agg(expr("count(*) AS n_copies"))
    return replicate_rows(checkpoint(piece_counts)).withColumn(
        "lot", xxhash64(*_PIECE_KEY, "copy")
    )


def _build_slot_table(patterns: Sequence[Pattern]) -> pa.Table:
    """Build a lookup table of the piece rank range assigned to each length in each pattern."""
    rows, next_rank, n_sequences = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.content:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + count * pattern.n_sequences
            rows.append(
                (length, first_rank, next_rank[length], count, n_sequences, offset)
            )
            offset += length * count
        n_sequences += pattern.n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
