"""Substring deduplication: remove passages seen in an earlier document, using fixed-block anchors.

A duplicate passage of ``2b - 1`` words always contains one of the non-overlapping ``b``-word blocks
of its source document. The algorithm therefore makes three passes over the same corpus shards:

1. Index every document's blocks and probe the index with every sliding window of ``b`` words. A
   block matched by another document is an *anchor*.
2. Extend each hit to the minimum passage length, for every split of the extra words between left
   and right, and find the earliest document containing each extension. Hits are never compared
   pairwise, so the cost is linear in the number of documents that share a passage.
3. Merge the extensions found in an earlier document into maximal spans and remove them.

Extensions are compared by their 64-bit hashes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from tripgrid.kernels import ragged
from tripgrid.llm.frames import text_column
from tripgrid.llm.kernels import hashing
from tripgrid.llm.kernels.words import Words, window_starts
from tripgrid.llm.shards import ROW_BYTES, Entries, ShardTotals, Load, Shards
from tripgrid.runtime import checkpoint

_RESULT_SCHEMA = (
    "kept_text string, n_words bigint, n_removed bigint, "
    "repeats array<struct<start: bigint, n_words: bigint>>"
)
_MAX_DOC_ID = 2**63 - 1


def find_repeats(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Find passages of at least ``min_words`` words that occur in a document with a smaller id.

    Returns ``docs`` (``doc_id``, ``text``) with these columns added or replaced: ``n_words``;
    ``n_removed``; ``repeats``, the maximal duplicate spans as ``start`` (zero-based) and
    ``n_words``; and ``kept_text``, the text with those spans removed and otherwise unchanged.

    Words are split on ASCII whitespace and compared without normalization. Texts are never
    truncated and are always matched against the original input. A null text has no words and stays
    null. Rows with the same id are not deduplicated against each other, and a null id is treated as
    the largest. Empty input produces no rows.
    """
    deduped = _deduplicate_passages(docs, min_words)
    row = col("row")
    for name in deduped.drop("row").columns:
        row = row.withField(name, col(name))
    return deduped.select(row.alias("row")).select("row.*")


def remove_repeats(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove the passages reported by ``find_repeats``, dropping rows that lose every word."""
    deduped = _deduplicate_passages(docs, min_words).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    row = col("row").withField("text", col("kept_text"))
    return deduped.select(row.alias("row")).select("row.*")


def _deduplicate_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Run the three passes, returning each input as a ``row`` struct plus the result columns."""
    if min_words < 1:
        raise ValueError("a repeat needs at least one word")
    docs = docs.withColumn("text", text_column())
    rows = docs.selectExpr(
        f"coalesce(BIGINT(doc_id), {_MAX_DOC_ID}) AS id", "struct(*) AS row"
    )
    shards = _shard_rows(rows)
    passes = _DedupPasses(min_words, (min_words + 1) // 2, shards.short_key_mask)

    # Per-shard document counts are capped at 2, meaning "more than one".
    doc_count_measure = {"n_docs": (np.uint8, np.add)}
    anchors = shards.add_up(
        passes.blocks_and_probes,
        doc_count_measure | {"is_block": (np.bool_, np.logical_or)},
        lambda _, total: total["is_block"] & (total["n_docs"] > 1),
    )
    duplicates = shards.add_up(
        passes.extended_hits,
        doc_count_measure | {"first_id": (np.int64, np.minimum)},
        lambda local, total: (total["first_id"] < local["first_id"])
        | (local["n_docs"] > 1),
        given=anchors,
    )
    schema = StructType([rows.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)])
    return shards.map(passes.cut, schema, duplicates)


def _shard_rows(df: DataFrame) -> Shards:
    """Shard rows evenly. Copies of a hot row need a surrogate key, checkpointed for retries."""
    row_sizes = df.select("id", "row.text").selectExpr("*", f"{ROW_BYTES} AS n_bytes")
    stats = Load.of(row_sizes, "id", "text")
    if stats.has_hot_row:
        numbered = checkpoint(df.withColumn("serial", monotonically_increasing_id()))
        return Shards(numbered, stats.n_bytes, "serial")
    return Shards(df, stats.n_bytes, "id", "row.text")


class _ShardWords:
    """One shard's texts, split into words."""

    def __init__(self, rows: pa.Table):
        self.texts = pc.struct_field(rows["row"], "text")
        self.words = Words.between_spaces(self.texts)
        self.owners, self.positions = ragged.explode_indices(self.words.counts)
        self._hashes = self.words.hashes()
        self._ids = ragged.to_numpy(rows["id"])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every window that lies within a single document."""
        starts = window_starts(self.owners, width)
        return (
            starts,
            hashing.hash_columns(hashing.windows(self._hashes, width))[starts],
        )

    def ids_at(self, word_indices: np.ndarray) -> np.ndarray:
        return self._ids[self.owners[word_indices]]


class _DedupPasses(NamedTuple):
    min_words: int
    block_words: int
    anchor_mask: np.uint64

    def blocks_and_probes(self, rows: pa.Table) -> Entries:
        """Key windows by truncated hash. Collisions only add hits whose extensions match nothing."""
        shard = _ShardWords(rows)
        starts, hashes = shard.windows(self.block_words)
        keys = hashes & self.anchor_mask
        entries = _documents_by_key(keys, shard.ids_at(starts))
        block_keys = np.sort(keys[shard.positions[starts] % self.block_words == 0])
        is_block = np.zeros(len(entries["key"]), bool)
        is_block[np.searchsorted(entries["key"], block_keys)] = True
        return entries | {"is_block": is_block}

    def extended_hits(self, rows: pa.Table, anchors: ShardTotals) -> Entries:
        shard = _ShardWords(rows)
        starts, hashes = shard.windows(self.block_words)
        hits = starts[anchors.keys.find(hashes & self.anchor_mask) >= 0]
        earliest_starts = np.maximum(hits - (self.min_words - self.block_words), 0)
        contains_hit = _coverage_mask(earliest_starts, hits + 1, len(shard.owners))
        starts, hashes = shard.windows(self.min_words)
        extensions = np.flatnonzero(contains_hit[starts])
        return _documents_by_key(hashes[extensions], shard.ids_at(starts[extensions]))

    def cut(self, rows: pa.Table, duplicates: ShardTotals) -> pa.Table:
        shard = _ShardWords(rows)
        starts, hashes = shard.windows(self.min_words)
        key_indices = duplicates.keys.find(hashes)
        starts = starts[key_indices >= 0]
        key_indices = key_indices[key_indices >= 0]
        starts = starts[
            duplicates.values["first_id"][key_indices] < shard.ids_at(starts)
        ]

        removed = np.flatnonzero(
            _coverage_mask(starts, starts + self.min_words, len(shard.owners))
        )
        runs = ragged.run_starts(
            removed - np.arange(len(removed)), shard.owners[removed]
        )
        span_starts = removed[runs]
        lengths = ragged.run_lengths(runs, len(removed))
        repeats = ragged.to_structs(start=shard.positions[span_starts], n_words=lengths)
        n_repeats = np.bincount(shard.owners[span_starts], minlength=len(rows))
        return pa.table(
            {
                "row": rows["row"],
                "kept_text": pc.if_else(
                    n_repeats > 0,
                    _remove_word_spans(shard, span_starts, lengths),
                    shard.texts,
                ),
                "n_words": shard.words.counts,
                "n_removed": np.bincount(shard.owners[removed], minlength=len(rows)),
                "repeats": ragged.to_lists(n_repeats, repeats),
            }
        )


def _documents_by_key(keys: np.ndarray, doc_ids: np.ndarray) -> Entries:
    order = np.argsort(keys)
    keys, doc_ids = keys[order], doc_ids[order]
    starts = ragged.run_starts(keys)
    min_ids = np.minimum.reduceat(doc_ids, starts)
    max_ids = np.maximum.reduceat(doc_ids, starts)
    return {
        "key": keys[starts],
        "first_id": min_ids,
        "n_docs": (min_ids < max_ids) + np.uint8(1),
    }


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, n_items: int) -> np.ndarray:
    """Return a mask of the items in any range. ``starts`` and ``ends`` must both be ascending."""
    starts = np.maximum(starts, np.append(0, ends)[:-1])
    bounds = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [n_items]))
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def _remove_word_spans(
    shard: _ShardWords, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Remove each span and its trailing whitespace, or leading whitespace if it ends the text."""
    words = shard.words
    doc_indices = shard.owners[starts]
    last_words = starts + lengths - 1
    is_suffix = shard.positions[last_words] + 1 == words.counts[doc_indices]
    trim_leading = is_suffix & (shard.positions[starts] > 0)
    byte_starts = np.where(trim_leading, words.ends[starts - 1], words.starts[starts])
    byte_ends = np.where(
        is_suffix,
        words.ends[last_words],
        words.starts.take(last_words + 1, mode="clip"),
    )

    keep_mask = ~_coverage_mask(byte_starts, byte_ends, len(words.data))
    keep_mask[words.text_offsets[1:] - 1] = False
    n_bytes = np.diff(words.text_offsets) - 1
    np.subtract.at(n_bytes, doc_indices, byte_ends - byte_starts)
    return ragged.to_texts(
        words.data[keep_mask], ragged.sizes_to_offsets(n_bytes)
    ).cast(shard.texts.type)
