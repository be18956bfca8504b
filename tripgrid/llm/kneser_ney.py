"""Interpolated Kneser-Ney n-gram models, one per label (Chen and Goodman, 1999).

Spark counts the n-grams and derives the lower-order continuation counts. The model is stored in
sorted hash arrays with one column per label, so a single lookup serves all labels. For counts too
large to collect to the driver, see ``text_models``.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tripgrid.kernels import ragged
from tripgrid.llm.kernels.hashing import SortedHashIndex, hash_columns, mix64
from tripgrid.llm.kernels.symbols import START_SYMBOL, Sequences
from tripgrid.runtime import (
    releasing_shuffles,
    get_num_partitions,
    configure_arrow_batch_size,
)

SymbolEncoder = Callable[[pa.Array], Sequences]
# Distinct hashes, each with a row of log probabilities or log backoff weights.
_LogTables = tuple[np.ndarray, np.ndarray]

DISCOUNT = 0.75

_SLICE_BYTES = 2**20
_CELLS_PER_SLICE = 2**18
_ROWS_PER_PART = 2**17


def count_ngrams(
    labelled_df: DataFrame,
    encoder: SymbolEncoder,
    order: int,
    once_per_text: bool = False,
) -> DataFrame:
    """Count the occurrences (``n``) of each n-gram ``s0``, ``s1``, ... in ``text`` by ``label``."""
    configure_arrow_batch_size(labelled_df.sparkSession)
    symbol_cols = _symbol_columns(order)

    def count_slice(texts: pa.Array) -> Iterator[dict[str, np.ndarray]]:
        for columns, bounds in encoder(texts).ngrams(order, 2 * _SLICE_BYTES):
            positions = np.flatnonzero(columns[-1] != START_SYMBOL)
            keys = hash_columns(columns)[positions]
            if once_per_text:
                unique_indices, _ = count_by_key(
                    keys + mix64(np.searchsorted(bounds[:, 1], positions, "right"))
                )
                positions = positions[unique_indices]
                keys = keys[unique_indices]
            key_indices, counts = count_by_key(keys)
            yield dict(
                zip(symbol_cols, columns[:, positions[key_indices]].view(np.int64)),
                n=counts,
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in pc.unique(batch["label"]):
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                slices = ragged.text_slices(texts, _SLICE_BYTES)
                for slice_counts in chain.from_iterable(map(count_slice, slices)):
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(label, len(slice_counts["n"])),
                            **slice_counts,
                        }
                    )

    bigint_fields = ", ".join(f"{name} bigint" for name in (*symbol_cols, "n"))
    schema = (
        f"label {labelled_df.schema['label'].dataType.simpleString()}, {bigint_fields}"
    )
    partial_counts_df = labelled_df.select("label", "text").mapInArrow(
        count_partition, schema
    )
    return partial_counts_df.groupBy("label", *symbol_cols).agg(expr("sum(n) AS n"))


class Counts(NamedTuple):
    """N-grams of all orders, stored as columns of ``symbols``, each with a label and its counts.

    ``context_totals`` is set only if some counts may have been pruned. ``level_sizes``, the total
    count by order and label, is set only if entire contexts have been omitted.
    """

    labels: Sequence
    label_numbers: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray
    context_totals: np.ndarray | None = None
    level_sizes: np.ndarray | None = None


def count_levels(ngrams: DataFrame, order: int) -> list[DataFrame]:
    """Return the counts for each order from 1 up: continuation counts, then ``ngrams`` itself."""
    symbol_cols = _symbol_columns(order)
    levels = [ngrams]
    for suffix_start in range(1, order):
        levels.append(
            levels[-1]
            .groupBy("label", *symbol_cols[suffix_start:])
            .agg(expr("count(*) AS n"))
        )
    return levels[::-1]


def collect_counts(
    ngrams: DataFrame, order: int, max_ngrams: int | None = None
) -> Counts:
    """Collect the counts of all orders to the driver from materialised ``count_ngrams`` output.

    If ``max_ngrams`` is set, at most that many of the highest counts are kept, which may leave a
    rare label with none. The model adds the pruned counts to the backoff weight.
    """
    symbol_cols = _symbol_columns(order)
    counts_df = _union_count_levels(ngrams, order)
    if max_ngrams is not None:
        min_count = min_count_threshold(counts_df, max_ngrams)
        join_keys = ["label", *symbol_cols[:-1]]
        totals_df = counts_df.groupBy(*join_keys).agg(expr("sum(n) AS total"))
        counts_df = counts_df.filter(col("n") >= min_count).join(totals_df, join_keys)
    table = counts_df.toArrow()
    return _as_counts(table, order, pc.unique(table["label"]).sort().to_pylist())


def collect_partition_counts(
    ngrams: DataFrame,
    order: int,
    labels: Sequence,
    partition_id: int,
    n_partitions: int,
    n_rows: int,
) -> Counts:
    """Collect all unigram counts, plus the counts for the contexts in one model partition.

    Contexts are partitioned by their last symbol, which co-locates each with the shorter contexts
    it backs off to. The roughly ``n_rows`` counts are collected to the driver one slice at a time.
    """
    *context_cols, last_col = _symbol_columns(order)
    counts_df, n_slices = _union_count_levels(ngrams, order), get_num_partitions(
        ngrams.sparkSession, n_rows
    )
    if n_partitions > 1:
        counts_df = counts_df.filter(
            f"{context_cols[-1]} = 0 OR pmod({context_cols[-1]}, {n_partitions}) = {partition_id}"
        )
    with releasing_shuffles(ngrams.sparkSession):
        slices = [
            counts_df.filter(f"pmod({last_col}, {n_slices}) = {i}")
            for i in range(n_slices)
        ]
    collected = [
        _as_counts(slice_df.toArrow(), order, labels)[1:4] for slice_df in slices
    ]
    return Counts(labels, *map(np.hstack, zip(*collected)))


def _union_count_levels(ngrams: DataFrame, order: int) -> DataFrame:
    counts_df = ngrams
    for level_df in count_levels(ngrams, order)[:-1]:
        counts_df = counts_df.unionByName(level_df, allowMissingColumns=True)
    return counts_df.fillna(0, _symbol_columns(order))


def _as_counts(table: pa.Table, order: int, labels: Sequence) -> Counts:
    symbol_cols = _symbol_columns(order)
    label_ids = _downcast_integers(
        pc.index_in(table["label"], pa.array(labels, table["label"].type))
    )
    symbols = np.array([ragged.to_numpy(table[name]) for name in symbol_cols]).view(
        np.uint64
    )
    counts = (
        _downcast_integers(table[name])
        for name in ("n", "total")
        if name in table.column_names
    )
    return Counts(labels, label_ids, symbols, *counts)


class _NgramLevel(NamedTuple):
    """The n-grams of one order. Both tables end with a sentinel row of zeros for lookup misses."""

    ngrams: SortedHashIndex
    log_probabilities: np.ndarray
    contexts: SortedHashIndex
    log_backoffs: np.ndarray

    def __reduce__(self) -> tuple:
        """Rebuild the hash indexes on unpickling to reduce the broadcast size."""
        ngrams = self.ngrams.hashes
        contexts = self.contexts.hashes
        return _build_level_index, (
            (ngrams, self.log_probabilities),
            (contexts, self.log_backoffs),
        )


def _build_level_index(ngrams: _LogTables, contexts: _LogTables) -> _NgramLevel:
    return _NgramLevel(
        SortedHashIndex(ngrams[0]), ngrams[1], SortedHashIndex(contexts[0]), contexts[1]
    )


class NgramScorer(ABC):
    """Base class that scores texts by summing n-gram log probabilities for each label."""

    def __init__(self, labels: Sequence, encoder: SymbolEncoder, order: int):
        self.labels = labels
        self._to_symbols = encoder
        self._order = order

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cross-entropy for each text and label, and each text's length in symbols.

        Cross-entropy is in nats per symbol, and is 0 for a text with no symbols.
        """
        encoded_slices = map(self._to_symbols, ragged.text_slices(texts, _SLICE_BYTES))
        scored = [
            (self._log_likelihoods(sequences), sequences.counts)
            for sequences in encoded_slices
        ]
        log_likelihoods, lengths = map(np.concatenate, zip(*scored))
        return -log_likelihoods / np.maximum(lengths, 1)[:, None], lengths

    @abstractmethod
    def log_probabilities(self, columns: np.ndarray) -> np.ndarray:
        """Return log P(last symbol | context) for each n-gram column and label."""

    def _log_likelihoods(self, sequences: Sequences) -> np.ndarray:
        n_labels = len(self.labels)
        totals = np.zeros((len(sequences.counts), n_labels))
        batch_size = max(_CELLS_PER_SLICE // max(n_labels, 1), 1024)
        for columns, bounds in sequences.ngrams(self._order, batch_size):
            text_indices = np.flatnonzero(bounds[:, 0] < bounds[:, 1])
            offsets = bounds[text_indices].ravel()
            log_probs = self.log_probabilities(columns)
            totals[text_indices] += np.add.reduceat(
                log_probs, offsets[offsets < len(log_probs)], dtype=float
            )[::2]
        return totals


class KneserNey(NgramScorer):
    """Interpolated Kneser-Ney models for all labels.

    ``is_shared`` optionally flags symbols whose counts are pooled across labels. For an n-gram that
    ends in such a symbol, each label gets the pooled count scaled to the label's size, so sampling
    noise in the per-label counts does not favour any label.
    """

    def __init__(
        self,
        counts: Counts,
        encoder: SymbolEncoder,
        discount: float = DISCOUNT,
        is_shared: Callable[[np.ndarray], np.ndarray] | None = None,
    ):
        super().__init__(counts.labels, encoder, len(counts.symbols))
        self._discount = discount
        self._is_shared = is_shared
        self._log_uniform = -np.log(len(np.unique(counts.symbols[-1])) + 1)
        self._levels: list[_NgramLevel] = []
        orders = (counts.symbols != 0).sum(axis=0, dtype=np.int16)
        for order in range(1, len(counts.symbols) + 1):
            ngrams, contexts = self._estimate(
                counts, np.flatnonzero(orders == order), order
            )
            self._levels.append(
                _NgramLevel(*_merge_hash_tables(ngrams), *_merge_hash_tables(contexts))
            )

    def log_probabilities(self, columns: np.ndarray) -> np.ndarray:
        """Return log P(last symbol | context) for each n-gram column and label."""
        if not columns.size:
            return np.full(
                (columns.shape[1], len(self.labels)), self._log_uniform, np.float32
            )
        level = self._levels[len(columns) - 1]
        positions = level.ngrams.find(hash_columns(columns))
        log_probs = level.log_probabilities.take(positions, axis=0)
        unseen_indices = np.flatnonzero(positions < 0)
        unseen_ngrams = columns[:, unseen_indices]
        log_backoffs = level.log_backoffs[
            level.contexts.find(hash_columns(unseen_ngrams[:-1]))
        ]
        log_probs[unseen_indices] = log_backoffs + self.log_probabilities(
            unseen_ngrams[1:]
        )
        return log_probs

    def _estimate(
        self, counts: Counts, rows: np.ndarray, order: int
    ) -> list[Sequence[_LogTables]]:
        """Estimate one order's n-gram and context tables, partitioned by context to limit memory."""
        label_totals = np.bincount(
            counts.label_numbers[rows], counts.counts[rows], len(self.labels)
        )
        if counts.level_sizes is not None:
            label_totals = counts.level_sizes[order - 1]
        label_weights = label_totals / max(label_totals.sum(), 1)
        n_partitions = len(rows) // _ROWS_PER_PART + 1
        chunks = (
            counts.symbols[-order:-1, indices]
            for indices in np.array_split(rows, n_partitions)
        )
        partition_ids = np.concatenate(
            [
                (mix64(hash_columns(chunk)) % n_partitions).astype(np.int32)
                for chunk in chunks
            ]
        )
        partitions = (rows[partition_ids == i] for i in range(n_partitions))
        return list(
            zip(
                *(
                    self._estimate_part(counts, partition, order, label_weights)
                    for partition in partitions
                )
            )
        )

    def _estimate_part(
        self, counts: Counts, rows: np.ndarray, order: int, label_weights: np.ndarray
    ) -> tuple[_LogTables, _LogTables]:
        symbols = counts.symbols[-order:, rows]
        label_ids = counts.label_numbers[rows]
        keys, first_indices, ngram_ids = np.unique(
            hash_columns(symbols), return_index=True, return_inverse=True
        )
        symbols = symbols[:, first_indices]
        contexts, context_ids = np.unique(
            hash_columns(symbols[:-1]), return_inverse=True
        )

        def sum_by_context(values: np.ndarray) -> np.ndarray:
            sums = np.zeros((len(contexts), len(self.labels)))
            np.add.at(sums, context_ids, values)
            return sums

        ngram_counts = np.zeros((len(keys), len(self.labels)))
        ngram_counts[ngram_ids, label_ids] = counts.counts[rows]
        discounts = np.minimum(ngram_counts, self._discount)
        pruned_counts = np.zeros((len(contexts), len(self.labels)))
        if counts.context_totals is not None:
            pruned_counts[context_ids[ngram_ids], label_ids] = counts.context_totals[
                rows
            ]
            pruned_counts -= sum_by_context(ngram_counts)
        if self._is_shared is not None and len(keys):
            shared_mask = self._is_shared(symbols[-1])
            ngram_counts[shared_mask] = (
                ngram_counts[shared_mask].sum(axis=1, keepdims=True) * label_weights
            )
            discounts[shared_mask] = self._discount * label_weights
            pruned_counts = pruned_counts.sum(axis=1, keepdims=True) * label_weights

        totals = sum_by_context(ngram_counts) + pruned_counts
        is_unseen = totals == 0
        backoffs = (sum_by_context(discounts) + pruned_counts + is_unseen) / (
            totals + is_unseen
        )
        lower_order_probs = np.exp(self.log_probabilities(symbols[1:]).astype(float))
        discounted_probs = (ngram_counts - discounts) / (totals + is_unseen)[
            context_ids
        ]
        log_probs = np.log(discounted_probs + backoffs[context_ids] * lower_order_probs)
        return (keys, log_probs.astype(np.float32)), (
            contexts,
            np.log(backoffs).astype(np.float32),
        )


def _symbol_columns(order: int) -> list[str]:
    return [f"s{i}" for i in range(order)]


def _downcast_integers(column: pa.ChunkedArray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them all."""
    values = ragged.to_numpy(column)
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key, and the key's count."""
    codes = ragged.to_numpy(pc.dictionary_encode(keys).indices)
    counts = np.bincount(codes)
    key_indices = np.empty(len(counts), np.int64)
    key_indices[codes] = np.arange(len(codes))
    return key_indices, counts


def min_count_threshold(ngrams: DataFrame, max_ngrams: int) -> int:
    """Return a minimum count that keeps at most ``max_ngrams`` rows.

    The threshold is approximated from a log-scale histogram of up to about 250 buckets.
    """
    histogram_df = ngrams.groupBy(expr("floor(4 * log2(n))")).agg(
        F.max("n"), count("*")
    )
    n_rows = 0
    for _, max_count, bucket_size in sorted(histogram_df.collect(), reverse=True):
        n_rows += bucket_size
        if n_rows > max_ngrams:
            return max_count + 1
    return 1


def _merge_hash_tables(
    partitions: Sequence[_LogTables],
) -> tuple[SortedHashIndex, np.ndarray]:
    index = SortedHashIndex(np.sort(np.concatenate([keys for keys, _ in partitions])))
    table = np.zeros((len(index) + 1, partitions[0][1].shape[1]), np.float32)
    for keys, log_values in partitions:
        table[np.searchsorted(index.hashes, keys)] = log_values
    return index, table
