"""Text scoring with unpruned Kneser-Ney models of any size.

Models that fit on a worker are broadcast. Models a few times larger are broadcast in partitions,
with one scan of the texts per partition. Still larger models stay in Spark as count tables: workers
receive precomputed probabilities for the most frequent n-grams, and the remaining n-grams are
joined to the tables. Nothing is pruned, so all strategies give equal cross-entropies up to rounding.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    expr,
    lit,
    xxhash64,
)

from tripgrid.functions.sql import double, exprs
from tripgrid.kernels import ragged
from tripgrid.llm.frames import CachedBroadcast, text_column, with_struct_fields
from tripgrid.llm.kernels.hashing import SortedHashIndex, hash_columns, mix64
from tripgrid.llm.kernels.symbols import START_SYMBOL
from tripgrid.llm.kneser_ney import (
    DISCOUNT,
    KneserNey,
    NgramScorer,
    SymbolEncoder,
    count_levels,
    collect_partition_counts,
    min_count_threshold,
    count_by_key,
)
from tripgrid.runtime import checkpoint, checkpoint_and_count, apply_join_hint

# Maps texts, their per-label cross-entropies and their lengths to one struct per text.
ScoreFn = Callable[[pa.Array, np.ndarray, np.ndarray], pa.StructArray]

# Broadcast size limit, measured in n-grams times labels.
_MAX_CELLS = 20_000_000
# Each model partition costs one scan of the texts. Above this limit, use a join instead.
_MAX_PARTS = 8
_SLICE_BYTES = 2**19


class TextModels:
    """One unpruned model per label, built from the checkpointed output of ``count_ngrams``.

    A worker holds up to about ``broadcast_ngrams`` n-grams at once, fewer with very many labels.
    If ``label_specific_symbols`` (one column of distinct symbols) is given, the counts of all other
    symbols are pooled across labels.
    """

    def __init__(
        self,
        ngrams: DataFrame,
        to_symbols: SymbolEncoder,
        order: int,
        broadcast_ngrams: int,
        label_specific_symbols: DataFrame | None = None,
    ):
        # The continuation counts of one order sum to the number of n-grams of the next order.
        levels = count_levels(ngrams, order)
        sizes = levels[0].selectExpr("label", "1L AS n")
        for level in levels[:-1]:
            sizes = sizes.union(level.select("label", "n"))
        sizes = dict(sizes.groupBy("label").sum("n").collect())
        self.labels = sorted(sizes)
        self.n_ngrams = sum(sizes.values())

        capacity = min(broadcast_ngrams, _MAX_CELLS // max(len(self.labels), 1))
        # Unigrams are replicated in every partition.
        n_replicated = 0 if self.n_ngrams <= capacity else levels[0].count()
        n_parts = max(
            -((n_replicated - self.n_ngrams) // max(capacity - n_replicated, 1)), 1
        )
        if n_replicated < capacity and n_parts <= _MAX_PARTS:
            self._tables = None
            is_shared = (
                None
                if label_specific_symbols is None
                else _make_not_in_predicate(label_specific_symbols)
            )
            level_sizes = None if n_parts == 1 else _level_sizes(levels, self.labels)

            def build_partition(part_no: int) -> NgramScorer:
                n_rows = self.n_ngrams // n_parts
                counts = collect_partition_counts(
                    ngrams, order, self.labels, part_no, n_parts, n_rows
                )
                counts = counts._replace(level_sizes=level_sizes)
                model = KneserNey(counts, to_symbols, is_shared=is_shared)
                if n_parts == 1:
                    return model
                return _ModelPartition(model, to_symbols, order, part_no, n_parts)

            scorers = map(build_partition, range(n_parts))
        else:
            self._tables = _CountTables(levels, self.labels, label_specific_symbols)
            frequent = self._tables.with_log_probabilities(
                _most_frequent_ngrams(ngrams, capacity)
            )
            scorers = [
                _FrequentNgrams(frequent.toArrow(), self.labels, to_symbols, order)
            ]
        self._parts = list(map(partial(CachedBroadcast, ngrams.sparkSession), scorers))

    def with_verdicts(
        self, docs: DataFrame, score_fn: ScoreFn, schema: str, reads_texts: bool = True
    ) -> DataFrame:
        """Score each ``text`` with ``score_fn``, adding or replacing the columns in ``schema``.

        If ``reads_texts`` is false, ``score_fn`` may receive null texts, keeping them out of joins.
        """
        if len(self._parts) > 1:
            return self._judged_in_parts(docs, score_fn, schema, reads_texts)
        (scorer_bc,) = self._parts
        if self._tables is None:

            @arrow_udf(schema)
            def score(texts: pa.Array) -> pa.Array:
                return score_fn(texts, *scorer_bc.get().cross_entropies(texts))

            return with_struct_fields(
                docs, score(text_column()), score.returnType.names
            )

        @arrow_udf(schema)
        def score_joined(texts: pa.Array, rare_sums: pa.Array) -> pa.Array:
            entropies, lengths = scorer_bc.get().cross_entropies(texts)
            rows = np.flatnonzero(ragged.list_lengths(rare_sums))
            sums = ragged.flatten_lists(rare_sums).reshape(
                len(rows), entropies.shape[1]
            )
            entropies[rows] -= sums / lengths[rows, None]
            return score_fn(texts, entropies, lengths)

        key_col, sums_col = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "sums"))
        rare_sums_df, n_cells = checkpoint_and_count(
            self._rare_sums(docs), "size(sums)"
        )
        rare_sums_df = apply_join_hint(rare_sums_df.toDF(key_col, sums_col), n_cells)
        joined = docs.join(
            rare_sums_df, xxhash64(text_column()) == col(key_col), "left"
        )
        result = score_joined(text_column(), col(sums_col))
        return with_struct_fields(joined, result, score_joined.returnType.names).drop(
            key_col, sums_col
        )

    def _judged_in_parts(
        self, docs: DataFrame, score_fn: ScoreFn, schema: str, reads_texts: bool
    ) -> DataFrame:
        """Sum each text's cross-entropies over model partitions, shuffling only partial sums."""
        n_parts = len(self._parts)
        n_labels = len(self.labels)

        @arrow_udf(schema)
        def score(texts: pa.Array, terms: pa.Array, lengths: pa.Array) -> pa.Array:
            entropies = (
                ragged.flatten_lists(terms)
                .reshape(len(texts), n_parts, n_labels)
                .sum(axis=1)
            )
            return score_fn(texts, entropies, ragged.to_numpy(lengths))

        partials = (
            _score_with_model_partition(scorer_bc, i, docs)
            for i, scorer_bc in enumerate(self._parts)
        )
        terms_sql = ", ".join(
            f"min(IF(part_no = {i}, terms, NULL))" for i in range(n_parts)
        )
        by_text = reduce(DataFrame.union, partials).groupBy("key")
        sums, n_cells = checkpoint_and_count(
            by_text.agg(
                *exprs(f"concat({terms_sql}) AS terms", "min(length) AS length")
            ),
            "size(terms)",
        )
        key_col, *value_cols = (f"{name}_{uuid.uuid4().hex}" for name in sums.columns)
        keyed = docs.withColumn(key_col, xxhash64(text_column()))
        joined = keyed.join(
            apply_join_hint(sums.toDF(key_col, *value_cols), n_cells), key_col, "left"
        )
        result = score(
            text_column() if reads_texts else lit(None).cast("string"), *value_cols
        )
        return with_struct_fields(joined, result, score.returnType.names).drop(
            key_col, *value_cols
        )

    def _rare_sums(self, docs: DataFrame) -> DataFrame:
        """Return per-label log likelihoods of the non-broadcast n-grams, keyed by text hash."""
        (scorer_bc,) = self._parts

        def extract_rare_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for text_indices, ngrams, counts in scorer_bc.get().missing(
                    batch["text"]
                ):
                    keys = batch["key"].take(text_indices)
                    yield pa.record_batch({"key": keys, "ngram": ngrams, "n": counts})

        texts = docs.select(xxhash64(text_column()).alias("key"), text_column())
        extracted = texts.mapInArrow(
            extract_rare_ngrams, "key bigint, ngram array<bigint>, n bigint"
        )
        rare_ngrams = checkpoint(extracted.distinct())
        log_probs = self._tables.with_log_probabilities(
            rare_ngrams.select("ngram").distinct()
        )
        return (
            rare_ngrams.join(checkpoint(log_probs).hint("merge"), "ngram")
            .selectExpr("key", "n", "posexplode(logs) AS (label_no, term)")
            .groupBy("key", "label_no")
            .agg(expr("sum(n * DOUBLE(term)) AS total"))
            .groupBy("key")
            .agg(
                expr("sort_array(collect_list(struct(label_no, total))).total AS sums")
            )
        )


class _ModelPartition(NgramScorer):
    """Scorer for one partition from ``collect_partition_counts``.

    N-grams whose context belongs to another partition contribute 0.
    """

    def __init__(
        self,
        model: KneserNey,
        to_symbols: SymbolEncoder,
        order: int,
        part_no: int,
        n_parts: int,
    ):
        super().__init__(model.labels, to_symbols, order)
        self._model = model
        self._number = part_no
        self._n_parts = n_parts

    def log_probabilities(self, columns: np.ndarray) -> np.ndarray:
        local_indices = np.flatnonzero(
            columns[-2].view(np.int64) % self._n_parts == self._number
        )
        log_probs = np.zeros((columns.shape[1], len(self.labels)), np.float32)
        log_probs[local_indices] = self._model.log_probabilities(
            columns[:, local_indices]
        )
        return log_probs


class _CountTables:
    """Per-label discounted counts (``left``) and context ``totals`` for each n-gram order."""

    def __init__(
        self,
        levels: list[DataFrame],
        labels: Sequence,
        label_specific_symbols: DataFrame | None,
    ):
        n_symbols = levels[0].drop("label", "n").distinct().count()
        self._uniform = f"array_repeat({double(1 / (n_symbols + 1))}, {len(labels)})"
        label_no = (array_position(lit(labels), col("label")) - 1).cast("int")
        self._levels: list[tuple[DataFrame, DataFrame]] = []
        for length, level in enumerate(levels, 1):
            suffix = array(*level.drop("label", "n").columns).alias("suffix")
            counts = level.select(
                suffix, label_no.alias("label_no"), "n", lit(DISCOUNT).alias("discount")
            )
            if label_specific_symbols is not None:
                counts = _redistribute_shared_counts(counts, label_specific_symbols)
            discounted = counts.selectExpr("suffix", "label_no", "n - discount AS left")
            context_sql = f"slice(suffix, 1, {length - 1}) AS context"
            totals = counts.groupBy(*exprs(context_sql, "label_no")).agg(
                expr("struct(sum(n) AS n, sum(discount) AS discount) AS totals")
            )
            self._levels.append(
                (_build_label_lookup(discounted), _build_label_lookup(totals))
            )

    def with_log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return each ``ngram`` with ``logs``, its last symbol's log probability for each label."""
        interpolation_sql = (
            "transform(chances, (shorter, i) -> coalesce("
            "(coalesce(left[i], 0D) + totals[i].discount * shorter) / totals[i].n, shorter))"
        )
        probs = ngrams.selectExpr("ngram", f"{self._uniform} AS chances")
        for length, (discounted, totals) in enumerate(self._levels, 1):
            probs = (
                probs.join(
                    discounted,
                    expr(f"slice(ngram, -{length}, {length}) = suffix"),
                    "left",
                )
                .join(
                    totals,
                    expr(f"slice(ngram, -{length}, {length - 1}) = context"),
                    "left",
                )
                .selectExpr("ngram", f"{interpolation_sql} AS chances")
            )
        return probs.selectExpr(
            "ngram", "transform(chances, chance -> FLOAT(ln(chance))) AS logs"
        )


class _FrequentNgrams(NgramScorer):
    """Precomputed log probabilities for frequent highest-order n-grams. Others contribute 0."""

    def __init__(
        self, table: pa.Table, labels: Sequence, to_symbols: SymbolEncoder, order: int
    ):
        super().__init__(labels, to_symbols, order)
        keys = hash_columns(
            ragged.flatten_lists(table["ngram"]).view(np.uint64).reshape(-1, order).T
        )
        keys, indices = np.unique(keys, return_index=True)
        log_probs = ragged.flatten_lists(table["logs"]).reshape(-1, len(labels))
        self._ngrams = SortedHashIndex(keys)
        self._logs = np.pad(log_probs[indices], ((0, 1), (0, 0)))

    def log_probabilities(self, columns: np.ndarray) -> np.ndarray:
        return self._logs.take(self._ngrams.find(hash_columns(columns)), axis=0)

    def missing(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Yield (text indices, n-grams, counts) for each text's distinct n-grams not in the table."""
        offset = 0
        for batch in ragged.text_slices(texts, _SLICE_BYTES):
            misses = [(np.empty(0, np.int64), np.empty((self._order, 0), np.uint64))]
            for columns, bounds in self._to_symbols(batch).ngrams(
                self._order, _SLICE_BYTES
            ):
                is_missing = self._ngrams.find(hash_columns(columns)) < 0
                indices = np.flatnonzero(is_missing & (columns[-1] != START_SYMBOL))
                misses.append(
                    (
                        np.searchsorted(bounds[:, 1], indices, "right"),
                        columns[:, indices],
                    )
                )
            text_indices, columns = map(np.hstack, zip(*misses))
            unique_indices, counts = count_by_key(
                hash_columns(columns) + mix64(text_indices)
            )
            symbols = columns[:, unique_indices].T.ravel().view(np.int64)
            ngrams = ragged.to_lists(np.full(len(unique_indices), self._order), symbols)
            yield text_indices[unique_indices] + offset, ngrams, counts
            offset += len(batch)


def _level_sizes(levels: Sequence[DataFrame], labels: Sequence) -> np.ndarray:
    sums = (dict(level.groupBy("label").sum("n").collect()) for level in levels)
    return np.array([[by_label[label] for label in labels] for by_label in sums], float)


def _score_with_model_partition(
    scorer_bc: CachedBroadcast[NgramScorer], part_no: int, docs: DataFrame
) -> DataFrame:
    """Return each text's ``length`` and one partition's cross-entropy ``terms``, by text hash."""

    @arrow_udf("terms array<double>, length bigint")
    def score(texts: pa.Array) -> pa.Array:
        entropies, lengths = scorer_bc.get().cross_entropies(texts)
        terms = ragged.to_lists(
            np.full(len(texts), entropies.shape[1]), entropies.ravel()
        )
        return ragged.to_structs(terms=terms, length=lengths.astype(np.int64))

    scored = docs.select(
        xxhash64(text_column()).alias("key"), score(text_column()).alias("found")
    )
    return scored.selectExpr("key", f"{part_no} AS part_no", "found.*")


def _make_not_in_predicate(symbols: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    excluded = ragged.to_numpy(symbols.toArrow()[0]).view(np.uint64)
    return lambda values: ~np.isin(values, excluded)


def _most_frequent_ngrams(ngrams: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` of the most frequent n-grams across all labels, as ``ngram``."""
    ngram = array(*ngrams.drop("label", "n").columns).alias("ngram")
    pooled = checkpoint(ngrams.groupBy(ngram).agg(expr("sum(n) AS n")))
    return pooled.filter(col("n") >= min_count_threshold(pooled, size)).select("ngram")


def _redistribute_shared_counts(
    counts: DataFrame, label_specific_symbols: DataFrame
) -> DataFrame:
    """Pool counts of n-grams ending in a shared symbol and split them in proportion to label size."""
    sizes = dict(counts.groupBy("label_no").sum("n").collect())
    shares_sql = ", ".join(
        f"{i}, {double(n / sum(sizes.values()))}" for i, n in sizes.items()
    )
    symbols = label_specific_symbols.toDF("symbol")
    ends_in_symbol = expr("element_at(suffix, -1) = symbol")
    redistributed = (
        counts.join(symbols, ends_in_symbol, "left_anti")
        .groupBy("suffix")
        .agg(expr("sum(n) AS n"))
        .selectExpr("*", f"explode(map({shares_sql})) AS (label_no, share)")
        .selectExpr("suffix", "label_no", "n * share", f"{double(DISCOUNT)} * share")
    )
    return counts.join(symbols, ends_in_symbol, "left_semi").union(redistributed)


def _build_label_lookup(df: DataFrame) -> DataFrame:
    """Aggregate (key, ``label_no``, value) rows into a checkpointed lookup with one map per key."""
    key_col, _, value_col = df.columns
    label_map = expr(
        f"map_from_entries(collect_list(struct(label_no, {value_col}))) AS {value_col}"
    )
    # Including its array and map, an entry is about the size of eight plain rows.
    return apply_join_hint(
        *checkpoint_and_count(
            df.groupBy(key_col).agg(label_map), f"8 * size({value_col})"
        )
    )
