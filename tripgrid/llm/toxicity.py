"""Toxicity scoring by the log-likelihood ratio of toxic and non-toxic Kneser-Ney word models.

Most n-grams are too rare for their per-class counts to be reliable, and over a whole document that
noise would outweigh the few discriminative words. Per-class counts are therefore kept only for
n-grams ending in a word whose frequency differs significantly between the classes. All other
n-grams contribute to shared backoff counts.
"""

from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from tripgrid.functions.sql import exprs
from tripgrid.kernels import ragged
from tripgrid.llm.calibration import Calibration
from tripgrid.llm.frames import bounded_sample, text_column
from tripgrid.llm.kernels.symbols import word_symbols
from tripgrid.llm.kneser_ney import count_ngrams
from tripgrid.llm.text_models import TextModels
from tripgrid.runtime import checkpoint, checkpoint_and_count, apply_join_hint
from tripgrid.sources.scratch import scratch_copy

# An executor keeps a copy of every model that it uses, so calibration runs in few tasks.
_EXAMPLES_PER_TASK = 10_000


class ToxicityScorer:
    """Scorer trained on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Training samples at most ``max_docs`` labelled ids per class and keeps all their n-grams of up
    to ``order`` words. A worker holds at most about ``broadcast_ngrams`` n-grams at a time, which
    affects performance but not the result. A word is discriminative if one class uses it at least
    ``min_ratio`` times as often as the other, with a G statistic of at least ``min_evidence``.
    Texts are deduplicated, label rows with a null are ignored, and an id with both labels is toxic.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        order: int = 2,
        max_docs: int = 8000,
        broadcast_ngrams: int = 4_000_000,
        min_evidence: float = 15.0,
        min_ratio: float = 5.0,
    ):
        if order < 2:
            raise ValueError("continuation counts need n-grams of at least two words")
        valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        doc_labels = checkpoint(
            valid_labels.groupBy("doc_id").agg(expr("max(BOOLEAN(toxic)) AS label"))
        )
        toxic, non_toxic = (
            bounded_sample(doc_labels.filter(predicate), max_docs, "doc_id")
            for predicate in ("label", "NOT label")
        )
        sampled_labels = apply_join_hint(toxic.union(non_toxic), 2 * max_docs)
        labelled = docs.select("doc_id", text_column()).join(sampled_labels, "doc_id")
        examples, n_toxic = checkpoint_and_count(
            labelled.drop("doc_id").distinct(), "label"
        )
        n_non_toxic = examples.count() - n_toxic

        def materialize_ngram_counts(
            texts: DataFrame,
        ) -> AbstractContextManager[DataFrame]:
            return scratch_copy(
                count_ngrams(texts, word_symbols, order, once_per_text=True)
            )

        with materialize_ngram_counts(examples) as ngrams:
            word_stats = _g_test_words(
                _count_independent_uses(examples, ngrams, order), n_toxic, n_non_toxic
            )
            is_discriminative = (col("evidence") >= min_evidence) & (
                col("ratio") >= min_ratio
            )
            discriminative_words = checkpoint(
                word_stats.filter(is_discriminative).select("word")
            )
            self._models = TextModels(
                ngrams, word_symbols, order, broadcast_ngrams, discriminative_words
            )

        # The full models overfit their training data, so calibrate with two-fold cross-validation.
        is_even = xxhash64("text") % 2 == 0
        fold_scores = []
        n_tasks = (n_toxic + n_non_toxic) // (2 * _EXAMPLES_PER_TASK) + 1
        for in_fold in (is_even, ~is_even):
            with materialize_ngram_counts(examples.filter(~in_fold)) as train_ngrams:
                models = TextModels(
                    train_ngrams,
                    word_symbols,
                    order,
                    broadcast_ngrams,
                    discriminative_words,
                )
            held_out = examples.filter(in_fold).coalesce(n_tasks)
            uncalibrated = _score_documents(
                held_out, models, Calibration(np.zeros(1), np.zeros(1))
            )
            fold_scores.append(uncalibrated.select("log_ratio", "label").toArrow())

        # The classes were sampled at different rates, so correct for that during calibration.
        class_counts = dict(doc_labels.groupBy("label").count().collect())
        odds = (
            class_counts.get(True, 1)
            * max(n_non_toxic, 1)
            / class_counts.get(False, 1)
            / max(n_toxic, 1)
        )
        self._curve = Calibration.fit(
            *map(ragged.to_numpy, pa.concat_tables(fold_scores).columns), odds
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``log_ratio`` (toxic over non-toxic, in nats per word) and its calibrated ``score``.

        Only ``text`` is read, without truncation. A null text or one without words scores 0. If one
        class had no examples, the ratio is 0 and the score is roughly the fraction of toxic labels.
        All rows are kept, including duplicates, and existing columns with these names are replaced.
        """
        return _score_documents(docs, self._models, self._curve)


def _score_documents(
    docs: DataFrame, models: TextModels, calibration: Calibration
) -> DataFrame:
    def score_batch(
        _: pa.Array, entropies: np.ndarray, n_words: np.ndarray
    ) -> pa.StructArray:
        signs = [1.0, -1.0] if entropies.shape[1] == 2 else np.zeros(entropies.shape[1])
        log_ratios = entropies @ signs
        return ragged.to_structs(
            log_ratio=log_ratios, score=calibration(log_ratios) * (n_words > 0)
        )

    return models.with_verdicts(
        docs, score_batch, "log_ratio double, score double", reads_texts=False
    )


def _count_independent_uses(
    examples: DataFrame, ngrams: DataFrame, order: int
) -> DataFrame:
    """Count the uses of each ``word`` per class, as columns ``toxic`` and ``ordinary``.

    The count is the lesser of the word's document frequency and its number of distinct preceding
    contexts, so neither repetitive texts nor near-duplicates make a word appear discriminative.
    """
    doc_counts = count_ngrams(examples, word_symbols, order=1, once_per_text=True)
    context_counts = ngrams.groupBy("label", ngrams.columns[order]).count()
    counts = (
        doc_counts.union(context_counts)
        .toDF("label", "word", "n")
        .groupBy("label", "word")
        .min("n")
    )
    class_sums = exprs(
        "sum(IF(label, n, 0)) AS toxic", "sum(IF(label, 0, n)) AS ordinary"
    )
    return counts.toDF("label", "word", "n").groupBy("word").agg(*class_sums)


def _g_test_words(word_counts: DataFrame, n_toxic: int, n_non_toxic: int) -> DataFrame:
    """Compute each word's G statistic (``evidence``) and the ``ratio`` of its per-class rates."""
    n_docs = n_toxic + n_non_toxic
    n_uses = "(toxic + ordinary)"
    terms = (
        f"IF({observed} > 0, {observed} * ln({observed} / {row_total} * {n_docs} / {class_size}), 0)"
        for column, class_size in (("toxic", n_toxic), ("ordinary", n_non_toxic))
        for observed, row_total in (
            (column, n_uses),
            (f"({class_size} - {column})", f"({n_docs} - {n_uses})"),
        )
    )
    rates = f"toxic * {n_non_toxic}D, ordinary * {n_toxic}D"
    ratio = f"coalesce(try_divide(greatest({rates}), least({rates})), DOUBLE('inf')) AS ratio"
    return word_counts.selectExpr(
        "word", f"2 * ({' + '.join(terms)}) AS evidence", ratio
    )
