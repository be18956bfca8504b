"""Language identification with one character-level Kneser-Ney model per language.

The predicted language is the one whose model has the lowest cross-entropy per character. The
confidence score covers two failure modes, both calibrated on labelled texts. First, even the lowest
cross-entropy may be too high, as for gibberish or a language missing from the training data;
reversed texts simulate such out-of-distribution input. Second, the margin over the second-best
language may be too small, as in mixed-language text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, struct, xxhash64

from tripgrid.kernels import ragged
from tripgrid.llm.calibration import Calibration
from tripgrid.llm.frames import bounded_sample, text_column
from tripgrid.llm.kernels.symbols import LetterEncoder
from tripgrid.llm.kneser_ney import count_ngrams
from tripgrid.llm.text_models import TextModels
from tripgrid.runtime import checkpoint

UNDETERMINED = "und"
# Minimum number of calibration texts per language, if that many are available.
_MIN_EXAMPLES = 20


class LanguageIdentifier:
    """Language classifier trained on the ``text`` of all documents (``doc_id``) with a ``lang``.

    The models keep every language and every n-gram of up to ``order`` characters. At most
    ``max_ngrams`` are broadcast and the rest are joined, which affects performance but not results.
    Scores are calibrated on at most ``calibration_docs`` documents, plus a few per rare language.
    """

    def __init__(
        self,
        docs: DataFrame,
        order: int = 4,
        max_ngrams: int = 500_000,
        calibration_docs: int = 5000,
    ):
        labelled_df = docs.filter("lang IS NOT NULL").select(
            "doc_id", F.col("lang").cast("string").alias("label"), text_column()
        )
        encoder = LetterEncoder()
        ngrams = checkpoint(count_ngrams(labelled_df, encoder, order))
        self._models = TextModels(ngrams, encoder, order, max_ngrams)
        self.languages = self._models.labels
        self._confidence = self._calibrate(
            self._examples(labelled_df, calibration_docs)
        )

    def identify(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add ``lang_pred``, ``cross_entropy`` in nats, ``score`` from 0 to 1, and ``rejected``.

        Only ``text`` is read, and it is never truncated. A text that scores below ``min_score`` is
        rejected but still gets its most likely language, with ties broken by code point order. A
        text that is null or has no letters is labelled ``und``, scores 0 and is rejected. If no
        languages were learned, all other texts are also ``und`` but score 0.5. All rows are kept,
        including duplicates, and existing columns with the output names are overwritten.
        """
        confidence = self._confidence
        n_languages = len(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_batch(
            texts: pa.Array, entropies: np.ndarray, _: np.ndarray
        ) -> pa.StructArray:
            has_letter = ragged.to_numpy(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            predicted_ids = np.zeros(len(texts), np.int64)
            min_entropies = np.full(len(texts), np.nan)
            scores = np.full(len(texts), 0.5)
            if n_languages:
                predicted_ids = entropies.argmin(axis=1)
                min_entropies = entropies.min(axis=1)
                scores = confidence(entropies)
            return ragged.to_structs(
                lang_pred=labels.take(np.where(has_letter, predicted_ids, n_languages)),
                cross_entropy=pa.array(
                    min_entropies, mask=~has_letter | np.isnan(min_entropies)
                ),
                score=scores * has_letter,
                rejected=~has_letter | (scores < min_score),
            )

        output_schema = (
            "lang_pred string, cross_entropy double, score double, rejected boolean"
        )
        return self._models.with_verdicts(docs, predict_batch, output_schema)

    def _examples(self, labelled_df: DataFrame, sample_size: int) -> DataFrame:
        """Sample calibration texts that contain a letter, sampling rare languages separately.

        Otherwise a rare language could fall back to the median cross-entropy of the others, and all
        of its texts could appear out-of-distribution.
        """
        is_eligible = F.col("label").isin(self.languages) & F.col("text").rlike(r"\pL")
        sample_df = checkpoint(
            bounded_sample(labelled_df, sample_size, "doc_id").filter(is_eligible)
        )
        sample_counts = dict(sample_df.groupBy("label").count().collect())
        rare_languages = [
            lang
            for lang in self.languages
            if sample_counts.get(lang, 0) < _MIN_EXAMPLES
        ]
        if not rare_languages:
            return sample_df
        is_rare = F.col("label").isin(rare_languages)
        label_window = Window.partitionBy("label").orderBy(xxhash64("doc_id", "text"))
        rare_df = labelled_df.filter(is_rare & is_eligible).withColumn(
            "turn", row_number().over(label_window)
        )
        return sample_df.filter(~is_rare).union(
            rare_df.filter(f"turn <= {_MIN_EXAMPLES}").drop("turn")
        )

    def _calibrate(self, sample_df: DataFrame) -> "_Confidence":
        languages = pa.array(self.languages, pa.string())

        def pack_entropies(
            texts: pa.Array, entropies: np.ndarray, _: np.ndarray
        ) -> pa.StructArray:
            sizes = np.full(len(texts), len(languages))
            return ragged.to_structs(
                entropies=ragged.to_lists(sizes, entropies.ravel())
            )

        def add_entropies(df: DataFrame) -> DataFrame:
            return self._models.with_verdicts(
                df, pack_entropies, "entropies array<double>"
            )

        reversed_df = add_entropies(sample_df).selectExpr(
            "label", "entropies AS ahead", "reverse(text) text"
        )
        scored_df = add_entropies(reversed_df).select("label", "ahead", "entropies")
        labels, *entropy_cols = scored_df.toArrow().columns
        matrices = (
            ragged.flatten_lists(col).reshape(len(labels), len(languages))
            for col in entropy_cols
        )
        return _Confidence(ragged.to_numpy(pc.index_in(labels, languages)), *matrices)


class _Confidence:
    """Confidence model: P(text is fluent in the predicted language) * P(prediction is correct).

    Fitted to the cross-entropies of labelled texts and of the same texts reversed.
    """

    def __init__(
        self,
        language_ids: np.ndarray,
        entropies: np.ndarray,
        reversed_entropies: np.ndarray,
    ):
        label_index = (np.arange(len(language_ids)), language_ids)
        n_languages = entropies.shape[1]
        self._native = _group_medians(entropies[label_index], language_ids, n_languages)
        self._span = np.maximum(
            _group_medians(reversed_entropies[label_index], language_ids, n_languages)
            - self._native,
            0.1,
        )
        # Add unambiguous synthetic examples so both curves can be fitted even on an empty sample.
        fluency = self._fluency(
            np.stack((entropies[label_index], reversed_entropies[label_index])),
            language_ids,
        )
        examples = np.hstack((fluency, [[1], [0]])).ravel()
        self._is_fluent = Calibration.fit(
            examples, np.repeat([True, False], len(language_ids) + 1)
        )
        is_correct = entropies[label_index] == entropies.min(axis=1, initial=np.inf)
        self._is_right = Calibration.fit(
            np.append(_confidence_margin(entropies), 1), np.append(is_correct, True)
        )

    def __call__(self, entropies: np.ndarray) -> np.ndarray:
        fluency = self._fluency(entropies.min(axis=1), entropies.argmin(axis=1))
        return self._is_fluent(fluency) * self._is_right(_confidence_margin(entropies))

    def _fluency(self, entropies: np.ndarray, language_ids: np.ndarray) -> np.ndarray:
        """Rescale cross-entropies so a language's median is 1 and its reversed-text median is 0."""
        return 1 - (entropies - self._native[language_ids]) / self._span[language_ids]


def filter_identified(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that ``identifier`` does not reject, unchanged."""
    nested_df = docs.select(struct("*").alias("row"), text_column())
    return (
        identifier.identify(nested_df, min_score).filter("NOT rejected").select("row.*")
    )


def _confidence_margin(entropies: np.ndarray) -> np.ndarray:
    """Return the relative per-character likelihood margin of the top two languages, from 0 to 1."""
    best, second_best = np.sort(
        np.pad(entropies, ((0, 0), (0, 2)), constant_values=np.inf)
    )[:, :2].T
    return 1 - np.exp(best - second_best)


def _group_medians(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the median of each group, falling back to the global median for empty groups."""
    global_median = np.median(values) if len(values) else 0.0
    groups = (values[group_ids == group_id] for group_id in range(n_groups))
    return np.array(
        [np.median(group) if len(group) else global_median for group in groups]
    )
