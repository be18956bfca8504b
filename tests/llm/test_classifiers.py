"""Test the Kneser-Ney models against the formula, and the language and toxicity classifiers on held-out data."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import get_query_plan, settings
from tripgrid.llm import queries, text_models
from tripgrid.llm.calibration import Calibration
from tripgrid.llm.kernels.symbols import word_symbols
from tripgrid.llm.kneser_ney import KneserNey, count_ngrams, collect_counts
from tripgrid.llm.language_id import LanguageIdentifier, filter_identified
from tripgrid.llm.toxicity import ToxicityScorer
from tripgrid.runtime import BROADCAST_ROWS_KEY, ROWS_PER_TASK_KEY

LABELLED_TEXT_SCHEMA = "label string, text string"
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def trigram_texts():
    rng = random.Random(0)
    vocab_sizes = {"a": 6, "b": 9}
    return [
        (label, " ".join(random_words(rng, rng.randrange(40), n)))
        for label, n in 12 * list(vocab_sizes.items())
    ]


def reference_log_likelihood(training_texts, text, n_words):
    def get_trigrams(text):
        words = ["<s>", "<s>", *text.split()]
        return list(zip(words, words[1:], words[2:]))

    counts = {
        3: Counter(trigram for text in training_texts for trigram in get_trigrams(text))
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 1 / (n_words + 1)
        order_counts = counts[len(ngram)]
        context_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        backoff = 0.75 * len(context_counts) * probability(ngram[1:])
        return (max(order_counts[ngram] - 0.75, 0) + backoff) / sum(context_counts)

    return sum(math.log(probability(trigram)) for trigram in get_trigrams(text))


def test_cross_entropies_match_reference_formula(spark, trigram_texts):
    ngrams = count_ngrams(
        create_df(spark, trigram_texts, LABELLED_TEXT_SCHEMA), word_symbols, 3
    )
    models = KneserNey(collect_counts(ngrams, 3, 10**6), word_symbols)
    eval_texts = ["w1", "", "w8 w7 unseen w1 w2 w3", trigram_texts[0][1]]
    entropies, lengths = models.cross_entropies(pa.array(eval_texts))
    for column, label in enumerate("ab"):
        training_texts = [
            text for text_label, text in trigram_texts if text_label == label
        ]
        expected = [
            reference_log_likelihood(training_texts, text, n_words=9)
            for text in eval_texts
        ]
        assert -entropies[:, column] * lengths == pytest.approx(expected, rel=1e-5)


def test_pruned_and_shared_model_probabilities_sum_to_one(spark, trigram_texts):
    ngrams = count_ngrams(
        create_df(spark, trigram_texts, LABELLED_TEXT_SCHEMA), word_symbols, 3
    )
    counts = collect_counts(ngrams, 3, max_ngrams=260)
    assert 100 < len(counts.counts) <= 260
    words = word_symbols(pa.array(["w0 w1 w2 w3 w4 w5 w6 w7 w8 unseen"])).symbols
    for is_shared in (None, lambda symbols: np.isin(symbols, words[:5])):
        models = KneserNey(counts, word_symbols, is_shared=is_shared)
        all_trigrams = np.array(
            np.meshgrid(words, words, words, indexing="ij")
        ).reshape(3, -1)
        probabilities = np.exp(models.log_probabilities(all_trigrams)).reshape(
            100, 10, 2
        )
        assert probabilities.sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_calibration_pools_adjacent_violators():
    curve = Calibration.fit(np.arange(6.0), np.array([0, 1, 0, 0, 1, 1], bool))
    assert curve(np.array([-9, 2, 3.5, 9])) == pytest.approx(
        [0, 1 / 3, 2 / 3, 1], abs=0.01
    )


@pytest.fixture(scope="module")
def documents(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def test_language_id_accuracy_on_held_out_documents(spark, corpus_dir, documents):
    result = (
        queries.document_languages(spark, corpus_dir)
        .join(documents, "doc_id")
        .toPandas()
    )
    held_out = result[result.held_out]
    assert 250 < len(held_out) < 420
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
    assert held_out.rejected.mean() <= 0.02
    assert result.score.between(0, 1).all()


def test_language_id_rejects_gibberish_and_unseen_scripts_and_handles_edge_cases(
    spark, documents
):
    identifier = LanguageIdentifier(documents)
    german = (
        documents.where("lang = 'de' AND n_chars > 1000").orderBy("doc_id").first().text
    )
    # The gibberish and the Russian greeting are synthetic test data.
    texts = [
        german,
        german.upper() * 400,
        "qxzj wvkq pfft zzxq jjkv",
        "привет всем",
        "12 + 34 😀",
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS[:3]), (0, german), (None, german)]
    docs = with_conflicting_columns(create_df(spark, rows), "score rejected label row")
    result = (
        identifier.identify(docs)
        .where("doc_id IS NOT NULL")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rejected for row in result] == [False] * 3 + [True] * 6
    assert [row.lang_pred for row in result[:3] + result[5:]] == ["de"] * 3 + [
        "und"
    ] * 4
    assert {row.lang_pred for row in result[3:5]} <= {"de", "en", "es", "fr"}
    assert [row.score for row in result[5:]] == [0] * 4
    filtered = filter_identified(docs, identifier)
    assert filtered.columns == docs.columns
    assert sort_rows(filtered.select("doc_id", "score").collect()) == [
        (n, "extra") for n in (0, 0, 1, None)
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, "text", None), (2, None, "en")], [(1, "und", False), (2, "und", True)]),
        ([(1, "one short text", "en")], [(1, "en", False)]),
    ],
)
def test_language_id_with_little_or_no_training_data(spark, rows, expected):
    docs = create_df(spark, rows, "doc_id bigint, text string, lang string")
    result = (
        LanguageIdentifier(docs)
        .identify(docs)
        .select("doc_id", "lang_pred", "rejected")
    )
    assert sort_rows(result.collect()) == expected


@pytest.fixture(scope="module")
def uneven_languages(spark):
    """Return an imbalanced corpus of random synthetic words: three common languages and a rare one."""
    rng, rows = random.Random(0), []
    han_chars = "".join(map(chr, range(0x4E00, 0x4E10)))
    languages = [
        ("aa", "abcd", 300),
        ("bb", "cdef", 300),
        ("cc", "efgh", 300),
        ("small", han_chars, 3),
    ]
    for lang, alphabet, n_docs in languages:
        words = ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(30)]
        for _ in range(n_docs):
            rows.append((len(rows), " ".join(rng.choices(words, k=60)), lang))
    edge_cases = [
        (1000 + n, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, rows[-1][1] * 2000])
    ]
    return create_df(
        spark, [*rows, rows[-1], *edge_cases], "doc_id bigint, text string, lang string"
    )


def test_rare_language_is_identified_when_models_exceed_broadcast_limit(
    uneven_languages,
):
    docs = with_conflicting_columns(uneven_languages, "key sums ngram n score")
    join_identifier = LanguageIdentifier(docs, max_ngrams=500)
    assert join_identifier.languages == ["aa", "bb", "cc", "small"]
    result, expected = (
        identifier.identify(docs).toPandas().sort_values("doc_id", ignore_index=True)
        for identifier in (join_identifier, LanguageIdentifier(docs))
    )
    rare_docs = result[result.lang == "small"]
    assert list(rare_docs.lang_pred) == ["small"] * 4 and not rare_docs.rejected.any()
    assert np.allclose(
        result.cross_entropy, expected.cross_entropy, rtol=1e-5, equal_nan=True
    )
    float_columns = ["cross_entropy", "score"]
    assert result.drop(columns=float_columns).equals(
        expected.drop(columns=float_columns)
    )


def test_unsampled_language_is_calibrated_on_its_own_texts(spark):
    # Two synthetic languages: one repetitive, one made of random letters.
    rng = random.Random(0)
    rows = [(n, "abc " * 50, "plain") for n in range(2000)]
    rows += [
        (2000 + n, "".join(rng.choices("αβγδεζηθ ", k=20_000)), "rich")
        for n in range(2)
    ]
    docs = create_df(spark, rows, "doc_id bigint, text string, lang string")
    assert (
        filter_identified(docs, LanguageIdentifier(docs, calibration_docs=50)).count()
        == 2002
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark, larger_corpus_dir):
    labels = spark.read.parquet(f"{larger_corpus_dir}/labels.parquet")
    result = queries.document_toxicity(spark, larger_corpus_dir).where("held_out")
    result = result.join(labels, "doc_id").toPandas()
    assert result.predicted[result.toxic == 1].mean() >= 0.9
    assert result.toxic[result.predicted == 1].mean() >= 0.95


def test_toxicity_handles_edge_cases_and_is_independent_of_text_length(spark):
    rng = random.Random(0)
    # "grawlix" is a synthetic placeholder for a toxic word.
    texts = [
        " ".join(random_words(rng, 40, 300) + ["Grawlix!"] * (n % 4 == 0))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = create_df(spark, [*enumerate(texts), (4, texts[4]), (5, None), (None, "w1")])
    scorer = ToxicityScorer(
        with_conflicting_columns(docs, "label toxic n"),
        create_df(spark, labels, LABEL_SCHEMA),
    )

    toxic_text = "w1 w2 grawlix w3 w4. "
    benign_text = "w1 w2 w5 w3 w4. "
    rows = enumerate(
        [
            toxic_text,
            toxic_text * 40_000,
            benign_text,
            benign_text * 40_000,
            *EDGE_CASE_TEXTS,
        ]
    )
    scored = scorer.score(
        with_conflicting_columns(create_df(spark, rows), "score log_ratio")
    ).orderBy("doc_id")
    scores = [row.score for row in scored.collect()]
    assert min(scores[:2]) > 0.9 and max(scores[2:]) < 0.3
    assert scores[4:7] == [0, 0, 0]


def test_broadcast_and_join_scoring_keep_singleton_ngrams_in_large_models(spark):
    rng = random.Random(0)
    benign_texts = [" ".join(random_words(rng, 1000, 50_000)) for _ in range(400)]
    # "grawlix" is a synthetic placeholder for a toxic word.
    toxic_texts = [f"w{n} grawlix" for n in range(30)]
    docs = create_df(spark, enumerate(toxic_texts + benign_texts))
    labels = create_df(spark, [(n, int(n < 30)) for n in range(430)], LABEL_SCHEMA)
    eval_docs = create_df(
        spark,
        enumerate(["w7 grawlix", "w77 grawlix", benign_texts[0], *EDGE_CASE_TEXTS]),
    )

    def compute_log_ratios(**options):
        scored = ToxicityScorer(docs, labels, **options).score(eval_docs)
        return [row.log_ratio for row in scored.orderBy("doc_id").collect()]

    examples = docs.selectExpr("doc_id < 30 AS label", "text")
    counts = collect_counts(
        count_ngrams(examples, word_symbols, 2, once_per_text=True), 2, 10**9
    )
    assert len(counts.counts) > 390_000
    (toxic_symbol,) = word_symbols(pa.array(["grawlix"])).symbols
    unpruned_models = KneserNey(
        counts, word_symbols, is_shared=lambda symbols: symbols != toxic_symbol
    )
    entropies, _ = unpruned_models.cross_entropies(
        eval_docs.orderBy("doc_id").toArrow()["text"].combine_chunks()
    )
    expected = pytest.approx(entropies[:, 0] - entropies[:, 1], abs=1e-5)
    assert compute_log_ratios() == expected
    assert compute_log_ratios(broadcast_ngrams=5000) == expected


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 1)], 1)])
def test_toxicity_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = create_df(spark, [(1, "some words")])
    scorer = ToxicityScorer(docs, create_df(spark, labels, LABEL_SCHEMA))
    assert scorer.score(docs).first().score == pytest.approx(score, abs=0.01)
    assert scorer.score(create_df(spark, [])).collect() == []


def test_models_too_large_for_one_broadcast_do_not_shuffle_ngrams_or_texts(
    spark, monkeypatch
):
    rng = random.Random(0)
    # "grawlix" is a synthetic placeholder for a toxic word.
    texts = [
        " ".join(random_words(rng, 40, 300) + ["grawlix"] * (n % 4 == 0))
        for n in range(200)
    ]
    docs = create_df(spark, enumerate([*texts, texts[0], *EDGE_CASE_TEXTS]))
    labels = create_df(spark, [(n, int(n % 4 == 0)) for n in range(200)], LABEL_SCHEMA)
    expected = dict(
        ToxicityScorer(docs, labels).score(docs).select("doc_id", "log_ratio").collect()
    )

    monkeypatch.delattr(text_models, "_CountTables")
    with settings(spark, {BROADCAST_ROWS_KEY: 0, ROWS_PER_TASK_KEY: 2000}):
        scorer = ToxicityScorer(docs, labels, broadcast_ngrams=5000)
        result = scorer.score(docs).select("doc_id", "log_ratio")
    assert dict(result.collect()) == pytest.approx(expected, abs=1e-9)
    shuffles = [
        node
        for node in get_query_plan(result, "formatted").split("\n\n")[1:]
        if "Exch" in node
    ]
    assert shuffles and not any("text#" in node for node in shuffles)
