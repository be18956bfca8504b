"""Corpus operators applied to an input directory with their production settings.

Each function takes ``(spark, data_dir)`` and reads ``documents``, ``embeddings`` or ``labels``.
The SQL constants are equivalent DuckDB queries used to validate the results.
"""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.llm.embedding_dedup import deduplicate_embeddings
from tripgrid.llm.jaccard_join import jaccard_join
from tripgrid.llm.language_id import LanguageIdentifier
from tripgrid.llm.licenses import scan_licenses
from tripgrid.llm.mixing import Mix, cycling_weights
from tripgrid.llm.nearest_neighbours import nearest_neighbours
from tripgrid.llm.packing import pack_documents
from tripgrid.llm.substring_dedup import find_repeats
from tripgrid.llm.token_counts import count_tokens, read_tokenizer
from tripgrid.llm.toxicity import ToxicityScorer
from tripgrid.sources.inputs import get_input_path

SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"

# Hold out a third of the documents from training so the classifiers can be evaluated on them.
IS_HELD_OUT = "coalesce(crc32(BINARY(STRING(doc_id))) % 3 = 1, false)"

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, {_WORDS_SQL.format(text=_LOWER_SQL)} AS w FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 4, 1) + 1), lambda i: array_to_string(w[i:i + 4], ' ')
    )) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)
), reach (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL.format(text="text")} AS w FROM documents
), words AS (
    SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place, unnest(list_transform(
        range(1, len(w) - 11), lambda i: array_to_string(w[i:i + 12], ' ')
    )) AS passage
    FROM texts
), starts AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM words
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join(
        _read_table(spark, data_dir, "documents"), shingle_words=5, threshold=0.8
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document and hash the remainder."""
    kept_words_sql = (
        r"array_join(regexp_extract_all(coalesce(kept_text, ''), '\\S+', 0), ' ')"
    )
    return find_repeats(_read_texts(spark, data_dir), min_words=13).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({kept_words_sql}, 256) AS kept_sha256",
        "repeats",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with a cosine similarity of at least 0.9 and keep one per group."""
    return deduplicate_embeddings(
        _read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 4,096 tokens."""
    tokenizer = read_tokenizer(PACKING_TOKENIZER)
    return pack_documents(
        _read_texts(spark, data_dir), tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's full-text licence match and the licences its notices declare."""
    return scan_licenses(_read_texts(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than 512 tokens."""
    return count_tokens(
        _read_texts(spark, data_dir), read_tokenizer(COUNTING_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "BIGINT(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        "n_tokens > 512 AS over_limit",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and apply it to all of them."""
    docs = _read_table(spark, data_dir, "documents")
    identifier = LanguageIdentifier(docs.filter(f"NOT {IS_HELD_OUT}"))
    return identifier.identify(docs).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity scorer on two thirds of the labels and score every document."""
    docs = _read_texts(spark, data_dir)
    labels = _read_table(spark, data_dir, "labels")
    scored = ToxicityScorer(docs, labels.filter(f"NOT {IS_HELD_OUT}")).score(docs)
    return scored.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "INT(score >= 0.7D) AS predicted",
        "log_ratio",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights cycling through 1, 2 and 3, and report per-document usage."""
    docs = _read_table(spark, data_dir, "documents")
    return Mix(
        docs, cycling_weights(docs, SOURCE_WEIGHTS), budget=1.0, max_epochs=3
    ).usage()


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(get_input_path(data_dir, table))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents").select("doc_id", "text")
