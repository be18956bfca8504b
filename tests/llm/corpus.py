"""Small synthetic corpora and brute-force reference implementations for computing expected results."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "Ünï  cödé\xa0joined\x0b😀",
    "x" * 70_000,
    "a\0 a",
]
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_df(spark, rows, schema=TEXT_SCHEMA):
    """Create a DataFrame from tuples, with at most three partitions."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(3)


def with_conflicting_columns(df, names):
    """Add a constant column for each space-separated name, plus one with a dot in its name."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names.split(), "a.b"))
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng, n_words, n_kinds=5000):
    return [f"w{rng.randrange(n_kinds)}" for _ in range(n_words)]


def apply_random_edits(rng, words, n_edits):
    """Return a copy of ``words`` with up to ``n_edits`` substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def make_dedup_corpus(seed):
    """Build rows covering edge cases, duplicates, near-duplicate chains, shared passages and a tiny vocabulary."""
    rng = random.Random(seed)
    passage = random_words(rng, 45)
    base_words = random_words(rng, 120)
    word_lists = [random_words(rng, rng.randrange(1, 40), n_kinds=2) for _ in range(30)]
    word_lists += [
        apply_random_edits(rng, base_words, rng.randrange(4)) for _ in range(70)
    ]
    for _ in range(40):
        excerpt = passage[rng.randrange(6) : rng.randrange(15, 46)]
        word_lists.append(
            random_words(rng, rng.randrange(5))
            + excerpt
            + random_words(rng, rng.randrange(3))
        )
    for _ in range(12):
        word_lists.append(random_words(rng, rng.randrange(20, 200)))
        for _ in range(5):
            word_lists.append(apply_random_edits(rng, word_lists[-1], rng.randrange(3)))
    texts = [
        rng.choice([" ", " ", "\n", " \t"]).join(words) for words in word_lists
    ] + 2 * EDGE_CASE_TEXTS
    texts += [text.upper() for text in texts[25:35]]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [
        *rows,
        rows[40],
        rows[-20],
        (rows[0][0], rows[150][1]),
        (None, rows[160][1]),
    ]


def make_skewed_corpus():
    """Build skewed rows: a third are duplicates of one row, and a third share one text and a null id."""
    rng = random.Random(0)
    rows = [(doc_id, " ".join(random_words(rng, 30))) for doc_id in range(300)]
    return [*rows, *[(400, f"{rows[0][1]} more")] * 300, *[(None, rows[1][1])] * 300]


def min_component_ids(ids, edges):
    """Return the smallest non-null id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        merged = components[a] | components[b]
        for row in merged:
            components[row] = merged
    return [
        min((ids[r] for r in component if ids[r] is not None), default=None)
        for component in components
    ]


def brute_force_jaccard_groups(rows, shingle_size=5, threshold=Fraction(4, 5)):
    """Return (doc_id, n_shingles, component_id, n_links) for each row by comparing all pairs."""
    shingles = []
    for _, text in rows:
        words = split_words((text or "").translate(_ASCII_LOWER))
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingles.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if shingles[a]
        and len(shingles[a] & shingles[b]) >= threshold * len(shingles[a] | shingles[b])
    ]
    ids = [doc_id for doc_id, _ in rows]
    n_links = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    return list(zip(ids, map(len, shingles), min_component_ids(ids, edges), n_links))


def duplicate_word_positions(rows, ngram_size):
    """Return each row's word positions covered by an n-gram that also occurs in a row with a smaller id."""
    ranked_docs = [
        (float("inf") if i is None else i, split_words(text)) for i, text in rows
    ]
    doc_ngrams = [
        [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        for _, words in ranked_docs
    ]
    min_rank = {}
    for (rank, _), ngrams in zip(ranked_docs, doc_ngrams):
        for ngram in ngrams:
            min_rank[ngram] = min(min_rank.get(ngram, rank), rank)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if min_rank[ngram] < rank
            for offset in range(ngram_size)
        }
        for (rank, _), ngrams in zip(ranked_docs, doc_ngrams)
    ]
