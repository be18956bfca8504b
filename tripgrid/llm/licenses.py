"""License detection by matching digests of normalized text.

Normalization follows the SPDX matching guidelines and ignores case, punctuation, whitespace, list
markers, copyright lines, the licensor's name and spelling variants. Any other difference, even a
single word, changes the digest. Texts are hashed in the task that reads them, so only digests are
joined.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from tripgrid.functions.sql import exprs
from tripgrid.llm.frames import text_column, replicate_rows
from tripgrid.llm.license_catalog import CATEGORIES, known_licenses
from tripgrid.runtime import checkpoint, checkpoint_and_count, apply_join_hint
from tripgrid.schemas import add_missing_columns

# Spelling variant -> canonical spelling.
_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Prefix and suffix phrases that surround the licensor's name.
_NAME_DELIMITERS = {
    "neither the name of": "contributors may be used",
    "software is provided by": "as is and any",
    "in no event shall": "be liable",
}
_NAME = r"(?:\S+ ){1,16}?"

_LINE_START = r"(?m)^[^\pL\pN\n©(]*+"
_REST_OF_NOTICE = r".*+(?:\n[^\pL\pN\n]*+(?:(?:all )?rights )?reserved)?"
# Require a symbol, year or placeholder so wrapped lines that start with "copyright" do not match.
_COPYRIGHT_LINE = (
    r"(?:copyright\h*(?:©|\(c\)|\d|[<\[{])|©|\(c\)\h*(?:\d|copyright))"
    + _REST_OF_NOTICE
)
# A notice on the first line or directly below the title needs none of these markers.
_OPENING_NOTICE = r"\A([^\pL\pN]*+(?:.*+\n[^\pL\pN]*+)??)copyright\h" + _REST_OF_NOTICE
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\h"
_SEPARATOR = r"[^\pL\pM\pN\n]"


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match documents (``doc_id``, ``text``) against a license catalog.

    ``catalog`` has ``license``, ``category`` and a ``text`` or its ``digest``, and defaults to
    ``known_licenses``. Both the full text and each line are matched, so a document can be a license
    or contain a one-line notice. Returns, per document: ``doc_id``; ``digest``, the SHA-256 of the
    normalized text; ``license``, the full-text match, if any; ``notices``, the sorted licenses
    matched by single lines; and ``category``, the most restrictive among all matches, or null.

    Null text is treated as empty and matches nothing; long texts are not truncated. Duplicate rows
    and rows with a null id each produce an output row. If several licenses have the same text, the
    first by name is returned. Other columns are ignored, and empty input returns no rows.
    """
    catalog = known_licenses(docs.sparkSession) if catalog is None else catalog
    strictness = array_position(lit(list(CATEGORIES)), col("category")).alias(
        "strictness"
    )
    license_lookup = (
        add_missing_columns(catalog, {"text": "string", "digest": "string"})
        .withColumn("unit", coalesce("digest", _digest(_normalize_lines(col("text")))))
        .filter("unit != sha2('', 256)")
        .groupBy("unit")
        .agg(F.min(struct("license", strictness, "category")).alias("known"))
    )

    # Position 0 holds the full text, followed by the individual lines.
    normalized = docs.select("doc_id", _normalize_lines(text_column()).alias("lines"))
    text_and_lines = concat(array("lines"), split("lines", "\n"))
    exploded = normalized.withColumn("version", xxhash64("lines")).select(
        "*", posexplode_outer(text_and_lines)
    )
    digests = exploded.select(
        "doc_id",
        "version",
        expr("pos = 0 AS is_whole"),
        _digest(col("col")).alias("unit"),
    )
    joined = digests.join(
        apply_join_hint(*checkpoint_and_count(license_lookup)), "unit", "left"
    )
    agg_exprs = exprs(
        "max(IF(is_whole, unit, NULL)) AS digest",
        "max(IF(is_whole, known.license, NULL)) AS license",
        "sort_array(collect_set(IF(is_whole, NULL, known.license))) AS notices",
        "max(struct(known.strictness, known.category)).category AS category",
    )
    scan_results = (
        joined.filter("is_whole OR known IS NOT NULL")
        .groupBy("doc_id", "version")
        .agg(*agg_exprs, expr("count_if(is_whole) AS n_copies"))
    )
    return replicate_rows(checkpoint(scan_results)).drop("version", "copy")


def _normalize_lines(text: Column) -> Column:
    """Normalize text to lowercase words separated by single spaces, preserving newlines."""
    lowercased = replace(lower(coalesce(text, lit(""))), lit("\r\n"), lit("\n"))
    body = regexp_replace(
        lowercased, f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    body = regexp_replace(body, _OPENING_NOTICE, "$1")
    padded = replace(replace(body, lit("&"), lit(" and ")), lit("\n"), lit(" \n "))
    return regexp_replace(padded, f"{_SEPARATOR}+", " ")


def _digest(lines: Column) -> Column:
    """Join normalized lines, standardize spelling, strip licensor names and return the SHA-256."""
    words = concat(lit(" "), replace(lines, lit("\n "), lit("")), lit(" "))
    canonical = reduce(
        lambda text, pair: replace(text, *(lit(f" {word} ") for word in pair)),
        _SPELLINGS.items(),
        words,
    )
    for prefix, suffix in _NAME_DELIMITERS.items():
        canonical = regexp_replace(
            canonical, f" {prefix} {_NAME}{suffix} ", f" {prefix} {suffix} "
        )
    has_variant = words.rlike(f" (?:{'|'.join([*_SPELLINGS, *_NAME_DELIMITERS])}) ")
    return sha2(trim(when(has_variant, canonical).otherwise(words)), 256)
