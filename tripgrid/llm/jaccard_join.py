"""An exact Jaccard self-join over word shingles, using frequency-ordered prefix filtering.

1. Identical texts are deduplicated, and each shingle's document frequency is computed.
2. Each set is sorted rarest shingle first. Two similar sets must share a shingle in their short
   *prefixes*. Most prefixes contain only shingles unique to their text; those sets are pruned.
3. The remaining sets are joined on their prefix shingles. To keep that join linear among near
   duplicates, sets that share a prefix shingle with the same leader form a *family*, and each set
   is joined to its candidate families rather than to each of their members.
4. Families are split into blocks, and a pair of blocks forms a tile. Within a tile, each candidate
   pair goes through the length, positional and suffix filters, and is verified once.

Shingles are compared by 56-bit hashes.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from tripgrid.functions.sql import exprs
from tripgrid.kernels import ragged
from tripgrid.llm.duplicates import (
    LINK_SUMMARY_SCHEMA,
    TileLinkSummary,
    assign_components,
    assign_tiles,
    deduplicate_by_digest,
)
from tripgrid.llm.frames import deduplicate_by_key, text_column, join_aggregates
from tripgrid.llm.kernels.prefix_join import PrefixJoinTile, shingle_sets
from tripgrid.llm.shards import ROW_BYTES, Entries, ShardTotals, Load, Shards
from tripgrid.runtime import checkpoint, checkpoint_and_count, apply_join_hint

# Sets larger than this count as multiple sets when sizing blocks.
_GRAMS_PER_SET = 512
_HASH_BITS = 56
_BLOCK_ID_EXPR = "pmod(xxhash64(node), n_blocks)"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_size: int = 512,
) -> DataFrame:
    """Link documents (``doc_id``, ``text``) with a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    the connected component) and ``n_links`` (the number of directly linked rows, including exact
    duplicates). ``block_size`` is the approximate number of shingle sets on each side of a tile; it
    does not affect the result.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null and blank texts have no shingles and are
    never linked, and long texts are not truncated. Repeated rows are treated as ordinary
    duplicates. A row with a null id is linked as usual, and a component with only null ids has a
    null ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    grouped = _group_texts(
        docs, shingle_words, threshold, block_size, counts_links=True
    )
    return grouped.members.join(grouped.texts, "digest").selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "IF(size = 0, id, component_id) AS component_id",
        "IF(size = 0, 0, n_links) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_size: int = 512,
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_join`` component, with all its columns.

    Exactly one row per component is kept, even if that row is repeated. Rows with null or blank
    text are all kept.
    """
    grouped = _group_texts(
        docs, shingle_words, threshold, block_size, counts_links=False
    )
    representatives = grouped.texts.filter("leads").selectExpr(
        "struct(first_id AS id, digest) AS key", "leads"
    )
    join_key = struct(expr("BIGINT(doc_id) AS id"), _digest_column()).alias("key")
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    is_blank = r"NOT coalesce(STRING(row.text), '') RLIKE '\\S'"
    if grouped.has_repeats:
        keyed_docs = deduplicate_by_key(
            keyed_docs.filter(f"NOT ({is_blank})"), "key"
        ).union(keyed_docs.filter(is_blank))
    flagged_docs = keyed_docs.join(representatives.hint("merge"), "key", "left")
    return flagged_docs.filter(f"leads OR {is_blank}").select("row.*")


def _digest_column() -> Column:
    return expr("unhex(sha2(coalesce(STRING(text), ''), 256))").alias("digest")


class _TextGroups(NamedTuple):
    """Each row's ``id`` and ``digest``, and each digest's shingle set ``size`` and component."""

    members: DataFrame
    texts: DataFrame
    has_repeats: bool


def _group_texts(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    block_size: int,
    counts_links: bool,
) -> _TextGroups:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(expr("BIGINT(doc_id) AS id"), _digest_column(), text_column())
    members = checkpoint(texts.selectExpr("id", "digest", f"{ROW_BYTES} AS n_bytes"))
    nodes = deduplicate_by_digest(members)
    load_stats = Load.of(members, "id", "digest")
    if load_stats.has_hot_row:
        texts = texts.distinct()

    # Route each node to the shard of its first occurrence, so its text can be looked up locally.
    node_rows = nodes.withColumnRenamed("first_id", "id")
    combined = texts.unionByName(node_rows, allowMissingColumns=True)
    shards = Shards(combined, load_stats.n_bytes, "id", "digest")
    sets = checkpoint(
        _build_frequency_ordered_sets(shards, shingle_words, threshold_ratio)
    )
    link_summaries = _find_links(
        sets.filter("size(grams) > 0"), threshold_ratio, block_size, counts_links
    )
    components = assign_components(
        nodes.join(sets.select("node", "size"), "node"), link_summaries
    )
    return _TextGroups(members, components, load_stats.has_repeats)


def _build_frequency_ordered_sets(
    shards: Shards, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each node's set ``size`` and its shared ``grams``, rarest first.

    ``grams`` is empty if the prefix has no shared shingle. A gram packs a shingle's log frequency
    into the high bits and its hash into the low bits, so grams sort by frequency. Shingles are
    counted by truncated hash; a collision only inflates frequencies and never drops a link.
    """
    key_mask, (numerator, denominator) = (
        shards.short_key_mask,
        threshold.as_integer_ratio(),
    )

    def count_shingles(shard: pa.Table) -> Entries:
        _, hashes = shingle_sets(_extract_node_texts(shard)["text"], shingle_words)
        keys, n_texts = np.unique(hashes & key_mask, return_counts=True)
        return {"key": keys, "n_texts": n_texts}

    def build_sorted_sets(shard: pa.Table, shared_counts: ShardTotals) -> pa.Table:
        nodes = _extract_node_texts(shard)
        text_indices, hashes = shingle_sets(nodes["text"], shingle_words)
        key_indices = shared_counts.keys.find(hashes & key_mask)
        sizes = np.bincount(text_indices, minlength=len(nodes))
        n_shared = np.bincount(text_indices[key_indices >= 0], minlength=len(nodes))
        is_candidate = n_shared * denominator >= sizes * numerator

        selected = np.flatnonzero((key_indices >= 0) & is_candidate[text_indices])
        log_frequency = (
            3 * np.log2(shared_counts.values["n_texts"][key_indices[selected]])
        ).astype(np.int64)
        grams = log_frequency << _HASH_BITS | (
            hashes[selected] >> 64 - _HASH_BITS
        ).view(np.int64)
        gram_lists = ragged.to_lists(
            n_shared * is_candidate, grams[np.lexsort((grams, text_indices[selected]))]
        )
        return pa.table(
            {
                "node": nodes["node"],
                "weight": nodes["weight"],
                "size": sizes,
                "grams": gram_lists,
            }
        )

    counts = shards.add_up(
        count_shingles,
        {"n_texts": (np.int64, np.add)},
        lambda _, totals: totals["n_texts"] > 1,
    )
    schema = "node bigint, weight bigint, size bigint, grams array<bigint>"
    return shards.map(build_sorted_sets, schema, counts)


def _extract_node_texts(shard: pa.Table) -> pa.Table:
    is_node = pc.is_valid(shard["node"])
    node_rows = shard.filter(is_node)
    text_rows = shard.filter(pc.invert(is_node))
    texts = text_rows["text"].take(
        pc.index_in(node_rows["digest"], text_rows["digest"].combine_chunks())
    )
    return node_rows.select(["node", "weight"]).append_column("text", texts)


def _find_links(
    sets: DataFrame, threshold: Fraction, block_size: int, counts_links: bool
) -> DataFrame:
    """Join the sets on their prefix grams and return the links as ``LINK_SUMMARY_SCHEMA`` rows."""
    postings = _shared_prefixes(sets, threshold)
    assignments = postings.groupBy("node").agg(
        *exprs("min(leader) AS family", "min(size) AS size")
    )
    assignments, n_skewed = checkpoint_and_count(
        _with_block_counts(assignments, block_size), "n_blocks > 1"
    )
    if n_skewed == 0:
        return _join_tiles(
            sets, _find_candidate_families(postings, assignments), threshold
        )

    # Jaccard distance is a metric: sets within half the maximum distance of a centre are all linked
    # to one another. If only the components are needed, a link to the centre is sufficient.
    core_threshold = (1 + threshold) / 2 if counts_links else threshold
    skewed_sets = sets.join(
        apply_join_hint(assignments.filter("n_blocks > 1").drop("size"), n_skewed),
        "node",
    )
    core_members = checkpoint(_find_core_members(skewed_sets, core_threshold))
    reassigned = assignments.join(core_members, "node", "left").selectExpr(
        "node", "size", "IF(root IS NULL, family, ~family) AS family"
    )
    candidates = _find_candidate_families(
        postings, checkpoint(_with_block_counts(reassigned, block_size))
    )
    core_weights = core_members.groupBy("root").agg(expr("sum(weight) AS total"))
    core_links = join_aggregates(core_members, core_weights, "root").selectExpr(
        "node", "root", "total - weight"
    )
    return _join_tiles(
        sets, candidates.filter("family >= 0 OR family != host"), threshold
    ).union(core_links)


def _shared_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return postings for each ``gram`` in multiple prefixes, with its minimum node as ``leader``.

    ``reach`` is the maximum size of a set that can be similar if this is their first common gram.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = f"(size * {numerator} + {denominator - 1}) div {denominator}"
    prefix = f"slice(grams, 1, INT(size(grams) - {min_overlap} + 1))"
    max_match_size = f"(size(grams) - position) * {numerator + denominator}L div {numerator} - size AS reach"
    postings = sets.selectExpr("*", f"posexplode({prefix}) AS (position, gram)")
    postings = postings.selectExpr("gram", "node", "size", max_match_size)
    leaders = postings.groupBy("gram").agg(
        *exprs("min(node) AS leader", "count(*) AS n_sets")
    )
    return checkpoint(
        join_aggregates(postings, leaders.filter("n_sets > 1").drop("n_sets"), "gram")
    )


def _with_block_counts(homes: DataFrame, block_size: int) -> DataFrame:
    n_blocks = f"ceil(sum(greatest(size / {_GRAMS_PER_SET}, 1)) / {block_size})"
    block_counts = homes.groupBy("family").agg(
        expr(f"least({n_blocks}, count(*)) AS n_blocks")
    )
    return join_aggregates(homes, block_counts, "family")


def _find_core_members(skewed_sets: DataFrame, core_threshold: Fraction) -> DataFrame:
    """Return the members of each family that are similar to its most typical set (``root``)."""
    typicality = "struct(size(grams) - size, grams[0], node)"
    centres = (
        skewed_sets.groupBy("family", "n_blocks")
        .agg(expr(f"max_by(struct(node, size, grams), {typicality}) AS centre"))
        .selectExpr("family", "centre", "explode(sequence(0, n_blocks - 1)) AS block")
    )
    numerator, denominator = core_threshold.as_integer_ratio()
    overlap = "size(array_intersect(grams, centre.grams))"
    return (
        skewed_sets.withColumn("block", expr(_BLOCK_ID_EXPR))
        .join(centres.hint("merge"), ["family", "block"])
        .filter(
            f"{overlap} * {numerator + denominator}L >= (size + centre.size) * {numerator}"
        )
        .selectExpr("node", "weight", "centre.node AS root")
    )


def _find_candidate_families(postings: DataFrame, homes: DataFrame) -> DataFrame:
    """Pair each node with the ``host`` families that share a prefix gram within the size bounds."""
    family_postings = postings.join(homes.drop("size"), "node")
    family_stats = family_postings.groupBy("gram", col("family").alias("host")).agg(
        *exprs(
            "min(n_blocks) AS host_blocks",
            "min(size) AS least_size",
            "max(reach) AS most_reach",
            "count(*) AS n_sets",
        )
    )
    return (
        join_aggregates(family_postings, family_stats, "gram")
        .filter(
            "least_size <= reach AND size <= most_reach AND (host != family OR n_sets > 1)"
        )
        .select("node", "family", "n_blocks", "host", "host_blocks")
        .distinct()
    )


def _join_tiles(sets: DataFrame, visits: DataFrame, threshold: Fraction) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("is_right")
        sizes, *sides = (
            ragged.to_numpy(tile[name]) for name in ("size", "is_left", "is_right")
        )
        summary = TileLinkSummary(tile)
        summary.add(*PrefixJoinTile(tile["grams"], sizes, threshold).links(*sides))
        return summary.to_arrow()

    candidate_blocks = visits.selectExpr(
        "*", "explode(sequence(0, host_blocks - 1)) AS host_block"
    )
    own_block = f"array(family, {_BLOCK_ID_EXPR})"
    other_block = "array(host, host_block)"
    tile_assignments = assign_tiles(candidate_blocks, own_block, other_block).select(
        "node", "tile", "is_left", "is_right"
    )
    return (
        tile_assignments.join(sets.hint("merge"), "node")
        .groupBy("tile")
        .applyInArrow(join_tile, LINK_SUMMARY_SCHEMA)
    )
