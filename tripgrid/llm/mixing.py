"""Weighted source mixing with a low-discrepancy schedule, in pure Spark SQL.

Each source's documents are shuffled and concatenated once per epoch, then split into fixed-size
blocks. The mix is a sequence of slots that each hold one block. Slot ``i`` maps to the point
``i / golden ratio`` modulo 1 and is assigned to the source whose cumulative weight range contains
that point; a source's n-th slot holds its n-th block. The points are evenly distributed, so any
contiguous range of slots has approximately the same source proportions as the full mix.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripgrid.functions.sql import double, exprs
from tripgrid.llm.frames import (
    deduplicate_by_key,
    assign_slices,
    running_total,
    slice_count,
    replicate_rows,
)
from tripgrid.operators.ordering import number_rows, sorted_by
from tripgrid.runtime import checkpoint, checkpoint_and_count, apply_join_hint

_SIZE = r"BIGINT(coalesce(regexp_count(STRING(text), '\\S+'), 0))"
# Document join key, shared by duplicate rows. Using a struct makes the join null-safe.
_DOCUMENT = (
    "struct(BIGINT(doc_id) AS doc_id, struct(STRING(source) AS name) AS source, "
    "xxhash64(STRING(text)) AS text_hash)"
)
_POINTS_PER_CELL = 64


def cycling_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.selectExpr("STRING(source) AS source").distinct()
    numbered = number_rows(sorted_by(sources, "source IS NULL", "source"), ["true"])
    weight = f"array({', '.join(map(double, cycle))})[INT((row_no - 1) % {len(cycle)})] AS weight"
    return numbered.selectExpr("source", weight)


class Mix:
    """A mix of ``docs`` (``doc_id``, ``text``, ``source``) by ``weights`` (``source``, ``weight``).

    Sizes are word counts, split on ASCII whitespace. A total of ``budget`` times the corpus size is
    allocated to sources by weight. Each source is capped at ``max_epochs`` times its own size, and
    any shortfall is redistributed to the others. Targets are met to the nearest word, and the
    result is deterministic for a given ``seed`` regardless of partitioning.

    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Null and blank texts have size 0 and are never sampled; long texts span multiple blocks.
    Duplicate rows and rows with a null id each count separately. Other columns do not affect the
    mix, and empty input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_epochs: int = 3,
        block_words: int = 2048,
        seed: int = 0,
    ):
        self._docs = docs
        self._block_words = block_words
        self._seed = int(seed)
        doc_sizes = docs.selectExpr(f"{_DOCUMENT} AS document", f"{_SIZE} AS size")
        distinct_docs = doc_sizes.groupBy("document", "size").agg(
            expr("count(*) AS n_copies")
        )
        distinct_docs, self._n_documents = checkpoint_and_count(
            distinct_docs, "n_copies"
        )
        distinct_docs = distinct_docs.selectExpr("*", "document.source")
        self._documents = replicate_rows(distinct_docs)

        source_stats, self._n_sources = checkpoint_and_count(
            _compute_source_stats(distinct_docs, weights, max_epochs)
        )
        quotas = _allocate_budget(source_stats, budget).selectExpr(
            "*",
            f"(quota + {block_words - 1}) div {block_words} AS n_blocks",
            f"xxhash64({self._seed}, source) AS lot",
        )
        source_ranges = running_total(
            assign_slices(quotas, self._n_sources), [], ["lot", "source"], "n_blocks"
        )
        source_ranges = source_ranges.selectExpr("*", "before + n_blocks AS end_point")
        self._sources = checkpoint(source_ranges.drop("lot", "slice_no", "before"))
        self._pieces = checkpoint(
            self._blocks().join(self._slots(), ["source", "block"])
        )

    def schedule(self) -> DataFrame:
        """Return the document and word range at each ``slot`` and ``offset`` of the mix."""
        return self._pieces.selectExpr(
            "slot",
            "offset",
            "source.name AS source",
            "document.doc_id",
            "epoch",
            "first_word",
            "n_words",
        )

    def usage(self) -> DataFrame:
        """Return each row's ``size``, ``source_size``, source ``target`` and words ``taken``."""
        sampled_words = self._pieces.groupBy("document", "copy").agg(
            expr("sum(n_words) AS taken")
        )
        return (
            self._with_sources(self._documents)
            .join(sampled_words, ["document", "copy"], "left")
            .selectExpr(
                "document.doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
            )
        )

    def documents(self, whole: bool = False) -> DataFrame:
        """Return the rows of ``docs`` in mix order, once per epoch in which they are sampled.

        The document that crosses its source's target is truncated. With ``whole``, it is instead
        kept intact or dropped, whichever is closer to the target, and kept on a tie. Rows with the
        same id, source and text all take their other columns from the row that sorts first.
        """
        occurrences = self._pieces.groupBy("document", "size", "copy", "epoch").agg(
            *exprs("sum(n_words) AS n_words", "min(struct(slot, offset)) AS place")
        )
        keyed_docs = self._docs.selectExpr(
            f"{_DOCUMENT} AS document", "struct(*) AS row"
        )
        if not self._documents.filter("copy > 1").isEmpty():
            keyed_docs = deduplicate_by_key(keyed_docs, "document")
        sampled = keyed_docs.join(occurrences.hint("merge"), "document")
        if whole:
            return (
                sampled.filter("2 * n_words >= size").orderBy("place").select("row.*")
            )
        words = r"split(row.text, '(?<=\\S)(?=\\s)')"
        text = f"IF(n_words = size, row.text, array_join(slice({words}, 1, INT(n_words)), ''))"
        truncated = sampled.select(
            col("row").withField("text", expr(text)).alias("row"), "place"
        )
        return truncated.orderBy("place").select("row.*")

    def _with_sources(self, df: DataFrame) -> DataFrame:
        return df.join(apply_join_hint(self._sources, self._n_sources), "source")

    def _blocks(self) -> DataFrame:
        """Shuffle each source's documents per epoch and split them into blocks, up to its quota."""
        block_size = self._block_words
        shuffled = (
            self._with_sources(self._documents)
            .filter("size > 0 AND quota > 0")
            .selectExpr(
                "*", "explode(sequence(0, INT((quota - 1) div source_size))) AS epoch"
            )
            .selectExpr("*", f"xxhash64({self._seed}, epoch, copy, document) AS lot")
        )
        sliced = assign_slices(shuffled, self._n_documents)
        with_offsets = running_total(
            sliced, ["source", "epoch"], ["lot", "document", "copy"], of="size"
        )
        return (
            with_offsets.selectExpr("*", "epoch * source_size + before AS low")
            .filter("low < quota")
            .selectExpr("*", "least(low + size, quota) AS high")
            .selectExpr(
                "*",
                f"explode(sequence(low div {block_size}, (high - 1) div {block_size})) AS block",
            )
            .selectExpr(
                *("source", "block", "document", "copy", "size", "epoch"),
                f"greatest(low - block * {block_size}, 0) AS offset",
                f"greatest(block * {block_size} - low, 0) AS first_word",
                f"least(high, (block + 1) * {block_size}) - greatest(low, block * {block_size}) AS n_words",
            )
        )

    def _slots(self) -> DataFrame:
        """Assign each ``slot`` a ``source``, with its rank within that source as ``block``.

        Points are multiples of ``1 / n_slots``. Each multiple occurs exactly once, so every source
        gets exactly as many slots as it has blocks.
        """
        spark = self._docs.sparkSession
        n_slots = self._sources.selectExpr("coalesce(max(end_point), 0)").first()[0]
        point = f"BIGINT(CAST(id AS DECIMAL(19)) * {_golden_ratio_stride(n_slots)} % {max(n_slots, 1)})"
        points = spark.range(n_slots).selectExpr(
            "id AS slot", f"{point} AS point", f"{point} div {_POINTS_PER_CELL} AS cell"
        )
        source_ranges = self._sources.filter("n_blocks > 0").selectExpr(
            "source",
            "end_point - n_blocks AS first_point",
            "end_point - 1 AS last_point",
        )
        slots_per_slice = n_slots // slice_count(spark, n_slots) + 1
        assigned = (
            points.join(_explode_by_cell(source_ranges).hint("merge"), "cell")
            .filter("point BETWEEN first_point AND last_point")
            .selectExpr("slot", "source", f"slot div {slots_per_slice} AS slice_no")
        )
        ranked = running_total(assigned, ["source"], ["slot"], of="1")
        return ranked.selectExpr("slot", "source", "before AS block")


def _compute_source_stats(
    documents: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size``, ``weight`` and word limit (``most``)."""
    source_sizes = documents.groupBy("source").agg(
        expr("sum(size * n_copies) AS source_size")
    )
    source_weights = weights.groupBy(
        expr("struct(STRING(source) AS name) AS source")
    ).agg(expr("max(nanvl(DOUBLE(weight), 0D)) AS given"))
    return source_sizes.join(source_weights, "source", "left").selectExpr(
        "source",
        "source_size",
        "greatest(given, 0D) AS weight",
        f"IF(given > 0, source_size * {int(max_epochs)}, 0) AS most",
    )


def _allocate_budget(source_stats: DataFrame, budget: float) -> DataFrame:
    """Return each source's ``source_size``, ``target`` and ``quota`` (the target in whole words).

    Uses water-filling: capping saturated sources raises the ``level`` (words per unit of weight)
    for the rest, which may saturate more of them. Each iteration runs one aggregation over sources.
    """
    level, next_level = -1.0, 0.0
    while next_level > level:
        level = next_level
        is_capped = f"most <= weight * {double(level)}"
        remaining_budget = (
            f"sum(source_size) * {double(budget)} - sum(IF({is_capped}, most, 0))"
        )
        words_per_weight = (
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0, weight)))"
        )
        next_level = source_stats.selectExpr(
            f"coalesce({words_per_weight}, 0D)"
        ).first()[0]
    target = f"least(most, weight * {double(level)}) AS target"
    allocations = source_stats.selectExpr("source", "source_size", target)
    return allocations.selectExpr("*", "BIGINT(round(target)) AS quota")


def _explode_by_cell(source_ranges: DataFrame) -> DataFrame:
    """Explode each range to one row per overlapping ``cell``, in two steps to keep arrays small."""
    first_cell, last_cell = (
        f"{bound}_point div {_POINTS_PER_CELL}" for bound in ("first", "last")
    )
    runs = source_ranges.selectExpr(
        "*", f"explode(sequence({first_cell}, {last_cell}, 4096)) AS run"
    )
    cells = f"explode(sequence(run, least(run + 4095, {last_cell}))) AS cell"
    return runs.repartition("run").selectExpr(*source_ranges.columns, cells)


def _golden_ratio_stride(n_slots: int) -> int:
    """Return the smallest integer >= ``round(n_slots / golden ratio)`` coprime to ``n_slots``."""
    stride = round(n_slots * (math.sqrt(5) - 1) / 2)
    while math.gcd(stride, n_slots) != 1:
        stride += 1
    return stride
