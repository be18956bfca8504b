"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Vectors are encoded as binary codes using a rotation fitted on a sample. Candidates and queries are
each hash-partitioned into blocks that fit in a task. For each pair of blocks, a task indexes the
code substrings, retrieves all codes within a query's Hamming radius, and reranks the matches using
the original float vectors. The per-block top-k results are then merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from tripgrid.kernels import ragged
from tripgrid.llm.kernels.hamming import SUBSTRING_BITS, Codebook, MultiIndex
from tripgrid.llm.vectors import (
    IS_USABLE,
    Shape,
    as_vectors,
    sample_unit_vectors,
    to_matrix,
)
from tripgrid.runtime import checkpoint


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_substrings: int = 8,
    recall: float = 0.96,
    sample_size: int = 10_000,
    block_numbers: int = 2**22,
) -> DataFrame:
    """Return the approximate top ``k`` candidates by inner product for each query.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``, the double-precision inner product. Ties go to the smaller id, and a
    query never matches its own id. Codes consist of ``n_substrings`` 16-bit substrings. The
    codebook is fitted, and the radius tuned to ``recall``, on at most ``sample_size`` candidates.
    All candidates are indexed, in blocks of about ``block_numbers`` vector components.

    Rows with a null id are dropped, as are vectors that are null, empty, all zeros or contain null
    or non-finite values. Rows are deduplicated by id, keeping the vector that sorts last. Shorter
    vectors are zero-padded. Other columns are ignored, and no rows are returned if either input is
    empty.
    """
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    query_shape = Shape.of(queries)
    candidate_shape = Shape.of(candidates)
    dim = max(query_shape.width, candidate_shape.width)
    sample = sample_unit_vectors(candidates, sample_size, dim)
    codebook = Codebook.fit(sample, n_substrings * SUBSTRING_BITS, k, recall)

    def search_block(batch: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        candidate_ids = ragged.to_numpy(block["id"])
        query_ids = ragged.to_numpy(batch["id"])
        results = [(candidate_ids[:0], candidate_ids[:0], np.empty(0))]
        if len(block) and len(batch):
            index = MultiIndex(to_matrix(block["vector"], dim), codebook)
            for query_id, query in zip(query_ids, to_matrix(batch["vector"], dim)):
                self_match = slice(
                    *(
                        np.searchsorted(candidate_ids, query_id, side)
                        for side in ("left", "right")
                    )
                )
                indices, scores = index.search(query, k, barred=self_match)
                results.append(
                    (np.full(len(indices), query_id), candidate_ids[indices], scores)
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    # Equal batch and block sizes minimize the shuffle. Shrink batches only to keep all cores busy.
    n_batches, n_blocks = (
        shape.n_rows * dim // block_numbers + 1
        for shape in (query_shape, candidate_shape)
    )
    n_batches = max(
        n_batches, queries.sparkSession.sparkContext.defaultParallelism // n_blocks
    )
    batches = _spread(queries, "batch", n_batches, "block", n_blocks).groupBy(
        "batch", "block"
    )
    blocks = _spread(candidates, "block", n_blocks, "batch", n_batches).groupBy(
        "batch", "block"
    )
    matches = batches.cogroup(blocks).applyInArrow(
        search_block, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    valid_vectors = as_vectors(embeddings).filter(f"id IS NOT NULL AND {IS_USABLE}")
    return checkpoint(valid_vectors.groupBy("id").agg(expr("max(vector) AS vector")))


def _spread(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash rows into buckets and replicate them once per bucket on the other side of the cogroup.

    The partition count is set explicitly because the tasks are compute-heavy for their data size.
    """
    replicated = df.selectExpr(
        "*",
        f"INT(pmod(xxhash64(id), {n_buckets})) AS {bucket_col}",
        f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
    )
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return replicated.repartition(
        4 * min(n_buckets * n_replicas, shuffle_partitions), "batch", "block"
    )
