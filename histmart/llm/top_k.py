"""Exact top-k inner product search by histogram selection.

Queries and candidates are hash-partitioned into blocks, and tasks score each pair of blocks (a tile).
The full score matrix is never stored or shuffled. Each iteration builds a per-query histogram over the
range containing the kth score and narrows that range to one bin. Once the range is a single value, a
final pass selects the scores above it and as many ties as needed, in ascending id order.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F

from histmart.operators.skew import top_n_per_key
from histmart.runtime import repartition_across_cores
from histmart.sources.scratch import stage

# Components and scores are clipped to this magnitude so that the difference of any two fits in a long.
MAX_MAGNITUDE = 2**61
# Number of queries a task scores at once.
_QUERY_BATCH_SIZE = 128


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: int = 256,
    skip_own_id: bool = True,
    bins: int = 1024,
    block_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query, with columns query_id, rank, vec_id and score.

    Each component x is quantised to floor(scale * x), and the score is the integer inner product. Ties are
    broken by ascending id. Rows with a null id, null vector, or null or non-finite component are dropped.
    Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the
    greatest vector. The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1 or bins < 2 or block_rows < 1:
        raise ValueError("k and block_rows must be positive, and bins at least 2")
    queries, candidates = (
        stage(_quantise_vectors(df, id_col, vector_col, scale))
        for df in (queries, candidates)
    )
    query_stats = _get_vector_stats(queries)
    candidate_stats = _get_vector_stats(candidates)
    block_counts = [
        max(math.ceil(stats.rows / block_rows), 1)
        for stats in (query_stats, candidate_stats)
    ]
    scan = partial(_score_blocks, candidates, *block_counts, skip_own_id)

    # The product of the maximum norms bounds the magnitude of every score (Cauchy-Schwarz).
    score_bound = min(
        math.ceil(query_stats.norm * candidate_stats.norm * (1 + 1e-9)), MAX_MAGNITUDE
    )
    # Invariant: a query's kth score has descending rank ``need`` among its scores in [``low``, ``high``].
    queries = queries.selectExpr(
        "*", f"{-score_bound}L as low", f"{score_bound}L as high", f"{k}L as need"
    )
    range_size = 2 * score_bound + 1
    while range_size > 1:
        width = -(-range_size // bins)
        counts = scan(
            queries,
            partial(_build_histograms, width=width, bins=bins),
            "id long, bin long, count long",
        )
        queries, range_size = stage(_narrowed(queries, counts, width)), width

    top_candidates = scan(
        queries, _select_top_candidates, "query_id long, vec_id long, score long"
    )
    ranked = top_n_per_key(
        top_candidates, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
    )
    return ranked.select("query_id", F.col("rank_no").alias("rank"), "vec_id", "score")


def _quantise_vectors(
    df: DataFrame, id_col: str, vector_col: str, scale: int
) -> DataFrame:
    df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    valid_df = df.filter(
        "id is not null and forall(vector, x -> abs(x) < double('infinity'))"
    )
    limit = F.lit(float(MAX_MAGNITUDE))
    quantised = F.transform(
        F.max("vector"),
        lambda x: F.floor(F.greatest(F.least(x * scale, limit), -limit)),
    )
    return valid_df.groupBy("id").agg(quantised.alias("vector"))


def _get_vector_stats(vectors: DataFrame) -> Row:
    squared_norm = "aggregate(vector, 0d, (total, x) -> total + double(x) * x)"
    return vectors.selectExpr(
        "count(*) as rows", f"sqrt(coalesce(max({squared_norm}), 0)) as norm"
    ).first()


def _score_blocks(
    candidates: DataFrame,
    query_blocks: int,
    candidate_blocks: int,
    skip_own_id: bool,
    queries: DataFrame,
    summarise: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Score all pairs. ``summarise`` receives a query batch, sorted candidate ids, and the scores minus ``low``."""

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ) -> GroupedData:
        df = df.withColumn(
            block_col, F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
        )
        df = df.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
        )
        return repartition_across_cores(df, "query_block", "candidate_block").groupBy(
            "query_block", "candidate_block"
        )

    def iter_summaries(
        query_table: pa.Table, candidate_table: pa.Table
    ) -> Iterator[pa.Table]:
        ids = candidate_table["id"].to_numpy()
        vectors = _to_matrix(candidate_table["vector"])
        for offset in range(0, max(len(query_table), 1), _QUERY_BATCH_SIZE):
            query_batch = query_table.slice(offset, _QUERY_BATCH_SIZE)
            excess = (
                _inner_products(_to_matrix(query_batch["vector"]), vectors)
                - query_batch["low"].to_numpy()[:, None]
            )
            if skip_own_id:
                excess[query_batch["id"].to_numpy()[:, None] == ids] = -1
            yield summarise(query_batch, ids, excess)

    def score_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return pa.concat_tables(
            iter_summaries(query_table, candidate_table.sort_by("id"))
        )

    query_tiles = group_by_tile(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    candidate_tiles = group_by_tile(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    return query_tiles.cogroup(candidate_tiles).applyInArrow(score_tile, schema)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles if no sum can exceed 2**53 and Python integers otherwise."""
    left, right = left[:, : right.shape[1]], right[:, : left.shape[1]]
    as_doubles = left.astype(float), right.astype(float)
    if (
        math.prod(
            np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in as_doubles
        )
        < 2**52
    ):
        return (as_doubles[0] @ as_doubles[1].T).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(-MAX_MAGNITUDE, MAX_MAGNITUDE)
        .astype(np.int64)
    )


def _build_histograms(
    queries: pa.Table, _ids: np.ndarray, excess: np.ndarray, width: int, bins: int
) -> pa.Table:
    """Build per-query histograms for a tile, pruning bins that are too low to contain the kth score."""
    flat_bins = excess // width + np.arange(len(queries))[:, None] * bins
    in_range = (excess >= 0) & (
        excess
        <= queries["high"].to_numpy()[:, None] - queries["low"].to_numpy()[:, None]
    )
    counts = np.bincount(flat_bins[in_range], minlength=len(queries) * bins).reshape(
        -1, bins
    )
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_indices, bin_indices = np.nonzero(
        (counts > 0) & (counts_above < queries["need"].to_numpy()[:, None])
    )
    return pa.table(
        {
            "id": queries["id"].take(query_indices),
            "bin": bin_indices,
            "count": counts[query_indices, bin_indices],
        }
    )


def _narrowed(queries: DataFrame, counts: DataFrame, width: int) -> DataFrame:
    """Narrow each query's range to the lowest bin with fewer than ``need`` scores above it."""
    higher_bins = (
        Window.partitionBy("id")
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histograms = counts.groupBy("id", "bin").agg(F.sum("count").alias("count"))
    histograms = histograms.withColumn(
        "above", F.coalesce(F.sum("count").over(higher_bins), F.lit(0))
    )
    selected_bins = top_n_per_key(
        histograms.join(queries, "id").filter("above < need"), ["id"], [F.asc("bin")], 1
    )
    low = F.col("low") + F.col("bin") * width
    high = F.least("high", low + (width - 1))
    return selected_bins.select(
        "id",
        "vector",
        low.alias("low"),
        high.alias("high"),
        F.expr("need - above as need"),
    )


def _select_top_candidates(
    queries: pa.Table, ids: np.ndarray, excess: np.ndarray
) -> pa.Table:
    ties = excess == 0
    query_indices, candidate_indices = np.nonzero(
        (excess > 0)
        | ties & (ties.cumsum(axis=1) <= queries["need"].to_numpy()[:, None])
    )
    scores = (
        excess[query_indices, candidate_indices]
        + queries["low"].to_numpy()[query_indices]
    )
    return pa.table(
        {
            "query_id": queries["id"].take(query_indices),
            "vec_id": ids[candidate_indices],
            "score": scores,
        }
    )
