import math
import random

import pytest

from histmart.llm.top_k import MAX_MAGNITUDE, top_k
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns


def vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
        "id",
        "vector",
        "score",
    )


def brute_force(rows, is_query, k):
    def clamp(value):
        return max(-MAX_MAGNITUDE, min(MAX_MAGNITUDE, value))

    def is_valid(vec_id, vector):
        return (
            vec_id is not None
            and vector is not None
            and all(x is not None and math.isfinite(x) for x in vector)
        )

    valid_rows = sorted(row for row in rows if is_valid(*row))
    quantized = {
        vec_id: [math.floor(clamp(256 * x)) for x in vector]
        for vec_id, vector in valid_rows
    }
    for query_id in filter(is_query, quantized):
        scores = [
            (
                clamp(
                    sum(a * b for a, b in zip(quantized[query_id], quantized[vec_id]))
                ),
                -vec_id,
            )
            for vec_id in quantized
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, -negated_id, score)
            for rank, (score, negated_id) in enumerate(sorted(scores)[::-1][:k], 1)
        )


@pytest.mark.parametrize("k, bins, block_rows", [(5, 1024, 4096), (12, 64, 40)])
def test_search_matches_brute_force_with_ties_and_edge_case_vectors(
    spark, k, bins, block_rows
):
    rng = random.Random(k)
    embeddings = [[rng.uniform(-0.5, 0.5) for _ in range(6)] for _ in range(150)] + [
        [0.4] * 6
    ] * 90
    embeddings += [
        None,
        [],
        [0.0] * 6,
        [0.3],
        [0.1] * 8,
        [math.nan] * 6,
        [1.0, None],
        [-math.inf, 0.0],
    ] * 3
    rng.shuffle(embeddings)
    rows = [
        *enumerate(embeddings),
        (0, embeddings[0]),
        (3, [0.5, 0.5]),
        (None, [0.9] * 6),
    ]
    df = vectors(spark, rows)
    result_df = top_k(
        df.filter("vec_id % 3 = 0"), df, k, bins=bins, block_rows=block_rows
    )
    assert_same_rows(result_df, brute_force(rows, lambda vec_id: vec_id % 3 == 0, k))


def test_large_scores_are_exact_and_all_candidates_are_returned_when_fewer_than_k(
    spark,
):
    rows = [
        (0, [4e6, 1.0]),
        (1, [4e6, 1 / 256]),
        (2, [4e6, 2 / 256]),
        (3, [-1e300, 0.0]),
    ]
    df = vectors(spark, rows)
    assert_same_rows(
        top_k(df, df, 5, bins=1 << 16), brute_force(rows, lambda _: True, 5)
    )


def test_returns_empty_without_queries_or_candidates(spark):
    df = vectors(spark, [(0, [0.01])])
    assert top_k(df, df).collect() == top_k(df.limit(0), df).collect() == []
    assert top_k(df, df.limit(0)).collect() == []
