import random

from pyspark.sql import functions as F

from tests.llm.support import table
from wattledger.llm.search import quantize, find_top_matches

SCHEMA = "vec_id long, vector array<long>"
MAX_LONG = 2**63 - 1


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        dot_products = [
            (sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(-MAX_LONG, min(MAX_LONG, score)), vec_id)
            for score, vec_id in dot_products
        )
        yield from [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]


def test_tiled_search_with_multilevel_merge_matches_brute_force(spark):
    rng = random.Random(1)
    vectors = [
        (n, [rng.randint(-2, 2) for _ in range(3)] if n % 3 else [2, 2, 2])
        for n in range(-20, 130)
    ]
    vectors += [
        (200, []),
        (201, [5]),
        (202, [2**40 + 1, 3, 0, 9]),
        (203, [2**20 + 1, 1, 1]),
        (204, [-(2**62), 0, 0]),
    ]
    edge_cases = [vectors[0], (300, None), (301, [1, None, 1]), (None, [9, 9, 9])]
    vectors_df = table(spark, vectors + edge_cases, SCHEMA, clash="shard score")

    result_df = find_top_matches(
        vectors_df.where("vec_id % 5 = 0 or vec_id > 199"),
        vectors_df,
        k=4,
        block_rows=16,
        fan_in=2,
    )
    queries = [
        (vec_id, vector)
        for vec_id, vector in vectors
        if vec_id % 5 == 0 or vec_id > 199
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_top_k(queries, vectors, 4)
    )


def test_handles_fewer_than_k_candidates(spark):
    vectors_df = table(spark, [(1, [1]), (2, [-3])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert sorted(
        map(tuple, find_top_matches(vectors_df, vectors_df, 5).collect())
    ) == [(1, 1, 2, -3), (2, 1, 1, -3)]
    assert (
        find_top_matches(vectors_df, empty_df, 5).count()
        == find_top_matches(empty_df, vectors_df, 5).count()
        == 0
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [float("nan")], [float("-inf")], [None], None]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<float>"
    )
    assert [
        row[0] for row in vectors_df.select(quantize(F.col("vector"), 256)).collect()
    ] == [[128, -1], *[None] * 4]
