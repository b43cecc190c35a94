import random
from math import floor

import pytest
from pyspark.sql import functions as F

from coinwake.llm import top_k as search
from coinwake.llm.queries import nearest_vectors
from coinwake.llm.top_k import quantize, top_k
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    ("count", "scale", "k", "slices", "block_values"),
    [
        (300, 2, 7, 3, 400),
        (200, 40, 20, 2, 1 << 21),
        (60, 10**9, 5, 8, 100),
        (9, 5, 20, 2, 1 << 21),
    ],
)
def test_search_matches_brute_force(spark, count, scale, k, slices, block_values):
    rng = random.Random(count)
    repeated_vector = [rng.randint(-scale, scale) for _ in range(8)]
    vectors = [
        (
            n,
            (
                repeated_vector
                if n % 3 == 0
                else [rng.randint(-scale, scale) for _ in range(8)]
            ),
        )
        for n in range(-4, count)
    ]
    vectors += [(1000, []), (1004, [-scale] * 3), (1008, [0] * 8)]
    edge_case_rows = [
        (2000, None),
        (2004, [1, None]),
        (None, repeated_vector),
        vectors[0],
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(vectors + edge_case_rows, VECTOR_SCHEMA)
    )
    result_df = top_k(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, k, slices, block_values
    )
    assert sorted(result_df.collect()) == sorted(
        brute_force_top_k([row for row in vectors if row[0] % 4 == 0], vectors, k)
    )


@pytest.fixture
def requests_sent(monkeypatch) -> list[int]:
    """Record the number of follow-up (query, block) requests in each search."""
    counts = []
    original_open_requests = search._open_requests

    def spy_open_requests(*args):
        requests_df = original_open_requests(*args)
        counts.append(requests_df.count())
        return requests_df

    monkeypatch.setattr(search, "_open_requests", spy_open_requests)
    return counts


def test_threshold_algorithm_finds_best_match_not_top_ranked_in_any_dimension(
    spark, requests_sent
):
    skewed_vectors = [
        (n, [100 + n, -100] if n % 2 else [-100, 100 + n]) for n in range(2, 150)
    ]
    vectors = [(0, [1, 1]), (1, [90, 90]), *skewed_vectors]
    vectors_df = spark.createDataFrame(vectors, VECTOR_SCHEMA)
    result_df = top_k(queries=vectors_df.filter("vec_id = 0"), vectors=vectors_df, k=1)
    assert result_df.collect() == [(0, 1, 1, 180)] and requests_sent[0] > 0


def test_prunes_blocks_with_upper_bound_below_cutoff(spark, requests_sent):
    vectors = [(n, [n // 3 + 1] * 4) for n in range(300)]
    vectors_df = spark.createDataFrame(vectors, VECTOR_SCHEMA)
    result_df = top_k(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)
    assert sorted(result_df.collect()) == sorted(
        brute_force_top_k(vectors[::50], vectors, 5)
    ) and requests_sent == [0]


def test_large_scores_are_exact_or_clamped_on_overflow(spark):
    vectors_df = spark.createDataFrame(
        [(0, [3]), (1, [2**60 + 1]), (2, [2**63 - 1]), (3, [-(2**63)])], VECTOR_SCHEMA
    )
    result_df = (
        top_k(vectors_df.filter("vec_id = 0"), vectors_df)
        .orderBy("rank")
        .select("vec_id", "score")
    )
    assert result_df.collect() == [
        (2, 9 * 10**18),
        (1, 3 * 2**60 + 3),
        (3, -9 * 10**18),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert top_k(vectors_df, vectors_df).collect() == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    components = [
        0.5,
        -0.001,
        0.999,
        float("nan"),
        float("inf"),
        float("-inf"),
        None,
        3e38,
    ]
    embeddings_df = spark.createDataFrame([(components,)], "embedding array<float>")
    assert embeddings_df.select(quantize(F.col("embedding"), 64)).first()[0] == [
        32,
        -1,
        63,
        None,
        None,
        None,
        None,
        2**63 - 1,
    ]


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    vectors = [
        (row["vec_id"], [floor(64 * x) for x in row["embedding"]])
        for row in sample_rows("embeddings")
    ]
    expected = brute_force_top_k(
        [row for row in vectors if row[0] % 20 == 0], vectors, 20
    )
    assert sorted(nearest_vectors(spark, sample_dir).collect()) == sorted(expected)
