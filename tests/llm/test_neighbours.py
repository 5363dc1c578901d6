import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpulse.llm import jobs, neighbours
from cardpulse.llm.neighbours import LshConfig, ProjectionIndex, nearest_neighbours
from cardpulse.sources.scratch import create_small_dataframe
from tests.support import collect_sorted_rows


def table(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")


def recall(results, vectors: dict[int, list[float]], query_ids: list[int]) -> float:
    """Return recall@10 against a brute-force search, validating every distance and rank."""
    hits = 0
    for query_id in query_ids:
        query_results = [row for row in results if row[0] == query_id]
        assert [rank for _, rank, *_ in query_results] == list(range(1, 11))
        assert query_results == sorted(query_results, key=lambda row: (row[3], row[2]))
        distances = {
            vec_id: math.dist(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        assert [row[3] for row in query_results] == pytest.approx(
            [distances[row[2]] for row in query_results], rel=1e-12
        )
        hits += len(
            {row[2] for row in query_results}
            & set(
                sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[:10]
            )
        )
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize("scale", [1e-6, 1e6])
def test_recall_across_shards_with_many_duplicate_vectors(spark, scale):
    points = np.random.default_rng(1).standard_normal((1_500, 24)) * scale
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items())
    results = collect_sorted_rows(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id < 45"), shard_bytes=1_000_000
        )
    )
    assert recall(results, vectors, list(range(45))) >= 0.95
    assert [row[2] for row in results if row[0] == 3] == [0, *range(6, 31, 3)]


def test_search_verifies_small_fraction_of_vectors():
    points = np.random.default_rng(2).standard_normal((8_000, 16))
    index = ProjectionIndex(np.arange(len(points)), points, LshConfig())
    assert np.mean(
        [index.search(points[query_id], 10, query_id)[2] for query_id in range(30)]
    ) < 0.1 * len(points)


def test_handles_invalid_vectors_ties_duplicates_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 1.0]),
        (9, [1.0, 2.0]),
        (4, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (4, [7.0, 7.0]),
        (5, [4.0, 5.0]),
    ]
    rows += [(6, [1.0, 1.0, 1.0]), (None, [1.0, 1.0]), *enumerate(invalid_vectors, 100)]
    vectors_df = table(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("id", "rank", "distance", "shard")}
    )
    queries_df = vectors_df.filter("vec_id NOT IN (4, 5, 9)")
    assert collect_sorted_rows(
        nearest_neighbours(vectors_df, queries_df.union(queries_df))
    ) == [(1, 1, 4, 1), (1, 2, 9, 1), (1, 3, 5, 5)]


@pytest.fixture
def shuffled(monkeypatch) -> list:
    """Record the number of vectors and queries shuffled to each shard."""
    shard_sizes = []
    original_map_batches = neighbours.map_batches

    def spy_map_batches(df, *args):
        shard_sizes.extend(
            df.groupBy("shard", "is_query").agg(F.count("*").alias("size")).collect()
        )
        return original_map_batches(df, *args)

    monkeypatch.setattr(neighbours, "map_batches", spy_map_batches)
    return shard_sizes


def test_hot_key_does_not_skew_shards(spark, shuffled):
    vectors_df = table(
        spark, [(i if i % 3 else 0, [1.0, float(i)]) for i in range(3_000)]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), k=2, shard_bytes=230_000
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 1, 1), (0, 2, 2, 2)]
    assert max(shard.size for shard in shuffled) < 200


def test_vectors_are_shuffled_once_across_multiple_query_batches(
    spark, shuffled, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    vectors_df = table(
        spark, [(vec_id, [1.0, float(vec_id**2)]) for vec_id in range(200)]
    )
    result_df = nearest_neighbours(vectors_df, vectors_df, k=1, shard_bytes=200_000)
    assert collect_sorted_rows(result_df, "query_id", "neighbour_id") == [
        (vec_id, abs(vec_id - 1)) for vec_id in range(200)
    ]
    assert sum(shard.size for shard in shuffled if not shard.is_query) == 200


def test_handles_no_vectors_or_no_queries(spark):
    vectors_df = table(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = table(spark, [])
    assert (
        nearest_neighbours(vectors_df, empty_df).collect()
        == nearest_neighbours(empty_df, vectors_df).collect()
        == []
    )


def test_job_recall_against_brute_force(spark, large_data):
    vectors = dict(
        jobs.read_table(spark, large_data, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    results = collect_sorted_rows(jobs.embedding_neighbours(spark, large_data))
    assert (
        recall(results, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0])
        >= 0.95
    )
