import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tablewright.llm import queries, queries_sql
from tablewright.llm.kd_search import KDIndex, quantize
from tablewright.llm.kd_tree import NO_ID, NO_SCORE, BlockSearch, build_tree
from tests.llm.samples import with_colliding_columns
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    table,
    values,
)


def brute_force_knn(vectors: dict, query_ids, k: int, skip_own_id: bool):
    for query_id in query_ids:
        candidate_ids = (
            vector_id
            for vector_id in vectors
            if vector_id != query_id or not skip_own_id
        )
        scores = (
            (
                sum(a * b for a, b in zip(vectors[query_id], vectors[vector_id])),
                vector_id,
            )
            for vector_id in candidate_ids
        )
        ranked = sorted(
            (-max(-NO_ID, min(NO_ID, score)), vector_id) for score, vector_id in scores
        )
        yield from (
            (query_id, rank, vector_id, -score)
            for rank, (score, vector_id) in enumerate(ranked[:k], 1)
        )


def make_vector_df(spark, rows):
    return with_colliding_columns(table(spark, "id long, v array<long>", rows))


def test_query_matches_sql(spark, data_dir):
    result = queries.find_nearest_embeddings(spark, data_dir)
    assert_matches_sql(result.toArrow(), data_dir, queries_sql.FIND_NEAREST_EMBEDDINGS)
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)


@pytest.mark.parametrize(
    ("n_components", "spread", "skip_own_id"), [(2, 3, True), (12, 100, False)]
)
def test_search_matches_brute_force_across_shards_blocks_and_ties(
    spark, n_components, spread, skip_own_id
):
    points = np.random.default_rng(0).integers(-spread, spread, (900, n_components))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -100))
    vectors_df = make_vector_df(spark, vectors.items())
    index = KDIndex.build(vectors_df, "id", "v", rows_per_shard=80, leaf_size=4)
    neighbors_df = index.search(
        vectors_df.filter("id % 10 = 0"),
        "id",
        "v",
        7,
        skip_own_id,
        queries_per_block=40,
    )
    assert_rows_equal(
        neighbors_df, brute_force_knn(vectors, range(-100, 800, 10), 7, skip_own_id)
    )


def test_handles_edge_case_rows_and_fewer_than_k_rows(spark):
    vectors = {
        1: [1, 2, 3],
        2: [5],
        3: [],
        4: [2**62, -(2**63)],
        5: [2**31 + 1, 1],
        6: [2**31 + 1, 0],
    }
    ignored_rows = [(1, [1, 2, 3]), (2, [4]), (None, [9]), (7, None), (8, [1, None])]
    vectors_df = make_vector_df(spark, [*vectors.items(), *ignored_rows])
    neighbors_df = KDIndex.build(vectors_df, "id", "v", leaf_size=2).search(
        vectors_df, "id", "v", 9, skip_own_id=True
    )
    assert_rows_equal(neighbors_df, brute_force_knn(vectors, vectors, 9, True))


def test_empty_index_returns_no_neighbors(spark):
    index = KDIndex.build(make_vector_df(spark, []), "id", "v")
    assert_rows_equal(index.search(make_vector_df(spark, [(1, [1])]), "id", "v", 3), [])


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = enumerate([[0.5, -0.001], [], None, [None], [NAN], [1, -INF]])
    vectors_df = table(spark, "id int, v array<float>", rows)
    quantized_df = vectors_df.withColumn("v", quantize(col("v"), 256))
    assert values(quantized_df, "v") == [[128, -1], [], None, None, None, None]


def test_bounding_boxes_and_initial_kth_score_prune_tree():
    points = np.random.default_rng(1).integers(-1_000, 1_000, (2_000, 3)).tolist()
    vector_table = pa.table({"id": range(len(points)), "vector": points})
    tree = build_tree(vector_table, leaf_size=8)

    def count_scored(kth_score: int) -> int:
        search = BlockSearch(vector_table[:50], 3, False)
        search.scores[:] = kth_score
        search.visit(tree[:1], lambda _: tree)
        return search.n_scored

    assert count_scored(10**7) == 0 < count_scored(NO_SCORE) < 0.05 * 50 * len(points)


def test_search_prunes_shards_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.integers(-100, 100, (8, 64)).repeat(1_000, axis=0) + rng.integers(
        -5, 5, (8_000, 64)
    )
    index = KDIndex.build(
        make_vector_df(spark, enumerate(points.tolist())), "id", "v", 250, leaf_size=32
    )
    search = BlockSearch(
        pa.table({"id": range(20), "vector": points[:20].tolist()}), 5, False
    )
    assert len(index.walk(search)) <= index.n_shards / 2 == 16
    assert search.n_scored < 0.25 * 20 * len(points)
    assert (search.scores == -np.sort(-points[:20] @ points.T)[:, :5]).all()
