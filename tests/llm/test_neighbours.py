import numpy as np
import pytest

from flybyte.llm import neighbours
from flybyte.llm.learned_partitions import (
    partition_graph,
    l2_normalize,
    build_knn_graph,
)
from flybyte.llm.neighbours import PartitionIndex
from flybyte.llm.queries import nearest_neighbours, read_table
from flybyte.sources.scratch import create_small_df
from tests.llm.corpora import with_conflicting_columns


def table(spark, rows):
    return create_small_df(spark, list(rows), "vec_id long, embedding array<double>")


def make_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, 24))[rng.integers(0, 40, n_rows)]
    return (centres + 0.3 * rng.standard_normal(centres.shape)) * rng.uniform(
        0.8, 1.25, (n_rows, 1)
    )


def find_exact_neighbours(vectors: np.ndarray, k: int, every: int = 20) -> list[tuple]:
    """Return the top-k (query ID, rank, neighbour ID) tuples by dot product, sampling queries with stride `every`."""
    results = []
    for query_id in range(0, len(vectors), every):
        order = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
        results += [
            (query_id, rank, int(vec_id))
            for rank, vec_id in enumerate(order[order != query_id][:k], start=1)
        ]
    return results


def recall(actual: list, expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(l2_normalize(make_clustered_vectors(2_001)))
    partition_ids = partition_graph(graph, 3, np.random.default_rng(0))
    assert sorted(set(np.bincount(partition_ids))) == [250, 251]
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.15


def test_few_probes_achieve_high_recall_on_clustered_data(spark):
    vectors = make_clustered_vectors(4_000)
    df = table(spark, enumerate(vectors.tolist()))
    index = PartitionIndex.build(df, 32, sample_rows=1_500)
    queries = df.filter("vec_id % 20 = 0")
    measured_recall = recall(
        index.search(queries, 10, n_probes=3).collect(),
        find_exact_neighbours(vectors, 10),
    )
    assert (len(index.sizes), index.sizes.sum()) == (32, 4_000)
    assert measured_recall > 0.95
    assert index.recall_curve(queries, 10)[2] == pytest.approx(measured_recall)


def test_partition_count_scales_with_rows_beyond_single_sample_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "PARTITION_ROWS", 40)
    vectors = make_clustered_vectors(42_000)
    df = table(spark, enumerate(vectors.tolist()))
    index = PartitionIndex.build(df, sample_rows=1_100)
    queries = df.filter("vec_id % 400 = 0")
    assert len(index.sizes) >= 1_024
    assert index.sizes.sum() == len(vectors)
    assert index.recall_curve(queries, 10)[len(index.sizes) // 8] > 0.9
    assert (
        recall(
            index.search(queries, 10).collect(),
            find_exact_neighbours(vectors, 10, every=400),
        )
        > 0.9
    )


def test_rejects_infeasible_partition_count(spark):
    with pytest.raises(ValueError, match="of 64 partitions"):
        PartitionIndex.build(
            table(spark, enumerate(make_clustered_vectors(40).tolist())), 64
        )


def test_probing_all_partitions_in_small_blocks_is_exact_with_duplicates(spark):
    vectors = make_clustered_vectors(600)
    vectors[::3] = vectors[0]
    df = table(spark, enumerate(vectors.tolist()))
    queries = df.filter("vec_id % 20 = 0")
    result = PartitionIndex.build(df, 4).search(
        queries, 5, n_probes=4, block_values=24 * 20
    )
    assert sorted(row[:3] for row in result.collect()) == find_exact_neighbours(
        vectors, 5
    )


def test_ignores_invalid_rows(spark, caplog):
    valid_rows = [
        *[(1, [1.0, 0.0])] * 2,
        (2, [2.0, 1.0]),
        (2, [3.0, 0.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors = table(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    df = with_conflicting_columns(vectors, "partition")
    result = PartitionIndex.build(df).search(
        df.filter("vec_id is null or vec_id not between 2 and 4"), 20
    )
    assert sorted(map(tuple, result.collect())) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert "1 vectors don't have 2 components" in caplog.text


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1.0])])
    assert PartitionIndex.build(empty_df).search(single_row_df, 3).collect() == []
    assert PartitionIndex.build(single_row_df).search(empty_df, 3).collect() == []


def test_query_meets_recall_target_with_exact_scores(spark, small_data):
    rows = sorted(read_table(spark, small_data, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    actual = sorted(nearest_neighbours(spark, small_data).collect())
    expected = find_exact_neighbours(vectors, 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.95
    dot_products = [vectors[row.query_id] @ vectors[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(dot_products, abs=1e-14)
