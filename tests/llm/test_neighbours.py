import numpy as np
import pyarrow.parquet as pq
import pytest

from passerby.llm import neighbours, partitioner, queries
from passerby.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns

COLUMNS = {"vec_id": "long", "embedding": "array<double>"}


def nearest_by_brute_force(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        dot_products = {
            vec_id: np.multiply(vectors[query_id], vector).cumsum()[-1]
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            dot_products.keys() - {query_id},
            key=lambda vec_id: (-dot_products[vec_id], vec_id),
        )[:k]
        rows += [
            (query_id, rank, vec_id, dot_products[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def compute_recall(actual: list, ground_truth: list[tuple]) -> float:
    return len(
        {(row[0], row[2], row[3]) for row in actual}
        & {(row[0], row[2], row[3]) for row in ground_truth}
    ) / len(ground_truth)


def make_clustered_vectors(num_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(16, 24))[np.arange(num_vectors) % 16] + 0.3 * rng.normal(
        size=(num_vectors, 24)
    )


def test_graph_partition_is_balanced_with_low_edge_cut():
    graph = partitioner.build_knn_graph(make_clustered_vectors(1600))
    partition_ids = partitioner.balanced_partition(graph, 8, np.random.default_rng(0))
    assert np.bincount(partition_ids).tolist() == [200] * 8
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.1


def test_probing_two_of_twelve_partitions_gives_high_recall_on_clustered_vectors(spark):
    vectors = dict(enumerate(make_clustered_vectors(1500).tolist()))
    df = create_local_df(spark, list(vectors.items()), COLUMNS)
    index = neighbours.build_index(df, partitions=12, sample_rows=600)
    query_df = df.filter("vec_id % 50 = 0")
    recall = compute_recall(
        neighbours.search(index, query_df, 10, 2).collect(),
        nearest_by_brute_force(vectors, range(0, 1500, 50), 10),
    )
    assert sum(index.sizes.values()) == 1500 and recall >= 0.9
    assert neighbours.recall_by_probes(index, query_df, 10)[1] == pytest.approx(recall)


def test_leaves_reduce_scanned_fraction_as_data_grows_with_fixed_partition_count(spark):
    rng = np.random.default_rng(1)
    scanned_fractions = []
    for num_rows in (800, 6400):
        points = rng.normal(size=(num_rows // 50, 48)).repeat(
            50, axis=0
        ) + 0.2 * rng.normal(size=(num_rows, 48))
        df = create_local_df(spark, list(enumerate(points.tolist())), COLUMNS)
        index = neighbours.build_index(df, partitions=4, leaf_rows=100)
        query_df = df.filter("vec_id % 20 = 0")
        probes, leaf_probes, measured_recall = neighbours.tune_probes(
            index, query_df, 10, recall=0.95
        )
        actual = neighbours.search(index, query_df, 10, probes, leaf_probes).collect()

        scores = points[::20] @ points.T
        np.fill_diagonal(scores[:, ::20], -np.inf)
        ground_truth = np.argsort(-scores)[:, :10]
        assert (
            sum(index.sizes.values()) == num_rows
            and len(actual) == ground_truth.size
            and measured_recall >= 0.95
        )
        assert (
            np.mean([row.vec_id in ground_truth[row.query_id // 20] for row in actual])
            >= 0.9
        )
        scanned_fractions.append(probes * leaf_probes / len(index.sizes))
    assert scanned_fractions[1] < scanned_fractions[0] / 2, scanned_fractions


def test_splits_skewed_partition_into_blocks_and_breaks_ties_by_smaller_id(spark):
    points = make_clustered_vectors(300).tolist()
    vectors = {
        vec_id: points[0 if vec_id % 3 == 0 else vec_id] for vec_id in range(300)
    }
    df = create_local_df(spark, list(vectors.items()), COLUMNS)
    result_df = neighbours.search(
        neighbours.build_index(df, 4), df.filter("vec_id % 5 = 0"), 7, 4, block_rows=25
    )
    assert sorted(result_df.collect()) == nearest_by_brute_force(
        vectors, range(0, 300, 5), 7
    )


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [-1.0, 0.5]),
        (2, [-1.0, 0.5]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 3),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, [*rows, (1, [2.0, 9.0])], COLUMNS),
        "partition",
        "score",
        "rank",
    )
    actual = neighbours.nearest_neighbours(df, df, 20).drop("measured_recall").collect()
    assert sorted(actual) == nearest_by_brute_force(
        {0: [1, 2], 1: [3, 0], 2: [-1, 0.5]}, range(3), 20
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_local_df(spark, [], COLUMNS)
    assert neighbours.nearest_neighbours(empty_df, empty_df, 20).collect() == []


def test_recall_on_sample_embeddings(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    ground_truth = nearest_by_brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = queries.embedding_neighbours(spark, sample_dir).collect()
    assert (
        len(actual) == len(ground_truth)
        and compute_recall(actual, ground_truth) >= 0.95
    )
