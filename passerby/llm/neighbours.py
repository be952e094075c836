"""Approximate maximum inner product search over learned partitions.

A router trained on a sample assigns each vector to one partition. Large partitions get a second-level router, trained
in a Spark task, which splits them into *leaves*. Each query probes its most probable partitions and the most probable
leaves within them, where it is scored exactly. The probe counts are tuned to the minimum at which a sample of the
queries reaches the target recall against a brute-force search of all rows.

Input tables have an integer ``vec_id`` and an array ``embedding``; other columns are ignored. A row is dropped if its
id is null or its vector is null, empty, zero or has a null or non-finite component. Rows are deduplicated by id,
keeping the greatest vector, and shorter vectors are zero-padded.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
)

from passerby.llm.arrays import enumerate_runs, flatten_lists
from passerby.llm.frames import seeded_sample
from passerby.llm.partitioner import Router, train_router
from passerby.llm.scratch import ScratchDir, keep
from passerby.sources.tables import create_local_df

# Upper bound on the average number of rows, and of queries, that a task scores against each other.
ROWS_PER_BLOCK = 4096
_QUERY_BATCH_SIZE = 128
_SAMPLE_ROWS_PER_PARTITION = 16
# Must differ from the index seed, or recall would be measured on the router's training rows.
_QUERY_SEED = -1
_LEAF_KEY = ["partition", "leaf"]
_SCORED_SCHEMA = "query_id long, vec_id long, partition int, leaf int, score double"
_LEAF_ROUTER_SCHEMA = "partition int, weights array<float>, bias array<float>"


@dataclass(frozen=True)
class VectorIndex:
    """Vectors with their assigned ``partition`` and ``leaf``, and the routers used to query them.

    Attributes:
        router: the top-level router, which ranks the partitions.
        leaves: the leaf count of each partition that has more than one leaf.
        leaf_routers: one materialised row per multi-leaf partition, holding the router that ranks its leaves.
        sizes: the vector count per (partition, leaf). The sample size bounds the number of partitions and leaves.
    """

    router: Router
    leaves: dict[int, int]
    leaf_routers: DataFrame | None
    vectors: DataFrame
    sizes: dict[tuple[int, int], int]

    def fewest_rows(self) -> np.ndarray:
        """Return the minimum number of vectors scanned when probing 1, 2, ... partitions and 1, 2, ... leaves each."""
        size_matrix = np.zeros(
            (self.router.partitions, max(self.leaves.values(), default=1)), int
        )
        for partition, row in enumerate(size_matrix):
            sizes = [
                self.sizes.get((partition, leaf), 0)
                for leaf in range(self.leaves.get(partition, 1))
            ]
            row[: len(sizes)] = sorted(sizes)
        return np.sort(size_matrix.cumsum(axis=1), axis=0).cumsum(axis=0)


def build_index(
    embeddings: DataFrame,
    partitions: int | None = None,
    sample_rows: int = 8192,
    seed: int = 0,
    leaf_rows: int = ROWS_PER_BLOCK,
) -> VectorIndex:
    """Train each router on a seeded sample of at most ``sample_rows`` vectors and assign every row to a leaf.

    The partition count defaults to the cube root of the row count, with one leaf per ``leaf_rows`` rows. A router's
    fan-out is capped at a sixteenth of its sample size, so the defaults hold that leaf size up to a billion vectors.
    """
    with ScratchDir(embeddings.sparkSession) as scratch:
        vectors = scratch.store(_clean_embeddings(embeddings))
        num_rows, dimensions = vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        sample = seeded_sample(vectors, "vec_id", num_rows, sample_rows, seed).toArrow()
        max_fanout = max(1, len(sample) // _SAMPLE_ROWS_PER_PARTITION)
        partitions = max(1, min(partitions or round(math.cbrt(num_rows)), max_fanout))
        router = train_router(
            _to_matrix(sample["embedding"].combine_chunks(), dimensions or 1),
            partitions,
            seed,
        )
        routed = scratch.store(_route_to_partitions(vectors, router, 1))

        sizes = dict(routed.groupBy("partition").count().collect())
        leaf_counts = {
            part: min(size // max(leaf_rows, _SAMPLE_ROWS_PER_PARTITION), max_fanout)
            for part, size in sizes.items()
        }
        leaves = {part: count for part, count in leaf_counts.items() if count > 1}
        train_fn = partial(
            _train_leaf_router,
            leaves=leaves,
            dimensions=router.dimensions,
            sample_rows=sample_rows,
            seed=seed,
        )
        samples = _downsample_partitions(
            routed, {part: sizes[part] for part in leaves}, sample_rows, seed
        ).groupBy("partition")
        routers = (
            keep(
                samples.applyInArrow(
                    lambda sample: train_fn(sample), _LEAF_ROUTER_SCHEMA
                )
            )
            if leaves
            else None
        )
        indexed = keep(
            _route_to_leaves(routed, sizes, leaves, routers, 1).drop("leaf_turn")
        )
    return VectorIndex(router, leaves, routers, indexed, _leaf_sizes(indexed))


def recall_grid(
    index: VectorIndex, queries: DataFrame, count: int, sample_queries: int = 256
) -> np.ndarray:
    """Measure recall against brute-force search when probing 1, 2, ... partitions and 1, 2, ... leaves each.

    Uses at most ``sample_queries`` queries, which are shipped to the executors in the task closure.
    """
    queries = _clean_embeddings(queries)
    sample = seeded_sample(
        queries, "vec_id", queries.count(), sample_queries, _QUERY_SEED
    ).toArrow()
    dimensions = index.router.dimensions
    hit_counts = np.zeros(index.fewest_rows().shape)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_in_block(
                sample, pa.Table.from_batches([batch]), dimensions, count
            ).to_batches()

    ground_truth = (
        _top_k_per_query(
            index.vectors.mapInArrow(search_brute_force, _SCORED_SCHEMA), count
        )
        .select("query_id", *_LEAF_KEY)
        .collect()
    )
    probe_ranks = index.router.ranking(
        _to_matrix(sample["embedding"].combine_chunks(), dimensions)
    ).argsort(axis=1)
    partition_ranks = dict(zip(sample["vec_id"].to_pylist(), probe_ranks))
    leaf_ranks = _leaf_probe_ranks(index, sample, ground_truth)
    for hit in ground_truth:
        hit_counts[
            partition_ranks[hit.query_id][hit.partition], leaf_ranks.get(hit, 0)
        ] += 1
    return (
        hit_counts.cumsum(axis=0).cumsum(axis=1) / len(ground_truth)
        if ground_truth
        else hit_counts + 1
    )


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, count: int, sample_queries: int = 256
) -> list[float]:
    """Return the recall for each number of probed partitions when all of their leaves are searched."""
    return recall_grid(index, queries, count, sample_queries)[:, -1].tolist()


def tune_probes(
    index: VectorIndex, queries: DataFrame, count: int, recall: float
) -> tuple[int, int, float]:
    """Find the cheapest probe counts that reach ``recall`` and guarantee ``count`` results per query.

    Returns the number of partitions, the number of leaves per partition and the measured recall.
    """
    recalls = recall_grid(index, queries, count)
    feasible = np.argwhere((recalls >= recall) & (index.fewest_rows() > count)) + 1
    probes, leaf_probes = min(feasible.tolist(), key=math.prod, default=recalls.shape)
    return probes, leaf_probes, float(recalls[probes - 1, leaf_probes - 1])


def search(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    probes: int,
    leaf_probes: int | None = None,
    block_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return each query's ``count`` nearest rows in its ``probes`` most probable partitions, excluding its own id.

    Searches the ``leaf_probes`` most probable leaves of each partition, or all leaves by default. The output columns
    are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product in double precision. Ties are
    broken by the smaller id. Leaves with many rows or many queries are split into blocks.
    """
    routed = keep(
        _route_to_partitions(_clean_embeddings(queries), index.router, probes)
    )
    query_counts = Counter(dict(routed.groupBy("partition").count().collect()))
    leaf_queries = _route_to_leaves(
        routed, query_counts, index.leaves, index.leaf_routers, leaf_probes
    )
    leaf_queries = keep(leaf_queries) if index.leaves else leaf_queries
    block_counts = [
        (*leaf, 1 + index.sizes.get(leaf, 0) // block_rows, 1 + size // block_rows)
        for leaf, size in _leaf_sizes(leaf_queries).items()
    ]
    schema = dict.fromkeys((*_LEAF_KEY, "row_blocks", "query_blocks"), "int")
    blocks = broadcast(create_local_df(queries.sparkSession, block_counts, schema))
    dimensions = index.router.dimensions

    def group_by_block_pair(rows: DataFrame, side: str, other_side: str) -> GroupedData:
        replicated = rows.join(blocks, _LEAF_KEY).selectExpr(
            *rows.columns,
            f"pmod(hash(vec_id), {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        return replicated.groupBy(*_LEAF_KEY, "row_block", "query_block")

    cogrouped = group_by_block_pair(leaf_queries, "query", "row").cogroup(
        group_by_block_pair(index.vectors, "row", "query")
    )
    scored = cogrouped.applyInArrow(
        lambda query_block, rows: _top_k_in_block(query_block, rows, dimensions, count),
        _SCORED_SCHEMA,
    )
    return _top_k_per_query(scored, count).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, count: int, recall: float = 0.95
) -> DataFrame:
    """Build an index, tune the probes for ``recall`` and return the ``search`` results with ``measured_recall``.

    The probed leaves always hold enough rows for a complete result. If either table is empty, so is the result.
    """
    index = build_index(embeddings)
    probes, leaf_probes, measured_recall = tune_probes(index, queries, count, recall)
    return search(index, queries, count, probes, leaf_probes).withColumn(
        "measured_recall", lit(measured_recall)
    )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    valid_rows = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_valid}"
    )
    return valid_rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _leaf_sizes(rows: DataFrame) -> dict[tuple[int, int], int]:
    return {
        (partition, leaf): size
        for partition, leaf, size in rows.groupBy(*_LEAF_KEY).count().collect()
    }


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert the vectors to a float64 matrix, zero-padding or truncating each row to ``dimensions``."""
    components, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components.to_numpy()
    return matrix[:, :dimensions]


def _route_to_partitions(vectors: DataFrame, router: Router, probes: int) -> DataFrame:
    """Explode each vector into one row per ``partition`` among its ``probes`` most probable."""

    @arrow_udf("array<int>")
    def predict_partitions(embedding: pa.Array) -> pa.Array:
        top_partitions = router.ranking(_to_matrix(embedding, router.dimensions))[
            :, :probes
        ].astype(np.int32)
        return pa.ListArray.from_arrays(
            np.arange(len(top_partitions) + 1) * top_partitions.shape[1],
            top_partitions.ravel(),
        )

    return vectors.withColumn("partition", explode(predict_partitions("embedding")))


def _downsample_partitions(
    routed: DataFrame, sizes: Mapping[int, int], sample_rows: int, seed: int
) -> DataFrame:
    """Sample about ``2 * sample_rows`` rows per partition in ``sizes``, adding a ``draw`` hash for subsampling."""
    sizes_df = create_local_df(
        routed.sparkSession, list(sizes.items()), {"partition": "int", "size": "long"}
    )
    hashed = routed.join(broadcast(sizes_df), "partition").withColumn(
        "draw", expr(f"xxhash64({seed}L, vec_id)")
    )
    return hashed.filter(f"pmod(draw, size) < {2 * sample_rows + 64}")


def _train_leaf_router(
    rows: pa.Table,
    leaves: Mapping[int, int],
    dimensions: int,
    sample_rows: int,
    seed: int,
) -> pa.Table:
    sample = rows.sort_by("draw")["embedding"][:sample_rows].combine_chunks()
    router = train_router(
        _to_matrix(sample, dimensions), leaves[rows["partition"][0].as_py()], seed
    )
    return pa.table(
        {
            "partition": rows["partition"][:1],
            "weights": [router.weights.ravel()],
            "bias": [router.bias],
        }
    )


def _route_to_leaves(
    rows: DataFrame,
    sizes: Mapping[int, int],
    leaves: Mapping[int, int],
    routers: DataFrame | None,
    probes: int | None,
) -> DataFrame:
    """Explode each row into its partition's ``probes`` most probable leaves, adding ``leaf`` and ``leaf_turn``.

    ``leaf_turn`` is the 0-based probe rank. Each partition is split into blocks according to ``sizes`` and its router
    is replicated to every block, so the routers are never collected in one place.
    """
    is_multi_leaf = col("partition").isin(list(leaves))
    single_leaf_rows = rows.filter(~is_multi_leaf).withColumns(
        {"leaf": lit(0), "leaf_turn": lit(0)}
    )
    if routers is None:
        return single_leaf_rows
    input_columns = rows.columns

    def route_block(block: pa.Table, router_table: pa.Table) -> pa.Table:
        weights, bias = (
            router_table[name][0].values.to_numpy() for name in ("weights", "bias")
        )
        router = Router(weights.reshape(-1, len(bias)), bias)
        top_leaves = router.ranking(
            _to_matrix(block["embedding"].combine_chunks(), router.dimensions)
        )[:, :probes]
        row_idx, probe_rank = np.indices(top_leaves.shape, np.int32).reshape(2, -1)
        leaf_columns = top_leaves.ravel().astype(np.int32), probe_rank
        return pa.table(
            [*block.select(input_columns).take(row_idx).columns, *leaf_columns],
            [*input_columns, "leaf", "leaf_turn"],
        )

    block_counts = [
        1 + sizes[part] // ROWS_PER_BLOCK if part in leaves else 1
        for part in range(max(leaves) + 1)
    ]
    num_blocks = lit(block_counts)[col("partition")]
    salted_rows = rows.filter(is_multi_leaf).withColumn(
        "block", pmod(F.hash("vec_id"), num_blocks)
    )
    replicated_routers = routers.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    cogrouped = salted_rows.groupBy("partition", "block").cogroup(
        replicated_routers.groupBy("partition", "block")
    )
    return single_leaf_rows.union(
        cogrouped.applyInArrow(route_block, single_leaf_rows.schema.toNullable())
    )


def _leaf_probe_ranks(
    index: VectorIndex, queries: pa.Table, hits: list[tuple[int, int, int]]
) -> dict[tuple, int]:
    """Map each (query, partition, leaf) in ``hits`` to the leaf's 0-based rank in that query's probe order."""
    if not index.leaves:
        return {}
    spark = index.vectors.sparkSession
    hits_df = create_local_df(
        spark, list(set(hits)), {"vec_id": "long", "partition": "int", "wanted": "int"}
    )
    hit_queries = hits_df.join(spark.createDataFrame(queries), "vec_id")
    sizes = Counter(hit[1] for hit in hits)
    ranks = _route_to_leaves(
        hit_queries, sizes, index.leaves, index.leaf_routers, None
    ).filter("leaf = wanted")
    return {
        row[:3]: row[3]
        for row in ranks.select("vec_id", *_LEAF_KEY, "leaf_turn").collect()
    }


def _top_k_in_block(
    queries: pa.Table, rows: pa.Table, dimensions: int, count: int
) -> pa.Table:
    """Return the top ``count`` rows for each query.

    A matrix product selects the candidates. Its rounding error depends on a row's position in the block, so candidates
    are rescored with a fixed summation order, which gives identical vectors identical scores in every block.
    """
    query_matrix, row_matrix = (
        _to_matrix(table["embedding"].combine_chunks(), dimensions)
        for table in (queries, rows)
    )
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    components = np.ascontiguousarray(row_matrix.T)
    error_bound = (
        4
        * dimensions
        * np.finfo(float).eps
        * (np.abs(query_matrix) @ np.abs(row_matrix).max(axis=0, initial=0))
    )
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for start in range(
        0, len(query_matrix) if len(row_matrix) else 0, _QUERY_BATCH_SIZE
    ):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        approx_scores = query_matrix[batch] @ components
        k = min(count + 1, len(row_matrix))
        threshold = np.partition(approx_scores, -k, axis=1)[:, -k] - error_bound[batch]
        query_idx, row_idx = (
            (approx_scores >= threshold[:, None]) & (query_ids[batch, None] != row_ids)
        ).nonzero()
        scores = sum(
            query_dim[query_idx] * row_dim[row_idx]
            for query_dim, row_dim in zip(query_matrix[batch].T, components)
        )
        top_k = np.lexsort((row_ids[row_idx], -scores, query_idx))[
            enumerate_runs(np.bincount(query_idx))[1] < count
        ]
        results.append((start + query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*results))
    key_columns = {name: rows[name].take(row_idx) for name in _LEAF_KEY}
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": row_ids[row_idx],
            **key_columns,
            "score": scores,
        }
    )


def _top_k_per_query(scored: DataFrame, count: int) -> DataFrame:
    """Keep the top ``count`` rows per query. Spark also applies this limit within each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.withColumn("rank", rank).filter(col("rank") <= count)
