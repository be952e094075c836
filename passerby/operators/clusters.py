"""Audience segmentation: k-means clustering of screens by age and gender distribution."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from passerby.functions.sql import doubles, stack_rows, text
from passerby.operators.audience import (
    age_sum_exprs,
    compute_audience_weights,
    join_age_percentages,
)
from passerby.operators.demographics import AGE_SLICES
from passerby.runtime import materialise, run_concurrently

SEEDS = (1, 2, 3, 4)
MAX_ITERATIONS = 100
SITES_PER_TASK = 2_000

# Shares are compared at this precision so that floating-point summation order can't make
# two identical profiles differ.
SHARE_DECIMALS = 10

Centres = list[list[float]]


def build_site_vectors(footfall: DataFrame, age_profiles: DataFrame) -> DataFrame:
    """Compute each known site's total ``audience`` and its feature vector of 14 ``shares`` by age bracket and gender."""
    audience_cols = [f"audience_{age_slice.column}" for age_slice in AGE_SLICES]
    shares_sql = ", ".join(
        f"round({name} / audience, {SHARE_DECIMALS})" for name in audience_cols
    )
    return (
        join_age_percentages(compute_audience_weights(footfall), age_profiles)
        .groupBy("code")
        .agg(*age_sum_exprs())
        .selectExpr("*", f"{' + '.join(audience_cols)} AS audience")
        .filter("audience > 0")
        .selectExpr("code AS site_id", "audience", f"array({shares_sql}) AS shares")
    )


def cluster_sites(vectors: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add each site's k-means ``cluster`` and ``distance`` from the cluster mean to ``build_site_vectors`` output.

    No cluster is empty; there are fewer than ``num_clusters`` only if there are fewer distinct vectors.
    Raises an error if the centres don't converge, since distances would not be measured from the cluster means.
    """
    vectors = materialise(vectors)
    distinct_vectors = sorted(
        row.shares for row in vectors.select("shares").distinct().take(num_clusters + 1)
    )
    if not distinct_vectors:
        return vectors.selectExpr("*", "0 AS cluster", "0D AS distance")
    if len(distinct_vectors) <= num_clusters:
        return _assign_clusters(vectors, distinct_vectors)
    return _assign_clusters(
        vectors,
        _refine_centres(vectors, _best_start(vectors, num_clusters), num_clusters),
    )


def summarise_clusters(clustered_sites: DataFrame) -> DataFrame:
    """Compute the site count and the mean share of each age bracket and gender per cluster."""
    slice_rows = (
        (text(age_slice.bracket), text(age_slice.gender), f"mean[{index}]")
        for index, age_slice in enumerate(AGE_SLICES)
    )
    means = clustered_sites.groupBy("cluster").agg(
        expr("count(*) AS sites"), _mean_vector_expr()
    )
    return means.select(
        "cluster", "sites", stack_rows(("age_bracket", "gender", "share"), slice_rows)
    )


def _best_start(vectors: DataFrame, num_clusters: int) -> Centres:
    """Return the centres of the lowest-cost k-means run across several seeds, using deterministic partitioning."""
    num_partitions = math.ceil(vectors.count() / SITES_PER_TASK)
    partitioned_vectors = vectors.repartition(
        num_partitions, "site_id"
    ).sortWithinPartitions("site_id")
    features = partitioned_vectors.select(array_to_vector("shares").alias("features"))
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-9)
        for seed in SEEDS
    )
    models = run_concurrently(
        vectors.sparkSession,
        (partial(estimator.fit, features) for estimator in estimators),
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost, SHARE_DECIMALS)
    )
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def _refine_centres(vectors: DataFrame, centres: Centres, num_clusters: int) -> Centres:
    """Run Lloyd iterations until each centre is the mean of its sites, reseeding any cluster that k-means left empty."""
    for _ in range(MAX_ITERATIONS):
        cluster_stats = (
            _assign_clusters(vectors, centres)
            .groupBy("cluster")
            .agg(
                _mean_vector_expr(),
                expr(
                    "IF(min(shares) < max(shares), max(struct(distance, shares)), NULL) AS outlier"
                ),
            )
            .collect()
        )
        new_centres = [row.mean for row in sorted(cluster_stats)]
        outliers = [row.outlier for row in cluster_stats if row.outlier]
        if len(new_centres) < num_clusters and outliers:
            new_centres.append(max(outliers).shares)
        elif (
            len(new_centres) == len(centres)
            and max(map(math.dist, new_centres, centres)) < 10**-SHARE_DECIMALS
        ):
            return centres
        centres = new_centres
    raise RuntimeError(
        f"The audience clusters did not settle within {MAX_ITERATIONS} further iterations."
    )


def _mean_vector_expr() -> Column:
    return expr(
        f"array({', '.join(f'avg(shares[{index}])' for index in range(len(AGE_SLICES)))}) AS mean"
    )


def _assign_clusters(vectors: DataFrame, centres: Centres) -> DataFrame:
    centres_sql = ", ".join(map(doubles, centres))
    squared_distance_sql = "aggregate(zip_with(shares, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, term) -> total + term)"
    nearest_sql = f"array_min(transform(array({centres_sql}), (centre, i) -> struct(sqrt({squared_distance_sql}) AS distance, i AS cluster)))"
    assigned = vectors.selectExpr("*", f"{nearest_sql} AS nearest")
    return assigned.select(*vectors.columns, "nearest.cluster", "nearest.distance")
