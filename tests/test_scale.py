"""Scalability tests for the query plans: predicate pushdown, no Cartesian joins, and skew handling."""

import random
import re
from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    desc_nulls_last,
    expr,
    ntile,
    row_number,
    spark_partition_id,
)

from passerby import runtime
from passerby.operators import joins, ranking
from passerby.plans import catalog, kpis, sql
from passerby.sources.tables import create_local_df
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_query_plan,
    collect_rows,
)


@pytest.fixture
def scores(spark):
    """Return synthetic values, about a quarter tied and a quarter null, in three groups, one with a null key."""
    rng = random.Random(1)
    rows = [
        (
            key,
            rng.choice(["a", "b", None]),
            rng.choice([0.0, None, rng.random(), rng.random()]),
        )
        for key in range(501)
    ]
    return create_local_df(
        spark, rows, {"key": "int", "part": "string", "value": "double"}
    )


def count_table_scans(plans: list[str], table: str) -> int:
    return sum(
        len(re.findall(rf"Location: .*/{table}\.parquet", plan)) for plan in plans
    )


def test_reports_and_jobs_avoid_python_udfs_and_cartesian_joins(
    spark, tiny_dir, written_plans
):
    def explain_report(report) -> str:
        return get_query_plan(report(spark, tiny_dir))

    plans = runtime.run_concurrently(
        spark,
        (
            partial(explain_report, report)
            for report in catalog.get_plans_by_name().values()
        ),
    )
    slow_operators = re.compile("CartesianProduct|NestedLoopJoin|EvalPython|InPandas")
    assert [
        name
        for name, plan in zip(catalog.get_plans_by_name(), plans)
        if slow_operators.search(plan)
    ] == []
    assert (
        written_plans
        and [plan for plan in written_plans if slow_operators.search(plan)] == []
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_sites_by_audience",
        "selection_age_profile",
        "selection_class_profile",
        "selection_demographics_matrix",
    ],
)
def test_measurements_are_aggregated_before_exploding_by_selection(
    spark, tiny_dir, name
):
    plan = (
        catalog.get_plans_by_name()[name](spark, tiny_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    upstream_nodes = re.findall(
        r"[+:]- (\w+)", re.split(r"Generate explode\(cohort.*_scope", plan)[1]
    )
    assert (
        next(node for node in upstream_nodes if node not in ("Project", "Filter"))
        == "Aggregate"
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("report_page_export", 2),
        ("post_campaign_export", 1),
        ("post_campaign_report", 1),
        ("campaign_demographics", 1),
    ],
)
def test_footfall_scan_count(spark, tiny_dir, written_plans, name, expected):
    result_df = catalog.get_plans_by_name()[name](spark, tiny_dir)
    assert (
        count_table_scans([*written_plans, get_query_plan(result_df)], "footfall_raw")
        == expected
    )


def test_profiles_are_deduplicated_by_radius_once_for_all_three_tables(
    spark, tiny_dir, written_plans
):
    catalog.get_plans_by_name()["clean_demographics"](spark, tiny_dir)
    assert sum("WindowGroupLimit" in plan for plan in written_plans) == 1


def test_large_join_does_not_recompute_inputs(spark, no_broadcasts):
    counts_df = spark.range(100).groupBy(expr("id % 10 AS key")).count()
    joined_df = joins.join_lookup(
        counts_df, counts_df.toDF("key", "other"), ["key"], "inner", ["count"]
    )
    assert "Range" not in get_query_plan(joined_df) and joined_df.count() == 10


def test_daily_kpi_pushes_down_filters_and_prunes_columns(spark, tiny_dir):
    plan = get_query_plan(kpis.top_sites_by_ots(spark, tiny_dir))
    assert "EqualTo(hour,25)" in plan and "In(movement_modality" in plan
    assert "dwell_time" not in plan
    assert plan.count(") WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "name",
    [
        "headline_kpis",
        "pre_campaign_report",
        "top_sites_by_audience",
        "campaign_site_delivery",
        "merge_footfall_reexports",
        "radius_profile_diff",
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, tiny_dir, no_broadcasts, many_partitions, name
):
    result_df = catalog.get_plans_by_name()[name](spark, tiny_dir)
    assert "Broadcast" not in get_query_plan(result_df)
    assert_matches_sql(result_df, connect_duckdb(tiny_dir), sql.load_statements()[name])


def test_skewed_join_key_is_spread_across_partitions(
    spark, no_broadcasts, many_partitions
):
    facts_df = spark.range(4000).selectExpr("'hot' AS key", "id")
    joined_df = joins.join_lookup(
        facts_df,
        create_local_df(spark, [("hot", 1)], {"key": "string", "value": "int"}),
        ["key"],
        "left",
        ["id"],
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1500


def test_row_number_and_ntile_match_unpartitioned_window(scores, many_partitions):
    order_by = [desc_nulls_last("value"), "key"]
    ranked_df, row_count = ranking.with_row_number(scores, order_by)
    assert row_count == 501
    assert_same_rows(
        ranked_df,
        collect_rows(
            scores.withColumn("position", row_number().over(Window.orderBy(*order_by)))
        ),
    )
    ntile_df = ranking.with_ntile(scores, order_by, 4, "tile")
    assert_same_rows(
        ntile_df,
        collect_rows(
            scores.withColumn("tile", ntile(4).over(Window.orderBy(*order_by)))
        ),
    )


def test_quantiles_match_numpy(scores, many_partitions):
    quantiles = {"low": 0.0, "third": 0.33, "median": 0.5, "high": 1.0}
    rows = collect_rows(scores)
    values_by_group = {
        group: [row[2] for row in rows if row[1] == group and row[2] is not None]
        for group in ("a", "b", None)
    }
    expected = [
        (group, *np.quantile(values, list(quantiles.values())).tolist())
        for group, values in values_by_group.items()
    ]
    assert_same_rows(
        ranking.exact_quantiles(scores, ["part"], "value", quantiles), expected
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = runtime.materialise(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session)
