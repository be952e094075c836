"""Incrementally update each site's monthly KPIs as footfall files arrive.

Partial aggregates are stored per delivery in the shares table. When one of a delivery's files is added or
rewritten, its partial aggregates are recomputed and overwritten, and the affected months are re-aggregated. Totals
are never incremented in place, so replaying a micro-batch or reloading a delivery cannot double-count rows.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from passerby.functions.cube import kpi_rollup_sums, conditional_sum
from passerby.operators.footfall import standardise_footfall
from passerby.operators.kpis import aggregate_by_site_month
from passerby.sources.feeds import FOOTFALL
from passerby.sources.files import literal_path
from passerby.sources.warehouse import Warehouse, parse_partition_value
from passerby.streaming.control import FILES_PER_BATCH, stream_new_files, start

KPIS_TABLE = "site_month_kpis"
SHARES_TABLE = "site_month_shares"


def start_site_months(
    landing: Warehouse,
    warehouse: Warehouse,
    poll_every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Stream new Parquet files from the raw footfall table in ``landing`` and upsert the affected site-months.

    There is no watermark: a row can arrive months late and is still counted in its event month.
    """
    # Braces turn the name into a glob, which matches the table as either a directory or a single file.
    pattern = f"{literal_path(landing.root)}/{{{FOOTFALL.raw_table}.parquet}}"
    paths_df = stream_new_files(landing.spark, pattern, files_per_batch)
    return start(
        paths_df,
        SHARES_TABLE,
        warehouse,
        partial(_upsert, landing, warehouse),
        poll_every,
    )


def read_site_months(warehouse: Warehouse, sites: DataFrame) -> DataFrame:
    """Return monthly KPIs for known sites. All codes are stored, so a site added later has its full history."""
    return warehouse.read_or_empty(KPIS_TABLE).join(
        sites.selectExpr("site_id AS code"), "code", "semi"
    )


def _upsert(landing: Warehouse, warehouse: Warehouse, paths: list[str]) -> None:
    source_files = _get_delivery_names(landing, paths)
    partials_df = aggregate_by_site_month(
        standardise_footfall(landing.read(FOOTFALL.raw_table, source_files)),
        ["source_file"],
    )
    warehouse.replace_partitions(SHARES_TABLE, partials_df, "source_file", source_files)

    affected_months = warehouse.months(SHARES_TABLE, source_files)
    grouped = (
        warehouse.read(SHARES_TABLE)
        .filter(col("year_month").isin(affected_months))
        .groupBy("code", "year_month")
    )
    totals_df = grouped.agg(
        *kpi_rollup_sums(),
        conditional_sum("day_rows", "day_rows"),
        F.max("last_date").alias("last_date"),
    )
    warehouse.replace_partitions(KPIS_TABLE, totals_df, "year_month", affected_months)


def _get_delivery_names(landing: Warehouse, paths: list[str]) -> set[str]:
    """Return delivery names from the partition paths, falling back to the files' ``source_file`` column."""
    names, unpartitioned_paths = set(), []
    for path in paths:
        if folders := [
            folder for folder in path.split("/") if folder.startswith("source_file=")
        ]:
            names.add(parse_partition_value(folders[-1]))
        elif landing.files.exists(path):
            unpartitioned_paths.append(literal_path(path))
    if unpartitioned_paths:
        df = landing.spark.read.schema("source_file string").parquet(
            *unpartitioned_paths
        )
        names |= {row.source_file for row in df.distinct().collect()}
    return names
