"""Monthly refresh job that builds every table of the reporting model from one input folder."""

import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from passerby.functions.sql import string_literals
from passerby.jobs.clean import CLEANED_TABLES, clean_input
from passerby.jobs.log import Outcome
from passerby.jobs.sites import publish_sites
from passerby.operators.dimensions import calendar, build_lookup_tables
from passerby.operators.sites import with_sites
from passerby.runtime import run_concurrently
from passerby.sources.feeds import FEEDS, FOOTFALL, Feed
from passerby.sources.tables import create_local_df
from passerby.sources.warehouse import CLEAN_TABLES, Warehouse

logger = logging.getLogger(__name__)

JOB_TABLES = {
    "sites": ("sites",),
    **CLEANED_TABLES,
    "dimensions": ("calendar", "hours", "movement_groups", "visitations", "metrics"),
}
MODEL_TABLES = tuple(name for names in JOB_TABLES.values() for name in names)
REPORT_COLUMNS = {
    "job": "string",
    "status": "string",
    "table_name": "string",
    "row_count": "bigint",
    "screens": "bigint",
    "unknown_rows": "bigint",
}
_RUNNING, _ENDED = "running", "ended"


def refresh(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    held_back: Mapping[str, Collection[str]] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Write the eleven model tables and return a ``refresh_report`` of their metrics.

    ``input_folder`` contains the four site sheets and, for each feed, either a folder of CSV files named
    after the feed or its raw table. Sites are built first so that an invalid sheet fails the run before
    any long job starts. The feeds are independent and run concurrently. Only new and changed deliveries
    are cleaned. All writes are idempotent, so an interrupted run can safely be restarted.

    ``held_back`` lists, per feed, the deliveries to defer to a later run, such as a month still under review.
    ``multiline`` allows line breaks in quoted CSV fields.
    """
    source = Warehouse(spark, input_folder)
    warehouse = Warehouse(spark, output_folder)
    warehouse.files.write_text(_refresh_marker_path(warehouse), _RUNNING)
    _run_job("sites", partial(publish_sites, source, warehouse))
    clean_tables: dict[str, DataFrame] = {}

    def index_and_load_table(name: str) -> None:
        warehouse.index_layouts(name)
        clean_tables[name] = warehouse.read_retyped(name)

    def clean_feed(feed: Feed) -> Outcome:
        outcome = clean_input(
            source,
            feed,
            warehouse,
            None,
            (held_back or {}).get(feed.name, ()),
            multiline,
        )
        run_concurrently(
            spark,
            (partial(index_and_load_table, name) for name in CLEANED_TABLES[feed.name]),
        )
        if feed is FOOTFALL:
            warehouse.replace("calendar", calendar(clean_tables["footfall"]))
        return outcome

    jobs = {name: partial(clean_feed, feed) for name, feed in FEEDS.items()}
    jobs["dimensions"] = partial(_write_lookups, warehouse)
    outcomes = run_concurrently(
        spark, (partial(_run_job, *job) for job in jobs.items())
    )
    warehouse.files.write_text(_refresh_marker_path(warehouse), _ENDED)
    return _write_refresh_report(
        warehouse,
        _collect_table_metrics(warehouse, clean_tables),
        dict(zip(jobs, outcomes, strict=True)),
    )


def is_refreshing(warehouse: Warehouse) -> bool:
    """Return whether a refresh has started but not finished, in which case tables may be from different runs."""
    marker_path = _refresh_marker_path(warehouse)
    return (
        warehouse.files.exists(marker_path)
        and warehouse.files.read_text(marker_path) == _RUNNING
    )


def _refresh_marker_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/_refresh"


def _run_job[T](name: str, job: Callable[[], T]) -> T:
    """Run a job and log any failure immediately, since the exception only surfaces after the other jobs finish."""
    try:
        return job()
    except Exception:
        logger.error("%s: failed", name)
        raise


def _write_lookups(warehouse: Warehouse) -> None:
    for name, lookup_df in build_lookup_tables(warehouse.spark).items():
        warehouse.replace(name, lookup_df.coalesce(1))


def _collect_table_metrics(
    warehouse: Warehouse, clean_tables: Mapping[str, DataFrame]
) -> dict[str, tuple]:
    """Return each written table's row count and, if it has site codes, its screen and unknown-site row counts."""

    def count_rows_by_code(name: str) -> DataFrame:
        if name in CLEAN_TABLES:
            return (
                clean_tables[name]
                .groupBy(lit(name).alias("table_name"), "code")
                .count()
            )
        return warehouse.read(name).selectExpr(
            f"'{name}' AS table_name", "string(NULL) AS code", "count(*) AS count"
        )

    code_counts_df = reduce(DataFrame.union, map(count_rows_by_code, MODEL_TABLES))
    has_codes = f"table_name IN ({string_literals(CLEAN_TABLES)})"
    metrics_df = (
        with_sites(code_counts_df, warehouse.read("sites").select("site_id"))
        .groupBy("table_name")
        .agg(
            F.sum("count"),
            expr(f"IF({has_codes}, count(code), NULL)"),
            expr(f"IF({has_codes}, sum(IF(known_site, 0, count)), NULL)"),
        )
    )
    return {
        **dict.fromkeys(CLEAN_TABLES, (0, 0, 0)),
        **{row[0]: tuple(row[1:]) for row in metrics_df.collect()},
    }


def _write_refresh_report(
    warehouse: Warehouse, metrics: dict[str, tuple], outcomes: dict[str, Outcome | None]
) -> DataFrame:
    rows = []
    for job, table_names in JOB_TABLES.items():
        outcome = outcomes.get(job)
        status = (
            f"files skipped: {len(outcome.skipped)}"
            if outcome and outcome.skipped
            else "ok"
        )
        logger.info(
            "%s: %s; rows: %s",
            job,
            status,
            ", ".join(f"{name} {metrics[name][0]}" for name in table_names),
        )
        rows += [(job, status, name, *metrics[name]) for name in table_names]
    return warehouse.replace(
        "refresh_report",
        create_local_df(warehouse.spark, rows, REPORT_COLUMNS).coalesce(1),
    )
