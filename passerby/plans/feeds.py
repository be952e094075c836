"""Feed ingestion: list, load, clean and merge delivered files, and refresh the model."""

from pyspark.sql import DataFrame, SparkSession

from passerby.jobs import intake, load, reexports
from passerby.jobs.clean import clean_feed, clean_input
from passerby.jobs.refresh import refresh
from passerby.model import Model
from passerby.operators import csv_rows, deliveries, demographics, dimensions, footfall
from passerby.operators.reexports import site_day_sources
from passerby.selection import (
    SELECT_ALL,
    AGE_FILTERS,
    CLASS_FILTERS,
    FOOTFALL_FILTERS,
    PROFILE_FILTERS,
    Selection,
)
from passerby.sources.feeds import AFFINITY, DEMOGRAPHICS, FOOTFALL, Feed
from passerby.sources.inbox import open_inbox
from passerby.sources.tables import TABLES
from passerby.sources.warehouse import Warehouse
from passerby.streaming.control import await_queries
from passerby.streaming.site_months import read_site_months, start_site_months


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered files that each feed's job must process, in processing order."""
    return load.list_feed_files(open_inbox(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing columns, unexpected columns and new age columns in each delivery, using only its header."""
    return deliveries.detect_schema_drift(open_inbox(spark, data_dir).register())


def delivery_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a manifest that assigns each file its canonical name and flags duplicate and unreadable deliveries."""
    warehouse = Warehouse.at_or_scratch(spark, output_dir)
    return load.write_manifest(
        open_inbox(spark, data_dir), Warehouse(spark, data_dir), warehouse
    )


def load_footfall_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load pending footfall files by column name, logging rejected files and placeholder rows."""
    raw_df = load.load_footfall(
        open_inbox(spark, data_dir, multiline),
        Warehouse.at_or_scratch(spark, output_dir),
    )
    return raw_df.selectExpr(*FOOTFALL.required, "source_file")


def load_demographics_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read pending demographics files and unpivot them to one row per percentage, including new columns."""
    inbox = open_inbox(spark, data_dir, multiline)
    accepted, _ = load.check_headers(
        inbox, DEMOGRAPHICS, Warehouse.at_or_scratch(spark, output_dir)
    )
    return csv_rows.percentage_rows(inbox, accepted)


def load_affinity_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read pending brand affinity files by column name, logging rejected files and ignored columns."""
    inbox = open_inbox(spark, data_dir, multiline)
    accepted, _ = load.check_headers(
        inbox, AFFINITY, Warehouse.at_or_scratch(spark, output_dir)
    )
    return csv_rows.raw_rows(inbox, accepted, AFFINITY)


def process_waiting_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Ingest pending files from all three feeds into the clean tables and return each file's status and totals."""
    return intake.process_deliveries(
        open_inbox(spark, data_dir, multiline),
        Warehouse.at_or_scratch(spark, output_dir),
    )


def _clean(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str | None
) -> DataFrame:
    warehouse = Warehouse.at_or_scratch(spark, output_dir)
    clean_input(Warehouse(spark, data_dir), feed, warehouse)
    return warehouse.read_or_empty(feed.table)


def clean_footfall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean footfall table that all reports read, with date and flag columns added."""
    return _clean(spark, data_dir, FOOTFALL, output_dir).drop("year_month")


def clean_demographics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean profiles, one per site, month, hour and movement modality, and their two long-format tables."""
    return _clean(spark, data_dir, DEMOGRAPHICS, output_dir)


def clean_affinity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean brand affinity table, dropping zero placeholders and aligning hours with the other feeds."""
    return _clean(spark, data_dir, AFFINITY, output_dir)


def age_long(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Aggregate each profile's 68 age percentages into seven marketing brackets by gender, in long format."""
    model = Model(spark, data_dir, selection.within(PROFILE_FILTERS, AGE_FILTERS))
    return selection.narrow_ages(model.age_rows())


def class_long(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Unpivot each profile's social grade, occupation and industry percentages into labelled rows."""
    model = Model(spark, data_dir, selection.within(PROFILE_FILTERS, CLASS_FILTERS))
    return selection.narrow_classes(demographics.class_long(model.demographics()))


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, covering every year in the footfall data."""
    return dimensions.calendar(Model(spark, data_dir).footfall())


def footfall_model_table(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    output_dir: str | None = None,
) -> DataFrame:
    """Read the clean footfall table, writing it first if missing, and add site validity, labels and exposure bands."""
    model = Model(spark, data_dir, selection.within(FOOTFALL_FILTERS))
    warehouse = model.tables
    if not warehouse.has("footfall"):
        warehouse = Warehouse.at_or_scratch(spark, output_dir)
        warehouse.replace(
            "footfall",
            Model(spark, data_dir).clean_footfall(),
            TABLES["footfall"].partitions,
        )
    return footfall.build_reporting_table(
        model.with_sites(model.select_footfall(warehouse.read_retyped("footfall")))
    )


def merge_footfall_reexports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean footfall table, merge pending re-exports into it and return the source of each site-day."""
    warehouse = Warehouse.at_or_scratch(spark, output_dir)
    clean_feed(Warehouse(spark, data_dir), FOOTFALL, warehouse)
    return site_day_sources(
        reexports.merge_reexports(open_inbox(spark, data_dir), warehouse)
    )


def monthly_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full monthly refresh and return statistics for each of the eleven output tables."""
    return refresh(
        spark, data_dir, Warehouse.at_or_scratch(spark, output_dir).root
    ).drop("job", "status")


def stream_site_month_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each site's monthly KPIs from newly arrived footfall files."""
    model = Model(spark, data_dir)
    warehouse = Warehouse.at_or_scratch(spark, output_dir)
    await_queries([start_site_months(model.tables, warehouse)])
    return read_site_months(warehouse, model.sites())
