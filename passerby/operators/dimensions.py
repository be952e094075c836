"""Dimension tables used to filter, group and sort reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from passerby.functions.dates import day_type, hour_label, week_of_year, week_start
from passerby.sources.tables import create_local_df
from passerby.vocabulary import ALL, KPIS, MOVEMENT_GROUPS, QA_METRICS, VISITATIONS

# Maps each site filter to the site table column that supplies its options.
SITE_FILTERS = {
    "site_id": "site_id",
    "display_name": "display_name",
    "network": "network",
    "city": "city_geo",
}


def calendar(footfall: DataFrame) -> DataFrame:
    """Build a date dimension covering the full calendar years spanned by the footfall data."""
    year_range = footfall.agg(
        expr("sequence(year(min(date)), year(max(date))) AS years")
    )
    years = year_range.selectExpr("explode(years) AS year")
    days = years.selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS date",
        "year",
    )
    week_columns = {
        "day_type": day_type("date"),
        "week_of_year": week_of_year("date"),
        "week_start": week_start("date"),
    }
    return days.selectExpr(
        "date",
        "year",
        "concat('Qtr ', quarter(date)) AS quarter",
        "month(date) AS month_number",
        "date_format(date, 'MMMM') AS month_name",
        "date_format(date, 'yyyy-MM') AS year_month",
        "date_format(date, 'MM - yyyy') AS month_year",
        "day(date) AS day",
        "weekday(date) + 1 AS weekday_number",
        "date_format(date, 'EEEE') AS weekday_name",
    ).withColumns(week_columns)


def build_lookup_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the hour, movement group, visitor type and QA metric lookup tables, each with its display order."""

    def build_ordered_lookup(column_name: str, values: tuple[str, ...]) -> DataFrame:
        return create_local_df(
            spark,
            list(enumerate(values, 1)),
            {"sort_order": "int", column_name: "string"},
        )

    metric_rows = [
        (sort_order, metric, f"* {label} *" if metric in KPIS.values() else label)
        for sort_order, (metric, label) in enumerate(QA_METRICS.items(), 1)
    ]
    hours = spark.range(24).selectExpr("CAST(id AS INT) AS hour")
    return {
        "hours": hours.withColumn("hour_label", hour_label("hour")),
        "movement_groups": build_ordered_lookup("movement_group", MOVEMENT_GROUPS),
        "visitations": build_ordered_lookup("visitation", VISITATIONS),
        "metrics": create_local_df(
            spark,
            metric_rows,
            {"sort_order": "int", "metric": "string", "metric_label": "string"},
        ),
    }


def build_selection_options(sites: DataFrame) -> DataFrame:
    """Return the options for each report filter, with site counts for those derived from the site table."""
    filter_values = sites.selectExpr(
        *(f"{column} AS {name}" for name, column in SITE_FILTERS.items())
    )
    site_options = (
        filter_values.unpivot([], list(SITE_FILTERS), "filter_name", "choice")
        .filter("choice IS NOT NULL AND NOT (filter_name = 'network' AND choice = '')")
        .groupBy("filter_name", "choice")
        .agg(expr("count(*) AS site_count"))
    )
    modalities = {"movement_group": MOVEMENT_GROUPS, "visitation": VISITATIONS}
    static_options = [
        (name, choice, None)
        for name, choices in modalities.items()
        for choice in choices
        if choice != ALL
    ]
    return site_options.union(
        create_local_df(sites.sparkSession, static_options, dict(site_options.dtypes))
    )
