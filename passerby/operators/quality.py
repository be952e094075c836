"""Data quality checks that account for every input row: dropped rows, null keys and invalid codes.

Each feed's checks share its tally, a pre-aggregated table of counts per file and screen, so a job
that runs every check still scans the raw rows only once.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from passerby.functions.cube import IS_DAILY_TOTAL, IS_GRAND_TOTAL
from passerby.functions.dates import date_from_parts
from passerby.functions.sql import number, stack_rows, text
from passerby.functions.text import all_modalities_flag, extract_site_code
from passerby.operators.demographics import (
    AGE_SLICES,
    HAS_ALL_PROFILE_IDS,
    PROFILE_KEY,
    is_empty_profile,
    with_profile_key,
)
from passerby.operators.footfall import IS_PLACEHOLDER
from passerby.sources.feeds import (
    AFFINITY,
    AFFINITY_METRICS,
    DEMOGRAPHICS,
    FOOTFALL,
    Feed,
)
from passerby.vocabulary import CATEGORY, MAX_SPREADSHEET_ROWS, ZERO_AFFINITY

_NULL_COUNT_PREFIX = "null_"
_ZERO_COUNT_METRICS = dict(
    zip(
        ("index_zeros", "dwell_zeros", "proportion_zeros"),
        AFFINITY_METRICS,
        strict=True,
    )
)


def _to_columns(*expressions: str) -> list[Column]:
    return [F.expr(expression) for expression in expressions]


def _sum_sql(name: str, term: str | None = None) -> str:
    return f"coalesce(sum({term or name}), 0) AS {name}"


def _count_distinct_sql(column: str, condition: str) -> str:
    return f"count(DISTINCT IF({condition}, {column}, NULL))"


def _null_counts_sql(
    feed: Feed, keys: Iterable[str], condition: str = "true"
) -> list[str]:
    key_exprs = {
        key: number(key) if feed.columns.get(key) == "double" else key for key in keys
    }
    return [
        f"count_if({condition} AND {expr} IS NULL) AS {_NULL_COUNT_PREFIX}{key}"
        for key, expr in key_exprs.items()
    ]


def union_feed_checks(results_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the results of one check across feeds, adding a leading ``feed`` column."""
    labelled_dfs = (
        df.selectExpr(f"'{feed.name}' AS feed", "*")
        for feed, df in results_by_feed.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def footfall_tally(raw: DataFrame) -> DataFrame:
    """Count raw footfall rows per file and code. Placeholder rows are excluded from the null key counts."""
    derived_cols = {
        "placeholder": F.expr(IS_PLACEHOLDER),
        "date": date_from_parts("year", "month", "day"),
        "is_grand_total": all_modalities_flag(
            "movement_modality", "visitation_modality"
        ),
    }
    agg_exprs = _to_columns(
        "count(*) AS raw_rows",
        "count_if(placeholder) AS placeholder_rows",
        f"count_if({IS_GRAND_TOTAL}) AS total_rows",
        f"count_if({IS_DAILY_TOTAL}) AS daily_total_rows",
        "min(date) AS first_date",
        "max(date) AS last_date",
        *_null_counts_sql(FOOTFALL, (*FOOTFALL.keys, "date"), "NOT placeholder"),
    )
    return raw.withColumns(derived_cols).groupBy("source_file", "code").agg(*agg_exprs)


def demographics_tally(raw: DataFrame) -> DataFrame:
    """Count raw demographics rows per file and display name."""
    agg_exprs = _to_columns(
        "count(*) AS raw_rows", *_null_counts_sql(DEMOGRAPHICS, DEMOGRAPHICS.keys)
    )
    return (
        raw.groupBy("source_file", col("display_name").alias("raw_value"))
        .agg(*agg_exprs)
        .withColumn("code", extract_site_code("raw_value"))
        .selectExpr("*", r"code RLIKE r'^[0-9]{5}\z' AS valid_code")
    )


def affinity_tally(raw: DataFrame) -> DataFrame:
    """Count raw brand affinity rows per file, code and category."""
    agg_exprs = _to_columns(
        "count(*) AS raw_rows",
        *(
            f"count_if({metric} < {ZERO_AFFINITY}D) AS {name}"
            for name, metric in _ZERO_COUNT_METRICS.items()
        ),
        *_null_counts_sql(AFFINITY, AFFINITY.keys),
    )
    screen_counts = raw.groupBy("source_file", "code", CATEGORY).agg(*agg_exprs)
    return screen_counts.selectExpr(
        "*", "code AS raw_value", r"code RLIKE r'^[1-9][0-9]{4}\z' AS valid_code"
    )


def count_null_keys(tally: DataFrame) -> DataFrame:
    """Count null values per file and key column, given any feed's tally."""
    null_cols = [name for name in tally.columns if name.startswith(_NULL_COUNT_PREFIX)]
    unpivoted = stack_rows(
        ("column_name", "null_rows"),
        ((text(name.removeprefix(_NULL_COUNT_PREFIX)), name) for name in null_cols),
    )
    return (
        tally.groupBy("source_file")
        .agg(*_to_columns(*map(_sum_sql, null_cols)))
        .select("source_file", unpivoted)
    )


def find_invalid_codes(tally: DataFrame) -> DataFrame:
    """Return the screens in a demographics or affinity tally that lack a valid five-digit site code."""
    by_invalid_code = tally.filter("NOT valid_code").groupBy(
        "source_file", "raw_value", "code"
    )
    return by_invalid_code.agg(F.expr(_sum_sql("row_count", "raw_rows")))


def find_placeholder_screens(tally: DataFrame) -> DataFrame:
    """Return the codes with placeholder rows in each footfall file, with placeholder and measured row counts."""
    return tally.filter("placeholder_rows > 0").selectExpr(
        "source_file",
        "code",
        "placeholder_rows",
        "raw_rows - placeholder_rows AS measured_rows",
    )


def summarise_footfall_files(tally: DataFrame) -> DataFrame:
    """Summarise rows, dates and screens per footfall file, flagging possible truncation at the spreadsheet row limit."""
    return _aggregate_footfall_stats(tally, ["source_file"]).selectExpr(
        "*",
        f"raw_rows >= {MAX_SPREADSHEET_ROWS} AS truncated",
        f"raw_rows IN ({MAX_SPREADSHEET_ROWS}, {MAX_SPREADSHEET_ROWS + 1}) AS at_limit",
    )


def summarise_footfall_with_total(tally: DataFrame) -> DataFrame:
    """Return ``summarise_footfall_files`` plus a ``TOTAL`` row that counts distinct screens across all files."""
    total_row = _aggregate_footfall_stats(tally, []).withColumn(
        "source_file", lit("TOTAL")
    )
    return summarise_footfall_files(tally).unionByName(
        total_row, allowMissingColumns=True
    )


def _aggregate_footfall_stats(tally: DataFrame, group_cols: list[str]) -> DataFrame:
    agg_exprs = _to_columns(
        _sum_sql("raw_rows"),
        _sum_sql("placeholder_rows"),
        _sum_sql("clean_rows", "raw_rows - placeholder_rows"),
        f"{_count_distinct_sql('code', 'placeholder_rows > 0')} AS placeholder_screens",
        _sum_sql("daily_total_rows"),
        _sum_sql("hourly_total_rows", "total_rows - daily_total_rows"),
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
        f"{_count_distinct_sql('code', 'raw_rows > placeholder_rows')} AS screens",
    )
    return tally.groupBy(*group_cols).agg(*agg_exprs)


def summarise_demographics_files(raw: DataFrame, tally: DataFrame) -> DataFrame:
    """Count empty, duplicate, clean and long-format rows per demographics file, with an upper bound on long-format rows.

    Counting by profile key shows what cleaning would keep without shuffling the percentage columns.
    """
    profile_counts = (
        with_profile_key(raw)
        .withColumn("measured", F.expr(f"NOT {is_empty_profile(raw.columns)}"))
        .groupBy(*PROFILE_KEY)
        .agg(
            *_to_columns(
                "count(*) AS raw_rows",
                "count_if(measured) AS measured_rows",
                "min(radius) FILTER (WHERE measured) AS radius",
                "max(radius) FILTER (WHERE measured) AS widest",
            )
        )
    )
    combinations_sql = " * ".join(
        _count_distinct_sql(name, HAS_ALL_PROFILE_IDS)
        for name in PROFILE_KEY
        if name != "source_file"
    )
    agg_exprs = _to_columns(
        _sum_sql("raw_rows"),
        _sum_sql("zero_rows", "raw_rows - measured_rows"),
        _sum_sql("collapsed_rows", "greatest(measured_rows - 1, 0)"),
        "count_if(measured_rows > 0) AS clean_rows",
        _sum_sql("multi_radius_rows", "IF(radius < widest, measured_rows, 0)"),
        f"{_count_distinct_sql('code', 'measured_rows > 0')} AS screens",
        f"{len(AGE_SLICES)} * count_if({HAS_ALL_PROFILE_IDS}) AS long_rows",
        f"{len(AGE_SLICES)} * {combinations_sql} AS long_bound",
    )
    invalid_name_counts = tally.groupBy("source_file").agg(
        F.expr("count_if(NOT valid_code) AS invalid_names")
    )
    file_stats = (
        profile_counts.groupBy("source_file")
        .agg(*agg_exprs)
        .join(invalid_name_counts, "source_file")
    )
    return file_stats.selectExpr(
        "* EXCEPT (long_rows, long_bound)",
        "long_rows",
        "long_bound",
        "long_rows <= long_bound AS within_bound",
    )


def summarise_affinity_files(tally: DataFrame) -> DataFrame:
    """Summarise each affinity file: zero placeholder counts per metric, whether they match, and what remains after cleaning."""
    screen_count_sql = _count_distinct_sql("code", "raw_rows > index_zeros")
    agg_exprs = _to_columns(
        _sum_sql("raw_rows"),
        *map(_sum_sql, _ZERO_COUNT_METRICS),
        "sum(index_zeros) = sum(dwell_zeros) AND sum(index_zeros) = sum(proportion_zeros) AS zeros_agree",
        _sum_sql("clean_rows", "raw_rows - index_zeros"),
        f"{screen_count_sql} AS screens",
        f"{_count_distinct_sql(CATEGORY, 'raw_rows > index_zeros')} AS categories",
        f"count(DISTINCT code) - {screen_count_sql} AS lost_screens",
    )
    return tally.groupBy("source_file").agg(*agg_exprs)


def lost_screens(tally: DataFrame) -> DataFrame:
    """Return the codes in each affinity file whose rows are all zero placeholders."""
    return (
        tally.filter("code IS NOT NULL")
        .groupBy("source_file", "code")
        .agg(*_to_columns(_sum_sql("zero_rows", "index_zeros"), _sum_sql("raw_rows")))
        .filter("zero_rows = raw_rows")
        .drop("raw_rows")
    )


def profile_domains(clean_df: DataFrame) -> DataFrame:
    """Profile a cleaned feed per modality combination: row, screen, month and category counts, and the hour range."""
    if "visitation_modality" not in clean_df.columns:
        clean_df = clean_df.withColumn("visitation_modality", lit(None).cast("string"))
    modality_cols = ["movement_modality", "visitation_modality"]
    category_cols = [CATEGORY] if CATEGORY in clean_df.columns else []
    return (
        clean_df.groupBy(*modality_cols, "code", "year_month", *category_cols)
        .agg(
            *_to_columns(
                "count(*) AS row_count",
                "min(hour) AS min_hour",
                "max(hour) AS max_hour",
            )
        )
        .groupBy(*modality_cols)
        .agg(
            *_to_columns(
                _sum_sql("row_count"),
                "count(DISTINCT code) AS screens",
                "count(DISTINCT year_month) AS months",
                "min(min_hour) AS min_hour",
                "max(max_hour) AS max_hour",
                (
                    f"count(DISTINCT {CATEGORY}) AS categories"
                    if category_cols
                    else "CAST(NULL AS BIGINT) AS categories"
                ),
            )
        )
    )


def summarise_stored_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct screens per cleaned table, source file and month."""
    keys = ("source_file", "year_month")
    labelled_dfs = (
        table.selectExpr(f"'{name}' AS table_name", *keys, "code")
        for name, table in tables.items()
    )
    agg_exprs = _to_columns("count(*) AS row_count", "count(DISTINCT code) AS screens")
    return (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy("table_name", *keys)
        .agg(*agg_exprs)
    )
