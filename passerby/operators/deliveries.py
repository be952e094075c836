"""File selection, schema drift detection and standard naming for the register of delivered files."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, row_number

from passerby.functions.sql import stack_rows, text, string_literals
from passerby.sources.feeds import FEEDS, Feed, header_name
from passerby.sources.inbox import CSV_FILE_PATTERN, BYTE_ORDER_MARK

_HEADER_NAMES = f"coalesce(split(nullif(regexp_replace(header, '^{BYTE_ORDER_MARK}', ''), ''), ','), array())"
_IS_CSV = f"source_file RLIKE {text(CSV_FILE_PATTERN)}"
_HAS_STANDARD_NAME = "source_file RLIKE '^[0-9]{4}_[0-9]{2}_[A-Za-z]{3}_'"


def _case_by_feed(sql_for_feed: Callable[[Feed], str]) -> str:
    return (
        "CASE feed "
        + " ".join(
            f"WHEN '{name}' THEN {sql_for_feed(feed)}" for name, feed in FEEDS.items()
        )
        + " END"
    )


def _picked(register: DataFrame) -> DataFrame:
    return register.filter(
        _case_by_feed(lambda feed: f"source_file RLIKE {text(feed.file_pattern)}")
    )


def select_feed_files(register: DataFrame) -> DataFrame:
    """Return the files in each feed's folder that match its file pattern, numbered in processing order."""
    position = row_number().over(Window.partitionBy("feed").orderBy("source_file"))
    return _picked(register).select("feed", "source_file", position.alias("position"))


def detect_schema_drift(register: DataFrame) -> DataFrame:
    """Report each selected file's missing columns, unexpected columns and age bands not mapped to a bracket."""
    expected_headers = _case_by_feed(
        lambda feed: f"array({string_literals(map(header_name, feed.expected))})"
    )
    known_headers = _case_by_feed(
        lambda feed: f"array({string_literals(map(header_name, feed.columns))})"
    )
    return (
        _picked(register)
        .selectExpr("feed", "source_file", f"array_distinct({_HEADER_NAMES}) AS names")
        .selectExpr("*", f"sort_array(array_except(names, {known_headers})) AS extra")
        .selectExpr(
            "feed",
            "source_file",
            f"array_join(sort_array(array_except({expected_headers}, names)), ',') AS missing",
            "array_join(extra, ',') AS extra",
            r"array_join(filter(extra, name -> name RLIKE r'(?s)^T1_1AGE.*[MF]_REACH\z'), ',') AS unknown_age",
            "array_size(filter(names, name -> name RLIKE '^T(1|9|13|14)_')) AS reach_columns",
        )
    )


def infer_delivery_periods(tables: Iterable[DataFrame]) -> DataFrame:
    """Return each file's most frequent year and most frequent month, breaking ties by the smaller value."""
    rows = reduce(
        DataFrame.union,
        (table.select("source_file", "year", "month") for table in tables),
    )
    date_parts = stack_rows(
        ("part", "value"), ((text(part), part) for part in ("year", "month"))
    )
    return (
        rows.groupBy("source_file", "year", "month")
        .agg(expr("count(*) AS row_count"))
        .select("source_file", "row_count", date_parts)
        .filter("value IS NOT NULL")
        .groupBy("source_file", "part", "value")
        .agg(expr("sum(row_count) AS row_count"))
        .groupBy("source_file")
        .agg(
            *(
                expr(
                    f"min_by(value, struct(-row_count, value)) FILTER (WHERE part = '{part}') AS {part}"
                )
                for part in ("year", "month")
            )
        )
    )


def build_manifest(register: DataFrame, periods: DataFrame) -> DataFrame:
    """Each CSV file's standard name, such as ``2025_03_Mar_Footfall.csv``, and its ``status``.

    A file is ``standard`` if its name already has that form and ``unreadable`` without a period.
    Of those that claim one name, the first is ``new`` unless a file bears it; the rest are ``duplicate``.
    """
    month_name = "date_format(make_date(2000, month, 1), 'MM_MMM')"
    target_name = f"concat(year, '_', {month_name}, '_', {_case_by_feed(lambda feed: text(feed.title))}, '.csv')"
    files = register.filter(_IS_CSV).selectExpr(
        "source_file", "feed", f"{_HAS_STANDARD_NAME} AS standard"
    )
    proposed_names = files.join(periods, "source_file", "left").selectExpr(
        "*",
        f"CASE WHEN NOT standard AND month BETWEEN 1 AND 12 THEN {target_name} END AS claim",
    )
    existing_names = files.selectExpr("feed", "source_file AS claim", "true AS taken")
    first_file_per_target = F.min("source_file").over(
        Window.partitionBy("feed", coalesce("claim", "source_file"))
    )
    status = """CASE
        WHEN standard THEN 'standard'
        WHEN claim IS NULL THEN 'unreadable'
        WHEN taken OR source_file <> first_claimant THEN 'duplicate'
        ELSE 'new'
    END"""
    return (
        proposed_names.join(existing_names, ["feed", "claim"], "left")
        .withColumn("first_claimant", first_file_per_target)
        .selectExpr(
            "source_file",
            "feed",
            "IF(claim IS NULL, NULL, year) AS year",
            "IF(claim IS NULL, NULL, month) AS month",
            "IF(standard, source_file, claim) AS target",
            f"{status} AS status",
        )
    )
