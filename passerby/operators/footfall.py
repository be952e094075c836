"""Clean the footfall feed. All steps are narrow transformations, so there is no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from passerby.functions.bands import ratio_band
from passerby.functions.dates import date_from_parts, year_month_from_parts
from passerby.functions.sql import number, nan_to_null_exprs
from passerby.functions.text import (
    all_modalities_flag,
    movement_group,
    map_labels,
    title_case,
)
from passerby.sources.feeds import FOOTFALL
from passerby.sources.tables import TABLES
from passerby.vocabulary import KPIS, MOVEMENTS, TRAVEL_MODE_LABELS, VISITATIONS

# The supplier sends unmeasured screens as placeholder rows with only the code populated.
IS_PLACEHOLDER = "({})".format(
    " AND ".join(
        f"{number(name) if FOOTFALL.columns[name] == 'double' else name} IS NULL"
        for name in FOOTFALL.required
        if name != "code"
    )
)


def drop_placeholders(raw: DataFrame) -> DataFrame:
    """Drop raw footfall rows that contain only a screen code."""
    return raw.filter(f"NOT {IS_PLACEHOLDER}")


def standardise_footfall(raw: DataFrame) -> DataFrame:
    """Derive the date columns, title-case the modalities and flag grand total rows."""
    derived_columns = {
        "date": date_from_parts("year", "month", "day"),
        "year_month": year_month_from_parts("year", "month", "day"),
        "movement_modality": title_case("movement_modality", MOVEMENTS),
        "visitation_modality": title_case("visitation_modality", VISITATIONS),
        "is_grand_total": all_modalities_flag(
            "movement_modality", "visitation_modality"
        ),
    }
    raw_types = dict(raw.dtypes)
    output_types = {
        name: raw_types.get(name)
        for name in TABLES["footfall"].columns
        if name in raw_types or name in derived_columns
    }
    return raw.withColumns(derived_columns).selectExpr(*nan_to_null_exprs(output_types))


def clean_footfall(raw: DataFrame) -> DataFrame:
    """Drop placeholders and standardise the rest. Invalid dates and unknown codes are kept for the audits."""
    return standardise_footfall(drop_placeholders(raw))


def build_reporting_table(footfall: DataFrame) -> DataFrame:
    """Build the footfall table for reporting tools, with named KPIs, site validity, labels and exposure band."""
    return footfall.select(
        "code",
        "date",
        "year_month",
        "hour",
        "radius",
        "movement_modality",
        "visitation_modality",
        "is_grand_total",
        *(col(column).alias(kpi) for kpi, column in KPIS.items()),
        col("known_site").alias("has_valid_site"),
        movement_group("movement_modality").alias("movement_group"),
        map_labels("movement_modality", TRAVEL_MODE_LABELS).alias("travel_mode"),
        ratio_band().alias("ratio_band"),
    )
