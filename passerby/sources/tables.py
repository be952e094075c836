"""Schemas and storage layouts for all tables that are read with a fixed schema."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from passerby.functions.sql import quoted
from passerby.sources.feeds import (
    AFFINITY,
    AFFINITY_METRICS,
    AGE_COLUMNS,
    DEMOGRAPHICS,
    FEEDS,
    FOOTFALL,
    FOOTFALL_METRICS,
    LayoutError,
)
from passerby.vocabulary import CATEGORY, CLASS_SEGMENTS, KPIS


@dataclass(frozen=True)
class TableSpec:
    """A table's column types, partition columns and sort order within each file.

    The sort order starts with the columns that reports filter on, so that scans can skip most row groups.
    """

    columns: Mapping[str, str]
    partitions: tuple[str, ...] = ()
    order: tuple[str, ...] = ()


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from rows on the driver, such as a file listing. Uses Arrow to avoid Python tasks."""
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    )
    return spark.createDataFrame(table, to_ddl(columns))


def require_columns(
    source: str, present: Iterable[str], required: Iterable[str]
) -> None:
    """Raise a ``LayoutError`` listing any required columns missing from ``source``."""
    missing = sorted(set(required) - set(present))
    if missing:
        raise LayoutError(f"{source} lacks the columns {', '.join(missing)}.")


def _columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, dtype)


# Reports prune partitions by month, and a re-run overwrites exactly the rows from one source file.
_MONTH_AND_FILE_PARTITIONS = ("year_month", "source_file")
_FILE_PARTITIONS = ("source_file",)
_PROFILE_SORT_ORDER = ("movement_modality", "hour", "code")

_ROW_NO_COLUMN = {"row_no": "bigint"}
_SOURCE_FILE_COLUMN = {"source_file": "string"}
_DATE_RANGE_COLUMNS = _columns_of_type("date", "date_from", "date_to")
_PROFILE_KEY_COLUMNS = {
    "code": "string",
    "year_month": "string",
    "hour": "int",
    "radius": "int",
    "movement_modality": "string",
}
_SITE_LIST_COLUMNS = _columns_of_type(
    "string",
    "site_id",
    "display_name",
    "address",
    "county",
    "postcode",
    "network",
    "display_facing",
    "restaurant",
    "on_trade",
    "alcohol_approved",
)

SITE_COLUMNS = {
    **_columns_of_type("string", "site_id", "new_site_id"),
    "player_id_geo": "bigint",
    **_columns_of_type(
        "string",
        "display_name",
        "address",
        "county",
        "postcode",
        "city_geo",
        "postal_code_geo",
    ),
    **_columns_of_type("double", "latitude_geo", "longitude_geo", "azimuth_geo"),
    **_columns_of_type("string", "network", "display_type_geo", "display_facing"),
    **_columns_of_type(
        "string", "orientation_geo", "screen_size_geo", "resolution_geo"
    ),
    **_columns_of_type("bigint", "slot_w_geo", "slot_h_geo"),
    **_columns_of_type(
        "bigint", "viewing_angle_from_geo", "viewing_angle_to_geo", "viewing_radius_geo"
    ),
    **_columns_of_type(
        "string", "asset_name_geo", "asset_setting_geo", "venue_name_geo"
    ),
    "is_active": "int",
    "owner_geo": "string",
    **_columns_of_type("int", "programmatic", "on_trade"),
    "restaurant": "string",
    **_columns_of_type("int", "alcohol_approved", "brand_approved"),
    "sum_campaigns_2025": "bigint",
}
GEO_COLUMNS = {
    name.removesuffix("_geo"): dtype
    for name, dtype in SITE_COLUMNS.items()
    if name.endswith("_geo")
}

SITE_SHEETS = {
    "sites_active": TableSpec(
        {
            **_ROW_NO_COLUMN,
            **_SITE_LIST_COLUMNS,
            **_columns_of_type(
                "string", "new_site_id", "programmatic", "brand_approved"
            ),
        }
    ),
    "sites_inactive": TableSpec({**_ROW_NO_COLUMN, **_SITE_LIST_COLUMNS}),
    "site_geo": TableSpec({**_ROW_NO_COLUMN, "custom_id": "string", **GEO_COLUMNS}),
    "site_labels": TableSpec(
        {
            **_ROW_NO_COLUMN,
            "display_id": "string",
            "display": "string",
            "sum_campaigns_2025": "bigint",
        }
    ),
}

VERSION_COLUMNS = _columns_of_type("string", "source_file", "version")
EVENT_COLUMNS = {
    **_columns_of_type("string", "source_file", "event", "subject"),
    "row_count": "bigint",
}

TABLES = {
    **SITE_SHEETS,
    "deliveries": TableSpec(
        {
            **_columns_of_type("string", "source_file", "feed"),
            "received_at": "timestamp",
            "header": "string",
        }
    ),
    "inbox_lines": TableSpec(
        {**_ROW_NO_COLUMN, **_columns_of_type("string", "source_file", "line")}
    ),
    "campaigns": TableSpec(
        {
            "campaign_id": "bigint",
            "title": "string",
            "site_ids": "array<string>",
            **_DATE_RANGE_COLUMNS,
            "hours": "array<int>",
        }
    ),
    "selections": TableSpec(
        {
            "selection_id": "bigint",
            "title": "string",
            **_columns_of_type("array<string>", "site_ids", "networks", "cities"),
            **_DATE_RANGE_COLUMNS,
            "hours": "array<int>",
            **_columns_of_type(
                "array<string>",
                "genders",
                "age_brackets",
                "movement_groups",
                "visitations",
            ),
        }
    ),
    "footfall_raw": TableSpec(
        {**FOOTFALL.columns, **_SOURCE_FILE_COLUMN}, _FILE_PARTITIONS
    ),
    "demographics_raw": TableSpec(
        {**_ROW_NO_COLUMN, **DEMOGRAPHICS.columns, **_SOURCE_FILE_COLUMN},
        _FILE_PARTITIONS,
    ),
    "affinity_raw": TableSpec(
        {**AFFINITY.columns, **_SOURCE_FILE_COLUMN}, _FILE_PARTITIONS
    ),
    "sites": TableSpec(SITE_COLUMNS),
    "footfall": TableSpec(
        {
            "code": "string",
            "date": "date",
            "year_month": "string",
            **_columns_of_type("int", "hour", "radius"),
            **_columns_of_type("string", "movement_modality", "visitation_modality"),
            "is_grand_total": "int",
            **FOOTFALL_METRICS,
            **_SOURCE_FILE_COLUMN,
        },
        _MONTH_AND_FILE_PARTITIONS,
        ("is_grand_total", "hour", "code"),
    ),
    "demographics": TableSpec(
        {
            **_PROFILE_KEY_COLUMNS,
            **_columns_of_type("double", *AGE_COLUMNS, *CLASS_SEGMENTS),
            **_SOURCE_FILE_COLUMN,
        },
        _MONTH_AND_FILE_PARTITIONS,
        _PROFILE_SORT_ORDER,
    ),
    "age_long": TableSpec(
        {
            **_PROFILE_KEY_COLUMNS,
            "age_bracket": "string",
            "age_sort": "int",
            **_columns_of_type("string", "gender", "gender_label"),
            "reach_pct": "double",
            **_SOURCE_FILE_COLUMN,
        },
        _MONTH_AND_FILE_PARTITIONS,
        _PROFILE_SORT_ORDER,
    ),
    "class_long": TableSpec(
        {
            **_columns_of_type("string", "code", "year_month"),
            "month_start": "date",
            **_PROFILE_KEY_COLUMNS,
            **_columns_of_type("string", "breakdown", "segment_column", "segment"),
            "reach_pct": "double",
            **_SOURCE_FILE_COLUMN,
        },
        _MONTH_AND_FILE_PARTITIONS,
        _PROFILE_SORT_ORDER,
    ),
    "affinity": TableSpec(
        {
            **_PROFILE_KEY_COLUMNS,
            "visitation_modality": "string",
            "is_default": "int",
            CATEGORY: "string",
            **AFFINITY_METRICS,
            **_SOURCE_FILE_COLUMN,
        },
        _MONTH_AND_FILE_PARTITIONS,
        ("is_default", "hour", "code"),
    ),
    "site_month_kpis": TableSpec(
        {
            **_columns_of_type("string", "code", "year_month"),
            **_columns_of_type("double", *KPIS),
            "day_rows": "bigint",
            "last_date": "date",
        },
        ("year_month",),
    ),
    "report_pages": TableSpec(
        {
            "selection_id": "bigint",
            **_columns_of_type("string", "page", "visual", "item", "series", "measure"),
            "value": "double",
            "text": "string",
        },
        ("page",),
    ),
    **{
        feed.log_table: TableSpec({**EVENT_COLUMNS, "logged_at": "timestamp"})
        for feed in FEEDS.values()
    },
}
TABLES["footfall_reexports"] = TableSpec(
    {**TABLES["footfall"].columns, "received_at": "timestamp"},
    _MONTH_AND_FILE_PARTITIONS,
)
TABLES["footfall_quarantine"] = TableSpec(TABLES["footfall"].columns, _FILE_PARTITIONS)
TABLES["footfall_originals"] = TableSpec(
    TABLES["footfall"].columns, _MONTH_AND_FILE_PARTITIONS
)
TABLES["site_month_shares"] = TableSpec(
    {**TABLES["site_month_kpis"].columns, **_SOURCE_FILE_COLUMN},
    _MONTH_AND_FILE_PARTITIONS,
)
