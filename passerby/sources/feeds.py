"""Schema definitions for the three monthly feeds."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from passerby.vocabulary import (
    AFFINITY_INDEX,
    AGE_BANDS,
    CATEGORY,
    CLASS_SEGMENTS,
    age_column,
)


class LayoutError(ValueError):
    """Raised when an input is missing required columns or has columns that cannot be mapped."""


@dataclass(frozen=True, eq=False)
class Feed:
    """The schema and file naming conventions of a monthly feed.

    Attributes:
        name: the name of the directory that its files are delivered to.
        table: the name of its clean table; raw rows are loaded into ``<table>_raw``.
        title: the suffix of its standard file names.
        name_pattern: a regex matched case-insensitively anywhere in a file name.
        columns: its standard columns and their types, in source order.
        required: the columns that a file must have to be accepted.
        expected: the columns whose absence is reported as schema drift.
        keys: the columns that should never be null.
        open_ended: whether additional columns are kept as percentage columns.
    """

    name: str
    table: str
    title: str
    name_pattern: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    expected: tuple[str, ...]
    keys: tuple[str, ...]
    open_ended: bool = False

    @property
    def raw_table(self) -> str:
        return f"{self.table}_raw"

    @property
    def log_table(self) -> str:
        return f"{self.table}_log"

    @property
    def file_pattern(self) -> str:
        """A regex that matches this feed's file names, valid in both Python and Spark."""
        return rf"(?s)(?i:{self.name_pattern}).*\.csv(?!.)"


def header_name(column: str) -> str:
    """Return the CSV header name for a column."""
    return "DISPLAY NAME" if column == "display_name" else column.upper()


def column_name(heading: str) -> str:
    """Normalise a header name to snake case, e.g. ``' Viewing.Radius '`` becomes ``viewing_radius``."""
    return re.sub(r"\W+", "_", heading.lower()).strip("_")


FOOTFALL_METRICS = {
    "number_of_users": "int",
    "number_of_signals": "int",
    "dwell_time": "double",
    "reach": "double",
    "extrapolated_number_of_users": "double",
    "extrapolated_number_of_signals": "double",
    "extrapolated_users_2": "double",
    "extrapolated_signals_2": "double",
    "number_of_eye_contacts": "int",
    "number_of_eye_contacts_weighted": "int",
    "extrapolated_number_of_eye_contacts": "double",
    "extrapolated_number_of_eye_contacts_weighted": "double",
    "extrapolated_number_of_eye_contacts_weighted_2": "double",
}
_FOOTFALL_COLUMNS = {
    "code": "string",
    "display_name": "string",
    "radius": "int",
    "latitude": "double",
    "longitude": "double",
    "hour": "int",
    "day": "int",
    "month": "int",
    "year": "int",
    "movement_modality": "string",
    "visitation_modality": "string",
    **FOOTFALL_METRICS,
}
_FOOTFALL_DATA_COLUMNS = tuple(
    name
    for name in _FOOTFALL_COLUMNS
    if name not in ("display_name", "latitude", "longitude")
)

FOOTFALL = Feed(
    name="footfall",
    table="footfall",
    title="Footfall",
    name_pattern="footfall",
    columns=_FOOTFALL_COLUMNS,
    required=_FOOTFALL_DATA_COLUMNS,
    expected=_FOOTFALL_DATA_COLUMNS,
    keys=(
        "code",
        "hour",
        "movement_modality",
        "visitation_modality",
        "day",
        "month",
        "year",
    ),
)

PROFILE_BASE_COLUMNS = {
    "display_name": "string",
    "latitude": "double",
    "longitude": "double",
    "radius": "int",
    "month": "int",
    "hour": "int",
    "year": "int",
    "movement_modality": "string",
}
AGE_COLUMNS = tuple(age_column(band, gender) for gender in "mf" for band in AGE_BANDS)

# Maps each redundant total column in the demographics feed to the columns that it sums.
AGE_TOTALS = {
    **{
        age_column(band, "t"): [age_column(band, gender) for gender in "mf"]
        for band in (*AGE_BANDS, "t")
    },
    **{
        age_column("t", gender): [age_column(band, gender) for band in AGE_BANDS]
        for gender in "mf"
    },
}

DEMOGRAPHICS = Feed(
    name="demographics",
    table="demographics",
    title="Demographics",
    name_pattern="demograph",
    columns={
        **PROFILE_BASE_COLUMNS,
        **{
            age_column(band, gender): "double"
            for gender in "mft"
            for band in (*AGE_BANDS, "t")
        },
        **dict.fromkeys(CLASS_SEGMENTS, "double"),
    },
    required=("display_name", "radius", "year", "month", "hour", "movement_modality"),
    expected=tuple(PROFILE_BASE_COLUMNS),
    keys=("display_name", "hour", "month", "year", "movement_modality"),
    open_ended=True,
)

AFFINITY_METRICS = dict.fromkeys(
    (AFFINITY_INDEX, "brand_affinity_dwell_time", "proportion_of_target_users"),
    "double",
)
_AFFINITY_COLUMNS = {
    "code": "string",
    "display_name": "string",
    "radius": "int",
    "time_interval": "int",
    "time_interval_description": "string",
    "day_start": "string",
    "day_end": "string",
    "month": "int",
    "year": "int",
    "movement_modality": "string",
    "visitation_modality": "string",
    CATEGORY: "string",
    "brand_affinity_profiling_time_interval": "string",
    "brand_affinity_dwell_time": "double",
    AFFINITY_INDEX: "double",
    "proportion_of_target_users": "double",
}

AFFINITY = Feed(
    name="brand_affinity",
    table="affinity",
    title="BrandAffinity",
    name_pattern="[_ ]*".join("brandaffinity"),
    columns=_AFFINITY_COLUMNS,
    required=tuple(_AFFINITY_COLUMNS),
    expected=tuple(_AFFINITY_COLUMNS),
    keys=(
        "code",
        "time_interval",
        "month",
        "year",
        "movement_modality",
        "visitation_modality",
        CATEGORY,
        AFFINITY_INDEX,
    ),
)

FEEDS = {feed.name: feed for feed in (FOOTFALL, DEMOGRAPHICS, AFFINITY)}
