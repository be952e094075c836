"""Builders for small test inputs. All sites, values and files are synthetic."""

import csv
import datetime
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from passerby.sources.feeds import DEMOGRAPHICS, FEEDS, Feed, header_name
from passerby.sources.tables import SITE_SHEETS, TABLES
from passerby.vocabulary import AFFINITY_INDEX, CATEGORY, KPIS

INPUT_TABLES = (
    *SITE_SHEETS,
    *(feed.raw_table for feed in FEEDS.values()),
    "deliveries",
    "inbox_lines",
    "campaigns",
    "selections",
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
}
_COLUMN_ALIASES = {
    **KPIS,
    "users": "number_of_users",
    "movement": "movement_modality",
    "visitation": "visitation_modality",
    "index": AFFINITY_INDEX,
    "category": CATEGORY,
}


def march_date(day: int) -> datetime.date:
    return datetime.date(2025, 3, day)


def _make_row(defaults: dict, overrides: dict) -> dict:
    base_row = {"radius": 50, "year": 2025, "month": 3, "movement": "ALL"}
    return {
        _COLUMN_ALIASES.get(name, name): value
        for name, value in {**base_row, **defaults, **overrides}.items()
    }


def footfall(**overrides) -> dict:
    """Build a raw footfall row, by default the daily total for site 10001 on 3 March 2025."""
    return _make_row(
        {
            "code": "10001",
            "day": 3,
            "hour": 25,
            "visitation": "ALL",
            "source_file": "footfall.csv",
        },
        overrides,
    )


def make_profile_row(
    male: float | None = 40.0,
    female: float | None = 60.0,
    code: str = "10001",
    **overrides,
) -> dict:
    """Build a raw demographics row for 8:00 in March 2025, with men aged 20 to 24 and women aged 65 to 69."""
    percentages = {
        name: 0.0 for name in DEMOGRAPHICS.columns if name.endswith("_reach")
    }
    percentages.update(
        t1_1age20_24m_reach=male,
        t1_1agetm_reach=male,
        t1_1age65_69f_reach=female,
        t9_2_pa_reach=100.0,
    )
    return _make_row(
        {
            **percentages,
            "display_name": f"{code} - Screen",
            "hour": 8,
            "source_file": "demographics.csv",
        },
        overrides,
    )


def affinity(**overrides) -> dict:
    """Build a raw brand affinity row for banks at 8:00 in March 2025."""
    defaults = {
        "code": "10001",
        "time_interval": 9,
        "visitation": "All",
        "category": "Bank",
        "index": 100.0,
    }
    return _make_row({**defaults, "source_file": "brand_affinity.csv"}, overrides)


def write_parquet(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows using a table's schema. Omitted columns are null, and ``row_no`` starts at 1."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLES[table].columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [{"row_no": row_no, **row} for row_no, row in enumerate(rows, 1)], schema
        ),
        path,
    )


def write_csv(
    path: Path,
    feed: Feed,
    rows: list[dict],
    columns: list[str] | None = None,
    received: int = 0,
) -> None:
    """Write a delivery in the supplier's CSV format, with an mtime ``received`` seconds after a fixed timestamp."""
    columns = columns or list(feed.columns)
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [
                map(header_name, columns),
                *([row.get(name) for name in columns] for row in rows),
            ]
        )
    os.utime(path, (1_750_000_000 + received,) * 2)


class InputFolder:
    """A directory of input tables, all initially empty."""

    def __init__(self, path: Path):
        self.path = path
        for table in INPUT_TABLES:
            self.put(table, [])

    def put(self, table: str, rows: list[dict]) -> str:
        """Overwrite a table and return the input directory's path."""
        write_parquet(self.path / f"{table}.parquet", table, rows)
        return str(self.path)
