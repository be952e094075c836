"""Generate a deliberately corrupted copy of the sample tables. All edge-case values are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import INPUT_TABLES

_PROTECTED_COLUMNS = {
    "row_no",
    "source_file",
    "campaign_id",
    "selection_id",
    "feed",
    "received_at",
}
_EDGE_CASE_MODALITIES = ["aLl", " ALL", "", "car_CITY", "e-bike 2x", "ÉCOLE"]
_EDGE_CASE_IDS = ["0", "000", " 41337.00 ", "41337\n", "-5", "1e3", "9" * 19]
_EDGE_CASE_VALUES = {
    "code": ["", "41337 ", "09999", "it's"],
    "display_name": ["", "  12 ", "41337", 'Quote "x", \\ and\nbreak'],
    "hour": [-1, 24, 25, 26],
    "time_interval": [0, 25, 26],
    "day": [0, 29, 31],
    "month": [0, 2, 13, 100],
    "year": [2023, 10000],
    "radius": [0, -1, 7],
    "movement_modality": _EDGE_CASE_MODALITIES,
    "visitation_modality": _EDGE_CASE_MODALITIES,
    "brand_affinity_category_name": ["Banks", ""],
    "site_id": _EDGE_CASE_IDS,
    "custom_id": _EDGE_CASE_IDS,
    "display_id": _EDGE_CASE_IDS,
    "address": ["", " padded ", '"', "a\r\nb", "c\rd", "#1", "\\N"],
    "programmatic": ["\tYES\n", "1.00"],
    "line": ["", "   ", ",,,", '"a,""b"""'],
    "site_ids": [[], [None], ["41337", "41337", None]],
    "hours": [[], [None], [25], [8, 8, None, 24]],
    "networks": [[None], [""]],
    "genders": [[None], ["F", "F"]],
}


def write_corrupted_copy(source_dir: str, target_dir: Path) -> None:
    """Copy the input tables, injecting duplicate rows and null, NaN, zero or out-of-range values."""
    rng = random.Random(7)
    for name in INPUT_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if "row_no" not in table.column_names and name.endswith("_raw"):
            rows += [dict(row) for row in rng.sample(rows, len(rows) // 10)]
        if name == "campaigns":
            rows = [
                {**row, "campaign_id": campaign_id}
                for campaign_id, row in enumerate(rows * 12)
            ]
        if name == "demographics_raw":
            source_files = sorted({row["source_file"] for row in rows})
            rows += [
                {
                    **row,
                    "row_no": -row["row_no"],
                    "source_file": rng.choice(source_files[-2:]),
                }
                for row in rows[::3]
            ]
        corruption_rate = 0.25 if name in ("campaigns", "selections") else 0.03
        for field in table.schema:
            edge_cases = (
                [None, math.nan, 0.0]
                if field.type == pa.float64()
                else [None, *_EDGE_CASE_VALUES.get(field.name, ())]
            )
            for row in rows:
                if (
                    field.name not in _PROTECTED_COLUMNS
                    and rng.random() < corruption_rate
                ):
                    row[field.name] = rng.choice(edge_cases)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
