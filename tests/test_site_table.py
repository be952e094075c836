import pyarrow.parquet as pq
import pytest

from passerby.jobs import sites as job
from passerby.sources.feeds import LayoutError
from passerby.sources.tables import SITE_COLUMNS, SITE_SHEETS
from passerby.sources.warehouse import Warehouse
from tests.compare import assert_same_rows


@pytest.fixture
def output(spark, tmp_path):
    return Warehouse(spark, tmp_path / "output")


def test_deduplicates_to_first_row_and_writes_audit_tables(spark, folder, output):
    folder.put(
        "sites_active",
        [
            {"site_id": "TBC"},
            {"site_id": "1.0", "display_name": "first"},
            {"site_id": "01"},
        ],
    )
    folder.put(
        "sites_inactive",
        [
            {"site_id": "1", "display_name": "retired"},
            {"site_id": "2", "on_trade": " Yes "},
        ],
    )
    folder.put(
        "site_geo",
        [
            {"custom_id": "1", "city": None},
            {"custom_id": "1", "city": "later"},
            {"custom_id": None},
        ],
    )
    folder.put(
        "site_labels",
        [
            {"display_id": "2", "sum_campaigns_2025": 5},
            {"display_id": "3", "display": "stray"},
        ],
    )

    sites_df = job.publish_sites(Warehouse(spark, folder.path), output)

    actual_df = sites_df.select(
        "site_id",
        "display_name",
        "is_active",
        "on_trade",
        "city_geo",
        "sum_campaigns_2025",
    )
    assert_same_rows(
        actual_df, [("1", "first", 1, None, None, None), ("2", None, 0, 1, None, 5)]
    )
    assert_same_rows(
        output.read("invalid_site_ids"),
        [("sites_active", 1, "TBC"), ("site_geo", 3, None)],
    )
    assert_same_rows(output.read("sites_missing_labels"), [("1", "first")])
    assert_same_rows(output.read("orphan_labels"), [("3", "stray", None)])


def test_csv_overwrites_previous_output_and_round_trips(spark, folder, output):
    job.publish_sites(Warehouse(spark, folder.path), output)
    # Synthetic addresses covering everything that CSV has to escape.
    addresses = [
        "",
        None,
        " padded ",
        'a "b", c',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "Öskmór",
        "#1",
        '"',
    ]
    folder.put(
        "sites_active",
        [
            {"site_id": str(i), "address": address}
            for i, address in enumerate(addresses)
        ],
    )

    job.publish_sites(Warehouse(spark, folder.path), output)

    sites_df = output.read("sites")
    assert dict(sites_df.dtypes) == SITE_COLUMNS
    assert_same_rows(
        sites_df.select("site_id", "address"),
        [(str(i), address) for i, address in enumerate(addresses)],
    )


def test_csv_columns_are_matched_by_header(spark, tmp_path, output):
    values = {
        "site_id": "7",
        "custom_id": "7.0",
        "display_id": "7",
        "viewing_radius": "50.0",
        "latitude": "n/a",
    }
    for name, sheet in SITE_SHEETS.items():
        columns = [column for column in reversed(sheet.columns) if column != "row_no"]
        header = ";".join(f" {column.replace('_', '.').title()} " for column in columns)
        row = ";".join(values.get(column, "") for column in columns)
        (tmp_path / f"{name}.csv").write_text(
            f"{header}\n{row}\n", encoding="utf-8-sig"
        )

    sites_df = job.publish_sites(Warehouse(spark, tmp_path), output, separator=";")

    assert_same_rows(
        sites_df.select("site_id", "viewing_radius_geo", "latitude_geo"),
        [("7", 50, None)],
    )


def test_missing_column_raises_error_with_column_name(spark, folder, output):
    path = folder.path / "site_geo.parquet"
    pq.write_table(pq.read_table(path).drop_columns("latitude"), path)
    with pytest.raises(LayoutError, match="site_geo lacks the columns latitude"):
        job.publish_sites(Warehouse(spark, folder.path), output)


def test_table_with_duplicate_ids_is_not_published(spark, folder, output, monkeypatch):
    original_build_sites = job.sites.build_sites
    monkeypatch.setattr(
        job.sites,
        "build_sites",
        lambda *sheets: original_build_sites(*sheets).union(
            original_build_sites(*sheets)
        ),
    )
    with pytest.raises(job.SiteValidationError, match="repeat an id"):
        job.publish_sites(Warehouse(spark, folder.path), output)
    assert not output.has("sites")
