"""Test viewshed geometry and overlap groups against brute-force reference calculations."""

import json
import math
import random
from collections import Counter

import numpy as np
import pytest

from passerby.model import Model
from passerby.operators import joins, overlaps, viewsheds
from passerby.operators.components import connected_components
from passerby.plans import sites as plans
from passerby.sources.tables import create_local_df
from tests.compare import assert_same_rows, collect_rows

COLUMNS = {
    "site_id": "string",
    "latitude_geo": "double",
    "longitude_geo": "double",
    "viewing_radius_geo": "bigint",
}


def overlaps_by_brute_force(sites: list[tuple]) -> list[tuple]:
    sites = sorted(site for site in sites if None not in site)
    ids, latitude, longitude, radius = (np.array(column) for column in zip(*sites))
    neighbours = []
    for index in range(len(sites)):
        north_m = 111320 * (latitude - latitude[index])
        east_m = (
            111320
            * (longitude - longitude[index])
            * np.cos(np.radians((latitude + latitude[index]) / 2))
        )
        neighbours.append(
            set(
                np.flatnonzero(np.sqrt(north_m**2 + east_m**2) < radius + radius[index])
            )
            - {index}
        )
    group_ids = {}
    for root in range(len(sites)):
        stack = [root]
        while stack:
            index = stack.pop()
            if index not in group_ids:
                group_ids[index] = str(ids[root])
                stack += neighbours[index]
    group_sizes = Counter(group_ids.values())
    return [
        (
            str(ids[index]),
            len(neighbours[index]),
            group_ids[index],
            group_sizes[group_ids[index]],
        )
        for index in group_ids
    ]


def make_edge_case_sites() -> list[tuple]:
    """Return synthetic sites covering a dense cluster, duplicate points, a pole, the antimeridian and unusual radii."""
    rng = random.Random(3)

    def make_cluster(latitude, longitude, spread, count, radii, lon_scale=1):
        offsets = (
            (rng.uniform(-spread, spread), rng.uniform(-spread, spread))
            for _ in range(count)
        )
        return [
            (latitude + d_lat, longitude + lon_scale * d_lon, rng.choice(radii))
            for d_lat, d_lon in offsets
        ]

    circles = [
        *make_cluster(50, -30, 0.002, 700, [33, 50, 64, 183]),
        *make_cluster(0, 0, 0.03, 300, [-20, 0, 1, 50, 128, 129, 900]),
        *make_cluster(89.998, 0, 0.002, 60, [10, 50], lon_scale=90_000),
        *make_cluster(-70, 180, 0.005, 60, [50]),
        *[(10.0, 10.0, 50)] * 200,
        *[(20.0, 20.0, 0)] * 3,
        (50.3, -30.0, 33_300),
        (None, 1.0, 50),
        (1.0, 1.0, None),
    ]
    return [(str(i), *circle) for i, circle in enumerate(circles)]


def test_edge_case_site_overlaps_match_brute_force(spark, many_partitions):
    sites = make_edge_case_sites()
    assert_same_rows(
        overlaps.find_overlap_groups(create_local_df(spark, sites, COLUMNS)),
        overlaps_by_brute_force(sites),
    )


def test_sample_site_overlaps_match_brute_force(spark, tiny_dir):
    sites = collect_rows(Model(spark, tiny_dir).sites(*viewsheds.SITE_COLUMNS))
    assert_same_rows(
        plans.viewshed_overlap_groups(spark, tiny_dir), overlaps_by_brute_force(sites)
    )


def test_invalid_coordinates_log_warning(spark, caplog):
    sites_df = create_local_df(
        spark, [("7", 1e12, 0.0, 50), ("8", 0.0, float("inf"), 50)], COLUMNS
    )
    assert_same_rows(
        overlaps.find_overlap_groups(sites_df), [("7", 0, "7", 1), ("8", 0, "8", 1)]
    )
    assert "2 sites, the first being 7" in caplog.text


def test_empty_input_returns_no_groups(spark):
    assert (
        overlaps.find_overlap_groups(create_local_df(spark, [], COLUMNS)).count() == 0
    )


def test_path_and_star_graphs_each_form_one_component(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    edges = [
        *((node, node + 1) for node in range(300)),
        *((1000, node) for node in range(1001, 1300)),
        (2000, 2000),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, {"node": "int", "other": "int"})
    )
    assert sorted(
        Counter(row.component for row in components_df.collect()).values()
    ) == [300, 301]


def test_features_are_closed_rings_with_radius_in_metres(spark, folder, tmp_path):
    geo_rows = [
        {
            "custom_id": "10001",
            "latitude": 60.1234565,
            "longitude": -6.25,
            "viewing_radius": 183,
        },
        {"custom_id": "10002"},
    ]
    (row,) = plans.viewshed_features(
        spark, folder.put("site_geo", geo_rows), str(tmp_path)
    ).collect()

    assert len(row.ring) == 65 and row.ring[0] == row.ring[-1]
    for i, point in enumerate(row.ring):
        angle = 2 * math.pi * i / 64
        expected_longitude = -6.25 + 183 / (
            111320 * math.cos(math.radians(60.1234565))
        ) * math.sin(angle)
        assert point == pytest.approx(
            [expected_longitude, 60.1234565 + 183 / 111320 * math.cos(angle)],
            abs=5.1e-7,
        )
        assert point == [round(value, 6) for value in point]
    assert json.loads(row.feature) == {
        "type": "Feature",
        "geometry": {"type": "Polygon", "coordinates": [row.ring]},
        "properties": {
            "site_id": "10001",
            "radius_m": 183,
            "radius_source": "viewing_radius",
            "color": "#29B6E8",
        },
    }
    part_files = (tmp_path / "viewsheds.geojsonl").glob("part-*")
    assert [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ] == [row.feature]
