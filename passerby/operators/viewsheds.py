"""Screen viewing circles as map polygons, sized in ground metres so they stay to scale at any zoom level."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from passerby.functions.geometry import circle_ring
from passerby.runtime import repartition_by_keys

SITE_COLUMNS = ("latitude_geo", "longitude_geo", "viewing_radius_geo")
CIRCLE_COLUMNS = ["lat", "lon", "radius"]
RING_SEGMENTS = 64
RING_COLOR = "#29B6E8"

_GEOJSON_FEATURE_SQL = """to_json(named_struct(
    'type', 'Feature',
    'geometry', named_struct('type', 'Polygon', 'coordinates', array(ring)),
    'properties', struct(site_id, radius_m, radius_source, color)
))"""


def get_site_circles(sites: DataFrame) -> DataFrame:
    """Return ``site_id``, ``lat``, ``lon`` and ``radius`` for sites with coordinates and a viewing radius."""
    return (
        sites.select("site_id", *SITE_COLUMNS).toDF("site_id", *CIRCLE_COLUMNS).dropna()
    )


def build_geojson_features(sites: DataFrame) -> DataFrame:
    """Build each geolocated site's viewing circle as a polygon ring and a serialised GeoJSON feature."""
    rings = repartition_by_keys(get_site_circles(sites), "site_id").select(
        "site_id",
        col("radius").alias("radius_m"),
        lit("viewing_radius").alias("radius_source"),
        lit(RING_COLOR).alias("color"),
        circle_ring(*CIRCLE_COLUMNS, RING_SEGMENTS).alias("ring"),
    )
    return rings.withColumn("feature", expr(_GEOJSON_FEATURE_SQL))
