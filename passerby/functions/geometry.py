"""Circles and distances in metres, using a planar approximation that is accurate over a few kilometres."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

METRES_PER_DEGREE = 111_320


def circle_ring(
    latitude: str, longitude: str, radius: str, num_segments: int
) -> Column:
    """Build a closed ring of ``[longitude, latitude]`` points, clockwise from north, rounded to 6 decimals."""
    angle = f"2 * pi() * IF(i = {num_segments}, 0, i) / {num_segments}"
    point_lon = f"{longitude} + {radius} / ({METRES_PER_DEGREE} * cos(radians({latitude}))) * sin({angle})"
    point_lat = f"{latitude} + {radius} / {METRES_PER_DEGREE} * cos({angle})"
    return expr(
        f"transform(sequence(0, {num_segments}), i -> array(round({point_lon}, 6), round({point_lat}, 6)))"
    )


def ground_distance_sql(delta_lat: str, delta_lon: str, cos_lat: str) -> str:
    """Build SQL for the distance in metres of an offset in degrees. ``cos_lat`` is the cosine of the latitude."""
    return f"sqrt(pow({METRES_PER_DEGREE} * ({delta_lat}), 2) + pow({METRES_PER_DEGREE} * ({delta_lon}) * {cos_lat}, 2))"
