"""Geography models that aggregate noisy address points into one location per zip prefix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

from orderloom.functions.parsing import as_number
from orderloom.functions.sql_text import aggregate
from orderloom.operators.ranking import exact_percentiles, most_frequent

EARTH_RADIUS_KM = 6371

_ZIP_PREFIX_COLUMN = "zip_code_prefix"
# About one metre, so even the densest prefix's points are spread over thousands of buckets.
_MEDIAN_BUCKET_DEGREES = 1e-5


def geocode_zip_prefixes(geolocation: DataFrame) -> DataFrame:
    """Return the distinct point count, median position, and most frequent city and state per zip prefix.

    Medians are robust to coordinates that are zero or missing their sign, and counting distinct
    points prevents duplicate rows from biasing the result.
    """
    points = get_valid_address_points(geolocation)
    return _median_positions(points).join(
        get_most_frequent_names(points, ["city", "state"]), _ZIP_PREFIX_COLUMN, "left"
    )


def get_valid_address_points(geolocation: DataFrame) -> DataFrame:
    """Parse the raw address points and keep those with a zip prefix and in-range coordinates."""
    return geolocation.selectExpr(
        f"geolocation_zip_code_prefix AS {_ZIP_PREFIX_COLUMN}",
        f"{as_number('geolocation_lat')} AS lat",
        f"{as_number('geolocation_lng')} AS lng",
        "geolocation_city AS city",
        "geolocation_state AS state",
    ).filter(f"{_ZIP_PREFIX_COLUMN} IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180")


def get_most_frequent_names(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the most frequent value of each of ``columns`` per zip prefix, counting distinct points."""
    point_key = [_ZIP_PREFIX_COLUMN, "lat", "lng"]
    point_values = points.groupingSets(
        [[*point_key, name] for name in columns], *point_key, *columns
    ).count()
    value_counts = aggregate(
        point_values, [_ZIP_PREFIX_COLUMN, *columns], points="count(*)"
    )
    return value_counts.groupBy(_ZIP_PREFIX_COLUMN).agg(
        *[most_frequent(name, "points").alias(name) for name in columns]
    )


def _median_positions(points: DataFrame) -> DataFrame:
    axes = ["lat", "lng"]
    coordinates = (
        points.select(_ZIP_PREFIX_COLUMN, *axes)
        .distinct()
        .unpivot(_ZIP_PREFIX_COLUMN, axes, "axis", "degrees")
    )
    medians = exact_percentiles(
        coordinates,
        [_ZIP_PREFIX_COLUMN, "axis"],
        "degrees",
        {"median": 50},
        _MEDIAN_BUCKET_DEGREES,
    )
    position_exprs = {
        axis: f"max(median) FILTER (WHERE axis = '{axis}')" for axis in axes
    }
    return aggregate(
        medians, [_ZIP_PREFIX_COLUMN], point_count="max(row_count)", **position_exprs
    )


def distance_km(start: str, end: str) -> Column:
    """Return the great-circle distance between two ``lat``/``lng`` structs, or null if either is null."""
    lat_a = radians(f"{start}.lat")
    lat_b = radians(f"{end}.lat")
    delta_lng = radians(f"{end}.lng") - radians(f"{start}.lng")
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin(delta_lng / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
