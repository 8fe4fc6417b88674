"""Great-circle distances, slopes and slope bands."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainring.functions.columns import ColumnOrName, as_column
from chainring.functions.numeric import clip

EARTH_RADIUS_METERS = 6_371_008.8
MAX_SLOPE_PERCENT = 100.0

# Slope bands from steepest descent to steepest climb, and inclusive upper bounds (percent) for all but the last.
SLOPE_BANDS = ("dh_extreme", "dh", "green", "yellow", "orange", "red", "black")
SLOPE_BAND_LIMITS = (-15, -1, 4, 8, 12, 20)

SHARE_COLUMNS = tuple(f"{band}_pct" for band in SLOPE_BANDS)


def great_circle_meters(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
) -> Column:
    """Return the haversine distance between two points given in degrees, or null if any coordinate is null."""
    from_lat, from_lon, to_lat, to_lon = map(
        F.radians, (from_lat, from_lon, to_lat, to_lon)
    )
    sin_half_dlat = F.sin((to_lat - from_lat) / 2)
    sin_half_dlon = F.sin((to_lon - from_lon) / 2)
    haversine = sin_half_dlat**2 + F.cos(from_lat) * F.cos(to_lat) * sin_half_dlon**2
    # For antipodal points, rounding error can push the haversine above 1, where asin returns NaN.
    return (
        2 * EARTH_RADIUS_METERS * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))
    )


def slope_percent(rise: ColumnOrName, run: ColumnOrName) -> Column:
    """Return rise over run as a percentage clipped to [-100, 100], or 0 if ``run`` is 0."""
    percent = clip(F.try_divide(rise, run) * 100, -MAX_SLOPE_PERCENT, MAX_SLOPE_PERCENT)
    return F.when(as_column(run) == 0, 0.0).otherwise(percent)


def classify_slope(slope: ColumnOrName) -> Column:
    """Return the band name for a slope. Boundary values belong to the lower band."""
    slope = as_column(slope)
    band = F.when(slope <= SLOPE_BAND_LIMITS[0], SLOPE_BANDS[0])
    for name, limit in zip(SLOPE_BANDS[1:-1], SLOPE_BAND_LIMITS[1:], strict=True):
        band = band.when(slope <= limit, name)
    return band.otherwise(SLOPE_BANDS[-1])


def sum_by_band(measure: ColumnOrName) -> list[Column]:
    """Sum ``measure`` by ``slope_color``, returning one aggregate named after each band. Empty bands sum to 0."""
    measure, color = as_column(measure), F.col("slope_color")
    return [
        F.sum(F.when(color == band, measure).otherwise(0.0)).alias(band)
        for band in SLOPE_BANDS
    ]


def band_shares(total: ColumnOrName) -> list[Column]:
    """Return the ``_pct`` columns: each ``sum_by_band`` column divided by ``total``, or null if ``total`` is 0."""
    return [
        F.try_divide(band, total).alias(share)
        for band, share in zip(SLOPE_BANDS, SHARE_COLUMNS, strict=True)
    ]


def get_map_color(band: ColumnOrName) -> Column:
    """Return the map color for a band: blue for descents, otherwise the band name."""
    band = as_column(band)
    return F.when(band.isin("dh_extreme", "dh"), "blue").otherwise(band)
