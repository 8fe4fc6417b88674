"""Parse recordings delivered as one array of values per sensor type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each output column to its source (series type, array field).
_COLUMNS = {
    "time_offset": ("time", "data"),
    "watts": ("watts", "data"),
    "cadence": ("cadence", "data"),
    "heartrate": ("heartrate", "data"),
    "distance": ("distance", "data"),
    "altitude": ("altitude", "data"),
    "latitude": ("latlng", "data"),
    "longitude": ("latlng", "data2"),
    "velocity_smooth": ("velocity_smooth", "data"),
    "temperature": ("temp", "data"),
    "torque": ("torque", "data"),
    "respiration": ("respiration", "data"),
}


def unpack_series(sensor_streams: DataFrame) -> DataFrame:
    """Explode sensor arrays to one row per activity and sample, with a column for each known series type.

    If a type is repeated, its last series is used. Arrays are zipped within each row, so no shuffle is needed.
    """
    array_columns = [
        F.coalesce(_last_series(series_type)[field], F.array()).alias(column)
        for column, (series_type, field) in _COLUMNS.items()
    ]
    return (
        sensor_streams.select("activity_id", *array_columns)
        .select(
            "activity_id", F.posexplode(F.arrays_zip(*_COLUMNS)).alias("seq", "sample")
        )
        .select("activity_id", F.col("seq").cast("bigint"), "sample.*")
    )


def _last_series(series_type: str) -> Column:
    return F.try_element_at(
        F.filter("streams", lambda series: series["type"] == series_type), F.lit(-1)
    )
