"""Builders for test input. All data produced by these helpers is synthetic."""

from __future__ import annotations

import datetime as dt
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainring.operators.frames import create_small_df
from chainring.sources.tables import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")


def parse_utc(text: str) -> dt.datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def make_table_df(spark, name: str, records: list[dict]):
    """Create a DataFrame from records, using the named input table's schema."""
    return create_small_df(spark, records, SCHEMAS[name])


def make_df(spark, schema: str, rows: list[tuple]):
    """Create a DataFrame from tuples and a DDL schema."""
    names = StructType.fromDDL(schema).fieldNames()
    return create_small_df(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def write_table(data_dir: Path | str, name: str, records: list[dict]) -> None:
    """Write records as an input table in ``data_dir``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_path(str(data_dir), name)
    )


def read_records(data_dir: Path | str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(table_path(str(data_dir), name)).to_pylist()


def crc16(content: bytes) -> int:
    """Compute the FIT CRC-16 checksum bit by bit."""
    crc = 0
    for byte in content:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0xA001 if crc & 1 else 0)
    return crc


def fit_definition(
    local_type: int, fields: dict[int, str], message: int = 20, order: str = "<"
) -> bytes:
    """Encode a FIT definition message. ``fields`` maps field numbers to ``struct`` format codes."""
    field_defs = b"".join(
        bytes([field_num, struct.calcsize(code), 0])
        for field_num, code in fields.items()
    )
    return (
        bytes([0x40 + local_type, 0, order == ">"])
        + struct.pack(f"{order}HB", message, len(fields))
        + field_defs
    )


def fit_data(
    local_type: int, fields: dict[int, str], *values, order: str = "<"
) -> bytes:
    """Encode a FIT data message."""
    return bytes([local_type]) + struct.pack(order + "".join(fields.values()), *values)


def fit_file(*messages: bytes, header_size: int = 12) -> bytes:
    """Build a FIT file from messages, with a valid header and checksum."""
    body = b"".join(messages)
    content = (
        struct.pack("<BBHI4s", header_size, 16, 100, len(body), b".FIT").ljust(
            header_size, b"\0"
        )
        + body
    )
    return content + struct.pack("<H", crc16(content))


def gpx_point(lat, lon, ele=None, time=None) -> str:
    """Build a GPX track point element."""
    children = "".join(
        f"<{tag}>{text}</{tag}>"
        for tag, text in (("ele", ele), ("time", time))
        if text is not None
    )
    return f'<trkpt lat="{lat}" lon="{lon}">{children}</trkpt>'


def gpx_text(*points: str) -> str:
    """Build a GPX document with one track and one segment."""
    return f'<?xml version="1.0"?>\n<gpx xmlns="urn:example:gpx"><trk><trkseg>{"".join(points)}</trkseg></trk></gpx>\n'


def make_linear_model(
    athlete_id: int,
    model: str,
    intercept: float = 1000.0,
    per_meter: float = 0.2,
    **overrides,
) -> dict:
    """Build a saved linear model record whose predictions depend mostly on distance."""
    weights = [per_meter, 0.5, 0.0, 0.1, -0.1, -20.0, 1.0, *[3.0] * 7]
    scaler = {"means": [0.0] * 14, "scales": [1.0] * 13 + [0.0]}
    return {
        "athlete_id": athlete_id,
        "model": model,
        "intercept": intercept,
        "weights": weights,
        **scaler,
    } | overrides


def make_forest_model(athlete_id: int, trees: list | None) -> dict:
    """Build a saved random forest record that uses unscaled features."""
    return make_linear_model(
        athlete_id, "RandomForest", intercept=None, weights=None, trees=trees
    )


def split(
    feature: int, threshold: float | None, low: int | None, high: int | None
) -> dict:
    """Build a decision tree split node."""
    return {"feature": feature, "threshold": threshold, "low": low, "high": high}


def make_leaf(seconds: float | None) -> dict:
    """Build a decision tree leaf node."""
    return {"seconds": seconds}
