"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

import datetime as dt
import json
import re
from xml.etree import ElementTree

import numpy as np

from chainring.sources.tables import POSITION_COLUMNS, READING_COLUMNS, RECORD_COLUMNS
from tests.building import parse_utc, crc16, read_records
from tests.comparing import run_named_query

_FIT_FIELDS = {
    253: ("ts", False, lambda raw: parse_utc("1989-12-31") + dt.timedelta(seconds=raw)),
    0: ("position_lat", True, int),
    1: ("position_long", True, int),
    2: ("altitude", False, lambda raw: raw / 5 - 500),
    3: ("heart_rate", False, float),
    4: ("cadence", False, float),
    5: ("distance", False, lambda raw: raw / 100),
    7: ("power", False, float),
    9: ("grade", True, lambda raw: raw / 100),
    13: ("temperature", True, float),
}


def decode_fit(content: bytes | None) -> list[dict] | None:
    """Decode a FIT file's records field by field. Return None if the file is invalid."""
    if not content or content[8:12] != b".FIT" or crc16(content) != 0:
        return None
    buffer = bytearray(content[content[0] : -2])
    if len(buffer) != int.from_bytes(content[4:8], "little"):
        return None

    def read_bytes(count: int) -> bytes:
        return bytes(buffer.pop(0) for _ in range(count))

    definitions, records = {}, []
    try:
        while buffer:
            header = buffer.pop(0)
            if 0x40 <= header < 0x50:
                byte_order = ["little", "big"][read_bytes(2)[1]]
                message_num = int.from_bytes(read_bytes(2), byte_order)
                definitions[header - 0x40] = (
                    byte_order,
                    message_num,
                    [read_bytes(3) for _ in range(buffer.pop(0))],
                )
                continue
            byte_order, message_num, fields = definitions[header]
            record = {"seq": len(records), **dict.fromkeys(RECORD_COLUMNS)}
            for field_num, size, _ in fields:
                field_bytes = read_bytes(size)
                if message_num == 20 and field_num in _FIT_FIELDS:
                    name, signed, convert = _FIT_FIELDS[field_num]
                    raw = int.from_bytes(field_bytes, byte_order, signed=signed)
                    record[name] = (
                        None if raw == 2 ** (8 * size - signed) - 1 else convert(raw)
                    )
            if message_num == 20:
                records.append(record)
    except LookupError:
        return None
    return records


def unpack_document(body: str | None) -> list[dict]:
    """Parse a cached JSON document into records."""
    try:
        fields = json.loads(body or "")
    except ValueError:
        return []
    if (
        not isinstance(fields, dict)
        or "timestamp" not in fields
        or {type(v) for v in fields.values()} != {dict}
    ):
        return []

    def parse_number(field: str, key: str) -> float | None:
        text = str(fields.get(field, {}).get(key))
        return float(text) if re.fullmatch(r"-?[\d.]+(e[-+]?\d+)?", text) else None

    records = []
    for key in {key for cells in fields.values() for key in cells if key.isdigit()}:
        millis = parse_number("timestamp", key)
        record = {
            "seq": int(key),
            "ts": millis
            and parse_utc("1970-01-01") + dt.timedelta(milliseconds=millis),
        }
        record |= {name: parse_number(name, key) for name in READING_COLUMNS}
        for name in POSITION_COLUMNS:
            value = parse_number(name, key)
            record[name] = (
                int(value)
                if value is not None and value % 1 == 0 and -(2**31) <= value < 2**31
                else None
            )
        records.append(record)
    return records


def read_gpx(text: str | None) -> list[tuple]:
    """Parse a GPX route into (track number, segment number, latitude, longitude) tuples."""
    try:
        points = [
            (track_no, segment_no, float(point.get("lat")), float(point.get("lon")))
            for track_no, track in enumerate(
                ElementTree.fromstring(text).findall("{*}trk")
            )
            for segment_no, segment in enumerate(track.findall("{*}trkseg"))
            for point in segment.findall("{*}trkpt")
        ]
    except (TypeError, ValueError, ElementTree.ParseError):
        return []
    return (
        points
        if all(abs(lat) <= 90 and abs(lon) <= 180 for *_, lat, lon in points)
        else []
    )


def fit_penalized(
    features: np.ndarray, labels: np.ndarray, model: str, alpha: float, l1_ratio: float
):
    """Fit by augmented least squares (Ridge) or coordinate descent. Return a prediction function and its weights."""
    means = features.mean(axis=0)
    stds = features.std(axis=0)
    scales = np.where(stds > 1e-9, stds, np.inf)
    scaled = (features - means) / scales
    centred = labels - labels.mean()
    n_samples, n_features = scaled.shape
    if model == "Ridge":
        augmented = np.vstack([scaled, np.sqrt(alpha) * np.eye(n_features)])
        weights = np.linalg.lstsq(augmented, np.append(centred, np.zeros(n_features)))[
            0
        ]
    else:
        weights, residuals, max_delta = np.zeros(n_features), centred.copy(), np.inf
        while max_delta > 1e-9:
            previous_weights = weights.copy()
            for j in np.flatnonzero(stds > 1e-9):
                rho = scaled[:, j] @ residuals / n_samples + weights[j]
                weights[j] = (
                    np.sign(rho)
                    * max(abs(rho) - alpha * l1_ratio, 0)
                    / (1 + alpha * (1 - l1_ratio))
                )
                residuals -= scaled[:, j] * (weights[j] - previous_weights[j])
            max_delta = np.abs(weights - previous_weights).max()
    return (lambda x: labels.mean() + (x - means) / scales @ weights), weights


def compute_block_fold_errors(
    features: np.ndarray, labels: np.ndarray, *model_params
) -> list[float]:
    """Return the validation MSE for each of five contiguous cross-validation folds."""
    errors = []
    for held_out in np.array_split(np.arange(len(labels)), 5):
        predict, _ = fit_penalized(
            np.delete(features, held_out, axis=0),
            np.delete(labels, held_out),
            *model_params,
        )
        errors.append(np.mean((predict(features[held_out]) - labels[held_out]) ** 2))
    return errors


def combine_sources_reference(data_dir: str) -> list[dict]:
    """Return each listed activity's records from its highest-priority non-empty source."""
    decoded = {}
    for row in read_records(data_dir, "ride_samples"):
        decoded.setdefault(row["activity_id"], {})[row["seq"]] = row
    sources = {
        "cache": {
            row["activity_id"]: unpack_document(row["body"])
            for row in read_records(data_dir, "activity_blobs")
        },
        "fit": {
            row["activity_id"]: decode_fit(row["content"])
            for row in read_records(data_dir, "fit_files")
        },
        "decoded": {key: list(rows.values()) for key, rows in decoded.items()},
    }
    combined = []
    for activity in (
        run_named_query("listed_activities", data_dir)
        .select(["activity_id", "athlete_id"])
        .to_pylist()
    ):
        for origin, source in sources.items():
            if records := source.get(activity["activity_id"]):
                metadata = activity | {"origin": origin}
                combined += [
                    row | metadata | {"hour_of_day": row["ts"] and row["ts"].hour}
                    for row in records
                ]
                break
    return combined
