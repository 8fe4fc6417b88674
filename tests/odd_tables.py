"""A small dataset in which nearly every row is an edge case. All data is synthetic, including the corrupt files."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path
from random import Random

from tests.building import (
    INF,
    NAN,
    parse_utc,
    fit_data,
    fit_definition,
    fit_file,
    make_forest_model,
    gpx_point,
    gpx_text,
    make_leaf,
    make_linear_model,
    split,
    write_table,
)

MAX_ID = 2**63 - 1
_FIRST_FETCH, _SECOND_FETCH, _THIRD_FETCH = _FETCHES = (
    parse_utc("2025-02-01"),
    parse_utc("2025-04-30"),
    parse_utc("2025-05-20"),
)


def write_edge_case_tables(folder: Path) -> None:
    """Write all input tables in random row order, adding duplicates to the tables that allow them."""
    rng = Random(7)
    tables_allowing_duplicates = {
        "ride_samples": _make_samples(rng),
        "wellness_days": _wellness(rng),
        "activity_feed": _make_activities(),
        "planned_workouts": _make_workouts(),
        "route_requests": _make_requests(),
        "model_metrics": _make_metrics(),
    }
    tables = {
        name: records + rng.sample(records, len(records) // 4)
        for name, records in tables_allowing_duplicates.items()
    }
    tables |= {
        "fit_files": _make_downloads(),
        "activity_blobs": _make_documents(),
        "sensor_streams": _make_streams(),
        "athlete_profiles": _make_profiles(),
        "route_files": _make_routes(rng),
        "saved_models": _models(),
    }
    for name, records in tables.items():
        write_table(folder, name, rng.sample(records, len(records)))


def _make_ride(
    rng: Random,
    activity_id: int,
    athlete_id: int,
    start: str,
    n_samples: int,
    **overrides,
) -> list[dict]:
    """Build a ride with duplicate, out-of-order and null times, dropouts, NaN and infinity. ``overrides`` sets columns."""
    samples = []
    timestamp = parse_utc(start)
    distance = 0.0
    altitude = 300.0
    for seq in range(n_samples):
        timestamp += dt.timedelta(
            seconds=rng.choice([0, 1, 1, 5, 30, 30, 45, -2, 0.25])
        )
        grade = rng.choice([-20, -15, -1, 0, 4, 8, 12, 20, 25.5])
        step = rng.choice([0, 25, 50, 100])
        distance = distance + step
        altitude = altitude + grade * step / 100
        readings = {
            "distance": distance,
            "altitude": altitude,
            "grade": grade,
            "power": max(0, round(150 + 6 * grade + rng.randint(-20, 20))),
            "temperature": rng.randint(-3, 20),
            "heart_rate": rng.randint(90, 180),
            "cadence": rng.randint(0, 100),
        }
        for name in readings:
            if rng.random() < 0.15 or (name in ("altitude", "power") and seq % 60 < 12):
                readings[name] = rng.choice(
                    [None, None, NAN, INF, -INF] if activity_id % 2 else [None, NAN]
                )
        keys = {"activity_id": activity_id, "athlete_id": athlete_id, "seq": seq}
        timestamps = {
            "ts": timestamp if seq % 23 != 5 else None,
            "landed_at": rng.choice(_FETCHES[: 1 + activity_id % 3]),
        }
        samples.append(
            keys
            | timestamps
            | readings
            | {"position_lat": -(2**31), "position_long": None}
            | overrides
        )
    return samples


def _make_samples(rng: Random) -> list[dict]:
    complete_readings = {
        name: 1.0 for name in ("distance", "altitude", "grade", "power", "temperature")
    }
    offsets_seconds = (0, 1800, 3600.000001)
    return [
        *_make_ride(rng, 1, 1, "2025-04-10T23:40:00", 150),
        *_make_ride(rng, 2, 1, "2025-04-10T23:50:00", 90),
        *_make_ride(rng, 3, 1, "2025-04-12T08:00:00", 70, power=None),
        *_make_ride(rng, 4, 2, "2025-04-12T08:00:00", 1, **complete_readings),
        *_make_ride(rng, 5, 2, "2025-04-13T08:00:00", 30, distance=0.0),
        *_make_ride(rng, 6, 2, "2025-04-14T08:00:00", 30, temperature=NAN),
        *_make_ride(rng, 7, 2, "2025-04-15T08:00:00", 5, ts=None),
        *_make_ride(rng, 8, 3, "2025-04-12T08:00:00", 40),
        *_make_ride(
            rng, 9, 1, "2025-04-13T08:00:00", 80, ts=parse_utc("2025-04-13T08:00:00")
        ),
        *_make_ride(rng, 10, 9, "1969-12-31T23:55:00", 40),
        *_make_ride(rng, 11, 1, "2025-04-19T23:45:00", 100),
        *_make_ride(rng, 12, 2, "2025-04-16T08:00:00", 63, altitude=None),
        *_make_ride(rng, 13, 2, "2025-04-17T08:00:00", 64),
        *_make_ride(rng, -14, 2, "2025-04-18T08:00:00", 120),
        *_make_ride(rng, MAX_ID, 2, "2025-04-11T08:00:00", 75),
        *(
            sample
            | {"ts": parse_utc("2025-04-01T06:10:00") + dt.timedelta(seconds=seconds)}
            for sample, seconds in zip(
                _make_ride(rng, 15, 4, "2025-04-01", 3), offsets_seconds
            )
        ),
        *(
            sample | {"athlete_id": 1 + sample["seq"] // 20}
            for sample in _make_ride(rng, 16, 1, "2025-04-15T12:00", 40)
        ),
    ]


def _wellness(rng: Random) -> list[dict]:
    def make_day(
        athlete_id: int,
        date_text: str,
        fetched_at: dt.datetime = _SECOND_FETCH,
        **overrides,
    ) -> dict:
        loads = {"ctl": rng.uniform(20, 60), "atl": rng.uniform(10, 90)}
        return (
            {"athlete_id": athlete_id, "date_text": date_text, "fetched_at": fetched_at}
            | loads
            | overrides
        )

    def make_sport_info(*eftps: float | None) -> list[dict]:
        return [
            {"type": sport, "eftp": eftp} for sport, eftp in zip(("Run", "Ride"), eftps)
        ]

    sport_infos = [
        None,
        [],
        [None],
        make_sport_info(None, 200),
        make_sport_info(NAN),
        make_sport_info(251.9, 1),
        make_sport_info(160),
    ]
    invalid_dates = [
        " 2025-04-21",
        "2025-04-21\n",
        "2025-02-30",
        "21/04/2025",
        "2025-4-21",
        "2025-04-21T00:00:00",
        "",
    ]
    return [
        *(
            make_day(
                athlete_id,
                f"2025-04-{n:02}",
                weight=[None, 70.9, NAN, None, 68.0][n % 5],
                sport_info=sport_infos[n % 7],
            )
            for athlete_id in (1, 2)
            for n in (7, *range(9, 20))
        ),
        *(make_day(1, date_text) for date_text in invalid_dates),
        make_day(1, "2025-04-19", _FIRST_FETCH, weight=99.0),
        make_day(2, "2025-04-19", _THIRD_FETCH, ctl=INF, atl=-3.9),
        make_day(3, "2025-04-11", weight=0.0, sport_info=make_sport_info(200)),
        make_day(3, "2025-04-12", ctl=1e12, atl=None),
        make_day(4, "2024-02-29"),
        make_day(5, "never"),
    ]


def _make_activities() -> list[dict]:
    def make_activity(
        activity_id: int, start: str | None = "2025-04-12T08:00:00", **overrides
    ) -> dict:
        defaults = {
            "athlete_id": 1,
            "sport": "Ride",
            "title": ' "Über",\r\n⛰ \\N ',
            "fetched_at": _SECOND_FETCH,
        }
        return (
            {"activity_id": activity_id, "start_date_local": start}
            | defaults
            | overrides
        )

    return [
        *(
            make_activity(activity_id)
            for activity_id in (1, 3, 7, 9, 13, -14, MAX_ID, *range(20, 32))
        ),
        make_activity(2, sport="VirtualRide", athlete_id=2, title=""),
        make_activity(4, "2025-07-01T23:59:59", sport=None, title=None),
        make_activity(5, "2025-07-02T00:00:00"),
        make_activity(6, "2025-01-01T00:00:00", sport="ride"),
        make_activity(8, "2024-12-31T23:59:59"),
        make_activity(10, "2025-04-12T24:00:00"),
        make_activity(11, None, fetched_at=_FIRST_FETCH),
        make_activity(11),
        make_activity(12, fetched_at=_FIRST_FETCH),
        make_activity(12, " 2025-04-12T08:00:00", sport="Run"),
    ]


def _make_workouts() -> list[dict]:
    rows = [
        (1, 1, "2025-04-10T00:00:00", _FIRST_FETCH),
        (1, None, "2025-04-10T00:00:00", _SECOND_FETCH),
        (2, None, "2025-04-10T00:00:00", _FIRST_FETCH),
        (2, 2, "2025-06-30T23:59:59", _THIRD_FETCH),
        (3, 2, "2025-07-01T00:00:00", _FIRST_FETCH),
        (4, MAX_ID, "2025-01-01T00:00:00", _FIRST_FETCH),
        (5, 999, None, _FIRST_FETCH),
        (6, 20, "2025-02-29T00:00:00", _FIRST_FETCH),
        (7, 7, "2025-03-01T00:00:00", _FIRST_FETCH),
        (8, 23, "2025-03-01T00:00:00", _FIRST_FETCH),
    ]
    columns = ("workout_id", "paired_activity_id", "start_date_local", "fetched_at")
    return [dict(zip(columns, row), athlete_id=8) for row in rows]


def _make_downloads() -> list[dict]:
    fields = {253: "I", 5: "I", 2: "H", 13: "b", 0: "i"}
    start = int(
        (parse_utc("2025-04-14T09:00:00") - parse_utc("1989-12-31")).total_seconds()
    )
    records = [
        fit_data(0, fields, start + 10 * n, 3333 * n, 3001 + 7 * n, -4, -n)
        for n in range(6)
    ]
    valid = fit_file(fit_definition(0, fields), *records)
    no_timestamps = fit_file(fit_definition(0, {7: "H"}), fit_data(0, {7: "H"}, 0xFFFF))
    contents = {
        3: valid,
        9: valid[:-1],
        20: valid,
        21: valid,
        22: None,
        24: valid,
        25: valid,
        26: fit_file(),
        27: no_timestamps,
    }
    contents |= {28: valid, 29: b"Too many requests", 99: valid}
    return [
        {"activity_id": activity_id, "content": content, "fetched_at": _FIRST_FETCH}
        for activity_id, content in contents.items()
    ]


def _make_documents() -> list[dict]:
    start = int(parse_utc("2025-04-13T09:00:00").timestamp() * 1000)
    valid = {
        "timestamp": {"2": start + 2500, "0": start, "1": None, "10": start + 60_000},
        "distance": {"0": 0, "1": "12.5", "2": "n/a", "10": 400.0, "x": 1},
        "altitude": {"0": 100, "2": True, "10": 110},
        "temperature": {"0": -2},
        "position_lat": {"0": 12.0, "1": 2**31, "2": 1.5},
        "Power": {"7": 5},
    }
    bodies = {
        1: json.dumps(valid),
        20: json.dumps(valid),
        21: json.dumps(valid)[:-1],
        22: None,
        23: "",
    }
    bodies |= {
        24: '{"distance": {"0": 1}}',
        25: '{"timestamp": {}}',
        26: '{"timestamp": 1}',
        30: "{}",
        98: "[]",
    }
    return [
        {"activity_id": activity_id, "body": body, "saved_at": _FIRST_FETCH}
        for activity_id, body in bodies.items()
    ]


def _make_streams() -> list[dict]:
    def make_stream(
        stream_type: str | None, data: list | None, data2: list | None = None
    ) -> dict:
        return {"type": stream_type, "data": data, "data2": data2}

    streams_per_activity = [
        None,
        [],
        [
            None,
            make_stream("WATTS", [1.0]),
            make_stream(None, [1.0]),
            make_stream("watts ", [1.0]),
        ],
        [
            make_stream("watts", [1.0, 2.0, 3.0]),
            make_stream("watts", None),
            make_stream("time", [0.0], [1.0, 2.0]),
        ],
        [
            make_stream("latlng", [1.0], [2.0, None, 4.0]),
            None,
            make_stream("temp", [INF, None]),
            make_stream("torque", []),
        ],
    ]
    return [
        {"activity_id": activity_id, "streams": streams}
        for activity_id, streams in enumerate(streams_per_activity)
    ]


def _make_profiles() -> list[dict]:
    def make_setting(types: list | None, ftp: int | None = 200) -> dict:
        return {"types": types, "ftp": ftp, "lthr": 160}

    settings_per_athlete = [
        None,
        [],
        [
            make_setting(["Ride", "Run"]),
            None,
            make_setting([None, "Ride"], None),
            make_setting(None),
            make_setting([]),
        ],
        [
            make_setting(["ride", " Run", "VirtualRide"]),
            make_setting(["Swim", "Other"], 90),
        ],
    ]
    return [
        {"athlete_id": athlete_id, "sport_settings": settings}
        for athlete_id, settings in enumerate(settings_per_athlete)
    ]


def _make_routes(rng: Random) -> list[dict]:
    def make_hilly_points(n_points: int) -> list[str]:
        elevations = [
            rng.choice([None, "NaN", *[round(500 + rng.uniform(-15, 15), 1)] * 8])
            for _ in range(n_points)
        ]
        return [
            gpx_point(round(47 + n * 7e-4 + rng.random() * 3e-4, 6), 8, ele)
            for n, ele in enumerate(elevations)
        ]

    track_boundaries = (
        "</trkseg><trkseg/></trk><trk></trk><trk><trkseg></trkseg><trkseg>"
    )
    documents = [
        gpx_text(*make_hilly_points(70)),
        gpx_text(
            *make_hilly_points(30),
            track_boundaries,
            f"<!-- {gpx_point(0, 0)} -->",
            *make_hilly_points(30),
        ),
        gpx_text(
            gpx_point(1, 179.999, 5, "2025-01-01T00:00:00.5+02:00"),
            gpx_point(1, -180, 9, "2025-01-01T00:00:00"),
        ),
        gpx_text(gpx_point(1, 1, None, "noon")),
        gpx_text(gpx_point(1, 1, 0), gpx_point(1, 1, 50)),
        gpx_text(),
        gpx_text(*make_hilly_points(5))[:-20],
        gpx_text(*make_hilly_points(5), gpx_point(90.1, 0)),
        None,
        gpx_text(*make_hilly_points(59)),
    ]
    return [
        {"route_id": n, "athlete_id": 1, "file_name": f"{n}.gpx", "gpx": gpx}
        for n, gpx in enumerate(documents)
    ]


def _make_requests() -> list[dict]:
    rider_params = {"watts": 250, "kilos": 80, "atl": 50, "ctl": 50}
    requests = [
        *(
            {"route_id": route_id, "athlete_id": 1, "reversed": route_id % 2 == 1}
            for route_id in range(11)
        ),
        *(
            {"route_id": 0, "athlete_id": athlete_id} | rider_params
            for athlete_id in range(1, 10)
        ),
        *({"route_id": 0, "athlete_id": athlete_id} for athlete_id in (2, 3, 9)),
        *(
            {"route_id": 1, "athlete_id": 1} | rider_params | {name: 0}
            for name in rider_params
        ),
        {
            "route_id": 1,
            "athlete_id": 1,
            "hour_of_day": 23,
            "avg_temperature": -20,
            "watts": 1000,
            "kilos": 200,
        },
        {"route_id": 1, "athlete_id": 1, "hour_of_day": 24},
        {"route_id": 1, "athlete_id": 1, "watts": 2**31 - 1},
    ]
    return [
        request | {"request_id": request_id, "requested_at": _FIRST_FETCH}
        for request_id, request in enumerate(requests)
    ]


def _models() -> list[dict]:
    stump = [split(0, 2500.0, 1, 2), make_leaf(600.5), make_leaf(90_000.0)]
    tree_with_back_references = [
        split(2, 10.0, 3, 1),
        make_leaf(700.0),
        make_leaf(800.0),
        split(1, 50.0, 2, 1),
    ]
    return [
        make_forest_model(1, [stump, tree_with_back_references, [make_leaf(0.0)]]),
        *(
            make_linear_model(athlete_id, name)
            for athlete_id in (1, 2, 4, 5)
            for name in ("Lasso", "ElasticNet")
        ),
        make_linear_model(1, "Ridge", intercept=-500.0),
        make_linear_model(1, "randomforest"),
        make_forest_model(2, [stump, [split(0, 1.0, 1, 0), make_leaf(1.0)]]),
        make_linear_model(2, "Ridge", per_meter=-0.1),
        make_linear_model(3, "Ridge", intercept=0.5, weights=[0.0] * 14),
        make_linear_model(3, "Lasso", means=[0.0] * 13),
        make_forest_model(4, [[split(0, 1.0, 1, -1), make_leaf(1.0)]]),
        make_linear_model(4, "Ridge", intercept=NAN),
        make_forest_model(6, []),
    ]


def _make_metrics() -> list[dict]:
    rows = [
        *((1, name, 0.8, _SECOND_FETCH) for name in ("RandomForest", "Ridge")),
        (1, "Lasso", NAN, _SECOND_FETCH),
        (1, "Lasso", 0.8, _FIRST_FETCH),
        (1, "ElasticNet", 0.1, _THIRD_FETCH),
        (2, "RandomForest", 0.9, _THIRD_FETCH),
        (2, "Ridge", -0.5, _SECOND_FETCH),
        (2, "Lasso", 0.7, _FIRST_FETCH),
        (3, "Ridge", None, _FIRST_FETCH),
        (4, "Lasso", -INF, parse_utc("2024-12-31T00:00:00.123456")),
        (6, "RandomForest", 0.5, _FIRST_FETCH),
        *((7, name, 0.5, _FIRST_FETCH) for name in (' a "b",\nc ', "")),
    ]
    columns = ("athlete_id", "model", "r2_score_mean", "trained_at")
    return [
        dict(zip(columns, row), mse_mean=NAN if row[0] == 2 else 9.0, mae_mean=None)
        for row in rows
    ]
