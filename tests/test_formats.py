"""Tests for FIT files, cached documents, GPX routes and typed series. Malformed inputs are synthetic."""

import pytest
from hypothesis import settings
from chainring.plans.routes.geometry import gpx_points
from chainring.sources.commits import read_published
from chainring.sources.gpx import (
    parse_routes,
    read_gpx_folder,
    explode_track_points,
    find_unreadable_routes,
)
from chainring.sources.tables import read_table
from tests.brute_force import read_gpx
from tests.building import make_df, gpx_point, gpx_text, read_records
from tests.comparing import index_by_key, column

POWER_FIELD = {7: "H"}
GPX_POINT = gpx_point(1, 2, 3)


def documents(spark, *bodies):
    return make_df(spark, "activity_id BIGINT, body STRING", list(enumerate(bodies)))


def routes(spark, *gpx_texts):
    return parse_routes(
        make_df(spark, "route_id BIGINT, gpx STRING", list(enumerate(gpx_texts)))
    )


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_gpx_points_match_reference_xml_parser(spark, folder, out):
    expected = [
        (row["route_id"], point_no, *point)
        for row in read_records(folder, "route_files")
        for point_no, point in enumerate(read_gpx(row["gpx"]))
    ]
    assert sorted(
        gpx_points(spark, folder, out).drop("altitude", "point_time").collect()
    ) == sorted(expected)
    quarantined_ids = column(
        read_published(spark, f"{out}/quarantine/routes"), "route_id"
    )
    assert quarantined_ids and not set(quarantined_ids) & {row[0] for row in expected}


def test_extracts_only_track_points_across_xml_variants(spark):
    minimal_gpx = f"<gpx><trk><trkseg>{GPX_POINT}</trkseg></trk></gpx>"
    gpx_texts = [
        f"﻿{gpx_text(GPX_POINT)}",
        f"<!-- <gpx> --><!DOCTYPE gpx>\n{minimal_gpx} <!-- </gpx> --><?done?>\n",
        minimal_gpx.replace(
            "<trk>", '<wpt lat="9" lon="9"/><rte><rtept lat="9" lon="9"/></rte><trk>'
        ),
        minimal_gpx.replace(
            "<trkseg>", f"<name><![CDATA[</gpx>{GPX_POINT}]]></name>{GPX_POINT}<trkseg>"
        ),
        gpx_text(f"<extensions>{GPX_POINT}</extensions>", GPX_POINT),
        gpx_text(
            "\n <trkpt lon = '2.0' lat=' +1e0 '><extensions><ele>9</ele></extensions><ele> 3\n</ele></trkpt>"
        ),
    ]
    points_df = explode_track_points(routes(spark, *gpx_texts)).select(
        "route_id", "latitude", "longitude", "altitude"
    )
    assert sorted(points_df.collect()) == [
        (route_id, 1, 2, 3) for route_id in range(len(gpx_texts))
    ]


def test_invalid_routes_report_rejection_reason(spark):
    valid = f"<gpx><trk><trkseg>{GPX_POINT}</trkseg></trk></gpx>"
    malformed = [
        valid[:-1],
        f"{valid}x",
        f"x{valid}",
        valid + valid,
        f"{valid}<a/>",
        valid.replace("<trk>", "<trk>&"),
        "lost",
    ]
    malformed += [f"<a/>{valid}"]
    invalid_points = [
        '<trkpt lon="1"/>',
        "<trkpt/>",
        *(gpx_point(1, lon) for lon in ("180.01", "NaN", "1f", "")),
    ]
    parsed_df = routes(
        spark,
        "<gpx/>",
        None,
        "",
        *malformed,
        *(gpx_text(GPX_POINT, point) for point in invalid_points),
    )
    reasons = (
        ["no_text"] * 2
        + ["malformed_xml"] * len(malformed)
        + ["bad_coordinates"] * len(invalid_points)
    )
    assert column(find_unreadable_routes(parsed_df), "reason", "route_id") == reasons
    assert explode_track_points(parsed_df).isEmpty()


def test_reads_routes_from_gpx_folder(spark, tmp_path, out):
    uploads_dir = tmp_path / "uploads"
    (uploads_dir / "club").mkdir(parents=True)
    for name in ("17.gpx", "club/up + down.GPX", "notes.txt"):
        (uploads_dir / name).write_text(gpx_text(GPX_POINT, GPX_POINT))
    files = index_by_key(read_gpx_folder(spark, str(uploads_dir)), "file_name")
    assert files.keys() == {"17.gpx", "up + down.GPX"}
    assert files["17.gpx"]["route_id"] == 17
    assert column(
        gpx_points(spark, str(tmp_path), out, gpx_folder=str(uploads_dir)), "point_no"
    ) == [0, 0, 1, 1]
