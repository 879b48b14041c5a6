"""Golden cases of CSV lines, reports, plate text and the synthetic image scene."""

import datetime
import json

import numpy as np
from pyspark.sql import functions as F

from drivesense.functions import imaging as im
from drivesense.operators import forecast as fc, imaging, reports
from drivesense.plans import plates as plate_plan
from drivesense.schemas import INCIDENT_LOG, OCR_RESPONSES, PLATE_IMAGES, SCORE_LOG, TELEMETRY_LINES
from drivesense.sources import telemetry
from tests.builders import at, drivers, png_bytes


def test_csv_lines(spark):
    lines = ["1,1,1,1,1,1,1", "2,1,1,1,1,1,1,9", "3,1,1", "4,x,1,1,1,1,1", "5,,1,1,1,1,1",
             "6,NaN,1,1,1,1,1", "", "  \t", " 7 ,1.5e3,2,3,4,5,6\r", "12.0,1,1,1,1,1,1",
             "−1,1,1,1,1,1,1", "8,Infinity,1,1,1,1,1", "driver_id,lat,lng,acc_x,acc_y,pitch,roll"]
    df = spark.createDataFrame([("f", at(0), i, ln) for i, ln in enumerate(lines)], TELEMETRY_LINES)
    status = {r["line_no"]: r["status"] for r in telemetry.parse_lines(df).collect()}
    assert [status[i] for i in range(len(lines))] == [
        "accepted", "accepted", "rejected", "rejected", "rejected", "rejected", "blank", "blank",
        "accepted", "rejected", "rejected", "rejected", "rejected"]
    report = telemetry.ingest_file_report(df).first()
    assert (report.n_lines, report.n_blank, report.n_accepted, report.n_rejected) == (13, 2, 3, 8)
    accepted = {r["driver_id"]: r for r in telemetry.csv_readings(df).collect()}
    assert accepted[7]["lat"] == 1500.0 and accepted[7]["roll"] == 6.0


def _logs(spark, incidents, scores):
    return (spark.createDataFrame(incidents, INCIDENT_LOG), spark.createDataFrame(scores, SCORE_LOG))


def _ts(h, m):
    return datetime.datetime(2026, 3, 3, h, m, tzinfo=datetime.timezone.utc)


def test_incident_timeline(spark):
    inc, sc = _logs(spark, [(1, "Hard Acceleration", _ts(10, 25)), (1, "Sharp Left Turn", _ts(10, 25)),
                            (1, "Hard Acceleration", _ts(11, 25)), (1, "Hard Acceleration", _ts(9, 3))],
                    [(1, 900.0, _ts(10, 25)), (1, 933.9, _ts(12, 25))])
    rows = reports.incident_timeline(inc, sc).collect()
    assert [(r.minute, r.hour, r.incident_count, r.score, r.n_incidents) for r in rows] == [
        (25, 2, 6, 933, 3)]


def test_incident_timeline_cap(spark):
    inc, sc = _logs(spark, [(1, "Hard Acceleration", _ts(10, m)) for m in range(30)],
                    [(1, 900.0, _ts(11, m)) for m in range(30)])
    rows = reports.incident_timeline(inc, sc).orderBy("minute").collect()
    assert [r.hour for r in rows] == list(range(1, 25)) + [1]


def test_incident_mix(spark):
    inc, _ = _logs(spark, [(1, "A", _ts(1, 1)), (1, "B", _ts(1, 2)), (1, "C", _ts(1, 3)),
                           (2, "A", _ts(1, 1)), (2, "B", _ts(1, 2)), (2, "B", _ts(1, 3)),
                           (2, "B", _ts(1, 4)), (2, "B", _ts(1, 4))], [])
    dim = drivers(spark, [(3, "x", None, 900.0)])
    mix = reports.incident_mix(reports.incident_counts(inc), dim).collect()
    got = {}
    for r in mix:
        got.setdefault(r.driver_id, {})[r.name] = r.value
    assert got == {1: {"A": 33.0, "B": 33.0, "C": 33.0, "other": 1.0},
                   2: {"A": 25.0, "B": 75.0}, 3: {"other": 100.0}}


def test_profile_of_unknown_driver(spark):
    dim = drivers(spark, [(1, "Ann", None, None)])
    ids = spark.createDataFrame([(1,), (2,)], "driver_id long")
    got = {r.driver_id: r for r in reports.driver_profile(ids, dim).collect()}
    assert (got[2].driver_name, got[2].driver_phone, got[2].driver_score) == ("n/a", "n/a", 0.0)
    assert (got[1].driver_name, got[1].driver_phone, got[1].driver_score) == ("Ann", None, 0.0)


def test_forecast_grid(spark):
    _, sc = _logs(spark, [], [(1, 900.0, _ts(9, 0)), (1, 910.0, _ts(21, 0)), (2, 800.0, _ts(23, 5))])
    got = sorted((r.driver_id, r.hour) for r in fc.forecast_grid(sc).collect())
    assert got == [(1, 22), (1, 23), (1, 24), (2, 24)]


def test_plate_text_cases(spark):
    # Made-up OCR replies for the test.
    texts = {"a": "IND\nKA 01 AB 1234", "b": "KA 01 AB 1234\nTel 555 9876", "c": "ka-05-mx-0042",
             "d": "123456", "e": "12345", "f": " KA01AB1234", "g": "KA01AB1234 ", "h": "MH12 0001\r",
             "i": "NO PLATE"}
    replies = spark.createDataFrame(
        [(k, at(0), json.dumps({"responses": [{"fullTextAnnotation": {"text": v}}]}))
         for k, v in texts.items()] + [("j", at(0), '{"responses": []}'), ("k", at(0), None),
                                       ("l", at(0), '{"responses": [{"fullTextAnn')],
        OCR_RESPONSES)
    got = {r.image_id: (r.vehicle_num, r.car_reg_state, r.car_reg_num)
           for r in plate_plan.plate_reports(replies).collect()}
    assert got == {"a": ("KA01AB1234", "KA", "1234"), "b": ("Tel5559876", "Te", "9876"),
                   "c": ("ka-05-mx-0042", "ka", "0042"), "d": ("123456", "12", "3456")}


def test_capture_is_idempotent(spark, scratch):
    replies = spark.createDataFrame(
        [("a", at(0), json.dumps({"responses": [{"fullTextAnnotation": {"text": "KA 01 AB 1234"}}]}))] * 2,
        OCR_RESPONSES)
    table = f"{scratch}/plate_reports"
    plate_plan.capture_plate_reports(replies, table)
    plate_plan.capture_plate_reports(replies, table)
    assert spark.read.parquet(table).count() == 1


def _scene(shift_r=0, shift_c=0):
    img = np.full((100, 200), 20, dtype=np.uint8)
    img[2:37, 10:90] = 230                                     # decoy
    img[40 + shift_r:70 + shift_r, 50 + shift_c:150 + shift_c] = 230  # plate
    for c0, w in [(60, 8), (80, 8), (100, 8), (120, 8), (138, 5)]:
        img[48 + shift_r:62 + shift_r, c0 + shift_c:c0 + shift_c + w] = 20
    img[90:93, 190:193] = 230                                   # speck
    return img


def test_synthetic_scene(spark):
    rows = [("grey", "cam", at(0), png_bytes(_scene())),
            ("rgb", "cam", at(0), png_bytes(np.stack([_scene(3, 7)] * 3, axis=2))),
            ("broken", "cam", at(0), png_bytes(_scene())[:-30]),
            ("junk", "cam", at(0), b"not a png"), ("null", "cam", at(0), None)]
    images = spark.createDataFrame(rows, PLATE_IMAGES)
    frames = imaging.analyse_frames(images).cache()
    assert sorted(r.image_id for r in imaging.quarantined(frames).collect()) == ["broken", "junk", "null"]
    regions = {r.label: r for r in imaging.regions(frames).filter("image_id = 'grey'").collect()}
    assert (regions[1].area, regions[1].min_row, regions[1].max_col) == (2800, 2, 90)
    assert (regions[2].area, regions[2].min_row, regions[2].min_col, regions[2].max_row,
            regions[2].max_col) == (2482, 40, 50, 70, 150)
    assert regions[3].area == 9
    boxes = {r.image_id: r for r in imaging.plate_boxes(
        imaging.plate_candidates(imaging.regions(frames))).collect()}
    assert boxes["grey"].label == 2 and (boxes["rgb"].min_row, boxes["rgb"].min_col) == (43, 57)
    chars = imaging.character_boxes(
        imaging.plate_boxes(imaging.plate_candidates(imaging.regions(frames, with_crop=True))))
    got = sorted((r.image_id, r.position, r.min_col, len(r.glyph)) for r in chars.collect())
    assert got == [(i, p, c, 400) for i in ("grey", "rgb") for p, c in
                   zip(range(1, 5), (10, 30, 50, 70))]


def test_otsu_constant_and_components():
    assert im.otsu_threshold(np.full((3, 3), 7.0)) == 7.0
    mask = np.zeros((4, 6), dtype=bool)
    mask[0, 0] = mask[1, 1] = True      # diagonal neighbours connect
    mask[3, 5] = True
    assert im.components(mask) == [(1, 2, 0, 0, 2, 2), (2, 1, 3, 5, 4, 6)]


def test_image_files_feed_the_same_pipeline(spark, scratch):
    import os

    from drivesense.sources.images import read_image_files

    os.makedirs(f"{scratch}/frames/cam1", exist_ok=True)
    with open(f"{scratch}/frames/cam1/a.png", "wb") as fh:
        fh.write(png_bytes(_scene()))
    with open(f"{scratch}/frames/cam1/notes.txt", "w") as fh:
        fh.write("ignored")
    images = read_image_files(spark, f"{scratch}/frames", camera_id="cam1")
    boxes = imaging.plate_boxes(imaging.plate_candidates(imaging.regions(
        imaging.analyse_frames(images)))).collect()
    assert len(boxes) == 1 and boxes[0].image_id.endswith("a.png") and boxes[0].label == 2


def test_report_filter_by_driver(spark):
    inc, _ = _logs(spark, [(1, "A", _ts(1, 1)), (2, "B", _ts(1, 2))], [])
    got = reports.for_drivers(reports.incident_counts(inc), [2]).collect()
    assert [(r.driver_id, r.incident_type) for r in got] == [(2, "B")]


def test_jvm_decoded_folder_matches_png_path(spark, scratch):
    import os

    from drivesense.sources.images import read_decoded_images, read_image_files

    os.makedirs(f"{scratch}/jvm", exist_ok=True)
    scenes = {"grey.png": _scene(), "rgb.png": np.stack([_scene(3, 7), _scene(3, 7),
                                                         _scene(3, 7)], axis=2)}
    for name, img in scenes.items():
        with open(f"{scratch}/jvm/{name}", "wb") as fh:
            fh.write(png_bytes(img))
    with open(f"{scratch}/jvm/bad.png", "wb") as fh:
        fh.write(b"made-up broken image for the test")
    a = imaging.analyse_decoded_frames(read_decoded_images(spark, f"{scratch}/jvm"))
    b = imaging.analyse_frames(read_image_files(spark, f"{scratch}/jvm"))
    def key(r):
        return r.image_id.split("/")[-1]
    ra = sorted((key(r), r.label, r.area, r.min_row, r.min_col, r.max_row, r.max_col)
                for r in imaging.regions(a).collect())
    rb = sorted((key(r), r.label, r.area, r.min_row, r.min_col, r.max_row, r.max_col)
                for r in imaging.regions(b).collect())
    assert ra == rb and {r[0] for r in ra} == {"grey.png", "rgb.png"} and len(ra) == 6
    assert [key(r) for r in imaging.quarantined(a).collect()] == ["bad.png"]
