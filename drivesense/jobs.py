"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables, reads what it needs with explicit schemas and returns a DataFrame.

Jobs with side outputs write them under a fresh run folder inside the shared
``spark.checkpoint.dir`` (see :mod:`drivesense.session`). Jobs that take a
``run_id`` use the folder of that id instead, so repeating a run meets its own
earlier outputs. Trained models are kept in one place for all forecasts.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from drivesense.config import COUNTER_COLUMNS, FLAG_COLUMNS
from drivesense.functions import rules
from drivesense.operators import episodes, fleet, forecast as fc, habits, imaging, rating, reports, scoring, traffic, trips, what_if, windows
from drivesense.plans import continued, dashboard, forecast as forecast_plan, plates as plate_plan
from drivesense.plans import refit, report_tables, scoring as scoring_plan, sliced, upkeep
from drivesense.session import work_dir
from drivesense.sources import readings as rd, telemetry
from drivesense.sources.sinks import append, overwrite
from drivesense.sources.tables import read_table, table_path
from drivesense.sources.tableset import TableSet


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """The folder of one run of ``job`` under the shared checkpoint folder, a new one without an id."""
    return work_dir(spark, job, run_id or uuid.uuid4().hex)


# ---- readings and windows -------------------------------------------------

def _readings(spark, base):
    return read_table(spark, base, "sensor_readings")


def _stats(spark, base):
    return windows.window_stats_from_readings(_readings(spark, base))


def _flags(spark, base):
    return windows.window_flags(_stats(spark, base))


def _scored(spark, base, prior=None):
    return scoring.scored_windows(_flags(spark, base), prior)


def _scored_table(spark, base, job):
    """Scored windows written once to the run folder and read back.

    For jobs that use the scored windows in several branches: the raw readings
    are then scanned and shuffled once, and the lineage is cut.
    """
    path = f"{run_dir(spark, job)}/windows"
    overwrite(_scored(spark, base), path)
    return spark.read.parquet(path)


def valid_readings(spark: SparkSession, base: str) -> DataFrame:
    """Valid, de-duplicated readings; invalid rows are written to quarantine."""
    raw = _readings(spark, base)
    overwrite(rd.reading_quarantine(raw), f"{run_dir(spark, 'valid_readings')}/quarantine")
    return rd.valid_readings(raw)


def window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per driver and 5-second window: motion means, extremes, position and reading count."""
    return _stats(spark, base)


def hard_acceleration(spark: SparkSession, base: str) -> DataFrame:
    """Windows with hard acceleration, with their mean pitch and forward acceleration."""
    return windows.hard_acceleration_windows(_stats(spark, base))


def hard_deceleration(spark: SparkSession, base: str) -> DataFrame:
    """Windows with hard braking, with their mean pitch and forward acceleration."""
    return windows.hard_deceleration_windows(_stats(spark, base))


def sharp_left_turn(spark: SparkSession, base: str) -> DataFrame:
    """Windows with a sharp left turn, with their mean roll and lateral acceleration."""
    return windows.sharp_left_turn_windows(_stats(spark, base))


def sharp_right_turn(spark: SparkSession, base: str) -> DataFrame:
    """Windows with a sharp right turn, with their mean roll and lateral acceleration."""
    return windows.sharp_right_turn_windows(_stats(spark, base))


def sharp_lane_change(spark: SparkSession, base: str) -> DataFrame:
    """Windows with a sharp lane change, with their roll and lateral-acceleration ranges."""
    return windows.sharp_lane_change_windows(_stats(spark, base))


def window_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per driver window: position and the five manoeuvre flags."""
    return _flags(spark, base)


def sql_functions(spark: SparkSession, base: str) -> DataFrame:
    """Flags computed in SQL through the registered rule functions."""
    rules.register_sql_functions(spark)
    return windows.sql_flags(spark, _stats(spark, base))


# ---- scoring ---------------------------------------------------------------

def running_counters(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime manoeuvre counters of each driver after each of its windows."""
    return scoring.running_counters(_flags(spark, base)).select(
        "driver_id", "window_start", *COUNTER_COLUMNS, "total")


def penalties(spark: SparkSession, base: str) -> DataFrame:
    """Acceleration, deceleration and turn penalties after each window."""
    return scoring.running_counters(_flags(spark, base)).select(
        "driver_id", "window_start", *scoring.penalty_columns())


def safety_score(spark: SparkSession, base: str) -> DataFrame:
    """Running safety score after each window, and whether it is rash (< 950)."""
    return _scored(spark, base).select("driver_id", "window_start", "score", "is_rash")


def current_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each driver's score at its latest window, with its window count."""
    return scoring.current_scores(_scored(spark, base))


def incident_rows(spark: SparkSession, base: str) -> DataFrame:
    """Incident-log rows, appended to the run's incident log table."""
    path = f"{run_dir(spark, 'incident_rows')}/incident_log"
    append(scoring.incident_rows(_flags(spark, base)), path)
    return spark.read.parquet(path)


def rash_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score-log rows, appended to the run's score log table."""
    path = f"{run_dir(spark, 'rash_scores')}/score_log"
    append(scoring.rash_scores(_scored(spark, base)), path)
    return spark.read.parquet(path)


def alert_messages(spark: SparkSession, base: str) -> DataFrame:
    """Map alerts, published to the run's alert feed table."""
    path = f"{run_dir(spark, 'alert_messages')}/alerts"
    append(scoring.alert_messages(_scored(spark, base)), path)
    return spark.read.parquet(path)


def incremental_counters(spark: SparkSession, base: str) -> DataFrame:
    """Running counters and score continuing from carried-over counters."""
    prior = read_table(spark, base, "driver_counters")
    return _scored(spark, base, prior).select(
        "driver_id", "window_start", *COUNTER_COLUMNS, "total", "score")


def driver_state_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Per driver: carried-over counters plus the new windows, and the score (snapshot)."""
    prior = read_table(spark, base, "driver_counters")
    path = f"{run_dir(spark, 'driver_state_snapshot')}/driver_state"
    overwrite(scoring.state_snapshot(_flags(spark, base), prior), path)
    return spark.read.parquet(path)


def driver_rating(spark: SparkSession, base: str) -> DataFrame:
    """Smoothed rating per known driver after folding every window's score in order."""
    drivers = read_table(spark, base, "drivers")
    return rating.driver_rating(_scored_table(spark, base, "driver_rating"),
                                rating.rating_start(drivers))


def rating_trail(spark: SparkSession, base: str) -> DataFrame:
    """Rating of each known driver right after every scored window."""
    drivers = read_table(spark, base, "drivers")
    return rating.rating_trail(_scored_table(spark, base, "rating_trail"),
                               rating.rating_start(drivers))


def rating_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The driver table with the new ratings, written as a complete snapshot."""
    drivers = read_table(spark, base, "drivers")
    new = rating.driver_rating(_scored_table(spark, base, "rating_snapshot"),
                               rating.rating_start(drivers))
    path = f"{run_dir(spark, 'rating_snapshot')}/drivers"
    overwrite(rating.rating_snapshot(drivers, new), path)
    return spark.read.parquet(path)


def score_backfill(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Whole batch scoring job with all side outputs; returns every scored window."""
    return scoring_plan.score_backfill(_readings(spark, base), read_table(spark, base, "drivers"),
                                       run_dir(spark, "score_backfill", run_id))


def sliced_score_backfill(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Day-by-day backfill with carried state and resume; returns each driver's final state."""
    return sliced.sliced_score_backfill(_readings(spark, base), read_table(spark, base, "drivers"),
                                        run_dir(spark, "sliced_score_backfill", run_id))


def continue_scoring_run(spark: SparkSession, base: str, run_id: str = "readings") -> DataFrame:
    """Score the readings on top of the stored counters, ratings and logs; returns every driver's standing.

    The tables of ``base`` are the starting point and stay as they are.
    """
    tables = TableSet(spark, run_dir(spark, "continue_scoring_run"))
    continued.adopt_tables(tables, {name: table_path(base, name) for name in ("drivers", "driver_counters", "incident_log", "score_log")})
    continued.continue_scoring(tables, run_id, _readings(spark, base))
    return continued.driver_standings(tables)


# ---- fleet -------------------------------------------------------------------

def fleet_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per day: active drivers, windows, manoeuvres by type, rash windows, mean score."""
    return fleet.fleet_daily_summary(_scored(spark, base))


def driver_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per driver and day: windows, manoeuvres, rash windows, worst and closing score."""
    return fleet.driver_daily_summary(_scored(spark, base))


def riskiest_drivers_topk(spark: SparkSession, base: str) -> DataFrame:
    """The 100 drivers with the lowest current score."""
    return fleet.riskiest_drivers(scoring.current_scores(_scored(spark, base)), 100)


def score_band_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Drivers per 50-point band of current score."""
    return fleet.score_band_histogram(scoring.current_scores(_scored(spark, base)))


def alert_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Alerts per 0.01-degree map cell."""
    return fleet.alert_hotspots(scoring.alert_messages(_scored(spark, base)))


def score_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate daily 50th, 90th and 99th percentiles of window scores."""
    return fleet.score_quantiles(_scored(spark, base))


def active_drivers_approx(spark: SparkSession, base: str) -> DataFrame:
    """Readings and an HLL estimate of distinct drivers per day."""
    return fleet.active_drivers_approx(rd.valid_readings(_readings(spark, base)))


def unknown_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Drivers seen on the road but missing from the driver table."""
    return fleet.unknown_drivers(_readings(spark, base), read_table(spark, base, "drivers"))


# ---- telemetry files ---------------------------------------------------------

def csv_readings(spark: SparkSession, base: str) -> DataFrame:
    """Accepted telemetry lines as typed readings timed by file arrival; rejects are quarantined."""
    lines = read_table(spark, base, "telemetry_lines")
    overwrite(telemetry.reading_rejects(lines), f"{run_dir(spark, 'csv_readings')}/rejects")
    return telemetry.csv_readings(lines)


def reading_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected telemetry lines with the first failed check, written to quarantine."""
    path = f"{run_dir(spark, 'reading_rejects')}/rejects"
    overwrite(telemetry.reading_rejects(read_table(spark, base, "telemetry_lines")), path)
    return spark.read.parquet(path)


def ingest_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file: lines, blank, accepted and rejected counts; written as a table."""
    path = f"{run_dir(spark, 'ingest_file_report')}/file_report"
    overwrite(telemetry.ingest_file_report(read_table(spark, base, "telemetry_lines")), path)
    return spark.read.parquet(path)


# ---- logs and reports ----------------------------------------------------------

def log_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Append both logs to log tables and read them back as one frame."""
    out = run_dir(spark, "log_round_trip")
    append(read_table(spark, base, "incident_log"), f"{out}/incident_log")
    append(read_table(spark, base, "score_log"), f"{out}/score_log")
    inc = spark.read.parquet(f"{out}/incident_log").select(
        F.lit("incident").alias("log"), "driver_id", "incident_type",
        F.lit(None).cast("float").alias("score"), "ts")
    sc = spark.read.parquet(f"{out}/score_log").select(
        F.lit("score").alias("log"), "driver_id", F.lit(None).cast("string").alias("incident_type"),
        "score", "ts")
    return inc.unionByName(sc)


def _profile(spark, base):
    ids = reports.driver_ids(read_table(spark, base, "drivers"), _readings(spark, base),
                             read_table(spark, base, "incident_log"),
                             read_table(spark, base, "score_log"))
    return reports.driver_profile(ids, read_table(spark, base, "drivers"))


def driver_profile(spark: SparkSession, base: str) -> DataFrame:
    """Name, phone and rating of every driver id in use; placeholders for unknown ids."""
    return _profile(spark, base)


def incident_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct logged incidents per driver and type."""
    return reports.incident_counts(read_table(spark, base, "incident_log"))


def incident_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per driver, floored percentage per incident type plus the rounding loss as 'other'."""
    counts = reports.incident_counts(read_table(spark, base, "incident_log"))
    return reports.incident_mix(counts, read_table(spark, base, "drivers"))


def incident_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Incidents paired with logged scores by minute of the hour, 25 minutes per driver."""
    return reports.incident_timeline(read_table(spark, base, "incident_log"),
                                     read_table(spark, base, "score_log"))


def hourly_best_score(spark: SparkSession, base: str) -> DataFrame:
    """Best logged score per driver and hour of day."""
    return reports.hourly_best_score(read_table(spark, base, "score_log"))


def report_json(spark: SparkSession, base: str) -> DataFrame:
    """Profile, timeline and mix JSON per driver, written as one document set each."""
    incidents = read_table(spark, base, "incident_log")
    docs = reports.report_json(
        _profile(spark, base),
        reports.incident_timeline(incidents, read_table(spark, base, "score_log")),
        reports.incident_mix(reports.incident_counts(incidents), read_table(spark, base, "drivers")))
    path = f"{run_dir(spark, 'report_json')}/reports"
    overwrite(docs, path)
    return spark.read.parquet(path)


def refresh_report_tables(spark: SparkSession, base: str, cutoff: datetime.datetime | None = None) -> DataFrame:
    """Bring the stored reports up to date with log rows from ``cutoff`` on; returns the entries that changed.

    By default the newest UTC day of either log is new. Earlier rows make up the stored reports.
    """
    logs = [read_table(spark, base, name) for name in ("incident_log", "score_log")]
    if cutoff is None:
        newest = logs[0].select("ts").union(logs[1].select("ts")).agg(F.max("ts"))
        start = newest.select(F.date_trunc("day", "max(ts)").alias("ts")).first()[0]
    else:
        start = cutoff
    is_new = F.coalesce(F.col("ts") >= F.lit(start), F.lit(False))
    tables = TableSet(spark, run_dir(spark, "refresh_report_tables"))
    report_tables.refresh_reports(tables, "stored", *(log.where(~is_new) for log in logs))
    return report_tables.refresh_reports(tables, "new", *(log.where(is_new) for log in logs))


def fleet_incident_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per incident type: incidents, drivers and share of all incidents."""
    return reports.fleet_incident_mix(read_table(spark, base, "incident_log"))


def hourly_incident_profile(spark: SparkSession, base: str) -> DataFrame:
    """Incidents and drivers by hour of day and type."""
    return reports.hourly_incident_profile(read_table(spark, base, "incident_log"))


# ---- score model -------------------------------------------------------------

def _scores(spark, base):
    return read_table(spark, base, "score_log")


def _models(spark):
    return TableSet(spark, work_dir(spark, "models"))


def training_set(spark: SparkSession, base: str) -> DataFrame:
    """Score-model training rows: driver, minute of the hour (as 'hour') and rounded score."""
    return fc.training_set(_scores(spark, base))


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Repeatable 75/25 split of the training rows by a hash of (driver_id, ts)."""
    return fc.train_test_split(_scores(spark, base))


def cubic_features(spark: SparkSession, base: str) -> DataFrame:
    """The nine cubic features of (driver, minute) with the label."""
    return fc.cubic_features(_scores(spark, base))


def model_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fit, save and reload the cubic model on stand-in scores it can represent exactly."""
    return fc.model_fit(_scores(spark, base), f"{run_dir(spark, 'model_fit')}/model")


def model_metrics(spark: SparkSession, base: str) -> DataFrame:
    """MSE, R squared and explained variance of fixed stand-in predictions."""
    return fc.stand_in_metrics(_scores(spark, base))


def forecast_grid(spark: SparkSession, base: str) -> DataFrame:
    """Hours from each driver's last logged hour + 1 through 24."""
    return fc.forecast_grid(_scores(spark, base))


def train_forecast_model(spark: SparkSession, base: str) -> DataFrame:
    """Train, save and evaluate the score model; returns the metrics row."""
    return forecast_plan.train(_scores(spark, base), _models(spark))


def daily_model_refit(spark: SparkSession, base: str) -> DataFrame:
    """Refit the score model after each day from stored sums; returns each day's errors."""
    folder = run_dir(spark, "daily_model_refit")
    return refit.refit_daily(TableSet(spark, folder), TableSet(spark, f"{folder}/models"), "all", _scores(spark, base))


def score_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Best logged score per hour, then model predictions for the remaining hours."""
    return forecast_plan.forecast(_scores(spark, base), _models(spark))


def forecast_report(spark: SparkSession, base: str) -> DataFrame:
    """Per driver, the forecast as a JSON array, written as documents."""
    return forecast_plan.export_forecast(_scores(spark, base), _models(spark), run_dir(spark, "forecast_report"))


def driver_dashboard(spark: SparkSession, base: str, driver_ids: Iterable[int] = (100042, 1)) -> DataFrame:
    """Profile, timeline, incident mix and forecast documents of the given drivers."""
    return dashboard.driver_dashboard(driver_ids, *(read_table(spark, base, name) for name in ("drivers", "incident_log", "score_log")), _models(spark))


# ---- plates --------------------------------------------------------------------

def _replies(spark, base):
    return read_table(spark, base, "ocr_responses")


def ocr_text(spark: SparkSession, base: str) -> DataFrame:
    """Detected text of each stored text-detection reply."""
    return plate_plan.ocr_text(_replies(spark, base))


def plate_text(spark: SparkSession, base: str) -> DataFrame:
    """The last plate-like line of each OCR text."""
    return plate_plan.plate_text(plate_plan.ocr_text(_replies(spark, base)))


def plate_fields(spark: SparkSession, base: str) -> DataFrame:
    """State code, number and full registration of each detected plate."""
    return plate_plan.plate_reports(_replies(spark, base))


def capture_plate_reports(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Append new plate reports to the plate report table; returns this input's reports."""
    return plate_plan.capture_plate_reports(
        _replies(spark, base), f"{run_dir(spark, 'capture_plate_reports', run_id)}/plate_reports")


def _images(spark, base):
    return read_table(spark, base, "plate_images")


def _frames(spark, base):
    return imaging.analyse_frames(_images(spark, base))


def image_decode(spark: SparkSession, base: str) -> DataFrame:
    """Decodable frames with their size and channels; broken files are quarantined."""
    frames = imaging.analyse_frames(_images(spark, base), with_regions=False)
    path = run_dir(spark, "image_decode")
    overwrite(frames, f"{path}/frames")
    frames = spark.read.parquet(f"{path}/frames")
    overwrite(imaging.quarantined(frames), f"{path}/quarantine")
    return imaging.decoded(frames)


def image_masks(spark: SparkSession, base: str) -> DataFrame:
    """Per frame: Otsu threshold and foreground size."""
    return imaging.masks(imaging.analyse_frames(_images(spark, base), with_regions=False))


def image_regions(spark: SparkSession, base: str) -> DataFrame:
    """Connected bright regions of every frame."""
    return imaging.regions(_frames(spark, base))


def plate_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Regions shaped like a number plate."""
    return imaging.plate_candidates(imaging.regions(_frames(spark, base))).select(
        "image_id", "label", "area", "min_row", "min_col", "max_row", "max_col")


def plate_boxes(spark: SparkSession, base: str) -> DataFrame:
    """The chosen plate per frame: the flattest candidate."""
    return imaging.plate_boxes(imaging.plate_candidates(imaging.regions(_frames(spark, base))))


def _chosen_plates(spark, base):
    return imaging.plate_boxes(imaging.plate_candidates(imaging.regions(
        _frames(spark, base), with_crop=True)))


def character_boxes(spark: SparkSession, base: str) -> DataFrame:
    """Character marks inside each chosen plate, left to right."""
    return imaging.character_boxes(_chosen_plates(spark, base)).drop("glyph")


def glyph_table(spark: SparkSession, base: str) -> DataFrame:
    """Each character as a 20 by 20 glyph with its left edge."""
    return imaging.character_boxes(_chosen_plates(spark, base)).select(
        "image_id", "char_label", "position", "min_col", "glyph")


def locate_plates(spark: SparkSession, base: str) -> DataFrame:
    """Whole plate-location job; writes regions and plates, returns one plate per frame."""
    return plate_plan.locate_plates(_images(spark, base), run_dir(spark, "locate_plates"))


def segment_plate_characters(spark: SparkSession, base: str) -> DataFrame:
    """Whole segmentation job; writes characters with glyphs, returns their boxes."""
    return plate_plan.segment_plate_characters(_images(spark, base),
                                               run_dir(spark, "segment_plate_characters"))


def arrival_lag_report(spark: SparkSession, base: str) -> DataFrame:
    """How late readings land, per day: lag percentiles and the late share."""
    return fleet.arrival_lag_report(_readings(spark, base))


def camera_plate_yield(spark: SparkSession, base: str) -> DataFrame:
    """Per camera: frames, decodable frames and frames with a located plate."""
    images = _images(spark, base)
    path = f"{run_dir(spark, 'camera_plate_yield')}/frames"
    overwrite(imaging.analyse_frames(images), path)
    frames = spark.read.parquet(path)
    boxes = imaging.plate_boxes(imaging.plate_candidates(imaging.regions(frames)))
    return imaging.camera_plate_yield(images, frames, boxes)


# ---- coaching, roads and upkeep ----------------------------------------------

def driver_session_report(spark: SparkSession, base: str) -> DataFrame:
    """Trips per driver: duration, distance and manoeuvres per hour."""
    return trips.driver_session_report(_readings(spark, base))


def weekly_driver_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each driver's score from one week's driving alone, next to their week before."""
    return habits.weekly_driver_scores(_flags(spark, base))


def road_risk_map(spark: SparkSession, base: str) -> DataFrame:
    """Manoeuvres per map cell against what the habits of its drivers explain."""
    path = f"{run_dir(spark, 'road_risk_map')}/visits"
    overwrite(habits.cell_visits(_flags(spark, base)), path)
    return habits.road_risk_map(spark.read.parquet(path))


def alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Spells of rash driving per driver; a message is published when each begins and ends."""
    folder = run_dir(spark, "alert_episodes")
    overwrite(episodes.alert_episodes(_scored(spark, base)), f"{folder}/episodes")
    found = spark.read.parquet(f"{folder}/episodes")
    episodes.publish_episodes(TableSet(spark, folder), "readings", found)
    return found


def threshold_what_if(spark: SparkSession, base: str, factors: Iterable[float] = (0.75, 1.0, 1.25)) -> DataFrame:
    """Manoeuvres and alerts over the whole history if all thresholds were multiplied by each factor."""
    path = f"{run_dir(spark, 'threshold_what_if')}/stats"
    overwrite(_stats(spark, base), path)
    return what_if.threshold_what_if(spark.read.parquet(path), factors)


def traffic_conditions(spark: SparkSession, base: str) -> DataFrame:
    """Speed and traffic density per map cell and hour of day."""
    path = f"{run_dir(spark, 'traffic_conditions')}/cells"
    overwrite(traffic.traffic_cells(_readings(spark, base)), path)
    return traffic.traffic_conditions(spark.read.parquet(path))


def shared_driver_ids(spark: SparkSession, base: str) -> DataFrame:
    """Driver ids used in two vehicles at once, with their scores without the mixed windows."""
    return traffic.shared_driver_ids(_readings(spark, base))


def vehicle_sightings(spark: SparkSession, base: str) -> DataFrame:
    """How often and when each vehicle appears in the plate reports."""
    return plate_plan.vehicle_sightings(_replies(spark, base))


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Errors of the hourly score model and of a plain average, on the past and on the last week."""
    return fc.forecast_backtest(read_table(spark, base, "score_log"), f"{run_dir(spark, 'forecast_backtest')}/model")


def compact_log_tables(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite both logs by day without doubled rows; returns rows before and after."""
    return upkeep.compact_logs({"incident": read_table(spark, base, "incident_log"),
                                "score": read_table(spark, base, "score_log")}, run_dir(spark, "compact_log_tables"))


#: Tables that hold names, phone numbers, positions or driving records.
PERSONAL_TABLES = ("sensor_readings", "telemetry_lines", "drivers", "driver_counters", "incident_log", "score_log")


def export_driver_data(spark: SparkSession, base: str, driver_ids: Iterable[int] = (100042,)) -> DataFrame:
    """Everything stored about the given drivers as JSON records, in a folder per driver."""
    return upkeep.export_drivers({name: read_table(spark, base, name) for name in PERSONAL_TABLES}, driver_ids,
                                 f"{run_dir(spark, 'export_driver_data')}/records")


def erase_driver_data(spark: SparkSession, base: str, driver_ids: Iterable[int] = (100042,)) -> DataFrame:
    """Write all personal tables without the given drivers; returns rows removed and kept."""
    return upkeep.erase_drivers({name: read_table(spark, base, name) for name in PERSONAL_TABLES}, driver_ids,
                                run_dir(spark, "erase_driver_data"))
