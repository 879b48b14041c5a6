"""Jobs without reference SQL, checked against brute-force versions over the
test tables, exact round trips or their stated laws."""

import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from drivesense import jobs
from drivesense.functions import rating as rule
from tests.frames import duckdb_result
from drivesense import reference_sql


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _micros(t):
    t = pd.Timestamp(t)
    t = t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")
    return t.value // 1000


def _expected_trail(folder):
    scored = duckdb_result(folder, reference_sql.SAFETY_SCORE_SQL).sort_values(
        ["driver_id", "window_start"])
    dim = pd.read_parquet(f"{folder}/drivers.parquet").set_index("driver_id")
    out = []
    for d, g in scored.groupby("driver_id"):
        if d not in dim.index:
            continue
        r = dim.loc[d, "average_rating"]
        for ws, s in zip(g.window_start, g.score):
            if not pd.isna(r):
                r = rule.step(float(r), float(s))
            out.append((int(d), ws, None if pd.isna(r) else float(r)))
    return pd.DataFrame(out, columns=["driver_id", "window_start", "average_rating"])


def test_rating_trail_and_final(spark, medium):
    expected = _expected_trail(medium)
    trail = jobs.rating_trail(spark, medium).toPandas()
    for f in (expected, trail):
        f["window_start"] = [_micros(t) for t in f.window_start]
    m = expected.merge(trail, on=["driver_id", "window_start"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    same = (m.average_rating_x == m.average_rating_y) | (
        m.average_rating_x.isna() & m.average_rating_y.isna())
    assert same.all()
    last = expected.groupby("driver_id").tail(1).set_index("driver_id").average_rating
    final = jobs.driver_rating(spark, medium).toPandas().set_index("driver_id")
    assert sorted(final.index) == sorted(last.index)
    for d, r in last.items():
        got = final.loc[d, "average_rating"]
        assert (pd.isna(r) and pd.isna(got)) or got == r
    snap = jobs.rating_snapshot(spark, medium).toPandas().set_index("driver_id")
    dim = pd.read_parquet(f"{medium}/drivers.parquet").set_index("driver_id")
    assert sorted(snap.index) == sorted(dim.index)
    for d in dim.index:
        want = last.get(d, dim.loc[d, "average_rating"])
        got = snap.loc[d, "average_rating"]
        assert (pd.isna(want) and pd.isna(got)) or got == want
        assert snap.loc[d, "name"] == dim.loc[d, "name"]


def test_sliced_backfill_equals_single_run(spark, small):
    sliced = jobs.sliced_score_backfill(spark, small).toPandas().set_index("driver_id")
    state = duckdb_result(small, reference_sql.DRIVER_STATE_SNAPSHOT_SQL.replace(
        "FULL OUTER JOIN driver_counters p ON n.driver_id = p.driver_id",
        "LEFT JOIN (SELECT * FROM driver_counters WHERE false) p ON n.driver_id = p.driver_id"))
    state = state.set_index("driver_id")
    assert sorted(sliced.index) == sorted(state.index)
    for c in ["cnt_ha", "cnt_hd", "cnt_slt", "cnt_srt", "cnt_slc", "total"]:
        assert (sliced[c] == state.loc[sliced.index, c]).all(), c
    assert np.allclose(sliced.score, state.loc[sliced.index, "score"], rtol=1e-12)
    final = jobs.driver_rating(spark, small).toPandas().set_index("driver_id").average_rating
    for d, r in sliced.average_rating.items():
        want = final.get(d)
        assert (pd.isna(want) and pd.isna(r)) or want == r


def test_split_is_a_function_of_the_key(spark, medium):
    a = jobs.train_test_split(spark, medium).toPandas()
    b = jobs.train_test_split(spark, medium).toPandas()
    key = ["driver_id", "ts"]
    merged = a.merge(b, on=key)
    assert (merged.subset_x == merged.subset_y).all()
    assert a.groupby(key).subset.nunique().max() == 1
    share = (a.subset == "train").mean()
    assert 0.70 < share < 0.80


def test_cubic_features_order(spark, small):
    rows = jobs.cubic_features(spark, small).toPandas()
    for feats, (d, ts) in zip(rows.features, zip(rows.driver_id, rows.ts)):
        h = float(pd.Timestamp(ts).minute)
        d = float(d)
        want = [d, d * d, d ** 3, h, d * h, d * d * h, h * h, d * h * h, h ** 3]
        assert np.allclose(feats, want, rtol=1e-12)


def test_model_fit_recovers_known_cubic(spark, medium):
    rows = jobs.model_fit(spark, medium).toPandas()
    assert len(rows) > 0
    assert np.allclose(rows.prediction, rows.label, rtol=1e-6)


def test_training_job_counts(spark, medium):
    m = jobs.train_forecast_model(spark, medium).first()
    n = duckdb_result(medium, "SELECT count(*) AS n FROM (SELECT DISTINCT * FROM score_log)").n[0]
    assert m.n_train + m.n_test == n
    assert all(math.isfinite(x) for x in (m.mse, m.r2, m.explained_variance))


def test_forecast_report_structure(spark, medium):
    forecast = jobs.score_forecast(spark, medium).toPandas()
    assert forecast.prediction.dropna().map(math.isfinite).all()
    docs = jobs.forecast_report(spark, medium).toPandas()
    for doc in docs.forecast:
        entries = json.loads(doc)
        kinds = ["prediction" in e for e in entries]
        assert kinds == sorted(kinds)
        facts = [e["hour"] for e in entries if "fact" in e]
        preds = [e["hour"] for e in entries if "prediction" in e]
        assert facts == sorted(facts) and preds == list(range(max(facts) + 1, 25))


def test_quantiles_within_rank_error(spark, medium):
    scores = duckdb_result(medium, reference_sql.SAFETY_SCORE_SQL)
    scores["day"] = scores.window_start.dt.date
    got = jobs.score_quantiles_approx(spark, medium).toPandas()
    for row in got.itertuples():
        values = np.sort(scores[scores.day == row.day].score.to_numpy())
        n = len(values)
        assert n == row.n_windows
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            positions = np.nonzero(np.isclose(values, v, rtol=0, atol=1e-9))[0] + 1
            assert any(q * n - 0.01 * n - 1 <= p <= q * n + 0.01 * n + 1 for p in positions)


def test_active_drivers_estimate(spark, medium):
    exact = duckdb_result(medium, f"""
        SELECT CAST(event_time AS DATE) AS day, count(*) AS n, count(DISTINCT driver_id) AS d
        FROM ({reference_sql.VALID_READINGS_SQL}) GROUP BY 1""")
    exact["day"] = pd.to_datetime(exact.day).dt.date
    exact = exact.set_index("day")
    got = jobs.active_drivers_approx(spark, medium).toPandas().set_index("day")
    for day, row in got.iterrows():
        assert row.n_readings == exact.loc[day, "n"]
        d = exact.loc[day, "d"]
        assert abs(row.approx_drivers - d) <= (0 if d < 10 else 0.05 * d)


def test_report_json_matches_parts(spark, medium):
    docs = jobs.report_json(spark, medium).toPandas().set_index("driver_id")
    profile = jobs.driver_profile(spark, medium).toPandas().set_index("driver_id")
    timeline = jobs.incident_timeline(spark, medium).toPandas()
    assert sorted(docs.index) == sorted(profile.index)
    for d, row in docs.iterrows():
        p = json.loads(row.profile)
        assert p["driverId"] == d and p["driverName"] == profile.loc[d, "driver_name"]
        inc = json.loads(row.incidents)
        want = timeline[timeline.driver_id == d].sort_values("minute")
        assert [e["incidentCount"] for e in inc] == list(want.incident_count)
        mix = json.loads(row.incident_types)
        assert mix and sum(e["value"] for e in mix) == 100
        assert all(e["name"] != "other" for e in mix[:-1])


def _plates_by_hand(folder):
    from drivesense.functions import imaging as im

    frames = pd.read_parquet(f"{folder}/plate_images.parquet")
    regions, plates, chars = {}, {}, {}
    for image_id, png in zip(frames.image_id, frames.png):
        try:
            grey = im.grey_levels(im.decode_png(png))
        except im.ImageError:
            continue
        mask = grey > im.otsu_threshold(grey)
        h_img, w_img = mask.shape
        comps = im.components(mask)
        regions[image_id] = len(comps)
        cands = [c for c in comps if c[1] >= 50
                 and 0.10 * h_img <= c[4] - c[2] <= 0.5 * h_img
                 and 0.15 * w_img <= c[5] - c[3] <= 0.73 * w_img and c[5] - c[3] > c[4] - c[2]]
        if not cands:
            continue
        label, _, r0, c0, r1, c1 = min(cands, key=lambda c: (c[4] - c[2], c[0]))
        plates[image_id] = (label, r0, c0, r1, c1)
        crop = ~mask[r0:r1, c0:c1]
        ph, pw = crop.shape
        kept = [c for c in im.components(crop)
                if 0.35 * ph < c[4] - c[2] < 0.60 * ph and 0.05 * pw < c[5] - c[3] < 0.15 * pw]
        kept.sort(key=lambda c: (c[3], c[0]))
        for pos, c in enumerate(kept, start=1):
            chars[(image_id, c[0])] = (pos, c[2], c[3], c[4], c[5])
    return regions, plates, chars


def test_plate_jobs_match_per_image_computation(spark, medium):
    regions, plates, chars = _plates_by_hand(medium)
    got_regions = jobs.image_regions(spark, medium).groupBy("image_id").count().toPandas()
    assert dict(zip(got_regions.image_id, got_regions["count"])) == regions
    got_plates = {r.image_id: (r.label, r.min_row, r.min_col, r.max_row, r.max_col)
                  for r in jobs.locate_plates(spark, medium).collect()}
    assert got_plates == plates
    got_chars = {(r.image_id, r.char_label): (r.position, r.min_row, r.min_col, r.max_row, r.max_col)
                 for r in jobs.segment_plate_characters(spark, medium).collect()}
    assert got_chars == chars


def test_arrival_lag_report(spark, medium):
    r = pd.read_parquet(f"{medium}/sensor_readings.parquet")
    lag = (r.arrival_time - r.event_time).dt.total_seconds()
    r = r.assign(day=r.event_time.dt.date, lag=lag)
    got = jobs.arrival_lag_report(spark, medium).toPandas().set_index("day")
    for day, g in r.groupby("day"):
        row = got.loc[day]
        assert row.n_readings == len(g)
        assert math.isclose(row.max_lag_s, g.lag.max(), rel_tol=1e-9)
        assert math.isclose(row.late_share, (g.lag > 600).mean(), rel_tol=1e-9)
        values = np.sort(g.lag.to_numpy())
        n = len(values)
        for q, v in ((0.5, row.p50_lag_s), (0.9, row.p90_lag_s), (0.99, row.p99_lag_s)):
            pos = np.searchsorted(values, v - 1e-6) + 1
            assert q * n - 0.01 * n - 1 <= pos <= q * n + 0.01 * n + 1


def test_camera_plate_yield(spark, medium):
    _, plates, _ = _plates_by_hand(medium)
    frames = pd.read_parquet(f"{medium}/plate_images.parquet")
    got = jobs.camera_plate_yield(spark, medium).toPandas().set_index("camera_id")
    for cam, g in frames.groupby("camera_id"):
        assert got.loc[cam, "n_frames"] == len(g)
        assert got.loc[cam, "n_with_plate"] == sum(i in plates for i in g.image_id)


def test_sliced_backfill_resumes(spark, small, scratch):
    import glob

    from drivesense.plans import sliced
    from drivesense.sources.tables import read_table

    readings = read_table(spark, small, "sensor_readings")
    dim = read_table(spark, small, "drivers")
    first = sliced.sliced_score_backfill(readings, dim, scratch).toPandas()
    marks = {p: os.path.getmtime(p) for p in glob.glob(f"{scratch}/state/*/_SUCCESS")}
    assert len(marks) > 1
    again = sliced.sliced_score_backfill(readings, dim, scratch).toPandas()
    assert {p: os.path.getmtime(p) for p in marks} == marks
    key = "driver_id"
    pd.testing.assert_frame_equal(first.sort_values(key).reset_index(drop=True),
                                  again.sort_values(key).reset_index(drop=True))


def test_training_matches_numpy_least_squares(spark, medium):
    from drivesense.operators import forecast as fc
    from drivesense.sources.tables import read_table

    rows = (fc.training_rows(read_table(spark, medium, "score_log"))
            .withColumn("subset", fc.subset_column()).toPandas())
    got = jobs.train_forecast_model(spark, medium).first()
    train, test = rows[rows.subset == "train"], rows[rows.subset == "test"]

    def features(df, mean, std):
        d, h = (df.d.to_numpy() - mean[0]) / std[0], (df.hour.to_numpy() - mean[1]) / std[1]
        return np.column_stack([np.ones_like(d), d, d * d, d ** 3, h, d * h, d * d * h, h * h,
                                d * h * h, h ** 3])

    mean = [train.d.mean(), train.hour.mean()]
    std = [train.d.std(), train.hour.std()]
    coef, *_ = np.linalg.lstsq(features(train, mean, std), train.label.to_numpy(), rcond=None)
    pred = features(test, mean, std) @ coef
    y = test.label.to_numpy()
    mse = np.mean((pred - y) ** 2)
    assert (got.n_train, got.n_test) == (len(train), len(test))
    assert math.isclose(got.mse, mse, rel_tol=1e-6)
    assert math.isclose(got.r2, 1 - np.sum((pred - y) ** 2) / np.sum((y - y.mean()) ** 2),
                        rel_tol=0, abs_tol=1e-6)
    assert math.isclose(got.explained_variance, np.mean((pred - y.mean()) ** 2), rel_tol=1e-6)


def test_split_share_on_larger_table(spark, data_dir):
    split = jobs.train_test_split(spark, os.path.join(data_dir, "sf0.1")).toPandas()
    assert len(split) >= 10_000
    assert abs((split.subset == "train").mean() - 0.75) <= 0.02


def test_score_backfill_rerun_rewrites(spark, small, scratch):
    from drivesense.plans import scoring as scoring_plan
    from drivesense.sources.tables import read_table

    readings = read_table(spark, small, "sensor_readings")
    dim = read_table(spark, small, "drivers")
    counts = []
    for _ in range(2):
        scoring_plan.score_backfill(readings, dim, scratch)
        counts.append({name: spark.read.parquet(f"{scratch}/{name}").count()
                       for name in ("windows", "incident_log", "score_log", "alerts", "drivers",
                                    "driver_state", "quarantine")})
    assert counts[0] == counts[1]
    assert counts[0]["drivers"] == dim.count()
    assert counts[0]["score_log"] == counts[0]["alerts"]
