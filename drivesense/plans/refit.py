"""Refits the score model one day at a time without the scores of earlier days.

For least squares, any number of scores can be replaced by as many rows as there
are model terms: the triangle of their QR decomposition, which gives every model
the same squared error. Triangles are stacked and decomposed again, so each day's
scores are stored as one, and the model after another day comes from that day's
scores and a table with one row per earlier day. Sums of products would do as well,
but lose half of the digits, which days with few drivers need.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, functions as F

from drivesense.functions.time import utc_date
from drivesense.operators.forecast import training_rows
from drivesense.plans.forecast import publish_model
from drivesense.session import share_package
from drivesense.sources.tableset import TableSet

#: Exponents of driver and time in the model's terms, the constant first.
TERMS = [(i, j) for i, j in itertools.product(range(4), repeat=2) if i + j <= 3]
#: Time and score less their first and divided by their second number are of the order of one.
TIME, SCORE = (29.5, 17.5), (850.0, 60.0)
TRIANGLE = "day date, n long, triangle array<double>"
DRIVER_SCALE = "centre double, width double"
FITS = "day date, n_scores long, model_mse double, baseline_mse double, weights array<double>"


def triangle_of(rows: np.ndarray) -> np.ndarray:
    """The square triangle that stands for rows of terms and score."""
    width = rows.shape[1]
    found = np.linalg.qr(rows, mode="r")
    return np.vstack([found, np.zeros((width - len(found), width))])


def terms_and_score(driver: np.ndarray, time: np.ndarray, score: np.ndarray, centre: float, width: float) -> np.ndarray:
    x, t, y = (driver - centre) / width, (time - TIME[0]) / TIME[1], (score - SCORE[0]) / SCORE[1]
    return np.stack([*(x ** i * t ** j for i, j in TERMS), y], axis=1)


def _stacked(table: pa.Table) -> pa.Table:
    """One triangle for all triangles of a day."""
    parts = np.array(table.column("triangle").to_pylist()).reshape(-1, len(TERMS) + 1)
    return pa.table({"day": table.column("day")[:1], "n": [sum(table.column("n").to_pylist())], "triangle": [triangle_of(parts).ravel().tolist()]})


def day_triangles(rows: DataFrame, centre: float, width: float) -> DataFrame:
    """One triangle per day of training rows. Every partition sends one per day, however many rows it has."""
    def reduce_rows(batches):
        found: dict = {}
        for batch in batches:
            days, columns = np.array(batch.column(0).to_pylist()), [batch.column(k).to_numpy() for k in (1, 2, 3)]
            for day in sorted(set(days.tolist())):
                own = terms_and_score(*(c[days == day] for c in columns), centre, width)
                n, triangle = found.get(day, (0, own[:0]))
                found[day] = n + len(own), triangle_of(np.vstack([triangle, own]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.date32()), pa.array([n for n, _ in found.values()], pa.int64()),
             pa.array([t.ravel().tolist() for _, t in found.values()], pa.list_(pa.float64()))], ["day", "n", "triangle"])

    share_package(rows.sparkSession)
    return rows.select("day", "d", "hour", "label").mapInArrow(reduce_rows, TRIANGLE).groupBy("day").applyInArrow(_stacked, TRIANGLE)


def solve(triangle: np.ndarray, n: int) -> tuple[np.ndarray, float, float]:
    """The weights of TERMS, and the mean squared errors of the model and of the mean score.

    Of several equally good models, as on days with few drivers, the one with the
    smallest weights is taken.
    """
    terms, score = triangle[:, :-1], triangle[:, -1]
    weights = np.linalg.lstsq(terms, score, rcond=1e-15)[0]
    # The first row belongs to the constant, so the others hold what the mean leaves over.
    errors = (np.sum((terms @ weights - score) ** 2), np.sum(score[1:] ** 2))
    return weights, *(float(e) / n * SCORE[1] ** 2 for e in errors)


def as_model(weights: np.ndarray, centre: float, width: float) -> PipelineModel:
    """A saveable model that adds ``prediction`` to rows with ``d`` (driver) and ``hour`` (time)."""
    number = lambda value: f"CAST('{float(value)!r}' AS DOUBLE)"
    x, t = (f"(({column} - {number(low)}) / {number(size)})" for column, (low, size) in (("d", (centre, width)), ("hour", TIME)))
    terms = [" * ".join([number(w), *[x] * i, *[t] * j]) for w, (i, j) in zip(weights, TERMS)]
    return PipelineModel([SQLTransformer(statement=f"SELECT *, {number(SCORE[0])} + {number(SCORE[1])} * ({' + '.join(terms)}) AS prediction FROM __THIS__")])


def refit_daily(tables: TableSet, models: TableSet, run_id: str, scores: DataFrame) -> DataFrame:
    """Fit the model after each day of ``scores`` to all days so far, and publish the newest.

    ``scores`` holds all logged scores of its days; a day given before is replaced,
    and the days after it are fitted again. Each day's triangle and weights are
    stored. Returns ``day``, ``n_scores``, ``model_mse`` and ``baseline_mse`` of
    every day so far. A run repeated under its id changes nothing.
    """
    spark = scores.sparkSession
    if run_id in tables.latest()["runs"]:
        return tables.read("fits", FITS).drop("weights")
    rows = training_rows(scores).withColumn("day", utc_date(F.col("ts")))
    scale = tables.read("driver_scale", DRIVER_SCALE).first()
    if scale is None:
        found = rows.agg(F.avg("d"), F.stddev_pop("d")).first()
        scale = (found[0] or 0.0, found[1] or 1.0)
    # All tables here have one row per calendar day.
    new = {r.day: r for r in day_triangles(rows, *scale).collect()}
    days = {r.day: r for r in tables.read("day_triangles", TRIANGLE).collect()} | new
    size, n, fits = len(TERMS) + 1, 0, []
    total = np.zeros((size, size))
    for day in sorted(days):
        total, n = triangle_of(np.vstack([total, np.array(days[day].triangle).reshape(size, size)])), n + days[day].n
        weights, error, spread = solve(total, n)
        fits.append((day, n, error, spread, weights.tolist()))
    tables.write(run_id, replace={"driver_scale": spark.createDataFrame([tuple(scale)], DRIVER_SCALE),
                                  "day_triangles": spark.createDataFrame([tuple(r) for r in days.values()], TRIANGLE).coalesce(1),
                                  "fits": spark.createDataFrame(fits, FITS).coalesce(1)})
    if fits:
        path = f"{models.root}/refitted/{tables.latest()['number']}-{run_id}"
        as_model(np.array(fits[-1][-1]), *scale).write().overwrite().save(path)
        publish_model(models, f"refit-{run_id}", path)
    return tables.read("fits", FITS).drop("weights")
