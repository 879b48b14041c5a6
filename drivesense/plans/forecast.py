"""Training and forecast jobs around the saved score model.

Trained models are kept in a :class:`~drivesense.sources.tableset.TableSet`, which
names the newest complete one. Forecasts load it and train only if there is none.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from drivesense.operators import forecast as fc
from drivesense.sources.sinks import overwrite
from drivesense.sources.tableset import TableSet

MODEL = "forecast_model"


def publish_model(models: TableSet, run_id: str, path: str) -> None:
    """Make the complete model saved under ``path`` the one that forecasts use."""
    models.commit(models.latest(), run_id, {}, {MODEL: [path]})


def newest_model(models: TableSet) -> PipelineModel | None:
    """The model published last, or None."""
    found = models.latest()["tables"].get(MODEL)
    return fc.load_model(found[0]) if found else None


def train(scores: DataFrame, models: TableSet) -> DataFrame:
    """Fit, save and publish a new model; write and return its metrics row."""
    run_id = uuid.uuid4().hex
    folder = f"{models.root}/trained/{run_id}"
    overwrite(fc.train_forecast_model(scores, f"{folder}/model"), f"{folder}/metrics")
    publish_model(models, run_id, f"{folder}/model")
    return scores.sparkSession.read.parquet(f"{folder}/metrics")


def forecast(scores: DataFrame, models: TableSet, history: DataFrame | None = None) -> DataFrame:
    """Facts and predictions for the drivers of ``scores``, from the newest model.

    Only if none was ever published, one is trained first, on ``history`` (by
    default ``scores``). Without any scores there is nothing to forecast.
    """
    model = newest_model(models)
    if model is None:
        history = scores if history is None else history
        if history.isEmpty():
            return scores.sparkSession.createDataFrame([], "driver_id long, hour int, fact float, prediction double")
        train(history, models)
        model = newest_model(models)
    return fc.score_forecast(scores, model)


def export_forecast(scores: DataFrame, models: TableSet, out_dir: str) -> DataFrame:
    """One JSON forecast document per driver, written under ``out_dir/forecast_report``."""
    docs = fc.forecast_report(forecast(scores, models))
    overwrite(docs, f"{out_dir}/forecast_report")
    return scores.sparkSession.read.parquet(f"{out_dir}/forecast_report")
