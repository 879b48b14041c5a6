"""Score model: training rows, repeatable split, cubic regression and forecast.

The model is one linear regression (intercept, no regularisation) on the
degree-three polynomial features of (driver id, time). Inputs are centred and
scaled before the expansion: the fitted function space is the same as for the
raw monomials plus intercept, so least-squares predictions are unchanged, but
the normal equations stay well conditioned for large driver ids.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

from drivesense.functions.time import utc_date, utc_hour, utc_minute

TRAIN_SHARE_PER_10K = 7500
LAST_HOUR = 24


def training_rows(scores: DataFrame, time_feature: str = "minute") -> DataFrame:
    """Distinct score-log rows as training rows, keeping ``ts`` for the split.

    ``hour`` is the minute of the hour (0-59), the time feature the score model
    is trained on; ``score`` is the stored score rounded half up. With
    ``time_feature="hour"`` it is the hour of the day (0-23) instead.
    """
    time = {"minute": utc_minute, "hour": utc_hour}[time_feature]
    return scores.distinct().select(
        "driver_id", "ts",
        F.col("driver_id").cast("double").alias("d"),
        time(F.col("ts")).cast("double").alias("hour"),
        F.floor(F.col("score") + F.lit(0.5)).cast("double").alias("label"))


def training_set(scores: DataFrame) -> DataFrame:
    """Training rows: driver id, minute of the hour (named hour) and rounded score."""
    rows = training_rows(scores)
    return rows.select(F.col("d").alias("driver_id"), "hour", F.col("label").alias("score"))


def subset_column() -> F.Column:
    """'train' or 'test' from a hash of (driver_id, ts): stable across runs and layouts."""
    bucket = F.pmod(F.xxhash64("driver_id", "ts"), F.lit(10_000))
    return F.when(bucket < TRAIN_SHARE_PER_10K, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(scores: DataFrame) -> DataFrame:
    """Distinct score-log rows with their repeatable train/test subset."""
    return training_rows(scores).select("driver_id", "ts", subset_column().alias("subset"))


def cubic_features(scores: DataFrame) -> DataFrame:
    """Nine cubic features of (driver_id, minute) in expansion order, with the label."""
    rows = training_rows(scores)
    assembled = VectorAssembler(inputCols=["d", "hour"], outputCol="dh").transform(rows)
    expanded = PolynomialExpansion(degree=3, inputCol="dh", outputCol="f").transform(assembled)
    return expanded.select("driver_id", "ts", vector_to_array("f").alias("features"), "label")


def cubic_pipeline(label: str = "label") -> Pipeline:
    """Assemble (d, hour), centre and scale, expand to degree three, fit least squares."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=["d", "hour"], outputCol="dh"),
        StandardScaler(inputCol="dh", outputCol="dh_scaled", withMean=True, withStd=True),
        PolynomialExpansion(degree=3, inputCol="dh_scaled", outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                         regParam=0.0, elasticNetParam=0.0, fitIntercept=True),
    ])


def fit_and_save(train: DataFrame, model_path: str) -> PipelineModel:
    """Fit the cubic model and save it, overwriting an earlier one."""
    model = cubic_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    return model


def load_model(model_path: str) -> PipelineModel:
    """Load a saved score model."""
    return PipelineModel.load(model_path)


def regression_metrics(pairs: DataFrame, where: F.Column | None = None) -> DataFrame:
    """n, MSE, R squared and explained variance of (label, prediction) pairs, one pass.

    Only rows where ``where`` holds are measured. Explained variance is the mean
    of (prediction - mean label)^2, as an average, not a ratio.
    """
    keep = F.lit(True) if where is None else where
    p = F.when(keep, F.col("prediction"))
    y = F.when(keep, F.col("label"))
    a = pairs.agg(F.count_if(keep).alias("n"),
                  F.sum((p - y) * (p - y)).alias("sse"),
                  F.sum(y).alias("sy"), F.sum(y * y).alias("syy"),
                  F.sum(p).alias("sp"), F.sum(p * p).alias("spp"),
                  *([] if where is None else [F.count_if(~keep).alias("n_other")]))
    n = F.col("n").cast("double")
    mean_y = F.col("sy") / n
    sst = F.col("syy") - n * mean_y * mean_y
    return a.select(
        *([] if where is None else ["n_other"]),
        "n", (F.col("sse") / n).alias("mse"),
        (F.lit(1.0) - F.col("sse") / sst).alias("r2"),
        (F.col("spp") / n - F.lit(2.0) * mean_y * F.col("sp") / n + mean_y * mean_y)
        .alias("explained_variance"))


def stand_in_metrics(scores: DataFrame) -> DataFrame:
    """Metrics of fixed stand-in predictions (800 + time feature) on the training rows."""
    rows = training_set(scores)
    return regression_metrics(rows.select(F.col("score").alias("label"),
                                          (F.lit(800.0) + F.col("hour")).alias("prediction")))


def known_cubic_rows(scores: DataFrame) -> DataFrame:
    """Stand-in rows whose label lies exactly in the model's space.

    One row per distinct (driver_id, hour of day); d = driver_id mod 97 + 1.
    """
    pairs = scores.select("driver_id", utc_hour(F.col("ts")).alias("hour")).distinct()
    d = (F.pmod(F.col("driver_id"), F.lit(97)) + 1).cast("double")
    h = F.col("hour").cast("double")
    label = (F.lit(900.0) + d / 8.0 - h / 4.0 + d * h / 512.0 - h * h * h / 1024.0)
    return pairs.select("driver_id", "hour", d.alias("d"), label.alias("label"))


def model_fit(scores: DataFrame, model_path: str) -> DataFrame:
    """Fit on the known cubic, save, load back and predict every row."""
    rows = known_cubic_rows(scores).withColumn("hour_f", F.col("hour").cast("double"))
    train = rows.select("driver_id", "d", F.col("hour_f").alias("hour"), "label")
    fit_and_save(train, model_path)
    model = load_model(model_path)
    pred = model.transform(train)
    return pred.select("driver_id", F.col("hour").cast("int").alias("hour"), "label", "prediction")


def train_forecast_model(scores: DataFrame, model_path: str) -> DataFrame:
    """Training rows -> split -> fit and save -> holdout metrics (one row)."""
    rows = training_rows(scores).withColumn("subset", subset_column())
    train = rows.filter(F.col("subset") == "train")
    model = fit_and_save(train, model_path)
    m = regression_metrics(model.transform(rows).select("subset", "label", "prediction"),
                           where=F.col("subset") == "test")
    return m.select(F.col("n_other").alias("n_train"), F.col("n").alias("n_test"),
                    "mse", "r2", "explained_variance")


def forecast_backtest(scores: DataFrame, model_path: str, test_days: int = 7) -> DataFrame:
    """Train on the past by hour of day, predict the last days and compare with a plain average.

    The model is saved under ``model_path`` and loaded back. One row for the
    training rows and one for the rows of the last ``test_days`` UTC days; without
    earlier rows there is none.
    """
    rows = training_rows(scores, "hour").withColumn("day", utc_date(F.col("ts")))
    last = rows.agg(F.max("day")).first()[0]
    is_test = F.col("day") > F.date_sub(F.lit(last).cast("date"), test_days)
    rows = rows.withColumn("subset", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))
    train = rows.where("subset = 'train'")
    mean = train.agg(F.avg("label")).first()[0]
    if mean is None:
        return scores.sparkSession.createDataFrame([], "subset string, n_scores long, model_mse double, baseline_mse double")
    fit_and_save(train, model_path)
    squared = lambda value: F.avg((F.col("label") - value) * (F.col("label") - value))
    return (load_model(model_path).transform(rows).groupBy("subset")
            .agg(F.count(F.lit(1)).alias("n_scores"), squared(F.col("prediction")).alias("model_mse"),
                 squared(F.lit(mean)).alias("baseline_mse")))


def forecast_grid(scores: DataFrame) -> DataFrame:
    """Hours after each driver's last logged hour of day, through hour 24."""
    last = scores.groupBy("driver_id").agg(F.max(utc_hour(F.col("ts"))).alias("last"))
    return last.select("driver_id", F.explode(
        F.sequence(F.col("last") + 1, F.lit(LAST_HOUR))).alias("hour"))


def score_forecast(scores: DataFrame, model: PipelineModel) -> DataFrame:
    """Best logged score per hour as facts, then model predictions for later hours."""
    from drivesense.operators.reports import hourly_best_score

    facts = hourly_best_score(scores).select(
        "driver_id", "hour", F.col("best_score").alias("fact"),
        F.lit(None).cast("double").alias("prediction"))
    grid = forecast_grid(scores).select(
        "driver_id", "hour", F.col("driver_id").cast("double").alias("d"),
        F.col("hour").cast("double").alias("hour_f"))
    pred = model.transform(grid.withColumnRenamed("hour", "hour_i")
                           .withColumnRenamed("hour_f", "hour"))
    preds = pred.select("driver_id", F.col("hour_i").alias("hour"),
                        F.lit(None).cast("float").alias("fact"), "prediction")
    return facts.unionByName(preds)


def forecast_report(forecast: DataFrame) -> DataFrame:
    """Per driver, a JSON array of {hour, fact} then {hour, prediction} objects."""
    entries = forecast.select(
        "driver_id",
        F.struct(F.col("fact").isNull().alias("is_prediction"), F.col("hour").alias("hour"),
                 "fact", "prediction").alias("e"))
    grouped = entries.groupBy("driver_id").agg(F.array_sort(F.collect_list("e")).alias("es"))
    as_json = F.transform("es", lambda e: F.when(
        e["is_prediction"],
        F.to_json(F.struct(e["hour"].alias("hour"), e["prediction"].alias("prediction"))))
        .otherwise(F.to_json(F.struct(e["hour"].alias("hour"), e["fact"].alias("fact")))))
    return grouped.select("driver_id",
                          F.concat(F.lit("["), F.array_join(as_json, ","), F.lit("]")).alias("forecast"))
