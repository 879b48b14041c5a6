"""Incremental scoring of a readings stream with late data and replays.

Each micro-batch (``foreachBatch``):

1. quarantines invalid rows and lands the valid ones under
   ``landed/batch_id=<b>`` (dynamic partition overwrite, so a replayed batch
   rewrites instead of appending);
2. finds the drivers it touches and, per driver, the earliest UTC day of a
   touched window;
3. rescores only those drivers from that day on, starting from the counters
   and rating stored at the end of the previous day (``day_state``), so late
   readings also correct every later window of the driver;
4. writes windows, incident log, score log, alerts and day state for the
   rescored (driver, day) pairs under ``versions/<output>/day=<d>/batch_id=<b>``,
   and finally ``owner/day=<d>/batch_id=<b>``, which makes them current.

The current content of an output is, per (driver, day), the version of the
newest batch listed in ``owner``. Landed readings, versions and owners are
partitioned by day, and prior state is looked up in a recent range of days,
so work per batch follows the rescored driver-days and the lateness of the
data rather than the length of the history.
"""

from __future__ import annotations

from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from drivesense.config import COUNTER_COLUMNS, DEFAULT_CONFIG, FLAG_COLUMNS, ScoringConfig
from drivesense.functions.time import utc_date, window_start
from drivesense.operators import rating, scoring, windows
from drivesense.operators.scoring import score_column
from drivesense.schemas import SENSOR_READINGS
from drivesense.session import share_package
from drivesense.sources import readings as rd
from drivesense.sources.sinks import overwrite, overwrite_run, path_exists, run_together

OUTPUTS = ("windows", "incident_log", "score_log", "alerts", "day_state")
_STATE = [*COUNTER_COLUMNS, "total"]
RATING_UPDATE = "driver_id long, window_start timestamp, score double, old_rating float, new_rating float"


class ScoringStore:
    """Folder layout of one incremental scoring run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def _schema(self, name: str) -> str | T.StructType:
        """The declared columns of a day-partitioned table, so one without rows can be read."""
        if name == "owner":
            return "driver_id long, day date, batch_id int"
        output = name.removeprefix("versions/")
        if output == "day_state":
            state = ", ".join(f"{c} long" for c in _STATE)
            return f"driver_id long, {state}, average_rating float, rated boolean, day date, batch_id int"
        if output == "rating_updates":
            return f"{RATING_UPDATE}, day date, batch_id int"
        readings = self.spark.createDataFrame([], SENSOR_READINGS).select(*rd.READING_KEY)
        scored = scoring.scored_windows(windows.with_flags(windows.window_stats_from_readings(readings)))
        rows = {"windows": scored, "incident_log": _with_day(scoring.incident_rows(scored), "ts"),
                "score_log": _with_day(scoring.rash_scores(scored), "ts"),
                "alerts": _with_day(scoring.alert_messages(scored), "window_start")}[output]
        return rows.withColumn("batch_id", F.lit(0)).schema

    def read_days(self, name: str, lo=None, hi=None) -> DataFrame:
        """A day-partitioned table, pruned to ``lo <= day < hi`` when given; empty before its first row."""
        path, schema = self.path(*name.split("/")), self._schema(name)
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(path)
        if lo is not None:
            df = df.filter(F.col("day") >= F.lit(lo))
        if hi is not None:
            df = df.filter(F.col("day") < F.lit(hi))
        return df

    def owners(self, lo=None, hi=None, before_batch: int | None = None) -> DataFrame:
        """Newest batch per (driver_id, day), optionally for a range of days or as of an earlier batch."""
        known = self.read_days("owner", lo, hi)
        if before_batch is not None:
            known = known.where(F.col("batch_id") < before_batch)
        return (known.groupBy("driver_id", "day").agg(F.max("batch_id").alias("batch_id")))

    def current(self, output: str, lo=None, hi=None, before_batch: int | None = None) -> DataFrame:
        """The current rows of ``output``, optionally for days in [lo, hi) or as of an earlier batch."""
        # A row per driver and day takes many times its size on disk in memory, so it isn't copied to all tasks.
        owners = self.owners(lo, hi, before_batch).hint("shuffle_hash")
        versions = self.read_days(f"versions/{output}", lo, hi)
        return versions.join(owners, ["driver_id", "day", "batch_id"], "left_semi")

    def has_state(self) -> bool:
        """Whether an earlier batch stored state."""
        return self._exists(self.path("owner"))

    def first_days(self, before_batch: int) -> DataFrame | None:
        """Per driver, the earliest day with state, as recorded by earlier batches."""
        if not self._exists(self.path("first_days")):
            return None
        return (self.spark.read.schema("driver_id long, first_day date, batch_id int").parquet(self.path("first_days"))
                .filter(F.col("batch_id") < before_batch)
                .groupBy("driver_id").agg(F.min("first_day").alias("first_day")))

    def keep(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """``df`` as stored for this batch, so that the steps that use it don't compute it again.

        Unlike a cached frame it has as many partitions as its size needs, and so have the joins on it.
        """
        path = self.path("steps", name, f"batch_id={batch_id}")
        overwrite(df, path)
        return self.spark.read.schema(df.schema).parquet(path)


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` under ``day=<d>/batch_id=<b>``; a replay replaces the same folders."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(path))


def _latest_before(state: DataFrame, touched: DataFrame) -> DataFrame:
    before = state.join(touched, "driver_id").filter(F.col("day") < F.col("from_day"))
    return before.groupBy("driver_id").agg(
        *[F.max_by(c, "day").alias(c) for c in _STATE],
        F.max_by("average_rating", "day").alias("average_rating"),
        F.max_by("rated", "day").alias("rated"))


def _prior_state(store: ScoringStore, touched: DataFrame, batch_id: int, earliest, latest,
                 lookback_days: int) -> DataFrame | None:
    """Counters and rating at the end of each touched driver's last untouched day.

    Looks in the ``lookback_days`` before the touched days first (day-pruned
    reads). Only drivers that have state from before that range but none inside
    it -- drivers back after a long pause, or very late data -- fall back to a
    lookup over all earlier days.
    """
    import datetime

    lo = earliest - datetime.timedelta(days=lookback_days)
    if not store.has_state():
        return None
    recent_state = store.current("day_state", lo, latest)
    recent = _latest_before(recent_state, touched)
    firsts = store.first_days(batch_id)
    if firsts is None:
        return recent
    recent = store.keep(recent, "recent_state", batch_id)
    gap = store.keep(
        touched.join(recent.select("driver_id"), "driver_id", "left_anti")
        .join(firsts, "driver_id")
        .filter(F.col("first_day") < F.col("from_day"))
        .filter(F.col("first_day") < F.lit(lo))
        .select("driver_id", "from_day"), "returning_drivers", batch_id)
    if gap.isEmpty():
        return recent
    # Only when some driver needs it: the lookup over all older days.
    older_state = store.current("day_state", None, lo)
    older = _latest_before(older_state.join(gap.select("driver_id"), "driver_id", "left_semi"), gap)
    return store.keep(recent.unionByName(older), "prior_state", batch_id)


def _with_day(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn("day", utc_date(F.col(ts)))


LOOKBACK_DAYS = 7

#: No table is copied to all tasks for a join unless the code says so. Spark would go by the size of the
#: files, and a row per driver and day takes many times that in memory, on its way through Spark's driver.
BROADCAST_LIMIT = "-1"

#: Up to this many touched drivers are copied to all tasks, so that the raw readings need no shuffle to
#: find theirs. Every copy passes through Spark's driver, in each batch anew: about 50 bytes per driver.
COPIED_DRIVERS = 1_000_000

#: What opening a file counts for when files are dealt out to tasks. Landed files and the parts of
#: the store are small; with Spark's 4 MB a task gets 32 of them and writes a file for each of their days.
OPEN_COST = "64k"

#: How much older than the newest file a landing file may be and still be read.
#: Spark's own default of a week would drop files that land later than that. Unpacked
#: files can carry any date, often 1970 or 1980, so the limit lies beyond all of them.
MAX_FILE_AGE = "365000d"


def score_batch(batch: DataFrame, batch_id: int, store: ScoringStore, drivers: DataFrame,
                cfg: ScoringConfig = DEFAULT_CONFIG, dedupe: bool = True,
                key: list[str] | None = None, lookback_days: int = LOOKBACK_DAYS,
                rating_feed: bool = False) -> None:
    """Process one micro-batch of raw readings (see the module docstring).

    With ``rating_feed`` the batch also publishes how it changes the list of
    rating changes (see :mod:`drivesense.streaming.rating_feed`).
    """
    spark = batch.sparkSession
    share_package(spark)
    keep = key or []
    day_of = utc_date(window_start(F.col("event_time"), cfg.window_seconds))
    valid = rd.valid_rows(batch).select(*keep, *rd.READING_KEY).withColumn("day", day_of)
    # Landed readings are partitioned by day and batch: a replay rewrites its own
    # partitions, and later batches read only the days they rescore.
    run_together(spark,
                 partial(overwrite_run, rd.reading_quarantine(batch), store.path("quarantine"), "batch_id", batch_id),
                 partial(write_version, valid, store.path("landed"), batch_id))
    landed_schema = valid.withColumn("batch_id", F.lit(batch_id)).schema
    landed_now = (spark.read.schema(landed_schema).parquet(store.path("landed"))
                  .filter(F.col("batch_id") == batch_id))
    touched = store.keep(landed_now.groupBy("driver_id").agg(F.min("day").alias("from_day")), "touched", batch_id)
    earliest, latest, n_drivers = touched.agg(F.min("from_day"), F.max("from_day"), F.count("*")).first()
    if earliest is None:
        return
    landed = (spark.read.schema(landed_schema).parquet(store.path("landed"))
              .filter(F.col("day") >= F.lit(earliest)).drop("batch_id"))
    rows = (landed.join(F.broadcast(touched) if n_drivers <= COPIED_DRIVERS else touched, "driver_id")
            .filter(F.col("day") >= F.col("from_day"))
            .select(*rd.READING_KEY))
    prior = _prior_state(store, touched, batch_id, earliest, latest, lookback_days)
    stats = windows.window_stats_from_readings(rows, cfg, dedupe=dedupe)
    # Kept on the executors' disks, as the day totals and the windows themselves would each aggregate the readings anew.
    flagged = windows.with_flags(stats, cfg).persist(StorageLevel.DISK_ONLY)
    counters = prior.select("driver_id", *_STATE) if prior is not None else None
    scored = scoring.scored_windows(flagged, counters, cfg)
    try:
        write_version(scored, store.path("versions", "windows"), batch_id)
    finally:
        flagged.unpersist()
    scored = (spark.read.parquet(store.path("versions", "windows"))
              .filter((F.col("batch_id") == batch_id) & (F.col("day") >= F.lit(earliest)))
              .drop("batch_id"))

    def write_output(name: str, rows: DataFrame, ts: str) -> None:
        write_version(_with_day(rows, ts), store.path("versions", name), batch_id)

    def write_ratings() -> None:
        # ``drivers`` comes second, as a join follows the settings of its first table's session.
        start = touched.select("driver_id").join(rating.rating_start(drivers), "driver_id")
        if prior is not None:
            carried = prior.select("driver_id", F.col("average_rating").alias("carried"), "rated")
            start = start.join(carried, "driver_id", "left").select(
                "driver_id", F.when(F.col("rated"), F.col("carried"))
                              .otherwise(F.col("r0")).alias("r0"))
        start = store.keep(start, "start_ratings", batch_id)
        chain = store.keep(rating.day_chain(scored, start).select("driver_id", "day", "r_in", "r_out"), "day_ratings", batch_id)
        known = start.select("driver_id", F.col("r0").alias("r_start"), F.lit(True).alias("known"))
        day_end = scored.groupBy("driver_id", "day").agg(
            *[F.max_by(c, "window_start").alias(c) for c in _STATE])
        # Only drivers whose starting rating no score can change have no link in the chain.
        day_state = (day_end.join(chain.drop("r_in"), ["driver_id", "day"], "left")
                     .join(known, "driver_id", "left")
                     .select("driver_id", "day", *_STATE,
                             F.when(F.col("known"), F.coalesce("r_out", "r_start"))
                              .cast("float").alias("average_rating"),
                             F.coalesce(F.col("known"), F.lit(False)).alias("rated")))
        write_version(day_state, store.path("versions", "day_state"), batch_id)
        if rating_feed:
            from drivesense.streaming.rating_feed import publish_rating_changes

            publish_rating_changes(store, batch_id, rating.rating_changes(scored, start, chain), touched, earliest)

    def write_first_days() -> None:
        """Drivers whose earliest day with state moved earlier (or who are new)."""
        firsts = store.first_days(batch_id)
        moved = touched.select("driver_id", F.col("from_day").alias("first_day"))
        if firsts is not None:
            moved = (moved.join(firsts.withColumnRenamed("first_day", "known"), "driver_id", "left")
                     .filter(F.col("known").isNull() | (F.col("first_day") < F.col("known")))
                     .drop("known"))
        overwrite_run(moved, store.path("first_days"), "batch_id", batch_id)

    run_together(spark, write_ratings,
                 partial(write_output, "incident_log", scoring.incident_rows(scored), "ts"),
                 partial(write_output, "score_log", scoring.rash_scores(scored), "ts"),
                 partial(write_output, "alerts", scoring.alert_messages(scored, cfg), "window_start"),
                 write_first_days)
    # Written last: makes this batch's versions current.
    write_version(scored.select("driver_id", "day").distinct(), store.path("owner"), batch_id)


def fit_to_batches(own: SparkSession) -> None:
    """Settings for scoring batches; ``own`` is the stream's copy of the session, the caller's keeps its settings."""
    own.conf.set("spark.sql.autoBroadcastJoinThreshold", BROADCAST_LIMIT)
    own.conf.set("spark.sql.files.openCostInBytes", OPEN_COST)
    # A batch's windows are kept in as many partitions as their size needs.
    own.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")


def start_readings_stream(spark: SparkSession, source_dir: str, drivers: DataFrame,
                          out_dir: str, checkpoint_dir: str, schema,
                          max_files_per_trigger: int = 1, available_now: bool = True,
                          cfg: ScoringConfig = DEFAULT_CONFIG,
                          lookback_days: int = LOOKBACK_DAYS, rating_feed: bool = False) -> StreamingQuery:
    """Score a folder of landing Parquet reading files continuously.

    ``lookback_days`` is how far before the touched days prior state is looked
    up before falling back to the whole history; it changes cost, not results.
    """
    def score(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        fit_to_batches(own)
        score_batch(batch, batch_id, ScoringStore(own, out_dir), drivers, cfg,
                    lookback_days=lookback_days, rating_feed=rating_feed)

    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
              .parquet(source_dir))
    writer = stream.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 seconds")
    return writer.start()


SCORED_COLUMNS = ["driver_id", "window_start", *FLAG_COLUMNS, *COUNTER_COLUMNS, "total",
                  "score", "is_rash"]


def current_scored(store: ScoringStore) -> DataFrame:
    """The current scored windows of a scoring run."""
    return store.current("windows").select(*SCORED_COLUMNS)


def current_incidents(store: ScoringStore) -> DataFrame:
    """The current incident log of a scoring run."""
    return store.current("incident_log").select("driver_id", "incident_type", "ts")


def current_alerts(store: ScoringStore) -> DataFrame:
    """The current alert feed of a scoring run."""
    return store.current("alerts").select("driver_id", "window_start", "topic", "key", "lat",
                                          "lng", "score", "value")


def current_score_log(store: ScoringStore) -> DataFrame:
    """The current score log of a scoring run."""
    return store.current("score_log").select("driver_id", "score", "ts")


def current_driver_state(store: ScoringStore) -> DataFrame:
    """Latest counters and score per driver."""
    s = store.current("day_state")
    return s.groupBy("driver_id").agg(*[F.max_by(c, "day").alias(c) for c in _STATE]).withColumn(
        "score", score_column())


def current_ratings(store: ScoringStore, drivers: DataFrame) -> DataFrame:
    """The driver dimension with the stream's latest ratings."""
    s = store.current("day_state").filter("rated")
    latest = s.groupBy("driver_id").agg(F.max_by("average_rating", "day").alias("average_rating"))
    return rating.rating_snapshot(drivers, latest)
