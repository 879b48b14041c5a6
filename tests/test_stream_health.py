"""The record of a file stream's batches, with a failure and a repeated batch."""

import threading
from functools import partial

import pytest

from drivesense.sources.sinks import overwrite_run, run_together
from drivesense.streaming.files import lines_of_file, read_landed_files, start_file_stream
from drivesense.streaming.health import batch_health, failed_batches, watched
from drivesense.streaming.scoring import ScoringStore
from tests import builders


def test_batches_are_recorded_once_and_failures_with_their_error(spark, scratch):
    store = ScoringStore(spark, f"{scratch}/out")
    files = spark.sql("SELECT * FROM VALUES ('a', timestamp'2024-01-01', 'x\n\ny\n'), ('b', timestamp'2024-01-02', 'z') "
                      "AS t(file_name, file_time, value)")

    def process(batch, batch_id):
        if batch_id == 1:
            raise ValueError("no space left")
        overwrite_run(batch.where("value = 'z'").select("file_name"), store.path("rejects"), "batch_id", batch_id)

    run = watched(process, store, lines_of_file())
    assert batch_health(store).count() == failed_batches(store).count() == 0
    run(files, 0)
    run(files, 0)
    run(files.where("file_name = 'a'"), 2)
    with pytest.raises(ValueError):
        run(files, 1)
    rows = batch_health(store).orderBy("batch_id").collect()
    assert [(r.batch_id, r.n_files, r.n_lines, r.n_rejected) for r in rows] == [(0, 2, 4, 1), (2, 1, 3, 0)]
    assert rows[0].oldest_file.day == 1 and rows[0].newest_file.day == 2 and all(r.duration_s > 0 for r in rows)
    assert [(r.batch_id, r.error) for r in failed_batches(store).collect()] == [(1, "ValueError: no space left")]


def test_file_names_are_relative_to_the_watched_folder(spark, scratch):
    spark.range(1).selectExpr("'1,2' AS value").coalesce(1).write.text(f"{scratch}/landing/day")
    query = read_landed_files(spark, f"{scratch}/landing").writeStream.format("memory").queryName("landed_names")
    query.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    names = [r.file_name for r in spark.table("landed_names").collect()]
    assert len(names) == 1 and names[0].startswith("day/part-")


def test_small_files_are_taken_in_together(spark, scratch):
    spark.range(12).selectExpr("'1,2' AS value").repartition(12).write.text(f"{scratch}/landing")
    store = ScoringStore(spark, f"{scratch}/out")
    start_file_stream(spark, f"{scratch}/landing", builders.drivers(spark, []), store.root, f"{scratch}/checkpoint", health=True).awaitTermination()
    assert [(r.n_lines, r.n_rejected) for r in batch_health(store).collect()] == [(12, 12)]


def test_lines_of_a_batch_are_parsed_once_and_kept(spark, scratch):
    spark.range(12).selectExpr("IF(id < 5, '1,2', '7,1.0,1.0,0.0,0.0,0.0,0.0') AS value").repartition(12).write.text(f"{scratch}/landing")
    store = ScoringStore(spark, f"{scratch}/out")
    start_file_stream(spark, f"{scratch}/landing", builders.drivers(spark, []), store.root, f"{scratch}/checkpoint").awaitTermination()
    lines = spark.read.parquet(store.path("steps", "lines"))
    assert {r.status: r["count"] for r in lines.groupBy("status").count().collect()} == {"accepted": 7, "rejected": 5}
    assert store.current("windows").groupBy().sum("n_readings").first()[0] == 7


def test_steps_run_side_by_side_and_pass_on_their_errors(spark):
    both, done = threading.Barrier(2, timeout=60), []

    def step(name, fails):
        both.wait()
        assert spark.range(3).count() == 3
        done.append(name)
        if fails:
            raise ValueError(name)

    with pytest.raises(ValueError, match="rejects"):
        run_together(spark, partial(step, "rejects", True), partial(step, "readings", False))
    assert sorted(done) == ["readings", "rejects"]
