"""Laws the jobs promise, checked over the sf0.01 and odd tables."""

import os

import pytest
from pyspark.sql import Window, functions as F

from drivesense import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_counter_laws(spark, folder):
    rc = jobs.running_counters(spark, folder)
    w = Window.partitionBy("driver_id").orderBy("window_start")
    step = rc.withColumn("prev", F.lag("total").over(w))
    bad = step.filter(
        (F.col("prev").isNull() & (F.col("total") != 1))
        | (F.col("prev").isNotNull() & (F.col("total") != F.col("prev") + 1))
        | (F.col("cnt_ha") + F.col("cnt_hd") > F.col("total"))
        | (F.col("cnt_slt") + F.col("cnt_srt") > F.col("total"))
        | (F.col("cnt_slc") > F.col("total")))
    assert bad.count() == 0


def test_penalty_and_score_laws(spark, folder):
    p = jobs.penalties(spark, folder)
    assert p.filter((F.col("acc_penalty") < 0) | (F.col("acc_penalty") > 100)
                    | (F.col("dec_penalty") < 0) | (F.col("dec_penalty") > 100)
                    | (F.col("turn_penalty") < 0) | (F.col("turn_penalty") > 200)
                    | (F.col("acc_penalty") + F.col("dec_penalty") > 100 + 1e-9)).count() == 0
    s = jobs.safety_score(spark, folder)
    assert s.filter((F.col("score") < 700 - 1e-9) | (F.col("score") > 1000)
                    | (F.col("is_rash") != (F.col("score") < 950))).count() == 0


def test_flag_exclusivity(spark, folder):
    f = jobs.window_flags(spark, folder)
    assert f.filter((F.col("is_ha") & F.col("is_hd")) | (F.col("is_slt") & F.col("is_srt"))).count() == 0


def test_mix_sums_to_100(spark, folder):
    mix = jobs.incident_mix(spark, folder).groupBy("driver_id").agg(F.sum("value").alias("s"))
    assert mix.filter(F.col("s") != 100).count() == 0
    shares = jobs.fleet_incident_mix(spark, folder).agg(F.sum("share_pct")).first()[0]
    assert abs(shares - 100) < 1e-9


def test_ingest_report_adds_up(spark, folder):
    r = jobs.ingest_file_report(spark, folder)
    assert r.filter(F.col("n_lines") != F.col("n_blank") + F.col("n_accepted")
                    + F.col("n_rejected")).count() == 0
