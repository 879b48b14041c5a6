"""Plate jobs: OCR replies -> plate reports; frames -> plate boxes -> characters."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from drivesense.functions import plates as pf
from drivesense.functions.time import utc_date
from drivesense.operators import imaging
from drivesense.schemas import PLATE_REPORTS
from drivesense.sources.sinks import overwrite, read_or_empty


def ocr_text(replies: DataFrame) -> DataFrame:
    """One row per image id: the detected text of its (identical) replies."""
    return (replies.select("image_id", "response").dropDuplicates(["image_id"])
            .select("image_id", pf.ocr_text(F.col("response")).alias("text")))


def plate_text(texts: DataFrame) -> DataFrame:
    """The last plate-like line of each OCR text, or null."""
    return texts.select("image_id", pf.plate_text(F.col("text")).alias("plate_text"))


def plate_fields(plates: DataFrame) -> DataFrame:
    """State code, number and full registration of every detected plate."""
    v = pf.vehicle_num(F.col("plate_text"))
    return (plates.filter(F.col("plate_text").isNotNull())
            .select("image_id", pf.reg_state(v).alias("car_reg_state"),
                    pf.reg_num(v).alias("car_reg_num"), v.alias("vehicle_num")))


def plate_reports(replies: DataFrame) -> DataFrame:
    """OCR replies -> one report row per image id with a plate."""
    return plate_fields(plate_text(ocr_text(replies)))


def vehicle_sightings(replies: DataFrame) -> DataFrame:
    """Per vehicle: frames, days and first and last time seen, whatever style its plate was read in."""
    plates = (replies.select("image_id", "captured_at", "response").dropDuplicates(["image_id"])
              .select("captured_at", pf.plate_text(pf.ocr_text(F.col("response"))).alias("plate_text"))
              .where(F.col("plate_text").isNotNull()))
    vehicle = F.upper(F.regexp_replace(pf.vehicle_num(F.col("plate_text")), "[^A-Za-z0-9]", ""))
    return plates.groupBy(vehicle.alias("vehicle")).agg(
        F.count(F.lit(1)).alias("n_sightings"), F.countDistinct(utc_date(F.col("captured_at"))).alias("n_days"),
        F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"))


def append_new_reports(reports: DataFrame, table_path: str) -> DataFrame:
    """Append reports whose image id is not in the table yet; returns what was new.

    Reading the table and anti-joining by ``image_id`` makes a rerun on the
    same input append nothing.
    """
    spark = reports.sparkSession
    existing = read_or_empty(spark, table_path, PLATE_REPORTS).select("image_id")
    fresh = reports.join(existing, "image_id", "left_anti")
    fresh.write.mode("append").parquet(table_path)
    return fresh


def capture_plate_reports(replies: DataFrame, table_path: str) -> DataFrame:
    """Whole capture job; returns the table rows of this input's image ids."""
    reports = plate_reports(replies)
    append_new_reports(reports, table_path)
    table = replies.sparkSession.read.schema(PLATE_REPORTS).parquet(table_path)
    return table.join(reports.select("image_id"), "image_id", "left_semi")


def locate_plates(images: DataFrame, out_dir: str) -> DataFrame:
    """Frames -> quarantine, regions table, plate box table; returns plate rows.

    The regions and plate tables keep each sizeable region's packed mask crop,
    which character segmentation reads instead of the frames.
    """
    spark = images.sparkSession
    frames_path = f"{out_dir}/frames"
    overwrite(imaging.analyse_frames(images), frames_path)
    frames = spark.read.parquet(frames_path)
    overwrite(imaging.quarantined(frames), f"{out_dir}/quarantine")
    overwrite(imaging.regions(frames, with_crop=True), f"{out_dir}/regions")
    region_rows = spark.read.parquet(f"{out_dir}/regions")
    boxes = imaging.plate_boxes(imaging.plate_candidates(region_rows))
    located = (boxes.join(imaging.decoded(frames).select("image_id", "height", "width"), "image_id")
               .join(images.select("image_id", "camera_id", "captured_at"), "image_id"))
    overwrite(located, f"{out_dir}/plates")
    return spark.read.parquet(f"{out_dir}/plates").select(
        "image_id", "camera_id", "captured_at", "height", "width", "label",
        "min_row", "min_col", "max_row", "max_col")


def segment_plate_characters(images: DataFrame, out_dir: str) -> DataFrame:
    """Located plates -> character boxes and 20x20 glyphs, written as a table."""
    spark = images.sparkSession
    locate_plates(images, out_dir)
    chars = imaging.character_boxes(spark.read.parquet(f"{out_dir}/plates"))
    overwrite(chars, f"{out_dir}/characters")
    return spark.read.parquet(f"{out_dir}/characters").select(
        "image_id", "char_label", "position", "min_row", "min_col", "max_row", "max_col")
