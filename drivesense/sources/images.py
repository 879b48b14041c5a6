"""Camera frames as image files in a folder (rather than a binary column).

Spark's ``binaryFile`` source lists and reads the files in parallel; each file
becomes one frame row with the columns the imaging jobs expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_image_files(spark: SparkSession, folder: str, pattern: str = "*.png",
                     camera_id: str | None = None) -> DataFrame:
    """Frames ``(image_id, camera_id, captured_at, png)`` from files under ``folder``.

    ``image_id`` is the file path and ``captured_at`` the file's modification time.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select(F.col("path").alias("image_id"),
                        F.lit(camera_id).cast("string").alias("camera_id"),
                        F.col("modificationTime").alias("captured_at"),
                        F.col("content").alias("png"))


def read_decoded_images(spark: SparkSession, folder: str, pattern: str = "*.png") -> DataFrame:
    """Frames decoded in the JVM by Spark's ``image`` source.

    Returns ``image_id`` (the file path), ``height``, ``width``, ``n_channels`` and
    ``pixels`` (row-major bytes, blue-green-red for colour). Files the source
    cannot decode keep a row with height -1, so they can be quarantined.
    """
    images = (spark.read.format("image").option("dropInvalid", False)
              .option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
              .load(folder))
    return images.select(F.col("image.origin").alias("image_id"),
                         F.col("image.height").alias("height"),
                         F.col("image.width").alias("width"),
                         F.col("image.nChannels").alias("n_channels"),
                         F.col("image.data").alias("pixels"))
