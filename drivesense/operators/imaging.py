"""Plate location and character segmentation over a table of camera frames.

Pixel work (decode, threshold, connected components) runs per image inside
``mapInPandas`` tasks and emits one row per region; candidate filtering, plate
selection, ordering and joins are DataFrame operations.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from drivesense.functions import imaging as im
from drivesense.session import share_package

_REGION = ("struct<label:int, area:int, min_row:int, min_col:int, max_row:int, max_col:int, "
           "crop:binary>")
# Regions at least this large carry their mask crop, packed to bits, so later
# steps never need the frame bytes again. Plate candidates need this area too.
CANDIDATE_MIN_AREA = 50
_FRAME_SCHEMA = (f"image_id string, ok boolean, reason string, height int, width int, "
                 f"n_channels int, threshold double, n_foreground bigint, regions array<{_REGION}>")
_CHAR = ("struct<char_label:int, min_row:int, min_col:int, max_row:int, max_col:int, "
         "glyph:array<double>>")
_CHAR_SCHEMA = f"image_id string, chars array<{_CHAR}>"


#: Images whose results a worker holds at once: as Python lists, one plate's glyphs take about 0.1 MB.
PIECE_ROWS = 64


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for start in range(0, len(pdf), PIECE_ROWS):
            yield pdf.iloc[start:start + PIECE_ROWS]


def _region(r: tuple, mask: np.ndarray, min_area: int) -> dict:
    label, area, r0, c0, r1, c1 = r
    crop = np.packbits(mask[r0:r1, c0:c1]).tobytes() if area >= min_area else None
    return {"label": label, "area": area, "min_row": r0, "min_col": c0, "max_row": r1,
            "max_col": c1, "crop": crop}


_FRAME_COLUMNS = ["image_id", "ok", "reason", "height", "width", "n_channels", "threshold",
                  "n_foreground", "regions"]


def _analyse(image_id, pixels: np.ndarray, with_regions: bool = True) -> tuple:
    grey = im.grey_levels(pixels)
    t = im.otsu_threshold(grey)
    mask = grey > t
    regions = ([_region(r, mask, CANDIDATE_MIN_AREA) for r in im.components(mask)]
               if with_regions else None)
    h, w, c = pixels.shape
    return (image_id, True, None, h, w, c, t, int(mask.sum()), regions)


def _rejected(image_id, reason: str) -> tuple:
    return (image_id, False, reason, None, None, None, None, None, None)


def _frames(batches: Iterator[pd.DataFrame], with_regions: bool = True) -> Iterator[pd.DataFrame]:
    for pdf in _pieces(batches):
        out = []
        for image_id, png in zip(pdf["image_id"], pdf["png"]):
            try:
                pixels = im.decode_png(png)
            except im.ImageError as exc:
                out.append(_rejected(image_id, str(exc)))
                continue
            out.append(_analyse(image_id, pixels, with_regions))
        yield pd.DataFrame(out, columns=_FRAME_COLUMNS)


def _frames_without_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _frames(batches, with_regions=False)


def _decoded_frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in _pieces(batches):
        out = []
        for row in pdf.itertuples(index=False):
            if row.height is None or row.height <= 0 or row.n_channels not in (1, 3):
                out.append(_rejected(row.image_id, "not a decodable grey or colour image"))
                continue
            pixels = np.frombuffer(row.pixels, dtype=np.uint8).reshape(
                row.height, row.width, row.n_channels)
            out.append(_analyse(row.image_id, pixels[:, :, ::-1]))  # stored blue-green-red
        yield pd.DataFrame(out, columns=_FRAME_COLUMNS)


def analyse_frames(images: DataFrame, with_regions: bool = True) -> DataFrame:
    """One row per frame: decode status, size, Otsu threshold, foreground and regions.

    ``with_regions=False`` skips the connected-component labelling for jobs that
    only need sizes and thresholds.
    """
    share_package(images.sparkSession)
    fn = _frames if with_regions else _frames_without_regions
    return images.select("image_id", "png").mapInPandas(fn, _FRAME_SCHEMA)


def analyse_decoded_frames(decoded_images: DataFrame) -> DataFrame:
    """As :func:`analyse_frames`, for frames Spark's image source already decoded."""
    share_package(decoded_images.sparkSession)
    return (decoded_images.select("image_id", "height", "width", "n_channels", "pixels")
            .mapInPandas(_decoded_frames, _FRAME_SCHEMA))


def decoded(frames: DataFrame) -> DataFrame:
    """Frames that decoded, with their size and channel count."""
    return frames.filter("ok").select("image_id", "height", "width", "n_channels")


def quarantined(frames: DataFrame) -> DataFrame:
    """Frames that could not be decoded, with the reason."""
    return frames.filter(~F.col("ok")).select("image_id", "reason")


def masks(frames: DataFrame) -> DataFrame:
    """Per decoded frame: Otsu threshold and number of foreground pixels."""
    return frames.filter("ok").select("image_id", "threshold", "n_foreground")


def regions(frames: DataFrame, with_crop: bool = False) -> DataFrame:
    """One row per connected region; ``with_crop`` keeps the packed mask crop."""
    cols = ["image_id", "r.label", "height", "width", "r.area", "r.min_row", "r.min_col",
            "r.max_row", "r.max_col"] + (["r.crop"] if with_crop else [])
    return (frames.filter("ok")
            .select("image_id", "height", "width", F.explode("regions").alias("r"))
            .select(*cols))


def plate_candidates(region_rows: DataFrame, min_area: int = CANDIDATE_MIN_AREA) -> DataFrame:
    """Regions shaped like a plate, relative to the image height H and width W."""
    h = (F.col("max_row") - F.col("min_row")).cast("double")
    w = (F.col("max_col") - F.col("min_col")).cast("double")
    big_h, big_w = F.col("height").cast("double"), F.col("width").cast("double")
    keep = ((F.col("area") >= min_area)
            & (h >= F.lit(0.10) * big_h) & (h <= F.lit(0.5) * big_h)
            & (w >= F.lit(0.15) * big_w) & (w <= F.lit(0.73) * big_w)
            & (w > h))
    return region_rows.filter(keep)


def plate_boxes(candidates: DataFrame) -> DataFrame:
    """Per image, the candidate of least height; ties go to the smallest label."""
    fields = ["label", "min_row", "min_col", "max_row", "max_col"]
    fields += ["crop"] if "crop" in candidates.columns else []
    rank = F.struct((F.col("max_row") - F.col("min_row")).alias("h"), F.col("label"))
    return (candidates.groupBy("image_id").agg(F.min_by(F.struct(*fields), rank).alias("b"))
            .select("image_id", *[f"b.{f}" for f in fields]))


def _characters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in _pieces(batches):
        out = []
        for row in pdf.itertuples(index=False):
            ph, pw = row.max_row - row.min_row, row.max_col - row.min_col
            bits = np.unpackbits(np.frombuffer(row.crop, dtype=np.uint8), count=ph * pw)
            crop = ~bits.astype(bool).reshape(ph, pw)
            chars = []
            for label, _, r0, c0, r1, c1 in im.components(crop):
                h, w = r1 - r0, c1 - c0
                if 0.35 * ph < h < 0.60 * ph and 0.05 * pw < w < 0.15 * pw:
                    glyph = im.resize_bilinear(crop[r0:r1, c0:c1].astype(np.float64))
                    chars.append({"char_label": label, "min_row": r0, "min_col": c0,
                                  "max_row": r1, "max_col": c1,
                                  "glyph": glyph.ravel().tolist()})
            out.append((row.image_id, chars))
        yield pd.DataFrame(out, columns=["image_id", "chars"])


def character_boxes(boxes: DataFrame) -> DataFrame:
    """Character marks inside each chosen plate, numbered left to right, with glyphs.

    ``boxes`` come from :func:`plate_boxes` over regions kept ``with_crop``;
    the inverted plate crop is segmented in the task, so frame bytes are never
    joined or shuffled.
    """
    share_package(boxes.sparkSession)
    chars = (boxes.select("image_id", "min_row", "min_col", "max_row", "max_col", "crop")
             .mapInPandas(_characters, _CHAR_SCHEMA)
             .select("image_id", F.explode("chars").alias("c"))
             .select("image_id", "c.*"))
    order = Window.partitionBy("image_id").orderBy("min_col", "char_label")  # one plate's marks
    return chars.withColumn("position", F.row_number().over(order)).select(
        "image_id", "char_label", "position", "min_row", "min_col", "max_row", "max_col", "glyph")


def camera_plate_yield(images: DataFrame, frames: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per camera: frames captured, frames decoded and frames with a located plate."""
    per_frame = (images.select("image_id", "camera_id")
                 .join(frames.select("image_id", "ok"), "image_id", "left")
                 .join(boxes.select("image_id", F.lit(True).alias("has_plate")), "image_id", "left"))
    return per_frame.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count_if(F.coalesce(F.col("ok"), F.lit(False))).alias("n_decoded"),
        F.count_if(F.coalesce(F.col("has_plate"), F.lit(False))).alias("n_with_plate"))
