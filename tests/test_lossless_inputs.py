"""Inputs that must not be lost or misread: odd PNG encodings, broken JSON replies, late files, new drivers."""

import os
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivesense.functions import imaging
from drivesense.functions.plates import ocr_text
from drivesense.schemas import DRIVERS, SENSOR_READINGS
from drivesense.streaming import files as file_streams, scoring as stream
from tests.builders import readings


def _paeth(a, b, c):
    p = a + b - c
    return min((abs(p - a), 0, a), (abs(p - b), 1, b), (abs(p - c), 2, c))[2]


def _filtered(part, kinds):
    """Row-filter pixels one by one, as the PNG specification states it."""
    height, width, bpp = part.shape
    out = bytearray()
    for y in range(height):
        kind = kinds[y % len(kinds)]
        out.append(kind)
        for x in range(width):
            for k in range(bpp):
                a = int(part[y, x - 1, k]) if x else 0
                b = int(part[y - 1, x, k]) if y else 0
                c = int(part[y - 1, x - 1, k]) if x and y else 0
                guess = [0, a, b, (a + b) // 2, _paeth(a, b, c)][kind]
                out.append((int(part[y, x, k]) - guess) % 256)
    return bytes(out)


def _png(pixels, kinds, interlaced):
    height, width, bpp = pixels.shape
    passes = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)] if interlaced else [(0, 0, 1, 1)]
    data = b"".join(_filtered(part, kinds) for y, x, dy, dx in passes if (part := pixels[y::dy, x::dx]).size)

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", width, height, 8, 2 if bpp == 3 else 0, 0, 0, int(interlaced))
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(data)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("kinds", [[0], [1], [2], [3], [4], [4, 0, 3, 1, 2]])
@pytest.mark.parametrize("shape", [(9, 13, 3), (5, 1, 1), (1, 6, 1)])
def test_every_png_encoding_gives_its_pixels(shape, kinds, interlaced):
    pixels = np.random.default_rng(3).integers(0, 256, shape, dtype=np.uint8)
    assert np.array_equal(imaging.decode_png(_png(pixels, kinds, interlaced)), pixels)


def test_regions_equal_a_flood_fill():
    mask = np.random.default_rng(4).random((40, 50)) < 0.45
    seen, expected = np.zeros_like(mask), []
    for start in zip(*np.nonzero(mask)):
        if seen[start]:
            continue
        seen[start], todo, cells = True, [start], []
        while todo:
            y, x = todo.pop()
            cells.append((y, x))
            for v in range(max(0, y - 1), min(40, y + 2)):
                for u in range(max(0, x - 1), min(50, x + 2)):
                    if mask[v, u] and not seen[v, u]:
                        seen[v, u] = True
                        todo.append((v, u))
        ys, xs = zip(*cells)
        expected.append((len(expected) + 1, len(cells), min(ys), min(xs), max(ys) + 1, max(xs) + 1))
    assert imaging.components(mask) == expected


def test_only_whole_json_replies_give_text(spark):
    good = '{"responses":[{"fullTextAnnotation":{"text":"KA 01 1234"}}]}'
    replies = [good, f" {good}\n", good + " junk", good + "}", good + "]", good + "," + good, good + good, good[:-1], "", None]
    frame = spark.createDataFrame([(k, r) for k, r in enumerate(replies)], "k int, response string")
    got = [r[0] for r in frame.select("k", ocr_text(F.col("response")).alias("t")).orderBy("k").select("t").collect()]
    assert got == ["KA 01 1234"] * 2 + [None] * 8


def test_stream_state_survives_bad_batches_and_late_registration(spark, scratch):
    store = stream.ScoringStore(spark, f"{scratch}/store")
    nobody = spark.createDataFrame([], DRIVERS)
    bad = readings(spark, [(None, 0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0)])
    stream.score_batch(bad, 0, store, nobody)
    assert stream.current_alerts(store).count() == stream.current_incidents(store).count() == 0
    calm = [(7, k, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0) for k in (0, 5)]
    stream.score_batch(readings(spark, calm[:1]), 1, store, nobody)
    known = spark.createDataFrame([(7, "made up", None, 880.0)], DRIVERS)
    stream.score_batch(readings(spark, calm[1:]), 2, store, known)
    assert stream.current_ratings(store, known).first()["average_rating"] >= 880


def test_files_dated_1970_are_read_after_newer_ones(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for name, modified in (("new", 1_700_000_000), ("unpacked", 0)):
        path = os.path.join(landing, name)
        with open(path, "w", encoding="utf-8") as file:
            file.write(name)
        os.utime(path, (modified, modified))
        (file_streams.read_landed_files(spark, landing).writeStream.trigger(availableNow=True)
         .option("checkpointLocation", os.path.join(scratch, "checkpoint"))
         .start(os.path.join(scratch, "out"), format="parquet").awaitTermination())
    assert {r.value for r in spark.read.parquet(os.path.join(scratch, "out")).collect()} == {"new", "unpacked"}
