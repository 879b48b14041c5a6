"""Small input frames built by the tests."""

from __future__ import annotations

import datetime
import struct
import zlib

import numpy as np

from drivesense.schemas import DRIVERS, SENSOR_READINGS

EPOCH = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


def at(seconds: float) -> datetime.datetime:
    return EPOCH + datetime.timedelta(seconds=seconds)


def readings(spark, rows):
    """rows: (driver_id, second, lat, lng, acc_x, acc_y, pitch, roll)."""
    data = [(d, at(s), at(s + 1), lat, lng, ax, ay, p, r) for d, s, lat, lng, ax, ay, p, r in rows]
    return spark.createDataFrame(data, SENSOR_READINGS)


def drivers(spark, rows):
    return spark.createDataFrame(rows, DRIVERS)


def png_bytes(pixels: np.ndarray) -> bytes:
    """Encode an (H, W) or (H, W, 3) uint8 array as a PNG (filter 0 on every row)."""
    if pixels.ndim == 2:
        colour, rows = 0, pixels
    else:
        colour, rows = 2, pixels.reshape(pixels.shape[0], -1)
    h, w = pixels.shape[:2]
    raw = b"".join(b"\x00" + rows[y].tobytes() for y in range(h))

    def chunk(kind: bytes, body: bytes) -> bytes:
        return (struct.pack(">I", len(body)) + kind + body
                + struct.pack(">I", zlib.crc32(kind + body)))

    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))
