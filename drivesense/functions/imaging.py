"""Per-image pixel helpers: PNG decoding, grey levels, Otsu threshold,
8-connected components and glyph resizing. Used inside ``mapInPandas`` tasks;
Spark distributes the images and does all filtering, ranking and joining.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Colour type -> channels, for the 8-bit types the camera writes (grey, RGB).
CHANNELS = {0: 1, 2: 3}
# Luma weights of the grey conversion (0-255 scale).
GREY_WEIGHTS = (0.2125, 0.7154, 0.0721)


#: First row and column and the steps of each pass: whole images, and the seven passes of interlaced ones.
INTERLACE_PASSES = {0: [(0, 0, 1, 1)], 1: [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)]}


class ImageError(ValueError):
    """Raised for bytes that are not a complete 8-bit grey or RGB PNG."""


def decode_png(data: bytes | None) -> np.ndarray:
    """Decode PNG bytes to an (H, W, C) uint8 array; C is 1 or 3."""
    if data is None:
        raise ImageError("null bytes")
    data = bytes(data)
    if not data.startswith(PNG_SIGNATURE):
        raise ImageError("not a PNG")
    pos, header, idat, ended = len(PNG_SIGNATURE), None, [], False
    while pos + 12 <= len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        crc_bytes = data[pos + 8 + length:pos + 12 + length]
        if len(body) != length or len(crc_bytes) != 4:
            raise ImageError("truncated chunk")
        if zlib.crc32(kind + body) != struct.unpack(">I", crc_bytes)[0]:
            raise ImageError("bad chunk checksum")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos += 12 + length
    if header is None or not ended or not idat:
        raise ImageError("truncated PNG")
    width, height, depth, colour, _, _, interlace = header
    if depth != 8 or colour not in CHANNELS:
        raise ImageError("not 8-bit grey or RGB")
    if interlace not in INTERLACE_PASSES:
        raise ImageError("unknown interlace method")
    channels = CHANNELS[colour]
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise ImageError("bad image data") from exc
    pixels = np.zeros((height, width, channels), dtype=np.uint8)
    at = 0
    for y0, x0, dy, dx in INTERLACE_PASSES[interlace]:
        part = pixels[y0::dy, x0::dx]
        n_rows, n_cols = part.shape[:2]
        if not n_rows or not n_cols:
            continue
        size = n_rows * (n_cols * channels + 1)
        if at + size > len(raw):
            raise ImageError("bad image size")
        rows = np.frombuffer(raw, dtype=np.uint8, count=size, offset=at).reshape(n_rows, -1)
        part[:] = _unfilter(rows, n_rows, n_cols, channels).reshape(part.shape)
        at += size
    if at != len(raw):
        raise ImageError("bad image size")
    return pixels


def _unfilter(rows: np.ndarray, height: int, width: int, bpp: int) -> np.ndarray:
    """Undo the row filters of a PNG.

    Pixels on one anti-diagonal depend only on earlier ones, so each diagonal is
    decoded at once; images whose rows need no left neighbour together with the
    upper one (filters 0 to 2) go row by row.
    """
    kinds, lines = rows[:, 0], rows[:, 1:].reshape(height, width, bpp)
    if kinds.max(initial=0) > 4:
        raise ImageError("bad filter type")
    out = np.zeros((height + 1, width + 1, bpp), dtype=np.int16)
    if kinds.max(initial=0) <= 2:
        for y, kind in enumerate(kinds.tolist()):
            line = lines[y].astype(np.int64)
            line = np.cumsum(line, axis=0) if kind == 1 else line + out[y, 1:] if kind == 2 else line
            out[y + 1, 1:] = line & 0xFF
        return out[1:, 1:].astype(np.uint8)
    for t in range(height + width - 1):
        y = np.arange(max(0, t - width + 1), min(height, t + 1))
        x = t - y
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        near_left, near_up, near_corner = np.abs(up - corner), np.abs(left - corner), np.abs(left + up - 2 * corner)
        paeth = np.where((near_left <= near_up) & (near_left <= near_corner), left,
                         np.where(near_up <= near_corner, up, corner))
        guess = np.choose(kinds[y, None], [np.zeros_like(left), left, up, (left + up) >> 1, paeth])
        out[y + 1, x + 1] = (lines[y, x] + guess) & 0xFF
    return out[1:, 1:].astype(np.uint8)


def grey_levels(pixels: np.ndarray) -> np.ndarray:
    """Grey value per pixel on the 0-255 scale."""
    if pixels.shape[2] == 1:
        return pixels[:, :, 0].astype(np.float64)
    p = pixels.astype(np.float64)
    r, g, b = GREY_WEIGHTS
    return r * p[:, :, 0] + g * p[:, :, 1] + b * p[:, :, 2]


def otsu_threshold(grey: np.ndarray, bins: int = 256) -> float:
    """Otsu (1979) on ``bins`` equal bins over [min, max]; centre of the best cut bin."""
    lo, hi = float(grey.min()), float(grey.max())
    if lo == hi:
        return lo
    counts, edges = np.histogram(grey.ravel(), bins=bins, range=(lo, hi))
    centres = (edges[:-1] + edges[1:]) / 2.0
    counts = counts.astype(np.float64)
    w0 = np.cumsum(counts)
    w1 = np.cumsum(counts[::-1])[::-1]
    m0 = np.cumsum(counts * centres) / w0
    m1 = (np.cumsum((counts * centres)[::-1]) / w1[::-1])[::-1]
    between = w0[:-1] * w1[1:] * (m0[:-1] - m1[1:]) ** 2
    return float(centres[int(np.argmax(between))])


def components(mask: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """8-connected components of a boolean mask.

    Returns ``(label, area, min_row, min_col, max_row, max_col)`` with labels
    from 1 in row-major order of each component's first pixel and half-open
    boxes. Works on horizontal runs, so cost follows the number of runs.
    """
    h, w = mask.shape
    if h == 0 or w == 0:
        return []
    padded = np.zeros((h, w + 2), dtype=np.int8)
    padded[:, 1:-1] = mask
    d = np.diff(padded, axis=1)
    sr, sc = np.nonzero(d == 1)
    er, ec = np.nonzero(d == -1)
    n = sr.size
    if n == 0:
        return []
    parent = list(range(n))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    row_start = np.searchsorted(sr, np.arange(h + 1))
    for y in range(1, h):
        a0, a1 = row_start[y - 1], row_start[y]
        b0, b1 = row_start[y], row_start[y + 1]
        i, j = a0, b0
        while i < a1 and j < b1:
            if sc[i] <= ec[j] and sc[j] <= ec[i]:
                ri, rj = find(i), find(j)
                if ri != rj:
                    parent[max(ri, rj)] = min(ri, rj)
            if ec[i] < ec[j]:
                i += 1
            else:
                j += 1
    roots = np.array([find(i) for i in range(n)])
    order = np.unique(roots)  # a root is its component's first run: row-major order
    which = np.searchsorted(order, roots)
    area = np.bincount(which, weights=ec - sc).astype(int)
    top, left = np.full(order.size, h), np.full(order.size, w)
    bottom, right = np.zeros(order.size, dtype=int), np.zeros(order.size, dtype=int)
    np.minimum.at(top, which, sr)
    np.minimum.at(left, which, sc)
    np.maximum.at(bottom, which, sr + 1)
    np.maximum.at(right, which, ec)
    boxes = zip(area.tolist(), top.tolist(), left.tolist(), bottom.tolist(), right.tolist())
    return [(label, *box) for label, box in enumerate(boxes, start=1)]


def resize_bilinear(img: np.ndarray, size: tuple[int, int] = (20, 20)) -> np.ndarray:
    """Bilinear resize with pixel-centre alignment (edge values clamped)."""
    h, w = img.shape
    oh, ow = size
    ys = np.clip((np.arange(oh) + 0.5) * h / oh - 0.5, 0, h - 1)
    xs = np.clip((np.arange(ow) + 0.5) * w / ow - 0.5, 0, w - 1)
    y0 = np.floor(ys).astype(int)
    x0 = np.floor(xs).astype(int)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    fy = (ys - y0)[:, None]
    fx = (xs - x0)[None, :]
    a = img[np.ix_(y0, x0)] * (1 - fx) + img[np.ix_(y0, x1)] * fx
    b = img[np.ix_(y1, x0)] * (1 - fx) + img[np.ix_(y1, x1)] * fx
    return a * (1 - fy) + b * fy
