"""Image tiles: dense pixel arrays and palette PNGs from sparse heat cells.

Rasterising is a grouped aggregation: each tile collects at most
``size * size`` (cell index, level) pairs, so no group grows with the data.
PNG encoding is the one step with no Spark built-in; it runs as an
Arrow-batched pandas UDF on the executors, using only ``zlib`` and
``struct``.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_TILE = 1024


def rasterize_tiles(heat: DataFrame, keys: Sequence[str] = ("map_code",), size: int = 16) -> DataFrame:
    """Turn ``(*keys, cx, cy, level)`` cells into ``(*keys, tx, ty, pixels)`` tiles.

    ``tx = cx div size``, ``ty = cy div size``; pixel ``(cy % size) * size +
    cx % size`` holds the cell's level, 0 where the cell is empty or beyond
    the grid. Only tiles holding an occupied cell appear.
    """
    if not 0 < size <= MAX_TILE:
        raise ValueError(f"tile size must be in 1..{MAX_TILE}")
    s = F.lit(size)
    per_cell = heat.select(
        *keys,
        F.floor(F.col("cx") / s).cast("int").alias("tx"),
        F.floor(F.col("cy") / s).cast("int").alias("ty"),
        F.struct(
            (F.pmod("cy", s) * s + F.pmod("cx", s)).cast("int").alias("i"),
            F.col("level").cast("int").alias("level"),
        ).alias("px"),
    )
    tiles = per_cell.groupBy(*keys, "tx", "ty").agg(F.sort_array(F.collect_list("px")).alias("px"))
    # one pass over the occupied cells in order: the zeros before each, then its level
    px, zero = F.col("px"), F.lit(0)

    def run(k: Column) -> Column:
        before = F.when(k > 0, F.get(px, k - 1)["i"]).otherwise(F.lit(-1))
        return F.array_append(F.array_repeat(zero, F.get(px, k)["i"] - before - 1), F.get(px, k)["level"])

    runs = F.transform(F.sequence(zero, F.size(px) - 1), run)
    rest = F.array_repeat(zero, F.lit(size * size - 1) - F.get(px, F.size(px) - 1)["i"])
    pixels = F.concat(F.flatten(runs), rest)
    return tiles.select(*keys, "tx", "ty", pixels.alias("pixels"))


def heat_palette() -> bytes:
    """256 RGB entries: index 0 unused (transparent), then dark red to yellow to white."""
    out = bytearray()
    for i in range(256):
        t = i / 255.0
        r = min(255, int(3 * 255 * t))
        g = min(255, max(0, int(3 * 255 * t - 255)))
        b = min(255, max(0, int(3 * 255 * t - 510)))
        out += bytes((r, g, b))
    return bytes(out)


def decode_png(data: bytes) -> tuple[int, int, list[int]]:
    """Width, height and palette indices of a PNG written by :func:`render_tiles`."""
    pos, idat, width, height = 8, b"", 0, 0
    while pos < len(data):
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        kind, body = data[pos + 4 : pos + 8], data[pos + 8 : pos + 8 + length]
        if kind == b"IHDR":
            width, height = struct.unpack(">II", body[:8])
        elif kind == b"IDAT":
            idat += body
        pos += 12 + length
    raw = zlib.decompress(idat)
    out: list[int] = []
    for row in range(height):
        start = row * (width + 1)
        if raw[start] != 0:
            raise ValueError("only unfiltered rows are supported")
        out.extend(raw[start + 1 : start + 1 + width])
    return width, height, out


def pack_pixels(raster: DataFrame) -> DataFrame:
    """Turn each tile's ``pixels`` from an array of levels into one byte per pixel."""

    @F.pandas_udf(T.BinaryType())
    def to_bytes(pixels: pd.Series) -> pd.Series:
        return pixels.map(lambda levels: levels.astype("uint8").tobytes())

    return raster.withColumn("pixels", to_bytes(F.col("pixels")))


def render_tiles(raster: DataFrame, size: int = 16) -> DataFrame:
    """Add a ``png`` column encoding each tile's ``pixels`` (runs on the executors).

    The encoder is built inside this function, so the code shipped to the
    Python workers needs only the standard library and pandas, not this
    package.
    """
    palette, trns = heat_palette(), bytes([0] + [255] * 255)

    def chunk(kind: bytes, data: bytes) -> bytes:
        crc = zlib.crc32(kind + data) & 0xFFFFFFFF
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", crc)

    def encode(pixels) -> bytes:
        levels = pixels if isinstance(pixels, bytes) else pixels.astype("uint8").tobytes()
        raw = b"".join(b"\0" + levels[i : i + size] for i in range(0, size * size, size))
        return b"".join(
            (
                b"\x89PNG\r\n\x1a\n",
                chunk(b"IHDR", struct.pack(">IIBBBBB", size, size, 8, 3, 0, 0, 0)),
                chunk(b"PLTE", palette),
                chunk(b"tRNS", trns),
                chunk(b"IDAT", zlib.compress(raw, 6)),
                chunk(b"IEND", b""),
            )
        )

    @F.pandas_udf(T.BinaryType())
    def to_png(pixels: pd.Series) -> pd.Series:
        return pixels.map(encode)

    return raster.withColumn("png", to_png(F.col("pixels")))
