"""Grids that place positions into cells.

A grid covers ``[x0, x1) x [y0, y1)`` with ``nx`` by ``ny`` equal cells. The
extent may be a literal or a column (each game map has its own size), so one
plan bins the points of every map at once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(v: float | str | Column) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(float(v))


@dataclass(frozen=True)
class Grid:
    """Rectangular grid of ``nx`` by ``ny`` cells over ``[x0, x1) x [y0, y1)``.

    Bounds are numbers or column names (for a per-row extent such as a
    map's side length).
    """

    x0: float | str = 0.0
    x1: float | str = 1.0
    y0: float | str = 0.0
    y1: float | str = 1.0
    nx: int = 64
    ny: int = 64

    def __post_init__(self) -> None:
        if self.nx <= 0 or self.ny <= 0:
            raise ValueError("a grid needs a positive number of cells on each axis")
        nums = [b for b in (self.x0, self.x1, self.y0, self.y1) if not isinstance(b, str)]
        if any(not math.isfinite(float(b)) for b in nums):
            raise ValueError("grid bounds must be finite")
        for lo, hi in ((self.x0, self.x1), (self.y0, self.y1)):
            if not isinstance(lo, str) and not isinstance(hi, str) and float(hi) <= float(lo):
                raise ValueError("grid upper bounds must exceed lower bounds")

    @classmethod
    def square(cls, extent: float | str, cells: int = 64) -> "Grid":
        """Square grid from (0, 0) to (extent, extent)."""
        return cls(0.0, extent, 0.0, extent, cells, cells)


def in_extent(x: str | Column, y: str | Column, grid: Grid) -> Column:
    """True when ``(x, y)`` is non-null, not NaN and inside the grid's extent."""
    xc, yc = _c(x), _c(y)
    return (
        xc.isNotNull()
        & yc.isNotNull()
        & ~F.isnan(xc)
        & ~F.isnan(yc)
        & (xc >= _c(grid.x0))
        & (xc < _c(grid.x1))
        & (yc >= _c(grid.y0))
        & (yc < _c(grid.y1))
    )


def _axis(v: Column, lo: Column, hi: Column, cells: int) -> Column:
    width = (hi - lo) / F.lit(float(cells))
    # floor before the cast (a cast truncates towards zero), then clamp: a
    # rounded quotient can reach ``cells`` for a value just below the bound.
    return F.least(F.floor((v - lo) / width), F.lit(cells - 1)).cast("int")


def cell_of(x: str | Column, y: str | Column, grid: Grid) -> tuple[Column, Column]:
    """Cell indices ``(cx, cy)`` of a point. Apply :func:`in_extent` first:
    an out-of-range or null coordinate has no meaningful cell."""
    return (
        _axis(_c(x), _c(grid.x0), _c(grid.x1), grid.nx),
        _axis(_c(y), _c(grid.y0), _c(grid.y1), grid.ny),
    )
