"""Job catalogue for the command-line runner: name -> function of (spark, data root)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dropzone.plans import (
    activity,
    contests,
    graphs,
    heat_files,
    heat_maps,
    hotspots,
    keyed_tables,
    kills,
    landings,
    match_play,
    matches,
    models,
    nightly,
    players,
    quality,
    replays,
    routes,
    standin,
    telemetry,
    win_chances,
)

Job = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Job]:
    """Every batch job of the library by name."""
    out: dict[str, Job] = {}
    modules = (
        heat_maps, heat_files, hotspots, standin, kills, matches, match_play, landings, routes, contests, players, activity,
        telemetry, quality, keyed_tables, graphs, models, replays, nightly, win_chances,
    )
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            out[name] = getattr(module, name)
    return out
