"""dropzone: Spark jobs that turn sharded battle-royale game logs into analytics.

The package reads raw match, roster, kill and telemetry shards as DataFrames,
validates and normalises them, and computes hotspot heat maps, image tiles,
player and match statistics, quality reports and streaming aggregates. Every
step is a Spark plan: the heavy work runs on executors, never on the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
