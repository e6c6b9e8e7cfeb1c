"""Declared schemas of the raw tables.

Raw shards are always read with these schemas, never with inference, so a
malformed shard cannot silently change a column's type across runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LOCATION = _struct(("x", _D), ("y", _D), ("z", _D))

SCHEMAS: dict[str, T.StructType] = {
    "maps": _struct(
        ("map_code", _S),
        ("map_name", _S),
        ("extent_cm", _L),
        ("released", T.DateType()),
        ("in_rotation", _B),
    ),
    "damage_causers": _struct(
        ("causer_code", _S),
        ("causer_name", _S),
        ("category", _S),
        ("is_weapon", _B),
    ),
    "players": _struct(
        ("account_id", _S),
        ("player_name", _S),
        ("platform", _S),
        ("region", _S),
        ("created_at", _TS),
        ("banned_at", _TS),
        ("clan_tag", _S),
    ),
    "matches": _struct(
        ("match_id", _S),
        ("map_code", _S),
        ("game_mode", _S),
        ("team_size", _I),
        ("player_count", _I),
        ("platform", _S),
        ("region", _S),
        ("started_at", _TS),
        ("duration_s", _I),
        ("is_custom", _B),
        ("telemetry_url", _S),
    ),
    "match_players": _struct(
        ("match_id", _S),
        ("account_id", _S),
        ("player_name", _S),
        ("team_id", _I),
        ("placement", _I),
        ("kills", _I),
        ("assists", _I),
        ("dbnos", _I),
        ("headshot_kills", _I),
        ("damage_dealt", _D),
        ("walk_distance", _D),
        ("ride_distance", _D),
        ("swim_distance", _D),
        ("time_survived", _D),
        ("heals", _I),
        ("boosts", _I),
        ("revives", _I),
        ("longest_kill", _D),
    ),
    "kill_events": _struct(
        ("match_id", _S),
        ("event_ts", _TS),
        ("elapsed_s", _I),
        ("map_code", _S),
        ("causer_code", _S),
        ("damage_reason", _S),
        ("killer_account", _S),
        ("killer_name", _S),
        ("killer_placement", _I),
        ("killer_x", _D),
        ("killer_y", _D),
        ("victim_account", _S),
        ("victim_name", _S),
        ("victim_placement", _I),
        ("victim_x", _D),
        ("victim_y", _D),
        ("shard", _I),
    ),
    "telemetry": _struct(
        ("event_id", _L),
        ("match_id", _S),
        ("event_type", _S),
        ("event_ts", _TS),
        ("ingest_ts", _TS),
        ("account_id", _S),
        ("location", LOCATION),
        ("payload", _S),
        ("shard", _I),
    ),
    "events": _struct(
        ("event_id", _L),
        ("ts", T.TimestampNTZType()),
        ("user_id", _L),
        ("event_type", _S),
        ("value", _D),
        ("props", _S),
    ),
}

# Kill records as delivered files brought them: the file's name and arrival, then the record.
SCHEMAS["kill_deliveries"] = T.StructType(
    [T.StructField("file_name", _S), T.StructField("delivered_at", _TS)]
    + [f for f in SCHEMAS["kill_events"] if f.name != "shard"]
)

# Saved per-cell counts: the reusable result files of a heat run.
CELLS = _struct(("map_code", _S), ("cx", _I), ("cy", _I), ("n", _L))


def schema_of(name: str) -> T.StructType:
    """Declared schema of raw table ``name``."""
    try:
        return SCHEMAS[name]
    except KeyError:
        raise KeyError(f"no declared schema for table {name!r}") from None
