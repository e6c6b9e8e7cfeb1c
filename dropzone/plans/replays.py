"""Documents for replay pages: all that happened in a match, nested in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.operators.lookup import attach_map
from dropzone.plans.common import distinct_rows, join_match_slices, load, ordinary
from dropzone.plans.match_play import replay_tracks
from dropzone.plans.telemetry import zone_states
from dropzone.session import new_output_dir
from dropzone.sources.results import read_results, write_results

INT, LONG, TEXT, NUMBER = T.IntegerType(), T.LongType(), T.StringType(), T.DoubleType()

# Parts of a document, with the fields of their elements in sorting order.
PARTS = {
    "players": {"team_id": INT, "account_id": TEXT, "player_name": TEXT, "placement": INT},
    "kills": {
        "elapsed_s": INT,
        "victim_account": TEXT,
        "victim_x": NUMBER,
        "victim_y": NUMBER,
        "killer_account": TEXT,
        "killer_x": NUMBER,
        "killer_y": NUMBER,
        "causer_code": TEXT,
    },
    "zones": {"elapsed_s": INT, "alive": INT, "zone_x": NUMBER, "zone_y": NUMBER, "zone_radius": NUMBER},
    "tracks": {"frame_s": LONG, "account_id": TEXT, "x": NUMBER, "y": NUMBER},
}


def _struct(fields: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


DOCUMENT = _struct(
    {"match_id": TEXT, "map_code": TEXT, "started_at": T.TimestampType()}
    | {name: T.ArrayType(_struct(fields)) for name, fields in PARTS.items()}
)


def match_replay_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One document per ordinary match with its roster, deaths, safe zones and player tracks, saved as result files.

    Every array is sorted by its elements' fields and empty where nothing is
    known. Custom lobbies, which may run for weeks, are left out before
    anything is gathered, so a document holds no more than one ordinary match.
    """
    matches = load(spark, root, "matches").where(ordinary()).select("match_id", "map_code", "started_at")
    ids = matches.select("match_id")
    rows = {
        "players": distinct_rows(load(spark, root, "match_players")).join(ids, "match_id"),
        "kills": distinct_rows(join_match_slices(load(spark, root, "kill_events"), ids, "victim_account")),
        "zones": zone_states(spark, root).join(ids, "match_id"),
        "tracks": replay_tracks(spark, root, matches.select("match_id", "started_at")),
    }
    documents = attach_map(matches, load(spark, root, "maps"), how="left")
    for name, part in rows.items():
        kind = DOCUMENT[name].dataType
        elements = F.sort_array(F.collect_list(F.struct(*kind.elementType.names)))
        documents = documents.join(part.groupBy("match_id").agg(elements.alias(name)), "match_id", "left")
        documents = documents.withColumn(name, F.coalesce(name, F.array().cast(kind)))
    out = out_dir or new_output_dir(spark, "match_replay_documents")
    write_results(documents.select(*DOCUMENT.names), out)
    return read_results(spark, out, DOCUMENT)


# Jobs of this module, each a function of (spark, data root).
JOBS = ("match_replay_documents",)
