"""Player graphs: standing passed along kills, and squads that queue together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.operators.graph import connected_components, pagerank
from dropzone.plans.common import distinct_rosters, distinct_rows, load



def kill_graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Edges victim -> killer weighted by kills, and every account seen on either side."""
    k = distinct_rows(load(spark, root, "kill_events")).where(
        F.col("killer_account").isNotNull() & (F.col("killer_account") != F.col("victim_account"))
    )
    edges = k.groupBy(F.col("victim_account").alias("src"), F.col("killer_account").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    nodes = k.select(F.col("killer_account").alias("id")).unionByName(k.select(F.col("victim_account").alias("id")))
    return edges, nodes.distinct()


def kill_graph_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of accounts on the kill graph: a kill passes standing from victim to killer."""
    edges, nodes = kill_graph(spark, root)
    return pagerank(edges, nodes).select(F.col("id").alias("account_id"), "score")


def squad_links(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of accounts that were team mates in at least two distinct matches.

    Pairs are formed only inside one team of one match, so their number is
    bounded by the team size the game mode allows.
    """
    r = distinct_rosters(load(spark, root, "match_players")).select("match_id", "team_id", "account_id")
    a, b = r.alias("a"), r.alias("b")
    pairs = a.join(
        b,
        (F.col("a.match_id") == F.col("b.match_id"))
        & (F.col("a.team_id") == F.col("b.team_id"))
        & (F.col("a.account_id") < F.col("b.account_id")),
    ).select(F.col("a.match_id").alias("match_id"), F.col("a.account_id").alias("src"), F.col("b.account_id").alias("dst"))
    links = pairs.groupBy("src", "dst").agg(F.countDistinct("match_id").alias("matches"))
    return links.where(F.col("matches") >= 2).select("src", "dst")


def squad_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that regularly play on one team: connected components of the links."""
    cc = connected_components(squad_links(spark, root))
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return cc.join(sizes, "component").select(
        F.col("id").alias("account_id"), F.col("component").alias("group_id"), "size"
    )


# Jobs of this module, each a function of (spark, data root).
JOBS = (
    "kill_graph_rank",
    "squad_groups",
)
