"""Linking GUIDs that stand for one person or device.

Two GUIDs are linked when rows of each share a non-null IP address and a
non-null user agent.  Clusters are the connected components of the links,
named by their smallest GUID string.

The links are never expanded into GUID pairs: an (ip, user agent) key shared
by a million GUIDs would give a trillion pairs.  Each key links its GUIDs to the
smallest of them, a minimum that is aggregated partially before the shuffle, and
``connected_components`` joins the stars in about log n rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfreq.functions.guid import guid_matches
from adfreq.operators.components import connected_components
from adfreq.operators.frequency import filter_high_frequency, frequency_histogram, user_frequency
from adfreq.plans.common import ad_views, valid_impressions

def guid_key_edges(log: DataFrame) -> DataFrame:
    """Distinct (guid, key_id) links, key_id a compact id per (ip, agent).

    Triples are de-duplicated first (partially, on the map side), so the
    join that swaps long (ip, agent) strings for ids sees each link once.
    """
    triples = (
        log.select("guid", "ip_address", "user_agent")
        .where(guid_matches("guid") & F.col("ip_address").isNotNull() & F.col("user_agent").isNotNull())
        .distinct()
        .checkpoint(eager=True)
    )
    keys = (
        triples.select("ip_address", "user_agent").distinct()
        .withColumn("key_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    return (
        triples.join(keys, ["ip_address", "user_agent"])
        .select("guid", "key_id").distinct()
        .checkpoint(eager=True)
    )


def identity_clusters(log: DataFrame) -> DataFrame:
    """One row per distinct valid GUID string with its cluster_id.

    Within a key every GUID is linked to the smallest one only.  GUIDs that
    share no key are their own clusters and are added at the end.
    """
    edges = guid_key_edges(log)
    smallest = edges.groupBy("key_id").agg(F.min("guid").alias("smallest"))
    links = edges.join(smallest, "key_id").select("guid", "smallest")
    linked = connected_components(links).select(F.col("node").alias("guid"), F.col("label").alias("cluster_id"))
    unlinked = (
        log.select("guid").where(guid_matches("guid")).distinct()
        .join(linked, "guid", "left_anti")
        .select("guid", F.col("guid").alias("cluster_id"))
    )
    return linked.unionByName(unlinked)


def user_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid GUID with the cluster of GUIDs linked to it by shared IP and user agent."""
    return identity_clusters(ad_views(spark, folder))


def cluster_report(log: DataFrame, clusters: DataFrame, threshold: int = 5) -> DataFrame:
    """Row-counting high-frequency report with clusters in place of GUIDs.

    Views are first counted per (ad, site, guid), so the join with the
    cluster labels runs on per-user counts, not on log rows.
    """
    per_user = user_frequency(valid_impressions(log))
    per_cluster = (
        per_user.join(clusters, "guid")
        .groupBy("ad_id", "site_id", "cluster_id")
        .agg(F.sum("frequency").alias("frequency"))
    )
    return (
        per_cluster.transform(filter_high_frequency, threshold)
        .transform(frequency_histogram, total_name="total_clusters")
    )


def cluster_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """The row-counting report with identity clusters in place of GUIDs."""
    log = ad_views(spark, folder)
    return cluster_report(log, identity_clusters(log))


# ---------------------------------------------------------------------------
# DuckDB statements of what the clusters compute: the transitive closure of
# the GUID links, each GUID named by the smallest GUID it reaches.

_VALID = (
    "regexp_full_match(guid, "
    "'[a-fA-F0-9]{8}-[a-fA-F0-9]{4}-[a-fA-F0-9]{4}-[a-fA-F0-9]{4}-[a-fA-F0-9]{12}')"
)

USER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT guid, ip_address, user_agent FROM ad_views
  WHERE {_VALID} AND ip_address IS NOT NULL AND user_agent IS NOT NULL),
p AS (SELECT DISTINCT a.guid AS g, b.guid AS h FROM e a JOIN e b USING (ip_address, user_agent)),
r(g, h) AS (SELECT g, h FROM p UNION SELECT r.g, p.h FROM r JOIN p ON r.h = p.g),
n AS (SELECT DISTINCT guid FROM ad_views WHERE {_VALID})
SELECT n.guid, coalesce(min(r.h), n.guid) AS cluster_id
FROM n LEFT JOIN r ON r.g = n.guid GROUP BY n.guid
"""

CLUSTER_FREQUENCY_REPORT_SQL = f"""
WITH c AS ({USER_IDENTITY_CLUSTERS_SQL}),
u AS (SELECT v.ad_id, v.site_id, c.cluster_id, count(*) AS frequency
      FROM ad_views v JOIN c ON c.guid = v.guid WHERE {_VALID.replace("guid", "v.guid")}
      GROUP BY v.ad_id, v.site_id, c.cluster_id)
SELECT ad_id, site_id, frequency, count(*) AS total_clusters FROM u WHERE frequency > 5
GROUP BY ad_id, site_id, frequency
"""
