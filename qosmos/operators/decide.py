"""Placement decisions: worker sites, running services, the site rule and the next site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qosmos.operators import sequence as seq
from qosmos.operators.aggregate import cluster_latency, string_rank
from qosmos.schema import CLUSTER, DEFAULT_APP, WORKER_PREFIX

# Site-rule thresholds on latency in seconds: an edge site gives up its app above the
# edge limit; a cloud site gives it up below the cloud limit (the app is better at the edge).
EDGE_MAX_LATENCY = 0.2
CLOUD_MIN_LATENCY = 0.045
# Reactive rule on the worst cluster's mean latency (100 ms).
SLA_LATENCY = 0.1
# Node recommendation threshold on node QoS.
NODE_QOS_THRESHOLD = 25.0


def worker_sites(sites: DataFrame) -> DataFrame:
    """Sites whose description starts with 'Worker cluster' (case-sensitive)."""
    return sites.filter(F.col("description").startswith(WORKER_PREFIX))


def running_services(sites: DataFrame, services: DataFrame, app: str = DEFAULT_APP) -> DataFrame:
    """Per worker site, the earliest deployed service named exactly '{app} - {display_name}'."""
    ws = worker_sites(sites).select("site_id", "display_name")
    named = services.join(ws, "site_id").filter(
        F.col("name") == F.concat(F.lit(f"{app} - "), F.col("display_name"))
    )
    return named.groupBy("site_id").agg(
        F.min(F.struct("deployed_at", "service_id"))["service_id"].alias("service_id")
    )


def migrate_flag(site_type, qos):
    """True when an edge site's latency is above its limit or a cloud site's is below its limit."""
    return (
        F.when(site_type == "edge", qos > F.lit(EDGE_MAX_LATENCY))
        .when(site_type == "cloud", qos < F.lit(CLOUD_MIN_LATENCY))
        .otherwise(F.lit(False))
    )


def migration_plan(sites: DataFrame, block_positions: int = 1024) -> DataFrame:
    """For every worker site, the next worker site by position, the last wrapping to the first."""
    ws = worker_sites(sites).select("site_id", "display_name", F.col("position"))
    d = seq.scan(ws, [], [F.col("position").asc()], F.floor(F.col("position") / block_positions),
                 lead=["site_id", "display_name"])
    first = ws.groupBy().agg(F.min(F.struct("position", "site_id", "display_name")).alias("_f"))
    d = d.crossJoin(F.broadcast(first))  # one row
    return d.select(
        "site_id",
        "position",
        F.when(F.col("_next_exists"), F.col("_next_site_id")).otherwise(F.col("_f")["site_id"]).alias("next_site_id"),
        F.when(F.col("_next_exists"), F.col("_next_display_name"))
        .otherwise(F.col("_f")["display_name"])
        .alias("next_display_name"),
    )


def attach_placements(qos: DataFrame, sites: DataFrame, services: DataFrame, app: str = DEFAULT_APP) -> DataFrame:
    """Keeps clusters that are a worker site running the app; adds site fields and service id."""
    ws = worker_sites(sites).select(
        F.col("site_id").alias(CLUSTER), "display_name", "site_type", "position"
    )
    svc = running_services(sites, services, app).withColumnRenamed("site_id", CLUSTER)
    return qos.join(ws, CLUSTER).join(svc, CLUSTER)


def join_placements(telemetry: DataFrame, sites: DataFrame, services: DataFrame, app: str = DEFAULT_APP) -> DataFrame:
    qos = cluster_latency(telemetry, "avg")
    out = attach_placements(qos, sites, services, app)
    return out.select(CLUSTER, "display_name", "site_type", "position", "service_id", "qos")


def migration_rule(qos: DataFrame, sites: DataFrame) -> DataFrame:
    """Per cluster: its site type (NULL without a site) and whether the app should leave."""
    types = sites.select(F.col("site_id").alias(CLUSTER), "site_type")
    d = qos.join(types, CLUSTER, "left")
    return d.select(CLUSTER, "site_type", "qos", migrate_flag(F.col("site_type"), F.col("qos")).alias("migrate"))


def decide(qos: DataFrame, sites: DataFrame, services: DataFrame, app: str = DEFAULT_APP) -> DataFrame:
    """Decision per placed cluster: migrate flag and destination (next worker site)."""
    placed = attach_placements(qos, sites, services, app)
    plan = migration_plan(sites).select(F.col("site_id").alias(CLUSTER), "next_site_id")
    d = placed.join(plan, CLUSTER, "left")
    mig = migrate_flag(F.col("site_type"), F.col("qos"))
    return d.select(
        *[c for c in qos.columns if c not in ("qos",)],
        "display_name",
        "site_type",
        "qos",
        mig.alias("migrate"),
        F.when(mig, F.col("next_site_id")).alias("destination_site_id"),
    )


def worst_cluster(qos: DataFrame) -> DataFrame:
    """The cluster with the greatest positive qos, ties to the smallest rank; else a default row."""
    ranked = string_rank(qos, CLUSTER)
    best = ranked.filter(F.col("qos") > 0).groupBy().agg(
        F.max(F.struct(F.col("qos"), (-F.col("idx")).alias("neg_idx"), F.col(CLUSTER))).alias("_b")
    )
    return best.select(
        F.coalesce(F.col("_b")[CLUSTER], F.lit("None")).alias(CLUSTER),
        F.coalesce(F.col("_b")["qos"], F.lit(0.0)).alias("qos"),
        F.coalesce(-F.col("_b")["neg_idx"], F.lit(-1)).cast("int").alias("idx"),
    )


def sla_breach(worst: DataFrame, limit: float = SLA_LATENCY) -> DataFrame:
    verdict = F.when(F.col("qos") > limit, "migrate").when(F.col("qos") < 0, "no_data").otherwise("stay")
    return worst.select(CLUSTER, "qos", verdict.alias("verdict"))


def reactive_decision(telemetry: DataFrame, sites: DataFrame, services: DataFrame, agg: str = "avg",
                      app: str = DEFAULT_APP) -> DataFrame:
    """Observed latency per cluster, matched to site and service, judged by the site rule."""
    return decide(cluster_latency(telemetry, agg), sites, services, app)
