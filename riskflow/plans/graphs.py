"""Entity resolution over shared identifiers: incidents and company aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import dedup as D
from riskflow.operators.graph import connected_components
from riskflow.plans.context import IngestJob


def incident_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Valid records grouped into incidents through shared event ids or duplicate keys."""
    valid = D.with_duplicate_key(IngestJob.from_root(spark, root).valid)
    node = F.struct(F.col("run_id").alias("run_id"), F.col("seq").alias("seq"))
    by_id = valid.filter(F.col("event_id") != "").select(
        node.alias("node"), F.concat(F.lit("id:"), F.col("event_id")).alias("group"))
    by_key = valid.select(
        node.alias("node"),
        F.concat(F.lit("key:"), F.sha2(F.to_json(F.struct(*[F.col(k) for k in D.KEY])), 256)).alias("group"))
    roots = connected_components(by_id.unionByName(by_key))
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return roots.join(sizes, "root").select(
        F.col("node.run_id").alias("run_id"), F.col("node.seq").alias("seq"),
        F.col("root.run_id").alias("cluster_run_id"), F.col("root.seq").alias("cluster_seq"),
        "cluster_size",
    )


def company_alias_graph(spark: SparkSession, root: str) -> DataFrame:
    """Company name keys resolved to one entity when their records share event ids."""
    valid = IngestJob.from_root(spark, root).valid
    keys = valid.select(F.lower("company_name").alias("node")).distinct()
    linked = valid.filter(F.col("event_id") != "").select(
        F.lower("company_name").alias("node"), F.col("event_id").alias("group"))
    # Every key is a member of its own group too, so unlinked keys get a root.
    own = keys.select("node", F.concat(F.lit("self:"), F.col("node")).alias("group"))
    roots = connected_components(linked.select("node", F.concat(F.lit("id:"), F.col("group")).alias("group"))
                                 .unionByName(own))
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return roots.join(sizes, "root").select(F.col("node").alias("name_key"), "root", "component_size")
