"""Cluster player ids that are linked by shared provider ids, for cleanup before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldhouse.operators.components import connected_components
from fieldhouse.operators.joins import lookup
from fieldhouse.session import materialize
from fieldhouse.shredding.documents import Section, parse_readable_documents

_IDS = Section({"id_espn": "bigint", "id_xmlbam": "bigint", "id_fangraphs": "string"})


def identity_clusters(player_feed: DataFrame) -> DataFrame:
    """Return each `id_espn` with its cluster id (the smallest member id) and cluster size.

    Players sharing a provider id are linked to the smallest `id_espn` among them instead of
    pairwise, so a placeholder id shared by millions produces only one edge per player.
    """
    provider_ids = (
        "concat('xmlbam ', id_xmlbam), concat('fangraphs ', nullif(id_fangraphs, ''))"
    )
    id_mappings = materialize(
        parse_readable_documents(player_feed, _IDS)
        .filter("id_espn IS NOT NULL")
        .selectExpr("id_espn", f"explode(array({provider_ids})) AS provider_id")
        .distinct()
    )
    shared_ids = (
        id_mappings.groupBy("provider_id")
        .agg(expr("min(id_espn) AS b"), expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    edges = (
        lookup(id_mappings, shared_ids, "provider_id")
        .selectExpr("id_espn AS a", "b")
        .filter("a <> b")
    )
    members = materialize(connected_components(edges).toDF("id_espn", "component"))
    clusters = members.groupBy("component").agg(
        expr("min(id_espn) AS cluster_id"), expr("count(*) AS cluster_size")
    )
    return (
        id_mappings.select("id_espn")
        .distinct()
        .join(lookup(members, clusters, "component"), "id_espn", "left")
        .selectExpr(
            "id_espn",
            "coalesce(cluster_id, id_espn) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )
