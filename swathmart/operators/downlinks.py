"""Group observations connected by shared datatakes and downlink sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.functions.text import observation_id
from swathmart.operators.components import connected_components
from swathmart.operators.fact import session_links
from swathmart.operators.joins import salted_join
from swathmart.sources.scratch import materialize


def _node_id(prefix: str, column: str) -> Column:
    """Build a graph node id. The prefix prevents id collisions between entity types."""
    return F.concat(F.lit(prefix), column)


def find_downlink_groups(observations: DataFrame, links: DataFrame) -> DataFrame:
    """Return each observation id's reprocessing group, as its smallest member id and its size.

    Ids are linked transitively by a shared datatake or session. To avoid pairwise edges, each
    observation is anchored at its datatake and the graph connects only anchors and sessions, so a
    session of n observations adds at most n edges.
    """
    node_id = F.coalesce(_node_id("d", "datatake_id"), _node_id("o", "observation_id"))
    observation_nodes = observations.withColumn(
        "observation_id", observation_id()
    ).select("observation_id", node_id.alias("node"))
    anchors = observation_nodes.groupBy("observation_id").agg(
        F.min("node").alias("anchor")
    )
    anchors = materialize(anchors, "anchors")
    session_nodes = session_links(links).select(
        "observation_id", _node_id("s", "sess_id").alias("node")
    )
    nodes = observation_nodes.unionByName(session_nodes)
    edges = salted_join(nodes, anchors, ["observation_id"], spread_by=["node"])
    components = connected_components(edges.select("anchor", "node"))

    salt_columns = ["observation_id"]
    members = salted_join(
        anchors,
        components.toDF("anchor", "component"),
        ["anchor"],
        "left",
        spread_by=salt_columns,
    ).selectExpr("observation_id", "nvl(component, anchor) AS component")
    members = materialize(members, "group-members")
    groups = members.groupBy("component").agg(
        F.min("observation_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(members, groups, ["component"], spread_by=salt_columns).drop(
        "component"
    )
