"""Connected components of a graph given as a table of edges.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each iteration labels every node with its lowest-ranked neighbour and drops
the resulting self-loops, until no edges remain. With hashes as ranks, the graph shrinks by a
constant factor per iteration, regardless of path lengths or node degrees.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.operators.joins import can_have_hot_keys, join_with_salts, salt_counts
from swathmart.sources.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for each node that has an edge to another node.

    `edges` must have two columns of the same type. A component's id is an arbitrary member node.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges, edge_count = _deduplicate_edges(edges.toDF("a", "b"), scratch)
        label_history, rank_by_hash = [], False
        while edge_count:
            labels = _find_min_neighbours(
                edges, seed=len(label_history) if rank_by_hash else None
            )
            label_history.append(
                (
                    scratch.table(labels, "component-names"),
                    _compute_hub_salts(edges, edge_count),
                )
            )
            previous_edges, previous_count = edges, edge_count
            edges, edge_count = _deduplicate_edges(
                _relabel_edges(edges, *label_history[-1]), scratch
            )
            scratch.release(previous_edges)
            # Edges often point to a group's smallest node. Ranking by node id collapses these star
            # graphs in one iteration, so only switch to hashes once it stops halving the graph.
            rank_by_hash = rank_by_hash or 2 * edge_count > previous_count

        components = label_history.pop()[0] if label_history else edges
        while label_history:
            components = _propagate_components(components, *label_history.pop())
            # Spark replans a query after each stage and retains every plan version, so a single
            # query over all iterations would need memory quadratic in the number of iterations.
            if label_history:
                components = scratch.table(components, "components")
        return scratch.result(components.toDF("node", "component"), "components")


def _compute_hub_salts(edges: DataFrame, edge_count: int) -> Column | None:
    """Return `salt_counts` for `node`, skipping sampling if `edge_count` rules out hot keys."""
    if not can_have_hot_keys(edge_count):
        return None
    return salt_counts(
        edges.select(F.explode(F.array("a", "b")).alias("node")), ["node"]
    )


def _propagate_components(
    components: DataFrame, labels: DataFrame, salts: Column | None
) -> DataFrame:
    """Assign each node of one iteration to the component of its label in that iteration.

    A node can only become the label of its neighbours, so the iteration's salts can be reused.
    """
    members = labels.toDF("member", "node")
    label_components = components.toDF("node", "component")
    joined = join_with_salts(
        members, label_components, ["node"], "left", ["member"], salts
    )
    return joined.selectExpr("member AS node", "coalesce(component, node) AS component")


def _relabel_edges(
    edges: DataFrame, labels: DataFrame, salts: Column | None
) -> DataFrame:
    for endpoint in ("a", "b"):
        keyed_edges = edges.withColumn("node", F.col(endpoint))
        endpoint_labels = labels.toDF("node", f"new_{endpoint}")
        labelled = join_with_salts(
            keyed_edges, endpoint_labels, ["node"], "inner", ["a", "b"], salts
        )
        edges = labelled.drop("node")
    return edges.selectExpr("new_a AS a", "new_b AS b")


def _deduplicate_edges(edges: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Materialize the distinct edges, excluding self-loops, and return them with their count."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    distinct_edges = edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()
    table = scratch.table(distinct_edges, "edges")
    scratch.expect(edge_count := table.count())
    return table, edge_count


def _find_min_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    """Return each `node` with the lowest-ranked of itself and its neighbours as `name`.

    Nodes are ranked by hash if `seed` is given, and by node id otherwise.
    """
    rank_fn = F.isnull if seed is None else partial(F.xxhash64, F.lit(seed))
    ranked = (
        F.struct(rank_fn(endpoint).alias("rank"), F.col(endpoint).alias("name"))
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("low")
    )
    return candidates.groupBy("node").agg(F.min("low")["name"].alias("name"))
