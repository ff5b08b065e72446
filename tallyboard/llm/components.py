"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.storage import store
from tallyboard.operators.lookup import Lookup


def connected_components(edge_list: DataFrame, folder: str) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``.

    A component is identified by its smallest node, which is omitted from the output. The number
    of iterations is logarithmic in component size, and high-degree nodes are salted.

    Each iteration is written under ``folder``. Unlike checkpointing, this also resets the
    optimizer's size estimates, which would otherwise compound with every join.
    """
    endpoints = [
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("component"),
    ]
    edges = edge_list.select(*endpoints).filter(F.col("node") != F.col("component"))
    for iteration in count():
        edges = store(edges.distinct(), f"{folder}/{iteration}")
        min_neighbors = _min_component_lookup(edges, "component")
        relabeled = min_neighbors.join_hot_keys(edges, ["component"], "left")
        num_changed, num_edges = relabeled.agg(F.count("lowest"), F.count("*")).first()
        if not num_changed and num_edges == min_neighbors.count:
            break
        # Edges point from larger to smaller nodes. Large-star: redirect each edge to its target's
        # minimum neighbor. Small-star: connect each node and its smaller neighbors to their minimum.
        relabeled = relabeled.select(
            "node", F.coalesce("lowest", "component").alias("component")
        )
        edges_with_min = _min_component_lookup(relabeled, "node").join_hot_keys(
            relabeled, ["node"]
        )
        source_node = F.coalesce(F.nullif("component", "lowest"), "node")
        edges = edges_with_min.select(source_node, "lowest").toDF("node", "component")
    return edges


def _min_component_lookup(edges: DataFrame, join_key: str) -> Lookup:
    return Lookup(
        edges.groupBy("node").agg(F.min("component")).toDF(join_key, "lowest")
    )
