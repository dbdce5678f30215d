"""Connected components of a graph whose edges are (``node``, ``other``) pairs with ``other`` less than ``node``."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
    sort_array,
)

from phenorisk.llm.shuffles import checkpoint_and_release
from phenorisk.operators.skew import auto_salted_join


def build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges`` (one per column) to one edge from each non-root node to the smallest node in its component."""
    nodes, indices = np.unique(edges, return_inverse=True)
    left, right = indices.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest reachable node. Those root nodes get no row.

    Alternates small-star and large-star steps until every component is a star (Kiveris et al., 2014), which takes
    only a few iterations even for long chains. The parent join is salted so a large component cannot skew one task.
    """
    edges_df = edges_df.select("node", "other", lit(True).alias("moved"))
    while True:
        aggregations = sort_array(collect_set("other")).alias("smaller"), F.max(
            "moved"
        ).alias("moved")
        stars_df = checkpoint_and_release(edges_df.groupBy("node").agg(*aggregations))
        min_node = col("smaller")[0]
        if not stars_df.agg(F.max("moved")).first()[0]:
            return stars_df.select("node", min_node.alias("component"))

        # Link each node and its smaller neighbours to their minimum, then redirect those edges to the minimum's parent.
        nodes = explode(array_append(array_remove("smaller", min_node), col("node")))
        linked_df = stars_df.select(
            nodes.alias("node"),
            min_node.alias("other"),
            (size("smaller") > 1).alias("new"),
        )
        parents_df = stars_df.select(
            col("node").alias("other"), min_node.alias("parent")
        )
        has_changed = (col("new") | col("parent").isNotNull()).alias("moved")
        joined_df = auto_salted_join(linked_df, parents_df, "other", "node")
        edges_df = joined_df.select(
            "node", coalesce("parent", "other").alias("other"), has_changed
        )
