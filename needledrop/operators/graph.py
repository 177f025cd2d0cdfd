"""Connected components by alternating star contraction.

Each round points every node at the smallest node it can see and drops the rest
of the link, so a chain halves and a hub collapses at once: the number of rounds
grows with the logarithm of the longest path.  Only link tables move between
rounds; they are checkpointed, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """One contraction step over links (a, b) with a > b.

    With `larger_only`, every node hands its larger neighbours to the smallest
    node it sees; otherwise it hands over itself and its smaller neighbours.
    """
    if larger_only:
        seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = links
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = seen.join(least, "a")
    if larger_only:
        pairs = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        pairs = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b"))
        )
    return pairs.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that `links` names; component is the least node.

    `left` and `right` are columns of one ordered type.  Links may repeat, point
    either way or join a node to itself; links with a null end are left out.
    The session needs a checkpoint folder.
    """
    ends = links.select(F.col(left).alias("x"), F.col(right).alias("y")).dropna()
    ends = ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().checkpoint()
    current, state = ends.where("a != b"), None
    while True:
        current = _stars(_stars(current, larger_only=True), larger_only=False).checkpoint()
        # A forest of stars no longer changes: compare an order-free digest of the links.
        found = current.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if tuple(found) == state:
            break
        state = tuple(found)
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    alone = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(roots, "node", "left_anti")
    return roots.unionByName(alone.select("node", F.col("node").alias("component")))


def bipartite_components(edges: DataFrame, item: str, group: str) -> tuple[DataFrame, DataFrame]:
    """Label every item and group with the smallest item of its component.

    `edges` holds (item, group) pairs; returns (item, label) and (group, label).
    Within a group all items are linked to the smallest one, never to each other.
    """
    pairs = edges.select(F.col(item).alias("item"), F.col(group).alias("grp")).dropna().distinct().checkpoint()
    first = pairs.groupBy("grp").agg(F.min("item").alias("first_item"))
    labels = connected_components(pairs.join(first, "grp"), "item", "first_item")
    return (
        labels.select(F.col("node").alias(item), F.col("component").alias("label")),
        first.join(labels, F.col("first_item") == F.col("node")).select(F.col("grp").alias(group), F.col("component").alias("label")),
    )


def collaboration_components(artist_review_map: DataFrame) -> DataFrame:
    """Artists linked by being credited on the same review."""
    items, _ = bipartite_components(artist_review_map, "artist_id", "review_url")
    sizes = items.groupBy("label").agg(F.count("*").alias("component_size"))
    return items.join(sizes, "label").select(
        "artist_id", F.col("label").alias("component_id"), "component_size"
    )


def identity_clusters(artist_rows: DataFrame) -> DataFrame:
    """Artist ids tied together by shared names (aliases and id collisions)."""
    items, groups = bipartite_components(artist_rows, "artist_id", "name")
    ids = items.groupBy("label").agg(F.count("*").alias("cluster_ids"))
    names = groups.groupBy("label").agg(F.count("*").alias("cluster_names"))
    return items.join(ids, "label").join(names, "label", "left").select(
        "artist_id",
        F.col("label").alias("cluster_id"),
        "cluster_ids",
        F.coalesce(F.col("cluster_names"), F.lit(0)).cast("bigint").alias("cluster_names"),
    )
