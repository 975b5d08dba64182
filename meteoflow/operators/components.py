"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.workspace import ensure_checkpoint_dir


def _lowest(pairs: DataFrame) -> DataFrame:
    """Each `node` of (node, other) with the smallest of itself and its neighbours as `low`."""
    return pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The nodes of `edges` (a, b: of one orderable type) with the smallest node of their component.

    Returns (node, component), one row per node that has an edge; an edge from a node to itself
    counts, edges with a null end don't. Alternates two steps until nothing changes: every node
    links its larger neighbours, then its smaller ones, to the smallest node it knows. The number
    of rounds grows with the logarithm of the longest chain. Minima are combined before they are
    shuffled and joined back, so a node with many edges needs no task of its own.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null")
    links = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
             .distinct().checkpoint())
    state = None
    while True:
        both = links.union(links.select("other", "node"))
        links = (both.join(_lowest(both), "node").where("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        low = _lowest(links)
        links = (links.join(low, "node")
                 .select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
                 .where("node <> other").distinct().checkpoint())
        row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if row == state or not row[0]:
            break
        state = row
    return (nodes.distinct().join(links.withColumnRenamed("other", "component"), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
