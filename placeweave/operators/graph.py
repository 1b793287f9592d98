"""Iterative graph algorithms over edge DataFrames.

Each round is a few joins and aggregations; the rounds run until nothing
changes, which the driver learns from a count observed while the round's
result is written, so a round is a single job.  The state
carried between rounds is saved as a table in the shared checkpoint folder,
so the lineage stays short and a lost executor costs at most one round.

Hot vertices (one vertex touching a third of all edges) meet a single-row
label on the other side of each join, which adaptive execution splits as a
skewed partition; every aggregation is partially computed on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.session import save_table, save_table_observed


def _save(df: DataFrame) -> DataFrame:
    return save_table(df, "graph-round")


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, self-loops removed, each pair once."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest label in its connected component.

    ``vertices`` has ``id`` and ``label``; vertices with a null label (such as
    contact vertices of a bipartite graph) take labels from their neighbours
    but never offer one of their own.  ``edges`` has ``src`` and ``dst`` and
    is treated as undirected.  Each round offers every vertex the smallest
    label among its neighbours, and offers the same label to the vertex that
    its own label names, so whole trees of labels move at once.  Then each
    vertex takes the label of the vertex that its label names.  Paths in any
    order of labels collapse in a logarithmic number of rounds.  Returns
    ``id, label``.
    """
    e = _save(undirected(edges))
    labels = _save(vertices.select("id", "label"))
    while True:
        offered = e.join(labels.where(F.col("label").isNotNull()), e["src"] == labels["id"]).select(
            F.col("dst").alias("id"), F.col("label").alias("offer")
        )
        stepped = labels.join(offered.groupBy("id").agg(F.min("offer").alias("offer")), "id", "left")
        passed = stepped.where(F.col("offer") < F.col("label")).groupBy(F.col("label").alias("id"))
        stepped = stepped.join(passed.agg(F.min("offer").alias("passed")), "id", "left").select(
            "id", F.least("label", "offer", "passed").alias("label"), F.col("label").alias("before")
        )
        # Pointer jumping: adopt the label currently held by the vertex named by our label.
        held = labels.select(F.col("id").alias("via"), F.col("label").alias("jump"))
        jumped = stepped.join(held, stepped["label"] == held["via"], "left").select(
            "id", F.least("label", "jump").alias("label"), "before"
        )
        jumped, seen = save_table_observed(
            jumped, "graph-round", changed=F.count_if(~F.col("label").eqNullSafe(F.col("before")))
        )
        labels = jumped.select("id", "label")
        if seen["changed"] == 0:
            return labels


def bfs_hops(edges: DataFrame, source: str, max_rounds: int = 10_000) -> DataFrame:
    """Fewest edges from ``source`` to every reachable vertex of an undirected graph.

    Returns ``id, hops`` with ``hops = 0`` for the source.
    """
    e = _save(undirected(edges))
    spark = edges.sparkSession
    dist = _save(spark.createDataFrame([(source, 0)], "id string, hops int"))
    frontier = dist
    for hop in range(1, max_rounds + 1):
        reached = frontier.join(e, frontier["id"] == e["src"]).select(F.col("dst").alias("id")).distinct()
        new, seen = save_table_observed(
            reached.join(dist, "id", "left_anti").select("id", F.lit(hop).alias("hops")), "graph-round",
            rows=F.count(F.lit(1)),
        )
        if seen["rows"] == 0:
            return dist
        dist = _save(dist.unionByName(new))
        frontier = new
    raise RuntimeError(f"search did not finish in {max_rounds} rounds")


def shortest_ancestors(edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """All (node, ancestor) pairs of a child -> parent graph with the fewest edges between.

    Expands one level per round, so the first time a pair appears its depth
    is the shortest.  A node is never its own ancestor.  Returns
    ``node_id, ancestor_id, depth``.
    """
    e = _save(
        edges.select(F.col("src").alias("child"), F.col("dst").alias("parent"))
        .where(F.col("child").isNotNull() & F.col("parent").isNotNull())
        .distinct()
    )
    paths = _save(
        e.where(F.col("child") != F.col("parent")).select(
            F.col("child").alias("node_id"), F.col("parent").alias("ancestor_id"), F.lit(1).alias("depth")
        )
    )
    frontier = paths
    for depth in range(2, max_rounds + 2):
        ext = frontier.join(e, frontier["ancestor_id"] == e["child"]).select(
            "node_id", F.col("parent").alias("ancestor_id")
        )
        ext = ext.where(F.col("node_id") != F.col("ancestor_id")).distinct()
        new, seen = save_table_observed(
            ext.join(paths, ["node_id", "ancestor_id"], "left_anti").withColumn("depth", F.lit(depth)), "graph-round",
            rows=F.count(F.lit(1)),
        )
        if seen["rows"] == 0:
            return paths
        paths = _save(paths.unionByName(new))
        frontier = new
    raise RuntimeError(f"closure did not finish in {max_rounds} rounds")
