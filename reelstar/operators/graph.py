"""Graph algorithms on co-membership graphs, without materialising pairs.

In a co-membership graph two nodes are linked when they share a group (two
people credited on one movie, two ids sharing a name key).  Listing the links
would emit every pair inside a group, which is quadratic in the group size,
and one group or node may hold a large share of all rows.  These operators
work on the bipartite ``(node, group)`` table instead: each step moves values
from nodes to groups and back with aggregations that combine map-side, so a
step costs one pass over the memberships.

Iterations cut their lineage with ``DataFrame.checkpoint`` into the session's
checkpoint folder, so a lost executor recomputes one step, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.session import checkpoint_root


def memberships(df: DataFrame, node: str, group: str) -> DataFrame:
    """Distinct ``(node, group)`` rows with non-NULL parts."""
    return df.where(F.col(node).isNotNull() & F.col(group).isNotNull()).select(
        F.col(node).alias("node"), F.col(group).alias("group")
    ).distinct()


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def link_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links reach, for each node of ``links`` (``a``, ``b``) but the roots.

    Each round links the larger neighbours of every node to its smallest one, then the smaller ones too, until
    nothing changes; the number of rounds grows with the logarithm of the longest path.  A node with very many
    links is met by sums before the shuffle and by joins whose large partitions Spark splits.
    """
    flat = lambda a, b: F.struct(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    pairs = _cut(links.where("a <> b").select(flat(F.col("a"), F.col("b")).alias("p")).select("p.*").distinct())
    before = None
    while True:
        both = pairs.union(pairs.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = larger.where("node <> root").distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pairs = _cut(smaller.union(lowest.select("node", F.col("low").alias("root"))).distinct())
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs
        before = state


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node: the smallest node id reachable through shared groups.

    ``edges`` holds distinct ``(node, group)`` rows.  Linking each node to the smallest one of its group joins the
    group with as many links as it has nodes.  Returns ``(node, component, component_size)``.
    """
    e = _cut(edges)
    links = e.join(e.groupBy("group").agg(F.min("node").alias("b")), "group").select(F.col("node").alias("a"), "b")
    labels = e.select("node").distinct().join(link_components(links), "node", "left").select(
        "node", F.coalesce("root", "node").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return _cut(labels.join(sizes, "component").select("node", "component", "component_size"))


def hop_distances(edges: DataFrame, source: str, max_hops: int | None = None) -> DataFrame:
    """Fewest links from ``source`` to every reachable node (0 for the source itself).

    Breadth-first search over the bipartite table: the frontier's groups not
    seen before, then their nodes not seen before.  Returns ``(node, distance)``;
    empty when the source is not a node.
    """
    spark = edges.sparkSession
    e = _cut(edges)
    visited = _cut(e.where(F.col("node") == F.lit(source)).select("node").distinct().withColumn("distance", F.lit(0)))
    frontier = visited.select("node")
    seen_groups = None
    hop = 0
    while max_hops is None or hop < max_hops:
        groups = e.join(frontier, "node").select("group").distinct()
        if seen_groups is not None:
            groups = groups.join(seen_groups, "group", "left_anti")
        groups = _cut(groups)
        if groups.limit(1).count() == 0:
            break
        seen_groups = groups if seen_groups is None else _cut(seen_groups.unionByName(groups))
        hop += 1
        reached = e.join(groups, "group").select("node").distinct().join(visited.select("node"), "node", "left_anti")
        reached = _cut(reached)
        if reached.limit(1).count() == 0:
            break
        visited = _cut(visited.unionByName(reached.withColumn("distance", F.lit(hop))))
        frontier = reached
    if visited is None:
        return spark.createDataFrame([], "node string, distance int")
    return visited.select("node", F.col("distance").cast("int"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-5) -> DataFrame:
    """PageRank of the weighted co-membership graph, where a link weighs its shared groups.

    With ``x(u) = rank(u) / W(u)`` and ``W(u)`` the total link weight of ``u``, the mass a node receives
    is ``sum over its groups g of (S_g - x(v))``, where ``S_g`` sums ``x`` over the group.  Nodes without
    links spread their rank evenly; all of them have the same rank, which follows from their number.

    Links have no direction, so ``x`` solves a symmetric linear system, and conjugate gradients find it in far fewer
    rounds than repeated spreading.  Rounds go on until the largest relative change of a rank is below ``tol``.

    Nodes and groups are numbered, and their memberships kept in the order of both, so a round only moves
    sums.  Groups of one node link nothing and are left out.  Returns ``(node, rank)``.
    """
    e = _cut(edges)
    nodes = _cut(e.select("node").distinct().withColumn("v", F.monotonically_increasing_id()))
    groups = e.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    groups = _cut(groups.withColumn("g", F.monotonically_increasing_id()))
    links = _cut(e.join(groups, "group").join(nodes, "node").select("v", "g", "size"))
    weights = _cut(links.groupBy("v").agg(
        F.sum(F.col("size") - 1).cast("double").alias("W"), F.count(F.lit(1)).cast("double").alias("deg")
    ))
    n = nodes.count()
    linked, total = weights.agg(F.count(F.lit(1)), F.coalesce(F.sum("W"), F.lit(1.0))).first()
    lonely = (1.0 - damping) / (n - damping * (n - linked) or 1.0)  # also what every linked node receives without its links
    even = lonely * linked / ((1.0 - damping) * total)
    missing = lonely - (1.0 - damping) * even * F.col("W")
    state = weights.select("v", "W", "deg", F.lit(even).alias("x"), missing.alias("r"), (missing / F.col("W")).alias("p"))
    left = state.agg(F.sum(F.col("r") * F.col("p"))).first()[0]
    parts = int(e.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_node, by_group = (links.select("v", "g").repartition(parts, c).sortWithinPartitions(c).persist() for c in ("v", "g"))
    change = 1.0
    while left and change >= tol:
        sums = by_node.join(state.select("v", "p"), "v").groupBy("g").agg(F.sum("p").alias("S"))
        received = by_group.join(sums, "g").groupBy("v").agg(F.sum("S").alias("in_sum"))
        q = F.col("W") * F.col("p") - damping * (F.col("in_sum") - F.col("deg") * F.col("p"))
        step = _cut(state.join(received, "v").select("v", "W", "deg", "x", "r", "p", q.alias("q")))
        length = left / step.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        moved = step.select("v", "W", "deg", (F.col("x") + length * F.col("p")).alias("x"), (F.col("r") - length * F.col("q")).alias("r"), "p")
        z = F.col("r") / F.col("W")
        moves = F.greatest(F.abs(length * F.col("p")), F.abs(z)) / F.greatest("x", lonely / F.col("W"))
        before = left
        left, change = moved.agg(F.sum(F.col("r") * z), F.max(moves)).first()
        state = moved.withColumn("p", z + left / before * F.col("p"))
    by_node.unpersist()
    by_group.unpersist()
    ranks = state.select("v", (F.col("x") * F.col("W")).alias("rank"))
    return nodes.join(ranks, "v", "left").select("node", F.coalesce("rank", F.lit(lonely)).alias("rank"))
