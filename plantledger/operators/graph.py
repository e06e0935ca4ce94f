"""Graph algorithms with no depth limit: forest roots, nearest sources and connected components.

Each iteration is a join and a minimum per key, so a high-degree node's edges are never collected
in one task. Each iteration is materialized to shared storage, and loops run until convergence.
"""

from functools import reduce
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)

from plantledger.operators.joins import lookup
from plantledger.sources.scratch import materialize, materialize_with_metrics

_EDGES_PER_BLOCK = 250_000


def find_roots(parents: DataFrame) -> DataFrame:
    """Return (node, root, depth), given one (node, parent) row per node.

    A root has a null parent or no row of its own. Root and depth are null for a node whose path
    enters a cycle. Pointer jumping resolves a chain of n nodes in log n iterations.
    """
    paths, metrics = materialize_with_metrics(
        parents.select(
            "node",
            coalesce("parent", "node").alias("root"),
            isnotnull("parent").cast("bigint").alias("depth"),
            isnull("parent").alias("arrived"),
        ),
        walking=count_if(~col("arrived")),
    )
    resolved: list[DataFrame] = []
    num_active = metrics["walking"]
    prev_num_active = None
    # Each iteration resolves the shortest acyclic path. If none resolves, the rest enter cycles.
    while num_active not in (0, prev_num_active):
        jumps = reduce(DataFrame.union, resolved, paths).toDF(
            "root", "next", "steps", "ends"
        )
        resolved.append(paths.where("arrived"))
        paths, metrics = materialize_with_metrics(
            lookup(paths.where("NOT arrived"), jumps, ["root"]).select(
                "node",
                coalesce("next", "root").alias("root"),
                (col("depth") + coalesce("steps", lit(0))).alias("depth"),
                coalesce("ends", lit(True)).alias("arrived"),
            ),
            walking=count_if(~col("arrived")),
        )
        num_active, prev_num_active = metrics["walking"], num_active

    result_cols = [
        when(col("arrived"), col(name)).alias(name) for name in ("root", "depth")
    ]
    return reduce(DataFrame.union, resolved, paths).select("node", *result_cols)


def _partition_edges(edges: DataFrame, edges_per_block: int) -> DataFrame:
    """Partition edges into blocks of about the given size, keeping components that fit intact."""
    internal_edges = lookup(
        edges, edges.select("node").distinct(), {"node": "parent"}, "semi"
    )
    labeled_edges = materialize(
        lookup(
            edges,
            find_connected_components(internal_edges.select("node", "parent")),
            ["node"],
        ).withColumn("root", coalesce("root", "node"))
    )
    split_counts = labeled_edges.groupBy("root").agg(
        ceil(count("*") / edges_per_block).alias("pieces")
    )
    salt = pmod(xxhash64("node", "parent"), "pieces")
    block = pmod(xxhash64("root", salt), labeled_edges.count() // edges_per_block + 1)
    return (
        lookup(labeled_edges, split_counts, ["root"])
        .withColumn("block", block)
        .drop("root")
    )


def _run_dijkstra_per_block(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Run Dijkstra's algorithm per block from the (node, hops, source) rows in ``frontier``."""

    def run_dijkstra(block: pd.DataFrame) -> pd.DataFrame:
        children, queue, visited = {}, [], {}
        for _, node, parent, length, seeds in block.itertuples(index=False):
            children.setdefault(parent, []).append((node, length))
            queue += [(seed["hops"] + length, seed["source"], node) for seed in seeds]
        heapify(queue)
        while queue:
            hops, source, node = heappop(queue)
            if node not in visited:
                visited[node] = node, hops, source
                for child, length in children.get(node, ()):
                    heappush(queue, (hops + length, source, child))
        return pd.DataFrame(visited.values(), columns=["node", "hops", "source"])

    seeds_sql = "if(source IS NULL, array(), array(struct(hops, source))) AS start"
    return (
        lookup(edges, frontier, {"node": "parent"})
        .selectExpr("block", "node", "parent", "length", seeds_sql)
        .groupBy("block")
        .applyInPandas(run_dijkstra, frontier.schema)
    )


def find_nearest_source(
    edges: DataFrame, edges_per_block: int = _EDGES_PER_BLOCK
) -> DataFrame:
    """Return (node, hops, source) for each reachable node, given (node, parent, is_source) rows.

    Edges point from parent to node; a node may have several rows, and a null parent means no edge.
    Ties in hops go to the smallest ``source``. Chains of single-parent nodes are first contracted
    by ``find_roots``, so the search only traverses nodes with multiple parents.

    Each connected component of those nodes takes one iteration, regardless of path length. One
    exceeding ``edges_per_block`` is split, and takes an iteration whenever a path crosses blocks.
    """
    parent = nullif("parent", "node").alias("parent")
    edges = materialize(edges.select("node", parent, "is_source").distinct())
    nodes = edges.groupBy("node").agg(
        F.min("parent").alias("parent"),
        (F.min("parent") != F.max("parent")).alias("is_junction"),
        F.max("is_source").alias("is_source"),
    )
    single_parent = when(~col("is_junction") & ~col("is_source"), col("parent"))
    chains = find_roots(nodes.select("node", single_parent.alias("parent")))

    junctions = nodes.where("is_junction AND NOT is_source").select("node")
    junction_edges = lookup(edges, junctions, ["node"], "semi")
    contracted_edges = materialize(
        lookup(junction_edges, chains.dropna(), {"node": "parent"}, "inner")
        .groupBy("node", col("root").alias("parent"))
        .agg((F.min("depth") + 1).alias("length"))
    )
    pending_edges = _partition_edges(contracted_edges, edges_per_block)
    split_component_edges = materialize(pending_edges.where("pieces > 1"))

    distances = nodes.where("is_source").selectExpr(
        "node", "0L AS hops", "node AS source", "true AS is_new"
    )
    while True:
        candidates = _run_dijkstra_per_block(
            pending_edges, distances.where("is_new").drop("is_new")
        )
        distances, metrics = materialize_with_metrics(
            distances.withColumn("is_new", lit(False))
            .union(candidates.withColumn("is_new", lit(True)))
            .groupBy("node")
            .agg(F.min(struct("hops", "source", "is_new")).alias("best"))
            .select("node", "best.*"),
            improved=count_if("is_new"),
        )
        if not metrics["improved"] or split_component_edges.isEmpty():
            break
        pending_edges = split_component_edges
    return lookup(chains, distances, {"node": "root"}, "inner").selectExpr(
        "node", "hops + depth AS hops", "source"
    )


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    low = least(*edges.columns)
    high = greatest(*edges.columns)
    canonical_edges = edges.where(low != high).select(
        low.alias("low"), high.alias("high")
    )
    unique_edges, metrics = materialize_with_metrics(
        canonical_edges.distinct(), edges=count("*")
    )
    return unique_edges, metrics["edges"]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for the components of a two-column undirected edge list.

    The root is the component's smallest node and gets no row of its own. Each iteration merges
    every node that has a smaller neighbor into the smallest one and contracts the edges. Two
    iterations at least halve the number of nodes that still have edges.
    """
    edges, num_edges = _deduplicate_edges(edges)
    merges = []
    while num_edges or not merges:
        parents = edges.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        roots = find_roots(parents).select("node", "root")
        merges.append(roots)
        for endpoint in ("low", "high"):
            edges = lookup(edges, roots, {"node": endpoint})
            edges = edges.withColumn(endpoint, coalesce("root", endpoint)).drop("root")
        edges, num_edges = _deduplicate_edges(edges)

    if len(merges) == 1:
        return merges[0]
    forest = reduce(DataFrame.union, merges).toDF("node", "parent")
    return find_roots(forest).select("node", "root")
