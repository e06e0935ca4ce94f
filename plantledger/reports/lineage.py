"""Lineage reports: container origins, rejected lot tracing and part substitution groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, nullif, when

from plantledger.functions.columns import total
from plantledger.functions.text import cleaned, join_with_hyphens
from plantledger.operators.graph import (
    find_connected_components,
    find_roots,
    find_nearest_source,
)
from plantledger.operators.joins import lookup
from plantledger.rules.codes import RECEIPT, is_rejected, rule_is
from plantledger.rules.fields import EMPTY_PART_NUM
from plantledger.sources.schemas import COST_USD, REF_PART_FIELDS
from plantledger.sources.scratch import materialize


def _split_edges(ledger: DataFrame) -> DataFrame:
    """Return tagged rows with the container tag as ``node`` and its pre-split tag as ``parent``."""
    edge_cols = {
        "node": cleaned("lift_tag_cnum"),
        "parent": cleaned("original_lift_tag_cnum"),
    }
    return ledger.withColumns(edge_cols).filter(isnotnull("node"))


def tag_origins(ledger: DataFrame) -> DataFrame:
    """Find each container's root and split depth, or flag it if its ancestry contains a cycle."""
    min_parent = F.min(nullif("parent", "node")).alias("parent")
    return find_roots(_split_edges(ledger).groupBy("node").agg(min_parent)).selectExpr(
        "node AS tag",
        "root AS origin_tag",
        "CAST(depth AS INT) AS depth",
        "root IS NULL AS looped",
    )


def rejected_lots(ledger: DataFrame) -> DataFrame:
    """Find every container descended from a rejected receipt, with the nearest such receipt."""
    is_source = coalesce(rule_is(RECEIPT) & is_rejected(), lit(False))
    return find_nearest_source(
        _split_edges(ledger).withColumn("is_source", is_source)
    ).selectExpr("node AS tag", "CAST(hops AS INT) AS hops", "source AS source_tag")


def substitution_groups(ledger: DataFrame) -> DataFrame:
    """Map each part number to its substitution group, with the group's size and total cost."""
    prefix, base, suffix = map(cleaned, REF_PART_FIELDS[:3])
    ref_part_num = when(
        base.isNotNull(), join_with_hyphens(prefix, base, suffix)
    ).alias("other")
    pair_costs = materialize(
        ledger.filter(col("part_num") != EMPTY_PART_NUM)
        .groupBy("part_num", ref_part_num)
        .agg(F.sum(COST_USD).alias("cost"))
    )
    edges = pair_costs.filter(isnotnull("other")).select("part_num", "other")
    parts = (
        pair_costs.unionByName(
            edges.selectExpr("other AS part_num"), allowMissingColumns=True
        )
        .groupBy("part_num")
        .agg(F.sum("cost").alias("cost"))
    )
    members = materialize(
        lookup(parts, find_connected_components(edges), {"node": "part_num"}).select(
            "part_num", coalesce("root", "part_num").alias("group_id"), "cost"
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), total("cost").alias("group_cost_usd")
    )
    return lookup(members, groups, ["group_id"]).drop("cost")
