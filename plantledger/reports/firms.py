"""Entity resolution: group site codes into firms by fuzzy matching on site names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_replace,
    zeroifnull,
)

from plantledger.functions.columns import total
from plantledger.functions.text import cleaned
from plantledger.operators.graph import find_connected_components
from plantledger.operators.joins import lookup
from plantledger.rules.codes import RECEIPT, RETURN, rule_is
from plantledger.sources.schemas import COST_USD
from plantledger.sources.scratch import materialize


def _similar_name_edges(site_names: DataFrame) -> DataFrame:
    """Return edges connecting sites in the same country whose names are within edit distance 1.

    Each name yields one pattern per position where a wildcard can be substituted or inserted.
    Two names are within one edit if and only if they share a pattern. Each site is linked to the
    minimum site code with that pattern, which avoids generating all pairs.
    """
    pattern = expr("overlay(name, '?', place, replaced)").alias("pattern")
    patterns = (
        site_names.withColumn("replaced", explode(lit([0, 1])))
        .withColumn("place", expr("explode(sequence(1, length(name) + 1 - replaced))"))
        .select("site", "country", pattern)
    )
    shared_patterns = materialize(
        patterns.groupBy("country", "pattern")
        .agg(F.min("site").alias("least"), F.max("site").alias("greatest"))
        .filter("least < greatest")
    )
    return lookup(patterns, shared_patterns, ["country", "pattern"], "inner").select(
        "site", "least"
    )


def purchases_by_firm(site_lists: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each site with its firm and the net purchases at site and firm level.

    Names are compared case-insensitively on letters and digits only. A firm is a connected
    component of sites with similar names, identified by its minimum site code.
    """
    normalized_sites = materialize(
        site_lists.select(
            cleaned("cd_supplr_site").alias("site"),
            regexp_replace(lower("na_site_name"), r"[^\p{L}\p{Nd}]", "").alias("name"),
            lower(cleaned("cd_sp_country_code")).alias("country"),
        )
        .dropna(subset=["site"])
        .distinct()
    )
    firms = find_connected_components(
        _similar_name_edges(normalized_sites.dropna().filter("name <> ''"))
    )
    purchases = (
        ledger.filter(rule_is(RECEIPT, RETURN))
        .groupBy(cleaned("gsdb_shipped_from_code").alias("site"))
        .agg(F.sum(COST_USD).alias("usd"))
    )
    sites = lookup(normalized_sites.select("site").distinct(), firms, {"node": "site"})
    sites = lookup(sites, purchases, ["site"]).select(
        "site",
        coalesce("root", "site").alias("firm_id"),
        zeroifnull("usd").alias("site_usd"),
    )
    firm_totals = sites.groupBy("firm_id").agg(
        count("*").alias("firm_sites"), total("site_usd").alias("firm_usd")
    )
    return lookup(sites, firm_totals, ["firm_id"]).select(
        "site", "firm_id", "firm_sites", "site_usd", "firm_usd"
    )
