"""Approximate aggregations with known error, computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from plantledger.functions.text import cleaned
from plantledger.operators.joins import lookup
from plantledger.rules.codes import event_month, rule_code
from plantledger.sources.published import publish
from plantledger.sources.schemas import COST_USD, PART_FIELDS
from plantledger.sources.scratch import materialize

# 2**14 registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
_QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}


def part_sketches(ledger: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of part numbers per plant and month."""
    # Hash the part numbers first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("part_num"), _REGISTER_BITS).alias("sketch")
    return (
        ledger.filter(isnotnull("part_num")).groupBy("plant", event_month()).agg(sketch)
    )


def distinct_parts(sketches: DataFrame) -> DataFrame:
    """Merge sketches into estimates: overall (level 0), per plant (1), per plant and month (2)."""
    return (
        sketches.rollup("plant", "month")
        .agg(
            (2 - bit_count(grouping_id())).alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_parts"),
        )
        .select("level", "plant", "month", "approx_parts")
    )


def active_parts(ledger: DataFrame, target: str) -> DataFrame:
    """Publish sketches to ``<target>/part_sketches`` and estimate distinct parts from them."""
    return distinct_parts(publish(part_sketches(ledger), f"{target}/part_sketches"))


def cost_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of absolute transaction value per plant and rule."""
    keys = ["plant", "rule"]
    values = ledger.filter(isnotnull(COST_USD)).select(
        "plant", rule_code().alias("rule"), F.abs(COST_USD).alias("value")
    )
    value_as_double = col("value").cast("double")
    estimates = values.groupBy(*keys).agg(
        percentile_approx(
            value_as_double, list(_QUANTILES.values()), _RANK_ACCURACY
        ).alias("estimates")
    )
    # The sketch stores doubles, so a second pass recovers the exact decimal for each estimate.
    quantile_aggs = [
        F.min(when(value_as_double >= col("estimates")[index], col("value"))).alias(
            name
        )
        for index, name in enumerate(_QUANTILES)
    ]
    return (
        lookup(values, materialize(estimates), keys, nulls_match=True)
        .groupBy(*keys)
        .agg(count("*").alias("txn_rows"), *quantile_aggs)
    )


def busiest_parts(messages: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find parts that account for at least ``1 / inverse_support`` of all messages.

    A frequent-items sketch with ``2 * inverse_support`` counters has no false negatives at this
    threshold, so only its candidates are counted.
    """
    parts = messages.select(*(cleaned(field).alias(field) for field in PART_FIELDS))
    parts = parts.withColumn("digest", xxhash64(*PART_FIELDS))
    candidates = parts.freqItems(["digest"], support=1 / (2 * inverse_support)).select(
        explode("digest_freqItems").alias("digest")
    )
    return (
        parts.join(broadcast(candidates), "digest", "semi")
        .groupBy(*PART_FIELDS)
        .agg(count("*").alias("approx_rows"))
        .withColumn("total_rows", messages.select(count("*")).scalar())
        .filter(col("approx_rows") * inverse_support >= col("total_rows"))
    )
