"""Segment parts by usage so that each segment can have its own stocking policy."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
)

from plantledger.functions.columns import total
from plantledger.rules.codes import SCRAP, rule_is
from plantledger.session import run_concurrently
from plantledger.sources.schemas import COST_USD
from plantledger.sources.scratch import materialize_with_metrics

# k-means only finds a local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 3


def _build_features() -> dict[str, Column]:
    return {
        "activity": log1p("txn_rows"),
        "value": log1p("value_usd"),
        "scrap": col("scrap_share"),
    }


def segment_parts(ledger: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster parts by standardized log activity, log value and scrap share."""
    features = _build_features()
    usage, metrics = materialize_with_metrics(
        ledger.filter(isnotnull("part_num"))
        .groupBy("part_num")
        .agg(
            count("*").alias("txn_rows"),
            total(F.abs(COST_USD)).alias("value_usd"),
            (count_if(rule_is(*SCRAP)) / count("*")).alias("scrap_share"),
        ),
        parts=count("*"),
        **{f"{name}_mean": avg(value) for name, value in features.items()},
        **{f"{name}_deviation": stddev_pop(value) for name, value in features.items()},
    )
    if not metrics["parts"]:
        return usage.withColumn("segment", lit(0))

    standardized = [
        (value - metrics[f"{name}_mean"]) / (metrics[f"{name}_deviation"] or 1.0)
        for name, value in features.items()
    ]
    features_df = usage.withColumn("features", array_to_vector(array(*standardized)))
    # The block solver fails when there are fewer distinct points than segments.
    k_means = partial(KMeans, k=num_segments, solver="row", predictionCol="segment")
    fit_jobs = {
        f"seed {seed}": partial(k_means(seed=seed).fit, features_df)
        for seed in range(_NUM_INITIALIZATIONS)
    }
    models = run_concurrently(ledger.sparkSession, fit_jobs).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
