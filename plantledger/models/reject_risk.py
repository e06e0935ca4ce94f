"""Predict which receipts are likely to fail quality inspection."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, log2

from plantledger.functions.columns import total
from plantledger.functions.text import cleaned
from plantledger.rules.codes import RECEIPT, is_rejected, rule_is
from plantledger.sources.schemas import EVENT_DATE
from plantledger.sources.scratch import materialize_with_metrics

# Features that are available before a receipt is inspected.
_CATEGORICAL_COLUMNS = (
    "gsdb_shipped_from_code",
    "plant",
    "carrier_code",
    "inbound_transit_mode_code",
    "premium_freight_code",
    "product_group_code",
)
# Feature hashing keeps the model size independent of sender and carrier cardinality.
_NUM_FEATURES = 2**16
# Prior standard deviation of a category's effect on the log odds. Rare ones shrink toward zero.
_TYPICAL_EFFECT = 0.5
_MIN_RISK = 1e-6


def _build_features() -> dict[str, Column]:
    size_class = floor(log2(F.abs(col("txn_qty").cast("double")) + 1))
    return {name: cleaned(name) for name in _CATEGORICAL_COLUMNS} | {
        "size_class": size_class.cast("string")
    }


def score_receipts(ledger: DataFrame, score_from: date) -> DataFrame:
    """Fit a logistic regression to receipts before ``score_from``; predict ``risk`` from then on.

    If the training data lacks either class, fall back to the smoothed overall rejection rate.
    """
    features = _build_features()
    receipts = ledger.filter(rule_is(RECEIPT)).withColumns(
        features | {"rejected": is_rejected()}
    )
    scoring_df = receipts.filter(col(EVENT_DATE) >= score_from).select(
        "id", "rejected", *features
    )
    training_df, metrics = materialize_with_metrics(
        receipts.filter(col(EVENT_DATE) < score_from)
        .groupBy(*features, col("rejected").cast("double").alias("label"))
        .count(),
        receipts=total("count"),
        rejected=total("count", where=col("label") == 1),
    )
    if metrics["rejected"] in (0, metrics["receipts"]):
        overall_rate = (metrics["rejected"] + 1) / (metrics["receipts"] + 2)
        return scoring_df.select("id", "rejected", lit(overall_rate).alias("risk"))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (_TYPICAL_EFFECT**2 * metrics["receipts"]),
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(hasher.transform(training_df))
    probability = vector_to_array(col("probability"))[1]
    risk = greatest(least(probability, lit(1 - _MIN_RISK)), lit(_MIN_RISK))
    return model.transform(hasher.transform(scoring_df)).select(
        "id", "rejected", risk.alias("risk")
    )
