"""Test the models on held-out data and on sparse or degenerate training data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from plantledger.models.forecast import forecast_output
from plantledger.models.reject_risk import score_receipts
from plantledger.models.segments import segment_parts
from plantledger.rules.codes import PRODUCTION, RECEIPT, is_rejected, rule_is
from plantledger.sources.schemas import EVENT_DATE
from plantledger.sources.tables import read_ledger
from tests.odd_tables import write_edge_case_tables
from tests.support import data_folder, ledger_row, collect_sorted_tuples, write_tables

SCORING_START_DATE = date(2025, 3, 1)
FIRST_DAY = date(2025, 5, 4)


@pytest.fixture(scope="module")
def ledger(spark):
    return read_ledger(spark, data_folder("sf0.1"))


@pytest.fixture(scope="module")
def odd_ledger(spark, tmp_path_factory):
    return read_ledger(spark, write_edge_case_tables(tmp_path_factory.mktemp("odd")))


def override_column_from_date(ledger_df, start_date, column, value):
    override_expr = when(col(EVENT_DATE) >= start_date, value).otherwise(col(column))
    return ledger_df.withColumn(column, override_expr)


def test_reject_risk_outperforms_base_rate_on_holdout(ledger):
    scores_pdf = score_receipts(ledger, SCORING_START_DATE).toPandas()
    train_df = ledger.where(rule_is(RECEIPT) & (col(EVENT_DATE) < SCORING_START_DATE))
    base_rate = (train_df.where(is_rejected()).count() + 1) / (train_df.count() + 2)

    def log_loss(risk):
        return -np.log(np.where(scores_pdf.rejected, risk, 1 - risk)).mean()

    rejected_risks, accepted_risks = (
        scores_pdf.risk[mask].to_numpy()
        for mask in (scores_pdf.rejected, ~scores_pdf.rejected)
    )
    assert (rejected_risks[:, None] > accepted_risks).mean() >= 0.68
    assert log_loss(scores_pdf.risk) <= 0.95 * log_loss(base_rate)


def test_reject_risk_has_no_target_leakage(odd_ledger):
    all_rejected_df = override_column_from_date(
        odd_ledger, SCORING_START_DATE, "quality_reject_code", "Q9"
    )
    risks, perturbed_risks = (
        [
            risk
            for _, risk in collect_sorted_tuples(
                score_receipts(df, SCORING_START_DATE), "id", "risk"
            )
        ]
        for df in (odd_ledger, all_rejected_df)
    )
    assert (
        risks
        and risks == pytest.approx(perturbed_risks)
        and all(0 < risk < 1 for risk in risks)
    )


def test_reject_risk_falls_back_to_smoothed_rate_without_rejects(spark, tmp_path):
    days = [date(2025, 1, 1), date(2025, 2, 28), SCORING_START_DATE, None]
    rows = [ledger_row(1, txn_rule_code=RECEIPT, **{EVENT_DATE: day}) for day in days]
    receipts_df = read_ledger(spark, write_tables(tmp_path, txn_ledger=rows))
    assert collect_sorted_tuples(score_receipts(receipts_df, SCORING_START_DATE)) == [
        (1, False, 0.25)
    ]


def test_forecast_outperforms_seasonal_naive_baseline(ledger):
    daily_df = (
        ledger.where(rule_is(*PRODUCTION)).groupBy("plant", EVENT_DATE).sum("txn_qty")
    )
    daily_qty = {
        (plant, day): quantity or 0
        for plant, day, quantity in collect_sorted_tuples(daily_df)
    }
    errors, baseline_errors = [], []
    for plant, day, actual, forecast in collect_sorted_tuples(
        forecast_output(ledger, FIRST_DAY)
    ):
        assert actual == daily_qty.get((plant, day), 0)
        baseline_day = FIRST_DAY + timedelta(days=(day - FIRST_DAY).days % 7 - 7)
        errors.append(forecast - actual)
        baseline_errors.append(daily_qty.get((plant, baseline_day), 0) - actual)
    assert 0 < np.linalg.norm(errors) <= 0.9 * np.linalg.norm(baseline_errors)


def test_forecast_has_no_target_leakage(odd_ledger):
    forecasts, perturbed_forecasts = (
        [row[3] for row in collect_sorted_tuples(forecast_output(df, FIRST_DAY))]
        for df in (
            odd_ledger,
            override_column_from_date(odd_ledger, FIRST_DAY, "txn_qty", 10**6),
        )
    )
    assert (
        forecasts
        and len(forecasts) % 28 == 0
        and forecasts == pytest.approx(perturbed_forecasts)
    )
    assert all(0 <= forecast < np.inf for forecast in forecasts)


def test_forecast_reproduces_constant_weekly_pattern(spark, tmp_path):
    days = [FIRST_DAY + timedelta(days=offset) for offset in range(-40, 28)]
    rows = [
        ledger_row(1, txn_qty=50, **{EVENT_DATE: day})
        for day in days
        if day.weekday() < 5
    ]
    ledger_df = read_ledger(spark, write_tables(tmp_path, txn_ledger=rows))
    forecast_pdf = forecast_output(ledger_df, FIRST_DAY).toPandas()
    assert len(forecast_pdf) == 28 and np.allclose(
        forecast_pdf.forecast_qty, forecast_pdf.actual_qty
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact(spark, scale):
    parts_pdf = segment_parts(read_ledger(spark, data_folder(scale))).toPandas()
    log_features = np.log1p(parts_pdf[["txn_rows", "value_usd"]].astype(float))
    features = np.column_stack([log_features, parts_pdf.scrap_share])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(parts_pdf.segment) == set(range(5))

    centroids = np.array(
        [features[parts_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == parts_pdf.segment).mean() >= 0.9
    assert ((features - centroids[parts_pdf.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


@pytest.mark.parametrize("part_numbers", [[], [None, "A"], ["A", "B", "C"]])
def test_parts_with_identical_features_share_segment(spark, tmp_path, part_numbers):
    rows = [ledger_row(1, part_num=part_num) for part_num in part_numbers]
    actual = collect_sorted_tuples(
        segment_parts(read_ledger(spark, write_tables(tmp_path, txn_ledger=rows)))
    )
    assert actual == [(part_num, 1, 0, 0, 0) for part_num in part_numbers if part_num]
