"""Tests for the models on held-out rows, against naive baselines, and on degenerate input."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulbook import read_tables
from haulbook.models import (
    ConvergenceError,
    forecast,
    grades,
    net_barrels,
    queries,
    voids,
)
from tests.building import make_ledger_row, read_rows, make_daily_row, write_folder
from tests.comparing import assert_same_rows, collect_rows

FORECAST_START = date(2024, 5, 18)
NET_START = date(2024, 4, 20)
VOID_START = date(2024, 4, 15)


def read_dated_rows(folder, table):
    return pd.DataFrame(read_rows(folder, table)).dropna(subset="record_date")


def result(df):
    return pd.DataFrame(collect_rows(df))


def test_forecast_beats_per_tank_mean_baseline(spark, larger_sample):
    daily_pdf = read_dated_rows(larger_sample, "tank_daily").dropna(
        subset="production_oil"
    )
    history = (
        daily_pdf[daily_pdf.record_date < FORECAST_START]
        .groupby("tank_id")
        .production_oil
    )
    forecast_pdf = result(queries.forecast_production(spark, larger_sample))

    training_sizes = history.size()[history.size() >= 28]
    days = [FORECAST_START + timedelta(n) for n in range(14)]
    expected = [
        (tank_id, day, size) for tank_id, size in training_sizes.items() for day in days
    ]
    assert (
        sorted(
            zip(
                forecast_pdf.tank_id,
                forecast_pdf.forecast_date,
                forecast_pdf.training_days,
            )
        )
        == expected
    )
    assert (
        np.isfinite(forecast_pdf.forecast_oil).all()
        and (forecast_pdf.forecast_oil >= 0).all()
    )
    baseline_mae = (
        (forecast_pdf.tank_id.map(history.mean()) - forecast_pdf.actual_oil)
        .abs()
        .mean()
    )
    assert (
        forecast_pdf.forecast_oil - forecast_pdf.actual_oil
    ).abs().mean() <= 0.8 * baseline_mae


def test_future_data_does_not_leak_into_forecast(spark, sample):
    daily_df = read_tables(spark, sample)["tank_daily"]
    train_df = daily_df.where(F.col("record_date") < FORECAST_START)
    forecasts = [
        forecast.forecast_production(df, FORECAST_START) for df in (daily_df, train_df)
    ]
    assert_same_rows(*[collect_rows(df.drop("actual_oil")) for df in forecasts])


def test_forecast_handles_zero_negative_and_sparse_production(spark, tmp_path):
    production_curves = {
        1: lambda day: 0.0 if day % 9 == 0 else 100 * math.exp(-0.01 * day),
        2: lambda day: 0.0,
        3: lambda day: -5.0,
        4: lambda day: 7.0 if day == -20 else 0.0,
    }
    daily_rows = [
        make_daily_row(
            tank_id,
            record_date=FORECAST_START + timedelta(day),
            production_oil=curve(day),
        )
        for tank_id, curve in production_curves.items()
        for day in range(-40, 0)
    ]
    forecast_df = queries.forecast_production(
        spark, write_folder(tmp_path, tank_daily=daily_rows)
    )
    first_day_df = forecast_df.where(F.col("forecast_date") == FORECAST_START)
    forecasts = dict(first_day_df.select("tank_id", "forecast_oil").collect())
    assert forecasts == pytest.approx({1: 100, 2: 0, 3: 0, 4: 0})


def test_net_predictions_beat_constant_ratio_baseline(spark, larger_sample):
    required_cols = [
        "observed_temperature",
        "converted_gravity",
        "bsw_percent",
        "delete_flag",
    ]
    eligible_pdf = read_dated_rows(larger_sample, "run_tickets").dropna(
        subset=required_cols
    )
    eligible_pdf = eligible_pdf[
        (eligible_pdf.delete_flag != 1) & (eligible_pdf.gross_barrels > 0)
    ]
    train_pdf = eligible_pdf[
        (eligible_pdf.record_date < NET_START) & (eligible_pdf.net_barrels > 0)
    ]
    net_to_gross = train_pdf.net_barrels.sum() / train_pdf.gross_barrels.sum()

    predictions_pdf = result(queries.predict_net_barrels(spark, larger_sample))
    assert len(predictions_pdf) == (eligible_pdf.record_date >= NET_START).sum()
    assert np.isfinite(predictions_pdf.predicted_net).all()
    eval_pdf = predictions_pdf[predictions_pdf.net_barrels > 0]
    baseline_mae = (
        (eval_pdf.gross_barrels * net_to_gross - eval_pdf.net_barrels).abs().mean()
    )
    assert (
        eval_pdf.predicted_net - eval_pdf.net_barrels
    ).abs().mean() <= 0.5 * baseline_mae


def test_void_scores_meet_minimum_roc_auc(spark, larger_sample):
    ledger_pdf = read_dated_rows(larger_sample, "run_tickets").dropna(
        subset="delete_flag"
    )
    scores_pdf = result(queries.predict_voided_tickets(spark, larger_sample))
    assert len(scores_pdf) == (ledger_pdf.record_date >= VOID_START).sum()
    assert scores_pdf.void_score.between(0, 1).all()
    num_voided = scores_pdf.voided.sum()
    num_active = (~scores_pdf.voided).sum()
    u_statistic = (
        scores_pdf.void_score.rank()[scores_pdf.voided].sum()
        - num_voided * (num_voided + 1) / 2
    )
    assert u_statistic / (num_voided * num_active) >= 0.65


@pytest.mark.parametrize(
    "predict, start, label, shown_as",
    [
        (net_barrels.predict_net_barrels, NET_START, "net_barrels", "net_barrels"),
        (voids.predict_voided_tickets, VOID_START, "delete_flag", "voided"),
    ],
)
def test_holdout_labels_do_not_leak(spark, sample, predict, start, label, shown_as):
    ledger_df = read_tables(spark, sample)["run_tickets"]
    corrupted_label = F.when(
        F.col("record_date") >= start, F.col(label) * 0 + 1
    ).otherwise(F.col(label))
    predictions = [
        predict(df, start)
        for df in (ledger_df, ledger_df.withColumn(label, corrupted_label))
    ]
    assert_same_rows(*[collect_rows(df.drop(shown_as)) for df in predictions])


@pytest.mark.parametrize("history", [0, 1, 3])
def test_predictions_with_little_or_no_training_data(spark, tmp_path, history):
    features = {
        "gross_barrels": 100.0,
        "observed_temperature": 60.0,
        "converted_gravity": 40.0,
        "bsw_percent": 1.0,
    }
    ledger = [make_ledger_row(**features)] * history + [
        make_ledger_row(record_date=date(2024, 5, 1), **features)
    ]
    folder = write_folder(tmp_path, run_tickets=ledger)
    expected_net = pytest.approx(90) if history else None
    assert (
        queries.predict_net_barrels(spark, folder).first().predicted_net == expected_net
    )
    assert queries.predict_voided_tickets(spark, folder).first().void_score == 0


def test_predictions_on_dirty_data_are_valid(spark, tangled):
    start = date(2024, 5, 3)
    predictions_pdf = result(queries.predict_net_barrels(spark, tangled, start))
    scores_pdf = result(queries.predict_voided_tickets(spark, tangled, start))
    assert (
        np.isfinite(predictions_pdf.predicted_net).all()
        and scores_pdf.void_score.between(0, 1).all()
    )


def assert_valid_grades(grades_pdf, num_grades):
    grades_pdf = grades_pdf.sort_values(["mean_gravity", "tank_id"])
    points = grades_pdf[["mean_gravity", "mean_bsw"]].to_numpy()
    points = points / np.where(points.std(axis=0) > 1e-9, points.std(axis=0), np.inf)
    assert sorted(set(grades_pdf.grade)) == list(range(1, num_grades + 1))
    assert grades_pdf.groupby("grade").mean_gravity.mean().is_monotonic_increasing

    centroids = np.array(
        [points[grades_pdf.grade == n + 1].mean(axis=0) for n in range(num_grades)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), grades_pdf.grade - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.98
    quartiles = [group for group in np.array_split(points, 4) if len(group)]
    assert (
        assigned_sq_distances.sum()
        <= sum(((group - group.mean(axis=0)) ** 2).sum() for group in quartiles) + 1e-9
    )


@pytest.mark.parametrize("tables", ["sample", "larger_sample", "tangled"])
def test_grade_clusters_converge_and_beat_gravity_quartile_baseline(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    assert_valid_grades(result(queries.cluster_crude_grades(spark, folder)), 4)


@pytest.mark.parametrize(
    "gravities, grades",
    [
        ([40], 1),
        ([40] * 6, 1),
        ([20, 20, 20, 20, 50], 2),
        ([10] * 20 + [30, 31, 60], 4),
    ],
)
def test_grade_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, gravities, grades
):
    ledger = [
        make_ledger_row(
            tank_id, product_code=2, converted_gravity=float(gravity), bsw_percent=0.1
        )
        for tank_id, gravity in enumerate(gravities)
        for _ in range(5 + tank_id)
    ]
    grades_df = queries.cluster_crude_grades(
        spark, write_folder(tmp_path, run_tickets=ledger)
    )
    assert_valid_grades(result(grades_df), grades)


def test_fit_raises_convergence_error_at_max_iterations(spark, larger_sample):
    ledger_df = read_tables(spark, larger_sample)["run_tickets"]
    with pytest.raises(ConvergenceError):
        grades.cluster_crude_grades(ledger_df, max_iterations=1)
    with pytest.raises(ConvergenceError):
        voids.predict_voided_tickets(ledger_df, VOID_START, max_iterations=1)
