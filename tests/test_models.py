"""Tests for model accuracy on held-out data, temporal data leakage, and reuse of saved models."""

import itertools
import random
from datetime import timedelta
from statistics import fmean, pvariance

import numpy as np
import pytest
from pyspark.sql.functions import col

from millrace.models import (
    automation,
    climate,
    daily_high,
    forbidden_messages,
    user_return,
)
from millrace.models.training import DEFAULT_CUTOFF, area_under_roc
from millrace.operators import messages
from millrace.plans.weather.parsing import parse_readings
from millrace.sources.tables import load
from tests import brute_force
from tests.support import (
    add_parquet_file,
    assert_rows,
    timestamp_at,
    make_df,
    collect_rows,
    run_sql,
    sample_data_path,
    make_log_from_values,
)

STATION_SCHEMA = (
    "station string, temp_mean double, humidity_mean double, hot_share double"
)


def make_stations_df(spark, points):
    return make_df(
        spark,
        [(f"S{n:05d}", *map(float, point)) for n, point in enumerate(points)],
        STATION_SCHEMA,
    )


def clustering_cost(points, labels):
    scaled = points / np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    return sum(
        ((members := scaled[labels == label]).var(axis=0) * len(members)).sum()
        for label in set(labels)
    )


def predict_clusters(spark, points, model_path):
    stations_df = make_stations_df(spark, points)
    climate.train(stations_df, model_path)
    return np.array(
        [
            row[-1]
            for row in collect_rows(climate.assign_clusters(stations_df, model_path))
        ]
    )


def test_clustering_is_optimal_for_few_stations(spark, tmp_path):
    points = np.random.default_rng(1).normal(size=(8, 3)) * [10, 20, 0]
    candidates = (
        np.array(labels)
        for labels in itertools.product(*(range(min(n + 1, 5)) for n in range(8)))
    )
    labels = predict_clusters(spark, points, tmp_path)
    assert set(labels) == set(range(5))
    assert clustering_cost(points, labels) == pytest.approx(
        min(clustering_cost(points, candidate) for candidate in candidates)
    )


def test_clustering_is_accurate_and_deterministic_for_many_stations(spark, tmp_path):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(5, 3)) * 4
    true_labels = rng.choice(5, 4000, p=[0.7, 0.2, 0.05, 0.04, 0.01])
    points = centroids[true_labels] + rng.normal(size=(4000, 3))
    labels = predict_clusters(spark, points, tmp_path / "first")
    assert clustering_cost(points, labels) <= 1.01 * clustering_cost(
        points, true_labels
    )
    assert list(predict_clusters(spark, points, tmp_path / "again")) == list(labels)
    assert (
        collect_rows(
            climate.assign_clusters(
                make_stations_df(spark, points[:1] + 1e-6), tmp_path / "first"
            )
        )[0][-1]
        == labels[0]
    )


def test_clustering_groups_identical_stations_and_can_separate_similar_ones(
    spark, tmp_path
):
    assert list(predict_clusters(spark, np.ones((3, 3)), tmp_path / "equal")) == [
        0,
        0,
        0,
    ]
    points = np.array([[x, 0, 0] for x in (0, 0, 1e-5, 50, 100, 150)])
    assert list(predict_clusters(spark, points, tmp_path / "close")) == [
        0,
        0,
        1,
        2,
        3,
        4,
    ]


def test_empty_cluster_is_reinitialised(spark):
    points_df = spark.createDataFrame(
        [([x, 0.0, 0.0],) for x in (0.0, 1.0, 10.0, 11.0)], "point array<double>"
    )
    assert sorted(
        climate._refine_centroids(points_df, {0: [[5.0, 0, 0], [99.0, 0, 0]]})
    ) == [[0.5, 0, 0], [10.5, 0, 0]]


def test_forecast_beats_persistence_baseline(spark):
    forecasts_df = daily_high.forecast_daily_high(spark, sample_data_path("sf0.1"))
    rows = collect_rows(forecasts_df)
    errors = {
        name: fmean(abs(row[index] - row[2]) for row in rows)
        for index, name in ((3, "previous"), (4, "forecast"))
    }
    assert len(rows) > 2000 and errors["forecast"] < errors["previous"]
    assert daily_high.report_errors(forecasts_df) == pytest.approx(errors)


def test_same_day_readings_do_not_leak_into_forecast(spark, tmp_path):
    readings_df = parse_readings(spark, sample_data_path("sf0.001"))
    cutoff_date = DEFAULT_CUTOFF.date()
    perturbed_df = readings_df.withColumn(
        "temperature", col("temperature") - (col("ts") >= DEFAULT_CUTOFF).cast("int")
    )
    forecasts = []
    for name, daily_df in (
        ("real", daily_high.station_days(readings_df)),
        ("cooled", daily_high.station_days(perturbed_df)),
    ):
        daily_high.train(daily_df, str(tmp_path / name), before=cutoff_date)
        first_day_df = daily_high.forecast(
            daily_df, str(tmp_path / name), since=cutoff_date
        ).filter(col("event_date") == cutoff_date)
        forecasts.append(first_day_df.drop("actual"))
    assert forecasts[0].count() > 0
    assert_rows(forecasts[0], collect_rows(forecasts[1]))


def test_forecast_requires_seven_prior_dates_and_handles_constant_readings(
    spark, tmp_path
):
    lines = [
        (f"{station},20,50", lag)
        for station, days in (("A", 7), ("B", 6))
        for lag in range(days + 1)
    ]
    rows = [
        (seq, DEFAULT_CUTOFF - timedelta(days=2 * lag), None, line)
        for seq, (line, lag) in enumerate(lines)
    ]
    add_parquet_file(tmp_path / "weather_lines.parquet", rows)
    assert_rows(
        daily_high.forecast_daily_high(spark, tmp_path),
        [("A", DEFAULT_CUTOFF.date(), 68.0, 68.0, 68.0)],
    )


def test_return_model_beats_constant_baseline_and_matches_recency_baseline(spark):
    data_dir = sample_data_path("sf0.01")
    predictions_df = user_return.predict_user_return(spark, data_dir)
    reference_sql = f"""
        SELECT record_key, count(*) FILTER (day < 0) AS clicks, max(ts) FILTER (day < 0), bool_or(day >= 0 AND day < 7)
        FROM (SELECT *, (epoch(ts) - {DEFAULT_CUTOFF.timestamp()}) / 86400 AS day FROM click_log)
        WHERE record_key IS NOT NULL AND record_value IS NOT NULL GROUP BY record_key HAVING clicks > 0
    """
    assert_rows(
        predictions_df.drop("probability"),
        collect_rows(run_sql(data_dir, reference_sql)),
    )
    _, _, last_ts, returned, probability = zip(*collect_rows(predictions_df))
    assert fmean(
        (p - r) ** 2 for p, r in zip(probability, returned)
    ) <= 0.9 * pvariance(map(float, returned))
    assert (
        brute_force.area_under_roc(probability, returned)
        >= brute_force.area_under_roc(last_ts, returned) - 0.03
    )


def test_clicks_at_or_after_cutoff_do_not_leak_into_probabilities(spark, tmp_path):
    data_dir = sample_data_path("sf0.001")
    history_df = load(spark, data_dir, "click_log").filter(col("ts") < DEFAULT_CUTOFF)
    history_df.write.parquet(str(tmp_path / "click_log.parquet"))
    predictions_df = user_return.predict_user_return(spark, tmp_path).drop("returned")
    assert_rows(
        predictions_df,
        collect_rows(user_return.predict_user_return(spark, data_dir).drop("returned")),
    )


def test_classifier_detects_forbidden_messages_from_context_words(spark):
    _, labels, scores = zip(
        *collect_rows(
            forbidden_messages.learn_forbidden_messages(
                spark, sample_data_path("sf0.01")
            )
        )
    )
    assert all(0 <= score <= 1 for score in scores)
    assert brute_force.area_under_roc(scores, labels) >= 0.8


def test_scores_depend_only_on_masked_text_and_training_messages(spark, tmp_path):
    # These messages are synthetic.
    train_texts = ["cheap spam", "cheap hack", "good morning", "good night"] * 5
    holdout_texts = [
        "cheap sp4m",
        "cheap sp4m xxx",
        "xxx",
        "good day",
        *["good spam"] * 40,
    ]
    masked_df = forbidden_messages.mask_forbidden_words(
        messages.validate(
            make_log_from_values(spark, [*train_texts, *holdout_texts, "", "a" * 101])
        )
    )
    forbidden_messages.train(
        masked_df, str(tmp_path / "model"), before=timestamp_at(len(train_texts))
    )
    scores = [
        score
        for *_, score in sorted(
            collect_rows(forbidden_messages.score(masked_df, str(tmp_path / "model")))
        )
    ]
    obfuscated_score, forbidden_score, fully_masked_score, benign_score = scores[
        len(train_texts) :
    ][:4]
    assert len(scores) == len(train_texts) + len(holdout_texts)
    assert obfuscated_score == forbidden_score > fully_masked_score > benign_score


def test_area_under_roc_gives_ties_half_weight(spark):
    pairs = [(0.1, False), (0.5, False), (0.5, True), (0.9, True), (0.9, False)]
    df = make_df(spark, pairs, "score double, outcome boolean")
    assert area_under_roc(df, df.score, df.outcome) == pytest.approx(
        brute_force.area_under_roc(*zip(*pairs))
    )
    assert area_under_roc(df.filter("outcome"), df.score, df.outcome) is None


def test_fast_or_regular_click_intervals_score_as_automated(spark, tmp_path):
    rng = random.Random(0)
    gaps_by_user = {
        f"person-{n}": [rng.lognormvariate(3 + n / 100, 1.2) for _ in range(30)]
        for n in range(100)
    }
    gaps_by_user |= {
        "fast": [rng.uniform(0.05, 0.5) for _ in range(30)],
        "metronome": [30] * 30,
    }
    gaps_by_user |= {"once": [], "resent": [0] * 30}
    clicks = [
        (timestamp_at(second), user)
        for user, gaps in gaps_by_user.items()
        for second in itertools.accumulate([0, *gaps])
    ]
    add_parquet_file(
        tmp_path / "click_log.parquet",
        [(seq, ts, user, "click") for seq, (ts, user) in enumerate(clicks)],
    )
    scores = dict(
        collect_rows(
            automation.score_automated_users(spark, tmp_path).select(
                "user_name", "score"
            )
        )
    )
    assert scores.keys() == gaps_by_user.keys()
    assert {user for user, score in scores.items() if score > 0.5} == {
        "fast",
        "metronome",
    }
    assert scores["once"] == scores["resent"] == 0
