"""Tests for the weather analyser's rules and batch jobs. All sensor lines are synthetic."""

import bisect
import itertools
import random
import statistics
from collections import defaultdict
from fractions import Fraction

from millrace.operators import readings
from millrace.plans.weather.averages import moving_averages
from millrace.plans.weather.daily_table import load_increment, read_daily
from millrace.plans.weather.robust import clipped_means, temperature_quantiles
from tests.support import (
    assert_rows,
    timestamp_at,
    make_df,
    collect_rows,
    make_log_from_values,
)

READING_SCHEMA = (
    "seq bigint, ts timestamp, station string, temperature double, humidity double"
)


def make_readings_df(spark, values):
    rows = [
        (seq, timestamp_at(seq), station, float(celsius), 50.0)
        for seq, (station, celsius) in enumerate(values)
    ]
    return make_df(spark, rows, READING_SCHEMA)


def fahrenheit_by_station(values):
    temps_by_station = defaultdict(list)
    for station, celsius in values:
        temps_by_station[station].append(celsius * 1.8 + 32)
    return temps_by_station


def test_rejection_reasons(spark):
    cases = {
        None: ["S,31,50,,", " S , 31 , 50 ", ",31,50", "S,32d,0x1p5", "S,NaN,-5"],
        "blank": [None, "", " \t\x00"],
        "field_count": [
            "S",
            "S,31",
            "S,31,",
            "S,31,50,x",
            "S,31,50, ",
            "S,31,50,\n",
            "S,31,,1",
            ",,",
            '"a,b",31,50',
        ],
        "bad_number": [
            "S,,50",
            "S,31, ",
            "S,abc,50",
            "S,inf,50",
            "station,temperature,humidity",
        ],
    }
    expected = [(line, reason) for reason, lines in cases.items() for line in lines]
    classified_df = readings.classify_lines(
        make_log_from_values(spark, [line for line, _ in expected])
    )
    assert_rows(classified_df.select("record_value", "reason"), expected)


def test_published_means(spark):
    lines = [
        "A,32.0,70",
        " B ,35,50",
        "B,40,45",
        "A,28,60",
        "cool,30.0,1",
        "cool,NaN,1",
    ]
    lines += [
        "tie,35,47",
        "tie,35,47.5",
        "inf,Infinity,50",
        "nan,31,NaN",
        "both,31,Infinity",
        "both,31,-Infinity",
    ]
    means = {"A": ("89.6", "70.0"), "B": ("99.5", "47.5"), "tie": ("95.0", "47.3")}
    means |= {
        "inf": ("Infinity", "50.0"),
        "nan": ("87.8", "NaN"),
        "both": ("87.8", "NaN"),
    }
    assert_rows(
        readings.to_records(
            readings.station_state(
                readings.parse_lines(make_log_from_values(spark, lines))
            )
        ),
        [
            (name, f"{name} : Temperature moyenne = {t} F , Humidite moyenne = {h} %")
            for name, (t, h) in means.items()
        ],
    )


def test_moving_average_keeps_precision_after_extreme_value_leaves_window(spark):
    rows = [
        (0, timestamp_at(hours=1), "S", 35.0, 1e300),
        (1, timestamp_at(hours=2), "S", 35.0, 1.0),
        (2, timestamp_at(hours=25), "S", 35.0, 2.0),
    ]
    result_df = moving_averages(make_df(spark, rows, READING_SCHEMA)).select(
        "seq", "readings", "humidity_average"
    )
    assert_rows(result_df, [(0, 1, 1e300), (1, 2, 5e299), (2, 2, 1.5)])


def exact_clipped_means(values):
    for station, temps in fahrenheit_by_station(values).items():
        history = [list(map(Fraction, temps))]
        while len(history) < 2 or history[-1] != history[-2]:
            mean, variance = statistics.mean(history[-1]), statistics.pvariance(
                history[-1]
            )
            deviations = {
                value: max(abs(value - mean) - Fraction(1, 10**6), 0)
                for value in history[-1]
            }
            history.append(
                [
                    value
                    for value in history[-1]
                    if deviations[value] ** 2 <= 9 * variance
                ]
            )
        yield station, len(history[-1]), len(temps) - len(history[-1]), len(
            history
        ) - 2, float(mean)


def test_clipped_means_match_brute_force(spark):
    rng = random.Random(0)
    values = [("cascade", round(rng.gauss(20, 1), 1)) for _ in range(200)]
    values += [("cascade", 30.0**n) for n in range(2, 6)]
    values += (
        [("constant", 20.1)] * 40 + [("calm", n) for n in range(30)] + [("single", 5)]
    )
    values += (
        [("ten", 0)] * 9 + [("ten", 999)] + [("eleven", 0)] * 10 + [("eleven", 999)]
    )
    values += [("huge", n) for n in (*range(30), 1e300)] + [
        ("huge among ten", n) for n in (*range(9), -3e200)
    ]
    for size, spike in itertools.product((19_000, 21_000), (5e306, 9e307)):
        values += [
            (f"{size} and {spike}", n)
            for n in (*(20 + n / size for n in range(size)), *[spike] * 30, -spike)
        ]
    expected = list(exact_clipped_means(values))
    assert max(row[3] for row in expected) >= 4

    non_finite = [("calm", "nan"), ("none", "inf")]
    overflowing = [("overflow", 1e308)] + [("overflow", 10)] * 20
    result_df = clipped_means(
        make_readings_df(spark, values + non_finite + overflowing)
    )
    assert_rows(result_df, [*expected, ("overflow", 20, 1, 1, 50.0)])


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(0)
    values = [
        (f"S{size}", round(rng.gauss(25, 8), 2))
        for size in (1, 2, 3, 10, 99, 30_000)
        for _ in range(size)
    ]
    temps_by_station = {
        station: sorted(temps)
        for station, temps in fahrenheit_by_station(values).items()
    }
    result = collect_rows(
        temperature_quantiles(
            make_readings_df(spark, [*values, ("S1", "nan")]).repartition(7)
        )
    )
    assert len(result) == len(temps_by_station)
    for station, count, *estimates in result:
        temps, rank_tolerance = temps_by_station[station], 0.01 * count + 1
        assert count == len(temps)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in temps
            assert (
                bisect.bisect_left(temps, estimate) + 1 - rank_tolerance
                <= quantile * count
            )
            assert (
                bisect.bisect_right(temps, estimate) + rank_tolerance
                >= quantile * count
            )


def test_daily_table_merges_late_readings_once_without_rewriting_other_partitions(
    spark, tmp_path
):
    lines_df = make_df(
        spark,
        [
            (1, timestamp_at(0), None, "S,10,40"),
            (2, timestamp_at(days=1), None, "S,20,50"),
            (3, timestamp_at(5), None, "S,40,60"),
        ],
    )
    load_increment(lines_df, tmp_path, through_seq=2)
    original_files = sorted((tmp_path / "event_date=2025-06-03").rglob("*"))
    for through_seq in (None, None, 2):
        load_increment(lines_df, tmp_path, through_seq)
    assert (
        original_files
        and sorted((tmp_path / "event_date=2025-06-03").rglob("*")) == original_files
    )
    assert_rows(
        read_daily(spark, tmp_path),
        [
            ("S", timestamp_at(0).date(), 2, 1, 50.0, 104.0, 77.0, 50.0),
            ("S", timestamp_at(days=1).date(), 1, 0, 68.0, 68.0, 68.0, 50.0),
        ],
    )
