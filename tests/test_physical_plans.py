"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql.functions import lit

from millrace.catalog import all_queries
from millrace.operators.ordered import RunningSum, scan
from millrace.operators.readings import parse_lines
from millrace.sources.tables import load

QUERIES = all_queries()


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def parse_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("route_records", 0),
        ("validate_with_term_list", 0),
        ("parse_readings", 0),
        ("decode_averages_json", 0),
        ("station_averages", 1),
        ("station_humidity_fit", 1),
        ("click_counts", 1),
        ("read_records", 1),
    ],
)
def test_core_queries_scan_once_without_extra_shuffles(
    spark, odd_dir, explain, name, shuffles
):
    operators = parse_operators(explain(QUERIES[name](spark, odd_dir)))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert "BatchEvalPython" not in operators


def test_lines_are_split_once_and_unused_columns_are_pruned(spark, odd_dir, explain):
    plan = explain(QUERIES["station_averages"](spark, odd_dir))
    assert plan.count("split(") == 1
    assert "ReadSchema: struct<record_value:string>" in plan
    assert "partial_sum" in plan


def test_record_metadata_filters_are_pushed_down_through_parser(
    spark, odd_dir, explain
):
    plan = explain(parse_lines(load(spark, odd_dir, "weather_lines")).filter("seq > 5"))
    assert "GreaterThan(seq,5)" in plan


@pytest.mark.parametrize("name", ["hottest_stations_daily", "sample_dead_letters"])
def test_rank_limits_apply_before_the_shuffle(spark, odd_dir, explain, name):
    assert (
        parse_operators(explain(QUERIES[name](spark, odd_dir))).count(
            "WindowGroupLimit"
        )
        == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "running_counts",
        "running_averages",
        "counts_as_of",
        "sequence_records",
        "late_record_report",
    ],
)
def test_record_windows_are_partitioned_by_slice(spark, odd_dir, explain, name):
    plan = explain(QUERIES[name](spark, odd_dir))
    window_specs = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert window_specs and all("_slice" in spec for spec in window_specs)
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        parse_operators(plan)
    )


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("running_counts", "click_log", 1),
        ("counts_as_of", "click_log", 2),
    ],
)
def test_large_tables_have_no_redundant_scans(
    spark, odd_dir, explain, name, table, scans
):
    plan = explain(QUERIES[name](spark, odd_dir))
    assert plan.count(f"{table}.parquet") == scans and "Python" not in plan


def test_slice_lookup_is_logarithmic_in_slice_count(spark, explain):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    df = session.range(50_000).union(session.range(-50_000, 0))
    plan = explain(scan(df, [], ["id"], rank=RunningSum(lit(1))))
    steps_for_800_slices, num_lookups = 10, 2
    assert plan.count("<= _position") == steps_for_800_slices * num_lookups


def test_reconciliation_pushes_down_timestamp_filter_and_avoids_joins(
    spark, odd_dir, explain
):
    plan = explain(QUERIES["reconcile_requests_clicks"](spark, odd_dir))
    assert "GreaterThanOrEqual(ts," in plan
    assert not any("Join" in operator for operator in parse_operators(plan))
