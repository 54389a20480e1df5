"""Tests for JSON encoding and decoding of readings and station state. The malformed records are synthetic."""

import json
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, struct, when

from millrace.operators.json_records import (
    READING_FIELDS,
    STATION_STATE_FIELDS,
    decode,
    encode,
)
from millrace.plans.weather.json_feeds import combine_feeds, encode_readings_json
from millrace.plans.weather.state import METRIC_COLUMNS, encode_averages_json, restore
from millrace.sources.saved_table import read_table
from millrace.sql import load_statement
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    make_log_rows,
    collect_rows,
    run_sql,
    make_log_from_values,
)

READINGS = {
    '{"station":"S","temperature":89.6,"humidity":70.0}': ("S", 89.6, 70.0),
    ' {\n"humidity" : -0.5e1 ,\t"station": " S " }': (" S ", 0.0, -5.0),
    "{}": (None, 0.0, 0.0),
    '{"station":null,"temperature":null,"humidity":" \\t"}': (None, 0.0, 0.0),
    '{"station":"","temperature":" 32d ","humidity":"NaN"}': ("", 32.0, math.nan),
    '{"station":"null","temperature":"\\u0033","humidity":1e999}': (
        "null",
        3.0,
        math.inf,
    ),
    '{"station":"\\u006eull","humidity":"\\t"}': ("null", 0.0, 0.0),
    '{"station":1.50}': ("1.50", 0.0, 0.0),
    '{"station":true}': ("true", 0.0, 0.0),
    '{"station":"a\\"b\\\\$1\\u00e9\\ud83d\\ude00\\u001f"}': (
        'a"b\\$1é\U0001f600\x1f',
        0.0,
        0.0,
    ),
    '{"station":"{\\"humidity\\":1}"}': ('{"humidity":1}', 0.0, 0.0),
    '{"\\u0073tatio\\u006E":"S"}': ("S", 0.0, 0.0),
    '{"station":"a","temperature":1,"station":null,"temperature":2}': (None, 2.0, 0.0),
    '{"temperature":1}\n{"temperature":2} and more': (None, 1.0, 0.0),
    '{"station":"' + "x\\n" * 50_000 + '"}': ("x\n" * 50_000, 0.0, 0.0),
}
NULL_PAYLOADS = [None, "", "null", " null\n"]
MALFORMED_PAYLOADS = [
    " ",
    "{",
    "{bad",
    "5",
    '"S"',
    "true",
    "NULL",
    "[]",
    '[{"station":"S"}]',
    "{'station':'S'}",
    '{station:"S"}',
    '{"station":"S",}',
    "{,}",
    '{"station":"S" "humidity":1}',
    '{"Station":"S"}',
    '{"station":"S","x":null}',
    '{"station":["S"]}',
    '{"station":"a\tb"}',
    '{"station":"\\x"}',
    '{"temperature":NaN}',
    '{"temperature":01}',
    '{"temperature":+1}',
    '{"temperature":1.}',
    '{"temperature":true}',
    '{"temperature":"warm"}',
    '{"temperature":"inf"}',
    '{"temperature":{"c":1}}',
    '{"temperature":1',
    "{\x1f1\x1f2\x1f3",
]


def test_decode_handles_valid_null_and_malformed_readings(spark):
    decoded_df = decode(
        make_log_from_values(spark, [*READINGS, *NULL_PAYLOADS, *MALFORMED_PAYLOADS]),
        READING_FIELDS,
    )
    expected = [(payload, "ok", *values) for payload, values in READINGS.items()]
    expected += [(payload, "null", None, None, None) for payload in NULL_PAYLOADS]
    expected += [(payload, "error", None, None, None) for payload in MALFORMED_PAYLOADS]
    assert_rows(
        decoded_df.select(
            "record_value", "status", "station", "temperature", "humidity"
        ),
        expected,
    )


def test_decode_coerces_counts_and_flags_invalid_values(spark):
    counts = {
        "7": 7,
        "-7.9": -7,
        "1.5e1": 15,
        '"7"': 7,
        '" +7 "': 7,
        '""': 0,
        "null": 0,
        str(2**63 - 1): 2**63 - 1,
    }
    counts |= dict.fromkeys(
        [str(2**63), f'"{2**63}"', "1e30", '"7.0"', '"1e1"', '"NaN"', "true", "false"]
    )
    counts |= {
        "9.223372036854775808e18": None,
        "-9.223372036854775808e18": -(2**63),
        "9007199254740993e0": 2**53 + 1,
    }
    counts |= {"0.0012E+4": 12, "-199e-2": -1, "5e-1": 0}
    counts |= {f"0e{'9' * 400}": 0, f"7e-{'9' * 30}": 0, "1e99999999999": None}
    cases = [
        (f'{{"tempCount":{token}}}', "error" if count is None else "ok", count)
        for token, count in counts.items()
    ]
    decoded_df = decode(
        make_log_from_values(spark, [payload for payload, _, _ in cases]),
        STATION_STATE_FIELDS,
    )
    assert_rows(decoded_df.select("record_value", "status", "temp_count"), cases)


@pytest.mark.parametrize(
    "layout", [READING_FIELDS, STATION_STATE_FIELDS], ids=["reading", "state"]
)
def test_strict_decode_raises_only_on_malformed_records(spark, layout):
    assert decode(
        make_log_from_values(spark, ["{}", *NULL_PAYLOADS]), layout, strict=True
    ).count() == 1 + len(NULL_PAYLOADS)
    with pytest.raises(PySparkException, match="Undecodable JSON record: {bad"):
        decode(make_log_from_values(spark, ["{}", "{bad"]), layout, strict=True).select(
            "seq"
        ).collect()


def test_encode_preserves_null_rows_and_null_fields(spark):
    schema = "station string, temperature double, humidity double"
    df = make_df(spark, [(None, 70.0, math.inf), ("gone", 1.0, 1.0)], schema)
    encoded_df = df.select(
        encode(READING_FIELDS, when(col("station").isNull(), struct("*")))
    )
    assert_rows(
        encoded_df,
        [('{"station":null,"temperature":70.0,"humidity":"Infinity"}',), (None,)],
    )


def test_exported_readings_decode_to_hot_readings(spark, odd_dir):
    exported_df = encode_readings_json(spark, odd_dir)
    expected = collect_rows(
        run_sql(odd_dir, load_statement("hot_fahrenheit_readings")).drop_columns("ts")
    )
    assert_rows(exported_df.drop("record_value"), expected)
    assert_rows(
        decode(exported_df.select("seq", "record_value"), READING_FIELDS).drop(
            "record_value", "status"
        ),
        expected,
    )


def test_snapshot_decodes_to_station_averages(spark, odd_dir):
    snapshot_df = encode_averages_json(spark, odd_dir)
    decoded_df = decode(
        snapshot_df.select("record_value"), STATION_STATE_FIELDS
    ).select("station", *METRIC_COLUMNS)
    assert_matches_sql(decoded_df, odd_dir, "station_averages")
    for key, value, count, *_ in collect_rows(snapshot_df):
        parsed = json.loads(value)
        assert list(parsed) == [field.name for field in STATION_STATE_FIELDS]
        assert (parsed["station"], parsed["tempCount"]) == (key, count)


def test_restore_quarantines_invalid_records(spark, tmp_path):
    updates = [
        ("S", '{"tempCount":1}'),
        ("S", "{bad"),
        (None, "{}"),
        ("T", "{}"),
        ("T", None),
        ("U", ""),
        ("U", "{}"),
    ]
    restore(
        make_df(spark, make_log_rows(updates)),
        tmp_path / "state",
        tmp_path / "quarantine",
    )
    assert_rows(
        read_table(spark, tmp_path / "state").select("station", "last_seq"),
        [("S", 0), ("U", 6)],
    )
    assert_rows(
        read_table(spark, tmp_path / "quarantine").select(
            "seq", "record_value", "fault"
        ),
        [(1, "{bad", "undecodable"), (2, "{}", "no_key")],
    )


def test_combine_feeds_reports_malformed_record_counts(spark):
    lines_df = make_log_from_values(spark, ["S,35,40", "S,35", "T,x,1", "U,x,1"])
    averages_df, error_counts = combine_feeds(
        lines_df,
        make_log_from_values(spark, ['{"station":"S","temperature":35}', "{bad", None]),
    )
    assert_rows(averages_df, [("S", 1, 1, 95.0, 20.0)])
    assert error_counts == {
        "line:field_count": 1,
        "line:bad_number": 2,
        "json:error": 1,
    }
