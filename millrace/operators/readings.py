"""Weather analyser transformations, from raw lines to published averages. All support batch and streaming."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, format_string, get, split, when

from millrace.functions.numbers import is_above, is_finite, parse_number
from millrace.functions.strings import strip_padding
from millrace.operators.records import evaluate_once

INPUT_TOPIC = "weather-data"
OUTPUT_TOPIC = "station-averages"
PUBLISH_INTERVAL = timedelta(seconds=30)
HOT_THRESHOLD_C = 30.0
REJECTION_REASONS = ("blank", "field_count", "bad_number")
# Physically plausible sensor ranges, inclusive.
TEMPERATURE_RANGE_C = (-90.0, 60.0)
HUMIDITY_RANGE = (0.0, 100.0)
# Output format: station, average temperature (Fahrenheit) and average humidity.
AVERAGES_FORMAT = "%s : Temperature moyenne = %.1f F , Humidite moyenne = %.1f %%"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``station``, ``temperature`` (Celsius), ``humidity`` and a rejection ``reason`` (null if valid).

    A valid line is ``station,temperature,humidity``. Quotes are treated literally, and trailing empty
    fields are ignored. On a rejected line, ``station`` is still the name before the first comma.
    """
    value = col("record_value")
    station, temperature, humidity, extra_fields = (
        get("_fields", index) for index in range(4)
    )
    parsed = evaluate_once(
        evaluate_once(lines, _fields=split(value, ",", 4)),
        _three_fields=(humidity != "")
        & (extra_fields.isNull() | extra_fields.rlike(r"\A,*+\z")),
        temperature=parse_number(temperature),
        humidity=parse_number(humidity),
    )
    has_invalid_number = col("temperature").isNull() | col("humidity").isNull()
    reason = (
        when(col("_three_fields"), when(has_invalid_number, "bad_number"))
        .when(strip_padding(value) != "", "field_count")
        .otherwise("blank")
    )
    return parsed.withColumns(
        {"station": strip_padding(station), "reason": reason}
    ).drop("_fields", "_three_fields")


def accepted(classified: DataFrame) -> DataFrame:
    """Return the valid readings from classified lines."""
    return classified.filter(col("reason").isNull()).drop(
        "record_key", "record_value", "reason"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines into valid readings, without filtering by temperature. The input key is ignored."""
    return accepted(classify_lines(lines))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines unchanged, with their rejection ``reason``."""
    return (
        classify_lines(lines)
        .filter(col("reason").isNotNull())
        .select(*lines.columns, "reason")
    )


def is_hot(threshold_c: float = HOT_THRESHOLD_C) -> Column:
    """Check that the Celsius temperature is strictly above the threshold. Infinity passes; NaN does not."""
    return is_above(col("temperature"), threshold_c)


def has_finite_temperature() -> Column:
    return is_finite(col("temperature"))


def has_finite_numbers() -> Column:
    return has_finite_temperature() & is_finite(col("humidity"))


def is_plausible() -> Column:
    return col("temperature").between(*TEMPERATURE_RANGE_C) & col("humidity").between(
        *HUMIDITY_RANGE
    )


def celsius_to_fahrenheit(celsius: Column) -> Column:
    return celsius * 1.8 + 32.0


def convert_to_fahrenheit(readings: DataFrame) -> DataFrame:
    return readings.withColumn("temperature", celsius_to_fahrenheit(col("temperature")))


def get_hot_readings_fahrenheit(
    readings: DataFrame, threshold_c: float = HOT_THRESHOLD_C
) -> DataFrame:
    """Return the readings above the threshold, converted to Fahrenheit."""
    return convert_to_fahrenheit(readings.filter(is_hot(threshold_c)))


def means() -> list[Column]:
    """Return the ``temp_average`` and ``humidity_average`` aggregate expressions."""
    return [
        avg("temperature").alias("temp_average"),
        avg("humidity").alias("humidity_average"),
    ]


def sum_by_station(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute sums and counts per station. Partial aggregation reduces skewed stations before the shuffle."""
    return readings.groupBy("station", *extra_keys).agg(
        F.sum("temperature").alias("temp_sum"),
        F.count("*").alias("temp_count"),
        F.sum("humidity").alias("humidity_sum"),
        F.count("*").alias("humidity_count"),
    )


def with_averages(sums: DataFrame) -> DataFrame:
    """Add averages to the sums and counts to form the station state. A zero count gives an average of 0.0."""
    state_cols = []
    for measure in ("temp", "humidity"):
        total = col(f"{measure}_sum")
        count = col(f"{measure}_count")
        state_cols += [
            total,
            count,
            when(count != 0, total / count).otherwise(0.0).alias(f"{measure}_average"),
        ]
    other_cols = [
        name for name in sums.columns if not name.startswith(("temp_", "humidity_"))
    ]
    return sums.select(*other_cols, *state_cols)


def station_state(
    readings: DataFrame, threshold_c: float = HOT_THRESHOLD_C
) -> DataFrame:
    """Compute per-station sums, counts and averages of hot readings in Fahrenheit. NaN and infinities propagate."""
    return with_averages(
        sum_by_station(get_hot_readings_fahrenheit(readings, threshold_c))
    )


def format_averages() -> Column:
    """Format the output line from ``station``, ``temp_average`` and ``humidity_average``.

    Averages are first rounded to nine decimals so that summation order cannot affect how ties round.
    """
    return format_string(
        AVERAGES_FORMAT,
        "station",
        F.round("temp_average", 9),
        F.round("humidity_average", 9),
    )


def to_records(state: DataFrame) -> DataFrame:
    """Convert station state to output records keyed by station, with the formatted averages as the value."""
    return state.select(
        col("station").alias("record_key"), format_averages().alias("record_value")
    )
