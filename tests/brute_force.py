"""Pure-Python, record-at-a-time reference implementations of the application logic."""

import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

TRIM_CHARS = "".join(map(chr, range(33)))


def clean(value: str | None) -> str:
    return re.sub("[ \t-\r]+", " ", (value or "").strip(TRIM_CHARS)).upper()


def reason(text: str) -> str | None:
    if not text:
        return "empty"
    if len(text.encode("utf-16-be")) > 200:
        return "too_long"
    return next(
        (f"forbidden:{word}" for word in ("HACK", "SPAM", "XXX") if word in text), None
    )


def number(text: str) -> float | None:
    text = text.strip(TRIM_CHARS)
    unsigned = text[1:] if text[:1] in ("+", "-") else text
    if unsigned in ("NaN", "Infinity"):
        return float(text)
    numeric_part = text[:-1] if text[-1:] in tuple("dDfF") else text
    try:
        if (
            unsigned[:2].lower() == "0x"
            and "p" in numeric_part.lower()
            and not set(numeric_part) & set(TRIM_CHARS)
        ):
            return float.fromhex(numeric_part)
        return (
            float(numeric_part) if set(numeric_part) <= set("0123456789.eE+-") else None
        )
    except OverflowError:
        return -math.inf if text[0] == "-" else math.inf
    except ValueError:
        return None


def reading(line: str | None) -> tuple[str, float, float] | None:
    fields = (line or "").rstrip(",").split(",")
    measurements = [number(field) for field in fields[1:]]
    return (
        (fields[0].strip(TRIM_CHARS), *measurements)
        if len(fields) == 3 and None not in measurements
        else None
    )


def format_mean(mean: float) -> str:
    if not math.isfinite(mean):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[str(mean)]
    return str(Decimal(f"{mean:.9f}").quantize(Decimal("0.1"), ROUND_HALF_UP))


def published_averages(lines: list[str | None]) -> dict[str, str]:
    hot_readings = defaultdict(list)
    for station, celsius, humidity in filter(None, map(reading, lines)):
        if celsius > 30:
            hot_readings[station].append((celsius * 1.8 + 32, humidity))
    means = {
        station: [format_mean(sum(column) / len(rows)) for column in zip(*rows)]
        for station, rows in hot_readings.items()
    }
    return {
        station: f"{station} : Temperature moyenne = {temperature} F , Humidite moyenne = {humidity} %"
        for station, (temperature, humidity) in means.items()
    }


def click_counts(records: list[tuple]) -> Counter:
    keys = [key for key, value in records if value is not None]
    return Counter(
        [("user", key) for key in keys if key is not None]
        + [("total", "totalClicks")] * len(keys)
    )


def area_under_roc(scores: list, labels: list[bool]) -> float:
    positives = [score for score, label in zip(scores, labels) if label]
    negatives = [score for score, label in zip(scores, labels) if not label]
    return (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )
