"""Encode and decode readings and station state as flat JSON objects. Supports batch and streaming.

Decoding is stricter than ``from_json`` allows: it must reject unknown fields, distinguish ``1.5`` from
``"1.5"`` and preserve the original text of a number in a string field. A single regex therefore
validates the object's structure and extracts each field's token, which is then cast to its type.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    get,
    get_json_object,
    lit,
    ltrim,
    raise_error,
    regexp_extract,
    regexp_replace,
    rpad,
    split,
    struct,
    substring_index,
    to_json,
    when,
)

from millrace.functions.numbers import parse_number
from millrace.functions.strings import strip_padding
from millrace.operators.records import evaluate_once


@dataclass(frozen=True)
class JsonField:
    """Maps a JSON field to a column name and data type."""

    name: str
    column: str
    type: str


JsonSchema = tuple[JsonField, ...]

READING_FIELDS: JsonSchema = (
    JsonField("station", "station", "string"),
    JsonField("temperature", "temperature", "double"),
    JsonField("humidity", "humidity", "double"),
)
STATION_STATE_FIELDS: JsonSchema = (
    JsonField("station", "station", "string"),
    JsonField("tempSum", "temp_sum", "double"),
    JsonField("tempCount", "temp_count", "bigint"),
    JsonField("tempAverage", "temp_average", "double"),
    JsonField("humiditySum", "humidity_sum", "double"),
    JsonField("humidityCount", "humidity_count", "bigint"),
    JsonField("humidityAverage", "humidity_average", "double"),
)

# RFC 8259 tokens. Possessive quantifiers keep matching linear and avoid stack overflows.
_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NUMBER_PARTS = r"(-?)(\d++)\.?(\d*+)[eE](.+)"
_MAX_COUNT_DIGITS = 19
_SCALAR = f"{_NUMBER}|{_STRING}|true|false|null"
# Valid tokens never contain raw control characters, so this is a safe delimiter.
_SEPARATOR = "\x1f"


def encode(schema: JsonSchema, struct_col: Column | None = None) -> Column:
    """Serialize the schema's columns as a JSON object, reading them from ``struct_col`` if given.

    A null struct stays null. Null fields are written, and NaN and infinities become strings.
    """
    get_column = col if struct_col is None else struct_col.getField
    payload = struct(*(get_column(field.column).alias(field.name) for field in schema))
    json_text = to_json(payload, {"ignoreNullFields": "false"})
    return json_text if struct_col is None else when(struct_col.isNotNull(), json_text)


def decode(records: DataFrame, schema: JsonSchema, strict: bool = False) -> DataFrame:
    """Parse JSON values, adding ``status`` and the schema's columns (null unless the status is ``ok``).

    The status is ``null`` for a null or empty value and for the literal ``null``. It is ``error`` for
    anything else that is not a flat object of known fields. Missing, null and blank numbers default
    to 0, numbers may be quoted, duplicate fields take the last value, and trailing text is ignored.
    With ``strict``, an ``error`` record fails the job.
    """
    value = col("record_value")
    replacement = _SEPARATOR.join(f"${group}" for group in range(1, len(schema) + 2))
    tokens = split(
        regexp_replace(value, _object_pattern(schema), replacement), _SEPARATOR
    )
    parsed_df = evaluate_once(
        evaluate_once(records, _tokens=tokens),
        **{
            field.column: _PARSERS[field.type](get("_tokens", index))
            for index, field in enumerate(schema, 1)
        },
    )

    is_valid = get("_tokens", 0) == "{"
    for field in schema:
        if field.type != "string":
            is_valid &= col(field.column).isNotNull()
    is_null = value.isNull() | value.rlike(rf"\A(?:{_SPACE}null{_SPACE})?\z")
    decoded_df = parsed_df.withColumns(
        {
            "status": when(is_valid, "ok").when(is_null, "null").otherwise("error"),
            **{field.column: when(is_valid, col(field.column)) for field in schema},
        }
    ).drop("_tokens")
    if not strict:
        return decoded_df
    # Use a filter so that column pruning cannot remove the check when the caller never reads the status.
    decode_error = raise_error(concat(lit("Undecodable JSON record: "), value))
    return decoded_df.filter(
        when(col("status") == "error", decode_error.cast("boolean")).otherwise(True)
    )


def _object_pattern(schema: JsonSchema) -> str:
    """Build a regex that matches any text. A valid object captures group 1 plus one group per field present."""
    field_pattern = "|".join(
        f"{_name_pattern(field.name)}{_SPACE}:{_SPACE}({_SCALAR})" for field in schema
    )
    field_terminator = rf'{_SPACE}(?:,{_SPACE}(?=")|(?=\}}))'
    return rf"(?s)\A(?:{_SPACE}(\{{){_SPACE}(?:(?:{field_pattern}){field_terminator})*+\}}|).*"


def _name_pattern(name: str) -> str:
    """Build a regex for a quoted field name in which any character may be a Unicode escape."""
    escaped = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
    return f'"(?:{name}|{escaped})"'


def _text(token: Column) -> Column:
    """Return a string token's unescaped content or another scalar's raw text. Missing and null tokens give null."""
    return (
        when(token.contains("\\"), get_json_object(token, "$"))
        .when(token.startswith('"'), btrim(token, lit('"')))
        .when(~token.isin("", "null"), token)
    )


def _parse_double(token: Column) -> Column:
    text = strip_padding(_text(token))
    return (
        when(token.isin("", "null"), 0.0)
        .when(~token.startswith('"'), token.try_cast("double"))
        .when(text == "", 0.0)
        .otherwise(parse_number(text))
    )


def _parse_bigint(token: Column) -> Column:
    """Parse a token as a bigint. Numbers are truncated, strings must be integers, and both must fit in 64 bits."""
    text = strip_padding(_text(token))
    from_string = when(text == "", 0).when(
        text.rlike(r"\A[+-]?\d++\z"), text.try_cast("bigint")
    )
    return (
        when(token.isin("", "null"), 0)
        .when(token.startswith('"'), from_string)
        .when(token.isin("true", "false"), None)
        .when(
            token.contains("e") | token.contains("E"),
            _expand_exponent(token).try_cast("bigint"),
        )
        .otherwise(substring_index(token, ".", 1).try_cast("bigint"))
    )


def _expand_exponent(number: Column) -> Column:
    """Expand scientific notation to the digits of its integer part, or null if there are too many.

    Shifting the decimal point avoids the precision loss of casting to a double.
    """
    sign, integer, fraction, exponent = (
        regexp_extract(number, _NUMBER_PARTS, group) for group in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer, fraction), lit("0"))
    length = F.length(digits) - F.length(fraction) + exponent.try_cast("double")
    return when((digits == "") | (length <= 0), "0").when(
        length <= _MAX_COUNT_DIGITS,
        concat(sign, rpad(digits, length.try_cast("int"), "0")),
    )


_PARSERS = {"string": _text, "double": _parse_double, "bigint": _parse_bigint}
