"""Strict JSON codec for reading payloads, as JVM-side column expressions.

A payload is accepted only if it is one JSON object in double-quoted syntax whose
keys are all reading fields (case-sensitive). Parsing runs inside Spark's JSON
reader, so decoding stays in whole-stage code and never goes through Python.

Decoding rules:

* ``malformed``      empty, not JSON, single quotes, bare NaN/Infinity, trailing text,
                     or a JSON value that is not an object (``null``, arrays, strings)
* ``unknown_field``  a key outside the reading fields (``Value`` is unknown)
* ``bad_value``      ``value`` is not a number, a numeric string, null or absent

A repeated key keeps its last value. ``value`` becomes a 32-bit float (overflow to
Infinity, underflow to 0.0) and a null or absent value becomes 0.0. Other fields
keep strings verbatim and write numbers as their JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.schemas import READING_FIELDS

MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
BAD_VALUE = "bad_value"
DECODE_REASONS = (MALFORMED, UNKNOWN_FIELD, BAD_VALUE)

_CORRUPT = "_corrupt_record"

# Every field is read as text first, so that numbers, numeric strings and odd
# values can be told apart by rule instead of by the JSON reader's coercions.
_PARSE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in READING_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)

_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# A decimal number, or NaN / Infinity spelled out, as the value text may hold.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^(NaN|[+-]?Infinity)\z"

# How the JSON reader hands over a number in a text field: rewritten, not as sent.
_REWRITTEN = r'^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z|^"-?Infinity"\z'

# JSON whitespace at either end of a payload; once it is removed, the payload
# must start with "{" and end with "}", so text after a parsed object is rejected.
_EDGE_SPACE = " \t\r\n"


def parse_steps(payload: Column) -> tuple[Column, Column, Column]:
    """The two JSON parses of a payload: (text, parsed struct, key list)."""
    text = payload.cast("string")
    return text, F.from_json(text, _PARSE_SCHEMA, _STRICT_JSON), F.json_object_keys(text)


def _as_sent(text: Column, name: str, value: Column) -> Column:
    """A number keeps its JSON text, such as ``1.50``; everything else is left alone.

    The last entry of the name counts. If it is quoted, it was no number.
    """
    sent = F.regexp_extract(text, rf'(?s).*"{name}"\s*:\s*(?:"|(-?[0-9][0-9.eE+\-]*)\s*[,}}])', 1)
    same = sent.try_cast("double") == F.replace(value, F.lit('"'), F.lit("")).try_cast("double")
    # Digits, signs and quotes sort before ":", and times hold one, so most texts need no pattern.
    return F.when((value < ":") & ~value.contains(":") & value.rlike(_REWRITTEN), F.when(same, sent).otherwise(value)).otherwise(value)


def _one_value(text: Column) -> Column:
    """No text follows the object. Only a second closing brace can hide some."""
    braces = F.char_length(text) - F.char_length(F.replace(text, F.lit("}"), F.lit("")))
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"r":'), text, F.lit("}")))) == 1
    return F.when(braces > 1, F.coalesce(in_array & in_object, F.lit(False))).otherwise(True)


def classify(text: Column, parsed: Column, keys: Column) -> Column:
    """Decoded struct from the parse results of :func:`parse_steps`."""
    allowed = F.array(*[F.lit(name) for name in READING_FIELDS])
    value_text = F.when(parsed["value"].startswith('"'), _as_sent(text, "value", parsed["value"])).otherwise(parsed["value"])
    stripped = F.btrim(text, F.lit(_EDGE_SPACE))
    one_object = stripped.startswith("{") & stripped.endswith("}")
    malformed = (
        text.isNull()
        | parsed.isNull()
        | parsed[_CORRUPT].isNotNull()
        | ~one_object
        | ~F.is_valid_utf8(text)
        | ~_one_value(text)
    )
    unknown = F.coalesce(F.size(F.array_except(keys, allowed)) > 0, F.lit(True))
    bad_value = value_text.isNotNull() & ~value_text.rlike(NUMERIC_TEXT)

    reason = (
        F.when(malformed, F.lit(MALFORMED))
        .when(unknown, F.lit(UNKNOWN_FIELD))
        .when(bad_value, F.lit(BAD_VALUE))
    )
    value = F.when(value_text.isNull(), F.lit(0.0).cast("float")).otherwise(
        value_text.try_cast("float")
    )
    return F.struct(
        _as_sent(text, "device_id", parsed["device_id"]).alias("device_id"),
        _as_sent(text, "timestamp", parsed["timestamp"]).alias("timestamp"),
        _as_sent(text, "sensor_type", parsed["sensor_type"]).alias("sensor_type"),
        value.alias("value"),
        _as_sent(text, "unit", parsed["unit"]).alias("unit"),
        reason.alias("reason"),
    )


def parse_payload(payload: Column) -> Column:
    """Decode a binary or string payload column into a struct.

    The struct holds the five reading fields (``value`` as float) and ``reason``,
    which is null for an accepted payload and one of :data:`DECODE_REASONS`
    otherwise. Field values of rejected payloads are not meaningful. For whole
    tables prefer :func:`sensorflow.operators.readings.decode_all`, which makes
    sure each payload is parsed once.
    """
    return classify(*parse_steps(payload))


def encode_payload(
    device_id: Column, timestamp: Column, sensor_type: Column, value: Column, unit: Column
) -> Column:
    """UTF-8 JSON bytes of one reading object with exactly the five fields.

    Nulls are written as JSON null. A float value is written in its shortest
    round-trip form; NaN and the infinities are written as the strings ``"NaN"``,
    ``"Infinity"`` and ``"-Infinity"``, which the strict decoder reads back.
    """
    value_json = F.when(F.isnan(value), F.lit("NaN")).when(
        value == F.lit(float("inf")), F.lit("Infinity")
    ).when(value == F.lit(float("-inf")), F.lit("-Infinity"))
    body = F.to_json(
        F.struct(
            device_id.alias("device_id"),
            timestamp.alias("timestamp"),
            sensor_type.alias("sensor_type"),
            value.alias("value"),
            unit.alias("unit"),
        ),
        {"ignoreNullFields": "false"},
    )
    # Special floats go in as quoted text; finite ones keep the JSON number form.
    special = F.to_json(
        F.struct(
            device_id.alias("device_id"),
            timestamp.alias("timestamp"),
            sensor_type.alias("sensor_type"),
            value_json.alias("value"),
            unit.alias("unit"),
        ),
        {"ignoreNullFields": "false"},
    )
    text = F.when(value_json.isNotNull(), special).otherwise(body)
    return F.encode(text, "UTF-8")
