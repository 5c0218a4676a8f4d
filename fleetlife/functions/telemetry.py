"""Decoding and encoding telemetry messages with native JSON functions.

One ``from_json`` pass per message extracts all 27 fields.  Numbers are
parsed as doubles, because producers send whole numbers as ``1.0``; the
integer fields then keep a value only when it is whole.  Strings,
booleans, arrays and objects where a number belongs give NULL.  A message
that is not a JSON object, or not valid UTF-8, gives NULL fields and keeps
its text in ``corrupt_record``.  The functions are plain column
expressions, so they work on batch tables and streams alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlife.schema import FLOAT_COLUMNS, JSON_KEYS, TELEMETRY_COLUMNS

_FIELDS = [T.StructField(JSON_KEYS[c], T.DoubleType()) for c in TELEMETRY_COLUMNS]
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
#: Whole numbers up to this one are exact as doubles.
_EXACT = 2**53


def _parsed(text: Column, valid: Column) -> tuple[Column, str]:
    """The payload and a closing marker as an array of structs, and the marker's key.

    A payload is read as the first element of an array that closes with a marker
    object: only a single JSON object leaves exactly these two elements.  The
    marker's key is new in every call, so no payload can hold it.
    """
    end = f"end_{uuid.uuid4().hex}"
    schema = T.ArrayType(T.StructType([*_FIELDS, T.StructField(end, T.IntegerType())]))
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{end}":1}}]'))
    return F.from_json(F.when(valid, marked), schema, _JSON_OPTIONS), end


def _whole(x: Column, type_name: str) -> Column:
    """A double that is a whole number, as an integer type; else NULL."""
    return F.when(x == F.floor(x), x.try_cast(type_name))


def _whole_id(text: Column, x: Column) -> Column:
    """An engine id; beyond the exact doubles it is read again from the payload's digits."""
    digits = F.get_json_object(text, "$.id").try_cast("decimal(38,6)")
    return F.when(F.abs(x) < _EXACT, _whole(x, "bigint")).when(x.isNotNull() & (digits == F.floor(digits)), digits.try_cast("bigint"))


def _fields(text: Column, valid: Column, parsed: Column, end: str) -> list[Column]:
    """The 27 typed columns and ``corrupt_record`` from a parsed payload."""
    first, last = F.get(parsed, F.lit(0)), F.get(parsed, F.lit(1))
    is_object = F.coalesce(valid & (F.size(parsed) == 2) & first.isNotNull() & (last[end] == 1), F.lit(False))
    cols: list[Column] = []
    for c in TELEMETRY_COLUMNS:
        raw = F.when(is_object, first[JSON_KEYS[c]])
        if c == "id":
            out = _whole_id(text, raw)
        elif c in ("cycle", "max_cycle"):
            out = _whole(raw, "int")
        else:
            out = raw.try_cast("float")
        cols.append(out.alias(c))
    corrupt = (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(~valid, F.make_valid_utf8(text))
        .when(is_object, F.lit(None).cast("string"))
        .otherwise(text)
    )
    cols.append(corrupt.alias("corrupt_record"))
    return cols


def with_decoded(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """``messages`` and the 27 typed telemetry columns plus ``corrupt_record`` of each payload, parsed once."""
    text = F.col(value).cast("string")
    valid = F.is_valid_utf8(text)
    parsed, end = _parsed(text, valid)
    staged = messages.withColumns({"_text": text, "_valid": valid, "_parsed": parsed})
    return staged.select(*messages.columns, *_fields(F.col("_text"), F.col("_valid"), F.col("_parsed"), end))


def decode_telemetry(messages: DataFrame, value: str = "msg_value", seq: str = "msg_offset") -> DataFrame:
    """One typed reading per message: ``seq``, the 27 fields, ``corrupt_record``.

    Works on a batch table or a stream with the topic's columns.  Repeated
    messages stay separate rows; the row count equals the message count.
    The payload is parsed once into a struct column and the fields are
    taken from it in a second projection, which keeps the plan small.
    """
    text = F.col(value).cast("string")
    valid = F.is_valid_utf8(text)
    parsed, end = _parsed(text, valid)
    staged = messages.select(
        F.col(seq).cast("bigint").alias("seq"),
        text.alias("_text"),
        valid.alias("_valid"),
        parsed.alias("_parsed"),
    )
    return staged.select("seq", *_fields(F.col("_text"), F.col("_valid"), F.col("_parsed"), end))


def encode_telemetry_value(df: DataFrame) -> Column:
    """UTF-8 JSON bytes of one reading with exactly the 27 telemetry keys.

    NULL and NaN become JSON null; the lifetime travels as ``MaxCycle``.
    """
    fields = []
    for c in TELEMETRY_COLUMNS:
        col = F.col(c)
        if c in FLOAT_COLUMNS:
            col = F.when(~F.isnan(col), col)
        fields.append(col.alias(JSON_KEYS[c]))
    return F.encode(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), "UTF-8")
