"""The topic's wire format: one UTF-8 JSON object per reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from roadpulse.schema import SINK_TO_WIRE, WIRE_SCHEMA, WIRE_TO_SINK


def encode_reading(columns: list[str], ts_col: str = "reading_ts") -> Column:
    """One JSON object per row under the wire field names.

    ``to_json`` leaves null fields out; the reading time is written as ISO-8601
    UTC with milliseconds and 'Z' (session zone UTC).
    """
    fields = []
    for name in columns:
        if name == ts_col:
            fields.append(F.date_format(F.col(name), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("Timestamp"))
        else:
            fields.append(F.col(name).alias(SINK_TO_WIRE[name]))
    return F.to_json(F.struct(*fields))


def json_object(text: Column) -> Column:
    """The one JSON object that ``text`` holds, as a variant; null for anything else.

    The text must parse both as the only element of an array and as the only
    value of an object: text that closes the bracket itself, or that goes on
    after its object, fails one of them. If its first closing brace is its last
    character, it can do neither, and the second parse is enough. Objects with a
    repeated key are not accepted, since it would be left open which value counts.
    """
    opened = text.startswith("{") | F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    valid = F.when(F.is_valid_utf8(text) & opened, text)
    closed_once = F.locate("}", text) == F.length(text)
    alone = closed_once | F.try_parse_json(F.concat(F.lit("["), valid, F.lit("]"))).isNotNull()
    member = F.when(alone, F.try_parse_json(F.concat(F.lit('{"m":'), valid, F.lit("}"))))
    return F.variant_get(member, "$.m", "variant")


def decode_messages(messages: DataFrame, keep: list[str], payload: str = "payload") -> DataFrame:
    """Decode every message of a topic frame, keeping the ``keep`` columns beside the fields.

    A payload decodes when its bytes are valid UTF-8 and hold one JSON object.
    Fields match by exact wire name; a field of the wrong JSON type is null (a
    number is no text, and a quoted number no number) and extra fields are
    ignored. Undecodable payloads give ``decoded`` false and null fields.
    """
    text = F.col(payload).cast("string")
    staged = messages.select(*keep, json_object(text).alias("_object"), F.from_json(text, WIRE_SCHEMA).alias("_wire"))
    decoded, fields = F.col("_object").isNotNull(), []
    for field in WIRE_SCHEMA.fields:
        value = F.col("_wire").getField(field.name)
        # Reading a whole number already takes nothing but numbers, and of quoted ones only "NaN", "INF" and the like pass as doubles.
        quoted = F.schema_of_variant(F.variant_get("_object", f'$["{field.name}"]', "variant")) == "STRING"
        if isinstance(field.dataType, StringType):
            right = quoted
        elif isinstance(field.dataType, DoubleType):
            right = decoded & ((F.abs(value) < float("inf")) | ~quoted)
        else:
            right = decoded
        fields.append(F.when(right, value).alias(WIRE_TO_SINK[field.name]))
    return staged.select(*keep, decoded.alias("decoded"), *fields)
