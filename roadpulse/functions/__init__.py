"""Column expressions shared by batch and streaming jobs."""

from roadpulse.functions.calendar import (
    calendar_columns,
    date_from_parts,
    hour_timestamp,
    parse_reading_time,
    weekend_flag,
)
from roadpulse.functions.numeric import nan_to_null, present, rint_round
from roadpulse.functions.wire import decode_messages, encode_reading

__all__ = [
    "calendar_columns",
    "date_from_parts",
    "decode_messages",
    "encode_reading",
    "hour_timestamp",
    "nan_to_null",
    "parse_reading_time",
    "present",
    "rint_round",
    "weekend_flag",
]
