"""Column expressions shared by the operators."""

from sessionflow.functions.ids import random_session_id, session_id
from sessionflow.functions.time import (
    EVENT_TIME_FORMAT,
    epoch_date,
    epoch_hour_start,
    format_session_time,
    parse_event_time,
    read_event_time,
    seconds_to_ntz,
    to_epoch_seconds,
)

__all__ = [
    "EVENT_TIME_FORMAT",
    "epoch_date",
    "epoch_hour_start",
    "format_session_time",
    "parse_event_time",
    "random_session_id",
    "read_event_time",
    "seconds_to_ntz",
    "session_id",
    "to_epoch_seconds",
]
