"""Event-time columns: strict parsing to epoch seconds and formatting back.

Every function here is zone-free. Event times are wall-clock texts in UTC, so
they are read as ``timestamp_ntz`` (a local date-time with no zone) and turned
into epoch seconds as if UTC; the session time zone never enters. All of them
are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The one accepted layout of an event time.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Exactly four-digit year, two-digit month, day, hour, minute and second.
# The cast after it rejects impossible values (30 February, second 61).
_STRICT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# What mending accepts besides: see read_event_time.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
_LOOSE_TIME = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})(?:\.[0-9]+)?Z?\z"

#: 9999-12-31 23:59:59, the last second that a four-digit year can name.
LAST_SECOND = 253402300799


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: str | Column) -> Column:
    """Epoch second of a ``yyyy-MM-dd HH:mm:ss`` text read as UTC, else null.

    Strict: padding, fractions, ``T``/``Z``, unpadded fields, day-first text,
    epoch text and impossible dates all give null instead of an error.
    """
    c = _col(c)
    return F.when(
        c.rlike(_STRICT_TIME), F.unix_timestamp(c.try_cast("timestamp_ntz"))
    ).cast("long")


def read_event_time(c: str | Column) -> Column:
    """Epoch second of an event time in any of the forms that deliveries use, else null.

    Besides the strict form these are day-first dates (``dd/MM/yyyy``), a ``T``
    between date and time, missing leading zeros, a fraction (dropped), a final
    ``Z``, white space at the ends, and the epoch second itself. Times that don't
    exist, such as 30 February or second 61, give null.
    """
    text = F.regexp_replace(_col(c), _EDGE_SPACE, "")
    time = F.regexp_extract(F.regexp_replace(text, _DAY_FIRST, "$3-$2-$1"), _LOOSE_TIME, 1)
    number = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))
    return F.coalesce(F.unix_timestamp(time.try_cast("timestamp_ntz")).cast("long"), F.when(number <= LAST_SECOND, number))


def to_epoch_seconds(c: str | Column, data_type: str) -> Column:
    """Epoch seconds of a time column of any supported type.

    Text is parsed strictly; ``timestamp`` and ``timestamp_ntz`` are truncated
    to whole seconds; integral columns are taken as epoch seconds already.
    """
    c = _col(c)
    if data_type == "string":
        return parse_event_time(c)
    if data_type in ("timestamp", "timestamp_ntz"):
        return F.unix_timestamp(c).cast("long")
    return c.cast("long")


def seconds_to_ntz(c: str | Column) -> Column:
    """``timestamp_ntz`` holding the UTC wall clock of an epoch second."""
    return F.timestamp_add("SECOND", _col(c), _epoch_ntz())


def format_session_time(c: str | Column) -> Column:
    """Epoch second to ``yyyy-MM-dd HH:mm:ss`` text in UTC."""
    return seconds_to_ntz(c).cast("string")


def epoch_date(c: str | Column) -> Column:
    """UTC calendar date of an epoch second."""
    return F.date_from_unix_date(F.floor(_col(c) / 86400).cast("int"))


def epoch_hour_start(c: str | Column) -> Column:
    """Start of the UTC hour holding an epoch second, as a timestamp."""
    return F.timestamp_seconds(F.floor(_col(c) / 3600) * 3600)
