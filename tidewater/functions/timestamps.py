"""Parsing of ISO-8601 instants and UTC calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full ISO-8601 date-time with seconds, optional fraction and a zone (Z or offset).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"


def iso_instant(text: Column) -> Column:
    """Instant of ISO-8601 text with ``Z`` or an offset; null when unparsable."""
    return text.try_cast("timestamp")


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant (the session runs in UTC)."""
    return F.to_date(ts)


def iso_utc_text(ts: Column) -> Column:
    """An instant as ISO-8601 UTC text with microseconds and ``Z``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
