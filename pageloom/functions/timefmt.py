"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# ISO-8601 timestamps accepted in records: a 'T' separator, an optional fraction
# of up to six digits, and a zone as 'Z' or an offset.
_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})$"


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """``YYYY-MM`` of a timestamp in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def parse_iso_utc(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with a zone ('Z' or an offset); null when it is not one."""
    shaped = F.when(text.rlike(_ISO_SHAPE), text)
    seconds = F.substring(shaped, 1, 19)
    fraction = F.regexp_extract(shaped, r"\.(\d{1,6})", 1)
    zone = F.regexp_extract(shaped, r"(Z|[+-]\d{2}:?\d{2})$", 1)
    offset = F.regexp_replace(F.regexp_replace(zone, "^Z$", "+00:00"),
                              r"^([+-]\d{2})(\d{2})$", "$1:$2")
    base = F.try_to_timestamp(F.concat(seconds, offset), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    micros = F.when(fraction == "", F.lit(0)).otherwise(
        F.rpad(fraction, 6, "0").try_cast("bigint"))
    return F.timestamp_micros(F.unix_micros(base) + micros)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")
