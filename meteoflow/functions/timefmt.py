"""Time handling in the observations' local zone.

Observation times are instants.  Local dates, hours and wall-clock readings are
computed from the instant's epoch microseconds plus a fixed offset, so the
results never depend on the Spark session's time zone.  The deployment's zone
is UTC+7 without daylight saving; other fixed offsets can be passed in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The local zone of the configured places: UTC+7, no daylight saving.
LOCAL_OFFSET = "+07:00"

# ISO-8601 instants as the wire record carries them: date, 'T', time, an
# optional fraction of 1 to 6 digits and an offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def offset_micros(offset: str = LOCAL_OFFSET) -> int:
    """Microseconds east of UTC for an offset written as +HH:MM or -HH:MM."""
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60) * MICROS_PER_SECOND


def _local_micros(ts: Column, offset: str) -> Column:
    return F.unix_micros(ts) + F.lit(offset_micros(offset))


def local_date(ts: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Calendar date of the instant in the local zone; null for null."""
    days = F.floor(_local_micros(ts, offset) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ts: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Hour of day 0..23 of the instant in the local zone."""
    hours = F.floor(_local_micros(ts, offset) / F.lit(MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def local_month(ts: Column, offset: str = LOCAL_OFFSET) -> Column:
    """First day of the local calendar month of the instant."""
    return F.trunc(local_date(ts, offset), "month")


def local_wallclock(ts: Column, offset: str = LOCAL_OFFSET) -> Column:
    """The local wall-clock reading of the instant, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", _local_micros(ts, offset),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def iso_local(ts: Column, offset: str = LOCAL_OFFSET) -> Column:
    """ISO-8601 text of the instant in the local zone.

    ``YYYY-MM-DDTHH:MM:SS``, then ``.ffffff`` only when the microseconds are
    non-zero, then the offset, e.g. ``2024-01-01T07:00:00+07:00``.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    text = F.concat(F.date_format(local_wallclock(ts, offset), "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit(offset))
    return F.when(ts.isNotNull(), text)


def parse_iso(text: Column) -> Column:
    """Instant denoted by ISO-8601 text with an offset; null for anything else.

    The offset in the text is honoured, so the result does not depend on the
    session's zone.  Invalid calendar fields (month 13, February 30) give null.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN),
                  F.try_to_timestamp(text, F.lit(ISO_INSTANT_FORMAT)))


def epoch_to_instant(seconds: Column) -> Column:
    """Instant that is the given number of whole seconds after the epoch; null outside the years 1 to 9999."""
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799), F.timestamp_seconds(seconds))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from the epoch to the instant, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def floor_instant(ts: Column, step_seconds: int) -> Column:
    """The instant floored to a multiple of ``step_seconds`` since the epoch."""
    step = step_seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def slot_index(ts: Column, step_seconds: int) -> Column:
    """Number of whole ``step_seconds`` slots from the epoch to the instant."""
    return F.floor(F.unix_micros(ts) / F.lit(step_seconds * MICROS_PER_SECOND)).cast("bigint")


def slot_start(index: Column, step_seconds: int) -> Column:
    """First instant of the slot with the given index."""
    return F.timestamp_micros(index * F.lit(step_seconds * MICROS_PER_SECOND))


def floor_hour(ts: Column, offset: str = LOCAL_OFFSET) -> Column:
    """The instant floored to the whole hour of the local zone."""
    shift = offset_micros(offset) % MICROS_PER_HOUR
    micros = F.unix_micros(ts) - F.lit(shift)
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR) + F.lit(shift))


def shortest_decimal(x: Column) -> Column:
    """A double as the shortest decimal that reads back as the same value.

    Plain notation with at least one digit after the point (``21.0``,
    ``105.7528``), never an exponent.
    """
    text = x.cast("string")
    # The text has the fewest digits that tell the value apart; small numbers need more places.
    exact = F.when(F.abs(x) < 1, text.cast("decimal(38,37)").cast("string")).otherwise(text.cast("decimal(38,18)").cast("string"))
    plain = F.regexp_replace(F.regexp_replace(exact, "0+$", ""), r"\.$", ".0")
    return F.when(text.contains("E"), plain).otherwise(text)


def render_times(df, offset: str = LOCAL_OFFSET):
    """Every timestamp field of a frame as ISO-8601 text, nested structs included.

    Struct fields are rewritten in place with ``withField``; arrays and maps are
    left as they are, as the producers' record conversion does.
    """
    from pyspark.sql import types as T

    def convert(col: Column, dtype) -> Column | None:
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            return iso_local(col.cast("timestamp"), offset)
        if isinstance(dtype, T.StructType):
            out, changed = col, False
            for field in dtype.fields:
                sub = convert(col.getField(field.name), field.dataType)
                if sub is not None:
                    out, changed = out.withField(field.name, sub), True
            return F.when(col.isNotNull(), out) if changed else None
        return None

    cols = []
    for field in df.schema.fields:
        new = convert(F.col(f"`{field.name}`"), field.dataType)
        cols.append(new.alias(field.name) if new is not None else F.col(f"`{field.name}`"))
    return df.select(*cols)
