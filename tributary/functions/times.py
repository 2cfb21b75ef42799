"""Event-time parsing and formatting.

Audit times arrive as ``yyyy-MM-dd HH:mm:ss`` text and are read leniently, the
way a lenient calendar does: each field is a run of ASCII digits that may be
preceded by blanks, text after the seconds is ignored, and out-of-range values
roll over (month 13 is January of the next year, 30 February is early March,
hour 24 is midnight of the next day).  Text that does not follow the pattern
reads as 0, which downstream filters treat as "no time".  Everything is plain
column arithmetic, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day hour:minute:second, each field a run of ASCII digits
# optionally preceded by spaces or tabs; separators are exactly '-', '-', one
# space, ':' and ':'.
LENIENT_DATETIME = (
    r"^[ \t]*([0-9]++)-[ \t]*([0-9]++)-[ \t]*([0-9]++) [ \t]*([0-9]++):[ \t]*([0-9]++):[ \t]*([0-9]++)"
)
# The same with all digits and nothing around them.
PLAIN_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MS_PER_DAY = 86_400_000
# Days from 1 March of year 0 to 1 January 1970.
DAYS_TO_EPOCH = 719_468
# Valid range of rendered years: 0001-01-01T00:00:00.000 .. 9999-12-31T23:59:59.999
MIN_RENDERABLE_MS = -62_135_596_800_000
MAX_RENDERABLE_MS = 253_402_300_799_999


def _floor_div(a: Column, b: int) -> Column:
    divisor = F.lit(b).cast("bigint")
    return F.call_function("div", a - F.pmod(a, divisor), divisor)


def lenient_epoch_ms(text: Column) -> Column:
    """UTC epoch milliseconds of lenient ``yyyy-MM-dd HH:mm:ss`` text, 0 if unreadable.

    The pattern is matched once per row; its six digit runs are bound to a
    lambda variable so that the arithmetic below does not repeat the match.
    Months roll over into years, the days before the month follow from the
    calendar's rule, and all other fields are added as they are.  Only times
    that 64 bits of milliseconds cannot hold read as 0.
    """
    digits = F.regexp_extract_all(
        F.regexp_extract(text, LENIENT_DATETIME, 0), F.lit("[0-9]+"), 0
    )

    def number(run: Column) -> Column:
        # A field of more than 16 digits after leading zeros is out of range by itself.
        return F.when(F.length(F.ltrim(run, F.lit("0"))) <= 16, run.try_cast("bigint"))

    def to_ms(d: Column) -> Column:
        year, month, day, hour, minute, second = [number(F.get(d, F.lit(i))) for i in range(6)]
        # Months counted from March put the leap day at the end of a year.
        months = month - 3
        since_march = F.pmod(months, F.lit(12).cast("bigint"))
        year = year + _floor_div(months, 12)
        days = (
            year * 365 + _floor_div(year, 4) - _floor_div(year, 100) + _floor_div(year, 400)
            + _floor_div(since_march * 153 + 2, 5) + day - 1 - DAYS_TO_EPOCH
        )
        seconds = F.try_add(F.try_multiply(hour, F.lit(3600)), minute * 60 + second)
        return F.try_add(F.try_multiply(days, F.lit(MS_PER_DAY)), F.try_multiply(seconds, F.lit(1000)))

    ms = F.transform(F.array(digits), to_ms)[0]
    # Nearly all times are written in full and exist; a cast reads those much faster.
    plain = F.when(text.rlike(PLAIN_DATETIME), F.concat(text, F.lit("Z")).try_cast("timestamp"))
    return F.coalesce(F.unix_millis(plain), ms, F.lit(0).cast("bigint"))


def time_from_ms(ms: Column) -> Column:
    """The time of epoch milliseconds; null where it does not fit a timestamp."""
    most = (2**63 - 1) // 1000
    return F.when(ms.between(-most, most), F.timestamp_millis(ms))


def format_epoch_ms(ms: Column, with_millis: bool = True) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.SSS]`` in the session time zone (UTC in the jobs).

    Seconds are truncated toward the past; times outside years 1..9999 give null.
    """
    pattern = "yyyy-MM-dd HH:mm:ss.SSS" if with_millis else "yyyy-MM-dd HH:mm:ss"
    return F.when(
        ms.between(MIN_RENDERABLE_MS, MAX_RENDERABLE_MS),
        F.date_format(F.timestamp_millis(ms), pattern),
    )


def window_start_ms(ms: Column, width_ms: int) -> Column:
    """Start of the tumbling window of ``width_ms`` holding ``ms``, aligned to epoch 0."""
    least = F.lit(-(2**63)).cast("bigint")
    return F.coalesce(F.try_subtract(ms, F.pmod(ms, F.lit(width_ms).cast("bigint"))), least)
