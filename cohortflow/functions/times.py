"""Text time parsing and time arithmetic as native column expressions.

The extracts carry times as spreadsheet text. A text time is valid only in the
form ``M/d/yyyy H:mm``: one or two digits for month, day and hour, exactly two
minute digits and a four-digit year, naming a real calendar date with an hour
below 24. Text after the minute digits (seconds, say) is ignored. A text date
is ``M/d/yyyy`` to midnight, ignoring text after the year. Anything else,
including two-digit years and ISO text, is null.

Parsing runs the anchored pattern once, takes the matched text, splits it
into fields with plain string functions and builds the value with
``try_make_timestamp_ntz``, so it never depends on the session time zone and
impossible dates (``2/30/2016``) become null instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted layouts, anchored at the start: month/day/year and, for
# times, a space and hour:minute.
TIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}"
DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}"

# Text that stands for "no value" in the extracts, compared after trimming.
MISSING_TEXT = ("", "NA")

MICROS_PER_DAY = 86_400_000_000.0
MICROS_PER_HOUR = 3_600_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _matched(text: Column, pattern: str) -> Column:
    """The text the anchored pattern matches, or null when it does not match."""
    m = F.regexp_extract(text, f"({pattern})", 1)
    return F.when(m != "", m)


def _date_fields(m: Column) -> tuple[Column, Column, Column]:
    """Month, day and year of a matched ``M/d/yyyy`` prefix."""
    month = F.substring_index(m, "/", 1)
    day = F.substring_index(F.substring_index(m, "/", 2), "/", -1)
    year = F.substring(F.substring_index(F.substring_index(m, "/", 3), "/", -1), 1, 4)
    return month.cast("int"), day.cast("int"), year.cast("int")


def parse_text_time(c: Column | str) -> Column:
    """Parse a text time by the time rule; null when it does not qualify."""
    m = _matched(_col(c), TIME_PATTERN)
    month, day, year = _date_fields(m)
    clock = F.substring_index(m, " ", -1)
    hour = F.substring_index(clock, ":", 1).cast("int")
    minute = F.substring_index(clock, ":", -1).cast("int")
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))


def parse_text_date(c: Column | str) -> Column:
    """Parse a text date by the date rule to midnight; null when it does not qualify."""
    month, day, year = _date_fields(_matched(_col(c), DATE_PATTERN))
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))


def is_missing_text(c: Column | str) -> Column:
    """True for null text and for text that is blank or 'NA' once trimmed."""
    text = _col(c)
    return text.isNull() | F.trim(text).isin(*MISSING_TEXT)


def shift_hours(c: Column | str, hours: float) -> Column:
    """Add (or, when negative, subtract) a number of hours to a timestamp."""
    micros = int(round(hours * MICROS_PER_HOUR))
    return F.timestamp_add("MICROSECOND", F.lit(micros), _col(c))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed elapsed time from start to end in fractional days."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_DAY)


def hours_between(end: Column | str, start: Column | str) -> Column:
    """Signed elapsed time from start to end in fractional hours."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_HOUR)


def later_of(death: Column | str, discharge: Column | str) -> Column:
    """Discharge when death is missing, else the later of the two.

    A missing discharge gives null even when death is known.
    """
    d, e = _col(death), _col(discharge)
    return F.when(d.isNull(), e).when(e.isNotNull(), F.greatest(d, e))
