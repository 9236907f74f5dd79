"""Strict parsers for numbers and times written as text.

Spark's casts are lenient (``'12.5'`` casts to 12, surrounding blanks are trimmed), so every parser first
checks the exact shape with a regular expression and only then casts with the ``try_`` functions, which give
null instead of failing on values outside the type's range or impossible calendar dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: English month abbreviations as they appear in web-server logs.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

#: Start of an access-log line: the visitor token, ``' - - ['`` or ``'--['``, then the request time.
ACCESS_LOG_HEAD = (
    "^(\\S+?)(?: - - |--)\\[(\\d{2}/(?:" + "|".join(MONTHS) + ")/\\d{4}:\\d{2}:\\d{2}:\\d{2})"
)

#: What follows the time in a complete access-log line: ``] "METHOD URL PROTOCOL" STATUS BYTES``, then white space or the end.
ACCESS_LOG_REQUEST = ACCESS_LOG_HEAD + r'[^\]]*\] "[^\s"]+ ([^\s"]+) [^\s"]+" ([0-9]{3}) ([0-9]+|-)(?:\s|\z)'


def strict_long(value: Column, signs: str = "+-") -> Column:
    """A 64-bit integer written as an optional sign from ``signs`` and ASCII digits, else null."""
    sign = f"[{signs}]?" if signs else ""
    return F.when(value.rlike(f"^{sign}[0-9]+\\z"), value.try_cast("bigint"))


def strict_timestamp(value: Column, pattern: str, shape: str) -> Column:
    """Parse ``value`` with a datetime ``pattern`` when it matches the regular expression ``shape``.

    The shape pins the digit count of each field; the pattern then rejects impossible dates and hours.
    Times are read in the session zone, which the jobs pin to UTC.
    """
    return F.when(value.rlike(shape), F.try_to_timestamp(value, F.lit(pattern)))


#: Report times of the telecom records: ``yyyy-MM-dd HH:mm:ss`` with exactly these digit counts.
REPORT_TIME = ("yyyy-MM-dd HH:mm:ss", "^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}\\z")

#: Patterns tried in order when normalising report times, each with the exact shape it accepts.
REPORT_TIME_PATTERNS = (
    REPORT_TIME,
    ("yyyy/MM/dd HH:mm:ss", "^\\d{4}/\\d{2}/\\d{2} \\d{2}:\\d{2}:\\d{2}\\z"),
)


def shape_of(pattern: str) -> str:
    """A regular expression that accepts exactly the digit counts and literals of a datetime pattern."""
    out = []
    i = 0
    letters = "yMdHhmsS"
    while i < len(pattern):
        ch = pattern[i]
        if ch in letters:
            j = i
            while j < len(pattern) and pattern[j] == ch:
                j += 1
            out.append("\\d{%d}" % (j - i))
            i = j
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
            i += 1
    return "^" + "".join(out) + "\\z"


def first_matching_time(value: Column, patterns: list[str] | tuple[str, ...]) -> Column:
    """The first of ``patterns`` that reads ``value`` completely, as a timestamp; null if none does."""
    parsed = [strict_timestamp(value, p, shape_of(p)) for p in patterns]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def access_log_time(text: Column) -> Column:
    """Read ``dd/MMM/yyyy:HH:mm:ss``; hour 24 is hour 00 of the same date. Null for impossible times."""
    fixed = F.when(
        F.substring(text, 13, 2) == "24",
        F.concat(F.substring(text, 1, 12), F.lit("00"), F.substring(text, 15, 6)),
    ).otherwise(text)
    return F.try_to_timestamp(fixed, F.lit("dd/MMM/yyyy:HH:mm:ss"))
