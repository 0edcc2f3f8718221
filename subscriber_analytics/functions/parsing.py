"""Safe parsing of the text columns.

A value parses only if it has the documented shape; anything else (``n/a``, empty text,
``yyyy/MM/dd`` times, exponents) gives NULL instead of failing the job. The shape test is a
regular expression evaluated in the JVM, followed by ``try_cast``, so the session's ANSI
setting never turns bad input into an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional decimals; surrounding white space allowed.
NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$"
# yyyy-MM-dd, optionally followed by HH:mm:ss and a fraction; surrounding white space allowed.
TIME_PATTERN = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\s*$"
# A colon and two digits at the very end of a time text: its seconds field.
SECONDS_PATTERN = r":([0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True if the text has the shape of a plain decimal number; NULL for NULL."""
    return _col(c).rlike(NUMBER_PATTERN)


def is_time_text(c: Column | str) -> Column:
    """True if the text has the shape of a date or a date and time; NULL for NULL."""
    return _col(c).rlike(TIME_PATTERN)


def parse_number(c: Column | str) -> Column:
    """Text to double, NULL unless it is a plain decimal number."""
    c = _col(c)
    return F.when(is_number_text(c), c.try_cast("double"))


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Text to an exact decimal, NULL unless it is a plain decimal number."""
    c = _col(c)
    return F.when(is_number_text(c), c.try_cast(f"decimal({precision},{scale})"))


def parse_timestamp(c: Column | str) -> Column:
    """Text to ``timestamp_ntz``; a bare date is midnight; other shapes or bad dates give NULL."""
    c = _col(c)
    return F.when(is_time_text(c), c.try_cast("timestamp_ntz"))


def seconds_field(c: Column | str) -> Column:
    """The two-digit seconds field ending the text, empty if absent; NULL for NULL."""
    return F.regexp_extract(_col(c), SECONDS_PATTERN, 1)
