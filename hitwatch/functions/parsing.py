"""Regex patterns and parsing expressions for Common Log Format lines.

ws4f.tovira.example - - [07/Jun/2025:09:05:00 -0400] "GET /news/ HTTP/1.1" 200 5120
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a full line. The capture groups are host, time, offset, request, status and size.
LINE_PATTERN = (
    r'(\S+)\s+\S+\s+\S+\s+\[(\S+) ([+-]\d{3,4})\]\s+["“”](.*)["“”]\s+(\d{3})\s+(\S+)\s*'
)
# Matches a full request and captures the resource. Method and protocol are optional.
REQUEST_PATTERN = r"(?:[A-Z]+\s+)?(.*?)(?:\s+HTTP/\S+)?\s*"
# Matches a full timestamp. The day of the month is validated separately.
TIME_PATTERN = r"\d{2}/[A-Za-z]{3}/\d{4}:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
# Matches a full response size. Eighteen digits always fit in a 64-bit integer.
SIZE_PATTERN = r"\d{1,18}"
MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"

# Equivalent to LINE_PATTERN, but uses possessive quantifiers to avoid needless backtracking into tokens and whitespace.
_FAST_LINE_PATTERN = LINE_PATTERN.replace(r"\S+", r"\S++").replace(r"\s+", r"\s++")
# Equivalent to REQUEST_PATTERN, but only checks for the end of the resource at the start of a whitespace run.
# Otherwise a request with thousands of spaces would take quadratic time.
_FAST_REQUEST_PATTERN = (
    r"(?:[A-Z]+\s+)?(\S*+.*?)(?:(?<!\s)\s++HTTP/\S++)?(?:(?<!\s)\s++)?"
)

LINE_FIELDS = ("host", "time", "offset", "status", "size", "request")


def _anchor_pattern(pattern: str) -> str:
    return rf"(?s)\A(?:{pattern})\z"


def split_line(raw: Column | str) -> Column:
    """Split a line into a string array of its `LINE_FIELDS`, all empty if the line does not match.

    Spark extracts one capture group per match. To run the regex only once, the line is rewritten as its
    space-delimited groups, ending with the only group that can contain spaces.
    """
    joined = F.regexp_replace(
        raw, _anchor_pattern(f"{_FAST_LINE_PATTERN}|.*"), "$1 $2 $3 $5 $6 $4"
    )
    return F.split(joined, " ", len(LINE_FIELDS))


def parse_time(text: Column) -> Column:
    """A time like 07/Jun/2025:09:05:00 taken as UTC, or null if there is no such time."""

    def extract_int(start: int, length: int = 2) -> Column:
        return F.substring(text, start, length).try_cast("int")

    year, day = extract_int(8, 4), extract_int(1)
    month = F.find_in_set(F.upper(F.substring(text, 4, 3)), F.lit(MONTHS))
    timestamp = F.try_make_timestamp(
        year,
        month,
        day,
        extract_int(13),
        extract_int(16),
        extract_int(19),
        F.lit("UTC"),
    )
    return F.when(text.rlike(_anchor_pattern(TIME_PATTERN)) & (year > 0), timestamp)


def parse_resource(request: Column) -> Column:
    """Extract the resource from a request such as `GET /news/ HTTP/1.1`."""
    return F.regexp_extract(request, _anchor_pattern(_FAST_REQUEST_PATTERN), 1)


def parse_size(text: Column) -> Column:
    """Parse the response size, returning null for a dash or any other value not matching `SIZE_PATTERN`."""
    return F.when(text.rlike(_anchor_pattern(SIZE_PATTERN)), text.try_cast("bigint"))
