"""Line rules for the staged two-column series files (``ts_date,<value>``).

A file's content splits at each line feed; one carriage return right before a line feed is
dropped; a final piece with no line feed is a line only when non-empty. The first line is
the header. A data line has exactly two comma fields: the time empty or
``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` (a real date and clock time), the value empty or a decimal
number. Empty lines are blank; anything else is a bad line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flashframe.functions.timecols import parse_utc_time

# A plain or scientific decimal number, as written by CSV writers.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Headers of the three series files, by suffix.
HEADERS = {"ene": "ts_date,energy", "lat": "ts_date,lat", "lon": "ts_date,lon"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_lines(content) -> Column:
    """``array<string>`` of the lines of a whole-file text, by the rules above."""
    parts = F.split(_col(content), "\n", -1)
    n = F.size(parts)
    stripped = F.transform(
        parts, lambda piece, i: F.when(i < n - 1, F.regexp_replace(piece, r"\r\z", "")).otherwise(piece)
    )
    return F.when(F.element_at(parts, -1) == "", F.slice(stripped, 1, n - 1)).otherwise(stripped)


def time_field(line) -> Column:
    return F.substring_index(_col(line), ",", 1)


def value_field(line) -> Column:
    return F.substring_index(_col(line), ",", -1)


def is_blank(line) -> Column:
    return _col(line) == ""


# A whole data line: optional clock time, one comma, optional decimal number.
LINE_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?,"
    r"([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?\z"
)


def is_valid_data_line(line) -> Column:
    """Exactly two fields; time empty or a valid clock time; value empty or a decimal number.

    One regular expression checks the shape of the whole line; only a non-empty time is then
    checked for being a real date and clock time.
    """
    ln = _col(line)
    t = time_field(ln)
    return ln.rlike(LINE_PATTERN) & ((t == "") | parse_utc_time(t).isNotNull())


def line_time(line) -> Column:
    """Parsed time of a valid data line (null when empty)."""
    return parse_utc_time(time_field(line))


def line_value(line) -> Column:
    """Parsed value of a valid data line (null when empty)."""
    v = value_field(line)
    return F.when(v != "", v.try_cast("double"))
