"""Calendar arithmetic and parsing of manually entered dates and device timestamps.

Results are independent of the session time zone, locale and ANSI mode. Invalid input yields null.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcask.functions.text import Text, matches_fully

UNKNOWN_DATE = date(1900, 1, 1)
DAYS_PER_YEAR = 365.25
DATE_FIELD_WIDTH = 100

# Maps each accepted format to its year-month-day rewrite. Two-digit years resolve to 1950-2049.
DATE_FORMAT_REWRITES = {
    r"(\d{1,2})([/-])(\d{1,2})\2(\d{4})": "$4-$1-$3",
    r"(\d{1,2})([/-])(\d{1,2})\2([5-9]\d)": "19$4-$1-$3",
    r"(\d{1,2})([/-])(\d{1,2})\2([0-4]\d)": "20$4-$1-$3",
    r"(\d{4})([/-])(\d{1,2})\2(\d{1,2})": "$1-$3-$4",
    r"(\d{4})(\d\d)(\d\d)": "$1-$2-$3",
}

# Device timestamp format, e.g. 03/28/2019 04:05:09 p.m.
TIMESTAMP_DATE_PATTERN = r"\d\d/\d\d/(?!0000)\d{4}"
TIMESTAMP_PATTERN = (
    TIMESTAMP_DATE_PATTERN + r" (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [ap]\.m\."
)


def date_literal(value: date) -> Column:
    """Return a date literal column."""
    return F.lit(value.isoformat()).cast("date")


def clean_date_text(text: Text) -> Column:
    """Keep only the digits, slashes and hyphens of a date field."""
    return F.regexp_replace(F.substring(text, 1, DATE_FIELD_WIDTH), "[^0-9/-]", "")


def parse_date(text: Text) -> Column:
    """Parse a date that fully matches a format in `DATE_FORMAT_REWRITES`; null if invalid."""
    rewrites = [
        F.when(
            matches_fully(text, pattern), F.regexp_replace(text, pattern, replacement)
        )
        for pattern, replacement in DATE_FORMAT_REWRITES.items()
    ]
    without_year_zero = F.replace(F.coalesce(*rewrites), F.lit("0000-"), F.lit("?"))
    return without_year_zero.try_cast("date")


def repair_date(text: Text, default: date | None = UNKNOWN_DATE) -> Column:
    """Parse a date after stripping invalid characters, falling back to ``default``."""
    parsed = parse_date(clean_date_text(text))
    return parsed if default is None else F.coalesce(parsed, date_literal(default))


def stamp_date(text: Column) -> Column:
    """Parse the leading MM/DD/YYYY date of a device timestamp, ignoring the rest."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return F.when(text.rlike(rf"\A{TIMESTAMP_DATE_PATTERN}"), iso_date.try_cast("date"))


def stamp_time(text: Column) -> Column:
    """Parse a complete device timestamp as TIMESTAMP_NTZ. 12 a.m. is midnight."""

    def extract_int(position: int, width: int = 2) -> Column:
        return text.substr(position, width).try_cast("int")

    hour = extract_int(12) % 12 + F.when(text.endswith("p.m."), 12).otherwise(0)
    parts = (
        extract_int(7, 4),
        extract_int(1),
        extract_int(4),
        hour,
        extract_int(15),
        extract_int(18),
    )
    return F.when(
        matches_fully(text, TIMESTAMP_PATTERN), F.try_make_timestamp_ntz(*parts)
    )


def years_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole 365.25-day years between two dates; negative if ``end`` is earlier."""
    return F.floor(F.datediff(end, start) / DAYS_PER_YEAR)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_col, "week")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def semester(date_col: Column | str) -> Column:
    """Return the half of the year: 1 for January-June, 2 for July-December."""
    return F.ceil(F.month(date_col) / 6).cast("int")
