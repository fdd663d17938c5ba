"""Cleaning, parsing and validation of manually entered text. Only U+0020 counts as a space."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

Text = Column | str


def matches_fully(text: Text, pattern: str) -> Column:
    """Check whether the entire text, including any trailing newline, matches a regex."""
    return F.regexp_like(text, F.lit(rf"\A{pattern}\z"))


def is_blank(text: Text) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def normalize_text(text: Text, default: str) -> Column:
    """Trim and uppercase the text. Nulls are replaced with ``default``; blank strings are not."""
    return F.coalesce(F.upper(F.trim(text)), F.lit(default))


def normalize_zipcode(value: Column, width: int = 5, invalid: str = "00000") -> Column:
    """Return the trimmed code if it is exactly ``width`` digits, else ``invalid``. Keeps nulls."""
    code = F.trim(value.cast("string"))
    return F.when(~matches_fully(code, rf"\d{{{width}}}"), invalid).otherwise(code)


def parse_id(text: Text) -> Column:
    """Parse 1-18 digits, optionally space-padded, as a bigint; null for anything else."""
    return F.when(matches_fully(text, r" *\d{1,18} *"), F.trim(text).try_cast("bigint"))


def parse_quantity(text: Text) -> Column:
    """Parse 1-9 digits with an optional minus sign as an int; null for anything else."""
    return F.when(matches_fully(text, r" *-?\d{1,9} *"), F.trim(text).try_cast("int"))


def has_keyword(text: Text, keyword: str) -> Column:
    """Check whether the text contains the keyword, ignoring ASCII case. False for null."""
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(lowercased.contains(keyword.lower()), F.lit(False))


def classify_by_keyword(
    text: Text, labels: Mapping[str, object], default: Column
) -> Column:
    """Return the label of the first keyword in ``labels`` found in the text, else ``default``."""
    cases = [
        F.when(has_keyword(text, keyword), F.lit(label))
        for keyword, label in labels.items()
    ]
    return F.coalesce(*cases, default)


def normalize_name(name: Text) -> Column:
    """Uppercase a name and remove spaces and commas for record matching. Null if empty."""
    return F.nullif(F.translate(F.upper(name), " ,", ""), F.lit(""))


def lacks_separator(text: Text, separator: str) -> Column:
    """Check whether the text is non-null and does not contain the separator."""
    return F.coalesce(F.instr(text, separator) == 0, F.lit(False))


def has_digit(text: Text) -> Column:
    """Check whether the text contains an ASCII digit. False for null."""
    return _contains_pattern(text, r"\d")


def has_double_space(text: Text) -> Column:
    """Check whether the text contains consecutive spaces. False for null."""
    return _contains_pattern(text, "  ")


def has_stray_space(text: Text) -> Column:
    """Check whether the text has leading, trailing or consecutive spaces. False for null."""
    return _contains_pattern(text, r"\A | \z|  ")


def _contains_pattern(text: Text, pattern: str) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(pattern)), F.lit(False))
