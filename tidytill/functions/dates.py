"""Mixed-format date parsing and calendar month helpers.

Calling ``try_to_timestamp`` once per format costs a Java exception for every format that fails.
Instead, all formats are combined into one regex that rewrites the string in ISO order, so each
value is matched once and cast once, and no time zone is involved.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidytill.functions.literals import constant

# Accepted formats in priority order: year first, day first, month first, named months, timestamps.
DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "d/M/yyyy",
    "d-M-yyyy",
    "d.M.yyyy",
    "M/d/yyyy",
    "M-d-yyyy",
    "d MMM yyyy",
    "d-MMM-yyyy",
    "d MMMM yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "yyyy-M-d H:mm:ss",
    "yyyy-M-d'T'H:mm:ss",
)

# The range of full years supported by tools that use nanosecond timestamps.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_MONTH_NUMBERS = {
    name[:3]: str(number) for number, name in enumerate(_MONTH_NAMES, start=1)
}

_HOUR_MINUTE_PATTERN = "(?:2[0-3]|[01]?[0-9]):[0-5][0-9]"

# Format token -> (date component, regex with one capturing group).
_FORMAT_TOKENS = {
    "yyyy": ("year", "([0-9]{4})"),
    "MMMM": ("month", f"(?=(?:{'|'.join(_MONTH_NAMES)})(?![a-z]))([a-z]{{3}})[a-z]*"),
    "MMM": ("month", f"({'|'.join(_MONTH_NUMBERS)})"),
    "M": ("month", "(1[0-2]|0?[1-9])"),
    "d": ("day", "([12][0-9]|3[01]|0?[1-9])"),
    "H:mm:ss.SSS": ("time", rf"({_HOUR_MINUTE_PATTERN}:[0-5][0-9]\.[0-9]{{1,9}})"),
    "H:mm:ss": ("time", f"({_HOUR_MINUTE_PATTERN}:[0-5][0-9])"),
    "H:mm": ("time", f"({_HOUR_MINUTE_PATTERN})"),
}
_FORMAT_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, _FORMAT_TOKENS))})")


def parse_date(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a string as ``timestamp_ntz`` using the first fully matching format; null on failure.

    A format consists of separators, ``yyyy``, ``d``, one of ``M``, ``MMM`` or ``MMMM``, and
    optionally one of ``H:mm``, ``H:mm:ss`` or ``H:mm:ss.SSS`` (one to nine fractional digits).
    """
    # Binding the result to a lambda variable evaluates the regex once, however often it is used.
    return F.transform(
        F.array(_normalize_to_iso_order(text, layouts)), _parse_iso_order
    )[0]


def date_layout(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the first format that matches the string, without checking that the date exists."""
    return F.coalesce(
        *(
            F.when(text.rlike(rf"(?i)\A{_format_to_regex(layout)}\z"), layout)
            for layout in layouts
        )
    )


def is_valid_date_format(layout: str) -> bool:
    """Check that a format has one year, month and day, at most one time and no unknown tokens."""
    components = sorted(
        _FORMAT_TOKENS[token][0] for token in _FORMAT_TOKEN_PATTERN.findall(layout)
    )
    unknown_token = re.search(
        "[A-Za-z]", _FORMAT_TOKEN_PATTERN.sub("", re.sub("'[^']*'", "", layout))
    )
    return (
        components in (["day", "month", "year"], ["day", "month", "time", "year"])
        and not unknown_token
    )


def _format_to_regex(layout: str) -> str:
    parts = _FORMAT_TOKEN_PATTERN.split(layout.replace("'", ""))
    return "".join(
        _FORMAT_TOKENS[part][1] if part in _FORMAT_TOKENS else re.escape(part)
        for part in parts
    )


def _normalize_to_iso_order(text: Column, layouts: Sequence[str]) -> Column:
    """Rewrite a date as ``year-month-day time``; only separators remain if no format matches."""
    backreferences = dict.fromkeys(("year", "month", "day", "time"), "")
    tokens = (
        token for layout in layouts for token in _FORMAT_TOKEN_PATTERN.findall(layout)
    )
    for group, token in enumerate(tokens, start=1):
        # Capturing groups of unmatched formats expand to empty strings.
        backreferences[_FORMAT_TOKENS[token][0]] += f"${group}"
    combined_pattern = "|".join(map(_format_to_regex, layouts))
    return F.regexp_replace(
        text,
        rf"(?is)\A(?:{combined_pattern}|.*)\z",
        "{year}-{month}-{day} {time}".format(**backreferences),
    )


def _parse_iso_order(iso: Column) -> Column:
    month_from_name = F.try_element_at(
        constant(_MONTH_NUMBERS, "map<string,string>"), F.lower(F.substring(iso, 6, 3))
    )
    numeric_iso = F.coalesce(F.overlay(iso, month_from_name, 6, 3), iso)
    in_range = (iso >= str(FIRST_YEAR)) & (iso < str(LAST_YEAR + 1))
    return F.when(in_range, numeric_iso).try_cast("timestamp_ntz")


def month_key(date_col: Column | str) -> Column:
    """Return the calendar month of a date or timestamp as ``yyyy-MM``."""
    return F.substring(F.to_date(date_col).cast("string"), 1, 7)


def month_key_to_index(key: Column | str) -> Column:
    """Convert a ``yyyy-MM`` key to an integer index for month arithmetic."""
    return (
        F.substring(key, 1, 4).cast("int") * 12 + F.substring(key, 6, 2).cast("int") - 1
    )


def month_index_to_key(month_index: Column) -> Column:
    """Convert a month index to a ``yyyy-MM`` key; the inverse of ``month_key_to_index``."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)
