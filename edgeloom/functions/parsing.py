"""Strict string parsers. Surrounding spaces are trimmed; malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Up to 18 digits always fit in a 64-bit integer.
INTEGER = r"\A[+-]?[0-9]{1,18}\z"
# Reject year 0000, which is not a valid calendar year.
MONTH_DAY_YEAR_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def parse_decimal(text: Column | str) -> Column:
    """Parse digits with an optional sign and fractional part as a double."""
    return _trim_and_validate(text, DECIMAL_PATTERN).try_cast("double")


def parse_integer(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return _trim_and_validate(text, INTEGER).try_cast("long")


def parse_month_day_year(text: Column | str) -> Column:
    """Parse a valid calendar date in M/d/yyyy format, such as 8/14/2021."""
    return F.regexp_replace(
        _trim_and_validate(text, MONTH_DAY_YEAR_PATTERN),
        MONTH_DAY_YEAR_PATTERN,
        "$3-$1-$2",
    ).try_cast("date")


def _trim_and_validate(text: Column | str, pattern: str) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(pattern), trimmed)
