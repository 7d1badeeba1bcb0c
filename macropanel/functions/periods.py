"""Date and time expressions. Calendar fields use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def is_year(period_col: str) -> Column:
    """Return whether the period is exactly four digits, unlike `2021Q2` or `2020-2021`."""
    return F.col(period_col).rlike(r"\A[0-9]{4}\z")


def parse_year(period_col: str) -> Column:
    """Parse the period as an integer year, returning null for any other period format."""
    return F.when(is_year(period_col), F.col(period_col).try_cast("int"))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide, rounding towards negative infinity. Exact for all 64-bit integers."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def utc_day(timestamp_col: str) -> Column:
    epoch_days = floor_divide(F.unix_micros(timestamp_col), MICROS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_day(timestamp_col), "month")


def micros_between(start_col: str, end_col: str) -> Column:
    return F.unix_micros(end_col) - F.unix_micros(start_col)
