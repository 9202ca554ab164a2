"""Date keys and filters. Filters use date ranges so they can be pushed down to the file scan."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_KEY_FORMAT = "yyyyMM"


def year_month(date_col: Column) -> Column:
    """Format a date as ``YYYYMM``."""
    return F.date_format(date_col, MONTH_KEY_FORMAT)


def in_year_range(date_col: Column, year1: int, year2: int) -> Column:
    """Check whether a date falls in an inclusive year range, with bounds in either order."""
    start_year, end_year = sorted((year1, year2))
    return date_col.between(date(start_year, 1, 1), date(end_year, 12, 31))


def in_month(date_col: Column, month: str) -> Column:
    """Check whether a date falls in the given ``YYYYMM`` month."""
    month_start = F.lit(date(int(month[:4]), int(month[4:]), 1))
    return date_col.between(month_start, F.last_day(month_start))
