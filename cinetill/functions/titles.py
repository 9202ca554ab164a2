"""Parse years and clean titles from free-text catalogue fields. Malformed input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years are formatted as "1998" or "1998-2000"; titles end in a suffix like " (1998/I)" or " (TV)".
START_YEAR_PATTERN = r"\A([0-9]{4})"
END_YEAR_PATTERN = r"\A(?:[0-9]{4}-)?([0-9]{4})\z"
TITLE_SUFFIX_PATTERN = r" \([A-Za-z0-9/]+\)\z"


def start_year(year_text: Column) -> Column:
    """Extract the start year from the first four characters."""
    return F.regexp_extract(year_text, START_YEAR_PATTERN, 1).try_cast("smallint")


def end_year(year_text: Column) -> Column:
    """Extract the end year from a closed range or a single year."""
    return F.regexp_extract(year_text, END_YEAR_PATTERN, 1).try_cast("smallint")


def strip_title_suffix(title: Column) -> Column:
    """Remove a title's trailing parenthesised suffix, returning null if it has none."""
    return F.when(
        title.rlike(TITLE_SUFFIX_PATTERN),
        F.regexp_replace(title, TITLE_SUFFIX_PATTERN, ""),
    )
