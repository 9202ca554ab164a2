"""Wildcard search: ``%`` matches zero or more characters, ``_`` exactly one; others are literal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex metacharacters to escape, and the regex fragments for the start of a pattern, each
# sequence of ``%`` and the end of the pattern.
_REGEX_METACHARS = r"[\\.\[\]{}()*+?^$|]"
_START = r"(?s)\A(?>"
_SKIP = ")(?>.*?"
_END = r"\z)"


def fits(text: Column, pattern: Column) -> Column:
    """Check whether the entire text matches the pattern."""
    return F.when(_has_wildcard(pattern), _matches(text, pattern)).otherwise(
        text == pattern
    )


def contains_pattern(text: Column, pattern: Column) -> Column:
    """Check whether any substring of the text matches the pattern."""
    substring_match = _matches(text, F.concat(F.lit("%"), pattern, F.lit("%")))
    return F.when(_has_wildcard(pattern), substring_match).otherwise(
        text.contains(pattern)
    )


def matches_pattern_sql(text: str, pattern: str) -> str:
    """Build the SQL equivalent of ``fits`` from two SQL expressions."""
    escaped = rf"regexp_replace({pattern}, r'{_REGEX_METACHARS}', r'\\$0')"
    regex_body = f"regexp_replace(translate({escaped}, '_', '.'), '%+', '{_SKIP}')"
    return f"regexp_like({text}, r'{_START}' || {regex_body} || r'{_END}')"


def split_on_wildcards(pattern: Column) -> Column:
    """Split a pattern into the literal segments between its wildcards."""
    return F.split(pattern, "[%_]+")


def _has_wildcard(pattern: Column) -> Column:
    # Lets patterns without wildcards avoid the cost of compiling a regex for each row.
    return pattern.contains("%") | pattern.contains("_")


def _matches(text: Column, pattern: Column) -> Column:
    """Match like SQL LIKE, but without catastrophic backtracking on user input with many ``%``.

    Each segment after a ``%`` is an atomic group, since its earliest match is always sufficient.
    """
    escaped = F.regexp_replace(pattern, _REGEX_METACHARS, r"\\$0")
    regex_body = F.regexp_replace(F.translate(escaped, "_", "."), "%+", _SKIP)
    return F.regexp_like(text, F.concat(F.lit(_START), regex_body, F.lit(_END)))
