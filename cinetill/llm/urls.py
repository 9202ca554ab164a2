"""URL parsing, normalization and extraction of page-declared URL aliases, all in Spark SQL."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tracking query parameters, which identify the traffic source and never affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)\A(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"

# Comments, scripts and the body are consumed whole, so the group captures only tags in the head.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|body\b.*"
    r"|((?:base|link|meta)\s[^<>]*)>)"
)
_BASE_TAG_PATTERN = r"(?i)\Abase\s"
_CANONICAL_LINK_PATTERN = (
    r"""(?is)\Alink(?=\s).*\srel\s*=\s*(?:["'](?:[^"']*\s)?)?canonical(?![\w-])"""
)
_META_REFRESH_PATTERN = r"""(?is)\Ameta(?=\s).*\shttp-equiv\s*=\s*["']?refresh\b"""
# The content attribute of a meta refresh: a delay followed by the target URL.
_REFRESH_TARGET_PATTERN = r"""(?i)\A[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/?#``; empty if absent."""
    return F.translate(
        _extract_or_empty(url, "://([^/?#]*)"), ascii_uppercase, ascii_lowercase
    )


def path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return _extract_or_empty(url, "://[^/?#]*([^?#]*)")


def address(url: Column) -> Column:
    """Normalize an HTTP(S) URL to its canonical form; return null for anything else.

    Sets the scheme to HTTPS, strips user info, default ports, the fragment and tracking
    parameters, and resolves ``.`` and ``..`` path segments.
    """
    normalized_host = F.regexp_replace(host(url), r"(?s)\A.*@|\.?(:(80|443)?)?\z", "")
    parameters = F.split(_extract_or_empty(url, r"\A[^?#]*\?([^#]*)"), "&")
    query = F.array_join(
        F.filter(parameters, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN)),
        "&",
    )
    base_url = F.concat(
        F.lit("https://"), normalized_host, _remove_dot_segments(path(url))
    )
    is_http = url.rlike(r"(?i)\A\s*https?://") & (normalized_host != "")
    return F.when(is_http, F.concat_ws("?", base_url, F.nullif(query, F.lit(""))))


def resolve_url(reference: Column, base_url: Column) -> Column:
    """Resolve a URL reference against ``base_url`` to an absolute URL, as a browser would."""
    origin = _extract_or_empty(base_url, r"(?s)\A(.*?://[^/?#]*)")
    directory = F.concat(_extract_or_empty(path(base_url), r"(?s)\A(.*)/"), F.lit("/"))
    prefix = (
        F.when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(
            reference.startswith("//"), _extract_or_empty(base_url, r"(?s)\A(.*?:)//")
        )
        .when(reference.startswith("/"), origin)
        .when(reference.startswith("?"), F.concat(origin, path(base_url)))
        .when(
            (reference == "") | reference.startswith("#"),
            F.substring_index(base_url, "#", 1),
        )
        .otherwise(F.concat(origin, directory))
    )
    return F.concat(prefix, reference)


def extract_alias_tags(html: Column) -> Column:
    """Extract the canonical link, meta refresh and base tags from a page's head.

    Tags in comments, scripts and the body are skipped, since they may be user-generated.
    """
    tags = F.regexp_extract_all(html, F.lit(_HEAD_TAG_PATTERN), 1)
    return F.filter(
        tags,
        lambda t: t.rlike(_CANONICAL_LINK_PATTERN)
        | t.rlike(_META_REFRESH_PATTERN)
        | t.rlike(_BASE_TAG_PATTERN),
    )


def extract_declared_aliases(pages: DataFrame) -> DataFrame:
    """Build ``(url, target)`` rows from each ``url`` and its ``tags`` (``extract_alias_tags``)."""
    url, tag = F.col("url"), F.col("tag")
    base_href = _extract_attribute(
        F.get(F.filter("tags", lambda t: t.rlike(_BASE_TAG_PATTERN)), 0), "href"
    )
    refresh_target = F.trim(
        _extract_or_empty(_extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN)
    )
    reference = F.when(tag.rlike(_META_REFRESH_PATTERN), refresh_target).otherwise(
        _extract_attribute(tag, "href")
    )
    return (
        pages.filter(F.size("tags") > 0)
        .select(url, base_href.alias("base"), F.explode("tags").alias("tag"))
        .filter(~tag.rlike(_BASE_TAG_PATTERN))
        .select(
            url,
            resolve_url(F.col("base"), url).alias("base"),
            reference.alias("reference"),
        )
        .select(url, resolve_url(F.col("reference"), F.col("base")).alias("target"))
    )


def _extract_or_empty(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(text, pattern, 1), F.lit(""))


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = _extract_or_empty(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S+)""")
    value = F.regexp_replace(raw_value, r"""\A["']\s*|(?<!\s)\s+\z""", "")
    return F.replace(value, F.lit("&amp;"), F.lit("&"))


def _remove_dot_segments(url_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    segments = F.split(F.regexp_replace(url_path, r"(/\.\.?)\z", "$1/"), "/")
    resolved_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return (
        F.when(url_path == "", "/")
        .when(url_path.contains("/."), resolved_path)
        .otherwise(url_path)
    )
