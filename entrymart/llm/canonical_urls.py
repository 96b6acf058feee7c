"""A column expression that normalizes equivalent URLs to a single canonical form."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    btrim,
    concat,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    transform,
    try_url_decode,
    url_encode,
    when,
)

_HOST_PATH_AND_QUERY = (
    r"\A(?:[a-zA-Z][a-zA-Z0-9+.\-]*+://|//)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
_HOST_STRIP_PATTERN = r"\Awww\.|\.(?=(?::\d*)?\z)|:(?:80|443)?\z"
# Query parameters used only to track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)\A(?:utm_\w*|fbclid|gclid|msclkid)(?:=|\z)"


def canonical_url(url: Column) -> Column:
    """Normalize a URL to ``host/path?query``, or return null if it is null or has no host.

    The scheme is optional, since most URL lists omit it. Removes the scheme, user info, a leading
    ``www.``, ports 80 and 443, the fragment, tracking parameters, and empty or dot segments.
    Lowercases the host, sorts the query parameters and normalizes percent-encoding.
    """
    trimmed = btrim(url, lit(" \t\r\n"))
    host, path, query = (
        regexp_extract(trimmed, _HOST_PATH_AND_QUERY, part) for part in (1, 2, 3)
    )
    normalized_host = nullif(
        regexp_replace(lower(host), _HOST_STRIP_PATTERN, ""), lit("")
    )
    return rtrim(
        concat(
            normalized_host,
            lit("/"),
            _normalize_path(path),
            lit("?"),
            _normalize_query(query),
        ),
        lit("?"),
    )


def _normalize_path(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    # Escape "+" first, since it represents a space only in a query string.
    encoded_segments = transform(
        split(replace(path, lit("+"), lit("%2B")), "/"), _normalize_percent_encoding
    )
    segments = F.filter(encoded_segments, lambda segment: ~segment.isin("", "."))
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), resolve_segment
    )
    return array_join(
        when(array_contains(segments, ".."), resolved_segments).otherwise(segments), "/"
    )


def _normalize_query(query: Column) -> Column:
    def normalize_parameter(parameter: Column) -> Column:
        return array_join(
            transform(split(parameter, "=", 2), _normalize_percent_encoding), "="
        )

    parameters = transform(array_remove(split(query, "&"), ""), normalize_parameter)
    return array_join(
        sort_array(
            F.filter(
                parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAM_PATTERN)
            )
        ),
        "&",
    )


def _normalize_percent_encoding(part: Column) -> Column:
    """Decode and re-encode a URL component, leaving it unchanged if its escapes are malformed or not valid UTF-8."""
    decoded = try_url_decode(part)
    encoded = replace(url_encode(decoded), lit("+"), lit("%20"))
    return when(~decoded.contains("\N{REPLACEMENT CHARACTER}"), encoded).otherwise(part)
