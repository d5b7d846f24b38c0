"""Column expressions for parsing URLs and extracting page aliases."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    translate,
    when,
)

# Match comments and scripts without capturing them, so that tags inside them are skipped.
_LINK_OR_META = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script>|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL = (
    r"""(?is)^link(?=.*?\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?([^"'\s]*)"""
)
_REFRESH = r"""(?is)^meta(?=.*?\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]*)"""
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*&?"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(_part(url, r"://([^/?#]*)"), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return _part(url, r"://[^/?#]*([^?#]*)")


def parse_address(url: Column) -> Column:
    """Parse the ``host``, ``path`` and ``query`` that identify a resource, ignoring scheme and fragment."""
    query = _part(url, r"://[^?#]*([^#]*)")
    return struct(
        url_host(url).alias("host"), url_path(url).alias("path"), query.alias("query")
    )


def normalise_address(address: Column) -> Column:
    """Normalise an address according to common server redirect conventions.

    Strips a leading ``www.`` or ``m.``, a trailing slash or index file, and tracking parameters.
    """
    clean_query = regexp_replace(address["query"], _TRACKING_PARAMETER, "")
    return struct(
        regexp_replace(address["host"], r"^(?:www|m)\.(?=[^.]+\.)", "").alias("host"),
        regexp_replace(address["path"], r"/(?:index\.(?:html?|php))?\z", "").alias(
            "path"
        ),
        regexp_replace(clean_query, r"[?&]\z", "").alias("query"),
    )


def extract_alias_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_href(tag: Column) -> Column:
        href = concat(
            regexp_extract(tag, _CANONICAL, 1), regexp_extract(tag, _REFRESH, 1)
        )
        return replace(href, lit("&amp;"), lit("&"))

    tags = regexp_extract_all(coalesce(html, lit("")), lit(_LINK_OR_META), 1)
    return array_remove(transform(tags, extract_href), "")


def resolve_href(href: Column, base: Column) -> Column:
    """Resolve a relative or absolute ``href`` against the ``base`` address.

    Non-web links, such as ``mailto:``, resolve to an empty host.
    """
    site = concat(lit("://"), base["host"])
    base_dir = concat(regexp_extract(base["path"], r"(?s)^(.*)/", 1), lit("/"))
    address = parse_address(
        when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), href)
        .when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), lit(""))
        .when(href.startswith("//"), concat(lit(":"), href))
        .when(href.startswith("/"), concat(site, href))
        .when(href.startswith("?"), concat(site, base["path"], href))
        .when(href.startswith("#"), concat(site, base["path"], base["query"]))
        .otherwise(concat(site, base_dir, href))
    )
    return address.withField("path", _remove_dot_segments(address["path"]))


def _part(url: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(url, pattern, 1), lit(""))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_extract(acc, r"(?s)^(.*)/", 1)
        return (
            when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    segments = regexp_extract_all(
        regexp_replace(path, r"(/\.\.?)\z", "$1/"), lit(r"/[^/]*"), 0
    )
    return aggregate(segments, lit(""), apply_segment)
