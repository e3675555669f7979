"""Link header parsing as native column expressions.

A header is a comma-separated list of ``<target>; param=value; ...`` entries.
Entries are found as ``<...>`` followed by everything up to the next ``<``, so
commas inside a target never split it.  The ``rel`` parameter is matched in any
case, quoted or not, and may hold several space-separated relation types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ENTRY = r"<[^>]*>[^<]*"
_REL = r"(?i)(?:^|;)\s*rel\s*=\s*(\"[^\"]*\"|[^;,]*)"
_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)"


def origin_of(url: Column) -> Column:
    """Scheme and host of an absolute URL, e.g. ``https://api.example.test``."""
    return F.regexp_extract(url, _ORIGIN, 1)


def host_of(url: Column) -> Column:
    """Lower-cased host: the text between ``://`` and the next ``/``."""
    return F.lower(F.regexp_extract(url, r"://([^/]*)", 1))


def link_entries(link: Column, page_url: Column) -> Column:
    """Entries of a Link header as ``array<struct<target, rels array<string>>>``.

    A target starting with ``/`` is made absolute with the page URL's scheme and
    host.  ``rels`` holds the lower-cased relation types; empty when no ``rel``.
    """
    base = origin_of(page_url)

    def entry(e: Column) -> Column:
        target = F.regexp_extract(e, r"^<([^>]*)>", 1)
        params = F.regexp_replace(e, r"^<[^>]*>", "")
        raw = F.regexp_extract(params, _REL, 1)
        value = F.lower(F.trim(F.regexp_replace(raw, "\"", "")))
        rels = F.filter(F.split(value, r"\s+"), lambda w: w != "")
        absolute = F.when(target.startswith("/"), F.concat(base, target)).otherwise(target)
        return F.struct(absolute.alias("target"), rels.alias("rels"))

    return F.transform(F.regexp_extract_all(link, F.lit(_ENTRY), 0), entry)


def next_link(link: Column, page_url: Column) -> Column:
    """Target of the first Link entry whose relation types include ``next``."""
    nexts = F.filter(link_entries(link, page_url), lambda e: F.array_contains(e["rels"], "next"))
    return F.try_element_at(nexts, F.lit(1))["target"]
