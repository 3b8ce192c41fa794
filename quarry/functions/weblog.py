"""Derived request attributes: URL path, referer host, file extension,
status class, IPv4 network and self-declared robots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a self-declared robot in a user agent (any case).
BOT_WORDS = ["bot", "spider", "crawl"]


# From the start of a URL through its first "://"; the loop consumes runs of
# non-colons and colons not followed by "//".
_SCHEME = r"^[^:]*+(?::(?!//)[^:]*+)*+://"


def url_path(url: Column) -> Column:
    """URL up to, not including, the first ``?``; the whole URL when it has none."""
    return F.substring_index(url, "?", 1)


def referer_host(referer: Column) -> Column:
    """Host of a referer URL, lower-cased: text after the first ``://`` up to the
    next ``/``, ``?``, ``#`` or ``:``.  Null when there is no ``://`` or the host is empty."""
    return F.nullif(F.lower(F.regexp_extract(referer, _SCHEME + r"([^/?#:]*+)", 1)), F.lit(""))


def referer_path(referer: Column) -> Column:
    """Referer text after its host up to the first ``?`` or ``#``; ``/`` when empty."""
    rest = F.regexp_extract(referer, _SCHEME + r"[^/?#:]*+([^?#]*+)", 1)
    return F.when(rest == "", F.lit("/")).otherwise(rest)


def file_extension(url: Column) -> Column:
    """Lower-cased extension of the last path segment, or ``(none)``; null for a null URL."""
    segment = F.substring_index(url_path(url), "/", -1)
    ext = F.regexp_extract(segment, r"\.([^.]*+)$", 1)
    return F.when(url.isNull(), F.lit(None)).when(ext != "", F.lower(ext)).otherwise(F.lit("(none)"))


def status_class(status: Column) -> Column:
    """``1xx`` .. ``5xx`` for 100 <= status <= 599, else null."""
    return F.when(
        (status >= 100) & (status <= 599), F.concat((status / 100).cast("int").cast("string"), F.lit("xx"))
    )


def is_server_error(status: Column) -> Column:
    return F.coalesce((status >= 500) & (status <= 599), F.lit(False))


def is_client_error(status: Column) -> Column:
    return F.coalesce((status >= 400) & (status <= 499), F.lit(False))


def ipv4_network(ip: Column) -> Column:
    """``a.b.c.0/24`` for an ip of exactly four decimal numbers 0-255, else null."""
    pattern = r"^([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)$"
    parts = [F.regexp_extract(ip, pattern, i) for i in range(1, 5)]
    in_range = F.lit(True)
    for p in parts:
        in_range = in_range & (p != "") & (p.try_cast("int") <= 255)
    prefix = F.regexp_extract(ip, r"^([0-9]++\.[0-9]++\.[0-9]++)\.", 1)
    return F.when(F.coalesce(in_range, F.lit(False)), F.concat(prefix, F.lit(".0/24")))


def ipv4_number(ip: Column) -> Column:
    """The 32-bit number of an address that ``ipv4_network`` accepts, else null; leading zeros make no difference."""
    parts = F.split(ip, r"\.")
    number = F.lit(0).cast("long")
    for i in range(4):
        number = number * 256 + F.get(parts, F.lit(i)).try_cast("long")
    return F.when(ipv4_network(ip).isNotNull(), number)


def is_bot_agent(agent: Column) -> Column:
    """True when the user agent names itself a robot; null agent is not."""
    lowered = F.lower(agent)
    hit = F.lit(False)
    for word in BOT_WORDS:
        hit = hit | F.contains(lowered, F.lit(word))
    return F.coalesce(hit, F.lit(False))
