"""Column expressions that read the combined / common access-log format.

Layout of a well-formed line::

    ip ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD url PROTOCOL" status bytes "referer" "user agent"

Two readings are offered:

* **permissive** (``parse_lines``): every field is found on its own, and a
  field that is absent or unreadable is null.  Every line yields a row.
* **strict** (``strict_valid``): the whole line, apart from trailing white
  space, must follow the format above, with a real calendar timestamp.

All expressions are native Spark regular expressions and casts, so they run in
whole-stage generated code.  Each field is its own expression, which lets
Catalyst drop the ones a report does not use.  Patterns use possessive
quantifiers and negated classes so matching stays linear in the line length.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month abbreviations accepted in the timestamp.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Text of the bracketed timestamp, e.g. 05/Mar/2024:01:10:00 +0330.
TIMESTAMP_TEXT = r"\d{2}/(?:" + MONTHS + r")/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}"
TIMESTAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# A double-quoted field ends at the first quote without a backslash before it; an
# escaped quote is kept as written.  Written as an unrolled loop: each run of
# ordinary characters is one possessive class match, and only a run of
# backslashes, with the quote it escapes, starts a new group iteration.
QUOTED = r'"[^"\\]*+(?:\\++"?+[^"\\]*+)*+"'

# Start of line up to the first double-quoted field.
_FIRST_FIELD = r"^[^\"]*+"

IP_PATTERN = r"^(\S++)"
BRACKET_PATTERN = r"\[(" + TIMESTAMP_TEXT + r")\]"
REQUEST_PATTERN = _FIRST_FIELD + "(" + QUOTED + ")"
STATUS_PATTERN = _FIRST_FIELD + QUOTED + r" (\d{3})"
BYTES_PATTERN = _FIRST_FIELD + QUOTED + r" \d{3} (\d++|-)"
REFERER_PATTERN = _FIRST_FIELD + QUOTED + r" \d{3} (?:\d++|-) (" + QUOTED + ")"
USER_AGENT_PATTERN = _FIRST_FIELD + QUOTED + r" \d{3} (?:\d++|-) " + QUOTED + " (" + QUOTED + ")"

# White space a line may end with, a carriage return included.
_SPACE_CHARS = r"\s\x{85}\x{a0}\x{2028}\x{2029}"

# A part of a request: no space, and no quote but escaped ones.
_TOKEN = r'(?:[^ "\\]++|\\++"?+)++'
_LINE_END = f"[{_SPACE_CHARS}]*+\\z"

# What a strictly valid line consists of, from left to right.
STRICT_PARTS = {
    "client": r"\S++ \S++ \S++",
    "timestamp": r" \[" + TIMESTAMP_TEXT + r"\]",
    "request": f' "{_TOKEN} {_TOKEN} {_TOKEN}"',
    "response": rf" \d{{3}} (?:\d++|-)(?= |{_LINE_END})",
    # Referer and user agent come together, and only after them may more follow.
    "ending": f"(?: {QUOTED} {QUOTED}(?: .*)?)?{_LINE_END}",
}
STRICT_PATTERN = "(?s)^" + "".join(STRICT_PARTS.values())

REQUEST_COLUMNS = ["ip", "timestamp", "method", "url", "status", "bytes", "referer", "user_agent"]

_BARRIER_IDS = itertools.count()


def field_barrier(df: DataFrame, label: str) -> DataFrame:
    """Make Catalyst filter on computed fields instead of re-deriving them.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into it, so ``url IS NOT NULL`` would re-run the request
    regular expression, once for each place the expression tree repeats
    it, before the projection runs it again.  An ``observe`` node (it counts
    rows, which references no column) is not crossed by filters, while column
    pruning still passes through it, so each field a query needs is computed
    once and filters test the computed value.
    """
    return df.observe(f"{label}_{next(_BARRIER_IDS)}", F.count(F.lit(1)).alias("rows"))


def _extract(value: Column, pattern: str) -> Column:
    """First group of the first match; null when nothing (or nothing but '') matched."""
    return F.nullif(F.regexp_extract(value, pattern, 1), F.lit(""))


def _unquote(quoted: Column) -> Column:
    """Strip the surrounding quotes of a captured quoted field; null stays null."""
    return F.substring(quoted, F.lit(2), F.length(quoted) - 2)


def client_ip(value: Column) -> Column:
    """Leading run of non-space characters."""
    return _extract(value, IP_PATTERN)


def log_timestamp(value: Column) -> Column:
    """The bracketed timestamp as an instant; null when absent or not a real date.

    The printed offset is applied, so the instant does not depend on the
    session time zone.
    """
    text = F.regexp_extract(value, BRACKET_PATTERN, 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))


def request_field(value: Column) -> Column:
    """The first double-quoted field with its quotes, null when there is none."""
    return _extract(value, REQUEST_PATTERN)


def request_method(request: Column) -> Column:
    """First space-separated token of a quoted request field; null for ``"-"``."""
    body = _unquote(request)
    return F.when(body != "-", _extract(body, r"^([^ ]++)"))


def request_url(request: Column) -> Column:
    """Second space-separated token of a quoted request field; null for ``"-"``."""
    body = _unquote(request)
    return F.when(body != "-", _extract(body, r"^[^ ]*+ ([^ ]++)"))


def status_code(value: Column) -> Column:
    """Three digits after the request field's closing quote and a space."""
    return _extract(value, STATUS_PATTERN).try_cast("int")


def response_bytes(value: Column) -> Column:
    """Digits after the status; null for ``-`` or a number beyond 64 bits."""
    return _extract(value, BYTES_PATTERN).try_cast("bigint")


def referer(value: Column) -> Column:
    """First double-quoted field after the bytes, escapes kept."""
    return _unquote(_extract(value, REFERER_PATTERN))


def user_agent(value: Column) -> Column:
    """Second double-quoted field after the bytes, escapes kept."""
    return _unquote(_extract(value, USER_AGENT_PATTERN))


def strict_valid(value: Column) -> Column:
    """True when the whole line follows the log format with a real timestamp."""
    return F.coalesce(
        F.regexp(value, F.lit(STRICT_PATTERN)) & log_timestamp(value).isNotNull(), F.lit(False)
    )


def reject_reason(value: Column) -> Column:
    """The first part of ``STRICT_PARTS`` that breaks the strict rule, ``empty`` for
    a line of white space alone, null for a valid line.

    A well-written timestamp that is no real date or time counts as broken.
    """
    reason = F.when(F.coalesce(value, F.lit("")).rlike("^" + _LINE_END), F.lit("empty"))
    read = "(?s)^"
    for part, pattern in STRICT_PARTS.items():
        read += pattern
        fits = F.regexp(value, F.lit(read))
        if part == "timestamp":
            fits = fits & log_timestamp(value).isNotNull()
        reason = reason.when(~fits, F.lit(part))
    return reason


def parse_lines(lines: DataFrame, keep: list[str] | tuple[str, ...] = ("log_file", "line_no")) -> DataFrame:
    """Permissive parse of a ``value`` column into the eight request fields.

    Output columns: ``keep`` columns, then ip, timestamp, method, url, status,
    bytes, referer, user_agent.  The request field is captured once and both
    method and url are read from it.
    """
    value = F.col("value")
    staged = lines.select(
        *[F.col(c) for c in keep],
        client_ip(value).alias("ip"),
        log_timestamp(value).alias("timestamp"),
        request_field(value).alias("_request"),
        status_code(value).alias("status"),
        response_bytes(value).alias("bytes"),
        referer(value).alias("referer"),
        user_agent(value).alias("user_agent"),
    )
    request = F.col("_request")
    parsed = staged.select(
        *[F.col(c) for c in keep],
        "ip",
        "timestamp",
        request_method(request).alias("method"),
        request_url(request).alias("url"),
        "status",
        "bytes",
        "referer",
        "user_agent",
    )
    return field_barrier(parsed, "parsed_lines")


def parse_lines_with_validity(lines: DataFrame, keep: list[str] | tuple[str, ...]) -> DataFrame:
    """``parse_lines`` plus a boolean ``valid`` column for the strict rule."""
    marked = lines.select(*[F.col(c) for c in keep], "value", strict_valid(F.col("value")).alias("valid"))
    return parse_lines(marked, keep=[*keep, "valid"])
