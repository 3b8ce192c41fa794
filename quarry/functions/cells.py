"""Typing of text cells and normalisation of CSV headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of a cell (\z: the very end, even after a
# line break).
_EDGE_SPACE = r"^[\s\x{a0}]+|[\s\x{a0}]+\z"
# What remains of a numeric cell after trimming and dropping commas; \z so a
# line break left inside the text is not taken as the end.
_INTEGER = r"^-?[0-9]+\z"


def numeric_text(cell: Column) -> Column:
    """The cell trimmed of white space with every comma removed."""
    return F.regexp_replace(F.regexp_replace(cell, _EDGE_SPACE, ""), ",", "")


def is_integer_text(cell: Column) -> Column:
    """True when the cell reads as an optionally negative run of ASCII digits."""
    return F.coalesce(F.regexp(numeric_text(cell), F.lit(_INTEGER)), F.lit(False))


def parse_integer(cell: Column, sql_type: str = "int") -> Column:
    """Integer value of a text cell, null for empty, junk or out-of-range text."""
    text = numeric_text(cell)
    return F.when(F.regexp(text, F.lit(_INTEGER)), text.try_cast(sql_type))


def text_or_null(cell: Column) -> Column:
    """The cell exactly as given, with the empty string as null."""
    return F.nullif(cell, F.lit(""))


def is_blank(cell: Column) -> Column:
    """True for null, empty or white-space-only cells."""
    return F.coalesce(F.regexp_replace(cell, _EDGE_SPACE, "") == "", F.lit(True))


def normalize_header(name: str) -> str:
    """Clean column name: drop ``(`` and ``)``, space to ``_``, ``%`` to ``percent``, lower-case."""
    return name.replace("(", "").replace(")", "").replace(" ", "_").replace("%", "percent").lower()


def normalized_headers(names: list[str]) -> list[str]:
    """Clean names for a header row; raises when two raw names collide."""
    seen: dict[str, str] = {}
    out = []
    for raw in names:
        clean = normalize_header(raw)
        if clean in seen:
            raise ValueError(
                f"columns {seen[clean]!r} and {raw!r} both normalise to {clean!r}"
            )
        seen[clean] = raw
        out.append(clean)
    return out
