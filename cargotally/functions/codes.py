"""Code-value rules: product-code pattern, canonical code sets and header-name normalising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargotally.functions.columns import as_column

# Product code: two ASCII capitals then six digits.  Evaluated with Java regex semantics,
# where ``$`` also matches before one final line break, so such a code passes unchanged.
MATERIAL_PATTERN = r"^[A-Z]{2}[0-9]{6}$"

# Canonical code sets of the delivery data.
COUNTRY_CODES = ("GT", "SV", "HN", "EC", "CR", "PA", "NI")
ROUTINE_TYPES = ("ZPRE", "ZVE1")
BONUS_TYPES = ("Z04", "Z05")
UNIT_CODES = ("CS", "ST")


def matches_material_pattern(c: Column | str) -> Column:
    """True when the value is a well-formed product code (Java regex semantics)."""
    return as_column(c).rlike(MATERIAL_PATTERN)


def strip_and_upper(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks) and upper-case."""
    return F.upper(F.regexp_replace(as_column(c), r"^\s+|\s+$", ""))


#: Characters that separate words in column names, each turned into ``_``.
NAME_SEPARATORS = " -/"


def normalize_name(name: str) -> str:
    """Trim a column name, lower-case it and turn each of ``NAME_SEPARATORS`` into ``_``.

    Nothing else changes: repeated underscores, dots, accents and a byte-order mark stay.
    """
    return name.strip().lower().translate(dict.fromkeys(map(ord, NAME_SEPARATORS), "_"))


def normalize_name_column(c: Column | str) -> Column:
    """Column form of :func:`normalize_name` for header names held as data.

    Python's ``str.strip`` removes Unicode white space; the regex class below is the
    same set for the characters that occur in CSV headers (space, tab, line breaks,
    form feed, vertical tab and the Unicode separators).
    """
    lowered = F.lower(as_column(c))
    trimmed = F.regexp_replace(lowered, r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$", "")
    return F.translate(trimmed, NAME_SEPARATORS, "_" * len(NAME_SEPARATORS))
