"""Text normalisation and keyword tests, all as built-in column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Security levels in their stored spelling.
SECURITY_LEVELS = ("Low", "Medium", "High", "Suspicious", "Blocked")

# Levels that count as an attack signal.
HIGH_RISK_LEVELS = ("Suspicious", "Blocked")

# Words whose presence, in any letter case, marks a production message as crash-type.
CRASH_KEYWORDS = ("failure", "crash", "error", "exception")


# White space and all characters that end a line in a regular expression.
EDGE_SPACE = " \t\n\x0b\f\r\x85\u2028\u2029"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks); few values have any, and only those are searched."""
    return F.when(F.btrim(c, F.lit(EDGE_SPACE)) == c, c).otherwise(F.regexp_replace(c, r"^\s+|\s+$", ""))


def normalize_ip(c: Column) -> Column:
    """Addresses compare trimmed and lower-cased (IPv6 arrives in either case)."""
    return F.lower(strip_space(c))


def normalize_method(c: Column) -> Column:
    return F.upper(strip_space(c))


def normalize_level(c: Column) -> Column:
    """Map a level to its stored spelling ignoring case and surrounding space; unknown -> null."""
    key = F.lower(strip_space(c))
    out = F.lit(None).cast("string")
    for level in reversed(SECURITY_LEVELS):
        out = F.when(key == F.lit(level.lower()), F.lit(level)).otherwise(out)
    return out


def contains_any_ci(c: Column, words: Iterable[str]) -> Column:
    """True when the text holds any word as a substring, ignoring letter case.

    Lower-casing is Unicode-aware, but accents and full-width letters are not
    folded, so a full-width 'Ｅｒｒｏｒ' does not match 'error'.
    """
    lowered = F.lower(c)
    cond = F.lit(False)
    for w in words:
        cond = cond | lowered.contains(w.lower())
    return cond


def is_crash_message(c: Column) -> Column:
    return F.coalesce(contains_any_ci(c, CRASH_KEYWORDS), F.lit(False))


def endpoint_group(c: Column) -> Column:
    """Endpoints that differ only in letter case are one endpoint; space and slashes count."""
    return F.lower(c)
