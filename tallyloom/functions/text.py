"""Merchant-text rewriting with ordered regular-expression rules.

Rules are applied in order, each to the previous output, replacing every
non-overlapping match with the replacement taken literally.  A chain of
rules folds into one nested ``regexp_replace`` expression, which whole-stage
codegen evaluates in a single projection.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_replacement(text: str) -> str:
    """Escape ``\\`` and ``$`` so a Java replacement string is taken literally."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def apply_rules(col: Column | str, rules: Iterable[tuple[str, str]]) -> Column:
    """Fold ``(pattern, replacement)`` pairs, in order, into one column expression."""
    out = F.col(col) if isinstance(col, str) else col
    for pattern, replacement in rules:
        out = F.regexp_replace(out, F.lit(pattern), F.lit(literal_replacement(replacement)))
    return out


def remove_all(col: Column | str, literal: str) -> Column:
    """Remove every occurrence of a literal substring (case-sensitive)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(literal), F.lit(""))


def pattern_compiles(col: Column | str) -> Column:
    """True where the text is a well-formed regular expression for the engine that applies it.

    The pattern is compiled by the JVM's own regex engine (the one
    ``regexp_replace`` uses); a pattern that fails to compile, or a null,
    gives false.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), c).isNotNull()
