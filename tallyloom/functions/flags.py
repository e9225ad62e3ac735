"""Boolean flags delivered as text.

Extracts carry flags as exported text: ``TRUE``/``FALSE`` mostly, but also
``True``, ``t``, ``1``, padded forms, empty strings and junk such as ``Y`` or
``NA``.  A flag is read by trimming spaces and case-folding; the six accepted
spellings map to booleans and anything else (null included) becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings after trimming and lower-casing.
TRUE_SPELLINGS = ("true", "t", "1")
FALSE_SPELLINGS = ("false", "f", "0")


def _folded(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def parse_flag(col: Column | str) -> Column:
    """Text flag -> boolean; unreadable or null text -> null."""
    t = _folded(col)
    return F.when(t.isin(*TRUE_SPELLINGS), F.lit(True)).when(
        t.isin(*FALSE_SPELLINGS), F.lit(False)
    )


def bad_flag(col: Column | str) -> Column:
    """1 when the flag is non-null text that is none of the accepted spellings, else 0."""
    c = F.col(col) if isinstance(col, str) else col
    t = _folded(c)
    ok = t.isin(*TRUE_SPELLINGS, *FALSE_SPELLINGS)
    return F.when(c.isNotNull() & ~ok, F.lit(1)).otherwise(F.lit(0))
