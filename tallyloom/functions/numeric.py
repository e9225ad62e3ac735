"""Exact rounding and seeded hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scaled_round(k: Column | str, n: Column | str, scale: int = 10) -> Column:
    """``round(scale * k / n, 2)`` with ties rounded half up, computed in integers.

    Floating division followed by ``round`` can land a hair below a tie and
    round the wrong way; ``floor((200*scale*k + n) / (2n)) / 100`` is exact for
    integer counts.  A zero or null ``n`` gives null.
    """
    kc = (F.col(k) if isinstance(k, str) else k).cast("long")
    nc = (F.col(n) if isinstance(n, str) else n).cast("long")
    hundredths = F.try_divide(F.lit(200 * scale) * kc + nc, F.lit(2) * nc)
    return (F.floor(hundredths) / F.lit(100.0)).cast("double")


def seeded_hash(*parts: Column | str | int) -> Column:
    """Unsigned 32-bit hash of ``part1:part2:...`` from the first 8 hex digits of md5.

    Integer seeds are written as decimal text, so ``seeded_hash(5, "user")``
    hashes the text ``'5:' || user``.  The value is identical in any engine that
    offers md5, which keeps splits reproducible outside Spark.
    """
    cols = []
    for p in parts:
        if isinstance(p, int):
            cols.append(F.lit(str(p)))
        elif isinstance(p, str):
            cols.append(F.col(p).cast("string"))
        else:
            cols.append(p.cast("string"))
    text = F.concat_ws(":", *cols)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
