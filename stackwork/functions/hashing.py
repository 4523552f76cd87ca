"""Repeatable uniform draws.

``rand``, ``sample`` and ``randomSplit`` depend on how rows are partitioned,
so a rerun after a lost executor, or a run on another cluster size, can draw
differently. Every random choice in this library instead hashes the seed, a
purpose tag and the row's key: the same inputs always give the same draw,
whatever the row order or partitioning, and the draw can be recomputed in
plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 13 hex digits are 52 bits, which a double holds exactly.
_HEX_DIGITS = 13
_SCALE = float(2**52)


def uniform(*parts) -> Column:
    """Uniform draw in [0, 1) from ``md5(concat_ws(':', parts))``.

    ``parts`` are columns or Python literals (ints or strings). Use a
    distinct purpose tag per use so that draws are independent.
    """
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    digest = F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))
    value = F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("bigint")
    return value.cast("double") / F.lit(_SCALE)


def fast_uniform(*parts) -> Column:
    """Uniform draw in [0, 1) from Spark's 64-bit xxhash of ``parts``.

    Cheaper than ``uniform`` and just as repeatable; use it where a draw
    need not be recomputed outside Spark (bootstrap replicate weights).
    """
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    bits = F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(2**53))


def uniform_sql(*parts: str) -> str:
    """The same draw as DuckDB SQL text; ``parts`` are SQL expressions."""
    joined = ", ".join(f"CAST({p} AS VARCHAR)" for p in parts)
    return (
        f"(CAST(('0x' || substr(md5(concat_ws(':', {joined})), 1, {_HEX_DIGITS})) AS BIGINT)"
        f" / {_SCALE!r})"
    )
