"""Seeded ordering keys for reproducible random choices.

Random orders (block layouts, tie breaks, group representatives) are taken by
sorting on an MD5 digest of a tagged, colon-joined tuple.  The key depends
only on the values, never on partitioning, task retries or executor loss, so
a re-run recomputes exactly the same choices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_key(tag: str, seed: Column | int, *parts: Column | str | int) -> Column:
    """``md5('tag:seed:part1:part2:...')``; sort ascending for a seeded shuffle."""
    cols = [F.lit(tag), seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))]
    for p in parts:
        if isinstance(p, Column):
            cols.append(p.cast("string"))
        elif isinstance(p, int):
            cols.append(F.lit(str(p)))
        else:
            cols.append(F.col(p).cast("string"))
    return F.md5(F.concat_ws(":", *cols))
