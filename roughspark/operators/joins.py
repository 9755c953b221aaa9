"""Joining rows to a per-key aggregate without a hot task.

Rows often have to meet an aggregate of their own key (a class, a station).
When the aggregate is small it is broadcast, and a key holding a third of all
rows is harmless: every task joins its own rows.  When it is too large to
broadcast, a plain shuffle join would send all rows of a hot key to one task.
``skew_safe_join`` then splits hot keys: a key is hot when it carries at
least ``1 / HOT_SHARE`` of all rows, so there are at most ``HOT_SHARE`` hot
keys and their list is broadcast with a proven bound.  Rows of a hot key are
spread over several salts by a hash of a row column; the aggregate row of a
hot key is replicated once per salt; every other key keeps salt 0.  Each row
still meets exactly one copy of its key's row, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughspark.session import reliable_checkpoint

# A key is hot when it holds at least 1/HOT_SHARE of all rows.
HOT_SHARE = 1000


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    weight: str,
    salt_source: Column,
    broadcast_limit: int,
    how: str = "inner",
    small_rows: int | None = None,
) -> DataFrame:
    """Join ``big`` rows to ``small`` (one row per key, ``weight`` = rows of ``big`` per key).

    ``small`` is broadcast when it has at most ``broadcast_limit`` rows
    (``small_rows`` if already known, else counted).  Otherwise hot keys are
    salted as described in the module docstring.  ``weight`` is dropped from
    the result.  Before counting, ``small`` (usually an aggregate of the big
    table) is materialized once in the checkpoint folder, so the count and
    the join do not each recompute it from the data.
    """
    if small_rows is None:
        small = reliable_checkpoint(small)
        n_small = small.count()
    else:
        n_small = small_rows
    payload = small.drop(weight)
    if n_small <= broadcast_limit:
        return big.join(F.broadcast(payload), keys, how)
    total = small.agg(F.sum(weight)).first()[0] or 0
    threshold = max(1, total // HOT_SHARE)
    # One salt for each share of rows that a key holds: at most about HOT_SHARE copies more in all.
    salts = F.ceil(F.col(weight) / F.lit(threshold)).cast("int")
    hot = small.where(F.col(weight) >= threshold).select(*keys, salts.alias("_salts"))
    hot = F.broadcast(hot)
    salted_big = big.join(hot, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_source), F.coalesce(F.col("_salts"), F.lit(1))).cast("int")
    ).drop("_salts")
    salted_small = payload.join(hot, keys, "left").select(
        "*", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)).alias("_salt")
    ).drop("_salts")
    return salted_big.join(salted_small, keys + ["_salt"], how).drop("_salt")
