"""Selecting attributes of a decision table by position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_attributes(table: DataFrame, attrs, keep: list[str] | None = None, name: str = "values") -> DataFrame:
    """``keep.., <name>, label``: the values at ``attrs``, in the order given, repeats kept.

    Also applies a reduct to a table: ``project_attributes(t, result_ids, name="features")``
    gives a decision table over the kept attributes only.
    """
    ids = [int(a) for a in attrs]
    if not ids:
        raise ValueError("at least one attribute id is needed")
    carry = list(keep) if keep is not None else [c for c in table.columns if c not in ("features", "label")]
    values = F.array(*[F.get(F.col("features"), a) for a in ids])
    return table.select(*carry, values.alias(name), "label")
