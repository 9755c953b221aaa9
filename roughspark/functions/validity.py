"""Validation of decision rows: a label and a fixed number of finite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REASON_VALID = "valid"

# Reasons for setting a row aside, in the order they are tested.
REASONS = (
    "null_label",
    "bad_label",
    "null_features",
    "wrong_length",
    "null_value",
    "bad_value",
)


def finite(c: Column) -> Column:
    """True for a finite double, false for NaN or an infinity, null for null."""
    return F.abs(c) <= F.lit(1.7976931348623157e308)


def _value_check(features: Column) -> Column:
    """0.0 when all values are finite, NaN when one is not, null when one is null.

    ``x * 0`` is 0 for a finite ``x`` and NaN for NaN or an infinity, so the
    sum of those products classifies the whole vector in one pass over the
    array, with no overflow and a small, fixed expression.
    """
    return F.aggregate(features, F.lit(0.0), lambda acc, x: acc + x.cast("double") * F.lit(0.0))


def observation_reason(label: Column, features: Column, n_attrs: int = 64) -> Column:
    """The first reason a decision row is invalid, or ``'valid'``."""
    check = _value_check(features)
    return (
        F.when(label.isNull(), F.lit("null_label"))
        .when(~finite(label), F.lit("bad_label"))
        .when(features.isNull(), F.lit("null_features"))
        .when(F.size(features) != n_attrs, F.lit("wrong_length"))
        .when(check.isNull(), F.lit("null_value"))
        .when(F.isnan(check), F.lit("bad_value"))
        .otherwise(F.lit(REASON_VALID))
    )
