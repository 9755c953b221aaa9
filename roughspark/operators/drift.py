"""How far later values have moved from the bins of an earlier period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughspark.functions.times import utc_date
from roughspark.operators.bins import N_ATTRS, Bins, code_array, fit_range_model
from roughspark.session import spread


def bin_drift(rows: DataFrame, buckets: int = 10, n_attrs: int = N_ATTRS) -> DataFrame:
    """``month, attr, rows, outside, drift`` for each month after the first.

    ``rows`` has ``observed_at`` and ``features``; months are those of UTC.
    Bins are fitted on the first month.  ``outside`` counts values beyond its
    range, and ``drift`` is the share of rows that would have to change their
    code to match the first month (0: same distribution, 1: no code in common).
    """
    dated = rows.select(F.trunc(utc_date(F.col("observed_at")), "month").alias("month"), "features")
    first = dated.agg(F.min("month")).first()[0]
    lo, hi = fit_range_model(dated.where(F.col("month") == F.lit(first)), n_attrs)
    bins = Bins.from_ranges(buckets, lo, hi)
    coded = code_array(spread(dated), bins, range(n_attrs), keep=["month", "features"])
    low, high = (F.array(*[F.lit(v).cast("double") for v in side]) for side in (lo, hi))
    beyond = F.transform("features", lambda v, i: (v < F.get(low, i)) | (v > F.get(high, i)))
    cells = coded.select("month", F.posexplode(F.arrays_zip("codes", beyond.alias("beyond"))).alias("attr", "cell"))
    # At most (buckets + 1) counts for each month and attribute.
    counts = cells.groupBy("month", "attr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("cell.beyond").alias("outside"),
        *[F.count_if(F.col("cell.codes") == c).alias(f"_{c}") for c in range(buckets + 1)],
    )
    shares = F.array(*[F.col(f"_{c}") / F.col("rows") for c in range(buckets + 1)])
    counts = counts.select("month", "attr", "rows", "outside", shares.alias("shares"))
    start = counts.where(F.col("month") == F.lit(first)).select("attr", F.col("shares").alias("start"))
    apart = F.aggregate(F.zip_with("shares", "start", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda s, d: s + d) / 2
    later = counts.where(F.col("month") > F.lit(first)).join(F.broadcast(start), "attr")
    return later.select("month", "attr", "rows", "outside", F.least(apart, F.lit(1.0)).alias("drift"))
