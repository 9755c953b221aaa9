"""Attribute ranges, equal-width bins and discretization.

Fitting is one pass over the table: a single global aggregation of a minimum
and a maximum per attribute, partially aggregated on every executor, so only
one small row per task crosses the network.  The fitted model (``Bins``) is
at most two doubles per attribute; it is brought to the driver and applied as
literal column expressions, the way a Spark ML ``Bucketizer`` applies its
splits.  Coding then needs no join and no shuffle.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roughspark.functions.codes import bin_code, column_stages, literal_stages
from roughspark.session import spread

N_ATTRS = 64


def range_aggs(attrs, lo: str = "lo_", hi: str = "hi_") -> list[Column]:
    """``min`` and ``max`` of ``features[a]`` for each ``a``, named ``<lo>a`` and ``<hi>a``.

    Written as SQL text: one call into the JVM per aggregate instead of one
    per function applied, which matters for plans over many attributes.
    """
    aggs = []
    for a in attrs:
        a = int(a)
        aggs.append(F.expr(f"min(get(features, {a})) AS {lo}{a}"))
        aggs.append(F.expr(f"max(get(features, {a})) AS {hi}{a}"))
    return aggs


def wide_ranges(table: DataFrame, n_attrs: int = N_ATTRS, by: list[str] | None = None) -> DataFrame:
    """One row (per group of ``by``) with ``lo_a``/``hi_a`` for every attribute ``a``."""
    if by:
        return table.groupBy(*by).agg(*range_aggs(range(n_attrs)))
    return table.agg(*range_aggs(range(n_attrs)))


def attribute_ranges(table: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """``attr, lo, hi``: the minimum and maximum of every attribute, in one pass."""
    wide = wide_ranges(table, n_attrs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("attr"),
                        F.col(f"lo_{a}").alias("lo"),
                        F.col(f"hi_{a}").alias("hi"),
                    )
                    for a in range(n_attrs)
                ]
            )
        )
    )


def constant_attributes(table: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """``attr, value`` for attributes whose minimum equals their maximum."""
    return (
        attribute_ranges(table, n_attrs)
        .where(F.col("lo") == F.col("hi"))
        .select("attr", F.col("lo").alias("value"))
    )


def fit_bins(table: DataFrame, buckets: int = 10, n_attrs: int = N_ATTRS) -> DataFrame:
    """``attr, lo, width, edges``: ``buckets`` equal-width edges per attribute."""
    _check_buckets(buckets)
    ranges = attribute_ranges(table, n_attrs)
    width = (F.col("hi") - F.col("lo")) / F.lit(float(buckets))
    return ranges.select(
        "attr",
        "lo",
        width.alias("width"),
        F.transform(
            F.sequence(F.lit(0), F.lit(buckets - 1)),
            lambda k: F.col("lo") + width * k.cast("double"),
        ).alias("edges"),
    )


BINS_SCHEMA = "buckets int, lo array<double>, width array<double>"


def _check_buckets(buckets: int) -> None:
    if int(buckets) < 1:
        raise ValueError("buckets must be at least 1")


@dataclass(frozen=True)
class Bins:
    """A fitted equal-width model: per attribute ``lo`` and ``width``, plus ``buckets``.

    Edges are ``lo + width * k`` for ``k = 0..buckets-1``.
    """

    buckets: int
    lo: tuple
    width: tuple

    @staticmethod
    def from_ranges(buckets: int, lo: list, hi: list) -> Bins:
        """The model of ranges ``[lo, hi]``: ``width = (hi - lo) / buckets``."""
        _check_buckets(buckets)
        widths = [None if l is None or h is None else (h - l) / buckets for l, h in zip(lo, hi)]
        return Bins(int(buckets), tuple(lo), tuple(widths))

    @property
    def n_attrs(self) -> int:
        return len(self.lo)

    def edges(self, a: int) -> list[float] | None:
        if self.lo[a] is None or self.width[a] is None:
            return None
        return [self.lo[a] + self.width[a] * k for k in range(self.buckets)]

    def code(self, v: Column, a: int) -> Column:
        """Bin code of value ``v`` of attribute ``a`` as one expression.

        Prefer ``with_codes`` when coding many attributes: it computes the
        estimate once per value.
        """
        return bin_code(v, self.lo[a], None, self.buckets, width=self.width[a])

    def stages(self, v: Column, a: int, below: bool = False):
        return literal_stages(v, self.lo[a], self.width[a], self.buckets, below)


def fit_bin_model(table: DataFrame, buckets: int = 10, n_attrs: int = N_ATTRS) -> Bins:
    """Fit equal-width bins: one aggregation job, one small row to the driver."""
    _check_buckets(buckets)
    row = wide_ranges(table, n_attrs).collect()[0]
    lo = [row[f"lo_{a}"] for a in range(n_attrs)]
    hi = [row[f"hi_{a}"] for a in range(n_attrs)]
    return Bins.from_ranges(buckets, lo, hi)


def fit_range_model(table: DataFrame, n_attrs: int = N_ATTRS) -> tuple[list, list]:
    """The per-attribute ``(lo, hi)`` lists; refit for any bucket count without rescanning."""
    row = wide_ranges(table, n_attrs).collect()[0]
    return [row[f"lo_{a}"] for a in range(n_attrs)], [row[f"hi_{a}"] for a in range(n_attrs)]


# Attributes coded per pair of projections.  Each projection's generated
# code becomes its own method; small methods are JIT-compiled, one giant
# method for 64 attributes would be interpreted.
CODE_CHUNK = 8


def with_codes(
    table: DataFrame,
    bins,
    attrs,
    prefix: str = "_c",
    features: str = "features",
    below: bool = False,
) -> DataFrame:
    """Add one int column ``<prefix><a>`` per attribute ``a``: its bin code.

    Per chunk of attributes, two projections: the first holds the
    closed-form estimates, the second the exact codes.  Catalyst keeps them
    apart because each estimate is used several times, so every estimate is
    computed once per row and each projection's generated code stays small.
    With ``below`` the columns hold the number of edges strictly below the
    value instead of the code.
    """
    ids = sorted({int(a) for a in attrs})
    out = table
    for start in range(0, len(ids), CODE_CHUNK):
        chunk = ids[start : start + CODE_CHUNK]
        base = out.columns
        firsts, finishes = [], []
        for a in chunk:
            # Decision rows are validated, so a value is never null; saying
            # so lets the generated code skip null handling.
            v = F.coalesce(F.get(F.col(features), a), F.lit(0.0))
            first, finish = bins.stages(v, a, below)
            if first is not None:
                firsts.append(first.alias(f"_q{prefix}{a}"))
                finishes.append(finish(F.col(f"_q{prefix}{a}")).alias(f"{prefix}{a}"))
            else:
                finishes.append(finish(None).alias(f"{prefix}{a}"))
        staged = out.select(*[F.col(c) for c in base], *firsts) if firsts else out
        out = staged.select(*[F.col(c) for c in base], *finishes)
    return out


# Wider attribute sets are coded in Arrow batches with numpy rather than with
# per-attribute expressions: Spark fuses the expressions of one stage into a
# single generated method, which for dozens of attributes grows too large to
# be JIT-compiled and runs several times slower than the vectorized form.
WIDE_CODING = 8


def batch_coder(bins, attrs: list[int], below: bool = False):
    """A function from an Arrow batch with ``features`` to its codes, one row each, for use in tasks.

    ``GroupBins`` read the ranges of each row from ``_lo`` and ``_hi``.
    """
    import numpy as np

    from roughspark.functions.kernels import below_numpy, codes_numpy

    idx = np.asarray(attrs, dtype=np.int64)
    per_row = isinstance(bins, GroupBins)
    if per_row:
        pos = np.asarray([bins.position(a) for a in attrs], dtype=np.int64)
        covered = len(bins.attrs)
    else:
        lo = np.asarray([np.nan if bins.lo[a] is None else bins.lo[a] for a in attrs])
        width = np.asarray([np.nan if bins.width[a] is None else bins.width[a] for a in attrs])
    buckets = bins.buckets

    def matrix(col, n_cols):
        flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
        return flat.reshape(-1, n_cols)

    def codes_of(batch):
        feats = batch.column("features")
        x = matrix(feats, len(feats.flatten()) // batch.num_rows)[:, idx]
        if per_row:
            lo_m = matrix(batch.column("_lo"), covered)[:, pos]
            hi_m = matrix(batch.column("_hi"), covered)[:, pos]
            return codes_numpy(x, lo_m, (hi_m - lo_m) / float(buckets), buckets)
        return (below_numpy if below else codes_numpy)(x, lo, width, buckets)

    return codes_of


def stored_bins(spark, folder: str, fit) -> Bins:
    """The bins stored in ``folder``; if there are none, those that ``fit()`` returns are stored first.

    Later calls get the same bins, whatever values have arrived since.
    """
    from roughspark.sources.files import is_committed, list_folders

    complete = [name for name in list_folders(spark, folder) if is_committed(spark, f"{folder}/{name}")]
    if not complete:
        bins = fit()
        complete = [uuid.uuid4().hex]
        row = (bins.buckets, list(bins.lo), list(bins.width))
        spark.createDataFrame([row], BINS_SCHEMA).coalesce(1).write.parquet(f"{folder}/{complete[0]}")
    row = spark.read.schema(BINS_SCHEMA).parquet(f"{folder}/{complete[0]}").first()
    return Bins(row.buckets, tuple(row.lo), tuple(row.width))


def _arrow_coder(bins, attrs: list[int], keep: list[str], below: bool):
    import numpy as np
    import pyarrow as pa

    codes_of, k = batch_coder(bins, attrs, below), len(attrs)

    def code(batches):
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            codes = pa.ListArray.from_arrays(
                pa.array(np.arange(0, n * k + 1, k, dtype=np.int32)), pa.array(codes_of(batch).ravel(), type=pa.int32())
            )
            cols = [batch.column(c) for c in keep] + [codes]
            yield pa.RecordBatch.from_arrays(cols, names=list(keep) + ["codes"])

    return code


def code_array(
    table: DataFrame, bins, attrs, keep: list[str], below: bool = False
) -> DataFrame:
    """``keep.., codes``: the codes of ``attrs`` (ascending) as one ``array<int>`` per row.

    Narrow sets use column expressions; wide ones a vectorized Arrow step
    (see ``WIDE_CODING``).  Both apply the same rule.  With ``below`` the
    array holds edge counts instead of codes.  ``GroupBins`` expect the
    per-row ranges as ``_lo`` and ``_hi`` arrays (see ``attach_group_ranges``).
    """
    ids = sorted({int(a) for a in attrs})
    if len(ids) <= WIDE_CODING:
        if isinstance(bins, GroupBins):
            split = table.select(
                *keep, "features",
                *[F.get(F.col("_lo"), bins.position(a)).alias(f"_lo_{a}") for a in ids],
                *[F.get(F.col("_hi"), bins.position(a)).alias(f"_hi_{a}") for a in ids],
            )
        else:
            split = table.select(*keep, "features")
        coded = with_codes(split, bins, ids, below=below)
        return coded.select(*keep, F.array(*[F.col(f"_c{a}") for a in ids]).alias("codes"))
    fields = {f.name: f for f in table.schema.fields}
    schema = T.StructType([fields[c] for c in keep] + [T.StructField("codes", T.ArrayType(T.IntegerType()))])
    needed = list(dict.fromkeys(list(keep) + ["features"] + (["_lo", "_hi"] if isinstance(bins, GroupBins) else [])))
    return table.select(*needed).mapInArrow(_arrow_coder(bins, ids, list(keep), below), schema)


def discretize(table: DataFrame, bins: Bins, keep: list[str] | None = None) -> DataFrame:
    """Replace ``features`` with ``codes`` (``array<int>``, attribute order).

    ``keep`` lists the other columns to carry; by default every column but
    ``features`` is kept.
    """
    carry = keep if keep is not None else [c for c in table.columns if c != "features"]
    return code_array(table, bins, range(bins.n_attrs), carry)


def bin_intervals(table: DataFrame, bins: Bins) -> DataFrame:
    """``obs_id, attr, lower, upper``: the interval ``(lower, upper]`` of every value.

    ``lower`` is the largest edge strictly below the value (or -infinity) and
    ``upper`` the smallest edge at or above it (or +infinity).
    """
    counted = code_array(table, bins, range(bins.n_attrs), ["obs_id"], below=True)
    structs = []
    for a in range(bins.n_attrs):
        lo = bins.lo[a]
        w = bins.width[a]
        if lo is None or w is None:
            lower = upper = F.lit(None).cast("double")
        else:
            c = F.col("codes")[a]
            lower = F.when(c > 0, F.lit(lo) + F.lit(w) * (c - 1).cast("double")).otherwise(
                F.lit(float("-inf"))
            )
            upper = F.when(c < bins.buckets, F.lit(lo) + F.lit(w) * c.cast("double")).otherwise(
                F.lit(float("inf"))
            )
        structs.append(F.struct(F.lit(a).alias("attr"), lower.alias("lower"), upper.alias("upper")))
    return counted.select("obs_id", F.inline(F.array(*structs)))


def bin_occupancy(coded: DataFrame) -> DataFrame:
    """``attr, code, n``: rows per attribute and occurring code.

    Each row is expanded into one record per attribute inside the map stage
    and immediately partially aggregated, so the shuffle carries at most
    ``attributes x (buckets + 1)`` records per task.
    """
    return (
        coded.select(F.posexplode("codes").alias("attr", "code"))
        .groupBy("attr", "code")
        .agg(F.count(F.lit(1)).alias("n"))
    )


class GroupBins:
    """Equal-width bins fitted separately per group of rows (for example per station).

    The per-group ranges are columns ``_lo_a`` and ``_hi_a`` joined onto each
    row by ``attach_group_ranges``; codes follow the same rule as ``Bins``.
    """

    def __init__(self, buckets: int, attrs, n_attrs: int = N_ATTRS):
        _check_buckets(buckets)
        self.buckets = int(buckets)
        self.n_attrs = n_attrs
        # Attributes covered by the ``_lo``/``_hi`` arrays, in array order.
        self.attrs = sorted({int(a) for a in attrs})

    def position(self, a: int) -> int:
        return self.attrs.index(int(a))

    def code(self, v: Column, a: int) -> Column:
        return bin_code(v, F.col(f"_lo_{a}"), F.col(f"_hi_{a}"), self.buckets)

    def stages(self, v: Column, a: int, below: bool = False):
        if below:
            raise ValueError("edge counts are only available for a single fitted model")
        return column_stages(v, F.col(f"_lo_{a}"), F.col(f"_hi_{a}"), self.buckets)


# Largest number of per-group range rows that is broadcast to every task.
MAX_BROADCAST_GROUPS = 200_000


def attach_group_ranges(
    table: DataFrame, by: list[str], n_attrs: int = N_ATTRS, attrs: list[int] | None = None
) -> DataFrame:
    """Join each row with its group's ranges: ``_lo`` and ``_hi`` arrays over ``attrs`` (ascending).

    ``_rows`` is the number of rows of the group.

    The ranges are one aggregated row per group, partially aggregated on the
    executors, so a group holding most rows costs no more than a small one.
    They are broadcast when the group count is within a checked bound;
    otherwise the join salts the groups that hold many rows (see
    ``operators.joins``), so no group lands in a single task.
    """
    from roughspark.operators.joins import skew_safe_join

    wanted = sorted(set(attrs)) if attrs is not None else list(range(n_attrs))
    aggs = range_aggs(wanted, "_lo_", "_hi_")
    ranges = table.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), *aggs).select(
        *by,
        "_n",
        F.col("_n").alias("_rows"),
        F.array(*[F.col(f"_lo_{a}") for a in wanted]).alias("_lo"),
        F.array(*[F.col(f"_hi_{a}") for a in wanted]).alias("_hi"),
    )
    return skew_safe_join(spread(table), ranges, list(by), "_n", F.xxhash64("features"), MAX_BROADCAST_GROUPS)
