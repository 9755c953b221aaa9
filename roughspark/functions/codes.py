"""Equal-width bin codes and packed class keys as column expressions.

Bin rule.  With ``B`` buckets an attribute with range ``[lo, hi]`` has width
``w = (hi - lo) / B`` and edges ``e_k = lo + w * k`` for ``k = 0..B-1``,
evaluated in doubles in that order.  A value ``v`` gets code ``B`` when it
exceeds every edge; otherwise the code is the largest ``k`` whose edge equals
the smallest edge at or above ``v``.  With distinct edges that is simply the
number of edges strictly below ``v``; a constant attribute (all edges equal)
codes to ``B - 1``, and so does every value of an attribute whose range
overflows a double, as no edge can be computed for it.

The common case is computed in closed form, ``ceil((v - lo) / w)``, followed
by one exact comparison against the neighbouring computed edges, so the result
equals the edge-by-edge count while staying plain generated arithmetic.  Only
when the width is so small against ``|lo|`` that edges could coincide does
the expression fall back to counting edges one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roughspark.functions.kernels import SAFE_RELATIVE_WIDTH as _SAFE_RELATIVE_WIDTH


def code_bits(buckets: int) -> int:
    """Bits needed to hold one code in ``0..buckets``."""
    return max(1, int(buckets).bit_length())


def edges_for(lo: float, hi: float, buckets: int) -> list[float]:
    """The ``buckets`` edges of an attribute, computed exactly as Spark does.

    Python floats are IEEE doubles with the same rounding as the JVM, so the
    driver-side edges equal the ones Spark evaluates.
    """
    width = (hi - lo) / buckets
    return [lo + width * k for k in range(buckets)]


def estimate(v: Column, lo: Column, w: Column, buckets: int) -> Column:
    """``ceil((v - lo) / w)`` clamped to ``0..buckets``: the edge count up to rounding."""
    q = (v - lo) / w
    clamped = F.least(F.greatest(q, F.lit(-1.0)), F.lit(float(buckets)))
    return F.greatest(F.ceil(clamped), F.lit(0)).cast("int")


def correct(k0: Column, v: Column, lo: Column, w: Column, buckets: int) -> Column:
    """Exact edge count from the estimate ``k0``: compare with the two computed edges around it.

    ``k0`` should be a column reference (see ``with_codes``) so the estimate
    is computed once, not once per use.
    """
    below_prev = (k0 > 0) & (lo + w * (k0 - 1).cast("double") >= v)
    below_this = (k0 < buckets) & (lo + w * k0.cast("double") < v)
    return k0 - below_prev.cast("int") + below_this.cast("int")


def _closed_form(v: Column, lo: Column, w: Column, buckets: int) -> Column:
    return correct(estimate(v, lo, w, buckets), v, lo, w, buckets)


def _literal_below(v: Column, lo: float, width: float, buckets: int, edges: list[float]) -> Column:
    """Number of edges strictly below ``v`` for a fitted (literal) attribute."""
    if width == 0:
        return F.when(v > F.lit(lo), F.lit(buckets)).otherwise(F.lit(0))
    scale = max(abs(lo), abs(lo + width * buckets))
    if (
        math.isfinite(width)
        and width > _SAFE_RELATIVE_WIDTH * scale
        and all(math.isfinite(e) for e in edges)
    ):
        return _closed_form(v, F.lit(float(lo)), F.lit(float(width)), buckets)
    below = None
    for e in edges:
        term = (v > F.lit(e)).cast("int")
        below = term if below is None else below + term
    return below


def edges_below(
    v: Column, lo: float | None, width: float | None, buckets: int, edges: list[float] | None = None
) -> Column:
    """Number of the ``buckets`` edges ``lo + width * k`` strictly below ``v``."""
    if lo is None or width is None:
        return F.lit(None).cast("int")
    if edges is None:
        edges = [lo + width * k for k in range(buckets)]
    return _literal_below(v, lo, width, buckets, edges)


def _literal_code(v: Column, lo: float | None, width: float | None, buckets: int) -> Column:
    if lo is None or width is None:
        return F.lit(None).cast("int")
    if width == 0:
        return F.when(v > F.lit(lo), F.lit(buckets)).otherwise(F.lit(buckets - 1))
    if not math.isfinite(width):
        return F.lit(buckets - 1)
    edges = [lo + width * k for k in range(buckets)]
    below = _literal_below(v, lo, width, buckets, edges)
    if all(edges[k] < edges[k + 1] for k in range(buckets - 1)):
        return below
    # Repeated edges: map the count to the last index of the edge it lands on.
    last_index = [max(k for k in range(buckets) if edges[k] == edges[c]) for c in range(buckets)]
    mapping = F.array(*[F.lit(x) for x in last_index + [buckets]])
    return F.element_at(mapping, below + 1)


def _column_code(v: Column, lo: Column, w: Column, buckets: int) -> Column:
    ks = F.sequence(F.lit(0), F.lit(buckets - 1))
    below = F.aggregate(ks, F.lit(0), lambda acc, k: acc + (v > lo + w * k.cast("double")).cast("int"))
    edge_c = lo + w * below.cast("double")
    at_or_below = F.aggregate(
        ks, F.lit(0), lambda acc, k: acc + (lo + w * k.cast("double") <= edge_c).cast("int")
    )
    general = F.when(below == buckets, F.lit(buckets)).otherwise(at_or_below - 1)
    top = lo + w * F.lit(float(buckets))
    safe = (
        (w > F.lit(_SAFE_RELATIVE_WIDTH) * F.greatest(F.abs(lo), F.abs(top)))
        & (F.abs(w) <= F.lit(1.7976931348623157e308))
        & (F.abs(lo + w * F.lit(float(buckets - 1))) <= F.lit(1.7976931348623157e308))
    )
    return (
        F.when(lo.isNull() | w.isNull(), F.lit(None).cast("int"))
        .when(w == 0, F.when(v > lo, F.lit(buckets)).otherwise(F.lit(buckets - 1)))
        .when(safe, _closed_form(v, lo, w, buckets))
        .otherwise(general)
    )


def bin_code(
    v: Column,
    lo: float | Column | None,
    hi: float | Column | None,
    buckets: int,
    width: float | Column | None = None,
) -> Column:
    """Equal-width bin code of ``v`` in ``0..buckets`` (see the module docstring).

    The model is ``lo`` with either ``hi`` (width ``(hi - lo) / buckets``) or
    an explicit ``width``.  Numbers give one model for all rows: the branch is
    chosen on the driver and only that branch is generated.  Columns give a
    model per group of rows, joined onto each row.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    if any(isinstance(x, Column) for x in (lo, hi, width)):
        lo_c = lo if isinstance(lo, Column) else F.lit(lo).cast("double")
        if width is None:
            hi_c = hi if isinstance(hi, Column) else F.lit(hi).cast("double")
            w_c = (hi_c - lo_c) / F.lit(float(buckets))
        else:
            w_c = width if isinstance(width, Column) else F.lit(width).cast("double")
        return _column_code(v, lo_c, w_c, buckets)
    if width is None and lo is not None and hi is not None:
        width = (hi - lo) / buckets
    return _literal_code(v, lo, width, buckets)


def pack_key(parts: list[Column], bits: int) -> Column:
    """Pack small non-negative ints into one long, ``bits`` bits per part.

    Part ``p`` occupies bits ``bits*p .. bits*(p+1)-1``; a null part counts as
    0.  Grouping on one long is far cheaper than grouping on an array.
    """
    if bits * len(parts) > 64:
        raise ValueError("packed key would exceed 64 bits")
    key = F.lit(0).cast("long")
    for p, part in enumerate(parts):
        key = key.bitwiseOR(F.shiftleft(F.coalesce(part, F.lit(0)).cast("long"), bits * p))
    return key


def pack_words(parts: list[Column], bits: int) -> list[Column]:
    """``parts`` packed into as many longs as they need, ``64 // bits`` in each."""
    per = 64 // bits
    return [pack_key(parts[i : i + per], bits) for i in range(0, len(parts), per)]


def is_safe_width(lo: float, width: float, buckets: int) -> bool:
    """True when the closed form is exact for these fitted edges (see module docstring)."""
    if width is None or lo is None or not math.isfinite(width) or width <= 0:
        return False
    edges = [lo + width * k for k in range(buckets)]
    scale = max(abs(lo), abs(lo + width * buckets))
    return width > _SAFE_RELATIVE_WIDTH * scale and all(math.isfinite(e) for e in edges)


def literal_stages(
    v: Column, lo: float | None, width: float | None, buckets: int, below: bool = False
) -> tuple[Column | None, object]:
    """Two-stage form of a literal model: ``(estimate, finish)``.

    ``estimate`` (or None) is computed in a first projection; ``finish(q)``
    turns a reference ``q`` to it into the code (or, with ``below``, the
    number of edges strictly below ``v``) in a second projection.  Keeping
    the estimate in its own column stops it being copied into every place
    the correction uses it.
    """
    if lo is None or width is None:
        return None, lambda q: F.lit(None).cast("int")
    if is_safe_width(lo, width, buckets):
        lo_c, w_c = F.lit(float(lo)), F.lit(float(width))
        return estimate(v, lo_c, w_c, buckets), lambda q: correct(q, v, lo_c, w_c, buckets)
    if below:
        edges = [lo + width * k for k in range(buckets)]
        return None, lambda q: edges_below(v, lo, width, buckets, edges)
    return None, lambda q: _literal_code(v, lo, width, buckets)


def column_stages(v: Column, lo: Column, hi: Column, buckets: int) -> tuple[Column, object]:
    """Two-stage form of a per-row model given by ``lo`` and ``hi`` columns."""
    w = (hi - lo) / F.lit(float(buckets))
    top = lo + w * F.lit(float(buckets))
    safe = (
        (w > F.lit(_SAFE_RELATIVE_WIDTH) * F.greatest(F.abs(lo), F.abs(top)))
        & (F.abs(w) <= F.lit(1.7976931348623157e308))
        & (F.abs(lo + w * F.lit(float(buckets - 1))) <= F.lit(1.7976931348623157e308))
    )
    first = F.when(safe, estimate(v, lo, w, buckets))

    def finish(q: Column) -> Column:
        return F.when(q.isNotNull(), correct(q, v, lo, w, buckets)).otherwise(_column_code(v, lo, w, buckets))

    return first, finish

