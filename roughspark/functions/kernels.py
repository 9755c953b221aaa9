"""Numpy kernels run inside Spark tasks on Arrow batches.

The module depends on numpy only.  It is registered for pickling by value,
so tasks receive these functions with the job and workers need no copy of
the package installed.
"""

from __future__ import annotations

# Relative spacing of edges above which the closed-form bin code is exact;
# far above the ~2e-16 rounding error of doubles.
SAFE_RELATIVE_WIDTH = 1e-12


def codes_numpy(x, lo, width, buckets: int):
    """The bin-code rule on numpy arrays (rows x attributes), same results as ``bin_code``.

    ``lo`` and ``width`` broadcast against ``x``: one model per attribute
    (shape ``(k,)``) or one per row and attribute (shape ``(n, k)``).  The
    closed form with one exact correction is used where it is exact; the
    rare columns whose edges could coincide are counted edge by edge.
    Doubles follow IEEE rounding as in the JVM, so edges compare identically.
    """
    import numpy as np

    x = np.asarray(x, dtype=np.float64)
    lo = np.broadcast_to(np.asarray(lo, dtype=np.float64), x.shape)
    w = np.broadcast_to(np.asarray(width, dtype=np.float64), x.shape)
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        top = lo + w * float(buckets)
        safe = (
            np.isfinite(w)
            & (w > SAFE_RELATIVE_WIDTH * np.maximum(np.abs(lo), np.abs(top)))
            & np.isfinite(lo + w * float(buckets - 1))
        )
        ratio = np.where(safe, (x - lo) / np.where(safe, w, 1.0), 0.0)
        k0 = np.maximum(np.ceil(np.clip(ratio, -1.0, float(buckets))), 0.0)
        below_prev = (k0 > 0) & (lo + w * (k0 - 1.0) >= x)
        below_this = (k0 < buckets) & (lo + w * k0 < x)
        codes = (k0 - below_prev + below_this).astype(np.int32)
        constant = w == 0
        codes = np.where(constant, np.where(x > lo, buckets, buckets - 1), codes).astype(np.int32)
    odd = np.nonzero(~safe & ~constant)
    if len(odd[0]):
        v, first, step = x[odd], lo[odd], w[odd]
        with np.errstate(invalid="ignore", over="ignore"):
            edges = [first + step * k for k in range(buckets)]
            below = sum((v > e).astype(np.int32) for e in edges)
            landed = first + step * below
            last = sum((e <= landed).astype(np.int32) for e in edges) - 1
        last = np.where(np.isfinite(step), last, buckets - 1)
        codes[odd] = np.where(below == buckets, buckets, last)
    return codes


def below_numpy(x, lo, width, buckets: int):
    """Number of edges strictly below each value (same shapes as ``codes_numpy``)."""
    import numpy as np

    x = np.asarray(x, dtype=np.float64)
    lo = np.broadcast_to(np.asarray(lo, dtype=np.float64), x.shape)
    w = np.broadcast_to(np.asarray(width, dtype=np.float64), x.shape)
    ks = np.arange(buckets, dtype=np.float64)
    out = np.zeros(x.shape, dtype=np.int32)
    for k in ks:
        out += (x > lo + w * k).astype(np.int32)
    return out


# A table of counts over all possible keys is used while it has at most this
# many cells; beyond it the keys that occur are sorted.
DENSE_CELLS = 1 << 20


def subset_keys(codes, base: int, include_full: bool):
    """``(mask, key, size)`` for each subset of the columns of ``codes``.

    A key is the subset's codes read as digits to ``base``, so it does not
    depend on the rows it is computed with.
    """
    columns = [codes[:, p].astype("int64") for p in range(codes.shape[1])]
    keys = {0: 0}
    for mask in range(1, (1 << len(columns)) - (not include_full)):
        low = (mask & -mask).bit_length() - 1
        keys[mask] = keys[mask & (mask - 1)] * base + columns[low]
        yield mask, keys[mask], mask.bit_count()


def count_classes(key, cells: int, pair, group_of_pair):
    """Rows, first and last pair of each class: the rows of one key and one group.

    ``pair`` numbers the row's group and label together, in the order of groups
    and then labels, so the first and the last pair of a class have its
    smallest and largest label.  Returns ``(key, n, first, last)``.
    """
    import numpy as np

    pairs = len(group_of_pair)
    at = key * pairs + pair
    if cells * pairs <= DENSE_CELLS:
        counts = np.bincount(at)
        used = np.flatnonzero(counts)
        counts = counts[used]
    else:
        used, counts = np.unique(at, return_counts=True)
    keys, own = np.divmod(used, pairs)
    groups = group_of_pair[own]
    starts = np.ones(len(used), bool)
    starts[1:] = (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1])
    starts = np.flatnonzero(starts)
    ends = np.append(starts[1:], len(used)) - 1
    return keys[starts], np.add.reduceat(counts, starts), own[starts], own[ends]
