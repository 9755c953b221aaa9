"""Equivalence classes, dependency and the regions they induce.

For a set ``A`` of attributes, a class is the set of rows with equal codes on
every attribute of ``A``; it is consistent when all its labels are equal.
The dependency of ``A`` is the number of rows in consistent classes (the
size of the positive region), a row count rather than a ratio.

Classes are found with one grouping on the individual code columns, which
Spark partially aggregates before the shuffle.  A class that holds a large
share of the rows therefore costs one record per task, not a hot partition.
Where rows must be matched back to their class (regions, rule coverage), the
class table is broadcast when its size has a proven bound, ``(B + 1)^|A|``;
otherwise the join shuffles and hot classes are split over several salts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roughspark.functions.codes import code_bits, pack_key, pack_words
from roughspark.operators.joins import skew_safe_join
from roughspark.session import spread
from roughspark.operators.bins import N_ATTRS, Bins, code_array, fit_bin_model, fit_range_model

# Largest class table that is broadcast to every task.
MAX_BROADCAST_CLASSES = 1_000_000


def _attrs(attrs) -> list[int]:
    ids = sorted({int(a) for a in attrs})
    if not ids:
        raise ValueError("the attribute set must not be empty")
    return ids


def _label(table: DataFrame, label: str = "label") -> Column:
    dtype = dict(table.dtypes)[label]
    if dtype in ("double", "float"):
        return (F.col(label).cast("double") + F.lit(0.0)).alias("label")
    return F.col(label).alias("label")


def key_columns(n: int) -> list[str]:
    return [f"_k{i}" for i in range(n)]


def class_rows(table: DataFrame, bins: Bins, attrs, keep: list[str] | None = None) -> DataFrame:
    """``keep.., _k0.., label``: each row's codes on ``attrs`` (ascending) as columns."""
    ids = _attrs(attrs)
    carry = list(keep or [])
    coded = code_array(table.select(*carry, "features", _label(table)), bins, ids, keep=carry + ["label"])
    codes = [F.col("codes")[i].alias(k) for i, k in enumerate(key_columns(len(ids)))]
    return coded.select(*carry, *codes, "label")


def _key_array(n: int) -> Column:
    return F.array(*[F.col(k) for k in key_columns(n)]).alias("key")


def class_stats(rows: DataFrame, n_keys: int, by: list[str] | None = None) -> DataFrame:
    """``by.., _k.., n, lmin, lmax, consistent``: one row per class."""
    keys = list(by or []) + key_columns(n_keys)
    return (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("lmin"), F.max("label").alias("lmax"))
        .withColumn("consistent", F.col("lmin") == F.col("lmax"))
    )


def equivalence_classes(table: DataFrame, bins: Bins, attrs) -> DataFrame:
    """``key, n, labels, consistent``: each class's size and its number of distinct labels."""
    ids = _attrs(attrs)
    keys = key_columns(len(ids))
    per_label = class_rows(table, bins, ids).groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"))
    return per_label.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("labels")
    ).select(_key_array(len(ids)), "n", "labels", (F.col("labels") == 1).alias("consistent"))


def dependency(table: DataFrame, bins: Bins, attrs, by: list[str] | None = None) -> DataFrame:
    """``[by..], dependency, rows``: rows in consistent classes, and all rows.

    With ``by`` (for example ``source_id``) classes are formed within each
    group and one row per group is returned.
    """
    ids = _attrs(attrs)
    stats = class_stats(class_rows(table, bins, ids, keep=by), len(ids), by)
    decided = F.when(F.col("consistent"), F.col("n")).otherwise(F.lit(0))
    aggs = [
        F.coalesce(F.sum(decided), F.lit(0)).cast("long").alias("dependency"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
    ]
    if by:
        return stats.groupBy(*by).agg(*aggs)
    return stats.agg(*aggs)


def _class_bound(bins: Bins, n_keys: int) -> int:
    return (bins.buckets + 1) ** n_keys


def _match_classes(rows: DataFrame, classes: DataFrame, wanted: Column, keys: list[str], bound: int) -> DataFrame:
    """Rows of the ``wanted`` classes (``classes`` has the keys and ``n`` of all classes).

    With at most ``(B + 1)^|A|`` possible classes within the broadcast limit,
    the wanted classes are broadcast without counting them; otherwise hot
    classes are salted (see ``operators.joins``).  Rows of an unwanted class
    are shuffled too, so that join gets all classes and is filtered afterwards.
    """
    if bound <= MAX_BROADCAST_CLASSES:
        return rows.join(F.broadcast(classes.where(wanted).select(*keys)), keys)
    flagged = classes.select(*keys, "n", wanted.alias("_wanted"))
    matched = skew_safe_join(rows, flagged, keys, "n", F.col("obs_id"), MAX_BROADCAST_CLASSES)
    return matched.where("_wanted").drop("_wanted")


def positive_region(table: DataFrame, bins: Bins, attrs) -> DataFrame:
    """``obs_id, label``: the rows whose class has a single label."""
    ids = _attrs(attrs)
    keys = key_columns(len(ids))
    rows = class_rows(table, bins, ids, keep=["obs_id"])
    classes = class_stats(rows, len(ids))
    return _match_classes(rows, classes, F.col("consistent"), keys, _class_bound(bins, len(ids))).select("obs_id", "label")


def boundary_region(table: DataFrame, bins: Bins, attrs) -> DataFrame:
    """``obs_id, label, key``: the rows whose class mixes labels, with the class key."""
    ids = _attrs(attrs)
    keys = key_columns(len(ids))
    rows = class_rows(table, bins, ids, keep=["obs_id"])
    classes = class_stats(rows, len(ids))
    return _match_classes(rows, classes, ~F.col("consistent"), keys, _class_bound(bins, len(ids))).select(
        "obs_id", "label", _key_array(len(ids))
    )


def dependency_of_sampled_classes(table: DataFrame, bins: Bins, attrs, fraction: float, seed: int = 42) -> DataFrame:
    """``dependency, rows`` of the classes that a seeded hash of their key selects.

    A class is taken whole or not at all.  A sample of single rows would split
    classes and make mixed ones look consistent.
    """
    ids = _attrs(attrs)
    rows = class_rows(table, bins, ids)
    share = F.pmod(F.xxhash64(F.lit(seed), *key_columns(len(ids))), F.lit(1_000_003)) / 1_000_003
    stats = class_stats(rows.where(share < fraction), len(ids))
    return stats.agg(
        F.coalesce(F.sum(F.when(F.col("consistent"), F.col("n"))), F.lit(0)).alias("dependency"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
    )


def decision_rules(table: DataFrame, bins: Bins, attrs) -> DataFrame:
    """``key, label, support``: one rule per consistent class (codes imply label)."""
    ids = _attrs(attrs)
    stats = class_stats(class_rows(table, bins, ids), len(ids))
    return stats.where("consistent").select(
        _key_array(len(ids)), F.col("lmin").alias("label"), F.col("n").alias("support")
    )


def single_attribute_dependency(table: DataFrame, bins: Bins) -> DataFrame:
    """``attr, dependency``: the dependency of every attribute on its own.

    Each row becomes one record per attribute inside the map stage and is
    partially aggregated at once, so one scan scores all attributes.
    """
    n = bins.n_attrs
    coded = code_array(spread(table.select("features", _label(table))), bins, range(n), keep=["label"])
    exploded = coded.select("label", F.posexplode("codes").alias("attr", "code"))
    stats = exploded.groupBy("attr", "code").agg(
        F.count(F.lit(1)).alias("n"), F.min("label").alias("lmin"), F.max("label").alias("lmax")
    )
    scores = stats.groupBy("attr").agg(
        F.sum(F.when(F.col("lmin") == F.col("lmax"), F.col("n")).otherwise(F.lit(0))).cast("long").alias("dependency")
    )
    all_attrs = table.sparkSession.range(n).select(F.col("id").cast("int").alias("attr"))
    return all_attrs.join(F.broadcast(scores), "attr", "left").select(
        "attr", F.coalesce("dependency", F.lit(0).cast("long")).alias("dependency")
    )


def bucket_sweep(table: DataFrame, attrs, bucket_counts: list[int], n_attrs: int = N_ATTRS) -> DataFrame:
    """``buckets, dependency, classes`` of one attribute set for several bucket counts.

    The ranges do not depend on the bucket count, so they are fitted once;
    each row is then expanded into one class key per bucket count and all
    counts are scored by the same two aggregations.
    """
    ids = _attrs(attrs)
    counts = sorted({int(b) for b in bucket_counts})
    if not counts or counts[0] < 1:
        raise ValueError("bucket counts must be at least 1")
    lo, hi = fit_range_model(table, n_attrs)
    bits = code_bits(max(counts))
    coded = table.select("features", _label(table))
    variants = []
    done: list[str] = []
    for b in counts:
        coded = code_array(coded, Bins.from_ranges(b, lo, hi), ids, keep=["features", "label"] + done)
        coded = coded.withColumnRenamed("codes", f"_codes_{b}")
        done.append(f"_codes_{b}")
        parts = [F.col(f"_codes_{b}")[i] for i in range(len(ids))]
        key = pack_key(parts, bits) if bits * len(ids) <= 64 else F.array(*parts)
        variants.append(F.struct(F.lit(b).alias("buckets"), key.alias("key")))
    rows = coded.select("label", F.inline(F.array(*variants)))
    stats = rows.groupBy("buckets", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("label").alias("lmin"), F.max("label").alias("lmax")
    )
    return stats.groupBy("buckets").agg(
        F.sum(F.when(F.col("lmin") == F.col("lmax"), F.col("n")).otherwise(F.lit(0))).cast("long").alias("dependency"),
        F.count(F.lit(1)).alias("classes"),
    )


def approx_class_count(table: DataFrame, bins: Bins, attrs, rsd: float = 0.005) -> DataFrame:
    """``classes``: a HyperLogLog++ estimate of the number of distinct class keys.

    One pass with fixed-size sketches per task; at ``rsd=0.005`` the standard
    error is half a percent, well inside a 2% tolerance.
    """
    ids = _attrs(attrs)
    coded = code_array(table.select("features"), bins, ids, keep=[])
    parts = [F.col("codes")[i] for i in range(len(ids))]
    bits = code_bits(bins.buckets)
    key = pack_key(parts, bits) if bits * len(ids) <= 64 else F.array(*parts)
    return coded.select(key.alias("key")).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("classes")
    )


def duplicate_rows(table: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """``features, label, n``: groups of two or more rows with equal values and label.

    Values are compared numerically (``-0.0`` equals ``0.0``; zeros are
    written as ``0.0``).  The grouping is partially aggregated, so a value
    vector repeated millions of times (a stuck sensor) is no hot spot.
    """
    values = F.array(*[F.get(F.col("features"), k) + F.lit(0.0) for k in range(n_attrs)])
    return (
        table.select(values.alias("features"), _label(table))
        .groupBy("features", "label")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def rule_holdout(train: DataFrame, test: DataFrame, attrs, buckets: int = 10, n_attrs: int = N_ATTRS) -> DataFrame:
    """``test_rows, covered, correct, accuracy`` of rules learnt on ``train``.

    Bins are fitted on the training rows only and the test rows are coded
    with the training edges.  A test row is covered when its class key has a
    rule; it is correct when its label equals the rule's.
    """
    ids = _attrs(attrs)
    keys = key_columns(len(ids))
    bins = fit_bin_model(train, buckets, n_attrs)
    rules = (
        class_stats(class_rows(train, bins, ids), len(ids))
        .where("consistent")
        .select(*keys, F.col("lmin").alias("rule_label"))
    )
    # One record per class and label, so a class that holds most test rows is no hot key.
    tested = class_rows(test, bins, ids).groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"))
    if _class_bound(bins, len(ids)) <= MAX_BROADCAST_CLASSES:
        rules = F.broadcast(rules)

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return tested.join(rules, keys, "left").agg(
        rows_where(F.lit(True)).alias("test_rows"),
        rows_where(F.col("rule_label").isNotNull()).alias("covered"),
        rows_where(F.col("label") == F.col("rule_label")).alias("correct"),
    ).select(
        "test_rows",
        "covered",
        "correct",
        F.when(F.col("covered") > 0, F.col("correct") / F.col("covered")).alias("accuracy"),
    )


def core_attributes(table: DataFrame, bins: Bins, attrs) -> DataFrame:
    """``attr, dependency_without, loss, core`` for every attribute of a candidate set ``C``.

    The core of ``C`` is the attributes whose removal lowers
    ``dependency(C)``; every subset of ``C`` with the same dependency keeps
    them.  Classes of ``C`` are aggregated once (codes packed into longs,
    partially aggregated); each class is then expanded by the position left
    out (``-1`` leaves none out), whose field is cleared, and regrouped.
    Removing an attribute only merges classes, so ``loss`` is never negative.
    """
    ids = _attrs(attrs)
    n = len(ids)
    bits = code_bits(bins.buckets)
    per = 64 // bits
    coded = code_array(spread(table.select("features", _label(table))), bins, ids, keep=["label"])
    words = pack_words([F.get(F.col("codes"), p) for p in range(n)], bits)
    names = [f"_w{i}" for i in range(len(words))]
    full = coded.select("label", *[w.alias(nm) for w, nm in zip(words, names)]).groupBy(*names).agg(
        F.count(F.lit(1)).alias("n"), F.min("label").alias("lmin"), F.max("label").alias("lmax")
    )
    expanded = full.select(*names, "n", "lmin", "lmax", F.explode(F.sequence(F.lit(-1), F.lit(n - 1))).alias("pos"))
    cleared = []
    for i, nm in enumerate(names):
        in_word = (F.col("pos") >= i * per) & (F.col("pos") < (i + 1) * per)
        keep_bits = F.expr(f"~shiftleft(CAST({(1 << bits) - 1} AS BIGINT), CAST((pos - {i * per}) * {bits} AS INT))")
        cleared.append(F.when(in_word, F.col(nm).bitwiseAND(keep_bits)).otherwise(F.col(nm)).alias(nm))
    merged = expanded.select("pos", *cleared, "n", "lmin", "lmax").groupBy("pos", *names).agg(
        F.sum("n").alias("n"), F.min("lmin").alias("lmin"), F.max("lmax").alias("lmax")
    )
    decided = F.when(F.col("lmin") == F.col("lmax"), F.col("n")).otherwise(F.lit(0))
    per_pos = merged.groupBy("pos").agg(F.sum(decided).cast("long").alias("dep"))
    positions = table.sparkSession.range(1).select(
        F.posexplode(F.array(*[F.lit(-1)] + [F.lit(a) for a in ids])).alias("i", "attr")
    ).select((F.col("i") - 1).alias("pos"), "attr")
    # At most |C| + 1 rows: one window over all of them attaches dependency(C).
    scored = positions.join(per_pos, "pos", "left").select(
        "pos", "attr", F.coalesce("dep", F.lit(0).cast("long")).alias("dep")
    )
    whole = F.max(F.when(F.col("pos") == -1, F.col("dep"))).over(Window.partitionBy())
    return (
        scored.withColumn("_all", whole)
        .where(F.col("pos") >= 0)
        .select(
            "attr",
            F.col("dep").alias("dependency_without"),
            (F.col("_all") - F.col("dep")).alias("loss"),
        )
        .withColumn("core", F.col("loss") > 0)
    )
