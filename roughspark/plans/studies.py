"""How stable and how useful a reduction's result is."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughspark.functions.hashing import order_key
from roughspark.operators.bins import N_ATTRS, fit_bin_model
from roughspark.operators.blocks import block_reducts, intersect_reducts, layout_blocks, union_reducts
from roughspark.operators.classes import _label
from roughspark.operators.scoring import BLOCK_COLS, Block
from roughspark.operators.table import project_attributes
from roughspark.plans.jobs import reduce_attributes_job, write_ids
from roughspark.plans.reduction import candidate_ids, candidates_frame
from roughspark.session import reliable_checkpoint


def seed_stability_job(
    spark: SparkSession,
    table: DataFrame,
    out_dir: str,
    *,
    seeds=range(5),
    candidates=None,
    block_size: int = 4,
    iterations: int = 10,
    buckets: int = 10,
    n_attrs: int = N_ATTRS,
) -> DataFrame:
    """``attr, seeds, selected, disagreement``: in how many seeds' results each candidate is.

    ``disagreement`` is the share of pairs of seeds of which only one keeps
    the attribute.  Each seed's result equals that of ``reduce_attributes_job``
    with this seed, and is written to ``seed=<seed>``.  All seeds are searched
    by one plan.
    """
    seeds = sorted({int(s) for s in seeds})
    if len(seeds) < 2:
        raise ValueError("at least two different seeds are needed")
    ids = candidate_ids(candidates, n_attrs)
    blocks = [
        Block(i, b.iteration, b.block, b.attrs)
        for i, seed in enumerate(seeds)
        for b in layout_blocks(ids, block_size, iterations, [0], seed)
    ]
    reducts = block_reducts(table, fit_bin_model(table, buckets, n_attrs), blocks)
    seed = F.element_at(F.array(*map(F.lit, seeds)), F.col("run") + 1)
    choice = F.min_by("attrs", order_key("pick", seed, F.lit(0), "iteration", "block", "mask"))
    picks = reducts.groupBy(*BLOCK_COLS).agg(choice.alias("attrs"))
    results = reliable_checkpoint(intersect_reducts(union_reducts(picks), iterations))
    for i, s in enumerate(seeds):
        write_ids(results.where(F.col("run") == i), f"{out_dir}/seed={s}")
    n = len(seeds)
    kept = results.groupBy("attr").agg(F.count(F.lit(1)).cast("int").alias("selected"))
    found = candidates_frame(spark, ids).join(kept, "attr", "left").fillna(0, "selected")
    apart = 2 * F.col("selected") * (n - F.col("selected")) / F.lit(float(n * (n - 1)))
    return found.select("attr", F.lit(n).alias("seeds"), "selected", apart.alias("disagreement"))


def reduct_accuracy_job(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    out_dir: str,
    *,
    candidates=None,
    n_attrs: int = N_ATTRS,
    trees: int = 40,
    depth: int = 8,
    **reduction,
) -> DataFrame:
    """``attribute_set, attrs, train_rows, test_rows, accuracy, baseline`` for all candidates and for the reduct.

    The reduction and a random forest for each attribute set see only
    ``train`` (both tables: ``obs_id, label, features``).  Labels are classes,
    of which there are few.  ``baseline`` is the share of test rows with the
    most frequent training label.  The reduct is written to
    ``reduction/result``, the forests to ``candidates`` and ``reduct``.  An
    attribute set without attributes has no forest and scores the baseline.
    """
    ids = candidate_ids(candidates, n_attrs)
    kept = reduce_attributes_job(spark, train, f"{out_dir}/reduction", candidates=ids, n_attrs=n_attrs, **reduction)
    sets = {"candidates": ids, "reduct": sorted(r["attr"] for r in kept.collect())}
    train, test = (t.select("features", _label(t)) for t in (train, test))
    sizes = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    common, train_rows = sizes.agg(F.max_by("label", F.struct("n", -F.col("label"))), F.coalesce(F.sum("n"), F.lit(0))).first()
    test_rows, usual = test.agg(F.count(F.lit(1)), F.count_if(F.col("label") == F.lit(common))).first()
    baseline = usual / test_rows if test_rows else None
    out = []
    for name, attrs in sets.items():
        accuracy = baseline
        if attrs and train_rows and test_rows:
            known, new = (
                project_attributes(t, attrs, keep=[]).select("label", array_to_vector("values").alias("values"))
                for t in (train, test)
            )
            classes = StringIndexer(inputCol="label", outputCol="class", stringOrderType="alphabetAsc").fit(known)
            forest = RandomForestClassifier(
                featuresCol="values", labelCol="class", numTrees=trees, maxDepth=depth, seed=0
            ).fit(classes.transform(known))
            forest.save(f"{out_dir}/{name}")
            # A label that training never saw cannot be predicted.
            judged = forest.transform(classes.setHandleInvalid("keep").transform(new))
            accuracy = judged.where(F.col("class") == F.col("prediction")).count() / test_rows
        out.append((name, attrs, train_rows, test_rows, accuracy, baseline))
    columns = "attribute_set string, attrs array<int>, train_rows bigint, test_rows bigint, accuracy double, baseline double"
    return spark.createDataFrame(out, columns)
