"""Ready-made reports over a folder of input tables.

Every function takes a Spark session and a folder holding the input tables
as Parquet (``observations.parquet``, ``decision_lines.parquet``,
``candidate_files.parquet``, ``similarity_lists.parquet``,
``feature_spaces.parquet``, ``launch_args.parquet``, ``run_log.parquet``,
``embeddings.parquet``, ``lineitem.parquet``) and returns a DataFrame.  The
parameters of each report are the module constants below; the operators in
``roughspark.operators`` and ``roughspark.plans`` take them as arguments.

Reports that write files (jobs, streams) write under a fresh folder below
``spark.roughspark.output.dir`` (or the checkpoint folder) and return what
reading the written output back gives.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughspark.operators import bins as binning
from roughspark.operators import classes
from roughspark.operators.blocks import (
    assign_blocks,
    block_reducts,
    blocks_from_lists,
    consecutive_blocks,
    enumerate_subsets,
    pick_reducts,
    project_blocks,
    union_reducts,
)
from roughspark.operators.cosine import approx_column_cosine, column_cosine, similar_pairs
from roughspark.operators.drift import bin_drift
from roughspark.operators.groups import (
    cross_group_edges,
    group_candidates,
    group_summary,
    space_attributes,
    star_groups,
    threshold_edges,
)
from roughspark.operators.growth import dependency_growth
from roughspark.operators.scoring import Block, best_subsets, score_blocks, with_attrs
from roughspark.operators.table import project_attributes
from roughspark.plans import jobs, queue, studies
from roughspark.plans.reduction import block_size_sweep as sweep_block_sizes
from roughspark.plans.reduction import (
    candidate_ids,
    candidates_frame,
    iteration_attrition,
    reduce_attributes,
)
from roughspark.session import fresh_output_dir
from roughspark.sources import candidates as cand
from roughspark.sources import csv_lines, launch
from roughspark.sources.observations import (
    columns_table,
    decision_table,
    embedding_table,
    invalid_rows,
    read_observations,
    valid_rows,
)
from roughspark.sources.similarity import similarity_edges as clean_edges
from roughspark.streaming import observations as streams

# ----------------------------------------------------------------- parameters

BUCKETS = 10
SEED = 42
# Attribute subset of the class and dependency reports.
SUBSET = (3, 17, 40)
# Small attribute set searched exhaustively by the subset reports.
SEARCH_SET = (0, 5, 9, 14, 22, 37, 51, 60)
# Ids picked, in order and with a repeat, by the projection report.
PROJECTION = (5, 0, 63, 5, 12)
# Explicit block layout of the per-block reports.
LAYOUT = ((0, 1, 2, 3), (10, 11, 12), (20,), (30, 31, 32, 33, 34))
# Candidate file used by the reduction reports.
CANDIDATE_FILE = 2
BLOCK_SIZE = 4
ITERATIONS = 5
RUNS = 5
BLOCK_SIZES = (1, 2, 3, 4, 6)
BUCKET_COUNTS = (2, 4, 10, 20, 50)
COSINE_THRESHOLD = 0.8
LATENESS_SECONDS = 86_400
HOLDOUT_CUT = "2026-05-15 00:00:00"
ACCURACY_CUT = "2026-06-01 00:00:00"
SEEDS = (0, 1, 2, 3, 4)
SAMPLE_FRACTION = 0.25
LINEITEM_ATTRS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_linenumber")


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_observations(spark, _path(data_dir, "observations"))


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return decision_table(_observations(spark, data_dir))


def _bins(table: DataFrame, buckets: int = BUCKETS) -> binning.Bins:
    return binning.fit_bin_model(table, buckets)


def _candidate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return cand.read_candidate_files(spark, _path(data_dir, "candidate_files"))


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cand.candidates_of(_candidate_files(spark, data_dir), CANDIDATE_FILE)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.read_lines(spark, _path(data_dir, "decision_lines"))


# ------------------------------------------------------------ decision table


def decision_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid observations as ``obs_id, label, features``; the others are written with their reason."""
    out = fresh_output_dir(spark, "decision_table")
    invalid_rows(_observations(spark, data_dir)).write.parquet(f"{out}/invalid")
    return _table(spark, data_dir)


def project_attributes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``obs_id, values, label``: the values of ``PROJECTION`` in list order."""
    return project_attributes(_table(spark, data_dir), PROJECTION, keep=["obs_id"])


def duplicate_decision_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return classes.duplicate_rows(_table(spark, data_dir))


def attribute_ranges_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return binning.attribute_ranges(_table(spark, data_dir))


def constant_attributes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return binning.constant_attributes(_table(spark, data_dir))


def fit_bins_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return binning.fit_bins(_table(spark, data_dir), BUCKETS)


def bin_intervals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _table(spark, data_dir)
    return binning.bin_intervals(table, _bins(table))


def discretize_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _table(spark, data_dir)
    return binning.discretize(table, _bins(table), keep=["obs_id", "label"]).select("obs_id", "codes", "label")


def bin_occupancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _table(spark, data_dir)
    return binning.bin_occupancy(binning.discretize(table, _bins(table), keep=[]))


# ------------------------------------------------------------------- classes


def equivalence_classes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _table(spark, data_dir)
    return classes.equivalence_classes(table, _bins(table), SUBSET)


def positive_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _table(spark, data_dir)
    return classes.positive_region(table, _bins(table), SUBSET)


def boundary_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _table(spark, data_dir)
    return classes.boundary_region(table, _bins(table), SUBSET)


def dependency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _table(spark, data_dir)
    return classes.dependency(table, _bins(table), SUBSET)


def single_attribute_dependency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _table(spark, data_dir)
    return classes.single_attribute_dependency(table, _bins(table))


def dependency_per_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency of ``SUBSET`` within each station, bins fitted on all valid rows."""
    table = valid_rows(_observations(spark, data_dir)).select("obs_id", "source_id", "label", "features")
    bins = _bins(table)
    return classes.dependency(table, bins, SUBSET, by=["source_id"]).select(
        "source_id", "rows", "dependency"
    )


def dependency_on_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency share of ``SUBSET`` estimated on a seeded sample of whole classes.

    Bins are fitted on all rows, so a row has the same code as in the full table.
    """
    table = _table(spark, data_dir)
    dep = classes.dependency_of_sampled_classes(table, _bins(table), SUBSET, SAMPLE_FRACTION, SEED)
    return dep.select(
        F.lit(SAMPLE_FRACTION).alias("fraction"),
        F.col("rows").alias("sample_rows"),
        F.col("dependency").alias("sample_dependency"),
        F.when(F.col("rows") > 0, F.col("dependency") / F.col("rows")).alias("share"),
    )


def decision_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _table(spark, data_dir)
    return classes.decision_rules(table, _bins(table), SUBSET)


def _split_at(spark: SparkSession, data_dir: str, cut: str) -> tuple[DataFrame, DataFrame]:
    """Valid rows observed before a UTC time, and the others, whatever the session time zone."""
    valid = valid_rows(_observations(spark, data_dir)).select("obs_id", "observed_at", "label", "features")
    epoch = dt.datetime.fromisoformat(cut).replace(tzinfo=dt.timezone.utc).timestamp()
    early = F.col("observed_at") < F.timestamp_seconds(F.lit(int(epoch)))
    return valid.where(early), valid.where(~early)


def rule_classifier_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of ``SUBSET`` learnt on rows observed before ``HOLDOUT_CUT``, tested on the rest."""
    train, test = _split_at(spark, data_dir, HOLDOUT_CUT)
    return classes.rule_holdout(train, test, SUBSET, BUCKETS)


def reduct_accuracy_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well later rows are labelled from all 64 attributes and from those a reduction keeps."""
    train, test = _split_at(spark, data_dir, ACCURACY_CUT)
    return studies.reduct_accuracy_job(
        spark,
        train,
        test,
        fresh_output_dir(spark, "reduct_accuracy"),
        block_size=BLOCK_SIZE,
        iterations=ITERATIONS,
        buckets=BUCKETS,
        seed=SEED,
    )


def bin_drift_by_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's values have left the bins fitted on the first month."""
    return bin_drift(valid_rows(_observations(spark, data_dir)), BUCKETS)


def dependency_ratio_curve_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate file's attributes added greedily until they decide as many rows as all of them."""
    table = _table(spark, data_dir)
    return dependency_growth(table, _bins(table), candidate_ids(_candidates(spark, data_dir)))


def reduct_stability_by_seed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """In how many of the results for ``SEEDS`` each candidate is."""
    return studies.seed_stability_job(
        spark,
        _table(spark, data_dir),
        fresh_output_dir(spark, "reduct_stability"),
        seeds=SEEDS,
        candidates=_candidates(spark, data_dir),
        block_size=BLOCK_SIZE,
        iterations=ITERATIONS,
        buckets=BUCKETS,
    )


def bucket_sweep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return classes.bucket_sweep(_table(spark, data_dir), SUBSET, list(BUCKET_COUNTS))


def core_attributes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rough-set core of the candidate file's attributes: which ones cannot be dropped."""
    table = _table(spark, data_dir)
    ids = candidate_ids(_candidates(spark, data_dir))
    return classes.core_attributes(table, _bins(table), ids)


def approx_class_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _table(spark, data_dir)
    return classes.approx_class_count(table, _bins(table), SEARCH_SET)


# ------------------------------------------------------------------ subsets


def _search_block() -> list[Block]:
    return [Block(0, 0, 0, tuple(sorted(SEARCH_SET)))]


def score_subsets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty subset of ``SEARCH_SET`` with its dependency."""
    table = _table(spark, data_dir)
    blocks = _search_block()
    scored = score_blocks(table, _bins(table), blocks, include_full=True)
    return with_attrs(scored, blocks).select("attrs", "size", "dependency")


def minimal_reducts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best proper subsets of ``SEARCH_SET`` (the whole set is never considered)."""
    table = _table(spark, data_dir)
    blocks = _search_block()
    scored = score_blocks(table, _bins(table), blocks, include_full=False)
    return with_attrs(best_subsets(scored), blocks).select("attrs", "size", "dependency")


def exhaustive_reducts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best subsets of ``SEARCH_SET`` including the whole set (textbook reducts)."""
    table = _table(spark, data_dir)
    blocks = _search_block()
    scored = score_blocks(table, _bins(table), blocks, include_full=True)
    return with_attrs(best_subsets(scored), blocks).select("attrs", "size", "dependency")


def lineitem_returnflag_scores_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 31 subsets of five numeric line-item columns scored against the return flag."""
    items = spark.read.parquet(_path(data_dir, "lineitem")).select(*LINEITEM_ATTRS, "l_returnflag")
    table = columns_table(items, list(LINEITEM_ATTRS), "l_returnflag")
    bins = binning.fit_bin_model(table, BUCKETS, len(LINEITEM_ATTRS))
    blocks = [Block(0, 0, 0, tuple(range(len(LINEITEM_ATTRS))))]
    scored = score_blocks(table, bins, blocks, include_full=True)
    return with_attrs(scored, blocks).select("attrs", "size", "dependency")


# ------------------------------------------------------------------- blocks


def assign_blocks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = _candidates(spark, data_dir)
    return assign_blocks(ids, BLOCK_SIZE, ITERATIONS, RUNS, SEED)


def enumerate_subsets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proper subsets of the blocks cut from the candidate file's ids in ascending order."""
    ids = candidate_ids(_candidates(spark, data_dir))
    blocks = consecutive_blocks(ids, BLOCK_SIZE)
    return enumerate_subsets(spark, blocks)


def _layout() -> list[Block]:
    return blocks_from_lists([list(b) for b in LAYOUT])


def project_blocks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _table(spark, data_dir)
    return project_blocks(table, _bins(table), _layout())


def block_reducts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _table(spark, data_dir)
    return block_reducts(table, _bins(table), _layout()).select("block", "attrs", "size", "dependency")


def pick_reducts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _table(spark, data_dir)
    reducts = block_reducts(table, _bins(table), _layout())
    return pick_reducts(reducts, SEED).select("block", "attrs")


def union_reducts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _table(spark, data_dir)
    picks = pick_reducts(block_reducts(table, _bins(table), _layout()), SEED)
    return union_reducts(picks).select("attr", "block")


def _reduction(spark: SparkSession, data_dir: str, **kw):
    params = dict(
        candidates=_candidates(spark, data_dir),
        block_size=BLOCK_SIZE,
        iterations=ITERATIONS,
        buckets=BUCKETS,
        seed=SEED,
    )
    params.update(kw)
    return reduce_attributes(_table(spark, data_dir), **params)


def intersect_reducts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reduction(spark, data_dir).result.select("attr")


def iteration_attrition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    red = _reduction(spark, data_dir)
    return iteration_attrition(red.iteration_sets, ITERATIONS)


def block_size_sweep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run per block size in ``BLOCK_SIZES`` and the dependency of each result."""
    return sweep_block_sizes(
        _table(spark, data_dir),
        list(BLOCK_SIZES),
        candidates=_candidates(spark, data_dir),
        iterations=ITERATIONS,
        buckets=BUCKETS,
        seed=SEED,
    )


def reduct_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of ``RUNS`` independent runs keep each candidate."""
    red = _reduction(spark, data_dir, runs=RUNS)
    kept = red.result.groupBy("attr").agg(F.count(F.lit(1)).alias("runs_selected"))
    universe = candidates_frame(spark, red.candidates)
    return universe.join(kept, "attr", "left").select(
        "attr",
        F.coalesce("runs_selected", F.lit(0)).cast("int").alias("runs_selected"),
        (F.coalesce("runs_selected", F.lit(0)) / F.lit(float(RUNS))).alias("share"),
    )


def reduct_dependency_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency of all candidates against that of one run's result."""
    table = _table(spark, data_dir)
    bins = _bins(table)
    red = reduce_attributes(
        table,
        candidates=_candidates(spark, data_dir),
        block_size=BLOCK_SIZE,
        iterations=ITERATIONS,
        buckets=BUCKETS,
        seed=SEED,
        bins=bins,
    )
    chosen = sorted(r["attr"] for r in red.result.collect())
    tagged = [F.lit(0).cast("long").alias("dependency")]
    parts = []
    for tag, attrs in (("candidates", red.candidates), ("chosen", chosen)):
        if attrs:
            dep = classes.dependency(table, bins, attrs).select(F.lit(tag).alias("tag"), "dependency", "rows")
        else:
            dep = classes.dependency(table, bins, [0]).select(
                F.lit(tag).alias("tag"), *tagged, "rows"
            )
        parts.append(dep)
    both = parts[0].unionByName(parts[1])
    return both.agg(
        F.max(F.when(F.col("tag") == "candidates", F.col("dependency"))).alias("candidates_dependency"),
        F.max(F.when(F.col("tag") == "chosen", F.col("dependency"))).alias("chosen_dependency"),
        F.max("rows").alias("rows"),
    ).select(
        "candidates_dependency",
        "chosen_dependency",
        (F.col("candidates_dependency") - F.col("chosen_dependency")).alias("gap"),
        "rows",
    )


def reduce_per_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reduction per station, bins fitted on each station's rows."""
    table = valid_rows(_observations(spark, data_dir)).select("obs_id", "source_id", "label", "features")
    red = reduce_attributes(
        table,
        candidates=_candidates(spark, data_dir),
        block_size=BLOCK_SIZE,
        iterations=ITERATIONS,
        buckets=BUCKETS,
        seed=SEED,
        group_cols=["source_id"],
    )
    return red.result.select("source_id", "attr")


def embedding_flagship_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 64 embedding dimensions reduced with four-attribute blocks, 3 iterations, 10 buckets."""
    table = embedding_table(spark.read.parquet(_path(data_dir, "embeddings")))
    red = reduce_attributes(table, block_size=4, iterations=3, buckets=10, seed=SEED)
    return red.result.select("attr")


# --------------------------------------------------------------------- jobs


def reduce_attributes_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.reduce_attributes_job(
        spark,
        _observations(spark, data_dir),
        fresh_output_dir(spark, "reduce_attributes"),
        candidates=_candidates(spark, data_dir),
        block_size=BLOCK_SIZE,
        iterations=ITERATIONS,
        buckets=BUCKETS,
        seed=SEED,
    )


def repeat_reduction_job_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repeated runs; a call with the same ``out_dir`` computes only the runs that are missing there."""
    return jobs.repeat_reduction_job(
        spark,
        _observations(spark, data_dir),
        out_dir or fresh_output_dir(spark, "repeat_reduction"),
        runs=RUNS,
        candidates=_candidates(spark, data_dir),
        block_size=BLOCK_SIZE,
        iterations=ITERATIONS,
        buckets=BUCKETS,
        seed=SEED,
    )


def write_reduct_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs written one folder each, then read back with line numbers."""
    red = _reduction(spark, data_dir, runs=RUNS)
    out = fresh_output_dir(spark, "write_reduct")
    jobs.write_reducts(red.result, out, RUNS)
    return jobs.read_reducts(spark, out, RUNS)


def select_and_reduce_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.select_and_reduce_job(
        spark,
        _observations(spark, data_dir),
        fresh_output_dir(spark, "select_and_reduce"),
        threshold=COSINE_THRESHOLD,
        block_size=BLOCK_SIZE,
        iterations=ITERATIONS,
        buckets=BUCKETS,
        seed=SEED,
    )


def _space_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lists = spark.read.parquet(_path(data_dir, "similarity_lists"))
    spaces = spark.read.parquet(_path(data_dir, "feature_spaces"))
    return lists, spaces


def _space_groups(spark: SparkSession, data_dir: str):
    lists, spaces = _space_tables(spark, data_dir)
    edges = clean_edges(lists, spaces)
    return edges, spaces, star_groups(threshold_edges(edges, COSINE_THRESHOLD))


def select_candidates_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature space: candidates written as the first line of a file, read back."""
    _, spaces, groups = _space_groups(spark, data_dir)
    cands = group_candidates(groups, space_attributes(spaces), SEED)
    out = fresh_output_dir(spark, "select_candidates")
    jobs.write_space_candidates(cands, out)
    back = spark.read.text(out)
    return back.select(
        F.col("space_id").cast("long").alias("space_id"),
        F.explode(F.split("value", ",")).alias("tok"),
    ).where(F.col("tok") != "").select("space_id", F.col("tok").cast("int").alias("attr"))


def load_decision_csv_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_decision_csv_job(spark, _lines(spark, data_dir), fresh_output_dir(spark, "load_decision_csv"))


def reduce_from_csv_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.reduce_from_csv_job(
        spark,
        _lines(spark, data_dir),
        fresh_output_dir(spark, "reduce_from_csv"),
        candidates=_candidates(spark, data_dir),
        block_size=BLOCK_SIZE,
        iterations=ITERATIONS,
        buckets=BUCKETS,
        seed=SEED,
    )


def launch_from_args_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return launch.resolve_launch_args(spark.read.parquet(_path(data_dir, "launch_args")))


def run_pending_requests_job_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every unfinished run of the requests, worked off; a call with the same ``out_dir`` goes on where one stopped."""
    return queue.run_pending_requests(
        spark,
        spark.read.parquet(_path(data_dir, "launch_args")),
        spark.read.parquet(_path(data_dir, "run_log")),
        _candidate_files(spark, data_dir),
        _lines(spark, data_dir),
        out_dir or fresh_output_dir(spark, "pending_requests"),
        seed=SEED,
    )


def pending_runs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return launch.pending_runs(
        spark.read.parquet(_path(data_dir, "launch_args")), spark.read.parquet(_path(data_dir, "run_log"))
    )


# --------------------------------------------------------------- CSV lines


def read_decision_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the export files that are good throughout; the names of the others are written."""
    lines = _lines(spark, data_dir)
    out = fresh_output_dir(spark, "read_decision_csv")
    csv_lines.rejected_files(lines).write.parquet(f"{out}/rejected_files")
    return csv_lines.read_whole_files(lines)


def quarantine_decision_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.quarantine(_lines(spark, data_dir))


def decision_lines_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.lines_profile(_lines(spark, data_dir))


def read_candidates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid ids of each candidate file; tokens that are none are written with their file."""
    files = _candidate_files(spark, data_dir)
    out = fresh_output_dir(spark, "read_candidates")
    cand.rejected_tokens(files).write.parquet(f"{out}/rejected_tokens")
    return cand.read_candidates(files)


# --------------------------------------------------------------- similarity


def column_cosine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_cosine(_table(spark, data_dir))


def similar_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_pairs(column_cosine(_table(spark, data_dir)), COSINE_THRESHOLD)


def approx_column_cosine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_column_cosine(_table(spark, data_dir), COSINE_THRESHOLD)


def select_candidates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.select_candidates(_table(spark, data_dir), COSINE_THRESHOLD, SEED)


def similarity_edges_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lists, spaces = _space_tables(spark, data_dir)
    return clean_edges(lists, spaces)


def similarity_groups_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _space_groups(spark, data_dir)[2]


def space_group_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    _, spaces, groups = _space_groups(spark, data_dir)
    return group_summary(groups, spaces)


def cross_group_edges_report(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, _, groups = _space_groups(spark, data_dir)
    return cross_group_edges(edges, groups, COSINE_THRESHOLD)


# ---------------------------------------------------------------- streaming


# Each stream report goes on where an earlier call with the same ``out_dir`` ended, and codes with its bins.


def _stream_setup(spark: SparkSession, data_dir: str, name: str, out_dir: str | None):
    out = out_dir or fresh_output_dir(spark, name)
    bins = binning.stored_bins(spark, f"{out}/bins", lambda: _bins(_table(spark, data_dir)))
    stream = streams.observation_stream(spark, _path(data_dir, "observations"))
    return bins, out, stream


def stream_attribute_ranges_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_output_dir(spark, "stream_attribute_ranges")
    stream = streams.observation_stream(spark, _path(data_dir, "observations"))
    streams.run_state_query(stream, streams.attribute_ranges_summary, f"{out}/state", f"{out}/_checkpoint")
    return streams.ranges_from_state(streams.latest_state(spark, f"{out}/state"))


def stream_class_counts_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    bins, out, stream = _stream_setup(spark, data_dir, "stream_class_counts", out_dir)
    summary = partial(streams.class_label_summary, bins=bins, attrs=list(SUBSET))
    streams.run_state_query(stream, summary, f"{out}/state", f"{out}/_checkpoint")
    state = streams.latest_state(spark, f"{out}/state", streams.CLASS_LABEL_SCHEMA)
    return streams.class_counts_from_state(state)


def stream_conflict_onset_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    bins, out, stream = _stream_setup(spark, data_dir, "stream_conflict_onset", out_dir)
    summary = partial(streams.class_label_summary, bins=bins, attrs=list(SUBSET))
    streams.run_state_query(stream, summary, f"{out}/state", f"{out}/_checkpoint")
    state = streams.latest_state(spark, f"{out}/state", streams.CLASS_LABEL_SCHEMA)
    return streams.conflict_onset_from_state(state)


def stream_daily_dependency_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    bins, out, stream = _stream_setup(spark, data_dir, "stream_daily_dependency", out_dir)
    summary = partial(streams.daily_class_summary, bins=bins, attrs=list(SUBSET), lateness_seconds=LATENESS_SECONDS)
    streams.run_state_query(stream, summary, f"{out}/state", f"{out}/_checkpoint")
    state = streams.latest_state(spark, f"{out}/state", streams.DAILY_SCHEMA)
    return streams.daily_dependency_from_state(state)


def stream_validation_counts_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_output_dir(spark, "stream_validation_counts")
    stream = streams.observation_stream(spark, _path(data_dir, "observations"))
    streams.run_state_query(stream, streams.validation_summary, f"{out}/state", f"{out}/_checkpoint")
    return streams.latest_state(spark, f"{out}/state", streams.VALIDATION_SCHEMA)


def stream_coded_sink_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    bins, out, stream = _stream_setup(spark, data_dir, "stream_coded_sink", out_dir)
    streams.coded_sink(stream, bins, f"{out}/coded", f"{out}/quarantine", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/coded")
