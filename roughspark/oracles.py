"""Reference SQL for the reports, as independent statements of what they return.

Each statement is written for DuckDB over the input tables registered as
views under their own names (``observations``, ``decision_lines``, ...), with
the report parameters of ``roughspark.queries``.  The statements restate the
rules directly (edge by edge bin counting, exhaustive subset lists, row by
row validation) rather than the distributed plans, so agreement between the
two is a real check.  The test suite runs every report that has a statement
and compares the results.
"""

from __future__ import annotations

import re

from roughspark.queries import (
    BLOCK_SIZE,
    BLOCK_SIZES,
    COSINE_THRESHOLD,
    BUCKET_COUNTS,
    BUCKETS,
    CANDIDATE_FILE,
    HOLDOUT_CUT,
    ITERATIONS,
    LATENESS_SECONDS,
    LAYOUT,
    PROJECTION,
    RUNS,
    SEARCH_SET,
    SEED,
    SUBSET,
)

N = 64


def _list(xs) -> str:
    return "[" + ", ".join(str(int(x)) for x in xs) + "]"


# Valid decision rows: finite label, exactly 64 non-null finite values.
VALID_ROWS_CTE = f"""
valid AS (
  SELECT obs_id, source_id, observed_at, loaded_at, label, features
  FROM observations
  WHERE label IS NOT NULL AND isfinite(label)
    AND features IS NOT NULL AND len(features) = {N}
    AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
cells AS (
  SELECT obs_id, unnest(range({N}))::INT AS attr, unnest(features) AS v FROM valid
),
ranges AS (
  SELECT attr, min(v) AS lo, max(v) AS hi FROM cells GROUP BY attr
)"""


def _codes_cte(buckets: int, name: str = "codes", source: str = "cells", bins: str = "bins") -> str:
    """Codes by the rule itself: count the edges below, then take the last equal edge."""
    return f"""
{bins} AS (
  SELECT attr, lo, (hi - lo) / {buckets}::DOUBLE AS w FROM ranges
),
{name}_below AS (
  SELECT c.obs_id, c.attr, c.v, b.lo, b.w,
         len(list_filter(range({buckets}), lambda k: b.lo + b.w * k < c.v))::INT AS below
  FROM {source} c JOIN {bins} b USING (attr)
),
{name} AS (
  SELECT obs_id, attr, v, below,
         CASE WHEN below = {buckets} THEN {buckets}
              ELSE len(list_filter(range({buckets}), lambda k: lo + w * k <= lo + w * below))::INT - 1
         END AS code
  FROM {name}_below
)"""


CODES_CTE = VALID_ROWS_CTE + "," + _codes_cte(BUCKETS)


def _keys_cte(attrs, name: str = "keyed") -> str:
    ids = sorted(set(attrs))
    return f"""
{name} AS (
  SELECT v.obs_id, v.source_id, v.observed_at, v.label + 0.0::DOUBLE AS label,
         list(c.code ORDER BY c.attr) AS key
  FROM valid v JOIN codes c ON c.obs_id = v.obs_id AND c.attr IN ({", ".join(map(str, ids))})
  GROUP BY v.obs_id, v.source_id, v.observed_at, v.label
)"""


KEYED_CTE = CODES_CTE + "," + _keys_cte(SUBSET)

CLASSES_CTE = (
    KEYED_CTE
    + """,
classes AS (
  SELECT key, count(*) AS n, count(DISTINCT label) AS labels FROM keyed GROUP BY key
)"""
)

DECISION_TABLE_SQL = "WITH" + VALID_ROWS_CTE + "\nSELECT obs_id, label, features FROM valid"

PROJECT_ATTRIBUTES_SQL = (
    "WITH"
    + VALID_ROWS_CTE
    + f"\nSELECT obs_id, [{', '.join(f'features[{a + 1}]' for a in PROJECTION)}] AS values, label FROM valid"
)

ATTRIBUTE_RANGES_SQL = "WITH" + VALID_ROWS_CTE + "\nSELECT attr, lo, hi FROM ranges"

CONSTANT_ATTRIBUTES_SQL = "WITH" + VALID_ROWS_CTE + "\nSELECT attr, lo AS value FROM ranges WHERE lo = hi"

FIT_BINS_SQL = (
    "WITH"
    + VALID_ROWS_CTE
    + f"""
SELECT attr, lo, (hi - lo) / {BUCKETS}::DOUBLE AS width,
       list_transform(range({BUCKETS}), lambda k: lo + ((hi - lo) / {BUCKETS}::DOUBLE) * k) AS edges
FROM ranges"""
)

BIN_INTERVALS_SQL = (
    "WITH"
    + CODES_CTE
    + f"""
SELECT obs_id, attr,
       CASE WHEN below > 0 THEN lo + w * (below - 1) ELSE '-infinity'::DOUBLE END AS lower,
       CASE WHEN below < {BUCKETS} THEN lo + w * below ELSE 'infinity'::DOUBLE END AS upper
FROM codes_below"""
)

DISCRETIZE_SQL = (
    "WITH"
    + CODES_CTE
    + """
SELECT v.obs_id, list(c.code ORDER BY c.attr) AS codes, v.label
FROM valid v JOIN codes c USING (obs_id)
GROUP BY v.obs_id, v.label"""
)

BIN_OCCUPANCY_SQL = "WITH" + CODES_CTE + "\nSELECT attr, code, count(*) AS n FROM codes GROUP BY attr, code"

EQUIVALENCE_CLASSES_SQL = "WITH" + CLASSES_CTE + "\nSELECT key, n, labels, labels = 1 AS consistent FROM classes"

DEPENDENCY_SQL = (
    "WITH"
    + CLASSES_CTE
    + """
SELECT coalesce(sum(n) FILTER (WHERE labels = 1), 0)::BIGINT AS dependency,
       (SELECT count(*) FROM valid)::BIGINT AS rows
FROM classes"""
)

POSITIVE_REGION_SQL = (
    "WITH"
    + CLASSES_CTE
    + """
SELECT k.obs_id, k.label FROM keyed k JOIN classes c USING (key) WHERE c.labels = 1"""
)

BOUNDARY_REGION_SQL = (
    "WITH"
    + CLASSES_CTE
    + """
SELECT k.obs_id, k.label, k.key FROM keyed k JOIN classes c USING (key) WHERE c.labels > 1"""
)

DECISION_RULES_SQL = (
    "WITH"
    + KEYED_CTE
    + """
SELECT key, min(label) AS label, count(*) AS support
FROM keyed GROUP BY key HAVING count(DISTINCT label) = 1"""
)

DEPENDENCY_PER_SOURCE_SQL = (
    "WITH"
    + KEYED_CTE
    + """,
per_class AS (
  SELECT source_id, key, count(*) AS n, count(DISTINCT label) AS labels
  FROM keyed GROUP BY source_id, key
)
SELECT source_id, sum(n)::BIGINT AS rows,
       coalesce(sum(n) FILTER (WHERE labels = 1), 0)::BIGINT AS dependency
FROM per_class GROUP BY source_id"""
)

SINGLE_ATTRIBUTE_DEPENDENCY_SQL = (
    "WITH"
    + CODES_CTE
    + """,
labelled AS (
  SELECT c.attr, c.code, v.label + 0.0::DOUBLE AS label FROM codes c JOIN valid v USING (obs_id)
),
per_class AS (
  SELECT attr, code, count(*) AS n, count(DISTINCT label) AS labels FROM labelled GROUP BY attr, code
)
SELECT a.attr, coalesce(sum(p.n) FILTER (WHERE p.labels = 1), 0)::BIGINT AS dependency
FROM (SELECT unnest(range(64))::INT AS attr) a LEFT JOIN per_class p USING (attr)
GROUP BY a.attr"""
)

DUPLICATE_DECISION_ROWS_SQL = (
    "WITH"
    + VALID_ROWS_CTE
    + """
SELECT list_transform(features, lambda x: x + 0.0::DOUBLE) AS features, label + 0.0::DOUBLE AS label,
       count(*) AS n
FROM valid
GROUP BY list_transform(features, lambda x: x + 0.0::DOUBLE), label + 0.0::DOUBLE
HAVING count(*) >= 2"""
)


def _bucket_sweep_sql() -> str:
    parts = []
    for b in BUCKET_COUNTS:
        parts.append(
            f"""
sweep_{b} AS (
  WITH {_codes_cte(b, name=f"codes_{b}", bins=f"bins_{b}")[1:]}
  SELECT {b} AS buckets, v.label + 0.0::DOUBLE AS label, list(c.code ORDER BY c.attr) AS key
  FROM valid v JOIN codes_{b} c ON c.obs_id = v.obs_id AND c.attr IN ({", ".join(map(str, sorted(SUBSET)))})
  GROUP BY v.obs_id, v.label
)"""
        )
    union = " UNION ALL ".join(f"SELECT * FROM sweep_{b}" for b in BUCKET_COUNTS)
    return (
        "WITH"
        + VALID_ROWS_CTE
        + ","
        + ",".join(parts)
        + f""",
all_keys AS ({union}),
per_class AS (
  SELECT buckets, key, count(*) AS n, count(DISTINCT label) AS labels FROM all_keys GROUP BY buckets, key
)
SELECT buckets::INT AS buckets, coalesce(sum(n) FILTER (WHERE labels = 1), 0)::BIGINT AS dependency,
       count(*)::BIGINT AS classes
FROM per_class GROUP BY buckets"""
    )


BUCKET_SWEEP_SQL = _bucket_sweep_sql()

# All non-empty subsets of a small attribute set, as (mask, attrs) pairs.
def _subsets_cte(attrs, include_full: bool, name: str = "subsets") -> str:
    ids = sorted(set(attrs))
    k = len(ids)
    top = (1 << k) - (1 if include_full else 2)
    return f"""
{name} AS (
  SELECT m AS mask,
         list_filter({_list(ids)}, lambda x, i: (m >> (i - 1)) & 1 = 1) AS attrs
  FROM (SELECT unnest(range(1, {top + 1})) AS m)
)"""


def _subset_scores_sql(attrs, include_full: bool) -> str:
    ids = sorted(set(attrs))
    return (
        "WITH"
        + CODES_CTE
        + ","
        + _subsets_cte(ids, include_full)
        + f""",
rowcodes AS (
  SELECT v.obs_id, v.label + 0.0::DOUBLE AS label, map(list(c.attr), list(c.code)) AS cm
  FROM valid v JOIN codes c ON c.obs_id = v.obs_id AND c.attr IN ({", ".join(map(str, ids))})
  GROUP BY v.obs_id, v.label
),
per_class AS (
  SELECT s.attrs, list_transform(s.attrs, lambda a: r.cm[a]) AS key, count(*) AS n,
         count(DISTINCT r.label) AS labels
  FROM subsets s, rowcodes r
  GROUP BY s.attrs, key
),
scores AS (
  SELECT s.attrs, len(s.attrs)::INT AS size,
         coalesce(sum(p.n) FILTER (WHERE p.labels = 1), 0)::BIGINT AS dependency
  FROM subsets s LEFT JOIN per_class p USING (attrs)
  GROUP BY s.attrs
)"""
    )


SCORE_SUBSETS_SQL = _subset_scores_sql(SEARCH_SET, True) + "\nSELECT attrs, size, dependency FROM scores"

_BEST = """
SELECT attrs, size, dependency FROM scores
QUALIFY rank() OVER (ORDER BY dependency DESC, size ASC) = 1"""

MINIMAL_REDUCTS_SQL = _subset_scores_sql(SEARCH_SET, False) + _BEST
EXHAUSTIVE_REDUCTS_SQL = _subset_scores_sql(SEARCH_SET, True) + _BEST

LINEITEM_RETURNFLAG_SCORES_SQL = f"""
WITH items AS (
  SELECT [l_quantity::DOUBLE, l_extendedprice::DOUBLE, l_discount::DOUBLE, l_tax::DOUBLE,
          l_linenumber::DOUBLE] AS features, l_returnflag AS label
  FROM lineitem
  WHERE l_returnflag IS NOT NULL
    AND list_bool_and(list_transform([l_quantity::DOUBLE, l_extendedprice::DOUBLE, l_discount::DOUBLE,
                                      l_tax::DOUBLE, l_linenumber::DOUBLE],
                                     lambda x: coalesce(isfinite(x), false)))
),
numbered AS (SELECT row_number() OVER () AS rid, features, label FROM items),
cells AS (SELECT rid, unnest(range(5))::INT AS attr, unnest(features) AS v FROM numbered),
ranges AS (SELECT attr, min(v) AS lo, max(v) AS hi FROM cells GROUP BY attr),
bins AS (SELECT attr, lo, (hi - lo) / {BUCKETS}::DOUBLE AS w FROM ranges),
below AS (
  SELECT c.rid, c.attr, b.lo, b.w,
         len(list_filter(range({BUCKETS}), lambda k: b.lo + b.w * k < c.v))::INT AS below
  FROM cells c JOIN bins b USING (attr)
),
codes AS (
  SELECT rid, attr,
         CASE WHEN below = {BUCKETS} THEN {BUCKETS}
              ELSE len(list_filter(range({BUCKETS}), lambda k: lo + w * k <= lo + w * below))::INT - 1
         END AS code
  FROM below
),
rowcodes AS (
  SELECT n.rid, n.label, map(list(c.attr), list(c.code)) AS cm
  FROM numbered n JOIN codes c USING (rid) GROUP BY n.rid, n.label
),
subsets AS (
  SELECT list_filter([0, 1, 2, 3, 4], lambda x, i: (m >> (i - 1)) & 1 = 1) AS attrs
  FROM (SELECT unnest(range(1, 32)) AS m)
),
per_class AS (
  SELECT s.attrs, list_transform(s.attrs, lambda a: r.cm[a]) AS key, count(*) AS n,
         count(DISTINCT r.label) AS labels
  FROM subsets s, rowcodes r GROUP BY s.attrs, key
)
SELECT attrs, len(attrs)::INT AS size, coalesce(sum(n) FILTER (WHERE labels = 1), 0)::BIGINT AS dependency
FROM per_class GROUP BY attrs"""

# Rules learnt before the cut, applied after it (bins from the training rows).
RULE_CLASSIFIER_HOLDOUT_SQL = (
    "WITH"
    + VALID_ROWS_CTE.replace(
        "ranges AS (\n  SELECT attr, min(v) AS lo, max(v) AS hi FROM cells GROUP BY attr\n)",
        f"""ranges AS (
  SELECT c.attr, min(c.v) AS lo, max(c.v) AS hi
  FROM cells c JOIN valid v USING (obs_id)
  WHERE v.observed_at < TIMESTAMPTZ '{HOLDOUT_CUT}+00'
  GROUP BY c.attr
)""",
    )
    + ","
    + _codes_cte(BUCKETS)
    + ","
    + _keys_cte(SUBSET)
    + f""",
train AS (SELECT * FROM keyed WHERE observed_at < TIMESTAMPTZ '{HOLDOUT_CUT}+00'),
test AS (SELECT * FROM keyed WHERE NOT (observed_at < TIMESTAMPTZ '{HOLDOUT_CUT}+00')),
rules AS (SELECT key, min(label) AS rule_label FROM train GROUP BY key HAVING count(DISTINCT label) = 1),
scored AS (SELECT t.label, r.rule_label FROM test t LEFT JOIN rules r USING (key))
SELECT count(*)::BIGINT AS test_rows, count(rule_label)::BIGINT AS covered,
       count(*) FILTER (WHERE label = rule_label)::BIGINT AS correct,
       CASE WHEN count(rule_label) > 0
            THEN (count(*) FILTER (WHERE label = rule_label))::DOUBLE / count(rule_label) END AS accuracy
FROM scored"""
)

# ----------------------------------------------------------------- CSV lines

_LINE_FIELDS = r"""
parsed AS (
  SELECT line_id, file_name, line_no,
         regexp_replace(line, '\r$', '') AS clean
  FROM decision_lines
),
fields AS (
  SELECT *, regexp_matches(clean, '^[ \t]*$') AS blank,
         list_transform(string_split(clean, ','), lambda f: trim(f, ' ')) AS toks
  FROM parsed
),
classified AS (
  SELECT *,
    CASE WHEN blank THEN NULL
         WHEN len(toks) <> 65 THEN 'field_count'
         WHEN NOT list_bool_and(list_transform(toks, lambda t:
              regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
           THEN 'not_a_number'
         WHEN NOT list_bool_and(list_transform(toks, lambda t: isfinite(TRY_CAST(t AS DOUBLE))))
           THEN 'not_finite'
    END AS reason
  FROM fields
),
status AS (
  SELECT *, CASE WHEN blank THEN 'blank' WHEN reason IS NULL THEN 'good' ELSE 'bad' END AS st
  FROM classified
)"""

QUARANTINE_DECISION_LINES_SQL = (
    "WITH" + _LINE_FIELDS + "\nSELECT line_id, file_name, line_no, reason FROM status WHERE st = 'bad'"
)

LOAD_DECISION_CSV_JOB_SQL = (
    "WITH"
    + _LINE_FIELDS
    + """
SELECT line_id, TRY_CAST(toks[1] AS DOUBLE) AS label,
       list_transform(toks[2:], lambda t: TRY_CAST(t AS DOUBLE)) AS features
FROM status WHERE st = 'good'"""
)

READ_DECISION_CSV_SQL = (
    "WITH"
    + _LINE_FIELDS
    + """
SELECT file_name, line_no, TRY_CAST(toks[1] AS DOUBLE) AS label,
       list_transform(toks[2:], lambda t: TRY_CAST(t AS DOUBLE)) AS features
FROM status
WHERE st = 'good' AND file_name NOT IN (SELECT file_name FROM status WHERE st = 'bad')"""
)

DECISION_LINES_PROFILE_SQL = (
    "WITH"
    + _LINE_FIELDS
    + """
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE st = 'blank') AS blank,
       count(*) FILTER (WHERE st = 'good') AS good,
       count(*) FILTER (WHERE st = 'bad') AS bad,
       coalesce(bool_or(line_no = 1 AND lower(trim(string_split(clean, ',')[1], ' ')) = 'label'), false)
         AS has_header
FROM status GROUP BY file_name"""
)

# ---------------------------------------------------------------- candidates

_CANDIDATE_TOKENS = """
firsts AS (
  SELECT file_id, arg_min(text, line_no) AS text FROM candidate_files GROUP BY file_id
),
tokens AS (
  SELECT file_id, trim(unnest(string_split(regexp_replace(text, '\\r$', ''), ',')), ' ') AS token
  FROM firsts
),
ids AS (
  SELECT file_id, TRY_CAST(token AS INTEGER) AS attr FROM tokens
  WHERE token <> '' AND regexp_full_match(token, '[+-]?[0-9]+')
)"""

READ_CANDIDATES_SQL = (
    "WITH" + _CANDIDATE_TOKENS + "\nSELECT DISTINCT file_id, attr FROM ids WHERE attr BETWEEN 0 AND 63"
)

_FILE_IDS = (
    "WITH"
    + _CANDIDATE_TOKENS
    + f""",
cands AS (SELECT DISTINCT attr FROM ids WHERE file_id = {CANDIDATE_FILE} AND attr BETWEEN 0 AND 63)"""
)

ENUMERATE_SUBSETS_SQL = (
    _FILE_IDS
    + f""",
ranked AS (SELECT attr, (row_number() OVER (ORDER BY attr) - 1) AS r FROM cands),
blocks AS (
  SELECT (r // {BLOCK_SIZE})::INT AS block, list(attr ORDER BY r) AS attrs FROM ranked GROUP BY r // {BLOCK_SIZE}
)
SELECT block, m AS mask, list_filter(attrs, lambda x, i: (m >> (i - 1)) & 1 = 1) AS attrs,
       bit_count(m)::INT AS size
FROM (SELECT block, attrs, unnest(range(1, (1 << len(attrs)) - 1)) AS m FROM blocks)"""
)

ASSIGN_BLOCKS_SQL = (
    _FILE_IDS
    + f""",
grid AS (
  SELECT unnest(range({RUNS}))::INT AS run FROM (SELECT 1)
),
its AS (SELECT unnest(range({ITERATIONS}))::INT AS iteration FROM (SELECT 1)),
ordered AS (
  SELECT g.run, i.iteration, c.attr::INT AS attr,
         row_number() OVER (PARTITION BY g.run, i.iteration
                            ORDER BY md5(concat_ws(':', 'block', {SEED}, g.run, i.iteration, c.attr))) - 1 AS r
  FROM grid g, its i, cands c
)
SELECT run, iteration, attr, (r // {BLOCK_SIZE})::INT AS block, (r % {BLOCK_SIZE})::INT AS pos FROM ordered"""
)

# ------------------------------------------------------------------- blocks


def _layout_values() -> str:
    rows = []
    for b, attrs in enumerate(LAYOUT):
        for p, a in enumerate(attrs):
            rows.append(f"({b}, {p}, {a})")
    return ", ".join(rows)


PROJECT_BLOCKS_SQL = (
    "WITH"
    + CODES_CTE
    + f""",
layout(block, pos, attr) AS (VALUES {_layout_values()})
SELECT c.obs_id, l.block, list(c.code ORDER BY l.pos) AS key, v.label
FROM codes c JOIN layout l USING (attr) JOIN valid v USING (obs_id)
GROUP BY c.obs_id, l.block, v.label"""
)


def _block_reducts_sql() -> str:
    parts = []
    for b, attrs in enumerate(LAYOUT):
        if len(attrs) == 1:
            parts.append(f"SELECT {b} AS block, [{attrs[0]}] AS attrs, 1 AS size, NULL::BIGINT AS dependency")
            continue
        ids = list(attrs)
        top = (1 << len(ids)) - 2
        parts.append(
            f"""(
  WITH subsets AS (
    SELECT list_sort(list_filter({_list(ids)}, lambda x, i: (m >> (i - 1)) & 1 = 1)) AS attrs
    FROM (SELECT unnest(range(1, {top + 1})) AS m)
  ),
  per_class AS (
    SELECT s.attrs, list_transform(s.attrs, lambda a: r.cm[a]) AS key, count(*) AS n,
           count(DISTINCT r.label) AS labels
    FROM subsets s, rowcodes r GROUP BY s.attrs, key
  ),
  scores AS (
    SELECT s.attrs, len(s.attrs) AS size,
           coalesce(sum(p.n) FILTER (WHERE p.labels = 1), 0)::BIGINT AS dependency
    FROM subsets s LEFT JOIN per_class p USING (attrs) GROUP BY s.attrs
  )
  SELECT {b} AS block, attrs, size, dependency FROM scores
  QUALIFY rank() OVER (ORDER BY dependency DESC, size ASC) = 1
)"""
        )
    all_ids = sorted({a for attrs in LAYOUT for a in attrs})
    return (
        "WITH"
        + CODES_CTE
        + f""",
rowcodes AS (
  SELECT v.obs_id, v.label + 0.0::DOUBLE AS label, map(list(c.attr), list(c.code)) AS cm
  FROM valid v JOIN codes c ON c.obs_id = v.obs_id AND c.attr IN ({", ".join(map(str, all_ids))})
  GROUP BY v.obs_id, v.label
)
SELECT block::INT AS block, attrs, size::INT AS size, dependency FROM (
"""
        + "\nUNION ALL\n".join(parts)
        + "\n)"
    )


BLOCK_REDUCTS_SQL = _block_reducts_sql()

# ---------------------------------------------------------------- requests

_ARGS = """
resolved AS (
  SELECT request_id,
         args[1] AS data_path, args[2] AS candidate_path, args[3] AS output_prefix,
         coalesce(CASE WHEN regexp_full_match(args[4], '[+-]?[0-9]+') THEN TRY_CAST(args[4] AS INTEGER) END, 1)
           AS block_size,
         coalesce(CASE WHEN regexp_full_match(args[5], '[+-]?[0-9]+') THEN TRY_CAST(args[5] AS INTEGER) END, 10)
           AS iterations,
         coalesce(CASE WHEN regexp_full_match(args[6], '[+-]?[0-9]+') THEN TRY_CAST(args[6] AS INTEGER) END, 10)
           AS buckets,
         coalesce(CASE WHEN regexp_full_match(args[7], '[+-]?[0-9]+') THEN TRY_CAST(args[7] AS INTEGER) END, 5)
           AS runs
  FROM launch_args
),
requests AS (
  SELECT *, (data_path IS NOT NULL AND candidate_path IS NOT NULL AND output_prefix IS NOT NULL
             AND block_size >= 1 AND iterations >= 1 AND buckets >= 1 AND runs >= 1) AS runnable
  FROM resolved
)"""

LAUNCH_FROM_ARGS_SQL = (
    "WITH"
    + _ARGS
    + """
SELECT request_id, data_path, candidate_path, output_prefix, block_size, iterations, buckets, runs, runnable
FROM requests"""
)

PENDING_RUNS_SQL = (
    "WITH"
    + _ARGS
    + """,
expected AS (
  SELECT request_id, unnest(range(runs))::INT AS run FROM requests WHERE runnable
),
finished AS (
  SELECT DISTINCT request_id, run FROM run_log WHERE lower(trim(status)) = 'finished'
)
SELECT e.request_id, e.run FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM finished f WHERE f.request_id = e.request_id AND f.run = e.run)"""
)

# -------------------------------------------------------------- similarity

SIMILARITY_EDGES_SQL = """
WITH listed AS (
  SELECT s.space_id, s.i, unnest(s.neighbours) AS nb FROM similarity_lists s
),
flat AS (
  SELECT l.space_id, l.i, l.nb.j AS j, l.nb.cosine AS cosine, f.n_attrs
  FROM listed l JOIN feature_spaces f USING (space_id)
)
SELECT space_id, least(i, j) AS i, greatest(i, j) AS j, max(cosine) AS cosine
FROM flat
WHERE j IS NOT NULL AND i <> j AND cosine IS NOT NULL AND NOT isnan(cosine)
  AND i BETWEEN 0 AND n_attrs - 1 AND j BETWEEN 0 AND n_attrs - 1
GROUP BY space_id, least(i, j), greatest(i, j)"""

# ---------------------------------------------------------------- streams

STREAM_ATTRIBUTE_RANGES_SQL = ATTRIBUTE_RANGES_SQL

STREAM_CLASS_COUNTS_SQL = EQUIVALENCE_CLASSES_SQL

STREAM_CODED_SINK_SQL = (
    "WITH"
    + CODES_CTE
    + """
SELECT v.obs_id, v.source_id, v.observed_at, list(c.code ORDER BY c.attr) AS codes, v.label
FROM valid v JOIN codes c USING (obs_id)
GROUP BY v.obs_id, v.source_id, v.observed_at, v.label"""
)

STREAM_VALIDATION_COUNTS_SQL = """
WITH reasons AS (
  SELECT loaded_at,
    CASE WHEN label IS NULL THEN 'null_label'
         WHEN NOT isfinite(label) THEN 'bad_label'
         WHEN features IS NULL THEN 'null_features'
         WHEN len(features) <> 64 THEN 'wrong_length'
         WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_value'
         WHEN NOT list_bool_and(list_transform(features, lambda x: isfinite(x))) THEN 'bad_value'
         ELSE 'valid'
    END AS reason
  FROM observations
)
SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS day, reason, count(*) AS n FROM reasons GROUP BY 1, 2"""

STREAM_DAILY_DEPENDENCY_SQL = (
    "WITH"
    + KEYED_CTE
    + f""",
timed AS (
  SELECT k.*, v.loaded_at, (k.observed_at AT TIME ZONE 'UTC')::DATE AS day,
         NOT (epoch_us(v.loaded_at) <= epoch_us(k.observed_at) + {LATENESS_SECONDS}::BIGINT * 1000000) AS late
  FROM keyed k JOIN valid v USING (obs_id)
),
per_class AS (
  SELECT day, key, count(*) AS n, count(DISTINCT label) AS labels FROM timed WHERE NOT late GROUP BY day, key
),
counted AS (
  SELECT day, sum(n)::BIGINT AS rows, coalesce(sum(n) FILTER (WHERE labels = 1), 0)::BIGINT AS dependency
  FROM per_class GROUP BY day
),
lates AS (SELECT day, count(*)::BIGINT AS late FROM timed WHERE late GROUP BY day)
SELECT c.day, c.rows, coalesce(l.late, 0)::BIGINT AS late, c.dependency
FROM counted c LEFT JOIN lates l USING (day)"""
)

STREAM_CONFLICT_ONSET_SQL = (
    "WITH"
    + KEYED_CTE
    + """,
firsts AS (
  SELECT k.key, k.label, min(v.loaded_at) AS first_loaded, count(*) AS n
  FROM keyed k JOIN valid v USING (obs_id) GROUP BY k.key, k.label
),
ranked AS (
  SELECT key, first_loaded, n, row_number() OVER (PARTITION BY key ORDER BY first_loaded) AS r,
         count(*) OVER (PARTITION BY key) AS labels, sum(n) OVER (PARTITION BY key) AS total
  FROM firsts
)
SELECT key, first_loaded AS onset, total::BIGINT AS n FROM ranked WHERE labels >= 2 AND r = 2"""
)


CORE_ATTRIBUTES_SQL = (
    "WITH"
    + CODES_CTE
    + ","
    + _CANDIDATE_TOKENS
    + f""",
cands AS (SELECT DISTINCT attr FROM ids WHERE file_id = {CANDIDATE_FILE} AND attr BETWEEN 0 AND 63),
rowcodes AS (SELECT c.obs_id, c.attr, c.code FROM codes c JOIN cands USING (attr)),
drops AS (SELECT -1 AS a UNION ALL SELECT attr FROM cands),
keys AS (
  SELECT d.a, r.obs_id, list(r.code ORDER BY r.attr) FILTER (WHERE r.attr <> d.a) AS key
  FROM drops d, rowcodes r GROUP BY d.a, r.obs_id
),
per_class AS (
  SELECT k.a, k.key, count(*) AS n, count(DISTINCT v.label + 0.0::DOUBLE) AS labels
  FROM keys k JOIN valid v USING (obs_id) GROUP BY k.a, k.key
),
deps AS (SELECT a, coalesce(sum(n) FILTER (WHERE labels = 1), 0)::BIGINT AS dep FROM per_class GROUP BY a)
SELECT d.a::INT AS attr, d.dep AS dependency_without, (f.dep - d.dep)::BIGINT AS loss, f.dep - d.dep > 0 AS core
FROM deps d, (SELECT dep FROM deps WHERE a = -1) f
WHERE d.a >= 0"""
)


# ------------------------------------------------------------- reductions


def reduction_ctes(
    rows_sql: str,
    cands_sql: str,
    block_size: int,
    iterations: int,
    buckets: int,
    seed: int,
    runs: list[int],
    layout_run: str = "g.run",
    prefix: str = "r",
    layout_sql: str | None = None,
) -> str:
    """CTEs restating a reduction run; they end in ``kept(run, attr)``.

    ``rows_sql`` yields ``obs_id, label, features`` (valid rows) and
    ``cands_sql`` yields ``attr``.  The layout orders candidates by
    ``md5('block:seed:<layout_run>:iteration:attr')`` (or is given by
    ``layout_sql`` as ``run, iteration, block, attrs``); ties between the best
    subsets of a block are broken by ``md5('pick:seed:run:iteration:block:mask')``.
    CTE names start with ``prefix``.
    """
    n_runs = ", ".join(str(int(r)) for r in runs)
    text = f"""
r_rows AS ({rows_sql}),
r_cells AS (SELECT obs_id, unnest(range(len(features)))::INT AS attr, unnest(features) AS v FROM r_rows),
r_ranges AS (SELECT attr, min(v) AS lo, max(v) AS hi FROM r_cells GROUP BY attr),
r_bins AS (SELECT attr, lo, (hi - lo) / {buckets}::DOUBLE AS w FROM r_ranges),
r_cands AS (SELECT DISTINCT attr FROM ({cands_sql})),
r_below AS (
  SELECT c.obs_id, c.attr, b.lo, b.w,
         len(list_filter(range({buckets}), lambda k: b.lo + b.w * k < c.v))::INT AS below
  FROM r_cells c JOIN b_sel b USING (attr)
),
r_codes AS (
  SELECT obs_id, attr,
         CASE WHEN below = {buckets} THEN {buckets}
              ELSE len(list_filter(range({buckets}), lambda k: lo + w * k <= lo + w * below))::INT - 1
         END AS code
  FROM r_below
),
r_rowcodes AS (
  SELECT r.obs_id, r.label + 0.0::DOUBLE AS label, map(list(c.attr), list(c.code)) AS cm
  FROM r_rows r JOIN r_codes c USING (obs_id) GROUP BY r.obs_id, r.label
),
r_grid AS (
  SELECT run, iteration
  FROM (SELECT unnest([{n_runs}])::INT AS run), (SELECT unnest(range({iterations}))::INT AS iteration)
),
r_order AS (
  SELECT g.run, g.iteration, c.attr,
         row_number() OVER (PARTITION BY g.run, g.iteration
           ORDER BY md5(concat_ws(':', 'block', {seed}, {layout_run}, g.iteration, c.attr))) - 1 AS r
  FROM r_grid g, r_cands c
),
r_blocks AS (
  SELECT run, iteration, (r // {block_size})::INT AS block, list(attr ORDER BY r) AS attrs
  FROM r_order GROUP BY run, iteration, r // {block_size}
),
r_subsets AS (
  SELECT run, iteration, block, m AS mask,
         list_sort(list_filter(attrs, lambda x, i: (m >> (i - 1)) & 1 = 1)) AS sub
  FROM (SELECT *, unnest(range(1, (1 << len(attrs)) - 1)) AS m FROM r_blocks WHERE len(attrs) >= 2)
),
r_classes AS (
  SELECT s.run, s.iteration, s.block, s.mask, list_transform(s.sub, lambda a: r.cm[a]) AS key,
         count(*) AS n, count(DISTINCT r.label) AS labels
  FROM r_subsets s, r_rowcodes r
  GROUP BY s.run, s.iteration, s.block, s.mask, key
),
r_scores AS (
  SELECT s.run, s.iteration, s.block, s.mask, s.sub, len(s.sub) AS size,
         coalesce(sum(c.n) FILTER (WHERE c.labels = 1), 0) AS dependency
  FROM r_subsets s LEFT JOIN r_classes c USING (run, iteration, block, mask)
  GROUP BY s.run, s.iteration, s.block, s.mask, s.sub
),
r_best AS (
  SELECT * FROM r_scores
  QUALIFY rank() OVER (PARTITION BY run, iteration, block ORDER BY dependency DESC, size ASC) = 1
),
r_picks AS (
  SELECT run, iteration, block,
         arg_min(sub, md5(concat_ws(':', 'pick', {seed}, run, iteration, block, mask))) AS attrs
  FROM r_best GROUP BY run, iteration, block
  UNION ALL
  SELECT run, iteration, block, attrs FROM r_blocks WHERE len(attrs) = 1
),
r_sets AS (SELECT run, iteration, unnest(attrs) AS attr, block FROM r_picks),
kept AS (
  SELECT run, attr FROM r_sets GROUP BY run, attr HAVING count(*) = {iterations}
)"""
    if layout_sql is not None:
        start = text.index("r_grid AS (")
        end = text.index("r_subsets AS (")
        text = text[:start] + f"r_blocks AS ({layout_sql}),\n" + text[end:]
    if prefix != "r":
        text = re.sub(r"\br_", f"{prefix}_", text)
        text = re.sub(r"\bkept\b", f"{prefix}_kept", text)
        text = re.sub(r"\bb_sel\b", f"{prefix}_b_sel", text)
    return text


def _bins_over_all_rows() -> str:
    return "b_sel AS (SELECT * FROM r_bins)"


def _reduction_sql(rows_sql: str, cands_sql: str, block_size: int, iterations: int, runs: list[int], tail: str) -> str:
    ctes = reduction_ctes(rows_sql, cands_sql, block_size, iterations, BUCKETS, SEED, runs)
    ctes = ctes.replace("r_cands AS (", _bins_over_all_rows() + ",\nr_cands AS (", 1)
    return "WITH" + ctes + "\n" + tail


_VALID_ROWS = f"""SELECT obs_id, label, features FROM observations
  WHERE label IS NOT NULL AND isfinite(label) AND features IS NOT NULL AND len(features) = {N}
    AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))"""

_FILE_CANDS = f"""
  WITH firsts AS (SELECT file_id, arg_min(text, line_no) AS text FROM candidate_files GROUP BY file_id),
  tokens AS (SELECT file_id, trim(unnest(string_split(regexp_replace(text, '\\r$', ''), ',')), ' ') AS token
             FROM firsts)
  SELECT TRY_CAST(token AS INTEGER) AS attr FROM tokens
  WHERE file_id = {CANDIDATE_FILE} AND token <> '' AND regexp_full_match(token, '[+-]?[0-9]+')
    AND TRY_CAST(token AS INTEGER) BETWEEN 0 AND 63"""

_EMBEDDING_ROWS = """SELECT vec_id AS obs_id, label::DOUBLE AS label, embedding::DOUBLE[] AS features
  FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 64
    AND list_bool_and(list_transform(embedding::DOUBLE[], lambda x: coalesce(isfinite(x), false)))"""

EMBEDDING_FLAGSHIP_SQL = _reduction_sql(
    _EMBEDDING_ROWS, "SELECT unnest(range(64))::INT AS attr", 4, 3, [0], "SELECT attr FROM kept"
)

INTERSECT_REDUCTS_SQL = _reduction_sql(
    _VALID_ROWS, _FILE_CANDS, BLOCK_SIZE, ITERATIONS, [0], "SELECT attr FROM kept"
)

REDUCE_ATTRIBUTES_JOB_SQL = INTERSECT_REDUCTS_SQL

REPEAT_REDUCTION_JOB_SQL = _reduction_sql(
    _VALID_ROWS, _FILE_CANDS, BLOCK_SIZE, ITERATIONS, list(range(RUNS)), "SELECT run, attr FROM kept"
)

WRITE_REDUCT_SQL = _reduction_sql(
    _VALID_ROWS,
    _FILE_CANDS,
    BLOCK_SIZE,
    ITERATIONS,
    list(range(RUNS)),
    "SELECT run, attr, row_number() OVER (PARTITION BY run ORDER BY attr)::INT AS line_no FROM kept",
)

REDUCT_FREQUENCY_SQL = _reduction_sql(
    _VALID_ROWS,
    _FILE_CANDS,
    BLOCK_SIZE,
    ITERATIONS,
    list(range(RUNS)),
    f"""SELECT c.attr, count(k.run)::INT AS runs_selected, count(k.run) / {RUNS}::DOUBLE AS share
FROM r_cands c LEFT JOIN kept k USING (attr) GROUP BY c.attr""",
)

ITERATION_ATTRITION_SQL = _reduction_sql(
    _VALID_ROWS,
    _FILE_CANDS,
    BLOCK_SIZE,
    ITERATIONS,
    [0],
    f"""SELECT k::INT AS k,
       coalesce((SELECT list(attr ORDER BY attr) FROM (
          SELECT attr FROM r_sets WHERE iteration < k GROUP BY attr HAVING count(*) = k)), []::INT[]) AS attrs,
       len(coalesce((SELECT list(attr) FROM (
          SELECT attr FROM r_sets WHERE iteration < k GROUP BY attr HAVING count(*) = k)), []::INT[]))::INT AS size
FROM (SELECT unnest(range(1, {ITERATIONS + 1})) AS k)""",
)

REDUCE_FROM_CSV_JOB_SQL = (
    "WITH"
    + _LINE_FIELDS
    + ","
    + reduction_ctes(
        """SELECT line_id AS obs_id, TRY_CAST(toks[1] AS DOUBLE) AS label,
       list_transform(toks[2:], lambda t: TRY_CAST(t AS DOUBLE)) AS features
    FROM status WHERE st = 'good'""",
        _FILE_CANDS,
        BLOCK_SIZE,
        ITERATIONS,
        BUCKETS,
        SEED,
        [0],
    ).replace("r_cands AS (", _bins_over_all_rows() + ",\nr_cands AS (", 1)
    + "\nSELECT attr FROM kept"
)


def _layout_blocks_sql() -> str:
    rows = ", ".join(f"(0, 0, {b}, {_list(attrs)})" for b, attrs in enumerate(LAYOUT))
    return f"SELECT * FROM (VALUES {rows}) AS t(run, iteration, block, attrs)"


_LAYOUT_CTES = reduction_ctes(
    _VALID_ROWS, "SELECT 0 AS attr", 1, 1, BUCKETS, SEED, [0], layout_sql=_layout_blocks_sql()
).replace("r_cands AS (", _bins_over_all_rows() + ",\nr_cands AS (", 1)

PICK_REDUCTS_SQL = "WITH" + _LAYOUT_CTES + "\nSELECT block, list_sort(attrs) AS attrs FROM r_picks"

UNION_REDUCTS_SQL = "WITH" + _LAYOUT_CTES + "\nSELECT attr, block FROM r_sets"


def _sweep_sql() -> str:
    parts = []
    tails = []
    for z, size in enumerate(BLOCK_SIZES):
        ctes = reduction_ctes(
            _VALID_ROWS, _FILE_CANDS, size, ITERATIONS, BUCKETS, SEED, [z], layout_run="0", prefix=f"s{z}"
        )
        if z == 0:
            ctes = ctes.replace("s0_cands AS (", "s0_b_sel AS (SELECT * FROM s0_bins),\ns0_cands AS (", 1)
        else:
            ctes = ctes.replace(f"s{z}_cands AS (", f"s{z}_b_sel AS (SELECT * FROM s{z}_bins),\ns{z}_cands AS (", 1)
        parts.append(ctes)
        tails.append(
            f"""SELECT {size} AS block_size, coalesce((SELECT list(attr ORDER BY attr) FROM s{z}_kept), []::INT[]) AS attrs,
       (SELECT count(*) FROM s{z}_kept)::INT AS size,
       coalesce((SELECT sum(n) FILTER (WHERE labels = 1) FROM (
          SELECT list_transform((SELECT list(attr ORDER BY attr) FROM s{z}_kept), lambda a: r.cm[a]) AS key,
                 count(*) AS n, count(DISTINCT r.label) AS labels
          FROM s{z}_rowcodes r GROUP BY key)), 0)::BIGINT AS dependency"""
        )
    return "WITH" + ",".join(parts) + "\n" + "\nUNION ALL\n".join(tails)


BLOCK_SIZE_SWEEP_SQL = _sweep_sql()


# ------------------------------------------------------- similarity groups


def _sweep_ctes(edges_sql: str, spaces_sql: str) -> str:
    """The greedy sweep itself: visit ids ascending, carrying the claimed ids.

    ``edges_sql`` yields ``space_id, i, j`` (i < j, cosine already at or
    above the threshold); ``spaces_sql`` yields ``space_id, n_attrs``.
    Ends in ``groups(space_id, attr, leader)``.
    """
    return f"""
g_edges AS ({edges_sql}),
g_spaces AS ({spaces_sql}),
g_nbrs AS (
  SELECT space_id, v, list(u ORDER BY u) AS nb FROM (
    SELECT space_id, i AS v, j AS u FROM g_edges UNION SELECT space_id, j AS v, i AS u FROM g_edges
  ) GROUP BY space_id, v
),
g_sweep(space_id, n_attrs, v, claimed, grp) AS (
  SELECT space_id, n_attrs, -1, []::INT[], []::INT[] FROM g_spaces
  UNION ALL
  SELECT s.space_id, s.n_attrs, s.v + 1,
    CASE WHEN list_contains(s.claimed, s.v + 1) THEN s.claimed
         WHEN len(list_filter(coalesce(n.nb, []::INT[]), lambda u: NOT list_contains(s.claimed, u))) = 0 THEN s.claimed
         ELSE list_concat(s.claimed, list_prepend((s.v + 1)::INT,
              list_filter(coalesce(n.nb, []::INT[]), lambda u: NOT list_contains(s.claimed, u))))
    END,
    CASE WHEN list_contains(s.claimed, s.v + 1) THEN []::INT[]
         WHEN len(list_filter(coalesce(n.nb, []::INT[]), lambda u: NOT list_contains(s.claimed, u))) = 0 THEN []::INT[]
         ELSE list_prepend((s.v + 1)::INT,
              list_filter(coalesce(n.nb, []::INT[]), lambda u: NOT list_contains(s.claimed, u)))
    END
  FROM g_sweep s LEFT JOIN g_nbrs n ON n.space_id = s.space_id AND n.v = s.v + 1
  WHERE s.v + 1 < s.n_attrs
),
groups AS (
  SELECT space_id, unnest(grp) AS attr, v AS leader FROM g_sweep WHERE len(grp) > 0
)"""


_SPACE_EDGES = f"""
  SELECT space_id, i, j FROM ({SIMILARITY_EDGES_SQL.strip()}) WHERE cosine >= {COSINE_THRESHOLD}"""

_SPACE_SWEEP = _sweep_ctes(_SPACE_EDGES, "SELECT space_id, n_attrs FROM feature_spaces")

SIMILARITY_GROUPS_SQL = "WITH RECURSIVE" + _SPACE_SWEEP + "\nSELECT space_id, attr::INT AS attr, leader::INT AS leader FROM groups"

SPACE_GROUP_SUMMARY_SQL = (
    "WITH RECURSIVE"
    + _SPACE_SWEEP
    + """,
sizes AS (SELECT space_id, leader, count(*) AS size FROM groups GROUP BY space_id, leader),
per_space AS (
  SELECT space_id, count(*) AS n_groups, sum(size) AS grouped, max(size) AS largest FROM sizes GROUP BY space_id
)
SELECT f.space_id, f.n_attrs, coalesce(p.n_groups, 0)::INT AS groups, coalesce(p.grouped, 0)::INT AS grouped,
       coalesce(p.largest, 0)::INT AS largest,
       (f.n_attrs - coalesce(p.grouped, 0) + coalesce(p.n_groups, 0))::INT AS candidates
FROM feature_spaces f LEFT JOIN per_space p USING (space_id)"""
)

CROSS_GROUP_EDGES_SQL = (
    "WITH RECURSIVE"
    + _SPACE_SWEEP
    + f""",
strong AS (SELECT * FROM ({SIMILARITY_EDGES_SQL.strip()}) WHERE cosine >= {COSINE_THRESHOLD})
SELECT e.space_id, e.i, e.j, e.cosine, coalesce(gi.leader, e.i)::INT AS leader_i, coalesce(gj.leader, e.j)::INT AS leader_j
FROM strong e
LEFT JOIN groups gi ON gi.space_id = e.space_id AND gi.attr = e.i
LEFT JOIN groups gj ON gj.space_id = e.space_id AND gj.attr = e.j
WHERE coalesce(gi.leader, e.i) <> coalesce(gj.leader, e.j)"""
)

SELECT_CANDIDATES_JOB_SQL = (
    "WITH RECURSIVE"
    + _SPACE_SWEEP
    + f""",
universe AS (SELECT space_id, unnest(range(n_attrs))::INT AS attr FROM feature_spaces),
reps AS (
  SELECT space_id, arg_min(attr, md5(concat_ws(':', 'rep', {SEED}, space_id, attr))) AS attr
  FROM groups GROUP BY space_id, leader
)
SELECT u.space_id, u.attr FROM universe u
WHERE NOT EXISTS (SELECT 1 FROM groups g WHERE g.space_id = u.space_id AND g.attr = u.attr)
UNION ALL
SELECT space_id, attr::INT FROM reps"""
)

_OBS_COSINE_EDGES = f"""
  WITH v AS ({_VALID_ROWS}),
  cells AS (SELECT obs_id, unnest(range(64))::INT AS a, unnest(features) AS x FROM v),
  dots AS (
    SELECT c1.a AS i, c2.a AS j, sum(c1.x * c2.x) AS dot
    FROM cells c1 JOIN cells c2 ON c1.obs_id = c2.obs_id AND c1.a <= c2.a GROUP BY c1.a, c2.a
  ),
  norms AS (SELECT i AS a, sqrt(dot) AS norm FROM dots WHERE i = j AND dot > 0)
  SELECT 0 AS space_id, d.i, d.j FROM dots d JOIN norms ni ON ni.a = d.i JOIN norms nj ON nj.a = d.j
  WHERE d.i < d.j AND d.dot / (ni.norm * nj.norm) >= {COSINE_THRESHOLD}"""

SELECT_CANDIDATES_SQL = (
    "WITH RECURSIVE"
    + _sweep_ctes(_OBS_COSINE_EDGES, "SELECT 0 AS space_id, 64 AS n_attrs")
    + f""",
reps AS (
  SELECT arg_min(attr, md5(concat_ws(':', 'rep', {SEED}, attr))) AS attr FROM groups GROUP BY leader
)
SELECT a AS attr FROM (SELECT unnest(range(64))::INT AS a)
WHERE a NOT IN (SELECT attr FROM groups)
UNION ALL
SELECT attr::INT FROM reps"""
)



def _select_candidates_body() -> str:
    return (
        _sweep_ctes(_OBS_COSINE_EDGES, "SELECT 0 AS space_id, 64 AS n_attrs")
        + f""",
reps AS (
  SELECT arg_min(attr, md5(concat_ws(':', 'rep', {SEED}, attr))) AS attr FROM groups GROUP BY leader
),
chosen AS (
  SELECT a AS attr FROM (SELECT unnest(range(64))::INT AS a) WHERE a NOT IN (SELECT attr FROM groups)
  UNION ALL SELECT attr::INT FROM reps
)"""
    )


SELECT_AND_REDUCE_JOB_SQL = (
    "WITH RECURSIVE"
    + _select_candidates_body()
    + ","
    + reduction_ctes(_VALID_ROWS, "SELECT attr FROM chosen", BLOCK_SIZE, ITERATIONS, BUCKETS, SEED, [0]).replace(
        "r_cands AS (", _bins_over_all_rows() + ",\nr_cands AS (", 1
    )
    + "\nSELECT attr FROM kept"
)

REDUCT_DEPENDENCY_GAP_SQL = _reduction_sql(
    _VALID_ROWS,
    _FILE_CANDS,
    BLOCK_SIZE,
    ITERATIONS,
    [0],
    """, deps AS (
  SELECT 'candidates' AS tag, list_transform((SELECT list(attr ORDER BY attr) FROM r_cands), lambda a: r.cm[a]) AS key,
         count(*) AS n, count(DISTINCT r.label) AS labels FROM r_rowcodes r GROUP BY key
  UNION ALL
  SELECT 'chosen', list_transform((SELECT list(attr ORDER BY attr) FROM kept), lambda a: r.cm[a]),
         count(*), count(DISTINCT r.label) FROM r_rowcodes r GROUP BY 2
)
SELECT c.d AS candidates_dependency, p.d AS chosen_dependency, c.d - p.d AS gap, (SELECT count(*) FROM r_rows) AS rows
FROM (SELECT coalesce(sum(n) FILTER (WHERE labels = 1), 0)::BIGINT AS d FROM deps WHERE tag = 'candidates') c,
     (SELECT coalesce(sum(n) FILTER (WHERE labels = 1), 0)::BIGINT AS d FROM deps WHERE tag = 'chosen') p""",
)



REDUCE_PER_SOURCE_SQL = f"""
WITH r_rows AS (
  SELECT obs_id, source_id AS grp, label, features FROM observations
  WHERE label IS NOT NULL AND isfinite(label) AND features IS NOT NULL AND len(features) = {N}
    AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))
),
r_cands AS (SELECT DISTINCT attr FROM ({_FILE_CANDS})),
r_cells AS (
  SELECT r.obs_id, r.grp, c.attr, r.features[c.attr + 1] AS v FROM r_rows r, r_cands c
),
r_bins AS (
  SELECT grp, attr, min(v) AS lo, (max(v) - min(v)) / {BUCKETS}::DOUBLE AS w FROM r_cells GROUP BY grp, attr
),
r_below AS (
  SELECT c.obs_id, c.grp, c.attr, b.lo, b.w,
         len(list_filter(range({BUCKETS}), lambda k: b.lo + b.w * k < c.v))::INT AS below
  FROM r_cells c JOIN r_bins b USING (grp, attr)
),
r_codes AS (
  SELECT obs_id, grp, attr,
         CASE WHEN below = {BUCKETS} THEN {BUCKETS}
              ELSE len(list_filter(range({BUCKETS}), lambda k: lo + w * k <= lo + w * below))::INT - 1
         END AS code
  FROM r_below
),
r_rowcodes AS (
  SELECT r.obs_id, r.grp, r.label + 0.0::DOUBLE AS label, map(list(c.attr), list(c.code)) AS cm
  FROM r_rows r JOIN r_codes c USING (obs_id, grp) GROUP BY r.obs_id, r.grp, r.label
),
r_grid AS (SELECT 0 AS run, unnest(range({ITERATIONS}))::INT AS iteration),
r_order AS (
  SELECT g.run, g.iteration, c.attr,
         row_number() OVER (PARTITION BY g.run, g.iteration
           ORDER BY md5(concat_ws(':', 'block', {SEED}, g.run, g.iteration, c.attr))) - 1 AS r
  FROM r_grid g, r_cands c
),
r_blocks AS (
  SELECT run, iteration, (r // {BLOCK_SIZE})::INT AS block, list(attr ORDER BY r) AS attrs
  FROM r_order GROUP BY run, iteration, r // {BLOCK_SIZE}
),
r_subsets AS (
  SELECT run, iteration, block, m AS mask,
         list_sort(list_filter(attrs, lambda x, i: (m >> (i - 1)) & 1 = 1)) AS sub
  FROM (SELECT *, unnest(range(1, (1 << len(attrs)) - 1)) AS m FROM r_blocks WHERE len(attrs) >= 2)
),
r_classes AS (
  SELECT r.grp, s.run, s.iteration, s.block, s.mask, list_transform(s.sub, lambda a: r.cm[a]) AS key,
         count(*) AS n, count(DISTINCT r.label) AS labels
  FROM r_subsets s, r_rowcodes r
  GROUP BY r.grp, s.run, s.iteration, s.block, s.mask, key
),
r_scores AS (
  SELECT grp, run, iteration, block, mask, sub, len(sub) AS size,
         coalesce(sum(n) FILTER (WHERE labels = 1), 0) AS dependency
  FROM r_classes JOIN r_subsets USING (run, iteration, block, mask)
  GROUP BY grp, run, iteration, block, mask, sub
),
r_best AS (
  SELECT * FROM r_scores
  QUALIFY rank() OVER (PARTITION BY grp, run, iteration, block ORDER BY dependency DESC, size ASC) = 1
),
r_picks AS (
  SELECT grp, run, iteration, block,
         arg_min(sub, md5(concat_ws(':', 'pick', {SEED}, grp, run, iteration, block, mask))) AS attrs
  FROM r_best GROUP BY grp, run, iteration, block
  UNION ALL
  SELECT g.grp, b.run, b.iteration, b.block, b.attrs
  FROM (SELECT DISTINCT grp FROM r_rows) g, r_blocks b WHERE len(b.attrs) = 1
),
r_sets AS (SELECT grp, run, iteration, unnest(attrs) AS attr FROM r_picks)
SELECT grp AS source_id, attr FROM r_sets GROUP BY grp, run, attr HAVING count(*) = {ITERATIONS}"""


def oracle_queries() -> dict[str, str]:
    """Report name -> SQL text."""
    return {
        "decision_table": DECISION_TABLE_SQL,
        "project_attributes": PROJECT_ATTRIBUTES_SQL,
        "attribute_ranges": ATTRIBUTE_RANGES_SQL,
        "constant_attributes": CONSTANT_ATTRIBUTES_SQL,
        "fit_bins": FIT_BINS_SQL,
        "bin_intervals": BIN_INTERVALS_SQL,
        "discretize": DISCRETIZE_SQL,
        "bin_occupancy": BIN_OCCUPANCY_SQL,
        "equivalence_classes": EQUIVALENCE_CLASSES_SQL,
        "dependency": DEPENDENCY_SQL,
        "positive_region": POSITIVE_REGION_SQL,
        "boundary_region": BOUNDARY_REGION_SQL,
        "decision_rules": DECISION_RULES_SQL,
        "dependency_per_source": DEPENDENCY_PER_SOURCE_SQL,
        "single_attribute_dependency": SINGLE_ATTRIBUTE_DEPENDENCY_SQL,
        "duplicate_decision_rows": DUPLICATE_DECISION_ROWS_SQL,
        "bucket_sweep": BUCKET_SWEEP_SQL,
        "score_subsets": SCORE_SUBSETS_SQL,
        "minimal_reducts": MINIMAL_REDUCTS_SQL,
        "exhaustive_reducts": EXHAUSTIVE_REDUCTS_SQL,
        "lineitem_returnflag_scores": LINEITEM_RETURNFLAG_SCORES_SQL,
        "rule_classifier_holdout": RULE_CLASSIFIER_HOLDOUT_SQL,
        "quarantine_decision_lines": QUARANTINE_DECISION_LINES_SQL,
        "load_decision_csv_job": LOAD_DECISION_CSV_JOB_SQL,
        "read_decision_csv": READ_DECISION_CSV_SQL,
        "decision_lines_profile": DECISION_LINES_PROFILE_SQL,
        "read_candidates": READ_CANDIDATES_SQL,
        "enumerate_subsets": ENUMERATE_SUBSETS_SQL,
        "assign_blocks": ASSIGN_BLOCKS_SQL,
        "project_blocks": PROJECT_BLOCKS_SQL,
        "block_reducts": BLOCK_REDUCTS_SQL,
        "launch_from_args": LAUNCH_FROM_ARGS_SQL,
        "pending_runs": PENDING_RUNS_SQL,
        "similarity_edges": SIMILARITY_EDGES_SQL,
        "stream_attribute_ranges": STREAM_ATTRIBUTE_RANGES_SQL,
        "stream_class_counts": STREAM_CLASS_COUNTS_SQL,
        "stream_coded_sink": STREAM_CODED_SINK_SQL,
        "stream_validation_counts": STREAM_VALIDATION_COUNTS_SQL,
        "stream_daily_dependency": STREAM_DAILY_DEPENDENCY_SQL,
        "stream_conflict_onset": STREAM_CONFLICT_ONSET_SQL,
        "core_attributes": CORE_ATTRIBUTES_SQL,
        "embedding_flagship": EMBEDDING_FLAGSHIP_SQL,
        "intersect_reducts": INTERSECT_REDUCTS_SQL,
        "reduce_attributes_job": REDUCE_ATTRIBUTES_JOB_SQL,
        "repeat_reduction_job": REPEAT_REDUCTION_JOB_SQL,
        "write_reduct": WRITE_REDUCT_SQL,
        "reduct_frequency": REDUCT_FREQUENCY_SQL,
        "iteration_attrition": ITERATION_ATTRITION_SQL,
        "reduce_from_csv_job": REDUCE_FROM_CSV_JOB_SQL,
        "pick_reducts": PICK_REDUCTS_SQL,
        "union_reducts": UNION_REDUCTS_SQL,
        "block_size_sweep": BLOCK_SIZE_SWEEP_SQL,
        "similarity_groups": SIMILARITY_GROUPS_SQL,
        "space_group_summary": SPACE_GROUP_SUMMARY_SQL,
        "cross_group_edges": CROSS_GROUP_EDGES_SQL,
        "select_candidates_job": SELECT_CANDIDATES_JOB_SQL,
        "select_candidates": SELECT_CANDIDATES_SQL,
        "select_and_reduce_job": SELECT_AND_REDUCE_JOB_SQL,
        "reduct_dependency_gap": REDUCT_DEPENDENCY_GAP_SQL,
        "reduce_per_source": REDUCE_PER_SOURCE_SQL,
    }
