"""Parsing of CSV export lines, candidate files and job arguments."""

from __future__ import annotations

from roughspark.sources import candidates as cand
from roughspark.sources import csv_lines, launch
from roughspark.sources.observations import decision_table, invalid_rows

GOOD = "3," + ",".join(str(k) for k in range(64))


def lines_df(spark, lines, file_name="f.csv"):
    return spark.createDataFrame(
        [(i, file_name, i + 1, line) for i, line in enumerate(lines)],
        "line_id long, file_name string, line_no int, line string",
    )


def test_line_classification(spark):
    # Made-up export lines covering each way a line can be bad.
    lines = [
        GOOD,
        GOOD + "\r",
        "",
        " \t ",
        "label," + ",".join(f"a{k}" for k in range(64)),
        GOOD + ",",
        "3.0," + ",".join([" 1.5 ", "+2", "-3e2", "4.", ".5"] + ["0"] * 59),
        "3," + ",".join(["NaN"] + ["0"] * 63),
        "3," + ",".join(["1e999"] + ["0"] * 63),
        "3," + ",".join(["0x1F"] + ["0"] * 63),
        "3," + ",".join(["1.2.3"] + ["0"] * 63),
        "3," + ",".join([""] + ["0"] * 63),
        "3,1,2",
    ]
    out = csv_lines.classify_lines(lines_df(spark, lines)).orderBy("line_no").collect()
    status = [(r["status"], r["reason"]) for r in out]
    assert status == [
        ("good", None),
        ("good", None),
        ("blank", None),
        ("blank", None),
        ("bad", "not_a_number"),
        ("bad", "field_count"),
        ("good", None),
        ("bad", "not_a_number"),
        ("bad", "not_finite"),
        ("bad", "not_a_number"),
        ("bad", "not_a_number"),
        ("bad", "not_a_number"),
        ("bad", "field_count"),
    ]
    assert out[6]["label"] == 3.0 and list(out[6]["features"][:5]) == [1.5, 2.0, -300.0, 4.0, 0.5]


def test_a_bad_line_fails_its_whole_file(spark):
    good_file = lines_df(spark, [GOOD, "", GOOD], "good.csv")
    bad_file = lines_df(spark, [GOOD, "3,1,2"], "bad.csv").selectExpr("line_id + 10 as line_id", "file_name", "line_no", "line")
    both = good_file.unionByName(bad_file)
    rows = csv_lines.read_whole_files(both).collect()
    assert {r["file_name"] for r in rows} == {"good.csv"} and len(rows) == 2
    rejected = csv_lines.rejected_files(both).collect()
    assert [(r["file_name"], r["bad_lines"], r["first_reason"]) for r in rejected] == [("bad.csv", 1, "field_count")]
    profile = {r["file_name"]: tuple(r)[1:] for r in csv_lines.lines_profile(both).collect()}
    assert profile == {"good.csv": (3, 1, 2, 0, False), "bad.csv": (2, 0, 1, 1, False)}


def test_candidate_first_line_only(spark):
    rows = [
        (1, 1, "0, 2,3,,3,64,-1,7.0,a12,+5\r"),
        (1, 2, "9,10"),
        (2, 2, "4"),
        (2, 1, ""),
        (3, 1, "x"),
    ]
    files = spark.createDataFrame(rows, "file_id int, line_no int, text string")
    got = sorted(tuple(r) for r in cand.read_candidates(files).collect())
    assert got == [(1, 0), (1, 2), (1, 3), (1, 5)]
    rejected = sorted((r["file_id"], r["token"]) for r in cand.rejected_tokens(files).collect())
    assert rejected == [(1, "-1"), (1, "64"), (1, "7.0"), (1, "a12"), (3, "x")]


def test_launch_arguments(spark):
    rows = [
        (1, ["d", "c", "o", "3", "3", "8", "5"]),
        (2, ["d", "c", "o"]),
        (3, ["d", "c"]),
        (4, ["d", "c", "o", "+2", "", " 4", "2.0", "--verbose"]),
        (5, ["d", "c", "o", "0", "1", "1", "1"]),
        (6, ["d", "c", "o", "99999999999", "-3", "1e2", "007"]),
        (7, []),
    ]
    args = spark.createDataFrame(rows, "request_id int, args array<string>")
    got = {r["request_id"]: tuple(r)[1:] for r in launch.resolve_launch_args(args).collect()}
    assert got[1] == ("d", "c", "o", 3, 3, 8, 5, True)
    assert got[2] == ("d", "c", "o", 1, 10, 10, 5, True)
    assert got[3] == ("d", "c", None, 1, 10, 10, 5, False)
    assert got[4] == ("d", "c", "o", 2, 10, 10, 5, True)
    assert got[5][3] == 0 and got[5][-1] is False
    assert got[6] == ("d", "c", "o", 1, -3, 10, 7, False)
    assert got[7] == (None, None, None, 1, 10, 10, 5, False)
    log = spark.createDataFrame(
        [(1, 0, "finished"), (1, 1, " Finished"), (1, 2, "failed"), (1, 2, "started"), (9, 0, "finished"), (2, 7, "finished")],
        "request_id int, run int, status string",
    )
    pending = sorted(tuple(r) for r in launch.pending_runs(args, log).collect())
    assert pending == [(1, 2), (1, 3), (1, 4)] + [(2, r) for r in range(5)] + [(4, r) for r in range(5)]


def test_observation_validation_reasons(spark):
    good = [float(k) for k in range(64)]
    rows = [
        (1, 1.0, good),
        (2, None, good),
        (3, float("nan"), good),
        (4, 1.0, None),
        (5, 1.0, good[:63]),
        (6, 1.0, good[:63] + [None]),
        (7, 1.0, good[:62] + [float("inf"), None]),
        (8, 1.0, good[:63] + [float("-inf")]),
        (9, float("inf"), good),
    ]
    obs = spark.createDataFrame(rows, "obs_id long, label double, features array<double>")
    assert [r["obs_id"] for r in decision_table(obs).collect()] == [1]
    reasons = {r["obs_id"]: r["reason"] for r in invalid_rows(obs).collect()}
    assert reasons == {
        2: "null_label",
        3: "bad_label",
        4: "null_features",
        5: "wrong_length",
        6: "null_value",
        7: "null_value",
        8: "bad_value",
        9: "bad_label",
    }
