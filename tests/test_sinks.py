"""CSV exports keep every value exactly: spaces, quotes, commas and line breaks."""

from __future__ import annotations

from reviewlens.sources.sinks import CSV_QUOTED, read_csv_quoted, write_csv_quoted, write_csv_single

ROWS = [
    ("a", " leading and trailing ", 'say "hi"'),
    ("b", " ", "line one\nline two\n"),
    ("c", "", "comma, inside"),
    ("d", None, "  "),
]
SCHEMA = "k string, x string, y string"


def test_quoted_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_csv_quoted(df, scratch_dir + "/many")
    back = read_csv_quoted(spark, scratch_dir + "/many", SCHEMA).collect()
    # A quoted empty field reads back as an empty string; NULL is written as an empty quoted field too.
    expected = sorted((k, x if x is not None else "", y) for k, x, y in ROWS)
    assert sorted((r.k, r.x if r.x is not None else "", r.y) for r in back) == expected


def test_single_csv_is_one_file(spark, scratch_dir):
    import glob

    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    write_csv_single(df, scratch_dir + "/one")
    assert len(glob.glob(scratch_dir + "/one/*.csv")) == 1
    with open(glob.glob(scratch_dir + "/one/*.csv")[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == '"k","x","y"'


def test_single_csv_is_written_by_many_tasks(spark, scratch_dir):
    """The file has the bytes that Spark's own writer gives, in any order, and no task takes all rows."""
    import glob

    df = spark.createDataFrame([(f"{k}{i}", x, y) for i in range(50) for k, x, y in ROWS], 'k string, `the "x"` string, y string').repartition(7)
    spark.sparkContext.setJobGroup("single csv", "export")
    write_csv_single(df, scratch_dir + "/parts")
    tracker = spark.sparkContext.statusTracker()
    last = tracker.getJobInfo(max(tracker.getJobIdsForGroup("single csv")))
    assert tracker.getStageInfo(max(last.stageIds)).numTasks == 7
    df.coalesce(1).write.options(**CSV_QUOTED).csv(scratch_dir + "/plain")
    one, plain = (open(glob.glob(f"{scratch_dir}/{name}/*.csv")[0], "rb").read() for name in ("parts", "plain"))
    assert sorted(one.split(b"\n")) == sorted(plain.split(b"\n")) and one.split(b"\n")[0] == plain.split(b"\n")[0]
    write_csv_single(df.limit(0), scratch_dir + "/empty")
    assert open(glob.glob(scratch_dir + "/empty/*.csv")[0], "rb").read() == plain.split(b"\n")[0] + b"\n"
