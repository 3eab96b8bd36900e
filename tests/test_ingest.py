"""Strict parsing of landed CSV lines into review records."""

from __future__ import annotations

import csv
import io

from reviewlens.plans.ingest import ingest_lines

HEADER = "Id,Title,Price,User_id,profileName,review/helpfulness,review/score,review/time,review/summary,review/text"

# Made-up landed files for the test: quoted commas, a record over three lines,
# doubled quotes, an empty line, a record with too few and one with too many
# fields, an empty quoted field, and a quote left open at the end of a file.
FILE_A = [
    HEADER,
    '0000000001,"Title, with comma",,A1,"Ann ""Bo""",1/2,5.0,100,Sum,"Line one',
    "line two,",
    'line three"',
    "",
    '0000000002,Plain,1.5,A2,Cy,0/0,4.0,200,S,""',
    "0000000003,Short,1,A3,Dee,0/0,3.0",
    "0000000004,Too,many,fields,A4,Ed,0/0,3.0,300,S,T",
]
FILE_B = [HEADER, '0000000005,Fine,,A5,Fay,1/1,2.0,400,S,T', '0000000006,Open,,A6,Gus,1/1,2.0,400,S,"never closed', "tail, text"]


def _lines(spark):
    rows = [("a.csv", i + 1, line) for i, line in enumerate(FILE_A)] + [("b.csv", i + 1, line) for i, line in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_ingest_is_idempotent(spark, scratch_dir):
    lines = _lines(spark)
    root = scratch_dir + "/ingest"
    assert ingest_lines(spark, lines, root) is not None
    assert ingest_lines(spark, lines, root) is None
    rows = spark.read.parquet(root + "/reviews").collect()
    assert len(rows) == 4
    bad = spark.read.parquet(root + "/quarantine").collect()
    assert {(r.file_name, r.first_line, r.field_count) for r in bad} == {("a.csv", 7, 7), ("a.csv", 8, 11)}
    report = {r.file_name: r for r in spark.read.parquet(root + "/report").collect()}
    assert report["a.csv"].records_read == report["a.csv"].records_kept + report["a.csv"].records_quarantined == 4
