"""Ingest of landed review CSV files into the raw review table.

The stored table is partitioned by ingest run. A run writes its parsed rows
and its quarantine first and its per-file report last; the report is the
commit record. Readers only see rows of committed runs, and a new run only
parses files that no committed run has reported, so re-running over files
already ingested adds nothing and a run that died half way is simply redone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.context import dataset_root, path_exists
from reviewlens.sources import review_files
from reviewlens.sources.tables import REVIEW_TEXT_COLUMNS, read_table


# Tables of the ingest, read with declared columns: a run without rows leaves no file to infer them from.
STORED = {
    "reviews": ", ".join(f"{c} string" for c in REVIEW_TEXT_COLUMNS) + ", ingest_id string",
    "quarantine": "file_name string, first_line bigint, field_count int, reason string, ingest_id string",
}


def _committed(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    if not path_exists(spark, f"{root}/report"):
        return None
    runs = spark.read.parquet(f"{root}/report").select("ingest_id").distinct()
    if not path_exists(spark, f"{root}/{name}"):
        return None
    return spark.read.schema(STORED[name]).parquet(f"{root}/{name}").join(runs, "ingest_id", "left_semi")


def ingest_lines(spark: SparkSession, lines: DataFrame, root: str) -> str | None:
    """Parse the not yet ingested files of ``lines`` into the tables under ``root``.

    Returns the new run id, or None when every file was already ingested.
    """
    if path_exists(spark, f"{root}/report"):
        done = spark.read.parquet(f"{root}/report").select("file_name").distinct()
        lines = lines.join(done, "file_name", "left_anti")
    if lines.limit(1).count() == 0:
        return None
    run = uuid.uuid4().hex
    records = review_files.parse_records(lines).persist()
    tag = F.lit(run).alias("ingest_id")
    review_files.well_formed(records).select("*", tag).write.mode("append").partitionBy("ingest_id").parquet(f"{root}/reviews")
    review_files.malformed(records).select("*", tag).write.mode("append").partitionBy("ingest_id").parquet(f"{root}/quarantine")
    review_files.file_report(records, lines.select("file_name").distinct()).select("*", tag).write.mode("append").parquet(f"{root}/report")
    records.unpersist()
    return run


def _ingest(spark: SparkSession, tables_dir: str) -> str:
    root = f"{dataset_root(spark, tables_dir)}/ingest"
    ingest_lines(spark, read_table(spark, tables_dir, "review_csv"), root)
    return root


def ingest_review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed records of every ingested file, as the raw review table."""
    root = _ingest(spark, tables_dir)
    rows = _committed(spark, root, "reviews")
    if rows is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in REVIEW_TEXT_COLUMNS))
    return rows.select(*REVIEW_TEXT_COLUMNS)


def malformed_review_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records: file, first line and field count."""
    root = _ingest(spark, tables_dir)
    rows = _committed(spark, root, "quarantine")
    if rows is None:
        return spark.createDataFrame([], "file_name string, first_line bigint, field_count int")
    return rows.select("file_name", "first_line", "field_count")


def ingest_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingested file: records read, kept and quarantined, as committed by the ingest runs."""
    root = _ingest(spark, tables_dir)
    if not path_exists(spark, f"{root}/report"):
        return spark.createDataFrame(
            [], "file_name string, records_read bigint, records_kept bigint, records_quarantined bigint"
        )
    return spark.read.parquet(f"{root}/report").select("file_name", "records_read", "records_kept", "records_quarantined")
