"""Writers for Parquet and CSV outputs.

All writers run in parallel, also :func:`write_csv_single` where the target is a file
system that all machines have mounted. Writers refuse an existing target; jobs
write each run to a new folder (see ``reviewlens.context.run_folder``).
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.context import ensure_checkpoint_dir, mounted_path


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset."""
    df.write.mode("errorifexists").parquet(path)


def write_batches(df: DataFrame, path: str, fmt: str = "parquet", batch_col: str = "batch", **options) -> None:
    """One folder per batch value (``batch=1`` ...), in one parallel write.

    Rows are brought together by batch first, in parts of the session's advisory
    size, so the number of files follows the data and not the number of tasks.
    """
    df.hint("rebalance", batch_col).write.mode("errorifexists").partitionBy(batch_col).options(**options).format(fmt).save(path)


# Spark's CSV writer trims white space around values unless told not to.
CSV_QUOTED = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """Write a new CSV dataset with a header, every field quoted and quotes doubled."""
    df.write.mode("errorifexists").options(**CSV_QUOTED).csv(path)


def write_csv_single(df: DataFrame, path: str) -> None:
    """Export a result as a single CSV file with a header, in a new folder.

    Every task writes its own rows at their place in the file, so none has to take all of
    them. Object stores and HDFS cannot do that; there one task writes the finished rows.
    """
    folder = mounted_path(df.sparkSession, path)
    if folder is None:
        df.repartition(1).write.mode("errorifexists").options(**CSV_QUOTED).csv(path)
        return
    ensure_checkpoint_dir(df.sparkSession)
    # Stored, so that the rows written are those that were measured.
    lines = df.select(F.to_csv(F.struct("*"), CSV_QUOTED).alias("line")).checkpoint()
    sizes = lines.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(F.octet_length("line") + 1).alias("size")).orderBy("part").collect()
    header = (",".join('"' + name.replace('"', '""') + '"' for name in df.columns) + "\n").encode()
    starts = dict(zip((row["part"] for row in sizes), accumulate((row["size"] for row in sizes), initial=len(header))))
    os.makedirs(folder)
    file = f"{folder}/part-00000.csv"
    with open(file, "xb") as out:
        out.write(header)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(file, "r+b") as out:
            out.seek(starts.get(TaskContext.get().partitionId(), 0))
            for batch in batches:
                out.writelines(f"{line}\n".encode() for line in batch.column("line").to_pylist())
        yield from ()

    lines.mapInArrow(write, "line string").write.format("noop").mode("overwrite").save()
    open(f"{folder}/_SUCCESS", "xb").close()


def read_csv_quoted(spark, path: str, schema) -> DataFrame:
    """Read back a dataset written by :func:`write_csv_quoted`."""
    return spark.read.schema(schema).options(**CSV_QUOTED, multiLine="true").csv(path)
