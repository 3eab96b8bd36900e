"""Where jobs write their outputs and checkpoints.

Outputs go under one root folder, chosen in this order:

1. the session setting ``reviewlens.output.dir``;
2. the folder the session names in ``spark.checkpoint.dir`` (or the one set on
   the SparkContext);
3. the session's SQL warehouse folder.

On a cluster each of these is a shared file system path. Each input dataset
(a folder of tables) gets its own sub-folder per library version, so models
trained on one dataset, or by another version, are never served against it.

Every stored output is written to a fresh ``run=<time>-<id>`` folder and found
again as the newest committed run, so no job ever deletes or overwrites what
an earlier run wrote.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reviewlens import __version__

OUTPUT_DIR_KEY = "reviewlens.output.dir"


def _checkpoint_setting(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def output_root(spark: SparkSession) -> str:
    """Root folder for all outputs of this library."""
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _checkpoint_setting(spark)
    if checkpoint:
        return checkpoint.rstrip("/") + "/reviewlens"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/reviewlens"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or (output_root(spark) + "/_checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def dataset_root(spark: SparkSession, tables_dir: str) -> str:
    """Output folder for one input dataset, stable across runs."""
    absolute = tables_dir.rstrip("/")
    if "://" not in absolute:
        absolute = os.path.abspath(absolute)
    digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:10]
    name = re.sub(r"[^A-Za-z0-9_.-]+", "_", os.path.basename(absolute)) or "data"
    return f"{output_root(spark)}/v{__version__}/{name}-{digest}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as programs outside Spark open it, or None when it is on no mounted file system."""
    fs, jpath = _hadoop_path(spark, path)
    uri = fs.makeQualified(jpath).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly remote) file system."""
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty when it is missing."""
    fs, jpath = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def run_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A new, unused folder for one run of one output; earlier runs are never touched."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{dataset_root(spark, tables_dir)}/{name}/run={stamp}-{uuid.uuid4().hex[:8]}"


def input_stamp(spark: SparkSession, tables_dir: str, *tables: str) -> str:
    """Short digest of the files behind some input tables: their names, sizes and times.

    Stored fits and copies carry it in their path, so they are found again only
    while their input is the same. Spark lists the files, in parallel where there are
    many, and reads none of them; the driver gets one row.
    """
    paths = [f"{tables_dir.rstrip('/')}/{table}.parquet" for table in sorted(tables)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    each = F.xxhash64(F.substring_index("path", "/", -2), "length", "modificationTime")
    found = files.agg(F.count("*"), F.sum("length"), F.bit_xor(each)).first()
    return hashlib.sha1(repr((sorted(tables), *found)).encode("utf-8")).hexdigest()[:12]


def latest_committed(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    """The newest ``run=`` child of ``folder`` whose commit ``marker`` exists, if any."""
    runs = [n for n in list_children(spark, folder) if n.startswith("run=")]
    for name in sorted(runs, reverse=True):
        if path_exists(spark, f"{folder}/{name}/{marker}"):
            return f"{folder}/{name}"
    return None
