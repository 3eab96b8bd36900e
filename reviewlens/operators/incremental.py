"""Daily upserts into a stored interactions table.

The stored table keeps, per (user_id, item_id), the sum and count of the
numeric ratings seen so far, which is what makes an average mergeable. It is
log-structured:

* ``deltas/day=YYYY-MM-DD`` holds one landing day's partial sums. Merging a
  day writes only that day's rows, so a daily upsert costs the size of the day,
  not of the whole table. All pending days are written by one job, one
  partition per day, with dynamic partition overwrite: only the pending days'
  partitions, which do not exist yet, are written, and they are moved into
  place at job commit, so a failed run leaves no half-merged day behind.
* ``base/upto=YYYY-MM-DD`` is a compaction: the base before it plus every
  delta up to that day, re-aggregated by key. It is rebuilt once more than
  ``compact_after`` deltas have piled up.

The current table is the newest base plus the later deltas, re-aggregated by
key. Rows can still land on the newest merged day, so no base holds that day yet:
each run counts its rows again and, if there are more, appends what is missing as
further partial sums. A day that shows up before the newest base is merged too, and
a new base is then built from all deltas. A stopped run resumes where it ended.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.context import ensure_checkpoint_dir, list_children, path_exists
from reviewlens.functions.scores import parse_decimal

STATE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("rating_sum", T.DoubleType()),
        T.StructField("rating_count", T.LongType()),
    ]
)
COMPACT_AFTER = 30


def _days_in(spark: SparkSession, folder: str, prefix: str) -> list[dt.date]:
    out = []
    for name in list_children(spark, folder):
        if name.startswith(prefix):
            out.append(dt.date.fromisoformat(name.split("=", 1)[1][:10]))
    return sorted(out)


def _latest_base(spark: SparkSession, table_dir: str) -> tuple[dt.date, str] | None:
    """(day, folder) of the newest committed compaction."""
    found = []
    for name in list_children(spark, f"{table_dir}/base"):
        if name.startswith("upto=") and path_exists(spark, f"{table_dir}/base/{name}/_SUCCESS"):
            found.append((dt.date.fromisoformat(name.split("=", 1)[1][:10]), f"{table_dir}/base/{name}"))
    return max(found) if found else None


def merged_days(spark: SparkSession, table_dir: str) -> tuple[dt.date | None, list[dt.date]]:
    """(newest base day, committed delta days after it)."""
    latest = _latest_base(spark, table_dir)
    base = latest[0] if latest else None
    # Dynamic partition overwrite moves each day folder into place at job commit,
    # so a day folder that exists is a committed day.
    deltas = _days_in(spark, f"{table_dir}/deltas", "day=")
    if base is not None:
        deltas = [d for d in deltas if d > base]
    return base, deltas


def day_partials(reviews: DataFrame, day_col: str = "landed_at") -> DataFrame:
    """Per (landing day, user, item): sum and count of the numeric ratings."""
    usable = reviews.select(
        F.to_date(F.col(day_col)).alias("day"), "user_id", "item_id", parse_decimal("score_raw").alias("rating")
    ).where(F.col("user_id").isNotNull() & F.col("rating").isNotNull() & F.col("day").isNotNull())
    return usable.groupBy("day", "user_id", "item_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count")
    )


def _aggregate(state: DataFrame) -> DataFrame:
    return state.groupBy("user_id", "item_id").agg(
        F.sum("rating_sum").alias("rating_sum"), F.sum("rating_count").cast("bigint").alias("rating_count")
    )


def read_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current (user_id, item_id, rating_sum, rating_count): base plus later deltas."""
    base, deltas = merged_days(spark, table_dir)
    parts = []
    if base is not None:
        parts.append(spark.read.schema(STATE_SCHEMA).parquet(_latest_base(spark, table_dir)[1]))
    if deltas:
        delta_df = spark.read.parquet(f"{table_dir}/deltas")
        if base is not None:
            delta_df = delta_df.where(F.col("day") > F.lit(base))
        parts.append(delta_df.select(*STATE_SCHEMA.fieldNames()))
    if not parts:
        return spark.createDataFrame([], STATE_SCHEMA)
    state = parts[0]
    for p in parts[1:]:
        state = state.unionByName(p)
    return _aggregate(state) if (base is None or deltas) else state


def _missing(day: DataFrame, stored: DataFrame) -> DataFrame:
    """Partial sums that ``stored`` lacks to equal those of ``day``."""
    known = stored.groupBy("day", "user_id", "item_id").agg(
        (-F.sum("rating_sum")).alias("rating_sum"), (-F.sum("rating_count")).alias("rating_count")
    )
    return (
        day.unionByName(known)
        .groupBy("day", "user_id", "item_id")
        .agg(F.sum("rating_sum").alias("rating_sum"), F.sum("rating_count").alias("rating_count"))
        .where(F.col("rating_count") != 0)
    )


def merge_landing_days(
    reviews: DataFrame,
    table_dir: str,
    day_col: str = "landed_at",
    compact_after: int = COMPACT_AFTER,
) -> list[dt.date]:
    """Merge all landing days (dates of ``day_col``) that are new or have grown since; returns these days.

    Only the newest merged day can grow.
    """
    spark = reviews.sparkSession
    ensure_checkpoint_dir(spark)
    base, _ = merged_days(spark, table_dir)
    done = _days_in(spark, f"{table_dir}/deltas", "day=")
    days = [r[0] for r in reviews.select(F.to_date(F.col(day_col)).alias("d")).distinct().collect() if r[0] is not None]
    pending = sorted(set(days) - set(done))
    grown = []
    if done:
        newest = done[-1]
        stored = spark.read.parquet(f"{table_dir}/deltas").where(F.col("day") == F.lit(newest))
        # Checkpointed, as the rows are added to the folder they are compared with.
        missing = _missing(day_partials(_landed(reviews, day_col, newest, newest), day_col), stored).checkpoint()
        if not missing.isEmpty():
            missing.write.mode("append").partitionBy("day").parquet(f"{table_dir}/deltas")
            grown = [newest]
    if pending:
        partials = day_partials(_landed(reviews, day_col, pending[0], pending[-1]), day_col).where(F.col("day").isin(pending))
        (
            partials.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(f"{table_dir}/deltas")
        )
    _, deltas = merged_days(spark, table_dir)
    if base is not None and any(d <= base for d in pending):
        compact(spark, table_dir, rebuild=True)
    elif len(deltas) > compact_after:
        compact(spark, table_dir)
    return sorted(pending + grown)


def _landed(reviews: DataFrame, day_col: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows landed from ``first`` to ``last``.

    The bounds are wall-clock TIMESTAMP_NTZ literals, so the session time zone plays no
    part, and Parquet can skip row groups outside of them.
    """
    end = last + dt.timedelta(days=1)
    return reviews.where(
        (F.col(day_col) >= F.lit(first.isoformat()).cast("timestamp_ntz"))
        & (F.col(day_col) < F.lit(end.isoformat()).cast("timestamp_ntz"))
    )


def compact(spark: SparkSession, table_dir: str, rebuild: bool = False) -> dt.date | None:
    """Fold the newest base and all later deltas but the newest into a new base; with ``rebuild``, all deltas but it."""
    base, later = merged_days(spark, table_dir)
    days = _days_in(spark, f"{table_dir}/deltas", "day=") if rebuild else later
    if len(days) < 2:
        return base
    upto = days[-2]
    state = spark.read.parquet(f"{table_dir}/deltas").where(F.col("day") <= F.lit(upto))
    if base is not None and not rebuild:
        state = state.where(F.col("day") > F.lit(base)).select(*STATE_SCHEMA.fieldNames())
        state = state.unionByName(spark.read.schema(STATE_SCHEMA).parquet(_latest_base(spark, table_dir)[1]))
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    _aggregate(state).write.mode("errorifexists").parquet(f"{table_dir}/base/upto={upto.isoformat()}-{stamp}-{uuid.uuid4().hex[:8]}")
    return upto


def current_interactions(spark: SparkSession, table_dir: str) -> DataFrame:
    """``user_id, item_id, rating, rating_count`` of the current table."""
    state = read_state(spark, table_dir)
    return state.select(
        "user_id",
        "item_id",
        (F.col("rating_sum") / F.col("rating_count")).alias("rating"),
        F.col("rating_count").cast("bigint").alias("rating_count"),
    )
