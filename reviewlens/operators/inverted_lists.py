"""Approximate cosine neighbours with inverted lists (IVF).

Exact all-pairs search costs n^2 dot products. Here MLlib k-means clusters a
bounded sample of the unit vectors; every vector is stored in its
nearest list, and every query probes its ``probes`` nearest lists. The blocked
exact search of ``neighbors.top_k`` then scores a query only against the
members of the probed lists, so the work is roughly n * probes / lists * n. A query
carries the numbers of its lists and is stored once, however many it probes.
Returned similarities are exact cosines of the returned pairs; only recall is
approximate.

Vectors that have no cosine (NULL, empty, NaN or zero) sit in no list. To
keep ``k`` rows per query whenever ``k`` candidates exist, every query also
meets a fixed filler list: the ``k`` smallest ids, whose cosine is computed
exactly like the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators import neighbors

FILLER_ROUTE = -1
#: Beyond this many lists, a block of candidates holds too few members of each to compare at once.
MAX_LISTS = 256
#: Vectors that the list centres are fitted on, about; all of them are stored and searched.
SAMPLE_VECTORS = 65_536
# Share of lists each query probes by default. On the weakly clustered test
# embeddings (2,000 vectors, 45 lists) 30 probes gave a recall of 0.99, 20
# probes 0.92 and 15 probes 0.85; clustered real embeddings need a smaller share.
PROBE_SHARE = 0.5
# Lists each stored vector is written to (multi-assignment raises recall per probe).
SPILL = 1


def _unit_vectors(base: DataFrame, vec_col: str) -> DataFrame:
    """``width, unit`` for every vector that has a direction."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, sizes = neighbors.vector_matrix(batch.column(0))
            norms = np.sqrt((matrix * matrix).sum(axis=1))
            units = [row[:size] / norm for row, size, norm in zip(matrix, sizes, norms) if norm > 0]
            yield pa.RecordBatch.from_arrays([pa.array(sizes[norms > 0]), pa.array(units, pa.list_(pa.float64()))], ["width", "unit"])

    return base.select(vec_col).mapInArrow(run, "width long, unit array<double>")


def approx_top_k(
    vectors: DataFrame,
    *,
    id_col: str,
    vec_col: str,
    k: int = 10,
    lists: int | None = None,
    probes: int | None = None,
    seed: int = 42,
    round_digits: int | None = 9,
    spill: int = SPILL,
) -> DataFrame:
    """``seed_id, rank, <id_col>, similarity`` for every vector against all vectors, approximately.

    Each stored vector sits in its ``spill`` nearest lists and each query
    probes its ``probes`` nearest lists.
    """
    base = vectors.select(id_col, F.col(vec_col).cast("array<double>").alias(vec_col))
    units = _unit_vectors(base, vec_col)
    dims = units.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    n_valid, width = (dims["count"], dims["width"]) if dims else (0, 0)
    if lists is None:
        lists = max(1, min(MAX_LISTS, int(round(math.sqrt(n_valid)))))
    if probes is None:
        probes = max(1, min(lists, int(math.ceil(PROBE_SHARE * lists))))
    centres = np.zeros((0, width))
    if n_valid:
        picked = F.pmod(F.xxhash64("unit"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE_VECTORS / n_valid)
        train = units.where((F.col("width") == width) & picked).select(array_to_vector("unit").alias("features"))
        model = KMeans(k=lists, seed=seed, maxIter=20, featuresCol="features").fit(train)
        centres = np.array(model.clusterCenters())
    routed = _routes(base, id_col, vec_col, centres, max(probes, spill))
    fillers = base.orderBy(F.col(id_col).asc()).limit(k).withColumn("_ivf_route", F.lit(FILLER_ROUTE).cast("long"))
    members = routed.select(id_col, vec_col, F.explode(F.slice("_ivf_route", 2, spill)).alias("_ivf_route"))
    ranked = neighbors.top_k(
        routed.select(F.col(id_col).alias("seed_id"), vec_col, F.slice("_ivf_route", 1, probes + 1).alias("_ivf_route")),
        members.unionByName(fillers),
        k=k,
        query_keys=["seed_id"],
        query_vec=vec_col,
        group=id_col,
        cand_vec=vec_col,
        metric="cosine",
        round_digits=round_digits,
        route="_ivf_route",
    )
    return ranked.select("seed_id", "rank", id_col, F.col("score").alias("similarity"))


def _routes(base: DataFrame, id_col: str, vec_col: str, centres: np.ndarray, nearest: int) -> DataFrame:
    """``base`` with ``_ivf_route``: the filler list, then each vector's ``nearest`` lists, the closest first.

    Vectors of another width than the centres are compared exactly, each width in a list
    of its own. The centres (at most ``MAX_LISTS`` by default) travel with the function.
    """
    half_norms = (centres * centres).sum(axis=1) / 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, sizes = neighbors.vector_matrix(batch.column(vec_col))
            norms = np.sqrt((matrix * matrix).sum(axis=1))
            routes = [[FILLER_ROUTE, *([-1 - size] if norm > 0 else [])] for size, norm in zip(sizes.tolist(), norms)]
            own = np.flatnonzero((sizes == centres.shape[1]) & (norms > 0))
            if len(own):
                # Nearest lists by Euclidean distance to the centres, as k-means assigns them.
                distance = half_norms - matrix[own, : centres.shape[1]] / norms[own, None] @ centres.T
                for i, order in zip(own.tolist(), np.argsort(distance, axis=1, kind="stable")[:, :nearest].tolist()):
                    routes[i] = [FILLER_ROUTE, *order]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(routes, pa.list_(pa.int64()))], [*batch.schema.names, "_ivf_route"])

    return base.mapInArrow(run, T.StructType([*base.schema.fields]).add("_ivf_route", T.ArrayType(T.LongType())))
