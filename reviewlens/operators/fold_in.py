"""Factors for readers that a trained model does not know, with its item factors fixed.

For one reader this is the half-step that ALS itself takes: ridge regression of the
ratings on the rated items' factors, with factors of at least zero. It is strictly
convex, so cyclic coordinate descent reaches the one best answer. Once the descent has
found which factors are zero, the others follow from a system of linear equations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-10
MAX_SWEEPS = 100_000
#: Sweeps of the descent after which the equations are tried.
SOLVE_EVERY = 5


def _solve_positive(gram: np.ndarray, target: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best answers if the factors now at zero stay there, and whether each is the best of all."""
    free = x > 0
    system = np.where(free[:, :, None] & free[:, None, :], gram, np.eye(x.shape[1]))
    best = np.where(free, np.linalg.solve(system, np.where(free, target, 0.0)[..., None])[..., 0], 0.0)
    slope = target - (gram * best[:, None, :]).sum(axis=2)
    return best, ((best >= 0) & (free | (slope <= 0))).all(axis=1)


def nonnegative_ridge(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each reader u the ``x >= 0`` with the least ``x' gram[u] x / 2 - x' target[u]``.

    A reader is left alone once it has settled, so an answer never depends on the others
    that happen to be solved beside it.
    """
    x = np.zeros_like(target)
    scale = np.einsum("ujj->uj", gram)
    moving = np.arange(len(x))
    for sweep in range(1, MAX_SWEEPS + 1):
        if not len(moving):
            break
        most = np.zeros(len(moving))
        for j in range(x.shape[1]):
            slope = target[moving, j] - (gram[moving, j] * x[moving]).sum(axis=1)
            new = np.maximum(0.0, x[moving, j] + slope / scale[moving, j])
            most = np.maximum(most, np.abs(new - x[moving, j]))
            x[moving, j] = new
        moving = moving[most > TOLERANCE]
        if sweep % SOLVE_EVERY == 0 and len(moving):
            best, done = _solve_positive(gram[moving], target[moving], x[moving])
            x[moving[done]] = best[done]
            moving = moving[~done]
    return x


def fold_in(ratings: DataFrame, item_factors: DataFrame, reg: float) -> DataFrame:
    """``user_id, rated_items, features`` from ``ratings`` (``user_id, item_id, rating``) of items in the model.

    ``item_factors`` has ``item_id, features``; the penalty grows with the number of
    rated items, as in training. A reader's list is no longer than the model's items.
    """
    rated = ratings.join(item_factors, "item_id").groupBy("user_id")
    rows = rated.agg(F.array_sort(F.collect_list(F.struct("item_id", F.col("rating").cast("double").alias("rating"), "features"))).alias("r"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = pc.list_value_length(batch.column("ratings")).to_numpy().astype(np.int64)
            scores = batch.column("ratings").flatten().to_numpy()
            factors = batch.column("factors").flatten().flatten().to_numpy().astype(np.float64).reshape(len(scores), -1)
            gram, target = [], []
            for end, size in zip(np.cumsum(sizes), sizes):
                v = factors[end - size : end]
                gram.append(v.T @ v + reg * size * np.eye(v.shape[1]))
                target.append(v.T @ scores[end - size : end])
            found = nonnegative_ridge(np.array(gram), np.array(target))
            columns = [batch.column("user_id"), pa.array(sizes), pa.array(list(found.astype(np.float32)), pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, ["user_id", "rated_items", "features"])

    lists = rows.select("user_id", F.col("r.rating").alias("ratings"), F.col("r.features").alias("factors"))
    return lists.mapInArrow(run, "user_id string, rated_items long, features array<float>")
