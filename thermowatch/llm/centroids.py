"""Exact k-means over integer vectors that skips most distance computations.

Every vector carries an upper bound of the distance to its own centroid and a
lower bound of the distance to all others.  While the upper one is smaller, the
vector keeps its cluster without a look at any centroid.  When centroids move,
the lower bound must give way.  Taking the full length of the longest move would
be safe but wasteful: a centroid that moves sideways as seen from a cluster comes
hardly nearer to it.  :func:`loosening` bounds, in the plane through the sphere
around the cluster and both ends of the move, how much nearer it can come.
Vectors whose bounds still cross are compared with all centroids exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.tables import Successive

#: Vectors compared with all centroids at once.
ROWS = 2000
#: Covers the rounding of bounds, which are doubles; distances themselves are whole numbers.
ROUNDING = 1e-9
_STATE = "id long, vector binary, cluster int, was int, upper double, lower double"


def whole_vectors(size: int, scale: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, vector) with components floor(scale * x), packed as 32-bit integers; unusable rows go."""
    most = isqrt(2**61 // size)  # squared distances fit a long
    for batch in batches:
        batch = batch.filter(pa.compute.equal(pa.compute.list_value_length(batch.column("vector")), size))
        rows = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
        with np.errstate(over="ignore", invalid="ignore"):
            rows = np.floor(rows * scale)
            usable = (np.abs(rows) < min(most, 2**31)).all(axis=1)
        packed = [row.tobytes() for row in rows[usable].astype(np.int32)]
        yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(usable)), pa.array(packed, pa.binary())],
                                         ["id", "vector"])


def unpack(packed: pa.Array | list, size: int) -> np.ndarray:
    """Vectors, a row each."""
    packed = packed.to_pylist() if isinstance(packed, pa.Array) else packed
    return np.frombuffer(b"".join(packed), np.int32).astype(np.int64).reshape(-1, size)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector (row) to each centroid (column)."""
    most = max(int(np.abs(a).max(initial=0)) for a in (vectors, centroids))
    if 4 * vectors.shape[1] * most**2 < 2**53:  # doubles hold every intermediate sum exactly, and multiply faster
        vectors, centroids = vectors.astype(float), centroids.astype(float)
    lengths = [(a * a).sum(axis=1) for a in (vectors, centroids)]
    return (lengths[0][:, None] + lengths[1][None, :] - 2 * (vectors @ centroids.T)).astype(np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can come to a member of each cluster when centroids move.

    Members lie within ``radius`` of the cluster's old centroid.  Let m be the
    middle of another centroid's move from p to q.  A point x comes nearer by
    |x-p| - |x-q|, at most |q-p| times the cosine of the angle at m between q
    and x.  In the plane through p, q and the centre of the sphere, the sphere
    takes up a known angle as seen from m, and its edge next to q decides.
    """
    moves = (new - old).astype(float)
    lengths = np.linalg.norm(moves, axis=1)
    middles = (new + old) / 2
    result = np.zeros(len(old))
    for own in range(len(old)):
        sight = old[own] - middles
        far = np.linalg.norm(sight, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            angle = np.arccos(np.clip((sight * moves).sum(axis=1) / (far * lengths), -1, 1))
            edge = np.where(radius[own] < far, np.maximum(0, angle - np.arcsin(np.minimum(1, radius[own] / far))), 0)
        nearer = np.where(lengths > 0, lengths * np.maximum(0, np.cos(edge)), 0)
        nearer[own] = 0
        result[own] = nearer.max()
    return result


def reassign(centroids: np.ndarray, drift: np.ndarray | None, loose: np.ndarray | None,
             batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nearest centroid of each vector; without ``drift`` and ``loose`` no bounds are known yet."""
    for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
        vectors = unpack(batch.column("vector"), centroids.shape[1])
        if drift is None:
            was = np.full(len(vectors), -1)
            upper, lower, open_rows = np.zeros(len(vectors)), np.zeros(len(vectors)), np.arange(len(vectors))
        else:
            was = batch.column("cluster").to_numpy()
            upper = batch.column("upper").to_numpy() + drift[was]
            lower = batch.column("lower").to_numpy() - loose[was]
            open_rows = np.flatnonzero(upper * (1 + ROUNDING) + ROUNDING >= lower)
            own = ((vectors[open_rows] - centroids[was[open_rows]])**2).sum(axis=1)
            upper[open_rows] = np.sqrt(own)
            open_rows = open_rows[upper[open_rows] * (1 + ROUNDING) + ROUNDING >= lower[open_rows]]
        cluster = was.astype(np.int32)
        if len(open_rows):
            squares = squared_distances(vectors[open_rows], centroids)
            nearest = squares.argmin(axis=1)  # of equal ones the first
            cluster[open_rows] = nearest
            every = np.arange(len(open_rows))
            upper[open_rows] = np.sqrt(squares[every, nearest])
            if len(centroids) > 1:
                lower[open_rows] = np.sqrt(np.partition(squares, 1, axis=1)[:, 1])
            else:
                lower[open_rows] = np.inf
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("vector"), pa.array(cluster), pa.array(was.astype(np.int32)),
             pa.array(upper), pa.array(lower)], ["id", "vector", "cluster", "was", "upper", "lower"])


def _changes(clusters: int, size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per cluster and task: what joined minus what left, and the members' largest distance bound."""
    sums, counts, radius = np.zeros((clusters, size), np.int64), np.zeros(clusters, np.int64), np.zeros(clusters)
    for batch in batches:
        cluster, was, upper = (batch.column(c).to_numpy() for c in ("cluster", "was", "upper"))
        np.maximum.at(radius, cluster, upper)
        moved = np.flatnonzero(cluster != was)
        vectors = unpack(batch.column("vector").take(pa.array(moved)), size)
        for groups, sign in ((cluster[moved], 1), (was[moved], -1)):
            np.add.at(sums, groups[groups >= 0], sign * vectors[groups >= 0])
            np.add.at(counts, groups[groups >= 0], sign)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(clusters)), pa.array(counts), pa.array(radius),
                                      pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "n", "radius", "sums"])


def _totals(placed: DataFrame, clusters: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Changes of counts and sums, and the radius, of each cluster: ``clusters`` rows reach the driver."""
    parts = placed.mapInArrow(partial(_changes, clusters, size), "cluster long, n long, radius double, sums array<long>")
    sums = [F.sum(F.col("sums")[i]) for i in range(size)]
    rows = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.max("radius").alias("radius"),
                                        F.array(*sums).alias("sums")).collect()
    counts, radius, total = np.zeros(clusters, np.int64), np.zeros(clusters), np.zeros((clusters, size), np.int64)
    for row in rows:
        counts[row["cluster"]], radius[row["cluster"]], total[row["cluster"]] = row["n"], row["radius"], row["sums"]
    return counts, radius, total


def _distances(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = centroids[batch.column("cluster").to_numpy()]
        distance = ((unpack(batch.column("vector"), centroids.shape[1]) - own)**2).sum(axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("cluster"), pa.array(distance)],
                                         ["id", "cluster", "distance"])


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
                    seed: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector with its cluster after ``rounds`` of exact k-means.

    Components are taken as the whole numbers floor(``scale`` * x).  The first
    centroids are the vectors whose ids have the smallest SHA-256 digests under
    ``seed``.  A round puts every vector to its nearest centroid (of equally near
    ones the first), then moves each centroid to the rounded-down mean of its
    vectors; one without vectors stays.  At the end vectors are placed once more.

    Returns ``id_col``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (its sums), and ``centroid_sha256`` (digest of the final
    centroid's components, joined by commas).

    Vectors that are null, have other than ``size`` components or hold null or
    non-finite ones are left out, also those so long that a squared distance
    would not fit a long.  Repeated rows count as often as they occur.  Fewer
    vectors than ``clusters`` make fewer clusters; an empty table gives no rows.
    """
    spark = embeddings.sparkSession
    state = Successive(spark, "clusters")
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    vectors = state.put(rows.mapInArrow(partial(whole_vectors, size, scale), "id long, vector binary"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = unpack([bytes(r["vector"]) for r in first], size)
    counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    drift = loose = None
    placed = vectors.mapInArrow(partial(reassign, centroids, None, None), _STATE)
    for _ in range(rounds if len(centroids) else 0):
        placed = state.put(placed)
        joined, radius, change = _totals(placed, len(centroids), size)
        counts, sums = counts + joined, sums + change
        moved = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        drift, loose = np.linalg.norm(moved - centroids, axis=1), loosening(centroids, moved, radius)
        centroids = moved
        placed = placed.mapInArrow(partial(reassign, centroids, drift * (1 + ROUNDING), loose * (1 + ROUNDING) + ROUNDING),
                                   _STATE)
    placed = state.put(placed.mapInArrow(partial(_distances, centroids), "id long, cluster int, distance long"))
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(i, inertia[i], sum(inertia.values()), digests[i]) for i in sorted(inertia)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
