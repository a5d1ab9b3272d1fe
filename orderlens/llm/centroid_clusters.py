"""K-means over integer vectors, exact at any size.

The distances from every vector to a few fixed pivots are computed once and
stored beside it. In each round the differences of these distances bound the
distance to every centroid from below, so only centroids that could still be the
nearest are compared component by component, in exact integers. Tasks send one
row of sums per cluster; the new centroids are all that reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from orderlens.llm.frames import stored
from orderlens.llm.words import texts_of

#: Components below this keep squared distances of 64 of them within 64 bits.
LARGEST = 1 << 27

RESULT = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def integer_vectors(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with ``dimensions`` finite components, and these as floor(scale * x)."""
    rows = np.flatnonzero(pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False) == dimensions)
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
    values = values.astype(np.float64).reshape(len(rows), dimensions)
    finite = np.isfinite(values).all(1)
    scaled = np.floor(values[finite] * scale)
    if scaled.size and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"a component times {scale} reaches {LARGEST}: squared distances would not fit 64 bits")
    return rows[finite], scaled.astype(np.int32)


def _binary(matrix: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    matrix = np.ascontiguousarray(matrix)
    width = matrix.shape[1] * matrix.itemsize
    offsets = (np.arange(len(matrix) + 1) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(matrix)])


def _matrix(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    bounds, data = texts_of(column)
    return data[bounds[0] : bounds[-1]].view(dtype).reshape(-1, width)


def squared_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors.astype(np.int64) - centroid
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], 1).astype(np.float64))


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally
    near ones the smallest number."""
    between = pivot_distances(centroids, pivots)
    # By the triangle inequality no centroid is nearer than any pivot tells.
    bounds = np.abs(to_pivots[:, None, :] - between[None]).max(2)
    bounds -= 1e-9 * (1 + max(to_pivots.max(initial=0), between.max()))  # rounding
    cluster = bounds.argmin(1)
    best = squared_distances(vectors, centroids[cluster])
    first = cluster.copy()
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, c] <= np.sqrt(best)) & (first != c))
        found = squared_distances(vectors[rows], centroid)
        closer = (found < best[rows]) | ((found == best[rows]) & (c < cluster[rows]))
        cluster[rows[closer]], best[rows[closer]] = c, found[closer]
    return cluster, best


def _new_centroids(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The means of the vectors nearest to each centroid; one without any stays."""
    k, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("coords"), np.int32, width)
            cluster, _ = nearest(vectors, _matrix(batch.column("to_pivots"), np.float64, len(pivots)), centroids, pivots)
            for c in np.unique(cluster):
                chosen = vectors[cluster == c]
                sums[c] += np.append(chosen.sum(0, dtype=np.int64), len(chosen))
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(sums.tolist())], names=["cluster", "sums"])

    parts = table.mapInArrow(add_up, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "part"))
    found = parts.groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    totals = {(r["cluster"], r["at"]): int(r["total"]) for r in found}
    moved = centroids.copy()
    for c in range(k):
        if n := totals.get((c, width), 0):
            moved[c] = [totals[c, at] // n for at in range(width)]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    seed: int = 3,
    dimensions: int = 64,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds of k-means.

    Components count as floor(scale * x). The first centroids are the vectors with
    the smallest SHA-256 of ``<seed>:<id>``. Columns: the id, ``cluster``,
    ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed up)
    and ``centroid_sha256`` of the centroid's components joined by commas.

    Vectors that are null, of another length or hold a null, NaN or infinite
    component are left out. Repeated rows count each; a null id is hashed as an
    empty one. With fewer vectors than ``clusters`` there are as many clusters as
    vectors; an empty table gives an empty result. Other columns are ignored,
    whatever their names. A component of 2^27 or more after scaling is an error.
    """
    spark = vectors.sparkSession
    id_field = T.StructField("id", vectors.schema[id_col].dataType)
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, coords = integer_vectors(batch.column("vector"), dimensions, scale)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), _binary(coords)], names=["id", "coords"])

    usable = source.mapInArrow(read, T.StructType([id_field, T.StructField("coords", T.BinaryType())]))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    starts = usable.orderBy(order, "coords").limit(clusters).collect()
    result = T.StructType([vectors.schema[id_col], *T.StructType.fromDDL(RESULT)])
    if not starts:
        return spark.createDataFrame([], result)
    pivots = np.stack([np.frombuffer(r["coords"], np.int32) for r in starts]).astype(np.int64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            to_pivots = pivot_distances(_matrix(batch.column("coords"), np.int32, dimensions), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, _binary(to_pivots)], names=["id", "coords", "to_pivots"])

    table = stored(usable.mapInArrow(measure, T.StructType([*usable.schema, T.StructField("to_pivots", T.BinaryType())])), "vector_pivots")
    centroids = pivots
    for _ in range(rounds):
        centroids = _new_centroids(table.drop("id"), centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords = _matrix(batch.column("coords"), np.int32, dimensions)
            cluster, distance = nearest(coords, _matrix(batch.column("to_pivots"), np.float64, len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"]
            )

    assigned = stored(table.mapInArrow(assign, T.StructType([id_field, *result[1:3]])), "vector_clusters")
    spread = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    inertia = {r["cluster"]: int(r["total"]) for r in spread}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame(
        [(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(facts), "cluster").select(F.col("id").alias(id_col), *result.fieldNames()[1:])
