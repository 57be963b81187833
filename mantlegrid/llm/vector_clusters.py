"""K-means of embedding vectors in exact integers, on packed bits.

A component becomes the integer floor(scale * x). A vector of 64 components is
then stored as bit planes: plane p packs bit p of every component into one
64-bit word, and the last plane carries the sign (two's complement). The dot
product of two vectors is a weighted sum of bit counts,

    x . c = sum over planes p, q of  w_p * w_q * popcount(X_p & C_q),

so distances need no multiplication of components and have no rounding.
Repeating the sign plane changes no value, so vectors packed with different
numbers of planes stand side by side.

Every round is one pass over the packed vectors. A task returns one sum per
cluster and component, whatever it has read; only the centroids reach the
driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mantlegrid.llm.staging import stage

COMPONENTS = 64
"""Components of a vector: the bits of a word."""

BLOCK = 4096
"""Vectors packed or compared at a time."""

PACKED = "vec_id long, planes array<long>"
MEMBERS = "vec_id long, cluster int, distance long"
CENTROIDS = "cluster int, centroid array<long>, n long, inertia long"


def pack(values: np.ndarray) -> np.ndarray:
    """Planes (n, width) of integers (n, 64), with just the width that the largest of them needs."""
    width = max(int(values.max()), ~int(values.min())).bit_length() + 1
    planes = np.empty((len(values), width), np.uint64)
    for p in range(width):
        bits = (values >> p & 1).astype(np.uint8)
        planes[:, p] = np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]
    return planes


def weights(width: int) -> np.ndarray:
    """What a bit of each plane counts: powers of two, the last one negative."""
    powers = np.left_shift(np.int64(1), np.arange(width))
    powers[-1] = -powers[-1]
    return powers


def unpack(planes: np.ndarray) -> np.ndarray:
    """The integers (n, 64) behind the planes."""
    values = np.zeros((len(planes), COMPONENTS), np.int64)
    for p, weight in enumerate(weights(planes.shape[1])):
        words = np.ascontiguousarray(planes[:, p]).view(np.uint8).reshape(-1, 8)
        values += weight * np.unpackbits(words, axis=1, bitorder="little")
    return values


def squares(planes: np.ndarray) -> np.ndarray:
    """Dot product of every vector with itself."""
    weight = weights(planes.shape[1])
    counts = np.bitwise_count(planes[:, :, None] & planes[:, None, :]).astype(np.int64)
    return np.einsum("npq,p,q->n", counts, weight, weight)


def distances(planes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances (n, k) between packed vectors and packed centroids."""
    dots = np.zeros((len(planes), len(centroids)), np.int64)
    for p, weight in enumerate(weights(planes.shape[1])):
        for q, other in enumerate(weights(centroids.shape[1])):
            dots += weight * other * np.bitwise_count(planes[:, p, None] & centroids[None, :, q]).astype(np.int64)
    return squares(planes)[:, None] + squares(centroids)[None, :] - 2 * dots


def _packed(scale: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack the vectors that have exactly 64 finite components; the others are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sized = batch.filter(pa.compute.equal(batch.column(1).value_lengths().fill_null(0), COMPONENTS))
            for at in range(0, sized.num_rows, BLOCK):
                part = sized.slice(at, BLOCK)
                numbers = part.column(1).flatten().fill_null(float("nan")).to_numpy().reshape(-1, COMPONENTS)
                whole = np.isfinite(numbers).all(axis=1)
                if whole.any():
                    planes = pack(np.floor(scale * numbers[whole]).astype(np.int64))
                    places = pa.array(np.arange(len(planes) + 1, dtype=np.int32) * planes.shape[1])
                    lists = pa.ListArray.from_arrays(places, pa.array(planes.view(np.int64).ravel()))
                    yield pa.RecordBatch.from_arrays([part.column(0).filter(pa.array(whole)), lists], names=["vec_id", "planes"])

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and planes of stored vectors, all as wide as the widest of their block."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            width = part.column(1).value_lengths().to_numpy()
            first = np.cumsum(width) - width
            place = first[:, None] + np.minimum(np.arange(width.max()), width[:, None] - 1)
            yield part.column(0), part.column(1).flatten().to_numpy().view(np.uint64)[place]


def _totals(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per cluster: the sum of every component and, as one more entry, the number of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pack(centroids)
        totals = np.zeros((len(centroids), COMPONENTS + 1), np.int64)
        for _, planes in _blocks(batches):
            nearest = distances(planes, known).argmin(axis=1)
            values = unpack(planes)
            for cluster in np.unique(nearest):
                mine = values[nearest == cluster]
                totals[cluster, :-1] += mine.sum(axis=0)
                totals[cluster, -1] += len(mine)
        cluster, entry = np.nonzero(totals)
        columns = [pa.array(x) for x in (cluster.astype(np.int32), entry.astype(np.int32), totals[cluster, entry])]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "entry", "total"])

    return run


def _nearest(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pack(centroids)
        for ids, planes in _blocks(batches):
            found = distances(planes, known)
            columns = [ids, pa.array(found.argmin(axis=1).astype(np.int32)), pa.array(found.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    scale: float = 64.0,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """Divide vectors of 64 components among ``clusters`` centroids.

    Returns the members (vec_id, cluster, distance), one row per vector, and
    the centroids (cluster, centroid, n, inertia), where distances are squared
    and inertia is their sum. The first centroids are the vectors whose ids
    come first by a seeded hash, so a run can be repeated; fewer vectors than
    ``clusters`` give as many centroids. Each round moves a centroid to the
    rounded-down mean of its vectors; one without vectors stays. Ties go to
    the smaller number. Vectors that are NULL, of another length, or hold
    NULL, NaN or infinity are left out; repeated rows count as often as they
    occur. Results are exact while squared distances fit into 64 bits.
    """
    spark = vectors.sparkSession
    slim = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    packed = stage(slim.mapInArrow(_packed(scale), PACKED), "packed-vectors")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(order.asc_nulls_last(), "planes").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], MEMBERS), spark.createDataFrame([], CENTROIDS)
    centroids = np.array([unpack(np.array([row.planes], np.int64).view(np.uint64))[0] for row in first])
    for _ in range(rounds):
        totals = packed.mapInArrow(_totals(centroids), "cluster int, entry int, total long")
        sums = np.zeros((len(centroids), COMPONENTS + 1), np.int64)
        for row in totals.groupBy("cluster", "entry").agg(F.sum("total").alias("total")).collect():
            sums[row.cluster, row.entry] = row.total
        filled = sums[:, -1] > 0
        centroids[filled] = sums[filled, :-1] // sums[filled, -1:]

    members = stage(packed.mapInArrow(_nearest(centroids), MEMBERS), "cluster-members")
    size = {r.cluster: (r.n, r.inertia) for r in members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("distance").alias("inertia")).collect()}
    rows = [(i, c.tolist(), *size.get(i, (0, 0))) for i, c in enumerate(centroids)]
    return members, spark.createDataFrame(rows, CENTROIDS)
