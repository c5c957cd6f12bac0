"""Clustering vectors around centroids, exactly, without measuring every vector in every round.

Vectors are kept as integers in blocks. For each vector the first round finds
its nearest centroid and the gap: how much farther away the second nearest is. When centroids
move, a gap shrinks by no more than its own centroid and the fastest other one have
moved. Each cluster of a block keeps its vectors in a heap ordered by gap. What
all gaps of a cluster have lost is one number, added up over the rounds, so nothing in the
heap changes until a vector's gap is used up. Only those vectors are taken from the
top and measured again; all others keep their centroid for certain.

Blocks and heaps lie in tables bucketed alike, so a round joins them where they
are. Only sums of moved vectors, one number per component and cluster, go
through the driver. Every round's heaps are written to the shared folder.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.plans.tables import TableStore, stage_to_folder

CLUSTERS, ROUNDS = 8, 10
# Components are multiplied by this and rounded down.
SCALE = 1024
# Larger scaled components could make squared distances too large for a 64-bit integer.
LARGEST = 1 << 27
# Vectors of a block and of a bucket, which one task reads at a time.
BLOCK, BUCKET = 2048, 1 << 17
# Gaps are roots of integers in floating point; this is far more than their error.
MARGIN = 1e-3
STATE = "block long, labels binary, heaps binary, moved binary"


class Movement(NamedTuple):
    """The centroids, and how much the gaps of each cluster have shrunk so far."""

    centroids: np.ndarray
    shrunk: np.ndarray


def scaled_vectors(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that hold a whole vector of finite numbers, and their scaled components."""
    lengths = np.array([-1 if row is None else row for row in pc.list_value_length(column).to_pylist()], dtype=np.int64)
    rows = np.flatnonzero(lengths == dimensions)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    # Nulls have become NaN. A huge number may overflow to infinity.
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = np.floor(values * SCALE)
        kept = (np.abs(scaled) <= LARGEST).all(axis=1)
    return rows[kept], scaled[kept].astype(np.int32)


def vector_blocks(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int) -> DataFrame:
    """The whole vectors in blocks: a number, the ids, and the components as little-endian 32-bit integers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows, values = scaled_vectors(batch.column("vector"), dimensions)
            for first in range(0, len(rows), BLOCK):
                ids = batch.column("id").take(pa.array(rows[first:first + BLOCK])).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([ids], pa.list_(pa.int64())), pa.array(
                    [values[first:first + BLOCK].astype("<i4").tobytes()], pa.binary())], ["block", "ids", "vectors"])
                block += 1

    return (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
            .mapInArrow(pack, "block long, ids array<long>, vectors binary"))


def squared_distances(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances from each row to each centroid."""
    if max(np.abs(values).max(initial=0), np.abs(centroids).max(initial=0)) ** 2 * 4 * values.shape[1] < 1 << 53:
        # All sums are integers that floating point holds exactly.
        x, c = values.astype(np.float64), centroids.astype(np.float64)
        return (np.square(x).sum(axis=1)[:, None] - 2 * (x @ c.T) + np.square(c).sum(axis=1)).astype(np.int64)
    return np.stack([np.square(values.astype(np.int64) - c).sum(axis=1) for c in centroids], axis=1)


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's nearest centroid, the smallest of equally near ones, and its gap to the second nearest."""
    distances = squared_distances(values, centroids)
    label = distances.argmin(axis=1)
    own = np.sqrt(distances[np.arange(len(values)), label])
    distances[np.arange(len(values)), label] = np.iinfo(np.int64).max
    return label, np.sqrt(distances.min(axis=1)) - own


def heaps_as_bytes(heaps: list[list[tuple[float, int]]]) -> bytes:
    """Heaps one after another: their sizes, then keys, then members."""
    entries = [entry for heap in heaps for entry in heap]
    return (np.array([len(heap) for heap in heaps], dtype="<i4").tobytes() + np.array([key for key, _ in entries], dtype="<f8").tobytes()
            + np.array([member for _, member in entries], dtype="<i4").tobytes())


def heaps_from_bytes(data: bytes, clusters: int) -> list[list[tuple[float, int]]]:
    """The heaps that ``heaps_as_bytes`` wrote."""
    sizes = np.frombuffer(data, dtype="<i4", count=clusters)
    total = int(sizes.sum())
    keys = np.frombuffer(data, dtype="<f8", count=total, offset=4 * clusters).tolist()
    members = np.frombuffer(data, dtype="<i4", offset=4 * clusters + 8 * total).tolist()
    entries, borders = list(zip(keys, members)), np.cumsum([0, *sizes]).tolist()
    return [entries[low:high] for low, high in zip(borders, borders[1:])]


def expired(heaps: list[list[tuple[float, int]]], shrunk: np.ndarray) -> list[int]:
    """Take the vectors whose gap is used up from the heaps."""
    out = []
    for heap, limit in zip(heaps, (shrunk + MARGIN).tolist()):
        while heap and heap[0][0] <= limit:
            out.append(heapq.heappop(heap)[1])
    return out


def assign_block(values: np.ndarray, labels: bytes | None, heaps: bytes | None, now: Movement) -> tuple[bytes, bytes, np.ndarray]:
    """A block's labels and heaps for the present centroids, and what moved: component sums and a count per cluster."""
    clusters, dimensions = now.centroids.shape
    own = heaps_from_bytes(heaps, clusters) if heaps else [[] for _ in range(clusters)]
    label = np.frombuffer(labels, dtype="<i4").copy() if labels else np.full(len(values), -1, dtype="<i4")
    members = np.array(expired(own, now.shrunk), dtype=np.int64) if labels else np.arange(len(values))
    moved = np.zeros((clusters, dimensions + 1), dtype=np.int64)
    if not len(members):
        return label.tobytes(), heaps or heaps_as_bytes(own), moved
    found, gap = nearest(values[members], now.centroids)
    changed = found != label[members]
    counted = np.hstack([values[members[changed]], np.ones((changed.sum(), 1), dtype=np.int64)]).astype(np.int64)
    np.add.at(moved, found[changed], counted)
    before = label[members[changed]]
    np.subtract.at(moved, before[before >= 0], counted[before >= 0])
    label[members] = found
    for cluster, key, member in zip(found.tolist(), (gap + now.shrunk[found]).tolist(), members.tolist()):
        own[cluster].append((key, member)) if not labels else heapq.heappush(own[cluster], (key, member))
    if not labels:
        for heap in own:
            heapq.heapify(heap)
    return label.tobytes(), heaps_as_bytes(own), moved


def assigned(blocks: DataFrame, now: Movement) -> DataFrame:
    """The state of every block for the present centroids, from blocks with the state before, if any."""
    dimensions = now.centroids.shape[1]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values = np.frombuffer(row["vectors"], dtype="<i4").reshape(-1, dimensions)
                labels, heaps, moved = assign_block(values, row["labels"], row["heaps"], now)
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]]), *[pa.array([data], pa.binary()) for data in (
                    labels, heaps, moved.astype("<i8").tobytes())]], ["block", "labels", "heaps", "moved"])

    return blocks.select("block", "vectors", "labels", "heaps").mapInArrow(step, STATE)


def summed(state: DataFrame, clusters: int, dimensions: int) -> np.ndarray:
    """The sum of what moved in all blocks, added up in each task before it is shuffled."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(clusters * (dimensions + 1), dtype=np.int64)
        for batch in batches:
            for data in batch.column("moved").to_pylist():
                total += np.frombuffer(data, dtype="<i8")
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    out = np.zeros(clusters * (dimensions + 1), dtype=np.int64)
    for row in state.select("moved").mapInArrow(add, "place long, value long").groupBy("place").agg(F.sum("value").alias("value")).collect():
        out[row.place] = row.value
    return out.reshape(clusters, dimensions + 1)


def moved_centroids(now: Movement, sums: np.ndarray) -> Movement:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    counts = sums[:, -1:]
    centroids = np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), now.centroids)
    drift = np.sqrt(np.square((centroids - now.centroids).astype(float)).sum(axis=1))
    others = np.array([max([d for j, d in enumerate(drift) if j != i], default=0.0) for i in range(len(drift))])
    return Movement(centroids, now.shrunk + drift + others)


def first_centroids(blocks: DataFrame, clusters: int, seed: int, dimensions: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of ``<seed>:<id>``, in that order."""
    places = blocks.select("block", F.posexplode("ids").alias("place", "id"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    chosen = places.select("block", "place", order.alias("order")).orderBy(F.asc_nulls_last("order"), "block", "place").limit(clusters).collect()
    held = {row.block: row.vectors for row in blocks.where(F.col("block").isin([r.block for r in chosen])).select("block", "vectors").collect()}
    return np.array([np.frombuffer(held[r.block], dtype="<i4").reshape(-1, dimensions)[r.place] for r in chosen], dtype=np.int64).reshape(-1, dimensions)


def labelled_vectors(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """One row per vector from blocks with their last labels: id, cluster and squared distance."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values = np.frombuffer(row["vectors"], dtype="<i4").reshape(-1, centroids.shape[1])
                label = np.frombuffer(row["labels"], dtype="<i4")
                distance = squared_distances(values, centroids)[np.arange(len(values)), label]
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(label), pa.array(distance)], ["id", "cluster", "distance"])

    return blocks.select("ids", "vectors", "labels").mapInArrow(measure, "id long, cluster int, distance long")


def cluster_vectors(spark: SparkSession, vectors: DataFrame, id_column: str, vector_column: str, dimensions: int,
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors of integers and return their clusters and the final centroids.

    The frame has one row per whole vector: id, cluster, distance (squared).
    Components are scaled by ``SCALE`` and rounded down. Vectors of another
    length, with a null or non-finite component or one beyond ``LARGEST``
    after scaling are left out. Repeated rows and ids count each time. With
    fewer vectors than clusters there is a centroid for each, and an empty table gives no rows.
    ``rounds`` times all centroids move to the means of their vectors.
    """
    store = TableStore.fresh(spark, "centroids")
    buckets = min(vectors.count() // BUCKET + 1, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))

    def written(name: str, df: DataFrame) -> DataFrame:
        df.write.bucketBy(buckets, "block").saveAsTable(store.qualified(name))
        return store.read(name)

    blocks = written("blocks", vector_blocks(vectors, id_column, vector_column, dimensions).repartition(buckets, "block"))
    centroids = first_centroids(blocks, clusters, seed, dimensions)
    now = Movement(centroids, np.zeros(len(centroids)))
    sums = np.zeros((len(centroids), dimensions + 1), dtype=np.int64)
    state = None
    for number in range(rounds + 1 if len(centroids) else 0):
        before = blocks.join(state, "block") if state is not None else blocks.withColumns({"labels": F.lit(None).cast("binary"), "heaps": F.lit(None).cast("binary")})
        state = written(f"state_{number}", assigned(before, now))
        if number:
            store.drop(f"state_{number - 1}")
        if number == rounds:
            break
        sums += summed(state, *centroids.shape)
        moved = moved_centroids(now, sums)
        if (moved.centroids == now.centroids).all():
            break
        now = moved
    if state is None:
        return spark.createDataFrame([], "id long, cluster int, distance long"), now.centroids
    out = stage_to_folder(spark, labelled_vectors(blocks.join(state, "block"), now.centroids), "clusters")
    for name in (f"state_{number}", "blocks"):
        store.drop(name)
    return out, now.centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with how tight its cluster and the whole clustering are."""
    found, centroids = cluster_vectors(spark, spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), "vec_id", "embedding", 64)
    named = spark.createDataFrame([(i, ",".join(map(str, row))) for i, row in enumerate(centroids.tolist())], "cluster int, components string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.crossJoin(F.broadcast(found.agg(F.sum("distance").alias("inertia")))).join(named, "cluster")
    return found.join(F.broadcast(sums), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.col("components").cast("binary"), 256).alias("centroid_sha256"))
