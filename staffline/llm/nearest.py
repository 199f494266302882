"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Vectors are cut into lists of similar size around centroids; those near a
border go to several lists. Centroids are few enough for every task's memory,
where a graph of near centroids is walked to find the lists of a vector or
query. A query reads its nearest lists, but none whose centroid is too much
farther than the nearest one. How many lists and how much farther is measured on
a sample, so that the lists read hold ``RECALL`` of the true neighbours there:
few lists where vectors form clusters, more where they do not, and a falling
share of them as the table grows. Scores of the vectors found are exact.

Lists are kept in bundles, so that a vector or query travels once per bundle,
with one bit for each of its lists there.

An inner product search becomes a distance search by one more coordinate that
gives all vectors the length of the longest one.

Defined cases: vectors that are NULL, zero, of another length than most, or hold
NULL, NaN or infinite parts take no part. Of equal vectors, only the smallest
ids can be among the nearest ``k``, so further copies are left out before the
search. Fewer than ``k`` candidates are all returned.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.sources.store import new_run_folder, write_table

LIST_ROWS = 64
# As many centroids as fit every task; beyond a million vectors the lists grow longer.
MOST_LISTS = 16_384
# Centroids are fitted to at most this many vectors; every vector is indexed.
SAMPLE_ROWS = 32_768
LINKS, BEAM = 16, 64
WALKED_ROWS = 256  # vectors that walk the graph together, few enough for the processor's cache
COPY_RATIO, MOST_COPIES = 1.12, 4
RECALL = 0.95
TRIAL_QUERIES = 512
BUNDLE = 64  # lists, one for each bit of a bigint
GROUP_ROWS = 16_384


@dataclasses.dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones and a few at random."""

    centroids: np.ndarray
    links: np.ndarray
    longest: float  # length that every indexed vector is filled up to
    probes: int = 1  # lists that a query reads at most
    ratio: float = math.inf  # and how much farther than the nearest one their centroids may be

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Indexed vectors with the coordinate that makes them equally long."""
        missing = np.maximum(self.longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0)
        return np.column_stack([vectors, np.sqrt(missing)])

    def aimed(self, queries: np.ndarray) -> np.ndarray:
        """Queries scaled to the same length, which keeps the order of inner products."""
        return np.column_stack([queries * (self.longest / np.linalg.norm(queries, axis=1))[:, None], np.zeros(len(queries))])

    def products(self, points: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Inner products of the points ``row`` and the centroids ``at``, pair by pair."""
        return np.einsum("ij,ij->i", self.centroids.take(at, 0), points.take(row, 0))

    def search(self, points: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Each point's ``wanted`` nearest centroids found, nearest first, and their squared distances.

        No distance is measured twice, and only points that came to a nearer
        centroid have theirs put in order again.
        """
        n, lists = len(points), len(self.centroids)
        width = min(max(BEAM, wanted), lists)
        steps = max(1, width // BEAM)  # centroids whose links are followed at once
        own, lengths = (np.einsum("ij,ij->i", x, x) for x in (points, self.centroids))
        seen = np.zeros(n * lists, bool)
        ids, far, ahead = np.zeros((n, width), np.int64), np.full((n, width), np.inf), np.zeros((n, width), bool)
        pairs = (np.arange(n)[:, None] * lists + np.linspace(0, lists - 1, min(BEAM, lists)).astype(np.int64)).reshape(-1)
        while True:
            seen[pairs] = True
            row, at = np.divmod(pairs, lists)
            away = np.maximum(own.take(row) + lengths.take(at) - 2 * self.products(points, row, at), 0)
            nearer = np.flatnonzero(away < far[:, -1].take(row))
            row, at, away = row[nearer], at[nearer], away[nearer]
            found = np.bincount(row, minlength=n)
            changed = np.flatnonzero(found)
            if len(changed):
                # The centroids found so far, and beside them the new ones.
                size = len(changed), width + found.max()
                all_ids, all_far, all_ahead = np.zeros(size, np.int64), np.full(size, np.inf), np.zeros(size, bool)
                all_ids[:, :width], all_far[:, :width], all_ahead[:, :width] = ids[changed], far[changed], ahead[changed]
                place = np.searchsorted(changed, row), width + np.arange(len(row)) - np.searchsorted(row, row)
                all_ids[place], all_far[place], all_ahead[place] = at, away, True
                order = np.argsort(all_far, axis=1, kind="stable")[:, :width] + np.arange(len(changed))[:, None] * size[1]
                ids[changed], far[changed], ahead[changed] = all_ids.take(order), all_far.take(order), all_ahead.take(order)
            row, at = np.nonzero(ahead & (np.cumsum(ahead, axis=1) <= steps))
            if not len(row):
                return ids[:, :wanted], far[:, :wanted]
            ahead[row, at] = False
            pairs = (row[:, None] * lists + self.links.take(ids[row, at], 0)).reshape(-1)
            pairs = np.sort(pairs[~seen.take(pairs)])
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]


def balanced_centroids(points: np.ndarray, lists: int) -> np.ndarray:
    """Means of equally large groups, made by halving the points along their main direction."""
    groups = [np.arange(len(points))]
    while len(groups) < lists and len(groups[0]) > 1:
        group = groups.pop(0)  # the groups differ by few points, so the oldest is a largest one
        own = points[group]
        ends = own[[0, -1]]
        for _ in range(6):
            nearer = ((own - ends[0]) ** 2).sum(axis=1) <= ((own - ends[1]) ** 2).sum(axis=1)
            if nearer.all() or not nearer.any():
                break
            ends = np.stack([own[nearer].mean(axis=0), own[~nearer].mean(axis=0)])
        order = np.argsort(own @ (ends[1] - ends[0]), kind="stable")
        groups += [group[order[: len(order) // 2]], group[order[len(order) // 2 :]]]
    return np.stack([points[g].mean(axis=0) for g in groups])


def fit(sample: np.ndarray, longest: float, lists: int, rows: int, k: int) -> CentroidGraph:
    """Centroids for ``lists`` posting lists of ``rows`` vectors, the graph over them, and what a query for ``k`` reads."""
    graph = CentroidGraph(np.zeros((0, 0)), np.zeros((0, 0), np.int64), longest)
    graph.centroids = balanced_centroids(graph.lifted(sample), lists)
    n = len(graph.centroids)
    lengths = (graph.centroids**2).sum(axis=1)
    near = []
    for first in range(0, n, 1024):
        far = lengths - 2 * graph.centroids[first : first + 1024] @ graph.centroids.T
        far[np.arange(len(far)), first + np.arange(len(far))] = np.inf
        near.append(np.argpartition(far, min(LINKS, n - 1) - 1, axis=1)[:, : min(LINKS, n - 1)] if n > 1 else np.zeros((1, 0), np.int64))
    anywhere = np.random.default_rng(0).integers(0, n, (n, 4))
    graph.links = np.concatenate([np.concatenate(near), anywhere], axis=1)
    graph.probes, graph.ratio = measured_reads(graph, sample, rows, k)
    return graph


def measured_reads(graph: CentroidGraph, sample: np.ndarray, rows: int, k: int) -> tuple[int, float]:
    """How many lists, and how much farther ones, trial queries must read to find ``RECALL`` of their neighbours."""
    lists = len(graph.centroids)
    asked = np.random.default_rng(1).permutation(len(sample))[:TRIAL_QUERIES]
    near = min(len(sample) - 1, max(1, round(k * len(sample) / rows)))  # as rare among the sample as the k nearest among all
    if lists == 1 or near < 1:
        return lists, math.inf
    points = graph.aimed(sample[asked])
    far = (points**2).sum(axis=1)[:, None] - 2 * points @ graph.centroids.T + (graph.centroids**2).sum(axis=1)
    rank = np.argsort(np.argsort(far, axis=1, kind="stable"), axis=1)
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best = np.argpartition(-scores, near - 1, axis=1)[:, :near]
    stored, which = np.unique(best, return_inverse=True)  # a vector can be near several queries
    homes = np.concatenate([lists_stored_in(sample[part], graph) for part in np.array_split(stored, -(-len(stored) // WALKED_ROWS))])[which.reshape(-1)]
    query = np.repeat(np.arange(len(asked)), near)
    place = np.where(homes, rank[query], lists).min(axis=1)
    ratio = np.where(homes, far[query], np.inf).min(axis=1) / np.maximum(far.min(axis=1)[query], 1e-12)
    # Few neighbours need a list that is far off and yet among the nearest ones, so the ratio may be generous.
    return int(np.quantile(place, RECALL, method="higher")) + 1, float(np.quantile(ratio, (1 + RECALL) / 2, method="higher")) + 1e-9


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def chosen_lists(lists: np.ndarray, near: np.ndarray, graph: CentroidGraph) -> np.ndarray:
    """Found lists that are ``near`` enough, as one flag for each point and list."""
    row, at = np.nonzero(near)
    chosen = np.zeros((len(lists), len(graph.centroids)), bool)
    chosen[row, lists[row, at]] = True
    return chosen


def lists_read(queries: np.ndarray, graph: CentroidGraph) -> np.ndarray:
    """Whether each query reads each list (query x list)."""
    lists, far = graph.search(graph.aimed(queries), graph.probes)
    near = np.isfinite(far) & (far <= far[:, :1] * graph.ratio)
    near[:, 0] = True
    return chosen_lists(lists, near, graph)


def lists_stored_in(vectors: np.ndarray, graph: CentroidGraph) -> np.ndarray:
    """Whether each vector is stored in each list (vector x list)."""
    lists, far = graph.search(graph.lifted(vectors), MOST_COPIES)
    near = np.isfinite(far) & (far <= far[:, :1] * COPY_RATIO)
    near[:, 0] = True
    return chosen_lists(lists, near, graph)


def _in_bundles(vectors: DataFrame, graph: CentroidGraph, choose: Callable[[np.ndarray, CentroidGraph], np.ndarray]) -> DataFrame:
    """``bundle, lists, id, vector``: each vector once for every bundle with lists that ``choose`` gives it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), WALKED_ROWS):
                part = batch.slice(first, WALKED_ROWS)
                chosen = choose(_matrix(part["vector"]), graph)
                chosen = np.pad(chosen, ((0, 0), (0, -chosen.shape[1] % BUNDLE)))
                bits = np.packbits(chosen, axis=1, bitorder="little").view(np.int64)
                row, bundle = np.nonzero(bits)
                moved = part.take(pa.array(row))
                columns = {"bundle": pa.array(bundle.astype(np.int32)), "lists": pa.array(bits[row, bundle])}
                yield pa.record_batch(columns | {"id": moved["id"], "vector": moved["vector"]})

    return vectors.mapInArrow(run, "bundle int, lists bigint, id bigint, vector array<float>")


def _scored(k: int):
    """The best ``k`` of one bundle's vectors for each query, among those in lists that the query reads."""

    def run(stored: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        if len(stored) and len(asked):
            ids, vectors = stored["id"].to_numpy(), _matrix(stored["vector"].combine_chunks())
            lists = stored["lists"].to_numpy()
            for first in range(0, len(asked), 256):
                part = asked.slice(first, 256)
                own, queries = part["id"].to_numpy(), _matrix(part["vector"].combine_chunks())
                rough = queries @ vectors.T
                rough[(own[:, None] == ids) | (part["lists"].to_numpy()[:, None] & lists == 0)] = -np.inf
                least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
                # Rounding differs within a matrix product, so near-ties stay in
                # until each pair is scored by itself.
                margin = np.where(np.isfinite(least), 1e-9 * np.abs(least), 0)
                row, at = np.nonzero((rough >= (least - margin)[:, None]) & np.isfinite(rough))
                score = (queries[row] * vectors[at]).sum(axis=1)
                order = np.lexsort((ids[at], -score, row))
                row, at, score = row[order], at[order], score[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                best = rank < k
                found.append(np.rec.fromarrays([own[row[best]], ids[at[best]], score[best]], names="q,v,s"))
        best = np.concatenate(found) if found else np.rec.fromarrays([np.zeros(0, np.int64)] * 2 + [np.zeros(0)], names="q,v,s")
        return pa.table({"query_id": pa.array(best["q"]), "vec_id": pa.array(best["v"]), "score": pa.array(best["s"])})

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """``id, vector`` of the rows (``vec_id, embedding``) that can be compared."""
    part = F.col("vector")
    least, most, endless = F.array_min(part), F.array_max(part), F.lit(float("inf")).cast("float")
    # NaN counts as the largest number. Asking for a part that is not there gives NULL where a part is NULL.
    finite = (least > -endless) & (most < endless) & ~F.array_contains(part, endless)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast("array<float>").alias("vector"))
    return rows.filter(F.col("id").isNotNull() & finite & ((least != 0) | (most != 0)))


def nearest(vectors: DataFrame, queries: DataFrame, folder: str, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for every row of ``queries``.

    Both tables have ``vec_id, embedding``; a query never finds its own id.
    """
    spark = vectors.sparkSession
    result = "query_id bigint, rank int, vec_id bigint, score double"
    rows = usable(vectors)
    longest = F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)) ** 0.5
    by_length = rows.groupBy(F.size("vector").alias("parts")).agg(F.count(F.lit(1)).alias("count"), longest.alias("longest"))
    lengths = by_length.orderBy(F.desc("count"), "parts").first()
    if lengths is None:
        return spark.createDataFrame([], result)
    rows = rows.filter(F.size("vector") == lengths["parts"])
    # A hash picks about twice the sample first, so that no task sends more than its share.
    share = min(1.0, 2 * SAMPLE_ROWS / lengths["count"])
    picked = rows.filter(F.pmod(F.xxhash64("vector", "id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = _matrix(picked.select("vector").orderBy(F.xxhash64("id", "vector"), "id").limit(SAMPLE_ROWS).toArrow()["vector"].combine_chunks())
    graph = fit(sample, lengths["longest"], min(MOST_LISTS, len(sample), max(1, lengths["count"] // LIST_ROWS)), lengths["count"], k)

    # Sorting by a hash first compares whole vectors only where they are equal.
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    needed = rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).select("id", "vector")
    stored = write_table(_in_bundles(needed, graph, lists_stored_in), folder, "stored")
    asked = write_table(_in_bundles(usable(queries).filter(F.size("vector") == lengths["parts"]), graph, lists_read), folder, "asked")

    # One row per bundle, at most MOST_LISTS / BUNDLE: into how many parts each side
    # is cut so that no group grows with the table or a popular list.
    sizes = stored.groupBy("bundle").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias("v")).join(
        asked.groupBy("bundle").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias("q")), "bundle"
    )

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.join(F.broadcast(sizes), "bundle").select(
            "bundle",
            "lists",
            F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(f"{own}_part"),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_part"),
            "id",
            "vector",
        )

    keys = ("bundle", "v_part", "q_part")
    met = dealt(stored, "v", "q").groupBy(*keys).cogroup(dealt(asked, "q", "v").groupBy(*keys))
    schema = "query_id bigint, vec_id bigint, score double"
    found = met.applyInArrow(lambda a, b: _scored(k)(a, b), schema).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"), new_run_folder(spark, "embedding_neighbours"))
