"""Best-fit packing of texts into training sequences of fixed length.

Texts longer than a sequence are cut into full sequences and a rest. Rests and
short texts go, longest first, to the open sequence with the least room that
still takes them. A sequence never holds two texts of one source or of one
duplicate cluster: it carries bitmaps of both, and where the tightest sequence
conflicts, the search goes on to the next one up until a compatible one is found
or a new one opens.

Rows are dealt evenly to tasks, in an order that mixes sources, and each run of
``BLOCK_ROWS`` rows is packed by itself, so the work is linear and no source,
however frequent, meets in one place.

Defined cases: NULL and empty texts take no room but get a place. Pieces of one
text may follow in other sequences; ``start`` gives their offset. A NULL source
or cluster conflicts with nothing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.exact_dedup import text_digest

SEQUENCE_BYTES = 8192
BLOCK_ROWS = 8192
CHUNK_BINS = 64
RESULT = "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint"


class OpenSequences:
    """Open bins by free room, in chunks that know what all their bins hold.

    Where every bin of a chunk has an item's source or cluster, the chunk is
    passed over at once. With few sources most bins conflict, and looking at
    them one by one would take time that grows with the square of the items.
    """

    def __init__(self) -> None:
        self.chunks: list[list[tuple[int, int]]] = [[]]  # (free room, bin), ascending throughout
        self.common: list[tuple[int, int]] = [(-1, -1)]  # bits that all bins of a chunk have, or fewer
        self.held: list[tuple[int, int]] = []

    def shared(self, chunk: list[tuple[int, int]]) -> tuple[int, int]:
        sources = clusters = -1
        for _, number in chunk:
            sources &= self.held[number][0]
            clusters &= self.held[number][1]
        return sources, clusters

    def take(self, size: int, source: int, cluster: int) -> tuple[int, int] | None:
        """Remove and return the tightest bin with ``size`` room that has neither bit."""
        for c in range(bisect_left(self.chunks, (size, -1), key=lambda chunk: chunk[-1] if chunk else (-1, -1)), len(self.chunks)):
            if self.common[c][0] & source or self.common[c][1] & cluster:
                continue
            chunk = self.chunks[c]
            for at in range(bisect_left(chunk, (size, -1)), len(chunk)):
                sources, clusters = self.held[chunk[at][1]]
                if not (sources & source or clusters & cluster):
                    found = chunk.pop(at)
                    if not chunk and len(self.chunks) > 1:
                        del self.chunks[c], self.common[c]
                    return found
            self.common[c] = self.shared(chunk)
        return None

    def put(self, free: int, number: int) -> None:
        c = min(bisect_left(self.chunks, (free, number), key=lambda chunk: chunk[-1] if chunk else (-1, -1)), len(self.chunks) - 1)
        chunk = self.chunks[c]
        insort(chunk, (free, number))
        sources, clusters = self.held[number]
        self.common[c] = (self.common[c][0] & sources, self.common[c][1] & clusters)
        if len(chunk) > 2 * CHUNK_BINS:
            self.chunks[c : c + 1] = [chunk[:CHUNK_BINS], chunk[CHUNK_BINS:]]
            self.common[c : c + 1] = [self.shared(part) for part in self.chunks[c : c + 2]]


def best_fit(sizes: Sequence[int], groups: Sequence[tuple[int, int]], capacity: int) -> list[int]:
    """The bin of each item, none larger than ``capacity``.

    ``groups`` holds each item's source and cluster as bitmaps of one bit, or 0
    for none; no bin gets the same bit twice.
    """
    bins = OpenSequences()
    chosen = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, (source, cluster) = sizes[item], groups[item]
        if found := bins.take(size, source, cluster):
            free, number = found
            sources, clusters = bins.held[number]
            bins.held[number] = (sources | source, clusters | cluster)
        else:
            free, number = capacity, len(bins.held)
            bins.held.append((source, cluster))
        bins.put(free - size, number)
        chosen[item] = number
    return chosen


def _bits(values: list) -> list[int]:
    """One bit per distinct value, none for NULL."""
    numbers: dict = {}
    return [0 if v is None else 1 << numbers.setdefault(v, len(numbers)) for v in values]


def _pack_block(rows: pa.Table, capacity: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """Pieces with their sequences, and how many sequences they fill."""
    length = rows["length"].to_numpy()
    full = length // capacity
    rest = length - full * capacity
    # A text that fills its sequences exactly has no rest; an empty one does.
    items = np.flatnonzero((rest > 0) | (full == 0))
    pairs = list(zip(_bits(rows["source"].to_pylist()), _bits(rows["cluster"].to_pylist()), strict=True))
    bins = np.array(best_fit(rest[items].tolist(), [pairs[i] for i in items], capacity), np.int64)
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(rest[items][order]) - rest[items][order]
    opens = np.concatenate(([True], np.diff(bins[order]) > 0))[: len(order)]
    offset = np.empty(len(items), np.int64)
    offset[order] = before - np.maximum.accumulate(np.where(opens, before, 0))
    owner = np.repeat(np.arange(len(length)), full)
    piece = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)
    shared = int(bins.max(initial=-1)) + 1
    columns = {
        "doc_id": rows["doc_id"].combine_chunks().take(pa.array(np.concatenate([owner, items]))),
        "piece": pa.array(np.concatenate([piece, full[items]]).astype(np.int32)),
        "start": pa.array(np.concatenate([piece, full[items]]) * capacity),
        "length": pa.array(np.concatenate([np.full(len(owner), capacity), rest[items]])),
        "sequence_id": pa.array(first_sequence + np.concatenate([shared + np.arange(len(owner)), bins])),
        "offset": pa.array(np.concatenate([np.zeros(len(owner), np.int64), offset])),
    }
    return pa.record_batch(columns), shared + len(owner)


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Sequences for every row of ``items`` (``doc_id, length, source, cluster``).

    Returns one row per piece: ``doc_id, piece, start, length`` say which part of
    which text it is, ``sequence_id, offset`` where it goes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []
        waiting = 0
        for batch in batches:
            while len(batch):
                part = batch.slice(0, BLOCK_ROWS - waiting)
                held.append(part)
                waiting += len(part)
                batch = batch.slice(len(part))
                if waiting == BLOCK_ROWS:
                    packed, used = _pack_block(pa.Table.from_batches(held), capacity, sequence)
                    held, waiting, sequence = [], 0, sequence + used
                    yield packed
        if held:
            yield _pack_block(pa.Table.from_batches(held), capacity, sequence)[0]

    tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mixed = items.repartition(tasks).sortWithinPartitions(F.xxhash64("doc_id", "cluster"), "doc_id")
    return mixed.mapInArrow(run, RESULT)


def pack_texts(docs: DataFrame, capacity: int = SEQUENCE_BYTES) -> DataFrame:
    """Pack ``docs`` (``doc_id, text, source``) for a model that reads bytes.

    Texts that are equal up to white space form a duplicate cluster.
    """
    text = F.coalesce("text", F.lit(""))
    return pack(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.octet_length(text).cast("bigint").alias("length"),
            F.col("source").cast("string").alias("source"),
            F.when(text != "", F.xxhash64(text_digest(F.col("text")))).alias("cluster"),
        ),
        capacity,
    )


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences that hold every document whole."""
    return pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
