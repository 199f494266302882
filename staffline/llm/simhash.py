"""Near-duplicate classes by SimHash, found through Golay-code keys.

A text's 64-bit fingerprint holds, per bit, the majority over the hashes of
its word shingles. Two texts link when their fingerprints differ in at most
``MAX_BITS`` = 4 bits, and linked texts form classes.

Finding the links without comparing all pairs: the fingerprint is cut into
three segments. Four differing bits leave either one segment untouched, or
exactly one error in each of at least two segments. The first case meets on the
segment itself. For the second, the perfect binary Golay code maps every 23-bit
word to one of 4,096 codewords within three bits. A word one bit away lies in
the cell of one of at most six codewords, so each fingerprint gets a few keys
per pair of segments, and any two that must meet share one. Rows that share a
key are compared exactly. Only classes are needed, so rows of one key return
a star of links per local class and never all their pairs.

Defined cases: a text with fewer words than a shingle is one shingle; a text
without words has fingerprint zero and links like any other. NULL counts as
empty. Rows without ``doc_id`` get a fingerprint and no class.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.arrow_text import text_portions
from staffline.llm.components import components
from staffline.sources.store import new_run_folder, write_table

MAX_BITS = 4
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GOLAY_GENERATOR = 0b101011100011
# Rows of one key that are compared in one task; a key with more is split into
# blocks, and pairs of blocks are compared in tasks of their own.
BLOCK_ROWS = 8192
MOST_BROADCAST = 100_000  # rows of two numbers


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """The text's SimHash: bit i is 1 if set in over half of its shingles' XXH64 values."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - words_per_shingle + 1)
    spans = zip(starts[:count].tolist(), ends[-count:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in spans], np.uint64)
    votes = np.zeros(64, np.int64)
    for part in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id, fp`` for every row; ``fp`` holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, words_per_shingle) for _, texts in text_portions(batch["text"]) for t in texts]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fp": pa.array(np.array(found, np.uint64).view(np.int64))})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, fp bigint")


@functools.cache
def golay_cells() -> np.ndarray:
    """For every 23-bit word, the number of the codeword within three bits of it."""
    numbers = np.arange(4096, dtype=np.uint32)
    codewords = np.zeros(4096, np.uint32)
    for bit in range(12):
        codewords ^= ((numbers >> bit) & 1) * np.uint32(GOLAY_GENERATOR << bit)
    errors = np.array([sum(1 << i for i in places) for n in range(4) for places in itertools.combinations(range(23), n)], np.uint32)
    cells = np.empty(1 << 23, np.int16)
    cells[codewords[:, None] ^ errors[None, :]] = numbers[:, None].astype(np.int16)
    return cells


def _near_cells(segment: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, cell)`` of every cell that holds a segment or one of its neighbours one bit away."""
    flips = np.concatenate(([0], 1 << np.arange(width))).astype(np.uint32)
    cells = np.sort(golay_cells()[segment[:, None] ^ flips], axis=1)
    first = np.ones(cells.shape, bool)
    first[:, 1:] = cells[:, 1:] != cells[:, :-1]
    return np.nonzero(first)[0], cells[first].astype(np.int64)


def join_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` such that fingerprints within ``MAX_BITS`` bits share a key."""
    every = np.arange(len(fps))
    parts = [((fps >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.uint32) for low, width in SEGMENTS]
    rows, keys = [every] * 3, [part.astype(np.int64) << 3 | kind for kind, part in enumerate(parts)]
    own = [golay_cells()[part].astype(np.int64) for part in parts]
    near = [_near_cells(part, width) for part, (_, width) in zip(parts, SEGMENTS, strict=True)]
    for kind, (i, j) in enumerate(((0, 1), (0, 2), (1, 2)), start=3):
        # One side spreads the first segment and the other side the second, so
        # a pair meets on (cell of one, cell of the other) with few keys each.
        (row_i, cell_i), (row_j, cell_j) = near[i], near[j]
        other = cell_j != own[j][row_j]
        rows += [row_i, row_j[other]]
        keys += [(cell_i << 12 | own[j][row_i]) << 3 | kind, (own[i][row_j] << 12 | cell_j)[other] << 3 | kind]
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(fps: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp, node = (batch[name].to_numpy(zero_copy_only=False) for name in ("fp", "node"))
            rows, keys = join_keys(fp.view(np.uint64))
            yield pa.record_batch({"key": pa.array(keys), "fp": pa.array(fp[rows]), "node": pa.array(node[rows])})

    return fps.mapInArrow(run, "key bigint, fp bigint, node bigint")


def _stars(fps: np.ndarray, nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links from each member of a class among these rows to its smallest node."""
    left = np.arange(len(fps))
    while len(left) > 1:
        members, left = [left[:1]], left[1:]
        for reached in members:  # grows while rows are reached
            for part in range(0, len(reached), 64):
                near = (np.bitwise_count(fps[reached[part : part + 64], None] ^ fps[left]) <= MAX_BITS).any(axis=0)
                if near.any():
                    members.append(left[near])
                    left = left[~near]
        found = nodes[np.concatenate(members)]
        if len(found) > 1:
            yield found, np.full(len(found), found.min())


def _links(groups: np.ndarray, fps: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``groups``; rows come sorted by group."""
    bounds = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))
    sizes = np.diff(bounds)
    a, b = [], []
    small = np.repeat(sizes <= 16, sizes)
    for step in range(1, 16):
        near = small[step:] & (groups[step:] == groups[:-step])
        if not near.any():
            break
        near &= np.bitwise_count(fps[step:] ^ fps[:-step]) <= MAX_BITS
        at = np.flatnonzero(near)
        a.append(nodes[at])
        b.append(nodes[at + step])
    for start, size in zip(bounds[:-1][sizes > 16], sizes[sizes > 16], strict=True):
        for x, y in _stars(fps[start : start + size], nodes[start : start + size]):
            a.append(x)
            b.append(y)
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *a]), np.concatenate([empty, *b])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among rows of one group; a group may run over several batches."""
    held: list[np.ndarray] = []

    def out(part: list[np.ndarray]) -> pa.RecordBatch:
        a, b = _links(part[0], part[1].view(np.uint64), part[2])
        pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1) if len(a) else np.zeros((2, 0), np.int64)
        return pa.record_batch({"a": pa.array(pairs[0]), "b": pa.array(pairs[1])})

    for batch in batches:
        rows = [batch[name].to_numpy(zero_copy_only=False) for name in ("grp", "fp", "node")]
        rows = [np.concatenate(pair) for pair in zip(held, rows, strict=True)] if held else rows
        cut = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        if cut:
            yield out([x[:cut] for x in rows])
        held = [x[cut:] for x in rows]
    if held and len(held[0]):
        yield out(held)


def links(fps: DataFrame) -> DataFrame:
    """``a, b``: node pairs that connect all fingerprints within ``MAX_BITS`` bits.

    ``fps`` has one row ``fp, node`` per distinct fingerprint. The rows of a key
    that holds more than ``BLOCK_ROWS`` are dealt to blocks of about that size,
    and every two blocks meet in a group of their own, so no task grows with the
    table. A sample finds those keys: it decides how rows are spread and never
    which are compared.
    """
    sample = 16
    keyed = _keyed(fps)
    sizes = _keyed(fps.filter(F.pmod(F.xxhash64("fp"), F.lit(sample)) == 0)).groupBy("key").count().checkpoint()
    large = sizes.filter(F.col("count") * sample > BLOCK_ROWS).select("key", F.ceil(F.col("count") * sample / BLOCK_ROWS).cast("int").alias("blocks"))
    if large.count() <= MOST_BROADCAST:
        large = F.broadcast(large)
    mine = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    met = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.greatest(mine, other) * 65_536 + F.least(mine, other))
    )
    grouped = (
        keyed.join(large, "key", "left")
        .select("key", "fp", "node", F.explode(met).alias("met"))
        .select(F.xxhash64("key", "met").alias("grp"), "fp", "node")
    )
    # Two keys that fall on one group value only add rows to compare.
    return grouped.repartition("grp").sortWithinPartitions("grp").mapInArrow(_compare, "a bigint, b bigint")


def near_duplicate_classes(docs: DataFrame, folder: str, words_per_shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own included.
    """
    prints = write_table(fingerprints(docs, words_per_shingle), folder, "fingerprints")
    distinct = write_table(prints.filter("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("node")), folder, "distinct")
    found = components(links(distinct))
    # Stored, so that the last join has plain scans on both sides and Spark can
    # split the partition of a fingerprint that very many copies share.
    classes = write_table(
        distinct.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id")), folder, "classes"
    )
    return prints.join(classes, "fp", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def keep_first_of_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is its class's smallest, with all their columns; rows without id stay."""
    later = classes.filter("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate class."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_classes(docs, new_run_folder(spark, "near_duplicates"))
