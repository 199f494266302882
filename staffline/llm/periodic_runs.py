"""Passages of a text that repeat themselves, word by word, over and over.

A run is a stretch of words with a period: every word equals the one a period
later, the stretch is at least two periods long, and neither neighbour can join
it. All runs of a text come from its Lyndon roots: each position begins one
longest Lyndon word in either order of the words, and a run exists where the
text agrees with itself, one such word apart, far enough to both sides. How far
it agrees is one question to the suffix tree of the text and one to that of its
reversal.

Most texts hold no long run, so words that cannot be in one are left out first:
half a run at least recurs one period on, so each of its words lies in a
sequence of ``least_length // 2`` words that occurs twice in the same stretch.

Defined cases: NULL, empty and blank texts have no words, no runs and an empty
``collapsed`` text. Words are separated by ASCII white space and compared byte
by byte. Rows that repeat are judged alike, one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.suffix_tree import Extensions, SuffixTree

LEAST_LENGTH = 12
PORTION_BYTES = 8 << 20
TREE_WORDS = 50_000
RESULT = "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def recurring(words: np.ndarray, group: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a sequence of ``size`` words that occurs twice in its group.

    Sequences are compared by hash: a clash keeps a word too many, never too few.
    """
    covered = np.zeros(len(words), bool)
    if len(words) < size:
        return covered
    hashed = group[: len(group) - size + 1].astype(np.uint64)
    for k in range(size):
        hashed = (hashed + words[k : len(words) - size + 1 + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(31)
    whole = np.flatnonzero(group[size - 1 :] == group[: len(group) - size + 1])
    order = whole[np.argsort(hashed[whole])]
    equal = hashed[order[1:]] == hashed[order[:-1]]
    twice = np.zeros(len(hashed) + size, np.int64)
    for at in (order[1:][equal], order[:-1][equal]):
        twice[at] = 1
    counts = np.cumsum(twice)
    covered[:] = counts[: len(words)] > np.concatenate([np.zeros(size, np.int64), counts[: len(words) - size]])
    return covered


def candidate_words(words: np.ndarray, group: np.ndarray, least_length: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all words that may be in a run, and the stretch that each lies in."""
    places = np.arange(len(words))
    while len(places):
        stays = recurring(words[places], group, least_length // 2)
        left, group = places[stays], group[stays]
        if not len(left):
            return left, group
        broken = np.concatenate([[True], (np.diff(left) != 1) | (np.diff(group) != 0)])
        group = np.cumsum(broken) - 1
        long = np.bincount(group)[group] >= least_length
        before, places, group = len(places), left[long], group[long]
        # Each pass may only drop words; stop where another would hardly pay.
        if len(places) > 0.9 * before:
            break
    return places, group


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For every position the next one of smaller rank: the end of its longest Lyndon word."""
    ranks = [*rank.tolist(), -1]
    after = [0] * len(ranks)
    for i in range(len(rank) - 1, -1, -1):
        own, j = ranks[i], i + 1
        while ranks[j] > own:
            j = after[j]
        after[i] = j
    return np.array(after[:-1])


def runs_between_marks(symbols: np.ndarray, marks: int) -> np.ndarray:
    """``(start, length, period)`` of all runs.

    ``symbols`` begins and ends with a mark, a number below ``marks`` that
    occurs once; runs never hold one.
    """
    size = len(symbols)
    tree = SuffixTree(symbols)
    ascending = tree.first
    descending = np.where(ascending < marks, ascending, marks + int(symbols.max()) - ascending)
    onward = Extensions(tree, ascending)
    reverse = SuffixTree(symbols[::-1].copy())
    back = Extensions(reverse, reverse.first)
    begin = np.flatnonzero(symbols >= marks)
    found = []
    for rank in (onward.place, tree.tour(descending)[0]):
        end = next_smaller(rank)[begin]
        right = onward.common(begin, end)
        left = back.common(size - begin, size - end)
        run = left + right >= end - begin
        period = (end - begin)[run]
        found.append(np.column_stack([(begin - left)[run], (left + right)[run] + period, period]))
    return np.unique(np.concatenate(found), axis=0)


def find_runs(words: np.ndarray, text: np.ndarray, least_length: int) -> np.ndarray:
    """``(start, length, period)`` of the runs in all texts, by start; ``text`` numbers each word's text."""
    places, stretch = candidate_words(words, text, least_length)
    found = [np.zeros((0, 3), np.int64)]
    cuts = np.flatnonzero(np.diff(stretch, prepend=-1)) if len(places) else np.zeros(0, np.int64)
    ends = np.append(cuts[1:], len(places))
    at = 0
    while at < len(cuts):
        stop = max(at + 1, int(np.searchsorted(ends, cuts[at] + TREE_WORDS, "right")))
        inside = np.arange(cuts[at], ends[stop - 1])
        before = np.searchsorted(cuts[at:stop], inside, "right")  # the marks in front of each word
        marks = stop - at + 1
        symbols = np.empty(len(inside) + marks, np.int64)
        place = np.full(len(symbols), -1)
        spot = np.arange(len(inside)) + before
        symbols[spot] = np.unique(words[places[inside]], return_inverse=True)[1] + marks
        place[spot] = places[inside]
        symbols[place < 0] = np.arange(marks)
        runs = runs_between_marks(symbols, marks)
        runs = runs[runs[:, 1] >= least_length]
        runs[:, 0] = place[runs[:, 0]]
        found.append(runs)
        at = stop
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and the number of words before each text and in all."""
    lists = pc.ascii_split_whitespace(texts)
    words, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    # White space at either end of a text leaves an empty word there.
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    ends = np.cumsum(full)[np.cumsum(sizes) - 1] if len(words) else np.zeros(len(sizes), np.int64)
    return words.filter(pa.array(full)), np.concatenate([[0], ends])


def collapse(texts: pa.Array, least_length: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without those that only repeat a run's first period."""
    words, bounds = split_words(texts)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    runs = find_runs(codes, text, least_length)
    repeats = np.zeros(len(codes) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeats[:-1]) == 0
    left = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)])[bounds], pa.int32()), words.filter(pa.array(kept)))
    owner = text[runs[:, 0]]
    columns = [pa.array(c) for c in (runs[:, 0] - bounds[owner], runs[:, 1], runs[:, 2])]
    rows = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rows), pc.binary_join(left, " ")


def collapse_runs(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    ``runs`` are those of at least ``least_length`` words, by start and then by
    period, with positions counted in words from 0. ``collapsed`` joins the
    words that are left, when each run keeps its first period only, by spaces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            before = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))])
            first = 0
            while first < len(texts):
                stop = max(first + 1, int(np.searchsorted(before, before[first] + PORTION_BYTES, "right")) - 1)
                runs, collapsed = collapse(texts.slice(first, stop - first), least_length)
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, stop - first), "runs": runs, "collapsed": collapsed})
                first = stop

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, RESULT)


def summarise_runs(found: DataFrame) -> DataFrame:
    """One flat row for each row of ``collapse_runs``: the longest run, and digests of all runs and of the text left."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
