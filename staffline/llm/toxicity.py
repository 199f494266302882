"""Toxicity scores of whole texts by a small recurrent network.

Texts are read as overlapping windows of words, each window is scored, and a
text is as toxic as its worst window. Labels are per text and insults are rare
words in it, so training picks per toxic text the window that currently scores
highest, and per clean text the highest one and a random one.

Defined cases: NULL and texts without words have one empty window and get the
score of no evidence. With labels of one kind only, every score is that kind's
share, 0 or 1; without labels every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.arrow_text import decoded, text_portions
from staffline.llm.gru import GatedNetwork, word_features
from staffline.llm.samples import held_out, sample_by_kind, with_shortest
from staffline.llm.words import LETTERS, WordTable

WINDOW, STRIDE = 40, 30
THRESHOLD = 0.3
# About so many labelled texts of each kind are learned from, of at most this length.
SAMPLE_TOXIC, SAMPLE_CLEAN, SAMPLE_CHARS = 800, 1_600, 6_000
LEAST_EPOCHS, LEAST_STEPS, BATCH, RATE = 6, 100, 256, 0.015


def windows_of(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows of texts laid one after another.

    Returns the text of each window, and (time x window) word positions plus
    one, where 0 stands for a place past the text's end. Every text has at
    least one window, and every word is in one.
    """
    counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(lengths)), counts)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    place = first + np.arange(WINDOW)[:, None]
    return text, np.where(place < lengths[text], place + (np.cumsum(lengths) - lengths)[text] + 1, 0)


class ToxicityModel:
    """Scores texts; ``constant`` replaces the network where there was nothing to tell apart."""

    def __init__(self, network: GatedNetwork | None, constant: float = 0.0) -> None:
        self.network, self.constant = network, constant
        self.words: WordTable | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": None}

    def score(self, texts: list[str]) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), self.constant)
        if self.words is None:
            self.words = WordTable(lambda words: self.network.word_inputs(word_features(words))[1])
        found = [LETTERS.findall(t.lower()) for t in texts]
        rows = self.words.lookup([w for words in found for w in words])
        text, windows = windows_of(np.fromiter(map(len, found), np.int64, len(found)))
        table = np.concatenate([self.network.padding(), self.words.table[: len(self.words.index)]])
        windows = np.concatenate(([0], rows + 1))[windows]
        worst = np.zeros(len(texts))
        for part in range(0, len(text), 2048):
            logits = self.network.logits(table, windows[:, part : part + 2048])
            np.maximum.at(worst, text[part : part + 2048], 1 / (1 + np.exp(-logits.astype(np.float64))))
        return worst


def train(texts: list[str], labels: list[int], seed: int = 0) -> ToxicityModel:
    """Fit the network to texts labelled 0 or 1."""
    y = np.array(labels, np.float32)
    if len(y) == 0 or y.min() == y.max():
        return ToxicityModel(None, float(y[0]) if len(y) else 0.0)
    rng = np.random.default_rng(seed)
    found = [LETTERS.findall(t.lower()) for t in texts]
    index: dict[str, int] = {}
    numbers = np.array([index.setdefault(w, len(index)) for each in found for w in each], np.int64)
    words = list(index)
    owner, bucket, whole = word_features(words)
    order = np.argsort(owner, kind="stable")
    bucket, ends = bucket[order], np.cumsum(np.bincount(owner, minlength=len(words)))
    text, windows = windows_of(np.fromiter(map(len, found), np.int64, len(found)))
    windows = np.concatenate(([0], numbers + 1))[windows]

    def features(some: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The features of some of the words, numbered anew."""
        stops = ends[some]
        counts = stops - np.where(some > 0, ends[some - 1], 0)
        shift = np.repeat(stops - np.cumsum(counts), counts)
        return np.repeat(np.arange(len(some)), counts), bucket[np.arange(len(shift)) + shift], whole[some]

    network = GatedNetwork(seed)
    chance = rng.random(len(text))
    # Few texts are gone over more often, so that they teach as many steps.
    epochs = max(LEAST_EPOCHS, -(-LEAST_STEPS * BATCH // (2 * len(y))))
    for epoch in range(min(epochs, LEAST_STEPS)):
        if epoch >= 2:
            table = np.concatenate([network.padding(), network.word_inputs((np.repeat(np.arange(len(words)), np.diff(ends, prepend=0)), bucket, whole))[1]])
            chance = np.concatenate([network.logits(table, windows[:, i : i + 4096]) for i in range(0, len(text), 4096)])
        by_text = np.lexsort((-chance, text))
        top = by_text[np.unique(text[by_text], return_index=True)[1]]
        other = by_text[np.unique(text[rng.permutation(by_text)], return_index=True)[1]] if epoch < 2 else rng.permutation(len(text))[: len(y)]
        chosen = rng.permutation(np.concatenate([top, other[y[text[other]] == 0] if epoch >= 2 else other]))
        for i in range(0, len(chosen), BATCH):
            some, local = np.unique(windows[:, chosen[i : i + BATCH]], return_inverse=True)
            if some[0] == 0:
                some = some[1:]
            else:
                local = local + 1
            rate = RATE * (1 - epoch / epochs)
            network.learn(features(some - 1), local.reshape(WINDOW, -1), y[text[chosen[i : i + BATCH]]], rate)
    network.moments = {}
    return ToxicityModel(network)


def _scores(batch: pa.RecordBatch, model: ToxicityModel) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(model.score(decoded(texts)) for _, texts in text_portions(batch["text"]))])


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(_scores(batch, model))})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double")


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch, model) < threshold))

    return docs.mapInArrow(run, docs.schema)


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on a bounded sample of the labelled rows that are not held out.

    The sample takes about ``SAMPLE_TOXIC`` and ``SAMPLE_CLEAN`` labels and leaves
    out those of texts with more than ``SAMPLE_CHARS`` characters, unless a
    label has hardly any others.
    """
    known = labels.select("doc_id", "toxic").filter(~held_out(4, 2))
    chosen = sample_by_kind(known, "toxic", {1: SAMPLE_TOXIC, 0: SAMPLE_CLEAN})
    # The sample's size bounds the broadcast; texts stay where they are.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter(F.length("text") <= SAMPLE_CHARS)
    sampled = rows.limit(4 * (SAMPLE_TOXIC + SAMPLE_CLEAN)).collect()
    found = sorted((r["toxic"], r["text"]) for r in with_shortest(sampled, known, docs.select("doc_id", "text").join(known, "doc_id"), "toxic"))
    return train([text for _, text in found], [toxic for toxic, _ in found])


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that has not seen the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score_texts(docs, learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
