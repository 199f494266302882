"""Language identification with spans for mixed-language text.

Each distinct word is scored per language by its character n-grams. The
script of its letters first narrows the languages that come into question, and
Viterbi decoding with a penalty for switching labels every word of the text, so
that passages in another language become spans of their own. A text's language
is the one that covers most of its letters.

Defined cases: NULL and texts without a letter are ``und`` with score 0. Words
in a script that no learned language uses may belong to any language. Ties go
to the language that sorts first. Without learned languages every text is ``und``.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.arrow_text import decoded, text_portions
from staffline.llm.samples import held_out, sample_by_kind, with_shortest
from staffline.llm.words import LETTERS, WordTable, ngram_buckets

UNDETERMINED = "und"
NGRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
# Longer texts are labelled in stretches of this many words at the same time.
STRETCH_WORDS = 2048
# A text fits its language if its mean n-gram is no farther than this part of the
# way from the language's own n-grams to unseen ones; short texts get more room.
MOST_STRANGE, SHORT_ROOM = 0.33, 5.0
# About this many texts per language are learned from, of at most this length.
SAMPLE_PER_LANGUAGE = 400
SAMPLE_CHARS = 20_000

# First code points of Unicode ranges and the script each one starts.
SCRIPT_STARTS = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0900, "Devanagari"),
    (0x0980, "Indic"),
    (0x0E00, "Thai"),
    (0x0E80, "Other"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "Latin"),
    (0x2C60, "Other"),
    (0x3040, "Kana"),
    (0x3100, "Other"),
    (0x3400, "Han"),
    (0xA000, "Other"),
    (0xAC00, "Hangul"),
    (0xD800, "Other"),
    (0xF900, "Han"),
    (0xFB00, "Other"),
    (0x20000, "Han"),
)
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})
_STARTS = np.array([start for start, _ in SCRIPT_STARTS])
_SCRIPT = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS])


def scripts_of(words: list[str]) -> np.ndarray:
    """The script number of each word's first letter."""
    first = np.fromiter((ord(w[0]) for w in words), np.int64, len(words))
    return _SCRIPT[np.searchsorted(_STARTS, first, "right") - 1]


@dataclasses.dataclass
class LanguageModel:
    """Log-likelihoods of character n-grams, and the scripts each language is written in."""

    languages: list[str]
    ngrams: np.ndarray  # bucket x language
    scripts: np.ndarray  # script x language, True where the language uses it
    least_fit: np.ndarray  # per language: the lowest mean log-likelihood of its texts' n-grams

    def word_rows(self, words: list[str]) -> np.ndarray:
        """Per word: one log-likelihood per language, then the numbers of n-grams and of letters (0: no word)."""
        owner, bucket = ngram_buckets([w.lower() for w in words], NGRAMS, BUCKETS)
        rows = np.zeros((len(words), len(self.languages) + 2), np.float32)
        if not words:
            return rows
        for k in range(len(self.languages)):
            rows[:, k] = np.bincount(owner, self.ngrams[bucket, k], len(words))
        possible = self.scripts[scripts_of(words)]
        possible |= ~possible.any(axis=1, keepdims=True)
        rows[:, :-2][~possible] = -1e4
        rows[:, -2] = np.bincount(owner, minlength=len(words))
        rows[:, -1] = [sum(map(str.isalpha, w)) for w in words]
        return rows


def train(texts: list[str], languages: list[str]) -> LanguageModel:
    """Count the n-grams of the distinct words of each text."""
    names = sorted(set(languages))
    counts = np.full((BUCKETS, len(names)), 0.5)
    used = np.zeros((len(SCRIPTS), len(names)))
    for text, language in zip(texts, languages, strict=True):
        k = names.index(language)
        words = list(set(LETTERS.findall(text.lower())))
        if words:
            counts[:, k] += np.bincount(ngram_buckets(words, NGRAMS, BUCKETS)[1], minlength=BUCKETS)
            used[:, k] += np.bincount(scripts_of(words), minlength=len(SCRIPTS))
    share = used / np.maximum(used.sum(axis=0), 1)
    logs = np.log(counts / counts.sum(axis=0)) if names else counts
    seen = counts - 0.5
    typical = (seen * logs).sum(axis=0) / np.maximum(seen.sum(axis=0), 1)
    least_fit = typical + MOST_STRANGE * (logs.min(axis=0) - typical)
    return LanguageModel(names, logs.astype(np.float32), share > 0.01, least_fit)


def _advance(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, best: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Follow several stretches of words from the state ``best`` (stretch x language) each begins in.

    The stretches, longest first, advance together, one word a step, so that a
    step only touches those that still have words. Returns where each language
    of each word came from, stretch after stretch, and the final states.
    """
    width = scores.shape[1]
    came = np.zeros((lengths.sum(), width), np.int8 if width < 128 else np.int32)
    own = np.cumsum(lengths) - lengths
    taken = np.zeros(len(lengths))
    stay = np.arange(width)
    for t, n in enumerate(_going(lengths)):
        now = best[:n]
        top = now.argmax(axis=1)[:, None]
        switched = np.take_along_axis(now, top, 1) - penalty
        came[own[:n] + t] = np.where(now >= switched, stay, top)
        now = np.maximum(now, switched) + scores[starts[:n] + t]
        most = now.max(axis=1)
        best[:n] = now - most[:, None]
        taken[:n] += most
    return came, best + taken[:, None]


def _going(lengths: np.ndarray) -> np.ndarray:
    """How many of the stretches, longest first, still have a word at each step."""
    return np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")


def label_words(scores: np.ndarray, lengths: np.ndarray, penalty: float = SWITCH_PENALTY, most_words: int = STRETCH_WORDS) -> np.ndarray:
    """The best language number of every word of several texts.

    ``scores`` (word x language) holds the texts one after another, ``lengths``
    their numbers of words. Texts of more than ``most_words`` words are cut into
    stretches, which are followed at the same time, once from every language
    that the stretch before may end in. The best way through all stretches of a
    text is then picked from their ends, so cutting changes no result.
    """
    width = scores.shape[1]
    pieces = np.maximum(-(-lengths // most_words), 1)
    text = np.repeat(np.arange(len(lengths)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begins = (np.cumsum(lengths) - lengths)[text] + nth * most_words
    sizes = np.minimum(lengths[text] - nth * most_words, most_words)

    # A whole text begins in any language at no cost, a stretch in one given language.
    tries = np.where(pieces[text] > 1, width, 1)
    first = np.cumsum(tries) - tries
    piece = np.repeat(np.arange(len(text)), tries)
    entry = np.arange(len(piece)) - first[piece]
    fixed = (tries[piece] > 1)[:, None] & (entry[:, None] != np.arange(width))
    order = np.argsort(-sizes[piece], kind="stable")
    place = np.argsort(order)
    runs = sizes[piece][order]
    came, ends = _advance(scores, begins[piece][order], runs, np.where(fixed, -np.inf, 0.0)[order].astype(np.float32), penalty)

    chosen, last = place[first], ends[place[first]].argmax(axis=1)
    for start, count in zip((np.cumsum(pieces) - pieces)[pieces > 1], pieces[pieces > 1], strict=True):
        chosen[start : start + count], last[start : start + count] = _through(
            ends[place[first[start] : first[start] + count * tries[start]]].reshape(count, tries[start], width),
            place[first[start] : first[start] + count * tries[start]].reshape(count, tries[start]),
        )

    labels = np.zeros(len(scores), np.int64)
    longest = np.argsort(-sizes, kind="stable")
    own, at, here = (np.cumsum(runs) - runs)[chosen[longest]], begins[longest], last[longest]
    going = _going(sizes[longest])
    for t in range(len(going) - 1, -1, -1):
        n = going[t]
        labels[at[:n] + t] = here[:n]
        here[:n] = came[own[:n] + t, here[:n]]
    return labels


def _through(ends: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The run of each stretch on a text's best way, and the language it ends in.

    ``ends`` (stretch x entry x exit) holds the value of every way through a
    stretch, ``runs`` (stretch x entry) the number of the run it came from.
    """
    state, entries = np.zeros(ends.shape[2]), []
    for ways in ends:
        sums = state[: len(ways), None] + ways
        entries.append(sums.argmax(axis=0))
        state = sums.max(axis=0)
        state -= state.max()
    chosen, last = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
    language = state.argmax()
    for i in range(len(ends) - 1, -1, -1):
        last[i], language = language, entries[i][language]
        chosen[i] = runs[i, language]
    return chosen, last


class Labeller:
    """Applies a model to texts; keeps the scores of words seen lately."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.words = model, WordTable(model.word_rows)

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """``(start, end, language)`` of the text's passages, by character position."""
        found = [m.span() for m in LETTERS.finditer(text)]
        rows = self.words.rows([text[a:b] for a, b in found])
        labels = label_words(rows[:, :-2], np.array([len(rows)]))
        out: list[tuple[int, int, str]] = []
        for (a, b), k in zip(found, labels, strict=True):
            name = self.model.languages[k]
            out[-1:] = [(out[-1][0], b, name)] if out and out[-1][2] == name else [*out[-1:], (a, b, name)]
        return out

    def classify(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's language, the share of its letters in that language, and whether they fit it."""
        found = [LETTERS.findall(t) for t in texts]
        if not self.model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        lengths = np.fromiter(map(len, found), np.int64, len(texts))
        rows = self.words.rows([w for words in found for w in words])
        labels = label_words(rows[:, :-2], lengths)
        width = len(self.model.languages)
        text = np.repeat(np.arange(len(texts)), lengths)
        letters = np.bincount(text * width + labels, rows[:, -1], len(texts) * width).reshape(-1, width)
        total, top = letters.sum(axis=1), letters.argmax(axis=1)
        names = [self.model.languages[k] if n else UNDETERMINED for k, n in zip(top, total, strict=True)]
        own = labels == top[text]
        likelihood = np.bincount(text[own], rows[own, labels[own]], len(texts))
        ngrams = np.maximum(np.bincount(text[own], rows[own, -2], len(texts)), 1)
        fits = likelihood / ngrams >= self.model.least_fit[top] - SHORT_ROOM / np.sqrt(ngrams)
        return names, letters.max(axis=1) / np.maximum(total, 1), fits


def _classified(batch: pa.RecordBatch, labeller: Labeller) -> tuple[list[str], np.ndarray, np.ndarray]:
    names, scores, fits = [], [np.zeros(0)], [np.zeros(0, bool)]
    for _, texts in text_portions(batch["text"]):
        some, score, fit = labeller.classify(decoded(texts))
        names += some
        scores.append(score)
        fits.append(fit)
    return names, np.concatenate(scores), np.concatenate(fits)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(model)
        for batch in batches:
            names, scores, _ = _classified(batch, labeller)
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double"
    )


def keep_identified(docs: DataFrame, model: LanguageModel, least_share: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose language covers ``least_share`` of the letters and fits them.

    This leaves out texts in languages that the model has not learned, as far as
    their n-grams differ from the learned ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(model)
        for batch in batches:
            names, scores, fits = _classified(batch, labeller)
            known = pc.not_equal(pa.array(names, pa.string()), UNDETERMINED)
            yield batch.filter(pc.and_(known, pa.array((scores >= least_share) & fits)))

    return docs.mapInArrow(run, docs.schema)


def learn(docs: DataFrame) -> LanguageModel:
    """Fit a model on a bounded sample of the rows that have a ``lang`` and are not held out.

    The sample takes about ``SAMPLE_PER_LANGUAGE`` texts per language and leaves
    out those of more than ``SAMPLE_CHARS`` characters, unless a language has
    hardly any others.
    """
    known = docs.select("doc_id", "lang", "text").filter(~held_out(5, 0))
    rows = sample_by_kind(known, "lang", SAMPLE_PER_LANGUAGE).filter(F.length("text") <= SAMPLE_CHARS).collect()
    rows = sorted(with_shortest(rows, known, known, "lang"), key=lambda r: (r["lang"], r["text"]))
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify(docs, learn(docs))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
