"""SentencePiece encoding and decoding for merge-type vocabularies.

A text is cut where no piece of the vocabulary can cross: before a word's leading
spaces, around line breaks, and before marks that follow no letter in any piece.
Each part is encoded by a score-ordered
agenda of adjacent symbol pairs: the best-scoring merge comes first, the
leftmost on ties. Parts repeat all over a corpus, so each worker keeps those it
met lately. New parts are checked against the sentencepiece library once per
Arrow batch, and the library's ids hold should the two ever differ.

Defined cases: NULL counts as empty; an empty text has only the begin and end
ids. Characters outside the vocabulary become their UTF-8 bytes.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.arrow_text import decoded, text_portions

SPACE = "▁"  # stands for a space inside pieces
LETTER, MARKS = "A-Za-zÀ-ɏ", ",.;:!?*#$%&"
SHORT = 48
NEVER = math.inf
KEPT_PARTS = 700_000


class PieceTokenizer:
    """Encodes and decodes with the vocabulary of one model file."""

    def __init__(self, model_file: str) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        lib, n = self.library, self.library.get_piece_size()
        self.bos, self.eos = lib.bos_id(), lib.eos_id()
        pieces = [lib.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (lib.is_control(i) or lib.is_byte(i) or lib.is_unknown(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.costs = {pieces[i]: -lib.get_score(i) for i in plain}
        self.byte_ids = {int(pieces[i][3:-1], 16): i for i in range(n) if lib.is_byte(i)}
        self.output = [b""] * n
        for i in plain:
            self.output[i] = pieces[i].replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.output[i] = bytes([byte])
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p, re.S) for p in self.ids):
            raise ValueError("the vocabulary has pieces that run over a word's end")
        joined = {mark for p in self.ids for mark in re.findall(f"(?<=[{LETTER}])[{MARKS}]", p)}
        marks = "".join(set(MARKS) - joined) or "\n"
        self.parts = re.compile(f"{SPACE}*[{LETTER}]+(?=[{marks}])|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.known: dict[str, bytes] = {}

    def merge(self, part: str) -> list[int]:
        """The ids of one part, by merging its best adjacent pair again and again."""
        symbols = self._merge_short(list(part)) if len(part) <= SHORT else self._merge_long(part)
        out: list[int] = []
        for symbol in symbols:
            known = self.ids.get(symbol)
            out += [known] if known is not None else [self.byte_ids[b] for b in symbol.encode("utf-8", "replace")]
        return out

    def _merge_short(self, symbols: list[str]) -> list[str]:
        """The agenda as a plain list of pair costs, which beats a heap for single words."""
        cost = self.costs.get
        agenda = [cost(a + b, NEVER) for a, b in itertools.pairwise(symbols)]
        while agenda and (best := min(agenda)) < NEVER:
            at = agenda.index(best)
            symbols[at] += symbols.pop(at + 1)
            del agenda[at]
            if at:
                agenda[at - 1] = cost(symbols[at - 1] + symbols[at], NEVER)
            if at < len(agenda):
                agenda[at] = cost(symbols[at] + symbols[at + 1], NEVER)
        return symbols

    def _merge_long(self, part: str) -> list[str]:
        """The agenda as a heap, for parts such as lines of text without spaces."""
        symbols = list(part)
        before, after = list(range(-1, len(part) - 1)), list(range(1, len(part) + 1))
        costs, agenda = self.costs, []
        for left in range(len(part) - 1):
            joined = symbols[left] + symbols[left + 1]
            if joined in costs:
                agenda.append((costs[joined], left, left + 1, joined))
        heapq.heapify(agenda)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            # A pair is stale once either of its symbols has taken part in a merge.
            if not symbols[left] or not symbols[right] or after[left] != right or symbols[left] + symbols[right] != joined:
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = beyond = after[right]
            if beyond < len(symbols):
                before[beyond] = left
            for a, b in ((before[left], left), (left, beyond)):
                if a >= 0 and b < len(symbols):
                    wider = symbols[a] + symbols[b]
                    if wider in costs:
                        heapq.heappush(agenda, (costs[wider], a, b, wider))
        return [symbol for symbol in symbols if symbol]

    def _learn(self, parts: set[str]) -> None:
        """Encode parts not met lately and compare them with the library."""
        new = list(parts)
        found = [self.merge(part) for part in new]
        # After a line break the library adds nothing to a part, so what it
        # encodes there is the part alone.
        head = self.library.encode("\n")
        checked = self.library.encode(["\n" + part for part in new], num_threads=1)
        for part, ids, ours in zip(new, checked, found, strict=True):
            theirs = ids[len(head) :]
            self.known[part] = np.array(ours if ours == theirs else theirs, np.uint32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids with the begin and end ids, as unsigned 32-bit numbers."""
        found = [self.parts.findall((SPACE + t.replace(" ", SPACE)) if t else "") for t in texts]
        distinct = set().union(*found)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > KEPT_PARTS:
            self.known.clear()
            new = distinct
        if new:
            self._learn(new)
        ends = [np.array([i], np.uint32).tobytes() for i in (self.bos, self.eos)]
        return [np.frombuffer(ends[0] + b"".join(map(self.known.__getitem__, parts)) + ends[1], np.uint32) for parts in found]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; control ids give nothing and the first space is the encoder's own."""
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@functools.lru_cache(maxsize=2)
def tokenizer(model_file: str) -> PieceTokenizer:
    """One tokenizer per worker process and model, with the parts it has met."""
    return PieceTokenizer(model_file)


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs`` (``doc_id, text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = tokenizer(model_file)
        for batch in batches:
            counts, coded, plain = [], [], []
            for _, texts in text_portions(batch["text"]):
                for ids in pieces.encode(decoded(texts)):
                    counts.append(len(ids))
                    coded.append(hashlib.sha256(ids.astype("<u4", copy=False).tobytes()).hexdigest())
                    plain.append(hashlib.sha256(pieces.decode(ids).encode("utf-8", "replace")).hexdigest())
            columns = {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(coded, pa.string()), "decoded_sha256": pa.array(plain, pa.string())}
            yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of what they decode to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
