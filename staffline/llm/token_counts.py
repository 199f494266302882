"""Token counts per section of a text, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the text has in training.
So a text is encoded once, the tokens' character spans come from their byte
lengths, and an interval join gives each token to a section. A token that
crosses a boundary goes to the section of its ``last`` character by default, so
that a space or line break joined to a word counts with that word, or to that
of its ``first`` one. Either way section counts add up to the text's count.

Defined cases: NULL and empty texts have one section without tokens. Sections
must not overlap; tokens outside every section count only in the total. White
space of any length is encoded as the pattern says, without its backtracking.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.arrow_text import decoded, text_portions

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What the pattern's \s stands for, in runs that would exhaust the pattern's stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")
ONE_PIECE = "(?s).+"
RESULT = "doc_id bigint, n_tokens bigint, sections array<struct<start:int,end:int,tokens:int>>"


@functools.lru_cache(maxsize=4)
def encoder(rank_file: str, pattern: str = PATTERN) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A byte-level encoder and the number of bytes of each of its tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), sizes


def encode(text: str, rank_file: str) -> list[int]:
    """The text's tokens. All of a long run of white space but its last character is one piece, or all of it at the end."""
    encoding, ids, done = encoder(rank_file)[0], [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding.encode_ordinary(text[done : run.start()])
        ids += encoder(rank_file, ONE_PIECE)[0].encode_ordinary(text[run.start() : end])
        done = end
    return ids + encoding.encode_ordinary(text[done:])


def token_spans(text: str, sizes: np.ndarray, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of each token's first and last character."""
    ends = np.cumsum(sizes[ids])
    raw = np.frombuffer(text.encode(), np.uint8)
    if len(raw) == len(text):
        return ends - sizes[ids], ends - 1
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    return character[ends - sizes[ids]], character[ends - 1]


def line_sections(text: str) -> np.ndarray:
    """``(start, end)`` of each line, its line break included."""
    cuts = [0]
    while (at := text.find("\n", cuts[-1])) >= 0:
        cuts.append(at + 1)
    if cuts[-1] < len(text) or len(cuts) == 1:
        cuts.append(len(text))
    return np.stack([cuts[:-1], cuts[1:]], axis=1)


def tokens_per_section(characters: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """How many of the characters that stand for tokens lie in each section."""
    order = np.argsort(sections[:, 0], kind="stable")
    at = np.searchsorted(sections[order, 0], characters, "right") - 1
    inside = (at >= 0) & (characters < sections[order, 1][at])
    counts = np.zeros(len(sections), np.int64)
    counts[order] = np.bincount(at[inside], minlength=len(sections))
    return counts


def count_tokens(docs: DataFrame, rank_file: str, sections: str | None = None, crossing: str = "last") -> DataFrame:
    """``doc_id, n_tokens, sections`` for every row of ``docs`` (``doc_id, text``).

    ``sections`` names an ``array<struct<start,end>>`` column of character
    positions; without it the text's lines are its sections.
    """
    given = F.lit(None).cast("array<struct<start:int,end:int>>") if sections is None else F.col(sections)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = encoder(rank_file)[1]
        for batch in batches:
            totals, spans = [], []
            for first, texts in text_portions(batch["text"]):
                marked = batch["sections"].slice(first, len(texts)).to_pylist() if sections else [None] * len(texts)
                for text, own in zip(decoded(texts), marked, strict=True):
                    bounds = line_sections(text) if own is None else np.array([(s["start"], s["end"]) for s in own], np.int64).reshape(-1, 2)
                    ids = encode(text, rank_file)
                    counts = np.zeros(len(bounds), np.int64)
                    if ids and len(bounds):
                        counts = tokens_per_section(token_spans(text, sizes, ids)[crossing == "last"], bounds)
                    totals.append(len(ids))
                    spans.append(np.column_stack([bounds, counts]))
            ends = np.cumsum([0, *map(len, spans)])
            flat = np.concatenate([np.zeros((0, 3), np.int64), *spans]).astype(np.int32)
            rows = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "end", "tokens"])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": pa.array(totals, pa.int64()), "sections": lists})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", given.alias("sections")).mapInArrow(run, RESULT)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens, in total and per line."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
