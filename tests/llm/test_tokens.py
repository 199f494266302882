import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from staffline.llm import sentencepiece_bpe, token_counts
from tests.llm.rows import ODD, documents


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def odd_texts():
    rng = random.Random(5)
    made = ["".join(rng.choice(" \n\t.,abe▁é中👩1<>s/") for _ in range(rng.randint(0, 90))) for _ in range(600)]
    return [t or "" for _, t in ODD] + ["<s> </s>", "<0x41>", " " * 70, "x" * 500, "\x00", *made]


def test_merging_equals_the_library(model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = sentencepiece_bpe.PieceTokenizer(model_file)
    head = len(library.encode("\n"))
    for text in odd_texts():
        for part in pieces.parts.findall("▁" + text.replace(" ", "▁")):
            assert pieces.merge(part) == library.encode("\n" + part)[head:]
            assert pieces._merge_long(part) == pieces._merge_short(list(part))


def test_round_trip_equals_the_library(spark, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = list(enumerate(odd_texts()))
    found = {r["doc_id"]: tuple(r)[1:] for r in sentencepiece_bpe.round_trip(documents(spark, texts), model_file).collect()}
    for i, text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), library.decode(ids).encode())]
        assert found[i] == (len(ids), *digests)
    assert sentencepiece_bpe.round_trip(documents(spark, []), model_file).count() == 0


def test_forgetting_parts_changes_nothing(model_file, monkeypatch):
    texts = odd_texts()
    known = sentencepiece_bpe.PieceTokenizer(model_file).encode(texts)
    monkeypatch.setattr(sentencepiece_bpe, "KEPT_PARTS", 3)
    pieces = sentencepiece_bpe.PieceTokenizer(model_file)
    assert all((pieces.encode([t])[0] == ids).all() for t, ids in zip(texts, known, strict=True))


@pytest.mark.parametrize("crossing", ["first", "last"])
def test_tokens_per_line_match_a_walk_over_tokens(spark, rank_file, crossing):
    encoding, _ = token_counts.encoder(rank_file)
    texts = [(i, t) for i, t in enumerate(odd_texts()) if len(t) < 2000]
    found = {r["doc_id"]: r for r in token_counts.count_tokens(documents(spark, texts), rank_file, crossing=crossing).collect()}
    for i, text in texts:
        owners = [n for n, c in enumerate(text) for _ in c.encode()]  # the character of each byte
        expected, at = {}, 0
        ids = encoding.encode_ordinary(text)
        for token in ids:
            size = len(encoding.decode_single_token_bytes(token))
            line = text.count("\n", 0, owners[at if crossing == "first" else at + size - 1])
            expected[line] = expected.get(line, 0) + 1
            at += size
        counts = [s["tokens"] for s in found[i]["sections"]]
        assert {n: c for n, c in enumerate(counts) if c} == expected
        assert found[i]["n_tokens"] == len(ids) == sum(counts)


def test_given_sections(spark, rank_file):
    docs = spark.sql("SELECT 1L AS doc_id, 'one two three' AS text, array(named_struct('start', 8, 'end', 13), named_struct('start', 0, 'end', 3)) AS fields")
    row = token_counts.count_tokens(docs, rank_file, "fields").first()
    assert row["n_tokens"] == 3 and [s["tokens"] for s in row["sections"]] == [1, 1]


def test_long_white_space(spark, rank_file):
    encoding, _ = token_counts.encoder(rank_file)
    for space in (" ", "\n", " \t\r\n", "\u3000 \x85"):
        run = (space * 6000)[:6000]
        for text in (run, f"a{run}", f"{run}b", f"a{run}b 'll{run}.", f"{run}1\x1c{run}\n"):
            assert token_counts.encode(text, rank_file) == encoding.encode_ordinary(text)
    sizes = [5_000_000, 2_000_000, 1_200_000]
    texts = [f"a{(space * size)[:size]}b" for space, size in zip((" ", "\t", " \n\t"), sizes, strict=True)]
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(documents(spark, list(enumerate(texts))), rank_file).select("doc_id", "n_tokens").collect()}
    # A space in front of a letter belongs to its token; other white space is never joined to it.
    assert found[0] == 5_000_001
    assert all(size // 3 < found[i] <= size + 2 for i, size in enumerate(sizes))


def test_no_documents(spark, rank_file):
    assert token_counts.count_tokens(documents(spark, []), rank_file).count() == 0
