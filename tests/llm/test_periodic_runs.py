import hashlib
import random

import pyarrow as pa

from staffline.llm.periodic_runs import collapse, collapse_runs, summarise_runs
from tests.llm.rows import LONG, ODD, documents


def plain_runs(words, least_length):
    """Every period tried at every place."""
    found = set()
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - i + period
            if length >= max(least_length, 2 * period):
                part = words[i : i + length]
                if not any(part[p:] == part[:-p] for p in range(1, period)):
                    found.add((i, length, period))
            i = max(i + 1, end)
    return sorted(found, key=lambda run: (run[0], run[2]))


def plain_collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def random_words(pick):
    """Words of a tiny alphabet, half of the time with a tail that repeats."""
    words = [pick.choice("abc"[: pick.randrange(1, 4)]) for _ in range(pick.randrange(60))]
    if words and pick.random() < 0.5:
        at = pick.randrange(len(words))
        period = 1 + pick.randrange(len(words) - at)
        words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
    return words


def test_matches_brute_force():
    pick = random.Random(3)
    for _ in range(600):
        texts = [random_words(pick) for _ in range(pick.randrange(1, 5))]
        least_length = pick.choice([2, 4, 7, 12])
        runs, collapsed = collapse(pa.array([" ".join(words) for words in texts]), least_length)
        for words, found, left in zip(texts, runs.to_pylist(), collapsed.to_pylist(), strict=True):
            expected = plain_runs(words, least_length)
            assert [tuple(run.values()) for run in found] == expected
            assert left == plain_collapsed(words, expected)


def test_odd_rows_and_summary(spark):
    many = " ".join(["x y z"] * 5 + ["end"] + ["q"] * 15)
    texts = ODD + [(30, f"  {many}\n"), (31, "é " * 13)]
    rows = {(r["doc_id"], r["collapsed_sha256"]): r for r in summarise_runs(collapse_runs(documents(spark, texts))).collect()}

    def summary(doc_id, runs, collapsed):
        row = rows[doc_id, hashlib.sha256(collapsed.encode()).hexdigest()]
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert row["runs_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        return tuple(row)[1:6]

    assert summary(1, [], "") == summary(2, [], "") == summary(3, [], "") == (0, None, None, None, None)
    assert summary(6, [], "a b c") == (0, None, None, None, None)
    assert summary(4, [(0, 25_000, 5)], LONG[:22]) == (1, 0, 25_000, 5, 5_000_000)
    assert summary(30, [(0, 15, 3), (16, 15, 1)], "x y z end q") == (2, 0, 15, 3, 5000)
    assert summary(31, [(0, 13, 1)], "é") == (1, 0, 13, 1, 13_000)


def test_empty_table(spark):
    assert collapse_runs(documents(spark, [])).count() == 0
