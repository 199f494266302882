import random
import re

import pytest

from staffline.llm.personal_data import document_personal_data, find_personal_data
from tests.llm.rows import LONG, ODD, documents

PLAIN = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def confirmed(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = []
    for place, (kind, pattern) in enumerate(PLAIN):
        found += [(m.start(), place, m.end(), kind) for m in re.finditer(pattern, text or "") if confirmed(kind, m.group())]
    return sorted(found)


def sure_spans(row):
    return [(s["start"], s["place"], s["end"], s["kind"]) for s in row["spans"] if s["kind"] in dict(PLAIN)]


def kinds_in(spark, *texts):
    rows = find_personal_data(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    return [[s["kind"] for s in r["spans"]] for r in rows]


def test_matches_plain_python_on_made_up_noise(spark):
    # Random strings of the characters that the patterns turn on, and numbers made to pass Luhn's formula.
    pick = random.Random(5)
    texts = ["".join(pick.choices("aé@.+-_% 0123456789()👩", [3, 1, 3, 5, 2, 2, 1, 1, 2] + [1] * 13, k=pick.randrange(120))) for _ in range(1500)]
    for size in range(12, 22):
        body = "".join(pick.choices("0123456789", k=size - 1))
        texts += [f"x{body}{d} y" for d in range(10)]
    texts += ["a@b.com%x@c.de@f.gh", "1.2.3.4.5.6.7.8", "0255.0.0.256 0255.0.0.1", "+1 2345 67890)) +1"]
    rows = list(enumerate(texts)) + ODD
    expected = sorted((i, str(plain_spans(t))) for i, t in rows if i is not None)
    found = [(r["doc_id"], str(sure_spans(r))) for r in find_personal_data(documents(spark, rows)).collect() if r["doc_id"] is not None]
    assert sorted(found) == expected
    assert sum(s != "[]" for _, s in found) > 200


def test_long_texts_full_of_numbers(spark):
    # Made-up addresses; the long runs would take hours in a pattern that steps back.
    texts = ["10.0.0.1 " * 20_000, "x" * 1_000_000 + "@", "1" * 1_000_000, "a@" + "b." * 100_000 + "c", LONG]
    found = {r["doc_id"]: sure_spans(r) for r in find_personal_data(documents(spark, list(enumerate(texts)))).collect()}
    assert found[0] == [(9 * i, 1, 9 * i + 8, "ip") for i in range(20_000)]
    assert [found[i] for i in (1, 2, 4)] == [[], [], []]
    assert found[3] == [(0, 0, 200_003, "email")]


def test_check_digits_and_nearby_words_decide(spark):
    # All numbers here are made up, apart from the IBAN, which is the one that banks print as a specimen.
    assert kinds_in(
        spark,
        "IBAN DE89 3704 0044 0532 0130 00.",
        "IBAN DE88 3704 0044 0532 0130 00.",
        "Telefon: 030 1234 5678",
        "part 030 1234 5678",
        "her SSN is 123-45-6789",
        "order no 123-45-6789",
    ) == [["iban"], [], ["local_phone"], [], ["social_security"], []]


def test_words_for_and_against_change_the_score(spark):
    texts = ["host 10.1.2.3", "we saw 10.1.2.3", "version 10.1.2.3"]
    rows = find_personal_data(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [r["spans"][0]["score"] for r in rows] == [0.9, 0.6, 0.3]


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_whole_documents(spark, data_root, folder):
    rows = document_personal_data(spark, f"{data_root}/{folder}").collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        expected = plain_spans(texts[r["doc_id"]])
        assert [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] == [sum(s[3] == kind for s in expected) for kind, _ in PLAIN]
        assert {f"{kind}:{start}:{end}" for start, _, end, kind in expected} <= set(r["spans"].split(","))
