import itertools
import re

import pytest

from staffline.llm.filter_audit import document_filter_audit, every_order, failure_masks
from tests.llm.rows import ODD, documents

LABELS = "doc_id bigint, quality int, toxic int, text string"


def fails(text, copied):
    """The letters of the filters that a text fails."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        letter
        for letter, bad in {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": copied,
        }.items()
        if bad
    }


def plain_audit(docs, labels):
    """Every order applied document by document; ``docs`` are ``(doc_id, text, lang)``."""
    smallest = {}
    for i, text, _ in docs:
        i = float("inf") if i is None else i
        smallest[text or ""] = min(smallest.get(text or "", i), i)
    rows = []
    for i, text, lang in docs:
        own = [label for label in labels if label[0] == i and i is not None]
        failed = fails(text or "", (float("inf") if i is None else i) > smallest[text or ""])
        rows.append((lang or "", failed, any(x[1] == 1 for x in own), any(x[2] == 1 for x in own)))
    found, shapley = {}, {}
    for part in {r[0] for r in rows}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                removed = [r for r in left if letter in r[1]]
                redundant = sum(letter in r[1] for r in gone)
                left = [r for r in left if letter not in r[1]]
                gone += removed
                alone = sum(r[0] == part and r[1] == {letter} for r in rows)
                counts = (len(left), len(removed), redundant, alone, sum(r[2] for r in removed), sum(r[3] for r in removed))
                found[part, order, step] = counts
                shapley[part, letter] = shapley.get((part, letter), 0) + len(removed)
    return sorted((*key, *counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in found.items())


def test_matches_plain_python_on_odd_rows(spark):
    hundred = " ".join(f"w{n}" for n in range(120))
    texts = ODD + [(20, hundred), (21, hundred), (22, hundred.upper()), (23, hundred + " $"), (24, "a " * 200), (25, None), (19, "HI $")]
    docs = documents(spark, texts).selectExpr("* except (lang)", "if(doc_id % 5 = 0, null, if(doc_id % 2 = 0, 'en', 'fr')) AS lang")
    labels = [(i, i % 2, i % 3, "x") for i in range(1, 25, 2)] + [(7, None, 1, None), (7, 1, None, None), (None, 1, 1, None)]
    found = every_order(failure_masks(docs, spark.createDataFrame(labels, LABELS)), "ABCDE").collect()
    plain = [(r["doc_id"], r["text"], r["lang"]) for r in docs.collect()]
    assert sorted(map(tuple, found)) == plain_audit(plain, labels)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_whole_tables(spark, data_root, folder):
    docs, labels = (spark.read.parquet(f"{data_root}/{folder}/{name}.parquet") for name in ("documents", "labels"))
    plain = plain_audit([tuple(r) for r in docs.select("doc_id", "text", "lang").collect()], [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])
    found = document_filter_audit(spark, f"{data_root}/{folder}")
    assert sorted(map(tuple, found.collect())) == plain


def test_empty_tables(spark):
    assert every_order(failure_masks(documents(spark, []), spark.createDataFrame([], LABELS)), "ABCDE").count() == 0
