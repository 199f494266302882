import hashlib
import re
import uuid

import pytest

from staffline.llm.exact_dedup import EXACT_DUPLICATES_SQL, DigestIndex, deduplicate, exact_duplicates, keep_first_copies
from staffline.sources.store import new_run_folder
from tests.llm.rows import ODD, documents
from tests.oracle import assert_same, duck


def run(spark, docs, index=None):
    folder = new_run_folder(spark, f"test-{uuid.uuid4().hex[:6]}")
    return deduplicate(docs, index or DigestIndex(spark, f"{folder}/index", 4), folder)


def test_matches_plain_python(spark):
    digest = {t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for _, t in ODD}
    groups = {}
    for i, t in ODD:
        groups.setdefault(digest[t], []).append(i)
    expected = []
    for i, t in ODD:
        ids = groups[digest[t]]
        keep = min((x for x in ids if x is not None), default=None)
        expected.append((i, keep, len(ids), i == keep, digest[t]))
    found = [tuple(r) for r in run(spark, documents(spark, ODD)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_one_row_per_text_stays_with_its_columns(spark):
    docs = documents(spark, ODD)
    kept = keep_first_copies(docs, run(spark, docs))
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 3, 4, 5, 8]


def test_index_answers_later_batches_and_repeats(spark):
    folder = new_run_folder(spark, f"test-{uuid.uuid4().hex[:6]}")
    first = documents(spark, [(5, "old"), (6, "older")])
    run(spark, first, DigestIndex(spark, f"{folder}/index", 4)).count()
    reopened = DigestIndex(spark, f"{folder}/index", 99)
    assert reopened.buckets == 4
    second = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in run(spark, documents(spark, [(1, "old"), (2, "new")]), reopened).collect()}
    assert second == {1: (5, False), 2: (2, True)}
    again = {r["doc_id"]: r["kept"] for r in run(spark, first, reopened).collect()}
    assert again == {5: True, 6: True}
    assert reopened.read().count() == 3


def test_index_is_read_without_a_shuffle(spark):
    folder = new_run_folder(spark, f"test-{uuid.uuid4().hex[:6]}")
    index = DigestIndex(spark, f"{folder}/index", 8)
    index.append(spark.sql("SELECT unhex(sha2(string(id), 256)) AS digest, id AS keep_id FROM range(100)"))
    new = spark.sql("SELECT unhex(sha2(string(id), 256)) AS digest FROM range(50, 150)").hint("merge")
    plan = new.join(index.read(), "digest", "left_anti")
    assert plan.count() == 50
    assert plan._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    assert_same(exact_duplicates(spark, folder), duck(folder), EXACT_DUPLICATES_SQL)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert keep_first_copies(docs, run(spark, docs)).count() == 0
