import random
import re
import uuid

import numpy as np
import xxhash

from staffline.llm import simhash
from staffline.llm.components import components
from staffline.sources.store import new_run_folder
from tests.llm.rows import ODD, documents


def plain_fingerprint(text, n=4):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_golay_cells_cover_every_word_once():
    cells = simhash.golay_cells()
    assert (np.bincount(cells, minlength=4096) == 2048).all()


def test_close_fingerprints_share_a_key_and_all_links_are_found(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 9))) for c in centres for _ in range(12)}
    prints |= {centres[0] ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(a)}
    nodes = sorted(prints)
    rows = [(int(np.uint64(p).view(np.int64)), i) for i, p in enumerate(nodes)]
    bits = np.array(nodes, np.uint64)
    close = [(i, int(j)) for i in range(len(nodes)) for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 4) if j < i]
    found = {r["node"]: r["component"] for r in components(simhash.links(spark.createDataFrame(rows, "fp bigint, node bigint"))).collect()}
    expected = plain_components(range(len(nodes)), close)
    assert {i: found.get(i, i) for i in range(len(nodes))} == expected
    row, key = simhash.join_keys(bits)
    keys = [set() for _ in nodes]
    for r, k in zip(row.tolist(), key.tolist(), strict=True):
        keys[r].add(k)
    assert all(keys[i] & keys[j] for i, j in close)


def test_large_keys_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 40)
    prints = [(a << 4) | (b << 50) for a in range(64) for b in range(8)]
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fp bigint, node bigint")
    found = components(simhash.links(rows)).collect()
    assert len(found) == len(prints) and {r["component"] for r in found} == {0}


def test_documents_match_plain_python(spark):
    base = [f"w{n}" for n in range(400)]
    near = [(100 + k, " ".join(base[:k] + ["changed"] + base[k + 1 :])) for k in range(0, 400, 20)]
    rows = [*ODD, (99, " ".join(base).upper()), *near]
    docs = documents(spark, rows)
    classes = simhash.near_duplicate_classes(docs, new_run_folder(spark, f"test-{uuid.uuid4().hex[:6]}"))
    prints = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    close = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = plain_components(prints, close)
    found = classes.collect()
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is None:
            assert r["component_id"] is None
        else:
            assert (int(r["fingerprint"], 16), len(r["fingerprint"]), r["component_id"]) == (prints[r["doc_id"]], 16, expected[r["doc_id"]])
    kept = simhash.keep_first_of_class(docs, classes)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, *expected.values()}


def test_empty_table(spark):
    docs = documents(spark, [])
    assert simhash.near_duplicate_classes(docs, new_run_folder(spark, f"test-{uuid.uuid4().hex[:6]}")).count() == 0
