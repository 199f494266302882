import math
import os
import uuid

import numpy as np
import pytest

from staffline.llm import nearest
from staffline.sources.store import new_run_folder

SCHEMA = "vec_id bigint, embedding array<float>, score int"


def found(spark, vectors, queries, k):
    result = nearest.nearest(vectors, queries, new_run_folder(spark, f"test-{uuid.uuid4().hex[:6]}"), k)
    return {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in result.collect()}


def plain(rows, asked, k):
    usable = {i: np.array(v, np.float32).astype(float) for i, v in rows if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in asked:
        if q in usable:
            ranked = sorted((-float((usable[q] * v).sum()), i) for i, v in usable.items() if i != q)[:k]
            out |= {(q, n): (i, -s) for n, (s, i) in enumerate(ranked, 1)}
    return out


def test_small_table_with_odd_rows_is_exact(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(60)]
    rows += [(100 + i, [1.0, 2.0, 0.0, 0.0]) for i in range(40)]
    rows += [(200, None), (201, []), (202, [0.0] * 4), (203, [1.0, None, 0.0, 0.0]), (204, [math.nan] * 4), (205, [math.inf, 0.0, 0.0, 0.0]), (206, [1.0])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA)
    result = found(spark, vectors, vectors.filter("vec_id % 5 = 0"), 7)
    expected = plain(rows, [i for i, _ in rows if i % 5 == 0], 7)
    assert {k: v[0] for k, v in result.items()} == {k: v[0] for k, v in expected.items()}
    assert all(abs(result[k][1] - v[1]) < 1e-12 for k, v in expected.items())


def test_odd_vectors_are_told_without_a_function_for_each_part(spark):
    inf, nan = math.inf, math.nan
    odd = [None, [], [0.0], [-0.0, 0.0], [1.0, None], [None], [nan, 1.0], [inf, 1.0], [-inf, 1.0], [0.0, None], [-inf, nan]]
    good = [[0.0, -1.0], [1.0, 2.0], [1e38, -1e38], [1e-45, 0.0]]
    usable = nearest.usable(spark.createDataFrame([(i, v, 0) for i, v in enumerate(good + odd)] + [(None, [1.0], 0)], SCHEMA))
    assert sorted(r["id"] for r in usable.collect()) == list(range(len(good)))
    assert "lambda" not in usable._jdf.queryExecution().optimizedPlan().toString()


def test_fewer_candidates_than_asked_and_none(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [0.5, 0.5], 0)], SCHEMA)
    assert {k: v[0] for k, v in found(spark, vectors, vectors, 20).items()} == {(1, 1): 2, (2, 1): 1}
    assert found(spark, vectors.limit(0), vectors, 20) == {}


@pytest.mark.parametrize("list_rows", [32, 2])
def test_recall_over_few_and_many_lists(spark, data_root, monkeypatch, list_rows):
    monkeypatch.setattr(nearest, "LIST_ROWS", list_rows)
    vectors = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    result = found(spark, vectors, vectors.filter("vec_id % 20 = 0"), 20)
    rows = vectors.toPandas()
    ids, matrix = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)
    hits = total = 0
    for at in np.flatnonzero(ids % 20 == 0):
        score = matrix @ matrix[at]
        score[at] = -np.inf
        best = set(ids[np.lexsort((ids, -score))[:20]])
        hits += len(best & {result[ids[at], n][0] for n in range(1, 21)})
        total += 20
    assert hits >= 0.9 * total, hits / total


def walked(graph, point, wanted):
    """The nearest centroids that a walk finds for a single point, one after another."""
    lists = len(graph.centroids)
    width = min(max(nearest.BEAM, wanted), lists)
    far = {}

    def measure(found):
        far.update({i: float(((graph.centroids[i] - point) ** 2).sum()) for i in found if i not in far})
        return sorted(far, key=far.get)[:width]

    followed, best = set(), measure(np.linspace(0, lists - 1, min(nearest.BEAM, lists)).astype(int).tolist())
    while ahead := [i for i in best if i not in followed][: max(1, width // nearest.BEAM)]:
        followed |= set(ahead)
        best = measure(graph.links[ahead].reshape(-1).tolist())
    return best[:wanted]


@pytest.mark.parametrize("wanted", [4, 150])
def test_points_walk_together_as_alone_and_measure_each_centroid_once(monkeypatch, wanted):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3_000, 12))
    graph = nearest.fit(vectors, float(np.linalg.norm(vectors, axis=1).max()), 600, 60_000, 20)
    points = graph.lifted(vectors[:40])
    measured = []
    products = graph.products

    def counted(points, row, at):
        measured.extend(zip(row.tolist(), at.tolist(), strict=True))
        return products(points, row, at)

    monkeypatch.setattr(graph, "products", counted)
    lists, far = graph.search(points, wanted)
    assert lists.tolist() == [walked(graph, point, wanted) for point in points]
    assert np.allclose(far, ((graph.centroids[lists] - points[:, None]) ** 2).sum(axis=2))
    assert len(measured) == len(set(measured)) < 40 * 600


def test_a_larger_table_reads_a_smaller_share():
    """Vectors in groups: few lists hold a query's neighbours, and ever fewer of all lists as the table grows."""
    rng = np.random.default_rng(6)
    shares = []
    for rows in (2_000, 32_000):
        groups = rng.normal(size=(rows // 100, 16))
        vectors = np.repeat(groups, 100, axis=0) + 0.2 * rng.normal(size=(rows, 16))
        longest = float(np.linalg.norm(vectors, axis=1).max())
        graph = nearest.fit(vectors, longest, rows // nearest.LIST_ROWS, rows, 20)
        asked = rng.choice(rows, 200, replace=False)
        read = nearest.lists_read(vectors[asked], graph)
        stored = np.concatenate([nearest.lists_stored_in(part, graph) for part in np.array_split(vectors, rows // 1000)])
        scores = vectors[asked] @ vectors.T
        scores[np.arange(200), asked] = -np.inf
        best = np.argpartition(-scores, 20, axis=1)[:, :20]
        assert np.mean([(stored[b] & r).any(axis=1).mean() for b, r in zip(best, read, strict=True)]) >= 0.9
        shares.append(np.mean([(stored & r).any(axis=1).mean() for r in read[:50]]))
    assert shares[1] < 0.5 * shares[0] and shares[1] < 0.1, shares
