"""Vector search, word search and whitening against brute force. All vectors and texts are made up for the tests."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from payvigil.llm import lexical_search, nearest, queries, vectors, whitening


@pytest.fixture(scope="module")
def embeddings(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + r.normal(size=12) * 0.3 * (1 + i % 5)).round(3).tolist(), i) for i in range(6000)]
    rows[40] = (40, rows[41][1], 40)  # equal vectors tie
    rows[42:45] = [(42, None, 0), (43, [1.0, None] + [0.0] * 10, 0), (44, [float("nan")] * 12, 0)]
    rows += [(6001, [0.0] * 12, 1), (6002, [float("inf")] * 12, 1), (None, [1.0] * 12, 1), (6100, [9.0, 9.0], 1), rows[77]]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank long").repartition(5)


def usable(embeddings):
    rows = [(r["vec_id"], r["embedding"]) for r in embeddings.collect() if r["vec_id"] is not None and r["embedding"]]
    return [(i, np.pad(np.array(v, float), (0, 12 - len(v)))) for i, v in rows if None not in v and np.isfinite(v).all()]


def test_nearest_neighbours_equal_brute_force(embeddings, monkeypatch):
    monkeypatch.setattr(nearest, "ROUND_COMPONENTS", 600)  # several rounds
    found = nearest.nearest_neighbours(vectors.usable_vectors(embeddings), F.col("vec_id") % 50 == 0, k=7).collect()
    rows = [(i, v) for i, v in usable(embeddings) if v.any()]
    ids, table = np.array([i for i, _ in rows]), np.stack([v for _, v in rows])
    expected = {}
    for q, v in rows:
        if q % 50 == 0:
            far = np.sqrt(((table - v) ** 2).sum(axis=1))
            order = [n for n in np.lexsort((ids, far)) if ids[n] != q][:7]
            expected.update({(q, rank + 1): (ids[n], far[n]) for rank, n in enumerate(order)})
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in found} == {key: name for key, (name, _) in expected.items()}
    assert all(math.isclose(r["score"], expected[r["query_id"], r["rank"]][1]) for r in found)


def test_no_or_few_vectors(spark):
    none = vectors.usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert nearest.nearest_neighbours(none, F.lit(True)).count() == 0
    assert whitening.fit(none) is None and whitening.whiten(none, None).count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0])], "vec_id long, vector array<double>")
    assert [r["vec_id"] for r in nearest.nearest_neighbours(two, F.lit(True)).orderBy("query_id").collect()] == [2, 1]


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def ranked(docs, items, k):
    """Scores of all documents for all items, by the definition."""
    known = [(i, collections.Counter(terms(t))) for i, t in docs]
    known = [(i, c) for i, c in known if c]
    count, total = len(known), sum(sum(c.values()) for _, c in known)
    holding = collections.Counter(t for _, c in known for t in c)
    out = {}
    for item, text in items:
        scores = []
        for doc, c in known:
            m = 100 - 90 + 90 * sum(c.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, doc))
        out.update({(item, rank + 1): (doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])})
    return out


def test_word_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", 3000)
    monkeypatch.setattr(lexical_search, "SAMPLE", 50)
    monkeypatch.setattr(lexical_search, "ROUND_BYTES", 900)
    r = random.Random(5)
    words = ["".join(r.choices("abcdeéß7Z", k=r.randint(1, 6))) for _ in range(700)]
    prose = lambda n: r.choice([" ", "-", "\n"]).join(words[min(int(r.expovariate(0.01)), 699)] for _ in range(n))
    texts = [None, "", " \t\n", "ÀB c_d", "x" * 70_000, prose(40_000)] + [prose(r.randint(1, 80)) for _ in range(900)]
    docs = [*enumerate(texts), *((2000 + i, texts[20 + i % 3]) for i in range(40))]
    items = [(i, prose(r.randint(1, 30))) for i in range(30)] + [(50, None), (51, ""), (52, "nowhere"), (53, texts[9]), (54, "x" * 70_000)]
    found = lexical_search.search_documents(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score long").repartition(4),
        spark.createDataFrame(items, "item_id int, text string"), k=6).collect()
    assert {(x["item_id"], x["rank"]): (x["doc_id"], x["score"]) for x in found} == ranked(docs, items, 6)


def test_word_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "b")], "item_id string, text string")
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.search_documents(docs, items).first()["doc_id"] == 1


def test_rank_one_updates_follow_the_matrix():
    for seed in range(60):
        r = np.random.default_rng(seed)
        n = int(r.integers(1, 20))
        values = np.sort(np.where(r.random(n) < 0.3, 7.0, r.uniform(0, 100, n)))
        basis = np.linalg.qr(r.normal(size=(n, n)))[0]
        row = basis @ (r.normal(size=n) * 10.0 ** r.integers(-9, 3, n))
        matrix = (basis * values) @ basis.T + np.outer(row, row)
        new, turned = whitening.add_row(values, basis, row)
        assert np.allclose((turned * new) @ turned.T, matrix, rtol=0, atol=1e-12 * np.abs(matrix).max())
        assert np.allclose(turned.T @ turned, np.eye(n), atol=1e-12)


def test_whitened_vectors_of_a_folder(spark, embeddings, tmp_path):
    embeddings.where(F.col("vec_id") < 6000).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.whitened_vectors(spark, str(tmp_path), count=5).toPandas()
    rows = [(i, v) for i, v in usable(embeddings) if i < 6000]
    x = np.floor(64 * np.stack([v for _, v in rows])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(got) == 5 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    white = collections.defaultdict(list)
    for i, w in zip([i for i, _ in rows], ((x - sums / n) @ directions / np.sqrt(values))[:, :5], strict=True):
        white[i].append(w)
    away = {i: int(((n * row - sums) ** 2).sum()) for (i, _), row in zip(rows, x, strict=True)}
    assert (got["deviation"] == got["vec_id"].map(away)).all()
    for component, part in got.groupby("component"):
        expected = np.array([white[i][0][component - 1] for i in part["vec_id"]])
        sign = np.sign(expected @ part["whitened"])
        assert np.allclose(part["whitened"] * sign, expected, atol=1e-8)
        assert np.allclose(part["explained"], values[component - 1] / values.sum())


def test_equal_vectors_have_no_directions(spark):
    same = spark.createDataFrame([(i, [5, 7]) for i in range(4)], "vec_id long, vector array<long>")
    assert whitening.whiten(same, whitening.fit(same)).first()["whitened"] == []
