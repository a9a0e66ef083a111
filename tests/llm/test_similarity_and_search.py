"""Similar texts, nearest vectors and exact top-k against brute force. All rows are made up for the tests."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from snapmart.llm import exact_topk, jaccard_join, vector_search


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_classes_equal_brute_force(spark):
    random = np.random.default_rng(1)
    passage = [f"p{i}" for i in range(30)]
    texts = [None, "", "one two", "One two", "one two three four five six seven eight nine", "one two three four five six seven eight nine ten"]
    for _ in range(40):
        base = [f"w{i}" for i in random.integers(0, 400, random.integers(5, 90))] + passage
        for _ in range(random.integers(1, 6)):
            copy = list(base)
            for at in random.integers(0, len(copy), random.integers(0, 3)):
                copy[at] = f"x{random.integers(1000)}"
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, set_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similarity_classes(rows).collect()}
    assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert jaccard_join.similarity_classes(rows.limit(0)).count() == 0


def vectors(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "vec_id long, embedding array<float>")


def test_exact_top_k_equals_brute_force(spark):
    random = np.random.default_rng(2)
    values = [[float(x) for x in v] for v in np.round(random.normal(0, 1, (300, 10)), 1).astype(np.float32)]
    rows = vectors(spark, values + [None, [1.0, None] + [0.0] * 8, [float("nan")] * 10, values[0], values[0]])
    whole = exact_topk.integer_vectors(rows)
    got = exact_topk.exact_top_k(whole.where("vec_id % 7 = 0"), whole, 5).collect()
    known = {r.vec_id: np.array(r.v, np.int64) for r in whole.collect()}
    assert len(known) == 302
    expected = []
    for q in (i for i in known if i % 7 == 0):
        ranked = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_blocks_below_the_cutoff_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(exact_topk, "VECTOR_BLOCK", 100)
    monkeypatch.setattr(exact_topk, "QUERY_BLOCK", 20)
    asked, open_blocks = [], exact_topk.open_blocks

    def counted(lists, cutoffs):
        found = open_blocks(lists, cutoffs)
        asked.append((found.count(), lists.where("vec_id is null").count()))
        return found

    monkeypatch.setattr(exact_topk, "open_blocks", counted)
    values = np.random.default_rng(4).integers(-9, 10, (1000, 8))
    values[:40] = values[0]
    rows = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(values)], "vec_id long, v array<double>")
    got = exact_topk.exact_top_k(rows.where("vec_id % 20 = 0"), rows, 5).collect()
    expected = []
    for q in range(0, 1000, 20):
        best = sorted((-int(values[q] @ v), i) for i, v in enumerate(values) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected
    (open_, all_), = asked
    assert all_ == 50 * 11 and 0 < open_ < all_ / 2


def test_each_length_has_an_index(spark):
    random = np.random.default_rng(7)
    values = [random.normal(0, 1, 4 if i % 3 else 6) for i in range(90)] + [np.ones(2)]
    rows = vectors(spark, [[float(x) for x in v] for v in values]).withColumn("embedding", F.col("embedding").cast("array<double>"))
    got = vector_search.nearest_vectors(rows.where("vec_id % 10 = 0"), rows, 3).collect()
    expected = []
    for q in range(0, 91, 10):
        own = sorted((-float(values[q] @ v), i) for i, v in enumerate(values) if i != q and len(v) == len(values[q]))
        expected += [(q, rank, i) for rank, (_, i) in enumerate(own[:3], 1)]
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == expected


def test_lists_are_balanced():
    random = np.random.default_rng(9)
    sample = random.normal(0, 1, (4000, 8))
    sample[:3000] = 3 + random.normal(0, 0.05, (3000, 8))  # three quarters lie close together
    norm = float(np.linalg.norm(sample, axis=1).max())
    index = vector_search.Centroids.trained(sample, norm, 40, 10, vector_search.Settings())
    sizes = np.bincount(index.lists_of(vector_search.lifted(sample, norm))[:, 0], minlength=40)
    assert sizes.max() <= 4 * sizes.mean()


def test_nearest_vectors_recall(spark):
    random = np.random.default_rng(3)
    values = random.normal(0, 1, (3000, 16))
    values[:600] = values[0] + random.normal(0, 0.01, (600, 16))
    rows = vectors(spark, [[float(x) for x in v] for v in values.astype(np.float32)] + [None, [0.0] * 16, []])
    found = vector_search.nearest_vectors(rows.where("vec_id % 20 = 0"), rows, 10).toPandas()
    hits = []
    for q, own in found.groupby("query_id"):
        scores = values @ values[q]
        scores[q] = -np.inf
        hits.append(len(set(own.vec_id) & set(np.argsort(-scores)[:10])) / 10)
    assert len(hits) == 150 and len(found) == 1500 and np.mean(hits) >= 0.9
    assert vector_search.nearest_vectors(rows.limit(0), rows.limit(0), 10).count() == 0


def test_posting_lists_alone_find_the_neighbours(spark, monkeypatch):
    random = np.random.default_rng(6)
    values = random.normal(0, 1, (40, 16))[random.integers(0, 40, 4000)] + random.normal(0, 0.3, (4000, 16))
    rows = vectors(spark, [[float(x) for x in v] for v in values.astype(np.float32)])
    settings = vector_search.Settings(sample=400, list_size=100)

    def recall():
        found = vector_search.nearest_vectors(rows.where("vec_id % 40 = 0"), rows, 10, settings).toPandas()
        hits = 0
        for q, own in found.groupby("query_id"):
            scores = values @ values[q]
            scores[q] = -np.inf
            hits += len(set(own.vec_id) & set(np.argsort(-scores)[:10]))
        return hits / 1000

    assert recall() >= 0.9
    # An index that returns nothing has no other way to an answer.
    none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    monkeypatch.setattr(vector_search, "_best_in_part", lambda k: lambda table: none)
    assert recall() == 0
