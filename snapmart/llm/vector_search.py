"""Approximate nearest neighbours by inner product, with balanced posting lists.

A bounded sample trains centroids; each vector joins the list of its nearest centroid
and, near a boundary, those of other centroids in different directions. A query finds
the centroids close to it by walking a graph that links neighbouring centroids, and
reads the lists whose distance is within a ratio of the nearest one's. The ratio is
set on the sample, where exact neighbours are known. Long lists are read in parts.
What a query's k-th neighbour within a part of the sample scores, its k-th neighbour
of all reaches too, so lists only return entries from there on. A query for which
they return fewer than k reads further lists.

Inner products become distances by one more component, which gives all vectors the
same norm.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.stored import stored
from snapmart.llm.vectors import best, matrix, ranked, usable


@dataclass(frozen=True)
class Settings:
    """sample: vectors that train the centroids at most; lists: most centroids, which bounds what executors hold;
    list_size: vectors for each centroid, as long as there are fewer than `lists`; part: vectors or queries that one
    task takes of a list; copies: lists that a vector joins at most, each within `boundary` times its nearest distance;
    coverage: share of the sample's true neighbours that the lists read must hold; links: neighbours of a
    centroid in the graph; walk: centroids that a search looks around at least."""

    sample: int = 20_000
    lists: int = 16_384
    list_size: int = 400
    part: int = 4096
    copies: int = 3
    boundary: float = 1.08
    coverage: float = 0.97
    links: int = 16
    walk: int = 48


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _balance(points: np.ndarray, sample: np.ndarray, nearest: np.ndarray, sizes: np.ndarray, random: np.random.Generator) -> None:
    """Moves the centroids of the smallest clusters into the largest ones, which are split that way."""
    mean = len(sample) / len(points)
    large = np.argsort(-sizes)[: np.count_nonzero(sizes > 2 * mean)]
    small = np.argsort(sizes)[: np.count_nonzero(sizes < mean / 2)]
    members, ends = np.argsort(nearest, kind="stable"), np.cumsum(sizes)
    for split, moved in zip(large, small):
        points[moved] = sample[members[random.integers(ends[split] - sizes[split], ends[split])]]


@dataclass
class Centroids:
    """Centroids with the graph of their neighbours."""

    settings: Settings
    norm: float
    points: np.ndarray
    graph: np.ndarray
    ratio: float = 1.0

    @classmethod
    def trained(cls, sample: np.ndarray, norm: float, count: int, neighbours: int, settings: Settings) -> Centroids:
        random = np.random.default_rng(5)
        sample = lifted(sample, norm)
        points = sample[random.choice(len(sample), min(count, len(sample)), replace=False)]
        for step in range(16):
            nearest = np.concatenate([_distances(part, points).argmin(axis=1) for part in np.array_split(sample, 1 + len(sample) // 2048)])
            sizes = np.bincount(nearest, minlength=len(points))
            sums = np.zeros_like(points)
            np.add.at(sums, nearest, sample)
            points = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], points)
            if step < 12:
                _balance(points, sample, nearest, sizes, random)
        links = min(settings.links, len(points))
        graph = np.concatenate([np.argsort(_distances(part, points), axis=1)[:, :links] for part in np.array_split(points, 1 + len(points) // 1024)])
        # One random link each keeps distant parts connected.
        graph[:, -1] = random.permutation(len(points))
        found = cls(settings, norm, points, graph)
        found._set_ratio(sample, neighbours, random)
        return found

    def _set_ratio(self, sample: np.ndarray, neighbours: int, random: np.random.Generator) -> None:
        asked = random.choice(len(sample), min(200, len(sample)), replace=False)
        apart = _distances(sample[asked], sample)
        apart[np.arange(len(asked)), asked] = np.inf
        near = np.argsort(apart, axis=1)[:, : min(neighbours, len(sample) - 1)]
        queries = lifted(sample[asked][:, :-1], None)
        to_lists = _distances(queries, self.points)
        best_list = to_lists.min(axis=1)
        needed = []
        for i, row in enumerate(near):
            lists = self.lists_of(sample[row])
            needed += [min(to_lists[i, own[own >= 0]]) / max(best_list[i], 1e-12) for own in lists]
        if needed:
            self.ratio = float(np.quantile(needed, self.settings.coverage))

    def lists_of(self, vectors: np.ndarray) -> np.ndarray:
        """The lists that each lifted vector joins, nearest first, padded with -1."""
        distances = _distances(vectors, self.points)
        count = min(self.settings.copies * 2, len(self.points))
        order = np.argpartition(distances, count - 1, axis=1)[:, :count]
        order = np.take_along_axis(order, np.argsort(np.take_along_axis(distances, order, 1), axis=1), 1)
        near = np.take_along_axis(distances, order, 1)
        joined = np.full((len(vectors), self.settings.copies), -1)
        joined[:, 0], filled = order[:, 0], np.ones(len(vectors), np.int64)
        for i in range(1, count):
            fits = (near[:, i] <= self.settings.boundary * near[:, 0]) & (filled < self.settings.copies)
            for j in range(self.settings.copies):
                # A centroid nearer to one already joined than to the vector adds little.
                between = np.linalg.norm(self.points[order[:, i]] - self.points[joined[:, j]], axis=1)
                fits &= (joined[:, j] < 0) | (between > near[:, i])
            joined[fits, filled[fits]] = order[fits, i]
            filled += fits
        return joined

    def lists_near(self, queries: np.ndarray, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """Lists to read for each lifted query: all found within the ratio, and enough for `least` vectors."""
        n, k = len(queries), len(self.points)
        distances = np.full((n, k), np.inf)
        open_ = np.zeros((n, k), bool)
        rows, widest = np.arange(n), min(self.settings.walk, k) - 1
        for entry in range(0, k, max(1, k // 8)):
            distances[:, entry] = np.linalg.norm(queries - self.points[entry], axis=1)
            open_[:, entry] = True
        while len(rows):
            waiting = np.where(open_[rows], distances[rows], np.inf)
            at = waiting.argmin(axis=1)
            reach = np.partition(distances[rows], widest, axis=1)[:, widest]
            go = waiting[np.arange(len(rows)), at] <= np.maximum(self.ratio * distances[rows].min(axis=1), reach)
            go &= np.isfinite(waiting[np.arange(len(rows)), at])
            rows, at = rows[go], at[go]
            open_[rows, at] = False
            next_ = self.graph[at]
            new = np.isinf(distances[rows[:, None], next_])
            row, column = np.nonzero(new)
            where = (rows[row], next_[row, column])
            distances[where] = np.linalg.norm(queries[where[0]] - self.points[where[1]], axis=1)
            open_[where] = True
        distances = np.where(np.isinf(distances), np.finfo(float).max, distances)
        order = np.argsort(distances, axis=1)
        near = np.take_along_axis(distances, order, 1)
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        keep = (near <= self.ratio * near[:, :1]) | (before < least)
        return [order[i][keep[i]] for i in range(n)]


def lifted(vectors: np.ndarray, norm: float | None) -> np.ndarray:
    """With one more component: for stored vectors what is missing to the norm, for queries (None) zero."""
    missing = np.zeros(len(vectors)) if norm is None else np.sqrt(np.maximum(norm**2 - (vectors**2).sum(axis=1), 0))
    return np.concatenate([vectors, missing[:, None]], axis=1)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int, settings: Settings = Settings()) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of about the k greatest inner products of each query.

    Both tables have vec_id and embedding. Null and zero vectors, and those with null or
    non-finite components, take no part. Vectors are compared with those of their length;
    each length has an index of its own, so lengths should be few. A query's own vec_id is
    no candidate; ties go to the smaller vec_id. Repeated rows count once. Every other
    vector is in an index.
    """

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.where("vec_id is not null").where(usable(F.col("embedding")))
        rows = rows.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("v"))
        return rows.where(F.exists("v", lambda x: x != 0)).dropDuplicates(["vec_id"])

    vectors = stored(clean(vectors), "index-vectors")
    lengths = vectors.groupBy(F.size("v").alias("length")).agg(
        F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))).alias("norm")
    )
    queries = clean(queries)
    found = [
        _nearest_of_length(queries.where(F.size("v") == r.length), vectors.where(F.size("v") == r.length), r.n, r.norm, k, settings)
        for r in lengths.orderBy("length").collect()
    ]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.union, found)


def _nearest_of_length(queries: DataFrame, vectors: DataFrame, n: int, norm: float, k: int, settings: Settings) -> DataFrame:
    """nearest_vectors for n vectors of one length, none longer than norm."""
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(settings.sample).toArrow()
    count = max(1, min(settings.lists, n // settings.list_size))
    index = Centroids.trained(matrix(sample["v"]), norm, count, k, settings)
    shared = spark.sparkContext.broadcast(index)

    def post(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                lists = shared.value.lists_of(lifted(matrix(part.column("v")), shared.value.norm))
                row, place = np.nonzero(lists >= 0)
                yield _rows(part, row, lists[row, place])

    schema = "vec_id long, v array<double>, list long"
    postings = stored(vectors.mapInArrow(post, schema), "posting-lists")
    sizes = _sizes(postings, len(index.points))
    shared_sizes = spark.sparkContext.broadcast(sizes)

    # At most a quarter of the table, so that about 4 k entries at least lie above a query's floor.
    known = sample.slice(0, min(len(sample), n // 4))
    shared_sample = spark.sparkContext.broadcast((known["vec_id"].to_numpy(), matrix(known["v"])))

    def probe(least: int):
        def run(batches):
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    values = matrix(part.column("v"))
                    near = shared.value.lists_near(lifted(values, None), shared_sizes.value, least)
                    row = np.repeat(np.arange(len(near)), list(map(len, near)))
                    floors = _floors(values, part.column("vec_id").to_numpy(), *shared_sample.value, k)
                    yield _rows(part, row, np.concatenate(near)).append_column("floor", pa.array(floors[row]))

        return run

    def read(asking: DataFrame, least: int) -> DataFrame:
        """query_id, vec_id and score of what the lists near each query return; they hold at least `least` entries."""
        probes = stored(asking.mapInArrow(probe(least), f"{schema}, floor double"), "list-probes")
        # Each part of a list meets each part of its queries.
        parts = spark.createDataFrame(
            [(i, 1 + int(a) // settings.part, 1 + int(b) // settings.part) for i, (a, b) in enumerate(zip(sizes, _sizes(probes, len(sizes))))],
            "list long, vector_parts long, query_parts long",
        )

        def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
            rows = rows.join(parts, "list").withColumn(own, F.pmod(F.xxhash64("vec_id"), f"{own}s"))
            rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
            return rows.select("list", "vector_part", "query_part", F.lit(asks).alias("asks"), "vec_id", "v", "floor")

        # Lists that no query reads stay out.
        entries = postings.join(probes.select("list").distinct(), "list", "left_semi").withColumn("floor", F.lit(None).cast("double"))
        both = dealt(entries, "vector_part", "query_part", False).union(dealt(probes, "query_part", "vector_part", True))
        found = both.groupBy("list", "vector_part", "query_part").applyInArrow(_best_in_part(k), "query_id long, vec_id long, score double")
        # A vector found in several lists has the same score in each, but for rounding.
        return stored(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), "list-hits")

    asking, least, done = queries, 4 * k, []
    while True:
        found = read(asking, least)
        full = found.groupBy("query_id").count().where(F.col("count") >= k).select("query_id")
        lacking = stored(asking.join(full, F.col("vec_id") == F.col("query_id"), "left_anti"), "queries-lacking-hits")
        if least >= sizes.sum() or lacking.isEmpty():
            return ranked(reduce(DataFrame.union, done, found), k)
        done.append(found.join(full, "query_id", "left_semi").select(found.columns))
        asking, least = lacking, 8 * least


def _floors(queries: np.ndarray, own: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """The k-th best score of each query within the sample, less what rounding may change."""
    if len(sample) <= k:
        return np.full(len(queries), -np.inf)
    scores = np.where(own[:, None] == sample_ids, -np.inf, queries @ sample.T)
    floor = np.partition(scores, len(sample) - k, axis=1)[:, len(sample) - k]
    return floor - 1e-9 * np.abs(floor)


def _rows(part: pa.RecordBatch, row: np.ndarray, lists: np.ndarray) -> pa.RecordBatch:
    taken = part.take(pa.array(row))
    return pa.RecordBatch.from_arrays([taken.column("vec_id"), taken.column("v"), pa.array(lists, pa.int64())], ["vec_id", "v", "list"])


def _sizes(rows: DataFrame, lists: int) -> np.ndarray:
    sizes = np.zeros(lists, np.int64)
    for r in rows.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    return sizes


def _best_in_part(k: int):
    def run(table: pa.Table) -> pa.Table:
        asks, ids, values = table["asks"].to_numpy(), table["vec_id"].to_numpy(), matrix(table["v"])
        query_ids, vec_ids, vectors, floors = ids[asks], ids[~asks], values[~asks], table["floor"].to_numpy()[asks]
        out = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        for start in range(0, len(query_ids) if len(vec_ids) else 0, 256):
            own = query_ids[start : start + 256]
            scores = np.where(own[:, None] == vec_ids, -np.inf, values[asks][start : start + 256] @ vectors.T)
            scores[scores < floors[start : start + 256, None]] = -np.inf
            row, column = best(scores, vec_ids, k)
            for values_out, more in zip(out, (own[row], vec_ids[column], scores[row, column])):
                values_out.append(more)
        return pa.table([np.concatenate(x) for x in out], ["query_id", "vec_id", "score"])

    return run
