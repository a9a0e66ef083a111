"""Exact top-k search by inner product in three phases with one uniform threshold.

Components are split into slices; a vector's score is the sum of its slices' scores.

1. Each block of vectors gives the best entries of every slice, with their full
   scores, and the greatest score that it did not list. The k-th best of all listed
   entries is a score that k vectors certainly reach.
2. This cutoff goes back to the blocks that may hold more: those whose greatest unlisted
   score reaches it. All others are skipped. A vector can only reach the cutoff if one of
   its m slices scores at least an m-th of it, so only such entries are collected.
3. The scores of the collected entries are completed, and the k best remain.

Queries and vectors meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.stored import stored
from snapmart.llm.vectors import best, matrix, ranked, usable

QUERY_BLOCK, VECTOR_BLOCK, SLICES = 8192, 4096, 4
#: Queries that are scored at once within a block.
_AT_ONCE = 256
_NOTHING = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]).empty_table()


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and the components times scale, rounded down, of the usable vectors in (vec_id, embedding)."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where("vec_id is not null").where(usable(F.col("embedding"))).select("vec_id", whole.alias("v"))


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (long) of each query's k greatest inner products.

    Both tables have vec_id and v, whole numbers as doubles; sums must stay below 2**53.
    A query's own vec_id is no candidate; ties go to the smaller vec_id. Vectors are
    compared with those of their length. Repeated rows count once.
    """
    queries = stored(queries.select("vec_id", "v").dropDuplicates(["vec_id"]), "top-k-queries")
    vectors = stored(vectors.select("vec_id", "v").dropDuplicates(["vec_id"]), "top-k-vectors")
    query_blocks = 1 + queries.count() // QUERY_BLOCK
    vector_blocks = 1 + vectors.count() // VECTOR_BLOCK

    def dealt(rows: DataFrame, own: str, blocks: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("length", F.size("v"))

    def each(copies: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))

    asking = dealt(queries, "queries", query_blocks)
    candidates = dealt(vectors, "vectors", vector_blocks).withColumn("queries", each(query_blocks))
    lists = asking.withColumn("vectors", each(vector_blocks)).withColumn("cutoff", F.lit(None).cast("double"))
    lists = stored(_searched(lists, candidates, _local_lists, k), "top-k-lists")

    listed = lists.where("vec_id is not null").select("query_id", "vec_id", "score")
    cutoffs = ranked(listed, k).where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))
    more = stored(open_blocks(lists, cutoffs), "top-k-open-blocks")
    again = asking.join(more.withColumnRenamed("query_id", "vec_id"), "vec_id")
    left = candidates.join(again.select("queries", "vectors", "length").distinct(), ["queries", "vectors", "length"], "left_semi")
    entries = _searched(again, left, _sufficient_entries, k).select("query_id", "vec_id", "score")
    return ranked(listed.union(entries).distinct(), k).withColumn("score", F.col("score").cast("long"))


def open_blocks(lists: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """query_id, vectors (the block) and cutoff where a block's greatest unlisted score reaches the query's cutoff."""
    unlisted = lists.where("vec_id is null").join(cutoffs, "query_id")
    return unlisted.where("score >= cutoff").select("query_id", "vectors", "cutoff")


def _searched(asking: DataFrame, candidates: DataFrame, search: Callable, k: int) -> DataFrame:
    """What search finds where queries and candidates meet, with the block of vectors."""
    both = asking.withColumn("asks", F.lit(True)).unionByName(candidates.withColumns({"asks": F.lit(False), "cutoff": F.lit(None).cast("double")}))
    return both.groupBy("queries", "vectors", "length").applyInArrow(_blockwise(search, k), "query_id long, vec_id long, score double, vectors long")


def _blockwise(search: Callable, k: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, cutoffs = table["vec_id"].to_numpy(), table["cutoff"].to_numpy()
        values = matrix(table["v"])
        query_ids, asked, vec_ids, vectors = ids[asks], values[asks], ids[~asks], values[~asks]
        parts = [_NOTHING]
        for start in range(0, len(query_ids) if len(vec_ids) else 0, _AT_ONCE):
            part = slice(start, start + _AT_ONCE)
            slices = [asked[part][:, s] @ vectors[:, s].T for s in _slices(values.shape[1])]
            own = query_ids[part][:, None] == vec_ids
            row, column, score, unlisted = search(slices, own, vec_ids, cutoffs[asks][part], k)
            parts.append(pa.table([query_ids[part][row], vec_ids[column], score], _NOTHING.schema))
            open_ = np.flatnonzero(unlisted > -np.inf)
            parts.append(pa.table([query_ids[part][open_], pa.nulls(len(open_), pa.int64()), unlisted[open_]], _NOTHING.schema))
        found = pa.concat_tables(parts)
        block = table["vectors"][0].as_py()
        return found.append_column("vectors", pa.array(np.full(len(found), block, np.int64)))

    return run


def _slices(length: int) -> list[slice]:
    edges = np.linspace(0, length, min(SLICES, length) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _local_lists(slices, own, vec_ids, cutoffs, k):
    """Phase 1: each slice's k best entries, with their full scores, and each query's greatest score beside them."""
    listed = np.zeros(own.shape, bool)
    for scores in slices:
        listed[best(np.where(own, -np.inf, scores), vec_ids, k)] = True
    row, column = np.nonzero(listed)
    total = sum(slices)
    return row, column, total[row, column], np.where(listed | own, -np.inf, total).max(axis=1)


def _sufficient_entries(slices, own, vec_ids, cutoffs, k):
    """Phases 2 and 3: entries with a slice of at least the uniform threshold, completed; those that reach the cutoff."""
    enough = np.zeros(own.shape, bool)
    for scores in slices:
        enough |= scores >= (cutoffs / len(slices))[:, None]
    row, column = np.nonzero(enough & ~own)
    total = sum(scores[row, column] for scores in slices)
    keep = total >= cutoffs[row]
    return row[keep], column[keep], total[keep], np.full(len(own), -np.inf)
