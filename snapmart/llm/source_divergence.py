"""Shows how the vocabulary of each source differs from the others of its language.

Terms are counted for each source next to their texts, then added up. Each kept term has a
smoothed share of its source. For every pair of sources the differences of all shares
are summed over run-length columns: blocks of terms are sorted so that equal counts lie
together, each source's shares become a few runs, and where the runs of two sources
overlap, one difference counts for the whole length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.stored import stored
from snapmart.llm.word_hashes import LOWER, hashed_words_in_parts, text_blocks

#: ASCII other than letters ends a term.
_NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Shares are whole numbers of so many parts.
UNIT = 1_000_000_000
#: Terms times sources in one block of run-length columns.
BLOCK_CELLS = 1 << 16
TEXT_BYTES = 4 << 20


def _counted(groups: list[tuple[str, str]], texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """Occurrences and texts of each term for each group, from blocks of texts."""
    codes: dict[tuple[str, str], int] = {}
    of_text = np.array([codes.setdefault(group, len(codes)) for group in groups], np.int64)
    langs, sources = (pa.array([group[i] for group in codes], pa.string()) for i in (0, 1))
    for row, data, offsets in text_blocks(texts, TEXT_BYTES):
        hashes, starts, before = hashed_words_in_parts(data, offsets, _NO_LETTER)
        if not len(hashes):
            continue
        _, first, term = np.unique(hashes, return_index=True, return_inverse=True)
        n = len(first)
        text = np.repeat(np.arange(len(before) - 1), np.diff(before))
        pairs, counts = np.unique(text * n + term, return_counts=True)
        keys, place = np.unique(of_text[row + pairs // n] * n + pairs % n, return_inverse=True)
        occurrences = np.bincount(place, weights=counts).astype(np.int64)
        gaps = np.concatenate((np.flatnonzero(_NO_LETTER[data]), [len(data)]))
        at = starts[first]
        ends = np.minimum(gaps[np.searchsorted(gaps, at)], offsets[np.searchsorted(offsets, at, "right")])
        lower = LOWER[data].tobytes()
        names = pa.array([lower[a:b] for a, b in zip(at.tolist(), ends.tolist())], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(keys // n)), sources.take(pa.array(keys // n)), names.take(pa.array(keys % n)), pa.array(occurrences), pa.array(np.bincount(place))],
            ["lang", "source", "term", "n", "n_docs"],
        )


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and n_docs (documents with the term) of documents (text, lang, source).

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased. Nulls count as ''.
    """

    def count(batches):
        for batch in batches:
            yield from _counted(list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())), batch.column(2))

    columns = [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")]
    counted = documents.select(*columns).mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + the whole part of UNIT * (n + 2) / (total + 2 * terms); decimals keep it exact."""
    whole = (F.lit(UNIT).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")).cast("decimal(38,0)")
    return F.call_function("div", whole, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values begin, and their values."""
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)
    return starts, values[starts]


def summed_difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], size: int) -> int:
    """The differences of two run-length columns of this size, summed over all rows."""
    starts = np.union1d(a[0], b[0])
    p, q = (values[np.searchsorted(begins, starts, "right") - 1] for begins, values in (a, b))
    return int(((p - q) ** 2 // (p + q) * np.diff(starts, append=size)).sum())


def _compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Sums over one block of a language's terms for all pairs of its sources."""
    sources, source = np.unique(table["source"].to_numpy(), return_inverse=True)
    # Each source has one row without a term, with the share of terms that it lacks.
    terms = table["term"].combine_chunks().dictionary_encode()
    row = terms.indices.fill_null(-1).to_numpy()
    share = table["share"].to_numpy()
    absent = np.zeros(len(sources), np.int64)
    absent[source[row < 0]] = share[row < 0]
    shares = np.tile(absent, (len(terms.dictionary), 1))
    shares[row[row >= 0], source[row >= 0]] = share[row >= 0]
    shares = shares[np.lexsort(shares.T)]
    columns = [runs(shares[:, i]) for i in range(len(sources))]
    pairs = [(i, j) for i in range(len(sources)) for j in range(i)]
    values = [summed_difference(columns[i], columns[j], len(shares)) for i, j in pairs]
    firsts, seconds = ([sources[pair[k]] for pair in pairs] for k in (0, 1))
    return pa.table({
        "lang": pa.array([key[0].as_py()] * 2 * len(pairs), pa.string()), "source": pa.array(firsts + seconds, pa.string()),
        "item": pa.array(seconds + firsts, pa.string()), "value": pa.array(values + values, pa.int64()),
    })


def source_divergence(documents: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """lang, source, part, item, value and rank: how far each source of documents (text, lang, source) is from others.

    A language keeps the terms that at least `least_documents` of its documents hold. With
    n occurrences of a term among N of all V kept terms, its share is 1 + the whole part of
    10^9 * (n + 2) / (N + 2 V). Two shares p and q differ by the whole part of
    (p - q)^2 / (p + q). Part 'pair' has all other sources of the language, with the
    differences of all kept terms summed; part 'term' the `top` terms of which the source
    has a greater share than its language. Ranks follow the value, then the item.

    Nulls count as ''. Repeated documents count each; sources without kept terms take part,
    with 0 where the language keeps none. Other columns are ignored.
    """
    groups = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
    of_term = Window.partitionBy("lang", "term")
    counts = term_counts(documents).withColumn("all_docs", F.sum("n_docs").over(of_term)).withColumn("all_n", F.sum("n").over(of_term))
    counts = stored(counts.where(F.col("all_docs") >= least_documents).drop("n_docs", "all_docs"), "kept-terms")
    own = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = counts.groupBy("lang", "term").agg(F.first("all_n").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    n_sources = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    groups = groups.join(own, ["lang", "source"], "left").join(kept, "lang", "left").join(n_sources, "lang").na.fill(0)
    blocks = F.ceil(F.col("terms") * F.col("sources") / BLOCK_CELLS)
    groups = stored(groups.withColumn("blocks", F.greatest(blocks, F.lit(1))), "source-totals")

    rows = counts.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    of_lang = _share(F.col("all_n"), F.col("lang_total"), F.col("terms"))
    terms = rows.withColumn("of_lang", of_lang).where("share > of_lang").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference(F.col("share"), F.col("of_lang")).alias("value")
    )
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    terms = terms.withColumn("rank", place).where(F.col("rank") <= top)

    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1)
    empty = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), absent.alias("share"))
    cells = rows.select("lang", block.alias("block"), "source", "term", "share").union(empty)
    pairs = cells.groupBy("lang", "block").applyInArrow(_compare, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", F.lit("pair").alias("part"), "item").agg(F.sum("value").alias("value"))
    return terms.union(pairs.withColumn("rank", place))
