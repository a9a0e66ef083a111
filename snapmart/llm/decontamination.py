"""Finds passages of a benchmark in training texts with suffix arrays, and removes the documents that hold them.

The training texts are cut into blocks. Each block's word positions are sorted by the
words that follow them: a suffix array. Every run of `window` words of the benchmark is
then searched for by bisection, word by word, which gives all places where it stands.
Benchmark texts of fewer words are searched for whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapmart.llm.stored import stored, with_row_ids
from snapmart.llm.word_hashes import hashed_words_in_parts, mixed, text_blocks

#: ASCII other than letters and digits ends a word.
_NO_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bytes of texts in one suffix array; a longer text is cut, with an overlap.
TEXT_BYTES = 4 << 20
SUFFIXES = 1 << 20
#: Bytes of benchmark texts that tasks hold at a time. A larger benchmark is searched for in several passes.
BENCHMARK_BYTES = 16 << 20


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct ones."""
    order = np.argsort(keys)
    ordered = keys[order]
    places = np.zeros(len(keys), np.int64)
    places[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return places


class SuffixArray:
    """Positions of words, sorted by the `depth` words from there on. Word 0 stands between texts."""

    def __init__(self, words: np.ndarray, depth: int):
        self.size = len(words)
        self.values = np.unique(words)
        ranks = np.searchsorted(self.values, words)
        self.ranks = np.concatenate((ranks, np.zeros(depth, np.int64)))
        keys, reach = ranks, 1
        while reach < depth:
            # Several ranks side by side sort by the words of all of them.
            bits = max(1, int(keys.max(initial=0)).bit_length())
            steps = sorted({min(i * reach, depth - reach) for i in range(63 // bits)})
            padded, packed = np.concatenate((keys, np.zeros(depth, np.int64))), np.zeros(self.size, np.int64)
            for step in steps:
                packed = packed << bits | padded[step : step + self.size]
            reach += steps[-1]
            keys = packed if reach == depth else _ranks(packed)
        self.order = np.argsort(keys)

    def places(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in the order the suffixes begin and end that start with each run of words (start and length in words)."""
        known = np.minimum(np.searchsorted(self.values, words), len(self.values) - 1)
        strange = np.concatenate(([0], np.cumsum(self.values[known] != words)))
        low, high = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        left = np.flatnonzero(strange[starts + lengths] == strange[starts])
        high[left] = self.size
        for i in range(int(lengths.max(initial=0))):
            left = left[(low[left] < high[left])]
            now = left[lengths[left] > i]
            wanted = known[starts[now] + i]
            first = self._bisected(low[now], high[now], i, wanted)
            low[now], high[now] = first, self._bisected(first, high[now], i, wanted + 1)
        return low, high

    def _bisected(self, low: np.ndarray, high: np.ndarray, i: int, wanted: np.ndarray) -> np.ndarray:
        """The first place from low to high whose suffix has no lesser word than wanted at i."""
        low, high = low.copy(), high.copy()
        while (low < high).any():
            middle = (low + high) >> 1
            open_ = low < high
            less = open_ & (self.ranks[self.order[np.minimum(middle, self.size - 1)] + i] < wanted)
            low = np.where(less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        return low


@dataclass
class Passages:
    """Distinct runs of words of a benchmark, and the items that hold each."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray  # those of all runs, one run after the other
    bounds: np.ndarray  # where each run's items begin
    names: list[str]

    @classmethod
    def of(cls, rows: list[tuple[str, str]], window: int) -> Passages:
        names = sorted({name for name, _ in rows})
        codes = dict(zip(names, range(len(names))))
        item = np.array([codes[name] for name, _ in rows], np.int64)
        texts = pa.array([text for _, text in rows], pa.large_string())
        data, offsets = next(((data, offsets) for _, data, offsets in text_blocks(texts, 1 << 60)), (np.zeros(0, np.uint8), np.zeros(1, np.int64)))
        words, _, before = hashed_words_in_parts(data, offsets, _NO_WORD)
        counts = np.diff(before)
        runs = np.where(counts, np.maximum(counts - window + 1, 1), 0)
        starts = np.repeat(before[:-1] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        lengths = np.repeat(np.minimum(counts, window), runs)
        same = np.zeros(len(starts), np.uint64)
        for i in range(window):
            inside = np.flatnonzero(lengths > i)
            same[inside] = mixed(same[inside] * np.uint64(3) + words[starts[inside] + i])
        _, first, run = np.unique(same, return_index=True, return_inverse=True)
        pairs = np.unique(run * max(1, len(names)) + np.repeat(item, runs))
        bounds = np.searchsorted(pairs, np.arange(len(first) + 1) * max(1, len(names)))
        return cls(words, starts[first], lengths[first], pairs % max(1, len(names)), bounds, names)

    def found_in(self, words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """The position and the number of every run that occurs in words."""
        at, runs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first in range(0, len(words), SUFFIXES):
            suffixes = SuffixArray(words[first : first + SUFFIXES + window - 1], window)
            low, high = suffixes.places(self.words, self.starts, self.lengths)
            counts = high - low
            runs.append(np.repeat(np.arange(len(counts)), counts))
            at.append(first + suffixes.order[_ranges(low, counts)])
        return np.concatenate(at), np.concatenate(runs)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _lists(rows: np.ndarray, n: int, values: pa.Array) -> pa.Array:
    """Lists of values for n rows; rows names the row of each value, in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)), values)


def _searched(texts: pa.Array, spans: pa.Array, item_ids: pa.Array, passages: Passages, window: int) -> Iterator[list[pa.Array]]:
    """n_words, n_hit, spans and item_ids of texts, with the spans and items known before."""
    for row, data, offsets in text_blocks(texts, TEXT_BYTES):
        words, _, before = hashed_words_in_parts(data, offsets, _NO_WORD)
        n, bounds = len(before) - 1, before + np.arange(len(before))
        words = np.insert(np.maximum(words, np.uint64(1)), before[1:], np.uint64(0))
        at, runs = passages.found_in(words, window)
        known, old = spans.slice(row, n), item_ids.slice(row, n)
        of_known = np.repeat(np.arange(n), known.value_lengths().to_numpy())
        ends = [known.flatten().field(i).to_numpy() + bounds[of_known] for i in (0, 1)]
        opened = np.bincount(np.concatenate((at, ends[0])), minlength=len(words) + 1)
        closed = np.bincount(np.concatenate((at + passages.lengths[runs], ends[1])), minlength=len(words) + 1)
        covered = np.concatenate(([0], np.cumsum(opened - closed) > 0)).astype(np.int8)
        first, beyond = np.flatnonzero(np.diff(covered) == 1), np.flatnonzero(np.diff(covered) == -1)
        text = np.searchsorted(bounds, first, "right") - 1
        n_hit = np.bincount(text, weights=beyond - first, minlength=n).astype(np.int64)

        many = max(1, len(passages.names))
        pairs = np.unique((np.searchsorted(bounds, at, "right") - 1) * max(1, len(passages.starts)) + runs)
        holder, run = np.divmod(pairs, max(1, len(passages.starts)))
        counts = passages.bounds[run + 1] - passages.bounds[run]
        items = np.unique(np.repeat(holder, counts) * many + passages.items[_ranges(passages.bounds[run], counts)])
        of_items = np.concatenate((items // many, np.repeat(np.arange(n), old.value_lengths().to_numpy())))
        names = [*map(passages.names.__getitem__, (items % many).tolist()), *old.flatten().to_pylist()]
        found = sorted(set(zip(of_items.tolist(), names)))
        yield [
            pa.array(np.diff(before)), pa.array(n_hit),
            _lists(text, n, pa.StructArray.from_arrays([pa.array((x - bounds[text]).astype(np.int32)) for x in (first, beyond)], ["start", "stop"])),
            _lists(np.array([i for i, _ in found], np.int64), n, pa.array([name for _, name in found], pa.string())),
        ]


def _benchmark_parts(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """item_id and text of all items, in parts of bounded size; one item is never cut."""
    part, size = [], 0
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")))
    for name, text in items.toLocalIterator():
        if part and size + len(text) > BENCHMARK_BYTES:
            yield part
            part, size = [], 0
        part.append((name, text))
        size += len(text)
    yield part


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns named in keep, n_words, n_hit, spans and item_ids for each row of documents (with a column text).

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. spans
    lists the longest stretches of words, from start to before stop, that any `window`
    consecutive words of a benchmark text cover, or the whole of a text with fewer words;
    n_hit is their total length. item_ids lists the items (item_id, text) found, in the
    order of their UTF-8 names. A null text has no words; a null item_id is named ''; items
    of one item_id count as one. Repeated documents stay; without a benchmark nothing is hit.
    """
    spark, found = documents.sparkSession, "spans array<struct<start: int, stop: int>>, item_ids array<string>"
    rows = documents.select(*keep, "text", F.expr("cast(array() as array<struct<start: int, stop: int>>) spans"), F.expr("cast(array() as array<string>) item_ids"))
    kept = documents.select(*keep).schema
    parts = _benchmark_parts(benchmark)
    part = next(parts)
    while part is not None:
        following = next(parts, None)
        more = following is not None
        passages = spark.sparkContext.broadcast(Passages.of(part, window))
        made = StructType.fromDDL("text string, " * more + "n_words long, n_hit long, " + found)
        rows = rows.mapInArrow(_search(passages, window, len(keep), more), StructType([*kept.fields, *made.fields]))
        if more:
            rows = stored(rows.drop("n_words", "n_hit"), "searched-documents")
        part = following
    return rows


def _search(shared, window: int, kept: int, with_text: bool):
    def search(batches):
        for batch in batches:
            texts, spans, item_ids = batch.columns[kept:]
            at = 0
            for made in _searched(texts, spans, item_ids, shared.value, window):
                part = batch.slice(at, len(made[0]))
                at += len(made[0])
                columns = part.columns[: kept + with_text] + made
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[: kept + with_text], "n_words", "n_hit", "spans", "item_ids"])

    return search


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of documents (with a column text) that hold no passage of the benchmark, all columns as they are."""
    rows = with_row_ids(documents, "rows-to-search")
    clean = benchmark_matches(rows, benchmark, window, ("row_id",)).where("n_hit = 0")
    return rows.join(clean, "row_id", "left_semi").select(*documents.columns)
