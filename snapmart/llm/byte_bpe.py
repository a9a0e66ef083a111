"""Byte-level BPE: texts to token ids and back, with the vocabulary of a rank file.

Each piece that the split pattern finds is looked up in two tiers. A minimal perfect
hash over the vocabulary resolves pieces that are tokens themselves. The others start
as single bytes in a linked list, and a heap yields the next pair to merge: lowest
rank first, leftmost among equals. Ids equal those of other implementations of the
same file and pattern, without special tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain
from weakref import WeakValueDictionary

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from snapmart.llm.word_hashes import mixed

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Known(dict[str, tuple[int, ...]]):
    """Ids of parts of texts; goes when no model uses it any more."""


#: Parts of texts whose ids a worker remembers, and their greatest length in characters; together at most about 100 MB.
_REMEMBERED, _REMEMBERED_CHARS = 400_000, 48
_remembered: WeakValueDictionary[int, Known] = WeakValueDictionary()
#: Texts are split together up to so many characters.
_BLOCK_CHARS = 1 << 20


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by id."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


def _keys(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each byte string."""
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    data = np.frombuffer(b"".join(tokens), np.uint8).astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    values = mixed(data * np.uint64(0x9E3779B97F4A7C15) + place.astype(np.uint64))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(values, dtype=np.uint64)))
    return mixed(sums[starts + lengths] - sums[starts] + lengths.astype(np.uint64))


@dataclass
class PerfectHash:
    """Gives each of n known strings its own slot from 0 to n - 1, by one shift for each bucket of strings."""

    shifts: np.ndarray
    slots: int

    @classmethod
    def of(cls, tokens: list[bytes]) -> tuple[PerfectHash, np.ndarray]:
        """The hash, and the index of the token in each slot."""
        keys, n = _keys(tokens), len(tokens)
        buckets = (keys >> np.uint64(32)) % np.uint64(max(1, n // 2))
        order = np.argsort(buckets, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1)
        free, shifts, owner = np.ones(n, bool), np.zeros(max(1, n // 2), np.int64), np.zeros(n, np.int64)
        groups.sort(key=len, reverse=True)
        for at, group in enumerate(groups):
            if len(group) == 1:
                break
            shift = 0
            while True:
                shift += 1
                taken = mixed(keys[group] + np.uint64(shift)) % np.uint64(n)
                if free[taken].all() and len(set(taken.tolist())) == len(group):
                    break
            free[taken], owner[taken], shifts[buckets[group[0]]] = False, group, shift
        # Buckets of one string name their slot directly, as a negative shift.
        for group, slot in zip(groups[at:], np.flatnonzero(free)):
            owner[slot], shifts[buckets[group[0]]] = group[0], -slot - 1
        return cls(shifts, n), owner

    def slot(self, tokens: list[bytes]) -> np.ndarray:
        keys = _keys(tokens)
        shifts = self.shifts[(keys >> np.uint64(32)) % np.uint64(len(self.shifts))]
        return np.where(shifts < 0, -shifts - 1, (mixed(keys + shifts.astype(np.uint64)) % np.uint64(self.slots)).astype(np.int64))


class ByteBpe:
    """Encodes and decodes with the tokens given by id; every single byte must be a token."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.hash, self.owner = PerfectHash.of(tokens)
        self._prepare()

    def _prepare(self) -> None:
        self.ranks = {token: i for i, token in enumerate(self.tokens)}
        self.split = regex.compile(PATTERN)
        self.space_after_space = regex.compile(r"\s ")
        self.pairs = [self.ranks.get(bytes(divmod(pair, 256))) for pair in range(65536)]
        self.single = [(i,) for i in range(len(self.tokens))]
        # A worker may hold models of earlier jobs too; those of one vocabulary share what is remembered.
        self.known = _remembered.setdefault(hash(tuple(self.tokens)), Known())

    def __getstate__(self):
        return self.tokens, self.hash, self.owner

    def __setstate__(self, state):
        self.tokens, self.hash, self.owner = state
        self._prepare()

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of a piece that is no token itself."""
        rank_of, pairs, n = self.ranks.get, self.pairs, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n))
        # Each entry is one number: rank, start of the left part, end of the right part.
        bits = n.bit_length()
        last, twice = (1 << bits) - 1, 2 * bits
        heap = [rank << twice | i << bits | i + 2 for i, pair in enumerate(zip(piece, piece[1:])) if (rank := pairs[pair[0] << 8 | pair[1]]) is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            start, stop = entry >> bits & last, entry & last
            middle = end[start]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has been merged since
            end[start], end[middle], before[stop] = stop, 0, start
            if stop < n and (rank := rank_of(piece[start : end[stop]])) is not None:
                heappush(heap, rank << twice | start << bits | end[stop])
            left = before[start]
            if left >= 0 and (rank := rank_of(piece[left:stop])) is not None:
                heappush(heap, rank << twice | left << bits | stop)
        ids, at = [], 0
        while at < n:
            ids.append(rank_of(piece[at : end[at]]))
            at = end[at]
        return tuple(ids)

    def _learn(self, runs: set[str]) -> None:
        """Finds the ids of runs and of the pieces in them."""
        known, tokens, split = self.known, self.tokens, dict(zip(runs, map(self.split.findall, runs)))
        pieces = list(set(chain.from_iterable(split.values())).difference(known))
        coded = list(map(str.encode, pieces))
        for piece, code, token in zip(pieces, coded, self.owner[self.hash.slot(coded)].tolist()):
            known[piece] = self.single[token] if tokens[token] == code else self.merge(code)
        for run, parts in split.items():
            if len(parts) > 1:
                known[run] = tuple(chain.from_iterable(map(known.__getitem__, parts)))

    def _runs(self, text: str) -> list[str]:
        """Parts of the text that can be split into pieces each on its own.

        A space that follows no other white space always starts a piece.
        """
        if self.space_after_space.search(text):
            return self.split.findall(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)] if first else list(map(" ".__add__, rest))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null texts have none."""
        out, start = [], 0
        while start < len(texts):
            runs, chars = [], 0
            while start < len(texts) and (chars < _BLOCK_CHARS or not runs):
                runs.append(self._runs(texts[start]) if texts[start] else [])
                chars += len(texts[start] or "")
                start += 1
            out += self._encoded(runs)
        return out

    def _encoded(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Ids of texts that are given as runs."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = set(chain.from_iterable(texts)).difference(self.known)
        if new:
            self._learn(new)
        known = self.known.__getitem__
        ids = [np.fromiter(chain.from_iterable(map(known, runs)), np.uint32) for runs in texts]
        for run in [run for run in new if len(run) > _REMEMBERED_CHARS]:
            for part in {run, *self.split.findall(run)}:
                self.known.pop(part, None)
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encoded_documents(documents: DataFrame, ranks_path: str, decoded: bool = True) -> DataFrame:
    """doc_id, token_ids (array<int>) and, if wanted, decoded (binary) for each row of documents (doc_id, text).

    A null text is empty. Repeated rows stay. Other columns are ignored. ranks_path is
    read where the job starts; executors get the vocabulary, which has a fixed size.
    """

    def columns(texts, model):
        ids = model.encode(texts)
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
        flat = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
        return [lists, pa.array(map(model.decode, ids), pa.binary())] if decoded else [lists]

    return _for_texts(documents, ranks_path, columns, "token_ids array<int>" + ", decoded binary" * decoded)


def digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 for each row of documents (doc_id, text), see encoded_documents.

    The ids are hashed as little-endian unsigned 32-bit integers, next to where they
    are made, so neither ids nor texts are copied.
    """

    def columns(texts, model):
        ids = model.encode(texts)
        hashed = [sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids]
        return [pa.array(map(len, ids), pa.int64()), pa.array(hashed), pa.array([sha256(model.decode(x)).hexdigest() for x in ids])]

    return _for_texts(documents, ranks_path, columns, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _for_texts(documents: DataFrame, ranks_path: str, columns: Callable, schema: str) -> DataFrame:
    """doc_id and what columns(texts, model) makes of the texts, with these names and types."""
    model = documents.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(ranks_path)))

    def encode(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = part.column(0).cast(pa.int64())
                made = columns(part.column(1).to_pylist(), model.value)
                yield pa.RecordBatch.from_arrays([ids, *made], ["doc_id", *(x.split()[0] for x in schema.split(", "))])

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id long, {schema}")
