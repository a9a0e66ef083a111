"""Toxicity scores of texts from a small convolutional network, trained in numpy.

Words and their first letters are hashed to trained embeddings. Filters of several
widths slide over the words, each filter's maximum over the whole text is kept, and a
logistic layer weighs the maxima. For each language, told from common words of the
text itself, held-back training texts set the threshold that a score of 0.5 stands for.

All labelled texts take part. They are dealt to parts of bounded size. In each round every
part improves the same model on its own texts, and the changes are averaged.
Texts are shuffled once, to meet their labels; after that they stay where they are.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from snapmart.llm.word_hashes import LOWER, hashed_words, mixed, text_blocks

#: ASCII other than letters and digits ends a word.
_NO_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Common words that tell a language from its neighbours.
LANGUAGES = {
    "en": "the of and to that was with for this",
    "de": "der die und den das nicht ist mit ein",
    "fr": "le les et des du est une dans pour",
    "es": "el los y del las por con para una",
}


@dataclass(frozen=True)
class Settings:
    """part: labelled texts that one task trains on, about; rounds: how often parts share what they learnt."""

    part: int = 8000
    rounds: int = 3
    buckets: int = 1 << 15
    size: int = 12
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 6
    passes: int = 6
    least_steps: int = 800
    rate: float = 0.05
    seed: int = 7


def _features(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two buckets for each word (the word, its first four bytes), the words before each text, and the word hashes.

    Every text gets the empty word in front, so that none is without words.
    """
    hashes, starts, bounds = hashed_words(data, offsets, _NO_WORD)
    padded = np.concatenate([LOWER[data], np.zeros(4, np.uint8)])
    first = np.zeros(len(starts), np.uint64)
    inside = np.ones(len(starts), bool)
    for i in range(4):
        letter = padded[starts + i]
        inside &= ~_NO_WORD[letter]
        first = first * np.uint64(257) + np.where(inside, letter, 0).astype(np.uint64)
    both = np.stack([hashes % np.uint64(buckets - 1) + np.uint64(1), mixed(first) % np.uint64(buckets - 1) + np.uint64(buckets + 1)], axis=1)
    both = np.insert(both.astype(np.int32), bounds[:-1], np.array([0, buckets], np.int32), axis=0)
    return both, bounds + np.arange(len(bounds)), hashes


def _language_words() -> tuple[np.ndarray, np.ndarray]:
    words, own = [], []
    for i, text in enumerate(LANGUAGES.values()):
        data = np.frombuffer(text.encode(), np.uint8)
        found = hashed_words(data, np.array([0, len(data)]), _NO_WORD)[0]
        words.append(found)
        own.append(np.full(len(found), i))
    words, own = np.concatenate(words), np.concatenate(own)
    order = np.argsort(words)
    return words[order], own[order]


def _languages(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text the language with most common words, or len(LANGUAGES) without any."""
    words, own = _language_words()
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    hit = np.flatnonzero(words[at] == hashes)
    text = np.searchsorted(bounds, hit, "right") - 1
    counts = np.zeros((len(bounds) - 1, len(LANGUAGES)), np.int64)
    np.add.at(counts, (text, own[at[hit]]), 1)
    return np.where(counts.max(axis=1) > 0, counts.argmax(axis=1), len(LANGUAGES))


@dataclass
class ToxicityModel:
    settings: Settings
    embedding: np.ndarray
    filters: list[np.ndarray]  # one (width * size, filters) matrix for each width
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES) + 1))

    @classmethod
    def new(cls, settings: Settings) -> ToxicityModel:
        random = np.random.default_rng(settings.seed)
        n = settings.filters * len(settings.widths)
        return cls(
            settings, random.normal(0, 0.1, (2 * settings.buckets, settings.size)).astype(np.float32),
            [random.normal(0, 0.3, (w * settings.size, settings.filters)).astype(np.float32) for w in settings.widths],
            np.zeros(n, np.float32), random.normal(0, 0.3, n).astype(np.float32),
        )

    def _maxima(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's greatest value in each text, and the word where it starts."""
        words = self.embedding[ids[:, 0]] + self.embedding[ids[:, 1]]
        firsts, size, values, places = bounds[:-1], self.settings.size, [], []
        for width, matrix in zip(self.settings.widths, self.filters):
            out = words @ matrix[:size]
            for i in range(1, width):
                # Beyond the end of a text there is nothing to add.
                more = words[i:] @ matrix[i * size : (i + 1) * size]
                for back in range(1, i + 1):
                    ends = bounds[1:-1] - back
                    more[ends[(ends >= 0) & (ends < len(more))]] = 0
                out[: len(more)] += more
            top = np.maximum.reduceat(out, firsts, axis=0)
            values.append(top)
            places.append(out)
        return np.concatenate(values, axis=1) + self.bias, places

    def logits(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.maximum(self._maxima(ids, bounds)[0], 0) @ self.weights + self.offset

    def parameters(self) -> np.ndarray:
        """All trained values in one row."""
        return np.concatenate([x.ravel() for x in (self.embedding, *self.filters, self.bias, self.weights)] + [np.array([self.offset], np.float32)])

    def moved(self, change: np.ndarray) -> ToxicityModel:
        """A copy with ``change`` added to its parameters."""
        model, at = copy.deepcopy(self), 0
        for x in (model.embedding, *model.filters, model.bias, model.weights):
            x += change[at : at + x.size].reshape(x.shape)
            at += x.size
        model.offset += float(change[at])
        return model

    def fit(self, texts: list[tuple[np.ndarray, int]], rounds: int = 1) -> None:
        """Gradient steps over small batches of (word buckets, label): the share of one round."""
        random, rate, size = np.random.default_rng(self.settings.seed), self.settings.rate, self.settings.size
        squares: dict[str, np.ndarray] = {}

        def step(name: str, values: np.ndarray, gradient: np.ndarray) -> None:
            seen = squares.setdefault(name, np.full_like(values, 1e-6))
            seen += gradient * gradient
            values -= rate * gradient / np.sqrt(seen)

        offset = np.array([self.offset], np.float32)
        steps = max(1, len(texts) // 32)
        for _ in range(math.ceil(max(self.settings.passes, self.settings.least_steps // steps) / rounds)):
            for batch in np.array_split(random.permutation(len(texts)), steps):
                if not len(batch):
                    continue
                ids = np.concatenate([texts[i][0] for i in batch])
                bounds = np.concatenate(([0], np.cumsum([len(texts[i][0]) for i in batch])))
                labels = np.array([texts[i][1] for i in batch], np.float32)
                self.offset = float(offset[0])
                maxima, outs = self._maxima(ids, bounds)
                active = np.maximum(maxima, 0)
                error = (1 / (1 + np.exp(-np.clip(active @ self.weights + self.offset, -30, 30))) - labels) / len(batch)
                back = error[:, None] * self.weights * (maxima > 0)
                step("weights", self.weights, active.T @ error)
                step("offset", offset, np.array([error.sum()], np.float32))
                step("bias", self.bias, back.sum(axis=0))
                moved, touched = np.zeros_like(self.embedding), [np.zeros(0, np.int32)]
                for k, (width, matrix, out) in enumerate(zip(self.settings.widths, self.filters, outs)):
                    gradient = np.zeros_like(matrix)
                    places = np.stack([a + out[a:b].argmax(axis=0) for a, b in zip(bounds, bounds[1:])])
                    share = back[:, k * self.settings.filters : (k + 1) * self.settings.filters]
                    for i in range(width):
                        part = slice(i * size, (i + 1) * size)
                        text, f = np.nonzero((share != 0) & (places + i < bounds[1:, None]))
                        rows, g = ids[places[text, f] + i], share[text, f][:, None]
                        np.add.at(gradient[part].T, f, g * (self.embedding[rows[:, 0]] + self.embedding[rows[:, 1]]))
                        for column in (0, 1):
                            np.add.at(moved, rows[:, column], g * matrix[part].T[f])
                        touched.append(rows.ravel())
                    step(f"filters {k}", matrix, gradient)
                rows = np.unique(np.concatenate(touched))
                seen = squares.setdefault("embedding", np.full_like(self.embedding, 1e-6))
                seen[rows] += moved[rows] ** 2
                self.embedding[rows] -= rate * moved[rows] / np.sqrt(seen[rows])
        self.offset = float(offset[0])

    def calibrate(self, logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray, languages: np.ndarray) -> None:
        """For each language the threshold with fewest errors, halfway between its neighbours; all texts decide where a
        language has under 20 of either label. clean and toxic count the texts of a language with one logit."""
        for language in range(len(LANGUAGES) + 1):
            own = languages == language
            if min(clean[own].sum(), toxic[own].sum()) < 20:
                own = np.ones(len(logits), bool)
            x, place = np.unique(logits[own], return_inverse=True)
            if not len(x):
                continue
            below, above = np.bincount(place, toxic[own]), np.bincount(place, clean[own])
            errors = np.concatenate(([0], np.cumsum(below))) + np.concatenate((np.cumsum(above[::-1])[::-1], [0]))
            edges = np.concatenate(([x[0] - 2], x, [x[-1] + 2]))
            best = np.flatnonzero(errors == errors.min())
            cut = best[np.argmax(edges[best + 1] - edges[best])]
            self.thresholds[language] = (edges[cut] + edges[cut + 1]) / 2

    def scores(self, column: pa.Array) -> np.ndarray:
        """From 0 to 1; 0.5 is the threshold of the text's language."""
        out = []
        for _, data, offsets in text_blocks(column, 1 << 18):
            ids, bounds, hashes = _features(data, offsets, self.settings.buckets)
            languages = _languages(hashes, bounds - np.arange(len(bounds)))
            out.append(self.logits(ids, bounds) - self.thresholds[languages])
        logits = np.concatenate([*out, np.zeros(0)])
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


#: Parameters that are averaged together, and steps of 1 that logits are counted by.
_BLOCK, _LOGIT_STEPS = 1 << 14, 1 << 10


def _labelled(rows: pa.Table, buckets: int, held_back: bool) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Word buckets, labels and languages of a part's texts: of every fourth by doc_id, which is held back, or of the others."""
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    rows = rows.filter(pa.array((np.arange(rows.num_rows) % 4 == 0) == held_back))
    texts, languages = [], [np.zeros(0, np.int64)]
    if rows.num_rows:
        for _, data, offsets in text_blocks(rows["text"].combine_chunks()):
            ids, bounds, hashes = _features(data, offsets, buckets)
            texts += np.split(ids, bounds[1:-1])
            languages.append(_languages(hashes, bounds - np.arange(len(bounds))))
    return texts, rows["toxic"].to_numpy(), np.concatenate(languages)


def _by_part(work: Callable[[pa.Table], pa.Table], size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Applies work to the rows of a partition: to all at once, or to `size` at a time while twice as many are left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= 2 * size:
                rows = pa.Table.from_batches(held)
                yield from work(rows[:size]).to_batches()
                held = rows[size:].to_batches()
        if sum(map(len, held)):
            yield from work(pa.Table.from_batches(held)).to_batches()

    return run


def _round(texts: DataFrame, model: ToxicityModel, rounds: int) -> ToxicityModel:
    """The model after every part has trained it; a value moves by the mean of the parts that changed it."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def train(rows: pa.Table) -> pa.Table:
        own, start = copy.deepcopy(shared.value), shared.value.parameters()
        found, truth, _ = _labelled(rows, own.settings.buckets, held_back=False)
        own.fit([*zip(found, truth)], rounds)
        change = own.parameters() - start
        blocks = [change[i : i + _BLOCK].tobytes() for i in range(0, len(change), _BLOCK)]
        part = pc.min(rows["doc_id"]).as_py()
        return pa.table({"part": pa.array([part] * len(blocks), pa.int64()), "block": pa.array(range(len(blocks)), pa.int64()), "change": pa.array(blocks, pa.binary())})

    def mean(changes: pa.Table) -> pa.Table:
        changes = changes.sort_by("part")
        total = count = 0
        for change in changes["change"]:
            values = np.frombuffer(change.as_py(), np.float32).astype(np.float64)
            total, count = total + values, count + (values != 0)
        return pa.table({"block": changes["block"][:1], "change": pa.array([(total / np.maximum(count, 1)).astype(np.float32).tobytes()], pa.binary())})

    changes = texts.mapInArrow(_by_part(train, model.settings.part), "part long, block long, change binary")
    # The driver gets one model, however many parts there are.
    means = changes.groupBy("block").applyInArrow(mean, "block long, change binary").collect()
    return model.moved(np.frombuffer(b"".join(bytes(r.change) for r in sorted(means, key=lambda r: r.block)), np.float32)) if means else model


def trained_model(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> ToxicityModel:
    """A model fitted on all labelled texts, with thresholds from every fourth of them, which is held back.

    documents has doc_id and text, labels has doc_id and toxic; rows without either value
    and further labels of one doc_id are ignored. Without labelled texts all scores are alike.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.min("toxic").cast("long").alias("toxic"))
    parts = max(1, math.ceil(known.count() / settings.part))
    # The join deals texts by doc_id, so every partition is a fair mix of them, and leaves them in its order.
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(known.hint("merge"), "doc_id")
    texts = texts.coalesce(parts).persist(StorageLevel.DISK_ONLY)
    try:
        model, rounds = ToxicityModel.new(settings), settings.rounds if parts > 1 else 1
        for _ in range(rounds):
            model = _round(texts, model, rounds)
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def judge(rows: pa.Table) -> pa.Table:
            found, truth, languages = _labelled(rows, settings.buckets, held_back=True)
            logits = [round(float(shared.value.logits(x, np.array([0, len(x)]))[0]) * _LOGIT_STEPS) for x in found]
            return pa.table({"language": pa.array(languages, pa.int64()), "logit": pa.array(logits, pa.int64()), "toxic": pa.array(truth, pa.int64())})

        judged = texts.mapInArrow(_by_part(judge, settings.part), "language long, logit long, toxic long")
        # Texts are counted by rounded logit, so their number doesn't matter to the driver.
        counts = judged.groupBy("language", "logit").agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    finally:
        texts.unpersist()
    model.calibrate(counts["logit"].to_numpy() / _LOGIT_STEPS, *(counts[x].to_numpy() for x in ("clean", "toxic", "language")))
    return model


def scored_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score for each row of documents (doc_id, text); null and empty texts are scored alike.

    Repeated rows stay, each with its score; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(shared.value.scores(batch.column(1)))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of documents (with a column text) that score under 0.5, all columns as they are.

    Only texts go to Python, and only scores come back.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return documents.where(score(F.col("text")) < 0.5)
