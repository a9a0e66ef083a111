"""Similarity join of texts on their sets of word n-grams, by partitioned signatures.

Two texts link when the Jaccard similarity of their sets of distinct n-word
shingles reaches a threshold. No pair is missed:

* Two linked sets of sizes n and s differ in at most (n + s)(1 - t) / (1 + t)
  elements. Sets are grouped in bands of sizes; within a band, a hash deals the
  elements into the same partitions for every set.
* Each differing element spoils one partition, so linked sets agree on all but
  that many of their non-empty partitions. Each set therefore signs with the
  contents of one partition more than that, chosen in one fixed order over all
  possible contents (fullest first, as these are the rarest). By the prefix
  argument linked sets then share a signature.
* A set with too few non-empty partitions signs again with other partitions,
  until it has enough; its partners signed with these too.

Sets that share a signature are compared exactly. A large group first compares
everything with one member; what stays apart is compared in full when the group
is small, and otherwise signs again with stronger signatures, which each cover
several partitions at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.components import components
from snapmart.llm.stored import stored, stored_alone
from snapmart.llm.word_hashes import hashed_words, mixed, text_blocks

_ROUNDS = 40
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Similarity:
    """Texts link from `percent` % similarity of their sets of `words`-word shingles."""

    words: int = 5
    percent: int = 80

    def largest_partner(self, n: int) -> int:
        return 100 * n // self.percent

    def most_differences(self, n: int, partner: int) -> int:
        return (n + partner) * (100 - self.percent) // (100 + self.percent)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles.

    A text with fewer words is one shingle; one without words, or null, has none.
    """
    factors = mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in text_blocks(column):
        hashes, _, bounds = hashed_words(data, offsets)
        size = max(0, len(hashes) - words + 1)
        rolled = np.zeros(size, np.uint64)
        for i, factor in enumerate(factors):
            rolled += hashes[i : i + size] * factor
        rolled = mixed(rolled)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= words:
                shingles = np.sort(rolled[start : end - words + 1])
                keep = np.ones(len(shingles), bool)
                np.not_equal(shingles[1:], shingles[:-1], out=keep[1:])
                yield shingles[keep]
            elif end > start:
                whole = (hashes[start:end] * factors[: end - start]).sum(dtype=np.uint64)
                yield mixed(np.array([whole + np.uint64(end - start)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def signatures(shingles: np.ndarray, similarity: Similarity = Similarity()) -> np.ndarray:
    """The signatures of one set; any set linked with it has one of them too."""
    n = len(shingles)
    if not n:
        return shingles
    band = (n - 1).bit_length()
    largest = similarity.largest_partner(n)
    signed = [_in_band(shingles, band, min(largest, 1 << band), similarity)]
    for above in range(band + 1, (largest - 1).bit_length() + 1):
        signed.append(_in_band(shingles, above, min(largest, 1 << above), similarity))
    return np.concatenate(signed)


def _in_band(shingles: np.ndarray, band: int, largest: int, similarity: Similarity) -> np.ndarray:
    """Signatures shared with linked sets of up to `largest` elements, the larger of each pair lying in the band."""
    partitions = np.uint64(max(1, round((1 << band) / 4)))
    needed = similarity.most_differences(len(shingles), largest) + 1
    signed = []
    for salt in range(_ROUNDS):
        moved = mixed(shingles + np.uint64(((band * _ROUNDS + salt) * int(_SPREAD)) % 2**64))
        dealt = (moved >> np.uint64(32)) * partitions >> np.uint64(32)
        order = np.argsort(dealt)
        dealt = dealt[order]
        starts = np.flatnonzero(np.concatenate(([True], dealt[1:] != dealt[:-1])))
        counts = np.diff(starts, append=len(order))
        content = mixed(np.add.reduceat(moved[order], starts))
        # The fullest partitions sort first; the count is part of the signature.
        content = (content >> np.uint64(6)) | (np.uint64(63) - np.minimum(counts, 63).astype(np.uint64) << np.uint64(58))
        if len(content) >= needed:
            signed.append(content if len(content) == needed else np.partition(content, needed - 1)[:needed])
            return np.concatenate(signed)
        signed.append(content)
    return np.concatenate([*signed, mixed(shingles)])


def strong_signatures(
    shingles: np.ndarray, spoiled: int, parts: int, similarity: Similarity = Similarity()
) -> np.ndarray:
    """Signatures over several partitions at once: more per set, each shared by far fewer unlike sets.

    Elements are dealt into groups of `parts` partitions, so many groups that linked
    sets have one with at most `spoiled` differences. A set signs each group once for
    every choice of partitions that leaves out `spoiled` of them.
    """
    n, band, start = len(shingles), 0, 1
    while n > (end := similarity.largest_partner(start)):
        band, start = band + 1, end + 1
    above = similarity.largest_partner(end + 1)
    signed = []
    for which, top in ((band, end), (band + 1, above)):
        groups = similarity.most_differences(top, top) // (spoiled + 1) + 1
        moved = mixed(shingles + np.uint64(((which + 1) * (parts + 64) * int(_SPREAD)) % 2**64))
        dealt = ((moved >> np.uint64(32)) * np.uint64(groups * parts) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(groups * parts, np.uint64)
        np.add.at(sums, dealt, mixed(moved))
        sums = sums.reshape(groups, parts)
        names = np.arange(groups, dtype=np.uint64) + np.uint64((which * parts) << 32)
        for left_out in combinations(range(parts), spoiled):
            choice = np.uint64(sum(1 << i for i in left_out))
            rest = sums.sum(axis=1, dtype=np.uint64) - sums[:, left_out].sum(axis=1, dtype=np.uint64)
            signed.append(mixed(rest + mixed(names ^ (choice << np.uint64(44)))))
    return np.concatenate(signed)


#: Groups of up to so many sets are compared in full; larger ones sign again with these (spoiled, parts).
SMALL_GROUP = 64
STRONGER = ((2, 9),)
#: Bits of the fixed-size filter that marks sets worth computing again; a full filter marks all of them.
_FILTER_BITS = 1 << 24
#: Bits of a set's outline.
_OUTLINE_BITS = 1024


def similarity_classes(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of documents (doc_id, text).

    component_id is the smallest doc_id that a chain of links reaches. Rows with null
    or empty texts have no shingles, link with nothing and keep their own doc_id.
    Repeated rows and equal texts share a component. Other columns are ignored.
    """
    return stored_alone(lambda: _classes(documents.select("doc_id", "text"), similarity), "similarity-classes")


def _classes(documents: DataFrame, similarity: Similarity) -> DataFrame:
    signed = stored(_signed(documents, similarity), "signed-sets")
    own = signed.select("doc_id", "n_shingles", "set_id")
    first = stored(own.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("set")), "set-ids")

    rows = signed.select("set_id", "doc_id", F.explode("signatures").alias("signature"))
    members = (
        _shared(rows, "set_id").select("signature", "doc_id")
        .join(own.select("doc_id", "set_id"), "doc_id").join(first, "set_id")
        .select("signature", "set").distinct()
    )
    members = stored(members, "signature-members")
    sets = stored(_sets_of(documents, members.select("set").distinct(), similarity), "candidate-sets")

    places = None
    for spoiled, parts in (*STRONGER, (0, 0)):
        places, crowded = _linked_members(members, sets, places, similarity, last=not parts)
        if not parts or crowded.isEmpty():
            break
        again = crowded.select("set").distinct().join(sets, "set")
        rows = again.mapInArrow(_sign_again(spoiled, parts, similarity), "set long, signatures array<long>")
        rows = stored(rows, "signed-again").select("set", F.explode("signatures").alias("signature"))
        members = stored(_shared(rows, "set").distinct(), "members-again")

    placed = stored(
        first.join(places.withColumnRenamed("node", "set"), "set", "left")
        .select("set_id", F.coalesce("component", "set").alias("component")),
        "set-components",
    )
    return own.join(placed, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _shared(rows: DataFrame, of: str) -> DataFrame:
    """The rows whose signature at least two different sets have, found in one shuffle."""
    alike = Window.partitionBy("signature")
    return rows.withColumns({"x": F.min(of).over(alike), "y": F.max(of).over(alike)}).where("x <> y").drop("x", "y")


def _linked_members(members, sets, places, similarity, last):
    """Compares the sets that share signatures.

    Returns the components of all links so far and the members of large groups that
    still lie in several components (with `last` these are compared as well).
    """
    # Many signatures have the very same members; one of them is enough.
    groups = members.groupBy("signature").agg(
        F.min("set").alias("centre"), F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("set")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "set")).alias("y"),
    )
    groups = groups.groupBy("centre", "size", "x", "y").agg(F.min("signature").alias("signature"))
    members = stored(members.join(stored(groups.drop("x", "y"), "groups"), "signature"), "grouped-members")
    stars = members.where("centre <> set").select(F.col("centre").alias("a"), F.col("set").alias("b")).distinct()
    stars = stars.join(_outlined(sets, "a"), "a").join(_outlined(sets, "b"), "b").where(_likely(similarity)).select("a", "b")
    places = _with_links(places, stored(_similar(stars, sets, similarity), "similar-pairs"))

    def placed(rows, node, name):
        there = places.select(F.col("node").alias(node), F.col("component").alias(name))
        return rows.join(there, node, "left").withColumn(name, F.coalesce(name, node))

    members = placed(placed(members, "set", "component"), "centre", "centre_component")
    members = stored(members, "placed-members")
    open_groups = members.where("component <> centre_component").select("signature").distinct()
    # Outlines travel with the members, so the join itself only returns pairs that may be similar.
    compared = members if last else members.where(F.col("size") <= SMALL_GROUP)
    compared = compared.drop("size").join(open_groups, "signature", "left_semi").withColumnRenamed("set", "a")
    compared = stored(compared.join(_outlined(sets, "a"), "a"), "open-groups")
    others = compared.select(
        "signature", F.col("a").alias("b"), F.col("component").alias("other_component"),
        F.col("size_a").alias("size_b"), F.col("outline_a").alias("outline_b"),
    )
    pairs = (
        compared.where("component <> centre_component")
        .join(others, "signature")
        .where("component <> other_component and b <> centre and (other_component = centre_component or a < b)")
        .where(_likely(similarity))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    more = stored(_similar(pairs, sets, similarity), "more-similar-pairs")
    places = _with_links(places, more)
    crowded = members.where(F.col("size") > SMALL_GROUP).join(open_groups, "signature", "left_semi")
    return places, crowded


def _with_links(places: DataFrame | None, links: DataFrame) -> DataFrame:
    """The components (node, component) after more links (a, b)."""
    if places is None:
        return stored(components(links), "components")
    if links.isEmpty():
        return places
    # Each link joins two components; only these are searched again.
    for end in ("a", "b"):
        there = places.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component"))
        links = links.join(there, end, "left")
    ends = [F.coalesce(f"{end}_component", end) for end in ("a", "b")]
    joined = stored(components(links.select(ends[0].alias("a"), ends[1].alias("b"))), "joined-components")
    moved = joined.select(F.col("node").alias("component"), F.col("component").alias("to"))
    known = places.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return stored(known.union(joined.join(places, "node", "left_anti")), "components")


def _outlined(sets: DataFrame, end: str) -> DataFrame:
    """Size and outline of each set, as those of this end of a pair."""
    return sets.select(F.col("set").alias(end), F.col("size").alias(f"size_{end}"), F.col("outline").alias(f"outline_{end}"))


def _likely(similarity: Similarity) -> Column:
    """Whether a pair's sizes and outlines allow the similarity.

    Each bit of an outline is the parity of the elements that hash to it, so two sets
    differ in at least as many elements as their outlines in bits.
    """
    words = range(_OUTLINE_BITS // 64)
    apart = sum(F.bit_count(F.col("outline_a")[i].bitwiseXOR(F.col("outline_b")[i])) for i in words)
    apart = F.greatest(apart.cast("long"), F.abs(F.col("size_a") - F.col("size_b")))
    return (100 + similarity.percent) * apart <= (100 - similarity.percent) * (F.col("size_a") + F.col("size_b"))


def _similar(likely: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the similarity, compared exactly."""

    def of(end: str) -> DataFrame:
        return sets.select(F.col("set").alias(end), F.col("size").alias(f"size_{end}"), F.col("shingles").alias(f"shingles_{end}"))

    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        stored(likely, "likely-pairs").join(of("a"), "a").join(of("b"), "b")
        .select("a", "b", both.alias("both"), (F.col("size_a") + F.col("size_b")).alias("sizes"))
        .where(F.expr(f"100L * both >= {similarity.percent}L * (sizes - both)"))
        .select("a", "b")
    )


def _outlines(sets: list[np.ndarray]) -> pa.Array:
    bits = [np.packbits(np.bincount((x & np.uint64(_OUTLINE_BITS - 1)).astype(np.int64), minlength=_OUTLINE_BITS).astype(np.uint8) & 1).view(np.uint64) for x in sets]
    return _lists(bits)


def _signed(documents: DataFrame, similarity: Similarity) -> DataFrame:
    def sign(batches):
        for batch in batches:
            sizes, ids, signed = [], [], []
            for shingles in shingle_sets(batch.column(1), similarity.words):
                sizes.append(len(shingles))
                ids.append(mixed(shingles).sum(dtype=np.uint64) if len(shingles) else None)
                signed.append(signatures(shingles, similarity))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), _longs(ids), _lists(signed)],
                ["doc_id", "n_shingles", "set_id", "signatures"],
            )

    return documents.mapInArrow(sign, "doc_id long, n_shingles long, set_id long, signatures array<long>")


def _longs(values: list) -> pa.Array:
    """Unsigned 64-bit values as the signed ones with the same bits."""
    return pa.array([None if v is None else int(v) - (int(v) >> 63 << 64) for v in values], pa.int64())


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _sets_of(documents: DataFrame, wanted: DataFrame, similarity: Similarity) -> DataFrame:
    """set, size, outline and shingles of the wanted sets, from their texts, without shuffling texts.

    The wanted ids pass through the driver only as a filter of fixed size.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(_FILTER_BITS))
    words = (
        wanted.select(F.col("set").alias("id")).select(bit.alias("bit"))
        .groupBy(F.floor(F.col("bit") / 32).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits"))
        .toPandas()
    )
    marks = np.zeros(_FILTER_BITS // 32, np.int64)
    marks[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    marks = documents.sparkSession.sparkContext.broadcast(marks)

    def sets(batches):
        for batch in batches:
            bits = batch.column(2).to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(marks.value[bits // 32] >> (bits % 32) & 1 == 1))
            if batch.num_rows:
                shingles = list(shingle_sets(batch.column(1), similarity.words))
                sizes = pa.array(map(len, shingles), pa.int64())
                columns = [batch.column(0).cast(pa.int64()), sizes, _outlines(shingles), _lists(shingles)]
                yield pa.RecordBatch.from_arrays(columns, ["set", "size", "outline", "shingles"])

    rows = documents.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text").select("id", "text", bit.alias("bit"))
    return rows.mapInArrow(sets, "set long, size long, outline array<long>, shingles array<long>").join(wanted, "set", "left_semi")


def _sign_again(spoiled: int, parts: int, similarity: Similarity):
    def sign(batches):
        for batch in batches:
            lists = batch.column("shingles")
            flat = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            signed = [strong_signatures(x, spoiled, parts, similarity) for x in np.split(flat, ends[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("set"), _lists(signed)], ["set", "signatures"])

    return sign
