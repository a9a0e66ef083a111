"""Mixes sources to target weights with balanced sampling by the cube method.

Each source gets a target number of words; a document is taken its target share of
times. The whole part of that share is certain. The rest is an inclusion probability,
which the cube method moves to 0 or 1 along directions that keep both the number of
documents and the number of words: three documents at a time always have such a
direction. Blocks of a source do this in parallel; the two or three documents that
stay undecided in each meet in the next round's blocks, until one block a source is
left. There, the rounding with the least deviation in words ends it.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.stored import stored

WEIGHTS = (5.0, 2.0, 1.0)
#: Documents that one task balances at a time.
BLOCK = 4000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in the order of their names, a null name last, get the weights in turn and
    divide `share` times all words by them. None gets over `most` times its own words;
    the others divide what is left.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, open_names, targets = share * sum(sizes.values()), names, {}
    while open_names:
        unit = left / sum(weight[name] for name in open_names)
        full = [name for name in open_names if unit * weight[name] > most * sizes[name]]
        for name in full or open_names:
            targets[name] = most * sizes[name] if full else unit * weight[name]
        if not full:
            break
        left -= sum(targets[name] for name in full)
        open_names = [name for name in open_names if name not in targets]
    return targets


def balanced(chances: list[float], sizes: list[float], random: np.random.Generator, last: bool) -> list[float]:
    """Moves chances to 0 or 1 while their sum and their sum weighted by sizes stay. At most two stay between, if they
    differ in size; with `last` these are rounded so that the weighted sum changes least."""
    chances, draws, drawn = list(chances), random.random(len(chances) + 8).tolist(), 0
    open_units: list[int] = []
    for unit in range(len(chances)):
        if 0 < chances[unit] < 1:
            open_units.append(unit)
        if len(open_units) < 3:
            continue
        a, b, c = (sizes[i] for i in open_units)
        direction = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        up = min(((1 - chances[i]) if d > 0 else chances[i]) / abs(d) for i, d in zip(open_units, direction) if d)
        down = min((chances[i] if d > 0 else (1 - chances[i])) / abs(d) for i, d in zip(open_units, direction) if d)
        step = up if draws[drawn % len(draws)] * (up + down) < down else -down
        drawn += 1
        for i, d in zip(open_units, direction):
            moved = chances[i] + step * d
            chances[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        open_units = [i for i in open_units if 0 < chances[i] < 1]
    if last and open_units:
        best = min(product((0.0, 1.0), repeat=len(open_units)), key=lambda ends: abs(sum((e - chances[i]) * sizes[i] for e, i in zip(ends, open_units))))
        for i, end in zip(open_units, best):
            chances[i] = end
    return chances


def mixed_documents(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, keep: tuple[str, ...] = ()
) -> DataFrame:
    """doc_id, the columns named in keep, size, source_size, target and times for each row of documents (doc_id, text, source).

    size is the number of words, times how often the mix takes the document, from 0 to
    `most` rounded up. A null text has no words, a null source is one of its own, and
    documents without words are as likely taken as others. Repeated rows are decided
    each on their own; other columns are ignored. Reruns on the same rows agree. Source
    totals pass through the driver, one row a source.
    """
    rows = stored(documents.select("doc_id", *keep, "source", word_count(F.col("text")).alias("size")), "sized-documents")
    totals = {r.source: r for r in rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = source_targets({name: r["size"] for name, r in totals.items()}, weights, share, most)
    sources = documents.sparkSession.createDataFrame(
        [(place, name, totals[name]["size"], float(target), totals[name]["n"]) for place, (name, target) in enumerate(targets.items())],
        "place long, name string, source_size long, target double, n long",
    )
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0)
    open_rows = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "place", "doc_id", *keep, "size", (rate - F.floor(rate)).alias("chance"), F.ceil(F.col("n") / BLOCK).alias("blocks")
    )
    most_blocks = max((-(-r["n"] // BLOCK) for r in totals.values()), default=1)
    decided = []
    while True:
        block = F.pmod(F.xxhash64("doc_id", "size", *keep, F.lit(most_blocks)), "blocks")
        balance = _balance(most_blocks == 1, keep)
        moved = open_rows.withColumn("block", block).groupBy("place", "block").applyInPandas(balance, open_rows.schema)
        moved = stored(moved, "balanced-documents")
        if most_blocks == 1:
            decided.append(moved)
            break
        decided.append(moved.where("chance in (0, 1)"))
        # At most three documents of each block are still open.
        open_rows = moved.where("chance not in (0, 1)").withColumn("blocks", F.ceil(F.col("blocks") * 3 / BLOCK))
        most_blocks = -(-most_blocks * 3 // BLOCK)
    return reduce(DataFrame.union, decided).join(sources.drop("name"), "place").select(
        "doc_id", *keep, "size", "source_size", "target", (F.floor(rate) + F.col("chance")).cast("long").alias("times")
    )


def _balance(last: bool, keep: tuple[str, ...]):
    def balance(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "size", *keep], ignore_index=True)
        random = np.random.default_rng([int(rows.place[0]), len(rows), int(rows["size"].sum())])
        rows = rows.iloc[random.permutation(len(rows))]
        chances = balanced(rows.chance.tolist(), rows["size"].astype(float).tolist(), random, last)
        return rows.assign(chance=chances).drop(columns="block")

    return balance
