"""Shows how filters act together, in every order in which they could run.

Each row fails some of the filters. Rows with the same failures are counted first, so
one small table a part remains, whatever the number of rows. From it a decision diagram
is built: one level for each filter, a branch for rows that pass it and one for those
that fail, and at every node the number of rows below. Swapping two neighbouring levels
leads from one order of the filters to the next; along the branch of rows that pass
everything stand the rows that each step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.stored import stored

LEAST_WORDS = 200


class Node:
    """Rows at one place of a diagram: how many (first count) and further totals, and where they go on."""

    __slots__ = ("totals", "passed", "failed")

    def __init__(self, totals: tuple[int, ...], passed: Node | None = None, failed: Node | None = None):
        self.totals, self.passed, self.failed = totals, passed or self, failed or self


def branched(passed: Node, failed: Node) -> Node:
    """The node above two others. Without rows below, one of them stands for all further levels."""
    totals = tuple(a + b for a, b in zip(passed.totals, failed.totals))
    return Node(totals, passed, failed) if totals[0] else passed


def diagram(counts: dict[int, tuple[int, ...]], filters: int, totals: int) -> Node:
    """The diagram of failure masks with their totals; bit i of a mask is set if filter i, at level i, fails."""
    nodes = [Node(counts.get(mask, (0,) * totals)) for mask in range(1 << filters)]
    while len(nodes) > 1:
        half = len(nodes) // 2
        nodes = [branched(nodes[i], nodes[i + half]) for i in range(half)]
    return nodes[0]


def swapped(node: Node, level: int) -> Node:
    """The diagram with this level and the next one exchanged."""
    if not node.totals[0]:
        return node
    if level:
        return branched(swapped(node.passed, level - 1), swapped(node.failed, level - 1))
    passed, failed = node.passed, node.failed
    return branched(branched(passed.passed, failed.passed), branched(passed.failed, failed.failed))


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places of swaps with the next neighbour that lead through all n! orders of n things."""
    if n < 2:
        return
    down = True
    for inner in [*neighbour_swaps(n - 1), None]:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if inner is not None:
            yield inner + down
            down = not down


def steps_of_all_orders(counts: dict[int, tuple[int, ...]], names: str, totals: int) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, shapley, further totals removed) of every order and step."""
    node, order, walks = diagram(counts, len(names), totals), list(names), []
    for swap in [None, *neighbour_swaps(len(names))]:
        if swap is not None:
            node = swapped(node, swap)
            order[swap], order[swap + 1] = order[swap + 1], order[swap]
        at = node
        for step, name in enumerate(order, 1):
            walks.append(("".join(order), step, name, at.passed.totals[0], at.failed.totals))
            at = at.passed
    # A filter removes all its failures where it comes first, and only its own ones where it comes last.
    failures = {name: removed[0] for _, step, name, _, removed in walks if step == 1}
    unique = {name: removed[0] for _, step, name, _, removed in walks if step == len(names)}
    shares = dict.fromkeys(names, 0)
    for _, _, name, _, removed in walks:
        shares[name] += removed[0]
    return [
        (way, step, kept, removed[0], failures[name] - removed[0], unique[name], shares[name], *removed[1:])
        for way, step, name, kept, removed in walks
    ]


def filter_interactions(rows: DataFrame, filters: dict[str, Column], part: Column, lost: dict[str, Column]) -> DataFrame:
    """For each part, every order of the filters and each step: how many rows are kept and removed.

    filters maps one letter each to the condition under which a row fails; an unknown
    condition is no failure. part is a string; null counts as ''. lost maps names to
    conditions; `<name>_lost` counts the removed rows that meet them. Further columns:
    redundant (failures that earlier steps removed), unique_fails (rows that fail this
    filter only) and shapley (rows that the filter removes, summed over all orders).
    Every row counts, repeated ones too; without rows the result is empty. The number of
    orders is the factorial of the number of filters, so these should be few.
    """
    names, totals = "".join(filters), ["n", *lost]
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(filters.values())), F.lit(0))
    sums = [F.count("*").alias("n"), *(F.count_if(found).alias(name) for name, found in lost.items())]
    counts = rows.groupBy(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask")).agg(*sums)
    columns = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "shapley", *(f"{name}_lost" for name in lost)]

    def walk(found: pd.DataFrame) -> pd.DataFrame:
        masks = dict(zip(found["mask"].tolist(), zip(*(found[name].tolist() for name in totals))))
        steps = pd.DataFrame(steps_of_all_orders(masks, names, len(totals)), columns=columns)
        steps.insert(0, "part", found["part"].iloc[0])
        return steps

    types = ["string", "int"] + ["long"] * (len(columns) - 2)
    return counts.groupBy("part").applyInPandas(walk, "part string, " + ", ".join(map(" ".join, zip(columns, types))))


def document_filter_steps(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How five common text filters act together, for each language of documents (doc_id, text, lang).

    A fails under 200 words, B with under half of the words distinct, C with over 3 %
    capital letters, D with any of # $ % & * |, E if a document with a smaller doc_id
    has the same text. good_lost and toxic_lost count removed documents that labels
    (doc_id, quality, toxic) mark with quality or toxic 1. A null text is empty, and a null doc_id is
    neither smaller nor greater than others. Labels of one doc_id count once. Other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = documents.select("doc_id", "lang", text.alias("text"), F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    n_words = F.size("words")
    judged = words.select(
        "doc_id", "lang", F.unhex(F.sha2("text", 256)).alias("digest"),
        (n_words < LEAST_WORDS).alias("short"),
        (100 * F.size(F.array_distinct("words")) < 50 * n_words).alias("repetitive"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.length("text")).alias("loud"),
        F.col("text").rlike(r"[#$%&*|]").alias("marked"),
    )
    judged = stored(judged, "judged-documents")
    # Joined by text and id together: a text that many documents share is no hot key then.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = judged.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
    filters = {
        "A": F.col("short"), "B": F.col("repetitive"), "C": F.col("loud"), "D": F.col("marked"),
        "E": F.col("first").isNull() & F.col("doc_id").isNotNull(),
    }
    return filter_interactions(rows, filters, F.col("lang"), {"good": F.col("good"), "toxic": F.col("toxic")})
