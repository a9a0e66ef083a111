"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.stored import stored


#: One task holds so many links in a few dozen MB.
ONE_TASK_LINKS = 200_000


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in links (a, b); a component is named by its smallest node.

    In each round every node moves onto the neighbour of lowest priority below its
    own, and links follow their ends. Priorities are hashes that differ by round,
    so long chains shrink by a constant factor a round and stars at once. As soon as
    the links left are few enough for one task, that task finds their components.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    places = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node"))
    salt = 0
    while links.count() > ONE_TASK_LINKS:
        salt += 1
        own, other = F.struct(F.xxhash64(F.lit(salt), "a"), "a"), F.struct(F.xxhash64(F.lit(salt), "b"), "b")
        ends = F.when(own > other, F.struct(F.col("a").alias("at"), F.col("b").alias("to"))).otherwise(
            F.struct(F.col("b").alias("at"), F.col("a").alias("to"))
        )
        moves = stored(
            links.select(ends.alias("e"))
            .groupBy("e.at")
            .agg(F.min(F.struct(F.xxhash64(F.lit(salt), "e.to"), "e.to")).alias("m"))
            .select("at", F.col("m.to").alias("to")),
            "moves",
        )
        places = stored(
            places.join(moves, "at", "left").select("node", F.coalesce("to", "at").alias("at")), "places"
        )
        moved_a = moves.select(F.col("at").alias("a"), F.col("to").alias("to_a"))
        moved_b = moves.select(F.col("at").alias("b"), F.col("to").alias("to_b"))
        links = stored(
            links.join(moved_a, "a", "left")
            .join(moved_b, "b", "left")
            .select(F.coalesce("to_a", "a").alias("a"), F.coalesce("to_b", "b").alias("b"))
            .where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct(),
            "links",
        )
    last_moves = links.coalesce(1).mapInArrow(_lowest_nodes, "at long, to long")
    places = stored(places.join(last_moves, "at", "left").select("node", F.coalesce("to", "at").alias("at")), "places")
    names = stored(places.groupBy("at").agg(F.min("node").alias("component")), "names")
    return places.join(names, "at").select("node", "component")


def _lowest_nodes(batches):
    """Each node with another, smaller one in its component, and the smallest there."""
    parents: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parents.get(node, node)) != node:
            parents[node] = node = parents.get(above, above)
        return node

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = root(a), root(b)
            parents[max(a, b)] = min(a, b)
    nodes = [node for node in parents if root(node) != node]
    roots = [root(node) for node in nodes]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], ["at", "to"])
