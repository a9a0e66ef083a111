"""Moves documents between shards so that sizes become as wanted and the fewest bytes move.

The sizes of the old shards and the wanted capacities form a transport problem, solved
as a minimum-cost flow: what stays costs nothing, what moves costs its bytes. Each old
shard is then cut into consecutive blocks, one for each target, along a fixed order of
its documents. Only shards that lose or gain documents need their files rewritten. A
few cuts tell where each document goes, so texts go from old files to new ones without
a shuffle.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.stored import stored

#: Bytes that each document takes besides its text.
OVERHEAD = 16
#: Documents in a block are numbered by one task; blocks hold about so many.
BLOCK_ROWS = 20_000


def document_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def cheapest_transfers(sizes: list[int], capacities: list[int]) -> list[tuple[int, int, int]]:
    """(old shard, new shard, bytes) that fill the capacities; the new shard i is the old shard i enlarged or reduced.

    The sums of sizes and capacities must agree. Flow is sent along the cheapest open
    path until none is left, so that no other plan moves fewer bytes.
    """
    source, old, new = 0, 1, 1 + len(sizes)
    sink = new + len(capacities)
    room: list[dict[int, int]] = [{} for _ in range(sink + 1)]
    cost: dict[tuple[int, int], int] = {}

    def edge(a: int, b: int, most: int, price: int) -> None:
        room[a][b], cost[a, b] = most, price
        room[b][a], cost[b, a] = 0, -price

    for i, size in enumerate(sizes):
        edge(source, old + i, size, 0)
        for j in range(len(capacities)):
            edge(old + i, new + j, size, int(i != j))
    for j, capacity in enumerate(capacities):
        edge(new + j, sink, capacity, 0)
    while True:
        distance, previous, queue, queued = {source: 0}, {}, deque([source]), {source}
        while queue:
            a = queue.popleft()
            queued.discard(a)
            for b, most in room[a].items():
                if most and distance[a] + cost[a, b] < distance.get(b, 1 << 60):
                    distance[b], previous[b] = distance[a] + cost[a, b], a
                    if b not in queued:
                        queue.append(b)
                        queued.add(b)
        if sink not in previous:
            break
        path = [sink]
        while path[-1] != source:
            path.append(previous[path[-1]])
        steps = list(zip(path[1:], path))
        sent = min(room[a][b] for a, b in steps)
        for a, b in steps:
            room[a][b] -= sent
            room[b][a] += sent
    return [(i, j, room[new + j][old + i]) for i in range(len(sizes)) for j in range(len(capacities)) if room[new + j][old + i]]


def resharded(documents: DataFrame, old_shards: int, new_shards: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns named in keep, size, text_crc32, old_shard, shard, slot and place for each row of documents (doc_id, text, old_shard).

    The new shards hold nearly the same number of bytes: they differ by about a document
    at each cut. slot numbers a shard's documents from 0 without gaps, and place is what
    the documents of an old shard are ordered by. A null text is empty; repeated rows stay; a null doc_id is a document too; other columns are
    ignored. Shard sizes pass through the driver, documents do not.
    """
    rows = documents.select(
        "doc_id", *keep, document_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.col("old_shard").cast("long")
    )
    rows = stored(rows, "shard-rows")
    ties = keep or ("doc_id", "size")
    per_shard = rows.groupBy("old_shard").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = [0] * old_shards
    for r in per_shard:
        sizes[r.old_shard] = r["size"]
    # Blocks are ranges of the order, so that places in them follow one another.
    bits = 1 + (max((r.n for r in per_shard), default=0) // BLOCK_ROWS).bit_length()
    total = sum(sizes)
    capacities = [total * (i + 1) // new_shards - total * i // new_shards for i in range(new_shards)]
    cuts, at = [], [0] * old_shards
    for old, new, moved in cheapest_transfers(sizes, capacities):
        cuts.append((old, new, at[old], at[old] + moved))
        at[old] += moved
    cuts = documents.sparkSession.createDataFrame(cuts, "old_shard long, shard int, first long, beyond long")

    # A document's place among the bytes of its shard: the blocks before its own, then the documents before it there.
    rows = rows.withColumn("order", document_order("text_crc32")).withColumn("block", F.shiftright("order", 64 - bits))
    blocks_before = _before(rows, ["old_shard"], F.sum("size"), "block_at")
    within = Window.partitionBy("old_shard", "block").orderBy("order", *ties).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("at", F.coalesce(F.sum("size").over(within), F.lit(0))).join(blocks_before, ["old_shard", "block"])
    middle = F.col("at") + F.col("block_at") + F.floor(F.col("size") / 2)
    placed = placed.withColumn("middle", middle).join(cuts, "old_shard").where("middle >= first and middle < beyond")
    placed = stored(placed.select("doc_id", *keep, "size", "text_crc32", "old_shard", "shard", "order", "block"), "placed-rows")

    slots_before = _before(placed, ["shard"], F.count("*"), "slot_at")
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("order", *ties))
    return placed.withColumn("number", number).join(slots_before, ["shard", "block"]).select(
        "doc_id", *keep, "size", "text_crc32", "old_shard", "shard", (F.col("number") - 1 + F.col("slot_at")).cast("long").alias("slot"),
        F.struct("order", *ties).alias("place"),
    )


def document_order(text_crc32: str | Column) -> Column:
    """The order of a shard's documents: by a hash, so that no cut separates kinds of documents."""
    return F.xxhash64("doc_id", text_crc32)


def _before(rows: DataFrame, shard: list[str], total: Column, name: str) -> DataFrame:
    """For each block of a shard the total over the shard's earlier blocks."""
    earlier = Window.partitionBy(*shard).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*shard, "block").agg(total.alias("total"))
    return sums.select(*shard, "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias(name))


def rewrite_affected(documents: DataFrame, placed: DataFrame, folder: str) -> DataFrame:
    """Writes the documents of all shards that lost or gained any to folder, a new one, with a shard=<n> folder for each.

    documents are the old shards (row_id, doc_id, text, old_shard and any other columns),
    placed comes from resharded with row_id kept. Returns every document with its shard:
    those written as read from folder, those of other shards as they were. An emptied
    shard has no folder in the new place. The old files stay; who owns them can drop
    those of the shards written once nobody reads them.
    """
    # No more rows than transfers between shards, of which there are fewer than shards, old and new.
    cuts = placed.groupBy("old_shard", "shard").agg(F.min("place").alias("first"))
    following = F.lead("first").over(Window.partitionBy("old_shard").orderBy("first"))
    cuts = stored(cuts.withColumn("beyond", following), "cuts")
    moved = cuts.where("old_shard <> shard")
    affected = [r.shard for r in moved.select("shard").union(moved.select("old_shard")).distinct().collect()]
    place = F.struct(document_order(F.crc32(F.coalesce("text", F.lit("")))).alias("order"), "row_id")
    here = F.broadcast(cuts.withColumnRenamed("old_shard", "from_shard"))
    within = (F.col("old_shard") == F.col("from_shard")) & (place >= F.col("first")) & (F.col("beyond").isNull() | (place < F.col("beyond")))
    sharded = documents.join(here, within).select(*documents.columns, "shard")
    written = sharded.where(F.col("shard").isin(affected))
    written.write.partitionBy("shard").parquet(folder)
    others = documents.where(~F.col("old_shard").isin(affected)).withColumn("shard", F.col("old_shard").cast("int"))
    return documents.sparkSession.read.schema(written.schema).parquet(folder).unionByName(others)


def with_slots(rows: DataFrame, placed: DataFrame) -> DataFrame:
    """rows (with row_id) with the slot of each in its shard. Rows travel, so texts should be left out before."""
    return rows.join(placed.select("row_id", "slot"), "row_id")
