"""Logged chats as training texts, with logged intermediate states folded into the final conversation.

Chat services often log a conversation anew after every turn. Each log but the last
is then a prefix of a longer one. A rolling hash of every conversation's turns finds
them: a conversation whose hash equals that of a longer one's prefix is dropped by an
anti-join, and of equal conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.stored import stored

#: Turn numbers are split into ranges of this length, so no task or row holds an unbounded conversation.
RANGE = 1024
START, END = "<|im_start|>", "<|im_end|>"


def rendered_conversations(turns: DataFrame, turn_range: int = RANGE) -> DataFrame:
    """conv_id, part, n_turns and text of every conversation that no longer one begins with.

    turns has conv_id, turn, role and text; other columns are ignored. Turns follow
    their number, equal numbers their role and text; a null number comes first, and
    numbers count when conversations are compared. Repeated rows count once. A null
    role is rendered as "unknown", a null text as an empty one. Rows without conv_id
    belong to no conversation and are left out. Marker strings within a text are
    broken up by a space. A conversation is one row (part 0), or one row for each
    `turn_range` turn numbers, to be joined in the order of part.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    turns = turns.withColumn("part", F.coalesce(F.floor(F.col("turn") / F.lit(turn_range)), F.lit(0)))
    kept = _maximal(turns)
    turns = turns.join(kept, "conv_id", "left_semi")
    parts = turns.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return parts.select(
        "conv_id", "part", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", _line), "").alias("text"),
    )


def _line(turn: Column) -> Column:
    text = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit(START), F.coalesce(turn["role"], F.lit("unknown")), F.lit("\n"), text, F.lit(END + "\n"))


def _maximal(turns: DataFrame) -> DataFrame:
    """conv_id of the conversations to keep."""
    known = [F.coalesce(c, F.lit("")) for c in ("role", "text")] + [F.col(c).isNull() for c in ("turn", "role", "text")]
    hashed = turns.select(
        "conv_id", "part", "turn",
        F.xxhash64(F.lit(1), "turn", *known).alias("x"), F.xxhash64(F.lit(2), "turn", *known).alias("y"),
    )
    sums = (F.count("*").alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    parts = stored(hashed.groupBy("conv_id", "part").agg(*sums), "conversation-parts")

    # What precedes each part, then the rolling hash within the part.
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(
        "conv_id", "part",
        *(F.coalesce(f.over(earlier), F.lit(0)).alias(c) for f, c in ((F.sum("n"), "n0"), (F.bit_xor("x"), "x0"), (F.bit_xor("y"), "y0"))),
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = (
        hashed.select("conv_id", "part", F.count("*").over(so_far).alias("n"), F.bit_xor("x").over(so_far).alias("x"), F.bit_xor("y").over(so_far).alias("y"))
        .join(before, ["conv_id", "part"])
        .select("conv_id", (F.col("n") + F.col("n0")).alias("n"), F.col("x").bitwiseXOR(F.col("x0")).alias("x"), F.col("y").bitwiseXOR(F.col("y0")).alias("y"))
    )
    whole = stored(parts.groupBy("conv_id").agg(F.sum("n").alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")), "conversations")
    lengths = whole.select("conv_id", F.col("n").alias("length"))
    proper = prefixes.join(lengths, "conv_id").where("n < length").select("n", "x", "y").distinct()
    return whole.groupBy("n", "x", "y").agg(F.min("conv_id").alias("conv_id")).join(proper, ["n", "x", "y"], "left_anti").select("conv_id")
