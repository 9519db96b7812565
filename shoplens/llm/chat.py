"""Chat training texts from logged conversations, without logs that longer ones repeat.

A chat service logs the whole conversation after every answer, so most logs are
the beginning of a later one.  Every beginning has a hash that grows turn by
turn; a conversation whose full hash is the beginning of another is dropped
before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns hashed or rendered together; a longer conversation is worked on in parts.
PART_TURNS = 1000
#: Place of turns without a number: after all others.
LAST = 2 ** 62


def _part(turns: DataFrame) -> DataFrame:
    return turns.withColumn("turn", F.coalesce("turn", F.lit(LAST))).withColumn(
        "part", F.floor(F.col("turn") / PART_TURNS))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Turns of the conversations that are not the beginning of a longer one.

    ``turns`` has columns conv_id, turn, role and text.  Of equal conversations
    the one with the smallest id stays.  Turns are equal when number, role and
    text are; a turn logged twice counts once.  Turns without a conv_id belong to
    no conversation: they are left out, and no conversation is dropped for them.
    """
    turns = turns.filter("conv_id is not null")
    hashed = _part(turns).select(
        "conv_id", "part", "turn", F.xxhash64("turn", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")))
        .alias("code")).distinct()
    by_turn = Window.partitionBy("conv_id", "part").orderBy("turn")
    by_part = Window.partitionBy("conv_id").orderBy("part")
    parts = hashed.groupBy("conv_id", "part").agg(F.bit_xor("code").alias("code"), F.max("turn").alias("last"))
    parts = parts.select(
        "conv_id", "part",
        F.coalesce(F.bit_xor("code").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.bit_xor("code").over(Window.partitionBy("conv_id")).alias("whole"),
        F.max("last").over(Window.partitionBy("conv_id")).alias("last"))
    beginnings = hashed.withColumn("code", F.bit_xor("code").over(by_turn)).join(parts, ["conv_id", "part"]).filter(
        "turn < last").select(F.col("code").bitwiseXOR(F.col("before")).alias("whole")).distinct()
    kept = parts.groupBy("whole").agg(F.min("conv_id").alias("conv_id")).join(beginnings, "whole", "left_anti")
    return turns.join(kept.select("conv_id"), "conv_id", "left_semi")


def render(turns: DataFrame) -> DataFrame:
    """One row (conv_id, part, n_turns, text) for every thousand turns of a conversation.

    The parts of a conversation, one after the other, are its whole text.  A
    missing role is written as ``unknown`` and a missing text as nothing.  Every
    ``<|`` in a role or text gets a space between its characters, and a role is one
    line, so that neither can forge a turn.
    """
    harmless = lambda said: F.replace(said, F.lit("<|"), F.lit("< |"))
    role = F.translate(harmless(F.coalesce("role", F.lit("unknown"))), "\n", " ")
    turn = F.struct("turn", role.alias("role"), harmless(F.coalesce("text", F.lit(""))).alias("text"))
    lines = F.transform(F.sort_array("turns"), lambda t: F.concat(
        F.lit("<|im_start|>"), t["role"], F.lit("\n"), t["text"], F.lit("<|im_end|>\n")))
    return _part(turns).groupBy("conv_id", "part").agg(F.collect_set(turn).alias("turns")).select(
        "conv_id", "part", F.size("turns").alias("n_turns"), F.array_join(lines, "").alias("text"))
