"""Logged conversations, each once and at its full length, as training text.

Chat logs often hold a conversation many times over, each time with a few more
turns. A rolling hash over the turns names every beginning of a conversation.
Whoever's whole text is a beginning of a longer one is dropped, and so are all
but one of equal ones. Only what remains is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import shared_dir

#: How a turn is written: its role and text take the places of {role} and {text}.
TURN = "<|{role}|>\n{text}\n"

_HASH_PARTS = 3
_HASH_BITS = 40


def beginnings(turns: DataFrame) -> DataFrame:
    """``conv``, ``n`` and ``prefix`` for the first n turns of each conversation, for every n.

    A turn's hash covers its place, so the sum of the first n hashes names
    their sequence. The sums cannot overflow below eight million turns.
    """
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    placed = turns.withColumn("n", F.row_number().over(in_order))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = [F.sum(F.shiftrightunsigned(F.xxhash64(F.lit(i), "n", F.col("role").isNull(), "role", F.col("text").isNull(), "text"), 64 - _HASH_BITS)).over(so_far)
             for i in range(_HASH_PARTS)]
    return placed.select("conv", "n", F.struct(*(part.alias(f"h{i}") for i, part in enumerate(parts))).alias("prefix"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ``conv`` of conversations that no longer one begins with; of equal ones the smallest."""
    shared_dir(turns.sparkSession)
    known = beginnings(turns).checkpoint()
    lengths = known.groupBy("conv").agg(F.max("n").alias("n"))
    whole = known.join(lengths, ["conv", "n"])
    inner = known.join(lengths.withColumnRenamed("n", "length"), "conv").where("n < length").select("n", "prefix").distinct()
    return whole.groupBy("n", "prefix").agg(F.min("conv").alias("conv")).join(inner, ["n", "prefix"], "left_anti").select("conv")


def format_conversations(
    conversations: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", template: str = TURN,
) -> DataFrame:
    """One row for each maximal conversation: ``id_col``, ``n_turns`` and its text, ``rendered``.

    Turns follow ``turn_col``, then role and text where turn numbers repeat or
    are missing; missing ones come first. Rows repeated in all four columns
    count once. A null role is written as ``user`` and a null text as empty, but
    neither equals a turn that says so. Rows without ``id_col`` are dropped:
    they belong to no conversation. Other columns are ignored.
    """
    turns = (conversations.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")).distinct())
    before, _, rest = template.partition("{role}")
    between, _, after = rest.partition("{text}")
    line = F.concat(F.lit(before), F.coalesce("role", F.lit("user")), F.lit(between), F.coalesce("text", F.lit("")), F.lit(after))
    kept = turns.join(maximal_conversations(turns), "conv", "left_semi")
    return (kept.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", line.alias("line")))).alias("turns"))
            .select(F.col("conv").alias(id_col), F.size("turns").cast("long").alias("n_turns"), F.concat_ws("", "turns.line").alias("rendered")))
