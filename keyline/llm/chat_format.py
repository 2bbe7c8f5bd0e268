"""Conversations as single training texts with a loss mask.

A conversation's text is a row of blocks::

    <|user|>
    first text<|+|>second text of the same role<|end|>

Inside roles and texts ``\\`` is written ``\\b``, ``<`` is ``\\l`` and ``|`` is ``\\p``, so that no text can
hold a marker and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD_END = "|>\n"
JOIN = "<|+|>"
END = "<|end|>\n"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    return F.replace(F.replace(text, F.lit("<"), F.lit("\\l")), F.lit("|"), F.lit("\\p"))


def unescaped(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\l"), F.lit("<"))
    return F.replace(text, F.lit("\\b"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans (start and length in code points).

    Turns stand in the order of (turn, role, text), nulls first; neighbours of one role share a block.  Loss
    spans cover each assistant text and no marker.  A null role or text is empty, rows with a null conv_id
    form one conversation, repeated rows are repeated turns, and other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def role(at: Column) -> Column:
        return F.get(F.col("turns.role"), at)

    # A block starts where the role changes, and ends where the next one starts.
    firsts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                      lambda at: (at == 0) | (role(at) != role(F.greatest(at - 1, F.lit(0)))))
    blocks = F.transform("firsts", lambda first, k: F.struct(
        role(first).alias("role"),
        F.transform(
            F.slice("turns", first + 1, F.coalesce(F.get("firsts", k + 1), F.size("turns")) - first),
            lambda one: escaped(one["text"])).alias("texts")))
    merged = (
        sorted_turns.withColumn("firsts", firsts).withColumn("blocks", blocks)
        .select("conv_id", "blocks", F.transform("blocks", lambda block: F.concat(
            F.lit("<|"), escaped(block["role"]), F.lit(HEAD_END),
            F.array_join(block["texts"], JOIN), F.lit(END))).alias("written"))
    )
    # Every text of a trained block, with the code points since the last such text.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add_text(state: Column, text: Column) -> Column:
        return F.struct(
            (state["at"] + F.length(text) + len(JOIN)).alias("at"),
            F.array_append(state["spans"], F.struct(
                state["at"].alias("start"), F.length(text).alias("length"))).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        body = state["at"] + 2 + F.length(escaped(block["role"])) + len(HEAD_END)
        trained = F.when(block["role"] == TRAINED_ROLE, F.aggregate(
            block["texts"], F.struct(body.alias("at"), state["spans"].alias("spans")), add_text)["spans"])
        return F.struct(
            (body + F.length(F.array_join(block["texts"], JOIN)) + len(END)).alias("at"),
            F.coalesce(trained, state["spans"]).alias("spans"))

    return merged.select(
        "conv_id", F.array_join("written", "").alias("formatted"),
        F.aggregate("blocks", start, add_block)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    blocks = F.split(formatted, r"<\|end\|>\n")
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)
    return F.flatten(F.transform(blocks, lambda block: F.transform(
        F.split(F.substr(block, F.position(F.lit(HEAD_END), block) + len(HEAD_END)), r"<\|\+\|>"),
        lambda text: F.struct(
            unescaped(F.substr(block, F.lit(3), F.position(F.lit(HEAD_END), block) - 3)).alias("role"),
            unescaped(text).alias("text")))))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss_spans, lambda span: unescaped(
        F.substr(formatted, span["start"] + 1, span["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the formatted text, and digest their turns and trained text."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("read"),
        trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    lines = F.transform("read", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
