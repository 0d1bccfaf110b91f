"""Preference formatting: chosen and rejected conversations as training examples.

The two conversations of a pair share their first turns.  The longest common
prefix is rendered once, as the prompt, and what each of them goes on with is
its completion.  A mask says which stretches of a completion count for the
loss: what the assistant wrote, and not what others said in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
TURNS = "array<struct<turn:bigint,role:string,text:string>>"


def turn_header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def rendered(turns: Column) -> Column:
    """Turns as the text that a model reads."""
    return F.array_join(F.transform(turns, lambda t: F.concat(turn_header(t), t["text"], F.lit("\n"))), "")


def trained_spans(turns: Column) -> Column:
    """(start, length) in the rendered text of what the assistant wrote."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        body = state["at"] + F.length(turn_header(turn))
        span = F.array(F.struct(body.alias("start"), F.length(turn["text"]).alias("length")))
        return F.struct(
            (body + F.length(turn["text"]) + 1).alias("at"),
            F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """(pair_id, prompt_turns, prompt, chosen, chosen_mask, rejected, rejected_mask).

    ``turns`` has pair_id, side ("chosen" or "rejected"), turn, role and text.
    Turns go in the order of ``turn``, then of role and text, so repeated turns
    stay in place.  Turns are common when role and text agree.  Null roles and
    texts count as empty.  Rows without a pair or with another side are left out.
    If one conversation is the start of the other, or has no turns, its
    completion is empty.  Other columns are not read.

    An example is one row, so its turns meet in one place; they are the only
    ones that do.
    """
    of_side = lambda side: F.array_sort(
        F.collect_list(
            F.when(
                F.col("side") == side,
                F.struct(
                    F.col("turn").cast("long").alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"),
                ),
            )
        )
    ).cast(TURNS)
    pairs = (
        turns.where(F.col("pair_id").isNotNull() & F.col("side").isin("chosen", "rejected"))
        .groupBy("pair_id")
        .agg(of_side("chosen").alias("_chosen"), of_side("rejected").alias("_rejected"))
    )
    same = lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False))
    fork = F.array_position(F.zip_with("_chosen", "_rejected", same), False)
    both = F.greatest(F.size("_chosen"), F.size("_rejected"))
    pairs = pairs.withColumn("prompt_turns", F.when(fork > 0, fork - 1).otherwise(both).cast("int"))
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    pairs = pairs.select(
        "pair_id", "prompt_turns", F.slice("_chosen", F.lit(1), F.col("prompt_turns")).alias("_prompt"),
        rest("_chosen").alias("_chosen"), rest("_rejected").alias("_rejected"),
    )
    return pairs.select(
        "pair_id", "prompt_turns", rendered(F.col("_prompt")).alias("prompt"),
        rendered(F.col("_chosen")).alias("chosen"), trained_spans(F.col("_chosen")).alias("chosen_mask"),
        rendered(F.col("_rejected")).alias("rejected"), trained_spans(F.col("_rejected")).alias("rejected_mask"),
    )
