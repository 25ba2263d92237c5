"""Formatting pairs of a preferred and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def _trained_spans(turns: Column) -> Column:
    """(start, length) in characters of what the assistant writes, end marks included."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(s: Column, t: Column) -> Column:
        head, body = F.length(_head(t)), F.length(_body(t))
        span = F.array(F.struct((s.at + head).alias("start"), body.alias("length")))
        return F.struct((s.at + head + body).alias("at"), F.when(
            t["role"] == TRAINED_ROLE, F.concat(s.spans, span)).otherwise(s.spans).alias("spans"))

    return F.aggregate(turns, start, add, lambda s: s.spans)


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Prompt and completions of each row of ``pairs`` (pair_id, chosen, rejected).

    ``chosen`` and ``rejected`` are arrays of turns (role, text).  The longest
    run of equal first turns is rendered once, as ``prompt``; what follows in
    either conversation is its completion, with the spans of it that are trained
    on (the assistant's words; all else is masked).  A NULL conversation has no
    turns, a NULL role is 'unknown' and a NULL text is empty.  Equal
    conversations have empty completions.  Every row gives one row.
    """
    none = F.array().cast(pairs.schema["chosen"].dataType)
    sides = pairs.select("pair_id", F.coalesce("chosen", none).alias("c"), F.coalesce("rejected", none).alias("r"))
    same = F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b))
    first = F.array_position(same, False)
    shared = sides.withColumn("n", F.when(first > 0, first - 1).otherwise(F.size("c")).cast("int"))

    def after(side: str) -> Column:
        return F.slice(side, F.col("n") + 1, F.greatest(F.size(side) - F.col("n"), F.lit(0)))

    return shared.select(
        "pair_id", F.col("n").alias("prompt_turns"), _rendered(F.slice("c", F.lit(1), F.col("n"))).alias("prompt"),
        _rendered(after("c")).alias("chosen"), _trained_spans(after("c")).alias("chosen_spans"),
        _rendered(after("r")).alias("rejected"), _trained_spans(after("r")).alias("rejected_spans"))
