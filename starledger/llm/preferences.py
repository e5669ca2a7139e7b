"""Preference pairs for training: a shared prompt and two completions with loss masks.

A pair holds a chosen and a rejected conversation. The turns on which both agree from the
start are rendered once as the prompt; what follows is rendered for each side as segments,
of which only those written by the assistant count in the loss.

Texts can't imitate the layout: where ``<``, any number of backslashes and ``|`` follow each other in a
text or role, one more backslash is written, so ``<|`` stands only in markers. In roles, backslashes are
doubled and line breaks written as ``\\n``. Different turns therefore never render alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is laid out: before the role, between role and text, after the text.
OPEN, BODY, CLOSE = "<|turn|>", "\n", "<|end|>\n"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def _header(turn: Column) -> Column:
    role = F.replace(F.replace(turn["role"], F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit(OPEN), _escaped(role), F.lit(BODY))


def _body(turn: Column) -> Column:
    return F.concat(_escaped(turn["text"]), F.lit(CLOSE))


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns from the start on which both conversations agree in role and text."""
    same = F.transform(F.arrays_zip(chosen.alias("a"), rejected.alias("b")),
                       lambda pair: pair["a"]["role"].eqNullSafe(pair["b"]["role"]) & pair["a"]["text"].eqNullSafe(pair["b"]["text"]))
    differs = F.array_position(same, F.lit(False)).cast("int")
    shorter = F.least(F.size(chosen), F.size(rejected))
    return F.when(differs > 0, F.least(differs - 1, shorter)).otherwise(shorter)


def segments(turns: Column, trained_role: str) -> Column:
    """Turns as an array of (text, in_loss): the header of a turn is never trained on."""
    return F.flatten(F.transform(turns, lambda turn: F.array(
        F.struct(_header(turn).alias("text"), F.lit(False).alias("in_loss")),
        F.struct(_body(turn).alias("text"), F.coalesce(turn["role"] == trained_role, F.lit(False)).alias("in_loss")))))


def preference_examples(pairs: DataFrame, id_col: str = "pair_id", chosen: str = "chosen", rejected: str = "rejected",
                        trained_role: str = "assistant") -> DataFrame:
    """Render preference pairs.

    ``chosen`` and ``rejected`` are arrays of (role, text) in turn order. Returns one row per
    input row: ``id_col``, ``prompt_turns``, ``prompt`` (the shared turns as text), ``chosen``
    and ``rejected`` (arrays of ``text``, ``in_loss``; joined after the prompt they give the whole
    conversation) and ``comparable`` (both sides hold something to train on). A null conversation
    counts as one without turns, a null role or text as empty; a null equals a null when turns
    are compared. Other columns are ignored.
    """
    empty = F.expr("CAST(array() AS array<struct<role: string, text: string>>)")

    def turns(column: str) -> Column:
        given = F.transform(F.col(column), lambda t: F.struct(t["role"].cast("string").alias("role"), t["text"].cast("string").alias("text")))
        return F.coalesce(given, empty)

    rest = {side: F.slice(F.col(side), F.col("n") + 1, F.size(side)) for side in ("a", "b")}
    rows = pairs.select(F.col(id_col).alias("id"), turns(chosen).alias("a"), turns(rejected).alias("b"))
    rows = rows.withColumn("n", shared_turns(F.col("a"), F.col("b")))
    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), F.col("n")), lambda t: F.concat(_header(t), _body(t))), "")
    done = rows.select("id", "n", prompt.alias("prompt"), segments(rest["a"], trained_role).alias("a"), segments(rest["b"], trained_role).alias("b"))
    trained = [F.exists(F.col(side), lambda s: s["in_loss"]) for side in ("a", "b")]
    return done.select(F.col("id").alias(id_col), F.col("n").alias("prompt_turns"), "prompt", F.col("a").alias("chosen"), F.col("b").alias("rejected"), (trained[0] & trained[1]).alias("comparable"))
