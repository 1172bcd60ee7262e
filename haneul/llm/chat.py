"""Formatting conversations for training, and reading them back, with Spark expressions only.

A formatted conversation is a row of blocks, one for each run of turns by the same role:

    <|start|>user<|text|>first text<|next|>second text<|end|>

``loss`` lists where the assistant's texts lie in it, the parts a model is trained to write. Control
strings of this and of other common chat templates that occur inside a text get a backslash after
their first character (``</s>`` becomes ``<\\/s>``), one more if they already have some. So no text can
end its turn or open another, and removing one backslash restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
# What follows the first character of a control string: <|name|>, <s>, </s>, [INST], [/INST].
CONTROL_REST = r"(\|\w+\|>|/?s>|/?INST\])"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Breaks every control string in a text by one backslash."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Restores a text that ``escape`` returned."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_REST, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, formatted, loss (array of start, from 1, and length, in code points).

    Turns are put in order of ``turn``, equal ones by role and text; repeated rows are turns of their
    own. A null role or text is an empty one. Other columns are left out.
    """
    said = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    nothing = F.struct(
        F.lit(None).cast("string").alias("role"), F.lit(1).alias("at"),
        F.array().cast("array<string>").alias("parts"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def add(done: Column, turn: Column) -> Column:
        opened = F.concat(F.lit(START), escape(turn["role"]), F.lit(TEXT))
        lead = (F.when(done["role"].isNull(), opened)
                .when(done["role"] == turn["role"], F.lit(NEXT))
                .otherwise(F.concat(F.lit(END), opened)))
        text = escape(turn["text"])
        start = done["at"] + F.length(lead)
        span = F.when(turn["role"] == TRAINED_ROLE, F.array(F.struct(start.alias("start"), F.length(text).alias("length"))))
        return F.struct(turn["role"].alias("role"), (start + F.length(text)).alias("at"),
                        F.concat(done["parts"], F.array(lead, text)).alias("parts"),
                        F.coalesce(F.concat(done["loss"], span), done["loss"]).alias("loss"))

    merged = turns.groupBy("conv_id").agg(F.aggregate(F.array_sort(F.collect_list(said)), nothing, add).alias("all"))
    return merged.select("conv_id", F.concat(F.array_join("all.parts", ""), F.lit(END)).alias("formatted"), F.col("all.loss").alias("loss"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say: conv_id, turns (array of role and text), trained (the texts
    under the loss mask), formatted_chars."""
    blocks = F.filter(F.split("formatted", r"<\|end\|>"), lambda block: block != "")

    def turns(block: Column) -> Column:
        sides = F.split(block, r"<\|text\|>")
        role = unescape(F.substring(sides[0], len(START) + 1, 2**31 - 1))
        return F.transform(F.split(sides[1], r"<\|next\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return formatted.select(
        "conv_id", F.flatten(F.transform(blocks, turns)).alias("turns"),
        F.transform("loss", lambda span: unescape(F.substring(F.col("formatted"), span["start"], span["length"]))).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Formats all conversations and sums up what reads back from them.

    Returns conv_id, n_turns, turns_sha256 (of role and text, each followed by a line feed), loss_chars
    and loss_sha256 (of the trained texts, joined), formatted_chars.
    """
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    trained = F.array_join("trained", "")
    return read_conversations(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")
