"""Chat formatting by prefix-target expansion: one training example per assistant turn.

An example holds all turns up to the reply; only the reply's text is trainable. A turn is written as
``<|role|>text<|end|>``. Inside roles and texts ``\\``, ``<`` and ``>`` become ``\\b``, ``\\l`` and ``\\g``, so
no text can look like a marker and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
#: In this order when writing and in reverse when reading, so that no code arises from an escaped backslash.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    for char, code in ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for char, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def expand(conversations: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """Examples of all conversations: ``conv_id``, ``example``, ``formatted``, ``loss_start``, ``loss_chars``.

    The trainable characters are ``formatted[loss_start : loss_start + loss_chars]`` (code points). Turns
    after the last reply form one more example without trainable text, so that the output holds every
    turn. Turns are ordered by ``turn``, then role and text; repeated rows stay. Null roles and texts count
    as empty, a null turn comes first, and rows without ``conv_id`` form one conversation.
    """
    empty = F.lit("")
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.struct(F.col("turn"), F.coalesce(F.col("role").cast("string"), empty).alias("role"),
                 F.coalesce(F.col("text").cast("string"), empty).alias("text")).alias("t"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    written = talks.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == reply_role).alias("reply"),
        F.transform("turns", lambda t: F.length(escape(t["text"]))).alias("chars"),
        F.transform("turns", lambda t: F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>"), escape(t["text"]),
                                                F.lit(END))).alias("lines"))
    ends = F.filter(F.sequence(F.lit(1), F.size("lines")),
                    lambda i: F.element_at("reply", i) | (i == F.size("lines")))
    examples = written.select("*", F.posexplode(ends).alias("example", "upto"))
    formatted = F.array_join(F.slice("lines", F.lit(1), F.col("upto")), "")
    trainable = F.element_at("reply", F.col("upto"))
    chars = F.element_at("chars", F.col("upto"))
    return examples.select(
        "conv_id", "example", formatted.alias("formatted"),
        F.when(trainable, F.length(formatted) - chars - len(END)).otherwise(F.length(formatted)).alias("loss_start"),
        F.when(trainable, chars).otherwise(0).alias("loss_chars"))


def read_back(examples: DataFrame) -> DataFrame:
    """Each conversation as its examples tell it: ``turns`` (role, text), trainable text, characters written."""
    loss = F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_chars"))
    whole = (examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("formatted"),
        F.sort_array(F.collect_list(F.struct("example", unescape(loss).alias("text")))).alias("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars")))
    lines = F.split("formatted", r"<\|end\|>")
    turn = lambda line: F.struct(
        unescape(F.substring_index(F.substring(line, 3, 1 << 30), "|>", 1)).alias("role"),
        unescape(F.substring(line, F.locate("|>", line) + 2, F.lit(1 << 30))).alias("text"))
    return whole.select("conv_id", F.transform(F.slice(lines, F.lit(1), F.size(lines) - 1), turn).alias("turns"),
                        F.array_join(F.transform("loss", lambda x: x["text"]), "").alias("loss_text"),
                        "formatted_chars")


def digest(examples: DataFrame) -> DataFrame:
    """Per conversation the number of turns, digests of turns and trainable text, and characters written."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(examples).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"))
