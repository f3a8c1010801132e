"""Chat transcripts as training text, in Spark expressions only.

Turns are collected and sorted; neighbouring turns of one role share a heading; the
parts are joined into one text.  Control strings inside texts are broken up in a way
that can be undone, so that no text can pose as a turn.  The loss mask is kept as the
parts themselves, each marked as learned or not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.expressions import bind

START, SAYS, NEXT, END = "<|start|>", "<|says|>", "<|next|>", "<|end|>"
#: Strings with a meaning for this or other chat templates.
CONTROL = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escape(text: Column) -> Column:
    """Doubles backslashes as ``\\e`` and puts ``\\c`` into each control string."""
    marked = F.replace(text, F.lit("\\"), F.lit("\\e"))
    broken = lambda t, c: F.replace(t, F.lit(c), F.lit(f"{c[0]}\\c{c[1:]}"))
    return reduce(broken, CONTROL, marked)


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\c"), F.lit("")), F.lit("\\e"), F.lit("\\"))


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conv_id: ``parts`` (text, learned) and ``text``, all parts joined.

    turns: conv_id, turn, role and text; others are not read.  Turns go by number, those
    of one number by role and text, unnumbered ones first.  Repeated rows are turns of
    their own.  Null roles and texts count as empty.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    role = lambda i: F.get("turns", i)["role"]
    heading = lambda t, i: F.when(role(i - 1) == t["role"], F.lit(NEXT)).otherwise(
        F.concat(F.lit(START), escape(t["role"]), F.lit(SAYS))
    )
    closing = lambda t, i: F.when(role(i + 1) == t["role"], F.lit("")).otherwise(F.lit(END))
    part = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    parts = F.flatten(
        F.transform(
            "turns",
            lambda t, i: F.array(
                part(heading(t, i), F.lit(False)),
                part(escape(t["text"]), t["role"] == learned_role),
                part(closing(t, i), F.lit(False)),
            ),
        )
    )
    return chats.select("conv_id", parts.alias("parts")).withColumn("text", F.array_join("parts.text", ""))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    blocks = F.filter(F.split(text, "<\\|end\\|>"), lambda b: b != "")
    role = lambda heading: unescape(F.replace(heading, F.lit(START), F.lit("")))

    def turns(parts: Column) -> Column:
        said = F.split(F.get(parts, F.lit(1)), "<\\|next\\|>")
        turn = lambda name: F.transform(said, lambda t: F.struct(name.alias("role"), unescape(t).alias("text")))
        return bind(role(F.get(parts, F.lit(0))), turn)

    return F.flatten(F.transform(blocks, lambda b: bind(F.split(b, "<\\|says\\|>"), turns)))


def learned_text(parts: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["learned"]), lambda p: unescape(p["text"])), "")
