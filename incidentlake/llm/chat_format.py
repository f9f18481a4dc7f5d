"""Chat turns as training text, with the stretches that count towards the loss.

A conversation's turns are collected as structs and sorted, adjacent turns of one
role are merged, and the result is joined to one text.  Only Spark expressions
are used:

    <|start|>user<|text|>Hello.<|text|>Anyone there?<|end|><|start|>assistant<|text|>Yes.<|end|>

Marks inside roles and texts are escaped with a backslash, so ``read_turns``
gives back every turn as it was.

Turns go by number; without a number they come first, and equal numbers go by
role, then text.  Repeated rows are repeated turns.  A null role or text is
empty.  Rows without a conversation id make up one conversation.  An empty table
gives no conversations.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlake.llm.expressions import running_sums

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, learn_from: str = "assistant", key: str = "conv_id") -> DataFrame:
    """(key, formatted, loss): one text for each conversation.

    ``loss`` lists the code points (from 0, end exclusive) of the texts whose
    role is ``learn_from``, one stretch for each turn and no marks.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(key).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    role = lambda i: F.get("turns", i)["role"]
    opening = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))
    ends = F.concat(F.slice("openings", 2, F.size("openings")), F.array(F.size("turns")))
    merged = F.zip_with("openings", ends, lambda i, end: F.struct(
        role(i).alias("role"), F.transform(F.slice("turns", i + 1, end - i), lambda t: t["text"]).alias("texts")))

    def piece(text: Column | str, counts: Column) -> Column:
        return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"), counts.alias("loss"))

    off = F.lit(False)
    rendered = F.flatten(F.transform("merged", lambda m: F.concat(
        F.array(piece(F.concat(F.lit(START), escape(m["role"])), off)),
        F.flatten(F.transform(m["texts"], lambda t: F.array(piece(TEXT, off), piece(escape(t), m["role"] == learn_from)))),
        F.array(piece(END, off)))))

    pieces = (sorted_turns.withColumn("openings", opening).select(key, merged.alias("merged")).select(key, rendered.alias("pieces"))
              .withColumn("at", running_sums(F.transform("pieces", lambda p: F.length(p["text"])))))
    stretches = F.transform("pieces", lambda p, i: F.struct(F.get("at", i).alias("start"), F.get("at", i + 1).alias("end"), p["loss"].alias("loss")))
    return pieces.select(
        key, F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        F.transform(F.filter(stretches, lambda s: s["loss"]), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) in a formatted text, as they were before merging."""
    quoted = lambda mark: mark.replace("|", r"\|")
    blocks = F.split(formatted, quoted(END))
    fields = F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda b: F.split(b, quoted(TEXT)))
    return F.flatten(F.transform(fields, lambda f: F.transform(F.slice(f, 2, F.size(f)), lambda t: F.struct(
        unescape(F.substr(f[0], F.lit(len(START) + 1))).alias("role"), unescape(t).alias("text")))))


def learnt_text(formatted: Column, loss: Column) -> Column:
    """The text under the loss stretches, in order and without escapes."""
    return unescape(F.array_join(F.transform(loss, lambda s: F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))), ""))
