"""Chat formatting, read back turn by turn."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from incidentlake.llm.chat_format import format_conversations, learnt_text, read_turns

# All turns here are made up for the test.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi <|end|> \\<|text|> there"), (1, 2, "user", "Second <| part\\"), (1, 3, "assistant", "\\\\<\\|end|>"),
    (1, 4, "assistant", "Ünï 🙂"), (1, 5, "user", ""), (2, 5, "assistant", None), (2, 1, None, "no role"), (2, None, "user", "no number <"),
    (2, 5, "assistant", "same number"), (2, 5, "assistant", "same number"), (3, 0, "<|start|>", "|x"), (None, 1, "assistant", "no conversation"), (4, 0, "user", "alone\n\n"),
]


def test_turns_and_learnt_text_come_back(spark):
    table = spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id long, turn long, role string, text string, turns string, at int")
    out = {r.conv_id: r for r in format_conversations(table).select("*", read_turns(F.col("formatted")).alias("back"), learnt_text(F.col("formatted"), F.col("loss")).alias("learnt")).collect()}
    order = sorted(TURNS, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
    for conv, turns in itertools.groupby(order, lambda t: t[0]):
        turns = [(t[2] or "", t[3] or "") for t in turns]
        assert [tuple(t) for t in out[conv].back] == turns
        assert out[conv].learnt == "".join(text for role, text in turns if role == "assistant")
        merged = [role for role, _ in itertools.groupby(turns, lambda t: t[0])]
        assert out[conv].formatted.count("<|end|>") == len(merged)
    assert out[4].formatted == "<|start|>user<|text|>alone\n\n<|end|>" and out[4].loss == []
    assert format_conversations(table.limit(0)).count() == 0


def test_long_conversation(spark):
    table = spark.range(3_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"), F.col("id").cast("string").alias("text"))
    row = format_conversations(table).select(learnt_text(F.col("formatted"), F.col("loss")).alias("learnt"), F.size("loss").alias("n")).first()
    assert row.learnt == "".join(str(i) for i in range(3_000) if i % 3) and row.n == 2_000
