"""Very long texts, very many short ones and very many matches, with bounded memory.

All texts and addresses here are made up for the tests.
"""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from incidentlake.llm.decontamination import contamination
from incidentlake.llm.language_id import DIMENSIONS, text_vectors
from incidentlake.llm.personal_data import _NEEDS, PLAIN, WIDE, matches
from incidentlake.llm.quality import text_shape


def peak_mb(function, *args) -> float:
    tracemalloc.start()
    function(*args)
    peak = tracemalloc.get_traced_memory()[1] / 1e6
    tracemalloc.stop()
    return peak


def test_shape_of_long_texts_takes_little_memory():
    assert peak_mb(text_shape, pa.array(["some words, here again " * 700_000])) < 250
    assert peak_mb(text_shape, pa.array(["x" * 16_000_000])) < 250


def test_shape_in_pieces_is_close_to_the_whole():
    text = pa.array(["Some words, here and there; 12 again again.\n" * 300 + "and others"])
    assert np.abs(text_shape(text) - text_shape(text, 1_000)).max() < 0.02


def test_languages_of_many_short_texts_take_little_memory():
    draw = np.random.default_rng(4)
    texts = pa.array(["".join(map(chr, draw.integers(0x4E00, 0x9000, 30))) for _ in range(10_000)])
    assert peak_mb(text_vectors, texts) < 400
    some = pa.array(texts.to_pylist()[:40] + ["plain words", "", None])
    one_by_one = np.concatenate([text_vectors(some.slice(i, 1))[0] for i in range(len(some))])
    assert np.allclose(text_vectors(some)[0], one_by_one, atol=1e-4) and one_by_one.shape[1] == DIMENSIONS


def test_many_matches_in_one_text(spark):
    text = "10.0.0.1 and " * 40_000
    found = spark.createDataFrame([(text,)], "text string").select(matches("text", PLAIN["ip"], "ip").alias("m")).first().m
    assert len(found) == 40_000 and all(text[m.start:m.end] == m.text == "10.0.0.1" for m in found)


def test_ordinary_sentences_are_not_searched_for_addresses(spark):
    texts = ["She closed the shop. Then: a walk.", "from 10.0.0.1 on", "at fe80:1:22::9", "0:0:0:0", "end.10.20.30.40.", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        F.col("text").rlike(_NEEDS["ip"]).alias("searched"), *(matches("text", p["ip"], "ip")["text"].alias(n) for n, p in (("plain", PLAIN), ("wide", WIDE)))).collect()
    assert [r.searched for r in rows] == [False, True, True, True, True, False, None]
    assert [r.plain for r in rows] == [[], ["10.0.0.1"], [], [], ["10.20.30.40"], [], []]
    assert [r.wide for r in rows] == [[], [], ["fe80:1:22::9"], ["0:0:0:0"], [], [], []]


def test_benchmark_item_without_an_id(spark):
    item = "one two three four five six seven eight nine ten"
    documents = spark.createDataFrame([(1, f"so {item} eleven"), (2, "clean")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, item), (5, item), (None, None)], "item_id long, text string")
    found = {r.doc_id: r for r in contamination(documents, benchmark).select("doc_id", "items", F.size("ranges").alias("n")).collect()}
    assert found[1]["items"] == [5] and found[1].n > 0 and found[2].n == 0
