"""Benchmark passages in documents, by a prefix-filtered join of word windows.

Every benchmark item is cut into windows of consecutive words.  The words of a
window are ordered by how many documents hold them; as a document must hold all
of them, its rarest one is a sufficient prefix to join on.  Where a document
has that word, the window's place is known: its ends must lie inside the
document, and the words there are compared one by one.

Items are read and matched one block at a time, so neither the driver nor a task
holds the windows of more than one.  As matches depend on the text alone, those
of earlier blocks are written by text and joined to the documents at the end.

Null and empty texts have no words and no hits; neither do items without words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.llm.arrays import map_texts, text_column, text_offsets
from incidentlake.session import scratch_path

#: Everything in ASCII but letters and digits parts words.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
#: Items are matched in blocks of at most this many characters or one item; windows take about 55 bytes a character.
BLOCK_CHARS = 2_000_000


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def _rows(column: pa.Array) -> list[bytes]:
    data, offsets = text_offsets(column)
    data = data.tobytes()
    return [data[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def item_windows(items: list[tuple], window: int) -> dict[tuple, set]:
    """Item ids by window; an item with fewer words than ``window`` is one window."""
    windows = defaultdict(set)
    for item, text in items:
        words = words_of((text or "").encode("utf-8"))
        for start in range(max(1, len(words) - window + 1) if words else 0):
            windows[tuple(words[start:start + window])].add(item)
    return dict(windows)


def document_frequency(documents: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each word of ``vocabulary``; counted over all documents."""

    def count(part: pa.RecordBatch) -> dict:
        held = Counter()
        for text in _rows(part.column("text")):
            held.update(vocabulary.intersection(words_of(text)))
        return {"word": pa.array(list(held), pa.binary()), "n": list(held.values())}

    rows = map_texts(documents.select("text"), "word binary, n long", count).groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r["word"]): r["n"] for r in rows}


def find_windows(words: list[bytes], windows: dict[tuple, set], prefixes: dict[bytes, tuple]) -> tuple[list[tuple[int, int]], set]:
    """Ranges of words inside occurring windows (apart and in order), and the items they come from."""
    found, items = set(), set()
    for place, word in enumerate(words):
        if word in prefixes:
            for offset, length in prefixes[word]:
                start = place - offset
                if start >= 0 and start + length <= len(words) and (key := tuple(words[start:start + length])) in windows:
                    found.add((start, start + length))
                    items |= windows[key]
    ranges: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if ranges and start <= ranges[-1][1]:
            ranges[-1] = ranges[-1][0], max(end, ranges[-1][1])
        else:
            ranges.append((start, end))
    return ranges, items


def blocks_of(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """Items (item_id, text) in blocks of at most ``BLOCK_CHARS`` characters or one item, read as they are asked for."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").orderBy("item_id").toLocalIterator():
        length = len(row["text"] or "")
        if block and size + length > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += length
    yield block


def matches(documents: DataFrame, block: list[tuple], window: int) -> tuple[F.Column, Broadcast]:
    """A column of the words and hits of each text among the items of one block, and what it sends to each task."""
    windows = item_windows(block, window)
    rarity = document_frequency(documents, {w for key in windows for w in key}) if windows else {}
    prefixes = defaultdict(set)
    for key in windows:
        offset = min(range(len(key)), key=lambda k: (rarity.get(key[k], 0), key[k]))
        if key[offset] in rarity:
            prefixes[key[offset]].add((offset, len(key)))
    model = documents.sparkSession.sparkContext.broadcast((windows, {w: tuple(sorted(o)) for w, o in prefixes.items()}))

    def match(texts: pa.Array) -> list[dict]:
        result = []
        for text in _rows(texts):
            words = words_of(text)
            ranges, items = find_windows(words, *model.value)
            result.append({"n_words": len(words), "ranges": [{"start": a, "end": b} for a, b in ranges], "items": sorted(i for i in items if i is not None)})
        return result

    return text_column(match, "struct<n_words:long,ranges:array<struct<start:int,end:int>>,items:array<long>>"), model


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``documents`` with ``n_words``, ``ranges`` and ``items``.

    ``ranges`` are the stretches of words (start, end) that lie inside windows
    of benchmark items; ``items`` are the sorted ids of those items, nulls left out.  Columns of
    these names are replaced.  The last block of items is matched when the
    result is read; each one before it takes a pass over the documents, whose
    hits go to the shared checkpoint folder.
    """
    spark, written = documents.sparkSession, []
    blocks = blocks_of(benchmark)
    block = next(blocks)
    for following in blocks:
        found, model = matches(documents, block, window)
        written.append(scratch_path(spark, f"benchmark-hits-{uuid4().hex}"))
        (documents.select("text", found.alias("_found")).where(F.size("_found.ranges") > 0)
         .select(F.sha2("text", 256).alias("_text"), "_found.ranges", "_found.items").write.parquet(written[-1]))
        model.destroy()
        block = following
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("n_words", "ranges", "items")]
    found = documents.select(*others, matches(documents, block, window)[0].alias("_found"))
    ranges, items = F.col("_found.ranges"), F.col("_found.items")
    if written:
        earlier = spark.read.parquet(*written).distinct().groupBy("_text").agg(
            F.flatten(F.collect_list("ranges")).alias("_ranges"), F.flatten(F.collect_list("items")).alias("_items"))
        found = found.withColumn("_text", F.sha2("text", 256)).join(earlier, "_text", "left")
        ranges, items = (F.concat(F.coalesce(f"_{c}", F.array().cast(kind)), f"_found.{c}")
                         for c, kind in (("ranges", "array<struct<start:int,end:int>>"), ("items", "array<long>")))
    return found.select(*others, F.col("_found.n_words").alias("n_words"), ranges.alias("ranges"), F.array_sort(F.array_distinct(items)).alias("items"))


def covered_words(ranges: F.Column) -> F.Column:
    """Words inside at least one of ``ranges``."""
    start = F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(ranges), start,
        lambda s, r: F.struct(F.greatest(s["until"], r["end"]).alias("until"),
                              (s["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(s["until"], r["start"]))).alias("n")),
        lambda s: s["n"])
