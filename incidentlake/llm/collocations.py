"""Collocations: phrases of a language whose words keep company more often than chance.

Phrases are counted in four passes, each of which leaves out what the one before
it found to be rare: words, then pairs of frequent words and triples of frequent
pairs by their hash, then all phrases made of frequent pairs and triples.

A task counts a run of texts in a shallow trie of word ids: the root has a child
for each language, and a node's children lie in a hash container keyed by the node
and the next word.  A node bursts into a container of its own only if its words
may still belong to a frequent phrase.  Full tries leave the task as sorted runs,
and Spark merges all runs of one prefix in one place.

What earlier passes found frequent reaches the tasks as a bitmap of fixed size.
A clash of two hashes costs some work, never a count: phrases are counted under
their own text.

A null text is empty, and a null language is ``und``.  Repeated rows count as
often as they occur.  An empty table gives no phrases.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.llm.arrays import slices, text_offsets
from incidentlake.session import scratch_path

SPACES, ENDS = b" \t", b".,;:!?\n\x0b\x0c\r"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INSIDE = ~np.isin(np.arange(256), np.frombuffer(SPACES + ENDS, np.uint8))
_END = np.isin(np.arange(256), np.frombuffer(ENDS, np.uint8))

#: Bits of the bitmap of frequent phrases (4 MB).
BITS = 1 << 25
#: Phrases of two to so many words are counted by their hash before any is counted by its text.
HASHED_WORDS = 3
#: Runs are merged where the hash of a phrase's first words sends it; phrases of up to so many words go by all of them.
PREFIX_WORDS = 3


def words_of(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of a text column end to end, the row of each, and the piece (stretch between sentence marks) of each."""
    data, offsets = text_offsets(text)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _INSIDE[data]
    first = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first = first[np.diff(first, prepend=0) > 0]
    joined = first[inside[first] & inside[first + 1]]  # a word ends with its row, also without a space
    starts = np.sort(np.concatenate((np.flatnonzero(inside[1:] & ~inside[:-1]), joined)), kind="stable")
    ends = np.sort(np.concatenate((np.flatnonzero(inside[:-1] & ~inside[1:]), joined)), kind="stable")
    rows = np.searchsorted(offsets, starts, "right") - 1
    pieces = np.searchsorted(np.flatnonzero(_END[data]), starts) + rows
    letters = _LOWER[data[inside[1:-1]]]
    at = np.concatenate(([0], np.cumsum(ends - starts)))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(letters))
    return words, rows, pieces


def _hashes(texts: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(t, 42) for t in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)], np.uint64)


def _phrase_keys(roots: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """A key for the phrase of ``size`` words that begins at each word, from the hashes of all words and of their languages."""
    count = max(0, len(hashes) - size + 1)
    keys = roots[:count]
    for k in range(size):
        keys = keys ^ (hashes[k:k + count] << np.uint64(k))
    return keys


def _known(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(BITS - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def bitmap_of(keys: DataFrame) -> np.ndarray:
    """The bitmap (of fixed size) that marks the column ``key``."""
    place = F.col("key").bitwiseAND(F.lit(BITS - 1)) + 1
    marked = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros(BITS // 8, np.uint8)
    for part, bits in marked.collect():
        bitmap[(part - 1) * 4096:part * 4096] = np.frombuffer(bits, np.uint8)
    return bitmap


def _coded(part: pa.RecordBatch) -> tuple:
    """Words of some texts as ids, their pieces and languages, and the names and hashes of words and languages."""
    words, rows, pieces = words_of(part.column("text"))
    words, langs = words.dictionary_encode(), part.column("lang").dictionary_encode()
    return (words.indices.to_numpy().astype(np.int64), pieces, langs.indices.to_numpy()[rows].astype(np.int64),
            words.dictionary, langs.dictionary, _hashes(words.dictionary), _hashes(langs.dictionary))


def frequent_keys(docs: DataFrame, size: int, least: int, shorter: np.ndarray, run_phrases: int = 4_000_000) -> DataFrame:
    """Keys of phrases of ``size`` words that occur ``least`` times or more, if ``shorter`` marks both phrases of a word less in them.

    A key is a hash of 44 bits.  Its upper 12 bits name the subtree; a run holds the rest, sorted.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, new = [], 0
        for part in chain((s for batch in batches for s in slices(batch, "text", 4 << 20)), [None]):
            if part is not None:
                ids, pieces, lang, _, _, hashes, roots = _coded(part)
                hashes, roots = hashes[ids], roots[lang]
                known = _known(_phrase_keys(roots, hashes, size - 1), shorter)
                keys = _phrase_keys(roots, hashes, size)
                keys = keys[known[:-1] & known[1:] & (pieces[:len(keys)] == pieces[size - 1:])]
                held.append(keys & np.uint64((1 << 44) - 1))
                new += len(keys)
            if new and (part is None or new > run_phrases):
                keys = np.sort(np.concatenate(held))
                starts = np.flatnonzero(np.diff(keys, prepend=~keys[0]))
                counts, keys = np.diff(np.append(starts, len(keys))).astype(np.uint32), keys[starts]
                subtree = (keys >> np.uint64(32)).astype(np.int32)
                cuts = np.flatnonzero(np.diff(subtree, prepend=-1))
                at = pa.py_buffer((np.append(cuts, len(keys)) * 4).astype(np.int32))
                binary = lambda values: pa.Array.from_buffers(pa.binary(), len(cuts), [None, at, pa.py_buffer(values.astype(np.uint32))])
                yield pa.RecordBatch.from_arrays([pa.array(subtree[cuts]), binary(keys & np.uint64(0xFFFFFFFF)), binary(counts)], ["subtree", "keys", "counts"])
                held, new = [], 0

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for batch in batches:
            new = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32) for c in ("keys", "counts")]
            keys, where = np.unique(np.concatenate((keys, new[0])), return_inverse=True)
            counts = np.bincount(where, np.concatenate((counts, new[1]))).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys[counts >= least].astype(np.int64))], ["key"])

    return docs.mapInArrow(runs, "subtree int, keys binary, counts binary").groupBy("subtree").applyInArrow(merge, "key long")


def count_run(part: pa.RecordBatch, shortest: int, longest: int, marked: dict[int, np.ndarray]) -> pa.Table:
    """(prefix, lang, phrase, n): the phrases of ``shortest`` to ``longest`` words in some texts.

    The root of a language, a phrase of no words, counts all its words.
    ``marked`` has bitmaps of the pairs, triples and so on that a phrase may hold, by their number of words.
    """
    ids, pieces, lang, names, langs, hashes, roots = _coded(part)
    known = {size: _known(_phrase_keys(roots[lang], hashes[ids], size), bitmap) for size, bitmap in marked.items()}
    at = np.flatnonzero(known[shortest]) if marked else np.arange(len(ids))
    node, tables = lang[at], []
    text, root, prefix = pa.array([""] * len(roots), names.type), pa.array(np.arange(len(roots))), roots
    for length in range(longest + 1):
        last = at + length - 1
        if length > 1:
            inside = last < len(ids)
            at, node, last = at[inside], node[inside], last[inside]
            size = min(length, max(known))
            keep = (pieces[last] == pieces[at]) & known[size][last + 1 - size]
            at, node, last = at[keep], node[keep], last[keep]
        if length:
            container = pa.array(node << 32 | ids[last]).dictionary_encode()
            keys, node = container.dictionary.to_numpy(), container.indices.to_numpy().astype(np.int64)
            parent, word = keys >> 32, keys & 0xFFFFFFFF
            names_here = names.take(pa.array(word))
            text = names_here if length == 1 else pc.binary_join_element_wise(text.take(pa.array(parent)), names_here, pa.scalar(" ", names.type))
            root = root.take(pa.array(parent))
            prefix = prefix[parent] if length > PREFIX_WORDS else (prefix[parent] << np.uint64(1)) ^ hashes[word]
        if length >= shortest:
            tables.append(pa.table({"prefix": (prefix & np.uint64(0xFFFF)).astype(np.int32), "lang": langs.take(root),
                                    "phrase": text, "n": np.bincount(node, minlength=len(prefix))}))
    return pa.concat_tables(tables)


def frequent_phrases(docs: DataFrame, shortest: int, longest: int, least: int, marked: dict[int, np.ndarray],
                     run_phrases: int = 1_500_000) -> DataFrame:
    """(lang, phrase, n): phrases of the given lengths that occur ``least`` times or more.

    A task sums what it has counted and lets it go as a sorted run once it holds ``run_phrases`` phrases.
    """
    schema = pa.schema([("prefix", pa.int32()), ("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, new = [], 0
        for part in chain((s for batch in batches for s in slices(batch, "text", 4 << 20)), [None]):
            if part is not None:
                held.append(count_run(part, shortest, longest, marked))
                new += len(held[-1])
            if held and (part is None or new > run_phrases // 2):
                summed = pa.concat_tables(held).group_by(["prefix", "lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
                held, new = [summed.rename_columns(schema.names)], 0
                if part is None or len(summed) > run_phrases // 2:
                    yield from held.pop().sort_by("phrase").cast(schema).to_batches(50_000)

    merged = docs.mapInArrow(runs, "prefix int, lang string, phrase string, n long").repartition("prefix").groupBy("prefix", "lang", "phrase")
    return merged.agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "phrase", "n")


def _part(first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, top: int | None = 2_000, cover_percent: int = 100) -> DataFrame:
    """The best phrases of two to ``longest`` words of each language, by how much their weakest cut exceeds chance.

    A phrase of frequency ``a`` cut into parts of frequencies ``l`` and ``r`` scores
    ``floor(1000 a n / (l r))``, where ``n`` counts the language's words.  Phrases inside a
    longer one that has ``cover_percent`` of their frequency give way to it.
    """
    spark = documents.sparkSession
    docs = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    folder = scratch_path(spark, f"phrases-{uuid4().hex}")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = stored("words", frequent_phrases(docs, 0, 1, least, {}))
    single, totals = words.where("phrase <> ''"), words.where("phrase = ''").select("lang", "n")
    shorter, marked = bitmap_of(single.select(F.xxhash64("lang").bitwiseXOR(F.xxhash64("phrase")).alias("key"))), {}
    for size in range(2, min(longest, HASHED_WORDS) + 1):
        shorter = marked[size] = bitmap_of(frequent_keys(docs, size, least, shorter))
    phrases = stored("phrases", frequent_phrases(docs, 2, longest, least, marked))
    candidates = phrases.withColumn("words", F.split("phrase", " "))
    counts = single.unionByName(phrases)

    size = F.size("words")
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .join(F.broadcast(totals), "lang"))
    exact = "1000 * cast(a as decimal(15)) * cast(n as decimal(16)) div (cast(l as decimal(16)) * cast(r as decimal(16)))"
    scored = (cuts.withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))

    inner = (candidates.where(size > 2).select("lang", F.col("n").alias("outer"), "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("k"))
             .select("lang", "outer", "words", "k", F.explode(F.sequence(F.lit(1), size - F.col("k") + 1)).alias("first"))
             .groupBy("lang", _part(F.col("first"), F.col("k")).alias("phrase")).agg(F.max("outer").alias("outer")))
    best = (scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(100 * F.col("outer") >= cover_percent * F.col("a"), F.lit(False)))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")))
    best = best if top is None else best.where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
