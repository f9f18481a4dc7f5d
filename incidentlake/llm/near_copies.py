"""Near copies by SimHash fingerprints, found through anchor points of a covering code.

Fingerprints that differ in at most two bits are linked.  To find them, a
covering code gives anchor points so dense that each fingerprint lies within a
known radius of one, its home.  Where two fingerprints differ in two bits, a flip
of one bit in each leads both to the same word, and that word's home lies within
radius plus one of both.  So every fingerprint is copied to all anchors at that
distance and compared with the others there.  The code is the product of two Golay codes (23 bits,
radius 3) and a Hamming code (15 bits, radius 1); the last three bits only take
part in the comparison.

Null and empty texts have fingerprint zero and are linked like any other text.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from incidentlake.llm.arrays import text_column
from incidentlake.llm.components import connected_components
from incidentlake.session import checkpoint_dir

SEED = 42
MAX_BITS = 2
#: Parts of the code: bits, covering radius, generator polynomial.
PARTS = ((23, 3, 0b101011100011), (23, 3, 0b101011100011), (15, 1, 0b10011))


def fingerprints(texts: pa.Array, shingle_words: int = 3) -> np.ndarray:
    """SimHash of each text (uint64): majority bits of the XXH64 hashes of its word shingles, repeats included."""
    hashes, counts = [], []
    for text in texts.to_pylist():
        words = (text or "").encode("utf-8").lower().split()
        if len(words) > shingle_words:
            shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
        else:
            shingles = [b" ".join(words)] if words else []
        before = len(hashes)
        hashes.extend([xxh64_intdigest(s, SEED) for s in shingles])
        counts.append(len(hashes) - before)
    counts = np.array(counts, np.int64)
    result = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        starts = (np.cumsum(counts) - counts)[some]
        packed = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
        for byte in range(8):
            bits = np.unpackbits(np.ascontiguousarray(packed[:, byte]), bitorder="little").reshape(-1, 8)
            ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
            result[some] |= np.packbits(2 * ones > counts[some][:, None], axis=1, bitorder="little")[:, 0].astype(np.uint64) << np.uint64(8 * byte)
    return result


@cache
def _errors(bits: int, radius: int, generator: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Syndromes of all words of ``bits`` bits, and for 0, 1, ... bits beyond the radius the patterns that lead to a codeword.

    Tables have a row for each syndrome; unused places hold -1.
    """
    degree = generator.bit_length() - 1
    syndromes = np.arange(1 << bits, dtype=np.int64)
    for shift in range(bits - degree - 1, -1, -1):
        syndromes = np.where(syndromes >> (shift + degree) & 1, syndromes ^ (generator << shift), syndromes)
    tables: list[list[list[int]]] = [[[] for _ in range(1 << degree)] for _ in range(MAX_BITS + 1)]
    for weight in range(radius + MAX_BITS + 1):
        for places in combinations(range(bits), weight):
            pattern = sum(1 << p for p in places)
            tables[max(0, weight - radius)][syndromes[pattern]].append(pattern)
    padded = []
    for table in tables:
        width = max(map(len, table))
        padded.append(np.array([row + [-1] * (width - len(row)) for row in table], np.int64))
    return syndromes.astype(np.int16), padded


def anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index, anchor, home): every anchor within radius plus ``max_bits`` of each fingerprint; its home comes once."""
    value, choices, low = prints.view(np.int64), [], 0
    for bits, radius, generator in PARTS:
        syndromes, tables = _errors(bits, radius, generator)
        part = value >> low & ((1 << bits) - 1)
        choices.append([(t := table[syndromes[part]], t << low) for table in tables])
        low += bits
    index, found, home = [], [], []
    for beyond in product(range(max_bits + 1), repeat=len(PARTS)):
        if sum(beyond) <= max_bits:
            (a, x), (b, y), (c, z) = (choices[k][beyond[k]] for k in range(3))
            fits = (a >= 0)[:, :, None, None] & (b >= 0)[:, None, :, None] & (c >= 0)[:, None, None, :]
            pattern = x[:, :, None, None] ^ y[:, None, :, None] ^ z[:, None, None, :]
            row = np.nonzero(fits)[0]
            index.append(row)
            found.append((value & ((1 << low) - 1))[row] ^ pattern[fits])
            home.append(np.full(len(row), not any(beyond)))
    return np.concatenate(index), np.concatenate(found), np.concatenate(home)


def meetings(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(anchor, fingerprint): where fingerprints that differ in at most ``max_bits`` bits meet, each half way to the other."""

    def copy(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for start in range(0, len(values), 2_000):
                part = values[start:start + 2_000]
                index, anchor, _ = anchors(part.view(np.uint64), (max_bits + 1) // 2)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[index])], ["anchor", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(copy, "anchor long, fingerprint long")


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) with a < b: pairs of distinct ``fingerprint`` values that differ in at most ``max_bits`` (0 to 2) bits.

    A pair comes once for each anchor at which it meets.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    copies = meetings(prints, max_bits)
    return copies.toDF("anchor", "a").join(copies.toDF("anchor", "b"), "anchor").where(
        F.expr(f"a < b and bit_count(a ^ b) <= {int(max_bits)}")).select("a", "b")


def near_copies(documents: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id) for every document.

    ``fingerprint`` is a 64-bit number; ``component_id`` is the smallest doc_id
    that links lead to, the document itself included.  Rows without an id keep
    a null component unless a copy has one.  ``text_hash`` tells apart texts
    that share an id.
    """
    checkpoint_dir(documents.sparkSession)
    prints = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), text_column(
        lambda texts: fingerprints(texts, shingle_words).view(np.int64), "long").alias("fingerprint")).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    linked = connected_components(links(first, max_bits).toDF("u", "v"))
    groups = first.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    component = groups.join(groups.groupBy("group").agg(F.min("first").alias("component_id")), "group").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def keep_one_copy(documents: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one row of each group of near copies: the one with the smallest id.

    Documents without an id are known by their text, and come before others.
    """
    key = F.coalesce("doc_id", F.bitwise_not(F.shiftrightunsigned(F.xxhash64("text"), 1)))
    keyed = documents.withColumn("_key", key).withColumn("_hash", F.xxhash64("text"))
    kept = near_copies(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle_words, max_bits).where("doc_id = component_id").select(
        F.col("doc_id").alias("_key"), F.col("text_hash").alias("_hash")).distinct()
    return keyed.join(kept, ["_key", "_hash"]).dropDuplicates(["_key", "_hash"]).select(*(F.col(f"`{c}`") for c in documents.columns))
