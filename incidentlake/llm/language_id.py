"""Language identification with hyperdimensional profiles.

Each letter has a random vector of signs.  An n-gram's vector binds (multiplies)
its letters' vectors, each permuted by the letter's place; a text's vector
bundles (adds) those of its n-grams.  A language's prototype bundles the unit
vectors of its documents, and a text gets the language of the nearest prototype
by cosine.

Null texts and texts without letters get ``und`` with score 0, and so does
every text where nothing was learnt.  Equal cosines go to the language first in
the alphabet.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.llm.arrays import code_points, map_texts, pieces, row_of, slices

DIMENSIONS = 512
ORDER = 3
#: Documents times kinds of n-grams that are counted in one table; more documents are halved.
TABLE = 1 << 21
UNKNOWN = "und"


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A row of signs for each letter, the same on every machine."""
    words = letters.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS // 64, dtype=np.uint64) + np.uint64(1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        words = (words ^ (words >> np.uint64(shift))) * np.uint64(factor)
    words ^= words >> np.uint64(31)
    return np.unpackbits(words.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def text_vectors(text: pa.Array, max_bytes: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of texts, and whether each has a letter (else its vector is zero).

    The n-grams of a text of more than ``max_bytes`` are added up piece by piece.
    """
    vectors, has_letter = [np.zeros((0, DIMENSIONS), np.float32)], [np.zeros(0, bool)]
    for part in slices(pa.RecordBatch.from_arrays([text], ["text"]), "text", max_bytes):
        if part.num_rows == 1:
            found = [_bundles(pa.array([piece])) for piece in pieces(part.column(0)[0].as_py() or "", max_bytes)]
            found = sum(v for v, _ in found), np.any([h for _, h in found], axis=0)
        else:
            found = _bundles(part.column(0))
        vectors.append(found[0] / np.maximum(np.linalg.norm(found[0], axis=1, keepdims=True), 1e-9))
        has_letter.append(found[1])
    return np.concatenate(vectors), np.concatenate(has_letter)


def _bundles(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the n-gram vectors of each text, and whether it has a letter."""
    codes, offsets = code_points(pc.utf8_lower(pc.fill_null(text, "")))
    n, rows = len(text), row_of(offsets)
    present = np.unique(codes)
    is_letter = np.array([chr(c).isalpha() for c in present.tolist()], bool)
    place = np.zeros(int(present.max(initial=0)) + 1, np.int64)
    place[present] = np.where(is_letter, np.arange(1, len(present) + 1), 0)
    codes = place[codes]
    keep = codes > 0
    has_letter = np.bincount(rows[keep], minlength=n) > 0
    keep[1:] |= (codes[:-1] > 0) & (rows[1:] == rows[:-1])  # one gap after each word
    codes, rows = codes[keep], rows[keep]
    vectors = np.zeros((n, DIMENSIONS), np.float32)
    if len(codes) < ORDER:
        return vectors, has_letter
    base = len(present) + 1
    grams, owner = codes[:len(codes) - ORDER + 1].copy(), rows[:len(rows) - ORDER + 1]
    for k in range(1, ORDER):
        grams = grams * base + codes[k:len(codes) - ORDER + 1 + k]
    whole = owner == rows[ORDER - 1:]
    index, kinds = pd.factorize(grams[whole])
    if n > 1 and n * len(kinds) > TABLE:
        halves = _bundles(text.slice(0, n // 2)), _bundles(text.slice(n // 2))
        return np.concatenate([v for v, _ in halves]), has_letter
    letters = letter_vectors(np.concatenate(([32], present)))
    counts = np.bincount(owner[whole] * len(kinds) + index, minlength=n * len(kinds)).reshape(n, len(kinds)).astype(np.float32)
    for start in range(0, len(kinds), 1 << 13):
        some = kinds[start:start + (1 << 13)]
        bound = np.ones((len(some), DIMENSIONS), np.float32)
        for k in range(ORDER):
            bound *= np.roll(letters, ORDER - 1 - k, axis=1)[some // base ** (ORDER - 1 - k) % base]
        vectors += counts[:, start:start + len(some)] @ bound
    return vectors, has_letter


@dataclass
class LanguageProfiles:
    languages: list[str]
    prototypes: np.ndarray

    def predict(self, text: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and cosine of each text."""
        vectors, has_letter = text_vectors(text)
        if not self.languages:
            return [UNKNOWN] * len(text), np.zeros(len(text))
        cosines = vectors @ self.prototypes.T
        best = cosines.argmax(1)
        score = np.clip(cosines[np.arange(len(text)), best], 0, 1).astype(float)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)], np.where(has_letter, score, 0.0)


def learn_languages(documents: DataFrame, per_language: int = 5_000) -> LanguageProfiles:
    """Prototypes from (doc_id, text, lang): at most ``per_language`` documents of each language, the first by a hash of the id."""
    known = documents.select("doc_id", "lang").where("doc_id is not null and lang is not null").groupBy("doc_id").agg(F.min("lang").alias("lang"))
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    if not languages:
        return LanguageProfiles([], np.zeros((0, DIMENSIONS), np.float32))
    sample = None
    for language in languages:
        rows = known.where(F.col("lang") == language).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_language)
        sample = rows if sample is None else sample.unionByName(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def bundle(part: pa.RecordBatch) -> dict:
        vectors, _ = text_vectors(part.column("text"))
        owner, kinds = pd.factorize(np.asarray(part.column("lang").to_pylist(), object))
        sums = np.zeros((len(kinds), DIMENSIONS))
        np.add.at(sums, owner, vectors)
        return {"lang": list(kinds), "total": pa.array(list(sums))}

    parts = map_texts(texts, "lang string, total array<double>", bundle, max_bytes=1 << 20)
    total = {r["lang"]: r["total"] for r in (
        parts.select("lang", F.posexplode("total")).groupBy("lang", "pos").agg(F.sum("col").alias("v"))
        .groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "v"))), lambda x: x["v"]).alias("total")).collect())}
    prototypes = np.array([total.get(language, np.zeros(DIMENSIONS)) for language in languages])
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    return LanguageProfiles(languages, prototypes.astype(np.float32))


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """(doc_id, lang_pred, score) for every document."""

    def predict(part: pa.RecordBatch) -> dict:
        languages, scores = profiles.predict(part.column("text"))
        return {"doc_id": part.column("doc_id"), "lang_pred": languages, "score": scores}

    return map_texts(documents.select("doc_id", "text"), "doc_id long, lang_pred string, score double", predict, max_bytes=1 << 20)
