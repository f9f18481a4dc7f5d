"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from incidentlake.llm.collocations import BITS, _hashes, _phrase_keys, collocations, count_run


def by_hand(rows, longest, least, top):
    lower, found = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)}), {}
    for lang, text in rows:
        f = found.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for size in range(1, longest + 1):
                f.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        likely = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in likely.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and f[p[i:j]] <= a}
        scored = []
        for p, a in likely.items():
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_equals_plain_counts(spark):
    draw = random.Random(5)
    rows = [(draw.choice(["en", "de", None]),
             "".join(draw.choice(["red", "Fox", "ran", "über", "ÉTÉ", "a-b", " x"]) + draw.choice([" ", " ", " ", " ", " \t", ". ", "\n", ";"]) for _ in range(draw.randrange(60))))
            for _ in range(300)]
    rows += [("en", None), ("en", ""), ("fr", " . "), ("de", "end"), ("de", "begin"), ("en", "same words again and again. " * 40)] + [("en", "one fixed long phrase here")] * 30
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for top in (2_000, 7):
        got = sorted(tuple(r) for r in collocations(docs, least=12, top=top).collect())
        assert got == by_hand(rows, 5, 12, top)
    assert collocations(docs.limit(0)).count() == 0
    assert {len(r.phrase.split()) for r in collocations(docs, longest=2, least=12).collect()} == {2}


def test_long_text_and_extra_columns(spark):
    docs = spark.createDataFrame([("en", "left right " * 400_000, 1, 2, "x")], "lang string, text string, n int, rank int, phrase string")
    found = {r.phrase: r.a for r in collocations(docs, cover_percent=101).collect()}
    assert found["left right"] == 400_000 and found["right left"] == 399_999


def test_leaves_out_phrases_with_a_rare_triple():
    """The pairs of "a b c" are frequent in other places, so only the triple tells that longer phrases are rare."""
    part = pa.RecordBatch.from_pydict({"lang": ["en"] * 3, "text": ["a b c d", "b c d e", "x. a b"]})
    hashes = dict(zip("abcdex", _hashes(pa.array(list("abcdex")))))
    root = _hashes(pa.array(["en"]))

    def bitmap(*phrases):
        marks = np.zeros(BITS // 8, np.uint8)
        for phrase in phrases:
            words = np.array([hashes[w] for w in phrase.split()])
            place = int(_phrase_keys(np.repeat(root, len(words)), words, len(words))[0]) % BITS
            marks[place >> 3] |= 1 << (place & 7)
        return marks

    counted = count_run(part, 2, 4, {2: bitmap("a b", "b c", "c d", "d e"), 3: bitmap("b c d", "c d e")})
    assert dict(zip(counted["phrase"].to_pylist(), counted["n"].to_pylist())) == {
        "a b": 2, "b c": 2, "c d": 2, "d e": 1, "b c d": 2, "c d e": 1, "b c d e": 1}
