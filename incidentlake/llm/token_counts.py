"""Exact token counts of byte-pair vocabularies with word ends.

Texts are split into pre-tokens as the vocabulary file says.  The distinct new
pre-tokens of a batch lie end to end in one array of symbols; in each round
every pre-token applies its own lowest-ranked pair, all at the same time, until
no pair is left.  The symbols that survive are the tokens.

Null and empty texts have no tokens.  Strings of the vocabulary's special
tokens count as one token each, as the tokenizer's defaults have it.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from incidentlake.llm.arrays import map_texts, text_offsets

#: Counts of this many distinct pre-tokens are remembered in each task.
REMEMBERED = 1_000_000
#: Python splits words at these too, but the vocabularies' patterns do not.
_SEPARATORS = frozenset("\x1c\x1d\x1e\x1f")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class TokenCounter:
    """Counts tokens by the vocabulary at ``path``: lower-case byte-level pairs with a word-end mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or model["ignore_merges"] or not split["invert"] or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"unsupported vocabulary: {path}")
        self.words = regex.compile(split["pattern"]["Regex"])
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.stretches = regex.compile(r"\S+")
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols], np.int64)
        self.last = np.array([ids[s + end] for s in symbols], np.int64)
        self.width = max(ids.values()) + 1
        pairs = [(ids[a] * self.width + ids[b], ids[a + b]) for a, b in model["merges"]]
        keys = np.array([k for k, _ in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order, np.array([m for _, m in pairs], np.int64)
        self.known: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; the number of ranks if it is none."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], len(self.keys))

    def merge(self, words: list[str]) -> np.ndarray:
        """Number of symbols that survive in each word."""
        encoded = [w.encode("utf-8") for w in words]
        sizes = np.array([len(w) for w in encoded], np.int64)
        data = np.frombuffer(b"".join(encoded), np.uint8)
        counts, numbers = sizes.copy(), np.arange(len(words))
        symbols = self.inner[data]
        ends = np.cumsum(sizes)
        symbols[ends - 1] = self.last[data[ends - 1]]
        owner = np.repeat(numbers, sizes)
        none = len(self.keys)
        ranks = np.full(len(symbols), none, np.int64)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inside] = self.rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lengths = np.diff(np.append(starts, len(symbols)))
            least = np.minimum.reduceat(ranks, starts)
            counts[owner[starts]] = lengths
            active = np.repeat(least < none, lengths)
            if not active.any():
                break
            chosen = active & (ranks == np.repeat(least, lengths))
            symbols, owner, ranks, chosen = symbols[active], owner[active], ranks[active], chosen[active]
            at = np.flatnonzero(chosen)
            run = np.concatenate(([True], np.diff(at) != 1))  # of overlapping equal pairs every other one merges
            begun = np.flatnonzero(run)
            at = at[(np.arange(len(at)) - np.repeat(begun, np.diff(np.append(begun, len(at))))) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = (np.cumsum(keep) - 1)[at]
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            near = np.unique(np.concatenate((moved, moved[moved > 0] - 1)))
            ranks[near] = none
            near = near[near + 1 < len(symbols)]
            near = near[owner[near] == owner[near + 1]]
            ranks[near] = self.rank(symbols[near], symbols[near + 1])
        return counts

    def pre_tokens(self, text: str) -> list[str]:
        """Pre-tokens of a text without special tokens."""
        return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text.  No pre-token spans white space, so distinct stretches between it are counted once."""
        split = []
        for text in texts:
            parts = self.special.split(text or "") if self.special else [text or ""]
            words = parts[0].split() if len(parts) == 1 and not any(c in parts[0] for c in _SEPARATORS) else [w for p in parts for w in self.stretches.findall(p)]
            split.append((words, len(parts) - 1))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = list({w for words, _ in split for w in words if w not in known})
        if new:
            pieces = [self.pre_tokens(w) for w in new]
            unseen = list({p for word in pieces for p in word if p not in known})
            if unseen:
                known.update(zip(unseen, self.merge(unseen).tolist()))
            known.update((w, sum([known[p] for p in word])) for w, word in zip(new, pieces))
        return [sum(map(known.__getitem__, words)) + special for words, special in split]


_counters: dict[str, TokenCounter] = {}


def counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, loaded once in each process."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every document; ``vocabulary`` is a path that all executors can read."""
    return map_texts(documents.select("doc_id", "text"), "doc_id long, n_bytes long, n_tokens long", lambda part: {
        "doc_id": part.column("doc_id"),
        "n_bytes": np.diff(text_offsets(part.column("text"))[1]),
        "n_tokens": counter(vocabulary).count(part.column("text").to_pylist())})
