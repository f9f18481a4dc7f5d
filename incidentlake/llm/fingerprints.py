"""Document fingerprints: invertible Bloom lookup sketches of passages.

A text is the set of its passages (sentences and lines; long ones are cut at a
space).  Each passage's digest is added to three cells of a small table; a cell
keeps how many digests it holds, their sum and the sum of their checks.  The
tables of two versions are subtracted, which cancels what they share; cells
left with a single digest are then peeled until the table is empty, which gives
the digests found in one version only.  Where peeling gets stuck, both sketches
are built anew with four times the cells.

Null and empty texts have no passages; two such texts are alike (1.0).
"""

from __future__ import annotations

import base64
import re

import numpy as np
from xxhash import xxh3_64_intdigest

HASHES = 3
BASE_CELLS = 24
_PASSAGE = re.compile(r"[^\n.!?]{0,200}[.!?\s]+|[^\n.!?]{1,200}")
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def passages(text: str) -> set[int]:
    """Digests of the distinct passages of a text."""
    return {xxh3_64_intdigest(p) for p in _PASSAGE.findall(text)}


def _mix(keys: np.ndarray, k: int) -> np.ndarray:
    mixed = (keys ^ (keys >> np.uint64(32))) * _FACTORS[k]
    return mixed ^ (mixed >> np.uint64(29))


class Sketches:
    """Tables of ``cells`` cells for several sets of digests at once."""

    def __init__(self, sets: list[set[int]], cells: int):
        self.cells = cells
        self.count, self.keys, self.checks = np.zeros((len(sets), cells), np.int64), *np.zeros((2, len(sets), cells), np.uint64)
        digests = np.fromiter((d for s in sets for d in s), np.uint64)
        self.add(np.repeat(np.arange(len(sets)), [len(s) for s in sets]).astype(np.int64), digests, np.ones(len(digests), np.int64))

    def add(self, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray) -> None:
        """Add digests to the tables ``rows`` (sign 1) or take them out (sign -1); sums wrap around."""
        part, factor = self.cells // HASHES, signs.astype(np.uint64)
        for k in range(HASHES):
            at = rows * self.cells + k * part + (_mix(digests, k) % np.uint64(part)).astype(np.int64)
            np.add.at(self.count.reshape(-1), at, signs)
            np.add.at(self.keys.reshape(-1), at, digests * factor)
            np.add.at(self.checks.reshape(-1), at, _mix(digests, HASHES) * factor)

    def subtract(self, other: Sketches) -> None:
        self.count -= other.count
        self.keys -= other.keys
        self.checks -= other.checks

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of digests on the first and on the second side only, and whether each table came out empty."""
        sides = np.zeros((2, len(self.count)), np.int64)
        while True:
            rows, cells = np.nonzero(np.abs(self.count) == 1)
            signs = self.count[rows, cells]
            digests = self.keys[rows, cells] * signs.astype(np.uint64)
            pure = self.checks[rows, cells] == _mix(digests, HASHES) * signs.astype(np.uint64)
            rows, signs, digests = rows[pure], signs[pure], digests[pure]
            if not len(rows):
                break
            order = np.lexsort((digests, rows))
            rows, signs, digests = rows[order], signs[order], digests[order]
            new = np.concatenate(([True], (rows[1:] != rows[:-1]) | (digests[1:] != digests[:-1])))
            rows, signs, digests = rows[new], signs[new], digests[new]
            np.add.at(sides[0], rows[signs > 0], 1)
            np.add.at(sides[1], rows[signs < 0], 1)
            self.add(rows, digests, -signs)
        return sides[0], sides[1], ~(self.count.any(1) | self.keys.any(1))

    def texts(self) -> list[str]:
        """Each table as base64 text: counts, sums of digests, halves of the sums of checks."""
        packed = np.concatenate((self.count.astype("<i4").view(np.uint8), self.keys.astype("<u8").view(np.uint8),
                                 self.checks.astype("<u4").view(np.uint8)), axis=1)
        return [base64.b64encode(row.tobytes()).decode() for row in packed]


def fingerprint(sets: list[set[int]]) -> list[str]:
    """Fingerprints of fixed length; equal texts have equal ones."""
    return Sketches(sets, BASE_CELLS).texts()


def likeness(left: list[set[int]], right: list[set[int]]) -> np.ndarray:
    """Shared passages over all passages (0 to 1) of each pair, from what peeling their sketches recovers."""
    sizes = np.array([[len(s) for s in side] for side in (left, right)], np.int64).reshape(2, -1)
    result, open_, cells = np.ones(len(left)), np.arange(len(left)), BASE_CELLS
    while len(open_):
        table = Sketches([left[i] for i in open_], cells)
        table.subtract(Sketches([right[i] for i in open_], cells))
        ours, theirs, done = table.peel()
        at = open_[done]
        result[at] = (sizes[0][at] - ours[done]) / np.maximum(sizes[0][at] + theirs[done], 1)
        result[at[(sizes[0][at] + theirs[done]) == 0]] = 1.0
        open_, cells = open_[~done], cells * 4
    return result
