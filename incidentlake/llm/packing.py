"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut into pieces.  Pieces go,
longest first, to the open sequence that they fill best.  Where none has room, a
sequence opens whose length costs least for each token that is expected in it,
given what is still to be packed.  In the end every sequence shrinks to the
shortest permitted length that holds its contents.

Documents without tokens (null or empty texts, null lengths) are in no sequence.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.session import checkpoint_dir

LENGTHS = (512, 1024, 2048, 4096)
#: Pieces are packed in groups of about this many documents, which leaves less than one open sequence in a thousand.
GROUP_DOCUMENTS = 10_000


def sequence_cost(length: int) -> float:
    """Cost of a sequence in tokens: its own, attention's share that grows with the square, and a fixed part."""
    return length + length ** 2 / 32_768 + 64


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = sequence_cost) -> tuple[list[int], list[int], list[int]]:
    """Sequence number of each piece, and length and contents of each sequence.  ``sizes`` must descend and fit the longest length."""
    lengths = sorted(lengths)
    left, chosen = sum(sizes), []
    capacity: list[int] = []
    used: list[int] = []
    rooms: list[int] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    for size in sizes:
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            number = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
        else:
            room = min(lengths[bisect_left(lengths, size):], key=lambda c: (cost(c) / min(c, left), c))
            number = len(capacity)
            capacity.append(room)
            used.append(0)
        used[number] += size
        left -= size
        chosen.append(number)
        room -= size
        if room:
            if not by_room[room]:
                insort(rooms, room)
            by_room[room].append(number)
    return chosen, [lengths[bisect_left(lengths, u)] for u in used], used


def pack(documents: DataFrame, lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = sequence_cost) -> DataFrame:
    """(doc_id, start, n_tokens, sequence_id, sequence_length, sequence_tokens), a row for each piece of (doc_id, n_tokens).

    ``start`` is the piece's first token within its document.
    """
    checkpoint_dir(documents.sparkSession)
    documents, longest = documents.select("doc_id", "n_tokens").checkpoint(), max(lengths)
    groups = max(1, -(-documents.count() // GROUP_DOCUMENTS))
    pieces = (documents.where("n_tokens > 0").select("doc_id", F.col("n_tokens").cast("long").alias("total"))
              .select("doc_id", "total", F.explode(F.expr(f"sequence(0L, total - 1, {longest}L)")).alias("start"))
              .select("doc_id", "start", F.least(F.lit(longest), F.col("total") - F.col("start")).alias("n_tokens"),
                      F.pmod(F.xxhash64("doc_id", "start", "total"), F.lit(groups)).alias("group")))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_tokens", "doc_id", "start"], ascending=[False, True, True])
        chosen, length, used = best_fit(rows["n_tokens"].tolist(), lengths, cost)
        chosen = np.array(chosen, np.int64)
        return rows.assign(sequence_id=(rows["group"].to_numpy() << 32) + chosen, sequence_length=np.array(length)[chosen],
                           sequence_tokens=np.array(used)[chosen]).drop(columns="group")

    return pieces.groupBy("group").applyInPandas(
        fill, "doc_id long, start long, n_tokens long, sequence_id long, sequence_length long, sequence_tokens long")
