"""A language model over word triples that spells the rare words, trained and applied at any corpus size.

A text is its words, then an end mark.  A word's probability mixes its share
among the successors of the two words before it with its share among those of
the last one, then with its probability anywhere, and that one mixes its share
among training tokens with the probability of its spelling, by Witten-Bell
smoothing.  Triples and spelling follow tries, of words and of bytes within
words: a level for each context length, with Elias-Fano coded contexts and
pointers and quantised smoothed probabilities.

Neither word counts nor n-grams fit one machine when the corpus is large, so the
model lies in shards.  Texts are encoded in chunks; a chunk asks the shards only
for the words, pairs and n-grams that it holds, each once, and the answers come
back in the order asked.  Spelling is learnt from each distinct training word of
the whole corpus once, however texts are cut into chunks.  A pair's shard is chosen by both words, so the many
successors of a frequent word are spread out; what follows a pair lies in its
shard, and is sent as pointers from the pair and a short key of the successor.

Null and empty texts are a lone end mark.  Without training documents all
counts are zero and every byte is equally likely.
"""

from __future__ import annotations

from itertools import chain
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from incidentlake.llm.arrays import slices
from incidentlake.llm.elias_fano import Level
from incidentlake.session import scratch_path

#: Longest context in bytes, and bytes of text in a chunk.
CONTEXT = 5
CHUNK_BYTES = 8 << 20
#: Bytes of distinct words whose spelling is counted at a time: about as many as a chunk holds, since each takes some 60 bytes of memory.
LEARNT_BYTES = 3 << 20
#: At most about so many tokens' questions go to one shard of a level.
SHARD_TOKENS = 2_000_000
#: How many tokens after a word the probabilities without context count for.
PRIOR_TOKENS = 500
#: The same for two words, and the shorter context.
PRIOR_AFTER_PAIR = 10
_BEGIN, _END = 10, 32
#: Levels of questions: words, n-grams with 0 to ``CONTEXT`` bytes of context, word pairs, word triples.
_WORDS, _PAIRS, _TRIPLES = 0, CONTEXT + 2, CONTEXT + 3
#: A triple's key: this many bytes of its pair's key, then bits of the successor's.
_KEY_BYTES, _SUCCESSOR_BITS = 5, 24
#: Bytes of a word's key; more than of a pair's, as words must be counted exactly.
_WORD_KEY_BYTES = 6


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte and compressed, after their size in bytes."""
    data = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unsqueeze(packed: bytes, kind: type = np.uint32) -> np.ndarray:
    """The numbers of type ``kind`` that ``squeeze`` packed."""
    data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]


def unpacked(words: bytes) -> bytes:
    return unsqueeze(words, np.uint8).tobytes()


def numbered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, bytes]:
    """(tokens, sizes, words): texts as numbers of distinct words, 0 after each text; tokens a text; the words by number, a line each."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0)  # space at either end of a text leaves an empty word
    before = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))
    lengths = np.diff(before[split.offsets.to_numpy() - split.offsets[0].as_py()])
    words = words.filter(real).dictionary_encode()
    tokens = np.zeros(len(words) + len(texts), np.uint32)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(texts)), lengths)] = words.indices.to_numpy() + 1
    return tokens, lengths + 1, b"\n".join([b"", *words.dictionary.cast(pa.binary()).to_pylist()])


def encode(batches):
    """One row per chunk: its documents' ids and sizes, tokens as numbers of distinct words, the words, and their training counts."""
    number = 0
    for batch in batches:
        for part in slices(batch, "text", CHUNK_BYTES):
            tokens, sizes, words = numbered(part.column("text"))
            training = part.column("training").to_numpy(zero_copy_only=False).astype(bool)
            counts = np.bincount(tokens[np.repeat(training, sizes)], minlength=words.count(b"\n") + 1).astype(np.uint32)
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([(TaskContext.get().partitionId() << 32) + number], pa.int64()),
                "documents": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "training": pa.array([training.tolist()], pa.list_(pa.bool_())),
                "sizes": pa.array([sizes.tolist()], pa.list_(pa.int32())),
                "tokens": pa.array([squeeze(tokens)], pa.binary()),
                "words": pa.array([squeeze(np.frombuffer(words, np.uint8))], pa.binary()),
                "counts": pa.array([counts.tobytes()], pa.binary())})
            number += 1


def _rows(batches):
    """Rows one by one, so that only one chunk is unpacked at a time."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def spellings(words: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(n-grams, place, word): distinct n-grams of the longest context, which one each byte has, and its word.

    They are sorted from their last byte backwards, so those with the same shorter context lie together.
    """
    data = np.frombuffer(words + b"\n", np.uint8)
    gap = np.flatnonzero(data == _BEGIN)
    lengths = np.diff(gap, prepend=-1)
    starts = np.cumsum(lengths + CONTEXT) - lengths
    padded = np.full(int(lengths.sum()) + CONTEXT * len(gap), _BEGIN, np.uint64)
    word = np.repeat(np.arange(len(gap)), lengths)
    at = np.arange(len(data)) + (word + 1) * CONTEXT
    padded[at] = np.where(data == _BEGIN, _END, data)
    assert starts[0] == CONTEXT
    keys = padded << np.uint64(56)
    for back in range(1, CONTEXT + 1):
        keys[back:] |= padded[:-back] << np.uint64(8 * (7 - back))
    keys = keys[at]
    del padded, at
    grams, place = np.unique(keys, return_inverse=True)
    return grams.byteswap(), place, word


def _shard_of(level: int, keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key, as short numbers, which sort in linear time; n-grams, which are fewer, have a quarter of the shards."""
    if level not in (_WORDS, _PAIRS):
        keys, shards = ((keys >> np.uint64(8)) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20), -(-shards // 4)
    return (keys % np.uint64(shards)).astype(np.uint16 if shards <= 1 << 16 else np.uint32)


def questions(words: bytes, grams: np.ndarray, shards: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """For words and then for each context length: keys, the order that sorts them by shard, and the key of each longest n-gram (``grams``).

    An n-gram's shard is chosen by its context, so all successors lie together.
    """
    keys = np.fromiter(map(xxh3_64_intdigest, words.split(b"\n")), np.uint64)
    ascending = np.argsort(keys)
    asked = [(keys, ascending[np.argsort(_shard_of(_WORDS, keys[ascending], shards), kind="stable")], None)]
    for context in range(CONTEXT + 1):
        level = grams & np.uint64((1 << 8 * (context + 1)) - 1)
        first = np.append(True, level[1:] != level[:-1])[:len(level)]
        level = level[first]
        asked.append((level, np.argsort(_shard_of(context + 1, level, shards), kind="stable"), np.cumsum(first) - 1))
    return asked


def word_pairs(words: np.ndarray, tokens: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(keys, order, place, previous): distinct pairs of neighbours, the order that sorts them by shard, each token's pair and the word before it.

    ``words`` holds the key of each distinct word; number 0 is the end mark, which also comes before a text.
    """
    previous = np.concatenate((np.zeros(1, tokens.dtype), tokens[:-1]))
    keys, place = np.unique(words[previous] * np.uint64(0x9E3779B97F4A7C15) ^ words[tokens], return_inverse=True)
    return keys, np.argsort(_shard_of(_PAIRS, keys, shards), kind="stable"), place, previous


def word_triples(words: np.ndarray, tokens: np.ndarray, order: np.ndarray, place: np.ndarray, previous: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(triples, place, inside): distinct triples, the triple of each token that is not the first of its text, and where those tokens are.

    A triple is the rank of its first two words among the pairs sorted by
    shard (``order``), then the successor's key.  An end mark comes before a text.
    """
    rank = np.empty(len(order), np.uint64)
    rank[order] = np.arange(len(order), dtype=np.uint64)
    inside = np.flatnonzero(previous)
    successor = words[tokens[inside]] >> np.uint64(64 - _SUCCESSOR_BITS)
    triples, of_token = np.unique(rank[place[inside - 1]] << np.uint64(_SUCCESSOR_BITS) | successor, return_inverse=True)
    return triples, of_token, inside


def pack_keys(keys: np.ndarray, size: int = _KEY_BYTES) -> bytes:
    """The steps between the highest ``size`` bytes of ascending keys, compressed; enough to tell apart the keys of one shard."""
    return squeeze(np.diff(keys >> np.uint64(64 - 8 * size), prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unsqueeze(packed, np.uint64), dtype=np.uint64)


def _trained(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys seen in training, ascending, and how often."""
    counts = np.concatenate(counts)
    seen = counts > 0
    known, place = np.unique(np.concatenate(keys)[seen], return_inverse=True)
    return known, np.bincount(place, counts[seen], len(known)).astype(np.int64)


def _counted(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[int, list[np.ndarray]]:
    """How many distinct keys were seen in training, and how often each key was, in the order asked."""
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.uint32)
    return np.count_nonzero(total), np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])


def answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Build one shard of one level from the counts of all chunks, and answer each chunk's keys in their order.

    The shard of word pairs answers for triples too.
    """
    kind = rows["level"].iloc[0]
    if kind == _PAIRS:
        return _answer_pairs(rows)
    known = 0
    if kind == _WORDS:
        known, counts = _counted([unpack_keys(k) for k in rows["keys"]], [unsqueeze(c) for c in rows["counts"]])
        answers = [squeeze(n) for n in counts]
    else:
        keys = [unsqueeze(k, np.uint64) for k in rows["keys"]]
        level, asking = Level(*_trained(keys, [unsqueeze(c) for c in rows["counts"]])), rows["chunk"] >= 0
        answers = [squeeze(np.concatenate(level.ask(k))) for k, own in zip(keys, asking) if own]
        rows = rows[asking]
    return pd.DataFrame({"chunk": rows["chunk"], "level": rows["level"], "shard": rows["shard"], "answer": answers,
                         "kinds": [known * (k == 0) for k in range(len(rows))]})


def _answer_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Counts of word pairs, and quantised shares of what follows them."""
    pairs = [unpack_keys(k) for k in rows["keys"]]
    _, counts = _counted(pairs, [unsqueeze(c) for c in rows["counts"]])
    triples, held = [], []
    for keys, packed in zip(pairs, rows["successors"]):
        numbers = unsqueeze(packed)
        pointers, successors, trained = np.split(numbers, [len(keys), (len(keys) + len(numbers)) // 2])
        triples.append(np.repeat(keys, pointers) << np.uint64(_SUCCESSOR_BITS) | successors)
        held.append(trained)
    level = Level(*_trained(triples, held), _SUCCESSOR_BITS, PRIOR_AFTER_PAIR)
    shares = [level.ask(t)[0].astype(np.uint32) for t in triples]
    return pd.concat([pd.DataFrame({"chunk": rows["chunk"], "level": kind, "shard": rows["shard"], "answer": [squeeze(a) for a in answers], "kinds": 0})
                      for kind, answers in ((_PAIRS, counts), (_TRIPLES, shares))])


def training_words(batches):
    """The distinct training words of each chunk; the end mark is an empty one."""
    for row in _rows(batches):
        counts, words = np.frombuffer(row["counts"], np.uint32), unpacked(row["words"]).split(b"\n")
        yield pa.RecordBatch.from_pydict({"word": pa.array([words[k] for k in np.flatnonzero(counts).tolist()], pa.binary())})


def learn_spelling(shards: int):
    """Rows as ``ask`` gives them, with chunk -1, which gets no answer: how many of the given words hold each n-gram, at each place once."""

    def run(batches):
        held, size = [], 0
        for batch in chain(batches, [None]):
            if held and (batch is None or size > LEARNT_BYTES):
                words = b"\n".join(held)
                grams, place, _ = spellings(words)
                seen = np.bincount(place, minlength=len(grams))
                for level, (keys, order, of_gram) in enumerate(questions(words, grams, shards)):
                    if level != _WORDS:
                        yield _by_shard(-1, level, keys[order], np.bincount(of_gram, seen, len(keys)).astype(np.uint32)[order], shards)
                held, size = [], 0
            if batch is not None:
                held += batch.column(0).to_pylist()
                size += batch.nbytes

    return run


def _by_shard(chunk: int, level: int, keys: np.ndarray, held: np.ndarray, shards: int) -> pa.RecordBatch:
    cuts = np.searchsorted(_shard_of(level, keys, shards), np.arange(shards + 1))
    pack = (lambda k: pack_keys(k, _WORD_KEY_BYTES)) if level == _WORDS else squeeze
    return _questions_batch([(chunk, level, s, pack(keys[a:b]), squeeze(held[a:b]), None) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a])


def ask(shards: int):
    """Rows (chunk, level, shard, keys, counts, successors) of every chunk; n-grams within words are asked for without counts.

    ``successors`` holds, for word pairs alone, how many triples begin with each
    pair, their successors and their counts.
    """

    def run(batches):
        for row in _rows(batches):
            chunk, words, counts = row["chunk"], unpacked(row["words"]), np.frombuffer(row["counts"], np.uint32)
            grams, _, _ = spellings(words)
            asked = questions(words, grams, shards)
            for level, (keys, order, _) in enumerate(asked):
                yield _by_shard(chunk, level, keys[order], counts[order] if level == _WORDS else np.zeros(len(keys), np.uint32), shards)
            tokens, training = unsqueeze(row["tokens"]), np.repeat(row["training"], row["sizes"])
            pairs, order, of_token, previous = word_pairs(asked[_WORDS][0], tokens, shards)
            triples, of_triple, inside = word_triples(asked[_WORDS][0], tokens, order, of_token, previous)
            held = np.bincount(of_token[training], minlength=len(pairs)).astype(np.uint32)[order]
            after = np.bincount(of_triple[training[inside]], minlength=len(triples)).astype(np.uint32)
            first = (triples >> np.uint64(_SUCCESSOR_BITS)).astype(np.int64)
            pointers = np.bincount(first, minlength=len(pairs)).astype(np.uint32)
            successors = (triples & np.uint64((1 << _SUCCESSOR_BITS) - 1)).astype(np.uint32)
            pairs = pairs[order]
            cuts = np.searchsorted(_shard_of(_PAIRS, pairs, shards), np.arange(shards + 1))
            ends = np.searchsorted(first, cuts)
            yield _questions_batch([(chunk, _PAIRS, s, pack_keys(pairs[a:b]), squeeze(held[a:b]), squeeze(np.concatenate((pointers[a:b], successors[c:d], after[c:d]))))
                                    for s, (a, b, c, d) in enumerate(zip(cuts[:-1], cuts[1:], ends[:-1], ends[1:])) if b > a])

    return run


def _questions_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["chunk", "level", "shard", "keys", "counts", "successors"])


def token_scores(words: bytes, tokens: np.ndarray, answers: list[tuple[int, int, bytes]], shards: int, kinds: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Training count of each distinct word of a chunk, and log10 probability of each token; ``total`` counts training tokens."""
    by_level: dict[int, list[bytes]] = {}
    for level, _, blob in sorted(answers, key=lambda a: a[:2]):
        by_level.setdefault(level, []).append(blob)
    grams, place, word = spellings(words)
    asked = questions(words, grams, shards)
    chance = np.full(len(grams), 1 / 256)
    for level, (keys, order, of_gram) in enumerate(asked):
        if level == _WORDS:
            counts = np.zeros(len(keys), np.int64)
            counts[order] = np.concatenate([unsqueeze(b) for b in by_level[level]])
            continue
        parts = [unsqueeze(b, np.uint16).reshape(2, -1) for b in by_level[level]]
        share, rest = np.zeros((2, len(keys)))
        codes = np.concatenate(parts, axis=1)
        share[order] = np.where(codes[0] == Level.ABSENT, 0, 2.0 ** (codes[0] / -1024))
        rest[order] = 2.0 ** (codes[1] / -1024)
        chance = share[of_gram] + rest[of_gram] * chance
    spelled = np.bincount(word, np.log10(chance)[place], len(counts))
    kinds = max(kinds, 1)
    anywhere = _mixed(counts, kinds, spelled) - np.log10(total + kinds)
    pairs, order, place, previous = word_pairs(asked[_WORDS][0], tokens, shards)
    together = np.zeros(len(pairs), np.int64)
    together[order] = np.concatenate([unsqueeze(b) for b in by_level[_PAIRS]])
    logs = _mixed(together[place], PRIOR_TOKENS, anywhere[tokens]) - np.log10(counts + PRIOR_TOKENS)[previous]
    _, of_triple, inside = word_triples(asked[_WORDS][0], tokens, order, place, previous)
    codes = np.concatenate([unsqueeze(b) for b in by_level[_TRIPLES]])
    shares = np.where(codes == Level.ABSENT, 0, 2.0 ** (codes / -1024))[of_triple]
    logs[inside] = _mixed(shares, PRIOR_AFTER_PAIR / (together[place[inside - 1]] + PRIOR_AFTER_PAIR), logs[inside])
    return counts, logs


def _mixed(counts: np.ndarray, weight: float | np.ndarray, logs: np.ndarray) -> np.ndarray:
    """log10(counts + weight * 10 ** logs), also where the power is too small for a float."""
    return np.where(counts > 0, np.log10(np.where(counts > 0, counts, 1) + weight * 10.0 ** logs), np.log10(weight) + logs)


def score_texts(documents: DataFrame) -> DataFrame:
    """Score (doc_id, text, training) by a model of the rows whose ``training`` is true.

    Returns doc_id, training, n_tokens, n_known, train_tokens, base_score and
    score.  ``base_score`` is the log10 probability under word counts alone,
    with 0.1 added to each; ``score`` is the model's.
    """
    spark = documents.sparkSession
    run = uuid4().hex
    chunk_path, answer_path = (scratch_path(spark, f"{name}-{run}") for name in ("encoded-texts", "model-answers"))
    (documents.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"))
     .mapInArrow(encode, "chunk long, documents array<long>, training array<boolean>, sizes array<int>, tokens binary, words binary, counts binary")
     .write.option("compression", "zstd").parquet(chunk_path))
    chunks = spark.read.parquet(chunk_path)
    sizes = chunks.select(F.explode(F.arrays_zip("training", "sizes")).alias("d")).agg(
        F.sum("d.sizes"), F.sum(F.when(F.col("d.training"), F.col("d.sizes")))).first()
    every, tokens = (n or 0 for n in sizes)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-every // SHARD_TOKENS))
    shape = "chunk long, level int, shard int, keys binary, counts binary, successors binary"
    spelled = chunks.select("words", "counts").mapInArrow(training_words, "word binary").distinct().mapInArrow(learn_spelling(shards), shape)
    asked = chunks.drop("documents").mapInArrow(ask(shards), shape).unionByName(spelled)
    (asked.groupBy("level", "shard").applyInPandas(answer, "chunk long, level int, shard int, answer binary, kinds long")
     .write.option("compression", "zstd").parquet(answer_path))
    answers = spark.read.parquet(answer_path)
    kinds = answers.agg(F.sum("kinds")).first()[0] or 0

    def score(batches):
        for row in _rows(batches):
            index, sizes = unsqueeze(row["tokens"]), np.array(row["sizes"])
            counts, logs = token_scores(unpacked(row["words"]), index, [(a["level"], a["shard"], a["answer"]) for a in row["answers"]], shards, kinds, tokens)
            starts = np.cumsum(sizes) - sizes
            base = np.log10((counts + 0.1) / (tokens + 0.1 * (kinds + 1)))
            yield pa.RecordBatch.from_arrays([
                pa.array(row["documents"], pa.int64()), pa.array(row["training"], pa.bool_()), pa.array(sizes, pa.int64()),
                pa.array(np.add.reduceat((counts > 0)[index].astype(np.int64), starts)), pa.array(np.full(len(sizes), tokens, np.int64)),
                pa.array(np.add.reduceat(base[index], starts)), pa.array(np.add.reduceat(logs, starts))],
                ["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    gathered = answers.groupBy("chunk").agg(F.collect_list(F.struct("level", "shard", "answer")).alias("answers"))
    return chunks.drop("counts").join(gathered, "chunk").mapInArrow(
        score, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
