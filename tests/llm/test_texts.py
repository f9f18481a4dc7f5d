"""Text operators against brute-force versions, library answers and held-out labels.

All texts, names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from incidentlake.llm.decontamination import contamination, covered_words
from incidentlake.llm.elias_fano import EliasFano, Level
from incidentlake.llm.fingerprints import fingerprint, likeness, passages
from incidentlake.llm.following import with_next_text
from incidentlake.llm.language_id import identify_languages, learn_languages
from incidentlake.llm.language_model import pack_keys, score_texts, unpack_keys
from incidentlake.llm.near_copies import anchors, fingerprints, keep_one_copy, links, meetings, near_copies
from incidentlake.llm.packing import best_fit, pack
from incidentlake.llm.personal_data import KINDS, find_personal_data, redact
from incidentlake.llm.quality import fit_quality, score_quality
from incidentlake.llm.token_counts import TokenCounter
from incidentlake.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = ["", None, "a", " \n\t", "Straße ΣΑΣ é 𝄞 don't 12,5!!", "x" * 30_000, "same line.\n" * 400, "same line.\n" * 400, "a <|endoftext|> b\x1c!\x1f!"]


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in zip(ids, texts)], SCHEMA)


def words(seed: int, count: int, of: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(of, k=rng.randint(2, 6))) for _ in range(count))


def test_token_counts_equal_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "aaaaaaa " * 50, "=" * 999, words(3, 2_000), "naïve café ’s 's 've İstanbul ́e é"]
    expected = [len(e.ids) for e in tokenizers.Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert TokenCounter(path).count(texts) == expected


def test_fingerprints_recover_shared_passages():
    texts = [". ".join(words(k, 6) for k in range(a, a + 40)) for a in (0, 10, 500)] + ["", ""]
    sets = [passages(t) for t in texts]
    for a in range(len(sets)):
        for b in range(len(sets)):
            union = sets[a] | sets[b]
            exact = len(sets[a] & sets[b]) / len(union) if union else 1.0
            assert likeness([sets[a]], [sets[b]])[0] == pytest.approx(exact)
    prints = fingerprint(sets)
    assert prints[3] == prints[4] and len(set(prints)) == 4 and len(set(map(len, prints))) == 1


def test_next_text_follows_ids(spark):
    rng = random.Random(5)
    ids = rng.sample(range(-10 ** 15, 10 ** 15), 300)
    rows = with_next_text(documents(spark, [f"t{i}" for i in ids], ids)).collect()
    order = sorted(ids)
    after = dict(zip(order, order[1:] + order[:1]))
    assert sorted((r["doc_id"], r["text"], r["next_text"]) for r in rows) == sorted((i, f"t{i}", f"t{after[i]}") for i in ids)
    assert [tuple(r) for r in with_next_text(documents(spark, ["one"])).collect()] == [(0, "one", "one")]
    assert with_next_text(documents(spark, ["b", "a", None], [None, 1, 1])).count() == 3
    assert with_next_text(documents(spark, [])).count() == 0


def test_personal_data_equals_plain_patterns_and_adds_others(spark):
    texts = ["call (555) 123-4567 or a_b@c.d_e@f.gh, 1.2.3.4.5.6.7.8, 999.1.1.1 é 𝄞 +49 (30) 1234-5678-", "x@y.z@w.v 4111 1111 1111 1111 4111-1111-1111-1112",
             "1.2.3.41.2.3.4", "+1 ((((", "+1" * 500, "@" * 500, "mail joe(at)example.org", *ODD]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = [int(c) for c in text if c.isdigit()]
        luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in text.split(".")), "card": 16 <= len(digits) <= 19 and luhn,
                "phone": 8 <= len(digits) <= 15}[kind]

    found = find_personal_data(documents(spark, texts)).cache()
    for row in found.collect():
        expected = [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(plain[k], row["text"] or "") if valid(k, m.group())]
        assert [(s["kind"], s["start"], s["end"]) for s in row["plain"]] == expected
        assert all((row["text"])[s["start"]:s["end"]] == s["text"] for s in row["spans"])
    clean = {r["doc_id"]: r["text"] for r in redact(found).collect()}
    assert clean[0].startswith("call [PHONE] or [EMAIL][EMAIL], [IP].[IP], 999.1.1.1 é 𝄞 [PHONE]-") and clean[6] == "mail [EMAIL]" and clean[8] is None


def test_wide_forms_are_found_in_unseen_sentences(spark):
    """The sentences and everything in them are made up for the test."""
    personal = ["Ring my mobile: (212) 555-0188, any day", "fax or phone 030 5550 1234", "her cell is 415.555.0199", "our telephone: 0555 123 456", "you may call at 646-555-0123",
                "mail me: lena77(at)example.org", "bids go to tom.k [at] example [dot] net", "ask sue_5@example (dot) com today", "contact office{at}shop-12.de",
                "the server 2001:db8:1:2:3:4:5:6 is down", "client fe80::12:3a45:b6:c789 left", "the visa 4111.1111.1111.1111 expired", "paid with card 3782 822463 10005"]
    other = ["order 212-555-0188 was sent", "isbn 978-12-345-6789", "a total of 415 555 0199 votes", "we met (at) noon. then left", "sold 300 @ 2.50 each", "at 10:20:30:40 it ended",
             "serial 4111.1111.1111.1112", "between 10 - 20 - 30", "on 2021-04-05 10-20-30"]
    found = {r["doc_id"]: len(r["spans"]) for r in find_personal_data(documents(spark, [*personal, *other])).collect()}
    assert sum(found[i] > 0 for i in range(len(personal))) >= 0.9 * len(personal), found
    assert sum(found[i + len(personal)] > 0 for i in range(len(other))) <= 0.1 * len(other), found


def labelled(spark, good, bad):
    texts = [good(k) for k in range(150)] + [bad(k) for k in range(150)]
    return documents(spark, texts), spark.createDataFrame([(k, int(k < 150)) for k in range(0, 300, 2)], "doc_id long, label int")


def test_classifiers_tell_unseen_documents_apart(spark):
    calm, loud = (lambda k: words(k, 60) + "."), (lambda k: words(k, 60).upper().replace(" ", "!! "))
    docs, labels = labelled(spark, calm, loud)
    rows = score_quality(docs, fit_quality(docs, labels.withColumnRenamed("label", "quality"), prior=0.5)).collect()
    assert min(r["score"] for r in rows if r["doc_id"] < 150) > max(r["score"] for r in rows if r["doc_id"] >= 150)
    rude = lambda k: words(k, 30) + " you grumblefink " + words(k + 999, 30)
    docs, labels = labelled(spark, rude, lambda k: words(k + 5_000, 60))
    model = fit_toxicity(docs, labels.withColumnRenamed("label", "toxic"))
    unseen = [r for r in score_toxicity(docs, model).collect() if r["doc_id"] % 2]
    assert all((r["score"] >= 0.5) == (r["doc_id"] < 150) for r in unseen)
    odd = documents(spark, ODD)
    assert all(0 <= r["score"] <= 1 for r in score_toxicity(odd, model).collect())
    none = labels.where("doc_id < 0")
    assert all(r["score"] < 1e-9 for r in score_toxicity(odd, fit_toxicity(odd, none.withColumnRenamed("label", "toxic"))).collect())
    assert score_quality(odd, fit_quality(odd, none.withColumnRenamed("label", "quality"))).count() == len(ODD)


def test_quality_learns_where_every_document_has_a_label(spark):
    docs, _ = labelled(spark, lambda k: words(k, 60) + ".", lambda k: words(k, 60).upper().replace(" ", "!! "))
    labels = docs.selectExpr("doc_id", "int(doc_id < 150) as quality")
    rows = score_quality(docs, fit_quality(docs, labels)).collect()
    assert min(r["score"] for r in rows if r["doc_id"] < 150) > max(r["score"] for r in rows if r["doc_id"] >= 150)


def test_toxicity_learns_from_few_labels(spark):
    texts = [words(k, 12) + " you grumblefink" * (k % 5 == 0) for k in range(40)]
    docs = documents(spark, texts)
    model = fit_toxicity(docs, docs.where("doc_id < 20").selectExpr("doc_id", "int(doc_id % 5 = 0) as toxic"))
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert min(scores[k] for k in range(20, 40, 5)) > max(s for k, s in scores.items() if k % 5)


def test_languages(spark):
    rows = [(k, words(k, 40, of), name, None, 0) for k in range(40) for of, name in [("aeioukl", "xx") if k % 2 else ("strmnzü", "yy")]]
    profiles = learn_languages(spark.createDataFrame(rows, SCHEMA))
    tests = documents(spark, [words(90, 30, "aeioukl"), words(91, 30, "strmnzü"), "12 !", None])
    assert [r["lang_pred"] for r in identify_languages(tests, profiles).orderBy("doc_id").collect()] == ["xx", "yy", "und", "und"]
    assert identify_languages(tests, learn_languages(tests)).where("lang_pred = 'und' and score = 0").count() == 4


def test_elias_fano_and_trie_level():
    rng = np.random.default_rng(2)
    for count, top in ((0, 9), (1, 5), (900, 5_000), (900, 2 ** 63)):
        values = np.unique(rng.integers(0, top, count).astype(np.uint64))
        coded = EliasFano(values)
        assert (coded[np.arange(len(values))] == values).all()
        asked = np.concatenate((values, rng.integers(0, top, 300).astype(np.uint64)))
        place = {v: k for k, v in enumerate(values.tolist())}
        assert coded.find(asked).tolist() == [place.get(v, -1) for v in asked.tolist()]
    share, rest = Level(np.array([0x6161, 0x6162, 0x6261], np.uint64), np.array([3, 1, 2])).ask(np.array([0x6161, 0x6163, 0x6361], np.uint64))
    assert share[1] == share[2] == Level.ABSENT and rest[2] == 0
    assert 2.0 ** (share[0] / -1024) == pytest.approx(3 / 6, rel=1e-3) and 2.0 ** (rest[0] / -1024) == pytest.approx(2 / 6, rel=1e-3)


def test_language_model_counts_and_orders_texts(spark):
    texts = [words(k % 7, 50) for k in range(40)] + ODD
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id % 4 > 0 as training")
    rows = {r["doc_id"]: r for r in score_texts(docs).collect()}
    tokens = {k: (t or "").encode().lower().split() + [b""] for k, t in enumerate(texts)}
    counts: dict[bytes, int] = {}
    for k, own in tokens.items():
        for w in own if k % 4 else []:
            counts[w] = counts.get(w, 0) + 1
    total, kinds = sum(counts.values()), len(counts)
    for k, own in tokens.items():
        assert (rows[k]["n_tokens"], rows[k]["n_known"], rows[k]["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert rows[k]["base_score"] == pytest.approx(sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (kinds + 1))) for w in own))
        assert rows[k]["score"] < 0
    assert score_texts(docs.selectExpr("doc_id", "text", "false as training")).where("n_known = 0 and score < 0").count() == len(texts)


def test_language_model_learns_which_words_follow(spark):
    rng = random.Random(9)
    verse = words(12, 80).split()
    texts = [" ".join(verse[k:] + verse[:k]) for k in range(0, 80, 2)] + [" ".join(verse), " ".join(rng.sample(verse, len(verse)))]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id < 40 as training")
    rows = {r["doc_id"]: r for r in score_texts(docs).collect()}
    assert rows[40]["score"] > rows[40]["base_score"] and rows[40]["score"] > rows[41]["score"] + 1
    keys = np.sort(np.random.default_rng(1).integers(0, 2 ** 63, 500).astype(np.uint64))
    assert (unpack_keys(pack_keys(keys)) == keys >> np.uint64(24)).all() and len(unpack_keys(pack_keys(keys[:0]))) == 0


def test_language_model_looks_back_two_words(spark):
    texts = ["red mill wheat", "old mill stone"] * 20 + ["red mill wheat", "red mill stone"]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id < 40 as training")
    scores = {r["doc_id"]: r["score"] for r in score_texts(docs).collect()}
    assert scores[40] > scores[41] + 0.7


def test_language_model_numbers_words_as_they_are_split():
    from incidentlake.llm.language_model import numbered

    texts = [" The  cat\tthe\x0bCAT ", None, "", " \n ", "\u00c9t\u00e9\u00a0x \x1f the", "a"]
    tokens, sizes, words = numbered(pa.array(["left out", *texts])[1:])
    split = [(t or "").encode().lower().split() + [b""] for t in texts]
    assert sizes.tolist() == [len(t) for t in split]
    assert [words.split(b"\n")[k] for k in tokens] == [w for t in split for w in t]
    assert len(set(words.split(b"\n"))) == tokens.max() + 1


def test_language_model_questions_are_small(spark):
    from incidentlake.llm import language_model

    draw = random.Random(3)
    words = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(3, 9))) for _ in range(20_000)]  # made up for the test
    docs = spark.createDataFrame([(1, " ".join(words), True)], "doc_id long, text string, training boolean").coalesce(1)
    chunks = docs.mapInArrow(language_model.encode, "chunk long, documents array<long>, training array<boolean>, sizes array<int>, tokens binary, words binary, counts binary")
    asked = chunks.drop("documents").mapInArrow(language_model.ask(4), "chunk long, level int, shard int, keys binary, counts binary, successors binary")
    size = asked.where(F.col("level") <= language_model.CONTEXT + 1).agg(F.sum(F.length("keys") + F.length("counts"))).first()[0]
    assert size < 15 * len(words)


def test_language_model_has_more_shards_for_more_tokens(spark, monkeypatch):
    from incidentlake.llm import language_model

    docs = documents(spark, [words(k % 7, 50) for k in range(40)]).selectExpr("doc_id", "text", "doc_id % 4 > 0 as training")
    used, ask = [], language_model.ask
    monkeypatch.setattr(language_model, "ask", lambda shards: used.append(shards) or ask(shards))
    few = {r["doc_id"]: r["score"] for r in score_texts(docs).collect()}
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 100)
    many = {r["doc_id"]: r["score"] for r in score_texts(docs).collect()}
    assert used == [int(spark.conf.get("spark.sql.shuffle.partitions")), 21] and many == pytest.approx(few)


def test_language_model_scores_do_not_depend_on_partitions(spark):
    docs = documents(spark, [words(k % 7, 50) for k in range(40)] + ["zebra quilt"]).selectExpr("doc_id", "text", "doc_id < 40 as training")
    one, many = ({r["doc_id"]: r["score"] for r in score_texts(docs.repartition(n)).collect()} for n in (1, 9))
    assert one == pytest.approx(many)


def test_anchors_meet_within_the_threshold():
    rng = np.random.default_rng(4)
    for bits in range(3):
        prints = rng.integers(0, 2 ** 63, 40).astype(np.uint64)
        others = prints.copy()
        for row in range(len(others)):
            for bit in rng.choice(64, bits, replace=False):
                others[row] ^= np.uint64(1) << np.uint64(bit)
        index, anchor, home = anchors(prints, 2)
        homes = dict(zip(index[home].tolist(), anchor[home].tolist()))
        index, anchor, _ = anchors(others, 2)
        visited = set(zip(index.tolist(), anchor.tolist()))
        assert len(homes) == len(prints) and all(pair in visited for pair in homes.items())


def test_links_equal_brute_force_with_few_copies(spark):
    rng = np.random.default_rng(8)
    prints = {0, -1}
    for value in rng.integers(-2 ** 63, 2 ** 63 - 1, 60).tolist():
        for bits in (0, 1, 2, 2, 3, 4):  # also in the last three bits, which take no part in the code
            flips = sum(1 << int(b) for b in rng.choice([*range(0, 64, 3), 61, 62, 63], bits, replace=False))
            prints.add(int(np.array((value % 2 ** 64) ^ (flips % 2 ** 64), np.uint64).view(np.int64)))
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for most in range(3):
        found = {(r.a, r.b) for r in links(table, most).collect()}
        assert found == {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2 ** 64).bit_count() <= most}
    assert meetings(table).count() < 30 * len(prints)


def test_near_copies_equal_brute_force(spark):
    base = words(1, 400).split()
    texts = list(ODD)
    for k in range(60):
        copy = list(base)
        copy[(k * 7) % 400] = f"edit{k}"
        texts.append(" ".join(copy))
    texts += [words(k, 100) for k in range(50, 70)]
    prints = [int(p) for p in fingerprints(pa.array(texts, pa.string()))]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_copies(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))
    assert sorted(r["doc_id"] for r in keep_one_copy(documents(spark, texts)).collect()) == sorted(set(group))
    twice = documents(spark, ["only text here now", "only text here now", "another text stands here"], [5, 5, None])
    assert keep_one_copy(twice).count() == 2 and keep_one_copy(documents(spark, [])).count() == 0


def test_near_copies_link_through_missing_and_shared_ids(spark):
    base = words(1, 400).split()
    texts = [" ".join([*base[:k], f"edit{k}", *base[k + 1:]]) for k in range(300)]
    prints = [int(p) for p in fingerprints(pa.array(texts))]
    near = lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2
    a, b, c = next((a, b, c) for b in range(300) for a in range(300) if near(a, b) for c in range(a) if near(b, c) and not near(a, c))
    rows = near_copies(documents(spark, [texts[a], texts[b], texts[c]], [1, None, 2])).collect()
    assert [r["component_id"] for r in rows] == [1, 1, 1]
    shared = documents(spark, [texts[a], texts[b], words(77, 100)], [1, 5, 5])
    assert sorted(r["text"] for r in keep_one_copy(shared).collect()) == sorted([texts[a], words(77, 100)])


def test_contamination_equals_brute_force(spark):
    item = words(8, 14, "lmnop")
    texts = [f"{words(1, 20)} {item.upper()} {words(2, 20)}", " ".join(item.split()[3:12]), words(4, 30), f"so Short-Item ends {item} {item}", *ODD]
    benchmark = spark.createDataFrame([(1, item), (2, "short item"), (3, ""), (4, None), (5, item)], "item_id long, text string")
    rows = contamination(documents(spark, texts), benchmark).withColumn("n_hit", covered_words(F.col("ranges"))).collect()
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    items = {1: split(item), 2: split("short item"), 5: split(item)}
    for row in rows:
        own, hit, held = split(row["text"]), set(), set()
        for name, sought in items.items():
            size = min(10, len(sought))
            windows = {tuple(sought[k:k + size]) for k in range(len(sought) - size + 1)}
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    held.add(name)
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(own), len(hit), sorted(held))


def test_contamination_holds_one_block_of_items_at_a_time(spark, monkeypatch):
    items = [words(k, 12, "lmnop") for k in range(4)]
    texts = [f"{items[0]} and {items[3]}", items[1], items[1], f"{words(7, 30)} {items[2]}", f"{items[2]} {items[1]}", None, "", "plain"]
    docs, benchmark = documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    result = lambda: contamination(docs, benchmark).withColumn("n_hit", covered_words(F.col("ranges"))).drop("ranges")
    whole = sorted(result().collect())
    monkeypatch.setattr("incidentlake.llm.decontamination.BLOCK_CHARS", 60)
    cut = result()
    assert sorted(cut.collect()) == whole and [r["items"] for r in whole] == [[0, 3], [1], [1], [2], [1, 2], [], [], []]
    assert cut._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert cut._jdf.queryExecution().analyzed().toString().count("run(text") == 1


def test_packing_holds_every_token_once(spark):
    rng = random.Random(3)
    sizes = {k: rng.choice((0, 1, 40, 600, 5_000, 9_000)) for k in range(200)}
    rows = pack(spark.createDataFrame([(k, n) for k, n in sizes.items()] + [(900, None)], "doc_id long, n_tokens long")).collect()
    covered: dict[int, list] = {}
    used: dict[int, int] = {}
    for r in rows:
        covered.setdefault(r["doc_id"], []).append((r["start"], r["n_tokens"]))
        used[r["sequence_id"]] = used.get(r["sequence_id"], 0) + r["n_tokens"]
    for k, n in sizes.items():
        end = 0
        for start, length in sorted(covered.get(k, [])):
            assert start == end
            end += length
        assert end == n
    assert all(used[r["sequence_id"]] == r["sequence_tokens"] <= r["sequence_length"] for r in rows)
    chosen, lengths, contents = best_fit([500, 300, 12], (512, 1024))
    assert sum(contents) == 812 and all(c <= n for c, n in zip(contents, lengths)) and len(chosen) == 3
