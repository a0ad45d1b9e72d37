"""Corpus operators on documents, against brute force and exact round trips.

All texts are made up for the tests.
"""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskflow.llm import bpe, decontaminate, katz, language, licenses, near_text, sharding, token_files
from riskflow.llm.pretokens import split_pieces
from riskflow.llm.simple8b import pack, unpack
from riskflow.session import fresh_path

SHAPE = "doc_id long, text string, size string, shard string, n int"  # the last three clash with names used inside


def words(seed, n):
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


BASE = words(1, 60)
TEXTS = [
    " ".join(BASE), " ".join(BASE), " ".join(BASE[:-2] + ["new"]), " ".join(["fresh", *BASE]), " ".join(words(2, 60)),
    None, "", " \t\n", "one two", "ONE\vtwo", "One two three", " ".join(words(3, 30_000)), "12 34 !!", "é ü <|endoftext|> ß  x\r\n",
    "Released under the MIT\nLicense, or CC-BY.", "All rights reserved!",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", "x", 1) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "s", "x", 1), (None, TEXTS[4], "s", "x", 1)]
    return spark.createDataFrame(rows, SHAPE).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates(spark, docs):
    got = near_text.near_duplicates(docs).collect()
    sets = [shingle_set(t) for t in TEXTS]
    root = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    want = [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]
    assert sorted(tuple(r) for r in got if r[0] is not None) == sorted([*want, want[4]])
    assert [r.component_id for r in got if r[0] is None] == [None]
    assert near_text.near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_without_the_original(spark):
    """Copies with different edits link through each other, if at all, as in brute force."""
    r = random.Random(7)
    texts = []
    for _ in range(40):
        w = words(9, 100)
        for _ in range(r.randint(1, 4)):
            w[r.randrange(100)] = f"edit{r.random()}"
        texts.append(" ".join(w))
    sets = [shingle_set(t) for t in texts]
    root = list(range(40))
    for _ in range(40):
        for a in range(40):
            for b in range(40):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {x.doc_id: x.component_id for x in near_text.near_duplicates(df).collect()} == dict(enumerate(root))


@pytest.mark.parametrize("grouped", [False, True])
def test_links_of_texts_with_equal_prefixes(spark, grouped):
    """The second text has the first one's prefix, and only it links with the third, in their group or not."""
    r = random.Random(5)

    def prefix(text):
        own = next(near_text._sets(pa.array([" ".join(text)]), 5))
        return own[: near_text._prefix_size(len(own), 80)].tolist()

    def edited(text, places, same):
        while True:
            out = list(text)
            for place in places:
                out[place] = f"edit{r.random()}"
            if (prefix(out) == prefix(text)) == same:
                return out

    first = next(w for w in (words(seed, 100) for seed in range(100, 10_000))
                 if not {s for k in (20, 50, 80) for s in next(near_text._sets(pa.array([" ".join(w[k - 4 : k + 5])]), 5)).tolist()} & set(prefix(w)))
    second = edited(first, [20], True)
    third = edited(second, [50, 80], grouped)
    rows = list(enumerate(" ".join(t) for t in (first, second, third)))
    sets = [shingle_set(t) for _, t in rows]
    assert [100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) for a, b in ((0, 1), (1, 2), (0, 2))] == [True, True, False]
    got = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.component_id for x in got} == {0}


def test_shards(spark, docs):
    rows = sharding.number_slots(sharding.assign_shards(docs, 3), "doc_id").collect()
    assert len(rows) == len(TEXTS) + 2
    by_text, slots = {}, {}
    for r in rows:
        assert by_text.setdefault(r.text or "", r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(docs.limit(0), 3).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_smallest_capacity(spark, seed):
    r = random.Random(seed)
    sizes = {r.getrandbits(63) - (1 << 62): r.randint(1, 50) for _ in range(60)}
    plan = sharding.plan_shards(spark.createDataFrame(list(sizes.items()), "key long, size long"), 4)
    assert not plan.alone
    totals = [0] * 4
    for key, size in sizes.items():
        totals[sum(key > c for c in plan.cuts)] += size

    def feasible(capacity):
        shards, room = 1, capacity
        for _, size in sorted(sizes.items()):
            if size > room:
                shards, room = shards + 1, capacity
            room -= size
        return shards <= 4

    assert max(totals) == next(c for c in range(max(sizes.values()), 10_000) if feasible(c))


def test_licenses(spark, docs):
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    named = got[14]
    assert (named.n_words, named.n_base, named.first_word, named.last_word) == (8, 2, 3, 6)
    assert named.base_labels == ["cc-by", "mit"] and named.score == 1.0
    assert got[15].labels == ["all-rights-reserved"] and got[15].n_base == 0 and got[15].first_word is None
    assert got[5].n_words == 0 and got[5].labels == [] and got[5].score == 0.0


def test_notices_across_lines(spark):
    """A wrapped notice is found; its words scattered over a long line are none."""
    mit = licenses.NOTICES["mit"][0]
    wrapped = """Some code.
# Permission is hereby granted, free of charge, to any person obtaining a
# copy of this software and associated documentation files (the "Software")"""
    rows = [(1, wrapped), (2, " and then we saw it ".join(mit.split())), (3, "all\n\nrights\nreserved"), (4, None)]
    got = licenses.match_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == [(1, "mit", 1.0), (3, "all-rights-reserved", 1.0)]


def test_related_licenses_are_told_apart(spark):
    """Every notice gets its own label alone, and so do notices as they are usually written."""
    notices = [(label, notice) for label, own in licenses.NOTICES.items() for notice in own]
    notices += [("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
                ("lgpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as"),
                ("cc-by-nc", "Text and figures are licensed under CC BY-NC 4.0."), (None, "Licensed under CC BY 4.0.")]
    rows = [(k, f"We met in spring. {text} And then we went home again.") for k, (_, text) in enumerate(notices)]
    found = {k: set() for k, _ in rows}
    for r in licenses.match_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r.doc_id].add(r.label)
    assert [found[k] for k, _ in rows] == [{label} - {None} for label, _ in notices]
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_notices_equal_a_scan_of_all_windows(spark):
    r = random.Random(3)
    notices = {"one": ["a b c d e f g h"], "two": ["a b c d e f nc h i"], "three": ["k l m"]}
    rows = [(n, " ".join(r.choice("abcdefghiklmxyz") if r.random() < 0.97 else "nc" for _ in range(60)) + " " + r.choice(["a b c x e f g h", "a b c d e f nc h", "m k"])) for n in range(150)]
    want = {}
    for n, text in rows:
        words = text.split()
        for label, (notice,) in notices.items():
            own = notice.split()
            needed = -(-len(own) * 4 // 5)
            slack = len(own) - needed
            for k in range(-len(own), len(words)):
                window = words[max(k, 0) : k + len(own)]
                around = words[max(k - slack, 0) : k + len(own) + slack]
                held = len(set(window) & set(own))
                if held >= needed and window[0] in own and k >= 0 and ("nc" in around) == ("nc" in own):
                    want[n, label] = max(want.get((n, label), 0), held / len(own))
    got = licenses.match_notices(spark.createDataFrame(rows, "doc_id long, text string"), notices, telling=["nc"]).collect()
    assert want and {(x.doc_id, x.label): x.containment for x in got} == want


def test_encoding_equals_the_library(spark, docs, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    got = {r.doc_id: r for r in bpe.encode_and_decode(docs, tokenizer).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[i].n_tokens, got[i].ids) == (len(ids), ",".join(map(str, ids)))
        assert got[i].decoded == (text or "")
    codec, r = bpe.BytePairCodec(tokenizer), random.Random(3)
    for _ in range(3000):
        text = "".join(r.choice("ab 'stll\t\n\r\x1c\x85 _1²Ⅷ٣Ś​😀.!ªß") for _ in range(r.randint(0, 12)))
        assert codec.encode(text) == library.encode(text, add_special_tokens=False).ids
        assert "".join(split_pieces(text)) == text


def test_simple8b_round_trip():
    r = np.random.default_rng(1)
    for n in (0, 1, 2, 59, 60, 61, 5000):
        values = r.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) >> r.integers(0, 64, n, dtype=np.uint64)
        packed, offsets = pack(values)
        assert (unpack(packed) == values).all()
        assert len(offsets) == -(-len(packed) // 1024)


def test_token_files(spark, docs, tokenizer):
    from tokenizers import Tokenizer

    path = fresh_path(spark, "test-ids")
    token_files.write_token_files(docs.filter("doc_id IS NOT NULL"), path, tokenizer)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    library, start = Tokenizer.from_str(tokenizer), 0
    for r, i in zip(got, sorted([*range(len(TEXTS)), 4]), strict=True):
        ids = library.encode(TEXTS[i] or "", add_special_tokens=False).ids + [0]
        assert (r.doc_id, r.start, r.n_tokens) == (i, start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)


def test_each_piece_is_merged_once(tokenizer, monkeypatch):
    """The library merges a piece when it is first met, or again after the memory for pieces was full."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    texts = [t or "" for t in TEXTS] + ["caf\u00e9 \u4e2d\u6587 \U0001f642\n\n  it's 12 \u00bd\x1cx"] * 2
    texts = [t for t in texts if "<|" not in t]
    for limit in (800_000, 3):
        monkeypatch.setattr(token_files, "HELD_PIECES", limit)
        encoder, merged = token_files._Encoder(tokenizer), []
        tokenize = encoder._ids._tokenize
        encoder._ids._tokenize = lambda piece: merged.append(piece) or tokenize(piece)
        assert [np.frombuffer(encoder(t), "<u4").tolist() for t in texts] == [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert len(encoder._ids) <= limit and (len(merged) == len(set(merged))) == (limit > 3)


def test_languages(spark, docs):
    samples = {"xx": "lorem ipsum dolor sit amet " * 20, "yy": "kuka mita missa milloin " * 20}
    df = spark.createDataFrame([(1, "dolor amet lorem"), (2, "MISSA mita kuka"), (3, "12 !"), (4, None), (5, "sit amet dolor " * 2000)], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_language(df, samples).collect()}
    assert [got[i][0] for i in range(1, 6)] == ["xx", "yy", "und", "und", "xx"]
    assert got[3][1] == 0 and all(0 <= s <= 1 for _, s in got.values())
    assert {r.lang_pred for r in language.identify_language(df, {}).collect()} == {"und"}
    assert language.language_samples(docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang"))) == {}


def test_phrases_equal_the_longest_matches():
    """Languages in four scripts, one with more letters than an automaton's table has columns."""
    r = random.Random(1)
    letters = {"de": "abcdefghijklmnopqrstuvwxyzäöüßéèàùçñ ", "el": "αβγδεζηθ ", "ru": "абвгдежз ", "zh": "".join(map(chr, range(0x4E00, 0x4F90)))}
    samples = {lang: "".join(r.choice(own) for _ in range(3000)) for lang, own in letters.items()}
    model = language.LanguageModel(tuple(samples.items()))
    texts = ["".join(r.choice(own) for _ in range(n)) for own in letters.values() for n in (1, 50, 1000)] + [samples["zh"][9:300] + "xyz" + samples["ru"][5:60]]

    def phrases(sample, text):
        sample, text = ("".join(c if c.isalpha() else " " for c in t) for t in (sample, text))
        count, phrase = 1, ""
        for c in text:
            if phrase + c in sample:
                phrase += c
            else:
                count, phrase = count + 1, c if c in sample else ""
        return count

    assert model.phrases(texts)[0].tolist() == [[phrases(s, t) for s in samples.values()] for t in texts]
    assert [lang for lang, _ in model.predict([s[500:600] for s in samples.values()])] == list(letters)


def test_held_out_languages(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    held_out = F.col("doc_id") % 4 == 2
    found = language.identify_language(table.filter(held_out), language.language_samples(table.filter(~held_out)))
    right = found.filter("lang = lang_pred").count()
    assert right >= 0.9 * found.filter("lang IS NOT NULL").count()


def test_near_duplicates_leave_no_shuffles_behind(spark, docs, monkeypatch):
    """Spark removes the shuffle files of every step as it ends."""
    setting, during, land = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", [], near_text.land
    before = spark.conf.get(setting)
    monkeypatch.setattr(near_text, "land", lambda rows, name: during.append((name, spark.conf.get(setting))) or land(rows, name))
    near_text.near_duplicates(docs)
    assert {s for _, s in during} == {"true"} and spark.conf.get(setting) == before
    assert during.count(("near-text-links", "true")) == 2 * near_text.SHARES  # two comparisons


def test_rare_pairs_are_looked_up_in_shares(spark, monkeypatch):
    """Their shuffles are gone before the next share, and the scores are those of a model whose pairs are all broadcast."""
    texts = [" ".join(f"w{(i * k) % 23}" for k in range(40)) for i in range(30)]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def scores():
        path = fresh_path(spark, "test-katz")
        return {r.doc_id: r.score for r in katz.score_katz(docs, katz.fit_katz(docs, path), path).collect()}

    want = scores()
    setting, during, land = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", [], katz.land
    before = spark.conf.get(setting)
    monkeypatch.setattr(katz, "BROADCAST_PAIRS", 5)
    monkeypatch.setattr(katz, "land", lambda rows, name: during.append((name, spark.conf.get(setting))) or land(rows, name))
    assert scores() == pytest.approx(want)
    assert during.count(("pair-gains", "true")) == katz.SHARES and spark.conf.get(setting) == before


def test_katz_scores(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    train, test = table.filter("doc_id % 5 > 0"), table.filter("doc_id % 5 = 0")
    path = fresh_path(spark, "test-katz")
    model = katz.fit_katz(train, path)
    # Every history's probabilities sum to one, and so do those of all words and the unseen ones.
    words, pairs = (spark.read.parquet(f"{path}/{t}").toPandas() for t in ("words", "pairs"))
    assert (10**words.own).sum() + model.unseen == pytest.approx(1, abs=1e-6)
    assert len(words) == model.types and pairs.n.sum() == model.tokens
    words = words.set_index("word")
    kept = pairs.n * np.where(pairs.n > katz.DISCOUNTED, 1, model.pair_kept[np.minimum(pairs.n, katz.DISCOUNTED)])
    backoff = words.backoff[pairs.history].to_numpy()
    pairs["after"], pairs["own"] = kept * 10 ** (words.lead[pairs.history].to_numpy() + backoff), 10 ** words.own[pairs.word].to_numpy()
    sums = pairs.groupby("history")[["after", "own"]].sum()
    assert np.allclose(sums.after + 10 ** words.backoff[sums.index] * (1 - sums.own), 1, atol=1e-5)
    sums = katz.score_katz(test, model, path).agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert sums[0] > sums[1] and sums[2] == test.count()
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "zzz unseen")], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_tokens, r.n_known) for r in katz.score_katz(odd, model, path).collect())
    assert got == [(1, 1, 1), (1, 1, 1), (2, 3, 1)]
    path = fresh_path(spark, "test-katz")
    empty = katz.fit_katz(train.limit(0), path)
    assert {(r.n_tokens, r.n_known, r.base_score) for r in katz.score_katz(odd, empty, path).collect()} == {(1, 0, 0.0), (3, 0, 0.0)}


@pytest.mark.parametrize("broadcast", [1 << 19, 20])
def test_rare_words_have_their_own_successors(spark, monkeypatch, broadcast):
    """A pair of rare words is learned, whether it is looked up in a task or by a join."""
    monkeypatch.setattr(katz, "BROADCAST_WORDS", broadcast)
    monkeypatch.setattr(katz, "BROADCAST_PAIRS", broadcast)
    train = [(k, f"left{k} right{k} end") for k in range(1500)] * 2
    path = fresh_path(spark, "test-katz")
    model = katz.fit_katz(spark.createDataFrame(train, "doc_id long, text string"), path)
    test = spark.createDataFrame([(1, "left1400 right1400 end"), (2, "left1400 right1399 end"), (3, "left7 right7 end")], "doc_id long, text string")
    got = {r.doc_id: (r.n_known, r.score) for r in katz.score_katz(test, model, path).collect()}
    assert {n for n, _ in got.values()} == {4}
    assert got[1][1] > got[2][1] + 2 and got[1][1] == pytest.approx(got[3][1])


def katz_by_hand(train):
    """Count-by-count Katz model of word pairs: a function from a text to its two log10 probabilities."""
    def tokens(text):
        return [*(text or "").lower().split(), None]

    def keep(counts):
        of, kept = Counter(counts.values()), {}
        last = 6 * of[6] / max(1, of[1])
        for r in range(1, 6):
            usable = of[r] and of[r + 1] and last < 1
            d = ((r + 1) * of[r + 1] / (r * of[r]) - last) / (1 - last) if usable else 0
            kept[r] = d if 0 < d < 1 else r / (r + 0.5)
        return {k: n * kept.get(n, 1) for k, n in counts.items()}

    ones = Counter(w for t in train for w in tokens(t))
    twos = Counter(p for t in train for p in zip([None, *tokens(t)], tokens(t)))
    total, left = sum(ones.values()), 1 - sum(keep(ones).values()) / sum(ones.values())
    unseen = max(left, 1 / (total + 1))
    own = {w: k / total * (1 - unseen) / (1 - left) for w, k in keep(ones).items()}
    kept_twos, after, backoff = keep(twos), {}, {}
    for h in ones:
        mine = {w: k for (g, w), k in kept_twos.items() if g == h}
        n = sum(c for (g, _), c in twos.items() if g == h)
        scale = 1 - 1e-6 if sum(mine.values()) > (1 - 1e-6) * n else 1
        after |= {(h, w): scale * k / n for w, k in mine.items()}
        backoff[h] = (1 - scale * sum(mine.values()) / n) / max(1 - sum(own[w] for w in mine), unseen)

    def scores(text):
        words = tokens(text)
        pairs = zip([None, *words], words)
        return (sum(math.log10((ones[w] + 0.1) / (total + 0.1 * (len(ones) + 1))) for w in words),
                sum(math.log10(after.get((h, w)) or backoff.get(h, 1) * own.get(w, unseen)) for h, w in pairs))

    return scores


@pytest.mark.parametrize("broadcast", [1 << 19, 20])
def test_scores_equal_a_model_counted_by_hand(spark, monkeypatch, broadcast):
    monkeypatch.setattr(katz, "BROADCAST_WORDS", broadcast)
    monkeypatch.setattr(katz, "BROADCAST_PAIRS", broadcast)
    draw = random.Random(8)
    texts = [" ".join(f"W{int(draw.paretovariate(0.7)) % 150}" for _ in range(draw.randrange(25))) for _ in range(120)] + [None, "", "w1 w1"]
    train, by_hand = texts[:90], katz_by_hand(texts[:90])
    path = fresh_path(spark, "test-katz")
    model = katz.fit_katz(spark.createDataFrame([(i, t) for i, t in enumerate(train)], "doc_id long, text string"), path)
    rows = [*enumerate(texts), (None, "w2 w3 unheard w2")]
    got = {r.doc_id: (r.base_score, r.score) for r in katz.score_katz(spark.createDataFrame(rows, "doc_id long, text string"), model, path).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        assert got[i] == pytest.approx(by_hand(text), abs=1e-6)


def test_items_meet_the_windows_laid_for_them(spark):
    """Items of one length that share a phrase are told apart; equal items and items without an id are all found."""
    phrase = words(30, 8)
    first, second = phrase + words(31, 42), phrase + words(32, 42)
    text = " ".join(words(33, 300) + first + words(34, 300))
    items = [(1, " ".join(first)), (2, " ".join(second)), (3, " ".join(first)), (None, " ".join(first)), (4, " ".join(first[::-1]))]
    got = decontaminate.find_benchmark_passages(
        spark.createDataFrame([(9, text)], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.item_id, r.start_word, r.similarity) for r in got} == {(1, 300, 1.0), (3, 300, 1.0), (None, 300, 1.0)}


def test_benchmark_passages(spark):
    item = words(20, 50)
    near = item[:49] + ["other"]
    half = item[:25] + words(21, 25)
    rows = [(1, " ".join(words(22, 90) + item + words(23, 90))), (2, " ".join(words(24, 9) + near).upper()), (3, " ".join(half)), (4, None), (5, ""), (1, "again")]
    items = [(7, ", ".join(item)), (8, None), (9, "!"), (7, ", ".join(item))]
    got = decontaminate.find_benchmark_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id): (r.start_word, r.n_words, r.similarity) for r in got.collect()}
    assert found == {(1, 7): (90, 50, 1.0), (2, 7): (9, 50, pytest.approx(45 / 47))}


def test_crc_fold(spark):
    from riskflow.llm.texts import fold

    got = spark.range(50).select("id", fold(F.col("id"), 10).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 10 for r in got)
