"""Operators on texts against plain versions of the same rules. All texts and labels are made up for the tests."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaar.llm import shingle_join
from bazaar.operators.components import connected_components
from bazaar.llm.decontamination import benchmark_overlaps
from bazaar.llm.jobs import token_vocabulary
from bazaar.llm.labelled import held_out
from bazaar.llm.packing import best_fit, fewest_sequences, pack_pieces, token_pieces
from bazaar.llm.quality import isotonic, score_quality
from bazaar.llm.shingle_join import similar_texts
from bazaar.llm.token_ids import encoder
from bazaar.llm.toxicity import score_toxicity

DOCS = "doc_id long, text string, lang string, source string, score double"  # score clashes with a column of results
WORDS = [a + b for a in "ba de gi lo mu na po ri su te".split() for b in "ka le mi no ru ta ve xo".split()]
ODD = [None, "", " ", "\n\t", "one", "two words", "two words", "x" * 200_000, "word " * 30_000, "Ünï cödé 漢字 🙂  twice  "]


def _prose(rng, count):
    return " ".join(rng.choice(WORDS) for _ in range(count)).capitalize() + "."


def _docs(spark, texts):
    return spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(texts)], DOCS)


def _components(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(200, 200), (7, 3), (139, 500)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    links.remove((200, 200))  # joins nothing
    assert got == _components(links, {n for link in links for n in link})


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}


@pytest.mark.parametrize(("size", "threshold", "block"), [(3, 0.9, 2_000_000), (5, 0.8, 2_000_000), (5, 0.8, 8_000)])
def test_similar_texts_match_all_pairs(spark, monkeypatch, size, threshold, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rng = random.Random(3)
    texts = list(ODD)
    for _ in range(12):
        base = _prose(rng, rng.choice([6, 12, 25, 80, 300])).split()
        for _ in range(rng.choice([1, 3, 9])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [_shingles(t, size) for t in texts]
    percent = round(100 * threshold)
    links = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = _components(links, range(len(texts)))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts(_docs(spark, texts), size, threshold).collect()}
    assert got == {k: (len(sets[k]), want[k]) for k in range(len(texts))}
    assert len(set(want.values())) < len(texts) - 5


def test_no_documents_give_no_rows(spark):
    none = _docs(spark, []).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [similar_texts(none), score_toxicity(none, labels), score_quality(none, labels), benchmark_overlaps(none, benchmark), pack_pieces(token_pieces(none, token_vocabulary()))]
    assert [r.count() for r in results] == [0] * 5


def _measured(result, labels, kind):
    rows = result.join(labels, "doc_id").where("held_out").select("predicted", kind).collect()
    return sum(r["predicted"] == r[kind] for r in rows) / len(rows), len(rows)


def test_toxicity_finds_insults_in_texts_not_learned_from(spark):
    rng = random.Random(5)
    insults = ["blorgling", "snarfwit", "grubbelkopf"]
    texts, toxic = [], []
    for k in range(700):
        words = _prose(rng, rng.choice([5, 40, 200])).split()
        if k % 4 == 0:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(insults) + rng.choice(["", "s", "er", "!"]))
        texts.append(" ".join(words)), toxic.append(int(k % 4 == 0))
    labels = spark.createDataFrame(list(enumerate(toxic)) + [(900_000, 1), (3, None)], "doc_id long, toxic int").dropDuplicates(["doc_id"])
    result = score_toxicity(_docs(spark, texts + ODD), labels)
    share, count = _measured(result, labels.where("toxic IS NOT NULL"), "toxic")
    assert count > 100 and share > 0.95
    odd = result.where(F.col("doc_id") >= len(texts)).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)


def test_quality_tells_junk_from_prose(spark):
    rng = random.Random(6)
    texts, good = [], []
    for k in range(700):
        text = _prose(rng, rng.choice([5, 40, 200]))
        junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | "), lambda t: (t.split()[0] + " ") * 60]
        texts.append(rng.choice(junk)(text) if k % 5 == 0 else text), good.append(int(k % 5 != 0))
    labels = spark.createDataFrame(list(enumerate(good)), "doc_id long, quality int")
    result = score_quality(_docs(spark, texts + ODD), labels)
    share, count = _measured(result, labels, "quality")
    assert count > 100 and share > 0.95
    odd = result.where(F.col("doc_id") >= len(texts)).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)


def test_held_out_fold_follows_the_id(spark):
    got = {r["id"]: r["out"] for r in spark.range(50).select("id", held_out(F.col("id")).alias("out")).collect()}
    assert got == {k: zlib.crc32(str(k).encode()) % 5 == 0 for k in range(50)}


def test_isotonic_merges_falling_shares():
    at, value = isotonic(np.array([0.0, 1.0, 2.0, 3.0]), np.array([0.0, 3.0, 1.0, 4.0]), np.array([4.0, 4.0, 4.0, 4.0]))
    assert at.tolist() == [0.0, 1.5, 3.0] and value.tolist() == [0.0, 0.5, 1.0]


def test_benchmark_passages_are_found_with_words_replaced(spark):
    rng = random.Random(7)
    items = [_prose(rng, n) for n in (40, 25, 15, 9, 3)]
    some = items[0].split()
    some[5], some[17], some[30] = "other", "words", "here"
    around = lambda text: f"{_prose(rng, 60)} {text} {_prose(rng, 60)}"
    texts = [around(items[0]), around(" ".join(some)), around(items[1].upper()), around(items[3]), around(items[4]), _prose(rng, 500), *ODD]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    rows = benchmark_overlaps(_docs(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(0, 0), (1, 0), (2, 1), (3, 3)}
    whole = next(r for r in rows if r["doc_id"] == 0)
    assert (whole["first_word"], whole["last_word"], whole["equal_words"]) == (60, 99, 40)


@pytest.mark.parametrize("length", [12, 13, 15])
def test_no_three_replaced_words_hide_a_passage(spark, length):
    item = [f"w{k}" for k in range(length)]
    patterns = [set(c) for n in range(4) for c in itertools.combinations(range(length), n)]
    texts = [" ".join(["before", *("other" if k in gone else w for k, w in enumerate(item)), "after"]) for gone in patterns]
    found = benchmark_overlaps(_docs(spark, texts), spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(len(texts)))


@pytest.mark.parametrize("every", [4, 6])
def test_long_passages_are_found_with_words_replaced_regularly(spark, every):
    item = [f"w{k}" for k in range(60)]
    texts = [" ".join("other" if k % every == at else w for k, w in enumerate(item)) for at in range(every)]
    found = benchmark_overlaps(_docs(spark, texts), spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(every))


@pytest.mark.parametrize("length", [8, 9, 10, 11])
def test_short_items_are_found_with_one_word_replaced(spark, length):
    item = [f"w{k}" for k in range(length)]
    patterns = [set(c) for n in range(3) for c in itertools.combinations(range(length), n)]
    texts = [" ".join(["before", *("other" if k in gone else w for k, w in enumerate(item)), "after"]) for gone in patterns]
    found = benchmark_overlaps(_docs(spark, texts), spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(length + 1))


def test_very_short_items_are_found_on_lines_of_their_own(spark):
    alone = ["Name the red planet!", "name the\nred planet", "first line\r\n- Name the red planet.\r\nlast line", "\n\nname the red planet", "Mars"]
    within = ["please name the red planet", "name the red planet now", "so\nname the red planet now", "name the blue planet", "name the red", "planet mars", *ODD]
    benchmark = spark.createDataFrame([(0, "Name the red planet"), (1, "mars"), (2, "?")], "item_id long, text string")
    rows = benchmark_overlaps(_docs(spark, alone + within), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(0, 0), (1, 0), (2, 0), (3, 0), (4, 1)}
    assert {(r["first_word"], r["last_word"], r["equal_words"]) for r in rows if r["doc_id"] == 2} == {(2, 5, 4)}


def test_ids_equal_those_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [t for t in ODD if t != "x" * 200_000] + ["it's  'll <|endoftext|> x", "<|endoftext|>", "a<|endoftext|><|endoftext|>  b", "  <|endoftext|>\n<|endoftext| >", "x <|endoftext|>"*3, "a  b  c", " lead", "trail  ", "é b", "漢字 ab"]
    ids, offsets = encoder(token_vocabulary()).encode(pa.array(texts))
    want = [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == want


def test_packing_loses_nothing(spark):
    rng = random.Random(8)
    texts = [_prose(rng, rng.choice([1, 5, 40, 200])) for _ in range(300)] + [t for t in ODD if t != "x" * 200_000]
    pieces = token_pieces(_docs(spark, texts), token_vocabulary(), 256)
    rows = pack_pieces(pieces, 256).collect()
    ids, offsets = encoder(token_vocabulary()).encode(pa.array(texts))
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert set(by_doc) == set(range(len(texts)))
    for doc, own in by_doc.items():
        tokens = np.append(ids[offsets[doc] : offsets[doc + 1]], 0).astype("<u4")
        own.sort(key=lambda r: r["piece"])
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert sum(r["length"] for r in own) == len(tokens) and all(r["length"] == 256 for r in own[1:])
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(tokens[r["start"] : r["start"] + r["length"]].tobytes()) for r in own]
    for own in by_sequence.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert sum(r["length"] for r in own) <= 256
    assert len(by_sequence) <= fewest_sequences(np.array([r["length"] for r in rows]), 256) + 2


def test_lower_bound_holds_for_mixed_lengths():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        sequence, _ = best_fit(lengths, 100)
        assert np.bincount(sequence, lengths).max() <= 100
        assert fewest_sequences(lengths, 100) <= sequence.max() + 1
    assert fewest_sequences(np.full(7, 51), 100) == 7
