"""Vectors, shards, archives, preferences and token totals against plain versions. All rows are made up for the tests."""

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm.archive import read_archive, warc_text, write_archive
from bazaar.llm.jobs import token_vocabulary
from bazaar.llm.near_vectors import near_vectors
from bazaar.llm.preferences import preference_examples
from bazaar.llm.sharding import deal_to_shards, shard_of
from bazaar.llm.token_totals import TokenTotals, count_tokens
from bazaar.session import fresh_dir


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("bazaar.llm.near_vectors.TILE", 40)
    rng = np.random.default_rng(2)
    bases = rng.normal(size=(30, 24))
    rows = [bases[k % 30] + rng.normal(size=24) * rng.choice([0, 0.1, 0.25, 0.4]) for k in range(150)]
    odd = [None, [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [], [1e200] * 24, [2e200] * 24]
    vectors = [*([float(x) for x in r] for r in rows), *odd]
    got = near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    unit = np.stack(rows) / np.linalg.norm(rows, axis=1)[:, None]
    unit = np.vstack([unit, np.zeros((6, 24)), np.full((2, 24), 24**-0.5)])
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    component = np.arange(len(near))
    for _ in near:
        component = np.minimum(component, np.where(near, component, len(near)).min(axis=1))
    want = {k: (int(near[k].sum()), int(component[k]), bool(component[k] == k)) for k in range(len(near))}
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == want
    assert near.any()


def test_no_vectors_give_no_rows(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_shards_grow_only_into_the_new_one(spark):
    docs = spark.createDataFrame([(k, None if k % 7 == 0 else "é" * (k % 5)) for k in range(3000)] + [(1, "again")], "doc_id long, text string")
    for shards in (1, 16, 17, 40):
        rows = deal_to_shards(docs, shards).collect()
        assert len(rows) == 3001
        slots = {}
        for r in rows:
            assert r["grown_shard"] in (r["shard"], shards)
            slots.setdefault(r["shard"], []).append(r["slot"])
        assert len(slots) == shards and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r["doc_id"], r["size"]) for r in rows if r["doc_id"] in (7, 9)} == {(7, 16), (9, 24)}


def test_weight_moved_inside_a_rack_moves_no_document_out_of_it(spark):
    even, uneven = [1.0] * 40, [2.5, 0.5, 0.5, 0.5] + [1.0] * 36
    key = F.col("id")
    rows = spark.range(40_000).select(shard_of(key, even).alias("before"), shard_of(key, uneven).alias("after")).collect()
    assert all(r["before"] == r["after"] or max(r["before"], r["after"]) < 4 for r in rows)
    for column, weights in (("before", even), ("after", uneven)):
        counts = np.bincount([r[column] for r in rows], minlength=40)
        assert np.all(np.abs(counts - 1000 * np.array(weights)) < 6 * np.sqrt(1000 * np.array(weights)))


def test_shards_added_one_by_one_take_documents_only_into_themselves(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    dealt = [{r["doc_id"]: (r["shard"], r["grown_shard"]) for r in deal_to_shards(docs, 18 + added, first=18).collect()} for added in range(3)]
    for added, (now, later) in enumerate(zip(dealt, dealt[1:])):
        assert all(now[k][1] == later[k][0] and later[k][0] in (now[k][0], 18 + added) for k in now)
        moved = sum(later[k][0] == 18 + added for k in now)
        assert abs(moved - 20_000 / (19 + added)) < 200


def test_archive_gives_back_every_record(spark):
    html = ["<p>é</p>\r\n\r\nWARC/1.1\r\n", "<p>é</p>\r\n\r\nWARC/1.1\r\n", None, "", "b", "x" * 100_000]
    # Urls made up to pass for headers of their own.
    odd = "".join(f"{end}WARC-Payload-Digest: sha1:FORGED{end}WARC-Refers-To: <urn:page:77>" for end in ("\n", "\r", "\x85", "\u2028", "\u2029", "\x0b"))
    pages = spark.createDataFrame([(10 - k, None if k == 4 else f"http://a.example/{k}\r\nX: 1{odd}", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    folder = fresh_dir(spark, "archive")
    write_archive(pages, folder)
    got = {r["page_id"]: r for r in read_archive(spark, folder).collect()}
    for k, h in enumerate(html):
        r, payload = got[10 - k], (h or "").encode()
        assert bytes(r["payload"]) == payload and r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        10: ("revisit", 9), 9: ("response", None), 8: ("revisit", 7), 7: ("response", None), 6: ("response", None), 5: ("response", None)
    }
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    text = {r["value"] for r in warc_text(read_archive(spark, folder)).collect()}
    assert any(t.startswith("WARC/1.1\r\nWARC-Type: response") and t.endswith("\r\n\r\nb") for t in text)
    for r in got.values():
        names = [line.split(": ")[0] for line in r["header"].removesuffix("\r\n\r\n").split("\r\n")[1:]]
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Type", "Content-Length"} <= set(names) and len(names) == len(set(names))
        assert ("WARC-Profile" in names) == (r["record_type"] == "revisit")


def test_empty_archive(spark):
    folder = fresh_dir(spark, "archive")
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archive(spark, folder).count() == 0


def _turns(spark, rows):
    return spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")


def test_preferences_share_their_longest_prefix(spark):
    opening = [(0, "user", "hi"), (1, "assistant", "yes?"), (2, "user", None)]
    chosen = [*opening, (3, "assistant", "good"), (4, "user", "more"), (5, "assistant", "end")]
    rejected = [*opening, (3, "assistant", "bad")]
    rows = [(1, "chosen", *t) for t in chosen] + [(1, "rejected", *t) for t in rejected]
    rows += [(2, side, *t) for side in ("chosen", "rejected") for t in opening] + [(3, "chosen", *opening[0]), (None, "chosen", 0, "user", "lost"), (4, "other", 0, "user", "x")]
    got = {r["pair_id"]: r for r in preference_examples(_turns(spark, rows)).collect()}
    assert set(got) == {1, 2, 3}
    shown = lambda turns: "".join(f"<|{role}|>\n{text or ''}<|end|>\n" for _, role, text in turns)
    one = got[1]
    assert (one["prompt_turns"], one["prompt"], one["chosen"], one["rejected"]) == (3, shown(opening), shown(chosen[3:]), shown(rejected[3:]))
    trained = lambda r, side: [r[side][s["start"] : s["start"] + s["length"]] for s in r[f"{side}_mask"]]
    assert trained(one, "chosen") == ["good<|end|>\n", "end<|end|>\n"] and trained(one, "rejected") == ["bad<|end|>\n"]
    assert (got[2]["prompt_turns"], got[2]["chosen"], got[2]["rejected"]) == (3, "", "")
    assert (got[3]["prompt"], got[3]["chosen"], got[3]["rejected"]) == ("", shown(opening[:1]), "")
    assert preference_examples(_turns(spark, [])).count() == 0


def test_totals_follow_signed_changes_once(spark):
    changes = lambda rows: spark.createDataFrame(rows, "source string, lang string, tokenizer string, change string, tokens long, tokens_before long")
    totals = TokenTotals(spark, fresh_dir(spark, "totals"))
    assert totals.totals().count() == 0
    assert totals.commit("one", changes([("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), (None, None, "v1", "insert", None, None)]))
    second = changes([("a", "en", "v1", "revise", 12, 10), ("a", "en", "v1", "delete", 5, None), ("b", "en", "v2", "insert", 7, None)])
    assert totals.commit("two", second)
    assert not totals.commit("two", second)
    assert totals.commit("none", changes([]))
    got = {tuple(r) for r in totals.totals().collect()}
    assert got == {("a", "en", "v1", 1, 12), ("b", "en", "v2", 1, 7), (None, None, "v1", 1, 0)}
    with pytest.raises(Exception, match="unknown change"):
        totals.commit("bad", changes([("a", "en", "v1", "rename", 1, None)]))
    assert {tuple(r) for r in totals.totals().collect()} == got


def test_the_number_of_shards_alone_places_a_document(spark):
    docs = spark.range(2_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    before, after = ({r["doc_id"]: (r["shard"], r["grown_shard"]) for r in deal_to_shards(docs, shards).collect()} for shards in (40, 41))
    assert all(before[k][1] == after[k][0] for k in before)
    assert deal_to_shards(docs.limit(0)).count() == 0


def test_token_counts_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", "one two"), (1, "a", "en", "one two"), (2, "a", None, None), (3, "a", "en", "é")], "doc_id long, source string, lang string, text string")
    got = sorted((r["doc_id"], r["tokens"] > 0, r["bytes"]) for r in count_tokens(docs, token_vocabulary()).collect())
    assert got == [(1, True, 7), (1, True, 7), (2, False, 0), (3, True, 2)]
