"""Reports on texts against plain versions of the same rules. All texts, labels and credentials are made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from bazaar.llm.credentials import find_credentials
from bazaar.llm.filter_audit import audit_filters
from bazaar.llm.repeat_sketch import mark_repeats

DOCS = "doc_id long, text string, lang string, source string, mask int, spans string"  # the last two clash with columns of results
ODD = [None, "", " \n", "one", "one", "x" * 100_000, "word " * 30_000, "Ünï cödé 漢字 🙂  twice  ", "\x1c\x85 odd\x00 spaces "]


def _docs(spark, rows):
    return spark.createDataFrame([(k, t, lang, None, 7, "?") for k, t, lang in rows], DOCS)


def _failed(docs):
    """Letters of the filters that each document fails."""
    least = {}
    for k, text, _ in docs:
        least[text or ""] = min(k, least.get(text or "", k))
    for k, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": k > least[text],
        }
        yield k, lang or "", {letter for letter, failed in fails.items() if failed}


def _audit(docs, good, toxic):
    """Counts for each part, order and step, by running the filters one after the other."""
    failed, rows, shapley = list(_failed(docs)), {}, Counter()
    for order in permutations("ABCDE"):
        left = set(range(len(docs)))
        for step, letter in enumerate(order, 1):
            for part in {part for _, part, _ in failed}:
                own = [(k, n) for n, (k, p, fails) in enumerate(failed) if p == part and letter in fails]
                removed = [k for k, n in own if n in left]
                gone = {n for _, n in own}
                kept = sum(n in left - gone for n, (_, p, _) in enumerate(failed) if p == part)
                unique = sum(failed[n][2] == {letter} for _, n in own)
                rows[part, "".join(order), step] = [kept, len(removed), len(own) - len(removed), unique, len(good & set(removed)), len(toxic & set(removed))]
                shapley[part, letter] += len(removed)
            left -= {n for n, (_, _, fails) in enumerate(failed) if letter in fails}
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in rows.items()}


def test_filter_audit_equals_running_every_order(spark):
    rng = random.Random(5)
    texts = list(ODD)
    for _ in range(60):
        words = [f"w{rng.randrange(rng.choice([20, 900]))}" for _ in range(rng.choice([20, 250]))]
        texts.append(" ".join(w.upper() if rng.random() < 0.1 else w for w in words) + rng.choice(["", "", " | $5"]))
    texts += rng.choices(texts, k=40)
    docs = [(k, t, rng.choice(["en", "de", None, ""])) for k, t in enumerate(texts)]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 90, 2)] + [(4, 1, 1), (4, 1, 1), (None, 1, 1)]
    got = audit_filters(_docs(spark, docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    expected = _audit(docs, {k for k, good, _ in labels if good}, {k for k, _, toxic in labels if toxic})
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[n] for n in names) for r in got} == expected
    assert len(got) == len(expected)


def test_filter_audit_without_documents_or_ids(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(_docs(spark, []), labels).count() == 0
    same = "one text"
    rows = audit_filters(_docs(spark, [(None, same, "en"), (5, same, "en"), (5, same, "en")]), labels).where("filter_order = 'EABCD' AND step = 1")
    assert [r["removed"] for r in rows.collect()] == [1]  # the row without an id is the later one


@pytest.mark.parametrize("most_cells", [2**16, 2**20])
def test_sketch_marks_every_repeated_key(spark, most_cells):
    keys = [k * 7919 for k in range(60_000)] + [k * 7919 for k in range(0, 60_000, 50)]
    table = spark.createDataFrame([(k,) for k in keys], "key long").repartition(5)
    marked = {r["key"] for r in mark_repeats(table, "key", len(keys), most_cells).where("may_repeat").collect()}
    assert marked >= {k for k, n in Counter(keys).items() if n > 1}
    if most_cells == 2**20:
        assert len(marked) < 3_000


def _strong(text):
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word) for word in ["password", "passwd", "secret", "token", "api_?key"])
    kinds = {"assign": (rf"""(?:{name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6), "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    found = [(m.start(), k, kind, m.end()) for k, (kind, (p, g, least)) in enumerate(kinds.items()) for m in re.finditer(p, text or "") if len(m[g]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_credentials_match_plain_search(spark):
    rng = random.Random(11)
    pieces = ["token", "API_KEY", "apikey", "PassWord", "ſecret", "=", ":", " ", '"', "'", "abcdef", "x1", "AKIA", "ABCDEFGH", "0123456789abcdef", "é", "🙂", "\n", "secret=", "=="]
    texts = ODD + ["".join(rng.choices(pieces, k=rng.choice([5, 30, 80]))) for _ in range(400)]
    got = {r["doc_id"]: r for r in find_credentials(_docs(spark, [(k, t, None) for k, t in enumerate(texts)])).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        spans = _strong(text)
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert got[k]["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [got[k]["n_assign"], got[k]["n_access"], got[k]["n_hex"]] == [sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert set(listed) <= set(got[k]["spans"].split(","))


def test_parts_count_only_with_their_complement_in_reach(spark):
    # Made-up credentials.
    key, user, host = "Ab3dEf6hIj9lMn2pQr5tUv8x", "user: alice99", "host = db.example.com"
    cases = {
        f"{host}\n{user}\nkey {key}": ["endpoint", "identifier", "secret"],
        f"{user} and https://example.com/x": [],
        f"{host} {key}": [],
        f"{user}{' ' * 199}{key}": ["identifier", "secret"],
        f"{user}{' ' * 201}{key}": [],
        f"{user}{' ' * 150}{key}{' ' * 150}{host}": ["identifier", "secret"],
        f"{user} {'z' * 70_000} password=hunter22": ["assign"],
        f"{user} password=hunter22": ["identifier", "assign"],
    }
    rows = _docs(spark, [(1, text, None) for text in cases])  # all rows share one id
    got = [[s.split(":")[0] for s in r["spans"].split(",") if s] for r in find_credentials(rows).collect()]
    assert sorted(got) == sorted(cases.values())
    assert find_credentials(_docs(spark, [])).count() == 0
