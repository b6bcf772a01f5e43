"""URL rules, secrets, quality and benchmark leaks against plain Python on small made-up rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from marketlake.llm import decontaminate, quality, secret_scan, url_rules

DOCS = "doc_id long, text string, source string, id long, row long"


def test_url_rules_take_the_longest_fitting_rule(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
             ("org", "/ab", "block")]
    urls = {
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "https://x.net/es/a/b#c": ("x.net", "/es/a/b", "net/es/", "block"),
        "https://x.net/en?/es/": ("x.net", "/en", None, "allow"),
        "http://x.org/abc/d": ("x.org", "/abc/d", "org/ab", "block"),
        "a://b://c.com/": ("b:", "//c.com/", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://x.com/" + "a/" * 3000: ("x.com", "/" + "a/" * 3000, "com/", "allow"),
    }
    rows = [(i, u, "clash") for i, u in enumerate([*urls, *urls])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = url_rules.judge_urls(pages, url_rules.rules_table(spark, rules)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == urls[r.url]


def test_url_rules_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = url_rules.rules_table(spark).limit(0)
    assert [r.verdict for r in url_rules.judge_urls(pages, none, default="block").collect()] == ["block"]
    assert url_rules.judge_urls(pages.limit(0), url_rules.rules_table(spark)).count() == 0


# All credentials below are made up for the test.
SECRETS = [
    "token=secret:abcdefghijklmnop", 'é "password" : "Zz0123456789ab"; API_KEY=short', "AKIA" + "A" * 14 + " AKIAB", "0123456789abcdef" * 2,
    "", None, "𝒳 passwd=" + "x" * 5000, "key aB3" + "Xy7" * 9 + " end", "token = abcdefghijkl, token='0123456789abcdef'",
]


def test_secret_spans_equal_a_plain_search(spark):
    assign = re.compile(r'''(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)''')
    rows = [(i, t, None if i == 3 else f"s{i % 2}", 0, 0) for i, t in enumerate([*SECRETS, *SECRETS])]
    got = {r.doc_id: r for r in secret_scan.scan_secrets(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert got[i].base == ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def test_values_of_many_owners_are_copied_examples(spark):
    live, shared = "AKIA" + "L" * 16, "AKIA" + "S" * 16
    random_one = "aB3" + "Xy7" * 9
    rows = [(1, f"{live} {shared} {random_one}", "a", 0, 0), (2, f"{shared}", "b", 0, 0), (3, live, "a", 0, 0)]
    got = {r.doc_id: r for r in secret_scan.scan_secrets(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1].live == "access:0:20,random:42:72" and got[1].copied == "access:21:41"
    assert got[1].spans == "access:0:20,access:21:41,random:42:72"
    assert got[2].live == "" and got[3].live == "access:0:20"
    assert secret_scan.scan_secrets(spark.createDataFrame([], DOCS)).count() == 0


def _prose(rng, n):
    return " ".join(rng.choice(["the", "river", "of", "stone", "walks", "under", "light", "a", "slow", "morning."]) + rng.choice(["", "ly", "s"])
                    for _ in range(n))


def test_quality_is_learned_and_holds_on_unseen_rows(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        good = i % 3 > 0
        rows.append((i, _prose(rng, rng.randint(20, 200)) if good else " ".join(["BUY!!"] * rng.randint(5, 90)), "s", 1, 1))
        labels.append((i, int(good)))
    odd = [(None, "text", None, 0, 0), (9001, None, "s", 0, 0), (9002, "", "s", 0, 0), (9003, "word " * 50_000, "s", 0, 0), (9003, "x", "s", 0, 0)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    known = spark.createDataFrame([*labels, (9001, None), (None, 1)], "doc_id long, quality int")
    got = quality.classify(docs, known).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    held = [(r.predicted, dict(labels)[r.doc_id]) for r in got if r.held_out and r.doc_id in dict(labels)]
    assert len(held) > 80 and sum(a == b for a, b in held) / len(held) > 0.97
    kept = quality.keep_good(docs, known)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect() if r.doc_id is not None and r.doc_id < 600} == {
        r.doc_id for r in got if r.predicted and r.doc_id is not None and r.doc_id < 600}


@pytest.mark.parametrize("label", [None, 0, 1])
def test_quality_without_two_classes(spark, label):
    docs = spark.createDataFrame([(i, "a b", "s", 0, 0) for i in range(5)], DOCS)
    known = spark.createDataFrame([(i, label) for i in range(5)] if label is not None else [], "doc_id long, quality int")
    scores = {round(r.score, 6) for r in quality.classify(docs, known).collect()}
    assert len(scores) == 1
    assert quality.classify(docs.limit(0), known).count() == 0


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(5)
    for _ in range(300):
        pattern = "".join(rng.choice("abc") for _ in range(rng.randint(1, 70)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 90)))
        above = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            row = [i]
            for j, t in enumerate(text, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (p != t)))
            above = row
        errors = len(pattern) // 2
        want = min(((d, j) for j, d in enumerate(above) if j), default=None)
        assert decontaminate.best_match(pattern, text, errors) == (want if want and want[0] <= errors else None)


def test_edited_benchmark_items_are_found_and_clean_texts_kept(spark):
    item = "Which of the seven small harbours was closed by the great storm of that winter, and why?"
    edited = item.replace("seven", "eleven").replace("great ", "").upper()
    far = " ".join(reversed(item.split()))
    rows = [(1, f"Before. {item} After.", "s", 0, 0), (2, f"é {edited}", "s", 0, 0), (3, far, "s", 0, 0), (4, None, None, 0, 0), (5, "", "s", 0, 0),
            (6, "harbours was closed by " * 20_000 + item, "s", 0, 0), (1, f"Before. {item} After.", "s", 0, 0), (None, "clean", "s", 0, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    bench = spark.createDataFrame([(7, item), (8, None), (None, "x"), (9, "?!"), (7, item)], "item_id long, text string")
    found = docs.select("doc_id", F.inline(decontaminate.leaks(docs, bench, error_rate=0.15))).collect()
    assert sorted((r.doc_id, r.item) for r in found) == [(1, 7), (1, 7), (2, 7), (6, 7)]
    exact = next(r for r in found if r.doc_id == 1)
    assert exact.distance == 0 and rows[0][1][exact.start:exact.end] == item[:-1]
    clean = decontaminate.decontaminate(docs, bench, error_rate=0.15)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {3, 4, 5, None}
    assert decontaminate.decontaminate(docs, bench.limit(0)).count() == len(rows)
    assert decontaminate.decontaminate(docs.limit(0), bench).count() == 0


def test_benchmarks_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 50)
    items = [f"item number {i} asks about the colour of lake {i * 7}" for i in range(8)]
    docs = spark.createDataFrame([(i, t, "s", 0, 0) for i, t in enumerate(items)], DOCS)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = docs.select("doc_id", F.inline(decontaminate.leaks(docs, bench, error_rate=0.0))).collect()
    assert sorted((r.doc_id, r.item) for r in found) == [(i, i) for i in range(8)]


def test_leaks_equal_a_search_of_all_items_in_all_texts(spark):
    def nearest(pattern, text):
        """The smallest edit distance between `pattern` and any part of `text`."""
        above = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            row = [i]
            for j, t in enumerate(text, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (p != t)))
            above = row
        return min(above)

    draw = random.Random(9)
    word = lambda: "".join(draw.choice("abcde") for _ in range(draw.randint(1, 6)))
    items = [(i // 2, " ".join(word() for _ in range(8))) for i in range(12)]  # two texts for each id
    docs = []
    for i in range(80):
        planted = list(draw.choice(items)[1])
        for _ in range(draw.randint(0, 8)):
            planted[draw.randrange(len(planted))] = draw.choice(["", "a", "xy", " "])
        docs.append((i, " ".join([word(), "".join(planted), word()]), "s", 0, 0))
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = spark.createDataFrame(docs, DOCS).select("doc_id", F.inline(decontaminate.leaks(spark.createDataFrame(docs, DOCS), bench, 0.1)))
    want = []
    for doc_id, text, *_ in docs:
        for item, pattern in items:
            flat = decontaminate.normalize(pattern)
            distance = nearest(flat, decontaminate.normalize(text))
            if distance <= int(len(flat) * 0.1):
                want.append((doc_id, item, distance))
    assert sorted((r.doc_id, r.item, r.distance) for r in found.collect()) == sorted(want)
    assert {w[2] for w in want} >= {0, 1, 2, 3} and len({w[1] for w in want}) == 6
