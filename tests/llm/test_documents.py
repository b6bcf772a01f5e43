"""Duplicates, fingerprints, mixing, archives and page texts against plain Python on small made-up rows."""

import base64
import gzip
import hashlib
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketlake.llm import components, fingerprints, line_dedup, mixing, near_duplicates, page_text, url_rules, warc
from marketlake.llm.components import add_links, connected_components
from marketlake.plans.workspace import checkpoint_root, materialize

DOCS = "doc_id long, text string, source string, id long, copy_no long"


def _words(rng, n):
    return [f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.randint(0, 400)}" for _ in range(n)]


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_repeated_links(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (5, 4), (5, 4)]
    links += [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _roots({n for link in links for n in link}, links)
    assert got == {n: r for n, r in want.items() if any(n in link and link[0] != link[1] for link in links)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_added_to_components(spark):
    rng = random.Random(5)
    first, more = ([(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(90)] for _ in range(2))
    first, more = [(a, b) for a, b in first if a != b], [(a, b) for a, b in more if a != b]
    tables = [spark.createDataFrame(links, "a long, b long") for links in (first, more, first + more)]
    groups = materialize(spark, connected_components(tables[0]))
    assert sorted(add_links(groups, tables[1]).collect()) == sorted(connected_components(tables[2]).collect())
    assert sorted(add_links(groups, tables[1].limit(0)).collect()) == sorted(groups.collect())


def test_links_into_a_large_group_are_joined_once(spark, monkeypatch):
    joined, plain = [], components.connected_components

    def counted(links):
        joined.append(links.where("a <> b").distinct().count())
        return plain(links)

    monkeypatch.setattr(components, "connected_components", counted)
    groups = materialize(spark, plain(spark.createDataFrame([(0, i) for i in range(1, 500)], "a long, b long")))
    links = spark.createDataFrame([(i, i % 97 + 1) for i in range(500)] + [(i, 1000) for i in range(500)], "a long, b long")
    assert {r.component for r in add_links(groups, links).collect()} == {0}
    assert joined == [1]


def _near_docs(rng):
    """Clusters of copies with a few words changed, common passages and odd rows."""
    rows, passage = [], _words(rng, 60)
    for _ in range(12):
        base = _words(rng, rng.randint(5, 120))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.randint(0, 99))
            rows.append(" ".join(copy).upper() if rng.random() < 0.2 else "\n\t".join(copy))
    rows += [" ".join(_words(rng, 30) + passage + _words(rng, 30)) for _ in range(30)]
    rows += [None, "", " \n\x0b ", "one", "ONE ", "one two", "é É", "é é", "a b c d e", "A b  c d e", " ".join(_words(rng, 60_000))]
    ids = rng.sample(range(1000), len(rows))
    return [(i, t, "s", 0, 0) for i, t in zip(ids, rows)]


@pytest.mark.parametrize(("tree_grams", "seed"), [(near_duplicates.TREE_GRAMS, 1000), (200, 3)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, tree_grams, seed):
    monkeypatch.setattr(near_duplicates, "TREE_GRAMS", tree_grams)
    rows = _near_docs(random.Random(seed))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(rows + rows[:3] + [(None, rows[0][1], "s", 0, 0), (None, "alone", "s", 0, 0)], DOCS).repartition(5)
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows) + 5
    want = _roots(sets, links)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(s), want[i]) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect() if r.doc_id is not None} == set(want.values())
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_sets_of_unlike_documents_are_not_read(spark, monkeypatch):
    compared, linked = [], near_duplicates._linked

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return linked(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_linked", counted)
    rng = random.Random(21)
    parts = [" ".join(_words(rng, 100)) for _ in range(30)]  # each is in two documents, which share a third of their n-grams
    rows = [(i, f"{parts[i - 1]} {parts[i]}", "s", 0, 0) for i in range(30)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert all(r.component_id == r.doc_id for r in got)
    assert sum(compared) == 0


def test_near_copies_without_an_id_link(spark):
    rng = random.Random(12)
    rows = []
    for i in range(20):  # in either order of the sets' hashes
        words = _words(rng, 100)
        rows += [(i, " ".join(words), "s", 0, 0), (None, " ".join(words[:-1] + ["changed"]), "s", 0, 0)]
        rows += [(100 + i, " ".join(["other", *words[1:-1], "changed"]), "s", 0, 0)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter(r.component_id for r in got) == {i: 3 for i in range(20)}


def test_similar_lines_leave_one_of_each_component(spark):
    rng = random.Random(2)
    base = [" ".join(_words(rng, 40)) for _ in range(30)]
    changed = [b.replace(b.split()[20], "changed") for b in base[:10]]
    rows = [(i, f"{b}\n\nown line {i * 37} of this text", "s", 0, 0) for i, b in enumerate(base + base[:5] + changed)]
    rows += [(100, None, "s", 0, 0), (101, "", "s", 0, 0), (102, "x\nx\nx\n y", "s", 0, 0), (103, " ".join(base * 40), "s", 0, 0), (None, base[0], "s", 0, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in line_dedup.dedup_lines(docs, removed_col="copy_no").collect()}
    for i, b in enumerate(base):
        assert got[i].text == rows[i][1] and got[i].copy_no == 0
    for i in range(30, 45):
        assert got[i].text == f"\nown line {i * 37} of this text" and got[i].copy_no == 1
    assert got[100].text is None and got[101].text == "" and got[102].text == "x\n y" and got[None].text == base[0]
    assert got[103].text == rows[48][1]
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_similar_lines_are_found_as_by_comparing_all(spark):
    rng = random.Random(21)
    lines = set()
    for _ in range(250):  # made-up lines, each with a changed copy; many copies are just similar enough
        words = _words(rng, rng.randint(8, 60))
        copy = list(words)
        for _ in range(rng.randint(1, max(1, len(words) // 12))):
            copy[rng.randrange(len(copy))] = f"new\u00e9{rng.randint(0, 99)}"
        lines |= {" ".join(words), " ".join(copy)}
    lines = sorted(lines)
    sets = [{x[i:i + 5] for i in range(len(x) - 4)} for x in lines]
    links = [(i, j) for i in range(len(lines)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert len(links) > 100
    want = _roots(range(len(lines)), links)
    got = line_dedup.repeated_lines(spark.createDataFrame([(i, x, "s", 0, 0) for i, x in enumerate(lines)], DOCS)).collect()
    found = {r.id: r.kept_id for r in got}
    repeated = {i: root for i, root in want.items() if i != root}
    assert found.items() <= repeated.items() and len(found) >= 0.99 * len(repeated)


def test_lines_of_one_template_are_all_compared(spark):
    rng = random.Random(3)
    start = " ".join(_words(rng, 40))
    rows = []
    for i in range(150):  # pairs that are similar to each other, but not to the other pairs
        end = _words(rng, 9)
        rows += [(2 * i, f"{start} {' '.join(end)}", "s", 0, 0), (2 * i + 1, f"{start} {' '.join(end[:-4] + _words(rng, 4))}", "s", 0, 0)]
    got = line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS)).where("removed_lines = 0").collect()
    assert {r.doc_id for r in got} == set(range(0, 300, 2))


def test_few_pairs_of_unlike_lines_of_one_language_are_compared(spark, monkeypatch):
    rng = random.Random(8)
    syllables = ["".join(rng.choices("abcdefghijklmnop", k=3)) for _ in range(40)]
    lines = ["".join(rng.choices(syllables, k=900)) for _ in range(400)]  # made up; two share some 30 % of their shingles
    compared, linked = [], line_dedup._linked

    def counted(pairs, *args):
        compared.append(pairs.count())
        return linked(pairs, *args)

    monkeypatch.setattr(line_dedup, "_linked", counted)
    assert line_dedup.repeated_lines(spark.createDataFrame([(i, x, "s", 0, 0) for i, x in enumerate(lines)], DOCS)).count() == 0
    assert sum(compared) < len(lines)


def test_short_lines_with_one_changed_letter_are_similar(spark):
    rows = [(1, "The committee will meet again on Thursday to vote on the new budget", "s", 0, 0),
            (2, "The committee will meet again on Thursdey to vote on the new budget", "s", 0, 0),
            (3, "The committee has not yet said when it will vote on a new budget", "s", 0, 0)]
    got = line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.removed_lines for r in got} == {1: 0, 2: 1, 3: 0}


def test_sketches_recover_how_many_digests_differ(spark):
    rng = random.Random(4)
    rows = []
    for common, own, other in [(0, 0, 0), (5, 0, 0), (0, 3, 4), (20, 4, 5), (40, 30, 30), (100, 150, 90), (3, 900, 10)]:
        d = [rng.getrandbits(63) for _ in range(common + own + other)]
        a, b = d[:common + own], d[:common] + d[common + own:]
        rows.append((a, b, len(set(a) & set(b)) / max(1, len(set(a) | set(b))) if d else 1.0))
    df = spark.createDataFrame(rows, "a array<long>, b array<long>, want double")
    for r in df.select("want", fingerprints.likeness(F.col("a"), F.col("b")).alias("got"),
                       fingerprints.differing(fingerprints.sketch(F.col("a"), 128), fingerprints.sketch(F.col("b"), 128), 128).alias("n")).collect():
        assert r.got == pytest.approx(r.want)
    small = df.select(fingerprints.differing(fingerprints.sketch(F.col("a"), 8), fingerprints.sketch(F.col("b"), 8), 8).alias("n"))
    assert [r.n for r in small.collect()][-1] is None


def test_next_text_wraps_around_and_crosses_blocks(spark):
    rows = [(i * 301, f"text {i}", "s", 0, 0) for i in range(-5, 9)] + [(4000, None, "s", 0, 0), (4000, "b", "s", 0, 0), (None, "first", "s", 0, 0)]
    got = fingerprints.with_next_text(spark.createDataFrame(rows, DOCS)).collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want = [(r[0], r[1] or "", order[(i + 1) % len(order)][1] or "") for i, r in enumerate(order)]
    assert Counter((r.id, r.text, r.next_text) for r in got) == Counter(want)
    assert fingerprints.with_next_text(spark.createDataFrame([], DOCS)).count() == 0


def test_mix_reaches_the_target_weights(spark):
    rng = random.Random(6)
    rows = [(i, "x" * rng.randint(50, 150), "big" if i % 10 else None, 0, 99) for i in range(6000)]
    docs = spark.createDataFrame([*rows, (None, None, "odd", 0, 0), (None, "", "odd", 0, 0)], DOCS)
    mixed = mixing.mix_sources(docs, {"big": 3, None: 1}, seed=11)
    got = mixed.collect()
    size = Counter()
    for r in got:
        size[r.source] += len(r.text or "") + 1
    assert set(size) == {"big", None} and size["big"] / sum(size.values()) == pytest.approx(0.75, abs=0.03)
    assert sum(size.values()) == pytest.approx(sum(len(r[1]) + 1 for r in rows), rel=0.05)
    per_doc = Counter(r.doc_id for r in got)
    assert all(sorted(r.copy_no for r in got if r.doc_id == i) == list(range(1, n + 1)) for i, n in list(per_doc.items())[:50])
    assert Counter(got) == Counter(mixing.mix_sources(docs.repartition(3), {"big": 3, None: 1}, seed=11).collect())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rate", [0.0, 0.1, 3.0, 900.0])
def test_poisson_table_has_the_right_mean(rate):
    first, cdf = mixing.poisson_cdf(rate)
    pmf = [cdf[0], *(b - a for a, b in zip(cdf, cdf[1:]))]
    assert cdf[-1] == pytest.approx(1) and sum((first + k) * p for k, p in enumerate(pmf)) == pytest.approx(rate, abs=1e-6)


def test_archive_round_trip(spark):
    big = "".join(random.Random(8).choices("abcdefgh ", k=100)) * 180_000  # longer than 16 MB
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "\r\n\r\nWARC/1.1\r\n\r\n", 6: big, 7: "<p>é</p>"}
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://a.com/{i}\r\nX: y", h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    folder = f"{checkpoint_root(spark)}/archive-test"
    warc.write_monolithic(warc.page_records(pages), f"{folder}/in")
    warc.normalize_archives(spark, f"{folder}/in", f"{folder}/out")
    got = {int(r.record_id[12:-1]): r for r in warc.read_records(spark, f"{folder}/out").collect()}
    for i, h in html.items():
        payload = (h or "").encode()
        latest = max(k for k, v in html.items() if (v or "") == (h or ""))
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.record_type == ("response" if latest == i else "revisit")
        assert r.refers_to == (None if latest == i else f"<urn:x-page:{latest}>")
        assert r.payload == (payload if latest == i else None)
    index = spark.read.parquet(f"{folder}/out-index").collect()
    assert len(index) == len(html)
    for r in index:  # each record can be read alone, by its offset
        data = Path(r.file.removeprefix("file:")).read_bytes()
        assert zlib.decompress(data[r.offset:r.offset + r.length], 31).startswith(b"WARC/1.1\r\n")
        assert gzip.decompress(data).count(b"WARC-Record-ID") >= 1
    warc.write_monolithic(warc.page_records(pages.limit(0)), f"{folder}/none")
    assert spark.read.text(f"{folder}/none").count() == 0


def test_cut_off_archive_is_an_error():
    record = b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"
    with pytest.raises(ValueError):
        list(warc.split_records([record]))


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header><p>Site</p></header>
<nav><ul><li>Menu</li></ul></nav><div class="cookie-notice">We use cookies</div><div class="x7"><span>Our site</span> is great</div>
{0}<aside>Side</aside><form><p>Search</p></form><footer>&copy; us</footer></body></html>"""


def test_main_text_without_the_site_template(spark):
    bodies = {
        1: ("<article><h1 class='entry-header'>A &amp; B</h1><p>One\n  <b>two<br>three<p>Four&nbsp;5</article>", "A & B\nOne two three\nFour 5"),
        2: ("<article><p>Same</p><div class='comments'><p>Nice!</p></div></article>", "Same"),
        3: ("<div><p>No article</p> tail</div>", "No article\ntail"),
        4: ("<article><p>Same</p><script>if (a</b) x()</script></article>", "Same"),
        5: ("<article><p>Same</p><ul><li>a<li>b</ul></article>", "Same\na\nb"),
        6: ("", ""),
    }
    rows = [(i, f"http://h.com/{i}", PAGE.format(b), "old") for i, (b, _) in bodies.items()]
    rows += [(7, None, None, None), (8, "x", "", None), (9, "http://h.com/9", "<p>cut off <a hre", None), (10, "http://h.com/10", "<p>x " + "<b>" * 3000 + "deep", None)]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got == {i: t for i, (_, t) in bodies.items()} | {7: "", 8: "", 9: "cut off", 10: "x deep"}
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    article = "<article><div><p>Copied</p></div><table><tr><td>1</td></tr></table></article>"
    bodies = [f"<div class='wrap'>{article}</div>"] * 8 + ["<div><p>Plain copy</p></div>"] * 8 + [
        f"<div><p>Own text {i}</p></div>" for i in range(8)]
    rows = [(i, f"http://h.com/{i}", PAGE.format(b)) for i, b in enumerate(bodies)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "Copied\n1" if i < 8 else "Plain copy" if i < 16 else f"Own text {i - 16}" for i in range(24)}


def test_input_columns_may_have_any_name(spark):
    names = ["r_id", "r_lines", "row", "draw", "rate", "mix_source", "_u", "_n", "_copy", "_place", "judged", "best", "t_host", "t_template"]
    extra = {c: F.lit(i) for i, c in enumerate(names)}
    docs = spark.createDataFrame([(1, "a line", "s", 0, 0), (2, "a line", "t", 0, 0)], DOCS).withColumns(extra)
    pages = spark.createDataFrame([(1, "http://a.net/fr/x", "<p>text</p>")], "page_id long, url string, html string").withColumns(extra)
    unique = line_dedup.dedup_lines(docs).collect()
    assert {r.doc_id: r.text for r in unique} == {1: "a line", 2: ""}
    [judged] = url_rules.judge_urls(pages, url_rules.rules_table(spark)).collect()
    [extracted] = page_text.extract_text(pages).collect()
    assert (judged.verdict, judged.rule, extracted.text) == ("block", "net/fr/", "text")
    mixed = mixing.mix_sources(docs.unionByName(docs), seed=3).collect()
    assert mixed
    for r in [*unique, judged, extracted, *mixed]:
        assert [r[c] for c in names] == list(range(len(names)))
