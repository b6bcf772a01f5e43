"""Scores of the suffix tree against a plain version with dictionaries, and on documents that were held out."""

from __future__ import annotations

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

from marketlake.llm import suffix_tree
from marketlake.llm.suffix_tree import MIN_GAIN, PRIORS

END = None
MIN_CONTEXT = 50


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [END]


class PlainTree:
    """The same model, one word at a time."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = [Counter() for _ in range(depth + 1)]
        for text in texts:
            words = tokens(text)
            for k in range(depth + 1):
                self.counts[k].update(tuple(words[i - k:i + 1]) for i in range(k, len(words)))
        self.size = sum(self.counts[0].values())
        self.unseen = (sum(n == 1 for n in self.counts[0].values()) + 1) / (self.size + 2)
        self.priors = {}
        gains = {}
        for k in range(1, depth + 1):
            for gram, n in self.counts[k].items():
                if self.counts[k - 1][gram[:-1]] >= MIN_CONTEXT:
                    size, shorter = self.counts[k - 1][gram[:-1]], self.without_one(gram[1:])
                    sums = gains.setdefault(gram[:-1], [0.0] * len(PRIORS))
                    for i, prior in enumerate(PRIORS):
                        sums[i] += n * math.log2((n - 1 + prior * shorter) / ((size - 1 + prior) * shorter))
        for context, sums in gains.items():
            if max(sums) >= MIN_GAIN:
                self.priors[context] = PRIORS[sums.index(max(sums))]

    def single(self, word):
        n = self.counts[0][(word,)]
        return (1 - self.unseen) * n / self.size if n else self.unseen

    def without_one(self, gram):
        """The probability of the gram's last word after the others, had it not followed them this once."""
        if len(gram) == 1:
            return self.single(gram[0])
        shorter, size = self.without_one(gram[1:]), self.counts[len(gram) - 2][gram[:-1]]
        if size < MIN_CONTEXT:
            return shorter
        return (self.counts[len(gram) - 1][gram] - 1 + PRIORS[1] * shorter) / (size - 1 + PRIORS[1])

    def chance(self, before, word):
        p = self.single(word)
        for k in range(1, min(self.depth, len(before)) + 1):
            context = tuple(before[-k:])
            if context in self.priors:
                prior = self.priors[context]
                p = (self.counts[k][(*context, word)] + prior * p) / (self.counts[k - 1][context] + prior)
        return p

    def score(self, text):
        words = tokens(text)
        return sum(math.log10(self.chance(words[:i], w)) for i, w in enumerate(words))

    def base(self, text):
        known = len(self.counts[0])
        return sum(math.log10((self.counts[0][(w,)] + 1) / (self.size + known + 1)) for w in tokens(text))


def _sentences(seed, n):
    """Texts made up for the test, in which some words depend on the one or two words before them."""
    draw = random.Random(seed)
    out = []
    for _ in range(n):
        words = ["the"]
        for _ in range(draw.randint(0, 60)):
            follow = {"the": ["cat", "Dog", "é𝄞"], "cat": ["sat", "ran"] if words[-2:-1] == ["the"] else ["the"], "sat": ["the"]}
            words.append(draw.choice(follow.get(words[-1], ["the", "a", "cat", f"rare{draw.randint(0, 400)}"])))
        out.append(draw.choice([" ", "\n", " \t "]).join(words))
    return out


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_scores_equal_the_plain_version(spark, depth):
    texts = [None, "", "  \n", " lead", "trail ", "The the THE", *_sentences(1, 150), *["the cat sat " * 40] * 3, "long" * 30_000]
    held = [i % 7 == 2 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, h, 0) for i, (t, h) in enumerate(zip(texts, held))],
                                 "doc_id long, text string, hold boolean, block int").repartition(5)
    tree = PlainTree([t for t, h in zip(texts, held) if not h], depth)
    assert {len(c) for c in tree.priors} == set(range(1, depth + 1))
    rows = suffix_tree.score_texts(docs, F.col("hold"), depth=depth, min_share=(MIN_CONTEXT - 0.5) / tree.size).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        words = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words), tree.size)
        assert r.n_known == sum((w,) in tree.counts[0] for w in words)
        assert r.base_score == pytest.approx(tree.base(texts[r.doc_id]), rel=1e-9)
        assert r.score == pytest.approx(tree.score(texts[r.doc_id]), rel=1e-6)


def test_next_words_share_all_probability():
    tree = PlainTree(_sentences(3, 200), 2)
    words = [w for (w,) in tree.counts[0]]
    for before in ([], ["the"], ["the", "cat"], ["a", "cat"], ["unheard", "cat"]):
        assert sum(tree.chance(before, w) for w in [*words, "never seen"]) == pytest.approx(1)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_job_on_whole_tables(spark, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], name)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    tree = PlainTree([t for i, t in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2], 0)
    rows = suffix_tree.suffix_tree_scores_job(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = tokens(texts[r.doc_id])
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum((w,) in tree.counts[0] for w in words), tree.size)
        assert r.base_score == pytest.approx(tree.base(texts[r.doc_id]), rel=1e-9)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert suffix_tree.score_texts(spark.createDataFrame([], schema), F.lit(False)).count() == 0
    rows = suffix_tree.score_texts(spark.createDataFrame([(None, "a b"), (1, "a"), (1, "a")], schema), F.lit(None).cast("boolean")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.held_out) for r in rows) == [(0, 3, 3, False), (1, 2, 2, False), (1, 2, 2, False)]
    alone = suffix_tree.score_texts(spark.createDataFrame([(1, "a b")], schema), F.lit(True)).first()
    assert (alone.n_known, alone.train_tokens, alone.base_score) == (0, 0, 0.0) and alone.score < 0


def test_digests_tell_words_apart():
    texts = pa.array(["ab ba", None, "", "AB\tab\x0bb a", "\x85x é", "a" * 5000 + " " + "a" * 4999])
    digests, sizes = suffix_tree.word_digests(texts.fill_null(""))
    words = [w for t in texts.to_pylist() for w in tokens(t)]
    assert sizes.tolist() == [len(tokens(t)) for t in texts.to_pylist()]
    assert [[a == b for b in words] for a in words] == [[a == b for b in digests] for a in digests]


def test_distinct_digests():
    draw = np.random.default_rng(3)
    for digests in (np.array([], dtype=np.uint64), draw.integers(0, 50, 1000).astype(np.uint64),
                    draw.integers(0, 2**63, 1000).astype(np.uint64)[draw.integers(0, 1000, 5000)]):
        want = np.unique(digests, return_index=True, return_inverse=True)
        assert all((a == b).all() for a, b in zip(suffix_tree.distinct(digests), want))
