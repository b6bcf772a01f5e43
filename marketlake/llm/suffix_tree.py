"""A language model over words: a probabilistic suffix tree, learned from and applied to a whole corpus.

The tree's nodes are contexts of one or more words. A context is kept only if what follows it differs enough
from what follows the context without its first word: each of its occurrences, predicted from all the
others, must be more likely on the whole. The next word's distribution of a context is smoothed towards
that of the shorter one, and at the root towards words that were never seen. A text is scored from the
longest kept context before each word.

Texts are read once. A task turns each block of them into numbers: the block's distinct words as 64-bit
digests, and every word as a place in that list. Counts of the whole corpus are then looked up for the
distinct words, word pairs and so on of each block, in shards by digest. As every block asks once for each,
frequent words load no shard more than others. Longer contexts are counted only where the shorter ones occur
often enough.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.workspace import checkpoint_root
from marketlake.sources.tables import read_table

#: Texts of this many bytes make a block; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
#: Bytes that are turned into digests at a time, which takes some forty times this memory.
SLICE_BYTES = 1 << 18
#: About this many keys are counted together in a shard.
SHARD_KEYS = 2_000_000
#: Words in the longest context.
DEPTH = 2
#: What follows a context is counted only if the context makes up this share of all words in the corpus.
MIN_SHARE = 5e-6
#: How many occurrences the shorter context's distribution may weigh; each context takes the best of these.
PRIORS = [5.0, 50.0, 500.0, 5000.0]
#: The bits that a context must save on the texts learned from to be kept.
MIN_GAIN = 20

_SPACES = [0x20, *range(0x09, 0x0E)]
_BLOCKS = ("block long, ids array<long>, learned array<boolean>, sizes array<int>, words binary, counts binary, places binary")
_ASKED = "block long, shard int, keys binary, counts binary"
_SCORES = "id long, learned boolean, n_tokens long, n_known long, base_score double, score double"
_TOLD = "block long, shard int, totals binary"
_END = np.uint64(0x9E3779B97F4A7C15)


# Words as digests -----------------------------------------------------------------------------------

def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def distinct(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different `digests` in rising order, the first place of each, and for each digest its number in that
    order: `np.unique` in half the time, as the places are sorted within the digests' own low bits."""
    bits = np.uint64(max(len(digests), 1).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    order = (np.sort((digests & ~low) | np.arange(len(digests), dtype=np.uint64)) & low).astype(np.int64)
    ordered = digests[order]
    if (ordered[1:] < ordered[:-1]).any():  # two digests differ in their low bits alone
        return np.unique(digests, return_index=True, return_inverse=True)
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]
    numbers = np.empty(len(digests), dtype=np.int64)
    numbers[order] = np.cumsum(new) - 1
    return ordered[new], order[new], numbers


def _byte_values() -> np.ndarray:
    values = _mix(np.arange(1, 257, dtype=np.uint64) * _END)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[_SPACES] = 0
    return values


def word_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The digests of all words of `texts`, each text's followed by that of its end, and the number per text.
    A to Z count as small letters; words are what spaces and control characters from tab to return divide."""
    texts = texts.cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    if not len(data):
        return np.full(len(texts), _END), np.ones(len(texts), dtype=np.int64)
    space = np.zeros(256, dtype=bool)
    space[_SPACES] = True
    inside = ~space[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = edges[:-1][edges[:-1] < edges[1:]]
    starts[first] = inside[first]
    starts = np.flatnonzero(starts)
    if not len(starts):
        return np.full(len(texts), _END), np.ones(len(texts), dtype=np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    factors = np.multiply.accumulate(np.full(lengths.max(), 0xBF58476D1CE4E5B9, dtype=np.uint64))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    digests = _mix(np.add.reduceat(_byte_values()[data[starts[0]:]] * factors[place], starts - starts[0]))
    before = np.searchsorted(starts, edges)
    return np.insert(digests, before[1:], _END), np.diff(before) + 1


def _cut(texts: pa.Array, n_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of `texts` with up to `n_bytes` together, or one longer text."""
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(edges, edges[start] + n_bytes, side="right")) - 1)
        yield start, end
        start = end


def _blocks(id_col: str, text_col: str):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(text_col).cast(pa.large_string())
            for start, end in _cut(texts, BLOCK_BYTES):
                part = texts.slice(start, end - start)
                digests, sizes = map(np.concatenate, zip(*[word_digests(part.slice(a, b - a)) for a, b in _cut(part, SLICE_BYTES)]))
                learned = batch.column("learned").slice(start, end - start)
                words, _, places = distinct(digests)
                weights = np.repeat(learned.to_numpy(zero_copy_only=False), sizes)
                counts = np.bincount(places, weights=weights, minlength=len(words)).astype(np.uint32)
                yield pa.RecordBatch.from_pylist([{
                    "block": number, "ids": batch.column(id_col).slice(start, end - start).to_pylist(),
                    "learned": learned.to_pylist(), "sizes": sizes.tolist(), "words": words.tobytes(),
                    "counts": counts.tobytes(), "places": places.astype(np.uint32).tobytes(),
                }], schema=_arrow(_BLOCKS))
                number += 1

    return blocks


def _arrow(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.schema([(name, pa.list_(types[t[6:-1]]) if t.startswith("array") else types[t])
                      for name, t in (field.split() for field in ddl.split(", "))])


# Counts of the whole corpus -------------------------------------------------------------------------

def _shares(block: int, keys: np.ndarray, values: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Sorted `keys` with one or more values each, cut into the ranges of digests that make the shards."""
    bounds = np.arange(1, n_shards, dtype=np.uint64) * np.uint64((2**64 - 1) // n_shards)
    cuts = [0, *np.searchsorted(keys, bounds), len(keys)]
    return pa.RecordBatch.from_pylist([
        {"block": block, "shard": shard, "keys": keys[a:b].tobytes(), "counts": values[a:b].astype(np.int64).tobytes()}
        for shard, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b], schema=_arrow(_ASKED))


def _add_up(group: pa.Table) -> pa.Table:
    """The totals over all blocks of a shard, for each block in the order of its keys. Single totals are negative
    for the first block that asks, so that sums over blocks can take every key once. A row without a block tells
    the sum of all totals, the number of keys that occur, and of those that occur once."""
    keys = [np.frombuffer(k, dtype=np.uint64) for k in group.column("keys").to_pylist()]
    values = np.frombuffer(b"".join(group.column("counts").to_pylist()), dtype=np.int64)
    _, first, places = distinct(np.concatenate(keys))
    totals = np.stack([np.bincount(places, weights=v) for v in values.reshape(len(places), -1).T], axis=1).astype(np.int64)
    told = totals[places]
    if told.shape[1] == 1:
        told[first] *= -1
    parts = [t.tobytes() for t in np.split(told, np.cumsum([len(k) for k in keys])[:-1])]
    parts.append(np.array([totals.sum(), (totals > 0).sum(), (totals == 1).sum()]).tobytes())
    shards = group.column("shard").to_pylist()
    columns, schema = [[*group.column("block").to_pylist(), None], [*shards, shards[0]], parts], _arrow(_TOLD)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _stored(spark: SparkSession, rows: DataFrame, name: str, n_buckets: int) -> DataFrame:
    """`rows`, written to shared storage in buckets by block, so that joins by block move no rows."""
    name = f"{name}_{uuid.uuid4().hex[:12]}"
    rows.write.bucketBy(n_buckets, "block").option("compression", "zstd").option(
        "path", f"{checkpoint_root(spark)}/marketlake/staged/{name}").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # forgets the name alone; the files stay
    return stored


def _ask(spark: SparkSession, blocks: DataFrame, asking, name: str, n_buckets: int) -> DataFrame:
    """(block, `name`): the corpus totals of the keys that `asking` gives for each block, in their order."""
    told = blocks.mapInArrow(asking, _ASKED).groupBy("shard").applyInArrow(_add_up, _TOLD).repartition(n_buckets, "block")
    parts = F.sort_array(F.collect_list(F.struct("shard", "totals")))
    return _stored(spark, told.groupBy("block").agg(parts["totals"].alias(name)), name, n_buckets)


class _Block:
    """The words of a block's texts in order, with what is known of the corpus so far. `grams[k]` holds the digest
    of each word with the k words before it, and `totals[k]` how often the corpus has these words in a row."""

    def __init__(self, row: dict, depth: int, min_context: int):
        self._min_context = min_context
        self.sizes = np.array(row["sizes"])
        self.learned = np.repeat(np.array(row["learned"]), self.sizes)
        self._place = np.arange(self.sizes.sum()) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        words, places = np.frombuffer(row["words"], dtype=np.uint64), np.frombuffer(row["places"], dtype=np.uint32)
        self.grams, self.totals, self.own = [words[places]], [np.abs(_joined(row["words_told"]))[places]], [None]
        for level in range(1, depth + 1):
            grams = self.grams[0].copy()
            grams[1:] = _mix(self.grams[-1][:-1] * _END + grams[1:])
            self.grams.append(grams)
            if f"told_{level}" in row:
                counted = np.flatnonzero(self.counted(level))
                _, first, places = distinct(grams[counted])
                told = _joined(row[f"told_{level}"])
                totals = np.zeros(len(grams), dtype=np.int64)
                totals[counted] = np.abs(told)[places]
                self.totals.append(totals)
                self.own.append(counted[first[told < 0]])

    def follows(self, level: int) -> np.ndarray:
        """Whether the `level` words before each word are in its text and frequent."""
        follows = self._place >= level
        follows[1:] &= self.totals[level - 1][:-1] >= self._min_context
        return follows

    def counted(self, level: int) -> np.ndarray:
        """Whether each word is counted together with the `level` words before it. It isn't where that can't occur."""
        return self.follows(level) & (self.totals[level - 1] > 0)

    def contexts(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Per level, the words that follow a frequent context, and the digests of all these contexts."""
        at = [np.flatnonzero(self.follows(level)) for level in range(1, len(self.totals))]
        return at, np.concatenate([self.grams[k][i - 1] for k, i in enumerate(at)])

    def single(self, corpus: tuple[int, int, int]) -> np.ndarray:
        """The probability of each word by itself. Words that the corpus lacks share the weight of those that it has
        once."""
        size, _, once = corpus
        unseen = (once + 1) / (size + 2)
        return np.where(self.totals[0] > 0, (1 - unseen) * self.totals[0] / max(size, 1), unseen)


def _joined(parts: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(parts or []), dtype=np.int64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _ask_words(n_shards: int):
    def ask(batches):
        for row in _rows(batches):
            words, counts = np.frombuffer(row["words"], dtype=np.uint64), np.frombuffer(row["counts"], dtype=np.uint32)
            yield _shares(row["block"], words, counts, n_shards)

    return ask


def _ask_grams(level: int, min_context: int, n_shards: int):
    """Ask how often the words occur together with the `level` words before them."""
    def ask(batches):
        for row in _rows(batches):
            block = _Block(row, level, min_context)
            counted = block.counted(level)
            keys, _, places = distinct(block.grams[level][counted])
            counts = np.bincount(places, weights=block.learned[counted], minlength=len(keys))
            yield _shares(row["block"], keys, counts, n_shards)

    return ask


def _ask_gains(depth: int, min_context: int, n_shards: int, corpus: tuple[int, int, int]):
    """Ask how many bits each context saves, in sixteenths, with each of the `PRIORS`."""
    def ask(batches):
        for row in _rows(batches):
            block = _Block(row, depth, min_context)
            shorter = block.single(corpus)
            keys, _, _ = distinct(block.contexts()[1])
            gains = np.zeros((len(keys), len(PRIORS)))
            for level in range(1, depth + 1):
                at = block.own[level]
                found, size = block.totals[level][at], block.totals[level - 1][at - 1]
                places = np.searchsorted(keys, block.grams[level - 1][at - 1])
                for i, prior in enumerate(PRIORS):
                    ratio = (found - 1 + prior * shorter[at]) / ((size - 1 + prior) * shorter[at])
                    gains[:, i] += np.bincount(places, weights=found * np.log2(ratio), minlength=len(keys))
                counted = np.flatnonzero(block.counted(level))
                shorter[counted] = (block.totals[level][counted] - 1 + PRIORS[1] * shorter[counted]).clip(1e-12) / (
                    block.totals[level - 1][counted - 1] - 1 + PRIORS[1])
            yield _shares(row["block"], keys, np.round(16 * gains), n_shards)

    return ask


def _score(depth: int, min_context: int, corpus: tuple[int, int, int]):
    size, n_words, _ = corpus

    def score(batches):
        for row in _rows(batches):
            block = _Block(row, depth, min_context)
            chances = block.single(corpus)
            levels, contexts = block.contexts()
            _, _, places = distinct(contexts)
            gains = _joined(row["gains"]).reshape(-1, len(PRIORS))
            best, prior = gains.max(axis=1, initial=0) >= 16 * MIN_GAIN, np.array(PRIORS)[gains.argmax(axis=1)]
            for level, at in enumerate(levels, 1):
                context, places = places[:len(at)], places[len(at):]
                at, context = at[best[context]], context[best[context]]
                chances[at] = (block.totals[level][at] + prior[context] * chances[at]) / (
                    block.totals[level - 1][at - 1] + prior[context])
            starts = np.cumsum(block.sizes) - block.sizes
            known, base = (block.totals[0] > 0).astype(np.int64), np.log10((block.totals[0] + 1) / (size + n_words + 1))
            columns = [row["ids"], row["learned"], block.sizes, *(np.add.reduceat(v, starts) for v in (known, base, np.log10(chances)))]
            schema = _arrow(_SCORES)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return score


# The model ------------------------------------------------------------------------------------------

def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                depth: int = DEPTH, min_share: float = MIN_SHARE) -> DataFrame:
    """Learn a suffix tree from the texts that aren't `held_out`, and score all texts with it. Contexts have up to
    `depth` words and make up `min_share` of the words learned from, twice at least.

    Returns one row per text: its id (a whole number), held_out, n_tokens (words and one end), n_known (those that
    the texts learned from have), train_tokens, base_score (from the frequency of single words, with one added to
    each) and score, the model's; both are log10 probabilities. A null text counts as empty, a null `held_out` as false.
    Repeated ids are texts of their own."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        (~F.coalesce(held_out, F.lit(False))).alias("learned"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = n_bytes // BLOCK_BYTES + 1  # a task holds few blocks at a time
    blocks = _stored(spark, texts.mapInArrow(_blocks("id", "text"), _BLOCKS), "word_blocks", n_buckets)
    n_tokens = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    n_shards = n_tokens // SHARD_KEYS + 1

    told = _ask(spark, blocks.select("block", "words", "counts"), _ask_words(n_shards), "words_told", n_buckets)
    shards = told.where("block IS NULL").select(F.explode("words_told")).collect()  # three numbers for each shard
    corpus = tuple(int(n) for n in np.sum([np.frombuffer(r[0], dtype=np.int64) for r in shards] or [[0, 0, 0]], axis=0))
    min_context = max(2, math.ceil(min_share * corpus[0]))
    known = blocks.drop("counts").join(told.hint("merge"), "block")
    questions = {f"told_{level}": _ask_grams(level, min_context, n_shards) for level in range(1, depth + 1)}
    for name, question in (questions | {"gains": _ask_gains(depth, min_context, n_shards, corpus)}).items():
        known = known.join(_ask(spark, known, question, name, n_buckets).hint("merge"), "block", "left")
    return known.mapInArrow(_score(depth, min_context, corpus), _SCORES).select(
        F.col("id").alias(id_col), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
        F.lit(corpus[0]).cast("bigint").alias("train_tokens"), "base_score", "score")


def suffix_tree_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents. One in seven, by a checksum of its id, is held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
