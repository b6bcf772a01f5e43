"""Near-duplicate documents: an exact join of word n-gram sets by Jaccard similarity.

All n-grams get one global order, rare ones first. Two sets as similar as asked must share an n-gram
among the first few of both, so only these first ones are shuffled, and only documents that share
one are compared. Comparisons run in a prefix tree: the sets that face a document are stored along
their common beginnings, overlaps with a beginning are counted once for all sets that have it, and a
branch is left as soon as its remaining length can't reach the similarity.

Pairs that differ too much are mostly found before their sets are read: a set has a few words of bits, one
flipped by each n-gram, and two sets differ in at least as many n-grams as bits.

Links are only needed between groups that are not connected yet. Documents are first compared with
one representative of those they meet, then with a few more, and just what these links leave apart
is compared in full. A group of copies therefore costs as many comparisons as it has members, not their square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.components import add_links, connected_components
from marketlake.llm.joins import broadcast_if_small
from marketlake.plans.workspace import SHORT_LIVED_SHUFFLES, discard, materialize, session_settings
from marketlake.sources.tables import read_table

WORDS = 5
#: Two sets link when 100 * shared >= PERCENT * all.
PERCENT = 75
#: n-grams are counted in this many buckets to order them; the counts are all that is broadcast.
BUCKETS = 1 << 18
#: n-grams of all sets that are compared together: 4 MB. A single larger set still makes a tree.
TREE_GRAMS = 1 << 19
#: Sets of a group that one outside it is compared with before it meets the whole group.
MEETINGS = 8
#: Numbers of 64 bits that tell roughly how much two sets differ.
PARITIES = [f"p{i}" for i in range(8)]
#: Texts that Python takes at once.
BATCH_ROWS = 1000
#: Texts are hashed together up to this size, which keeps the arrays in the processor's cache.
_CHUNK_BYTES = 1 << 18

_LETTERS = np.arange(1, 257, dtype=np.uint64)
_LETTERS[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_FACTORS = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of a factor and of its inverse, modulo 2**64."""
    factor = int(_FACTORS[0])
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, f, np.uint64)]) for f in (factor, pow(factor, -1, 2**64)))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of each word in UTF-8 bytes, A-Z in lower case. The hash is a polynomial of the
    word's bytes, taken from running sums over all of them."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(max(2 * _CHUNK_BYTES, 1 << len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * up[:len(data)], out=sums[1:])
    return starts, _mix((sums[ends] - sums[starts]) * down[starts])


def ngram_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The distinct hashes of the word n-grams of each text, in numerical order.

    A text with fewer words has its whole sequence as its only n-gram, one without words has none."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(content or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _CHUNK_BYTES, "right")) - 1)
        # A space between texts keeps their words apart.
        sizes = np.diff(offsets[at:end + 1])
        part = np.insert(data[offsets[at]:offsets[end]], np.cumsum(sizes)[:-1], 32)
        starts, hashes = _word_hashes(part)
        bounds = np.searchsorted(starts, np.r_[0, np.cumsum(sizes + 1)])
        grams = hashes[:max(0, len(hashes) - words + 1)] * _FACTORS[2]
        for k in range(1, words):
            grams = grams + hashes[k:k + len(grams)] * _FACTORS[2 + k]
        grams = _mix(grams)
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= words:
                own = np.sort(grams[a:b - words + 1])
                yield own[np.r_[True, own[1:] != own[:-1]]]
            elif b > a:
                short = (hashes[a:b] * _FACTORS[32:32 + b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield _mix(np.array([short]))
            else:
                yield np.empty(0, np.uint64)
        at = end


def _set_id(grams: np.ndarray) -> int:
    """A hash of the whole set; equal sets have equal ids."""
    total = grams.sum(keepdims=True) * _FACTORS[60] + np.bitwise_xor.reduce(grams, keepdims=True) * _FACTORS[61]
    return int(_mix(total + np.uint64(len(grams))).view(np.int64)[0])


def _parities(grams: np.ndarray) -> np.ndarray:
    """Bits that are set if an odd number of n-grams falls on them. Each n-gram that only one of two sets has
    changes one bit, so the sets differ in at least as many n-grams as bits."""
    odd = np.bincount((grams & np.uint64(64 * len(PARITIES) - 1)).astype(np.int64), minlength=64 * len(PARITIES)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(46)).astype(np.int64)


def _ordered(grams: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """The n-grams in the global order: those in little used buckets first."""
    return grams[np.lexsort((grams, loads[_bucket(grams)]))]


def needed(a: int, b: int) -> int:
    """The least overlap that links two sets of these sizes."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def tree_matches(probe: np.ndarray, sets: list[np.ndarray]) -> list[int]:
    """The places in `sets` of those that link with `probe`. All are in the reverse global order, in
    which similar sets begin alike.

    Sorted, the sets are the leaves of their prefix tree from left to right, and each shares with
    its left neighbour the path down to their first difference. Overlaps along that path are kept."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].tobytes())
    longest = max((len(s) for s in sets), default=0)
    known = np.sort(probe)
    least = PERCENT * (len(probe) + longest) / (100 + PERCENT)
    found, left, overlaps, dead = [], np.empty(0, np.int64), np.zeros(1, np.int64), None
    for i in order:
        own = sets[i]
        n = min(len(own), len(left))
        differs = np.flatnonzero(own[:n] != left[:n])
        shared = int(differs[0]) if len(differs) else n
        if dead is not None and shared >= dead:
            continue  # still below the branch that was left; `left` stays its first set
        rest = own[shared:]
        at = np.minimum(np.searchsorted(known, rest), max(len(known) - 1, 0))
        hits = known[at] == rest if len(known) else np.zeros(len(rest), bool)
        overlaps = np.r_[overlaps[:shared + 1], overlaps[shared] + np.cumsum(hits)]
        # What the longest set could still reach from each node on the path.
        hopeless = np.flatnonzero(overlaps + longest - np.arange(len(overlaps)) < least)
        dead = int(hopeless[0]) if len(hopeless) else None
        left = own
        if len(own) and overlaps[-1] >= needed(len(probe), len(own)):
            found.append(i)
    return found


def _map_sets(docs: DataFrame, schema: str, rows) -> DataFrame:
    """Apply `rows` to the batches of `docs`, each with the n-gram sets of its column `text`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from rows((batch, ngram_sets(batch.column("text"))) for batch in batches)

    return docs.mapInArrow(run, schema)


def _set_table(docs: DataFrame) -> DataFrame:
    """`id`, `row`, `set`, `n` (its size) and the parities of each document, and in further rows, with a
    `bucket`, how many n-grams `n` fall into it."""
    names = ["id", "row", "set", "n", "bucket", *PARITIES]

    def rows(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch, sets in batches:
            keys, sizes, parities = [], [], []
            for s in sets:
                keys.append(_set_id(s))
                sizes.append(len(s))
                parities.append(_parities(s))
                np.add.at(counts, _bucket(s), 1)
            bits = np.array(parities, np.int64).reshape(-1, len(PARITIES))
            yield pa.record_batch([
                batch.column("id"), batch.column("row"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                pa.nulls(len(keys), pa.int32()), *[pa.array(part) for part in bits.T]], names)
        used = np.flatnonzero(counts)
        none = pa.nulls(len(used), pa.int64())
        yield pa.record_batch([none, none, none, pa.array(counts[used]), pa.array(used, pa.int32()), *[none] * len(PARITIES)], names)

    return _map_sets(docs, f"id bigint, row bigint, set bigint, n bigint, bucket int, {', '.join(f'{p} bigint' for p in PARITIES)}", rows)


def _bucket_loads(table: DataFrame) -> np.ndarray:
    counts = table.where("bucket IS NOT NULL").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    loads = np.zeros(BUCKETS, np.int64)
    loads[counts.bucket] = counts.n
    return loads


def _first_grams(docs: DataFrame, loads: np.ndarray) -> DataFrame:
    """`gram`, `set`, `n` and `place` for the first n-grams of each set, as many as it takes for any two
    linked sets to share one. Copies within a task are written once."""
    def rows(batches):
        seen: set[int] = set()
        for _, sets in batches:
            out, ids, sizes = [], [], []
            for s in sets:
                if len(s) and (key := _set_id(s)) not in seen:
                    seen.add(key)
                    first = len(s) - -(-PERCENT * len(s) // 100) + 1
                    out.append(_ordered(s, loads)[:first])
                    ids.append(key)
                    sizes.append(len(s))
            if out:
                counts = [len(o) for o in out]
                yield pa.record_batch([
                    pa.array(np.concatenate(out).view(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), counts)),
                    pa.array(np.repeat(np.array(sizes, np.int32), counts)),
                    pa.array(np.concatenate([np.arange(c, dtype=np.int32) for c in counts]))],
                    ["gram", "set", "n", "place"])

    return _map_sets(docs, "gram bigint, set bigint, n int, place int", rows)


def _pairs(shared: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct pairs (a, b) of the sets in the columns `x` and `y`, with `a` the smaller, and their sizes."""
    x, y = F.struct(f"{x}.set", f"{x}.n"), F.struct(f"{y}.set", f"{y}.n")
    return shared.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).select(
        F.col("a.set").alias("a"), F.col("a.n").alias("a_n"), F.col("b.set").alias("b"), F.col("b.n").alias("b_n")).distinct()


def _close(pairs: DataFrame, parities: DataFrame) -> DataFrame:
    """The `pairs` without those whose parities differ in more bits than linked sets may in n-grams."""
    for side in "ab":
        pairs = pairs.join(parities.select(F.col("set").alias(side), F.array(*PARITIES).alias(f"{side}_bits")), side)
    differing = sum((F.bit_count(F.col("a_bits")[i].bitwiseXOR(F.col("b_bits")[i])) for i in range(len(PARITIES))), F.lit(0))
    return pairs.where(differing * (100 + PERCENT) <= (100 - PERCENT) * (F.col("a_n") + F.col("b_n"))).select("a", "a_n", "b", "b_n")


def _linked(pairs: DataFrame, docs: DataFrame, table: DataFrame, loads: np.ndarray) -> DataFrame:
    """Those of the written `pairs` whose sets link. Every `a` is looked up in a prefix tree of those it
    faces. The n-grams are taken again from one document of each set."""
    spark = pairs.sparkSession
    # Pairs go to the block of the smallest set that `a` is compared with, so sets that all meet each other
    # are sent there once. A block that is too large is split into the trees of each `a`.
    smallest = pairs.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("smallest"))
    placed = materialize(spark, pairs.join(smallest, F.col("a") == F.col("node"), "left").withColumn(
        "home", F.coalesce("smallest", "a")), "placed")
    sizes = placed.select("home", "b", "b_n").distinct().groupBy("home").agg(F.sum("b_n").alias("grams"))
    trees = pairs.groupBy("a").agg(F.ceil(F.sum("b_n") / TREE_GRAMS).alias("trees"))
    faced = materialize(spark, placed.join(trees, "a").join(sizes, "home").select(
        F.when(F.col("grams") <= TREE_GRAMS, F.xxhash64("home")).otherwise(
            F.xxhash64("a", F.pmod(F.xxhash64("b"), F.col("trees")))).alias("block"), "a", "a_n", "b", "b_n"), "faced")
    faces = faced.groupBy("block", F.col("a").alias("set")).agg(F.collect_list("b").alias("faces"))
    members = F.array(*[F.struct(F.col(c).alias("set"), F.col(f"{c}_n").alias("n")) for c in "ab"])
    rows = faced.select("block", F.explode(members).alias("s")).select("block", "s.*").distinct().join(faces, ["block", "set"], "left")
    texts_of = table.groupBy("set").agg(F.coalesce(F.min("id"), F.min("row")).alias("row"))
    rows = materialize(spark, rows.join(texts_of, "set"), "blocks")
    tasks = F.lit(1 + (rows.agg(F.sum("n")).first()[0] or 0) // TREE_GRAMS)
    compared = materialize(spark, rows.select("row").distinct(), "compared")

    def with_grams(batches):
        for batch, sets in batches:
            # A row key may stand for several texts; only that of the wanted set counts.
            kept = [(i, _ordered(s, loads)[::-1].view(np.int64)) for i, (s, key) in enumerate(zip(sets, batch.column("set").to_pylist()))
                    if _set_id(s) == key]
            if kept:
                part = batch.select(["block", "set", "faces"]).take(pa.array([k[0] for k in kept]))
                yield pa.record_batch([*part.columns, pa.array([k[1] for k in kept], pa.list_(pa.int64()))], [*part.schema.names, "grams"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in rows.groupby("block"):
            sets = dict(zip(block.set, block.grams))
            for a, faces in zip(block.set, block.faces):
                if faces is not None:
                    found += [(a, int(faces[i])) for i in tree_matches(sets[a], [sets[b] for b in faces])]
        return pd.DataFrame({"a": [f[0] for f in found], "b": [f[1] for f in found]}, dtype="int64")

    texts = docs.join(broadcast_if_small(compared), "row", "left_semi").join(rows, "row")
    sets = _map_sets(texts, "block bigint, set bigint, faces array<bigint>, grams array<bigint>", with_grams)
    found = sets.groupBy(F.pmod(F.xxhash64("block"), tasks)).applyInPandas(compare, "a bigint, b bigint")
    links = materialize(spark, found, "links")
    discard(placed, faced, rows, compared)
    return links


def _can_link(x: str, y: str) -> Column:
    """Whether two sets can link if this is the first n-gram that they share: the shorter rest, with the
    n-gram, must be long enough."""
    rest = F.least(F.expr(f"{x}.n - {x}.place"), F.expr(f"{y}.n - {y}.place"))
    return rest * (100 + PERCENT) >= PERCENT * F.expr(f"{x}.n + {y}.n")


def _apart(shared: DataFrame, groups: DataFrame, full: bool) -> DataFrame:
    """Pairs of sets from different groups that share an n-gram and can link. For each n-gram, sets of
    the group with most of its sets only meet the others, so a large group isn't paired with itself.
    Unless `full`, the others meet just one set of that group, which differs between n-grams."""
    rows = materialize(shared.sparkSession, shared.join(groups, F.col("own.set") == F.col("node"), "left").select(
        "gram", "own", F.coalesce("component", "own.set").alias("group")), "grouped")
    largest = (
        rows.groupBy("gram", "group").agg(F.count("*").alias("sets"))
        .groupBy("gram").agg(F.max_by("group", "sets").alias("main"), F.count("*").alias("groups"))
        .where("groups > 1").select("gram", "main"))
    rows = rows.join(largest, "gram")
    few = rows.where("group <> main").select("gram", F.col("own").alias("x"), F.col("group").alias("x_group"))
    many = rows.select("gram", F.col("own").alias("y"), F.col("group").alias("y_group"), "main")
    if not full:
        turn = F.xxhash64("y.set", F.pmod("gram", F.lit(MEETINGS)))
        many = many.where("y_group = main").groupBy("gram", "y_group").agg(F.min(F.struct(turn, "y")).alias("m")).select(
            "gram", "m.y", "y_group")
    pairs = materialize(shared.sparkSession, _pairs(
        few.join(many, "gram").where("x_group <> y_group").where(_can_link("x", "y")), "x", "y"), "apart")
    discard(rows)
    return pairs


def _between(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The `pairs` of sets that are in different groups."""
    for side in "ab":
        pairs = pairs.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group")), side, "left")
    return pairs.where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "a_n", "b", "b_n")


def _set_groups(rows: DataFrame, table: DataFrame, loads: np.ndarray) -> DataFrame:
    """`node` and `component` of the sets that are linked with others."""
    spark = rows.sparkSession
    same_gram = Window.partitionBy("gram")
    # Most shared n-grams only have two sets, which mostly can't link.
    shared = materialize(spark, _first_grams(rows, loads).select("gram", F.struct("set", "n", "place").alias("own")).withColumns({
        "first": F.min("own").over(same_gram), "last": F.max("own").over(same_gram), "sets": F.count("*").over(same_gram),
    }).where("first.set <> last.set").where((F.col("sets") > 2) | _can_link("first", "last")).drop("last"), "shared-grams")
    parities = materialize(spark, table.select("set", *PARITIES).dropDuplicates(["set"]), "parities")
    near = materialize(spark, _close(_pairs(
        shared.where("own.set <> first.set").where(_can_link("first", "own")), "first", "own"), parities), "near")
    # One comparison for each set connects most of a group. What it leaves apart follows.
    stars = materialize(spark, near.groupBy("b", "b_n").agg(F.min(F.struct("a", "a_n")).alias("least")).select(
        "least.a", "least.a_n", "b", "b_n"), "stars")
    groups = materialize(spark, connected_components(_linked(stars, rows, table, loads)), "groups")
    for full in (False, True):
        # The only pair of an n-gram with two sets is among the near ones if it can link.
        apart = _apart(shared.where("sets > 2"), groups, full)
        pairs = _close(apart.join(stars, ["a", "b"], "left_anti"), parities)
        if full:
            pairs = pairs.union(_between(near.join(stars, ["a", "b"], "left_anti").select(*pairs.columns), groups)).distinct()
        rest = materialize(spark, pairs, "pairs")
        last, groups = groups, materialize(spark, add_links(groups, _linked(rest, rows, table, loads)), "groups")
        discard(apart, rest, last)
    discard(shared, near, stars, parities)
    return groups


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of `docs` its id as `id_col`, `n_shingles` (the size of its set of word 5-grams) and
    `component_id`: the smallest id that is reachable over links of similarity 0.75 or more.

    A-Z count as lower case, and words are what stands between ASCII white space. Equal sets link. A
    text with fewer words has one shingle; a null text or one without words has none and links with
    nothing. Rows with a null id never are a component's id, and have a null one if on their own.
    N-grams and sets are told apart by 64-bit hashes."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # What texts are found by again: the id, or a hash of the text where there is none.
    rows = rows.withColumn("row", F.coalesce("id", F.xxhash64("text")))
    with session_settings(spark, SHORT_LIVED_SHUFFLES | {"spark.sql.execution.arrow.maxRecordsPerBatch": BATCH_ROWS}):
        table = materialize(spark, _set_table(rows), "sets")
        loads = _bucket_loads(table)
        table = table.where("bucket IS NULL").drop("bucket")
        groups = _set_groups(rows, table, loads)

    grouped = table.join(groups, F.col("set") == F.col("node"), "left").select(
        "id", "n", F.coalesce("component", "set").alias("group"))
    smallest = grouped.where("n > 0").groupBy("group").agg(F.min("id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the smallest id of each group of near duplicates, and those with a null id."""
    groups = near_duplicate_groups(docs, id_col, text_col)
    extra = groups.where(F.col("component_id") != F.col(id_col)).select(id_col).distinct()
    return docs.join(materialize(docs.sparkSession, extra, "near-duplicates"), id_col, "left_anti")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
