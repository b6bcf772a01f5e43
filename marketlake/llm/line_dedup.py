"""Removing lines that occur again, also with small changes, anywhere in a corpus.

A line is described by its character shingles. MinHash signatures of these are cut into bands, lines
that agree in a band are compared by the Jaccard similarity of their whole sets of shingles, and
similar lines are joined into components. One line of each component stays: the first by document id
and line number.

Links are only needed between components. The lines of a band first meet one of them, then one of its
largest component, and all that is still apart after that is compared pair by pair.

Hashes are computed on Arrow batches, all else is a DataFrame operation. Only lines that share a band are
shuffled as texts, once, to find their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.components import add_links, connected_components
from marketlake.llm.joins import broadcast_if_small
from marketlake.plans.workspace import SHORT_LIVED_SHUFFLES, discard, materialize, session_settings
from marketlake.sources.tables import read_table

#: Lines are similar from this Jaccard similarity of their shingles on.
SIMILARITY = 0.8
#: Hashes of each band, and bands of a line. At the similarity above they find 99.4 % of the pairs, at 0.9 all but
#: one in 400,000. With fewer hashes to a band, lines of one language that only share common syllables would
#: meet so often that their pairs outgrow the corpus.
BAND_HASHES, BANDS = 6, 17
#: Hashes of a signature.
HASHES = BAND_HASHES * BANDS
#: Numbers of a sketch. Each keeps 4 bits of 16 hashes.
SKETCH = [f"s{part}" for part in range(HASHES // 16)]
#: Characters of a shingle. One begins at every position, so a changed letter alters no more than 5. A line
#: shorter than that is a shingle itself.
SHINGLE = 5
#: Lines whose hashes are computed together: few enough for the processor's cache.
SLICE = 128
#: Odd numbers. Multiplying by one brings all hashes of 32 bits into another order.
_FACTORS = np.array([Random(i).getrandbits(32) | 1 for i in range(SHINGLE + HASHES)], np.uint32)


def _shingle_hashes(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the shingles of all lines one after another, and where each line begins."""
    texts = [line.decode("utf-8", "replace") for line in lines]
    length = np.array([len(t) for t in texts])
    gap = SHINGLE - 1
    codes = np.frombuffer("".join(t + "\0" * gap for t in texts).encode("utf-32-le"), np.uint32)
    n = len(codes) - gap
    hashes = codes[:n] * _FACTORS[0]
    for i in range(1, SHINGLE):
        hashes += codes[i:n + i] * _FACTORS[i]
    hashes ^= hashes >> np.uint32(15)
    hashes *= _FACTORS[0]
    hashes ^= hashes >> np.uint32(13)
    count = np.maximum(length - gap, 1)
    starts = np.cumsum(count) - count
    # Shingles that run into the gap after a line are left out.
    gaps = np.cumsum(length + gap) - length - gap - starts
    return hashes[np.repeat(gaps, count) + np.arange(count.sum())], starts


def _min_hashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest hashes of each line in `HASHES` orders, one row for each order."""
    out = np.empty((HASHES, len(starts)), np.uint32)
    ordered = np.empty_like(hashes)
    for i in range(HASHES):
        np.multiply(hashes, _FACTORS[SHINGLE + i], out=ordered)
        np.minimum.reduceat(ordered, starts, out=out[i])
    return out


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys of some different lines, their shingles' hashes, and where those of each line begin."""
    for batch in batches:
        keys, first = np.unique(batch.column("key").to_numpy(), return_index=True)
        lines = batch.column("line").take(pa.array(first))
        for i in range(0, len(keys), SLICE):
            yield keys[i:i + SLICE], *_shingle_hashes(lines[i:i + SLICE].to_pylist())


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`band` and `key` for every band of each line."""
    for keys, hashes, starts in _slices(batches):
        least = _min_hashes(hashes, starts).reshape(BANDS, BAND_HASHES, -1).astype(np.uint64)
        band = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(keys), axis=1)
        for i in range(BAND_HASHES):
            band = (band ^ least[:, i]) * np.uint64(0x9E3779B97F4A7C15)
            band ^= band >> np.uint64(31)
        yield pa.RecordBatch.from_arrays([pa.array(band.ravel().view(np.int64)), pa.array(np.tile(keys, BANDS))], ["band", "key"])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`key`, the number `n` of different shingles, the sketch and the `shingles` of each line."""
    for keys, hashes, starts in _slices(batches):
        bits = (_min_hashes(hashes, starts)[:16 * len(SKETCH)] >> np.uint32(8)).astype(np.uint64) & np.uint64(15)
        sketch = np.bitwise_or.reduce(bits.reshape(len(SKETCH), 16, -1) << np.arange(0, 64, 4, dtype=np.uint64)[:, None], axis=1)
        line = np.repeat(np.arange(len(keys), dtype=np.uint64), np.diff(starts, append=len(hashes)))
        sets = np.unique(line << np.uint64(32) | hashes)
        ends = np.searchsorted(sets, np.arange(len(keys) + 1, dtype=np.uint64) << np.uint64(32)).astype(np.int32)
        shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(sets.astype(np.uint32).view(np.int32)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(np.diff(ends)), *[pa.array(s.view(np.int64)) for s in sketch], shingles],
            ["key", "n", *SKETCH, "shingles"])


def _most_differing(similarity: float) -> int:
    """How many sketched hashes differ at most between similar lines, but for one pair in 100 million."""
    p = (1 - similarity) * 15 / 16
    tail, n = 0.0, 16 * len(SKETCH)
    while n > 0 and (tail := tail + comb(16 * len(SKETCH), n) * p**n * (1 - p)**(16 * len(SKETCH) - n)) < 1e-8:
        n -= 1
    return n


def _may_be_similar(x: str, y: str, similarity: float) -> Column:
    """Whether two lines have close enough numbers of shingles, and sketches that differ in few enough hashes."""
    differing = F.lit(0)
    for part in SKETCH:
        bits = F.col(f"{x}.{part}").bitwiseXOR(F.col(f"{y}.{part}"))
        for shift in (1, 2):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        differing = differing + F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return (F.least(f"{x}.n", f"{y}.n") >= similarity * F.greatest(f"{x}.n", f"{y}.n")) & (differing <= _most_differing(similarity))


def _pairs(x: str, y: str) -> list[Column]:
    """The keys `a` < `b` of two lines, and their numbers of shingles."""
    return [f(f"{x}.key", f"{y}.key").alias(c) for f, c in ((F.least, "a"), (F.greatest, "b"))] + [
        (F.col(f"{x}.n") + F.col(f"{y}.n")).alias("n")]


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`id`, `line_no` from 0, `line` and `key`, a hash of the line, for all lines with a word in them."""
    return (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
        .where(F.btrim("line", F.lit(" \t\r\v\f")) != "").withColumn("key", F.xxhash64("line")))


def _shared_bands(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`band`, `own` (the key, size and sketch of a line), `first` (those of the band's smallest key) and `lines` (how
    many the band has) for all bands with several lines; and these lines with their shingles. Most lines share no band."""
    spark = lines.sparkSession
    texts = lines.select("key", F.col("line").cast("binary").alias("line"))
    same = Window.partitionBy("band")
    keys = materialize(spark, texts.mapInArrow(_bands, "band long, key long").withColumns(
        {"first": F.min("key").over(same), "last": F.max("key").over(same)}).where("first <> last").select("band", "key").distinct(), "shared-keys")
    wanted = materialize(spark, keys.select("key").distinct(), "compared-lines")
    sketch = ", ".join(f"{s} long" for s in SKETCH)
    sets = materialize(spark, texts.join(broadcast_if_small(wanted), "key", "left_semi").dropDuplicates(["key"]).mapInArrow(
        _described, f"key long, n int, {sketch}, shingles array<int>"), "line-shingles")
    shared = materialize(spark, keys.join(sets.select("key", F.struct("key", "n", *SKETCH).alias("own")), "key").select(
        "band", "own").withColumns({"first": F.min("own").over(same), "lines": F.count("*").over(same)}), "shared-bands")
    discard(keys, wanted)
    return shared, sets


def _apart(shared: DataFrame, groups: DataFrame, similarity: float, full: bool) -> DataFrame:
    """Pairs of lines that share a band, may be similar and are in different components. Lines of the
    component with most lines of a band only meet the others. Unless `full`, the others meet just one
    line of that component, which differs between bands."""
    rows = materialize(shared.sparkSession, shared.join(groups, F.col("own.key") == F.col("node"), "left").select(
        "band", "own", F.coalesce("component", "own.key").alias("group")), "grouped-lines")
    largest = (
        rows.groupBy("band", "group").agg(F.count("*").alias("lines"))
        .groupBy("band").agg(F.max_by("group", F.struct("lines", F.xxhash64("band", "group"))).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1").select("band", "main"))
    rows = rows.join(largest, "band")
    few = rows.where("group <> main").select("band", F.col("own").alias("x"), F.col("group").alias("x_group"))
    many = rows.select("band", F.col("own").alias("y"), F.col("group").alias("y_group"), "main")
    if not full:
        many = many.where("y_group = main").groupBy("band", "y_group").agg(
            F.min(F.struct(F.xxhash64("y.key", "band"), "y")).alias("m")).select("band", "m.y", "y_group")
    pairs = materialize(shared.sparkSession, few.join(many, "band").where("x_group <> y_group").where(
        _may_be_similar("x", "y", similarity)).select(
        *_pairs("x", "y")).distinct(), "line-pairs")
    discard(rows)
    return pairs


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of the written `pairs` (a, b, and their shingles' number n) whose lines are similar."""
    spark = sets.sparkSession
    # The sets of `a` are shuffled once for each pair. Pairs are compared in turns, so that these copies never
    # take much more space than the sets themselves.
    sent, stored = pairs.agg(F.sum("n")).first()[0] or 0, sets.agg(F.sum("n")).first()[0] or 1
    turns = max(1, -(-sent // (2 * stored)))
    a, b = (sets.select(F.col("key").alias(c), F.col("shingles").alias(f"{c}_shingles")) for c in "ab")
    # Similar if shared >= similarity * (n - shared), written so that the shared shingles are counted once.
    enough = F.size(F.array_intersect("a_shingles", "b_shingles")) * (1 + similarity) >= similarity * F.col("n") - 1e-6
    links = [materialize(spark, pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(turns)) == turn).join(a, "a").join(b, "b").where(
        enough).select("a", "b"), "line-links") for turn in range(turns)]
    discard(pairs)
    return reduce(DataFrame.union, links)


def similar_lines(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`node` and `component` for the keys of lines that are similar to others. All similar lines that share a
    band are in one component."""
    spark = lines.sparkSession
    shared, sets = _shared_bands(lines)
    stars = materialize(spark, shared.where("own.key <> first.key").where(
        _may_be_similar("first", "own", similarity)).select(*_pairs("first", "own")).distinct(), "line-pairs")
    groups = materialize(spark, connected_components(_linked(stars, sets, similarity)), "line-groups")
    for full in (False, True):
        # The two lines of a smaller band have met.
        links = _linked(_apart(shared.where("lines > 2"), groups, similarity, full), sets, similarity)
        last, groups = groups, materialize(spark, add_links(groups, links), "line-groups")
        discard(last)
    discard(shared, sets)
    return groups


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, `line_no`, `kept_id` and `kept_line_no` for each line to remove: the place of the line, and
    that of the similar line that stays."""
    lines = _lines(docs, id_col, text_col)
    with session_settings(docs.sparkSession, SHORT_LIVED_SHUFFLES):
        places = materialize(docs.sparkSession, lines.select("id", "line_no", "key"), "line-places")
        groups = similar_lines(lines, similarity)
    grouped = places.join(groups, F.col("key") == F.col("node"), "left").select(
        "id", "line_no", F.coalesce("component", "key").alias("group"))
    kept = grouped.groupBy("group").agg(F.min(F.struct("id", "line_no")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    return grouped.join(kept, "group").where(F.struct("id", "line_no") != F.col("kept")).select(
        "id", "line_no", F.col("kept.id").alias("kept_id"), F.col("kept.line_no").alias("kept_line_no"))


def dedup_lines(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text",
                removed_col: str | None = "removed_lines") -> DataFrame:
    """The rows of `docs` with only the first of all similar lines left in their text, and the number of
    lines removed in `removed_col`, which replaces a column of that name; None leaves it out.

    Lines without a word stay. A null text stays null. Rows with a null id are left as they are and
    not compared; rows that repeat an id count as one document and lose the same lines."""
    removed = repeated_lines(docs, similarity, id_col, text_col).groupBy(F.col("id").alias("r_id")).agg(
        F.collect_set("line_no").alias("r_lines"))
    kept = [c for c in docs.columns if c != removed_col]
    # In a column of its own, the input can have any names.
    row = F.col("row")
    text = F.when(F.col("r_lines").isNull(), row[text_col]).otherwise(F.array_join(
        F.filter(F.split(row[text_col], "\n"), lambda _, i: ~F.array_contains("r_lines", i)), "\n"))
    out = [(text if c == text_col else row[c]).alias(c) for c in kept]
    if removed_col:
        out.append(F.greatest(F.size("r_lines"), F.lit(0)).alias(removed_col))
    return docs.select(F.struct(*kept).alias("row")).join(
        removed.hint("shuffle_hash"), row[id_col] == F.col("r_id"), "left").select(*out)


def unique_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that an earlier document or line already has."""
    return dedup_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
