"""Finding benchmark items in documents, also slightly edited ones.

An item may occur with up to `error_rate` edits for each of its characters. Cut into one piece more
than it may have edits, at least one piece must occur unchanged (the pigeonhole principle). Each
task therefore looks for all pieces in one pass over the text, and measures the edit distance with
Myers' bit-parallel method only around the hits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.sources.tables import read_table

#: Characters of benchmark text that one pass looks for; a larger benchmark takes several passes.
BLOCK_CHARS = 4_000_000

_WORD = re.compile(r"[^\W_]+")
_MATCHES = T.ArrayType(T.StructType().add("item", T.LongType()).add("distance", T.IntegerType())
                       .add("start", T.IntegerType()).add("end", T.IntegerType()))


def normalize(text: str) -> str:
    """The words in lower case, each between single spaces."""
    return f" {' '.join(_WORD.findall(text.lower()))} "


def piece_bounds(length: int, errors: int) -> list[tuple[int, int]]:
    """`errors` + 1 pieces of almost equal length that cover `length` characters."""
    cuts = [length * i // (errors + 1) for i in range(errors + 2)]
    return list(zip(cuts, cuts[1:]))


def best_match(pattern: str, text: str, errors: int) -> tuple[int, int] | None:
    """(edit distance, end) of the substring of `text` nearest to `pattern`, the first one among
    equals; None if all take more than `errors` edits.

    Each bit of the integers stands for a row of the distance table: `up` and `down` mark where it
    rises and falls from the row above."""
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance, best = full, 0, len(pattern), None
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        diagonal = ((((same & up) + up) ^ up) | same | down) & full
        rise, fall = (down | ~(diagonal | up)) & full, up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = (fall | ~(diagonal | rise)) & full, rise & diagonal
        if distance <= errors and (best is None or distance < best[0]):
            best = distance, end
    return best


def item_finder(items: list[tuple[int, str]], error_rate: float) -> Callable[[str], list[tuple[int, int, int, int]]]:
    """A function that lists (item, distance, start, end) of the items found in a text: the nearest
    match of each, with its place in code points of the text. Several texts of one item are found each."""
    patterns = {number: normalize(text) for number, (_, text) in enumerate(items)}
    patterns = {number: p for number, p in patterns.items() if p.strip()}
    budgets = {number: int(len(p) * error_rate) for number, p in patterns.items()}
    pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for number, p in patterns.items():
        for a, b in piece_bounds(len(p), budgets[number]):
            pieces[p[a:b]].append((number, b))
    if not pieces:
        return lambda text: []
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, places)
    automaton.make_automaton()

    def find(text: str) -> list[tuple[int, int, int, int]]:
        flat = normalize(text)
        starts: dict[int, set[int]] = defaultdict(set)
        for end, places in automaton.iter(flat):
            for number, offset in places:
                starts[number].add(end + 1 - offset)
        found = []
        for number, at in starts.items():
            pattern, errors, best = patterns[number], budgets[number], None
            reach, spans = 0, []
            for s in sorted(at):  # overlapping surroundings are looked at together
                a, b = max(0, s - errors), min(len(flat), s + len(pattern) + errors)
                if spans and a < reach:
                    spans[-1][1] = b
                else:
                    spans.append([a, b])
                reach = b
            for a, b in spans:
                exact = flat.find(pattern, a, b)
                match = (0, exact - a + len(pattern)) if exact >= 0 else best_match(pattern, flat[a:b], errors)
                if match and (best is None or match[0] < best[0]):
                    best = match[0], a + match[1]
            if best:
                found.append((items[number][0], best[0], max(0, best[1] - len(pattern)), best[1]))
        if found:
            words = [m.span() for m in _WORD.finditer(text)]
            word_at = lambda place: min(flat.count(" ", 0, place + 1) - 1, len(words) - 1)
            found = [(item, d, words[max(0, word_at(a))][0], words[max(0, word_at(b - 2))][1])
                     for item, d, a, b in found]
        return sorted(found)

    return find


def _finder_column(items: list[tuple[int, str]], error_rate: float, text: Column) -> Column:
    def find_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = item_finder(items, error_rate)
        for texts in batches:
            yield texts.map(find)

    find_all.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(find_all, _MATCHES)(text)


def leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text") -> Column:
    """A column for `docs`: an array of (item, distance, start, end), one for each benchmark text that
    the text contains, with its number of edits and its place in code points.

    Case, punctuation and white space do not count. Null and empty texts contain nothing; items
    without a letter or digit, and items whose text or id is null, are nowhere. The benchmark is
    read in blocks of bounded size, each searched in its own pass."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).dropna().distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARS
    text = F.coalesce(text_col, F.lit(""))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        found.append(_finder_column(sorted((r.item, r.text) for r in rows), error_rate, text))
    return found[0] if blocks == 1 else F.concat(*found)


def decontaminate(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose text contains no benchmark item."""
    return docs.where(F.size(leaks(docs, benchmark, error_rate, text_col)) == 0)


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its number of edits and its place."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.inline(found)).withColumnRenamed("item", "item_id")
