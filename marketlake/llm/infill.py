"""Fill-in-the-middle training texts: each text is cut at two unit boundaries and its parts are put in
another order, so that a model learns to write the part in between.

A task takes a batch of texts as one run of bytes and gives every byte a class: inside a character,
ordinary, end of a sentence, or line feed. A wavelet matrix over the classes answers how many bytes of a
class come before any position. The sum over the classes that end a unit is the number of unit ends, so
a bisection on it finds each cut, for all texts of the batch at once and without splitting any text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.tables import read_table

INSIDE, PLAIN, SENTENCE, LINE = range(4)
#: The byte classes that end a unit. A text's last unit may lack its end.
UNITS = {"line": [LINE], "sentence": [SENTENCE, LINE]}
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_WORD = 64
_CUTS = "struct<n:bigint,first:bigint,second:bigint>"


class WaveletMatrix:
    """Ranks of small integer codes: how often a code occurs before a position. Takes about three bits of
    memory for each code and bit."""

    def __init__(self, codes: np.ndarray, n_bits: int):
        self.n_bits = n_bits
        self._levels = []
        for level in reversed(range(n_bits)):
            bits = (codes >> level) & 1
            packed = np.packbits(bits, bitorder="little")
            words = np.zeros(len(codes) // _WORD + 1, dtype="<u8")
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self._levels.append((words, before, len(codes) - int(before[-1])))
            codes = np.concatenate([codes[bits == 0], codes[bits == 1]])

    def rank(self, code: int, positions: np.ndarray) -> np.ndarray:
        """The number of times `code` stands before each position."""
        start, end = np.zeros_like(positions), positions
        for depth, (words, before, n_zeros) in enumerate(self._levels):
            ones = [before[p // _WORD] + np.bitwise_count(
                words[p // _WORD] & ((np.uint64(1) << (p % _WORD).astype(np.uint64)) - np.uint64(1))) for p in (start, end)]
            if code >> (self.n_bits - 1 - depth) & 1:
                start, end = n_zeros + ones[0], n_zeros + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return end - start


def _byte_classes() -> np.ndarray:
    classes = np.full(256, PLAIN, dtype=np.uint8)
    classes[0x80:0xC0] = INSIDE  # the second to last bytes of a character in UTF-8
    classes[[ord(c) for c in ".!?"]] = SENTENCE
    classes[ord("\n")] = LINE
    return classes


def cut_texts(texts: pa.Array, first_draw: np.ndarray, second_draw: np.ndarray, unit: str = "line"):
    """For each text: its number of units n, and the code points before each of two cuts. The cuts follow
    (draw mod (n + 1)) units, the smaller number first."""
    texts = texts.cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[edges[0]:edges[-1]]
    start, end = edges[:-1] - edges[0], edges[1:] - edges[0]
    classes = _byte_classes()[data]
    matrix = WaveletMatrix(classes, 2)

    def unit_ends(positions: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(c, positions) for c in UNITS[unit])

    ends_before = unit_ends(start)
    n_ends = unit_ends(end) - ends_before
    filled = end > start
    unfinished = np.zeros(len(texts), dtype=bool)
    unfinished[filled] = ~np.isin(classes[end[filled] - 1], UNITS[unit])
    n = n_ends + unfinished
    draws = np.sort(np.stack([first_draw % (n + 1), second_draw % (n + 1)]), axis=0)

    def code_points(position: np.ndarray) -> np.ndarray:
        return (position - matrix.rank(INSIDE, position)) - (start - matrix.rank(INSIDE, start))

    cuts = []
    for units in draws:
        low, high = start.copy(), end.copy()  # the cut is the first position with `units` ends before it
        while (low < high).any():
            middle = (low + high) // 2
            short = unit_ends(middle) - ends_before < units
            low, high = np.where(short & (low < high), middle + 1, low), np.where(short, high, middle)
        cuts.append(code_points(low))
    return n, cuts[0], cuts[1]


def _cutter(unit: str):
    @F.arrow_udf(_CUTS)
    def cut(texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array) -> pa.Array:
        columns = cut_texts(texts, first_draw.to_numpy(zero_copy_only=False), second_draw.to_numpy(zero_copy_only=False), unit)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "first", "second"])

    return cut


def _draw(digest: Column, number: int) -> Column:
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, rate: int = 100,
                   spm_rate: int = 50, unit: str = "line", out_col: str = "infill") -> DataFrame:
    """`docs` with a struct column `out_col`: n (units of the text), form, prefix_chars and middle_chars (code
    points, null if plain), and output, the text to train on.

    `rate` percent of the texts are cut, and `spm_rate` percent of those start with the suffix (form `spm`)
    instead of the prefix (`psm`). Every draw follows from `seed` and the id alone; equal ids draw alike and a
    null id counts as empty text. Empty texts, null ones and those that hold a marker stay as they are
    (`plain`, null as empty). A column that is already called `out_col` is replaced."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != out_col]).alias("row"),
                       text.alias("text"), digest.alias("digest"))
    rows = rows.select("row", "text", "digest", _cutter(unit)("text", _draw(F.col("digest"), 0), _draw(F.col("digest"), 1)).alias("cut"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (F.when((F.col("text") == "") | marked | (_draw(F.col("digest"), 2) % 100 >= rate), "plain")
            .when(_draw(F.col("digest"), 3) % 100 < spm_rate, "spm").otherwise("psm"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", second + 1, F.length("text")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, second - first))
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(
        F.concat(suffix, prefix, middle))
    cut = F.col("form") != "plain"
    return rows.withColumn("form", form).select("row.*", F.struct(
        F.col("cut.n").alias("n"), "form", F.when(cut, F.col("cut.first")).alias("prefix_chars"),
        F.when(cut, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output")).alias(out_col))


def restore(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` gave this output and form."""
    middle = F.substring_index(output, MIDDLE, -1)
    rest = F.substring_index(output, MIDDLE, 1)
    psm = F.concat(F.substring_index(F.substring_index(rest, PREFIX, -1), SUFFIX, 1), middle, F.substring_index(rest, SUFFIX, -1))
    spm = F.concat(F.substring_index(rest, PREFIX, -1), middle, F.substring_index(F.substring_index(rest, SUFFIX, -1), PREFIX, 1))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)


def infill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a training text cut at lines, with digests of the output and of the text rebuilt from it."""
    cut = fill_in_middle(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "infill.n", "infill.form", "infill.prefix_chars", "infill.middle_chars",
                      F.sha2(F.col("infill.output"), 256).alias("output_sha256"),
                      F.sha2(restore(F.col("infill.output"), F.col("infill.form")), 256).alias("restored_sha256"))
