"""Document fingerprints that tell how much two versions differ.

A text is cut into paragraphs, and each paragraph's digest is added to three cells of an invertible
Bloom lookup sketch. Subtracting the sketches of two versions cancels all common paragraphs; what is
left is peeled: a cell that holds a single digest reveals it, and removing that digest from its
other cells uncovers more. Sketches are small and too small ones fail to peel, so the comparison is
then repeated with larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators.numbering import number_rows
from marketlake.plans.workspace import materialize
from marketlake.sources.tables import read_table

#: Cells in each third of a sketch, in the order in which the sizes are tried.
SIZES = (8, 32, 128)
_PEEL_ROUNDS = 24
_CELL = "struct<n:int,keys:bigint,checks:bigint>"
#: Documents whose successor is looked up together.
_BLOCK = 512


def piece_length(text: Column) -> Column:
    """Paragraphs longer than this are cut: a 16th of the text, rounded up to a power of two."""
    return F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.length(text), F.lit(512)) / 16))).cast("int")


def paragraph_digests(text: Column, longest: Column) -> Column:
    """Distinct digests of the text's paragraphs, long ones in pieces of `longest` characters."""
    pattern = F.concat(F.lit("[^\\n]{1,"), longest, F.lit("}"))
    return F.array_distinct(F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda p: F.xxhash64(p)))


def _cell(digest: Column, third: int, size: int) -> Column:
    return F.pmod(F.shiftright(digest, 20 * third), F.lit(size)) + third * size


def _check(digest: Column) -> Column:
    return F.xxhash64(digest)


def sketch(digests: Column, size: int) -> Column:
    """Three times `size` cells, each with the number of digests in it, their XOR and the XOR of
    their hashes."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).alias("keys"), F.lit(0).alias("checks")).cast(_CELL)

    def part(third: int) -> Column:
        placed = F.transform(digests, lambda d: F.struct(_cell(d, third, size).alias("cell"), d.alias("digest")))
        return _let(placed, lambda all_placed: F.transform(
            F.sequence(F.lit(third * size), F.lit((third + 1) * size - 1)), lambda i: F.aggregate(
                F.filter(all_placed, lambda p: p["cell"] == i), empty, lambda c, p: _plus(c, F.lit(1), p["digest"]))))

    return F.concat(*[part(third) for third in range(3)])


def _plus(cell: Column, n: Column, digest: Column) -> Column:
    return F.struct((cell["n"] + n).alias("n"), cell["keys"].bitwiseXOR(digest).alias("keys"),
                    cell["checks"].bitwiseXOR(_check(digest)).alias("checks")).cast(_CELL)


def _let(value: Column, body) -> Column:
    """`body` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def differing(a: Column, b: Column, size: int) -> Column:
    """How many digests two sketches of `size` differ in, found by peeling; null if that fails."""
    rest = F.zip_with(a, b, lambda x, y: F.struct(
        (x["n"] - y["n"]).alias("n"), x["keys"].bitwiseXOR(y["keys"]).alias("keys"),
        x["checks"].bitwiseXOR(y["checks"]).alias("checks")).cast(_CELL))

    def peel(state: Column) -> Column:
        single = F.array_distinct(F.transform(
            F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["checks"] == _check(c["keys"]))),
            lambda c: F.struct(c["keys"].alias("digest"), c["n"].alias("sign"), *[
                _cell(c["keys"], t, size).alias(f"cell{t}") for t in range(3)])))
        return _let(single, lambda found: F.struct(
            F.when(F.size(found) == 0, state["cells"]).otherwise(F.transform(state["cells"], lambda c, i: F.aggregate(
                F.filter(found, lambda f: (f["cell0"] == i) | (f["cell1"] == i) | (f["cell2"] == i)),
                c, lambda left, f: _plus(left, -f["sign"], f["digest"])))).alias("cells"),
            (state["found"] + F.size(found)).alias("found"), (F.size(found) > 0).alias("going")))

    start = F.struct(rest.alias("cells"), F.lit(0).alias("found"), F.lit(True).alias("going"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(_PEEL_ROUNDS)), start,
                      lambda s, _: F.when(s["going"], peel(s)).otherwise(s))
    return _let(end, lambda s: F.when(F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["keys"] == 0)), s["found"]))


def likeness(a: Column, b: Column, sizes: tuple[int, ...] = SIZES) -> Column:
    """Shared digests of two sets as a part of all their digests, by sketches of rising size; 1 for
    two empty sets. Sets that differ in more digests than the largest sketch can tell are counted
    directly."""
    tries = [differing(sketch(a, s), sketch(b, s), s) for s in sizes]
    direct = F.size(F.array_except(a, b)) + F.size(F.array_except(b, a))
    return _let(F.coalesce(*tries, direct), lambda d: F.coalesce(
        F.try_divide(F.size(a) + F.size(b) - d, F.size(a) + F.size(b) + d), F.lit(1.0)))


def fingerprint(digests: Column) -> Column:
    """The smallest sketch as text: count, keys and hashes of each cell."""
    return F.array_join(F.transform(sketch(digests, SIZES[0]), lambda c: F.when(c["n"] == 0, "").otherwise(
        F.concat_ws(".", c["n"], F.hex(c["keys"]), F.hex(c["checks"])))), "|")


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, `text` and `next_text`, the text of the document with the next larger id; after the last
    comes the first. Null ids come first, repeated ids are in the order of their texts, and null
    texts are empty.

    Texts are shuffled once, in blocks of neighbouring ids. The first document of each block is also
    sent to the block before."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn(
        "block", F.coalesce(F.floor(F.col("id") / _BLOCK), F.lit(-(2 ** 60))))
    firsts = number_rows(rows.groupBy("block").agg(F.min("id").alias("first")), ["block"], out="seq_no")
    n = firsts.count()
    before = firsts.select(F.pmod(F.col("seq_no") - 1, F.lit(max(n, 1))).alias("seq_no"), F.col("first"))
    links = materialize(docs.sparkSession, firsts.select("seq_no", F.col("block").alias("to_block")).join(
        before, "seq_no").select("first", "to_block"), "block-links")
    guests = rows.join(links, F.col("id").eqNullSafe(F.col("first"))).select(
        "id", "text", F.col("to_block").alias("block"), F.lit(True).alias("guest"))
    order = Window.partitionBy("block").orderBy("guest", "id", "text")
    return (
        rows.withColumn("guest", F.lit(False)).unionByName(guests)
        .withColumn("next_text", F.lead("text").over(order)).where("NOT guest").select("id", "text", "next_text"))


def document_fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, in which the start of the next document
    replaces the last quarter, and how near the document is to that version and to the next one."""
    rows = with_next_text(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    replaced = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 4) as int))"),
                      F.substring(F.col("next_text"), F.lit(1), replaced))
    digests = rows.withColumn("edited", edited).withColumn("longest", piece_length(F.col("text"))).select(
        F.col("id").alias("doc_id"), F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        paragraph_digests(F.col("text"), F.col("longest")).alias("own"),
        paragraph_digests(F.col("edited"), F.col("longest")).alias("new"),
        paragraph_digests(F.col("edited"), piece_length(F.col("edited"))).alias("new_own"),
        paragraph_digests(F.col("next_text"), F.col("longest")).alias("next"))
    return digests.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("new_own")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("new")).alias("near_edited"), 
        # Neighbours seldom share anything, which the smallest sketch can't hold.
        likeness(F.col("own"), F.col("next"), SIZES[1:]).alias("near_next"))
