"""Credentials in texts, judged by how widely each value is copied.

Patterns find candidates; a hash of each candidate's value is then counted over the whole corpus by
distinct repositories and owners. A value that many owners hold is a copied example, such as the
sample key of a manual. One that a single owner holds looks live. Strings that only look random
are reported when they are specific to an owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.workspace import materialize
from marketlake.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "random"]
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Long runs of key characters that hold a digit, a capital and a small letter.
RANDOM = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])"
          r"[A-Za-z0-9+/_-]{20,}")
MIN_ASSIGNED = 12


def _matches(text: Column, pattern: str, kind: int, value_group: int = 0, min_value: int = 1) -> Column:
    """An array of (start, kind, end, digest) of the leftmost non-overlapping matches whose value has
    `min_value` characters. Positions count code points; they follow from the lengths of the
    matches and of the pieces between them."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = whole if value_group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    steps = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(whole, F.length).alias("size"), values.alias("value"))
    item = "struct<start:int,kind:int,end:int,digest:bigint,n:int>"
    spans = F.aggregate(
        F.filter(steps, lambda s: s["size"].isNotNull()),
        F.array().cast(f"array<{item}>"),
        lambda done, s: F.concat(done, F.array(F.struct(
            (F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + s["gap"]).alias("start"),
            F.lit(kind).alias("kind"),
            (F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + s["gap"] + s["size"]).alias("end"),
            F.xxhash64(s["value"]).alias("digest"), F.length(s["value"]).alias("n"),
        ).cast(item))),
    )
    spans = F.transform(F.filter(spans, lambda s: s["n"] >= min_value), lambda s: s.dropFields("n"))
    return F.when(text.rlike(pattern), spans).otherwise(F.array())


def _listed(spans: Column) -> Column:
    """`kind:start:end` of each span, by start and then by kind, joined with commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source", max_owners: int = 1) -> DataFrame:
    """One row for each document: its id as `id_col`, `n_assign`, `n_access`, `n_hex`, `base` (the spans
    of these three kinds), `spans` (with the random-looking strings that at most `max_owners` owners
    hold), `live` (the listed spans whose value at most `max_owners` owners hold) and `copied` (the
    others).

    A repository belongs to its owner; null is a repository and an owner like others. A null text is
    empty and has no spans. Repeated rows are reported once each, and count once for a value."""
    text = F.coalesce(text_col, F.lit(""))
    found = docs.select(
        F.col(id_col).alias("id"), F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner"),
        _matches(text, ASSIGN, 0, value_group=2, min_value=MIN_ASSIGNED).alias("assign"),
        _matches(text, ACCESS, 1).alias("access"), _matches(text, HEX, 2).alias("hex"),
        _matches(text, RANDOM, 3).alias("random"),
    ).withColumn("base", F.concat("assign", "access", "hex")).withColumn(
        "random", F.filter("random", lambda r: ~F.exists(
            "base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    ).withColumn("row", F.monotonically_increasing_id())
    # Texts are read once; what follows needs only the spans.
    found = materialize(docs.sparkSession, found, "secret-spans")

    spans = found.select("row", "repository", "owner", F.explode(F.concat("base", "random")).alias("span"))
    holders = (
        spans.groupBy(F.col("span.digest").alias("digest"), "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("digest").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    judged = (
        spans.withColumn("digest", F.col("span.digest")).join(holders, "digest")
        .withColumn("own", F.col("owners") <= max_owners)
        .where(F.col("own") | (F.col("span.kind") < KINDS.index("random")))
        .groupBy("row").agg(
            F.collect_list("span").alias("spans"),
            F.collect_list(F.when(F.col("own"), F.col("span"))).alias("live"),
            F.collect_list(F.when(~F.col("own"), F.col("span"))).alias("copied"))
    )
    none = F.lit("")
    return found.join(judged, "row", "left").select(
        F.col("id").alias(id_col),
        *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        _listed(F.col("base")).alias("base"),
        *[F.coalesce(_listed(F.col(c)), none).alias(c) for c in ("spans", "live", "copied")])


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document; each document is a repository of its source."""
    found = scan_secrets(read_table(spark, data_dir, "documents", ["doc_id", "source", "text"]))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"),
                        "spans", "live", "copied")
