"""Allow and block rules for URLs, matched by host suffix and path prefix.

Each URL is expanded into the expressions that a rule for it could have (every suffix of its host
with every folder of its path). The expressions are hashed and joined with the rules on a short
prefix of the hash, so the join key stays small however long the rules are; the full digest and
the rest of the rule's path are confirmed afterwards, and the longest fitting rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.tables import read_table

#: (host, path, verdict) of the default rules.
DEFAULT_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PREFIX_HEX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """The part of a path up to and with its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def rules_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = DEFAULT_RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Every row of `pages` with `host`, `path`, `rule` and `verdict`.

    `rules` has host, path and verdict ("allow" or "block"). A rule fits its host and all
    subdomains when the URL's path starts with the rule's path. The rule with the longest host and
    path together wins; among equally long ones that with the longer host, then a block. Without a
    fitting rule, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. Equal URLs are judged once.
    Rules with a null host, path or verdict fit nothing. Columns of `pages` that have the name of a
    result column are replaced."""
    rules = rules.select(
        F.translate("host", _UPPER, _LOWER).alias("r_host"), F.col("path").alias("r_path"),
        F.col("verdict").alias("r_verdict"), _folder(F.col("path")).alias("r_folder"),
    ).dropna()
    # No URL needs longer expressions than the longest rules have.
    labels, folders = rules.agg(
        F.max(F.size(F.split("r_host", r"\."))), F.max(F.size(F.split("r_folder", "/")) - 1)
    ).first()
    keyed_rules = rules.withColumn("r_digest", _digest(F.col("r_host"), F.col("r_folder"))).withColumn(
        "key", F.substring("r_digest", 1, _PREFIX_HEX_DIGITS))

    urls = pages.select(F.col(url_col).alias("u")).distinct().withColumns(
        {"host": url_host(F.col("u")), "path": url_path(F.col("u"))})
    host_parts, path_parts = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(host_parts), F.lit(labels or 1))),
        lambda n: F.array_join(F.slice(host_parts, -n, n), "."))
    depth = F.least(F.size(path_parts) - 1, F.lit(folders or 0))
    prefixes = F.transform(
        F.sequence(F.lit(0), depth),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(path_parts, 1, n), "/"), F.lit("/"))))
    expressions = (
        urls.select("u", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("u", "path", "suffix", F.explode("prefixes").alias("prefix"))
        .select("u", "path", _digest(F.col("suffix"), F.col("prefix")).alias("digest"))
        .withColumn("key", F.substring("digest", 1, _PREFIX_HEX_DIGITS))
    )
    best = (
        expressions.join(keyed_rules, "key")
        .where((F.col("digest") == F.col("r_digest")) & F.col("path").startswith(F.col("r_path")))
        .groupBy("u")
        .agg(F.max(F.struct(
            (F.length("r_host") + F.length("r_path")).alias("length"), F.length("r_host").alias("host_length"),
            (F.col("r_verdict") == "block").alias("blocks"),
            F.concat("r_host", "r_path").alias("rule"), F.col("r_verdict").alias("verdict"),
        )).alias("best"))
        .select(F.col("u").alias("judged"), "best.rule", "best.verdict")
    )
    kept = [c for c in pages.columns if c == url_col or c not in ("host", "path", "rule", "verdict")]
    row = F.col("row")  # in a column of its own, the input can have any names
    return (
        pages.select(F.struct(*kept).alias("row")).join(best, row[url_col] == F.col("judged"), "left")
        .select(*[row[c].alias(c) for c in kept], url_host(row[url_col]).alias("host"), url_path(row[url_col]).alias("path"),
                "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
    )


def url_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every crawled page by the default rules."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    return judge_urls(pages, rules_table(spark)).select("page_id", "host", "path", "rule", "verdict")
