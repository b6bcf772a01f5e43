"""From raw documents to a training mix.

Low-quality documents go first, so the stages after it have less to read. Repeated lines go next, then
all but one of each group of near duplicates, then documents that contain benchmark items. Last, the
sources are mixed to equal shares of the text that is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.decontaminate import decontaminate
from marketlake.llm.line_dedup import dedup_lines
from marketlake.llm.mixing import mix_sources
from marketlake.llm.near_duplicates import drop_near_duplicates
from marketlake.llm.quality import keep_good
from marketlake.plans.workspace import run_dir
from marketlake.sources.tables import read_table, table_path


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def unique_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated lines. One whose lines were all repeated is dropped; `n_chars` follows
    the text."""
    rest = dedup_lines(docs, removed_col="_removed").where("_removed = 0 OR text RLIKE '\\\\S'")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All sources at equal shares of the text, shuffled."""
    return mix_sources(docs)


STAGES = [
    ("quality", good_quality),
    ("unique lines", unique_lines),
    ("unique documents", unique_documents),
    ("decontamination", without_benchmark),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result to shared storage for the next."""
    folder = run_dir(spark, data_dir, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
