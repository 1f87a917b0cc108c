"""Turning a raw document table into training tokens.

Five stages run in order, each on all that the one before it kept, and each
result is stored before the next stage reads it: poor texts go, passages that
an earlier document already holds are cut, one document of each group of near
copies stays, documents that quote the benchmark go, and the rest is encoded.
Further columns come through unchanged, whatever their names. A null text has no
words and goes in the first stage; of repeated rows one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.llm.bpe import encode_texts
from fundmart.llm.common import column
from fundmart.llm.decontamination import drop_contaminated
from fundmart.llm.line_dedup import drop_repeated_lines
from fundmart.llm.near_dedup import drop_near_duplicates
from fundmart.llm.quality_rules import drop_poor
from fundmart.session import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules, weighed together, find good."""
    return drop_poor(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those of which nothing is left go."""
    rows = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("row"), "doc_id", "text")
    cut = drop_repeated_lines(rows).where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no ten words in a row of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return encode_texts(docs).withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", cut_repeated_lines),
    ("near dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
