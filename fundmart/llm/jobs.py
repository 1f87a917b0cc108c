"""Runnable jobs: each reads its tables from a folder of Parquet files and returns one result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.llm import byte_bpe, language_id
from fundmart.llm.bpe import token_digests
from fundmart.llm.collocations import mine_collocations
from fundmart.llm.decontamination import mark_contamination
from fundmart.llm.html_extraction import extract_main_text
from fundmart.llm.line_dedup import drop_repeated_lines
from fundmart.llm.near_dedup import near_duplicate_groups
from fundmart.llm.quality_rules import score_quality
from fundmart.llm.sharding import shard_by_bytes
from fundmart.llm.suffix_dedup import drop_repeated_bytes
from fundmart.llm.toxicity import score, train


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of three lines or more that an earlier one already holds."""
    return drop_repeated_lines(_read(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents quote ten consecutive words of a benchmark item, and how many words that covers."""
    marked = mark_contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated", "items")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, posterior quality and verdict of every document."""
    scored = score_quality(_read(spark, folder, "documents"))
    base = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *base, "base_failed", "kept", "quality")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard, of 24 with near-equal bytes, and the place in it of every document."""
    placed = shard_by_bytes(_read(spark, folder, "documents"))
    none = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", none)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, with digests of the ids and of the text they decode to."""
    encoded = token_digests(_read(spark, folder, "documents").select("doc_id", "text"))
    digests = F.col("encoded.ids").alias("ids_sha256"), F.col("encoded.decoded").alias("decoded_sha256")
    return encoded.select("doc_id", "encoded.n_tokens", *digests)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt without the labels of the quarter that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    model = train(documents, _read(spark, folder, "labels").where(~held_out))
    scored = score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, at 85 % common three-word shingles."""
    found = near_duplicate_groups(_read(spark, folder, "documents"), size=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    found = extract_main_text(_read(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, with a text model learnt from the documents."""
    model = language_id.train(_read(spark, folder, "documents"))
    return language_id.identify_languages(_read(spark, folder, "pages"), model)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of earlier ones, with a digest of the rest."""
    cut = drop_repeated_bytes(_read(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many byte-level tokens every document has, with digests of the ids and of the bytes they decode to."""
    encoded = byte_bpe.token_digests(_read(spark, folder, "documents").select("doc_id", "text"))
    digests = F.col("encoded.ids").alias("ids_sha256"), F.col("encoded.decoded").alias("decoded_sha256")
    return encoded.select("doc_id", "encoded.n_tokens", *digests)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words come together most beyond chance, of those that come 100 times."""
    return mine_collocations(_read(spark, folder, "documents"), threshold=100, kept=2000)
