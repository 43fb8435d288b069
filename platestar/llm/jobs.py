"""Ready-made jobs over a folder with the tables ``documents``, ``pages`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platestar.llm import classifier, extraction, languages, licenses, mixing, near_copies, packing, resampling, rules, token_files, url_filter
from platestar.session import staging_dir


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = _read(spark, root, "pages").select("page_id", "url", "html")
    return extraction.extract_text(pages).select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources by target weight takes of each document."""
    docs = _read(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def token_positions(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of every document to token files, and tell from those where each document lies."""
    path = staging_dir(spark, "tokens")
    token_files.write_tokens(_read(spark, root, "documents"), path)
    return token_files.read_tokens(spark, path).withColumnRenamed("key", "doc_id")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut and packed into training sequences."""
    return packing.pack_documents(_read(spark, root, "documents"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and the verdict of the voting rules for every document."""
    scored = rules.score_rules(_read(spark, root, "documents").select("doc_id", "text"))
    asked = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return scored.select(*asked, "quality")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = languages.fit(docs.where("NOT held_out"))
    return languages.predict_languages(docs.select("doc_id", "text", "held_out"), model).drop("text")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.group_copies(_read(spark, root, "documents").select("doc_id", "text"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score and verdict of the quality classifier for every document."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    scored = classifier.score_quality(docs)
    return scored.select("doc_id", F.col("quality_score").alias("score"), F.col("quality_kept").alias("kept"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every page."""
    return url_filter.judge_urls(_read(spark, root, "pages").select("page_id", "url")).drop("url")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of the documents whose words resemble the benchmark's most, drawn with noise, and every document's score."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    return resampling.draw_like_target(docs, _read(spark, root, "benchmark"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document names or contains."""
    return licenses.scan_licenses(_read(spark, root, "documents").select("doc_id", "text"))
