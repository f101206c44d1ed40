"""Corpus operators applied to a folder of Parquet tables.

Each job takes a session and the folder that holds ``documents`` and the
other tables, and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.llm.lines import dedupe_lines
from pitchside.llm.mixing import FORM_WEIGHTS, form_language_source, plan_mix
from pitchside.llm.neardup import near_duplicates
from pitchside.llm.packing import pack_documents
from pitchside.llm.perplexity import perplexity_rules
from pitchside.llm.quality import quality_scores
from pitchside.llm.sharding import shard_documents
from pitchside.llm.simhash import fingerprint_groups
from pitchside.llm.spelling import spelling_variants
from pitchside.llm.topk import top_matches
from pitchside.llm.warc import archive_pages
from pitchside.llm.whitening import whitened_components


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from good examples and unlabelled text."""
    return quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of near equal bytes; documents with equal texts share a shard."""
    return shard_documents(_table(spark, data_dir, "documents"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and perplexity of every document, and whether it passes the rules."""
    return perplexity_rules(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in windows of 2048 with little padding."""
    return pack_documents(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is used so that domains, languages and sources meet their weights."""
    planned = plan_mix(_table(spark, data_dir, "documents"), form_language_source(), weights=FORM_WEIGHTS,
                       columns=["doc_id"])
    return planned.select("doc_id", "mix_domain", "mix_lang", "mix_source", "tokens", "copies")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages written to WARC archives and read back, repeated payloads as revisits."""
    return archive_pages(_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches by inner product, among all embeddings, for every fiftieth vector."""
    return top_matches(_table(spark, data_dir, "embeddings"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that keep one line of every group of similar lines in the corpus."""
    return dedupe_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "lines_removed")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the smallest id among documents that close fingerprints lead to."""
    return fingerprint_groups(_table(spark, data_dir, "documents"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four largest principal components, scaled to unit variance."""
    return whitened_components(_table(spark, data_dir, "embeddings"))


def word_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every longer word of the documents with the frequent word it is likely a misspelling of."""
    return spelling_variants(_table(spark, data_dir, "documents"))
