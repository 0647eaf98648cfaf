"""The operators applied to whole tables of a data folder, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabgrid.llm import decontaminate, mixing, neighbours, quality, quality_rules, simhash, token_counts, token_files, warc, whitening


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary shards; per document, what the shards hold."""
    return token_files.tokenized(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by the attention model learned from the labels."""
    documents = _table(spark, data_dir, "documents")
    return quality.score_quality(documents, quality.fit_quality(documents, _table(spark, data_dir, "labels")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"))


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document by the vocabulary in the table ``unigram_pieces``."""
    return token_counts.piece_counts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "unigram_pieces"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read the records back."""
    return warc.archived(_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it."""
    return decontaminate.find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings projected on their eight main directions, with equal variance."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it stands out from others of its language and source."""
    judged = quality_rules.judge_quality(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")
